"""Statistical summaries of silver trips: sketches, sampling, exact percentiles, a linear fit.

All are aggregates with partial (map-side) combination; none gathers a
group's rows in one place.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.trips import duration_seconds


def approx_fare_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of total_amount per pickup borough (rank error about n / accuracy)."""
    q = F.percentile_approx(F.col("total_amount"), [0.5, 0.9, 0.99], accuracy)
    agg = silver.groupBy("pickup_borough").agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"), q.alias("_q"))
    return agg.select(
        "pickup_borough",
        "trip_count",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_distinct_routes(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (pickup, drop-off) id pairs per pickup borough."""
    pair = F.struct("pickup_location_id", "dropoff_location_id")
    return silver.groupBy("pickup_borough").agg(
        F.approx_count_distinct(pair, rsd).cast("bigint").alias("routes"),
        F.count(F.lit(1)).cast("bigint").alias("exact_trip_count"),
    )


def stratified_sample(
    df: DataFrame,
    strata: str,
    fraction: float | dict[str, float],
    seed: int = 17,
    default: float = 0.0,
    identity: list[str] | None = None,
) -> DataFrame:
    """Bernoulli sample per stratum: each row kept independently with its stratum's fraction.

    The draw is a seeded hash of the columns that identify a row (all, unless
    named), so a recomputed task (for example after an executor is lost) and a
    later run keep exactly the same rows.
    """
    if isinstance(fraction, dict):
        pairs = [x for k, v in fraction.items() for x in (F.lit(k), F.lit(float(v)))]
        rate = F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(strata)), F.lit(default))
    else:
        rate = F.lit(float(fraction))
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity or df.columns]), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return df.where(draw < rate)


def nearest_rank_percentiles(
    df: DataFrame, group: str, value: str, quantiles: dict[str, float], count_name: str = "trip_count"
) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest v with at least ceil(q * n) rows <= v.

    Rows are first reduced to (group, value, count) with map-side combining;
    the running count then runs over distinct values per group only.
    """
    freq = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_k"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    ranked = freq.withColumns({"_cum": F.sum("_k").over(upto), "_n": F.sum("_k").over(whole)})
    picks = [
        # The rank ceil(q * n) is computed in exact decimal arithmetic.
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(Decimal(str(q)))), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy(group).agg(F.first("_n").cast("bigint").alias(count_name), *picks)


def trip_duration_percentiles(silver: DataFrame) -> DataFrame:
    minutes = (duration_seconds(F.col("pickup_at"), F.col("dropoff_at")) / F.lit(60.0)).alias("_minutes")
    base = silver.select("pickup_borough", minutes)
    out = nearest_rank_percentiles(base, "pickup_borough", "_minutes", {"p50": 0.5, "p90": 0.9})
    return out.select("pickup_borough", "trip_count", F.col("p50").cast("double"), F.col("p90").cast("double"))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares y = intercept + slope * x in one aggregate pass.

    Uses Spark's numerically stable co-moment aggregates rather than raw power sums.
    """
    agg = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_var"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.corr(x, y).alias("_r"),
        F.count(F.lit(1)).alias("n"),
    )
    slope = F.try_divide(F.col("_cov"), F.col("_var"))
    return agg.select(
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        slope.alias("slope"),
        (F.col("_r") * F.col("_r")).alias("r2"),
        F.col("n").cast("bigint"),
    )


def fare_distance_fit(silver: DataFrame) -> DataFrame:
    return linear_fit(silver, "trip_distance", "fare_amount")
