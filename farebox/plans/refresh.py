"""Layer builds that write tables: bronze, silver, gold, validation, export, full refresh.

Tables are path-addressed under one root: <root>/bronze, <root>/silver,
<root>/gold, in the format that the caller names.  Each layer reads the stored previous layer, so silver is
computed once and the reports scan its Parquet files with column pruning.
One as-of instant stamps every lineage column of a run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import ranking, reports
from farebox.operators.compare import row_differences
from farebox.plans.silver import bronze_trips, trips_enriched
from farebox.schemas import (
    BRONZE_TRIPS,
    BRONZE_TRIPS_ALIAS,
    BRONZE_ZONES,
    BRONZE_ZONES_ALIAS,
    GOLD_TABLES,
    SILVER_TRIPS,
)
from farebox.sources.layers import publish_alias, read_layer, write_layer
from farebox.sources.zones import bronze_zones

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
VALIDATION = "validation"

# Validation SQL over the registered views.
ROWS_BY_SOURCE_SQL = """
SELECT source_system, CAST(count(*) AS BIGINT) AS total
FROM bronze_trips
GROUP BY source_system
"""

REVENUE_BY_BOROUGH_SQL = """
SELECT pickup_borough,
       CAST(count(*) AS BIGINT) AS total_corridas,
       CAST(round(sum(CAST(total_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS receita_total,
       CAST(round(try_divide(sum(CAST(trip_distance AS DECIMAL(18,4))),
                             CAST(count(trip_distance) AS DECIMAL(20,0))), 2) AS DOUBLE) AS distancia_media
FROM silver_trips
GROUP BY pickup_borough
"""


def run_together(*tasks):
    """Run independent Spark jobs from threads so small jobs share the executors; returns their results.

    The first failure is raised once every task has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def bronze_ingest(staged: DataFrame, zone_lines: DataFrame, root: str, as_of: datetime, fmt: str = "parquet") -> DataFrame:
    """Snapshot staged trips and the zone file into bronze, plus alias copies; returns bronze trips."""
    spark = staged.sparkSession
    run_together(
        lambda: write_layer(bronze_trips(staged, as_of), root, BRONZE, BRONZE_TRIPS, fmt),
        lambda: write_layer(bronze_zones(zone_lines, as_of), root, BRONZE, BRONZE_ZONES, fmt),
    )
    run_together(
        lambda: publish_alias(spark, root, BRONZE, BRONZE_TRIPS, BRONZE_TRIPS_ALIAS, fmt),
        lambda: publish_alias(spark, root, BRONZE, BRONZE_ZONES, BRONZE_ZONES_ALIAS, fmt),
    )
    return read_layer(spark, root, BRONZE, BRONZE_TRIPS, fmt)


def silver_build(spark: SparkSession, root: str, as_of: datetime, fmt: str = "parquet") -> DataFrame:
    """Build trips_enriched from the stored bronze tables; returns the stored silver table."""
    bronze = read_layer(spark, root, BRONZE, BRONZE_TRIPS, fmt)
    zones = read_layer(spark, root, BRONZE, BRONZE_ZONES, fmt)
    write_layer(trips_enriched(bronze, zones, as_of), root, SILVER, SILVER_TRIPS, fmt)
    return read_layer(spark, root, SILVER, SILVER_TRIPS, fmt)


def gold_reports(bronze: DataFrame, silver: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """The six gold tables, sharing one processed_at."""
    zone_perf = reports.zone_performance(silver, as_of)
    return {
        "revenue_by_borough_hour": reports.revenue_by_borough_hour(silver, as_of),
        "zone_performance": zone_perf,
        "payment_summary": reports.payment_summary(silver, as_of),
        "revenue_by_date": reports.revenue_by_date(silver, as_of),
        "top_pickup_zones": ranking.top_pickup_zones(zone_perf),
        "data_quality_summary": reports.data_quality_summary(bronze, silver, as_of),
    }


def stored_counts(spark: SparkSession, root: str, tables: list[tuple[str, str]], fmt: str = "parquet") -> DataFrame:
    """(table_name, row_count, column_count) of stored layer tables, from their files."""

    def profile(layer: str, name: str) -> tuple[str, int, int]:
        df = read_layer(spark, root, layer, name, fmt)
        return name, df.count(), len(df.columns)

    rows = run_together(*[lambda layer=layer, name=name: profile(layer, name) for layer, name in tables])
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def gold_build(spark: SparkSession, root: str, as_of: datetime, fmt: str = "parquet") -> DataFrame:
    """Write the six gold tables from stored bronze and silver; one row per table with its row count."""
    bronze = read_layer(spark, root, BRONZE, BRONZE_TRIPS, fmt)
    silver = read_layer(spark, root, SILVER, SILVER_TRIPS, fmt)
    reports_by_name = gold_reports(bronze, silver, as_of)
    # The six reports are independent jobs over the stored silver table; submitting them
    # together lets the scheduler fill executors that one small report leaves idle.
    run_together(*[lambda df=df, name=name: write_layer(df, root, GOLD, name, fmt) for name, df in reports_by_name.items()])
    counts = stored_counts(spark, root, [(GOLD, n) for n in GOLD_TABLES], fmt)
    return counts.select("table_name", "row_count")


LAYER_TABLES: list[tuple[str, str]] = [
    (BRONZE, BRONZE_TRIPS),
    (BRONZE, BRONZE_ZONES),
    (SILVER, SILVER_TRIPS),
    *[(GOLD, n) for n in GOLD_TABLES],
]


@dataclass
class ValidationReport:
    """Profile of the nine layer tables, the two SQL checks and ten rows of each table."""

    profile: DataFrame
    rows_by_source: DataFrame
    revenue_by_borough: DataFrame
    previews: dict[str, DataFrame] = field(default_factory=dict)


def validation_report(spark: SparkSession, root: str, preview_rows: int = 10, fmt: str = "parquet") -> ValidationReport:
    """Register bronze_trips, bronze_zones and silver_trips, profile every layer table and store the other results.

    The two SQL checks and the first rows of each table go to <root>/validation.
    """
    read_layer(spark, root, BRONZE, BRONZE_TRIPS, fmt).createOrReplaceTempView("bronze_trips")
    read_layer(spark, root, BRONZE, BRONZE_ZONES, fmt).createOrReplaceTempView("bronze_zones")
    read_layer(spark, root, SILVER, SILVER_TRIPS, fmt).createOrReplaceTempView("silver_trips")
    results = {
        "rows_by_source": spark.sql(ROWS_BY_SOURCE_SQL),
        "revenue_by_borough": spark.sql(REVENUE_BY_BOROUGH_SQL),
        **{f"preview_{name}": read_layer(spark, root, layer, name, fmt).limit(preview_rows) for layer, name in LAYER_TABLES},
    }
    run_together(*[lambda df=df, name=name: write_layer(df, root, VALIDATION, name, fmt) for name, df in results.items()])
    kept = {name: read_layer(spark, root, VALIDATION, name, fmt) for name in results}
    return ValidationReport(
        profile=stored_counts(spark, root, LAYER_TABLES, fmt),
        rows_by_source=kept["rows_by_source"],
        revenue_by_borough=kept["revenue_by_borough"],
        previews={name: kept[f"preview_{name}"] for _, name in LAYER_TABLES},
    )


def export_gold_csv(spark: SparkSession, root: str, export_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write each gold table as one headered CSV file in <export_dir>/<table>, in report order.

    Gold tables are small report tables, so one writer task per table is enough.
    """
    rows = []
    for name in GOLD_TABLES:
        table = read_layer(spark, root, GOLD, name, fmt)
        target = f"{export_dir.rstrip('/')}/{name}"
        (
            table.repartition(1)
            .sortWithinPartitions(*ranking.report_order_of(name))
            .write.mode("overwrite")
            .option("header", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            # Names keep their blanks; the CSV writer would otherwise trim them.
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(target)
        )
        written = spark.read.option("header", True).csv(target).count()
        rows.append((name, written))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def full_refresh(
    staged: DataFrame,
    zone_lines: DataFrame,
    root: str,
    as_of: datetime,
    export_dir: str | None = None,
    fmt: str = "parquet",
) -> ValidationReport:
    """bronze -> silver -> gold -> validation with one as-of time; the first failing step stops the run."""
    spark = staged.sparkSession
    bronze_ingest(staged, zone_lines, root, as_of, fmt)
    silver_build(spark, root, as_of, fmt)
    gold_build(spark, root, as_of, fmt)
    report = validation_report(spark, root, fmt=fmt)
    if export_dir:
        export_gold_csv(spark, root, export_dir, fmt)
    return report


def migrate_format(spark: SparkSession, root: str, new_root: str, fmt: str, new_fmt: str) -> DataFrame:
    """Copy the nine layer tables to another root and format and compare each copy, as read back, with its original.

    row_count and column_count are the copy's, missing_rows and extra_rows what
    only the old or only the new table has, and same_schema says whether names,
    order and types of the columns agree.  The old tables stay.
    """

    def copied(layer: str, name: str) -> tuple:
        old = read_layer(spark, root, layer, name, fmt)
        write_layer(old, new_root, layer, name, new_fmt)
        new = read_layer(spark, new_root, layer, name, new_fmt)
        kinds = [[(f.name, f.dataType) for f in df.schema] for df in (old, new)]
        same_schema = kinds[0] == kinds[1]
        comparable = new if same_schema else new.select(*[F.col(c).cast(t) if c in new.columns else F.lit(None).cast(t).alias(c) for c, t in kinds[0]])
        return name, new.count(), len(new.columns), *row_differences(old, comparable).first(), same_schema

    rows = run_together(*[lambda table=table: copied(*table) for table in LAYER_TABLES])
    schema = "table_name string, row_count bigint, column_count int, missing_rows bigint, extra_rows bigint, same_schema boolean"
    return spark.createDataFrame(rows, schema)


__all__ = [
    "ValidationReport",
    "bronze_ingest",
    "export_gold_csv",
    "full_refresh",
    "gold_build",
    "gold_reports",
    "migrate_format",
    "silver_build",
    "validation_report",
]


def gold_consistency_checks(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Named pass/fail checks that stored gold tables agree with silver and the staged trips."""
    silver_rows = read_layer(spark, root, SILVER, SILVER_TRIPS, fmt).agg(F.count(F.lit(1)).alias("v"))
    raw_rows = read_layer(spark, root, BRONZE, BRONZE_TRIPS, fmt).agg(F.count(F.lit(1)).alias("v"))

    def gold(name: str) -> DataFrame:
        return read_layer(spark, root, GOLD, name, fmt)

    def check(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
        both = expected.select(F.col("v").alias("expected")).crossJoin(actual.select(F.col("v").alias("actual")))
        return both.select(F.lit(name).alias("check_name"), "expected", "actual")

    checks = [
        check(f"trip_count_{t}", silver_rows, gold(t).agg(F.coalesce(F.sum("trip_count"), F.lit(0)).alias("v")))
        for t in ("revenue_by_borough_hour", "zone_performance", "payment_summary", "revenue_by_date")
    ]
    checks.append(
        check(
            "raw_rows",
            raw_rows,
            gold("data_quality_summary").where(F.col("metric") == "raw_mysql_rows").agg(F.max("value").alias("v")),
        )
    )
    checks.append(
        check(
            "top_zone_rows",
            gold("zone_performance").agg(F.least(F.count(F.lit(1)), F.lit(10)).alias("v")),
            gold("top_pickup_zones").agg(F.count(F.lit(1)).alias("v")),
        )
    )
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.select(
        "check_name",
        F.col("expected").cast("bigint"),
        F.col("actual").cast("bigint"),
        F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)).alias("passed"),
    )
