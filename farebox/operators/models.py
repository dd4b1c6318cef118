"""Trip models trained with Spark ML on silver trips, scored on held-out trips.

Rows go to training or held-out sets by a hash of the staging id, so the
split is stable across runs and recomputation.  The few columns a model needs
are stored once and read by every pass of the fit and the metrics.  Zones, hour and weekday are
one-hot encoded; distance and fare are numeric.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.trips import duration_seconds
from farebox.session import reliable_checkpoint

ENCODED = ["pu", "do", "hr", "wd"]


def _holdout(df: DataFrame, test_share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(10_000)) / F.lit(10_000.0)
    marked = df.withColumn("_test", bucket < F.lit(test_share))
    return marked.where(~F.col("_test")).drop("_test"), marked.where(F.col("_test")).drop("_test")


def _features(df: DataFrame) -> DataFrame:
    weekday = (F.dayofweek("pickup_date") + F.lit(5)) % 7
    return df.withColumns(
        {
            "pu": F.col("pickup_location_id").cast("double"),
            "do": F.col("dropoff_location_id").cast("double"),
            "hr": F.col("pickup_hour").cast("double"),
            "wd": weekday.cast("double"),
            "log_distance": F.log1p(F.greatest(F.col("trip_distance"), F.lit(0.0))),
        }
    )


def _encoder(numeric: list[str]) -> list:
    onehot = OneHotEncoder(
        inputCols=["pu", "do", "hr", "wd"], outputCols=["pu_v", "do_v", "hr_v", "wd_v"], handleInvalid="keep"
    )
    assemble = VectorAssembler(inputCols=["pu_v", "do_v", "hr_v", "wd_v", *numeric], outputCol="features")
    return [onehot, assemble]


def _metrics(rows: list[tuple[str, float]], spark) -> DataFrame:
    return spark.createDataFrame(rows, "metric string, value double")


def trip_duration_model(silver_with_ids: DataFrame, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Linear model of log trip minutes from zones, hour, weekday and distance, scored on held-out trips.

    Fitting the logarithm keeps multi-day outliers from dominating.  Reports
    held-out RMSE and MAE in minutes, and the MAE of predicting the training
    median as a baseline.
    """
    minutes = (duration_seconds(F.col("pickup_at"), F.col("dropoff_at")) / F.lit(60.0)).cast("double")
    data = _features(silver_with_ids).withColumns({"minutes": minutes, "label": F.log1p(minutes)})
    data = reliable_checkpoint(data.select("id", *ENCODED, "trip_distance", "log_distance", "minutes", "label"))
    train, test = _holdout(data, test_share, seed)
    model = Pipeline(
        stages=[
            *_encoder(["trip_distance", "log_distance"]),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    ).fit(train)
    scored = model.transform(test).withColumn("predicted_minutes", F.expm1("prediction"))
    median = train.agg(F.percentile_approx("minutes", 0.5, 10_000)).first()[0] or 0.0
    errors = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("predicted_minutes") - F.col("minutes"), 2))).alias("rmse"),
        F.avg(F.abs(F.col("predicted_minutes") - F.col("minutes"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("minutes"))).alias("baseline_mae"),
    ).first()
    spark = silver_with_ids.sparkSession
    return _metrics(
        [
            ("train_rows", float(train.count())),
            ("test_rows", float(errors["n"])),
            ("rmse", errors["rmse"]),
            ("mae", errors["mae"]),
            ("baseline_mae", errors["baseline_mae"]),
        ],
        spark,
    )


def tip_given_model(silver_with_ids: DataFrame, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Logistic model of whether a card trip is tipped; held-out AUC, accuracy and base rate."""
    cards = silver_with_ids.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull())
    data = _features(cards).withColumn("label", (F.col("tip_amount") > 0).cast("double"))
    data = reliable_checkpoint(data.select("id", *ENCODED, "fare_amount", "trip_distance", "label"))
    train, test = _holdout(data, test_share, seed)
    model = Pipeline(
        stages=[
            *_encoder(["fare_amount", "trip_distance"]),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    ).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    rate = test.agg(F.avg("label")).first()[0]
    spark = silver_with_ids.sparkSession
    return _metrics(
        [
            ("train_rows", float(train.count())),
            ("test_rows", float(test.count())),
            ("auc", auc),
            ("accuracy", acc),
            ("positive_rate", rate),
        ],
        spark,
    )
