"""A model that predicts a departure's delay before it runs.

What is known beforehand (stop, route, agency, city, and the hour and weekday
of the schedule) is turned into the mean delays that past departures with the
same values had, each pulled towards the overall mean the fewer they were.  A
linear regression weighs these means.  Values never seen, and NULLs, get the
overall mean, so every departure has a prediction.

The pipeline of means and regression is a folder: the means as small tables,
the regression as a saved model.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.time import epoch_date, epoch_hour, ntz, ts_to_epoch

#: Groups whose mean past delay is a feature.
GROUPS = {"route": ("route_id",), "stop": ("stop_id",), "agency_city": ("agency", "city"), "route_hour": ("route_id", "hour"),
          "stop_route": ("stop_id", "route_id"), "hour_weekday": ("hour", "weekday")}
#: Weight of the overall mean, in departures.
PRIOR = 50.0
FEATURES = [f"mean_{name}" for name in GROUPS]


def usable_departures(staged: DataFrame) -> DataFrame:
    """Departures with a known delay, a schedule and a route, with what is known before they run."""
    rows = staged.where(F.col("delay_seconds").isNotNull() & (F.col("scheduled_departure_time") > 0) & F.col("route_id").isNotNull())
    return rows.select("id", "stop_id", "route_id", "agency", "city", "scheduled_departure_time", "delay_seconds", "load_timestamp",
                       epoch_hour("scheduled_departure_time").alias("hour"), F.dayofweek(epoch_date("scheduled_departure_time")).alias("weekday"))


def past_departures(rows: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Departures that were scheduled and loaded before the cutoff."""
    return rows.where((F.col("scheduled_departure_time") < ts_to_epoch(ntz(cutoff))) & (F.col("load_timestamp") < ntz(cutoff)))


def _with_means(rows: DataFrame, groups: dict[str, DataFrame], overall: float, own: bool) -> DataFrame:
    """Add the mean delay of each group; in training a row's own delay is left out of its groups."""
    for name, keys in GROUPS.items():
        means = groups[name].withColumnsRenamed({k: f"_{k}" for k in keys})
        rows = rows.join(means, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left").drop(*(f"_{k}" for k in keys))
        total, n = F.coalesce("total", F.lit(0.0)), F.coalesce("n", F.lit(0))
        if own:
            total, n = total - F.col("delay_seconds"), n - 1
        rows = rows.withColumn(f"mean_{name}", (total + PRIOR * overall) / (n + PRIOR)).drop("total", "n")
    return rows


def _features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def train_delay_model(past: DataFrame, path: str) -> bool:
    """Learn from past departures and save the model under ``path``; False if there are none."""
    overall = past.agg(F.avg("delay_seconds")).first()[0]
    if overall is None:
        return False
    for name, keys in GROUPS.items():
        past.groupBy(*keys).agg(F.sum("delay_seconds").cast("double").alias("total"), F.count("*").alias("n")).write.parquet(f"{path}/{name}")
    spark = past.sparkSession
    spark.createDataFrame([(float(overall),)], "mean double").coalesce(1).write.parquet(f"{path}/overall")
    rows = _features(_with_means(past, _groups(spark, path), overall, own=True))
    # A little ridge keeps the weights bounded where groups coincide.
    LinearRegression(labelCol="delay_seconds", regParam=1.0, solver="normal").fit(rows).write().save(f"{path}/regression")
    return True


def _groups(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{path}/{name}") for name in GROUPS}


def predict_delays(departures: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_delay_seconds`` to usable departures by the model saved under ``path``."""
    spark = departures.sparkSession
    overall = spark.read.parquet(f"{path}/overall").first()[0]
    rows = _features(_with_means(departures, _groups(spark, path), overall, own=False))
    return LinearRegressionModel.load(f"{path}/regression").setPredictionCol("predicted_delay_seconds").transform(rows).drop("features", *FEATURES)


def prediction_errors(predicted: DataFrame, path: str) -> DataFrame:
    """Root mean squared error of the model, and of predicting the mean past delay everywhere."""
    overall = predicted.sparkSession.read.parquet(f"{path}/overall").first()[0]
    root = lambda guess: F.sqrt(F.avg((F.col("delay_seconds") - guess) * (F.col("delay_seconds") - guess)))
    return predicted.agg(F.count("*").alias("departures"), root(F.col("predicted_delay_seconds")).alias("model_error"),
                         root(F.lit(overall)).alias("mean_error"))
