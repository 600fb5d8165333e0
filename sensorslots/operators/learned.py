"""A learned forecast of how loud each sensor's hours will be."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorslots.operators.readings import SOUND, date_col, hour_col, sound_rows
from sensorslots.sources import folder_exists, parquet_sink

#: What is learned from: the hour's mean over all sensors, how far the sensor lies from
#: that over the day, and how far from both at this hour.
FEATURES = ["hourly_mean", "sensor_gap", "hour_gap"]
#: Earlier readings that count as much as the sensor's own, where it has few.
PRIOR = 5.0


def hourly_noise(readings: DataFrame) -> DataFrame:
    """Per sensor, date and hour with a sound value: its mean and number of values."""
    return sound_rows(readings).groupBy("sensor_id", date_col(), hour_col()).agg(F.avg(SOUND).alias("actual_noise"), F.count(SOUND).alias("n"))


def _profile(hours: DataFrame) -> DataFrame:
    """(sensor_id, hour, total, n) of the sound values in ``hours``."""
    return hours.groupBy("sensor_id", "hour").agg(F.sum(F.col("actual_noise") * F.col("n")).alias("total"), F.sum("n").alias("n"))


def _with_features(rows: DataFrame, profile: DataFrame) -> DataFrame:
    """``rows`` with FEATURES from a profile; what the profile does not know is left at no gap."""
    pooled = profile.groupBy("hour").agg((F.sum("total") / F.sum("n")).alias("hourly_mean"))
    overall = profile.agg(F.sum("total") / F.sum("n")).first()[0]
    gaps = profile.join(pooled, "hour").withColumn("gap", F.col("total") - F.col("n") * F.col("hourly_mean"))
    sensors = gaps.groupBy("sensor_id").agg((F.sum("gap") / (F.sum("n") + PRIOR)).alias("sensor_gap"))
    hours = gaps.join(sensors, "sensor_id").select(
        "sensor_id", "hour", ((F.col("gap") - F.col("n") * F.col("sensor_gap")) / (F.col("n") + PRIOR)).alias("hour_gap")
    )
    known = rows.join(pooled, "hour", "left").join(sensors, "sensor_id", "left").join(hours, ["sensor_id", "hour"], "left")
    mean = F.coalesce("hourly_mean", F.lit(overall).cast("double"))
    return known.withColumn("hourly_mean", mean).fillna(0.0, FEATURES[1:])


def fit_noise_model(readings: DataFrame, before: dt.date, path: str, rehearse_days: int = 7) -> None:
    """Learn from the readings dated before ``before`` and save the model at ``path``, a new folder.

    The last ``rehearse_days`` are forecast from the days before them, which shows a linear
    regression how far to trust each feature.  The profile saved is that of all days.
    """
    hours = hourly_noise(readings).where(F.col("date") < F.lit(before))
    start = before - dt.timedelta(days=rehearse_days)
    parquet_sink(_profile(hours), f"{path}/profile")
    rehearsal = _with_features(hours.where(F.col("date") >= F.lit(start)), _profile(hours.where(F.col("date") < F.lit(start))))
    # Where the hour's mean is the only knowledge it is taken as it is, so only differences from it are learned.
    rows = VectorAssembler(inputCols=FEATURES[1:], outputCol="features").transform(
        rehearsal.where("hourly_mean is not null").withColumn("label", F.col("actual_noise") - F.col("hourly_mean"))
    )
    if not rows.isEmpty():
        regression = LinearRegression(fitIntercept=False, loss="squaredError", regParam=0.01, standardization=False)
        regression.fit(rows.select("features", "label")).save(f"{path}/regression")


def forecast_noise(spark: SparkSession, path: str, hours: DataFrame) -> DataFrame:
    """``hours`` (sensor_id, hour, ...) with ``predicted_noise`` and ``hourly_mean`` by the model saved at ``path``.

    No rows come back when the model has seen no sound value.
    """
    known = _with_features(hours, spark.read.parquet(f"{path}/profile")).where("hourly_mean is not null")
    if not folder_exists(spark, f"{path}/regression"):
        return known.withColumn("predicted_noise", F.col("hourly_mean")).drop(*FEATURES[1:])
    model = LinearRegressionModel.load(f"{path}/regression").setPredictionCol("difference")
    forecast = model.transform(VectorAssembler(inputCols=FEATURES[1:], outputCol="features").transform(known))
    return forecast.withColumn("predicted_noise", F.col("hourly_mean") + F.col("difference")).drop("features", "difference", *FEATURES[1:])


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: the mean absolute error of the forecast and of the hourly mean, and the hours compared."""
    return forecast.agg(
        F.avg(F.abs(F.col("predicted_noise") - F.col("actual_noise"))).alias("model_error"),
        F.avg(F.abs(F.col("hourly_mean") - F.col("actual_noise"))).alias("hourly_mean_error"),
        F.count(F.lit(1)).alias("hours"),
    )
