"""Data quality: current versions, conflicts, repeats and arrival lag.

A reading_id is re-sent when a reading is delivered again (an exact copy) or
corrected (new values); the latest arrival is the current version.  Rows that
agree on (reading_id, received_at) are copies of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorslots.functions import epoch_micros, nan_to_null
from sensorslots.operators.readings import SOUND, TEMPERATURE, TIMESTAMP


def latest_version(readings: DataFrame, key: str = "reading_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the latest ``order`` value, columns unchanged.

    ``max_by`` combines map-side, so a key re-sent many times ships one
    partial row per task instead of all its copies.  Each column has a ``max_by`` of
    its own, which hashes where one over a struct would sort; rows that agree on
    ``key`` and ``order`` must be copies.
    """
    others = [c for c in readings.columns if c != key]
    return readings.groupBy(key).agg(*[F.max_by(c, order).alias(c) for c in others])


def first_version(readings: DataFrame, key: str = "reading_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the earliest ``order`` value."""
    others = [c for c in readings.columns if c != key]
    first = readings.groupBy(key).agg(*[F.min_by(c, order).alias(c) for c in others])
    return first.select(*readings.columns)


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """The current version of every reading: its latest arrival."""
    return latest_version(readings).select(*readings.columns)


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """(sensor_id, timestamp) pairs reported under two or more reading ids.

    Distinct ids are gathered per exact timestamp, a group that only grows
    with the ids reported for one sensor at one microsecond.
    """
    ids = (
        readings.where(F.col(TIMESTAMP).isNotNull())
        .groupBy("sensor_id", TIMESTAMP)
        .agg(F.collect_set("reading_id").alias("reading_ids"))
    )
    return ids.where(F.size("reading_ids") >= 2).select(
        "sensor_id", TIMESTAMP, F.sort_array("reading_ids").alias("reading_ids")
    )


def quality_report(readings: DataFrame) -> DataFrame:
    """Per sensor: rows, missing values, exact repeats and corrected reading ids.

    Rows that agree on (reading_id, received_at) are copies of one delivery,
    so distinct rows are counted by grouping on those keys (with the sensor)
    rather than on every column.  Only the keys and three null flags are
    shuffled.  Three aggregates follow one scan: per delivery (its copies),
    per reading id (its distinct versions), then per sensor.
    """

    def flag(cond):
        return F.max(cond.cast("int"))

    per_delivery = readings.groupBy("sensor_id", "reading_id", "received_at").agg(
        F.count(F.lit(1)).alias("copies"),
        flag(F.col(TIMESTAMP).isNull()).alias("no_ts"),
        flag(nan_to_null(TEMPERATURE).isNull()).alias("no_temp"),
        flag(nan_to_null(SOUND).isNull()).alias("no_sound"),
    )
    per_id = per_delivery.groupBy("sensor_id", "reading_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.col("copies") * F.col("no_ts")).alias("null_timestamp"),
        F.sum(F.col("copies") * F.col("no_temp")).alias("null_temperature"),
        F.sum(F.col("copies") * F.col("no_sound")).alias("null_sound"),
    )
    per_sensor = per_id.groupBy("sensor_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("null_timestamp").alias("null_timestamp"),
        F.sum("null_temperature").alias("null_temperature"),
        F.sum("null_sound").alias("null_sound"),
        (F.sum("rows") - F.sum("versions")).alias("exact_repeats"),
        F.count_if(F.col("versions") > 1).alias("corrected_ids"),
    )
    counts = ("rows", "null_timestamp", "null_temperature", "null_sound", "exact_repeats", "corrected_ids")
    return per_sensor.select("sensor_id", *[F.col(c).cast("bigint").alias(c) for c in counts])


def arrival_lag_seconds() -> F.Column:
    """Whole seconds from the wall-clock timestamp (read as UTC) to arrival, rounded down."""
    micros = F.unix_micros("received_at") - epoch_micros(TIMESTAMP)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def late_arrival_report(readings: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per load batch: rows, dated rows, rows later than the threshold and the largest lag."""
    lag = arrival_lag_seconds()
    return (
        readings.select("batch_id", TIMESTAMP, lag.alias("lag"))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(TIMESTAMP).alias("dated_rows"),
            F.count_if(F.col("lag") > late_after_seconds).alias("late_rows"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )
