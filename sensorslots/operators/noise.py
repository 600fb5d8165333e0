"""Unusual noise: loud spells, and the date on which a sensor's level shifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorslots.operators.profiles import hourly_profile
from sensorslots.operators.readings import SOUND, TIMESTAMP, date_col, hour_col, sound_rows


def noise_episodes(readings: DataFrame, louder_by: float = 10.0, break_seconds: int = 3600) -> DataFrame:
    """Spells in which a sensor heard clearly more noise than usual for the hour.

    A reading is loud when it is more than ``louder_by`` above the mean of its sensor and
    hour of day over all dates.  Loud readings at most ``break_seconds`` apart are one
    episode, whatever quieter ones lie between them.  The usual levels, 24 a sensor, are
    joined to the readings; only loud ones are grouped, in session windows.
    """
    usual = hourly_profile(readings, ["sensor_id"]).select("sensor_id", "hour", "mean_noise")
    loud = (
        sound_rows(readings)
        .select("sensor_id", TIMESTAMP, SOUND, hour_col())
        .join(usual, ["sensor_id", "hour"])
        .where(F.col(SOUND) > F.col("mean_noise") + louder_by)
    )
    session = F.session_window(TIMESTAMP, f"{break_seconds} seconds")
    return (
        loud.groupBy("sensor_id", session)
        .agg(
            F.min(TIMESTAMP).alias("started_at"),
            F.max(TIMESTAMP).alias("ended_at"),
            F.count(F.lit(1)).alias("loud_readings"),
            F.max(SOUND).alias("peak_sound"),
        )
        .drop("session_window")
    )


def noise_level_shift(readings: DataFrame) -> DataFrame:
    """Per sensor, the date that best splits its sound values into two levels.

    The best split leaves the smallest sum of squared differences from the means of
    both parts; ties go to the earliest date.  ``explained`` is the share of the
    whole sum that the split removes.  Sensors with values on one date only, or with
    equal values throughout, have no row.

    Each date is reduced to a count, a mean and a squared spread, so a sensor's window
    holds its dates and not its readings.
    """
    per_date = sound_rows(readings).groupBy("sensor_id", date_col()).agg(
        F.count(SOUND).alias("n"), F.avg(SOUND).alias("mean"), (F.var_pop(SOUND) * F.count(SOUND)).alias("spread"),
        F.min(SOUND).alias("least"), F.max(SOUND).alias("most"),
    )
    sensor = Window.partitionBy("sensor_id")
    earlier = sensor.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    centred = per_date.withColumns(
        {
            "all": F.sum("n").over(sensor),
            "centre": F.sum(F.col("n") * F.col("mean")).over(sensor) / F.sum("n").over(sensor),
            "differ": F.min("least").over(sensor) < F.max("most").over(sensor),
        }
    ).withColumn("off", F.col("n") * (F.col("mean") - F.col("centre")))
    # Sums are taken around the sensor's own mean, where rounding does little.
    n, off = F.col("n_before"), F.col("off_before")
    rest = F.col("all") - n
    splits = (
        centred.withColumns(
            {
                "n_before": F.sum("n").over(earlier),
                "off_before": F.sum("off").over(earlier),
                "total": F.sum(F.col("spread") + F.col("n") * (F.col("mean") - F.col("centre")) ** 2).over(sensor),
            }
        )
        .where("n_before is not null and differ")
        .withColumn("removed", off * off / n + off * off / rest)
    )
    best = splits.groupBy("sensor_id").agg(
        F.min_by(F.struct("date", "centre", "n_before", "off_before", "all", "removed", "total"), F.struct(-F.col("removed"), "date")).alias("b")
    )
    return best.select(
        "sensor_id",
        F.col("b.date").alias("shifted_on"),
        (F.col("b.centre") + F.col("b.off_before") / F.col("b.n_before")).alias("noise_before"),
        (F.col("b.centre") - F.col("b.off_before") / (F.col("b.all") - F.col("b.n_before"))).alias("noise_after"),
        F.least(F.lit(1.0), F.col("b.removed") / F.col("b.total")).alias("explained"),
    )
