"""Hour-of-day profiles and the one-row batch summary behind the forecast.

All operators take ``by``: grouping keys (e.g. ``["sensor_id"]``) that split
the readings into independent series.  An empty ``by`` pools every row into
one series.  Aggregates combine map-side, so a sensor that sends a third of
all rows only costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorslots.functions import nan_to_null
from sensorslots.operators.readings import (
    SOUND,
    TEMPERATURE,
    TIMESTAMP,
    dated,
    hour_col,
    sound_rows,
)

SPAN_CALENDAR = "calendar"
SPAN_DAY_OF_YEAR = "day_of_year"


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, every row counted whatever its values."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def last_timestamp(readings: DataFrame) -> DataFrame:
    """One row: the latest reading time, null when no row has one."""
    return readings.agg(F.max(TIMESTAMP).alias("last_timestamp"))


def max_temperature(readings: DataFrame) -> DataFrame:
    """One row: the largest non-null temperature, NaN counting as null."""
    return readings.agg(F.max(nan_to_null(TEMPERATURE)).alias("max_temperature"))


def hourly_profile(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean sound and the number of sound values per series and hour of day.

    Each repeated row counts; hours without a sound value have no row.
    """
    return (
        sound_rows(readings)
        .groupBy(*by, hour_col())
        .agg(F.avg(SOUND).alias("mean_noise"), F.count(SOUND).alias("readings"))
    )


def hourly_mean_noise(readings: DataFrame) -> DataFrame:
    """Mean sound per hour of day, all readings pooled."""
    return hourly_profile(readings).select("hour", "mean_noise")


def argmin_key(value: Column | str, key: Column | str) -> Column:
    """Ordering for ``min_by``: lowest value first, ties to the lowest key.

    Null values give a null ordering so that ``min_by`` skips them.
    """
    v = F.col(value) if isinstance(value, str) else value
    k = F.col(key) if isinstance(key, str) else key
    return F.when(v.isNotNull(), F.struct(v, k))


def argmax_key(value: Column | str, key: Column | str) -> Column:
    """Ordering for ``max_by``: highest value first, ties to the lowest key."""
    v = F.col(value) if isinstance(value, str) else value
    k = F.col(key) if isinstance(key, str) else key
    return F.when(v.isNotNull(), F.struct(v, -k))


def quietest_hour(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per series, the hour with the lowest mean sound and that mean.

    Ties go to the lowest hour.  A series without a mean has no row.
    """
    return (
        profile.groupBy(*by)
        .agg(
            F.min_by("hour", argmin_key("mean_noise", "hour")).alias("best_hour"),
            F.min("mean_noise").alias("mean_noise"),
        )
        .where(F.col("best_hour").isNotNull())
    )


def _spans(first: Column, last: Column) -> dict[str, Column]:
    return {
        "day_span": F.datediff(F.to_date(last), F.to_date(first)),
        "day_of_year_span": F.dayofyear(last) - F.dayofyear(first),
    }


def day_span(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First and last reading time and the days between them.

    ``day_span`` counts midnights crossed, days without data included;
    ``day_of_year_span`` ignores the year and may be negative.
    """
    return (
        readings.where(F.col(TIMESTAMP).isNotNull())
        .groupBy(*by)
        .agg(F.min(TIMESTAMP).alias("first_timestamp"), F.max(TIMESTAMP).alias("last_timestamp"))
        .where(F.col("last_timestamp").isNotNull())
        .withColumns(_spans(F.col("first_timestamp"), F.col("last_timestamp")))
    )


def batch_summary(readings: DataFrame, by: Sequence[str] = (), span: str = SPAN_CALENDAR) -> DataFrame:
    """Per series: quietest hour, first and last reading time and the day span.

    One scan, no join: a first aggregate per (series, hour) keeps the mean
    sound with the earliest and latest timestamp, and a second folds those 24
    rows per series.  Rows with a null sound still count toward the span.
    ``span`` picks calendar days (default) or the day-of-year difference.
    """
    per_hour = (
        dated(readings)
        .groupBy(*by, hour_col())
        .agg(
            F.avg(SOUND).alias("mean_noise"),
            F.min(TIMESTAMP).alias("first_timestamp"),
            F.max(TIMESTAMP).alias("last_timestamp"),
        )
    )
    return summary_of_hours(per_hour, by, span)


def summary_of_hours(per_hour: DataFrame, by: Sequence[str] = (), span: str = SPAN_CALENDAR) -> DataFrame:
    """The batch summary from one row per series and hour: its mean sound, first and last reading time."""
    if span not in (SPAN_CALENDAR, SPAN_DAY_OF_YEAR):
        raise ValueError(f"span must be {SPAN_CALENDAR!r} or {SPAN_DAY_OF_YEAR!r}")
    spans = _spans(F.col("first_timestamp"), F.col("last_timestamp"))
    return (
        per_hour.groupBy(*by)
        .agg(
            F.min_by("hour", argmin_key("mean_noise", "hour")).alias("best_hour"),
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
        )
        .where(F.col("last_timestamp").isNotNull())
        .withColumn(
            "days_difference",
            spans["day_span"] if span == SPAN_CALENDAR else spans["day_of_year_span"],
        )
    )
