"""The reading schema, conforming other tables to it, and the null policy.

A reading is ``(timestamp, temperature_value, sound_value)``.  Tables may carry
more columns (``reading_id``, ``sensor_id``, ``batch_id``, ``received_at``);
operators keep whatever grouping keys the caller names in ``by``.

Null policy, shared by every operator: rows without a timestamp are ignored,
NaN counts as null, a null measure still counts toward the day span but not
toward means or scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorslots.functions import (
    calendar_date,
    day_of_year,
    hour_of_day,
    nan_to_null,
    second_of_day,
    squared_gap,
    time_bin,
)

TIMESTAMP = "timestamp"
TEMPERATURE = "temperature_value"
SOUND = "sound_value"
READING_COLUMNS = (TIMESTAMP, TEMPERATURE, SOUND)

#: Column names of the current readings table.
READINGS_TABLE_COLUMNS = (
    "reading_id",
    "sensor_id",
    TIMESTAMP,
    TEMPERATURE,
    SOUND,
    "batch_id",
    "received_at",
)

#: Column spelling of older gateway exports mapped to the reading schema.
LEGACY_NAMES = {"timestamp": TIMESTAMP, "temperature": TEMPERATURE, "sound_volume": SOUND}

DEFAULT_BIN_SECONDS = 900


def typed_readings(
    df: DataFrame,
    names: dict[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Give a table the reading schema.

    ``names`` maps source columns to reading columns (default: identity); the
    measures are cast to DOUBLE and the timestamp keeps its own type
    (wall-clock or zoned).  Columns in ``keep`` follow unchanged.  Malformed
    values fail the cast instead of silently becoming null.
    """
    names = names or {c: c for c in READING_COLUMNS}
    source_of = {target: source for source, target in names.items()}
    missing = [c for c in READING_COLUMNS if c not in source_of]
    if missing:
        raise ValueError(f"no source column for {missing}")
    ts_source = source_of[TIMESTAMP]
    ts_type = df.schema[ts_source].dataType.simpleString()
    ts_col = F.col(ts_source)
    if ts_type not in ("timestamp", "timestamp_ntz"):
        ts_col = ts_col.cast("timestamp_ntz")
    return df.select(
        ts_col.alias(TIMESTAMP),
        F.col(source_of[TEMPERATURE]).cast("double").alias(TEMPERATURE),
        F.col(source_of[SOUND]).cast("double").alias(SOUND),
        *[F.col(c) for c in keep],
    )


def legacy_as_readings(legacy: DataFrame, keep: Sequence[str] = ("sensor_code",)) -> DataFrame:
    """Older gateway exports renamed to the reading schema."""
    return typed_readings(legacy, LEGACY_NAMES, keep=keep)


def dated(readings: DataFrame) -> DataFrame:
    """Rows with a timestamp, measures with NaN turned into null."""
    return readings.where(F.col(TIMESTAMP).isNotNull()).withColumns(
        {TEMPERATURE: nan_to_null(TEMPERATURE), SOUND: nan_to_null(SOUND)}
    )


def sound_rows(readings: DataFrame) -> DataFrame:
    """Rows with a timestamp and a sound value (NaN counts as missing)."""
    return dated(readings).where(F.col(SOUND).isNotNull())


def scored_rows(readings: DataFrame) -> DataFrame:
    """Rows with a timestamp and both measures, the only rows that get a score."""
    return dated(readings).where(F.col(TEMPERATURE).isNotNull() & F.col(SOUND).isNotNull())


def hour_col() -> Column:
    return hour_of_day(TIMESTAMP).alias("hour")


def date_col() -> Column:
    return calendar_date(TIMESTAMP).alias("date")


def bin_col(bin_seconds: int | Column = DEFAULT_BIN_SECONDS) -> Column:
    return time_bin(second_of_day(TIMESTAMP), bin_seconds).alias("bin")


def gap_col() -> Column:
    return squared_gap(TEMPERATURE, SOUND).alias("squared_gap")


def check_bin_seconds(bin_seconds: int) -> int:
    """Reject widths that cannot cut a day into bins."""
    if not isinstance(bin_seconds, int) or isinstance(bin_seconds, bool) or bin_seconds <= 0:
        raise ValueError(f"bin_seconds must be a positive integer, got {bin_seconds!r}")
    return bin_seconds


def reading_time_features(readings: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Every reading with its hour, date, second of day, bin, day of year and squared gap.

    Time features are null when the timestamp is null; the gap is null when
    either measure is null or NaN.  Repeated rows are kept.
    """
    check_bin_seconds(bin_seconds)
    sec = second_of_day(TIMESTAMP)
    return readings.select(
        "reading_id",
        "sensor_id",
        TIMESTAMP,
        hour_col(),
        date_col(),
        sec.alias("second_of_day"),
        time_bin(sec, bin_seconds).alias("bin"),
        day_of_year(TIMESTAMP).alias("day_of_year"),
        gap_col(),
    )
