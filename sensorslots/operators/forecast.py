"""Quiet-hour forecast: the quietest hour on each of the coming days.

The horizon is the batch's own span in days: a batch covering N days forecasts
the N days after its last reading's date.  A one-day batch has no forecast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorslots.functions import slot_timestamp
from sensorslots.operators.profiles import SPAN_CALENDAR, batch_summary


def _has_horizon(summary: DataFrame):
    return F.col("best_hour").isNotNull() & (F.col("days_difference") >= 1)


def _zoned(summary: DataFrame) -> bool:
    """True when readings carry zoned instants; the forecast then keeps that type."""
    return summary.schema["last_timestamp"].dataType.simpleString() == "timestamp"


def future_slots(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Expand each summary row into one timestamp per forecast day.

    ``sequence(1, n)`` counts down when ``n < 1``, so rows without a positive
    span or a quietest hour are dropped first.
    """
    return (
        summary.where(_has_horizon(summary))
        .select(
            *by,
            F.explode(F.sequence(F.lit(1), F.col("days_difference"))).alias("i"),
            F.to_date("last_timestamp").alias("last_date"),
            "best_hour",
        )
        .select(
            *by,
            slot_timestamp(F.date_add("last_date", F.col("i")), F.col("best_hour"), _zoned(summary)).alias("timestamp"),
        )
    )


def future_slots_array(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The same forecast as one ascending array per series; empty without a horizon."""
    last_date = F.to_date("last_timestamp")
    zoned = _zoned(summary)
    slots = F.transform(
        F.sequence(F.lit(1), F.col("days_difference")),
        lambda i: slot_timestamp(F.date_add(last_date, i), F.col("best_hour"), zoned),
    )
    empty = F.array().cast("array<timestamp>" if zoned else "array<timestamp_ntz>")
    return summary.select(*by, F.when(_has_horizon(summary), slots).otherwise(empty).alias("slots"))


def quiet_hour_forecast(readings: DataFrame, by: Sequence[str] = (), span: str = SPAN_CALENDAR) -> DataFrame:
    """The quietest hour of day on each of the next ``span`` days, per series.

    An input without columns (an empty batch from an upstream that lost its
    schema) gives an empty forecast with the normal schema; keys in ``by``, whose
    types are then unknown, are BIGINT.
    """
    if not readings.columns:
        keys = [f"`{key}` BIGINT" for key in by]
        return readings.sparkSession.createDataFrame([], ", ".join([*keys, "timestamp TIMESTAMP_NTZ"]))
    return future_slots(batch_summary(readings, by, span), by)
