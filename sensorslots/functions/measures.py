"""Measure expressions: NaN handling, the squared gap score and packed readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value, null included, is kept.

    Spark orders NaN above every number and lets it poison sums, so measures
    are normalised before any aggregate sees them.
    """
    x = _col(c)
    return F.when(~F.isnan(x), x)


def squared_gap(temperature: Column | str, sound: Column | str) -> Column:
    """(temperature - sound)^2; null when either measure is null or NaN."""
    d = nan_to_null(temperature) - nan_to_null(sound)
    return d * d


def reading_struct(second: Column, temperature: Column, sound: Column) -> Column:
    """One reading packed as (second_of_day, temperature_value, sound_value)."""
    return F.struct(
        second.alias("second_of_day"),
        temperature.alias("temperature_value"),
        sound.alias("sound_value"),
    )
