"""Column expressions shared by the operators."""

from sensorslots.functions.measures import nan_to_null, reading_struct, squared_gap
from sensorslots.functions.text import strip_unicode_space
from sensorslots.functions.time import (
    calendar_date,
    day_of_year,
    epoch_micros,
    hour_of_day,
    second_of_day,
    slot_timestamp,
    time_bin,
    window_start,
)

__all__ = [
    "calendar_date",
    "day_of_year",
    "epoch_micros",
    "hour_of_day",
    "nan_to_null",
    "reading_struct",
    "second_of_day",
    "slot_timestamp",
    "squared_gap",
    "strip_unicode_space",
    "time_bin",
    "window_start",
]
