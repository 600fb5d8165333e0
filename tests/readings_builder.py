"""Small reading tables built in the tests."""

from __future__ import annotations

import datetime as dt

READING_SCHEMA = "timestamp TIMESTAMP_NTZ, temperature_value DOUBLE, sound_value DOUBLE"
SENSOR_SCHEMA = "sensor_id BIGINT, " + READING_SCHEMA


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def readings(spark, rows):
    return spark.createDataFrame([(ts(t), a, b) for t, a, b in rows], READING_SCHEMA)


def sensor_readings(spark, rows):
    return spark.createDataFrame([(s, ts(t), a, b) for s, t, a, b in rows], SENSOR_SCHEMA)
