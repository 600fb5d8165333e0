"""Results do not depend on the session time zone: reading times are wall-clock values."""

from __future__ import annotations

import pytest

from sensorslots.plans import jobs, streams

NAMES = [
    (jobs, "late_arrival_report"),
    (jobs, "quiet_hour_forecast"),
    (jobs, "daily_best_bin_per_sensor"),
    (jobs, "quiet_hour_backtest"),
    (jobs, "quarantine_reading_lines"),
    (streams, "stream_daily_best_bin_watermark"),
]


@pytest.mark.parametrize("module, name", NAMES)
def test_same_rows_in_every_session_zone(spark, sf001, module, name):
    original = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            seen.append(sorted(map(repr, getattr(module, name)(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert seen[0] == seen[1] == seen[2]
