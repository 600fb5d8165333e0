"""Plan shape of the main jobs: one scan of the readings, no Python, pruned columns."""

from __future__ import annotations

import re

import pytest

from sensorslots.plans import jobs

SINGLE_SCAN_JOBS = [
    "quiet_hour_forecast",
    "daily_best_bin",
    "quiet_hour_forecast_per_sensor",
    "daily_best_bin_per_sensor",
    "sensor_daily_summary",
    "best_bin_transitions_per_sensor",
    "next_day_best_bin",
    "best_bin_horizon_forecast",
    "rolling_quiet_hour",
    "quiet_hour_backtest",
    "readings_quality_report",
    "sensor_gap_days",
    "daily_bin_coverage",
    "daily_best_bin_by_setting",
    "quiet_hour_forecast_by_setting",
    "site_daily_best_bin",
    "unified_daily_best_bin_per_sensor",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS)
def test_readings_scanned_once_without_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    scans = re.findall(r"FileScan parquet [^\n]*/readings\.parquet", plan)
    assert len(scans) == 1, plan
    assert "EvalPython" not in plan


def test_forecast_reads_two_columns_and_pushes_the_null_filter(spark, sf001):
    plan = _plan(jobs.quiet_hour_forecast(spark, sf001))
    assert "ReadSchema: struct<timestamp:timestamp_ntz,sound_value:double>" in plan
    assert "PushedFilters: [IsNotNull(timestamp)]" in plan
    assert "Join" not in plan


def test_floor_neighbours_shuffle_each_reading_once(spark, sf001):
    plan = _plan(jobs.latest_floor_neighbour_reading(spark, sf001))
    # All other shuffles hold one row for each sensor's or floor's date at most.
    assert plan.count("REPARTITION_BY_COL") == 1
    assert not re.search(r"hashpartitioning\([^)]*timestamp", plan), plan


def test_revisions_shuffle_the_arrival_time_once_a_row(spark, sf001):
    plan = _plan(jobs.best_bin_revisions(spark, sf001))
    assert re.findall(r"functions=\[(partial_max\w*)\(", plan) == ["partial_max"]
    assert "partial_max_by" not in plan, plan
