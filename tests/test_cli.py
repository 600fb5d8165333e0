"""The command-line runner lists every (spark, data folder) job."""

from __future__ import annotations

from sensorslots.__main__ import available_jobs, main


def test_jobs_are_listed():
    names = available_jobs()
    assert {"quiet_hour_forecast", "daily_best_bin_per_sensor", "stream_dedupe_readings"} <= set(names)
    assert "ingest_count" not in names


def test_runs_a_job_into_a_new_folder(spark, sf001, scratch):
    target = str(scratch / "out")
    main(["best_bin_frequency", sf001, "--output", target])
    assert spark.read.parquet(target).count() > 0
