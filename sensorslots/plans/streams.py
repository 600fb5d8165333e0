"""Runnable streaming and incremental jobs over a folder of Parquet tables.

Streams read the table's files from the folder as they appear (here: the
files already present); incremental jobs apply load batches in ascending
order in a few steps.  State and outputs go under ``root``, a fresh folder
under the checkpoint root when none is given; passing the same ``root``
again resumes a stopped run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorslots.session import fresh_location
from sensorslots.sources import read_table
from sensorslots.streaming.incremental import IncrementalBestBins, ReadingHistory
from sensorslots.streaming.jobs import (
    DedupeStream,
    HourlyNoiseProfileStream,
    LineIngestStream,
    QuietHourForecastStream,
    SensorLastSeenStream,
    SensorOutageStream,
    WatermarkedBestBinStream,
)
from sensorslots.streaming.sources import lines_stream, readings_stream


def batch_ranges(readings: DataFrame, steps: int) -> list[tuple[int, int]]:
    """About ``steps`` contiguous, ascending batch-id ranges covering every batch.

    Cut points come from approximate quantiles, so only ``steps + 1``
    numbers reach the driver whatever the number of batches.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    qs = [i / steps for i in range(1, steps)]
    row = readings.agg(
        F.min("batch_id").alias("lo"),
        F.max("batch_id").alias("hi"),
        F.percentile_approx("batch_id", qs, 1000).alias("cuts") if qs else F.array().alias("cuts"),
    ).first()
    if row["lo"] is None:
        return []
    bounds = sorted({row["lo"] - 1, *[int(c) for c in row["cuts"] or []], row["hi"]})
    return list(zip(bounds, bounds[1:]))


def _in_range(lo: int, hi: int):
    return (F.col("batch_id") > lo) & (F.col("batch_id") <= hi)


def stream_hourly_noise_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Mean sound per sensor and hour, maintained over the readings stream."""
    job = HourlyNoiseProfileStream(spark, root or fresh_location(spark, "hourly_noise_stream"))
    job.run(readings_stream(spark, data_dir, "readings.parquet*"))
    return job.result()


def stream_sensor_last_seen(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest reading time, arrival and row count per sensor over the readings stream."""
    job = SensorLastSeenStream(spark, root or fresh_location(spark, "last_seen_stream"))
    job.run(readings_stream(spark, data_dir, "readings.parquet*"))
    return job.result()


def stream_quiet_hour_forecast_per_sensor(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each sensor's quiet-hour forecast, kept current over the readings stream."""
    job = QuietHourForecastStream(spark, root or fresh_location(spark, "quiet_hour_stream"))
    job.run(readings_stream(spark, data_dir, "readings.parquet*"))
    return job.result()


def stream_dedupe_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each reading id passed once, at its first arrival."""
    job = DedupeStream(spark, root or fresh_location(spark, "dedupe_stream"))
    job.run(readings_stream(spark, data_dir, "readings.parquet*"))
    return job.result()


def stream_daily_best_bin_watermark(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-sensor daily best bins over the stream, late rows behind a 48-hour watermark dropped."""
    job = WatermarkedBestBinStream(spark, root or fresh_location(spark, "best_bin_stream"))
    job.run(readings_stream(spark, data_dir, "readings.parquet*"))
    return job.result()


def stream_line_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gateway lines ingested as a stream: valid lines as readings, bad ones quarantined."""
    job = LineIngestStream(spark, root or fresh_location(spark, "line_stream"))
    job.run(lines_stream(spark, data_dir, "reading_lines.parquet*"))
    return job.result()


def stream_sensor_outages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Silences of more than a day, reported while they last and closed when the sensor reports again."""
    job = SensorOutageStream(spark, root or fresh_location(spark, "outage_stream"))
    job.run(readings_stream(spark, data_dir, "readings.parquet*"))
    return job.result()


def merge_batches_into_history(
    spark: SparkSession, data_dir: str, root: str | None = None, steps: int = 8
) -> DataFrame:
    """Upsert the load batches, in ascending order, into a history keyed by reading id."""
    history = ReadingHistory(spark, root or fresh_location(spark, "reading_history"))
    readings = read_table(spark, data_dir, "readings")
    for lo, hi in batch_ranges(readings, steps):
        history.merge(readings.where(_in_range(lo, hi)))
    return history.current()


def incremental_daily_best_bin(
    spark: SparkSession, data_dir: str, root: str | None = None, steps: int = 8
) -> DataFrame:
    """Per-sensor daily best bins kept current as load batches arrive."""
    job = IncrementalBestBins(spark, root or fresh_location(spark, "incremental_best_bins"))
    readings = read_table(spark, data_dir, "readings")
    for lo, hi in batch_ranges(readings, steps):
        job.merge(readings.where(_in_range(lo, hi)))
    return job.table()
