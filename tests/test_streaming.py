"""Streams and incremental jobs: restarts, replays and several micro-batches."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sensorslots.operators import bins, quality
from sensorslots.operators.lines import quarantined_lines, valid_lines, validate_lines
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
from sensorslots.streaming.sources import READINGS_SCHEMA, lines_stream, readings_stream
from sensorslots.operators.forecast import quiet_hour_forecast
from sensorslots.operators.profiles import hourly_profile


def _rows(batch_id, day, readings):
    """Readings of one load batch: (reading_id, sensor, hour, temperature, sound, received hour)."""
    out = []
    for rid, sensor, hour, t, s, arrival in readings:
        stamp = dt.datetime(2024, 10, day, hour, 7, 30) if hour is not None else None
        received = dt.datetime(2024, 10, 1, 0, 0, tzinfo=dt.timezone.utc) + dt.timedelta(hours=arrival)
        out.append((rid, sensor, stamp, t, s, batch_id, received))
    return out


BATCHES = [
    _rows(1, 1, [(1, 10, 3, 20.0, 30.0, 1), (2, 10, 4, 21.0, 35.0, 1), (3, 11, 3, 19.0, 40.0, 1), (3, 11, 3, 19.0, 40.0, 1)]),
    _rows(2, 2, [(4, 10, 3, 18.0, 31.0, 30), (2, 10, 4, 25.0, 36.0, 30), (5, 11, None, 1.0, 1.0, 30), (6, 10, 5, float("nan"), 33.0, 30)]),
    _rows(3, 5, [(7, 10, 6, 22.0, 30.0, 100), (8, 11, 7, 23.0, None, 100)]),
    # Late rows: day 1 and day 4 arrive after day 5 was seen.
    _rows(4, 1, [(9, 10, 8, 40.0, 1.0, 110), (10, 11, 9, 1.0, 2.0, 110)]),
    _rows(5, 4, [(11, 10, 10, 5.0, 50.0, 120), (1, 10, 3, 20.5, 30.0, 120)]),
]


ARROW_READINGS = pa.schema(
    [
        ("reading_id", pa.int64()),
        ("sensor_id", pa.int64()),
        ("timestamp", pa.timestamp("us")),
        ("temperature_value", pa.float64()),
        ("sound_value", pa.float64()),
        ("batch_id", pa.int64()),
        ("received_at", pa.timestamp("us", tz="UTC")),
    ]
)


def _write_batches(spark, folder, batches):
    """One Parquet file per load batch, as a gateway would deliver them.

    File streams take files in modification-time order, so each file is
    stamped one second after the previous one.
    """
    for batch in batches:
        batch_id = batch[0][5]
        columns = list(zip(*batch))
        table = pa.table(
            {f.name: pa.array(list(col), type=f.type) for f, col in zip(ARROW_READINGS, columns)},
            schema=ARROW_READINGS,
        )
        path = os.path.join(folder, f"readings-{batch_id:04d}.parquet")
        pq.write_table(table, path)
        stamp = 1_700_000_000 + batch_id
        os.utime(path, (stamp, stamp))


def _all(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], READINGS_SCHEMA)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _same(left, right):
    """Equal as multisets, NaN equal to NaN."""
    assert left.count() == right.count()
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_dedupe_passes_each_id_once_across_restarts(spark, scratch):
    landing, root = str(scratch / "in"), str(scratch / "job")
    os.makedirs(landing)
    _write_batches(spark, landing, BATCHES[:2])
    DedupeStream(spark, root).run(readings_stream(spark, landing, "readings-*", max_files_per_trigger=1))
    _write_batches(spark, landing, BATCHES[2:])
    job = DedupeStream(spark, root)
    job.run(readings_stream(spark, landing, "readings-*", max_files_per_trigger=1))
    job.run(readings_stream(spark, landing, "readings-*", max_files_per_trigger=1))
    _same(job.result(), quality.first_version(_all(spark)))


def test_running_profiles_do_not_double_count(spark, scratch):
    landing, root, seen_root = str(scratch / "in"), str(scratch / "p"), str(scratch / "s")
    os.makedirs(landing)
    _write_batches(spark, landing, BATCHES[:3])
    HourlyNoiseProfileStream(spark, root).run(readings_stream(spark, landing, "readings-*", 1))
    SensorLastSeenStream(spark, seen_root).run(readings_stream(spark, landing, "readings-*", 1))
    _write_batches(spark, landing, BATCHES[3:])
    profile = HourlyNoiseProfileStream(spark, root)
    profile.run(readings_stream(spark, landing, "readings-*", 1))
    last_seen = SensorLastSeenStream(spark, seen_root)
    last_seen.run(readings_stream(spark, landing, "readings-*", 1))
    assert _sorted(profile.result()) == _sorted(hourly_profile(_all(spark), by=["sensor_id"]))
    expected = _all(spark).groupBy("sensor_id").agg(
        F.max("timestamp"), F.max("received_at"), F.count(F.lit(1))
    )
    assert _sorted(last_seen.result()) == _sorted(expected)


def test_watermark_drops_late_rows_and_emits_closed_dates(spark, scratch):
    landing, root = str(scratch / "in"), str(scratch / "w")
    os.makedirs(landing)
    _write_batches(spark, landing, BATCHES)
    job = WatermarkedBestBinStream(spark, root, delay_hours=48)
    job.run(readings_stream(spark, landing, "readings-*", max_files_per_trigger=1))
    # Batch 4 sees a watermark of day 5 minus 48 h, so its day-1 rows are dropped;
    # batch 5's day-4 rows are kept.
    kept = _all(spark).where(~F.col("batch_id").isin(4))
    assert _sorted(job.result()) == _sorted(bins.daily_best_bin(kept, by=["sensor_id"]))
    emitted = {(r["sensor_id"], r["date"].day) for r in job.emitted_rows().collect()}
    assert (10, 1) in emitted and (10, 5) not in emitted
    # One micro-batch holding every load batch gives the same answer.
    single = WatermarkedBestBinStream(spark, str(scratch / "w1"), delay_hours=48)
    single.run(readings_stream(spark, landing, "readings-*"))
    assert _sorted(single.result()) == _sorted(job.result())


def test_history_merge_is_idempotent_and_resumable(spark, scratch):
    root = str(scratch / "history")
    rows = _all(spark)
    ReadingHistory(spark, root).merge(rows.where("batch_id <= 2"))
    history = ReadingHistory(spark, root)
    assert history.merge(rows.where("batch_id <= 2")) is False
    history.merge(rows)
    assert history.merge(rows) is False
    _same(history.current(), quality.dedupe_readings(rows))


def test_incremental_best_bins_match_full_computation(spark, scratch):
    root = str(scratch / "inc")
    rows = _all(spark)
    job = IncrementalBestBins(spark, root)
    for batch_id in range(1, 6):
        job.merge(rows.where(F.col("batch_id") == batch_id))
    assert job.merge(rows) is False
    assert _sorted(job.table()) == _sorted(bins.daily_best_bin(rows, by=["sensor_id"]))


def test_line_ingest_exactly_once(spark, scratch, sf001):
    landing, root = str(scratch / "lines"), str(scratch / "ingest")
    lines = spark.read.parquet(os.path.join(sf001, "reading_lines.parquet"))
    stored = pq.read_table(os.path.join(sf001, "reading_lines.parquet"))
    half = stored.num_rows // 2
    os.makedirs(landing)
    pq.write_table(stored.slice(0, half), os.path.join(landing, "reading_lines-a.parquet"))
    LineIngestStream(spark, root).run(lines_stream(spark, landing, "reading_lines-*"))
    pq.write_table(stored.slice(half), os.path.join(landing, "reading_lines-b.parquet"))
    job = LineIngestStream(spark, root)
    job.run(lines_stream(spark, landing, "reading_lines-*"))
    job.run(lines_stream(spark, landing, "reading_lines-*"))
    got = job.result()
    assert got.count() == got.select("line_id").distinct().count()
    assert got.count() + job.quarantined().count() == lines.count()
    checked = validate_lines(lines)
    expected = valid_lines(checked).select("line_id", "sensor_code", "timestamp", "temperature_value", "sound_value")
    _same(got, expected)
    _same(job.quarantined(), quarantined_lines(checked))


def test_dedupe_handles_a_new_id_arriving_at_the_previous_batch_instant(spark, scratch):
    landing = str(scratch / "in")
    os.makedirs(landing)
    # Batch 1 ends at hour 5; batch 2 brings id 2 at that same instant and id 1 again.
    first = _rows(1, 1, [(1, 10, 3, 1.0, 2.0, 5)])
    second = _rows(2, 1, [(2, 10, 4, 1.0, 2.0, 5), (1, 10, 3, 9.0, 9.0, 6)])
    _write_batches(spark, landing, [first, second])
    job = DedupeStream(spark, str(scratch / "d"))
    job.run(readings_stream(spark, landing, "readings-*", max_files_per_trigger=1))
    got = {r["reading_id"]: r["temperature_value"] for r in job.result().collect()}
    assert got == {1: 1.0, 2: 1.0}


def test_replayed_micro_batch_is_not_written_twice(spark, scratch):
    landing = str(scratch / "in")
    os.makedirs(landing)
    _write_batches(spark, landing, BATCHES[:2])
    root = str(scratch / "p")
    profile = HourlyNoiseProfileStream(spark, root)
    dedupe = DedupeStream(spark, str(scratch / "d"))
    profile.run(readings_stream(spark, landing, "readings-*", 1))
    dedupe.run(readings_stream(spark, landing, "readings-*", 1))
    # A new checkpoint replays every micro-batch against outputs that are already committed.
    profile.checkpoint = str(scratch / "p-replay")
    dedupe.checkpoint = str(scratch / "d-replay")
    profile.run(readings_stream(spark, landing, "readings-*", 1))
    dedupe.run(readings_stream(spark, landing, "readings-*", 1))
    rows = spark.createDataFrame([r for b in BATCHES[:2] for r in b], READINGS_SCHEMA)
    assert _sorted(profile.result()) == _sorted(hourly_profile(rows, by=["sensor_id"]))
    _same(dedupe.result(), quality.first_version(rows))


def test_batch_ranges_cover_every_batch_once_in_order(spark):
    from sensorslots.plans.streams import batch_ranges

    rows = _all(spark)
    ranges = batch_ranges(rows, 3)
    assert all(lo < hi for lo, hi in ranges)
    assert all(a[1] == b[0] for a, b in zip(ranges, ranges[1:]))
    ids = [r["batch_id"] for r in rows.select("batch_id").distinct().collect()]
    for batch_id in ids:
        assert sum(lo < batch_id <= hi for lo, hi in ranges) == 1
    assert batch_ranges(rows.where("batch_id < 0"), 3) == []


def test_streams_read_a_table_stored_as_part_files(spark, sf001, scratch):
    folder = str(scratch / "tables")
    rows = spark.read.parquet(f"{sf001}/readings.parquet")
    rows.repartition(4).write.parquet(f"{folder}/readings.parquet")
    from sensorslots.plans import streams

    _same(streams.stream_sensor_last_seen(spark, folder), streams.stream_sensor_last_seen(spark, sf001))


def test_late_and_superseded_batches(spark, scratch):
    rows = _all(spark)
    ids = sorted(r["batch_id"] for r in rows.select("batch_id").distinct().collect())
    late = ids[1]
    history = ReadingHistory(spark, str(scratch / "h"))
    bins = IncrementalBestBins(spark, str(scratch / "i"))
    for job in (history, bins):
        job.merge(rows.where(F.col("batch_id") != late))
        assert job.merge(rows.where(F.col("batch_id") == late))
    _same(history.current(), quality.dedupe_readings(rows))
    whole = IncrementalBestBins(spark, str(scratch / "w"))
    whole.merge(rows)
    _same(bins.table(), whole.table())
    assert not any(history.merge(rows.where(F.col("batch_id") == b)) for b in ids)


def test_quiet_hour_forecast_follows_the_stream(spark, scratch):
    landing, root = str(scratch / "in"), str(scratch / "q")
    os.makedirs(landing)
    _write_batches(spark, landing, BATCHES[:3])
    job = QuietHourForecastStream(spark, root)
    job.run(readings_stream(spark, landing, "readings-*", 1))
    # Sensor 10 spans days 1 to 5 and is quietest at 3 and 6 o'clock: (30 + 31) / 2 against 30.
    slots = [r["timestamp"] for r in job.result().where("sensor_id = 10").orderBy("timestamp").collect()]
    assert slots == [dt.datetime(2024, 10, day, 6) for day in (6, 7, 8, 9)]
    _write_batches(spark, landing, BATCHES[3:])
    job = QuietHourForecastStream(spark, root)
    job.run(readings_stream(spark, landing, "readings-*", 1))
    assert _sorted(job.result()) == _sorted(quiet_hour_forecast(_all(spark), ["sensor_id"]))
    job.checkpoint = str(scratch / "q-replay")
    job.run(readings_stream(spark, landing, "readings-*", 1))
    assert _sorted(job.result()) == _sorted(quiet_hour_forecast(_all(spark), ["sensor_id"]))


def test_a_load_batch_spread_over_micro_batches_keeps_its_rows(spark, scratch):
    landing = str(scratch / "in")
    os.makedirs(landing)
    # The second file belongs to the first one's load batch and is four days older.
    _write_batches(spark, landing, [_rows(1, 9, [(1, 10, 3, 20.0, 30.0, 1)])])
    os.rename(f"{landing}/readings-0001.parquet", f"{landing}/readings-0000.parquet")
    os.utime(f"{landing}/readings-0000.parquet", (1_600_000_000, 1_600_000_000))
    _write_batches(spark, landing, [_rows(1, 5, [(2, 10, 4, 20.0, 30.0, 1)]), _rows(2, 5, [(3, 10, 5, 20.0, 99.0, 2)])])
    job = WatermarkedBestBinStream(spark, str(scratch / "w"), delay_hours=48)
    job.run(readings_stream(spark, landing, "readings-*", 1))
    assert _sorted(job.result()) == [(10, dt.date(2024, 10, 5), 16), (10, dt.date(2024, 10, 9), 12)]
    assert _sorted(job.emitted_rows()) == [(10, dt.date(2024, 10, 5), 16)]


def _arrivals(batch_id, *arrivals):
    """One reading for each (sensor, hour of arrival)."""
    return [row for sensor, hour in arrivals for row in _rows(batch_id, 1, [(hour * 100 + sensor, sensor, 3, 1.0, 1.0, hour)])]


def test_outages_are_reported_while_they_last_and_once_across_restarts(spark, scratch):
    landing, root = str(scratch / "in"), str(scratch / "o")
    os.makedirs(landing)
    start = dt.datetime(2024, 10, 1)

    def run_with(*batches):
        _write_batches(spark, landing, batches)
        job = SensorOutageStream(spark, root)
        job.run(readings_stream(spark, landing, "readings-*", 1))
        hours = lambda t: t and (t - start).total_seconds() / 3600
        return [sorted((r[0], hours(r[1]), hours(r[2]) or 0) for r in df.collect()) for df in (job.result(), job.reports())]

    # Sensor 1 is silent for exactly a day, which is none; sensor 2 has been silent for 25 hours at the end.
    found, reports = run_with(_arrivals(1, (1, 0), (2, 0), (1, 0), (3, 1)), _arrivals(2, (1, 24), (3, 24), (3, 25)))
    assert found == reports == [(2, 0, 0)]
    # Running again without new arrivals repeats nothing.
    assert run_with()[1] == [(2, 0, 0)]
    # Sensor 2 reports again, and has a second silence inside one micro-batch; sensor 1 stays silent.
    found, reports = run_with(_arrivals(3, (3, 48), (2, 30), (2, 60), (3, 60)))
    assert found == [(1, 24, 0), (2, 0, 30), (2, 30, 60)]
    assert reports == [(1, 24, 0), (2, 0, 0), (2, 0, 30), (2, 30, 60)]
    assert run_with()[1] == reports


def test_a_stopped_merge_can_run_again(spark, scratch):
    rows = _all(spark)
    for job in (ReadingHistory(spark, str(scratch / "h")), IncrementalBestBins(spark, str(scratch / "i"))):
        job.merge(rows.where("batch_id <= 2"))
        # The next merge stops before it notes its batches, then runs again with one more.
        noted = job.merged_batches().collect()
        job.merge(rows.where("batch_id <= 4"))
        job.merged_batches = lambda noted=noted: spark.createDataFrame(noted, "batch_id long")
        assert job.merge(rows)
        if isinstance(job, ReadingHistory):
            _same(job.current(), quality.dedupe_readings(rows))
        else:
            assert _sorted(job.table()) == _sorted(bins.daily_best_bin(rows, by=["sensor_id"]))
