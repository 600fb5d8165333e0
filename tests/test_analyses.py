"""Hand-worked and brute-force results of the per-sensor analyses."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorslots.operators import bins, learned, neighbours, noise, quality, registry, series, transitions
from sensorslots.operators.lines import inspect_line
from sensorslots.plans import jobs
from sensorslots.streaming.sources import READINGS_SCHEMA
from tests.readings_builder import sensor_readings, ts

UTC = dt.timezone.utc
SENSORS = "sensor_id BIGINT, sensor_code STRING, site STRING, floor INT, installed_at TIMESTAMP_NTZ, retired_at TIMESTAMP_NTZ"


def test_gaps_are_filled_on_a_straight_line(spark):
    rows = [(1, "2024-12-31 23:50", 10.0, None), (1, "2024-12-31 23:58", 20.0, None), (1, "2025-01-01 00:15", None, 40.0), (1, "2025-01-01 00:50", 30.0, 60.0), (2, "2025-01-01 00:00", None, 1.0)]
    got = [tuple(r)[1:] for r in series.regular_series(sensor_readings(spark, rows)).where("sensor_id = 1").orderBy("slot_start").collect()]
    assert got == [
        (ts("2024-12-31 23:45"), 2, 15.0, None),
        (ts("2025-01-01 00:00"), 0, 18.75, None),
        (ts("2025-01-01 00:15"), 1, 22.5, 40.0),
        (ts("2025-01-01 00:30"), 0, 26.25, 50.0),
        (ts("2025-01-01 00:45"), 1, 30.0, 60.0),
    ]


def test_an_hour_apart_is_one_episode_and_a_microsecond_more_is_two(spark):
    quiet = [(1, f"2024-10-{d:02d} {h:02d}:10", 1.0, 30.0) for d in range(1, 29) for h in (22, 23, 0, 1)]
    loud = [(1, "2024-10-05 23:30", 1.0, 90.0), (1, "2024-10-06 00:30", 1.0, 95.0), (1, "2024-10-06 00:30", 1.0, 95.0), (1, "2024-10-06 01:30:00.000001", 1.0, 80.0)]
    got = noise.noise_episodes(sensor_readings(spark, quiet + loud)).orderBy("started_at").collect()
    assert [tuple(r)[1:] for r in got] == [
        (ts("2024-10-05 23:30"), ts("2024-10-06 00:30"), 3, 95.0),
        (ts("2024-10-06 01:30:00.000001"), ts("2024-10-06 01:30:00.000001"), 1, 80.0),
    ]


def test_the_best_split_of_a_noise_level(spark):
    rows = [(1, f"2024-10-0{d} 10:00", None, x) for d, x in ((1, 10.0), (2, 10.0), (3, 30.0), (4, 30.0))]
    rows += [(2, "2024-10-01 10:00", None, 1.0), (2, "2024-10-01 11:00", None, 2.0), (3, "2024-10-01 10:00", None, 5.0), (3, "2024-10-02 10:00", None, 5.0)]
    assert [tuple(r) for r in noise.noise_level_shift(sensor_readings(spark, rows)).collect()] == [(1, dt.date(2024, 10, 3), 10.0, 30.0, 1.0)]


def _daily(spark, days):
    return spark.createDataFrame([(s, dt.date(2024, 10, d), b) for s, d, b in days], f"sensor_id long, date date, {bins.BEST_BIN} int")


def test_look_backs_are_replayed_day_by_day(spark):
    # 5 leads to 7 twice, then to 9 twice: remembering one visit adapts sooner than remembering all.
    days = _daily(spark, [(1, i + 1, b) for i, b in enumerate([5, 7, 5, 7, 5, 9, 5, 9, 5, 9])])
    ages = spark.createDataFrame([(2,), (9,), (0,), (None,), (2,)], "data_age_influence int")
    got = {r.data_age_influence: (r.trials, r.hits, r.chosen) for r in transitions.tune_look_back(days, ages).collect()}
    assert got == {2: (9, 5, True), 9: (9, 3, False)}
    assert transitions.tune_look_back(days, ages.where("data_age_influence = 0")).count() == 0


def test_long_run_shares_are_where_an_endless_chain_settles(spark):
    rng = random.Random(2)
    days = [d for d in range(1, 31) if d not in (7, 8, 20)]
    best = {d: rng.choice([3, 3, 40, 95]) for d in days}
    got = {r.bin: r for r in transitions.long_run_shares(_daily(spark, [(1, d, b) for d, b in best.items()] + [(2, 4, 6)])).where("sensor_id = 1").collect()}
    labels = sorted(set(best.values()))
    observed = {b: sum(v == b for v in best.values()) / len(best) for b in labels}
    chance = np.zeros((3, 3))
    for d, b in best.items():
        after = [float(best.get(d + 1) == x) if d + 1 in best else observed[x] for x in labels]
        chance[labels.index(b)] += np.array(after) / sum(v == b for v in best.values())
    shares = np.linalg.matrix_power(chance, 500)[0]
    assert np.allclose([got[b].long_run_share for b in labels], shares) and np.allclose([got[b].observed_share for b in labels], list(observed.values()))


def _arrivals(spark, rows):
    at = dt.datetime(2024, 10, 1, tzinfo=UTC)
    return spark.createDataFrame([(i, s, ts(t), a, b, batch, at + dt.timedelta(hours=h)) for i, s, t, a, b, batch, h in rows], READINGS_SCHEMA)


def test_revisions_follow_each_batch(spark):
    rng = random.Random(4)
    rows = []
    for batch in range(2024100100, 2024100112):
        for _ in range(6):
            stamp = f"2024-10-0{rng.choice([1, 2])} 0{rng.choice([3, 4])}:{rng.choice(['05', '20'])}"
            rows.append((rng.randrange(25), rng.choice([1, 2]), rng.choice([stamp, stamp, None]), float(rng.randrange(9)), rng.choice([1.0, 5.0, None, float("nan")]), batch, batch % 100))
    kept = {(r[0], r[5]): r for r in rows}  # one version of an id in each batch, some of them twice
    rows = list(kept.values()) + list(kept.values())[:9]
    table = _arrivals(spark, rows)
    want, known = [], {}
    for batch in sorted({r[5] for r in rows}):
        now = {tuple(r)[:2]: r[2] for r in bins.daily_best_bin(quality.dedupe_readings(table.where(F.col("batch_id") <= batch)), ["sensor_id"]).collect()}
        for key in known.keys() | now.keys():
            if known.get(key) != now.get(key):
                want.append((*key, batch, known.get(key), now.get(key), batch // 100 > int(key[1].strftime("%Y%m%d"))))
        known = now
    got = [tuple(r) for r in transitions.best_bin_revisions(table).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want)) and any(r[4] is None for r in got)


def test_revisions_of_odd_rows(spark):
    at = "2024-10-01 03:05"
    rows = [(1, 1, at, 5.0, 1.0, 2024100100, 3), (1, 1, at, 5.0, 1.0, 2024100101, 3), (1, 1, None, 5.0, 1.0, 2024100102, 4)]
    rows += [(2, 2, at, 5.0, 1.0, 2024100100, 3), (2, 2, at, 5.0, None, 2024100100, 5), (2, 2, at, 6.0, 1.0, 2024100101, 4)]
    table = _arrivals(spark, rows)
    # Rows without an arrival time are never the latest; rows without a reading id are versions of one reading.
    table = table.union(table.where("reading_id = 2").withColumn("received_at", F.lit(None).cast("timestamp")).withColumn("reading_id", F.lit(3)))
    table = table.union(table.where("batch_id = 2024100101 and reading_id = 1").withColumn("reading_id", F.lit(None)).withColumn("sensor_id", F.lit(4)))
    got = sorted((r.sensor_id, r.batch_id, r.old_bin, r.new_bin) for r in transitions.best_bin_revisions(table).collect())
    assert got == [(1, 2024100100, None, 12), (1, 2024100102, 12, None), (4, 2024100101, None, 12)]
    assert transitions.best_bin_revisions(table.limit(0)).count() == 0


def test_latest_neighbour_on_the_same_floor(spark):
    sensors = spark.createDataFrame([(s, "c", site, floor, ts("2020-01-01"), None) for s, site, floor in ((1, "Hall ", 1), (2, "hall", 1), (3, "HALL", 1), (4, "hall", 2), (5, "hall", None))], SENSORS)
    rng = random.Random(6)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, 4, 5, 9]), rng.choice([None, *[f"2024-10-0{d} 10:0{m}" for d in (1, 2, 5) for m in range(5)]]), 1.0, float(i), 1, rng.randrange(3)) for i in range(70)]
    rows += rows[:5]
    place = {1: 1, 2: 1, 3: 1, 4: 2}
    want = []
    for r in rows:
        near = [o for o in rows if r[2] and o[2] and o[2] < r[2] and o[1] != r[1] and r[1] in place and place.get(o[1]) == place[r[1]]]
        best = max(near, key=lambda o: (o[2], o[6], o[0]), default=None)
        want.append((r[0], best and best[0]))
    got = neighbours.latest_neighbour_reading(_arrivals(spark, rows), sensors).select("reading_id", "neighbour_reading_id").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_neighbours_of_odd_rows(spark):
    # Sensor 2 is listed on two floors, sensor 3 has no site, sensor 9 is in no list.
    places = [(1, "hall", 1), (2, "hall", 1), (2, "hall", 2), (3, None, 1), (4, "hall", 2)]
    sensors = spark.createDataFrame([(s, "c", site, floor, ts("2020-01-01"), None) for s, site, floor in places], SENSORS)
    at, later, next_day = "2024-10-01 10:00", "2024-10-01 11:00", "2024-10-03 09:00"
    rows = [(1, 1, at, None, 1.0, 1, 5), (2, 1, at, None, 1.0, 1, 5), (3, 2, at, None, 1.0, 1, 5), (4, 1, later, None, 1.0, 1, 0), (5, 2, next_day, None, 1.0, 1, 0)]
    rows += [(6, 3, later, None, 1.0, 1, 0), (7, 9, later, None, 1.0, 1, 0), (8, 1, None, None, 1.0, 1, 0), (9, 4, next_day, None, 1.0, 1, 0), (9, 4, next_day, None, 1.0, 1, 0)]
    table = _arrivals(spark, rows)
    got = sorted((r.reading_id, r.neighbour_reading_id or 0) for r in neighbours.latest_neighbour_reading(table, sensors).collect())
    assert got == [(1, 0), (2, 0), (3, 0), (3, 0), (4, 3), (5, 0), (5, 4), (6, 0), (7, 0), (8, 0), (9, 3), (9, 3)]
    assert neighbours.latest_neighbour_reading(table.limit(0), sensors).count() == 0
    assert neighbours.latest_neighbour_reading(table, sensors.limit(0)).where("neighbour_reading_id is null").count() == len(rows)


def test_calibration_counts_shared_quarter_hours_alike(spark):
    sensors = spark.createDataFrame([(1, "WS-1", "a", 1, ts("2024-01-01"), None), (2, "WS-2", "a", 1, ts("2024-01-01"), None)], SENSORS)
    current = sensor_readings(spark, [(1, "2024-10-01 10:00", 10.0, 40.0), (1, "2024-10-01 10:14", 20.0, None), (1, "2024-10-01 11:00", 5.0, float("nan")), (2, "2024-10-01 10:00", 1.0, 1.0)])
    legacy = spark.createDataFrame(
        [(ts("2024-10-01 10:05"), 16.0, 41.0, " ws-1\t"), (ts("2024-10-01 10:06"), 18.0, 43.0, "WS-1"), (ts("2024-10-01 11:01"), 4.0, 9.0, "WS-1"), (ts("2024-10-01 12:00"), 4.0, 9.0, "WS-2")],
        "timestamp TIMESTAMP_NTZ, temperature DOUBLE, sound_volume DOUBLE, sensor_code STRING",
    )
    assert [tuple(r) for r in registry.legacy_calibration(legacy, current, sensors).collect()] == [(1, 2, 0.5, 1, 2.0)]


def test_the_last_week_changes_no_noise_forecast(spark, sf01, scratch):
    readings = spark.read.parquet(f"{sf01}/readings.parquet")
    first = readings.agg(F.max("timestamp")).first()[0].date() - dt.timedelta(days=6)
    louder = readings.withColumn("sound_value", F.when(F.to_date("timestamp") >= F.lit(first), F.col("sound_value") * 3).otherwise(F.col("sound_value")))
    found = []
    for name, rows in (("a", readings), ("b", louder)):
        learned.fit_noise_model(rows, first, str(scratch / name))
        hours = learned.hourly_noise(rows).where(F.col("date") >= F.lit(first))
        forecast = learned.forecast_noise(spark, str(scratch / name), hours).persist()
        found.append({tuple(r)[:3]: r.predicted_noise for r in forecast.select("sensor_id", "date", "hour", "predicted_noise").collect()})
        if name == "a":
            errors = learned.forecast_errors(forecast).first()
            assert errors.hours == len(found[0]) > 1000 and errors.model_error < 0.8 * errors.hourly_mean_error
    assert found[0].keys() == found[1].keys() and all(abs(v - found[1][k]) < 1e-9 for k, v in found[0].items())


def test_new_sensors_and_short_histories_get_a_forecast(spark, scratch):
    rows = sensor_readings(spark, [(1, "2024-10-01 10:00", None, 50.0), (1, "2024-10-01 11:00", None, 60.0)])
    learned.fit_noise_model(rows, dt.date(2024, 10, 2), str(scratch / "m"))
    hours = learned.hourly_noise(sensor_readings(spark, [(7, "2024-10-02 10:00", None, 1.0), (1, "2024-10-02 23:00", None, 1.0)]))
    assert {r.sensor_id: r.predicted_noise for r in learned.forecast_noise(spark, str(scratch / "m"), hours).collect()} == {7: 50.0, 1: 55.0}
    learned.fit_noise_model(rows.limit(0), dt.date(2024, 10, 2), str(scratch / "n"))
    assert learned.forecast_noise(spark, str(scratch / "n"), hours).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_window_plan_reads_each_source_once(spark, request, scratch, folder):
    data_dir = request.getfixturevalue(folder)
    plan = jobs.window_plan_from_all_sources(spark, data_dir, quarantine_path=str(scratch / "bad"))
    sensors = spark.read.parquet(os.path.join(data_dir, "sensors.parquet")).collect()
    codes: dict[str, list] = {}
    for s in sensors:
        codes.setdefault(s.sensor_code, []).append(s)
    by_id = {s.sensor_id: [s] for s in sensors}
    rows = []

    def add(source, records, stamp, sound):
        for s in records:
            if stamp and stamp >= s.installed_at and (s.retired_at is None or stamp < s.retired_at):
                rows.append((s.sensor_id, source, stamp, None if sound is None or sound != sound else sound))

    for r in quality.dedupe_readings(spark.read.parquet(os.path.join(data_dir, "readings.parquet"))).collect():
        add(0, by_id.get(r.sensor_id, []), r.timestamp, r.sound_value)
    for r in spark.read.parquet(os.path.join(data_dir, "legacy_readings.parquet")).collect():
        add(1, codes.get((r.sensor_code or "").strip().upper(), []), r.timestamp, r.sound_volume)
    lines = {(r.source_file, r.line_no, r.payload) for r in spark.read.parquet(os.path.join(data_dir, "reading_lines.parquet")).collect()}
    bad = {(r.source_file, r.line_no) for r in spark.read.parquet(str(scratch / "bad")).collect()}
    for file, number, payload in lines:
        if (file, number) not in bad:
            assert inspect_line(payload.removeprefix("﻿"))["shape"] == "object"
            line = json.loads(payload.removeprefix("﻿"))
            sound = line.get("sound_value")
            add(2, codes.get(line["sensor"].strip().upper(), []), ts(line["ts"]), None if sound is None else float(sound))
    want = {}
    for sensor in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == sensor]
        hours: dict[int, list] = {}
        for r in own:
            if r[3] is not None:
                hours.setdefault(r[2].hour, []).append(r[3])
        if hours:
            best = min(hours, key=lambda h: (sum(hours[h]) / len(hours[h]), h))
            day = max(r[2] for r in own).date() + dt.timedelta(days=1)
            want[sensor] = (*[sum(r[1] == k for r in own) for k in range(3)], dt.datetime.combine(day, dt.time(best)))
    assert {r[0]: tuple(r)[1:] for r in plan.collect()} == want
