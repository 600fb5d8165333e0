"""Registry, quality, transition and settings operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from sensorslots.operators import bins, quality, registry, settings, transitions
from tests.readings_builder import ts

READINGS = "reading_id BIGINT, sensor_id BIGINT, timestamp TIMESTAMP_NTZ, temperature_value DOUBLE, sound_value DOUBLE, batch_id BIGINT, received_at TIMESTAMP"
SENSORS = "sensor_id BIGINT, sensor_code STRING, site STRING, room STRING, floor INT, installed_at TIMESTAMP_NTZ, retired_at TIMESTAMP_NTZ"
UTC = dt.timezone.utc


def _sensors(spark):
    # A device re-registered on 2024-06-01 keeps its code under a new id.
    return spark.createDataFrame(
        [
            (1, "WS-0000001", "Birch Hall ", "Lab 1", 2, ts("2024-01-01 00:00"), ts("2024-06-01 00:00")),
            (2, "WS-0000001", "birch hall", "Lab 1", 2, ts("2024-06-01 00:00"), None),
            (3, "WS-0000003", "North Annex", "Room 9", None, ts("2024-03-01 00:00"), None),
        ],
        SENSORS,
    )


def _reading(rid, sensor, stamp, t, s, batch, received):
    return (rid, sensor, ts(stamp), t, s, batch, dt.datetime.fromisoformat(received).replace(tzinfo=UTC))


def test_resolve_codes_by_time_and_typed_spelling(spark):
    legacy = spark.createDataFrame(
        [
            (ts("2024-05-31 23:59"), 1.0, 2.0, " ws-0000001\t"),
            (ts("2024-06-01 00:00"), 1.0, 2.0, "WS-0000001"),
            (ts("2024-06-01 00:00"), 1.0, 2.0, "WS-0000001"),
            (ts("2023-12-31 00:00"), 1.0, 2.0, "WS-0000001"),
            (ts("2024-04-01 00:00"), 1.0, 2.0, "WS-9999999"),
            (ts("2024-04-01 00:00"), 1.0, 2.0, None),
            (ts("2024-04-01 00:00"), 1.0, 2.0, " ws-0000003"),
        ],
        "timestamp TIMESTAMP_NTZ, temperature DOUBLE, sound_volume DOUBLE, sensor_code STRING",
    )
    got = [r["sensor_id"] for r in registry.resolve_legacy_sensor_codes(legacy, _sensors(spark)).orderBy("timestamp", "sensor_code").collect()]
    assert sorted(got, key=lambda v: (v is None, v)) == sorted([1, 2, 2, None, None, None, 3], key=lambda v: (v is None, v))


def test_out_of_service_reasons(spark):
    rows = spark.createDataFrame(
        [
            _reading(1, 1, "2023-12-31 23:00", 1.0, 1.0, 1, "2024-01-01 00:00"),
            _reading(2, 1, "2024-06-01 00:00", 1.0, 1.0, 1, "2024-06-01 00:00"),
            _reading(3, 2, "2024-06-01 00:00", 1.0, 1.0, 1, "2024-06-01 00:00"),
            _reading(4, 7, "2024-06-01 00:00", 1.0, 1.0, 1, "2024-06-01 00:00"),
            _reading(5, 7, None, 1.0, 1.0, 1, "2024-06-01 00:00"),
        ],
        READINGS,
    )
    got = {r["reading_id"]: r["reason"] for r in registry.out_of_service_readings(rows, _sensors(spark)).collect()}
    assert got == {1: "before_install", 2: "after_retire", 4: "unknown_sensor"}


def test_site_names_group_across_spelling(spark):
    rows = spark.createDataFrame(
        [
            _reading(1, 1, "2024-02-01 10:00", 1.0, 10.0, 1, "2024-02-01 11:00"),
            _reading(2, 2, "2024-07-01 10:30", 1.0, 20.0, 1, "2024-07-01 11:00"),
            _reading(3, 9, "2024-07-01 10:30", 1.0, 90.0, 1, "2024-07-01 11:00"),
        ],
        READINGS,
    )
    got = [tuple(r) for r in registry.site_hourly_noise(rows, _sensors(spark)).collect()]
    assert got == [("birch hall", 10, 15.0, 2)]


def test_latest_version_conflicts_and_lag(spark):
    rows = spark.createDataFrame(
        [
            _reading(1, 1, "2024-02-01 10:00:00", 1.0, 10.0, 2024020110, "2024-02-01 10:30"),
            _reading(1, 1, "2024-02-01 10:00:00", 1.5, 10.0, 2024020312, "2024-02-03 12:00"),
            _reading(1, 1, "2024-02-01 10:00:00", 1.5, 10.0, 2024020312, "2024-02-03 12:00"),
            _reading(2, 1, "2024-02-01 10:00:00", 1.4, 10.1, 2024020110, "2024-02-01 10:30"),
            _reading(3, 1, None, None, None, 2024020110, "2024-02-01 10:30"),
        ],
        READINGS,
    )
    current = {r["reading_id"]: r["temperature_value"] for r in quality.dedupe_readings(rows).collect()}
    assert current == {1: 1.5, 2: 1.4, 3: None}
    conflicts = quality.conflicting_readings(rows).collect()
    assert [r["reading_ids"] for r in conflicts] == [[1, 2]]
    lag = {r["batch_id"]: tuple(r)[1:] for r in quality.late_arrival_report(rows).collect()}
    assert lag[2024020110] == (3, 2, 0, 1800)
    assert lag[2024020312] == (2, 2, 2, 2 * 86400 + 2 * 3600)
    report = quality.quality_report(rows).first()
    assert (report["rows"], report["exact_repeats"], report["corrected_ids"], report["null_timestamp"]) == (5, 1, 1, 1)


def _daily(spark, rows):
    return spark.createDataFrame(
        [(s, dt.date.fromisoformat(d), b) for s, d, b in rows], "sensor_id BIGINT, date DATE, optimal_time_region_index INT"
    )


def test_transitions_break_on_missing_days(spark):
    daily = _daily(spark, [(1, "2024-01-01", 5), (1, "2024-01-02", 7), (1, "2024-01-04", 5), (1, "2024-01-05", 7), (1, "2024-01-06", 9)])
    got = {(r["from_bin"], r["to_bin"]): (r["transitions"], r["probability"]) for r in transitions.transition_matrix(daily, ["sensor_id"]).collect()}
    assert got == {(5, 7): (2, 1.0), (7, 9): (1, 1.0)}


def test_next_day_uses_recent_window_and_falls_back_to_last_bin(spark):
    daily = _daily(
        spark,
        [(1, "2024-01-01", 3), (1, "2024-01-02", 8), (1, "2024-01-20", 3), (1, "2024-01-21", 4), (1, "2024-01-22", 3),
         (2, "2024-01-01", 6)],
    )
    got = {r["sensor_id"]: (r["next_date"], r["last_bin"], r["predicted_bin"], r["support"]) for r in transitions.next_day_best_bin(daily, ["sensor_id"], 10).collect()}
    assert got[1] == (dt.date(2024, 1, 23), 3, 4, 1)
    assert got[2] == (dt.date(2024, 1, 2), 6, 6, 0)


def test_horizon_follows_successors_and_repeats_dead_ends(spark):
    daily = _daily(spark, [(1, "2024-01-01", 1), (1, "2024-01-02", 2), (1, "2024-01-03", 1), (1, "2024-01-04", 3), (1, "2024-01-05", 2)])
    got = [r["bin"] for r in transitions.best_bin_horizon(daily, ["sensor_id"], 4).orderBy("step").collect()]
    # successor(1) ties between 2 and 3 -> 2; successor(2) = 1; from 2: 1, 2, 1, 2
    assert got == [1, 2, 1, 2]


def test_settings_checks_in_order(spark):
    rows = spark.createDataFrame(
        [
            (1, " Markovian ", 900, 10, None),
            (2, "markovian", 0, 10, None),
            (3, "arima", -5, 10, 99),
            (4, None, 900, 10, None),
            (5, "MEAN", None, None, 99),
            (6, "markovian", 1000, 3, 3),
        ],
        "setting_id BIGINT, predictor_type STRING, bin_seconds INT, data_age_influence INT, sensor_id BIGINT",
    )
    got = {r["setting_id"]: (r["predictor"], r["valid"], r["problem"]) for r in settings.validate_run_settings(rows, _sensors(spark)).collect()}
    assert got == {
        1: ("markovian", True, None),
        2: ("markovian", False, "bad_bin_seconds"),
        3: ("arima", False, "unknown_predictor"),
        4: (None, False, "unknown_predictor"),
        5: ("mean", False, "unknown_sensor"),
        6: ("markovian", True, None),
    }


def test_daily_best_bin_by_setting_uses_each_width(spark):
    rows = spark.createDataFrame(
        [
            _reading(1, 3, "2024-04-01 23:50:00", 5.0, 0.0, 1, "2024-04-02 00:00"),
            _reading(2, 3, "2024-04-01 00:10:00", 4.0, 0.0, 1, "2024-04-02 00:00"),
            _reading(3, 1, "2024-04-01 00:20:00", 4.0, 0.0, 1, "2024-04-02 00:00"),
        ],
        READINGS,
    )
    runs = spark.createDataFrame(
        [(10, "markovian", 1000, 3, 3), (11, "markovian", 43200, 3, None)],
        "setting_id BIGINT, predictor_type STRING, bin_seconds INT, data_age_influence INT, sensor_id BIGINT",
    )
    got = {r["setting_id"]: r["optimal_time_region_index"] for r in settings.daily_best_bin_by_setting(runs, _sensors(spark), rows).collect()}
    # Sensor 3 alone at 1000 s: 23:50 -> bin 85 scores 25 against bin 0's 16.
    # All sensors at 12 h: morning bin 0 scores 32 against evening bin 1's 25.
    assert got == {10: 85, 11: 0}
    assert bins.daily_best_bin(rows, ["sensor_id"], 1000).count() == 2


def test_short_last_window_ends_at_midnight(spark):
    from tests.readings_builder import sensor_readings

    rows = sensor_readings(spark, [(1, "2024-04-01 23:59:00", 5.0, 0.0), (1, "2024-04-02 00:10:00", 1.0, 0.0)])
    got = {r["date"].day: (r["window_start"], r["window_end"]) for r in bins.daily_best_window(rows, ["sensor_id"], 1000).collect()}
    assert got[1] == (ts("2024-04-01 23:53:20"), ts("2024-04-02 00:00:00"))
    assert got[2] == (ts("2024-04-02 00:00:00"), ts("2024-04-02 00:16:40"))
