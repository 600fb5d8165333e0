"""Quiet-hour forecast and daily best bin on small hand-built batches."""

from __future__ import annotations

import datetime as dt
import math

from sensorslots.operators import bins, forecast, profiles
from sensorslots.operators.readings import legacy_as_readings
from tests.readings_builder import readings, ts

GOLDEN = [
    ("2021-01-07 11:00:01", 43.25, 21.57),
    ("2021-01-07 11:00:08", 35.65, 25.43),
    ("2021-01-07 12:01:43", 43.24, 23.54),
    ("2021-01-08 11:03:03", 10.94, 43.53),
    ("2021-01-09 12:23:00", 11.43, 11.06),
    ("2021-01-09 12:43:00", 9.64, 19.23),
    ("2021-01-10 12:10:00", 11.94, 20.21),
]


def slots(df):
    return sorted(r["timestamp"] for r in df.collect())


def best_bins(df):
    return {r["date"].isoformat(): r["optimal_time_region_index"] for r in df.collect()}


def test_golden_forecast(spark):
    out = forecast.quiet_hour_forecast(readings(spark, GOLDEN))
    assert slots(out) == [ts("2021-01-11 12:00"), ts("2021-01-12 12:00"), ts("2021-01-13 12:00")]
    assert out.schema["timestamp"].dataType.simpleString() == "timestamp_ntz"


def test_golden_profile_and_summary(spark):
    df = readings(spark, GOLDEN)
    means = {r["hour"]: r["mean_noise"] for r in profiles.hourly_mean_noise(df).collect()}
    assert math.isclose(means[11], 30.176666666666666)
    assert math.isclose(means[12], 18.51)
    summary = profiles.batch_summary(df).first()
    assert (summary["best_hour"], summary["days_difference"]) == (12, 3)
    assert summary["last_timestamp"] == ts("2021-01-10 12:10:00")


def test_golden_bins(spark):
    df = readings(spark, GOLDEN)
    scores = {(r["date"].isoformat(), r["bin"]): round(r["score"], 4) for r in bins.bin_scores(df).collect()}
    assert scores == {
        ("2021-01-07", 44): 574.4708,
        ("2021-01-07", 48): 388.09,
        ("2021-01-08", 44): 1062.1081,
        ("2021-01-09", 49): 0.1369,
        ("2021-01-09", 50): 91.9681,
        ("2021-01-10", 48): 68.3929,
    }
    assert best_bins(bins.daily_best_bin(df)) == {
        "2021-01-07": 44,
        "2021-01-08": 44,
        "2021-01-09": 50,
        "2021-01-10": 48,
    }


def test_empty_batch_with_and_without_columns(spark):
    assert forecast.quiet_hour_forecast(readings(spark, [])).count() == 0
    no_columns = spark.createDataFrame([], "x INT").drop("x")
    out = forecast.quiet_hour_forecast(no_columns)
    assert out.count() == 0 and out.columns == ["timestamp"]
    assert profiles.batch_summary(readings(spark, [])).count() == 0
    assert profiles.quietest_hour(profiles.hourly_profile(readings(spark, []))).count() == 0


def test_demo_batch_after_renaming(spark):
    demo = spark.createDataFrame(
        [
            (ts("2020-11-20 12:32:00"), -10.24, 543.21),
            (ts("2020-11-21 12:32:00"), 1.45, 143.26),
            (ts("2020-11-22 12:32:00"), 20.0, 100.0),
        ],
        "timestamp TIMESTAMP_NTZ, temperature DOUBLE, sound_volume DOUBLE",
    )
    df = legacy_as_readings(demo, keep=())
    assert df.columns == ["timestamp", "temperature_value", "sound_value"]
    assert slots(forecast.quiet_hour_forecast(df)) == [ts("2020-11-23 12:00"), ts("2020-11-24 12:00")]
    assert set(best_bins(bins.daily_best_bin(df)).values()) == {50}


def test_one_day_has_no_forecast(spark):
    df = readings(spark, [("2021-03-01 08:00", 0.0, 2.0), ("2021-03-01 20:00", 0.0, 1.0)])
    summary = profiles.batch_summary(df).first()
    assert (summary["best_hour"], summary["days_difference"]) == (20, 0)
    assert forecast.quiet_hour_forecast(df).count() == 0
    assert forecast.future_slots_array(profiles.batch_summary(df)).first()["slots"] == []


def test_two_seconds_across_midnight(spark):
    df = readings(spark, [("2021-03-01 23:59:59", 0.0, 2.0), ("2021-03-02 00:00:01", 0.0, 1.0)])
    assert slots(forecast.quiet_hour_forecast(df)) == [ts("2021-03-03 00:00")]


def test_leap_month_end(spark):
    df = readings(spark, [("2024-02-26 06:00", 0.0, 1.0), ("2024-02-28 09:00", 0.0, 2.0)])
    assert slots(forecast.quiet_hour_forecast(df)) == [ts("2024-02-29 06:00"), ts("2024-03-01 06:00")]
    arr = forecast.future_slots_array(profiles.batch_summary(df)).first()["slots"]
    assert arr == [ts("2024-02-29 06:00"), ts("2024-03-01 06:00")]


def test_year_end_calendar_and_day_of_year_spans(spark):
    df = readings(spark, [("2020-12-30 06:00", 0.0, 1.0), ("2021-01-02 09:00", 0.0, 2.0)])
    assert slots(forecast.quiet_hour_forecast(df)) == [
        ts("2021-01-03 06:00"),
        ts("2021-01-04 06:00"),
        ts("2021-01-05 06:00"),
    ]
    span = profiles.day_span(df).first()
    assert (span["day_span"], span["day_of_year_span"]) == (3, -363)
    assert forecast.quiet_hour_forecast(df, span=profiles.SPAN_DAY_OF_YEAR).count() == 0


def test_ties_go_to_the_lowest_hour_and_bin(spark):
    df = readings(
        spark, [("2021-03-01 09:00", 0.0, 1.0), ("2021-03-01 04:00", 0.0, 1.0), ("2021-03-02 12:00", 0.0, 5.0)]
    )
    assert slots(forecast.quiet_hour_forecast(df)) == [ts("2021-03-03 04:00")]
    assert best_bins(bins.daily_best_bin(df)) == {"2021-03-01": 16, "2021-03-02": 48}


def test_nulls_and_nan(spark):
    df = readings(
        spark,
        [("2021-03-01 03:00", 9.0, None), ("2021-03-02 05:00", 1.0, 2.0), (None, 0.0, 0.0), ("2021-03-02 07:00", 1.0, float("nan"))],
    )
    assert slots(forecast.quiet_hour_forecast(df)) == [ts("2021-03-03 05:00")]
    assert best_bins(bins.daily_best_bin(df)) == {"2021-03-02": 20}
    nan_temp = readings(spark, [("2021-03-02 05:00", float("nan"), 2.0), ("2021-03-02 06:00", 4.0, 2.0)])
    assert profiles.max_temperature(nan_temp).first()["max_temperature"] == 4.0


def test_bin_edges_sum_not_mean(spark):
    df = readings(
        spark,
        [
            ("2021-03-01 00:00:00", 3.0, 0.0),
            ("2021-03-01 00:14:59.999999", 0.0, 3.0),
            ("2021-03-01 00:15:00", 4.0, 0.0),
            ("2021-03-01 23:59:59", 1.0, 0.0),
        ],
    )
    scores = {r["bin"]: r["score"] for r in bins.bin_scores(df).collect()}
    assert scores == {0: 18.0, 1: 16.0, 95: 1.0}
    assert best_bins(bins.daily_best_bin(df)) == {"2021-03-01": 0}


def test_short_last_bin_and_bad_widths(spark):
    df = readings(spark, [("2021-03-01 23:59:59", 2.0, 0.0), ("2021-03-01 00:00:00", 1.0, 0.0)])
    scores = {r["bin"]: r["score"] for r in bins.bin_scores(df, bin_seconds=1000).collect()}
    assert scores == {86: 4.0, 0: 1.0}
    for width in (0, -900):
        try:
            bins.bin_scores(df, bin_seconds=width)
        except ValueError:
            continue
        raise AssertionError(f"width {width} was accepted")


def test_repeated_rows_count_each_time(spark):
    row = ("2021-03-01 10:00:00", 2.0, 0.0)
    df = readings(spark, [row, row, ("2021-03-01 11:00:00", 3.0, 0.0)])
    assert best_bins(bins.daily_best_bin(df)) == {"2021-03-01": 44}
    series = bins.daily_series(df).first()["readings"]
    assert [r["second_of_day"] for r in series] == [36000, 36000, 39600]


def test_forecast_rows_are_consecutive_days_at_one_hour(spark):
    rows = [(f"2021-05-{d:02d} {h:02d}:30:00", 1.0, float((d * 7 + h * 3) % 11)) for d in range(1, 11) for h in range(0, 24, 5)]
    df = readings(spark, rows)
    summary = profiles.batch_summary(df).first()
    got = slots(forecast.quiet_hour_forecast(df))
    assert len(got) == summary["days_difference"]
    assert {t.hour for t in got} == {summary["best_hour"]}
    assert all(b - a == dt.timedelta(days=1) for a, b in zip(got, got[1:]))


def test_no_sentinel_leaks_for_loud_rooms(spark):
    df = readings(spark, [("2021-03-01 05:00", 0.0, 250000.0), ("2021-03-02 07:00", 0.0, 150000.0)])
    assert slots(forecast.quiet_hour_forecast(df)) == [ts("2021-03-03 07:00")]


def test_zoned_input_keeps_zoned_output_in_session_zone(spark):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        zoned = spark.createDataFrame(
            [("2021-03-26 02:30:00", 0.0, 1.0), ("2021-03-27 09:00:00", 0.0, 5.0)],
            "t STRING, temperature_value DOUBLE, sound_value DOUBLE",
        ).selectExpr("to_timestamp(t) AS timestamp", "temperature_value", "sound_value")
        out = forecast.quiet_hour_forecast(zoned)
        assert out.schema["timestamp"].dataType.simpleString() == "timestamp"
        # Hour 2 on 2021-03-28 falls in Berlin's daylight-saving gap and moves to 03:00.
        local = [r["t"] for r in out.selectExpr("date_format(timestamp, 'yyyy-MM-dd HH:mm') AS t").collect()]
        assert local == ["2021-03-28 03:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
