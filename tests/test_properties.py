"""Properties of the predictors over generated batches."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorslots.operators import bins, forecast, profiles
from tests.readings_builder import READING_SCHEMA

START = dt.datetime(2020, 11, 23, 18, 11, 12)

reading = st.tuples(
    st.integers(min_value=0, max_value=199).map(lambda k: START + dt.timedelta(seconds=1000 * k)),
    st.integers(min_value=0, max_value=3),
    st.integers(min_value=0, max_value=3),
)
batches = st.lists(reading, min_size=1, max_size=30)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows, partitions):
    data = [(t, float(a), float(b)) for t, a, b in rows]
    return spark.createDataFrame(data, READING_SCHEMA).repartition(partitions)


@SLOW
@given(rows=batches)
def test_order_and_partitioning_do_not_change_winners(spark, rows):
    one = _frame(spark, rows, 1)
    many = _frame(spark, list(reversed(rows)), 5)
    assert sorted(forecast.quiet_hour_forecast(one).collect()) == sorted(forecast.quiet_hour_forecast(many).collect())
    assert sorted(bins.daily_best_bin(one).collect()) == sorted(bins.daily_best_bin(many).collect())


@SLOW
@given(rows=batches)
def test_forecast_length_and_chosen_bins_observed(spark, rows):
    df = _frame(spark, rows, 3)
    summary = profiles.batch_summary(df).first()
    slots = sorted(r["timestamp"] for r in forecast.quiet_hour_forecast(df).collect())
    assert len(slots) == max(summary["days_difference"], 0)
    assert all(s.hour == summary["best_hour"] for s in slots)
    observed = {(t.date(), (t.hour * 3600 + t.minute * 60 + t.second) // 900) for t, _, _ in rows}
    for row in bins.daily_best_bin(df).collect():
        assert (row["date"], row["optimal_time_region_index"]) in observed


@pytest.mark.parametrize("folder", ["odd_dir", "sf01"])
def test_quantiles_are_observed_values_near_the_exact_rank(spark, request, folder):
    import os

    from sensorslots.operators.history import hourly_noise_quantiles

    readings = spark.read.parquet(os.path.join(request.getfixturevalue(folder), "readings.parquet"))
    got = {(r["sensor_id"], r["hour"]): r for r in hourly_noise_quantiles(readings).collect()}
    values: dict = {}
    for r in readings.where("timestamp IS NOT NULL AND sound_value IS NOT NULL AND NOT isnan(sound_value)").collect():
        values.setdefault((r["sensor_id"], r["timestamp"].hour), []).append(r["sound_value"])
    assert set(got) == set(values)
    for key, sounds in values.items():
        sounds.sort()
        n = len(sounds)
        assert got[key]["readings"] == n
        for q, name in ((0.5, "median_noise"), (0.9, "p90_noise")):
            exact_rank = next(i + 1 for i in range(n) if i + 1 >= q * n)
            value = got[key][name]
            ranks = [i + 1 for i, v in enumerate(sounds) if v == value]
            assert ranks, (key, name, value)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1, (key, name)
