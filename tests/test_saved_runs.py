"""Saved settings run end to end: targets, outcomes and refusals."""

from __future__ import annotations

import pytest

from sensorslots.plans.saved_runs import run_saved_settings
from sensorslots.plans.sql import job_sql
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_outcomes_match_sql_and_results_lie_at_their_targets(spark, request, scratch, folder):
    data_dir, base = request.getfixturevalue(folder), str(scratch / "runs")
    suffix = f"_{folder}"
    df = run_saved_settings(spark, data_dir, base, suffix)
    assert_same_rows(df.collect(), duck(data_dir).execute(job_sql()["run_saved_settings"]).fetchall(), df.columns)
    outcomes = {r.setting_id: r for r in spark.read.parquet(f"{base}/outcomes").collect()}
    assert all((r.reason is None) == r.done for r in outcomes.values())
    assert outcomes[5042].reason == "unknown_source" and outcomes[5021].reason == "unknown_predictor"
    assert spark.read.parquet(f"{base}/data/out/run_008").count() == outcomes[5056].slots
    assert spark.table(f"sensing_lab.window_slots_10{suffix}").count() == outcomes[5070].slots
    assert not (scratch / "runs/data/out/run_003").exists()


def test_nothing_is_saved_when_a_target_exists(spark, sf001, scratch):
    base = scratch / "runs"
    (base / "data/out/run_022").mkdir(parents=True)
    with pytest.raises(ValueError, match="5154"):
        run_saved_settings(spark, sf001, str(base), "_taken")
    assert sorted(p.name for p in base.rglob("*")) == ["data", "out", "run_022"]
    assert not spark.catalog.tableExists("sensing_lab.window_slots_10_taken")
