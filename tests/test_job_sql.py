"""Each job against its DuckDB statement, on the regular and the odd data folder."""

from __future__ import annotations

import pytest

from sensorslots.plans import jobs
from sensorslots.plans.sql import job_sql
from tests.compare import assert_same_rows, duck

SQL = job_sql()

# Every statement whose job is a (spark, folder) function of plans.jobs.
JOB_NAMES = sorted(name for name in SQL if hasattr(jobs, name))


@pytest.mark.parametrize("name", JOB_NAMES)
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    expected = duck(data_dir).execute(SQL[name]).fetchall()
    assert_same_rows(df.collect(), expected, df.columns)
