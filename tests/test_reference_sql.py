"""Every job with reference SQL returns the same multiset of rows as DuckDB."""

import os

import pytest

from compare import diff, duckdb_rows, norm_rows
from tunedeck import jobs, steps
from tunedeck.plans.reference_sql import REFERENCE_SQL, STEP_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    if not os.path.exists(os.path.join(folder, "play_log.parquet")):
        pytest.skip(f"no {scale} tables")
    got = getattr(jobs, name)(spark, folder).collect()
    want = duckdb_rows(folder, REFERENCE_SQL[name])
    assert norm_rows(got) == norm_rows(want), diff(got, want)


@pytest.mark.parametrize("name", sorted(STEP_SQL))
def test_step_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    got = getattr(steps, name)(spark, folder).collect()
    want = duckdb_rows(folder, STEP_SQL[name])
    assert norm_rows(got) == norm_rows(want), diff(got, want)
