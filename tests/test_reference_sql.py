"""Each relational job equals its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from cinedex import jobs
from cinedex.operators.reference_sql import reference_sql
from helpers import bag, duckdb_views

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    con = duckdb_views(path)
    cur = con.execute(SQL[name])
    expected = cur.fetchall()
    columns = [d[0] for d in cur.description]
    got = getattr(jobs, name)(spark, path)
    assert got.columns == columns
    assert bag(got.collect()) == bag(expected)
