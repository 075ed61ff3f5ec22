"""Every job with expected-result SQL returns exactly what the SQL states.

The SQL is an independent, brute-force statement of each job over the same
Parquet tables, run in DuckDB; rows are compared as multisets.
"""

from __future__ import annotations

import pytest

from compare import diff, duck_rows, spark_rows
from jobs_index import job
from salesprep.plans import sql

NAMES = sql.available()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    got_cols, got = spark_rows(job(name)(spark, path))
    want_cols, want = duck_rows(path, sql.load(name))
    assert diff(got_cols, got, want_cols, want) is None
