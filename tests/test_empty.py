"""Every job runs on empty tables: counts are 0, sums and percentiles NULL, lists empty."""

from __future__ import annotations

import pytest

from jobs_index import job
from salesprep.__main__ import available_jobs
from salesprep.schema import (
    LANDING_BATCHES_SCHEMA,
    LINE_UPDATES_SCHEMA,
    QUALITY_RUNS_SCHEMA,
    RETAIL_LINES_SCHEMA,
)


@pytest.fixture(scope="module")
def empty_folder(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in [
        ("retail_lines", RETAIL_LINES_SCHEMA),
        ("line_updates", LINE_UPDATES_SCHEMA),
        ("landing_batches", LANDING_BATCHES_SCHEMA),
        ("quality_runs", QUALITY_RUNS_SCHEMA),
    ]:
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/_{name}")
        import os

        part = [f for f in os.listdir(f"{folder}/_{name}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/_{name}/{part}", f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_runs_on_empty_tables(spark, empty_folder, name):
    rows = job(name)(spark, empty_folder).collect()
    if name in ("parse_validity_counts", "raw_quality_profile"):
        assert len(rows) == 1 and all(v == 0 for v in rows[0])
    elif name in ("quantity_p99_threshold", "return_adjustment_totals", "quantity_price_distribution"):
        assert len(rows) == 1 and all(v is None for v in rows[0])
    elif name == "quality_run_anomalies":
        assert rows == []
