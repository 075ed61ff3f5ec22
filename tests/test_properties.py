"""Properties that hold for any input: conservation, idempotence, order independence, plan shape."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesprep.functions.parsing import is_valid_line, parse_quantity, parse_unit_price
from salesprep.operators import cleaning, pricing
from salesprep.operators.returns import match_returns
from salesprep.plans import jobs
from salesprep.plans.cleaning_run import clean_transactions
from salesprep.plans.stages import labelled_lines
from salesprep.schema import RAW_COLUMNS
from salesprep.sources import tables


@pytest.fixture(scope="module")
def run(spark, data_dir):
    import tempfile

    raw = tables.retail_lines(spark, f"{data_dir}/sf0.01")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return raw, clean_transactions(raw, dt.datetime(2025, 1, 1), work_folder=f"{work}/w")


def test_rows_are_conserved(run):
    raw, res = run
    lines = tables.distinct_lines(raw, RAW_COLUMNS)
    deleted = res.deleted_log.groupBy("Reason").count().collect()
    by_reason = {r["Reason"]: r["count"] for r in deleted}
    kept = lines.join(res.deleted_log.filter(F.col("Reason") == "extreme").select("src_id"), "src_id", "left_anti")
    unparsable = kept.filter(~is_valid_line()).count()
    assert lines.count() == by_reason["extreme"] + unparsable + by_reason.get("duplicate", 0) + res.clean.count()


def test_deduplication_is_idempotent(spark, data_dir):
    # the survivors of one pass contain no duplicates (later capping and
    # repricing may make lines equal again, so this checks the step itself)
    typed = cleaning.with_filled_customer(jobs._typed_once(spark, f"{data_dir}/sf0.01"))
    kept, removed = cleaning.deduplicate(typed)
    assert removed.count() > 0
    _, again = cleaning.deduplicate(kept)
    assert again.count() == 0


def test_lookups_keep_row_counts(spark, data_dir):
    typed = jobs._typed_once(spark, f"{data_dir}/sf0.01")
    n = typed.count()
    assert cleaning.impute_descriptions(typed, cleaning.product_master(typed)).count() == n
    labelled = labelled_lines(typed)
    lines, _ = pricing.impute_zero_prices(labelled, pricing.group_median(typed))
    assert lines.count() == n


def test_matching_ignores_partitioning_and_order(spark, data_dir):
    typed = jobs._typed_once(spark, f"{data_dir}/sf0.01")
    labelled = labelled_lines(typed)
    a = {tuple(r) for r in match_returns(labelled).collect()}
    shuffled = labelled.orderBy(F.rand(7)).repartition(13)
    b = {tuple(r) for r in match_returns(shuffled).collect()}
    assert a == b


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1, max_size=20))
def test_quantity_round_trip(spark, values):
    df = spark.createDataFrame([(f" {v} ",) for v in values], "Quantity string")
    assert [r[0] for r in df.select(parse_quantity("Quantity")).collect()] == values


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=-(10**13), max_value=10**13, places=4, allow_nan=False), min_size=1, max_size=20))
def test_price_round_trip(spark, values):
    df = spark.createDataFrame([(f"{v:,.4f}",) for v in values], "UnitPrice string")
    got = [r[0] for r in df.select(parse_unit_price("UnitPrice")).collect()]
    assert got == values


PLAN_JOBS = [
    "net_sales_daily",
    "deduplicate_lines",
    "match_returns_to_sales",
    "product_master",
    "quarantine_unmatched_keys",
    "customer_rfm",
    "invoice_consistency_check",
]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan
    # nested-loop joins only against one-row aggregates
    assert len(re.findall("BroadcastNestedLoopJoin", plan)) <= plan.count("HashAggregate(keys=[]")
