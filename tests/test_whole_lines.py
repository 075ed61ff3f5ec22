"""Whole lines stay where they were read: steps that drop or find a few of them don't shuffle the others."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesprep.operators import cleaning
from salesprep.schema import RETAIL_LINES_SCHEMA
from salesprep.sources import tables
from salesprep.sources.idsets import equal_to_any, mark_members, repeated_ids, sharing_values


@pytest.fixture()
def raw(spark):
    """Made-up lines in descending order of ids, of which every tenth comes twice."""
    landed, ids = dt.datetime(2024, 3, 20), [i for n in range(200, 0, -1) for i in [n] * (1 + (n % 10 == 0))]
    rows = [(i, "100", f"P{i}", "mug", "-2000" if i == 7 else "2", "2024-03-19 10:00:00", "1.50", "c1", "UK", 1, landed) for i in ids]
    return spark.createDataFrame(rows, RETAIL_LINES_SCHEMA).coalesce(1)


def _ids(lines):
    return [row["src_id"] for row in lines.select("src_id").collect()]


@pytest.mark.parametrize("read", [tables.distinct_lines, tables.typed_lines])
def test_only_lines_with_copies_move(raw, read):
    found = _ids(read(raw))
    assert found[:180] == [i for i in range(200, 0, -1) if i % 10]
    assert sorted(found[180:]) == list(range(10, 201, 10))


def test_lines_without_id_lose_their_copies(spark, raw):
    nameless = raw.drop("src_id").limit(5).selectExpr("cast(null as bigint) src_id", "*")
    several = nameless.withColumn("StockCode", nameless["Country"])
    assert tables.distinct_lines(several).count() == several.distinct().count() == 1


def test_duplicates_leave_the_others_in_place(raw):
    typed = tables.typed_rows(raw).where("src_id % 10 != 0")
    again = typed.where("src_id in (3, 199)").selectExpr("src_id + 1000 src_id", *typed.columns[1:])
    kept, removed = cleaning.deduplicate(typed.unionByName(again))
    assert _ids(kept) == _ids(typed)
    assert sorted((r["src_id"], r["kept_src_id"]) for r in removed.collect()) == [(1003, 3), (1199, 199)]


def test_extremes_leave_the_others_in_place(raw):
    kept, deleted = cleaning.drop_unmatched_extremes(raw)
    assert _ids(kept) == [i for i in _ids(raw) if i != 7]
    assert _ids(deleted) == [7]


def test_quarantine_compares_pairs_of_valid_lines_only(raw):
    lines = raw.withColumn("Quantity", F.expr("case when src_id in (3, 4, 20) then 'none' else Quantity end"))
    lines = lines.withColumn("StockCode", F.expr("case src_id when 4 then ' P5' when 6 then null else StockCode end"))
    found = cleaning.quarantine_unmatched_keys(lines)
    assert sorted(_ids(found)) == [3, 6, 20]
    # of whole lines, only those that may be without a valid pair were written
    written = found.sparkSession.read.parquet(*{f.rsplit("/", 1)[0] for f in found.inputFiles()})
    assert sorted(_ids(written)) == [3, 4, 6, 20]


@pytest.mark.parametrize("most", [0, 100])
def test_lines_equal_to_any_key(spark, most):
    lines = spark.createDataFrame([(i, i % 50 or None, "a" if i % 2 else None) for i in range(1000)], "src_id long, k long, t string")
    found = equal_to_any(lines, spark.createDataFrame([(7, "a"), (7, "a"), (None, None), (8, "a")], "k long, t string"), most=most)
    assert found.columns == lines.columns and sorted(_ids(found)) == sorted([*range(7, 1000, 50), *range(0, 1000, 50)])


def test_members_of_any_size_and_sign(spark):
    far = [-(2**63), -1025, -1, 0, 1023, 1024, 2**53 + 1, 2**63 - 1]
    lines = spark.createDataFrame([(i,) for i in [*far, -2, 1, 2**53, 2**63 - 2, None]], "src_id long")
    ids = spark.createDataFrame([(i,) for i in [*far, *far, None]], "id long")
    found = mark_members(lines, ids, "inside").collect()
    assert [row["inside"] for row in found] == [True] * len(far) + [False] * 5


def test_repeated_ids_of_any_size_and_number(spark):
    times = {-(2**63): 2, -17: 7, -1: 1, 0: 3, 1: 1, 15: 2, 16: 1, 2**53 + 1: 2, 2**63 - 1: 5}
    lines = spark.createDataFrame([(i,) for i, n in times.items() for _ in range(n)] + [(None,)] * 2, "src_id long")
    assert sorted(_ids(repeated_ids(lines))) == [i for i, n in times.items() if n > 1]
    often = spark.createDataFrame([(i,) for i, n in ((3, 8), (4, 1), (40, 9), (40, 1), (41, 1), (63, 300_000)) for _ in range(n)], "src_id long")
    assert {3, 40, 63} <= set(_ids(repeated_ids(often))) <= {*range(16), *range(32, 64)}


def test_copies_are_found_without_holding_every_id(spark, tmp_path):
    spark.range(64_000).withColumnRenamed("id", "src_id").write.parquet(f"{tmp_path}/ids")
    counted = repeated_ids(spark.read.parquet(f"{tmp_path}/ids"))
    assert counted.count() == 0
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "shiftright(src_id" in plan and "hashpartitioning(src_id" not in plan


def test_sharing_values_counts_nulls_as_equal(spark):
    lines = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "a", "b"), (4, None, "a")], "src_id long, x string, y string")
    assert _ids(sharing_values(lines.coalesce(1), ["x", "y"])) == [1, 2]
