"""Streaming jobs: a run stopped and restarted part-way ends where one uninterrupted run does.

Landed lines are split into files by landing time; a copy of some lines is
landed again in a later file. Each job first runs on the early files, is
stopped, and then resumes after the rest land.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesprep.functions.labels import filled_customer
from salesprep.operators.corrections import upsert_line_updates
from salesprep.operators.returns import label_transactions, match_returns
from salesprep.schema import LANDING_BATCHES_SCHEMA, LINE_UPDATES_SCHEMA, RAW_COLUMNS, RETAIL_LINES_SCHEMA
from salesprep.sources import tables
from salesprep.streaming import jobs, landing, matching, merges
from salesprep.streaming.jobs import labelled_stream


def _land(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    part = [f for f in os.listdir(f"{folder}/_tmp_{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/_tmp_{name}/{part}", f"{folder}/{name}.parquet")


@pytest.fixture()
def lines(spark, data_dir):
    return tables.retail_lines(spark, f"{data_dir}/sf0.001")


def _split(spark, lines, landing_dir):
    cut = lines.agg(F.percentile_approx("batch_id", 0.5).alias("c")).first()["c"]
    early = lines.filter(F.col("batch_id") <= cut)
    late = lines.filter(F.col("batch_id") > cut)
    # a few early lines are delivered again, byte for byte, with the late file
    again = early.orderBy("src_id").limit(25)
    return early, late.unionByName(again)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_typed_lines_resume(spark, lines, scratch):
    land, land_all = f"{scratch}/land", f"{scratch}/land_all"
    os.makedirs(land)
    os.makedirs(land_all)
    early, late = _split(spark, lines, land)
    _land(spark, early, land, "b1")
    landing.start_typed_lines(spark, land, f"{scratch}/out", f"{scratch}/cp")
    _land(spark, late, land, "b2")
    landing.start_typed_lines(spark, land, f"{scratch}/out", f"{scratch}/cp")
    _land(spark, early.unionByName(late), land_all, "all")
    landing.start_typed_lines(spark, land_all, f"{scratch}/out_all", f"{scratch}/cp_all")
    resumed = spark.read.parquet(f"{scratch}/out/typed").drop("epoch")
    once = spark.read.parquet(f"{scratch}/out_all/typed").drop("epoch")
    assert _same(resumed, once)
    assert resumed.count() == resumed.select("src_id").distinct().count()
    assert _same(resumed.drop("batch_id", "landed_at"), tables.typed_lines(lines))
    q_resumed = spark.read.parquet(f"{scratch}/out/quarantine").drop("epoch")
    assert q_resumed.count() == q_resumed.select("src_id").distinct().count()


def test_dedup_resume(spark, lines, scratch):
    land = f"{scratch}/land"
    os.makedirs(land)
    early, late = _split(spark, lines, land)
    _land(spark, early, land, "b1")
    landing.start_dedup_redelivered(spark, land, f"{scratch}/out", f"{scratch}/cp")
    _land(spark, late, land, "b2")
    landing.start_dedup_redelivered(spark, land, f"{scratch}/out", f"{scratch}/cp")
    out = spark.read.schema(RETAIL_LINES_SCHEMA).parquet(f"{scratch}/out")
    assert _same(out, lines.distinct())


def test_batch_metrics_resume(spark, lines, scratch):
    land = f"{scratch}/land"
    os.makedirs(land)
    early, late = _split(spark, lines, land)
    for name, part in (("b1", late), ("b2", early)):  # the later lines land first
        _land(spark, part, land, name)
        landing.start_batch_quality_metrics(spark, land, f"{scratch}/out", f"{scratch}/cp")
    out = landing.batch_quality_history(spark.read.parquet(f"{scratch}/out"))
    assert out.count() == lines.select("batch_id").distinct().count()
    want = lines.distinct().groupBy("batch_id").count()
    got = out.select("batch_id", F.col("lines").alias("count"))
    assert _same(got, want)


def test_hourly_revenue_any_order_and_future_dates(spark, scratch):
    import datetime as dt

    land = f"{scratch}/land"
    os.makedirs(land)

    def lines(landed, *rows):
        made = [(i, "100", "A", "mug", "2", date, "1.50", "c1", "UK", 1, landed) for i, date in rows]
        return spark.createDataFrame(made, RETAIL_LINES_SCHEMA)

    def run():
        landing.start_hourly_revenue(spark, land, f"{scratch}/out", f"{scratch}/cp")
        found = landing.hourly_revenue(spark.read.parquet(f"{scratch}/out")).collect()
        return {str(r["window_start"])[:13]: (r["lines"], float(r["revenue"]), r["final"]) for r in found}

    # made-up lines: one dated far in the future, one exactly at its limit of 48 hours after the hour
    _land(spark, lines(dt.datetime(2024, 3, 12, 11), (1, "2024-03-10 10:30:00"), (2, "2099-01-01 00:00:00")), land, "b1")
    assert run() == {"2024-03-10 10": (1, 3.0, False), "2099-01-01 00": (1, 3.0, False)}
    # a file that landed earlier is read later, with a copy of a line; then one too late for its first line
    _land(spark, lines(dt.datetime(2024, 3, 11), (3, "2024-03-10 10:59:00"), (1, "2024-03-10 10:30:00")), land, "b2")
    assert run()["2024-03-10 10"] == (2, 6.0, False)
    _land(spark, lines(dt.datetime(2024, 3, 12, 11, 1), (4, "2024-03-10 10:00:00"), (5, "2024-03-12 09:00:00")), land, "b3")
    want = {"2024-03-10 10": (2, 6.0, True), "2024-03-12 09": (1, 3.0, False), "2099-01-01 00": (1, 3.0, False)}
    assert run() == want
    assert run() == want  # a restart without new files adds nothing


def test_upsert_out_of_order(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    lines = tables.retail_lines(spark, folder)
    updates = tables.line_updates(spark, folder)
    land = f"{scratch}/land"
    os.makedirs(land)
    # newest corrections land first, then the older ones, then all again
    cut = updates.agg(F.percentile_approx("update_id", 0.5).alias("c")).first()["c"]
    parts = [updates.filter(F.col("update_id") > cut), updates.filter(F.col("update_id") <= cut), updates]
    for i, part in enumerate(parts):
        _land(spark, part, land, f"u{i}")
        merges.start_upsert_line_updates(spark, lines, land, f"{scratch}/out", f"{scratch}/cp")
    store = merges.line_store(spark, f"{scratch}/out")
    got = merges.current_lines(store.read("lines"))
    want = upsert_line_updates(lines, updates)
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=str) == sorted(
        map(tuple, want.collect()), key=str
    )
    assert spark.read.schema(LINE_UPDATES_SCHEMA).parquet(land).count() == 2 * updates.count()
    # one more correction, after a restart, writes the bucket of its line alone
    before, one = store.manifest(), updates.limit(1)
    _land(spark, one, land, "u9")
    merges.start_upsert_line_updates(spark, lines, land, f"{scratch}/out", f"{scratch}/cp")
    assert {b for (_, b), path in store.manifest().items() if before.get(("lines", b)) != path} == store.buckets_of("lines", one)


def test_return_matching_revises_when_nearer_sale_lands(spark, scratch):
    import datetime as dt

    land = f"{scratch}/land"
    os.makedirs(land)
    landed = dt.datetime(2024, 3, 20)

    def lines(rows):
        return spark.createDataFrame([(*r, 1, landed) for r in rows], RETAIL_LINES_SCHEMA)

    # made-up lines: a return and a sale two days before it, then a same-day sale
    _land(spark, lines([
        (1, "100", "A", "mug", "1", "2024-03-08 10:00:00", "2.00", "c1", "UK"),
        (2, "C200", "A", "mug", "-3", "2024-03-10 10:00:00", "2.00", "c1", "UK"),
    ]), land, "b1")

    def run():
        matching.start_return_matching(labelled_stream(spark, land), f"{scratch}/out", f"{scratch}/cp")
        return {r["ReturnRow"]: (r["SaleRow"], r["NewType"]) for r in matching.current_matches(spark, f"{scratch}/out").collect()}

    assert run() == {2: (1, "STOCK_ADJUSTMENT")}
    _land(spark, lines([(3, "101", "A", "mug", "5", "2024-03-10 15:00:00", "2.00", "c1", "UK")]), land, "b2")
    assert run() == {2: (3, "RETURN")}


def test_return_matching_from_state_equals_matching_of_all_lines(spark, lines, scratch):
    land = f"{scratch}/land"
    os.makedirs(land)
    early, late = _split(spark, lines, land)
    for name, part in (("b1", late), ("b2", early)):  # the later lines land first
        _land(spark, part, land, name)
        matching.start_return_matching(labelled_stream(spark, land), f"{scratch}/out", f"{scratch}/cp")
    typed = tables.typed_lines(lines).withColumn("CustomerID", filled_customer("CustomerID"))
    want = match_returns(label_transactions(typed))
    assert want.count() > 0
    assert _same(matching.current_matches(spark, f"{scratch}/out"), want)


@pytest.mark.parametrize("name", ["stream_batch_quality_metrics", "stream_dedup_redelivered", "stream_hourly_revenue", "stream_typed_lines", "stream_late_line_report"])
def test_reads_tables_written_as_folders(spark, scratch, name):
    import datetime as dt

    landed = dt.datetime(2024, 3, 20)
    # made-up lines, the first one landed twice
    rows = [(i, "100", "A", "mug", "2", "2024-03-19 10:00:00", "1.50", "c1", "UK", 1, landed) for i in (1, 1, 2, 3)]
    spark.createDataFrame(rows, RETAIL_LINES_SCHEMA).repartition(3).write.parquet(f"{scratch}/retail_lines.parquet")
    spark.createDataFrame([(1, "store", "a.csv", landed)], LANDING_BATCHES_SCHEMA).write.parquet(f"{scratch}/landing_batches.parquet")
    found = [row.asDict() for row in getattr(jobs, name)(spark, scratch).collect()]
    assert sum(row.get("lines", 1) for row in found) == 3
