"""Incremental cleaning, corrections, stored logs and publishing of a cleaning run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesprep.operators import reports
from salesprep.operators.corrections import upsert_line_updates
from salesprep.plans import incremental
from salesprep.plans.cleaning_run import append_quality_report, clean_transactions, publish_run
from salesprep.schema import RAW_COLUMNS
from salesprep.sources import logs, sinks, tables
from salesprep.sources.versions import Store

RUN_TS = dt.datetime(2025, 1, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_increments_and_corrections_equal_whole_runs(spark, data_dir, scratch):
    raw, updates = tables.retail_lines(spark, f"{data_dir}/odd"), tables.line_updates(spark, f"{data_dir}/odd")
    most = raw.agg(F.percentile_approx("batch_id", 0.8)).first()[0]
    state = incremental.open_state(spark, f"{scratch}/state", 16)
    incremental.take_in(state, raw.where(F.col("batch_id") <= most), run_ts=RUN_TS)
    merged = incremental.take_in(state, raw, run_ts=RUN_TS)
    once = clean_transactions(raw, RUN_TS).clean
    assert _rows(merged) == _rows(once)
    versions = state.versions()
    assert _rows(incremental.take_in(state, raw, run_ts=RUN_TS)) == _rows(once) and state.versions() == versions

    change = incremental.correct(state, raw, updates)
    corrected = clean_transactions(upsert_line_updates(raw, updates), RUN_TS).clean.drop("LoadDate")
    assert _rows(incremental.clean_table(state).drop("LoadDate")) == _rows(corrected)
    old, new = ({tuple(r)[:3]: tuple(r)[3:] for r in reports.net_sales(c).collect()} for c in (once, corrected))
    want = [(*day, *(v for pair in zip(old.get(day, (None,) * 2), new.get(day, (None,) * 2)) for v in pair)) for day in old.keys() | new.keys() if old.get(day) != new.get(day)]
    assert _rows(incremental.restated_sales(state, versions[-1], change)) == sorted(want, key=str)


def test_a_small_change_reads_and_writes_few_buckets(spark, data_dir, scratch):
    raw = tables.distinct_lines(tables.retail_lines(spark, f"{data_dir}/sf0.001"), RAW_COLUMNS)
    state = incremental.open_state(spark, f"{scratch}/state")
    incremental.apply(state, raw)
    before = state.manifest()
    line = raw.where("StockCode = '34110' and Quantity = '1'").limit(1)
    incremental.apply(state, line.withColumn("src_id", F.lit(-1).cast("long")))
    written = {key for key, path in state.manifest().items() if before.get(key) != path and key[0] == "lines"}
    assert written == {("lines", b) for b in state.buckets_of("lines", line)}
    assert incremental.clean_table(state).where("RowID = -1").count() == 1


def test_patches_replace_rows_and_leave_the_others_where_they_are(spark, scratch):
    rows = spark.range(20).select("id", F.lit(0).alias("n"))
    store = Store(spark, scratch, {"t": (rows.schema, "id")}, 4)
    first, want = store.write({}, {"t": (rows, rows.select("id"))}), dict.fromkeys(range(20), 0)
    files = lambda: {f for f in store.read("t").inputFiles() if "/_bucket=" in f}
    for n in range(1, 10):
        before, ids = files(), spark.range(n, n + 3)
        store.write({}, {"t": (ids.where(f"id != {n}").select("id", F.lit(n).alias("n")), ids)})
        want = {i: n if n < i < n + 3 else old for i, old in want.items() if i != n}
        assert sorted(map(tuple, store.read("t").collect())) == sorted(want.items())
        assert (before < files()) == (n != 8)  # the eighth patch writes the whole table
    assert store.read("t", version=first).where("n = 0").count() == 20


def test_a_change_that_was_cut_off_is_not_seen(spark, scratch):
    schema = spark.range(0).schema
    store = Store(spark, scratch, {"t": (schema, "id")}, 4)
    first = store.write({"t": (spark.range(10), None)})
    broken = spark.range(20).select(F.assert_true(F.col("id") < 15).isNull().cast("long").alias("id"))
    with pytest.raises(Exception):
        store.write({"t": (broken, None)})
    assert store.versions() == [first] and store.read("t").count() == 10
    only = store.buckets_of("t", spark.range(1))
    second = Store(spark, scratch, {"t": (schema, "id")}, 4).write({"t": (spark.range(0), only)})
    assert store.versions() == [first, second] and 0 < store.read("t").count() < 10 and store.read("t", version=first).count() == 10


def test_logs_keep_every_run_once(spark, scratch):
    log = logs.deleted_log(spark, scratch)
    rows = spark.createDataFrame([(1, "extreme")], "src_id long, Reason string")
    for run_id in ("a", "b", "a"):
        assert [r["src_id"] for r in log.append(rows, run_id, "extremes").collect()] == [1]
    rows.write.parquet(f"{scratch}/logs/deleted/rows/cut-off")  # written, but never recorded
    log.append(rows.limit(0), "a", "duplicates")
    assert log.read().count() == 2 and log.read("a").count() == 1 and log.read(step="duplicates").count() == 0


def test_quality_history_grows_with_every_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = append_quality_report(spark, folder, "first").count()
    history = append_quality_report(spark, folder, "second")
    last = history.groupBy("run_id").count().orderBy(F.desc("run_id")).limit(2).collect()
    assert history.count() == before + 2 and [r["count"] for r in last] == [2, 2]


def test_publish_marks_complete_and_refuses_rewrite(spark, data_dir, scratch):
    raw = tables.retail_lines(spark, f"{data_dir}/sf0.001")
    result = clean_transactions(raw, RUN_TS, work_folder=f"{scratch}/w")
    audit = publish_run(result, f"{scratch}/runs", "r1")
    assert all(r["ok"] for r in audit.collect())
    assert sinks.run_is_complete(spark, f"{scratch}/runs/r1")
    assert spark.read.parquet(f"{scratch}/runs/r1/clean").count() == result.clean.count()
    with pytest.raises(Exception):
        publish_run(result, f"{scratch}/runs", "r1")
    assert not sinks.run_is_complete(spark, f"{scratch}/runs/r2")


def test_typed_snapshot_follows_the_landed_file(spark, data_dir, scratch):
    from salesprep.sources.snapshots import typed_snapshot

    lines = spark.read.parquet(f"{data_dir}/sf0.001/retail_lines.parquet")
    lines.write.parquet(f"{scratch}/retail_lines.parquet")
    assert _rows(typed_snapshot(spark, scratch)) == _rows(tables.typed_lines(tables.retail_lines(spark, scratch)))
    lines.limit(100).write.mode("overwrite").parquet(f"{scratch}/retail_lines.parquet")
    assert typed_snapshot(spark, scratch).count() <= 100
