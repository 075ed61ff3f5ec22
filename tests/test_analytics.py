"""Components, sketches, audited updates and sinks, checked against exact or brute-force answers."""

from __future__ import annotations

import bisect
import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from salesprep.operators.analytics import basket_product_pairs
from salesprep.operators.audit import audited_set
from salesprep.operators.graph import customer_invoice_components
from salesprep.operators.modeling import customer_segments, demand_forecast
from salesprep.plans import cleaning_run, jobs, sketch_jobs
from salesprep.sources import sinks, tables


def test_components_equal_union_find(spark):
    # customers linked through shared invoices; one chain of three, one pair, loners
    edges = [("c1", "i1"), ("c2", "i1"), ("c2", "i2"), ("c3", "i2"), ("c4", "i3"), ("c5", "i3"),
             ("c6", "i4"), ("c7", "i5"), ("c3", "i6"), ("c10", "i7"), ("c9", "i7")]
    df = spark.createDataFrame(edges, "CustomerID string, InvoiceNo string")
    got = {r["CustomerID"]: (r["component"], r["size"]) for r in customer_invoice_components(df).collect()}
    assert got == {
        "c1": ("c1", 3), "c2": ("c1", 3), "c3": ("c1", 3),
        "c4": ("c4", 2), "c5": ("c4", 2),
        "c10": ("c10", 2), "c9": ("c10", 2),
    }


def test_components_on_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["CustomerID"]: (r["component"], r["size"]) for r in jobs.customer_invoice_components(spark, folder).collect()}
    con = duckdb.connect()
    pairs = con.execute(
        f"""SELECT DISTINCT nullif(trim(CustomerID, ' '), '') c, nullif(trim(InvoiceNo, ' '), '') i
            FROM '{folder}/retail_lines.parquet' WHERE c IS NOT NULL AND i IS NOT NULL"""
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, i in pairs:
        a, b = find(("c", c)), find(("i", i))
        if a != b:
            parent[a] = b
    groups = {}
    for c, _ in pairs:
        groups.setdefault(find(("c", c)), set()).add(c)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                want[m] = (min(members), len(members))
    assert got == want


def test_sketches_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    typed = jobs._typed(spark, folder)
    exact = {
        (r[0], r[1]): r[2]
        for r in typed.filter(F.col("CustomerID").isNotNull())
        .groupBy(F.year("InvoiceDate"), F.month("InvoiceDate"))
        .agg(F.count_distinct("CustomerID"))
        .collect()
    }
    for r in sketch_jobs.approx_distinct_customers_by_month(spark, folder).collect():
        e = exact[(r["InvoiceYear"], r["InvoiceMonth"])]
        assert (r["customers"] == e) if e <= 20 else abs(r["customers"] - e) <= 0.05 * e

    values = sorted(abs(r["Quantity"]) for r in typed.select("Quantity").collect())
    n = len(values)
    for r in sketch_jobs.approx_quantity_percentiles(spark, folder).collect():
        # a tied value covers a run of ranks; the target rank must fall in that run, within the error
        below = sum(1 for v in values if v < r["value"])
        upto = sum(1 for v in values if v <= r["value"])
        target = math.ceil(r["p"] * n)
        assert r["value"] in set(values)
        assert below + 1 - 0.001 * n <= target <= upto + 0.001 * n

    counts = {
        r[0]: r[1]
        for r in con.execute(
            f"SELECT StockCode, count(*) FROM (SELECT DISTINCT * FROM '{folder}/retail_lines.parquet') "
            "WHERE StockCode IS NOT NULL GROUP BY 1"
        ).fetchall()
    }
    total = sum(counts.values())
    hh = {r["StockCode"]: r["est_lines"] for r in sketch_jobs.heavy_hitter_products(spark, folder).collect()}
    for code, c in counts.items():
        if c >= 0.01 * total:
            assert code in hh
        if c < 0.005 * total:
            assert code not in hh
    assert all(abs(hh[k] - counts[k]) <= 0.001 * total for k in hh)


def test_approx_median_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    typed = jobs._typed(spark, folder).filter(F.col("UnitPrice") > 0)
    prices = {}
    for r in typed.select("StockCode", F.col("UnitPrice").cast("double").alias("p")).collect():
        prices.setdefault(r["StockCode"], []).append(r["p"])
    for r in sketch_jobs.approx_median_price_by_product(spark, folder).collect():
        ps = prices[r["StockCode"]]
        m = len(ps)
        below = sum(1 for p in ps if p < r["MedianPrice"] - 1e-9)
        upto = sum(1 for p in ps if p <= r["MedianPrice"] + 1e-9)
        assert r["MedianPrice"] in set(ps)
        assert below - 0.01 * m - 1 <= m / 2 <= upto + 0.01 * m + 1


def test_audited_update_logs_matched_rows_only(spark):
    df = spark.createDataFrame(
        [(1, "x", None), (2, "y", "a"), (3, None, "b")], "src_id long, StockCode string, CustomerID string"
    )
    for c in ["InvoiceNo", "Description", "Quantity", "InvoiceDate", "UnitPrice", "Country"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    # the condition is NULL for row 3 (NULL product): not matched, not logged
    updated, changes = audited_set(df, "CustomerID", "a", F.col("StockCode") == F.lit("y"), dt.datetime(2024, 1, 1))
    assert [r["src_id"] for r in changes.collect()] == [2]
    assert changes.first()["OldCustomerID"] == "a" and changes.first()["NewCustomerID"] == "a"
    assert sorted((r["src_id"], r["CustomerID"]) for r in updated.collect()) == [(1, None), (2, "a"), (3, "b")]


def test_snapshot_refuses_existing_target(spark, scratch):
    df = spark.range(3)
    sinks.snapshot(df, [f"{scratch}/a", f"{scratch}/b"])
    with pytest.raises(Exception):
        sinks.snapshot(df, [f"{scratch}/a"])
    assert spark.read.parquet(f"{scratch}/b").count() == 3


def test_clustered_layout_round_trip_and_pruning(spark, data_dir, scratch):
    from salesprep.plans.landing import clustered_lines
    from salesprep.sources import tables

    lines = clustered_lines(tables.typed_lines(tables.retail_lines(spark, f"{data_dir}/sf0.001")))
    sinks.write_clustered(lines, f"{scratch}/lines")
    back = spark.read.parquet(f"{scratch}/lines").select(*lines.columns)
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0
    q = back.filter((F.col("InvoiceYear") == 2024) & (F.col("InvoiceMonth") == 3))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "InvoiceYear" in plan


def test_read_raw_csv_keeps_text(spark, scratch):
    # made-up lines with padding, a legacy date and a decimal comma
    path = f"{scratch}/lines.csv"
    with open(path, "w") as fh:
        fh.write("src_id,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,batch_id,landed_at\n")
        fh.write('1, 001 ,A,mug,+6,1/2/2024 8:05,"2,55",007,UK,5,2024-01-03 00:00:00\n')
    df = tables.read_raw(spark, path, "csv")
    row = df.first()
    assert row["InvoiceNo"] == " 001 " and row["Quantity"] == "+6" and row["UnitPrice"] == "2,55"
    assert row["CustomerID"] == "007"
    assert tables.typed_lines(df).first()["UnitPrice"] == 255


def test_segments_follow_value(spark):
    kinds = [(300, 1, 5), (90, 4, 200), (30, 20, 4000), (1, 150, 90000)]
    rows = [(f"c{kind}-{i}", *kinds[kind]) for kind in range(4) for i in range(25)]
    rfm = spark.createDataFrame(rows, "CustomerID string, recency_days int, frequency long, monetary long")
    got = {r["CustomerID"]: r["segment"] for r in customer_segments(rfm).collect()}
    assert got == {name: int(name[1]) for name, *_ in rows}


def test_forecast_repeats_weekdays_of_the_whole_history(spark):
    lines = [
        ("A", 6, "2024-01-01", "SALE"),
        ("A", 2, "2024-01-08", "SALE"),
        ("B", 54, "2023-01-02", "SALE"),  # a Monday 54 weeks before the end
        ("C", -1, "2024-01-14", "RETURN"),
    ]
    df = spark.createDataFrame(lines, "StockCode string, Quantity int, InvoiceDate string, TransactionType string")
    got = demand_forecast(df.withColumn("InvoiceDate", F.to_timestamp("InvoiceDate"))).collect()
    assert len(got) == 2 * 28
    sold = {(r["StockCode"], r["day"].isoformat()): r["forecast_units"] for r in got if r["forecast_units"]}
    mondays = ["2024-01-15", "2024-01-22", "2024-01-29", "2024-02-05"]
    assert sold == {(code, day): units for code, units in (("A", 4.0), ("B", 1.0)) for day in mondays}


def test_forecast_of_new_products_and_empty_dates(spark):
    lines = [
        ("A", 6, "1900-01-01", "SALE"),  # an empty date
        ("A", 8, "2024-01-06", "SALE"),  # a Saturday, eight days before the end
        ("A", 10, "2024-01-13", "SALE"),
        ("B", 6, "2024-01-12", "SALE"),  # a Friday; no other weekday but two has come since
        ("C", 1, "1900-01-01", "SALE"),
        ("D", -1, "2024-01-14", "RETURN"),
    ]
    df = spark.createDataFrame(lines, "StockCode string, Quantity int, InvoiceDate string, TransactionType string")
    got = demand_forecast(df.withColumn("InvoiceDate", F.to_timestamp("InvoiceDate")), 7).collect()
    found = {(r["StockCode"], r["day"].day): r["forecast_units"] for r in got}
    assert found == {("A", d): 9.0 if d == 20 else 0.0 for d in range(15, 22)} | {
        ("B", d): {19: 6.0, 20: 0.0, 21: 0.0}.get(d, 2.0) for d in range(15, 22)
    }


def test_pairs_of_a_divided_invoice(spark):
    bought = [(f"i{i}", f"p{j:02d}", "SALE") for i in range(3) for j in range(5 + 10 * i)]
    df = spark.createDataFrame(bought, "InvoiceNo string, StockCode string, TransactionType string")
    whole = {(r["product_a"], r["product_b"]): r["together"] for r in basket_product_pairs(df, 1, part_size=4).collect()}
    want = {(f"p{a:02d}", f"p{b:02d}"): sum(b < 5 + 10 * i for i in range(3)) for b in range(25) for a in range(b)}
    assert whole == want


def test_quality_history_gains_one_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = tables.quality_runs(spark, folder)
    after = cleaning_run.append_quality_report(spark, folder)
    last = before.agg(F.max("run_id")).first()[0]
    new = {r["Phase"]: r for r in after.filter(F.col("run_id") > last).collect()}
    assert after.count() == before.count() + 2 and {r["run_id"] for r in new.values()} == {last + 1}
    counts = cleaning_run.final_row_counts(spark, folder).first()
    assert new["AfterCleaning"]["TotalRows"] == counts["RowsClean"] < new["BeforeCleaning"]["TotalRows"]


def test_long_chain_of_customers_is_one_component(spark):
    links = [(f"{i:04d}", f"inv{i + d}") for i in range(121) for d in (0, 1)]
    df = spark.createDataFrame(links, "CustomerID string, InvoiceNo string")
    got = customer_invoice_components(df).collect()
    assert len(got) == 121
    assert {(r["component"], r["size"]) for r in got} == {("0000", 121)}


def test_trailing_percentile_stays_within_its_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    typed = tables.typed_lines(tables.retail_lines(spark, folder), extra=["landed_at"], columns=["Quantity", "landed_at"])
    landed = [(r["landed_at"].year * 12 + r["landed_at"].month - 1, abs(r["Quantity"])) for r in typed.collect()]
    found = sketch_jobs.trailing_quantity_p99(spark, folder).collect()
    assert {r["month"].year * 12 + r["month"].month - 1 for r in found} == {m for m, _ in landed}
    for row in found:
        month = row["month"].year * 12 + row["month"].month - 1
        values = sorted(q for m, q in landed if month - 12 < m <= month)
        target, error = math.ceil(0.99 * len(values)), 0.005 * len(values) + 1
        below, upto = (f(values, row["p99_quantity"]) for f in (bisect.bisect_left, bisect.bisect_right))
        assert row["lines"] == len(values) and below < upto and below + 1 - error <= target <= upto + error
