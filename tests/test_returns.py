"""Return matching and one-to-one assignment against brute-force Python versions.

Lines are generated from a fixed seed over a few products, prices and
customers, with NULL keys, the UNKNOWN sentinel, ties at equal distance and
returns larger than their sales.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from salesprep.operators.assignment import one_to_one_assignment
from salesprep.operators.returns import match_returns, reclassify_returns

SCHEMA = (
    "src_id long, InvoiceNo string, StockCode string, Description string, Quantity int, "
    "InvoiceDate timestamp_ntz, UnitPrice decimal(18,4), CustomerID string, Country string, "
    "TransactionType string"
)


def make_lines(seed: int, n: int = 400):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        is_ret = rnd.random() < 0.4
        q = rnd.choice([1, 2, 3, 5, 8, 12])
        rows.append(
            (
                10_000 + i * 7 + rnd.randrange(3),
                ("C" if is_ret else "") + str(rnd.randrange(100)),
                rnd.choice(["A", "B", None]),
                "x",
                -q if is_ret else q,
                start + dt.timedelta(hours=rnd.randrange(24 * 12), minutes=rnd.randrange(60)),
                Decimal(rnd.choice(["1.0000", "2.5000"])),
                rnd.choice(["c1", "c2", "UNKNOWN"]),
                "UK",
                "RETURN" if is_ret else "SALE",
            )
        )
    return rows


def brute_matches(rows, match_unknown=True):
    out = {}
    for r in rows:
        if r[9] != "RETURN" or r[2] is None or (not match_unknown and r[7] == "UNKNOWN"):
            continue
        best = None
        for s in rows:
            if s[9] != "SALE" or s[2] != r[2] or s[6] != r[6] or s[7] != r[7]:
                continue
            dist = abs((r[5].date() - s[5].date()).days)
            if dist > 2:
                continue
            key = (dist, s[0])
            if best is None or key < best[0]:
                best = (key, s)
        if best:
            s = best[1]
            out[r[0]] = (s[0], "RETURN" if abs(r[4]) <= s[4] else "STOCK_ADJUSTMENT")
    return out


def brute_assignment(rows):
    cap = {s[0]: s[4] for s in rows if s[9] == "SALE"}
    out = {}
    for r in sorted((r for r in rows if r[9] == "RETURN"), key=lambda r: (r[5], r[0])):
        best = None
        if r[2] is not None:
            for s in rows:
                if s[9] != "SALE" or s[2] != r[2] or s[6] != r[6] or s[7] != r[7]:
                    continue
                dist = abs((r[5].date() - s[5].date()).days)
                if dist > 2 or cap[s[0]] < abs(r[4]):
                    continue
                key = (dist, s[0])
                if best is None or key < best:
                    best = key
        if best is None:
            out[r[0]] = (None, "STOCK_ADJUSTMENT")
        else:
            cap[best[1]] -= abs(r[4])
            out[r[0]] = (best[1], "RETURN")
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("match_unknown", [True, False])
def test_bucketed_match_equals_band_join(spark, seed, match_unknown):
    rows = make_lines(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["ReturnRow"]: (r["SaleRow"], r["NewType"]) for r in match_returns(df, match_unknown=match_unknown).collect()}
    assert got == brute_matches(rows, match_unknown)


def test_reclassify_keeps_every_line(spark):
    rows = make_lines(7)
    df = spark.createDataFrame(rows, SCHEMA)
    out = reclassify_returns(df, match_returns(df))
    assert out.count() == len(rows)
    expected = brute_matches(rows)
    for r in out.collect():
        if r["src_id"] in expected:
            assert r["TransactionType"] == expected[r["src_id"]][1]
        elif r["src_id"] in {x[0] for x in rows if x[9] == "RETURN"}:
            assert r["TransactionType"] == "STOCK_ADJUSTMENT"
        else:
            assert r["TransactionType"] == "SALE"


def test_nearest_too_small_is_adjustment(spark):
    t = dt.datetime(2024, 3, 10, 12)
    rows = [
        (1, "1", "A", "x", 2, t, Decimal("1"), "c1", "UK", "SALE"),
        (2, "2", "A", "x", 50, t - dt.timedelta(days=2), Decimal("1"), "c1", "UK", "SALE"),
        (3, "C3", "A", "x", -5, t, Decimal("1"), "c1", "UK", "RETURN"),
    ]
    got = match_returns(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["ReturnRow"], r["SaleRow"], r["NewType"]) for r in got] == [(3, 1, "STOCK_ADJUSTMENT")]


def test_midnight_counts_as_a_day(spark):
    rows = [
        (1, "1", "A", "x", 5, dt.datetime(2024, 3, 10, 23, 59), Decimal("1"), "c1", "UK", "SALE"),
        (2, "C2", "A", "x", -1, dt.datetime(2024, 3, 13, 0, 1), Decimal("1"), "c1", "UK", "RETURN"),
    ]
    assert match_returns(spark.createDataFrame(rows, SCHEMA)).count() == 0


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_one_to_one_assignment_equals_greedy(spark, seed):
    rows = make_lines(seed, 500)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["ReturnRow"]: (r["SaleRow"], r["TransactionType"]) for r in one_to_one_assignment(df).collect()}
    assert got == brute_assignment(rows)


def test_no_sale_over_absorbed(spark):
    rows = make_lines(21, 600)
    df = spark.createDataFrame(rows, SCHEMA)
    qty = {r[0]: r[4] for r in rows}
    used = {}
    for r in one_to_one_assignment(df).collect():
        if r["SaleRow"] is not None:
            used[r["SaleRow"]] = used.get(r["SaleRow"], 0) + abs(qty[r["ReturnRow"]])
    assert all(used[s] <= qty[s] for s in used)


def test_a_busy_key_is_spread_over_its_days(spark):
    """One key holds all lines of 40 days; sales are scarce, so returns pass each other on from day to day."""
    rnd, start = random.Random(4), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(900):
        sold = rnd.random() < 0.45
        units = rnd.choice([1, 2, 3, 5, 8]) if sold else -rnd.choice([0, 1, 1, 2, 4, 7])
        time = start + dt.timedelta(minutes=rnd.randrange(60 * 24 * 40))
        rows.append((2**60 + i, "C1", "A", "x", units, time, Decimal("1.0000"), "UNKNOWN", "UK", "SALE" if sold else "RETURN"))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["ReturnRow"]: (r["SaleRow"], r["TransactionType"]) for r in one_to_one_assignment(df).collect()}
    assert got == brute_assignment(rows)


def test_only_the_columns_of_a_job_are_shuffled(spark, data_dir):
    from salesprep.plans import jobs

    plan = jobs.median_price_by_product(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line]
    assert scan and "Country" not in plan.split("Exchange")[-1].split("FileScan")[0] and "Description" not in scan[0].split("ReadSchema")[1]
