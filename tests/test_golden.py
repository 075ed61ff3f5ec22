"""A fourteen-line table whose every outcome of the cleaning run is worked out by hand.

The lines are made up for the test: two sales of one mug (one a duplicate
in another country), a line with a padded invoice and no description, a
zero-price sale, four credit lines at different distances from the sale,
two large write-offs, an unparsable quantity, an unparsable date and a line
without an invoice number.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesprep.operators import reports
from salesprep.plans.cleaning_run import CleaningConfig, clean_transactions
from salesprep.schema import RETAIL_LINES_SCHEMA

LANDED = dt.datetime(2011, 2, 1)
GOLDEN = [
    (1, "1001", "A", "red mug", "10", "2011-01-10 09:00:00", "2.50", "c1", "UK"),
    (2, "1001", "A", "red mug", "10", "2011-01-10 09:00:00", "2.50", "c1", "France"),
    (3, " 1001 ", "B", None, "4", "2011-01-10 09:00:00", "1,200.00", None, "UK"),
    (4, "1002", "B", "blue pot", "2", "2011-01-10 12:00:00", "0", "c2", "UK"),
    (5, "1003", "B", "blue pot", "1", "2011-01-10 13:00:00", "1000", "c2", "UK"),
    (6, "C1004", "A", "red mug", "-4", "2011-01-12 23:59:00", "2.50", "c1", "UK"),
    (7, "C1005", "A", "red mug", "-8", "2011-01-09 08:00:00", "2.50", "c1", "UK"),
    (8, "C1006", "A", "red mug", "-11", "2011-01-11 10:00:00", "2.50", "c1", "UK"),
    (9, "C1007", "A", "red mug", "-1", "2011-01-13 00:01:00", "2.50", "c1", "UK"),
    (10, "1008", "A", "damaged", "-900", "2011-01-20 10:00:00", "0", None, "UK"),
    (11, "1009", "A", None, "-5000", "2011-01-21 10:00:00", "0", None, "UK"),
    (12, "1001", "A", "red mug", "n/a", "2011-01-10 09:00:00", "2.50", "c1", "UK"),
    (13, "1010", "D", "jar", "3", "not a date", "1.00", "c3", "UK"),
    (14, None, "D", "jar", "3", "2011-01-15 10:00:00", "0", "c3", "UK"),
]


@pytest.fixture(scope="module")
def result(spark):
    import tempfile

    raw = spark.createDataFrame([(*r, 1, LANDED) for r in GOLDEN], RETAIL_LINES_SCHEMA)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return clean_transactions(raw, dt.datetime(2011, 3, 1), CleaningConfig(), work_folder=f"{work}/w")


def test_row_counts(result):
    assert result.clean.count() == 10
    assert sorted(r["src_id"] for r in result.deleted_log.collect()) == [2, 11]
    assert sorted(r["src_id"] for r in result.quarantine.collect()) == [13, 14]
    assert sorted(r["src_id"] for r in result.change_log.collect()) == [3, 10]


def test_deleted_reasons(result):
    reasons = {r["src_id"]: r["Reason"] for r in result.deleted_log.collect()}
    assert reasons == {2: "duplicate", 11: "extreme"}


def test_line_outcomes(result):
    rows = {r["RowID"]: r for r in result.clean.collect()}
    types = {k: r["TransactionType"] for k, r in rows.items()}
    assert types == {
        1: "SALE",
        3: "SALE",
        4: "SALE",
        5: "SALE",
        6: "RETURN",
        7: "RETURN",
        8: "STOCK_ADJUSTMENT",
        9: "STOCK_ADJUSTMENT",
        10: "STOCK_ADJUSTMENT",
        14: "SALE",
    }
    r3 = rows[3]
    assert (r3["InvoiceNo"], r3["Description"], r3["UnitPrice"], r3["CustomerID"]) == (
        "1001",
        "BLUE POT",
        Decimal("1200.0000"),
        "UNKNOWN",
    )
    assert (rows[4]["UnitPrice"], rows[4]["Flag_ZeroPrice"]) == (Decimal("1100.0000"), 2)
    assert (rows[10]["Quantity"], rows[10]["Flag_ZeroPrice"]) == (-819, 1)
    assert (rows[14]["UnitPrice"], rows[14]["Flag_ZeroPrice"]) == (Decimal("0.0000"), 1)
    assert rows[1]["Flag_ZeroPrice"] is None


def test_quality_report(result):
    got = {
        r["Phase"]: (r["TotalRows"], r["NullCustomer"], r["ZeroPrice"], r["NegativeQty"])
        for r in result.quality_report.collect()
    }
    assert got == {"BeforeCleaning": (13, 0, 3, 5), "AfterCleaning": (10, 2, 2, 5)}


def test_net_sales(result):
    clean = result.clean.withColumnRenamed("RowID", "src_id")
    got = sorted(
        (r["StockCode"], r["Description"], r["InvoiceDate_Date"].isoformat(), r["NetRevenue"], r["NetQuantity"])
        for r in reports.net_sales(clean).collect()
    )
    assert got == [
        ("A", "RED MUG", "2011-01-09", Decimal("-20.0000"), -8),
        ("A", "RED MUG", "2011-01-10", Decimal("25.0000"), 10),
        ("A", "RED MUG", "2011-01-12", Decimal("-10.0000"), -4),
        ("B", "BLUE POT", "2011-01-10", Decimal("8000.0000"), 7),
        ("D", "JAR", "2011-01-15", Decimal("0.0000"), 3),
    ]


def test_sales_returns_agree_with_net_sales(result):
    clean = result.clean.withColumnRenamed("RowID", "src_id")
    net = {(r[0], r[1], r[2]): (r[3], r[4]) for r in reports.net_sales(clean).collect()}
    sr = {
        (r["StockCode"], r["Description"], r["InvoiceDate_Date"]): (r["NetRevenue"], r["NetQuantity"])
        for r in reports.sales_returns(clean).collect()
    }
    assert net == sr


def test_analysis_view(result):
    rows = {r["InvoiceNo"]: tuple(r) for r in reports.analysis_view(result.clean).collect()}
    day = dt.date(2011, 1, 10)
    assert rows["1002"] == (
        "1002", "B", "BLUE POT", 2, Decimal("1100.0000"), Decimal("2200.0000"), dt.datetime(2011, 1, 10, 12), day,
        2011, 1, "c2", "KNOWN", "UK", "SALE",
    )
    assert rows["1008"][3:6] == (-819, Decimal(0), Decimal(0))
    assert rows["1008"][10:] == ("UNKNOWN", "UNKNOWN", "UK", "STOCK_ADJUSTMENT")


def test_backfill_first_switch(spark):
    import tempfile

    raw = spark.createDataFrame([(*r, 1, LANDED) for r in GOLDEN], RETAIL_LINES_SCHEMA)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    res = clean_transactions(raw, dt.datetime(2011, 3, 1), CleaningConfig(backfill_first=True), f"{work}/w")
    rows = {r["RowID"]: r["CustomerID"] for r in res.clean.collect()}
    assert rows[3] == "c1"
    assert rows[10] == "UNKNOWN"


def test_row_quarantine_switch(spark):
    import tempfile

    raw = spark.createDataFrame([(*r, 1, LANDED) for r in GOLDEN], RETAIL_LINES_SCHEMA)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    res = clean_transactions(raw, dt.datetime(2011, 3, 1), CleaningConfig(quarantine_by="row"), f"{work}/w")
    assert sorted(r["src_id"] for r in res.quarantine.collect()) == [12, 13]


def test_audit_all_logs_every_change(spark):
    import tempfile

    raw = spark.createDataFrame([(*r, 1, LANDED) for r in GOLDEN], RETAIL_LINES_SCHEMA)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    res = clean_transactions(raw, dt.datetime(2011, 3, 1), CleaningConfig(audit_all=True), f"{work}/w")
    log = res.change_log.collect()
    by_id = {}
    for r in log:
        by_id.setdefault(r["src_id"], []).append(r)
    # customers filled (3, 10), descriptions normalised or imputed, a cap (10), a price (4)
    assert any(r["OldCustomerID"] is None and r["NewCustomerID"] == "UNKNOWN" for r in by_id[3])
    assert any(r["OldDescription"] is None and r["NewDescription"] == "BLUE POT" for r in by_id[3])
    assert any(r["OldQuantity"] == -900 and r["NewQuantity"] == -819 for r in by_id[10])
    assert any(r["OldUnitPrice"] == 0.0 and r["NewUnitPrice"] == 1100.0 for r in by_id[4])
    assert any(r["OldDescription"] == "red mug" and r["NewDescription"] == "RED MUG" for r in by_id[1])
