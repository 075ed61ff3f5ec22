"""Tolerant parsing of quantity, date and price text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesprep.functions.labels import base_label, filled_customer
from salesprep.functions.parsing import (
    invalid_reason,
    parse_invoice_date,
    parse_quantity,
    parse_unit_price,
)


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "s string").select(expr(F.col("s")).alias("v")).first()["v"]


@pytest.mark.parametrize(
    "text, value",
    [
        ("12", 12),
        ("+6", 6),
        ("-3", -3),
        ("  7  ", 7),
        ("", 0),
        ("   ", 0),
        ("1.5", None),
        ("n/a", None),
        ("3000000000", None),
        ("2147483647", 2147483647),
        ("-2147483648", -2147483648),
        ("+-3", None),
        ("\t7", None),
        (None, None),
    ],
)
def test_quantity(spark, text, value):
    assert _one(spark, parse_quantity, text) == value


@pytest.mark.parametrize(
    "text, value",
    [
        ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
        ("12/1/2010 8:26", dt.datetime(2010, 12, 1, 8, 26)),
        ("01/02/2023 08:05", dt.datetime(2023, 1, 2, 8, 5)),
        ("", dt.datetime(1900, 1, 1)),
        (" 2023-01-02 10:00:00 ", dt.datetime(2023, 1, 2, 10)),
        ("2023-02-29 10:00:00", None),
        ("2/30/2024 10:00", None),
        ("2023-01-02 24:00:00", None),
        ("2023-01-02 10:00:60", None),
        ("02.01.2023", None),
        ("not a date", None),
        ("2023-1-2 10:00:00", None),
        (None, None),
    ],
)
def test_invoice_date(spark, text, value):
    assert _one(spark, parse_invoice_date, text) == value


@pytest.mark.parametrize(
    "text, value",
    [
        ("2.50", Decimal("2.5000")),
        ("1,250.00", Decimal("1250.0000")),
        ("2,55", Decimal("255.0000")),
        ("1,25", Decimal("125.0000")),
        ("0", Decimal("0")),
        ("0.000", Decimal("0")),
        ("-14,276.87", Decimal("-14276.8700")),
        ("5.", Decimal("5")),
        (".5", Decimal("0.5")),
        ("0.00005", Decimal("0.0001")),
        ("", None),
        ("free", None),
        ("1e3", None),
        ("1.2.3", None),
        ("99999999999999.99995", None),
        (None, None),
    ],
)
def test_unit_price(spark, text, value):
    got = _one(spark, parse_unit_price, text)
    assert (got is None and value is None) or got == value


def test_trim_is_spaces_only(spark):
    # a trailing no-break space is not trimmed, so the text is not an integer
    assert _one(spark, parse_quantity, "7\u00a0") is None


def test_invalid_reason_order(spark):
    rows = spark.createDataFrame(
        [("x", "bad", "bad"), ("1", "bad", "bad"), ("1", "", "bad"), ("1", "", "1")],
        "Quantity string, InvoiceDate string, UnitPrice string",
    ).select(invalid_reason().alias("r"))
    assert [r["r"] for r in rows.collect()] == ["Quantity", "InvoiceDate", "UnitPrice", None]


def test_base_label_and_filled_customer(spark):
    df = spark.createDataFrame(
        [("C1", 5, None), ("c2", -1, " "), ("3", 0, " 7 "), (None, -2, "x"), (None, 4, None)],
        "InvoiceNo string, Quantity int, CustomerID string",
    )
    out = df.select(base_label().alias("t"), filled_customer().alias("c")).collect()
    assert [r["t"] for r in out] == ["RETURN", "RETURN", "SALE", "RETURN", "SALE"]
    assert [r["c"] for r in out] == ["UNKNOWN", "UNKNOWN", "7", "x", "UNKNOWN"]


def test_numbers_and_times_that_end_in_a_line_break_are_invalid(spark):
    from salesprep.functions.parsing import parse_invoice_date, parse_quantity, parse_unit_price

    rows = [("6\n", "2.5\n", "2024-01-02 03:04:05\n"), ("6\r\n", "2.5\r\n", "1/2/2024 3:04\r\n")]
    df = spark.createDataFrame(rows, "q string, p string, t string")
    got = df.select(parse_quantity("q"), parse_unit_price("p"), parse_invoice_date("t")).collect()
    assert [tuple(r) for r in got] == [(None, None, None)] * 2
