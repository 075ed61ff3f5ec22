"""Tolerant parsing of the raw text columns, as native Spark column expressions.

Every parser returns NULL for text it cannot read, so one definition serves
the validity counts, the typed table and both quarantine rules. Nothing here
depends on the session time zone: times are assembled field by field into a
zone-less timestamp.

Accepted forms (after trimming U+0020 spaces only):

- Quantity: empty text (read as 0) or an optional sign and digits that fit a
  32-bit integer. ``+6`` is 6; ``1.5``, ``n/a`` and ``3000000000`` fail.
- InvoiceDate: empty text (read as 1900-01-01 00:00:00), ``yyyy-MM-dd
  HH:mm:ss`` or ``M/d/yyyy H:mm`` naming a real calendar time.
- UnitPrice: every comma removed, then an optional sign and digits with at
  most one decimal point, rounded half up to four places and fitting
  decimal(18,4). So ``1,250.00`` is 1250 and ``2,55`` is 255; empty text,
  words and exponents fail.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesprep.schema import PRICE_TYPE

# Integer text: optional sign, then digits.
QUANTITY_PATTERN = r"^[+-]?[0-9]+\z"
# ISO time with seconds, fixed widths.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Legacy feed time: month, day and hour with one or two digits, no seconds.
MDY_TIME_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"
# Plain decimal: optional sign, digits with at most one point, one digit at least.
PRICE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

EMPTY_DATE_VALUE = "1900-01-01 00:00:00"


def ntz_literal(value) -> Column:
    """A zone-less timestamp from a datetime, text or column, the same in every time zone.

    A Python ``datetime`` is passed as text, because a datetime literal is
    converted through the local time zone of the Python process.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces; other white space stays."""
    return F.trim(_col(c), F.lit(" "))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with empty text made NULL."""
    return F.nullif(trim_spaces(c), F.lit(""))


def parse_quantity(c: str | Column = "Quantity") -> Column:
    """Integer quantity, 0 for empty text, NULL when unreadable."""
    t = trim_spaces(c)
    return F.when(t == "", F.lit(0)).when(t.rlike(QUANTITY_PATTERN), t.try_cast("int"))


def _time_of(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    in_range = (h <= 23) & (mi <= 59) & (s <= 59)
    return F.when(in_range, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def parse_invoice_date(c: str | Column = "InvoiceDate") -> Column:
    """Zone-less invoice time, 1900-01-01 for empty text, NULL when unreadable."""
    t = trim_spaces(c)
    iso = _time_of(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"),
        F.substring(t, 12, 2).cast("int"),
        F.substring(t, 15, 2).cast("int"),
        F.substring(t, 18, 2).cast("int"),
    )
    parts = F.split(t, "[/ :]")
    mdy = _time_of(
        parts.getItem(2).cast("int"),
        parts.getItem(0).cast("int"),
        parts.getItem(1).cast("int"),
        parts.getItem(3).cast("int"),
        parts.getItem(4).cast("int"),
        F.lit(0),
    )
    return (
        F.when(t == "", F.lit(EMPTY_DATE_VALUE).cast("timestamp_ntz"))
        .when(t.rlike(ISO_TIME_PATTERN), iso)
        .when(t.rlike(MDY_TIME_PATTERN), mdy)
    )


def price_text(c: str | Column = "UnitPrice") -> Column:
    """Trimmed price text with every comma removed."""
    return F.replace(trim_spaces(c), F.lit(","), F.lit(""))


def parse_unit_price(c: str | Column = "UnitPrice") -> Column:
    """decimal(18,4) price, NULL when unreadable or out of range."""
    t = price_text(c)
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast(PRICE_TYPE))


def invalid_reason(
    quantity: str | Column = "Quantity",
    invoice_date: str | Column = "InvoiceDate",
    unit_price: str | Column = "UnitPrice",
) -> Column:
    """First column that fails to parse, in the order Quantity, InvoiceDate, UnitPrice."""
    return (
        F.when(parse_quantity(quantity).isNull(), F.lit("Quantity"))
        .when(parse_invoice_date(invoice_date).isNull(), F.lit("InvoiceDate"))
        .when(parse_unit_price(unit_price).isNull(), F.lit("UnitPrice"))
    )


def is_valid_line() -> Column:
    """True when quantity, date and price all parse."""
    return (
        parse_quantity("Quantity").isNotNull()
        & parse_invoice_date("InvoiceDate").isNotNull()
        & parse_unit_price("UnitPrice").isNotNull()
    )


def typed_projection(load_ts: Column | None = None) -> list[Column]:
    """Columns of a typed line computed from the raw text columns."""
    cols = [
        F.col("src_id"),
        trim_spaces("InvoiceNo").alias("InvoiceNo"),
        trim_spaces("StockCode").alias("StockCode"),
        blank_to_null("Description").alias("Description"),
        parse_quantity("Quantity").alias("Quantity"),
        parse_invoice_date("InvoiceDate").alias("InvoiceDate"),
        parse_unit_price("UnitPrice").alias("UnitPrice"),
        blank_to_null("CustomerID").alias("CustomerID"),
        trim_spaces("Country").alias("Country"),
    ]
    if load_ts is not None:
        cols.append(ntz_literal(load_ts).alias("LoadDate"))
    return cols
