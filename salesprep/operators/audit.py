"""Audited updates: change one column where a condition holds and log both images.

An audited update returns the updated lines and a change log with one row per
*matched* line, changed or not, holding the old and new value of all eight
line columns. A NULL condition counts as not matched. The condition and the
new value are evaluated once from the old row, so the updated lines and the
log always agree; both must be deterministic expressions.

The log keeps the classic audit table's types: quantity as bigint, invoice
time narrowed to a date, price as double. Lines still in raw text form are
read through the tolerant parsers, so unreadable values log as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesprep.functions.parsing import ntz_literal, parse_invoice_date, parse_quantity, parse_unit_price
from salesprep.schema import RAW_TEXT_COLUMNS

CHANGE_LOG_TYPES = {
    "InvoiceNo": T.StringType(),
    "StockCode": T.StringType(),
    "Description": T.StringType(),
    "Quantity": T.LongType(),
    "InvoiceDate": T.DateType(),
    "UnitPrice": T.DoubleType(),
    "CustomerID": T.StringType(),
    "Country": T.StringType(),
}

CHANGE_LOG_COLUMNS = (
    ["src_id"]
    + [f"{side}{c}" for c in RAW_TEXT_COLUMNS for side in ("Old", "New")]
    + ["ChangeDate"]
)


def _log_value(df: DataFrame, name: str, value: Column) -> Column:
    """Value of one column in the log's type, parsing raw text where needed."""
    is_text = isinstance(df.schema[name].dataType, T.StringType)
    if is_text and name == "Quantity":
        value = parse_quantity(value)
    elif is_text and name == "InvoiceDate":
        value = parse_invoice_date(value)
    elif is_text and name == "UnitPrice":
        value = parse_unit_price(value)
    if name == "InvoiceDate":
        return F.to_date(value)
    return value.cast(CHANGE_LOG_TYPES[name])


def change_log(df: DataFrame, new_values: dict[str, Column], run_ts) -> DataFrame:
    """Log rows for every row of ``df`` with the given new values.

    ``df`` holds the old images; ``new_values`` maps a column name to its new
    value expression over the old row.
    """
    cols = [F.col("src_id")]
    for name in RAW_TEXT_COLUMNS:
        old = F.col(name)
        new = new_values.get(name, old)
        cols.append(_log_value(df, name, old).alias(f"Old{name}"))
        cols.append(_log_value(df, name, new).alias(f"New{name}"))
    cols.append(ntz_literal(run_ts).alias("ChangeDate"))
    return df.select(*cols)


def audited_update(
    df: DataFrame, column: str, value: Column, condition: Column, run_ts
) -> tuple[DataFrame, DataFrame]:
    """Set ``column`` to ``value`` where ``condition`` holds; return (lines, changes).

    ``value`` may be any deterministic expression over the row, including
    columns produced by a window or a join that the caller attached
    beforehand (the correlated form of an update).
    """
    if column not in df.columns:
        raise ValueError(f"unknown column {column!r}")
    target_type = df.schema[column].dataType
    new_value = value.cast(target_type)
    matched = F.coalesce(condition, F.lit(False))
    updated = df.withColumn(column, F.when(matched, new_value).otherwise(F.col(column)))
    changes = change_log(df.filter(matched), {column: new_value}, run_ts)
    return updated, changes


def audited_set(
    df: DataFrame, column: str, value, condition: Column, run_ts
) -> tuple[DataFrame, DataFrame]:
    """Set ``column`` to a constant where ``condition`` holds; return (lines, changes)."""
    return audited_update(df, column, F.lit(value), condition, run_ts)
