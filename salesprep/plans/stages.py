"""Shared stage chains over typed lines.

Several jobs need lines whose transaction types were judged by return
matching. The daily reports also need descriptions from the product master,
prices for lines without one, and capped adjustments. They get these on day
totals instead of lines: lines are summed per product, description, day and
type first, and only those sums meet the lookup tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.functions.labels import filled_customer
from salesprep.functions.parsing import trim_spaces
from salesprep.operators.cleaning import normalize_text, product_master
from salesprep.operators.pricing import cap_outliers, group_median, percentile_threshold
from salesprep.operators.reports import DAY_KEYS, add_line_amount
from salesprep.operators.returns import label_transactions, match_returns, reclassify_returns
from salesprep.schema import PRICE_TYPE, SALE, STOCK_ADJUSTMENT


def labelled_lines(typed: DataFrame) -> DataFrame:
    """Typed lines with the filled customer and the base transaction label."""
    return label_transactions(typed.withColumn("CustomerID", filled_customer("CustomerID")))


def judged_lines(typed: DataFrame, match_unknown: bool = True) -> DataFrame:
    """Filled, labelled lines whose returns have been matched and judged."""
    labelled = labelled_lines(typed)
    return reclassify_returns(labelled, match_returns(labelled, match_unknown=match_unknown))


def _day_totals(lines: DataFrame, *more: str) -> DataFrame:
    """``LineAmount`` and ``Quantity`` summed per product, description, day, type and ``more``."""
    lines = add_line_amount(normalize_text(lines)).withColumn("InvoiceDate_Date", F.to_date("InvoiceDate"))
    return lines.groupBy(*DAY_KEYS, "TransactionType", *more).agg(
        F.sum("LineAmount").alias("LineAmount"), F.sum("Quantity").alias("Quantity")
    )


def _described(totals: DataFrame, master: DataFrame) -> DataFrame:
    """Totals without a description take their product's from the master."""
    names = master.select(F.col("StockCode").alias("_mk"), F.upper(trim_spaces("TOP_Desc")).alias("_md"))
    found = totals.join(names, (F.col("StockCode") == F.col("_mk")) & F.col("Description").isNull(), "left")
    return found.withColumn("Description", F.coalesce("Description", "_md")).drop("_mk", "_md")


def sale_and_return_totals(typed: DataFrame) -> DataFrame:
    """Day totals of sales and valid returns.

    Sales at price zero with a positive quantity count at their product's
    median positive price. Returns are matched on the recorded prices.
    """
    lines = judged_lines(typed).filter(F.col("TransactionType") != STOCK_ADJUSTMENT)
    unpriced = (F.col("TransactionType") == SALE) & (F.col("UnitPrice") == 0) & (F.col("Quantity") > 0)
    totals = _day_totals(lines.withColumn("_unpriced", unpriced), "_unpriced")
    medians = group_median(typed).select(
        F.col("StockCode").alias("_pk"), F.col("MedianDecimal").cast(PRICE_TYPE).alias("_price")
    )
    priced = totals.join(medians, (F.col("StockCode") == F.col("_pk")) & F.col("_unpriced"), "left")
    amount = F.coalesce(F.col("Quantity") * F.col("_price"), F.col("LineAmount"))
    return _described(priced.withColumn("LineAmount", amount).drop("_pk", "_price", "_unpriced"), product_master(typed))


def adjustment_totals(typed: DataFrame) -> DataFrame:
    """Day totals of stock adjustments, each capped at the 99th percentile of absolute quantity over all typed lines."""
    lines, _ = cap_outliers(judged_lines(typed), percentile_threshold(typed))
    return _described(_day_totals(lines.filter(F.col("TransactionType") == STOCK_ADJUSTMENT)), product_master(typed))
