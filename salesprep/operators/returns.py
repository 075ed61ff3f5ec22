"""Transaction labels and matching of returns to sales.

A return's candidates are sales with the same product, price and customer
whose calendar day lies within two days of the return's day. The nearest
candidate wins, ties going to the smallest ``src_id``; one sale may serve many
returns. The return is judged a valid ``RETURN`` when its absolute quantity
is at most the matched sale's quantity, else a ``STOCK_ADJUSTMENT``.

A band join on the day would compare every return with every sale of its key,
which is quadratic when one key (a busy product bought by walk-in customers)
holds much of the data. Instead:

1. Sales shrink to one row per (product, price, customer, day): the smallest
   ``src_id`` and its quantity. Only that sale can win on that day.
2. Each return expands to its five candidate days and meets the reduced sales
   in a plain equi-join on (product, price, customer, day).
3. The nearest candidate per return is the minimum of (distance, sale id).

Each return therefore meets at most five rows, and the reduced sales side
holds one row per key and day however many sales share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.functions.labels import base_label
from salesprep.schema import RETURN, SALE, STOCK_ADJUSTMENT, UNKNOWN_CUSTOMER

MATCH_KEYS = ["StockCode", "UnitPrice", "CustomerID"]


def label_transactions(typed: DataFrame, prefix: str = "C") -> DataFrame:
    """Add ``TransactionType``: RETURN for a credit invoice or negative quantity, else SALE."""
    return typed.withColumn("TransactionType", base_label("InvoiceNo", "Quantity", prefix))


def match_returns(
    labelled: DataFrame,
    tolerance_days: int = 2,
    match_unknown: bool = True,
    unknown: str = UNKNOWN_CUSTOMER,
) -> DataFrame:
    """Nearest sale per return: ``ReturnRow, SaleRow, NewType`` plus ``lag_days``.

    ``labelled`` holds typed lines with the filled customer and
    ``TransactionType`` from :func:`label_transactions`. NULL keys never
    match. With ``match_unknown=False`` lines of the sentinel customer take
    no part. ``lag_days`` is the return's day minus the sale's day.
    """
    rows = labelled.filter(
        F.col("StockCode").isNotNull() & F.col("UnitPrice").isNotNull() & F.col("CustomerID").isNotNull()
    )
    if not match_unknown:
        rows = rows.filter(F.col("CustomerID") != unknown)
    rows = rows.withColumn("_day", F.to_date("InvoiceDate"))

    sales = (
        rows.filter(F.col("TransactionType") == SALE)
        .groupBy(*MATCH_KEYS, "_day")
        .agg(
            F.min("src_id").alias("SaleRow"),
            F.min_by("Quantity", "src_id").alias("_sale_qty"),
        )
        .select(
            *[F.col(k).alias(f"_s{k}") for k in MATCH_KEYS],
            F.col("_day").alias("_sday"),
            "SaleRow",
            "_sale_qty",
        )
    )
    offsets = F.sequence(F.lit(-tolerance_days), F.lit(tolerance_days))
    returns = (
        rows.filter(F.col("TransactionType") == RETURN)
        .select(
            F.col("src_id").alias("ReturnRow"),
            *MATCH_KEYS,
            F.col("Quantity").alias("_ret_qty"),
            F.explode(offsets).alias("_off"),
            "_day",
        )
        .withColumn("_cday", F.date_add("_day", F.col("_off")))
    )
    cond = [returns[k] == sales[f"_s{k}"] for k in MATCH_KEYS] + [returns["_cday"] == sales["_sday"]]
    cands = returns.join(sales, cond, "inner")
    best = cands.groupBy("ReturnRow").agg(
        F.min(
            F.struct(
                F.abs("_off").alias("dist"),
                F.col("SaleRow").alias("sale"),
                F.col("_sale_qty").alias("sale_qty"),
                F.col("_ret_qty").alias("ret_qty"),
                (-F.col("_off")).alias("lag"),
            )
        ).alias("_b")
    )
    return best.select(
        "ReturnRow",
        F.col("_b.sale").alias("SaleRow"),
        F.when(F.abs(F.col("_b.ret_qty").cast("bigint")) <= F.col("_b.sale_qty"), F.lit(RETURN))
        .otherwise(F.lit(STOCK_ADJUSTMENT))
        .alias("NewType"),
        F.col("_b.lag").cast("int").alias("lag_days"),
    )


def reclassify_returns(labelled: DataFrame, matches: DataFrame) -> DataFrame:
    """Final ``TransactionType``: sales stay, matched returns take their judged type,
    unmatched returns become stock adjustments.

    Only return lines meet the matches; sale lines pass through unshuffled.
    """
    sales = labelled.filter(F.col("TransactionType") == SALE)
    rets = labelled.filter(F.col("TransactionType") != SALE)
    m = matches.select(F.col("ReturnRow").alias("_rr"), F.col("NewType").alias("_nt"))
    judged = (
        rets.join(m, rets["src_id"] == m["_rr"], "left")
        .withColumn("TransactionType", F.coalesce(F.col("_nt"), F.lit(STOCK_ADJUSTMENT)))
        .drop("_rr", "_nt")
    )
    return sales.unionByName(judged)


def type_counts(df: DataFrame) -> DataFrame:
    """Lines per final transaction type: ``TransactionType, TotalRows``."""
    return df.groupBy("TransactionType").agg(F.count(F.lit(1)).alias("TotalRows"))


def return_adjustment_totals(df: DataFrame) -> DataFrame:
    """One row: ``ValidReturn`` and ``Adjustments`` line counts (NULL on empty input)."""
    return df.agg(
        F.sum(F.when(F.col("TransactionType") == RETURN, 1).otherwise(0)).cast("bigint").alias("ValidReturn"),
        F.sum(F.when(F.col("TransactionType") == STOCK_ADJUSTMENT, 1).otherwise(0))
        .cast("bigint")
        .alias("Adjustments"),
    )


def return_lag_distribution(matches: DataFrame) -> DataFrame:
    """Matched returns per day lag (return day minus sale day) and judged type."""
    return matches.groupBy("lag_days", "NewType").agg(F.count(F.lit(1)).alias("returns"))
