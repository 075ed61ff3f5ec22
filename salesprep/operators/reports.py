"""Derived columns, daily reports, the quality report and the analysis view.

Daily reports group by (StockCode, Description, InvoiceDate_Date), so a
product recorded under two descriptions has two rows a day. Amounts are
exact decimals: ``Quantity * UnitPrice`` is decimal(29,4) and its sums
decimal(38,4).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.functions.labels import line_amount
from salesprep.functions.parsing import ntz_literal
from salesprep.schema import RETURN, SALE, STOCK_ADJUSTMENT, UNKNOWN_CUSTOMER

DAY_KEYS = ["StockCode", "Description", "InvoiceDate_Date"]

ANALYSIS_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "UnitPrice",
    "LineAmount",
    "InvoiceDate",
    "InvoiceDate_Date",
    "InvoiceYear",
    "InvoiceMonth",
    "CustomerID",
    "CustomerType",
    "Country",
    "TransactionType",
]

MONEY = "decimal(38,4)"


def add_line_amount(df: DataFrame) -> DataFrame:
    """``LineAmount = Quantity * UnitPrice``; recompute after either input changes."""
    return df.withColumn("LineAmount", line_amount())


def add_reporting_columns(df: DataFrame, unknown: str = UNKNOWN_CUSTOMER) -> DataFrame:
    """``InvoiceDate_Date, InvoiceYear, InvoiceMonth`` and ``CustomerType``."""
    return df.withColumns(
        {
            "InvoiceDate_Date": F.to_date("InvoiceDate"),
            "InvoiceYear": F.year("InvoiceDate"),
            "InvoiceMonth": F.month("InvoiceDate"),
            "CustomerType": F.when(F.col("CustomerID") == unknown, F.lit("UNKNOWN")).otherwise(
                F.lit("KNOWN")
            ),
        }
    )


def _with_day(df: DataFrame) -> DataFrame:
    if "InvoiceDate_Date" not in df.columns:
        df = df.withColumn("InvoiceDate_Date", F.to_date("InvoiceDate"))
    if "LineAmount" not in df.columns:
        df = add_line_amount(df)
    return df


def net_sales(clean: DataFrame) -> DataFrame:
    """Net revenue and quantity per product, description and day over sales and returns."""
    d = _with_day(clean).filter(F.col("TransactionType").isin(SALE, RETURN))
    return d.groupBy(*DAY_KEYS).agg(
        F.sum("LineAmount").cast(MONEY).alias("NetRevenue"),
        F.sum("Quantity").cast("bigint").alias("NetQuantity"),
    )


def sales_returns(clean: DataFrame) -> DataFrame:
    """Sales, returns (signed) and net figures per product, description and day."""
    d = _with_day(clean).filter(F.col("TransactionType").isin(SALE, RETURN))
    is_sale = F.col("TransactionType") == SALE
    zero_money = F.lit(0).cast(MONEY)
    agg = d.groupBy(*DAY_KEYS).agg(
        F.sum(F.when(is_sale, F.col("LineAmount")).otherwise(zero_money)).cast(MONEY).alias("SaleRevenue"),
        F.sum(F.when(~is_sale, F.col("LineAmount")).otherwise(zero_money)).cast(MONEY).alias("ReturnRevenue"),
        F.sum(F.when(is_sale, F.col("Quantity")).otherwise(0)).cast("bigint").alias("SaleQuantity"),
        F.sum(F.when(~is_sale, F.col("Quantity")).otherwise(0)).cast("bigint").alias("ReturnQuantity"),
    )
    return agg.select(
        *DAY_KEYS,
        "SaleRevenue",
        "ReturnRevenue",
        (F.col("SaleRevenue") + F.col("ReturnRevenue")).cast(MONEY).alias("NetRevenue"),
        "SaleQuantity",
        "ReturnQuantity",
        (F.col("SaleQuantity") + F.col("ReturnQuantity")).alias("NetQuantity"),
    )


def top_returns(daily: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` product-days with the lowest (most negative) ``ReturnRevenue``.

    Ties go by the day keys ascending, NULLs first. Spark plans this as a
    per-partition top-n and a merge of those, never a full sort.
    """
    return daily.orderBy(
        F.asc("ReturnRevenue"),
        F.asc_nulls_first("StockCode"),
        F.asc_nulls_first("Description"),
        F.asc_nulls_first("InvoiceDate_Date"),
    ).limit(n)


def stock_adjustments(clean: DataFrame) -> DataFrame:
    """Amount and quantity of stock adjustments per product, description and day."""
    d = _with_day(clean).filter(F.col("TransactionType") == STOCK_ADJUSTMENT)
    return d.groupBy(*DAY_KEYS).agg(
        F.sum("LineAmount").cast(MONEY).alias("AdjAmount"),
        F.sum("Quantity").cast("bigint").alias("AdjQty"),
    )


def phase_metrics(df: DataFrame, phase: str, run_ts, unknown_counts_missing: bool) -> DataFrame:
    """One quality-report row: ``TotalRows, NullCustomer, ZeroPrice, NegativeQty``.

    Before cleaning a missing customer is a NULL; after cleaning it is the
    sentinel, so ``unknown_counts_missing`` chooses which to count.
    """
    missing = (
        F.col("CustomerID") == UNKNOWN_CUSTOMER if unknown_counts_missing else F.col("CustomerID").isNull()
    )
    return df.agg(
        ntz_literal(run_ts).alias("ReportDate"),
        F.lit(phase).alias("Phase"),
        F.count(F.lit(1)).alias("TotalRows"),
        F.count_if(F.coalesce(missing, F.lit(False))).alias("NullCustomer"),
        F.count_if(F.coalesce(F.col("UnitPrice") == 0, F.lit(False))).alias("ZeroPrice"),
        F.count_if(F.coalesce(F.col("Quantity") < 0, F.lit(False))).alias("NegativeQty"),
    )


def quality_report(before: DataFrame, after: DataFrame, run_ts) -> DataFrame:
    """Two rows, ``BeforeCleaning`` and ``AfterCleaning``, one aggregate per table.

    ``before`` has typed Quantity and UnitPrice (or parsable text); ``after``
    is the clean table.
    """
    b = phase_metrics(before, "BeforeCleaning", run_ts, unknown_counts_missing=False)
    a = phase_metrics(after, "AfterCleaning", run_ts, unknown_counts_missing=True)
    return b.unionByName(a)


def row_counts(clean: DataFrame, deleted_log: DataFrame, quarantine: DataFrame) -> DataFrame:
    """One row: ``RowsClean, RowsDeletedLog, RowsQuarantine``."""
    c = clean.agg(F.count(F.lit(1)).alias("RowsClean"))
    d = deleted_log.agg(F.count(F.lit(1)).alias("RowsDeletedLog"))
    q = quarantine.agg(F.count(F.lit(1)).alias("RowsQuarantine"))
    return c.crossJoin(d).crossJoin(q)


def analysis_view(clean: DataFrame) -> DataFrame:
    """Flat 14-column table of all cleaned lines for BI tools.

    Date parts and the customer type are recomputed from the final values;
    ``RowID``, ``LoadDate`` and the zero-price flag are left out.
    """
    d = add_reporting_columns(add_line_amount(clean))
    return d.select(*ANALYSIS_COLUMNS)


def register_views(
    clean: DataFrame,
    prefix: str = "",
) -> dict[str, DataFrame]:
    """Expose the four reports to SQL by name; returns the registered frames."""
    views = {
        f"{prefix}vNetSales": net_sales(clean),
        f"{prefix}vSalesReturn": sales_returns(clean),
        f"{prefix}vStockAdjustments": stock_adjustments(clean),
        f"{prefix}vAnalysis": analysis_view(clean),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
