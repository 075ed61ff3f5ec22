"""Jobs answering with sketches: cheap on very large data, within stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesprep.operators import sketches
from salesprep.session import materialize, new_work_folder
from salesprep.sources import tables


def _typed(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return tables.typed_lines(tables.retail_lines(spark, folder), columns=list(columns))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return sketches.approx_distinct_by_month(_typed(spark, folder, "InvoiceDate", "CustomerID"))


def approx_quantity_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of absolute quantity."""
    return sketches.approx_abs_quantity_percentiles(_typed(spark, folder, "Quantity"))


def approx_median_price_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median positive price per product."""
    return sketches.approx_group_median(_typed(spark, folder, "StockCode", "UnitPrice"))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products on at least one percent of all lines."""
    lines = tables.distinct_lines(tables.retail_lines(spark, folder), ["src_id", "StockCode"])
    return sketches.heavy_hitters(lines)


def trailing_quantity_p99(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 99th percentile of absolute quantity over the year of landed lines that ends with each month.

    The summaries are stored per batch; the percentiles read nothing else.
    """
    typed = tables.typed_lines(
        tables.retail_lines(spark, folder), extra=["batch_id", "landed_at"], columns=["Quantity", "batch_id", "landed_at"]
    )
    summaries = materialize(sketches.batch_summaries(typed), f"{new_work_folder(spark, 'summaries')}/quantities")
    return sketches.trailing_percentile(summaries).withColumnRenamed("value", "p99_quantity")
