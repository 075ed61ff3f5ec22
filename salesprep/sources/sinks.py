"""Writers: snapshots, logs, appended histories, clustered layouts, published runs.

All outputs are Parquet. Nothing is updated in place: a run writes new
folders, and a reader finds a finished run by its completion marker.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS_MARKER = "_RUN_COMPLETE"


def snapshot(df: DataFrame, paths: list[str]) -> None:
    """Write independent full copies; fails if any target already exists."""
    for path in paths:
        df.write.mode("errorifexists").parquet(path)


def replace_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` (conformed to ``schema`` when given) as a new table and read it back.

    ``path`` must be a fresh location: a table is never overwritten while it
    may still be read.
    """
    out = df.to(schema) if schema is not None else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append rows to the table at ``path`` (created on first use); return the whole table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = ("InvoiceYear", "InvoiceMonth"),
    sort_by: tuple[str, ...] = ("StockCode",),
    bloom_columns: tuple[str, ...] = ("CustomerID",),
) -> None:
    """Lay out lines for lookups by date, product and customer.

    Folders per invoice year and month give partition pruning for date
    ranges; rows sorted by product within each folder give tight Parquet
    min/max statistics, so a product lookup skips row groups; a Parquet
    bloom filter on the customer lets a customer lookup skip the rest.
    Rows are range-partitioned on the folder columns, the sort columns and
    ``src_id``, so each task writes a few files covering a narrow key range
    of one or two folders, and even a product on a large share of a month's
    lines is spread over several tasks.
    """
    tiebreak = ["src_id"] if "src_id" in df.columns else []
    writer = (
        df.repartitionByRange(*partition_by, *sort_by, *tiebreak)
        .sortWithinPartitions(*partition_by, *sort_by, *tiebreak)
        .write.mode("errorifexists")
        .partitionBy(*partition_by)
    )
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Write the completion marker of a run as a one-line JSON file (the last write)."""
    rows = spark.createDataFrame([(json.dumps(payload, sort_keys=True, default=str),)], "value string")
    rows.coalesce(1).write.mode("errorifexists").text(f"{path}/{SUCCESS_MARKER}")


def run_is_complete(spark: SparkSession, path: str) -> bool:
    """True when the run at ``path`` has its completion marker."""
    return path_exists(spark, f"{path}/{SUCCESS_MARKER}")

