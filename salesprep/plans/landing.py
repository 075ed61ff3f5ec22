"""Landing jobs: ingest landed files and lay typed lines out for lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.functions.labels import filled_customer
from salesprep.schema import RAW_COLUMNS
from salesprep.session import new_work_folder
from salesprep.sources import sinks, tables


def ingest(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per ``src_id`` exactly as delivered, with feed and file name attached.

    Lines are de-duplicated before the manifest join, and the manifest is
    reduced to the few columns needed; batches missing from the manifest
    keep NULL feed and file name.
    """
    lines = tables.distinct_lines(raw, [*RAW_COLUMNS, "batch_id", "landed_at"])
    manifest = batches.select("batch_id", "source", "file_name")
    return lines.join(manifest, "batch_id", "left").select(
        *RAW_COLUMNS, "batch_id", "landed_at", "source", "file_name"
    )


def ingest_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed lines with the declared all-text schema, write the raw table and two snapshots.

    The raw table and both snapshots go to a fresh run folder; snapshots are
    written with ``errorifexists`` so an existing snapshot is never
    overwritten. Returns the raw table as written.
    """
    out = new_work_folder(spark, "ingest")
    raw = ingest(tables.retail_lines(spark, folder), tables.landing_batches(spark, folder))
    raw.write.mode("errorifexists").parquet(f"{out}/raw")
    written = spark.read.schema(raw.schema).parquet(f"{out}/raw")
    sinks.snapshot(written, [f"{out}/backup", f"{out}/backup2"])
    return written


def clustered_lines(typed: DataFrame) -> DataFrame:
    """Typed lines with the filled customer and the invoice year and month."""
    return typed.withColumn("CustomerID", filled_customer("CustomerID")).withColumns(
        {"InvoiceYear": F.year("InvoiceDate"), "InvoiceMonth": F.month("InvoiceDate")}
    )


def write_clustered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed lines by invoice year and month, sorted by product; return the table read back."""
    out = f"{new_work_folder(spark, 'clustered')}/lines"
    lines = clustered_lines(tables.typed_lines(tables.retail_lines(spark, folder)))
    sinks.write_clustered(lines, out)
    return spark.read.schema(lines.schema).parquet(out).select(*lines.columns)
