"""Streaming jobs run as backfills over a folder of landed tables.

Each job treats ``<folder>/retail_lines.parquet`` (or ``line_updates``) as
the landed files of a stream, runs the streaming query on everything
available with fresh checkpoint and output folders under the shared work
folder, and returns the output table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.schema import RAW_COLUMNS, RETAIL_LINES_SCHEMA
from salesprep.session import new_work_folder
from salesprep.sources import tables
from salesprep.streaming import landing, matching, merges
from salesprep.streaming.matching import labelled_stream

LINES_GLOB = "retail_lines.parquet"
UPDATES_GLOB = "line_updates.parquet"


def stream_typed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed valid lines from the landing stream, each src_id once."""
    work = new_work_folder(spark, "stream-typed")
    landing.start_typed_lines(spark, folder, f"{work}/out", f"{work}/checkpoint", LINES_GLOB)
    return spark.read.parquet(f"{work}/out/typed").drop("epoch")


def stream_dedup_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines with redelivered copies dropped."""
    work = new_work_folder(spark, "stream-dedup")
    landing.start_dedup_redelivered(spark, folder, f"{work}/out", f"{work}/checkpoint", LINES_GLOB)
    return spark.read.schema(RETAIL_LINES_SCHEMA).parquet(f"{work}/out")


def stream_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines per invoice hour, lines up to 48 hours late included."""
    work = new_work_folder(spark, "stream-hourly")
    landing.start_hourly_revenue(spark, folder, f"{work}/out", f"{work}/checkpoint", LINES_GLOB)
    return landing.hourly_revenue(spark.read.parquet(f"{work}/out")).drop("final")


def stream_batch_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One metrics row per landed batch."""
    work = new_work_folder(spark, "stream-batch-metrics")
    landing.start_batch_quality_metrics(spark, folder, f"{work}/out", f"{work}/checkpoint", LINES_GLOB)
    return landing.batch_quality_history(spark.read.parquet(f"{work}/out"))


def stream_late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and maximum lateness per feed and lateness bucket."""
    work = new_work_folder(spark, "stream-lateness")
    landing.start_late_line_report(
        spark, folder, tables.landing_batches(spark, folder), f"{work}/out", f"{work}/checkpoint", LINES_GLOB
    )
    return landing.latest_epoch(spark.read.parquet(f"{work}/out"))


def stream_return_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest-sale matches of returns, kept current as lines land."""
    work = new_work_folder(spark, "stream-matching")
    matching.start_return_matching(labelled_stream(spark, folder, LINES_GLOB), f"{work}/out", f"{work}/checkpoint")
    return matching.current_matches(spark, f"{work}/out").drop("lag_days")


def stream_upsert_line_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines with the correction stream merged in, whatever the arrival order."""
    work = new_work_folder(spark, "stream-upsert")
    merges.start_upsert_line_updates(
        spark, tables.retail_lines(spark, folder), folder, f"{work}/out", f"{work}/checkpoint", UPDATES_GLOB
    )
    return merges.current_lines(merges.line_store(spark, f"{work}/out").read("lines")).select(
        "src_id", *RAW_COLUMNS[1:], "batch_id", "landed_at", F.col("last_update_id")
    )
