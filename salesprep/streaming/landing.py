"""Streaming jobs over landed invoice lines.

- :func:`start_dedup_redelivered`: pass each ``src_id`` on once, however
  late its copies land (state: seen ids, kept in RocksDB).
- :func:`start_typed_lines`: type valid lines, quarantine invalid ones.
- :func:`start_batch_quality_metrics`: metrics per landed batch.
- :func:`start_hourly_revenue`: revenue per invoice hour, counting lines
  that land at most 48 hours after their hour ends, with a mark on hours that
  can no longer change.
- :func:`start_late_line_report`: how late lines land, per feed.

Each ``start_*`` runs the query on everything available now and returns
when done; run it again with the same folders to take in newly landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.functions.parsing import (
    invalid_reason,
    is_valid_line,
    parse_invoice_date,
    parse_quantity,
    parse_unit_price,
    trim_spaces,
    typed_projection,
)
from salesprep.schema import RAW_COLUMNS
from salesprep.streaming.common import landing_stream, run_available, use_rocksdb_state

LATENESS_BUCKETS = [("<1h", 1), ("1h-1d", 24), ("1d-7d", 24 * 7), ("7d-30d", 24 * 30)]


def start_dedup_redelivered(
    spark: SparkSession, landing: str, out: str, checkpoint: str, file_glob: str = "*.parquet"
) -> None:
    """Append each newly seen line once to the Parquet table at ``out``."""
    use_rocksdb_state(spark)
    lines = landing_stream(spark, landing, file_glob).dropDuplicates(["src_id"])
    run_available(
        lines.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    )


def start_typed_lines(
    spark: SparkSession, landing: str, out: str, checkpoint: str, file_glob: str = "*.parquet"
) -> None:
    """Write typed valid lines to ``out/typed`` and invalid raw lines to ``out/quarantine``.

    Copies are dropped by ``src_id`` whenever they land. Every micro-batch
    writes to folders named by its batch id with overwrite, so a batch that
    is replayed after a failure replaces its own output.
    """
    use_rocksdb_state(spark)
    lines = landing_stream(spark, landing, file_glob).dropDuplicates(["src_id"])

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.withColumn("_ok", is_valid_line()).persist()
        batch.filter("_ok").select(*typed_projection(), "batch_id", "landed_at").write.mode("overwrite").parquet(
            f"{out}/typed/epoch={epoch}"
        )
        batch.filter(~F.col("_ok")).select(*RAW_COLUMNS, invalid_reason().alias("reason")).write.mode(
            "overwrite"
        ).parquet(f"{out}/quarantine/epoch={epoch}")
        batch.unpersist()

    run_available(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def start_batch_quality_metrics(
    spark: SparkSession, landing: str, out: str, checkpoint: str, file_glob: str = "*.parquet"
) -> None:
    """Append each micro-batch's metrics per landed batch to ``out/epoch=<id>``.

    Each ``src_id`` counts once, in the batch that brought it first, in
    whatever order files arrive. The ids seen are kept in the state store for good. A batch that
    spans micro-batches has several rows; ``batch_quality_history`` adds them up.
    """
    use_rocksdb_state(spark)
    q = parse_quantity("Quantity")
    p = parse_unit_price("UnitPrice")
    lines = landing_stream(spark, landing, file_glob).dropDuplicates(["src_id"])

    def write(batch: DataFrame, epoch: int) -> None:
        metrics = batch.groupBy("batch_id", "landed_at").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~is_valid_line()).alias("invalid_lines"),
            F.count_if(F.col("CustomerID").isNull() | (trim_spaces("CustomerID") == "")).alias("null_customer"),
            F.count_if(F.coalesce(p == 0, F.lit(False))).alias("zero_price"),
            F.count_if(F.coalesce(q < 0, F.lit(False))).alias("negative_qty"),
        )
        metrics.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    run_available(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def batch_quality_history(parts: DataFrame) -> DataFrame:
    """One row per landed batch from the rows that the micro-batches wrote."""
    counts = ("lines", "invalid_lines", "null_customer", "zero_price", "negative_qty")
    return parts.groupBy("batch_id", "landed_at").agg(*(F.sum(c).alias(c) for c in counts))


def start_hourly_revenue(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    allowed_lateness_hours: int = 48,
) -> None:
    """Append each micro-batch's revenue and lines per invoice hour to ``out/epoch=<id>``.

    A typed line falls in the hour starting at its invoice time truncated to
    the hour and counts only if it landed at most ``allowed_lateness_hours``
    after that hour ended. Only the line's own times decide that, so files may land in any
    order and a wrong invoice date touches no other hour. Each ``src_id`` counts once; the ids seen
    are kept in the state store for good. ``hourly_revenue`` adds the rows up.
    """
    use_rocksdb_state(spark)
    lines = landing_stream(spark, landing, file_glob).dropDuplicates(["src_id"])
    amount = parse_quantity("Quantity").cast("decimal(10,0)") * parse_unit_price("UnitPrice")
    hour = F.date_trunc("hour", parse_invoice_date("InvoiceDate")).cast("timestamp_ntz")
    counts = F.col("landed_at") <= F.col("final_after")

    def write(batch: DataFrame, epoch: int) -> None:
        placed = batch.filter(is_valid_line()).withColumn("window_start", hour)
        placed = placed.withColumn("final_after", F.col("window_start") + F.expr(f"INTERVAL {allowed_lateness_hours + 1} HOURS"))
        hourly = placed.groupBy("window_start", "final_after").agg(
            F.count_if(counts).alias("lines"),
            F.sum(F.when(counts, amount)).cast("decimal(38,4)").alias("revenue"),
            F.max("landed_at").alias("landed_until"),
        )
        hourly.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    run_available(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def hourly_revenue(parts: DataFrame) -> DataFrame:
    """``window_start, lines, revenue, final`` per invoice hour from the rows that the micro-batches wrote.

    ``final`` marks hours that lines landing from now on can't change: landing
    has passed the last time at which a line of that hour counts.
    """
    now = parts.agg(F.max("landed_until").alias("_now"))
    hours = parts.groupBy("window_start", "final_after").agg(F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    final = (F.col("final_after") < F.col("_now")).alias("final")
    return hours.filter("lines > 0").crossJoin(F.broadcast(now)).select("window_start", "lines", "revenue", final)


def lateness_bucket(hours: F.Column) -> F.Column:
    """'<1h' (negative included), '1h-1d', '1d-7d', '7d-30d' or '>30d'; lower bounds inclusive."""
    expr = None
    for name, upper in LATENESS_BUCKETS:
        expr = F.when(hours < upper, F.lit(name)) if expr is None else expr.when(hours < upper, F.lit(name))
    return expr.otherwise(F.lit(">30d"))


def start_late_line_report(
    spark: SparkSession,
    landing: str,
    batches: DataFrame,
    out: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
) -> None:
    """Keep lines and maximum lateness per feed and lateness bucket at ``out/epoch=<id>``.

    Lateness is landing time minus invoice time, for typed lines. The
    aggregate is small (feeds times five buckets), so it runs in complete
    mode and each micro-batch writes the whole current report.
    """
    use_rocksdb_state(spark)
    lines = landing_stream(spark, landing, file_glob).dropDuplicates(["src_id"]).filter(is_valid_line())
    feeds = batches.select("batch_id", "source").distinct()
    hours = (
        F.timestamp_diff("SECOND", parse_invoice_date("InvoiceDate"), F.col("landed_at")).cast("double") / 3600.0
    )
    report = (
        lines.join(feeds, "batch_id", "left")
        .withColumn("_h", hours)
        .groupBy("source", lateness_bucket(F.col("_h")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("lines"), F.max("_h").alias("max_late_hours"))
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    run_available(
        report.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    )


def latest_epoch(df: DataFrame) -> DataFrame:
    """Rows of the highest ``epoch`` only, without the epoch column."""
    top = df.agg(F.max("epoch").alias("_top"))
    return df.join(F.broadcast(top), F.col("epoch") == F.col("_top")).drop("epoch", "_top")

