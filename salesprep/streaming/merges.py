"""Corrections merged into stored lines as they land.

The table is kept in buckets of lines: a micro-batch reads and
writes only the buckets of the lines it corrects. A replayed micro-batch
changes nothing, as a correction only replaces an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesprep.operators.corrections import distinct_updates
from salesprep.schema import LINE_UPDATES_SCHEMA, RAW_TEXT_COLUMNS
from salesprep.sources.versions import Store
from salesprep.streaming.common import landing_stream, run_available


def initial_line_state(lines: DataFrame) -> DataFrame:
    """Stored lines as the starting state: no correction applied, nothing deleted."""
    return lines.select("src_id", *RAW_TEXT_COLUMNS, "batch_id", "landed_at").dropDuplicates(["src_id"]).select(
        "*",
        F.lit(None).cast("bigint").alias("last_update_id"),
        F.lit(None).cast("timestamp_ntz").alias("_changed_at"),
        F.lit(False).alias("_deleted"),
    )


def apply_corrections(state: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge a set of corrections into the state, in any arrival order.

    Per ``src_id`` the newest correction of the set (by ``changed_at`` then
    ``update_id``) replaces the stored line only if it is newer than the one
    already applied, so late, older corrections and repeated ones change
    nothing. A ``D`` leaves a tombstone that keeps winning over older
    corrections arriving later.
    """
    image = F.struct("changed_at", "update_id", "op", *RAW_TEXT_COLUMNS)
    win = (
        distinct_updates(corrections)
        .groupBy("src_id")
        .agg(F.max(image).alias("_w"))
        .select(F.col("src_id").alias("_wsrc"), "_w")
    )
    j = state.join(win, state["src_id"] == win["_wsrc"], "full_outer")
    newer = F.col("_w").isNotNull() & (
        F.col("last_update_id").isNull()
        & F.col("_changed_at").isNull()
        | (F.struct(F.col("_w.changed_at"), F.col("_w.update_id")) > F.struct("_changed_at", "last_update_id"))
    )
    newer = F.coalesce(newer, F.lit(False))
    is_delete = F.col("_w.op") == "D"
    cols = [F.coalesce("src_id", "_wsrc").alias("src_id")]
    for c in RAW_TEXT_COLUMNS:
        cols.append(
            F.when(newer & is_delete, F.lit(None).cast("string"))
            .when(newer, F.col(f"_w.{c}"))
            .otherwise(F.col(c))
            .alias(c)
        )
    cols += [
        "batch_id",
        "landed_at",
        F.when(newer, F.col("_w.update_id")).otherwise(F.col("last_update_id")).alias("last_update_id"),
        F.when(newer, F.col("_w.changed_at")).otherwise(F.col("_changed_at")).alias("_changed_at"),
        F.when(newer, is_delete).otherwise(F.coalesce(F.col("_deleted"), F.lit(False))).alias("_deleted"),
    ]
    return j.select(*cols)


LINE_STATE = T.StructType(
    [T.StructField("src_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("last_update_id", T.LongType()),
        T.StructField("_changed_at", T.TimestampNTZType()),
        T.StructField("_deleted", T.BooleanType()),
    ]
)


def line_store(spark: SparkSession, root: str, buckets: int = 256) -> Store:
    """The stored lines under ``root``, in buckets by ``src_id``."""
    return Store(spark, root, {"lines": (LINE_STATE, "src_id")}, buckets)


def current_lines(state: DataFrame) -> DataFrame:
    """Lines present now: tombstones dropped, bookkeeping columns removed."""
    return state.filter(~F.col("_deleted")).drop("_changed_at", "_deleted")


def start_upsert_line_updates(
    spark: SparkSession,
    initial: DataFrame,
    updates_landing: str,
    out: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
) -> None:
    """Merge each micro-batch of corrections into the line table at ``out``, which starts from ``initial``."""
    updates = landing_stream(spark, updates_landing, file_glob, LINE_UPDATES_SCHEMA)
    store = line_store(spark, out)
    if not store.versions():
        store.write({"lines": (initial_line_state(initial), None)})

    def merge(batch: DataFrame, epoch: int) -> None:
        touched = store.buckets_of("lines", batch)
        if touched:
            store.write({"lines": (apply_corrections(store.read("lines", touched), batch), touched)})

    run_available(updates.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))
