"""Building blocks of the landing-stream jobs.

Landed files arrive in a folder; a file source reads new files in order of
arrival. Every job keeps its progress in a checkpoint folder, so a stopped
or failed job resumes where it left off when started again with the same
checkpoint. Sinks are either Spark's file sink (exactly once through its
commit log) or ``foreachBatch`` writers that key every write by the batch
id, so a replayed batch overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesprep.schema import RETAIL_LINES_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed).

    Only applied when no provider was chosen for the session; the choice is
    recorded in each query's checkpoint when it first starts.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def landing_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    schema: T.StructType = RETAIL_LINES_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """What landed in ``folder`` under names matching ``file_glob``, read as a stream with a declared schema.

    A match is one Parquet file or a table written as a folder of Parquet files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # in braces, a plain name is a pattern too; the file source takes a plain path for a folder
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def run_available(writer) -> None:
    """Start ``writer`` (a DataStreamWriter) on everything available now and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
