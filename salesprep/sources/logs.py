"""Logs that many runs append to, each run's part once.

A part (what one step of one run logs) is written to a folder of its own; a record that
names the folder is written afterwards. Only recorded folders are read, and of several records of one
part only the first. So a run that is repeated with the same run id adds nothing, whether it
was cut off before or had finished.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesprep.operators.audit import CHANGE_LOG_TYPES
from salesprep.schema import RAW_TEXT_COLUMNS
from salesprep.session import work_root
from salesprep.sources.sinks import path_exists

#: Removed lines as text, in the shape of the raw table, with the line that stayed in place of a duplicate.
DELETED_LOG = T.StructType(
    [T.StructField("src_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("Reason", T.StringType()), T.StructField("kept_src_id", T.LongType())]
)
#: Old and new values of changed lines.
CHANGE_LOG = T.StructType(
    [T.StructField("src_id", T.LongType())]
    + [T.StructField(side + c, kind) for c, kind in CHANGE_LOG_TYPES.items() for side in ("Old", "New")]
    + [T.StructField("ChangeDate", T.TimestampNTZType())]
)
RECORDS = "run_id string, step string, written_at timestamp, path string"


def new_run_id() -> str:
    return uuid.uuid4().hex


class RunLog:
    """One stored log with rows of a fixed schema."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _records(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.path}/records"):
            return self.spark.createDataFrame([], RECORDS)
        records = self.spark.read.schema(RECORDS).parquet(f"{self.path}/records")
        first = records.groupBy("run_id", "step").agg(F.min(F.struct("written_at", "path")).alias("first"))
        return first.select("run_id", "step", "first.*")

    def append(self, rows: DataFrame, run_id: str, step: str) -> DataFrame:
        """Logs a step's rows, unless this run has logged the step before; returns the step's rows in the log.

        Columns that ``rows`` lacks are null.
        """
        if not self._records().where((F.col("run_id") == run_id) & (F.col("step") == step)).count():
            folder = f"{self.path}/rows/{uuid.uuid4().hex}"
            columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in self.schema]
            rows.select(*columns).write.parquet(folder)
            record = self.spark.createDataFrame([(run_id, step, folder)], "run_id string, step string, path string")
            record.withColumn("written_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.path}/records")
        return self.read(run_id, step)

    def read(self, run_id: str | None = None, step: str | None = None) -> DataFrame:
        """All logged rows, or those of one run or step."""
        records = self._records()
        for name, value in (("run_id", run_id), ("step", step)):
            records = records if value is None else records.where(F.col(name) == value)
        paths = sorted(r["path"] for r in records.select("path").collect())  # one per step of a run
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)


def deleted_log(spark: SparkSession, root: str | None = None) -> RunLog:
    """The log of removed lines under ``root``, or the one that all runs on this cluster share."""
    return RunLog(spark, f"{root or work_root(spark)}/logs/deleted", DELETED_LOG)


def change_log(spark: SparkSession, root: str | None = None) -> RunLog:
    """The log of changed lines under ``root``, or the one that all runs on this cluster share."""
    return RunLog(spark, f"{root or work_root(spark)}/logs/changed", CHANGE_LOG)
