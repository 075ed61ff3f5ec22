"""Typed lines written once for a job that reads them several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesprep.session import materialize, new_work_folder
from salesprep.sources.tables import retail_lines, typed_lines


def typed_snapshot(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Typed lines of ``folder`` (each src_id once, only ``columns`` if given), written to a new work folder and read back."""
    lines = typed_lines(retail_lines(spark, folder), columns=list(columns) or None)
    return materialize(lines, new_work_folder(spark, "typed-lines"))
