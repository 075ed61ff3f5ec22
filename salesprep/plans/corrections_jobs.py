"""Jobs over the correction feed: the merged line table and its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesprep.operators import corrections
from salesprep.session import new_work_folder
from salesprep.sources import sinks, tables


def upsert_line_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered lines with the latest correction per line applied, written as the new line table.

    The merged table goes to a new folder (a table is never overwritten while
    it may be read). Merging the same feed into it again gives the same rows,
    because every correction carries a full image and the newest one wins.
    """
    merged = corrections.upsert_line_updates(tables.retail_lines(spark, folder), tables.line_updates(spark, folder))
    path = f"{new_work_folder(spark, 'lines')}/retail_lines"
    return sinks.replace_table(merged, path)


def audit_line_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new image of every correction, in the order they apply."""
    return corrections.audit_line_updates(
        tables.retail_lines(spark, folder), tables.line_updates(spark, folder)
    )


def correction_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Corrections per feed, with those made before landing or naming missing or existing lines."""
    return corrections.correction_anomalies(
        tables.retail_lines(spark, folder), tables.line_updates(spark, folder), tables.landing_batches(spark, folder)
    )


def revenue_by_closing(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each invoice month as it was known at each later month end."""
    return corrections.revenue_by_closing(tables.retail_lines(spark, folder), tables.line_updates(spark, folder))
