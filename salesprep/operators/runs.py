"""Monitoring of the kept quality-report history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesprep.schema import QUALITY_METRICS


def quality_run_anomalies(
    runs: DataFrame, history: int = 30, min_history: int = 10, z_limit: float = 3.0
) -> DataFrame:
    """After-cleaning metrics that jump more than ``z_limit`` deviations from recent runs.

    For each AfterCleaning row and metric, the history is the same metric on
    the up to ``history`` AfterCleaning rows with the latest earlier report
    times. With at least ``min_history`` of them, mean and sample standard
    deviation give ``z = (value - mean) / stddev``. Rerun copies count once.
    The report table holds a few rows per run, so one window per metric over
    it is small whatever the size of the cleaned data.
    """
    after = runs.filter(F.col("Phase") == "AfterCleaning").select("run_id", "ReportDate", *QUALITY_METRICS).distinct()
    long = after.unpivot(["run_id", "ReportDate"], QUALITY_METRICS, "metric", "value")
    w = Window.partitionBy("metric").orderBy("ReportDate", "run_id", "value").rowsBetween(-history, -1)
    stats = long.select(
        "run_id",
        "ReportDate",
        "metric",
        F.col("value").cast("bigint").alias("value"),
        F.count("value").over(w).alias("_n"),
        F.avg(F.col("value").cast("double")).over(w).alias("mean"),
        F.stddev_samp(F.col("value").cast("double")).over(w).alias("stddev"),
    )
    # rows of equal time share the history of the first of them
    tied = Window.partitionBy("metric", "ReportDate").orderBy("run_id", "value")
    stats = stats.withColumns({c: F.first(c).over(tied) for c in ("_n", "mean", "stddev")})
    scored = stats.filter((F.col("_n") >= min_history) & (F.col("stddev") > 0)).withColumn(
        "z", (F.col("value") - F.col("mean")) / F.col("stddev")
    )
    return scored.filter(F.abs("z") > z_limit).select("run_id", "metric", "value", "mean", "stddev", "z")
