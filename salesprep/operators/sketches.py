"""Approximate and bounded-error summaries for very large inputs.

These trade exactness for one pass and small, mergeable state: each task
builds a sketch of its rows, and only sketches cross the shuffle.

- Distinct customers use HyperLogLog sketches (``hll_sketch_agg``) with
  ``lg_k = 14``: about 0.8% relative standard error, exact for small counts
  because the sketch keeps individual hashes until it fills.
- Percentiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary)
  with an accuracy of 10,000, so ranks are off by at most n / 10,000; the
  answer is always one of the input values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
PERCENTILE_ACCURACY = 10_000
QUANTITY_PROBABILITIES = [0.5, 0.9, 0.95, 0.99, 0.999]


def approx_distinct_by_month(typed: DataFrame, col: str = "CustomerID", lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``col`` values per invoice year and month."""
    return (
        typed.filter(F.col(col).isNotNull())
        .groupBy(F.year("InvoiceDate").alias("InvoiceYear"), F.month("InvoiceDate").alias("InvoiceMonth"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).alias("customers"))
    )


def approx_abs_quantity_percentiles(
    typed: DataFrame, probabilities: list[float] | None = None, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """One row per probability ``p`` with an input value of rank within n / accuracy."""
    ps = probabilities or QUANTITY_PROBABILITIES
    est = typed.agg(
        F.percentile_approx(F.abs(F.col("Quantity").cast("bigint")), ps, accuracy).alias("_v")
    )
    return est.select(
        F.posexplode(F.col("_v")).alias("_i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("_i") + 1).alias("p"),
        F.col("value").cast("bigint").alias("value"),
    )


def approx_group_median(
    typed: DataFrame, key: str = "StockCode", col: str = "UnitPrice", accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Approximate median of positive ``col`` per ``key`` (a NULL key is a group)."""
    return (
        typed.filter(F.col(col) > 0)
        .groupBy(key)
        .agg(F.percentile_approx(F.col(col), 0.5, accuracy).cast("double").alias("MedianPrice"))
    )


def heavy_hitters(lines: DataFrame, col: str = "StockCode", share: float = 0.01) -> DataFrame:
    """Values of ``col`` on at least ``share`` of the lines with a non-NULL value.

    Counting is exact: every task counts its own rows per value and only
    those partial counts are shuffled, so the pass is linear and the state is
    one counter per value present in a task. The total ``n`` comes from the
    same counts. Exact counts satisfy any error bound asked of a sketch.
    """
    counts = lines.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("est_lines"))
    total = counts.agg(F.sum("est_lines").alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("est_lines") >= F.lit(share) * F.col("_n"))
        .select(col, "est_lines")
    )


def batch_summaries(typed: DataFrame, k: int = 4000) -> DataFrame:
    """One summary of absolute quantities per landed batch: ``batch_id, month, lines, sketch``.

    ``typed`` has ``Quantity``, ``batch_id`` and ``landed_at``. A summary holds a few thousand values however large its batch, and
    summaries of any batches can be merged; with this ``k`` ranks are off by about 0.1 %.
    """
    month = F.trunc(F.to_date("landed_at"), "MM")
    return typed.groupBy("batch_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.kll_sketch_agg_bigint(F.abs(F.col("Quantity").cast("bigint")), k).alias("sketch")
    )


def trailing_percentile(summaries: DataFrame, p: float = 0.99, months: int = 12, k: int = 4000) -> DataFrame:
    """``month, lines, value`` over each month with lines and the months before it, from the batches' summaries alone."""
    merged = F.kll_merge_agg_bigint("sketch", k).alias("sketch")
    monthly = summaries.groupBy("month").agg(F.sum("lines").alias("lines"), merged)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    reached = monthly.select(F.col("month").alias("_of"), "lines", "sketch", ahead.alias("_ahead")).select(
        F.add_months("_of", F.col("_ahead")).alias("month"), "lines", "sketch"
    )
    trailing = reached.groupBy("month").agg(F.sum("lines").alias("lines"), merged).join(monthly.select("month"), "month", "left_semi")
    return trailing.select("month", "lines", F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias("value"))
