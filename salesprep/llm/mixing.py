"""Mixing of sources to target weights.

A source's weight is its share of tokens raised to an exponent and normalised.
At 1 the mix is the corpus as it is, at 0 all sources weigh the same. The
exponent is bisected until the mix just meets a target: an entropy, or a limit
on how often any source is repeated.

The weights are realised in blocks. Every source is dealt out in random order,
again and again until its budget of tokens is used, and each block takes the
source's share of the block from that stream. Within a block, documents of all
sources are permuted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesprep.session import materialize, new_work_folder

#: Tokens of a block, and of the buckets in which a source's random order is summed up.
BLOCK_TOKENS = 1 << 18
#: Each pass over the sources looks at all exponents that this many halvings could reach.
HALVINGS = 4


def find_exponent(sources: DataFrame, repeats: float | None, entropy: float | None, digits: int = 7) -> float:
    """The exponent from 0 to 1 for sources with their ``total`` tokens.

    With ``repeats``, the smallest at which the smallest source is seen at
    most that many times while the largest is seen once. With ``entropy``, the
    largest at which the mix has at least that share of the greatest possible
    entropy. Where no exponent meets the target, it is the nearest end.
    """
    size = F.log("total")
    low, high = 0.0, 1.0
    least, most, count = sources.agg(F.min(size), F.max(size), F.count("*")).first()
    if not count or least == most:
        return 1.0
    for _ in range(digits):
        steps = 1 << HALVINGS
        points = [low + (high - low) * i / steps for i in range(steps + 1)]
        if repeats is not None:
            mild = [math.exp((1 - a) * (most - least)) <= repeats for a in points]
        else:
            parts = [F.exp(a * (size - most)) for a in points]
            sums = sources.agg(*map(F.sum, parts), *(F.sum(p * (size - most)) for p in parts)).first()
            found = [math.log(z) - a * s / z for a, z, s in zip(points, sums, sums[len(points) :], strict=False)]
            mild = [h < entropy * math.log(count) for h in found]
        at = mild.index(True) if True in mild else steps
        low, high = points[max(at - 1, 0)], points[at]
    return high if repeats is not None else low


def mix(docs: DataFrame, tokens: Column, repeats: float | None = 2.0, entropy: float | None = None, seed: int = 0) -> DataFrame:
    """The order of training on documents (``doc_id``, ``source``), each with its size in ``tokens``.

    Returns a row each time a document is used: ``doc_id, source, pass,
    n_tokens, block, slot``. Sort by block and slot to train. The budget is
    the smallest that uses every document at least once.

    A null source is a source of its own. Rows equal in source and id are used
    together, as one document. An empty table gives an empty result.
    """
    folder = new_work_folder(docs.sparkSession, "mix")
    rows = docs.select("doc_id", "source", tokens.alias("n_tokens")).groupBy("doc_id", "source").agg(F.sum("n_tokens").alias("n_tokens"))
    rows = materialize(rows, f"{folder}/documents")
    totals = materialize(rows.groupBy("source").agg(F.sum("n_tokens").alias("total")), f"{folder}/sources")
    exponent = find_exponent(totals, repeats, entropy)
    most = totals.agg(F.max("total"), F.sum(F.pow("total", F.lit(exponent)))).first()
    share = F.pow("total", F.lit(exponent)) / (most[1] or 1.0)
    budget = (most[0] or 1) ** (1 - exponent) * (most[1] or 1.0)
    plan = totals.select(
        F.col("source").alias("_source"),
        "total",
        F.greatest("total", F.round(share * budget)).cast("long").alias("_budget"),
        (share * BLOCK_TOKENS).alias("_quota"),
        F.ceil(F.col("total") / BLOCK_TOKENS).alias("_buckets"),
    )
    passes = F.explode(F.sequence(F.lit(0), F.ceil(F.col("_budget") / F.col("total")).cast("int") - 1))
    dealt = rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).withColumn("pass", passes)
    dealt = dealt.withColumn("_key", F.xxhash64("doc_id", "pass", F.lit(seed)))
    dealt = dealt.withColumn("_bucket", F.pmod("_key", "_buckets"))
    sums = dealt.groupBy("_source", "pass", "_bucket").agg(F.sum("n_tokens").alias("_sum"))
    earlier = Window.partitionBy("_source", "pass").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("_source").alias("_of"),
        F.col("pass").alias("_pass"),
        F.col("_bucket").alias("_at"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
    )
    same = F.col("_source").eqNullSafe(F.col("_of")) & (F.col("pass") == F.col("_pass")) & (F.col("_bucket") == F.col("_at"))
    within = Window.partitionBy("_source", "pass", "_bucket").orderBy("_key", "doc_id")
    before = F.sum("n_tokens").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    placed = dealt.withColumn("_before", before).join(starts, same)
    place = F.col("pass") * F.col("total") + F.col("_start") + F.col("_before")
    used = placed.withColumn("_place", place).where("_place < _budget")
    used = used.withColumn("block", F.floor(F.col("_place") / F.col("_quota")))
    order = Window.partitionBy("block").orderBy(F.xxhash64("_key", "block"), "source", "doc_id", "pass")
    return used.withColumn("slot", F.row_number().over(order)).select("doc_id", "source", "pass", "n_tokens", "block", "slot")


def mixed_documents(docs: DataFrame, tokens: Column, **options) -> DataFrame:
    """The documents themselves in the order of ``mix``, each as often as it is used there."""
    order = mix(docs, tokens, **options).select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "block", "slot")
    order = order.withColumnsRenamed({"block": "_block", "slot": "_slot"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    found = docs.join(order, same).repartitionByRange("_block", "_slot").sortWithinPartitions("_block", "_slot")
    return found.select(*docs.columns)
