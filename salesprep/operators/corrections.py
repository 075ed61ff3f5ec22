"""Merging the correction feed into delivered lines, and its change log.

A correction (``U`` replace, ``D`` delete, ``I`` insert) carries the full new
image of a line. Per ``src_id`` the corrections apply in order of
``changed_at`` then ``update_id``; the last one decides the final state.
Repeated deliveries of a correction share its ``update_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesprep.functions.labels import line_amount
from salesprep.schema import RAW_TEXT_COLUMNS
from salesprep.sources.idsets import mark_members
from salesprep.sources.tables import typed_rows


def distinct_updates(updates: DataFrame) -> DataFrame:
    """Each ``update_id`` once (its copies are identical)."""
    return updates.select("update_id", "src_id", "op", *RAW_TEXT_COLUMNS, "changed_at").distinct()


def latest_corrections(updates: DataFrame) -> DataFrame:
    """The winning correction per ``src_id``: greatest ``changed_at``, then ``update_id``.

    A line has a handful of corrections at most, so the per-line maximum is a
    cheap aggregate over the (small) feed.
    """
    image = F.struct("changed_at", "update_id", "op", *RAW_TEXT_COLUMNS)
    best = distinct_updates(updates).groupBy("src_id").agg(F.max(image).alias("_w"))
    return best.select(
        "src_id",
        F.col("_w.update_id").alias("update_id"),
        F.col("_w.op").alias("op"),
        *[F.col(f"_w.{c}").alias(f"_u{c}") for c in RAW_TEXT_COLUMNS],
    )


def upsert_line_updates(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Lines after the corrections: replaced, deleted or inserted by the winner.

    ``lines`` holds the delivered lines (``src_id``, eight text columns,
    ``batch_id``, ``landed_at``), copies allowed. The result has one row per
    ``src_id`` present at the end, with ``last_update_id`` the winning
    correction (NULL when none). Created lines have NULL ``batch_id`` and
    ``landed_at``. Applying the same feed to the result again gives the same
    table.

    The delivered lines are de-duplicated by ``src_id``, which partitions
    them on the join key, so the merge with the (much smaller) winners reuses
    that partitioning.
    """
    delivered = lines.select("src_id", *RAW_TEXT_COLUMNS, "batch_id", "landed_at").dropDuplicates(["src_id"])
    win = latest_corrections(updates).withColumnRenamed("src_id", "_wsrc")
    j = delivered.join(win, delivered["src_id"] == win["_wsrc"], "full_outer")
    replaced = F.col("op").isin("U", "I")
    out = j.filter(F.col("op").isNull() | (F.col("op") != "D")).select(
        F.coalesce(F.col("src_id"), F.col("_wsrc")).alias("src_id"),
        *[F.when(replaced, F.col(f"_u{c}")).otherwise(F.col(c)).alias(c) for c in RAW_TEXT_COLUMNS],
        "batch_id",
        "landed_at",
        F.col("update_id").alias("last_update_id"),
    )
    return out


def audit_line_updates(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """One change-log row per correction with the image just before and just after it.

    Before the first correction of a line the image is the delivered line,
    or nothing if it never arrived. After a ``D`` the image is nothing, so a
    later correction logs all-NULL old values. Text is copied exactly.
    Only delivered lines that have corrections are read into the log.
    """
    ups = distinct_updates(updates)
    delivered = (
        mark_members(lines.select("src_id", *RAW_TEXT_COLUMNS), updates.select("src_id"), "_corrected")
        .where("_corrected")
        .dropDuplicates(["src_id"])
        .select(F.col("src_id").alias("_dsrc"), *[F.col(c).alias(f"_d{c}") for c in RAW_TEXT_COLUMNS])
    )
    j = ups.join(delivered, ups["src_id"] == delivered["_dsrc"], "left")
    w = Window.partitionBy("src_id").orderBy("changed_at", "update_id")
    first = F.lag("update_id").over(w).isNull()
    cols = [F.col("update_id"), F.col("src_id"), F.col("op"), F.col("changed_at")]
    for c in RAW_TEXT_COLUMNS:
        new = F.when(F.col("op") == "D", F.lit(None).cast("string")).otherwise(F.col(c))
        prev_new = F.lag(new).over(w)
        old = F.when(first, F.col(f"_d{c}")).otherwise(prev_new)
        cols += [old.alias(f"Old{c}"), new.alias(f"New{c}")]
    return j.select(*cols)


def correction_anomalies(lines: DataFrame, updates: DataFrame, batches: DataFrame) -> DataFrame:
    """Per landing feed of the corrected line: corrections, and how many look wrong.

    ``before_landing`` counts corrections made before their line landed,
    ``missing_line`` replacements (``U``) of lines that never arrived, and
    ``insert_existing`` inserts (``I``) of lines that did arrive. Corrections
    of lines that never arrived have no feed (NULL). Only the landing keys of
    the lines are read, and only lines that have corrections meet the feed.
    """
    ups = distinct_updates(updates).select("update_id", "src_id", "op", "changed_at")
    delivered = (
        lines.select("src_id", "batch_id", "landed_at")
        .join(ups.select("src_id").distinct(), "src_id", "left_semi")
        .distinct()
    )
    feeds = batches.select("batch_id", "source").distinct()
    j = ups.join(delivered, "src_id", "left").join(feeds, "batch_id", "left")
    arrived = F.col("landed_at").isNotNull()
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("corrections"),
        F.count_if(arrived & (F.col("changed_at") < F.col("landed_at"))).alias("before_landing"),
        F.count_if(~arrived & (F.col("op") == "U")).alias("missing_line"),
        F.count_if(arrived & (F.col("op") == "I")).alias("insert_existing"),
    )


def revenue_by_closing(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Revenue of each invoice month as known at each month end: ``closing, InvoiceYear, InvoiceMonth, lines, revenue, revenue_change``.

    Every image of a line (as delivered, or as a correction left it) holds from the closing after it came until the one after the
    next correction. So it is added to its invoice month once and taken off once, and the figures of all closings are running sums over
    these few rows. A correction outranks the delivered line even if the line lands later.
    """
    ups = distinct_updates(updates)

    def closing(time: str) -> Column:
        return F.add_months(F.trunc(F.to_date(time), "MM"), 1)

    first = ups.groupBy(F.col("src_id").alias("_line")).agg(F.min("changed_at").alias("_first"))
    delivered = lines.select("src_id", *RAW_TEXT_COLUMNS, "landed_at").distinct().join(first, F.col("src_id") == F.col("_line"), "left")
    delivered = delivered.select("src_id", *RAW_TEXT_COLUMNS, closing("landed_at").alias("_from"), closing("_first").alias("_until"))
    following = F.lead("changed_at").over(Window.partitionBy("src_id").orderBy("changed_at", "update_id"))
    corrected = ups.withColumn("_next", following).where("op != 'D'")
    corrected = corrected.select("src_id", *RAW_TEXT_COLUMNS, closing("changed_at").alias("_from"), closing("_next").alias("_until"))
    images = delivered.unionByName(corrected).where("_until is null or _from < _until")
    typed = typed_rows(images, ["_from", "_until"])

    month = [F.year("InvoiceDate").alias("InvoiceYear"), F.month("InvoiceDate").alias("InvoiceMonth")]
    held = typed.groupBy(*month, "_from", "_until").agg(F.count(F.lit(1)).alias("lines"), F.sum(line_amount()).cast("decimal(38,4)").alias("revenue"))
    gone = held.where("_until is not null").select("InvoiceYear", "InvoiceMonth", F.col("_until").alias("closing"), (-F.col("lines")).alias("lines"), (-F.col("revenue")).alias("revenue"))
    moves = held.select("InvoiceYear", "InvoiceMonth", F.col("_from").alias("closing"), "lines", "revenue").unionByName(gone)
    closings = lines.select(closing("landed_at").alias("closing")).unionByName(ups.select(closing("changed_at").alias("closing"))).distinct()
    every = moves.select("InvoiceYear", "InvoiceMonth").distinct().crossJoin(F.broadcast(closings))  # calendar months both
    moves = moves.unionByName(every.select("InvoiceYear", "InvoiceMonth", "closing", F.lit(0).cast("long").alias("lines"), F.lit(0).cast("decimal(38,4)").alias("revenue")))
    moves = moves.groupBy("InvoiceYear", "InvoiceMonth", "closing").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    order = Window.partitionBy("InvoiceYear", "InvoiceMonth").orderBy("closing")
    known = moves.withColumns({"lines": F.sum("lines").over(order), "revenue": F.sum("revenue").over(order).cast("decimal(38,4)")})
    before = F.when(F.lag("lines").over(order) > 0, F.lag("revenue").over(order))
    known = known.withColumn("revenue_change", (F.col("revenue") - before).cast("decimal(38,4)")).where("lines > 0")
    return known.select("closing", "InvoiceYear", "InvoiceMonth", "lines", "revenue", "revenue_change")
