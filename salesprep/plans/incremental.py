"""Cleaning kept current: changed lines alone are cleaned again, with those that depend on them.

What the cleaning run makes of a line depends on other lines only through
a few keys. So a stored state (see :mod:`salesprep.sources.versions`) holds:

- ``lines``: every valid line as typed, whether it is the one kept of its
  duplicates, and what became of it (``final``; NULL where a value stayed);
- ``large``: the raw lines of extreme quantity and their possible opposites;
- ``counts``: votes per product and description, kept lines per product and
  price, and kept lines per absolute quantity;
- ``batches``: the landed batches taken in.

A change (lines that come, lines that go, or both for a correction) then
touches:

1. extremes that gain or lose their opposite;
2. the duplicates of the changed lines, of which another one may stay;
3. lines without a description, where their product's most frequent one changes;
4. unpriced sales, where their product's median price changes;
5. returns within reach of a sale that came or went;
6. stock adjustments above the quantity cap, where the cap moves.

Only these lines go through the stages of the cleaning run again, and only
they are written again. Old lines are read by key, from the buckets
of the products touched; all of them are looked at only to find lines to take away and when
the cap moves. They are never shuffled as a whole. The state equals that of one run over all lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesprep.functions.labels import base_label, filled_customer
from salesprep.functions.parsing import ntz_literal, parse_quantity, trim_spaces
from salesprep.operators import cleaning, corrections, pricing, reports, returns
from salesprep.plans.cleaning_run import CLEAN_COLUMNS, DEFAULT_RUN_TS
from salesprep.schema import PRICE_TYPE, RAW_COLUMNS, RAW_TEXT_COLUMNS, RETURN, SALE, TYPED_COLUMNS
from salesprep.session import materialize, new_work_folder
from salesprep.sources import logs, tables
from salesprep.sources.idsets import among, equal_to_any, repeated_ids, without
from salesprep.sources.versions import Store

FINAL = T.StructType(
    [
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("UnitPrice", PRICE_TYPE),
        T.StructField("TransactionType", T.StringType()),
        T.StructField("Flag_ZeroPrice", T.ByteType()),
    ]
)
OWN = [*TYPED_COLUMNS, "LoadDate"]
OWN_TYPES = {"src_id": T.LongType(), "Quantity": T.IntegerType(), "InvoiceDate": T.TimestampNTZType(), "UnitPrice": PRICE_TYPE, "LoadDate": T.TimestampNTZType()}
LINES = T.StructType(
    [T.StructField(c, OWN_TYPES.get(c, T.StringType())) for c in OWN] + [T.StructField("kept", T.BooleanType()), T.StructField("final", FINAL)]
)
LARGE = T.StructType([T.StructField("src_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS])
COUNTS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("quantity", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)
BATCHES = T.StructType([T.StructField("batch_id", T.LongType())])
#: Lines beyond this quantity, either way, can be extremes or their opposites.
EXTREME = 1000


def open_state(spark: SparkSession, root: str, buckets: int = 64) -> Store:
    """The state kept under ``root``; empty if there is none yet."""
    kept = {"lines": (LINES, "StockCode"), "large": (LARGE, "StockCode"), "counts": (COUNTS, "StockCode"), "batches": (BATCHES, "batch_id")}
    return Store(spark, root, kept, buckets)


def _unchanged() -> dict[str, Column]:
    """Final values of a line that no stage changes, from its own ones."""
    return {"Description": F.upper(trim_spaces("Description")), "Quantity": F.col("Quantity"), "UnitPrice": F.col("UnitPrice")}


def clean_table(state: Store, version: int | None = None) -> DataFrame:
    """The clean table of a version, in the shape that a whole cleaning run gives it."""
    kept = state.read("lines", version=version).where("kept").withColumnRenamed("src_id", "RowID")
    changed = {name: F.coalesce(f"final.{name}", value) for name, value in _unchanged().items()}
    changed |= {name: F.col(f"final.{name}") for name in FINAL.fieldNames() if name not in changed}
    return reports.add_reporting_columns(reports.add_line_amount(kept.withColumns(changed))).select(*CLEAN_COLUMNS)


@dataclass
class Extremes:
    """Lines of extreme quantity after a change: all of them, those deleted now, and those that are back or newly gone."""

    large: DataFrame
    deleted: DataFrame
    back: DataFrame
    gone: DataFrame


def _extremes(state: Store, removed: DataFrame, added: DataFrame, work: str) -> Extremes:
    before = state.read("large")
    coming = added.where(F.abs(parse_quantity("Quantity").cast("bigint")) > EXTREME)
    large = before.join(removed, "src_id", "left_anti").unionByName(coming)
    large = materialize(large, f"{work}/large")
    was = materialize(cleaning.drop_unmatched_extremes(before, EXTREME)[1].select("src_id"), f"{work}/deleted-before")
    deleted = materialize(cleaning.drop_unmatched_extremes(large, EXTREME)[1], f"{work}/deleted")
    now = deleted.select("src_id")
    back = large.join(was, "src_id", "left_semi").join(now, "src_id", "left_anti").join(coming.select("src_id"), "src_id", "left_anti")
    return Extremes(large, deleted, back, now.join(was, "src_id", "left_anti"))


def _counted(incoming: DataFrame, outgoing: DataFrame, kept: DataFrame, no_longer: DataFrame) -> DataFrame:
    """What a change adds to the counts, by what it brings and takes away of all lines and of kept ones."""

    def rows(lines: DataFrame, sign: int, kind: str, where: str, **values) -> DataFrame:
        columns = {f.name: F.lit(None).cast(f.dataType) for f in COUNTS} | {"kind": F.lit(kind), "n": F.lit(sign).cast("long")}
        return lines.where(where).select(*[c.alias(name) for name, c in (columns | values).items()])

    product, parts = F.col("StockCode"), []
    for lines, sign in ((incoming, 1), (outgoing, -1)):
        parts.append(rows(lines, sign, "description", "Description is not null", StockCode=product, text=F.upper("Description")))
    for lines, sign in ((kept, 1), (no_longer, -1)):
        parts.append(rows(lines, sign, "price", "UnitPrice > 0", StockCode=product, price=F.col("UnitPrice")))
        parts.append(rows(lines, sign, "quantity", "true", quantity=F.abs(F.col("Quantity").cast("long"))))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return _summed(every)


def _summed(counts: DataFrame) -> DataFrame:
    names = [name for name in COUNTS.fieldNames() if name != "n"]
    return counts.groupBy(*names).agg(F.sum("n").alias("n")).where("n != 0")


def _masters(counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Most frequent description and median price per product, and the quantity cap, from the counts."""
    votes = counts.where("kind = 'description'").select("StockCode", F.col("text").alias("desc"), F.col("n").alias("votes"))
    prices = counts.where("kind = 'price'").select("StockCode", F.col("price").alias("UnitPrice"), F.col("n").alias("_c"))
    quantities = counts.where("kind = 'quantity'").select(F.col("quantity").alias("_v"), F.col("n").alias("count"))
    return cleaning.top_descriptions(votes), pricing.median_of_counts(prices), pricing.percentile_of_counts(quantities)


def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products (``StockCode``) whose value differs between two tables of one value per product."""
    value = before.columns[1]
    found = before.join(after.select("StockCode", F.col(value).alias("_value")), "StockCode", "full_outer")
    found = found.where(~F.col(value).eqNullSafe(F.col("_value")))
    return found.select("StockCode").where("StockCode is not null")


def _near(lines: DataFrame, others: DataFrame, days: int) -> DataFrame:
    """Lines with the match keys of one of ``others`` and a day within reach of its own, and some a few days further off."""
    width, day = 2 * days + 1, F.unix_date(F.to_date("InvoiceDate"))
    spans = F.array_distinct(F.array(*[F.floor((day + off) / width) for off in (-days, days)]))  # one of them holds any day within reach
    reached = others.select(*returns.MATCH_KEYS, F.explode(spans).alias("_span"))
    return equal_to_any(lines.withColumn("_span", F.floor(day / width)), reached).drop("_span")


def _finished(lines: DataFrame, sales: DataFrame, masters: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Kept lines with what the later stages of the cleaning run make of them; ``sales`` are those their returns can match."""
    descriptions, medians, cap = masters
    own = lines.withColumn("_own", F.struct(*OWN))
    labelled = returns.label_transactions(own)
    candidates = labelled.where(F.col("TransactionType") == RETURN).select(*OWN, "TransactionType").unionByName(
        sales.select(*OWN, F.lit(SALE).alias("TransactionType"))
    )
    judged = returns.reclassify_returns(labelled, returns.match_returns(candidates))
    described = cleaning.impute_descriptions(judged, descriptions).drop("imputed")
    capped, _ = pricing.cap_outliers(described, cap)
    priced, _ = pricing.impute_zero_prices(capped, medians)
    ended = priced.select("_own.*", F.struct(*FINAL.fieldNames()).alias("_end"))
    same = {name: F.nullif(F.col(f"_end.{name}"), value) for name, value in _unchanged().items()}
    final = [same.get(name, F.col(f"_end.{name}")).alias(name) for name in FINAL.fieldNames()]
    return ended.select(*OWN, F.lit(True).alias("kept"), F.struct(*final).alias("final"))


@dataclass
class Change:
    """A new version of the state, with the ids of the lines that were worked out again or taken away."""

    version: int
    changed: DataFrame


def apply(
    state: Store,
    added: DataFrame,
    removed: DataFrame | None = None,
    batches: DataFrame | None = None,
    run_id: str | None = None,
    run_ts: datetime = DEFAULT_RUN_TS,
    tolerance_days: int = 2,
) -> Change:
    """Brings the state up to date with raw lines that come (``added``) and ids of lines that go (``removed``).

    A corrected line is in both. Lines newly deleted go to the shared deleted log and customer fills to the change log; with the
    ``run_id`` of an attempt that was cut off, they are logged once. ``added`` is read several times.
    """
    spark, run_id = state.spark, run_id or logs.new_run_id()
    work = new_work_folder(spark, "change")
    added, first = added.select(*RAW_COLUMNS), not state.versions()
    removed = added.select("src_id").limit(0) if removed is None else removed.select("src_id").distinct()
    removed = materialize(removed, f"{work}/removed")
    extremes = _extremes(state, removed, added, work)

    raw = added.join(extremes.deleted.select("src_id"), "src_id", "left_anti").unionByName(extremes.back)
    _, fills = cleaning.fill_unknown_customer(raw, run_ts)
    typed = tables.typed_rows(raw, load_ts=ntz_literal(run_ts)).withColumn("CustomerID", filled_customer("CustomerID"))
    incoming = materialize(typed.select(*OWN), f"{work}/incoming")
    outgoing = state.read("lines")
    if not first:
        going = removed.unionByName(extremes.gone)
        places = among(outgoing.select("src_id", "StockCode"), going)
        outgoing = materialize(among(state.read("lines", state.buckets_of("lines", places)), going), f"{work}/outgoing")

    # the duplicates of changed lines, and which of them stays now
    pool, near_by, met = incoming.withColumn("kept", F.lit(False)), set(), outgoing.select("src_id")
    if not first:
        keys = incoming.select(*cleaning.DUPLICATE_KEYS).unionByName(outgoing.select(*cleaning.DUPLICATE_KEYS))
        near_by = state.buckets_of("lines", keys)
        standing = without(state.read("lines", near_by).select(*OWN, "kept"), met)
        alike = materialize(equal_to_any(standing, keys), f"{work}/alike")
        pool, met = pool.unionByName(alike), materialize(met.unionByName(alike.select("src_id")), f"{work}/met")
    stay, dropped = cleaning.deduplicate(pool)
    arrived = stay.where("not kept")
    left = dropped.where("kept").select(*OWN).unionByName(outgoing.where("kept").select(*OWN))

    counts_before = state.read("counts")
    difference = materialize(_counted(incoming, outgoing, arrived, left), f"{work}/counts-difference")
    counted = state.buckets_of("counts", difference)
    counts = materialize(_summed(state.read("counts", counted).unionByName(difference)), f"{work}/counts")
    untouched = state.read("counts", set(range(state.buckets)) - counted)
    masters, masters_before = _masters(counts.unionByName(untouched)), _masters(counts_before)
    cap, cap_before = masters[2].first()[0], masters_before[2].first()[0]

    again, sales = stay.select(*OWN), stay.select(*OWN)
    label = base_label()
    if not first:
        # other kept lines that depend on what changed
        touched_sales = arrived.select(*OWN).unionByName(left).where(label == SALE)
        others = without(state.read("lines", near_by if cap == cap_before else None).where("kept").select(*OWN), met)
        dependent = [
            others.where("Description is null").join(_changed(masters_before[0], masters[0]), "StockCode", "left_semi"),
            others.where("UnitPrice = 0 and Quantity > 0").where(label == SALE).join(_changed(masters_before[1], masters[1]), "StockCode", "left_semi"),
            _near(others.where(label == RETURN), touched_sales, tolerance_days),
        ]
        if cap != cap_before:
            least = min((c for c in (cap, cap_before) if c is not None), default=0.0)
            dependent.append(others.where(label == RETURN).where(F.abs(F.col("Quantity").cast("long")) > least))
        ids = reduce(DataFrame.unionByName, [lines.select("src_id") for lines in dependent])
        again = materialize(again.unionByName(among(others, ids)), f"{work}/again")
        reached = state.buckets_of("lines", again.where(label == RETURN))
        sales = sales.unionByName(without(state.read("lines", reached).where("kept").select(*OWN), met))
    # sales that the returns among them can match
    sales = materialize(_near(sales.where(label == SALE), again.where(label == RETURN), tolerance_days), f"{work}/sales")
    finished = _finished(again, sales, masters)
    repeated = dropped.select(*OWN, F.lit(False).alias("kept"), F.lit(None).cast(FINAL).alias("final"))

    newly = dropped if first else dropped.join(alike.where("not kept").select("src_id"), "src_id", "left_anti")
    deleted_log, change_log = logs.deleted_log(spark), logs.change_log(spark)
    deleted_log.append(extremes.deleted.join(extremes.gone, "src_id", "left_semi"), run_id, "extremes")
    deleted_log.append(cleaning.impute_descriptions(newly, masters[0]), run_id, "duplicates")
    change_log.append(fills, run_id, "unknown customer")

    ids = again.select("src_id").unionByName(dropped.select("src_id")).unionByName(outgoing.select("src_id"))
    ids = materialize(ids, f"{work}/ids")
    changes = {"large": (extremes.large, None), "counts": (counts, counted)}
    if batches is not None:
        changes["batches"] = (state.read("batches").unionByName(batches.select("batch_id")).distinct(), None)
    return Change(state.write(changes, {"lines": (finished.unionByName(repeated), ids)}), ids)


def take_in(state: Store, landed: DataFrame, run_id: str | None = None, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Takes in the landed batches that the state doesn't know yet; returns the clean table.

    Copies of lines taken in before are dropped. A run that was cut off has changed nothing and is simply repeated.
    """
    new = without(landed, state.read("batches"))
    work = new_work_folder(state.spark, "landed")
    batches = materialize(new.select("batch_id").distinct(), f"{work}/batches")
    if batches.limit(1).count():
        new = among(landed, batches)  # what lands meanwhile waits for the next run
        fresh = tables.distinct_lines(new, RAW_COLUMNS)
        near_by = state.buckets_of("lines", fresh.select(trim_spaces("StockCode").alias("StockCode")))  # copies name one product
        known = state.read("lines", near_by).select("src_id").unionByName(state.read("large").select("src_id"))
        fresh = materialize(without(fresh, repeated_ids(known.unionByName(fresh.select("src_id")))), f"{work}/lines")
        apply(state, fresh, batches=batches, run_id=run_id, run_ts=run_ts)
    return clean_table(state)


def correct(state: Store, lines: DataFrame, updates: DataFrame, run_id: str | None = None) -> Change:
    """Brings the state up to date with a correction feed. ``lines`` are the raw lines that the state was made from."""
    ids = materialize(updates.select("src_id").distinct(), new_work_folder(state.spark, "corrected"))
    corrected = corrections.upsert_line_updates(among(lines, ids), updates)
    return apply(state, materialize(corrected, new_work_folder(state.spark, "corrections")), ids, run_id=run_id)


def restated_sales(state: Store, before: int, change: Change) -> DataFrame:
    """Daily product figures that differ between a version and the one that a change made.

    ``OldNetRevenue, NewNetRevenue, OldNetQuantity, NewNetQuantity`` per product, description and day, null where a version has no
    such group. Only groups that hold a changed line are summed up again.
    """
    versions = {"Old": before, "New": change.version}
    clean = {side: clean_table(state, version) for side, version in versions.items()}
    changed = change.changed.select(F.col("src_id").alias("RowID"))
    groups = [among(lines, changed).select(*reports.DAY_KEYS) for lines in clean.values()]
    groups = materialize(groups[0].unionByName(groups[1]).distinct(), new_work_folder(state.spark, "groups"))
    sides = []
    for side, lines in clean.items():
        sums = reports.net_sales(equal_to_any(lines, groups, "RowID"))
        sides.append(sums.select(F.struct(*reports.DAY_KEYS).alias("day"), F.col("NetRevenue").alias(f"{side}NetRevenue"), F.col("NetQuantity").alias(f"{side}NetQuantity")))
    both = sides[0].join(sides[1], "day", "full_outer")
    same = F.col("OldNetRevenue").eqNullSafe(F.col("NewNetRevenue")) & F.col("OldNetQuantity").eqNullSafe(F.col("NewNetQuantity"))
    return both.where(~same).select("day.*", "OldNetRevenue", "NewNetRevenue", "OldNetQuantity", "NewNetQuantity")


def incremental_clean_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table after the landed batches were taken in by two runs, each in the order of landing.

    The first run sees the batches that landed by the median landing time, the second all of them.
    """
    raw = tables.retail_lines(spark, folder)
    state = open_state(spark, new_work_folder(spark, "incremental"))
    middle = raw.agg(F.percentile_approx("landed_at", 0.5).alias("middle"))
    take_in(state, raw.join(F.broadcast(middle), F.col("landed_at") <= F.col("middle"), "left_semi"))
    return take_in(state, raw)


def restate_sales_after_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Daily product figures that the correction feed changes, directly or through other lines."""
    raw = tables.retail_lines(spark, folder)
    state = open_state(spark, new_work_folder(spark, "restated"))
    before = apply(state, tables.distinct_lines(raw, RAW_COLUMNS)).version
    return restated_sales(state, before, correct(state, raw, tables.line_updates(spark, folder)))
