"""Marking the lines of a large table that belong to a set of ids, without shuffling the table.

The set is kept in blocks: one row per 1,024 successive ids, with the places taken in it. Line ids are
given out in order, so a set of millions of ids is a table of some ten megabytes that every task can hold. A set
that is larger nevertheless is joined like any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesprep.session import materialize, new_work_folder

BLOCK_BITS = 10
#: Larger sets are not copied to every executor.
COPIED_BYTES = 100_000_000


def mark_members(lines: DataFrame, ids: DataFrame, mark: str, key: str = "src_id") -> DataFrame:
    """``lines`` with the boolean column ``mark``: whether ``key`` is one of ``ids`` (one column of whole numbers)."""
    member = F.col(ids.columns[0])
    blocks = (
        ids.where(member.isNotNull())
        .groupBy(F.shiftright(member, BLOCK_BITS).alias("_block"))
        .agg(F.collect_set(F.pmod(member, F.lit(1 << BLOCK_BITS)).cast("smallint")).alias("_places"))
    )
    blocks = materialize(blocks, new_work_folder(ids.sparkSession, "ids"))
    size = blocks.agg(F.sum(F.size("_places") * 2 + 64)).first()[0] or 0
    found = lines.withColumn("_block", F.shiftright(key, BLOCK_BITS))
    found = found.join(F.broadcast(blocks) if size <= COPIED_BYTES else blocks, "_block", "left")
    inside = F.array_contains("_places", F.pmod(F.col(key), F.lit(1 << BLOCK_BITS)).cast("smallint"))
    return found.select(*lines.columns, F.coalesce(inside, F.lit(False)).alias(mark))


def among(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The lines whose id is one of ``ids`` (one column, named as in ``lines``)."""
    return mark_members(lines, ids, "_member", ids.columns[0]).where("_member").drop("_member")


def without(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The lines whose id is none of ``ids`` (one column, named as in ``lines``)."""
    return mark_members(lines, ids, "_member", ids.columns[0]).where("not _member").drop("_member")


def repeated_ids(lines: DataFrame, key: str = "src_id") -> DataFrame:
    """Ids that come more than once.

    Sixteen successive ids are counted in one number, with three bits for each. So a task holds a small part of its ids, and as lines
    are stored about in the order of their ids, few counts are shuffled. Where an id comes more than seven times, its
    count runs over into the next one; the total tells, and all sixteen ids are returned.
    """
    place = F.pmod(F.col(key), F.lit(16)).cast("int")
    counts = (
        lines.where(F.col(key).isNotNull())
        .select(F.shiftright(key, 4).alias("_group"), F.element_at(F.array(*[F.lit(1 << 3 * i) for i in range(16)]), place + 1).cast("long").alias("_one"))
        .groupBy("_group")
        .agg(F.try_sum("_one").alias("_counts"), F.count(F.lit(1)).alias("_n"))
    )
    digits = [F.shiftright("_counts", 3 * i).bitwiseAND(7) for i in range(16)]
    exact = F.coalesce(sum(digits[1:], digits[0]) == F.col("_n"), F.lit(False))
    found = F.array(*[F.when(~exact | (digit > 1), F.lit(i)) for i, digit in enumerate(digits)])
    places = counts.where("_n > 1").select("_group", F.explode(F.array_compact(found)).alias("_place"))
    return places.select((F.shiftleft("_group", 4) + F.col("_place")).alias(key))


def sharing_values(lines: DataFrame, columns: list[str], key: str = "src_id") -> DataFrame:
    """Lines that another line equals in ``columns``, NULLs equal, and hardly any others.

    Only a hash of the columns and the id of every line are shuffled. As different values may share their
    hash, the caller still compares the values.
    """
    hashed = lines.select(key, F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).alias("_hash"))
    alike = hashed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_hash"))).where("_n > 1")
    return mark_members(lines, alike.select(key), "_alike", key).where("_alike").drop("_alike")


def equal_to_any(lines: DataFrame, keys: DataFrame, key: str = "src_id", most: int = 20_000_000) -> DataFrame:
    """Lines that equal one of ``keys`` in its columns, NULLs equal, and hardly any others.

    Lines that share their values are all returned or none. Up to ``most`` keys, a short hash of them is copied to every
    task and leaves out most other lines. Of more keys, and of every line, a long hash is shuffled with the line's id.
    """
    hashed = F.xxhash64(*keys.columns)
    wanted = keys.select(hashed.alias("_hash"))
    n, found = wanted.count(), lines.withColumn("_hash", hashed)
    if n > most:
        return among(lines, found.select(key, "_hash").join(wanted, "_hash", "left_semi").select(key)).select(*lines.columns)
    short = F.pmod("_hash", F.lit(32 * n + 1))
    found = among(found.withColumn("_short", short), wanted.select(short.alias("_short")))
    return found.join(wanted, "_hash", "left_semi").select(*lines.columns)
