"""A manifest of a dataset as a tree of hashes, and each row's proof that it belongs to it.

Every group's rows (those of one language, say) form a tree in the order of
their ids, and the trees' tops, in the order of their names, form the tree of
the whole dataset. Two neighbours become the hash of their joined hexadecimal
digests; one left over becomes the hash of its own.

A row's place in its tree is the number of smaller ids there. It is looked up, not
sorted for: each group's ids are kept as a bitmap of 64-bit words without the
empty ones, and a directory holds the number of ids before each word, by
ranges of ids within wider ranges. The place gives the row a slot in an array of
64 neighbours. Each array is reduced by itself to the one digest that takes a slot in
the next, so that every step leaves a 64th of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesprep.session import materialize, new_work_folder

#: An array has 2 ** BITS slots, as many as a word of the bitmaps has bits.
BITS = 6
#: Bits by which the ranges of the directory widen, from a word's number up to the sign.
RANGE_BITS = (15, 15, 14, 14)
#: Marks before a sibling that comes earlier or later, and for a node without one.
EARLIER, LATER, NONE = "<", ">", "."


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _before(counts: DataFrame, widths: tuple[int, ...] = RANGE_BITS) -> DataFrame:
    """``tree, key, before, nodes``: the ids before each range of ids, and all of its tree, from the ids in each (``n``)."""
    if not widths:
        whole = Window.partitionBy("tree")
        inner = F.sum("n").over(whole.orderBy("key").rowsBetween(Window.unboundedPreceding, -1))
        return counts.select("tree", "key", F.coalesce(inner, F.lit(0)).alias("before"), F.sum("n").over(whole).alias("nodes"))
    wider = F.shiftright("key", widths[0])
    above = _before(counts.groupBy("tree", wider.alias("key")).agg(F.sum("n").alias("n")), widths[1:])
    above = above.select("tree", F.col("key").alias("_wider"), F.col("before").alias("_before"), "nodes")
    order = Window.partitionBy("tree", "_wider").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    inner = counts.withColumn("_wider", wider).withColumn("_inner", F.coalesce(F.sum("n").over(order), F.lit(0)))
    return inner.join(above, ["tree", "_wider"]).select("tree", "key", (F.col("_before") + F.col("_inner")).alias("before"), "nodes")


def placed(rows: DataFrame, folder: str) -> DataFrame:
    """Adds ``place``, the number of distinct smaller ids in the row's tree, and ``nodes``, that of all its ids."""
    word, bit = F.shiftright("id", BITS), F.col("id").bitwiseAND((1 << BITS) - 1).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    words = materialize(rows.groupBy("tree", word.alias("key")).agg(bits.alias("bits")), f"{folder}/bitmaps")
    starts = _before(words.select("tree", "key", F.bit_count("bits").cast("long").alias("n")))
    known = words.join(starts, ["tree", "key"])
    smaller = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    place = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(smaller))
    found = rows.withColumn("key", word).join(known, ["tree", "key"]).withColumn("place", place)
    return found.select(*rows.columns, "place", "nodes")


def _reduced(digests: list[str], whole: bool) -> list[list[str]]:
    """The levels of one array, its digests first. ``whole``: its tree has more arrays, so that all levels are gone through."""
    levels = [digests]
    while len(levels) <= BITS if whole else len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_hash("".join(last[at : at + 2])) for at in range(0, len(last), 2)])
    return levels


def _siblings(levels: list[list[str]], slot: int) -> str:
    path = []
    for level in levels[:-1]:
        other = slot ^ 1
        path.append((EARLIER if other < slot else LATER) + level[other] if other < len(level) else NONE)
        slot >>= 1
    return "".join(path)


def _slots(rows: list[dict]) -> list[str]:
    """The digests of an array by slot; of rows with one id, the smallest digest."""
    found: dict[int, str] = {}
    for row in rows:
        found[row["slot"]] = min(row["digest"], found.get(row["slot"], row["digest"]))
    return [found[slot] for slot in range(len(found))]


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tops = [_reduced(_slots(rows.as_py()), nodes.as_py() > 1 << BITS)[-1][0] for rows, nodes in zip(batch.column("rows"), batch.column("nodes"), strict=True)]
        nodes = [-(-n.as_py() >> BITS) for n in batch.column("nodes")]
        columns = [batch.column("tree"), batch.column("block"), pa.array(nodes, pa.int64()), pa.array(tops, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["tree", "place", "nodes", "digest"])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row of an array: its siblings up to the root. ``path`` holds those above the array."""
    for batch in batches:
        found = []
        for array in batch.to_pylist():
            levels = _reduced(_slots(array["rows"]), array["nodes"] > 1 << BITS)
            shared = {key: array[key] for key in ("tree", "subroot")}
            for row in array["rows"]:
                place = (array["block"] << BITS) + row["slot"]
                found.append(shared | row | {"place": place, "path": _siblings(levels, row["slot"]) + array["path"]})
        names = ["tree", "place", "id", "digest", "claim", "copies", "subroot", "path"]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([row[n] for row in found], k) for n, k in zip(names, kinds, strict=True)], names)


PATHS = "tree string, place long, id long, digest string, claim string, copies long, subroot string, path string"


def _arrays(nodes: DataFrame) -> DataFrame:
    """``tree, block, nodes, rows``: the nodes of each array."""
    row = F.struct(F.col("place").bitwiseAND((1 << BITS) - 1).cast("int").alias("slot"), "id", "digest", "claim", "copies")
    return nodes.groupBy("tree", F.shiftright("place", BITS).alias("block"), "nodes").agg(F.collect_list(row).alias("rows"))


def _grown(nodes: DataFrame, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The arrays of every step, leaves first, and each tree's top (``tree, digest``). ``nodes`` is as ``placed`` gives it."""
    steps, most = [], None
    while most is None or most > 1:
        steps.append(materialize(_arrays(nodes), f"{folder}/step-{len(steps)}"))
        nodes = steps[-1].mapInArrow(_tops, "tree string, place long, nodes long, digest string")
        nodes = materialize(nodes, f"{folder}/tops-{len(steps)}")
        most = nodes.agg(F.max("nodes")).first()[0] or 0
        nodes = nodes.select("*", F.lit(0).cast("long").alias("id"), F.lit("").alias("claim"), F.lit(1).cast("long").alias("copies"))
    return steps, nodes.select("tree", "digest")


def _traced(steps: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its path, from those of the trees' tops (``tree, subroot, path``)."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for step in reversed(steps):
        found = step.join(above, ["tree", "block"]).mapInArrow(_paths, PATHS)
        above = found.select("tree", F.col("place").alias("block"), "subroot", "path")
    return found


def manifest(leaves: DataFrame) -> DataFrame:
    """``tree, id, digest, claim, subroot, root, path`` for each leaf (``tree, id, digest, claim``).

    ``digest`` is a hexadecimal SHA-256, ``tree`` the name of the leaf's group (null comes first, the others in the order of
    their bytes) and ``claim`` any further digest to carry along, such as that of a copy to check. ``path`` holds the siblings from
    the leaf up to ``root``; ``folded`` and ``proof`` read it.

    Rows that repeat an id in a tree share one leaf, that with the smallest digest, and its path; so a row that says otherwise
    doesn't fold to the root. Rows without an id are left out. An empty table gives no rows.
    """
    folder = new_work_folder(leaves.sparkSession, "manifest")
    name = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))  # in the same order, and null equals null
    rows = leaves.where("id is not null").select(name.alias("tree"), F.col("id").cast("long").alias("id"), "digest", "claim")
    rows = materialize(rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")), f"{folder}/leaves")
    steps, tops = _grown(placed(rows, folder), folder)

    ordered = tops.orderBy("tree").withColumn("id", F.monotonically_increasing_id())
    ordered = materialize(ordered.select(F.lit("").alias("tree"), "id", "digest", F.col("tree").alias("claim"), F.lit(1).cast("long").alias("copies")), f"{folder}/trees")
    upper, root = _grown(placed(ordered, f"{folder}/upper"), f"{folder}/upper")
    whole = root.select("tree", F.lit("").alias("subroot"), F.lit("").alias("path"))
    above = _traced(upper, whole).select(F.col("claim").alias("tree"), F.col("digest").alias("subroot"), "path")
    found = _traced(steps, above).join(root.select(F.col("digest").alias("root")))  # one row
    found = found.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return found.select(F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias("tree"), "id", "digest", "claim", "subroot", "root", "path")


def proof(path: str | Column = "path") -> Column:
    """The siblings' digests alone, joined from the leaf up to the root."""
    return F.translate(path, EARLIER + LATER + NONE, "")


@F.arrow_udf(StringType())
def folded(digests: pa.Array, paths: pa.Array) -> pa.Array:
    """The root that a leaf's digest and its path lead to."""
    roots = []
    for digest, path in zip(digests.to_pylist(), paths.to_pylist(), strict=True):
        at = 0
        while digest is not None and at < len(path):
            mark, other = path[at], path[at + 1 : at + 65]
            at += 1 if mark == NONE else 65
            digest = _hash(digest if mark == NONE else other + digest if mark == EARLIER else digest + other)
        roots.append(digest)
    return pa.array(roots, pa.string())
