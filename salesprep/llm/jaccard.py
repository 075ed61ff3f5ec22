"""Groups of documents that share most of their word n-grams.

Two documents are linked when the Jaccard similarity of their sets of n-grams
reaches a threshold. All n-grams have one order, rarest first. Linked
documents must then share one of the first few n-grams of each (the prefix),
be of similar size, and leave enough n-grams after the shared one. Only such
pairs are verified, each once, on the whole sets.

Documents with equal sets count as one. Each is first compared with the
smallest one that it shares a prefix n-gram with. That joins most
near copies into groups. It is repeated between groups while it joins many, and
only pairs that are still in different groups are then compared one by one. They
come in growing shares, with the groups joined in between, since a few links per
document suffice to join a large group. So no group is ever expanded into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesprep.llm.shingles import mixed, shingle_sets
from salesprep.operators.graph import connected_components
from salesprep.session import discard, materialize, new_work_folder

#: Counters for the frequencies of n-grams, by the leading bits of their hashes; their number doesn't grow with the data.
COUNTER_BITS, BLOCK_BITS = 22, 16
#: Size of the bit map that spares most unneeded sets a shuffle; a fuller map only spares fewer.
MAP_BITS = 24
PARTS = 64
#: Words of 64 bits that say in which ranges of hashes a set has n-grams.
RANGES = [f"r{i}" for i in range(4)]
#: Ends of the shares, in eighths, in which the last pairs are compared.
SHARES = (1, 3, 8)


def _node(found: np.ndarray) -> int:
    """One 64-bit name for a set of hashes."""
    return int(mixed(np.array([mixed(found).sum(dtype=np.uint64) + np.uint64(len(found))], np.uint64)).view(np.int64)[0])


def _ranges(found: np.ndarray) -> np.ndarray:
    """The range bits of a set."""
    used = np.zeros(64 * len(RANGES), np.uint8)
    used[found >> np.uint64(56)] = 1
    return np.packbits(used).view(np.int64)


def _profile(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's size, name and range bits; and, in rows of their own, each task's packed counts of n-grams."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held, size, empty = np.zeros(1 << COUNTER_BITS, np.uint32), [], 0, None

        def add() -> None:
            if held:
                cells = np.concatenate(held) >> np.uint64(64 - COUNTER_BITS)
                np.add(counts, np.bincount(cells.view(np.int64), minlength=len(counts)), out=counts, casting="unsafe")

        for batch in batches:
            sizes, nodes, ranges = [], [], []
            for found in shingle_sets(batch.column(1), width):
                ranges.append(_ranges(found))
                sizes.append(len(found))
                nodes.append(_node(found) if len(found) else None)
                held.append(found)
                size += len(found)
                if size >= 1 << 21:
                    add()
                    held, size = [], 0
            empty = pa.nulls(1, batch.column(0).type)
            nothing = [pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())]
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), *nothing]
            columns += [pa.array(bits) for bits in np.array(ranges, np.int64).reshape(-1, len(RANGES)).T]
            yield pa.RecordBatch.from_arrays(columns, names)
        add()
        if empty is not None:
            packer = zstandard.ZstdCompressor(level=1)
            for block, part in enumerate(counts.reshape(-1, 1 << BLOCK_BITS)):
                packed = packer.compress(np.ascontiguousarray(part.view(np.uint8).reshape(-1, 4).T).tobytes())
                columns = [empty, *[pa.nulls(1, pa.int64())] * 2, pa.array([block], pa.int32()), pa.array([packed], pa.binary())]
                columns += [pa.nulls(1, pa.int64())] * len(RANGES)
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_shingles", "node", "block", "counts", *RANGES]
    schema = f"doc_id {kind}, n_shingles long, node long, block int, counts binary, " + ", ".join(f"{r} long" for r in RANGES)
    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def _frequency_classes(profile: DataFrame) -> np.ndarray:
    """Per counter, twice the binary logarithm of its n-grams' count over all documents."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for row in (row for batch in batches for row in zip(*batch.to_pydict().values(), strict=True)):
            planes = np.frombuffer(zstandard.decompress(row[1]), np.uint8).reshape(4, -1)
            counts = np.ascontiguousarray(planes.T).view(np.uint32).ravel().astype(np.int64)
            sums[row[0]] = sums.get(row[0], 0) + counts
        for block, counts in sums.items():
            classes = np.rint(2 * np.log2(counts + 1)).astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "classes": pa.array([classes], pa.binary())})

    counts = profile.where("block is not null").select("block", "counts").repartition("block")
    found = np.zeros((1 << COUNTER_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.uint8)
    for row in counts.mapInArrow(total, "block int, classes binary").collect():
        found[row["block"]] = np.frombuffer(row["classes"], np.uint8)
    return found.ravel()


def _prefixes(docs: DataFrame, classes: np.ndarray, width: int, percent: int) -> DataFrame:
    """``token, node, size, at``: the rarest n-grams of each set, with their place in the order.

    A token orders its n-gram: first the class of its frequency, then its hash.
    """
    sent = docs.sparkSession.sparkContext.broadcast(classes)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, seen = sent.value.astype(np.uint64) << np.uint64(56), set()

        def out() -> pa.RecordBatch:
            lengths = [len(t) for t in tokens]
            at = np.concatenate([np.arange(n) for n in lengths])
            columns = [np.concatenate(tokens).view(np.int64), np.repeat(nodes, lengths), np.repeat(sizes, lengths), at]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["token", "node", "size", "at"])

        tokens, nodes, sizes = [], [], []
        for batch in batches:
            for found in shingle_sets(batch.column(0), width):
                if not len(found) or (node := _node(found)) in seen:
                    continue
                seen.add(node)
                order = np.sort(rank[found >> np.uint64(64 - COUNTER_BITS)] | found >> np.uint64(8))
                tokens.append(order[: len(found) + percent * len(found) // -100 + 1])
                nodes.append(node)
                sizes.append(len(found))
                if len(nodes) >= 500:
                    yield out()
                    tokens, nodes, sizes = [], [], []
        if nodes:
            yield out()

    return docs.select("text").mapInArrow(rows, "token long, node long, size long, at long")


def _overlap(a: Column, b: Column, percent: int) -> Column:
    """Least intersection of sets of these sizes that reaches the threshold."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _possible(percent: int) -> Column:
    """Length and positional filter for rows that hold ``size``/``at`` and ``_size``/``_at`` of a shared token."""
    size, other = F.col("size"), F.col("_size")
    left = F.least(size - F.col("at"), other - F.col("_at"))
    return (100 * F.least(size, other) >= percent * F.greatest(size, other)) & (left >= _overlap(size, other, percent))


def _meets_size(percent: int) -> Column:
    """Whether any other row of the token can pass the length filter: if one can, a neighbour in order of size does."""
    by_size = Window.partitionBy("token").orderBy("size", "node")
    size, before, after = F.col("size"), F.lag("size").over(by_size), F.lead("size").over(by_size)
    larger = (100 * size >= percent * after) & (size - F.col("at") >= _overlap(size, after, percent))
    return F.coalesce(100 * before >= percent * size, F.lit(False)) | F.coalesce(larger, F.lit(False))


def _covered(percent: int) -> Column:
    """Suffix filter for joined rows: n-grams in a range that the other set leaves empty can't be shared."""
    need = _overlap(F.col("size"), F.col("_size"), percent)

    def alone(one: str, other: str) -> Column:
        found = [F.bit_count(F.col(one + r).bitwiseAND(F.bitwise_not(F.col(other + r)))) for r in RANGES]
        return sum(found[1:], found[0])

    return (F.col("size") - alone("", "_") >= need) & (F.col("_size") - alone("_", "") >= need)


def _sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node, parts, grams`` of the wanted sets; ``parts`` counts the n-grams by range of hash."""
    word = F.shiftright(F.col("node").bitwiseAND((1 << MAP_BITS) - 1), 5)
    bit = F.expr("shiftleft(1L, cast(node & 31 as int))")
    used = np.zeros(1 << MAP_BITS - 5, np.uint32)
    for row in nodes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).collect():
        used[row["word"]] = row["bits"]
    sent = docs.sparkSession.sparkContext.broadcast(used)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = sent.value, set()
        for batch in batches:
            names, parts, grams = [], [], []
            for found in shingle_sets(batch.column(0), width):
                if not len(found) or (node := _node(found)) in seen:
                    continue
                if wanted[(node & (1 << MAP_BITS) - 1) >> 5] >> np.uint32(node & 31) & 1:
                    seen.add(node)
                    names.append(node)
                    parts.append(np.bincount((found >> np.uint64(58)).view(np.int64), minlength=PARTS))
                    grams.append(found.view(np.int64))
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = [pa.array(c, k) for c, k in zip((names, parts, grams), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "parts", "grams"])

    found = docs.select("text").mapInArrow(rows, "node long, parts array<long>, grams array<long>")
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def _verified(docs: DataFrame, pairs: DataFrame, folder: str, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets reach the threshold."""
    pairs = materialize(pairs, f"{folder}/pairs")
    if not pairs.limit(1).count():
        return pairs
    nodes = materialize(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), f"{folder}/nodes")
    sets = materialize(_sets(docs, nodes, width), f"{folder}/sets")

    def both(pairs: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("node").alias(side), F.col(column).alias(f"_{side}")), side)
        return pairs

    def total(parts: str) -> Column:
        return F.aggregate(parts, F.lit(0).cast("long"), lambda s, n: s + n)

    # suffix filter on counts: n-grams in excess in one range of hashes can't be shared
    shared = F.aggregate(F.zip_with("_a", "_b", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda s, n: s + n)
    close = both(pairs, "parts").where(shared >= _overlap(total("_a"), total("_b"), percent)).select("a", "b")
    common = F.size(F.array_intersect("_a", "_b"))
    alike = 100 * common >= percent * (F.size("_a") + F.size("_b") - common)
    links = materialize(both(close, "grams").where(alike).select("a", "b"), f"{folder}/links")
    discard(docs.sparkSession, folder, "nodes", "sets")
    return links


def _open_tokens(rows: DataFrame, names: DataFrame, groups: DataFrame, number: int) -> DataFrame:
    """The rows of tokens whose sets are in several groups, each with the token's first set (``_`` columns).

    What comes first is drawn anew for each number, since one set may be like few of the others.

    ``other`` marks sets outside the group of the first one.
    """
    of_token = Window.partitionBy("token")
    placed = rows.select("token", "node", "size", "at").join(names, "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    placed = placed.withColumn("order", F.xxhash64("node", F.lit(number)))
    fields = ["order", "size", "node", "at", "group", *RANGES]
    spread = F.max("group").over(of_token) != F.min("group").over(of_token)
    placed = placed.withColumns({"_first": F.min(F.struct(*fields)).over(of_token), "_several": spread}).where("_several")
    first = [F.col(f"_first.{c}").alias(f"_{c}") for c in fields]
    return placed.select("token", *fields, *first).withColumn("other", F.col("group") != F.col("_group"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after more links."""
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(known.unionByName(links), "a", "b")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document (``doc_id``, ``text``).

    Documents are linked when ``100 * shared >= percent * all`` of their
    distinct n-grams of ``width`` words. ``component_id`` is the smallest id that links
    reach, the document's own included. Texts without words, and null texts, have no n-grams and
    link with nothing. Repeated rows are documents of their own; null ids never name
    a component unless all of its ids are null. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "similar")
    profile = materialize(_profile(docs, width), f"{folder}/profile")
    tokens = _prefixes(docs, _frequency_classes(profile), width, percent)

    of_token = Window.partitionBy("token")
    first = F.min(F.struct("size", "node", "at")).over(of_token)
    tokens = tokens.withColumn("_meets", _meets_size(percent)).where("_meets")
    shared = tokens.withColumns({"_first": first, "_most": F.max("node").over(of_token), "_least": F.min("node").over(of_token)})
    first_fields = [F.col(f"_first.{c}").alias(f"_{c}") for c in ("size", "node", "at")]
    shared = shared.where("_most != _least").select("token", "node", "size", "at", *first_fields)
    shared = materialize(shared, f"{folder}/shared")
    pair = [F.least("node", "_node").alias("a"), F.greatest("node", "_node").alias("b")]

    def nearest(rows: DataFrame) -> DataFrame:
        """One pair per set: with the one of lowest order of the sets that come first on its tokens."""
        chosen = rows.groupBy("node").agg(F.min(F.struct("_order", "_node"))["_node"].alias("_node"))
        return chosen.select(*pair).distinct()

    tried = nearest(shared.where("node != _node").where(_possible(percent)).withColumn("_order", F.col("_size")))
    links = _verified(docs, tried, f"{folder}/links-0", width, percent)
    tried, many = spark.read.parquet(f"{folder}/links-0/pairs"), links.count() + 1
    groups = connected_components(links, "a", "b")
    names = profile.where("node is not null").groupBy("node").agg(*(F.max(r).alias(r) for r in RANGES))
    open_, number = shared, 0

    def opened() -> DataFrame:
        """The tokens that are still open after the last links, written in place of those before."""
        found = materialize(_open_tokens(open_, names, groups, number), f"{folder}/open-{number}")
        discard(spark, folder, f"open-{number - 1}" if number > 1 else "shared")
        return found

    while True:
        number += 1
        open_ = opened()
        near = open_.where("other").where(_possible(percent) & _covered(percent)).select("node", "_node", "_order", *pair)
        links = _verified(docs, nearest(near.join(tried, ["a", "b"], "left_anti")), f"{folder}/links-{number}", width, percent)
        tried = tried.unionByName(spark.read.parquet(f"{folder}/links-{number}/pairs"))
        found = links.count()
        if found * 20 < many:  # few are left to join this way
            break
        groups = _joined(groups, links)

    # What is left: pairs that share a token but are in different groups. The sets outside the group of
    # a token's first set meet everything on that token; the others are in one group already.
    start = 0
    for end in SHARES:
        groups, number = _joined(groups, links), number + 1
        open_ = opened()
        left = open_.select("token", "node", "size", "at", "group", "other", *RANGES)
        right = left.select(*(F.col(c).alias(f"_{c}") for c in left.columns))
        meet = (F.col("token") == F.col("_token")) & (F.col("group") != F.col("_group")) & _possible(percent) & _covered(percent)
        once = ~F.col("_other") | (F.col("node") < F.col("_node"))
        share = F.pmod(F.xxhash64(*pair), F.lit(SHARES[-1])).between(start, end - 1)
        rest = left.where("other").join(right, meet & once & share).select(*pair).distinct().join(tried, ["a", "b"], "left_anti")
        links, start = _verified(docs, rest, f"{folder}/links-{number}", width, percent), end
    groups = _joined(groups, links)

    discard(spark, folder, f"open-{number}", *(f"links-{i}" for i in range(number + 1)))

    ids = profile.where("block is null").select("doc_id", "n_shingles", "node")
    ids = ids.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = ids.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("_least"))
    return ids.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The documents with the smallest id of each group, as they are.

    Rows equal in id are copies, of which one stays. Rows without an id can't
    be named by a group and stay.
    """
    kept = similar_groups(docs, width, percent).where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    named = docs.where("doc_id is not null").join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")
    row = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return named.withColumn("_row", row).where("_row = 1").drop("_row").unionByName(docs.where("doc_id is null"))
