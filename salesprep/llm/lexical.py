"""Ranked lexical search: the documents that match each item's words best.

Both sides are held as trees. A node of the item tree has each term's greatest
weight among its items, a node of the document tree each term's greatest
impact among its documents. Their product bounds the score of every item and
document below the two nodes. If it is less than the weakest of the items'
scores to beat, the pair is left out with all that lies below it. So whole
batches of documents go unscored, and the result is still exact.

A term is a run of ASCII letters and digits and of all characters beyond
ASCII; only A-Z are lower-cased. Scores are integers:

- weight of a term: ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``;
- norm of a document: ``m = 50 + (50 * n * N) div L``;
- impact of a term: ``(1000000000 * tf) div (1000 * tf + 20 * m)``;
- score: the sum of weight times impact over the item's distinct terms,

with ``N`` documents that have a term, ``L`` terms in all of them, ``n`` terms in
the document, ``df`` documents that hold the term, and ``tf`` its occurrences.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.llm import best
from salesprep.session import materialize, new_work_folder

#: Every byte but those of terms becomes a space, and A-Z lower case.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of a text that are split into terms at once.
PIECE_BYTES = 1 << 22
#: Items, and characters of items, that are searched for at once.
BLOCK_ITEMS, BLOCK_CHARS = 256, 1 << 17
#: Children of a node, documents of a leaf, and numbers in the leaves of one document tree.
FANOUT, LEAF, TREE_CELLS = 8, 16, 1 << 22


def terms(text: str | None) -> Iterator[list[bytes]]:
    """All terms of a text in order, in lists that stay small for long texts."""
    plain = (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES)
    start = 0
    while len(plain) - start > PIECE_BYTES:
        end = plain.rfind(b" ", start, start + PIECE_BYTES)
        if end < start:  # one long term
            end = plain.find(b" ", start + PIECE_BYTES)
            if end < 0:
                break
        yield plain[start:end].split()
        start = end + 1
    yield plain[start:].split()


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Per document: its number of terms, and the known ones among them with their occurrences."""
    for batch in batches:
        totals, known, times, ends = [], [], [], [0]
        for text in batch.column(1):
            total, counts = 0, Counter()
            for found in terms(text.as_py()):
                total += len(found)
                counts.update(map(vocabulary.get, found))
            del counts[None]
            totals.append(total)
            known.extend(counts.keys())
            times.extend(counts.values())
            ends.append(len(known))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(part, kind)) for part, kind in ((known, pa.int32()), (times, pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), *lists], ["id", "n_terms", "terms", "times"])


def _levels(leaves: np.ndarray, join: np.ufunc) -> list[np.ndarray]:
    """A tree's levels from the root down; each node joins up to ``FANOUT`` neighbours of the level below."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(join.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT), axis=0))
    return levels[::-1]


@dataclass
class Items:
    """A block of items as a tree, and the figures of the corpus that scores need."""

    weights: np.ndarray  # items x terms; neighbours are alike
    n_docs: int
    n_terms: int

    def impacts(self, n_terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        norm = 50 + 50 * n_terms * self.n_docs // self.n_terms
        return 1_000_000_000 * times // (1000 * times + 20 * norm)


def _pairs(items: list[np.ndarray], docs: list[np.ndarray], least: list[np.ndarray]) -> np.ndarray:
    """Bounds of all pairs of an item and a leaf of documents; -1 where a pair of nodes above was left out."""
    bounds = np.zeros((1, 1))
    for depth in range(max(len(items), len(docs))):
        above, left, right = bounds, items[min(depth, len(items) - 1)], docs[min(depth, len(docs) - 1)]
        if 0 < depth < len(items):
            above = np.repeat(above, FANOUT, axis=0)[: len(left)]
        if 0 < depth < len(docs):
            above = np.repeat(above, FANOUT, axis=1)[:, : len(right)]
        open_pairs = above >= 0
        rows, columns = np.flatnonzero(open_pairs.any(axis=1)), np.flatnonzero(open_pairs.any(axis=0))
        bounds = np.full(above.shape, -1, left.dtype)
        if not len(rows):
            return np.full((len(items[-1]), len(docs[-1])), -1)
        bounds[np.ix_(rows, columns)] = left[rows] @ right[columns].T
        weakest = least[min(depth, len(items) - 1)]
        bounds[~open_pairs | (bounds < weakest[:, None])] = -1
    return bounds


def _search(batches: Iterator[pa.RecordBatch], items: Items, floors: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    found, item_tree = best.Matches(floors, k), _levels(items.weights, np.maximum)
    kind, width = items.weights.dtype, items.weights.shape[1]
    at_once = LEAF * max(1, TREE_CELLS // width)
    for batch in (b.slice(at, at_once) for b in batches for at in range(0, len(b), at_once)):
        ids = batch.column(0).to_numpy()
        sizes = np.diff(batch.column(2).offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), sizes)
        term, times = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
        impact = items.impacts(batch.column(1).to_numpy()[owner], times)
        # documents that share their commonest term go together, as they share a language
        commonest = term[np.lexsort((-impact, owner))[np.cumsum(sizes) - sizes]]
        by_term = np.argsort(commonest, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[by_term] = np.arange(len(ids))
        place, ids = place[owner], ids[by_term]
        leaves = np.zeros((-(-len(ids) // LEAF), width), kind)
        np.maximum.at(leaves.reshape(-1), place // LEAF * width + term, impact.astype(kind))
        bounds = _pairs(item_tree, _levels(leaves, np.maximum), _levels(found.least, np.minimum))
        highest = bounds.max(axis=0)
        by_place = np.argsort(place, kind="stable")
        edges = np.searchsorted(place[by_place], np.arange(0, len(ids) + LEAF, LEAF))
        for leaf in np.argsort(-highest, kind="stable"):
            if highest[leaf] < 0:
                break
            rows = np.flatnonzero(bounds[:, leaf] >= found.least)
            if not len(rows):
                continue
            entries = by_place[edges[leaf] : edges[leaf + 1]]
            known, column = np.unique(term[entries], return_inverse=True)
            documents = np.zeros((min(LEAF, len(ids) - leaf * LEAF), len(known)), kind)
            documents[place[entries] - leaf * LEAF, column] = impact[entries]
            scores = items.weights[np.ix_(rows, known)] @ documents.T
            found.offer(rows, ids[leaf * LEAF : (leaf + 1) * LEAF], scores.astype(np.int64))
    yield found.rows()


def _weights(found: list[set[bytes]], vocabulary: dict[bytes, int], in_docs: dict[int, int], n_docs: int) -> np.ndarray:
    """Weight of every term in every item; whole numbers in the type that multiplies them fastest without rounding."""
    weights = np.zeros((len(found), len(vocabulary)), np.int64)
    for item, names in enumerate(found):
        for term in map(vocabulary.__getitem__, names):
            if df := in_docs.get(term):
                weights[item, term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    exact = weights.sum(axis=1).max() * 1_000_000 < 1 << 53  # an impact is below a million
    return weights.astype(np.float64) if exact else weights


def rank(items: DataFrame, docs: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents (``doc_id, text``) of each item (``item_id, text``).

    Only scores above 0 count, so an item can have fewer; ties go by ascending ``doc_id``. Null and empty texts have no terms. Each row of
    ``items`` is ranked for itself, also if its id is null or repeated. Repeated documents each take a rank. Documents
    without an id count in the corpus but aren't returned. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_work_folder(docs.sparkSession, "lexical")
    id_type = items.schema["item_id"].dataType.simpleString()
    parts = []
    queries = best.blocks(items.select("item_id", "text"), lambda row: len(row["text"] or ""), BLOCK_CHARS, BLOCK_ITEMS)
    for part, block in ((f"{folder}/{n}", block) for n, block in enumerate(queries)):
        texts = [{t for piece in terms(row["text"]) for t in piece} for row in block]
        vocabulary = {t: n for n, t in enumerate(sorted(set().union(*texts)))}
        counted = docs.select("doc_id", "text").mapInArrow(
            lambda batches, known=vocabulary: _counted(batches, known), "id long, n_terms long, terms array<int>, times array<long>"
        )
        counted = materialize(counted, f"{part}/counts")
        n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
        in_docs = dict(held.toLocalIterator()) if vocabulary else {}  # a row per term of the block at most
        if not in_docs:
            continue
        weights = _weights(texts, vocabulary, in_docs, n_docs)
        # items that share their commonest term go together, as they share a language
        order = sorted(range(len(block)), key=lambda n: min(((-in_docs.get(vocabulary[t], 0), t) for t in texts[n]), default=(1, b"")))
        known = Items(weights[order], n_docs, n_terms)

        def find(rows: DataFrame, floors: np.ndarray, known: Items = known) -> DataFrame:
            return rows.mapInArrow(lambda batches: _search(batches, known, floors, k), best.MATCHES)

        rows = counted.where("id is not null and size(terms) > 0")
        found = best.search(rows, find, np.ones(len(block), np.int64), k, part)
        names = spark.createDataFrame([(n, block[at]["item_id"]) for n, at in enumerate(order)], f"query int, item_id {id_type}")
        result = found.join(names, "query").select("item_id", "rank", F.col("id").alias("doc_id"), "score")
        parts.append(f"{part}/ranked")
        result.write.parquet(parts[-1])
    kinds = f"item_id {id_type}, rank int, doc_id long, score long"
    return spark.read.schema(kinds).parquet(*parts) if parts else spark.createDataFrame([], kinds)
