"""Exact nearest vectors by inner product, from sorted lists alone.

The rows that a task holds are sorted by each component. For a query, every such list is
read from the end that adds most to the score, to the same depth in all. What was read gives each vector
a lower and an upper bound: a component not read yet adds at least what the list's
last entry adds, and at most what the last one read does. Reading
stops when a vector that was in no list so far can't be among the best any more.
The scores of those that still can are then worked out in full.

Many queries read together. An entry was read if it is at or beyond the value
that its list has reached, so the bounds of all vectors are products of the queries with
components that are clipped at these values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep.llm import best
from salesprep.session import materialize, new_work_folder

#: Queries, and components of queries, that are searched for at once.
BLOCK_QUERIES, BLOCK_COMPONENTS = 1 << 14, 1 << 20
#: Vectors that are sorted together, and queries that read their lists together.
SORTED, READERS = 1 << 13, 1 << 9
#: Shares of the lists after which reading can stop.
DEPTHS = (1 / 16, 1 / 8, 1 / 4, 1 / 2, 1)
#: Least score there is.
LOWEST = np.iinfo(np.int64).min


class Lists:
    """Some vectors, sorted by each of their components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.values = vectors.astype(np.float64)
        self.rising = np.sort(self.values, axis=0)
        self.widest = np.abs(self.rising[[0, -1]]).max(axis=0)

    def candidates(self, queries: np.ndarray, own_ids: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """Per query: the places of all vectors that can be among its ``k`` best and reach ``least``, its own row left out."""
        n, rising, own = len(self.ids), self.rising, own_ids[:, None] == self.ids
        sides = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1).astype(np.float64)
        slack = 1e-13 * queries.shape[1] * (np.abs(queries) @ self.widest)  # for rounding; far below 1 on usual vectors
        enough = np.where(least == LOWEST, -np.inf, least.astype(np.float64))
        reading = np.arange(len(queries))
        for depth in (max(1, int(n * share)) for share in DEPTHS):
            high, low = rising[n - depth], rising[depth - 1]
            unknown = reading[least[reading] == LOWEST]
            if len(unknown) and n > k:
                read = [np.where(self.values >= high, self.values, rising[0]), np.where(self.values <= low, self.values, rising[-1])]
                lower = np.where(own[unknown], -np.inf, sides[unknown] @ np.concatenate(read, axis=1).T)
                enough[unknown] = np.partition(lower, n - k, axis=1)[:, n - k]
            outside = sides[reading] @ np.concatenate([high, low])
            stops = (outside < enough[reading] - slack[reading]) | (depth == n)
            done, reading = reading[stops], reading[~stops]
            if len(done):
                clipped = np.concatenate([np.maximum(self.values, high), np.minimum(self.values, low)], axis=1)
                near = (sides[done] @ clipped.T >= (enough - slack)[done, None]) & ~own[done]
                yield from ((query, np.flatnonzero(row)) for query, row in zip(done, near, strict=True))


def _search(batches: Iterator[pa.RecordBatch], queries: np.ndarray, own_ids: np.ndarray, floors: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    found = best.Matches(floors, k)
    for batch in (b.slice(at, SORTED) for b in batches for at in range(0, len(b), SORTED)):
        vectors = batch.column(1).flatten().to_numpy().reshape(len(batch), queries.shape[1])
        lists = Lists(batch.column(0).to_numpy(), vectors)
        for at in range(0, len(queries), READERS):
            some = slice(at, at + READERS)
            for n, near in lists.candidates(queries[some], own_ids[some], found.least[some], k):
                if len(near):
                    found.offer(np.array([at + n]), lists.ids[near], (vectors[near] @ queries[at + n])[None])
    yield found.rows()


def nearest(vectors: DataFrame, is_query: Column, scale: int = 256, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest scores for each row chosen as a query.

    Components (of ``embedding``) are multiplied by ``scale`` and rounded down; a score is the inner product of these whole
    numbers, as a 64-bit integer. Every row but the query's own, and others of its ``vec_id``, is a candidate. Ties go to the smaller ``vec_id``. Vectors that are null,
    empty or hold null or non-finite components, and rows without an id, take no part; vectors of different lengths aren't compared.
    Repeated rows each count. Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, new_work_folder(vectors.sparkSession, "nearest")
    whole = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where("vec_id is not null and size(embedding) > 0").where(finite)
    rows = usable.select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = materialize(rows, f"{folder}/vectors")
    parts = []
    for (width,) in rows.where("is_query").select(F.size("vector")).distinct().toLocalIterator():
        alike = rows.where(F.size("vector") == width)
        chosen = alike.where("is_query").select("id", "vector")
        for block in best.blocks(chosen, lambda row: len(row["vector"]), BLOCK_COMPONENTS, BLOCK_QUERIES):
            queries, own_ids = np.array([row["vector"] for row in block]), np.array([row["id"] for row in block])

            def find(some: DataFrame, floors: np.ndarray, queries: np.ndarray = queries, own_ids: np.ndarray = own_ids) -> DataFrame:
                return some.select("id", "vector").mapInArrow(lambda batches: _search(batches, queries, own_ids, floors, k), best.MATCHES)

            part = f"{folder}/{len(parts)}"
            found = best.search(alike, find, np.full(len(block), LOWEST), k, part)
            names = spark.createDataFrame([(n, int(i)) for n, i in enumerate(own_ids)], "query int, query_id long")
            parts.append(f"{part}/ranked")
            found.join(names, "query").select("query_id", "rank", F.col("id").alias("vec_id"), "score").write.parquet(parts[-1])
    kinds = "query_id long, rank int, vec_id long, score long"
    return spark.read.schema(kinds).parquet(*parts) if parts else spark.createDataFrame([], kinds)
