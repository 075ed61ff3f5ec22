"""The best matches of many queries among all rows, found in blocks of queries.

A block of queries is small enough to be sent to every task. A task goes
through its rows once and keeps the best matches of each query so far, so it
returns at most ``k`` rows per query. A 64th of the rows is searched first: the
scores of the matches found there tell the tasks that search the other rows
what a match has to reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from salesprep.session import materialize

MATCHES = "query int, id long, score long"


def blocks(queries: DataFrame, size: Callable[[Row], int], most: int, rows: int) -> Iterator[list[Row]]:
    """All queries, in lists of at most ``rows`` rows and a total size of ``most`` (or one larger row)."""
    block, total = [], 0
    for row in queries.toLocalIterator():
        if block and (len(block) == rows or total + size(row) > most):
            yield block
            block, total = [], 0
        block.append(row)
        total += size(row)
    if block:
        yield block


class Matches:
    """The ``k`` best matches per query so far: highest scores first, ties by ascending id.

    ``least`` is the score from which a further match can still count.
    """

    def __init__(self, floors: np.ndarray, k: int):
        self.scores = np.zeros((len(floors), k), np.int64)
        self.ids = np.zeros((len(floors), k), np.int64)
        self.free = np.ones((len(floors), k), bool)
        self.floors = floors
        self.least = floors.copy()

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Takes in the scores (one row per query, one column per id)."""
        k = self.scores.shape[1]
        every = np.concatenate([self.scores[queries], scores], axis=1)
        named = np.concatenate([self.ids[queries], np.broadcast_to(ids, scores.shape)], axis=1)
        free = np.concatenate([self.free[queries], scores < self.floors[queries, None]], axis=1)
        order = np.lexsort((named, -every, free), axis=1)[:, :k]
        self.scores[queries], self.ids[queries], self.free[queries] = (
            np.take_along_axis(part, order, axis=1) for part in (every, named, free)
        )
        full = ~self.free[queries, -1]
        self.least[queries] = np.where(full, np.maximum(self.scores[queries, -1], self.floors[queries]), self.floors[queries])

    def rows(self) -> pa.RecordBatch:
        found, place = np.nonzero(~self.free)
        columns = [found.astype(np.int32), self.ids[found, place], self.scores[found, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "id", "score"])


def _ranked(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(rows: DataFrame, find: Callable[[DataFrame, np.ndarray], DataFrame], floors: np.ndarray, k: int, folder: str) -> DataFrame:
    """``query, id, score, rank``: the ``k`` best matches of each query among all rows, which have an ``id``.

    ``find(rows, floors)`` gives at least those matches among some rows that
    are best there and reach their query's floor.
    """
    early = F.pmod(F.xxhash64("id"), F.lit(64)) == 0
    first = materialize(_ranked(find(rows.where(early), floors), k).drop("rank"), f"{folder}/first")
    full = first.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
    floors = floors.copy()
    for row in full.collect():  # a row per query of the block at most
        floors[row["query"]] = row["least"]
    return _ranked(find(rows.where(~early), floors).unionByName(first), k)
