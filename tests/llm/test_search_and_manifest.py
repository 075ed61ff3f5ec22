"""Searches and dataset proofs, against plain Python versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from salesprep.llm import best, lexical, merkle, nearest, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(items: list[tuple], docs: list[tuple], k: int) -> list[tuple]:
    """Every document scored for every item."""
    counts = [(i, Counter(split(text))) for i, text in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, count in counts:
            score = 0
            for t in set(split(text)):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                if count[t]:
                    norm = 50 + 50 * count.total() * n_docs // n_terms
                    score += weight * (1_000_000_000 * count[t] // (1000 * count[t] + 20 * norm))
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, n + 1, d, -s) for n, (s, d) in enumerate(sorted(scores)[:k])]
    return found


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("k,cells", [(5, 1 << 22), (50, 1)])
def test_ranking_equals_scoring_every_pair(spark, docs, monkeypatch, k, cells):
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", 7)
    monkeypatch.setattr(lexical, "TREE_CELLS", cells)
    texts = [(r["doc_id"], r["text"]) for r in docs.collect()]
    items = [(i, " ".join((t or "").split()[:9])) for i, t in texts[::4]]
    items += [(7, "ÄRGER the THE x-ray 12"), (7, "the"), (None, "with der"), (8, None), (9, ""), (10, "nowhere"), (11, "ß" * 200_000)]
    table = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as rank", "2 as doc_id")
    assert rows_of(lexical.rank(table, docs, k)) == sorted(ranked(items, texts, k), key=repr)


def test_ranking_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical.rank(items, docs.limit(0)).count() == 0 and lexical.rank(items.limit(0), docs).count() == 0


def test_long_texts_are_split_between_terms(monkeypatch):
    text = "Ab, cÄß-12 " * 50 + "z" * 300 + " end"
    monkeypatch.setattr(lexical, "PIECE_BYTES", 16)
    assert [t.decode() for piece in lexical.terms(text) for t in piece] == split(text)


def test_pairs_of_nodes_are_left_out_only_below_the_score_to_beat():
    pick = np.random.default_rng(3)
    items, docs = (pick.integers(0, 50, (n, 12)) * (pick.random((n, 12)) < 0.3) for n in (70, 150))
    least = pick.integers(500, 3000, 70)
    trees = [lexical._levels(side, np.maximum) for side in (items, docs)]
    bounds = lexical._pairs(*trees, lexical._levels(least, np.minimum))
    scores = items @ docs.T
    assert ((bounds == scores) | ((bounds == -1) & (scores < least[:, None]))).all() and (bounds == -1).any()


@pytest.mark.parametrize("components", [1 << 20, 50])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, components):
    monkeypatch.setattr(nearest, "BLOCK_COMPONENTS", components)
    monkeypatch.setattr(nearest, "SORTED", 64)
    pick = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(np.round(pick.normal(size=(400, 8)), 1))]
    rows += [(400 + i, rows[i][1]) for i in range(30)] + [(430, [0.0] * 8), (450, [1e9] * 8), (440, [-0.001] * 8)]
    odd = [(500, None), (550, []), (600, [None, 1.0]), (650, [float("nan")] * 8), (700, [float("inf")] * 8), (750, [1.0, 2.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").selectExpr("*", "'x' as id", "'y' as score")
    whole = {i: np.floor(256 * np.array(v)).astype(np.int64) for i, v in rows}
    want = []
    for query in (i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        want += [(query, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert rows_of(nearest.nearest(table, table["vec_id"] % 50 == 0)) == sorted(want, key=repr)
    assert nearest.nearest(table.limit(0), table["vec_id"] % 50 == 0).count() == 0


def test_reading_stops_before_the_ends_of_the_lists():
    vectors = np.zeros((1000, 4), np.int64)
    vectors[:10] = 100
    lists, queries = nearest.Lists(np.arange(1000), vectors), np.array([[1, 1, 1, 1], [-1, -1, -1, -1]])
    near = dict(lists.candidates(queries, np.array([0, 999]), np.full(2, nearest.LOWEST), 5))
    assert set(near[0]) == set(range(1, 10)) and set(near[1]) == set(range(10, 999))


def test_blocks_hold_every_row_once(spark):
    table = spark.range(50)
    found = list(best.blocks(table, lambda row: row["id"], 60, 8))
    assert sorted(r["id"] for b in found for r in b) == list(range(50))
    assert all(len(b) <= 8 and (len(b) == 1 or sum(r["id"] for r in b) <= 60) for b in found)


def digest(*values) -> str:
    return hashlib.sha256("".join(values).encode()).hexdigest()


def tree(digests: list[str]) -> tuple[str, list[list[tuple[int, str]]]]:
    """The top of some digests, and for each its siblings as (1 if later, digest)."""
    level, places, paths = list(digests), list(range(len(digests))), [[] for _ in digests]
    while len(level) > 1:
        for n, place in enumerate(places):
            other = place ^ 1
            paths[n].append((int(other > place), level[other]) if other < len(level) else None)
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
        places = [p // 2 for p in places]
    return level[0], paths


def proofs(docs: list[tuple]) -> list[tuple]:
    """Proofs of documents (doc_id, source, lang, n_chars, text) from whole trees in memory."""

    def leaf(*values) -> str:
        texts = [None if v is None else str(v) for v in values]
        return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))

    langs = sorted({d[2] for d in docs}, key=lambda v: (v is not None, (v or "").encode()))
    groups = {lang: sorted(d for d in docs if d[2] == lang) for lang in langs}
    trees = {lang: tree([leaf(*d) for d in group]) for lang, group in groups.items()}
    root, upper = tree([trees[lang][0] for lang in langs])
    found = []
    for at, lang in enumerate(langs):
        for d, path in zip(groups[lang], trees[lang][1], strict=True):
            changed = zlib.crc32(str(d[0]).encode()) % 7 == 0 and d[3] is not None
            node = leaf(d[0], d[1], d[2], d[3] + 1, d[4]) if changed else leaf(*d)
            siblings = path + upper[at]
            for step in siblings:
                node = digest(node) if step is None else digest(node, step[1]) if step[0] else digest(step[1], node)
            proof = digest(*(s[1] for s in siblings if s))
            found.append((d[0], leaf(*d), trees[lang][0], root, proof, node, node == root))
    return found


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 1, None: 2, "": 3}, {"en": 300, "dé": 65, None: 64, "de": 5, "z": 1}])
def test_proofs_equal_those_of_whole_trees(spark, scratch, sizes):
    pick, docs = np.random.default_rng(1), []
    for lang, n in sizes.items():
        ids = {int(i) for i in pick.integers(-(1 << 62), 1 << 62, n // 2)} | set(range(-7 - len(docs), -7 - len(docs) - (n - n // 2), -1))
        docs += [(i, [None, "web"][i % 2], lang, [None, 5, 6][i % 3], [None, "", "tëxt"][i % 3]) for i in ids]
    table = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string")
    table.selectExpr("*", "'x' as tree", "'y' as place").write.parquet(f"{scratch}/documents.parquet")
    assert rows_of(queries.prove_documents(spark, scratch)) == sorted(proofs(docs), key=repr)


def test_rows_that_share_an_id(spark):
    rows = [("a", 1, digest("x"), None), ("a", 1, digest("x"), None), ("a", 2, digest("y"), None), ("a", 2, digest("z"), None), ("a", None, digest("w"), None)]
    leaves = spark.createDataFrame(rows, "tree string, id long, digest string, claim string")
    found = merkle.manifest(leaves).withColumn("holds", merkle.folded("digest", "path") == merkle.manifest(leaves).first()["root"])
    least = min(digest("y"), digest("z"))
    assert sorted((r["id"], r["digest"] == least, r["holds"]) for r in found.collect()) == [(1, False, True), (1, False, True), (2, False, False), (2, True, True)]
    assert merkle.manifest(leaves.limit(0)).count() == 0
