"""Operators on documents, against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from salesprep.llm import jaccard, langid, mixing, packing, quality, queries, token_files, tokens
from salesprep.llm.tokens import WordEncoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def encode():
    """Ids of one text from the tokenizer itself."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


@pytest.fixture(scope="module")
def word_encoder():
    return WordEncoder(tokenizer_file())


@settings(deadline=None, max_examples=200)
@given(st.lists(st.none() | st.text(st.sampled_from("ab'sé̓ΣİßÄ9%<|\x1c\x85 \n\t") | st.characters(codec="utf-8"), max_size=40), min_size=1, max_size=4))
def test_ids_equal_those_of_the_whole_texts(encode, word_encoder, texts):
    assert [ids.tolist() for ids in word_encoder(texts)] == [encode(text).tolist() for text in texts]


def test_ids_of_neighbouring_texts_stay_with_their_document(encode, monkeypatch):
    monkeypatch.setattr(tokens, "PORTION_BYTES", 12)
    texts = ["a few words", None, "", "more", "one text longer than a portion", "end", None]
    batch = pa.record_batch([pa.array(range(7)), pa.array(texts)], ["doc_id", "text"])
    found = [(doc_id, ids.tolist()) for doc_id, ids in tokens.encoded(iter([batch, batch.slice(0, 0)]), tokenizer_file())]
    assert found == [(at, encode(text).tolist()) for at, text in enumerate(texts)]


def test_packing_holds_each_id_once(docs, encode):
    pieces = packing.pack(docs, tokenizer_file()).toPandas()
    sequences = {}
    for row in pieces.sort_values("offset").itertuples():
        assert len(row.ids) == 4 * row.length
        assert sequences.get(row.sequence_id, 0) == row.offset
        sequences[row.sequence_id] = row.offset + row.length
    assert all(n == 2048 or n & (n - 1) == 0 for n in sequences.values())
    for (_, tokens), part in pieces.groupby(["doc_id", "doc_tokens"], dropna=False):
        assert part.length.sum() % tokens == 0  # repeated rows have equal pieces
    assert pieces.length.sum() == sum(len(encode(r["text"])) for r in docs.select("text").collect())


def test_pieces_go_to_the_cheapest_sequence_with_room():
    lengths = np.array([6, 5, 3, 2])
    placed = [(p, s, n, at) for p, s, n, at, _ in packing.assign(lengths, 8, 1.0)]
    assert placed == [(0, 0, 6, 0), (1, 0, 5, 1), (2, 0, 3, 1), (3, 0, 2, 0)]


@settings(deadline=None, max_examples=50)
@given(st.lists(st.lists(st.integers(2, 5), max_size=80), min_size=1, max_size=8), st.data())
def test_compressed_shard_reads_any_range(texts, data):
    documents = [np.array([*t, 1] * 3, np.uint32) for t in texts]
    ids = np.concatenate(documents)
    shard = token_files.Shard(token_files.shard_bytes(documents))
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert shard.read(start, stop).tolist() == ids[start:stop].tolist()


def test_compression_leaves_no_frequent_pair():
    ids = np.random.default_rng(5).zipf(1.3, 60_000).clip(1, 3000).astype(np.uint32)
    symbols, rules, first = token_files.compress(ids, pairs=50)
    left = Counter(pair for pair in pairwise(symbols.tolist()) if pair[0] != 1)  # 1 ends a document
    assert max(left.values()) < 16
    assert rules.max() < first + len(rules)


def test_token_files_round_trip(docs, encode):
    rows = token_files.read(token_files.write(docs, tokenizer_file())).orderBy("start").collect()
    ids = [r["doc_id"] for r in rows]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    want = Counter((r["doc_id"], encode(r["text"]).tobytes()) for r in docs.select("doc_id", "text").collect())
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in rows) == want


def _shingles(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_equal_brute_force(spark, docs):
    base = [f"w{i}" for i in range(60)]
    near = [(1000 + i, " ".join([*base[: i % 12], f"x{i}", *base[i % 12 :]])) for i in range(40)]
    table = docs.select("doc_id", "text").where("doc_id is not null").union(spark.createDataFrame(near, "doc_id long, text string"))
    rows = [(r["doc_id"], _shingles(r["text"])) for r in table.collect()]
    reach = {i: doc_id for i, (doc_id, _) in enumerate(rows)}
    for _ in rows:
        before = dict(reach)
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    reach[i] = reach[j] = min(reach[i], reach[j])
        if reach == before:
            break
    want = Counter((doc_id, len(found), reach[i]) for i, (doc_id, found) in enumerate(rows))
    assert Counter(map(tuple, jaccard.similar_groups(table).collect())) == want


def test_quality_finds_junk_without_labels(spark, docs):
    clean = docs.where("doc_id < 60").select("doc_id", "text")
    shout = clean.where("doc_id < 6").select(F.col("doc_id") + 200, F.concat(F.upper(F.replace("text", F.lit(" "), F.lit("!! ")))))
    signs = clean.where("doc_id < 6").select(F.col("doc_id") + 300, F.replace("text", F.lit(" "), F.lit("%%% ")))
    judged = quality.judge(clean.union(shout).union(signs)).select("doc_id", "clean").distinct().collect()
    assert {r["doc_id"] for r in judged if not r["clean"]} == {r["doc_id"] for r in judged if r["doc_id"] >= 200}


def test_one_junk_vote_rejects_no_text(spark, docs):
    clean = docs.where("doc_id < 60").select("doc_id", "text")
    shout = clean.where("doc_id < 12").select(F.col("doc_id") + 200, F.concat(F.upper(F.replace("text", F.lit(" "), F.lit("!! ")))))
    asking = clean.where("doc_id < 3").select(F.col("doc_id") + 300, F.replace("text", F.lit(" "), F.lit("? ")))
    capitals = clean.where("doc_id < 3").select(F.col("doc_id") + 400, F.upper("text"))
    judged = quality.judge(clean.union(shout).union(asking).union(capitals)).select("doc_id", "clean").distinct().collect()
    assert {r["doc_id"] for r in judged if not r["clean"]} == set(range(200, 212))


def test_long_texts_do_not_seem_to_repeat_more(docs):
    long = quality.measure(docs.where("doc_id = 105")).first()
    assert long["n_words"] == 30_000 and long["n_new_words"] > 0.3 * long["n_words"]


def test_repeated_windows_are_counted_by_word(spark):
    texts = ["a b c d a b c", "a a a a", "a b c", "", None, "x y z\nx y z\n \n x y z"]
    got = quality.measure(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [(r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) for r in got] == [
        (7, 6, 0), (4, 4, 0), (3, 0, 0), (0, 0, 0), (0, 0, 0), (9, 9, 1)
    ]


def test_languages_of_texts_that_taught_nothing(docs):
    known = langid.learn(docs.where("doc_id < 40"))
    found = langid.identify(docs.where("doc_id between 40 and 59"), known).select("lang", "lang_pred").collect()
    assert all(r["lang"] == r["lang_pred"] for r in found)
    odd = langid.identify(docs.where("doc_id between 101 and 104"), known).collect()
    assert {(r["lang_pred"], r["score"], r["lang_rejected"]) for r in odd} == {("und", 0.0, True)}


def test_every_labelled_text_teaches(spark):
    """Made-up words, each in one text only."""
    words = ["".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(600)]
    rows = [(f"word {w}", "en") for w in words] + [("語" * 100, "zh"), ("語" * 100, "zh")]
    known = langid.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert set(known.dictionaries["en"].decode().split()) == {"word", *words}
    assert known.dictionaries["zh"].decode().split() == ["語" * 4, "語" * 8]
    assert list(known.dictionaries) == ["en", "zh"]


def test_languages_that_were_not_learned_are_rejected(spark, data_dir):
    labelled = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("doc_id % 4 != 2")
    known = langid.learn(labelled)
    others = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью.",
    ]
    found = langid.identify(spark.createDataFrame([(t,) for t in others], "text string"), known)
    assert all(r["lang_rejected"] for r in found.collect())
    unseen = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("doc_id % 4 = 2")
    right = langid.identify(unseen, known).where("lang = lang_pred")
    assert right.where("lang_rejected").count() <= 0.02 * right.count()


def test_mix_meets_its_limit_and_uses_all(spark):
    rows = [(i, "big" if i % 10 else "small", 50) for i in range(5000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, n long")
    used = mixing.mix(table, F.col("n"), repeats=3.0).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids"))
    got = {r["source"]: (r["n"], r["ids"]) for r in used.collect()}
    assert got["big"] == (4500, 4500) and got["small"][1] == 500 and abs(got["small"][0] - 1500) <= 1
    totals = table.groupBy("source").agg(F.sum("n").alias("total"))
    exponent = mixing.find_exponent(totals, None, 0.8)
    weights = np.array([4500.0, 500.0]) ** exponent
    weights /= weights.sum()
    assert abs(-(weights * np.log2(weights)).sum() - 0.8) < 1e-4


def test_mix_counts_the_tokens_of_texts_without_spaces(spark, scratch, encode):
    texts = ["one two three", "語" * 500, "\n".join(["word"] * 300), "", None]
    rows = [(i, f"s{i}", text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{scratch}/documents.parquet")
    used = {r["doc_id"]: r["n_tokens"] for r in queries.mix_sources(spark, scratch).collect()}
    assert used == {i: len(encode(text)) for i, text in enumerate(texts)}


def test_pipeline_stages_keep_columns_and_take_odd_and_empty_tables(spark, docs, scratch):
    for table in (docs, docs.limit(0)):
        left, n = table, table.count()
        for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
            path = f"{scratch}/{n}-{number}"
            stage(spark, left, scratch).write.parquet(path)
            left = spark.read.parquet(path)
            if name != "packing":
                assert left.columns == table.columns
                assert {r["score"] for r in left.select("score").distinct().collect()} <= {"x"}
        assert (left.count() > 0) == (n > 0)
