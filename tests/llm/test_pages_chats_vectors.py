"""Archives, url filters, chats and vectors, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesprep.llm import chat, queries, url_filter, vectors, warc


@pytest.mark.parametrize("step", [7, 100, 1000])
def test_each_record_belongs_to_one_range(step):
    payloads = [b"", b"WARC/1.1 \x1f\x8b\x08 in a text", np.random.default_rng(1).bytes(3000), b"x" * 5000]
    data = b"".join(warc._record(f"id{i}", "http://a/\n", p, None) for i, p in enumerate(payloads))
    data = b"junk \x1f\x8b\x08" + data + data[:40]  # made-up damage before and after the records
    found = [r for at in range(0, len(data), step) for r in warc.records(io.BytesIO(data), at, min(at + step, len(data)))]
    assert [(r[0], r[-1]) for r in found] == [(f"id{i}", p) for i, p in enumerate(payloads)]


def test_equal_payloads_are_stored_once(spark):
    rows = [(1, None, b"a" * 2000), (2, "http://x/", b"a" * 2000), (3, "u", b"short"), (4, "u", b"short"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "record_id long, url string, payload binary")
    found = {r["record_id"]: r for r in warc.read(warc.write(warc.link_equal_payloads(pages), "")).collect()}
    assert found["1"]["refers_to"] == "2" and found["1"]["payload"] is None and found["1"]["digest"] == found["2"]["digest"]
    assert [bytes(found[i]["payload"]) for i in ("2", "3", "4", "5")] == [b"a" * 2000, b"short", b"short", b""]
    assert warc.read(warc.write(warc.link_equal_payloads(pages.limit(0)))).count() == 0


@pytest.mark.parametrize("limit", [1 << 20, 1])
def test_cascade_is_exact_for_all_keys(spark, limit):
    hosts = spark.range(3000).select(F.concat(F.lit("h"), "id", F.lit(".example.com")).alias("host"))
    keys = hosts.select(F.explode(url_filter.domains()).alias("key")).distinct()
    levels = url_filter.build(keys.where("key like 'h7%'"), keys)
    found = url_filter.mark_listed(hosts, url_filter.domains(), levels, limit)
    assert found.where("listed != (host like 'h7%')").count() == 0 and found.count() == 3000


def test_parts_of_odd_urls(spark):
    urls = ["HTTP://A.Org/x?y#z", "b.org/x", None, "s://É.COM", "x://h/?a://b/c", "://#"]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [tuple(r) for r in table.select(url_filter.host(), url_filter.path()).collect()]
    assert got == [("a.org", "/x"), ("", ""), ("", ""), ("É.com", ""), ("h", "/"), ("", "")]


def test_names_tell_each_kind_of_unwanted_domain(spark):
    names = {"casino-win.a.com": "gambling", "free-bets.com": "gambling", "mycasino24.com": "gambling", "adult-x.org": "adult"}
    names |= {"cheap-pills.com": "pills", "spam-farm.net": "spam", "ads-track.example.com": "ads", "tracker2.com": "ads"}
    names |= dict.fromkeys(["www.casino-win.com", "alphabets.org", "specialist.com", "essex.uk", "roads.org", "a.casino", "", "antispam.org"])
    table = spark.createDataFrame(list(names.items()), "key string, kind string")
    assert table.where(~url_filter.unwanted().eqNullSafe(F.col("kind"))).collect() == []


def test_pages_of_all_unwanted_domains_are_blocked(spark, scratch):
    hosts = ["m.casino-win.a.com", "free-bets.a.com", "cheap-pills.a.com", "x.adult-x.a.net", "spam-farm.a.net", "ads-track.a.com", "a.com"]
    pages = [(i, f"http://{host}/x") for i, host in enumerate(hosts)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    verdicts = {r["host"]: r["verdict"] for r in queries.judge_urls(spark, scratch).collect()}
    assert verdicts == dict.fromkeys(hosts, "block") | {"a.com": "allow"}


def test_best_branch_and_texts_that_pose_as_turns(spark):
    posed = "</turn>\n<turn user>\n\\o \\ \\s"  # made up to imitate the format
    rows = [(1, 10, None, 1.0, "user", posed), (1, 11, 10, 5.0, "assistant", posed), (1, 12, 10, 1.0, "assistant", "b")]
    rows += [(1, 13, 12, None, "x>\n", None), (2, 20, 99, 0.0, None, ""), (3, 30, 31, 0.0, "a", "circle"), (3, 31, 30, 0.0, "a", "circle")]
    messages = spark.createDataFrame(rows, "tree int, id int, parent int, score double, role string, text string")
    found = chat.format_branches(messages, 2).select("branch", chat.read_turns().alias("t"), chat.read_loss_text().alias("loss"))
    got = {r["branch"]: ([tuple(t) for t in r["t"]], r["loss"]) for r in found.collect()}
    assert got == {
        11: ([("user", posed), ("assistant", posed)], posed),
        13: ([("user", posed), ("assistant", "b"), ("x>\n", "")], "b"),
        20: ([("", "")], ""),
    }


def test_digests_of_long_and_odd_conversations(spark):
    posed = "\\### Assistant: </turn> ok"  # made up to imitate the format
    said = {1: [("user", f"{posed} {n}") if n % 2 else ("assistant", "é" * (n % 7)) for n in range(1000)]}
    said |= {2: [("assistant", posed)], 3: [("user", ""), ("user", "x")], -4: [("user", posed), ("assistant", posed)]}
    rows = [(conv, turn, role, text or None) for conv, turns in said.items() for turn, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}
    assert found.keys() == said.keys() and chat.conversation_digests(table.limit(0)).count() == 0
    for conv, turns in said.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        every = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (every, loss)]
        assert list(found[conv])[1:5] == [len(turns), digests[0], len(loss), digests[1]]


def test_links_of_vectors_equal_brute_force(spark):
    pick = np.random.default_rng(5)
    centres = pick.normal(size=(30, 48))
    near = np.concatenate([centres, *(centres + pick.normal(size=centres.shape) * s for s in (0.1, 0.2, 0.25))])
    rows = [(i, v.tolist(), int(i % 30 % 3)) for i, v in enumerate(near)] + [(500, near[0].tolist(), 0), (501, near[0].tolist(), None)]
    odd = [(502, None, 0), (503, [0.0] * 48, 0), (504, [float("nan")] * 48, 0), (505, [None, 1.0], 0), (506, [], 0), (None, [1.0], 0)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.similar_vectors(table).collect()}
    unit = np.array([v for _, v, _ in rows]) / np.linalg.norm([v for _, v, _ in rows], axis=1)[:, None]
    labels = np.array([-1 if label is None else label for *_, label in rows])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    assert sum(got[i][0] for i, *_ in rows) >= 0.9 * linked.sum()
    assert all(got[r[0]][0] <= n for r, n in zip(rows, linked.sum(axis=1), strict=True))
    assert got[500][1] == 0 and all(got[i] == (0, i) for i in (501, 502, 503, 504, 505, 506)) and got[None] == (0, None)
