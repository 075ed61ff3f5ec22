"""Token ids of a corpus in compressed shards that can be read from any token on.

Each shard is compressed with a grammar of its own: the most frequent pairs of
neighbouring ids are replaced by new ids, again and again, and each
replacement is a rule. Pairs never reach over the end of a document. With the
expanded length of every rule, a reader finds any token without expanding what
stands before it.

A shard file holds a line of JSON with the array lengths, then little-endian
arrays: the documents' token offsets (int64), the rules' pairs (uint32), the
lengths of their expansions (uint32) and the compressed ids (uint16, or uint32
where the ids need it).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesprep.llm.files import new_file, spread, storage
from salesprep.llm.tokens import END_ID, encoded
from salesprep.session import materialize, new_work_folder

#: Tokens after which a shard ends, with the document at hand.
SHARD_TOKENS = 2_000_000
#: Slots in which pairs are counted by hash, as a power of two.
SLOT_BITS = 20


def compress(ids: np.ndarray, least: int = 16, pairs: int = 5000) -> tuple[np.ndarray, np.ndarray, int]:
    """``(symbols, rules, first)``: symbols from ``first`` on stand for the pair in their rule.

    Every round replaces the most frequent pairs from left to right, at first
    about ``pairs`` of them and later more, until no pair occurs ``least`` times.
    Counts by hash say where frequent pairs can be; only those places are sorted and counted exactly.
    """
    first = symbol = int(ids.max(initial=0)) + 1
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    while True:
        left, right = symbols[:-1], symbols[1:]
        slot = (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - SLOT_BITS)
        slot[left == END_ID] = 1 << SLOT_BITS
        counts = np.bincount(slot, minlength=(1 << SLOT_BITS) + 1)
        counts[-1] = 0
        bar = max(least, int(np.partition(counts, -pairs)[-pairs])) if pairs < len(counts) else least
        at = np.flatnonzero((counts >= bar)[slot])
        pair = left[at].astype(np.uint64) << np.uint64(32) | right[at]
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        begins = np.flatnonzero(np.diff(pair, prepend=~pair[:1]))
        size = np.diff(begins, append=len(pair))
        frequent = size >= least
        chosen = pair[begins[frequent]]
        pairs *= 2
        if not len(chosen):
            if bar == least:
                return symbols, np.concatenate(rules), first
            continue
        new = np.zeros(len(pair), np.uint32)
        new[order] = np.repeat(np.where(frequent, np.cumsum(frequent) + symbol - 1, 0), size)
        at, new = at[new > 0], new[new > 0]
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # of runs of overlapping pairs
        run = np.repeat(starts, np.diff(starts, append=len(at)))
        apart = (np.arange(len(at)) - run) % 2 == 0
        rules.append(np.stack([chosen >> np.uint64(32), chosen & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        keep = np.ones(len(symbols), bool)
        keep[at[apart] + 1] = False
        symbols = symbols.copy()
        symbols[at[apart]] = new[apart]
        symbols, symbol = symbols[keep], symbol + len(chosen)


def rule_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """Ids that each rule stands for; rules use only earlier ones."""
    lengths: list[int] = []
    for pair in rules.tolist():
        lengths.append(sum(1 if s < first else lengths[s - first] for s in pair))
    return np.array(lengths, np.uint32)


class Shard:
    """A compressed shard in memory."""

    def __init__(self, data: bytes):
        head, _, body = data.partition(b"\n")
        size = json.loads(head)
        self.first, at = size["first"], 0

        def array(kind: str, length: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(body, kind, length, at)
            at += found.nbytes
            return found

        self.starts = array("<i8", size["starts"])
        self.rules = array("<u4", 2 * size["rules"]).reshape(-1, 2)
        lengths = array("<u4", size["rules"])
        self._symbols = array(f"<u{size['width']}", size["symbols"])
        self._lengths = np.concatenate([np.ones(self.first, np.int64), lengths])
        self._ends = np.cumsum(self._lengths[self._symbols])

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from token ``start`` to ``stop``; only symbols that reach into the range are expanded."""
        a, b = np.searchsorted(self._ends, [start, stop - 1], "right")
        symbols = self._symbols[a : b + 1].astype(np.uint32)
        skipped = start - int(self._ends[a] - self._lengths[symbols[0]])
        while len(at := np.flatnonzero(symbols >= self.first)):
            pair = self.rules[symbols[at] - self.first]
            twice = np.ones(len(symbols), np.int64)
            twice[at] = 2
            symbols = np.repeat(symbols, twice)
            at = at + np.arange(len(at))
            symbols[at], symbols[at + 1] = pair[:, 0], pair[:, 1]
        return symbols[skipped : skipped + stop - start]


def shard_bytes(documents: list[np.ndarray]) -> bytes:
    """The file of a shard with these documents, each closed by the end id."""
    starts = np.cumsum([0, *map(len, documents)]).astype("<i8")
    symbols, rules, first = compress(np.concatenate(documents))
    width = 2 if first + len(rules) <= 1 << 16 else 4
    head = {"starts": len(starts), "rules": len(rules), "symbols": len(symbols), "first": first, "width": width}
    arrays = [starts, rules.astype("<u4"), rule_lengths(rules, first).astype("<u4"), symbols.astype(f"<u{width}")]
    return b"".join([json.dumps(head).encode(), b"\n", *(a.tobytes() for a in arrays)])


def write(docs: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Writes all documents (``doc_id``, ``text``) in ascending id order; returns the list of shards.

    Per shard: its file, the ids of its documents and ``start``, the tokens in all shards before it. Null ids come first, rows with
    equal ids follow one another, null and empty texts are the end token
    alone. An empty table gives no shard. Files go to ``folder`` or to a new one in the shared work folder.
    """
    folder = folder or new_work_folder(docs.sparkSession, "tokens")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def write_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, count, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            nonlocal number
            path, stream = new_file(folder, ".tokens")
            with stream:
                stream.write(shard_bytes(texts))
            row = {"path": path, "first_id": ids[0], "part": number, "doc_ids": list(ids), "n_tokens": count}
            number += 1
            return pa.RecordBatch.from_pylist([row], schema)

        schema = None

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal schema
            for batch in batches:
                kind = batch.schema.field(0).type
                schema = pa.schema(
                    [("path", pa.string()), ("first_id", kind), ("part", pa.int64()), ("doc_ids", pa.list_(kind)), ("n_tokens", pa.int64())]
                )
                yield batch

        for doc_id, found in encoded(typed(), tokenizer):
            ids.append(doc_id)
            texts.append(found)
            count += len(found)
            if count >= SHARD_TOKENS:
                yield close()
                ids, texts, count = [], [], 0
        if texts:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    kinds = f"path string, first_id {id_type}, part long, doc_ids array<{id_type}>, n_tokens long"
    shards = materialize(ordered.mapInArrow(write_rows, kinds), f"{folder}/shards")
    order = Window.orderBy(F.asc_nulls_first("first_id"), "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("path", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("start"))
    return shards.join(starts, "path").select("path", "doc_ids", "start")


def read(shards: DataFrame) -> DataFrame:
    """Reads shards back: ``doc_id, start, n_tokens, ids`` per document (ids little-endian unsigned 32-bit)."""
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, row in ((b.schema.field("doc_ids").type.value_type, r) for b in batches for r in b.to_pylist()):
            system, path = storage(row["path"])
            with system.open_input_stream(path) as stream:
                shard = Shard(stream.read())
            bounds = shard.starts
            for at in range(0, len(row["doc_ids"]), 1000):
                ids = row["doc_ids"][at : at + 1000]
                edges = bounds[at : at + len(ids) + 1]
                tokens = shard.read(int(edges[0]), int(edges[-1])).astype("<u4")
                cuts = edges - edges[0]
                found = [tokens[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                columns = [pa.array(ids, kind), pa.array(edges[:-1] + row["start"]), pa.array(np.diff(edges))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return spread(shards, "path").mapInArrow(read_rows, f"doc_id {id_type}, start long, n_tokens long, ids binary")
