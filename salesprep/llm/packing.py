"""Packing of documents into training sequences of equal length and like cost.

A sequence costs its tokens plus the attention within each of its pieces,
which grows with the square of a piece's length. Pieces go in descending
length to the cheapest sequence that still has room for them. A piece is cut
only where it is longer than a sequence or no sequence has room for it.

Documents are packed in groups of neighbouring rows, each read by one task, so
nothing is shuffled and memory is bounded. A group fills whole sequences; what
is left over fills sequences whose lengths are powers of two, which need no
padding either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salesprep.llm.tokens import encoded

PIECES = (
    "doc_id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, capacity long"
)
#: Tokens of one group; a task holds that many at a time.
GROUP_TOKENS = 2_000_000
#: Pieces that are returned together.
BATCH_PIECES = 500


def assign(lengths: np.ndarray, capacity: int, quadratic: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Yields ``(piece, start, length, sequence, offset)``; the sequences hold the pieces exactly."""
    whole, rest = divmod(int(lengths.sum()), capacity)
    powers = [1 << bit for bit in range(rest.bit_length()) if rest >> bit & 1]
    size = np.array([capacity] * whole + powers[::-1], np.int64)
    room, cost = size.copy(), np.zeros(len(size))
    for piece in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[piece])
        while left:
            fitting = np.flatnonzero(room >= left)
            at = fitting[cost[fitting].argmin()] if len(fitting) else room.argmax()
            taken = min(left, int(room[at]))
            yield int(piece), start, taken, int(at), int(size[at] - room[at])
            room[at] -= taken
            cost[at] += taken + quadratic * taken * taken
            start, left = start + taken, left - taken


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, quadratic: float = 1 / 2048) -> DataFrame:
    """Packs all documents (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document, the ids of it before the piece,
    the piece's length and ids (little-endian unsigned 32-bit), the document's
    tokens, and the sequence with the piece's offset and the sequence's length.
    ``quadratic`` is the cost of attention between two tokens, in units of the
    other work on one token.

    Null and empty texts are documents of the end token alone. Repeated rows
    and rows with a null id are documents of their own. An empty table gives
    an empty result; other columns are ignored.
    """
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        ends, held, rows = [], 0, []

        def out() -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "capacity"]
            types = [doc_type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 4]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        def fill() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            last = 0
            lengths = np.array([len(ids) for *_, ids in ends], np.int64)
            size: dict[int, int] = {}
            placed = list(assign(lengths, capacity, quadratic))
            for _, _, length, at, _ in placed:
                size[at] = size.get(at, 0) + length
            for piece, start, length, at, offset in placed:
                doc_id, tokens, before, ids = ends[piece]
                part = ids[start : start + length].tobytes()
                rows.append((doc_id, before + start, length, part, tokens, sequence + at, offset, size[at]))
                last = max(last, at + 1)
                if len(rows) >= BATCH_PIECES:
                    yield out()
            sequence += last
            ends.clear()

        doc_type = None

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal doc_type
            for batch in batches:
                doc_type = batch.schema.field(0).type
                yield batch

        for doc_id, ids in encoded(typed(), tokenizer):
            whole = len(ids) // capacity * capacity
            for start in range(0, whole, capacity):
                part = ids[start : start + capacity].tobytes()
                rows.append((doc_id, start, capacity, part, len(ids), sequence, 0, capacity))
                sequence += 1
            if len(ids) > whole:
                ends.append((doc_id, len(ids), whole, ids[whole:].copy()))  # a view would hold all ids
                held += len(ids) - whole
            if held >= GROUP_TOKENS:
                yield from fill()
                held = 0
            if len(rows) >= BATCH_PIECES:
                yield out()
        if ends:
            yield from fill()
        if rows:
            yield out()

    return docs.select("doc_id", "text").mapInArrow(pack_rows, schema)
