"""Token ids of whole texts, with each distinct word encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Id appended to every document.
END_ID = 1
#: Characters of words a worker remembers; beyond it the memory starts afresh.
REMEMBERED_CHARS = 3_000_000
#: Bytes of text that are encoded together.
PORTION_BYTES = 1_000_000
#: Lower-case letters of western Europe, digits and ASCII signs but for the apostrophe, which can start a contraction.
PLAIN_WORD = re.compile(r"[!-&(-@\[-~ß-öø-ÿ]+")
PIECE = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a vocabulary that lower-cases and never joins text across white space.

    Such a vocabulary gives a text the ids of its words in order, and a plain
    word those of its letter runs, digits and signs. So every distinct
    piece needs the tokenizer only once. Ids are little-endian unsigned 32-bit
    integers, ``END_ID`` closes each document, and strings of special tokens
    in a text are ordinary text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self._full = Tokenizer.from_file(path)
        self._full.encode_special_tokens = True
        self._pieces = Tokenizer(self._full.model)  # for pieces that need no normalising, with white space between them
        whole = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._pieces.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), whole])
        vocabulary = self._full.get_vocab()
        self._closes = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a piece
        self._closes[[i for token, i in vocabulary.items() if token.endswith(self._full.model.end_of_word_suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, bytes] = {"": b""}
        self._chars = 0

    def _learn_pieces(self, pieces: list[str]) -> None:
        found = self._pieces.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)
        ids = np.array(found[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self._closes[ids]) + 4).tolist()
        data = ids.tobytes()
        self._known.update((p, data[a:b]) for p, a, b in zip(pieces, [0, *ends[:-1]], ends, strict=True))

    def _learn_words(self, words: set[str]) -> None:
        known = self._known
        parts = {w: PIECE.findall(w) for w in words if PLAIN_WORD.fullmatch(w)}
        if pieces := {p for found in parts.values() for p in found}.difference(known):
            self._learn_pieces(list(pieces))
        known.update((w, b"".join([known[p] for p in found])) for w, found in parts.items() if len(found) > 1)
        if others := [w for w in words if w not in parts]:
            found = self._full.encode_batch_fast(others, add_special_tokens=False)
            known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, found, strict=True))
        self._chars += sum(map(len, words))

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each document; a null text is an empty one."""
        if self._chars > REMEMBERED_CHARS:
            self._forget()
        # Python lower-cases a sigma by its place in the word, the vocabulary doesn't
        plain = [(t if "Σ" in t else t.lower()).replace("\n", " ") if t else "" for t in texts]
        words = pc.split_pattern(pa.array(plain, pa.string()), " ")
        places = words.flatten().dictionary_encode()
        distinct, at = places.dictionary.to_pylist(), places.indices.to_numpy()
        if new := set(distinct).difference(self._known):
            self._learn_words(new)
        found = [self._known[w] for w in distinct]
        length = np.fromiter(map(len, found), np.int32, len(found)) // 4
        start = np.cumsum(length, dtype=np.int32) - length
        stop = np.cumsum(length[at], dtype=np.int32)  # of each word in the result
        source = np.repeat(start[at] - stop + length[at], length[at])
        source += np.arange(len(source), dtype=np.int32)
        ends = np.concatenate([[0], stop])[words.offsets.to_numpy()[1:]]
        ids = np.insert(np.frombuffer(b"".join(found), "<u4")[source], ends, END_ID)
        return np.split(ids, (ends + np.arange(1, len(ends) + 1))[:-1])


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids)`` of batches whose columns are the id and the text."""
    encode = encoder(path)
    for batch in batches:
        for part in portions(batch.column(1)):
            doc_ids, texts = (c.slice(part.start, len(part)).to_pylist() for c in batch.columns[:2])
            yield from zip(doc_ids, encode(texts), strict=True)


def portions(texts: pa.Array) -> Iterator[range]:
    """Ranges of neighbouring texts with about ``PORTION_BYTES`` each, or a single longer one."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + PORTION_BYTES, "right")))
        yield range(start, stop)
        start = stop


def count_tokens(path: str, text: str = "text") -> Column:
    """Number of ids of each text with a vocabulary file, the end token included."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode = encoder(path)
        counts = [len(ids) for part in portions(texts) for ids in encode(texts.slice(part.start, len(part)).to_pylist())]
        return pa.array(counts, pa.int64())

    return count(text)
