"""Hashed word shingles of whole texts, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once.
SEGMENT = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20240229)
BYTE = _random.integers(1, 2**64, 256, np.uint64)
BYTE[65:91] = BYTE[97:123]  # A to Z count as a to z
PLACE = _random.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x5851F42D4C957F2D


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as many as were asked for."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        return cls.up[:n], cls.down[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of the values over all 64 bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in ``data``, and the number of words before each text's start."""
    letter = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts[starts < len(data)]] = edge[0] = edge[-1] = True
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1] | edge[1:-1]
    last[:-1] &= ~letter[1:] | edge[1:-1]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    up, down = _Powers.get(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE[data] * up)])
    return mixed((sums[last + 1] - sums[first]) * down[first]), np.searchsorted(first, starts)


def _long_text(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text of any length, cut at white space."""
    found, at = [], 0
    while at < len(data):
        end = min(at + SEGMENT, len(data))
        while end < len(data):
            gaps = np.flatnonzero(SPACE[data[end : end + SEGMENT]])
            end += int(gaps[0]) if len(gaps) else min(SEGMENT, len(data) - end)
            if len(gaps):
                break
        found.append(_words(data[at:end], np.zeros(1, np.int64))[0])
        at = end
    return np.concatenate(found)


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``width`` words as sorted 64-bit hashes.

    Words are runs of characters other than space, tab and line ends; A to Z
    count as a to z. A text of fewer words has them all as its only shingle;
    one without words, or a null, has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SEGMENT, "right")) - 1)
        end = min(end, len(texts))
        part, starts = data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        if not len(part):
            words, edges = np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
        elif end == at + 1:
            words = _long_text(part)
            edges = np.array([0, len(words)])
        else:
            words, edges = _words(part, starts)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for place in range(width):
            runs += words[place : place + len(runs)] * PLACE[place]
        runs = mixed(runs)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                short = np.append(words[a:b] * PLACE[: b - a], PLACE[width + b - a])
                yield mixed(short.sum(dtype=np.uint64, keepdims=True))
            else:
                yield np.zeros(0, np.uint64)
        at = end
