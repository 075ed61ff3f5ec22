"""Exact membership of urls in a block list, without a join.

A Bloom filter of the listed keys also lets some other keys through. The next
filter holds just those, the next again the listed keys that the second lets
through by mistake, and so on until none is left. Since all keys of the corpus took
part, the cascade answers exactly for each of them, at a few bits per listed key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep.session import materialize, new_work_folder

#: Keys that one task builds a cascade for.
SHARD_KEYS = 1_000_000
#: Cascades larger than this in all are not sent to every task.
BROADCAST_BYTES = 64 << 20
BITS_PER_KEY = 6
HASHES = 3
LEVELS = "shard long, level int, bits binary"
#: Words that name each kind of unwanted domain: those that tell it as part of a longer word, too, and those that must stand alone.
UNWANTED = {
    "gambling": ("casino|gambling|jackpot", "bets?|betting|poker|slots|lotto|roulette"),
    "adult": ("xxx", "adults?|porno?|sex|nudes?|escorts?"),
    "pills": ("viagra", "pills?|cialis|steroids"),
    "spam": ("spammer", "spam"),
    "ads": ("adserver|doubleclick", "ads?|adverts?|track(er|ers|ing)?|popups?"),
}


def host(url: str = "url") -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str = "url") -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[tuple[str, str, str]], host: str = "host", path: str = "path") -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, or null.

    A rule ``(verdict, host, path)`` fits its host and all subdomains where the
    path starts with the rule's. Of rules of equal length the first counts.
    """
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, name, start in sorted(reversed(rules), key=lambda r: len(r[1] + r[2])):
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def domains(host: str = "host") -> Column:
    """The host and each domain above it, but for the topmost: ``a.b.org`` gives ``a.b.org`` and ``b.org``."""
    parts = F.split(host, r"\.")
    above = F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))
    return F.transform(above, lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def unwanted(key: str = "key") -> Column:
    """Kind of unwanted domain that the first part of a domain's name tells, or null.

    Words of a name end at hyphens, underscores and digits. The topmost part tells nothing.
    """
    kinds = []
    for kind, (anywhere, alone) in UNWANTED.items():
        named = rf"^[^.]*({anywhere})[^.]*\.|^([^.]*[-_0-9])?({alone})([-_0-9][^.]*)?\."
        kinds.append(F.when(F.col(key).rlike(named), kind))
    return F.coalesce(*kinds)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bits of each key (row) in the filter of a level."""
    salt = np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level * 0x632BE59BD9B4E019 % 2**64)
    mixed = (keys.astype(np.uint64)[:, None] ^ salt) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(16)) % np.uint64(size)


def _passes(keys: np.ndarray, level: int, bits: np.ndarray) -> np.ndarray:
    at = _places(keys, level, len(bits) * 8)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)


def cascade(listed: np.ndarray, others: np.ndarray) -> list[np.ndarray]:
    """The filters, as arrays of bytes, that tell the listed keys from the others."""
    levels: list[np.ndarray] = []
    inside, outside = np.unique(listed), np.setdiff1d(others, listed)
    while len(inside):
        bits = np.zeros(max(8, len(inside) * BITS_PER_KEY // 8 + 1), np.uint8)
        at = _places(inside, len(levels), len(bits) * 8).ravel()
        np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        inside, outside = outside[_passes(outside, len(levels), bits)], inside
        levels.append(bits)
    return levels


def member(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Whether keys that took part in the cascade are listed: the first filter that stops a key decides."""
    open_, listed = np.arange(len(keys)), np.full(len(keys), len(levels) % 2 == 1)
    for level, bits in enumerate(levels):
        through = _passes(keys[open_], level, bits)
        listed[open_[~through]] = level % 2 == 1
        open_ = open_[through]
    return listed


def build(listed: DataFrame, universe: DataFrame) -> DataFrame:
    """Cascades for the column ``key`` of both tables, in shards by the key's hash: ``shard, level, bits``.

    ``universe`` has all keys that will ever be asked for. Null keys and repeated rows are ignored.
    """
    both = listed.select("key", F.lit(True).alias("listed")).unionByName(universe.select("key", F.lit(False).alias("listed")))
    keys = both.where("key is not null").groupBy(F.xxhash64("key").alias("hash")).agg(F.max("listed").alias("listed"))
    folder = new_work_folder(listed.sparkSession, "cascade")
    keys = materialize(keys, f"{folder}/keys")
    shards = keys.count() // SHARD_KEYS + 1

    def build_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes, inside = rows["hash"].to_numpy(), rows["listed"].to_numpy(bool)
        levels = cascade(hashes[inside], hashes[~inside])
        return pd.DataFrame({"shard": key[0], "level": range(len(levels)), "bits": [b.tobytes() for b in levels]})

    found = keys.groupBy(F.pmod("hash", F.lit(shards)).alias("shard")).applyInPandas(build_shard, LEVELS)
    return materialize(found.withColumn("shards", F.lit(shards)), f"{folder}/levels")


def mark_listed(rows: DataFrame, keys: Column, levels: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Adds ``listed``: whether any of a row's ``keys`` (an array) is on the list.

    Cascades up to ``limit`` bytes in all go to every task. Larger ones stay
    in their shards, and the distinct keys are sent there instead. An existing
    column ``listed`` is replaced.
    """
    rows = rows.drop("listed")
    size, shards = levels.agg(F.sum(F.octet_length("bits")), F.max("shards")).first()
    if not size:
        return rows.withColumn("listed", F.lit(False))
    hashes = F.transform(keys, lambda key: F.xxhash64(key))
    if size <= limit:
        by_shard: dict[int, list[np.ndarray]] = {}
        for row in levels.orderBy("shard", "level").collect():
            by_shard.setdefault(row["shard"], []).append(np.frombuffer(row["bits"], np.uint8))
        sent = rows.sparkSession.sparkContext.broadcast(by_shard)

        @F.arrow_udf("boolean")
        def any_listed(keys: pa.Array) -> pa.Array:
            flat = keys.flatten().to_numpy(zero_copy_only=False)
            found = np.zeros(len(flat), bool)
            for shard, cascade_ in sent.value.items():
                here = np.flatnonzero(flat % shards == shard)
                found[here] = member(cascade_, flat[here])
            ends = np.cumsum(keys.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            hits = np.concatenate([[0], np.cumsum(found)])
            return pa.array(hits[ends] > hits[np.concatenate([[0], ends[:-1]])])

        return rows.withColumn("listed", any_listed(hashes))

    def ask(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        filters = [np.frombuffer(b, np.uint8) for b in found.sort_values("level")["bits"]]
        return asked[["hash"]][member(filters, asked["hash"].to_numpy())]

    rows = rows.withColumn("_keys", hashes)
    each = rows.select("_keys").distinct().select("_keys", F.explode("_keys").alias("hash"))
    asked = each.select("hash", F.pmod("hash", F.lit(shards)).alias("shard")).distinct()
    listed = asked.groupBy("shard").cogroup(levels.groupBy("shard")).applyInPandas(ask, "hash long")
    hits = each.join(listed, "hash", "left_semi").select("_keys", F.lit(True).alias("listed")).distinct()
    return rows.join(hits, "_keys", "left").withColumn("listed", F.coalesce("listed", F.lit(False))).drop("_keys")
