"""Near copies among embedding vectors of the same label.

A vector is rotated at random by a few fast Hadamard transforms with changed
signs. The axis nearest to the rotated vector is its hash; two rotations
together name a bucket. Each table of buckets has rotations of its own. A
vector goes to its nearest bucket and to the one it misses by least. Vectors that
meet in a bucket are compared in full, each pair in one bucket only.

Equal vectors count as one with several copies. A large bucket is cut into
parts that are compared two by two in different tasks, so none is ever capped.
Pairs aren't returned: a task adds up each vector's links and passes on just enough of
them to connect the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.operators.graph import connected_components
from salesprep.session import materialize, new_work_folder

#: Vectors of a bucket that are compared at once.
PART = 1000
ROTATIONS = 3


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; its length is a power of two."""
    step, size = 1, rows.shape[1]
    while step < size:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), size)
        step *= 2
    return rows / np.sqrt(size)


def bucket_keys(unit: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """Buckets of each unit vector (row): ``probes`` (up to 4) in each of the tables, as distinct numbers."""
    size = 1 << max(1, (unit.shape[1] - 1).bit_length())
    padded = np.zeros((len(unit), size))
    padded[:, : unit.shape[1]] = unit
    found = []
    for table in range(tables):
        near = []
        for part in range(2):
            signs = np.random.default_rng([table, part, size])
            turned = padded
            for _ in range(ROTATIONS):
                turned = hadamard(turned * signs.choice([-1.0, 1.0], size))
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
            values = np.take_along_axis(turned, axes, 1)
            near.append((2 * axes + (values > 0), np.abs(values)))
        (a, far_a), (b, far_b) = near
        both = [(i, j) for i in (0, 1) for j in (0, 1)]
        keys = np.stack([(table * 2 * size + a[:, i]) * 2 * size + b[:, j] for i, j in both], 1)
        missed = np.stack([far_a[:, 0] - far_a[:, i] + far_b[:, 0] - far_b[:, j] for i, j in both], 1)
        found.append(np.take_along_axis(keys, np.argsort(missed, axis=1, kind="stable")[:, :probes], 1))
    return np.concatenate(found, 1)


def _hashed(batches: Iterator[pa.RecordBatch], tables: int, probes: int) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes with their buckets, without those that can't be compared."""
    for batch in batches:
        vectors = batch.column("vector")
        lengths = vectors.value_lengths().to_numpy()
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)  # nulls become nan
        starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            values = flat[starts[rows][:, None] + np.arange(length)]
            largest = np.abs(values).max(axis=1)
            good = np.isfinite(largest) & (largest > 0)
            rows, values = rows[good], values[good] / largest[good][:, None]
            if not len(rows):
                continue
            unit = values / np.linalg.norm(values, axis=1)[:, None]
            keys = list(bucket_keys(unit, tables, probes))
            columns = {name: batch.column(name).take(pa.array(rows)) for name in ("node", "label", "copies")}
            columns |= {"unit": pa.array([u.tobytes() for u in unit], pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict(columns)


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest row that each row reaches over the links ``a, b``."""
    reach = np.arange(size)
    while True:
        before = reach.copy()
        least = np.minimum(reach[a], reach[b])
        np.minimum.at(reach, a, least)
        np.minimum.at(reach, b, least)
        reach = reach[reach]
        if (reach == before).all():
            return reach


def _compared(rows: dict[str, np.ndarray], key: int, parts: tuple[int, int], cosine: float) -> tuple[np.ndarray, ...]:
    """``node, links, root`` from comparing two parts of a bucket, or one with itself."""
    left, right = (np.flatnonzero(rows["part"] == part) for part in parts)
    units = rows["unit"]
    near = units[left] @ units[right].T >= cosine
    a, b = np.nonzero(np.triu(near, 1) if parts[0] == parts[1] else near)
    a, b = left[a], right[b]
    keys, counts = rows["keys"], np.zeros(len(units), np.int64)
    for at in range(0, len(a), 1 << 16):
        one, two = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
        earlier = np.zeros(len(one), bool)
        for column in keys.T:
            earlier |= (column[one] < key) & (keys[two] == column[one][:, None]).any(axis=1)
        np.add.at(counts, one[~earlier], rows["copies"][two[~earlier]])
        np.add.at(counts, two[~earlier], rows["copies"][one[~earlier]])
    reach = _forest(a, b, len(units))
    used = np.union1d(a, b)
    return rows["node"][used], counts[used], rows["node"][reach[used]]


def _bucket_links(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Compares the buckets in rows sorted by ``label, width, key, i, j``; a bucket may span batches."""
    held: list[pa.RecordBatch] = []

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = {n: table.column(n).to_numpy() for n in ("label", "width", "key", "i", "j", "part", "node", "copies")}
        group = np.stack([columns[n] for n in ("label", "width", "key", "i", "j")], 1)
        edges = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]).any(axis=1), [True]]))
        units, keys = table.column("unit").to_pylist(), table.column("keys").to_pylist()
        found = []
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if end - start > 1:
                rows = {n: columns[n][start:end] for n in ("part", "node", "copies")}
                rows["unit"] = np.frombuffer(b"".join(units[start:end]), float).reshape(end - start, -1)
                rows["keys"] = np.array(keys[start:end])
                _, _, key, i, j = group[start].tolist()
                found.append(_compared(rows, key, (i, j), cosine))
        if found:
            merged = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays(merged, ["node", "links", "root"])

    def last_group(batch: pa.RecordBatch) -> int:
        """Where the batch's last bucket begins."""
        same = np.ones(len(batch), bool)
        for name in ("label", "width", "key", "i", "j"):
            values = batch.column(name).to_numpy()
            same &= values == values[-1]
        return len(batch) - int(np.argmin(same[::-1])) if not same.all() else 0

    for batch in batches:
        if not len(batch):
            continue
        cut = last_group(batch)
        if cut or (held and any(held[-1].column(n)[-1] != batch.column(n)[0] for n in ("label", "width", "key", "i", "j"))):
            yield from compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield from compare(pa.Table.from_batches(held))


def similar_vectors(vectors: DataFrame, cosine: float = 0.93, tables: int = 4, probes: int = 2) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each vector (``vec_id``, ``embedding``, ``label``).

    Vectors of equal, non-null labels and equal length are linked from that cosine on, taken in
    double precision. ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id reachable,
    the own one included, and ``kept`` marks the vector that has it. Null or zero vectors, and those with null, infinite
    or nan components, link with nothing. Repeated rows are copies linked with one another; other columns are ignored.
    """
    folder = new_work_folder(vectors.sparkSession, "vectors")
    name = [F.xxhash64("embedding"), F.hash("embedding")]
    named = vectors.select("vec_id", "label", "embedding", F.struct(*name).alias("name"))
    usable = F.size("embedding") > 0
    alone = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) | ~F.exists("embedding", lambda x: x != 0)
    groups = named.where("label is not null and vec_id is not null").where(usable & ~alone).groupBy("label", "name")
    groups = groups.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("vector"))
    groups = materialize(groups, f"{folder}/distinct")
    source = groups.select("node", F.xxhash64("label").alias("label"), "copies", "vector")
    hashed = source.mapInArrow(
        lambda batches: _hashed(batches, tables, probes), "node long, label long, copies long, unit binary, keys array<long>"
    )
    hashed = materialize(hashed, f"{folder}/hashed").withColumn("width", F.octet_length("unit"))

    bucket = ["label", "width", "key"]
    sizes = hashed.select("label", "width", F.explode("keys").alias("key")).groupBy(*bucket).count().where("count > 1")
    parts = F.ceil(F.col("count") / PART)
    placed = hashed.withColumn("key", F.explode("keys")).join(sizes, bucket).withColumn("part", F.pmod(F.xxhash64("node"), parts))
    placed = placed.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    placed = placed.withColumns({"i": F.least("part", "_other"), "j": F.greatest("part", "_other")})
    group = [*bucket, "i", "j"]
    dealt = placed.select(*group, "part", "node", "copies", "unit", "keys").repartition(*group).sortWithinPartitions(*group)
    links = materialize(dealt.mapInArrow(lambda b: _bucket_links(b, cosine), "node long, links long, root long"), f"{folder}/links")

    components = connected_components(links.select("node", "root").distinct(), "node", "root")
    counts = links.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node", "left")
    known = groups.select(F.col("label").alias("_label"), F.col("name").alias("_name"), "node", "copies").join(counts, "node", "left")
    same = (F.col("label") == F.col("_label")) & (F.col("name") == F.col("_name"))
    found = named.select("vec_id", F.when(usable & ~alone, F.col("label")).alias("label"), "name").join(known, same, "left")
    found = found.select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))).alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "node", "vec_id")).alias("component_id"),
    )
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
