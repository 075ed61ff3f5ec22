"""Tables that change together, kept in buckets of files with one manifest per version.

A change writes new files only for the buckets it touches. The manifest of the new
version names every bucket's newest folder, for all tables, and is written
last. So readers see all of a change or nothing of it. Files of a change that
was cut off are named by no manifest, and the next attempt writes new ones.
A patch writes only new rows and the ids of the rows that they replace; readers leave those out.
Older versions stay readable. One job at a time may change a store.
"""

from __future__ import annotations

import uuid
from functools import reduce
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesprep.sources.idsets import without
from salesprep.sources.sinks import path_exists

MANIFEST = "name string, bucket int, path string, since int"
#: A table that so many versions have written to is written as a whole by the next patch.
MOST_PARTS = 8


class Store:
    """Some tables, each dealt into ``buckets`` by a hash of one of its columns."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, tuple[T.StructType, str]], buckets: int = 64):
        self.spark, self.root, self.tables, self.buckets = spark, root.rstrip("/"), tables, buckets

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        return [n for n, complete in self._listed() if complete]

    def _listed(self) -> list[tuple[int, bool]]:
        folder = f"{self.root}/versions"
        if not path_exists(self.spark, folder):
            return []
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = [f.getPath().getName() for f in files]
        return sorted((int(n), path_exists(self.spark, f"{folder}/{n}/_SUCCESS")) for n in names if n.isdigit())

    def manifest(self, version: int | None = None) -> dict[tuple[str, int], tuple[tuple[int, str], ...]]:
        """Folders of each table's buckets, at most some ten thousand, in a version (the newest if none is given).

        Each comes with the version that wrote it. The ids that version ``n`` replaced in a table are under ``(name/replaced, n)``.
        """
        known = self.versions()
        if not known:
            return {}
        rows = self.spark.read.schema(MANIFEST).parquet(f"{self.root}/versions/{known[-1] if version is None else version}").collect()
        found: dict[tuple[str, int], tuple[tuple[int, str], ...]] = {}
        for since, name, bucket, path in sorted((r["since"] or 0, r["name"], r["bucket"], r["path"]) for r in rows):
            found[name, bucket] = (*found.get((name, bucket), ()), (since, path))
        return found

    def bucket(self, name: str) -> Column:
        return F.pmod(F.hash(F.col(self.tables[name][1])), F.lit(self.buckets))

    def buckets_of(self, name: str, rows: DataFrame) -> set[int]:
        """Buckets that hold the rows' keys; no other bucket needs to be read or written for them."""
        return {r[0] for r in rows.select(self.bucket(name)).distinct().collect()}

    def read(self, name: str, only: Iterable[int] | None = None, version: int | None = None) -> DataFrame:
        """A table, or only some of its buckets."""
        wanted = range(self.buckets) if only is None else set(only)
        schema, paths, replaced = self.tables[name][0], {}, {}
        for (table, number), folders in sorted(self.manifest(version).items()):
            for since, path in folders:
                if table == name and number in wanted:
                    paths.setdefault(since, []).append(path)
                elif table == f"{name}/replaced":
                    replaced[since] = path
        parts = []
        for since, folders in sorted(paths.items()):
            part = self.spark.read.schema(schema).parquet(*folders)
            later = [path for n, path in replaced.items() if n > since]
            parts.append(without(part, self.spark.read.parquet(*later)) if later else part)
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def write(
        self, changes: Mapping[str, tuple[DataFrame, Iterable[int] | None]], patches: Mapping[str, tuple[DataFrame, DataFrame]] | None = None
    ) -> int:
        """Makes a new version in which tables have new rows in the given buckets (none given: in all); returns its number.

        ``patches`` holds new rows for other tables, with the ids (one column, named as in the table) of the rows that go.
        The rows may be read from the version before.
        """
        named, changes, number = self.manifest(), dict(changes), max((n for n, _ in self._listed()), default=0) + 1
        for name, (rows, ids) in (patches or {}).items():
            parts = {since for (table, _), folders in named.items() if table == name for since, _ in folders}
            if 0 < len(parts) < MOST_PARTS:
                gone = f"{self.root}/data/{name}-replaced-{uuid.uuid4().hex}"
                ids.write.parquet(gone)
                named[f"{name}/replaced", number] = ((number, gone),)
                for bucket, path in self._written(name, rows, range(self.buckets)).items():
                    named[name, bucket] = (*named.get((name, bucket), ()), (number, path))
            else:
                changes[name] = (without(self.read(name), ids).unionByName(rows) if parts else rows, None)
                named = {key: folders for key, folders in named.items() if key[0] != f"{name}/replaced"}
        for name, (rows, only) in changes.items():
            only = range(self.buckets) if only is None else only
            written = self._written(name, rows, only)
            for bucket in only:
                named.pop((name, bucket), None)
            named |= {(name, bucket): ((number, path),) for bucket, path in written.items()}
        rows = [(*key, path, since) for key, folders in named.items() for since, path in folders]
        self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(f"{self.root}/versions/{number}")
        return number

    def _written(self, name: str, rows: DataFrame, buckets: Iterable[int]) -> dict[int, str]:
        """Writes rows of a table to a new folder; returns those of the buckets' folders that hold any."""
        folder = f"{self.root}/data/{name}-{uuid.uuid4().hex}"
        columns = self.tables[name][0].fieldNames()
        dealt = rows.select(*columns, self.bucket(name).alias("_bucket")).hint("rebalance", "_bucket")
        dealt.write.partitionBy("_bucket").parquet(folder)
        paths = {bucket: f"{folder}/_bucket={bucket}" for bucket in buckets}
        return {bucket: path for bucket, path in paths.items() if path_exists(self.spark, path)}
