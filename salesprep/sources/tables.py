"""Readers for the tables of a landing folder, always with declared schemas.

Each table lives at ``<folder>/<name>.parquet``. Readers never infer types;
the declared schema is applied and any column the file lacks reads as NULL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesprep.functions.parsing import typed_projection
from salesprep.schema import (
    LANDING_BATCHES_SCHEMA,
    LINE_UPDATES_SCHEMA,
    QUALITY_RUNS_SCHEMA,
    RAW_COLUMNS,
    RETAIL_LINES_SCHEMA,
)
from salesprep.sources.idsets import mark_members, repeated_ids


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one table with a declared schema; no inference."""
    return spark.read.schema(schema).parquet(table_path(folder, name))


def retail_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed invoice lines as delivered, copies included."""
    return read_table(spark, folder, "retail_lines", RETAIL_LINES_SCHEMA)


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read landed lines from any Spark file source with the declared all-text schema.

    ``fmt`` is ``parquet``, ``csv``, ``json`` or ``orc``; CSV files are read
    with a header row and no type inference, so every text column stays text.
    A catalog table can be named with ``fmt="table"``.
    """
    if fmt == "table":
        return spark.table(path).select(*[f.name for f in RETAIL_LINES_SCHEMA.fields])
    reader = spark.read.schema(RETAIL_LINES_SCHEMA).options(**options)
    if fmt == "csv":
        reader = reader.option("header", options.get("header", "true")).option("inferSchema", "false")
    return reader.format(fmt).load(path)


def assign_row_id(df: DataFrame, id_col: str = "src_id", row_id: str = "RowID") -> DataFrame:
    """Give each row a unique ``RowID``.

    The landing id is reused when present (it is unique per line and stable
    across reruns). Otherwise ``monotonically_increasing_id`` gives unique,
    not dense, ids; such ids depend on partitioning, so write the table once
    after assigning them.
    """
    if id_col in df.columns:
        return df.withColumn(row_id, F.col(id_col))
    return df.withColumn(row_id, F.monotonically_increasing_id())


def line_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Correction feed as delivered, repeated corrections included."""
    return read_table(spark, folder, "line_updates", LINE_UPDATES_SCHEMA)


def landing_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of landed files."""
    return read_table(spark, folder, "landing_batches", LANDING_BATCHES_SCHEMA)


def quality_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics kept by earlier cleaning runs."""
    return read_table(spark, folder, "quality_runs", QUALITY_RUNS_SCHEMA)


def _once(raw: DataFrame, shape: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``shape`` makes of the raw lines, one by one, with copies dropped.

    Only counts of ids are shuffled, to find those that come more than once; of the lines only these are compared.
    """
    marked = mark_members(raw, repeated_ids(raw), "_copied")
    copied = F.col("_copied") | F.col("src_id").isNull()
    return shape(marked.where(~copied)).unionByName(shape(marked.where(copied)).distinct())


def distinct_lines(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each src_id once.

    Copies of a line share src_id and every other column. A few columns are
    shuffled whole: a distinct over them (src_id included) keeps one copy. Of whole lines
    only those that have copies are.
    """
    cols = columns or raw.columns
    if "src_id" not in cols:
        cols = ["src_id", *cols]
    if set(RAW_COLUMNS) <= set(cols):
        return _once(raw, lambda lines: lines.select(*cols))
    return raw.select(*cols).distinct()


def typed_rows(raw: DataFrame, extra: list[str] | None = None, load_ts=None) -> DataFrame:
    """Valid rows, typed, copies kept.

    Each row is parsed once: the typed projection carries the partition id,
    a non-deterministic column, which keeps the optimizer from pushing the
    validity filter beneath the projection (and so parsing every row twice).
    """
    extra = list(extra or [])
    parsed = raw.select(*typed_projection(load_ts), *extra, F.spark_partition_id().alias("_part"))
    ok = (
        F.col("Quantity").isNotNull()
        & F.col("InvoiceDate").isNotNull()
        & F.col("UnitPrice").isNotNull()
        & (F.col("_part") >= 0)
    )
    return parsed.filter(ok).drop("_part")


def typed_lines(
    raw: DataFrame,
    extra: list[str] | None = None,
    load_ts=None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Valid lines, typed, each src_id once.

    With ``columns`` only those (plus ``src_id``) are shuffled, after parsing
    and the validity filter. Of whole lines only those that have copies are.
    Copies parse identically, so the result is the same as de-duplicating first.
    """
    if columns is None:
        return _once(raw, lambda lines: typed_rows(lines, extra, load_ts))
    return typed_rows(raw, extra, load_ts).select("src_id", *[c for c in columns if c != "src_id"]).distinct()


def empty_like(df: DataFrame) -> DataFrame:
    """Zero-row frame with the same schema, the start of a log."""
    return df.limit(0)

