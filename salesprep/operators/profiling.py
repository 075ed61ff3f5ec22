"""Profiling of raw and typed lines: counts of missing and suspicious values.

All figures come from single aggregations with map-side combining, so the
shuffle carries partial counts, not lines. Where a figure is defined "each
src_id once", the needed columns are projected (and flags derived) before the
distinct, so the de-duplicating shuffle stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.functions.parsing import (
    ISO_TIME_PATTERN,
    MDY_TIME_PATTERN,
    invalid_reason,
    is_valid_line,
    parse_invoice_date,
    parse_quantity,
    parse_unit_price,
    trim_spaces,
)
from salesprep.schema import RAW_COLUMNS
from salesprep.sources.idsets import sharing_values
from salesprep.sources.tables import distinct_lines


def raw_quality_profile(raw: DataFrame) -> DataFrame:
    """Baseline counts of missing and suspicious values in the untouched lines.

    Blank text is not NULL. Quantity, UnitPrice and InvoiceDate count as
    missing when NULL or unreadable. ``NegativeQuantity`` counts quantities
    below 1, so zero and empty text count too.
    """
    q = parse_quantity("Quantity")
    p = parse_unit_price("UnitPrice")
    d = parse_invoice_date("InvoiceDate")
    flags = distinct_lines(
        raw.select(
            "src_id",
            F.col("CustomerID").isNull().alias("nc"),
            F.col("Description").isNull().alias("nd"),
            F.coalesce(q < 1, F.lit(False)).alias("neg"),
            q.isNull().alias("nq"),
            p.isNull().alias("np"),
            F.coalesce(p == 0, F.lit(False)).alias("zp"),
            F.col("Country").isNull().alias("nco"),
            F.col("StockCode").isNull().alias("ns"),
            F.col("InvoiceNo").isNull().alias("ni"),
            d.isNull().alias("ndt"),
        )
    )
    return flags.agg(
        F.count(F.lit(1)).alias("TotalRows"),
        F.count_if("nc").alias("NullCustomer"),
        F.count_if("nd").alias("NullDescription"),
        F.count_if("neg").alias("NegativeQuantity"),
        F.count_if("nq").alias("NullQuantity"),
        F.count_if("np").alias("NullPrice"),
        F.count_if("zp").alias("ZeroUnitPrice"),
        F.count_if("nco").alias("NullCountry"),
        F.count_if("ns").alias("NullStockCode"),
        F.count_if("ni").alias("NullInvoice"),
        F.count_if("ndt").alias("NullDate"),
    )


def invoices_without_customer(raw: DataFrame, key: str = "InvoiceNo", col: str = "CustomerID") -> DataFrame:
    """Invoices (as delivered; NULL is one group) whose every line has a NULL customer."""
    lines = distinct_lines(raw, ["src_id", key, col])
    return (
        lines.groupBy(key)
        .agg(F.count(F.lit(1)).alias("RowsPerInvoice"), F.count(col).alias("_present"))
        .filter(F.col("_present") == 0)
        .select(key, "RowsPerInvoice")
    )


def missing_customer_by_country(raw: DataFrame, key: str = "Country", col: str = "CustomerID") -> DataFrame:
    """Lines and lines with a NULL customer per country as delivered, most missing first."""
    lines = distinct_lines(raw, ["src_id", key, col])
    return (
        lines.groupBy(key)
        .agg(F.count(F.lit(1)).alias("TotalRows"), F.count_if(F.col(col).isNull()).alias("NullCust"))
        .orderBy(F.desc("NullCust"))
    )


def quantity_price_distribution(raw: DataFrame, ps: tuple[float, float] = (0.95, 0.99)) -> DataFrame:
    """Min, max, P95 and P99 of absolute quantity and of unit price.

    Unreadable values are left out of their own column's figures only.
    Percentiles are exact and interpolate linearly at ``p * (n - 1)``. Each
    distinct value is counted first, so the final percentile sees one row per
    value, not one per line.
    """
    lines = distinct_lines(
        raw.select(
            "src_id",
            F.abs(parse_quantity("Quantity").cast("bigint")).alias("aq"),
            parse_unit_price("UnitPrice").alias("price"),
        )
    )
    qty = (
        lines.filter(F.col("aq").isNotNull())
        .groupBy("aq")
        .count()
        .agg(
            F.min("aq").alias("MinQty"),
            F.max("aq").alias("MaxQty"),
            F.percentile(F.col("aq").cast("double"), list(ps), F.col("count")).alias("pq"),
        )
    )
    price = (
        lines.filter(F.col("price").isNotNull())
        .groupBy("price")
        .count()
        .agg(
            F.min("price").alias("MinPrice"),
            F.max("price").alias("MaxPrice"),
            F.percentile(F.col("price").cast("double"), list(ps), F.col("count")).alias("pp"),
        )
    )
    return qty.crossJoin(price).select(
        "MinQty",
        "MaxQty",
        "MinPrice",
        "MaxPrice",
        F.col("pq")[0].alias("P95AbsQty"),
        F.col("pq")[1].alias("P99AbsQty"),
        F.col("pp")[0].alias("P95Price"),
        F.col("pp")[1].alias("P99Price"),
    )


def extreme_quantity_rows(raw: DataFrame, col: str = "Quantity") -> DataFrame:
    """Every line at the overall smallest or largest signed quantity, ties included.

    Min and max do not change with copies, so they are taken over the raw
    rows; only the few matching rows are de-duplicated. The one-row bounds are
    broadcast.
    """
    q = parse_quantity(col)
    with_q = raw.select(*RAW_COLUMNS, q.alias("_q"))
    bounds = with_q.agg(F.min("_q").alias("_lo"), F.max("_q").alias("_hi"))
    hits = with_q.join(
        F.broadcast(bounds), (F.col("_q") == F.col("_lo")) | (F.col("_q") == F.col("_hi"))
    )
    return hits.select(*RAW_COLUMNS).distinct()


def parse_validity_counts(raw: DataFrame) -> DataFrame:
    """``TotalData, ValidData, InvalidData``: lines whose quantity, date and price all parse."""
    flags = distinct_lines(raw.select("src_id", is_valid_line().alias("_ok")))
    return flags.agg(
        F.count(F.lit(1)).alias("TotalData"),
        F.count_if("_ok").alias("ValidData"),
        F.count_if(~F.col("_ok")).alias("InvalidData"),
    )


def _quantity_form() -> F.Column:
    t = trim_spaces("Quantity")
    return (
        F.when(F.col("Quantity").isNull(), "null")
        .when(t == "", "empty")
        .when(parse_quantity("Quantity").isNull(), "invalid")
        .otherwise("integer")
    )


def _date_form() -> F.Column:
    t = trim_spaces("InvoiceDate")
    return (
        F.when(F.col("InvoiceDate").isNull(), "null")
        .when(t == "", "empty")
        .when(parse_invoice_date("InvoiceDate").isNull(), "invalid")
        .when(t.rlike(ISO_TIME_PATTERN), "iso")
        .when(t.rlike(MDY_TIME_PATTERN), "mdy")
        .otherwise("invalid")
    )


def _price_form() -> F.Column:
    t = trim_spaces("UnitPrice")
    return (
        F.when(F.col("UnitPrice").isNull(), "null")
        .when(t == "", "empty")
        .when(parse_unit_price("UnitPrice").isNull(), "invalid")
        .when(t.contains(","), "comma")
        .otherwise("plain")
    )


def raw_format_profile_by_source(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines per feed, column and text form of Quantity, InvoiceDate and UnitPrice.

    Forms are counted per batch first; only those per-batch counts meet the
    manifest, so the join sees a few rows per file rather than every line.
    """
    forms = distinct_lines(
        raw.select(
            "src_id",
            "batch_id",
            _quantity_form().alias("Quantity"),
            _date_form().alias("InvoiceDate"),
            _price_form().alias("UnitPrice"),
        )
    )
    long = forms.unpivot(
        ["src_id", "batch_id"], ["Quantity", "InvoiceDate", "UnitPrice"], "column_name", "form"
    )
    per_batch = long.groupBy("batch_id", "column_name", "form").agg(F.count(F.lit(1)).alias("n"))
    feeds = batches.select("batch_id", "source").distinct()
    return (
        per_batch.join(feeds, "batch_id", "left")
        .groupBy("source", "column_name", "form")
        .agg(F.sum("n").alias("lines"))
    )


def customer_country_conflicts(raw: DataFrame) -> DataFrame:
    """Customers recorded with more than one (trimmed, exact) country."""
    lines = distinct_lines(
        raw.select(
            "src_id",
            F.nullif(trim_spaces("CustomerID"), F.lit("")).alias("CustomerID"),
            trim_spaces("Country").alias("Country"),
        )
    ).filter(F.col("CustomerID").isNotNull())
    return (
        lines.groupBy("CustomerID")
        .agg(
            F.array_sort(F.collect_set("Country")).alias("countries"),
            F.count(F.lit(1)).alias("lines"),
        )
        .filter(F.size("countries") >= 2)
    )


def invoice_consistency_check(raw: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on customer, country or invoice time.

    Distinct counts run as Spark's expand-and-aggregate rewrite, so a very
    large invoice is combined map-side instead of being gathered in one task.
    """
    lines = distinct_lines(
        raw.select(
            "src_id",
            trim_spaces("InvoiceNo").alias("InvoiceNo"),
            F.nullif(trim_spaces("CustomerID"), F.lit("")).alias("cust"),
            trim_spaces("Country").alias("country"),
            parse_invoice_date("InvoiceDate").alias("t"),
        )
    ).filter(F.col("InvoiceNo").isNotNull())
    return (
        lines.groupBy("InvoiceNo")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("cust").alias("customers"),
            F.count_distinct("country").alias("countries"),
            F.count_distinct("t").alias("times"),
        )
        .filter((F.col("customers") > 1) | (F.col("countries") > 1) | (F.col("times") > 1))
    )


def description_variants(typed: DataFrame) -> DataFrame:
    """Products recorded under several descriptions, exact and case-folded."""
    d = typed.filter(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
    return (
        d.groupBy("StockCode")
        .agg(
            F.count_distinct("Description").alias("variants"),
            F.count_distinct(F.upper("Description")).alias("folded_variants"),
            F.count(F.lit(1)).alias("lines"),
            F.array_sort(F.collect_set("Description")).alias("descriptions"),
        )
        .filter(F.col("variants") >= 2)
    )


def validate_landing_batches(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Every batch in the lines or the manifest, with rows, copies, validity and status.

    Rows are first reduced per (batch, src_id), then per batch; only the
    per-batch summary meets the manifest in a full outer join.
    """
    per_line = raw.groupBy("batch_id", "src_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(is_valid_line().cast("int")).alias("ok"),
        F.max("landed_at").alias("landed_at"),
    )
    per_batch = per_line.groupBy("batch_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("ok").alias("valid_lines"),
        F.max("landed_at").alias("line_landed_at"),
    )
    manifest = batches.select(
        "batch_id", "source", "file_name", F.col("landed_at").alias("manifest_landed_at"), F.lit(True).alias("listed")
    )
    j = per_batch.join(manifest, "batch_id", "full_outer")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    valid = F.coalesce(F.col("valid_lines"), F.lit(0)).cast("bigint")
    in_manifest = F.coalesce(F.col("listed"), F.lit(False))
    return j.select(
        "batch_id",
        "source",
        "file_name",
        F.coalesce("manifest_landed_at", "line_landed_at").alias("landed_at"),
        rows.alias("rows"),
        lines.alias("lines"),
        (rows - lines).alias("copies"),
        valid.alias("valid_lines"),
        (lines - valid).alias("invalid_lines"),
        in_manifest.alias("in_manifest"),
        F.when(~in_manifest, "missing_from_manifest")
        .when(rows == 0, "empty")
        .otherwise("ok")
        .alias("status"),
    )


def quarantine_invalid_lines(raw: DataFrame) -> DataFrame:
    """Exactly the lines that fail parsing, with the first failing column as ``reason``.

    Only failing rows are de-duplicated.
    """
    bad = raw.filter(~is_valid_line()).select(*RAW_COLUMNS, invalid_reason().alias("reason"))
    return bad.distinct()



def content_redeliveries(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch, lines whose exact content had already landed under another ``src_id``.

    Content is the eight text columns as delivered (NULLs equal). A line is a
    redelivery when the same content first landed earlier. Only lines whose
    content is repeated are grouped by it and joined back. Returns
    ``batch_id, source, lines, redelivered_lines, max_days_after_first`` for
    batches with at least one redelivered line.
    """
    lines = distinct_lines(raw, [*RAW_COLUMNS, "batch_id", "landed_at"])
    content = RAW_COLUMNS[1:]
    repeated = sharing_values(lines, content)
    groups = (
        repeated.groupBy(*content)
        .agg(F.min("landed_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(*[F.col(c).alias(f"_g{c}") for c in content], "_first")
    )
    joined = repeated.join(groups, [repeated[c].eqNullSafe(groups[f"_g{c}"]) for c in content])
    later = joined.filter(F.col("landed_at") > F.col("_first"))
    seconds = F.timestamp_diff("SECOND", F.col("_first"), F.col("landed_at"))
    per_batch = later.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("redelivered_lines"),
        F.max(seconds / 86400.0).alias("max_days_after_first"),
    )
    sizes = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    feeds = batches.select("batch_id", "source").distinct()
    return (
        per_batch.join(sizes, "batch_id")
        .join(feeds, "batch_id", "left")
        .select("batch_id", "source", "lines", "redelivered_lines", "max_days_after_first")
    )
