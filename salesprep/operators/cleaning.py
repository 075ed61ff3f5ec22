"""Cleaning steps: extremes, customer fill, typing, quarantine, descriptions, duplicates.

Each step that removes or changes lines returns what it removed or changed as
a second frame, so the caller can append it to the deleted log or change log.
Joins are arranged so the full line table is never shuffled just to touch a
few rows: only the rows a step can change meet the lookup table, and the rest
pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesprep.functions.labels import filled_customer, unified_customer
from salesprep.functions.parsing import (
    ntz_literal,
    is_valid_line,
    parse_invoice_date,
    parse_quantity,
    parse_unit_price,
    trim_spaces,
)
from salesprep.operators.audit import audited_set, change_log
from salesprep.schema import RAW_COLUMNS, UNKNOWN_CUSTOMER
from salesprep.session import materialize, new_work_folder
from salesprep.sources.idsets import mark_members, sharing_values
from salesprep.sources.tables import typed_rows

# Match keys of an extreme line and its exact opposite.
EXTREME_KEYS = ["CustomerID", "StockCode", "_price", "_time"]

# Columns whose equality makes two typed lines duplicates.
DUPLICATE_KEYS = ["InvoiceNo", "StockCode", "Quantity", "UnitPrice", "InvoiceDate", "CustomerID"]


def drop_unmatched_extremes(lines: DataFrame, limit: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Delete lines with quantity below ``-limit`` that have no exact opposite line.

    An opposite has the same customer and product text, equal price and time
    values, and quantity equal to the extreme's absolute quantity. NULLs never
    match, so an extreme without a customer is always deleted; exactly
    ``-limit`` is kept. Returns ``(kept, deleted)``; ``deleted`` carries the
    raw columns and ``Reason = 'extreme'``.

    Only candidate rows take part in the join: extremes on one side and lines
    above ``+limit`` on the other, both tiny next to the table.
    """
    q = parse_quantity("Quantity")
    keyed = lines.select(
        *RAW_COLUMNS,
        q.alias("_q"),
        parse_unit_price("UnitPrice").alias("_price"),
        parse_invoice_date("InvoiceDate").alias("_time"),
    )
    extremes = keyed.filter(F.col("_q") < -limit)
    opposites = (
        keyed.filter(F.col("_q") > limit)
        .select(
            *[F.col(k).alias(f"_o{k}") for k in EXTREME_KEYS],
            F.col("_q").cast("bigint").alias("_opp"),
        )
        .distinct()
    )
    cond = [extremes[k] == opposites[f"_o{k}"] for k in EXTREME_KEYS] + [
        F.abs(extremes["_q"].cast("bigint")) == opposites["_opp"]
    ]
    deleted = (
        extremes.join(opposites, cond, "left_anti")
        .select(*RAW_COLUMNS, F.lit("extreme").alias("Reason"))
        .distinct()
    )
    deleted = materialize(deleted, new_work_folder(lines.sparkSession, "extremes"))
    kept = mark_members(lines, deleted.select("src_id"), "_deleted").where("not _deleted").drop("_deleted")
    return kept, deleted


def blank_customer() -> Column:
    """CustomerID is NULL or trims to empty text."""
    return F.col("CustomerID").isNull() | (trim_spaces("CustomerID") == "")


def fill_unknown_customer(
    lines: DataFrame, run_ts, value: str = UNKNOWN_CUSTOMER
) -> tuple[DataFrame, DataFrame]:
    """Set a NULL or blank customer to the sentinel; return (lines, change log)."""
    return audited_set(lines, "CustomerID", value, blank_customer(), run_ts)


def parse_and_type(lines: DataFrame, run_ts=None) -> DataFrame:
    """Typed lines: trimmed text, int quantity, zone-less time, decimal(18,4) price.

    Lines whose quantity, date or price fails to parse are dropped; the
    quarantine operators account for them. ``LoadDate`` is ``run_ts`` when
    given, shared by every row.
    """
    load = None if run_ts is None else ntz_literal(run_ts)
    return typed_rows(lines, load_ts=load)


def quarantine_unmatched_keys(raw: DataFrame) -> DataFrame:
    """Lines whose trimmed (invoice, product) pair appears on no valid line.

    NULL never matches, so a line with a NULL invoice or product is always
    quarantined. An invalid line whose pair also occurs on a valid line is
    not. Only lines that are invalid or lack a part of the pair can be without a valid line, so they
    alone are set aside and compared; of the valid lines only the pairs are.
    """
    invoice, product = trim_spaces("InvoiceNo"), trim_spaces("StockCode")
    suspects = raw.where(~is_valid_line() | invoice.isNull() | product.isNull()).select(*RAW_COLUMNS).distinct()
    suspects = materialize(suspects, new_work_folder(raw.sparkSession, "suspects"))
    suspects = suspects.withColumns({"_inv": invoice, "_sc": product})
    pairs = raw.where(is_valid_line()).select(invoice.alias("_inv"), product.alias("_sc"))
    settled = pairs.join(suspects.select("_inv", "_sc"), ["_inv", "_sc"], "left_semi").distinct()
    return suspects.join(settled, ["_inv", "_sc"], "left_anti").select(*RAW_COLUMNS)


def product_master(typed: DataFrame, key: str = "StockCode", col: str = "Description") -> DataFrame:
    """Most frequent upper-cased description per product: ``StockCode, TOP_Desc``.

    Every line votes. A NULL product is its own group. Ties go to the smallest
    description in code-point order. Lines are counted per product and
    description first, so a very common product is counted in parallel and
    its many spellings are never held together.
    """
    return top_descriptions(description_votes(typed, key, col), key)


def description_votes(typed: DataFrame, key: str = "StockCode", col: str = "Description") -> DataFrame:
    """Lines per product and upper-cased description: ``key, desc, votes``."""
    described = typed.filter(F.col(col).isNotNull())
    return described.groupBy(key, F.upper(F.col(col)).alias("desc")).agg(F.count(F.lit(1)).alias("votes"))


def top_descriptions(votes: DataFrame, key: str = "StockCode") -> DataFrame:
    """The description with most votes per product, the smallest of several: ``key, TOP_Desc``."""
    best = F.min(F.struct((-F.col("votes")).alias("votes"), F.col("desc").alias("desc")))
    return votes.groupBy(key).agg(best["desc"].alias("TOP_Desc"))


def normalize_text(df: DataFrame, col: str = "Description") -> DataFrame:
    """Trim (spaces only) and upper-case ``col`` with full Unicode case mapping."""
    return df.withColumn(col, F.upper(trim_spaces(col)))


def impute_descriptions(typed: DataFrame, master: DataFrame, keep_old: bool = False) -> DataFrame:
    """Fill NULL descriptions from the master, then trim and upper-case all.

    Adds ``imputed``: true where a master description was taken. Only lines
    without a description meet the master; the others never shuffle. With
    ``keep_old`` the description before the step is kept as
    ``_old_Description``, so the caller can log what changed.
    """
    if keep_old:
        typed = typed.withColumn("_old_Description", F.col("Description"))
    missing = typed.filter(F.col("Description").isNull())
    present = typed.filter(F.col("Description").isNotNull())
    m = master.select(F.col("StockCode").alias("_mk"), F.col("TOP_Desc").alias("_md"))
    filled = (
        missing.join(m, missing["StockCode"] == m["_mk"], "left")
        .withColumn("imputed", F.col("_md").isNotNull())
        .withColumn("Description", F.col("_md"))
        .drop("_mk", "_md")
    )
    out = present.withColumn("imputed", F.lit(False)).unionByName(filled)
    return normalize_text(out, "Description")


def backfill_customer_from_invoice(
    typed: DataFrame, run_ts, key: str = "InvoiceNo", col: str = "CustomerID"
) -> tuple[DataFrame, DataFrame]:
    """Fill a NULL customer with the greatest customer (string order) of its invoice.

    Lines with a NULL invoice never take or give. Donors are reduced to one
    value per invoice with a map-side combine, and only lines lacking a
    customer meet them. Returns ``(lines, change log)``.
    """
    donors = (
        typed.filter(F.col(key).isNotNull() & F.col(col).isNotNull())
        .groupBy(key)
        .agg(F.max(col).alias("_fill"))
        .withColumnRenamed(key, "_fk")
    )
    needs = typed.filter(F.col(col).isNull() & F.col(key).isNotNull())
    rest = typed.filter(~(F.col(col).isNull() & F.col(key).isNotNull()))
    joined = needs.join(donors, needs[key] == donors["_fk"], "left").drop("_fk")
    matched = F.col("_fill").isNotNull()
    changes = change_log(joined.filter(matched), {col: F.col("_fill")}, run_ts)
    filled = joined.withColumn(col, F.coalesce(F.col(col), F.col("_fill"))).drop("_fill")
    return rest.unionByName(filled), changes


def repair_customers(typed: DataFrame, run_ts, value: str = UNKNOWN_CUSTOMER) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Repair customer numbers in one pass: ``(lines, change log of each repair)``.

    ``legacy`` unifies numbers written with ``.0``. ``invoice`` gives a line without a customer the greatest one (string order) of its
    invoice, NULL invoices left out. ``unknown`` marks what is left. A line changes at most once, and repaired lines
    don't change again. Only lines without a customer meet those of their invoice.
    """
    unified = typed.withColumn("_new", unified_customer())
    known = unified.where("_new is not null")
    donors = known.where("InvoiceNo is not null").groupBy(F.col("InvoiceNo").alias("_invoice")).agg(F.max("_new").alias("_fill"))
    missing = unified.where("_new is null").join(donors, F.col("InvoiceNo") == F.col("_invoice"), "left")
    step = F.when(F.col("_fill").isNotNull(), F.lit("invoice")).otherwise(F.lit("unknown"))
    filled = missing.withColumns({"_new": F.coalesce("_fill", F.lit(value)), "_step": step}).drop("_invoice", "_fill")
    repaired = known.withColumn("_step", F.when(F.col("_new") != F.col("CustomerID"), F.lit("legacy"))).unionByName(filled)
    changes = {
        name: change_log(repaired.where(F.col("_step") == name), {"CustomerID": F.col("_new")}, run_ts)
        for name in ("legacy", "invoice", "unknown")
    }
    return repaired.withColumn("CustomerID", F.col("_new")).drop("_new", "_step"), changes


def deduplicate(
    typed: DataFrame, keys: list[str] | None = None, order: str = "src_id"
) -> tuple[DataFrame, DataFrame]:
    """Keep the line with the smallest ``src_id`` per duplicate group.

    Duplicate keys compare NULLs as equal. Only a hash of the keys and the id
    of every line are shuffled; lines that share their hash with another one are then
    compared by the keys themselves. Returns ``(kept, removed)``; ``removed`` holds ``src_id``,
    ``kept_src_id`` and ``Reason = 'duplicate'`` with the full removed line.
    """
    keys = keys or DUPLICATE_KEYS
    candidates = sharing_values(typed, keys, order)
    groups = candidates.groupBy(*[F.col(k).alias(f"_g_{k}") for k in keys]).agg(F.min(order).alias("kept_src_id"))
    same = [candidates[k].eqNullSafe(groups[f"_g_{k}"]) for k in keys]
    removed = candidates.join(groups, same).drop(*groups.columns[:-1]).where(F.col(order) != F.col("kept_src_id"))
    removed = materialize(removed.withColumn("Reason", F.lit("duplicate")), new_work_folder(typed.sparkSession, "duplicates"))
    kept = mark_members(typed, removed.select(order), "_removed", order).where("not _removed").drop("_removed")
    return kept, removed


def with_filled_customer(typed: DataFrame) -> DataFrame:
    """Typed lines with CustomerID replaced by the filled customer."""
    return typed.withColumn("CustomerID", filled_customer("CustomerID"))
