"""The end-to-end cleaning run of raw invoice lines, and the jobs built on it.

Stage order is part of the meaning; each stage reads what the one before
left:

1. drop extreme negative lines without an exact opposite (deleted log);
2. fill missing customers with ``UNKNOWN`` on the raw lines (change log);
3. parse and type the lines; quarantine by (invoice, product) key or by row;
4. build the product master and impute and normalise descriptions
   (duplicates still vote, as they are removed later);
5. optionally backfill customers from their invoice first;
6. remove duplicates (deleted log);
7. label, match returns to sales, reclassify;
8. cap extreme stock adjustments at the 99th percentile of abs quantity;
9. flag zero prices and impute sale prices from per-product medians;
10. derive amounts and date parts; build the quality report.

Intermediate tables that later stages read more than once (typed lines,
deduplicated lines, the final clean table) are written as Parquet under the
shared work folder, which cuts the plan and survives lost executors.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.functions.labels import filled_customer
from salesprep.functions.parsing import is_valid_line, parse_invoice_date, parse_quantity, parse_unit_price
from salesprep.operators import cleaning, pricing, profiling, reports, returns
from salesprep.operators.audit import audited_update, change_log
from salesprep.schema import QUALITY_RUNS_SCHEMA, RAW_COLUMNS, UNKNOWN_CUSTOMER
from salesprep.session import materialize, new_work_folder, work_root
from salesprep.sources import logs, sinks, tables

# Fixed run time for the read-only jobs, so their results are repeatable.
DEFAULT_RUN_TS = datetime(2025, 6, 1, 0, 0, 0)

CLEAN_COLUMNS = [
    "RowID",
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
    "LoadDate",
    "TransactionType",
    "Flag_ZeroPrice",
    "LineAmount",
    "InvoiceDate_Date",
    "InvoiceYear",
    "InvoiceMonth",
    "CustomerType",
]


@dataclass(frozen=True)
class CleaningConfig:
    """Switches of the cleaning run; the defaults keep its long-standing behaviour.

    - ``backfill_first``: skip the raw-table customer fill so the invoice
      backfill can act, then fill the rest with the sentinel.
    - ``quarantine_by``: ``"key"`` copies lines whose trimmed (invoice,
      product) pair has no valid line; ``"row"`` quarantines exactly the
      lines that fail parsing.
    - ``match_unknown``: let the ``UNKNOWN`` customer match itself.
    - ``flag_default``: flag value for lines with a non-zero price.
    - ``audit_all``: also log description imputation and normalisation,
      quantity caps and price imputation in the change log.
    - ``baseline``: ``"filled"`` measures the before-cleaning metrics after
      extremes and customer fill (the default); ``"ingest"`` measures
      the untouched input.
    """

    extreme_limit: int = 1000
    unknown: str = UNKNOWN_CUSTOMER
    credit_prefix: str = "C"
    tolerance_days: int = 2
    match_unknown: bool = True
    percentile: float = 0.99
    backfill_first: bool = False
    quarantine_by: str = "key"
    flag_default: int | None = None
    baseline: str = "filled"
    audit_all: bool = False


@dataclass
class CleaningResult:
    """All outputs of one cleaning run."""

    clean: DataFrame
    deleted_log: DataFrame
    quarantine: DataFrame
    change_log: DataFrame
    product_master: DataFrame
    quality_report: DataFrame
    matches: DataFrame
    extras: dict[str, DataFrame] = field(default_factory=dict)

    def outputs(self) -> dict[str, DataFrame]:
        return {
            "clean": self.clean,
            "deleted_log": self.deleted_log,
            "quarantine": self.quarantine,
            "change_log": self.change_log,
            "product_master": self.product_master,
            "quality_report": self.quality_report,
        }


def clean_transactions(
    raw: DataFrame,
    run_ts: datetime = DEFAULT_RUN_TS,
    config: CleaningConfig = CleaningConfig(),
    work_folder: str | None = None,
    run_id: str | None = None,
) -> CleaningResult:
    """Run every cleaning stage over the raw lines and return all outputs.

    Removed and changed lines are appended to the deleted log and the change log that all runs share; the result
    holds this run's part of them. A repeated run that passes the ``run_id`` of the first attempt adds nothing to them.
    """
    spark, run_id = raw.sparkSession, run_id or logs.new_run_id()
    work = work_folder or new_work_folder(spark, "cleaning")
    # every later stage and several outputs start from the de-duplicated lines
    lines = materialize(tables.distinct_lines(raw, RAW_COLUMNS), f"{work}/lines")

    kept, extremes = cleaning.drop_unmatched_extremes(lines, config.extreme_limit)
    change_logs = []
    if not config.backfill_first:
        kept, fills = cleaning.fill_unknown_customer(kept, run_ts, config.unknown)
        change_logs.append(("unknown customer", fills))

    typed = materialize(cleaning.parse_and_type(kept, run_ts), f"{work}/typed")
    if config.quarantine_by == "row":
        quarantine = profiling.quarantine_invalid_lines(kept).drop("reason")
    else:
        quarantine = cleaning.quarantine_unmatched_keys(kept)
    quarantine = materialize(quarantine, f"{work}/quarantine")

    master = cleaning.product_master(typed)
    typed = cleaning.impute_descriptions(typed, master, keep_old=config.audit_all).drop("imputed")
    if config.audit_all:
        changed = ~F.col("_old_Description").eqNullSafe(F.col("Description"))
        old_image = typed.filter(changed).withColumn("_new", F.col("Description")).withColumn(
            "Description", F.col("_old_Description")
        )
        change_logs.append(("description", change_log(old_image, {"Description": F.col("_new")}, run_ts)))
        typed = typed.drop("_old_Description")

    if config.backfill_first:
        typed, backfills = cleaning.backfill_customer_from_invoice(typed, run_ts)
        typed, fills = audited_update(
            typed,
            "CustomerID",
            F.lit(config.unknown),
            F.col("CustomerID").isNull() | (F.trim(F.col("CustomerID")) == ""),
            run_ts,
        )
        change_logs += [("customer from invoice", backfills), ("unknown customer", fills)]

    deduped, removed = cleaning.deduplicate(typed)
    deduped = materialize(deduped, f"{work}/deduped")

    labelled = returns.label_transactions(deduped, config.credit_prefix)
    matches = returns.match_returns(
        labelled, config.tolerance_days, match_unknown=config.match_unknown, unknown=config.unknown
    )
    matches = materialize(matches, f"{work}/matches")
    judged = returns.reclassify_returns(labelled, matches)

    threshold = pricing.percentile_threshold(deduped, config.percentile)
    capped, cap_rows = pricing.cap_outliers(judged, threshold)
    medians = pricing.group_median(deduped)
    priced, price_rows = pricing.impute_zero_prices(capped, medians)
    if config.audit_all:
        # only the few changed rows meet the lines they came from
        caps = judged.join(cap_rows.select("src_id", "NewQuantity"), "src_id")
        change_logs.append(("quantity cap", change_log(caps, {"Quantity": F.col("NewQuantity")}, run_ts)))
        repriced = price_rows.filter(F.col("UnitPrice") != F.col("OldUnitPrice")).select(
            "src_id", F.col("UnitPrice").alias("_new_price")
        )
        reprices = capped.join(repriced, "src_id")
        change_logs.append(("zero price", change_log(reprices, {"UnitPrice": F.col("_new_price")}, run_ts)))
    if config.flag_default is not None:
        priced = priced.withColumn(
            "Flag_ZeroPrice", F.coalesce(F.col("Flag_ZeroPrice"), F.lit(config.flag_default).cast("tinyint"))
        )

    clean = reports.add_reporting_columns(reports.add_line_amount(priced), config.unknown)
    clean = clean.withColumnRenamed("src_id", "RowID").select(*CLEAN_COLUMNS)
    clean = materialize(clean, f"{work}/clean")

    deleted_log, changed_log = logs.deleted_log(spark), logs.change_log(spark)
    deleted_log.append(extremes, run_id, "extremes")
    deleted_log.append(removed, run_id, "duplicates")
    for step, changes in change_logs:
        changed_log.append(changes, run_id, step)

    before_src = lines if config.baseline == "ingest" else kept
    before = before_src.select(
        "CustomerID",
        parse_quantity("Quantity").alias("Quantity"),
        parse_unit_price("UnitPrice").alias("UnitPrice"),
    )
    quality = reports.quality_report(before, clean, run_ts)
    return CleaningResult(
        clean=clean,
        deleted_log=deleted_log.read(run_id).drop("kept_src_id"),
        quarantine=quarantine,
        change_log=changed_log.read(run_id),
        product_master=master,
        quality_report=quality,
        matches=matches,
        extras={"work_folder": work},
    )


def _run(spark: SparkSession, folder: str, **overrides) -> CleaningResult:
    config = CleaningConfig(**overrides)
    return clean_transactions(tables.retail_lines(spark, folder), DEFAULT_RUN_TS, config)


def clean_retail_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table after every stage, with the reporting views registered."""
    result = _run(spark, folder)
    reports.register_views(result.clean.withColumnRenamed("RowID", "src_id"))
    return result.clean


def analysis_view(spark: SparkSession, folder: str) -> DataFrame:
    """Flat fourteen-column view of all cleaned lines."""
    return reports.analysis_view(_run(spark, folder).clean)


def quality_report_before_after(spark: SparkSession, folder: str) -> DataFrame:
    """Before- and after-cleaning rows of the quality report."""
    return _run(spark, folder).quality_report


def final_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the clean table, the deleted log and the quarantine."""
    r = _run(spark, folder)
    return reports.row_counts(r.clean, r.deleted_log, r.quarantine)


def audited_column_update(spark: SparkSession, folder: str) -> DataFrame:
    """Change log of an audited update on the raw lines.

    Sets the customer of lines whose customer is missing or blank to
    ``UNKNOWN`` through the general audited update, logging the old and new
    image of every matched line.
    """
    lines = tables.distinct_lines(tables.retail_lines(spark, folder), RAW_COLUMNS)
    updated, changes = audited_update(
        lines, "CustomerID", filled_customer("CustomerID"), cleaning.blank_customer(), DEFAULT_RUN_TS
    )
    sinks.replace_table(updated, f"{new_work_folder(spark, 'updated-lines')}/retail_lines")
    return logs.change_log(spark).append(changes, logs.new_run_id(), "audited update")


def append_quality_report(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The kept quality history of a landing folder, with the two rows of this run appended under the next number.

    The history is the landed ``quality_runs`` table and what earlier calls appended for the folder. A
    repeated call that passes the ``run_id`` of the first attempt adds nothing.
    """
    place = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    log = logs.RunLog(spark, f"{work_root(spark)}/logs/quality-{place}", QUALITY_RUNS_SCHEMA)
    landed = tables.quality_runs(spark, folder)
    last = landed.unionByName(log.read()).agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("_last"))
    report = _run(spark, folder).quality_report.crossJoin(F.broadcast(last))  # one row
    log.append(report.withColumn("run_id", F.col("_last") + 1), run_id or logs.new_run_id(), "quality report")
    return landed.unionByName(log.read())


def publish_run(result: CleaningResult, root: str, run_id: str) -> DataFrame:
    """Write every output under ``root/run_id/``, audit row counts, then mark complete.

    Each output is written and then counted from the written files; the
    marker is written last, and only when every written count equals the
    count of the frame that produced it. A failed or partial run has no
    marker, so readers skip it. Returns the audit rows.
    """
    spark = result.clean.sparkSession
    base = f"{root.rstrip('/')}/{run_id}"
    audits = []
    for name, df in result.outputs().items():
        path = f"{base}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written"))
        expected = df.agg(F.count(F.lit(1)).alias("rows_expected"))
        audits.append(written.crossJoin(expected).select(F.lit(name).alias("output"), "rows_expected", "rows_written"))
    audit = audits[0]
    for a in audits[1:]:
        audit = audit.unionByName(a)
    audit = audit.withColumn("ok", F.col("rows_expected") == F.col("rows_written"))
    audit_path = f"{base}/_audit"
    audit.write.mode("errorifexists").parquet(audit_path)
    audit = spark.read.parquet(audit_path)
    bad = audit.filter(~F.col("ok")).limit(1).count()
    if bad:
        raise RuntimeError(f"row-count audit failed for run {run_id}; run left unmarked")
    sinks.write_marker(spark, base, {"run_id": run_id, "outputs": sorted(result.outputs())})
    return audit


def publish_cleaning_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning, publish every output under a run folder, return the audit."""
    root = new_work_folder(spark, "published")
    return publish_run(_run(spark, folder), root, "run-0001")


def cleaning_deleted_log(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The lines that a cleaning run removes as extremes or duplicates, as they stood just before, and why.

    Both steps append to the deleted log that all runs share; this run's part of it is returned, typed. Only the stages up to the
    removal of duplicates run.
    """
    run_id, work, log = run_id or logs.new_run_id(), new_work_folder(spark, "deleted"), logs.deleted_log(spark)
    lines = materialize(tables.distinct_lines(tables.retail_lines(spark, folder), RAW_COLUMNS), f"{work}/lines")
    kept, extremes = cleaning.drop_unmatched_extremes(lines)
    typed = materialize(cleaning.with_filled_customer(cleaning.parse_and_type(kept)), f"{work}/typed")
    _, removed = cleaning.deduplicate(typed)
    log.append(extremes, run_id, "extremes")
    log.append(cleaning.impute_descriptions(removed, cleaning.product_master(typed)), run_id, "duplicates")
    values = {"Quantity": parse_quantity(), "InvoiceDate": parse_invoice_date(), "UnitPrice": parse_unit_price()}
    return log.read(run_id).withColumns(values).drop("kept_src_id")


def trace_line_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Where a cleaning run leaves every delivered line: removed as extreme or duplicate, dropped as invalid, or clean.

    ``quarantined`` tells whether the line is also in the quarantine. Only the removed and quarantined lines, which are
    few, meet the whole table again.
    """
    work = new_work_folder(spark, "outcomes")
    lines = tables.distinct_lines(tables.retail_lines(spark, folder), [*RAW_COLUMNS, "batch_id"])
    lines = materialize(lines.withColumn("_valid", is_valid_line()), f"{work}/lines")
    kept, extremes = cleaning.drop_unmatched_extremes(lines)
    typed = materialize(cleaning.with_filled_customer(cleaning.parse_and_type(kept)), f"{work}/typed")
    _, repeated = cleaning.deduplicate(typed)
    marks = extremes.select("src_id", F.lit("extreme").alias("_removed"), F.lit(False).alias("_held"))
    marks = marks.unionByName(repeated.select("src_id", F.lit("duplicate").alias("_removed"), F.lit(False).alias("_held")))
    held = cleaning.quarantine_unmatched_keys(kept).select("src_id", F.lit(None).cast("string").alias("_removed"), F.lit(True).alias("_held"))
    marks = marks.unionByName(held).groupBy("src_id").agg(F.max("_removed").alias("_removed"), F.max("_held").alias("_held"))
    outcome = F.coalesce("_removed", F.when(F.col("_valid"), F.lit("clean")).otherwise(F.lit("invalid")))
    found = lines.select("src_id", "batch_id", "_valid").join(marks, "src_id", "left")
    return found.select("src_id", "batch_id", outcome.alias("outcome"), F.coalesce("_held", F.lit(False)).alias("quarantined"))
