"""Jobs: each reads a folder of landed tables and answers one question.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet`` (see :mod:`salesprep.sources.tables`), and returns a lazy
DataFrame. Nothing is collected on the driver; the caller decides whether to
show, write or count the result.

Unless a job says otherwise, "lines" means each ``src_id`` once, and "typed
lines" means the valid lines after tolerant parsing (see
:mod:`salesprep.functions.parsing`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesprep.functions.labels import filled_customer
from salesprep.functions.parsing import trim_spaces
from salesprep.operators import (
    analytics,
    assignment,
    cleaning,
    graph,
    modeling,
    pricing,
    profiling,
    reports,
    returns,
    runs,
)
from salesprep.operators.audit import change_log
from salesprep.operators.cleaning import with_filled_customer
from salesprep.plans.stages import adjustment_totals, judged_lines, labelled_lines, sale_and_return_totals
from salesprep.schema import RAW_COLUMNS
from salesprep.session import materialize, new_work_folder
from salesprep.sources import logs, tables
from salesprep.sources.snapshots import typed_snapshot

# Fixed load time stamped by the read-only jobs, so their results are repeatable.
DEFAULT_RUN_TS = datetime(2025, 6, 1, 0, 0, 0)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.retail_lines(spark, folder)


def _typed(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Typed lines (each src_id once); with ``columns`` only those and src_id are ever shuffled."""
    return tables.typed_lines(_raw(spark, folder), columns=list(columns) or None)


def _typed_once(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The same for jobs that read them several times: written once and read back."""
    return typed_snapshot(spark, folder, *columns)


#: What matching returns to sales reads of a line.
MATCHED = ("InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID")


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the table ``name`` in a fresh run folder and return it read back."""
    return materialize(df, f"{new_work_folder(df.sparkSession, name)}/{name}")


# Profiling of the untouched lines


def raw_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of missing and unreadable values in the untouched lines."""
    return profiling.raw_quality_profile(_raw(spark, folder))


def invoices_without_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose every line lacks a customer, with their line counts."""
    return profiling.invoices_without_customer(_raw(spark, folder))


def missing_customer_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and lines without a customer per country, most missing first."""
    return profiling.missing_customer_by_country(_raw(spark, folder))


def quantity_price_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max, P95 and P99 of absolute quantity and of unit price."""
    return profiling.quantity_price_distribution(_raw(spark, folder))


def extreme_quantity_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every line at the smallest or largest signed quantity."""
    return profiling.extreme_quantity_rows(_raw(spark, folder))


def parse_validity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that parse against lines that do not."""
    return profiling.parse_validity_counts(_raw(spark, folder))


def raw_format_profile_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Text forms of quantity, date and price per landing feed."""
    return profiling.raw_format_profile_by_source(_raw(spark, folder), tables.landing_batches(spark, folder))


def customer_country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers recorded with more than one country."""
    return profiling.customer_country_conflicts(_raw(spark, folder))


def invoice_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose lines disagree on customer, country or time."""
    return profiling.invoice_consistency_check(_raw(spark, folder))


def description_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Products recorded under several descriptions."""
    return profiling.description_variants(_typed(spark, folder, "StockCode", "Description"))


def validate_landing_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed batch checked against the manifest."""
    return profiling.validate_landing_batches(_raw(spark, folder), tables.landing_batches(spark, folder))


# Cleaning steps


# Removed and changed lines go to the logs that all runs share, and the run's own part is returned. A repeated
# run that passes the ``run_id`` of the first attempt adds nothing.


def drop_unmatched_extremes(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Deleted-log rows of extreme negative lines without an exact opposite."""
    kept, deleted = cleaning.drop_unmatched_extremes(_raw(spark, folder).select(*RAW_COLUMNS))
    _written(kept, "remaining_lines")
    return logs.deleted_log(spark).append(deleted, run_id or logs.new_run_id(), "extremes").drop("kept_src_id")


def fill_unknown_customer(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Change-log rows of lines whose missing customer becomes UNKNOWN."""
    lines = tables.distinct_lines(_raw(spark, folder), RAW_COLUMNS)
    filled, changes = cleaning.fill_unknown_customer(lines, DEFAULT_RUN_TS)
    _written(filled, "filled_lines")
    return logs.change_log(spark).append(changes, run_id or logs.new_run_id(), "unknown customer")


def parse_and_type_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed valid lines stamped with the load time."""
    return _written(tables.typed_lines(_raw(spark, folder), load_ts=DEFAULT_RUN_TS), "typed_lines")


def quarantine_unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose trimmed invoice and product pair is on no valid line."""
    return _written(cleaning.quarantine_unmatched_keys(_raw(spark, folder)), "quarantine")


def quarantine_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly the lines that fail parsing, with the failing column."""
    return _written(profiling.quarantine_invalid_lines(_raw(spark, folder)), "quarantine")


def product_master(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent upper-cased description per product."""
    return cleaning.product_master(_typed(spark, folder, "StockCode", "Description"))


def impute_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions filled from the product master, trimmed and upper-cased."""
    typed = _typed_once(spark, folder, "StockCode", "Description")
    out = cleaning.impute_descriptions(typed, cleaning.product_master(typed))
    return out.select("src_id", "StockCode", "Description", "imputed")


def backfill_customer_from_invoice(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Lines whose missing customer is taken from another line of the invoice."""
    filled, changes = cleaning.backfill_customer_from_invoice(_typed_once(spark, folder), DEFAULT_RUN_TS)
    _written(filled, "filled_lines")
    changes = logs.change_log(spark).append(changes, run_id or logs.new_run_id(), "customer from invoice")
    return changes.select(
        "src_id",
        F.col("OldInvoiceNo").alias("InvoiceNo"),
        "OldCustomerID",
        "NewCustomerID",
    )


def repair_customers(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Lines whose customer number is repaired, with the repair: unified, taken from the invoice, or marked unknown."""
    lines, changes = cleaning.repair_customers(_typed_once(spark, folder), DEFAULT_RUN_TS)
    _written(lines, "repaired_lines")
    log, run_id, found = logs.change_log(spark), run_id or logs.new_run_id(), None
    for step, rows in changes.items():
        rows = log.append(rows, run_id, step).withColumn("step", F.lit(step))
        found = rows if found is None else found.unionByName(rows)
    return found.select("src_id", F.col("OldInvoiceNo").alias("InvoiceNo"), "OldCustomerID", "NewCustomerID", "step")


def deduplicate_lines(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Removed duplicates with the survivor of their group."""
    survivors, removed = cleaning.deduplicate(with_filled_customer(_typed_once(spark, folder)))
    _written(survivors, "surviving_lines")
    removed = logs.deleted_log(spark).append(removed, run_id or logs.new_run_id(), "duplicates")
    return removed.select("src_id", "kept_src_id", "Reason")


# Returns


def label_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Base label of every typed line."""
    out = returns.label_transactions(_typed(spark, folder, "InvoiceNo", "Quantity"))
    return out.select("src_id", "InvoiceNo", "Quantity", "TransactionType")


def match_returns_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest sale per return within two calendar days, and the judged type."""
    m = returns.match_returns(labelled_lines(_typed_once(spark, folder, *MATCHED)))
    return m.select("ReturnRow", "SaleRow", "NewType")


def match_returns_known_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return matching that leaves anonymous customers out."""
    m = returns.match_returns(labelled_lines(_typed_once(spark, folder, *MATCHED)), match_unknown=False)
    return m.select("ReturnRow", "SaleRow", "NewType")


def reclassify_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Final transaction type per typed line."""
    return judged_lines(_typed_once(spark, folder, *MATCHED)).select("src_id", "TransactionType")


def transaction_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per final transaction type."""
    return returns.type_counts(judged_lines(_typed_once(spark, folder, *MATCHED)))


def return_adjustment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid returns against stock adjustments, one row."""
    return returns.return_adjustment_totals(judged_lines(_typed_once(spark, folder, *MATCHED)))


def return_lag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Matched returns per day lag and judged type."""
    return returns.return_lag_distribution(returns.match_returns(labelled_lines(_typed_once(spark, folder, *MATCHED))))


# Outliers and prices


def quantity_p99_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """99th percentile of absolute quantity over typed lines."""
    return pricing.percentile_threshold(_typed(spark, folder, "Quantity"))


def cap_adjustment_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Stock adjustments capped at the 99th percentile of absolute quantity."""
    typed = _typed_once(spark, folder, *MATCHED)
    _, capped = pricing.cap_outliers(judged_lines(typed), pricing.percentile_threshold(typed))
    return capped


def repair_decimal_commas(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Lines whose price was written with a decimal comma, with both readings and by how much cleaning overstated them."""
    raw = _raw(spark, folder).withColumn("RawUnitPrice", F.col("UnitPrice"))
    typed = materialize(tables.typed_lines(raw, extra=["RawUnitPrice"]), new_work_folder(spark, "typed-lines"))
    lines, repairs = pricing.repair_decimal_commas(typed)
    _written(lines, "repaired_prices")
    old = typed.join(repairs.select("src_id", "NewUnitPrice"), "src_id")
    changes = change_log(old, {"UnitPrice": F.col("NewUnitPrice")}, DEFAULT_RUN_TS)
    logs.change_log(spark).append(changes, run_id or logs.new_run_id(), "decimal comma")
    return repairs


def zero_price_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-price lines per product, most with positive quantity first."""
    return pricing.zero_price_report(_typed(spark, folder, "StockCode", "Quantity", "UnitPrice"))


def median_price_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Median positive unit price per product."""
    return pricing.median_price(_typed(spark, folder, "StockCode", "UnitPrice"))


def impute_zero_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-price lines with their imputed or kept price and flag."""
    typed = _typed_once(spark, folder, *MATCHED)
    priced, changes = pricing.impute_zero_prices(returns.label_transactions(typed), pricing.group_median(typed))
    _written(priced, "priced_lines")
    return changes


def price_periods_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each positive sale price per product with the first and last day charged."""
    cols = ("InvoiceNo", "StockCode", "Quantity", "InvoiceDate", "UnitPrice")
    return pricing.price_periods(returns.label_transactions(_typed(spark, folder, *cols)))


# Reports


def net_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue and quantity per product, description and day."""
    out = reports.net_sales(sale_and_return_totals(_typed_once(spark, folder, *MATCHED, "Description")))
    out.createOrReplaceTempView("net_sales_daily")
    return out


def sales_returns_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, returns and net figures per product, description and day."""
    out = reports.sales_returns(sale_and_return_totals(_typed_once(spark, folder, *MATCHED, "Description")))
    out.createOrReplaceTempView("sales_returns_daily")
    return out


def top_return_days(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty product-days with the largest returned revenue."""
    return reports.top_returns(reports.sales_returns(sale_and_return_totals(_typed_once(spark, folder, *MATCHED, "Description"))))


def stock_adjustments_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Stock adjustment amount and quantity per product, description and day."""
    out = reports.stock_adjustments(adjustment_totals(_typed_once(spark, folder, *MATCHED, "Description")))
    out.createOrReplaceTempView("stock_adjustments_daily")
    return out


# Analytics


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per known customer."""
    return analytics.customer_rfm(labelled_lines(_typed_once(spark, folder, "InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID")))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of first-purchase monthly cohorts."""
    return analytics.monthly_cohort_retention(returns.label_transactions(_typed_once(spark, folder, "InvoiceNo", "Quantity", "InvoiceDate", "CustomerID")))


def basket_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together on at least five invoices."""
    labelled = returns.label_transactions(_typed(spark, folder, "InvoiceNo", "StockCode", "Quantity"))
    return analytics.basket_product_pairs(labelled, work_folder=new_work_folder(spark, "baskets"))


def country_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sale value and lines per country and month with subtotals and a total."""
    cols = ("InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "Country")
    return analytics.country_month_rollup(returns.label_transactions(_typed(spark, folder, *cols)))


def top_products_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-selling products by units in each month."""
    cols = ("InvoiceNo", "StockCode", "Quantity", "InvoiceDate")
    return analytics.top_products_per_month(returns.label_transactions(_typed(spark, folder, *cols)))


def monthly_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and returns value, invoices and customers per country."""
    cols = ("InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")
    return analytics.monthly_sales_by_country(returns.label_transactions(_typed(spark, folder, *cols)))


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per invoice with its lines, units, value, customer and time."""
    typed = _typed(spark, folder, "InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID")
    return analytics.invoice_totals(typed.withColumn("CustomerID", filled_customer("CustomerID")))


def daily_revenue_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue with its trailing seven-day total and average."""
    return analytics.daily_revenue_rolling(_typed_once(spark, folder, "Quantity", "InvoiceDate", "UnitPrice"))


def product_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold and returned per product and their ratio."""
    return analytics.product_return_rate(labelled_lines(_typed(spark, folder, "InvoiceNo", "StockCode", "Quantity", "CustomerID")))


def customer_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of value returned per known customer."""
    cols = ("InvoiceNo", "Quantity", "UnitPrice", "CustomerID")
    return analytics.customer_return_rate(labelled_lines(_typed(spark, folder, *cols)))



def one_to_one_return_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Returns assigned to sales so that no sale absorbs more units than it sold."""
    return assignment.one_to_one_assignment(labelled_lines(_typed_once(spark, folder, *MATCHED)))


def feed_mix_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each known customer's lines per landing feed and month."""
    typed = tables.typed_lines(_raw(spark, folder), extra=["batch_id"], columns=["CustomerID", "InvoiceDate", "batch_id"])
    return analytics.feed_mix(typed, tables.landing_batches(spark, folder))


def customer_invoice_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of customer numbers linked through shared invoices."""
    raw = _raw(spark, folder)
    edges = (
        raw.select(
            F.nullif(trim_spaces("CustomerID"), F.lit("")).alias("CustomerID"),
            F.nullif(trim_spaces("InvoiceNo"), F.lit("")).alias("InvoiceNo"),
        )
        .filter(F.col("CustomerID").isNotNull() & F.col("InvoiceNo").isNotNull())
        .distinct()
    )
    return graph.customer_invoice_components(edges)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Known customers clustered into value segments from recency, frequency and monetary value."""
    return modeling.customer_segments(analytics.customer_rfm(labelled_lines(_typed_once(spark, folder, "InvoiceNo", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID"))))


def demand_forecast_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units per product for the four weeks after the data ends."""
    return modeling.demand_forecast(returns.label_transactions(_typed_once(spark, folder, "InvoiceNo", "StockCode", "Quantity", "InvoiceDate")))


def quality_run_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning runs whose after-cleaning metrics jump away from recent runs."""
    return runs.quality_run_anomalies(tables.quality_runs(spark, folder))


def content_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, lines whose exact content already landed earlier under another src_id."""
    return profiling.content_redeliveries(_raw(spark, folder), tables.landing_batches(spark, folder))
