"""Business analytics over typed lines: customers, baskets, months and trends.

Every figure is a grouped aggregate with a map-side combine; windows only
run over already-aggregated rows (per month, per product), never over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesprep.functions.labels import credit_invoice, line_amount, unified_customer
from salesprep.schema import RETURN, SALE, UNKNOWN_CUSTOMER
from salesprep.session import materialize

MONEY = "decimal(38,4)"


def _value():
    return line_amount()


def customer_rfm(labelled: DataFrame, unknown: str = UNKNOWN_CUSTOMER) -> DataFrame:
    """Recency, frequency and monetary value per known customer with a sale.

    The reference day is the day after the latest day among all lines given.
    Recency counts days from the customer's latest sale to it; frequency is
    the distinct invoices among its sales; monetary sums sales and returns,
    returns keeping their sign.
    """
    ref = labelled.agg(F.date_add(F.max(F.to_date("InvoiceDate")), 1).alias("_ref"))
    is_sale = F.col("TransactionType") == SALE
    per = (
        labelled.filter(F.col("CustomerID") != unknown)
        .groupBy("CustomerID")
        .agg(
            F.max(F.when(is_sale, F.to_date("InvoiceDate"))).alias("_last"),
            F.count_distinct(F.when(is_sale, F.col("InvoiceNo"))).alias("frequency"),
            F.sum(F.when(F.col("TransactionType").isin(SALE, RETURN), _value())).cast(MONEY).alias("monetary"),
            F.count_if(is_sale).alias("_sales"),
        )
        .filter(F.col("_sales") > 0)
    )
    return per.crossJoin(F.broadcast(ref)).select(
        "CustomerID",
        F.datediff("_ref", "_last").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def monthly_cohort_retention(labelled: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers buying again in later months.

    Uses sale lines with a customer. Activity is reduced to distinct
    (customer, month) pairs before anything else.
    """
    active = (
        labelled.filter((F.col("TransactionType") == SALE) & F.col("CustomerID").isNotNull())
        .select("CustomerID", F.trunc(F.to_date("InvoiceDate"), "month").alias("month"))
        .distinct()
    )
    first = active.groupBy("CustomerID").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = active.join(first, "CustomerID")
    per = joined.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    return per.join(sizes, "cohort").select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "active",
        "cohort_size",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def basket_product_pairs(
    labelled: DataFrame, min_together: int = 5, work_folder: str | None = None, part_size: int = 1000
) -> DataFrame:
    """Product pairs bought on the same invoice in at least ``min_together`` baskets.

    A basket is the distinct products of one sale invoice. A pair can only
    reach the threshold if both products do, so baskets are first pruned to
    products present in at least ``min_together`` baskets (the a-priori
    rule); pairs are then formed per invoice from the pruned baskets. The
    first products of an invoice's pairs are dealt into parts of about
    ``part_size``, so the pairs of a very large invoice are formed in many
    tasks. With ``work_folder`` the baskets, read several times, are written
    there once.
    """
    baskets = (
        labelled.filter(
            (F.col("TransactionType") == SALE) & F.col("InvoiceNo").isNotNull() & F.col("StockCode").isNotNull()
        )
        .select("InvoiceNo", "StockCode")
        .distinct()
    )
    if work_folder is not None:
        baskets = materialize(baskets, f"{work_folder}/baskets")
    n = baskets.agg(F.count_distinct("InvoiceNo").alias("_N"))
    support = baskets.groupBy("StockCode").agg(F.count(F.lit(1)).alias("_b"))
    frequent = support.filter(F.col("_b") >= min_together)
    pruned = baskets.join(frequent.select("StockCode"), "StockCode", "left_semi")
    sizes = pruned.groupBy("InvoiceNo").agg(F.ceil(F.count(F.lit(1)) / part_size).alias("_parts"))
    dealt = pruned.join(sizes, "InvoiceNo")
    part = F.pmod(F.xxhash64("StockCode"), F.col("_parts"))
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1))
    a = dealt.select(F.col("InvoiceNo").alias("_ia"), part.alias("_pa"), F.col("StockCode").alias("product_a"))
    b = dealt.select(F.col("InvoiceNo").alias("_ib"), every_part.alias("_pb"), F.col("StockCode").alias("product_b"))
    pairs = (
        a.join(b, (a["_ia"] == b["_ib"]) & (a["_pa"] == b["_pb"]) & (a["product_a"] < b["product_b"]))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .filter(F.col("together") >= min_together)
    )
    sa = frequent.select(F.col("StockCode").alias("product_a"), F.col("_b").alias("baskets_a"))
    sb = frequent.select(F.col("StockCode").alias("product_b"), F.col("_b").alias("baskets_b"))
    return (
        pairs.join(sa, "product_a")
        .join(sb, "product_b")
        .crossJoin(F.broadcast(n))
        .select(
            "product_a",
            "product_b",
            "together",
            "baskets_a",
            "baskets_b",
            (F.col("together") / F.col("_N")).cast("double").alias("support"),
            (F.col("together") * F.col("_N") / (F.col("baskets_a") * F.col("baskets_b")))
            .cast("double")
            .alias("lift"),
        )
    )


def country_month_rollup(labelled: DataFrame) -> DataFrame:
    """Sale value and lines per country and month, per country, and in total.

    Lines are aggregated once at the finest level; the country and total
    rows are rolled up from those few rows, so the lines are read once.
    """
    sales = labelled.filter(F.col("TransactionType") == SALE)
    fine = sales.groupBy(
        "Country", F.year("InvoiceDate").alias("InvoiceYear"), F.month("InvoiceDate").alias("InvoiceMonth")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(_value()).cast(MONEY).alias("sale_value"))
    levels = fine.groupingSets(
        [["Country", "InvoiceYear", "InvoiceMonth"], ["Country"], []],
        "Country",
        "InvoiceYear",
        "InvoiceMonth",
    ).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("sale_value").cast(MONEY).alias("sale_value"),
        F.grouping_id().alias("_gid"),
    )
    return levels.select(
        F.when(F.col("_gid") == 0, "country_month").when(F.col("_gid") == 3, "country").otherwise("total").alias(
            "level"
        ),
        "Country",
        "InvoiceYear",
        "InvoiceMonth",
        "lines",
        "sale_value",
    )


def top_products_per_month(labelled: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by units in each month, ties by StockCode."""
    units = (
        labelled.filter((F.col("TransactionType") == SALE) & F.col("StockCode").isNotNull())
        .groupBy(
            F.year("InvoiceDate").alias("InvoiceYear"), F.month("InvoiceDate").alias("InvoiceMonth"), "StockCode"
        )
        .agg(F.sum("Quantity").cast("bigint").alias("units"))
    )
    w = Window.partitionBy("InvoiceYear", "InvoiceMonth").orderBy(F.desc("units"), F.asc("StockCode"))
    return (
        units.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("InvoiceYear", "InvoiceMonth", "rank", "StockCode", "units")
    )


def monthly_sales_by_country(labelled: DataFrame) -> DataFrame:
    """Sales and returns value, invoices and customers per country and month."""
    is_sale = F.col("TransactionType") == SALE
    zero = F.lit(0).cast(MONEY)
    return labelled.groupBy(
        "Country", F.year("InvoiceDate").alias("InvoiceYear"), F.month("InvoiceDate").alias("InvoiceMonth")
    ).agg(
        F.sum(F.when(is_sale, _value()).otherwise(zero)).cast(MONEY).alias("sale_value"),
        F.sum(F.when(~is_sale, _value()).otherwise(zero)).cast(MONEY).alias("return_value"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def invoice_totals(filled: DataFrame) -> DataFrame:
    """One row per invoice: lines, units, value, customer, first and last time."""
    return (
        filled.filter(F.col("InvoiceNo").isNotNull())
        .groupBy("InvoiceNo")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("Quantity").cast("bigint").alias("units"),
            F.sum(_value()).cast(MONEY).alias("value"),
            F.max("CustomerID").alias("CustomerID"),
            F.min("InvoiceDate").alias("first_time"),
            F.max("InvoiceDate").alias("last_time"),
        )
        .withColumn("is_return", F.coalesce(credit_invoice("InvoiceNo"), F.lit(False)))
    )


def daily_revenue_rolling(typed: DataFrame, since: str = "2000-01-01", days: int = 7) -> DataFrame:
    """Daily revenue with its trailing ``days``-day total and average.

    Every calendar day between the first and last day appears, 0 when empty.
    The trailing sums come from an equi-join of each day with the next
    ``days - 1`` days' keys (a bounded fan-out per day), not from an
    unpartitioned window.
    """
    daily = (
        typed.filter(F.to_date("InvoiceDate") >= F.lit(since).cast("date"))
        .groupBy(F.to_date("InvoiceDate").alias("day"))
        .agg(F.sum(_value()).cast(MONEY).alias("_rev"))
    )
    bounds = daily.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    calendar = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("day"), "_hi")
    full = calendar.join(daily, "day", "left").select(
        "day", "_hi", F.coalesce("_rev", F.lit(0).cast(MONEY)).alias("revenue")
    )
    spread = (
        full.select("day", "_hi", "revenue", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"))
        .withColumn("_target", F.date_add("day", F.col("_k")))
        .filter(F.col("_target") <= F.col("_hi"))
    )
    trailing = spread.groupBy("_target").agg(
        F.sum("revenue").cast(MONEY).alias("revenue_7d"), F.count(F.lit(1)).alias("_k")
    )
    return full.join(trailing, full["day"] == trailing["_target"]).select(
        "day",
        "revenue",
        "revenue_7d",
        (F.col("revenue_7d").cast("double") / F.col("_k")).alias("avg_7d"),
    )


def product_return_rate(labelled: DataFrame) -> DataFrame:
    """Units sold, units returned and their ratio per product."""
    is_sale = F.col("TransactionType") == SALE
    return (
        labelled.filter(F.col("StockCode").isNotNull() & F.col("TransactionType").isin(SALE, RETURN))
        .groupBy("StockCode")
        .agg(
            F.sum(F.when(is_sale, F.col("Quantity")).otherwise(0)).cast("bigint").alias("sold_qty"),
            F.sum(F.when(~is_sale, F.abs(F.col("Quantity").cast("bigint"))).otherwise(0))
            .cast("bigint")
            .alias("returned_qty"),
        )
        .withColumn(
            "return_rate",
            F.when(F.col("sold_qty") != 0, F.col("returned_qty") / F.col("sold_qty")).cast("double"),
        )
    )


def customer_return_rate(labelled: DataFrame, unknown: str = UNKNOWN_CUSTOMER) -> DataFrame:
    """Per known customer: sale and return lines and value, and the share returned."""
    is_sale = F.col("TransactionType") == SALE
    is_ret = F.col("TransactionType") == RETURN
    zero = F.lit(0).cast(MONEY)
    per = (
        labelled.filter(F.col("CustomerID") != unknown)
        .groupBy("CustomerID")
        .agg(
            F.count_if(is_sale).alias("sale_lines"),
            F.count_if(is_ret).alias("return_lines"),
            F.sum(F.when(is_sale, _value()).otherwise(zero)).cast(MONEY).alias("sale_value"),
            F.sum(F.when(is_ret, F.abs(_value())).otherwise(zero)).cast(MONEY).alias("return_value"),
        )
    )
    return per.withColumn(
        "return_share",
        F.when(F.col("sale_value") != 0, F.col("return_value").cast("double") / F.col("sale_value").cast("double")),
    )


def feed_mix(typed: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines per known customer, month and landing feed, and their share of the customer's lines in that month.

    ``typed`` has ``CustomerID``, ``InvoiceDate`` and ``batch_id``. Batches that the manifest lacks have a NULL feed. Lines are
    counted per batch first, so only counts meet the manifest.
    """
    known = typed.withColumn("CustomerID", unified_customer()).where(F.col("CustomerID") != UNKNOWN_CUSTOMER)
    month = [F.year("InvoiceDate").alias("InvoiceYear"), F.month("InvoiceDate").alias("InvoiceMonth")]
    counts = known.groupBy("CustomerID", *month, "batch_id").agg(F.count(F.lit(1)).alias("lines"))
    keys = ["CustomerID", "InvoiceYear", "InvoiceMonth"]
    mix = counts.join(batches.select("batch_id", "source"), "batch_id", "left").groupBy(*keys, "source")
    mix = mix.agg(F.sum("lines").alias("lines"))
    return mix.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy(*keys)))
