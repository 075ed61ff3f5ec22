"""Quantity caps, zero prices and per-product prices.

Percentiles and medians are exact. Values are counted first (one row per
distinct value, combined map-side), and the percentile then runs over those
counts, so neither a global percentile nor a very common product ever holds
its lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesprep.functions.parsing import parse_unit_price, trim_spaces
from salesprep.schema import PRICE_TYPE, SALE, STOCK_ADJUSTMENT


def percentile_threshold(df: DataFrame, p: float = 0.99, col: str = "Quantity") -> DataFrame:
    """One row, ``P99AbsQty``: the continuous percentile of ``abs(col)``.

    Interpolates linearly at ``p * (n - 1)``; NULL on empty input.
    """
    counts = (
        df.select(F.abs(F.col(col).cast("bigint")).alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy("_v")
        .count()
    )
    return percentile_of_counts(counts, p)


def percentile_of_counts(counts: DataFrame, p: float = 0.99) -> DataFrame:
    """The same from the values (``_v``) and how often each occurs (``count``)."""
    return counts.agg(
        F.percentile(F.col("_v").cast("double"), F.lit(p), F.col("count")).alias("P99AbsQty")
    )


def cap_outliers(df: DataFrame, threshold: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cap stock adjustments whose absolute quantity exceeds the threshold.

    The new quantity is ``sign(q) * trunc(T)``; sales and returns are never
    capped. ``threshold`` is the one-row frame of :func:`percentile_threshold`
    and is broadcast. Returns ``(lines, capped)`` where ``capped`` holds
    ``src_id, OldQuantity, NewQuantity``.
    """
    t = F.broadcast(threshold.select(F.col("P99AbsQty").alias("_t")))
    j = df.crossJoin(t)
    hit = (
        (F.col("TransactionType") == STOCK_ADJUSTMENT)
        & F.col("_t").isNotNull()
        & (F.abs(F.col("Quantity").cast("bigint")) > F.col("_t"))
    )
    new_q = F.signum(F.col("Quantity")).cast("int") * F.col("_t").cast("int")
    j = j.withColumn("_hit", F.coalesce(hit, F.lit(False)))
    capped = j.filter("_hit").select(
        "src_id", F.col("Quantity").alias("OldQuantity"), new_q.alias("NewQuantity")
    )
    lines = j.withColumn("Quantity", F.when(F.col("_hit"), new_q).otherwise(F.col("Quantity"))).drop(
        "_t", "_hit"
    )
    return lines, capped


def flag_zero_price(df: DataFrame, default=None) -> DataFrame:
    """``Flag_ZeroPrice``: 1 where the price is 0, else ``default`` (NULL unless given)."""
    other = F.lit(default).cast("tinyint")
    return df.withColumn(
        "Flag_ZeroPrice", F.when(F.col("UnitPrice") == 0, F.lit(1).cast("tinyint")).otherwise(other)
    )


def zero_price_report(df: DataFrame) -> DataFrame:
    """Zero-price lines per product and how many have positive quantity, most first."""
    return (
        df.filter(F.col("UnitPrice") == 0)
        .groupBy("StockCode")
        .agg(
            F.count(F.lit(1)).alias("ZeroCount"),
            F.count_if(F.col("Quantity") > 0).alias("ZeroSalesCount"),
        )
        .orderBy(F.desc("ZeroSalesCount"))
    )


def _covers(pos):
    """The value row whose run of equal values includes 0-based position ``pos``."""
    return (F.col("_before") <= pos) & (pos < F.col("_before") + F.col("_c"))


def group_median(df: DataFrame, key: str = "StockCode", col: str = "UnitPrice") -> DataFrame:
    """Exact continuous median of positive ``col`` per ``key``: ``key, MedianDecimal``.

    Each line counts once whatever its quantity; a NULL key is one group.
    Lines are reduced to (key, value, count) first; the running counts that
    locate the middle values are taken over those few rows per key. The
    median of two middle decimals is their exact mean.
    """
    return median_of_counts(df.filter(F.col(col) > 0).groupBy(key, col).agg(F.count(F.lit(1)).alias("_c")), key, col)


def median_of_counts(counts: DataFrame, key: str = "StockCode", col: str = "UnitPrice") -> DataFrame:
    """The same from the positive values per ``key`` and how often each occurs (``_c``)."""
    w = Window.partitionBy(key).orderBy(col)
    ranked = counts.select(
        key,
        col,
        (F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_c")).alias(
            "_before"
        ),
        F.sum("_c").over(Window.partitionBy(key)).alias("_n"),
        "_c",
    )
    # 0-based positions of the lower and upper middle value
    lo_pos = F.floor((F.col("_n") - 1) / 2)
    hi_pos = F.ceil((F.col("_n") - 1) / 2)
    mids = ranked.select(
        key,
        F.when(_covers(lo_pos), F.col(col)).alias("_lo"),
        F.when(_covers(hi_pos), F.col(col)).alias("_hi"),
    )
    return mids.groupBy(key).agg(
        ((F.max("_lo") + F.max("_hi")) / 2).alias("MedianDecimal")
    )


def median_price(df: DataFrame, key: str = "StockCode", col: str = "UnitPrice") -> DataFrame:
    """``StockCode, MedianPrice`` (double): median positive price per product."""
    return group_median(df, key, col).select(key, F.col("MedianDecimal").cast("double").alias("MedianPrice"))


def impute_zero_prices(df: DataFrame, medians: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give zero-price sale lines with positive quantity their product's median.

    ``medians`` comes from :func:`group_median`. Imputed lines get the median
    rounded half up to four places and ``Flag_ZeroPrice = 2``; every other
    zero-price line keeps 0 with flag 1; other lines keep a NULL flag.
    Only zero-price lines meet the medians. Returns ``(lines, changes)``
    where ``changes`` holds ``src_id, OldUnitPrice, UnitPrice,
    Flag_ZeroPrice`` for every zero-price line.
    """
    zero = df.filter(F.col("UnitPrice") == 0)
    other = df.filter(~(F.coalesce(F.col("UnitPrice") == 0, F.lit(False)))).withColumn(
        "Flag_ZeroPrice", F.lit(None).cast("tinyint")
    )
    m = medians.select(F.col("StockCode").alias("_mk"), F.col("MedianDecimal").alias("_med"))
    j = zero.join(m, zero["StockCode"] == m["_mk"], "left")
    take = (
        (F.col("TransactionType") == SALE) & (F.col("Quantity") > 0) & F.col("_med").isNotNull()
    )
    j = j.withColumn("_take", F.coalesce(take, F.lit(False)))
    j = j.withColumn("_old", F.col("UnitPrice")).withColumn(
        "UnitPrice", F.when(F.col("_take"), F.col("_med").cast(PRICE_TYPE)).otherwise(F.col("UnitPrice"))
    ).withColumn(
        "Flag_ZeroPrice", F.when(F.col("_take"), F.lit(2)).otherwise(F.lit(1)).cast("tinyint")
    )
    changes = j.select(
        "src_id", F.col("_old").alias("OldUnitPrice"), "UnitPrice", "Flag_ZeroPrice"
    )
    lines = other.unionByName(j.drop("_mk", "_med", "_take", "_old"))
    return lines, changes


def price_periods(df: DataFrame) -> DataFrame:
    """Each positive sale price per product with first and last day, lines and units."""
    return (
        df.filter(
            (F.col("TransactionType") == SALE) & F.col("StockCode").isNotNull() & (F.col("UnitPrice") > 0)
        )
        .groupBy("StockCode", "UnitPrice")
        .agg(
            F.min(F.to_date("InvoiceDate")).alias("first_day"),
            F.max(F.to_date("InvoiceDate")).alias("last_day"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("Quantity").cast("bigint").alias("units"),
        )
    )


def repair_decimal_commas(typed: DataFrame, raw_price: str = "RawUnitPrice") -> tuple[DataFrame, DataFrame]:
    """Read prices that end in a comma and one or two digits as decimals; return ``(lines, repairs)``.

    Typing drops every comma, so ``2,55`` became 255. A thousands comma has three digits after it. ``typed`` also holds the
    price text as delivered. ``repairs`` has the old and new price of each such line and by how much it was overstated.
    """
    text = trim_spaces(raw_price)
    decimal_comma = F.coalesce(text.rlike(r"^[^.]*,[0-9]{1,2}\z"), F.lit(False))
    repaired = parse_unit_price(F.regexp_replace(text, r",([0-9]{1,2})\z", ".$1"))
    lines = typed.withColumn("_new", F.when(decimal_comma, repaired))
    overstated = F.col("Quantity").cast("decimal(10,0)") * (F.col("UnitPrice") - F.col("_new"))
    repairs = lines.where("_new is not null").select(
        "src_id",
        "StockCode",
        raw_price,
        F.col("UnitPrice").alias("OldUnitPrice"),
        F.col("_new").alias("NewUnitPrice"),
        overstated.cast("decimal(38,4)").alias("Overstated"),
    )
    return lines.withColumn("UnitPrice", F.coalesce("_new", "UnitPrice")).drop("_new", raw_price), repairs
