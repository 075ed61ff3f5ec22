"""Customer segments and per-product demand forecasts.

Both are built from aggregates: segments cluster one row per customer, the
forecast works on units per product and weekday. Neither reads lines in
Python.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesprep.schema import SALE


def customer_segments(rfm: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster customers on recency, frequency and monetary value.

    Features are log-scaled (monetary floored at 0) and standardised, then
    grouped by k-means. Segments are numbered 0..k-1 by ascending mean
    monetary value, so segment numbers are stable across runs and
    ``k - 1`` is the most valuable group.
    """
    out_cols = ["CustomerID", "segment", "recency_days", "frequency", "monetary"]
    if rfm.limit(1).count() == 0:
        return rfm.select("CustomerID", F.lit(0).alias("segment"), "recency_days", "frequency", "monetary").limit(0)
    feats = rfm.select(
        "CustomerID",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"),
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="_cluster", k=k, seed=seed),
        ]
    ).fit(feats)
    clustered = model.transform(feats)
    order = clustered.groupBy("_cluster").agg(F.avg(F.col("monetary").cast("double")).alias("_mean"))
    ranked = order.select(
        "_cluster",
        (F.count(F.lit(1)).over(_rank_window()) - 1).cast("int").alias("segment"),
    )
    return clustered.join(F.broadcast(ranked), "_cluster").select(*out_cols)


def _rank_window():
    # k rows, one per cluster: a global window over them is trivially small
    return Window.orderBy("_mean", "_cluster").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def demand_forecast(labelled: DataFrame, horizon_days: int = 28, since: str = "2000-01-01") -> DataFrame:
    """Forecast daily units sold per product for the ``horizon_days`` after the data ends.

    The forecast for a future day is the product's mean units on the same
    weekday since its first sale, counting days without sales as 0. For a weekday that
    hasn't come round since, it is the mean over all days. Sales before ``since`` are left out: an empty
    invoice date reads as 1900. Every other product ever sold is listed. The last day is the latest
    invoice day of any line.
    """
    last = labelled.agg(F.max(F.to_date("InvoiceDate")).alias("_last"))
    sales = labelled.filter((F.col("TransactionType") == SALE) & F.col("StockCode").isNotNull()).withColumn(
        "_day", F.to_date("InvoiceDate")
    )
    units = sales.where(F.col("_day") >= since).groupBy("StockCode", F.dayofweek("_day").alias("_dow")).agg(
        F.sum("Quantity").alias("_units"), F.min("_day").alias("_first")
    )
    products = units.groupBy("StockCode").agg(F.min("_first").alias("_first"), F.sum("_units").alias("_all"))
    future = last.select(
        "_last", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon_days))).alias("day")
    ).withColumn("_dow", F.dayofweek("day"))
    grid = products.crossJoin(F.broadcast(future)).join(units.drop("_first"), ["StockCode", "_dow"], "left")
    days = F.date_diff("_last", "_first") + 1
    until_weekday = F.pmod(F.col("_dow") - F.dayofweek("_first"), F.lit(7))
    weekdays = F.floor((days - 1 - until_weekday) / 7) + 1  # how often the weekday has occurred
    forecast = F.when(weekdays > 0, F.coalesce("_units", F.lit(0)) / weekdays).otherwise(F.col("_all") / days)
    return grid.select("StockCode", "day", forecast.alias("forecast_units"))
