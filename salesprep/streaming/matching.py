"""Matching of returns to sales as lines land, from keyed state alone.

State is kept per product, price, customer and period of 30 days: the sale that
can win on each day, and the returns seen. So a busy key is spread over many
tasks, and no micro-batch reads earlier lines from files. A sale near the edge
of a period goes to both periods that its band reaches.

A match is only ever revised to a nearer sale, or an equally near one with a
smaller id. All revisions are appended, and the best one of a return is its
current match, in whatever order lines land and however often.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from salesprep.functions.labels import filled_customer
from salesprep.functions.parsing import is_valid_line, typed_projection
from salesprep.operators.returns import MATCH_KEYS, label_transactions
from salesprep.schema import RETURN, SALE, STOCK_ADJUSTMENT
from salesprep.streaming.common import landing_stream, run_available, use_rocksdb_state

MATCHES = "ReturnRow long, SaleRow long, NewType string, lag_days int"
PERIOD_DAYS = 30


class NearestSale(StatefulProcessor):
    """Yields the match of every new return, and of earlier ones that a new sale is nearer to."""

    def __init__(self, tolerance_days: int):
        self._tolerance = tolerance_days

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._sales = handle.getValueState("sales", "days array<int>, ids array<long>, quantities array<int>")
        self._returns = handle.getListState("returns", "id long, day int, quantity int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        kept = self._sales.get()
        sales = {day: (sale, quantity) for day, sale, quantity in zip(*kept, strict=True)} if kept else {}
        new_days, arrived = set(), []
        for row in rows:
            if not row.is_sale:
                arrived.append((row.src_id, row.day, row.quantity))
            elif row.day not in sales or row.src_id < sales[row.day][0]:
                sales[row.day] = (row.src_id, row.quantity)
                new_days.add(row.day)
        if new_days:
            for earlier in self._returns.get():
                yield from self._match(*earlier, sales, new_days)
            days = sorted(sales)
            self._sales.update((days, [sales[d][0] for d in days], [sales[d][1] for d in days]))
        for one in arrived:
            yield from self._match(*one, sales, sales)
        if arrived:
            self._returns.appendList(arrived)

    def _match(self, line: int, day: int, quantity: int, sales: dict, days) -> Iterator[Row]:
        """The return's match, if the winning sale is on one of ``days``."""
        near = [(abs(d - day), sales[d][0], d) for d in range(day - self._tolerance, day + self._tolerance + 1) if d in sales]
        if near and (best := min(near))[2] in days:
            _, sale, sold = best
            kind = RETURN if abs(quantity) <= sales[sold][1] else STOCK_ADJUSTMENT
            yield Row(ReturnRow=line, SaleRow=sale, NewType=kind, lag_days=day - sold)

    def close(self) -> None:
        pass


def labelled_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """Landed lines as a stream of typed lines with the filled customer and a label."""
    typed = landing_stream(spark, folder, file_glob).filter(is_valid_line()).select(*typed_projection())
    return label_transactions(typed.withColumn("CustomerID", filled_customer("CustomerID")))


def _period(day: Column) -> Column:
    return F.floor(day / PERIOD_DAYS).cast("int")


def start_return_matching(lines: DataFrame, out: str, checkpoint: str, tolerance_days: int = 2) -> None:
    """Append the matches that newly landed lines make or revise to the Parquet table at ``out``.

    ``lines`` is a stream of typed lines with the filled customer and
    ``TransactionType``. Lines without a product or price match nothing.
    """
    use_rocksdb_state(lines.sparkSession)
    day, is_sale = F.unix_date(F.to_date("InvoiceDate")), F.col("TransactionType") == SALE
    reached = F.array_distinct(F.array(_period(day - tolerance_days), _period(day + tolerance_days)))
    revisions = (
        lines.dropna(subset=MATCH_KEYS)
        .select(
            *MATCH_KEYS,
            F.explode(F.when(is_sale, reached).otherwise(F.array(_period(day)))).alias("period"),
            "src_id",
            day.alias("day"),
            F.col("Quantity").alias("quantity"),
            is_sale.alias("is_sale"),
        )
        .groupBy(*MATCH_KEYS, "period")
        .transformWithState(NearestSale(tolerance_days), MATCHES, "Append", "None")
    )
    run_available(revisions.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint))


def current_matches(spark: SparkSession, out: str) -> DataFrame:
    """``ReturnRow, SaleRow, NewType, lag_days``: the newest match of every return."""
    best = F.min(F.struct(F.abs("lag_days"), "SaleRow", "NewType", "lag_days")).alias("best")
    found = spark.read.schema(MATCHES).parquet(out).groupBy("ReturnRow").agg(best)
    return found.select("ReturnRow", "best.SaleRow", "best.NewType", "best.lag_days")
