"""One-to-one assignment of returns to sales with capacity.

Each sale can absorb at most its own quantity of returned units. Returns are
taken in order of invoice time, then ``src_id``; each takes, among candidate
sales (same product, price and customer, within two calendar days) whose
remaining capacity covers its absolute quantity, the nearest in days, ties
to the smallest ``src_id``, and uses up that much capacity. Unassigned
returns become stock adjustments.

The rule is sequential within a key, but a return asks for sales of another day only if
those of its own day can't take it. So every day of a key is worked out
by itself, in rounds:

1. Each day's returns take sales of their day in order.
2. Returns left over ask the days around theirs. Each day answers with the sale that it could give at that
   moment, and sets aside what such returns chose in the round before.
3. Days are worked out again while a return that asks them changes its choice.

When no choice changes, every return has what the sequential rule gives it: if one had not, the
earliest such return would have seen all days as they should be. After the first round only days
with changed choices take part. A busy key is spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.schema import RETURN, SALE, STOCK_ADJUSTMENT
from salesprep.session import materialize, new_work_folder

KEYS = ["StockCode", "UnitPrice", "CustomerID"]
DAY = [*KEYS, "day"]
BLOCK = 1024


class OpenSales:
    """A day's sales in order of id, with the capacity they have left."""

    def __init__(self, ids: list[int], capacity: list[int]):
        self.ids, self.left = np.array(ids, np.int64), np.array(capacity, np.int64)
        self.most = np.array([self.left[at : at + BLOCK].max() for at in range(0, len(ids), BLOCK)], np.int64)

    def first(self, need: int) -> int | None:
        """Place of the first sale that can take ``need`` units."""
        blocks = np.flatnonzero(self.most >= need)
        if not len(blocks):
            return None
        start = int(blocks[0]) * BLOCK
        return start + int(np.argmax(self.left[start : start + BLOCK] >= need))

    def take(self, place: int, need: int) -> None:
        self.left[place] -= need
        start = place // BLOCK * BLOCK
        self.most[place // BLOCK] = self.left[start : start + BLOCK].max()

    def set_aside(self, sale: int, need: int) -> None:
        """Takes the units from one certain sale, if it is of this day and has them."""
        place = int(np.searchsorted(self.ids, sale))
        if place < len(self.ids) and self.ids[place] == sale and self.left[place] >= need:
            self.take(place, need)


def _answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each day of a key gives every return that asks it; a day's sales come first, then the returns in order."""
    day, ids, capacity, sales = None, [], [], None
    for rows in batches:
        found = []
        for row in rows.itertuples(index=False):
            if (row.StockCode, row.UnitPrice, row.CustomerID, row.day) != day:
                day, ids, capacity, sales = (row.StockCode, row.UnitPrice, row.CustomerID, row.day), [], [], None
            if row.offset == SALE_ROW:
                ids.append(row.src_id)
                capacity.append(row.units)
                continue
            sales = sales or OpenSales(ids, capacity)
            place = sales.first(row.units)
            found.append((*day, row.src_id, row.offset, None if place is None else int(sales.ids[place])))
            if row.offset == 0 and place is not None:
                sales.take(place, row.units)
            elif row.offset != 0 and row.chosen is not None:
                sales.set_aside(int(row.chosen), row.units)
        answers = pd.DataFrame([row[:-1] for row in found], columns=[*DAY, "src_id", "offset"])
        yield answers.assign(sale=pd.array([row[-1] for row in found], "Int64"))


#: Marks a sale among the rows of a day; returns have the days between theirs and the one they ask.
SALE_ROW = -1000


def one_to_one_assignment(labelled: DataFrame, tolerance_days: int = 2) -> DataFrame:
    """``ReturnRow, SaleRow, TransactionType`` for every return line."""
    folder = new_work_folder(labelled.sparkSession, "assignment")
    every = F.abs(F.col("Quantity").cast("long")).alias("units")
    base = labelled.select("src_id", *KEYS, F.to_date("InvoiceDate").alias("day"), F.col("InvoiceDate").alias("time"), every, "TransactionType")
    keyed = F.col("StockCode").isNotNull() & F.col("UnitPrice").isNotNull() & F.col("CustomerID").isNotNull()
    returns = materialize(base.where(F.col("TransactionType") == RETURN).drop("TransactionType"), f"{folder}/returns")
    around = F.explode(F.sequence(F.lit(-tolerance_days), F.lit(tolerance_days))).alias("offset")

    def asked(rows: DataFrame) -> DataFrame:
        """Each return once per day within reach."""
        return rows.select("*", around).withColumn("day", F.date_add("day", F.col("offset")))

    reach = asked(returns.where(keyed).select(*DAY).distinct()).select(*DAY).distinct()
    sales = base.where((F.col("TransactionType") == SALE) & keyed).join(reach, DAY, "left_semi")
    sales = sales.select(*DAY, F.lit(None).cast("timestamp_ntz").alias("time"), "src_id", "units", F.lit(SALE_ROW).alias("offset"), F.lit(None).cast("string").alias("chosen"))
    sales = materialize(sales, f"{folder}/sales")

    home = returns.where(keyed).select(*DAY, "time", "src_id", "units", F.lit(0).alias("offset"), F.lit(None).cast("string").alias("chosen"))
    types = f"StockCode string, UnitPrice {labelled.schema['UnitPrice'].dataType.simpleString()}, CustomerID string, day date, src_id long, offset int, sale long"
    answers, choices, days, number = None, None, home.select(*DAY).distinct(), 0
    while True:
        asking = home
        if choices is not None:
            left_over = choices.where("asks").select("src_id", F.col("sale").cast("string").alias("chosen"))  # pandas would round ids next to nulls
            others = asked(home.drop("offset", "chosen").join(left_over, "src_id")).where("offset != 0")
            asking = home.unionByName(others)
        rows = asking.unionByName(sales).join(days, DAY, "left_semi")
        rows = rows.repartition(*DAY).sortWithinPartitions(*DAY, F.col("offset") != SALE_ROW, "time", "src_id")
        given = rows.mapInPandas(_answers, types)
        if answers is not None:
            given = given.unionByName(answers.join(days, DAY, "left_anti"))
        answers = materialize(given, f"{folder}/answers-{number}")
        nearest = F.min(F.when(F.col("sale").isNotNull(), F.struct(F.abs("offset").alias("distance"), "sale")))
        chosen = answers.groupBy("src_id").agg(nearest["sale"].alias("sale"), F.max(F.expr("offset = 0 and sale is null")).alias("asks"))
        before, choices = choices, materialize(chosen, f"{folder}/choices-{number}")
        changed = choices.where("asks").select("src_id", "sale")
        if before is not None:
            earlier = before.where("asks").select("src_id", "sale")
            changed = changed.exceptAll(earlier).unionByName(earlier.exceptAll(changed))
        changed = materialize(changed.select("src_id").distinct(), f"{folder}/changed-{number}")
        if not changed.limit(1).count():
            break
        days = asked(home.drop("offset", "chosen").join(changed, "src_id", "left_semi")).where("offset != 0").select(*DAY).distinct()
        days, number = materialize(days, f"{folder}/days-{number}"), number + 1
    found = returns.select("src_id").join(choices, "src_id", "left")
    kind = F.when(F.col("sale").isNotNull(), F.lit(RETURN)).otherwise(F.lit(STOCK_ADJUSTMENT))
    return found.select(F.col("src_id").alias("ReturnRow"), F.col("sale").alias("SaleRow"), kind.alias("TransactionType"))
