"""Connected components of an undirected graph held as a table of links.

Components are found by alternating two star-forming steps. In the first,
every node hands its larger neighbours to its smallest neighbour; in the
second, it does the same with its smaller neighbours. The links end as one
star per component with the smallest node in the centre. The number of rounds
grows with the logarithm of the longest chain, and the loop ends only when a
round changes nothing, so no component is ever cut short.

Each round's links are written to the shared work folder, which cuts the
lineage: a lost executor rereads one round instead of recomputing all. The links of the round before are deleted then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesprep.session import discard, materialize, new_work_folder


def _to_smallest(links: DataFrame, node: str) -> DataFrame:
    """Per ``node``: the smallest node among its links and itself."""
    return links.groupBy(F.col(node).alias("_node")).agg(F.min("lo").alias("_least"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node with a link; ``component`` is its smallest reachable node.

    Links with a null end and links of a node to itself connect nothing.
    """
    folder = new_work_folder(links.sparkSession, "components")
    pairs = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo"))
    )
    pairs = materialize(pairs.distinct(), f"{folder}/links-0")
    state, rounds = None, 0
    while True:
        found = pairs.agg(
            F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
        ).first()
        if found == state or not found[0]:
            break
        state, rounds = found, rounds + 1
        both = pairs.unionByName(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        up = pairs.join(_to_smallest(both, "hi"), pairs["lo"] == F.col("_node")).select(
            "hi", F.least("lo", "_least").alias("lo")
        )
        least = _to_smallest(up, "hi")
        down = up.join(least, F.col("hi") == F.col("_node")).select(
            F.col("lo").alias("hi"), F.col("_least").alias("lo")
        )
        stars = down.where("hi != lo").unionByName(
            least.select(F.col("_node").alias("hi"), F.col("_least").alias("lo"))
        )
        pairs = materialize(stars.distinct(), f"{folder}/links-{rounds}")
        discard(links.sparkSession, folder, f"links-{rounds - 1}")
    centres = pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(centres)


def customer_invoice_components(edges: DataFrame) -> DataFrame:
    """``CustomerID, component, size`` for customers in groups of two or more.

    Two customer numbers are linked when they appear on the same invoice;
    links chain. ``edges`` holds ``(CustomerID, InvoiceNo)`` pairs. Linking
    each customer of an invoice to its smallest one keeps the links in
    proportion to the lines. ``component`` is the smallest customer number of
    the group in string order.
    """
    first = edges.groupBy("InvoiceNo").agg(F.min("CustomerID").alias("_first"))
    found = connected_components(edges.join(first, "InvoiceNo"), "CustomerID", "_first")
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias("CustomerID"), "component", "size")
