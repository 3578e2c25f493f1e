"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its smallest node.

    Alternates two steps until no link changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    steps grows with the logarithm of a component's size, and each is an
    aggregation and a join, so a node with very many links is no single task.
    Loops and repeated links do no harm; an empty table gives no rows.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_smallest(both, F.col("b") > F.col("a"))
        links = cut_lineage(_to_smallest(links, F.lit(True)))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )


def _to_smallest(links: DataFrame, moved) -> DataFrame:
    """Link the chosen neighbours ``b`` of each node ``a``, and the node, to the smallest of them all."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest"))
    neighbours = links.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    own = smallest.select("a", F.col("smallest").alias("b"))
    return neighbours.unionAll(own).where("a > b").distinct()
