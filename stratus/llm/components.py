"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links(a, b)``, as ``(node, root)``.

    ``root`` is one node of the component, the same for all of them. Each round renames
    every node to its first neighbour (or itself) and drops links that have become loops;
    the renamings are composed at the end. First is the smallest in every other round, so
    that a star around its smallest node collapses at once, and the first in an order by
    hash in the rounds between, so that a chain shrinks by a constant share whatever its
    order. Links may repeat, point either way or be loops; links with a null end are
    ignored; no links give an empty table. Each round is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a is not null and b is not null").checkpoint()
    roots, turn = None, 0
    while True:

        def place(node: str, turn: int = turn) -> Column:
            order = F.xxhash64(node, F.lit(turn)) if turn % 2 else F.lit(0).cast("long")
            return F.struct(order.alias("order"), F.col(node).alias("node"))

        both_ways = links.union(links.select("b", "a"))
        nearest = both_ways.groupBy("a").agg(F.min(place("b")).alias("nearest"))
        smallest = nearest.select(
            F.col("a").alias("node"), F.least("nearest", place("a"))["node"].alias("root")
        ).checkpoint()
        turn += 1
        if roots is None:
            roots = smallest
        else:
            renamed = smallest.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(renamed, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")
            ).checkpoint()
        a_end = smallest.select(F.col("node").alias("a"), F.col("root").alias("a_root"))
        b_end = smallest.select(F.col("node").alias("b"), F.col("root").alias("b_root"))
        links = (
            links.join(a_end, "a").join(b_end, "b")
            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
        if links.isEmpty():
            return roots
