"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.sources.store import materialize


def _hang_on_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node ``u`` to the smallest of them and ``u``.

    ``larger_only`` moves the larger neighbours, otherwise the smaller ones
    and ``u`` itself. The smallest neighbour is found by a partial aggregate,
    and the join back to the links may be split by Spark where a node has
    very many of them.
    """
    if larger_only:
        both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v"))
        )
    return moved.filter("u <> v").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every linked node; a component's name is its
    smallest node.

    Alternates moving larger and smaller neighbours to the smallest known node
    until each component is a star, which takes a number of passes that grows
    with the logarithm of its size. Every pass is written to the shared
    folder, so lost executors only repeat one pass.
    """
    pair = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    current = materialize(pair.filter("u <> v").distinct(), "links")
    seen = None
    while True:
        current = materialize(
            _hang_on_smallest(_hang_on_smallest(current, True), False), "links"
        )
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = state
