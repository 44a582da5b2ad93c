"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import stored, stores_result


@stores_result
def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component_id`` (smallest id reachable) for every node of ``edges`` (columns ``a, b``).

    Every round hangs each node's neighbours on the smallest of them, first those above the
    node, then those below, until only stars are left; the number of rounds grows with the
    logarithm of the graph's size. Rounds are written to the shared folder. Minima are
    pre-aggregated, so nodes with very many neighbours do no harm. Edges from a node to itself
    and repeated edges are allowed, null ends are ignored.
    """
    oriented = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    stars, before = stored(oriented.distinct(), "components"), None
    while (now := _fingerprint(stars)) != before:
        before = now
        stars = stored(_below(_above(stars)), "components")
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        stars.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    )


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _above(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, or to the node itself."""
    both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _below(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those."""
    least = stars.groupBy("u").agg(F.min("v").alias("least"))
    moved = stars.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.select("u", F.col("least").alias("v"))).distinct()
