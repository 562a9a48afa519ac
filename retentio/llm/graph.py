"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.session import checkpoint_root


def both_ways(pairs: DataFrame, one: str, other: str, *names: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every pair in both orders, in two columns of these names, and the columns to ``keep``.

    One pass over the pairs does it; a union would repeat all steps behind them.
    """
    orders = [F.struct(F.col(a).alias(names[0]), F.col(b).alias(names[1])) for a, b in ((one, other), (other, one))]
    return pairs.select(F.inline(F.array(*orders)), *keep)


def _linked_to_least(pairs: DataFrame) -> DataFrame:
    """Replace the neighbours of each node by links to the least of them (and the node itself)."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has either one link, to a lesser node, or only links from greater ones."""
    ends = F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))
    roles = edges.select(F.inline(ends)).groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("centre"))
    return roles.where("up > 1 or up = 1 and centre = 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node that has an edge the least node it can reach.

    ``edges`` has the columns ``u`` and ``v``.  The result has ``node`` and
    ``component``.  Alternating steps link, for every node, its larger and then
    its smaller neighbours to the least one, until each component is a star
    around its least node.  A node's neighbours are only ever reduced to their
    minimum before the shuffle, so a node with very many links is no burden to
    one task.  Every step is checkpointed, which keeps the lineage short.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct().checkpoint()
    while not _all_stars(edges):
        large = _linked_to_least(both_ways(edges, "u", "v", "u", "v")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        ends = F.array(*[F.struct(F.col(c).alias("u"), F.col("m").alias("v")) for c in ("v", "u")])
        edges = _linked_to_least(large).select(F.inline(ends)).where("u != v").distinct().checkpoint()
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
