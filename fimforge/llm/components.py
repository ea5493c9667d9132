"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fimforge.llm.staging import staged


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _is_settled(links: DataFrame) -> bool:
    """Whether every node hangs on one other node that hangs on none."""
    ends = (links.select("node", F.lit(1).alias("hangs"), F.lit(0).alias("holds"))
            .union(links.select("other", F.lit(0), F.lit(1))))
    return ends.groupBy("node").agg(F.sum("hangs").alias("n"), F.max("holds").alias("m")).where("n + m > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round hands every node's larger neighbours to the smallest node it knows, then every
    node's smaller neighbours likewise, until all nodes of a component hang on its smallest node.
    The number of rounds grows with the logarithm of the longest path. A node with very many
    links is only ever aggregated (with partial sums) and joined, never gathered. Links with a null
    end are ignored; a link of a node to itself makes it a component of its own.
    """
    links = links.select(F.col("a").alias("node"), F.col("b").alias("other")).dropna()
    nodes = links.select("node").union(links.select("other")).distinct()
    pairs = staged(links.where("node <> other").select(F.greatest("node", "other").alias("node"),
                                                       F.least("node", "other").alias("other")).distinct(), "links")
    while not _is_settled(pairs):
        both = pairs.union(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = _smallest(both.select("node", F.least("node", "other").alias("other")))
        down = (both.where("other > node").join(least, "node")
                .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = _smallest(down)
        stars = (down.join(least, "node").where("other <> least")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")))
        pairs = staged(stars.union(least.select("node", "least")).distinct(), "links")
    return (nodes.join(pairs, "node", "left")
            .select("node", F.coalesce("other", "node").alias("component")))
