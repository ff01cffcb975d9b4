"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellhour.llm.staging import staged


def _ranked(node: str, turn: int) -> Column:
    """A node with its place in the hashed order of one round."""
    return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("rank"), F.col(node).alias("node"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that has an edge to another node.

    ``edges`` holds one undirected link per row in two bigint columns.  Repeated
    links, self-links and links with a null end are allowed and change nothing.
    Returns ``node`` and ``component``, the smallest node that links reach from
    it (itself included); an empty input gives no rows.

    Every round each node follows the neighbour (or itself) that comes first in a
    hashed order, and links are redrawn between the nodes followed.  A chain
    loses about half its nodes in a round and a star all but one, so the number
    of rounds grows with the logarithm of the longest path.  A node with very
    many links only meets aggregates that combine before the shuffle.
    """
    current = staged(
        edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct(), "links"
    )
    levels: list[DataFrame] = []
    while not current.isEmpty():
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        follows = staged(
            both.groupBy("a")
            .agg(F.min(_ranked("b", len(levels))).alias("best"))
            .select(F.col("a").alias("node"), F.least("best", _ranked("a", len(levels)))["node"].alias("next")),
            "followed",
        )
        levels.append(follows)
        ends = current.join(follows.toDF("a", "next_a"), "a").join(follows.toDF("b", "next_b"), "b")
        current = staged(
            ends.where("next_a <> next_b")
            .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b"))
            .distinct(),
            "links",
        )
    if not levels:
        return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = levels[-1]
    for follows in reversed(levels[:-1]):
        above = roots.select(F.col("node").alias("next"), F.col("next").alias("root"))
        roots = follows.join(above, "next", "left").select("node", F.coalesce("root", "next").alias("next"))
    smallest = roots.groupBy("next").agg(F.min("node").alias("component"))
    return roots.join(smallest, "next").select("node", "component")
