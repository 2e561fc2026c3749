"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.even_join import join_common_apart
from smogwatch.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node to the smallest node it can reach.

    ``edges`` has two BIGINT columns ``a`` and ``b``.  The result has one row
    ``(node, component)`` for each node that has a smaller one in its component;
    all other nodes are their own component.  Null ends and loops are ignored.

    Each round hangs larger neighbours on the smallest node around them, first
    from the view of every node and then from the view of the larger ends.
    Rounds only group and join.  A node with very many edges is folded on the map
    side, and its edges are joined where they are.  The number of rounds grows
    with the logarithm of the longest chain.
    """
    pairs = stored(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "edges",
    )
    before = None
    while (now := _fingerprint(pairs)) != before:
        before = now
        ends = 2 * now[0]
        pairs = stored(_hang_larger_ends(_hang_neighbours(pairs, ends), ends), "edges")
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _hang_neighbours(pairs: DataFrame, ends: int) -> DataFrame:
    both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        pairs.select("low", "high")
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("m"), F.count("*").alias("times"))
    return (
        join_common_apart(both.where("other > node"), smallest, "node", ends)
        .select(F.col("other").alias("high"), F.least("node", "m").alias("low"))
        .distinct()
    )


def _hang_larger_ends(pairs: DataFrame, ends: int) -> DataFrame:
    smallest = pairs.groupBy("high").agg(F.min("low").alias("m"), F.count("*").alias("times"))
    moved = join_common_apart(pairs, smallest, "high", ends).where("low <> m").select("low", "m")
    return smallest.drop("times").union(moved).toDF("high", "low").distinct()
