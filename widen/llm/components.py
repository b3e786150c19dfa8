"""Connected components of an undirected graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widen.llm.staging import split_join, stored


def _rewire(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Hang neighbours of every node on the smallest node around it. ``edges`` has
    ``node`` > ``to``. The larger neighbours are moved, or else the smaller ones."""
    if keep_larger:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    else:
        both = edges
    least = both.groupBy("node").agg(F.min("to").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    joined = split_join(both, least, ["node"])
    if keep_larger:
        moved = joined.where(F.col("to") > F.col("node")).select(F.col("to").alias("node"), F.col("least").alias("to"))
    else:
        moved = joined.select(F.col("to").alias("node"), F.col("least").alias("to")).unionByName(
            joined.select("node", F.col("least").alias("to")))
    return moved.where(F.col("node") > F.col("to")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges(a, b)`` can reach.

    Returns ``node`` and ``root`` for every node but the roots themselves. Loops, repeated
    edges and edges with a NULL end change nothing. Rounds go on until no edge changes;
    each ends in a stored table. Every node's neighbours are reduced to a minimum before
    they are shuffled, so a node with very many edges costs one row per task."""
    current = stored(edges.where(F.col("a") != F.col("b"))
                     .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "edges")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())

    before = state(current)
    while before[0]:
        current = stored(_rewire(_rewire(current, True), False), "edges")
        after = state(current)
        if after == before:
            break
        before = after
    return current.select("node", F.col("to").alias("root"))
