"""Connected components of a bipartite graph with DataFrame joins.

Nodes are (side, id) pairs: left nodes and right nodes live in separate id spaces.
Every component holds at least one left node (each edge has one), and its label is
the smallest left id in it.

The graph is contracted. At first every right node is replaced by one of its left
neighbours, to which the others are then linked. In each round every node merges into the
first of its neighbours and itself in a fixed random order (a hash), and links between
merged nodes become one link. Most links vanish in the first rounds, so the rounds together move little
more than the first one, and long chains shrink by a share in each. Neighbours are compared
by partially aggregated minima, so a node with a huge number of edges costs one value per
task. At the end the merges are followed back to all nodes. What a round leaves is
checkpointed to the session's checkpoint folder, so lineage stays short and a lost executor
only costs the last step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widen.operators.joins import left_join, split_join
from widen.session import checkpoint_dir


def _place(node: str) -> Column:
    """Where a node stands in the order in which nodes merge."""
    return F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("id"))


def bipartite_components(edges: DataFrame, left: str, right: str, max_iterations: int | None = None) -> DataFrame:
    """Label every node of the bipartite graph ``edges(left, right)`` (NULL ends are
    ignored) with the smallest left id of its component. Without ``max_iterations``, rounds
    go on until no link is left. ``edges`` is read twice.

    Returns ``side`` ('left' or 'right'), ``node`` and ``label``."""
    checkpoint_dir(edges.sparkSession)
    e = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(F.col(left).alias("l"), F.col(right).alias("r"))
    hubs = e.groupBy(F.col("r").alias("right")).agg(F.min(_place("l"))["id"].alias("hub")).checkpoint()
    links = split_join(e, hubs, "r", "right").where("l != hub").select(F.col("l").alias("a"), F.col("hub").alias("b")).distinct().checkpoint()
    merges = []
    for iteration in count(1):
        if links.isEmpty():
            break
        if max_iterations is not None and iteration > max_iterations:
            raise RuntimeError(f"components did not converge in {max_iterations} iterations")
        ends = links.select(F.inline(F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in ("ab", "ba")])))
        merged = ends.groupBy("node").agg(F.min(_place("other")).alias("first")).select(
            "node", F.least("first", _place("node"))["id"].alias("into")).checkpoint()
        merges.append(merged)
        for end in ("a", "b"):
            links = split_join(links, merged.select(F.col("node").alias("__n"), F.col("into").alias("__i")), end, "__n") \
                .withColumn(end, F.col("__i")).drop("__n", "__i")
        links = links.where("a != b").distinct().checkpoint()
    nodes = hubs.select(F.col("hub").alias("node")).distinct().withColumn("root", F.col("node"))
    if merges:
        roots = merges[-1].withColumnRenamed("into", "root")
        for merged in reversed(merges[:-1]):
            later = roots.select(F.col("node").alias("__n"), "root")
            roots = left_join(merged, later, "into", "__n").select("node", F.coalesce("root", "into").alias("root"))
        linked = merges[0].select(F.col("node").alias("__n"))
        nodes = roots.unionByName(nodes.join(linked, nodes["node"] == linked["__n"], "left_anti")).checkpoint()
    smallest = nodes.groupBy(F.col("root").alias("__r")).agg(F.min("node").alias("label"))
    labels = left_join(nodes, smallest, "root", "__r").select("node", "label").checkpoint()
    return labels.select(F.lit("left").alias("side"), "node", "label").unionByName(
        left_join(hubs, labels, "hub", "node").select(F.lit("right").alias("side"), F.col("right").alias("node"), "label"))


def component_sizes(nodes: DataFrame) -> DataFrame:
    """Attach ``cluster_size`` (nodes in the component) to every labelled node. The size
    is an aggregate joined back by label, in a join that splits one huge component over many tasks."""
    sizes = nodes.groupBy(F.col("label").alias("__l")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return left_join(nodes, sizes, "label", "__l").drop("__l")


def updated_components(nodes: DataFrame, before: DataFrame, after: DataFrame, left: str, right: str) -> DataFrame:
    """The components of the links ``after``, from the labelled ``nodes`` of the links ``before``.

    The result equals :func:`bipartite_components` of ``after``, but only what changed is labelled again. A component
    that lost a link may fall apart, so its remaining links are followed anew. Any other component stays whole: it
    takes part as a single node, named by its label, and only if a new link reaches it. NULL ends are ignored."""
    checkpoint_dir(after.sparkSession)

    def ends(links: DataFrame, stood: bool) -> DataFrame:
        return links.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
            F.col(left).alias("l"), F.col(right).alias("r"), F.lit(stood).alias("was"), F.lit(not stood).alias("now"))

    links = ends(before, True).unionByName(ends(after, False)).groupBy("l", "r").agg(
        F.max("was").alias("was"), F.max("now").alias("now")).checkpoint()

    def labelled(rows: DataFrame, side: str, end: str) -> DataFrame:
        known = nodes.where(F.col("side") == side).select(F.col("node").alias("__n"), "label")
        return left_join(rows, known, end, "__n").drop("__n")

    broken = labelled(links.where("not now"), "left", "l").select(F.col("label").alias("__b")).distinct().checkpoint()

    def whole(rows: DataFrame, how: str = "left_anti") -> DataFrame:
        return split_join(rows, broken, "label", "__b", how)

    added = labelled(links.where("now and not was"), "left", "l").checkpoint()
    reached = labelled(added.select("r").distinct(), "right", "r")
    parts = [whole(labelled(links.where("now and was"), "left", "l"), "left_semi").select("l", "r"),
             whole(added, "left").select(F.when(F.col("__b").isNull(), F.coalesce("label", "l")).otherwise(F.col("l")).alias("l"), "r"),
             whole(reached.where("label is not null")).select(F.col("label").alias("l"), "r")]
    again = bipartite_components(parts[0].unionByName(parts[1]).unionByName(parts[2]).checkpoint(), "l", "r")
    kept = whole(nodes).select("side", "node", "label")
    merged = again.where("side = 'left'").select(F.col("node").alias("__l"), F.col("label").alias("__new"))
    same = kept.select(F.col("side").alias("__side"), F.col("node").alias("__node"))
    rest = again.join(same, (F.col("side") == F.col("__side")) & (F.col("node") == F.col("__node")), "left_anti")
    return left_join(kept, merged, "label", "__l").select(
        "side", "node", F.coalesce("__new", "label").alias("label")).unionByName(rest.select("side", "node", "label"))
