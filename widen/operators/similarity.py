"""Most similar sets, found through shared elements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widen.operators.joins import split_join
from widen.operators.topk import top_k_per_group
from widen.session import checkpoint_dir


def most_similar_sets(asked: DataFrame, others: DataFrame, k: int, frequent: int = 100) -> DataFrame:
    """For each set of ``asked``, the ``k`` sets of ``others`` with the largest share of common elements.

    Both tables have ``id`` and ``items`` (an array without repeats or NULLs). Returns ``id``, ``rank``, ``other``,
    ``shared`` (the common elements, sorted) and ``similarity`` (common elements by all elements of both). Ties go to
    the smaller id; sets that share nothing are never listed.

    Only elements that ``asked`` holds are followed, so ``others`` is shuffled once. Those that more than ``frequent`` sets of
    ``others`` hold do not pair all their sets. Sets that share two of them
    meet by that pair of elements. Where a set shares a single frequent element and nothing else, a smaller set is always
    more similar, so each such element only offers its ``k`` smallest sets. These also rule out sets that are far too large
    to be as similar, whose many pairs of elements are then never listed. The result is the same for any ``frequent``."""
    checkpoint_dir(asked.sparkSession)

    def elements(df: DataFrame) -> DataFrame:
        return df.select("id", F.size("items").alias("size"), F.explode("items").alias("item"))

    asked = asked.checkpoint()
    wanted = elements(asked).groupBy(F.col("item").alias("wanted")).agg(F.max("size").alias("largest"))
    right = split_join(elements(others), wanted, "item", "wanted").drop("wanted").checkpoint()
    hot = right.groupBy("item").count().where(F.col("count") > frequent).select(F.col("item").alias("hot"))

    def parted(df: DataFrame) -> DataFrame:
        marked = split_join(df, hot, "item", "hot", "left")
        return marked.withColumn("hot", F.col("hot").isNotNull())

    def doubles(df: DataFrame) -> DataFrame:
        held = df.groupBy("id").agg(F.array_sort(F.collect_list("item")).alias("items"))
        pairs = F.flatten(F.transform("items", lambda x, i: F.transform(
            F.slice(F.col("items"), i + 2, F.size("items")), lambda y: F.struct(x.alias("x"), y.alias("y")))))
        return held.select("id", F.explode(pairs).alias("item"))

    left, held = parted(elements(asked)), parted(right)
    smallest = top_k_per_group(held.where("hot"), ["item"], [F.col("size"), F.col("id")], k).checkpoint()
    # A set of n elements is at least 1 / (n + last - 1) similar to k sets, and at most n / size to any other.
    last = smallest.where(F.col("rank") == k).select(F.col("item").alias("__i"), F.col("size").alias("last"))
    near = split_join(held.where("hot"), last, "item", "__i", "left").where(
        F.col("last").isNull() | (F.col("size") <= F.col("largest").cast("long") * (F.col("largest") + F.col("last") - 1)))
    met = None
    for a, b in ((left.where("not hot"), held.where("not hot")), (left.where("hot"), smallest), (doubles(left.where("hot")), doubles(near))):
        b = b.select(F.col("id").alias("other"), F.col("item").alias("same"))
        part = split_join(a.select("id", "item"), b, "item", "same").select("id", "other")
        met = part if met is None else met.unionByName(part)
    pairs = met.distinct()
    followed = right.groupBy(F.col("id").alias("__b")).agg(F.first("size").alias("b_size"), F.collect_list("item").alias("b_items"))
    pairs = split_join(pairs, asked.select(F.col("id").alias("__a"), F.col("items").alias("a_items")), "id", "__a")
    pairs = split_join(pairs, followed, "other", "__b")
    pairs = pairs.withColumn("shared", F.array_sort(F.array_intersect("a_items", "b_items")))
    both = F.size("a_items") + F.col("b_size") - F.size("shared")
    scored = pairs.select("id", "other", "shared", (F.size("shared") / both).alias("similarity"))
    return top_k_per_group(scored, ["id"], [F.col("similarity").desc(), F.col("other")], k).select(
        "id", "rank", "other", "shared", "similarity")
