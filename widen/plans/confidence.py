"""How far links can be trusted, learnt from the agreement of their prediction sources."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.functions.sets import list_items
from widen.session import checkpoint_dir, work_dir
from widen.sources.tables import Sources


def _confidence(sources: Column, rates: dict[str, tuple[float, float]], share: float) -> Column:
    """The probability that a link is right, given the ``sources`` that name it and the silence of all others."""
    silent = {s: math.log((1 - right) / (1 - wrong)) for s, (right, wrong) in rates.items()}
    named = F.create_map(*[F.lit(v) for s, (right, wrong) in rates.items() for v in (s, math.log(right / wrong) - silent[s])])
    odds = F.aggregate(sources, F.lit(math.log(share / (1 - share)) + sum(silent.values())), lambda total, s: total + named[s])
    return 1 / (1 + F.exp(-odds))


def link_confidence(src: Sources, rates_path: str, tolerance: float = 1e-9) -> DataFrame:
    """``o_id`` and ``confidence`` for every link; NULL where no source is named.

    A link is right or wrong, and each source names right links at one rate and wrong ones at another, whatever the
    others do. Starting from the share of sources that name a link, rates and confidences are computed from each other until
    no rate changes by more than ``tolerance`` of itself. Links named by the same sources share one row meanwhile.
    The table at ``rates_path`` gets each source's ``right_rate`` and ``wrong_rate``; it has a row for each source, and
    only such sums reach the driver."""
    links = src.raw("ortholog").select(F.col("id").alias("o_id"), F.array_sort(list_items("support")).alias("sources"))
    checkpoint_dir(src.spark)
    groups = links.where(F.size("sources") > 0).groupBy("sources").agg(F.count(F.lit(1)).alias("links")).checkpoint()
    names = [r.source for r in groups.select(F.explode("sources").alias("source")).distinct().orderBy("source").collect()]
    confidence: Column = (F.size("sources") + 1) / (len(names) + 2)
    rates: dict[str, tuple[float, float]] = {}
    share = 0.5
    while names:
        judged = groups.select("sources", "links", (F.col("links") * confidence).alias("right"))
        sums = judged.select(F.explode(F.concat("sources", F.array(F.lit("")))).alias("source"), "links", "right").groupBy("source").agg(
            F.sum("links").alias("links"), F.sum("right").alias("right"))
        by_source = {r.source: (r.right, r.links - r.right) for r in sums.collect()}
        right, wrong = by_source.pop("")
        new = {s: ((by_source[s][0] + 1) / (right + 2), (by_source[s][1] + 1) / (wrong + 2)) for s in names}
        new_share = (right + 1) / (right + wrong + 2)
        before = [share, *(v for s in names for v in rates.get(s, (0.0, 0.0)))]
        after = [new_share, *(v for s in names for v in new[s])]
        rates, share = new, new_share
        confidence = _confidence(F.col("sources"), rates, share)
        if all(abs(a - b) <= tolerance * abs(b) for a, b in zip(after, before)):
            break
    src.spark.createDataFrame([(s, *rates[s]) for s in names], "source string, right_rate double, wrong_rate double") \
        .write.parquet(rates_path)
    known = F.when(F.size("sources") > 0, confidence) if names else F.lit(None).cast("double")
    return links.select("o_id", known.alias("confidence"))


def link_confidence_query(spark: SparkSession, root: str) -> DataFrame:
    return link_confidence(Sources(spark, root), f"{work_dir(spark, 'link-confidence')}/source_rates")
