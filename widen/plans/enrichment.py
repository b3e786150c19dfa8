"""Groups of human genes with more lethal mouse partners than chance explains."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widen.functions.sets import norm_text
from widen.operators.joins import split_join
from widen.plans.reports import lethal_flags
from widen.sources.catalog import HUMAN_ANNOTATIONS
from widen.sources.tables import Sources

#: The annotation columns whose values group genes, by source.
GROUPINGS = {"clingen": HUMAN_ANNOTATIONS["clingen"][1], "hgnc_gene": HUMAN_ANNOTATIONS["hgnc_gene"][1], "idg": HUMAN_ANNOTATIONS["idg"][1]}


def tail_probability(hits: int, drawn: int, marked: int, total: int) -> float:
    """The chance that ``drawn`` of ``total`` things, ``marked`` of them special, include at least ``hits`` special ones.

    Adds up the side of the distribution that does not hold its peak, from ``hits`` outwards, until terms no longer count."""
    low, high = max(0, drawn + marked - total), min(drawn, marked)
    if hits <= low:
        return 1.0
    if hits > high:
        return 0.0
    upper = hits > (drawn + 1) * (marked + 1) / (total + 2)
    k = hits if upper else hits - 1

    def log_choose(n: int, r: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(r + 1) - math.lgamma(n - r + 1)

    start = math.exp(log_choose(marked, k) + log_choose(total - marked, drawn - k) - log_choose(total, drawn))
    sum_, term = start, start
    while k != (high if upper else low) and term > sum_ * 1e-18:
        # A block of further terms, each from the one before it.
        ks = np.arange(k, min(k + 4096, high)) if upper else np.arange(k, max(k - 4096, low), -1)
        ks = ks.astype(float)
        up, down = (marked - ks) * (drawn - ks), (ks + 1) * (total - marked - drawn + ks + 1)
        if not upper:
            up, down = ks * (total - marked - drawn + ks), (marked - ks + 1) * (drawn - ks + 1)
        terms = term * np.cumprod(up / down)
        sum_, term = sum_ + float(terms.sum()), float(terms[-1])
        k = int(ks[-1]) + (1 if upper else -1)
    return min(sum_ if upper else 1 - sum_, 1.0)


def with_p_values(groups: DataFrame, lethal: int, tested: int) -> DataFrame:
    """``groups`` with ``p_value`` from its columns ``genes`` and ``lethal_genes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = [tail_probability(hits, drawn, lethal, tested)
                 for hits, drawn in zip(batch.column("lethal_genes").to_pylist(), batch.column("genes").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p, pa.float64())], [*batch.schema.names, "p_value"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in groups.schema.fields)
    return groups.mapInArrow(run, f"{fields}, p_value double")


def with_q_values(rows: DataFrame) -> DataFrame:
    """``rows`` with ``q_value``: the least share of false finds, by Benjamini and Hochberg, among rows up to any p-value
    not below the row's own.

    Distinct p-values are ranked inside buckets of like size; the few buckets are then added up."""
    n = F.sum("rows").over(Window.partitionBy())
    bucket = F.when(F.col("p_value") > 0, F.floor(-8 * F.log2("p_value"))).otherwise(1 << 14)
    values = rows.groupBy("p_value").agg(F.count(F.lit(1)).alias("rows")).withColumn("bucket", bucket)
    buckets = values.groupBy("bucket").agg(F.sum("rows").alias("rows"))
    smaller = Window.partitionBy().orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(F.col("bucket").alias("b"), n.alias("n"), F.coalesce(F.sum("rows").over(smaller), F.lit(0)).alias("before"))
    inside = Window.partitionBy("bucket").orderBy("p_value")
    up_to = F.col("before") + F.sum("rows").over(inside)
    values = values.join(F.broadcast(buckets), F.col("bucket") == F.col("b")).withColumn("share", F.col("p_value") * F.col("n") / up_to)
    least = values.groupBy(F.col("bucket").alias("b")).agg(F.min("share").alias("least"))
    larger = Window.partitionBy().orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    least = least.withColumn("least", F.min("least").over(larger))
    own = F.min("share").over(inside.rowsBetween(0, Window.unboundedFollowing))
    values = values.drop("b").join(F.broadcast(least), F.col("bucket") == F.col("b")).select(
        F.col("p_value").alias("p"), F.least(own, "least").alias("q_value"))
    return split_join(rows, values, "p_value", "p").drop("p")


def lethality_enrichment(src: Sources) -> DataFrame:
    """For each annotation value with a tested human gene: ``genes``, ``lethal_genes``, ``p_value`` and ``q_value``.

    A human gene is tested if a link that is best in both directions joins it to a called mouse gene, and lethal if such
    a mouse gene is. A gene counts once for each value that any of its annotation rows has."""
    best = src.raw("ortholog").where("is_max_human_to_mouse = 'max' AND is_max_mouse_to_human = 'max' AND human_gene_id IS NOT NULL")
    tested = split_join(best.select("mouse_gene_id", "human_gene_id"), lethal_flags(src), "mouse_gene_id", "__m").groupBy(
        F.col("human_gene_id").alias("gene")).agg(F.max("__lethal").alias("lethal"))
    total, lethal = tested.agg(F.count(F.lit(1)), F.count_if("lethal")).first()
    rows = src.raw("human_annotation")
    listed = F.array(*[F.when(F.col("source") == source, F.struct(F.lit(c).alias("grouping"), norm_text(c).alias("value")))
                       for source, columns in GROUPINGS.items() for c in columns])
    members = rows.select("human_gene_id", F.inline(F.array_compact(listed))).where("value <> ''").distinct()
    groups = split_join(members, tested, "human_gene_id", "gene").groupBy("grouping", "value").agg(
        F.count(F.lit(1)).alias("genes"), F.count_if("lethal").alias("lethal_genes"))
    return with_q_values(with_p_values(groups, lethal, total)).select("grouping", "value", "genes", "lethal_genes", "p_value", "q_value")


def lethality_enrichment_query(spark: SparkSession, root: str) -> DataFrame:
    return lethality_enrichment(Sources(spark, root))
