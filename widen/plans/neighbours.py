"""Mouse genes that share chromosome positions with other genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.operators.intervals import overlapping_pairs
from widen.operators.joins import entity_join
from widen.plans.reports import lethal_flags
from widen.sources.tables import Sources


def overlapping_gene_lethality(src: Sources) -> DataFrame:
    """Each mouse gene that overlaps another one on its chromosome, with how many it overlaps and how many of these are lethal.

    A knockout of one gene may damage an overlapping one, so a lethal neighbour casts doubt on the gene's own call.
    ``main_neighbour_id`` is the lethal neighbour that shares most positions (``shared_positions``), ties to the smaller
    id. The pairs of a gene are added up in the tasks that find them, before any shuffle by gene."""
    genes = src.raw("mouse_gene")
    flags = lethal_flags(src)
    placed = entity_join(genes.select("id", "mgi_chromosome", "mgi_start", "mgi_stop"), flags, "id", "__m")
    pairs = overlapping_pairs(placed.withColumn("lethal", F.coalesce("__lethal", F.lit(False))), "id", "mgi_chromosome", "mgi_start",
                              "mgi_stop", keep=["lethal"])
    both = pairs.select(F.inline(F.array(*[
        F.struct(F.col(x).alias("gene"), F.when(F.col(f"{y}_lethal"), F.col(y)).alias("lethal_id"), "shared")
        for x, y in ("ab", "ba")])))
    found = both.groupBy("gene").agg(
        F.count(F.lit(1)).alias("overlapping_genes"), F.count("lethal_id").alias("lethal_neighbours"),
        F.min(F.when(F.col("lethal_id").isNotNull(), F.struct((-F.col("shared")).alias("order"), "lethal_id"))).alias("main"))
    named = genes.select(F.col("id").alias("mouse_gene_id"), "symbol")
    out = entity_join(entity_join(named, found, "mouse_gene_id", "gene", "inner"), flags, "mouse_gene_id", "__m")
    return out.select("mouse_gene_id", "symbol", F.col("__lethal").alias("lethal"), "overlapping_genes", "lethal_neighbours",
                      F.col("main.lethal_id").alias("main_neighbour_id"), (-F.col("main.order")).alias("shared_positions"))


def overlapping_gene_lethality_query(spark: SparkSession, root: str) -> DataFrame:
    return overlapping_gene_lethality(Sources(spark, root))
