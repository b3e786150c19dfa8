"""Evidence on how essential each human gene is, gathered from both species."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.functions.sets import empty_if_null, norm_term, sorted_set
from widen.operators.joins import left_join
from widen.sources.tables import Sources

SETS = ("haploinsufficiency", "target_levels", "mouse_categories", "bins")


def _number(col: str) -> Column:
    """The value, or NULL for NaN."""
    return F.when(~F.isnan(col), F.col(col))


def gene_essentiality_evidence(src: Sources) -> DataFrame:
    """One row per human gene: the least cell-essentiality score, the greatest pli and the least upper bound of
    loss-of-function constraint, with sets of dosage evidence, drug-target levels, viability categories of
    linked mouse genes and viability bins of the gene's links. Set elements are normalised terms.

    Each source is reduced to distinct terms per gene before it meets another, so neither a much linked gene
    nor a much tested one multiplies rows."""
    notes, scores = src.raw("human_annotation"), src.raw("gnomad_plof")
    links = src.raw("ortholog").where("human_gene_id is not null")
    effects = notes.where("source = 'achilles_gene_effect'").groupBy("human_gene_id").agg(
        F.min(_number("mean_gene_effect")).alias("min_gene_effect"))
    constraint = scores.groupBy("human_gene_id").agg(F.max(_number("pli")).alias("max_pli"),
                                                     F.min(_number("oe_lof_upper")).alias("min_oe_lof_upper"))
    calls = src.raw("combined_adult_viability").select(
        F.col("mouse_gene_id").alias("__mouse"), norm_term("category").alias("term")).where("term is not null").distinct()
    pairs = links.where("mouse_gene_id is not null").select("mouse_gene_id", "human_gene_id").distinct()
    bins = src.raw("fusil").select(F.col("ortholog_id").alias("__link"), norm_term("bin").alias("term"))
    terms = {
        "haploinsufficiency": notes.where("source = 'clingen'").select(
            "human_gene_id", norm_term("haploinsufficiency").alias("term")),
        "target_levels": notes.where("source = 'idg'").select("human_gene_id", norm_term("tdl").alias("term")),
        "mouse_categories": pairs.join(calls, F.col("mouse_gene_id") == F.col("__mouse")),
        "bins": links.join(bins, F.col("id") == F.col("__link")),
    }
    tagged = None
    for name in SETS:
        part = terms[name].select("human_gene_id", F.lit(name).alias("__set"), "term")
        tagged = part if tagged is None else tagged.unionByName(part)
    sets = tagged.groupBy("human_gene_id").agg(
        *[sorted_set(F.when(F.col("__set") == name, F.col("term"))).alias(name) for name in SETS])
    out = src.raw("human_gene").select(F.col("id").alias("hg_id"), F.col("hgnc_acc_id").alias("accession"), "symbol")
    for side in (effects, constraint, sets):
        out = left_join(out, side, "hg_id", "human_gene_id").drop("human_gene_id")
    return out.select("hg_id", "accession", "symbol", "min_gene_effect", "max_pli", "min_oe_lof_upper",
                      *[empty_if_null(name).alias(name) for name in SETS])


def gene_essentiality_evidence_query(spark: SparkSession, root: str) -> DataFrame:
    return gene_essentiality_evidence(Sources(spark, root))
