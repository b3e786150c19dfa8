"""Gene profiles: each gene with its synonym set and its annotation rows.

Builders take a :class:`~widen.sources.tables.Sources` so one plan can read each
table once; the ``*_query`` functions take ``(spark, root)`` and read the tables
under ``root``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.functions.sets import empty_if_null, sorted_set
from widen.operators.joins import Side, entity_join, left_join
from widen.operators.rollup import attach_set, bridge_sets, dedupe
from widen.sources.catalog import HUMAN_ANNOTATIONS
from widen.sources.tables import Sources


def mouse_synonym_set_table(src: Sources) -> DataFrame:
    """``mg_id, mgs_synonyms`` for every gene id reached by a bridge row (may include
    ids of genes that do not exist; attaching to the gene table drops those)."""
    return bridge_sets(src.raw("mouse_gene_synonym_relation"), src.raw("mouse_gene_synonym"),
                       "mouse_gene_id", "mouse_gene_synonym_id", "id", "synonym",
                       "mg_id", "mgs_synonyms")


def human_synonym_set_table(src: Sources) -> DataFrame:
    """``hg_id, hgs_synonyms`` per gene id reached by a bridge row."""
    return bridge_sets(src.raw("human_gene_synonym_relation"), src.raw("human_gene_synonym"),
                       "human_gene_id", "human_gene_synonym_id", "id", "synonym",
                       "hg_id", "hgs_synonyms")


def mouse_synonym_sets(src: Sources) -> DataFrame:
    """One row per mouse gene: ``mg_id, mgs_synonyms`` (sorted, ``[]`` if none)."""
    genes = src.raw("mouse_gene").select(F.col("id").alias("mg_id"))
    return attach_set(genes, mouse_synonym_set_table(src), ["mg_id"], ["mg_id"], "mgs_synonyms")


def human_synonym_sets(src: Sources) -> DataFrame:
    """One row per human gene: ``hg_id, hgs_synonyms`` (sorted, ``[]`` if none)."""
    genes = src.raw("human_gene").select(F.col("id").alias("hg_id"))
    return attach_set(genes, human_synonym_set_table(src), ["hg_id"], ["hg_id"], "hgs_synonyms")


def viability_category_sets(src: Sources) -> DataFrame:
    """Per (gene, non-NULL allele accession): sorted distinct categories and row count."""
    cav = src.raw("combined_adult_viability")
    return (cav.where(F.col("allele_accession_id").isNotNull())
            .groupBy("mouse_gene_id", "allele_accession_id")
            .agg(sorted_set("category").alias("categories"), F.count(F.lit(1)).alias("call_count")))


def allele_rows(cav: DataFrame) -> DataFrame:
    """Distinct ``(gene, accession, symbol)`` rows of the viability calls, each with the
    category set of its gene and accession (``[]`` for a NULL accession, which matches
    nothing).

    One aggregation keyed by (gene, accession) produces both the symbols and the
    categories, so the calls are shuffled once; the symbol set of one allele is
    tiny even when a gene has very many calls. Symbols are collected as structs so a
    NULL symbol is kept as its own row.
    """
    per_allele = (cav.groupBy("mouse_gene_id", "allele_accession_id")
                  .agg(F.collect_set(F.struct(F.col("allele_symbol").alias("s"))).alias("__syms"),
                       sorted_set("category").alias("__cats")))
    cats = F.when(F.col("allele_accession_id").isNull(), F.array().cast("array<string>")) \
        .otherwise(F.col("__cats"))
    return per_allele.select(
        F.col("mouse_gene_id").alias("__gene"),
        F.col("allele_accession_id").alias("cav_allele_accession_id"),
        F.explode("__syms").alias("__sym"),
        cats.alias("cav_category"),
    ).select("__gene", "cav_allele_accession_id", F.col("__sym.s").alias("cav_allele_symbol"), "cav_category")


def mouse_gene_profile(src: Sources, cav: DataFrame | None = None, genes: DataFrame | None = None) -> DataFrame:
    """One row per mouse gene and distinct (allele accession, allele symbol) of its
    calls, with the gene's synonym set and the allele's category set.

    ``cav`` and ``genes`` default to the whole tables; incremental merges pass a
    subset of genes and their calls.
    """
    mg = src.pre("mouse_gene") if genes is None else genes
    cav = src.raw("combined_adult_viability") if cav is None else cav
    rows = entity_join(mg, allele_rows(cav), "mg_id", "__gene")
    syn = mouse_synonym_set_table(src).withColumnRenamed("mg_id", "__sg")
    out = entity_join(rows, syn, "mg_id", "__sg")
    return out.select(*mg.columns, empty_if_null("mgs_synonyms").alias("mgs_synonyms"),
                      "cav_allele_accession_id", "cav_allele_symbol",
                      empty_if_null("cav_category").alias("cav_category"))


def human_gene_profile(src: Sources, genes: DataFrame | None = None, annotations: Sequence[Side] = ()) -> DataFrame:
    """Every human gene once per constraint (gnomad_plof) row, with its synonym set.
    Not de-duplicated; constraint rows of unknown genes are dropped.

    ``genes`` defaults to the whole table. Each of ``annotations`` adds its columns at the end
    and multiplies the rows: a gene with 2 and 3 rows in two of them gives 6."""
    hg = src.pre("human_gene") if genes is None else genes
    gnp = src.pre("gnomad_plof")
    rows = entity_join(hg, gnp, "hg_id", "gnp_human_gene_id")
    syn = human_synonym_set_table(src).withColumnRenamed("hg_id", "__sg")
    out = entity_join(rows, syn, "hg_id", "__sg")
    for side in annotations:
        out = entity_join(out, side.df, side.root_col, side.side_col)
    return out.select(*gnp.columns, *hg.columns, empty_if_null("hgs_synonyms").alias("hgs_synonyms"),
                      *[c for a in annotations for c in a.df.columns])


def human_annotations(src: Sources, *sources: str) -> list[Side]:
    """The named annotation sources, each to be attached to human genes by its gene key."""
    frames = [src.annotation(s) for s in sources]
    return [Side(df, "hg_id", df.columns[1]) for df in frames]


def annotated_human_profile(src: Sources) -> DataFrame:
    """The human profile with all five further annotation sources, columns in order of prefix."""
    age, clin, hgnc, idg, pharos = sides = human_annotations(src, *HUMAN_ANNOTATIONS)
    gnp, hg = src.pre("gnomad_plof"), src.pre("human_gene")
    return human_gene_profile(src, annotations=sides).select(
        *age.df.columns, *clin.df.columns, *gnp.columns, *hgnc.df.columns, *hg.columns, "hgs_synonyms",
        *idg.df.columns, *pharos.df.columns)


def distinct_gene_alleles(src: Sources) -> DataFrame:
    """Distinct (gene, accession, symbol) over genes left-joined to their calls.

    The calls are de-duplicated before the join (the join key is part of the row),
    so the wide gene rows are never shuffled for the distinct."""
    cav = dedupe(src.raw("combined_adult_viability").select(
        F.col("mouse_gene_id").alias("__gene"),
        F.col("allele_accession_id").alias("cav_allele_accession_id"),
        F.col("allele_symbol").alias("cav_allele_symbol")))
    genes = src.raw("mouse_gene").select(F.col("id").alias("mg_id"))
    return left_join(genes, cav, "mg_id", "__gene").select(
        "mg_id", "cav_allele_accession_id", "cav_allele_symbol")


# -- (spark, root) queries ---------------------------------------------------------------

def mouse_gene_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return mouse_gene_profile(Sources(spark, root))


def human_gene_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return human_gene_profile(Sources(spark, root))


def annotated_human_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return annotated_human_profile(Sources(spark, root))


def mouse_synonym_sets_query(spark: SparkSession, root: str) -> DataFrame:
    return mouse_synonym_sets(Sources(spark, root))


def human_synonym_sets_query(spark: SparkSession, root: str) -> DataFrame:
    return human_synonym_sets(Sources(spark, root))


def viability_category_sets_query(spark: SparkSession, root: str) -> DataFrame:
    return viability_category_sets(Sources(spark, root))


def distinct_gene_alleles_query(spark: SparkSession, root: str) -> DataFrame:
    return distinct_gene_alleles(Sources(spark, root))
