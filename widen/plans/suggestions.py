"""What the tables may be missing: partners of genes, and genes of synonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.functions.sets import norm_term
from widen.operators.joins import unmatched
from widen.operators.similarity import most_similar_sets
from widen.operators.topk import top_k_per_group
from widen.operators.typos import typo_matches
from widen.plans.reports import resolve_gene_terms
from widen.sources.tables import Sources


def gene_terms(src: Sources, species: str, genes: DataFrame | None = None) -> DataFrame:
    """``id`` and ``items``: the distinct normalised symbol, name and bridged synonyms of each gene that has any.

    ``genes`` defaults to the whole table."""
    genes = src.raw(f"{species}_gene") if genes is None else genes
    synonyms, bridge = (src.raw(f"{species}_gene_synonym{t}") for t in ("", "_relation"))
    named = genes.select("id", F.explode(F.array("symbol", "name")).alias("term"))
    held = bridge.join(genes.select(F.col("id").alias("__g")), F.col(f"{species}_gene_id") == F.col("__g"), "left_semi")
    held = held.join(synonyms, held[f"{species}_gene_synonym_id"] == synonyms["id"]).select(
        F.col(f"{species}_gene_id").alias("id"), F.col("synonym").alias("term"))
    terms = named.unionByName(held).select("id", norm_term("term").alias("term"))
    return terms.where(F.col("term").isNotNull()).groupBy("id").agg(F.collect_set("term").alias("items"))


def suggest_missing_links(src: Sources, k: int = 5) -> DataFrame:
    """For each gene that no link names, the ``k`` genes of the other species whose symbols, names and synonyms are most alike."""
    parts = []
    for species, other in (("mouse", "human"), ("human", "mouse")):
        unlinked = unmatched(src.raw(f"{species}_gene"), "id", src.raw("ortholog"), f"{species}_gene_id")
        found = most_similar_sets(gene_terms(src, species, unlinked), gene_terms(src, other), k)
        parts.append(found.select(F.lit(species).alias("species"), F.col("id").alias("gene_id"), "rank",
                                  F.col("other").alias("candidate_id"), F.col("shared").alias("shared_terms"), "similarity"))
    return parts[0].unionByName(parts[1])


def gene_term_typos(src: Sources, k: int = 5) -> DataFrame:
    """For each synonym that denotes no gene of its species, the ``k`` likeliest terms that it may be a misspelling of.

    Such terms are one typing error away and denote a gene: a symbol, accession or synonym. Numbers tell the members of a gene
    family apart, so terms with the same digits come first, then the longer ones, then by text. Synonyms without such a
    term have no row."""
    index = resolve_gene_terms(src)
    parts = []
    for species in ("mouse", "human"):
        known = index.where(F.col("species") == species).select("term", "gene_ids")
        written = src.raw(f"{species}_gene_synonym").select(norm_term("synonym").alias("term")).distinct()
        pairs = typo_matches(unmatched(written, "term", known, "term"), known)
        same = F.regexp_replace("asked", "[^0-9]", "") == F.regexp_replace("known", "[^0-9]", "")
        best = top_k_per_group(pairs, ["asked"], [same.desc(), F.length("known").desc(), F.col("known")], k)
        parts.append(best.join(known, best["known"] == known["term"]).select(
            F.lit(species).alias("species"), F.col("asked").alias("term"), "rank", F.col("known").alias("likely_term"), "gene_ids"))
    return parts[0].unionByName(parts[1])


def gene_term_typos_query(spark: SparkSession, root: str) -> DataFrame:
    return gene_term_typos(Sources(spark, root))


def suggest_missing_links_query(spark: SparkSession, root: str) -> DataFrame:
    return suggest_missing_links(Sources(spark, root))
