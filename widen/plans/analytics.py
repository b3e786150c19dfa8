"""Graph, sketch and model jobs over the gene catalogue: ortholog clusters, approximate
counts and quantiles, frequent synonym terms and the lethality classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.functions.sets import norm_text
from widen.operators.graph import bipartite_components, component_sizes, updated_components
from widen.operators.sketches import approx_distinct, approx_quantiles, top_terms
from widen.sources.tables import Sources

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
CONSTRAINT_SCORES = ("oe_lof", "oe_mis", "oe_syn", "pli")


def ortholog_gene_clusters(src: Sources) -> DataFrame:
    """Connected components of the mouse-human link graph: every gene named by a link
    with both keys, its component's smallest mouse gene id and the component size."""
    nodes = bipartite_components(src.raw("ortholog"), "mouse_gene_id", "human_gene_id")
    out = component_sizes(nodes)
    species = F.when(F.col("side") == "left", "mouse").otherwise("human")
    return out.select(species.alias("species"), F.col("node").alias("gene_id"), F.col("label").alias("cluster_id"),
                      "cluster_size")


def gene_cluster_changes(src: Sources, before: DataFrame, clusters: DataFrame | None = None) -> DataFrame:
    """Every gene whose cluster differs from that of the last build, to update an index of clusters in place.

    ``before`` is the link table of the last build and ``clusters`` its labelled nodes, worked out here if not stored.
    Today's clusters are derived from them: only those that lost a link or gained one are followed again. A gene without
    links has no cluster (NULL)."""
    ends = ("mouse_gene_id", "human_gene_id")
    old = bipartite_components(before, *ends) if clusters is None else clusters
    new = updated_components(old, before, src.raw("ortholog"), *ends)
    both = old.select("side", "node", F.col("label").alias("was"), F.lit(None).cast("long").alias("now")).unionByName(
        new.select("side", "node", F.lit(None).cast("long").alias("was"), F.col("label").alias("now")))
    species = F.when(F.col("side") == "left", "mouse").otherwise("human")
    return both.groupBy(species.alias("species"), F.col("node").alias("gene_id")).agg(
        F.max("was").alias("previous_cluster_id"), F.max("now").alias("cluster_id")).where(
        ~F.col("previous_cluster_id").eqNullSafe(F.col("cluster_id")))


def cluster_size_histogram(src: Sources) -> DataFrame:
    """Components per size with their mouse and human gene counts."""
    nodes = bipartite_components(src.raw("ortholog"), "mouse_gene_id", "human_gene_id")
    per_cluster = nodes.groupBy("label").agg(F.count(F.when(F.col("side") == "left", 1)).alias("__m"),
                                             F.count(F.when(F.col("side") == "right", 1)).alias("__h"))
    return per_cluster.groupBy((F.col("__m") + F.col("__h")).alias("cluster_size")).agg(
        F.count(F.lit(1)).alias("clusters"), F.sum("__m").alias("mouse_genes"), F.sum("__h").alias("human_genes"))


def approx_distinct_genes_per_category(src: Sources) -> DataFrame:
    """Exact link counts and estimated distinct mouse and human genes per category."""
    o = src.raw("ortholog")
    return o.groupBy("category").agg(
        F.count(F.lit(1)).alias("links"), approx_distinct("mouse_gene_id").alias("approx_mouse_genes"),
        approx_distinct("human_gene_id").alias("approx_human_genes"))


def approx_constraint_quantiles(src: Sources) -> DataFrame:
    """Approximate percentiles of each constraint score over all transcript rows."""
    return approx_quantiles(src.raw("gnomad_plof"), CONSTRAINT_SCORES, QUANTILE_PROBABILITIES)


def frequent_synonym_terms(src: Sources, k: int = 20) -> DataFrame:
    """The k synonym texts (trimmed, lower case, both species) shared by most rows."""
    terms = (src.raw("mouse_gene_synonym").select("synonym")
             .unionByName(src.raw("human_gene_synonym").select("synonym"))
             .select(norm_text("synonym").alias("term")).where(F.col("term").isNotNull() & (F.col("term") != "")))
    return top_terms(terms, "term", k)


# -- (spark, root) queries ---------------------------------------------------------------

def ortholog_gene_clusters_query(spark: SparkSession, root: str) -> DataFrame:
    return ortholog_gene_clusters(Sources(spark, root))


def gene_cluster_changes_query(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return gene_cluster_changes(src, src.raw("ortholog_previous"))


def cluster_size_histogram_query(spark: SparkSession, root: str) -> DataFrame:
    return cluster_size_histogram(Sources(spark, root))


def approx_distinct_genes_per_category_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_genes_per_category(Sources(spark, root))


def approx_constraint_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_constraint_quantiles(Sources(spark, root))


def frequent_synonym_terms_query(spark: SparkSession, root: str) -> DataFrame:
    return frequent_synonym_terms(Sources(spark, root))
