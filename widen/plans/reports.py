"""Reports over the gene catalogue: link statistics, viability summaries, search
documents and the term index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.functions.sets import empty_if_null, list_items, norm_term, norm_text, sorted_set
from widen.operators.joins import entity_join, left_join, split_join
from widen.operators.matching import strongest_matching
from widen.operators.rollup import attach_set
from widen.operators.topk import top_k_per_group
from widen.plans.profiles import human_synonym_sets, mouse_synonym_sets
from widen.sources.tables import Sources


def lethal_flags(src: Sources) -> DataFrame:
    """Per mouse gene id with a non-NULL category: ``__lethal`` is true when any call's
    normalised (trimmed, lower-case) category is 'lethal'."""
    cav = src.raw("combined_adult_viability").where(F.col("category").isNotNull())
    return cav.groupBy(F.col("mouse_gene_id").alias("__m")).agg(
        F.max(norm_text("category") == "lethal").alias("__lethal"))


def max_pli(src: Sources) -> DataFrame:
    """Per human gene id: the greatest non-NULL pli (genes with none are absent)."""
    gnp = src.raw("gnomad_plof").where(F.col("pli").isNotNull())
    return gnp.groupBy(F.col("human_gene_id").alias("__h")).agg(F.max("pli").alias("max_pli"))


def one_to_one_orthologs(src: Sources) -> DataFrame:
    """Gene pairs whose mouse and human genes each have exactly one distinct partner.

    Partner counts come from aggregations over the distinct pairs (never a window over
    a gene's links), so a gene with a huge number of links costs one partial count."""
    o = src.raw("ortholog").where(F.col("mouse_gene_id").isNotNull() & F.col("human_gene_id").isNotNull())
    mg = src.raw("mouse_gene").select(F.col("id").alias("__mid"), F.col("symbol").alias("mouse_symbol"))
    hg = src.raw("human_gene").select(F.col("id").alias("__hid"), F.col("symbol").alias("human_symbol"))
    o = split_join(o, mg.select("__mid"), "mouse_gene_id", "__mid", "left_semi")
    o = split_join(o, hg.select("__hid"), "human_gene_id", "__hid", "left_semi")
    pairs = o.groupBy("mouse_gene_id", "human_gene_id").agg(F.count(F.lit(1)).alias("link_count"))
    m_single = pairs.groupBy(F.col("mouse_gene_id").alias("__m")).count().where(F.col("count") == 1)
    h_single = pairs.groupBy(F.col("human_gene_id").alias("__h")).count().where(F.col("count") == 1)
    out = split_join(pairs, m_single, "mouse_gene_id", "__m", "left_semi")
    out = split_join(out, h_single, "human_gene_id", "__h", "left_semi")
    out = out.join(mg, out["mouse_gene_id"] == mg["__mid"]).join(hg, out["human_gene_id"] == hg["__hid"])
    return out.select("mouse_gene_id", "human_gene_id", "mouse_symbol", "human_symbol", "link_count")


def best_partner_assignment(src: Sources) -> DataFrame:
    """At most one partner per gene: links between existing genes, taken from the best supported down (ties to
    the smaller id, NULL support last), skipping any whose mouse or human gene has a partner already."""
    o = src.raw("ortholog")
    mg = src.raw("mouse_gene").select(F.col("id").alias("__mid"), F.col("mgi_gene_acc_id").alias("mouse_accession"))
    hg = src.raw("human_gene").select(F.col("id").alias("__hid"), F.col("hgnc_acc_id").alias("human_accession"))
    known = o.join(mg, o["mouse_gene_id"] == mg["__mid"], "left_semi").join(
        hg, o["human_gene_id"] == hg["__hid"], "left_semi")
    chosen = strongest_matching(known, "mouse_gene_id", "human_gene_id",
                                [F.col("support_count"), F.bitwise_not("id")], "id").select(F.col("id").alias("o_id"))
    out = o.join(chosen, o["id"] == chosen["o_id"])
    out = out.join(mg, out["mouse_gene_id"] == mg["__mid"]).join(hg, out["human_gene_id"] == hg["__hid"])
    return out.select("o_id", "mouse_gene_id", "human_gene_id", "mouse_accession", "human_accession", "support_count")


def essential_ortholog_pairs(src: Sources, min_pli: float = 0.9) -> DataFrame:
    """Links from an existing lethal mouse gene to an existing human gene whose
    greatest pli is at least ``min_pli``."""
    o = src.raw("ortholog")
    lethal = lethal_flags(src).where("__lethal").select("__m")
    mg = src.raw("mouse_gene").select(F.col("id").alias("__mid"), F.col("symbol").alias("mouse_symbol"))
    hg = src.raw("human_gene").select(F.col("id").alias("__hid"), F.col("symbol").alias("human_symbol"))
    pli = max_pli(src).where(F.col("max_pli") >= min_pli)
    mouse = entity_join(mg, lethal, "__mid", "__m", "left_semi")
    human = entity_join(hg, pli, "__hid", "__h", "inner")
    out = split_join(split_join(o, mouse, "mouse_gene_id", "__mid"), human, "human_gene_id", "__hid")
    return out.select(F.col("id").alias("o_id"), "mouse_gene_id", "human_gene_id", "mouse_symbol",
                      "human_symbol", "max_pli", "support_count")


def lethality_by_constraint_decile(src: Sources) -> DataFrame:
    """Share of lethal mouse genes per decile of the partner's max pli, over distinct
    (mouse, human) pairs of best-supported links whose mouse gene has been called."""
    o = src.raw("ortholog").where((F.col("is_max_mouse_to_human") == "max") & F.col("mouse_gene_id").isNotNull()
                                  & F.col("human_gene_id").isNotNull())
    pairs = o.select("mouse_gene_id", "human_gene_id").distinct()
    pairs = split_join(pairs, max_pli(src), "human_gene_id", "__h")
    pairs = split_join(pairs, lethal_flags(src), "mouse_gene_id", "__m")
    decile = F.least(F.lit(9), F.floor(F.col("max_pli") * 10)).cast("int")
    out = pairs.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.col("__lethal").cast("long")).alias("lethal_pairs"))
    return out.select("decile", "pairs", "lethal_pairs", (F.col("lethal_pairs") / F.col("pairs")).alias("lethal_share"))


def top_links_per_human_gene(src: Sources, k: int = 3) -> DataFrame:
    """The k best-supported links of every human gene, ties broken by smaller link id."""
    o = src.raw("ortholog").select("human_gene_id", F.col("id").alias("o_id"), "mouse_gene_id", "support_count")
    ranked = top_k_per_group(o, ["human_gene_id"], [F.col("support_count").desc_nulls_last(), F.col("o_id")], k)
    return ranked.select("human_gene_id", "rank", "o_id", "mouse_gene_id", "support_count")


def viability_category_counts(src: Sources) -> DataFrame:
    """Calls, distinct genes and distinct non-NULL alleles per normalised category."""
    cav = src.raw("combined_adult_viability")
    return cav.groupBy(norm_text("category").alias("category")).agg(
        F.count(F.lit(1)).alias("calls"), F.countDistinct("mouse_gene_id").alias("genes"),
        F.countDistinct("allele_accession_id").alias("alleles"))


def link_category_support_matrix(src: Sources) -> DataFrame:
    """Links and distinct genes per (category, support_count)."""
    o = src.raw("ortholog")
    return o.groupBy("category", "support_count").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("mouse_gene_id").alias("distinct_mouse_genes"),
        F.countDistinct("human_gene_id").alias("distinct_human_genes"))


def prediction_source_usage(src: Sources) -> DataFrame:
    """Links per prediction source named in the comma-separated support lists."""
    o = src.raw("ortholog")
    primary = (F.col("is_max_human_to_mouse") == "max") & (F.col("is_max_mouse_to_human") == "max")
    rows = o.select(F.explode(list_items("support")).alias("source"),
                    F.coalesce(primary, F.lit(False)).cast("long").alias("__p"))
    return rows.groupBy("source").agg(F.count(F.lit(1)).alias("links"), F.sum("__p").alias("primary_links"))


def chromosome_viability_summary(src: Sources) -> DataFrame:
    """Per mouse chromosome: genes, genes with any call, lethal genes and their share."""
    cav = src.raw("combined_adult_viability")
    flags = cav.groupBy(F.col("mouse_gene_id").alias("__m")).agg(
        F.max(F.coalesce(norm_text("category") == "lethal", F.lit(False))).alias("__lethal"))
    genes = left_join(src.raw("mouse_gene").select("id", "mgi_chromosome"), flags, "id", "__m")
    out = genes.groupBy("mgi_chromosome").agg(
        F.count(F.lit(1)).alias("genes"), F.count("__m").alias("called_genes"),
        F.count(F.when(F.col("__lethal"), 1)).alias("lethal_genes"))
    share = F.when(F.col("called_genes") > 0, F.col("lethal_genes") / F.col("called_genes"))
    return out.select("mgi_chromosome", "genes", "called_genes", "lethal_genes", share.alias("lethal_share"))


def gene_search_documents(src: Sources) -> DataFrame:
    """One search document per mouse gene with its synonyms, allele symbols and the
    symbols of linked existing human genes, all as sorted sets."""
    mg = src.raw("mouse_gene").select(F.col("id").alias("mg_id"), F.col("mgi_gene_acc_id").alias("accession"),
                                      "symbol", "name")
    syn = mouse_synonym_sets(src)
    alleles = (src.raw("combined_adult_viability").groupBy(F.col("mouse_gene_id").alias("__g"))
               .agg(sorted_set("allele_symbol").alias("allele_symbols")))
    pairs = src.raw("ortholog").where(F.col("mouse_gene_id").isNotNull()).select(
        "mouse_gene_id", "human_gene_id").distinct()
    hg = src.raw("human_gene").select(F.col("id").alias("__h"), F.col("symbol").alias("__hs"))
    human = (pairs.join(hg, pairs["human_gene_id"] == hg["__h"]).groupBy(F.col("mouse_gene_id").alias("__g"))
             .agg(sorted_set("__hs").alias("human_symbols")))
    out = mg.join(syn, "mg_id", "left")
    out = attach_set(out, alleles, ["mg_id"], ["__g"], "allele_symbols")
    out = attach_set(out, human, ["mg_id"], ["__g"], "human_symbols")
    return out.select("mg_id", "accession", "symbol", "name", empty_if_null("mgs_synonyms").alias("synonyms"),
                      "allele_symbols", "human_symbols")


def _species_terms(src: Sources, species: str, gene_t: str, acc_col: str, bridge_t: str, gene_fk: str,
                   syn_t: str, syn_fk: str) -> DataFrame:
    genes = src.raw(gene_t)
    direct = genes.select(F.col("id").alias("gene_id"),
                          F.array(F.struct(norm_term("symbol").alias("term"), F.lit("symbol").alias("kind")),
                                  F.struct(norm_term(acc_col).alias("term"), F.lit("accession").alias("kind")))
                          .alias("__t")).select("gene_id", F.explode("__t").alias("__t"))
    direct = direct.select("gene_id", "__t.term", "__t.kind")
    bridge = src.raw(bridge_t)
    syn = src.raw(syn_t)
    ids = genes.select(F.col("id").alias("__gid"))
    bridged = (bridge.join(syn, bridge[syn_fk] == syn["id"])
               .join(ids, bridge[gene_fk] == ids["__gid"], "left_semi")
               .select(F.col(gene_fk).alias("gene_id"), norm_term("synonym").alias("term"),
                       F.lit("synonym").alias("kind")))
    terms = direct.unionByName(bridged).where(F.col("term").isNotNull())
    return terms.groupBy(F.lit(species).alias("species"), "term").agg(
        F.array_sort(F.collect_set("gene_id")).alias("gene_ids"),
        F.array_sort(F.collect_set("kind")).alias("match_kinds"))


def resolve_gene_terms(src: Sources) -> DataFrame:
    """Term index: every normalised symbol, accession and bridged synonym of each
    species, with the genes it can denote and how it matched."""
    mouse = _species_terms(src, "mouse", "mouse_gene", "mgi_gene_acc_id", "mouse_gene_synonym_relation",
                           "mouse_gene_id", "mouse_gene_synonym", "mouse_gene_synonym_id")
    human = _species_terms(src, "human", "human_gene", "hgnc_acc_id", "human_gene_synonym_relation",
                           "human_gene_id", "human_gene_synonym", "human_gene_synonym_id")
    return mouse.unionByName(human)


def human_gene_search_documents(src: Sources) -> DataFrame:
    """One search document per human gene: identifiers, name, bridged synonyms and the
    symbols of existing mouse genes linked to it, all sets sorted."""
    hg = src.raw("human_gene").select(F.col("id").alias("hg_id"), F.col("hgnc_acc_id").alias("accession"),
                                      "symbol", "name")
    syn = human_synonym_sets(src)
    pairs = src.raw("ortholog").where(F.col("human_gene_id").isNotNull() & F.col("mouse_gene_id").isNotNull()) \
        .select("mouse_gene_id", "human_gene_id").distinct()
    mg = src.raw("mouse_gene").select(F.col("id").alias("__m"), F.col("symbol").alias("__ms"))
    mouse = (pairs.join(mg, pairs["mouse_gene_id"] == mg["__m"]).groupBy(F.col("human_gene_id").alias("__g"))
             .agg(sorted_set("__ms").alias("mouse_symbols")))
    out = hg.join(syn, "hg_id", "left")
    out = attach_set(out, mouse, ["hg_id"], ["__g"], "mouse_symbols")
    return out.select("hg_id", "accession", "symbol", "name", empty_if_null("hgs_synonyms").alias("synonyms"),
                      "mouse_symbols")


def wide_gene_links_fanout(src: Sources) -> DataFrame:
    """Rows each link contributes to the wide dataset, from counts alone: annotation
    rows x mouse profile rows x human profile rows (each at least 1; a missing gene
    counts 0 profile rows but still one padded row). Lets a build find fan-out hot
    spots without producing the wide rows; the wide rows sum to the linked rows of
    the wide dataset."""
    o = src.raw("ortholog").select(F.col("id").alias("o_id"), "mouse_gene_id", "human_gene_id")
    fusil = src.raw("fusil").where(F.col("ortholog_id").isNotNull()).groupBy(F.col("ortholog_id").alias("__o")) \
        .agg(F.count(F.lit(1)).alias("fusil_rows"))
    alleles = (src.raw("combined_adult_viability").select("mouse_gene_id", "allele_accession_id", "allele_symbol")
               .distinct().groupBy(F.col("mouse_gene_id").alias("__a")).agg(F.count(F.lit(1)).alias("__n")))
    mouse = entity_join(src.raw("mouse_gene").select(F.col("id").alias("__m")), alleles, "__m", "__a") \
        .select("__m", F.coalesce("__n", F.lit(1)).alias("mouse_profile_rows"))
    transcripts = src.raw("gnomad_plof").groupBy(F.col("human_gene_id").alias("__t")).agg(
        F.count(F.lit(1)).alias("__n"))
    human = entity_join(src.raw("human_gene").select(F.col("id").alias("__h")), transcripts, "__h", "__t") \
        .select("__h", F.coalesce("__n", F.lit(1)).alias("human_profile_rows"))
    out = left_join(left_join(left_join(o, fusil, "o_id", "__o"), mouse, "mouse_gene_id", "__m"),
                    human, "human_gene_id", "__h")
    f, m, h = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
               ("fusil_rows", "mouse_profile_rows", "human_profile_rows"))
    one = F.lit(1).cast("bigint")
    return out.select("o_id", "mouse_gene_id", "human_gene_id", f.alias("fusil_rows"),
                      m.alias("mouse_profile_rows"), h.alias("human_profile_rows"),
                      (F.greatest(f, one) * F.greatest(m, one) * F.greatest(h, one)).alias("wide_rows"))


# -- (spark, root) queries ---------------------------------------------------------------

def one_to_one_orthologs_query(spark: SparkSession, root: str) -> DataFrame:
    return one_to_one_orthologs(Sources(spark, root))


def best_partner_assignment_query(spark: SparkSession, root: str) -> DataFrame:
    return best_partner_assignment(Sources(spark, root))


def essential_ortholog_pairs_query(spark: SparkSession, root: str) -> DataFrame:
    return essential_ortholog_pairs(Sources(spark, root))


def lethality_by_constraint_decile_query(spark: SparkSession, root: str) -> DataFrame:
    return lethality_by_constraint_decile(Sources(spark, root))


def top_links_per_human_gene_query(spark: SparkSession, root: str) -> DataFrame:
    return top_links_per_human_gene(Sources(spark, root))


def viability_category_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return viability_category_counts(Sources(spark, root))


def link_category_support_matrix_query(spark: SparkSession, root: str) -> DataFrame:
    return link_category_support_matrix(Sources(spark, root))


def prediction_source_usage_query(spark: SparkSession, root: str) -> DataFrame:
    return prediction_source_usage(Sources(spark, root))


def chromosome_viability_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return chromosome_viability_summary(Sources(spark, root))


def gene_search_documents_query(spark: SparkSession, root: str) -> DataFrame:
    return gene_search_documents(Sources(spark, root))


def resolve_gene_terms_query(spark: SparkSession, root: str) -> DataFrame:
    return resolve_gene_terms(Sources(spark, root))


def human_gene_search_documents_query(spark: SparkSession, root: str) -> DataFrame:
    return human_gene_search_documents(Sources(spark, root))


def wide_gene_links_fanout_query(spark: SparkSession, root: str) -> DataFrame:
    return wide_gene_links_fanout(Sources(spark, root))
