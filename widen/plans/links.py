"""Link datasets: mouse-to-human links joined to gene profiles, annotations and
mapping filters, plus the flat (un-rolled) gene views.

One human gene may be the target of a large share of all links, and some links name no
gene. Every join shuffles both inputs on its key, so adaptive execution can split such keys
(see :func:`~widen.operators.joins.left_join`), whatever their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.operators.columns import display
from widen.operators.joins import Side, bridge_expand, enrich, entity_join, left_join, outer_link_chain, unmatched
from widen.plans.profiles import human_annotations, human_gene_profile, mouse_gene_profile
from widen.sources.tables import Sources


def ortholog_mouse_profile(src: Sources) -> DataFrame:
    """Every link with its mouse gene's profile rows (NULL padded when none)."""
    return left_join(src.pre("ortholog"), mouse_gene_profile(src), "o_mouse_gene_id", "mg_id")


def ortholog_human_profile(src: Sources) -> DataFrame:
    """Every link with its human gene's profile rows (NULL padded when none)."""
    o = src.pre("ortholog")
    return left_join(o, human_gene_profile(src), "o_human_gene_id", "hg_id")


def mouse_gene_mapping(src: Sources) -> DataFrame:
    """Mouse genes with their mapping-filter rows, matched by the filter's gene key."""
    return entity_join(src.pre("mouse_gene"), src.pre("mouse_mapping_filter"), "mg_id", "mmf_mouse_gene_id")


def human_gene_mapping(src: Sources) -> DataFrame:
    """Human genes with their mapping-filter rows, matched by the filter's gene key."""
    return entity_join(src.pre("human_gene"), src.pre("human_mapping_filter"), "hg_id", "hmf_human_gene_id")


def ortholog_mouse_mapping(src: Sources) -> DataFrame:
    return left_join(src.pre("ortholog"), mouse_gene_mapping(src), "o_mouse_gene_id", "mg_id")


def ortholog_human_mapping(src: Sources) -> DataFrame:
    return left_join(src.pre("ortholog"), human_gene_mapping(src), "o_human_gene_id", "hg_id")


def ortholog_mapping(src: Sources, mouse_filter_key: str = "mmf_id", human_filter_key: str = "hmf_id") -> DataFrame:
    """The written mapping dataset: each link with gene accessions and symbols and the
    mapping-filter rows whose ``mouse_filter_key`` / ``human_filter_key`` equals the
    link's gene id. The default keys are the filters' own ids, as the published
    dataset has always been built; pass ``mmf_mouse_gene_id`` / ``hmf_human_gene_id``
    to match by gene key instead. A filter row is attached even when its gene is
    missing, so genes and filters are combined by a full outer join first; the links are
    then shuffled once for each species.
    """
    o = src.pre("ortholog")
    mg = src.pre("mouse_gene").select("mg_id", "mg_mgi_gene_acc_id", "mg_symbol")
    hg = src.pre("human_gene").select("hg_id", "hg_hgnc_acc_id", "hg_symbol")
    mmf = src.pre("mouse_mapping_filter")
    hmf = src.pre("human_mapping_filter")
    mouse = entity_join(mg, mmf, "mg_id", mouse_filter_key, "full").withColumn(
        "__m", F.coalesce("mg_id", mouse_filter_key))
    human = entity_join(hg, hmf, "hg_id", human_filter_key, "full").withColumn(
        "__h", F.coalesce("hg_id", human_filter_key))
    out = left_join(left_join(o, mouse, "o_mouse_gene_id", "__m"), human, "o_human_gene_id", "__h")
    return out.select(*o.columns, "mg_mgi_gene_acc_id", "mg_symbol", *mmf.columns,
                      "hg_hgnc_acc_id", "hg_symbol", *hmf.columns)


def ortholog_mapping_by_gene_key(src: Sources) -> DataFrame:
    """Links with filters matched by their gene key through the joined gene: a missing
    gene leaves its filter side NULL. Columns ``o_, hg_, hmf_, mg_, mmf_``."""
    o = src.pre("ortholog")
    mouse = mouse_gene_mapping(src)
    human = human_gene_mapping(src)
    out = left_join(o, mouse, "o_mouse_gene_id", "mg_id")
    out = left_join(out, human, "o_human_gene_id", "hg_id")
    return out.select(*o.columns, *human.columns, *mouse.columns)


def wide_gene_links(src: Sources, annotations: Sequence[Side] = ()) -> DataFrame:
    """The wide link dataset: links, link annotations (fusil), mouse profiles and human
    profiles in a full outer chain around the link table, keeping orphans of every
    input. Built as left joins plus one anti join per side (see
    :func:`~widen.operators.joins.outer_link_chain`).

    Genes without links are found by id, and orphan profiles are built for them alone.
    ``annotations`` are passed on to the human profile."""
    o = src.pre("ortholog")
    f = src.pre("fusil")
    mp = mouse_gene_profile(src)
    hp = human_gene_profile(src, annotations=annotations)
    cols = o.columns + f.columns + mp.columns + hp.columns
    mouse = unmatched(src.pre("mouse_gene"), "mg_id", o, "o_mouse_gene_id")
    human = unmatched(src.pre("human_gene"), "hg_id", o, "o_human_gene_id")
    orphans = [unmatched(f, "f_ortholog_id", o, "o_id"), mouse_gene_profile(src, genes=mouse),
               human_gene_profile(src, genes=human, annotations=annotations)]
    return outer_link_chain(o, [Side(f, "o_id", "f_ortholog_id"),
                                Side(mp, "o_mouse_gene_id", "mg_id"),
                                Side(hp, "o_human_gene_id", "hg_id")], columns=cols, orphans=orphans)


def wide_gene_links_group_counts(src: Sources) -> DataFrame:
    """Row and distinct-entity counts of the wide dataset's four disjoint groups, in
    one pass; groups with no rows still appear with zeros."""
    wide = wide_gene_links(src)
    group = (F.when(F.col("o_id").isNotNull(), "linked")
             .when(F.col("f_id").isNotNull(), "fusil_orphan")
             .when(F.col("mg_id").isNotNull(), "mouse_orphan")
             .otherwise("human_orphan"))
    entity = (F.when(F.col("o_id").isNotNull(), F.col("o_id"))
              .when(F.col("f_id").isNotNull(), F.col("f_id"))
              .when(F.col("mg_id").isNotNull(), F.col("mg_id"))
              .otherwise(F.col("hg_id")))
    counts = (wide.select(group.alias("group_name"), entity.alias("__e"))
              .groupBy("group_name")
              .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("__e").alias("distinct_entities")))
    spark = wide.sparkSession
    names = spark.createDataFrame([(g,) for g in ("linked", "fusil_orphan", "mouse_orphan", "human_orphan")],
                                  "group_name string")
    joined = names.join(counts, "group_name", "left")
    return joined.select("group_name",
                         F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                         F.coalesce("distinct_entities", F.lit(0)).cast("bigint").alias("distinct_entities"))


# Display description of the wide dataset: (label, columns) per source, in order, and
# the link's public identifier. Labels are the sources' display names.
LINK_DISPLAY = [
    (None, ["o_category", "o_is_max_human_to_mouse", "o_is_max_mouse_to_human", "o_support", "o_support_count"]),
    ("FUSIL bin categories", ["f_bin", "f_bin_code"]),
    ("", ["mg_ensembl_gene_acc_id", "mg_mgi_chromosome", "mg_mgi_gene_acc_id", "mg_mgi_start", "mg_mgi_stop",
          "mg_name", "mg_subtype", "mg_symbol", "mg_type"]),
    ("", ["mgs_synonyms"]),
    ("IMPC primary / adult viability", ["cav_allele_symbol", "cav_category"]),
    ("IMPC secondary / embryo viability", []),
    ("", ["hg_ensembl_gene_acc_id", "hg_hgnc_acc_id", "hg_name", "hg_symbol"]),
    ("", ["hgs_synonyms"]),
    ("Constraint scores (gnomAD)", ["gnp_oe_lof", "gnp_oe_lof_lower", "gnp_oe_lof_upper", "gnp_oe_mis",
                                    "gnp_oe_mis_lower", "gnp_oe_mis_upper", "gnp_oe_syn", "gnp_oe_syn_lower",
                                    "gnp_oe_syn_upper", "gnp_pli"]),
]
LINK_PUBLIC_IDENTIFIER = "o_mouse_gene_id"


def display_gene_links(src: Sources) -> DataFrame:
    """Display projection of the wide dataset, one row per wide row, each column
    labelled with its source's display name in the field metadata."""
    return display(wide_gene_links(src), LINK_DISPLAY, LINK_PUBLIC_IDENTIFIER, None)


def flat_human_gene_view(src: Sources) -> DataFrame:
    """Each human gene x its constraint rows x its bridge rows (with the synonym, if it
    exists); no roll-up. Bridge columns are not output."""
    hg = src.pre("human_gene")
    gnp = src.pre("gnomad_plof")
    hgs = src.pre("human_gene_synonym")
    genes = bridge_expand(hg, src.pre("human_gene_synonym_relation"), hgs, "hg_id", "hgsr_human_gene_id",
                          "hgsr_human_gene_synonym_id", "hgs_id")
    out = left_join(genes, gnp, "hg_id", "gnp_human_gene_id")
    return out.select(*gnp.columns, *hg.columns, *hgs.columns)


def flat_mouse_gene_view(src: Sources) -> DataFrame:
    """Each mouse gene x viability rows x fusil rows (by the fusil row's own mouse
    gene) x bridge rows with their synonyms; no roll-up."""
    mg = src.pre("mouse_gene")
    cav = src.pre("combined_adult_viability")
    f = src.pre("fusil")
    mgs = src.pre("mouse_gene_synonym")
    genes = bridge_expand(mg, src.pre("mouse_gene_synonym_relation"), mgs, "mg_id", "mgsr_mouse_gene_id",
                          "mgsr_mouse_gene_synonym_id", "mgs_id")
    out = left_join(genes, cav, "mg_id", "cav_mouse_gene_id")
    out = left_join(out, f, "mg_id", "f_mouse_gene_id")
    return out.select(*mg.columns, *f.columns, *mgs.columns, *cav.columns)


def flat_annotated_human_view(src: Sources) -> DataFrame:
    """The flat human view with four more annotation sources. Drug-target (``idg_``) rows are matched
    by their own id, as the published view has always been built; the others by gene key."""
    flat = flat_human_gene_view(src)
    age, clin, hgnc = sides = human_annotations(src, "achilles_gene_effect", "clingen", "hgnc_gene")
    idg = src.annotation("idg")
    out = enrich(flat, [*sides, Side(idg, "hg_id", "idg_id")])
    gnp = src.pre("gnomad_plof").columns
    return out.select(*age.df.columns, *clin.df.columns, *gnp, *hgnc.df.columns,
                      *[c for c in flat.columns if c not in gnp], *idg.columns)


def flat_mouse_viability_view(src: Sources) -> DataFrame:
    """The flat mouse view, expanded by embryo viability rows as well."""
    return left_join(flat_mouse_gene_view(src), src.pre("embryo_viability"), "mg_id", "iev_mouse_gene_id")


def mouse_synonym_expansion(src: Sources) -> DataFrame:
    """Each mouse gene once per bridge row (repeats kept) with its synonym, if any."""
    mg = src.pre("mouse_gene").select("mg_id", "mg_symbol")
    out = bridge_expand(mg, src.pre("mouse_gene_synonym_relation"), src.pre("mouse_gene_synonym"), "mg_id",
                        "mgsr_mouse_gene_id", "mgsr_mouse_gene_synonym_id", "mgs_id")
    return out.select("mg_id", "mg_symbol", "mgsr_mouse_gene_synonym_id", "mgs_id", "mgs_synonym")


def mapping_key_discrepancy(src: Sources) -> DataFrame:
    """Per link and side, the filter ids attached by the filter's own id versus by its
    gene key (gene must exist); one row where the two sets differ."""
    o = src.raw("ortholog")
    out = None
    for side, key, gene_t, filt_t, fk in (("mouse", "mouse_gene_id", "mouse_gene", "mouse_mapping_filter", "mouse_gene_id"),
                                          ("human", "human_gene_id", "human_gene", "human_mapping_filter", "human_gene_id")):
        links = o.where(F.col(key).isNotNull()).select(F.col("id").alias("o_id"), F.col(key).alias("__g"))
        filt = src.raw(filt_t)
        by_id = filt.select(F.col("id").alias("__k"), F.col("id").alias("__fid"))
        genes = src.raw(gene_t).select(F.col("id").alias("__gid"))
        by_gene = (filt.join(genes, filt[fk] == genes["__gid"], "left_semi")
                   .groupBy(F.col(fk).alias("__k")).agg(F.array_sort(F.collect_list("id")).alias("__ids")))
        # Filter ids are unique, so matching by id attaches at most one row per link.
        none = F.array().cast("array<bigint>")
        attached = by_id.join(by_gene.withColumnRenamed("__k", "__gk"), F.col("__k") == F.col("__gk"), "full").select(
            F.coalesce("__k", "__gk").alias("__key"),
            F.when(F.col("__fid").isNotNull(), F.array("__fid")).otherwise(none).alias("__written"), "__ids")
        both = left_join(links, attached, "__g", "__key").withColumn("written_filter_ids", F.coalesce("__written", none))
        part = both.select("o_id", F.lit(side).alias("side"), "written_filter_ids",
                           F.coalesce("__ids", F.array().cast("array<bigint>")).alias("gene_key_filter_ids"))
        part = part.where(F.col("written_filter_ids") != F.col("gene_key_filter_ids"))
        out = part if out is None else out.unionByName(part)
    return out


# -- (spark, root) queries ---------------------------------------------------------------

def prefixed_ortholog_query(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).pre("ortholog")


def ortholog_mouse_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return ortholog_mouse_profile(Sources(spark, root))


def ortholog_human_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return ortholog_human_profile(Sources(spark, root))


def mouse_gene_mapping_query(spark: SparkSession, root: str) -> DataFrame:
    return mouse_gene_mapping(Sources(spark, root))


def human_gene_mapping_query(spark: SparkSession, root: str) -> DataFrame:
    return human_gene_mapping(Sources(spark, root))


def ortholog_mouse_mapping_query(spark: SparkSession, root: str) -> DataFrame:
    return ortholog_mouse_mapping(Sources(spark, root))


def ortholog_human_mapping_query(spark: SparkSession, root: str) -> DataFrame:
    return ortholog_human_mapping(Sources(spark, root))


def ortholog_mapping_query(spark: SparkSession, root: str) -> DataFrame:
    return ortholog_mapping(Sources(spark, root))


def ortholog_mapping_by_gene_key_query(spark: SparkSession, root: str) -> DataFrame:
    return ortholog_mapping_by_gene_key(Sources(spark, root))


def wide_gene_links_query(spark: SparkSession, root: str) -> DataFrame:
    return wide_gene_links(Sources(spark, root))


def wide_gene_links_group_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return wide_gene_links_group_counts(Sources(spark, root))


def display_gene_links_query(spark: SparkSession, root: str) -> DataFrame:
    return display_gene_links(Sources(spark, root))


def flat_human_gene_view_query(spark: SparkSession, root: str) -> DataFrame:
    return flat_human_gene_view(Sources(spark, root))


def flat_mouse_gene_view_query(spark: SparkSession, root: str) -> DataFrame:
    return flat_mouse_gene_view(Sources(spark, root))


def flat_annotated_human_view_query(spark: SparkSession, root: str) -> DataFrame:
    return flat_annotated_human_view(Sources(spark, root))


def flat_mouse_viability_view_query(spark: SparkSession, root: str) -> DataFrame:
    return flat_mouse_viability_view(Sources(spark, root))


def mouse_synonym_expansion_query(spark: SparkSession, root: str) -> DataFrame:
    return mouse_synonym_expansion(Sources(spark, root))


def mapping_key_discrepancy_query(spark: SparkSession, root: str) -> DataFrame:
    return mapping_key_discrepancy(Sources(spark, root))
