"""Data-quality reports: broken references, repeats, conflicting calls, ambiguous
names and values that break their own bounds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.functions.sets import list_items, norm_term, sorted_set
from widen.operators.joins import left_join, split_join
from widen.operators.rollup import attach_set
from widen.plans.profiles import human_synonym_sets, mouse_synonym_sets
from widen.session import checkpoint_dir
from widen.sources.catalog import ID_TABLES, REFERENCES, TABLE_PREFIXES
from widen.sources.tables import Sources


def ortholog_link_orphans(src: Sources) -> DataFrame:
    """Links whose mouse key is NULL or unknown, or whose human key is unknown or NULL."""
    o = src.raw("ortholog").select("id", "mouse_gene_id", "human_gene_id")
    mg = src.raw("mouse_gene").select(F.col("id").alias("__m"))
    hg = src.raw("human_gene").select(F.col("id").alias("__h"))
    out = left_join(left_join(o, mg, "mouse_gene_id", "__m"), hg, "human_gene_id", "__h")

    def problem(key: str, found: str):
        return (F.when(F.col(key).isNull(), "null_key").when(F.col(found).isNull(), "missing"))

    out = out.select(F.col("id").alias("o_id"), problem("mouse_gene_id", "__m").alias("mouse_problem"),
                     problem("human_gene_id", "__h").alias("human_problem"))
    return out.where(F.col("mouse_problem").isNotNull() | F.col("human_problem").isNotNull())


def genes_without_links(src: Sources) -> DataFrame:
    """Genes whose id no link names on their species' side."""
    o = src.raw("ortholog")
    parts = []
    for species, table, key, acc in (("mouse", "mouse_gene", "mouse_gene_id", "mgi_gene_acc_id"),
                                     ("human", "human_gene", "human_gene_id", "hgnc_acc_id")):
        genes = src.raw(table)
        used = o.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull())
        parts.append(genes.join(used, genes["id"] == used["__k"], "left_anti").select(
            F.lit(species).alias("species"), F.col("id").alias("gene_id"), F.col(acc).alias("accession"), "symbol"))
    return parts[0].unionByName(parts[1])


def repeated_gene_pairs(src: Sources) -> DataFrame:
    """Gene pairs (non-NULL mouse key) carried by two or more links."""
    o = src.raw("ortholog").where(F.col("mouse_gene_id").isNotNull())
    out = o.groupBy("mouse_gene_id", "human_gene_id").agg(
        F.count(F.lit(1)).alias("link_count"), F.array_sort(F.collect_list("id")).alias("link_ids"),
        F.max("support_count").alias("max_support_count"))
    return out.where(F.col("link_count") >= 2)


def conflicting_viability_calls(src: Sources) -> DataFrame:
    """Gene-allele pairs whose calls carry two or more normalised categories, with the
    normalised category of the most recent call."""
    cav = src.raw("combined_adult_viability").where(F.col("allele_accession_id").isNotNull())
    norm = norm_term("category", drop_empty=False)
    latest = F.max_by(F.struct(norm.alias("c")), F.struct("updated_at", "id"))
    out = cav.groupBy("mouse_gene_id", "allele_accession_id").agg(
        sorted_set(norm).alias("normalised_categories"), F.count(F.lit(1)).alias("call_count"),
        latest.alias("__latest"))
    return out.where(F.size("normalised_categories") >= 2).select(
        "mouse_gene_id", "allele_accession_id", "normalised_categories", "call_count",
        F.col("__latest.c").alias("latest_category"))


def ambiguous_synonyms(src: Sources) -> DataFrame:
    """Normalised synonym texts reached through the bridge from two or more genes."""
    parts = []
    for species, bridge_t, gene_fk, syn_t, syn_fk in (
            ("mouse", "mouse_gene_synonym_relation", "mouse_gene_id", "mouse_gene_synonym", "mouse_gene_synonym_id"),
            ("human", "human_gene_synonym_relation", "human_gene_id", "human_gene_synonym", "human_gene_synonym_id")):
        bridge, syn = src.raw(bridge_t), src.raw(syn_t)
        pairs = (bridge.join(syn, bridge[syn_fk] == syn["id"])
                 .select(norm_term("synonym").alias("term"), F.col(gene_fk).alias("__g"))
                 .where(F.col("term").isNotNull()).distinct())
        out = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("gene_count"),
                                        F.array_sort(F.collect_list("__g")).alias("gene_ids"))
        parts.append(out.where(F.col("gene_count") >= 2).select(
            F.lit(species).alias("species"), "term", "gene_count", "gene_ids"))
    return parts[0].unionByName(parts[1])


def fusil_link_mismatch(src: Sources) -> DataFrame:
    """Link annotations whose own mouse gene differs from their link's mouse gene."""
    f = src.raw("fusil")
    o = src.raw("ortholog").select(F.col("id").alias("__o"), F.col("mouse_gene_id").alias("o_mouse_gene_id"))
    out = f.join(o, f["ortholog_id"] == o["__o"])
    return out.where(~F.col("mouse_gene_id").eqNullSafe(F.col("o_mouse_gene_id"))).select(
        F.col("id").alias("f_id"), F.col("ortholog_id").alias("f_ortholog_id"),
        F.col("mouse_gene_id").alias("f_mouse_gene_id"), "o_mouse_gene_id")


def gene_symbol_collisions(src: Sources) -> DataFrame:
    """Normalised symbols held by two or more genes of one species."""
    parts = []
    for species, table in (("mouse", "mouse_gene"), ("human", "human_gene")):
        g = src.raw(table).select(norm_term("symbol", drop_empty=False).alias("symbol_key"), "id").where(
            F.col("symbol_key").isNotNull())
        out = g.groupBy("symbol_key").agg(F.countDistinct("id").alias("gene_count"),
                                          F.array_sort(F.collect_set("id")).alias("gene_ids"))
        parts.append(out.where(F.col("gene_count") >= 2).select(
            F.lit(species).alias("species"), "symbol_key", "gene_count", "gene_ids"))
    return parts[0].unionByName(parts[1])


def constraint_bound_violations(src: Sources) -> DataFrame:
    """Constraint rows whose scores break their bounds (order, negative lower bound),
    whose pli is outside [0, 1], or whose score triple is only partly filled."""
    g = src.raw("gnomad_plof")
    checks = []
    for s in ("oe_lof", "oe_mis", "oe_syn"):
        v, lo, hi = F.col(s), F.col(f"{s}_lower"), F.col(f"{s}_upper")
        full = v.isNotNull() & lo.isNotNull() & hi.isNotNull()
        nulls = v.isNull().cast("int") + lo.isNull().cast("int") + hi.isNull().cast("int")
        checks.append(F.when(full & ((lo > v) | (v > hi)), F.struct(F.lit(s).alias("score_name"), F.lit("order").alias("violation"))))
        checks.append(F.when(full & (lo < 0), F.struct(F.lit(s).alias("score_name"), F.lit("negative").alias("violation"))))
        checks.append(F.when((nulls > 0) & (nulls < 3), F.struct(F.lit(s).alias("score_name"), F.lit("partial_null").alias("violation"))))
    p = F.col("pli")
    checks.append(F.when(p.isNotNull() & ((p < 0) | (p > 1)), F.struct(F.lit("pli").alias("score_name"), F.lit("range").alias("violation"))))
    found = g.select("id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("__v"))
    return found.select("id", "__v.score_name", "__v.violation")


def support_count_mismatch(src: Sources) -> DataFrame:
    """Links whose support_count differs from the number of distinct listed sources."""
    o = src.raw("ortholog")
    listed = F.coalesce(F.array_size(list_items("support")).cast("bigint"), F.lit(0).cast("bigint"))
    out = o.select(F.col("id").alias("o_id"), "support_count", "support", listed.alias("listed_sources"))
    bad = (F.col("support").isNull() & F.col("support_count").isNotNull()) | (
        F.col("support").isNotNull() & ~F.col("support_count").eqNullSafe(F.col("listed_sources")))
    return out.where(bad).select("o_id", "support_count", "listed_sources")


def max_flag_inconsistency(src: Sources) -> DataFrame:
    """Links flagged best for a gene although another link of that gene has more support.

    Best support per gene is an aggregate joined back (not a window), so the hot human
    gene is counted by a partial aggregation instead of one sorted partition."""
    o = src.raw("ortholog")
    parts = []
    for direction, key, flag in (("mouse_to_human", "mouse_gene_id", "is_max_mouse_to_human"),
                                 ("human_to_mouse", "human_gene_id", "is_max_human_to_mouse")):
        links = o.where(F.col(key).isNotNull())
        best = links.groupBy(F.col(key).alias("__k")).agg(F.max("support_count").alias("best_support"))
        flagged = links.where(F.col(flag) == "max")
        out = split_join(flagged, best, key, "__k")
        parts.append(out.where(F.col("support_count") < F.col("best_support")).select(
            F.col("id").alias("o_id"), F.lit(direction).alias("direction"), "support_count", "best_support"))
    return parts[0].unionByName(parts[1])


def human_synonyms_by_accession(src: Sources) -> DataFrame:
    """Human synonyms attached by public accession (exact text) instead of the bridge."""
    hg = src.raw("human_gene").select(F.col("id").alias("hg_id"), F.col("hgnc_acc_id").alias("hg_hgnc_acc_id"))
    sets = (src.raw("human_gene_synonym").where(F.col("hgnc_acc_id").isNotNull())
            .groupBy(F.col("hgnc_acc_id").alias("__acc")).agg(sorted_set("synonym").alias("hgs_synonyms")))
    return attach_set(hg, sets, ["hg_hgnc_acc_id"], ["__acc"], "hgs_synonyms")


def _accession_sets(src: Sources, gene_t: str, acc_col: str, syn_t: str, syn_acc: str) -> DataFrame:
    genes = src.raw(gene_t).select(F.col("id").alias("gene_id"), F.col(acc_col).alias("__a"))
    sets = (src.raw(syn_t).where(F.col(syn_acc).isNotNull()).groupBy(F.col(syn_acc).alias("__acc"))
            .agg(sorted_set("synonym").alias("accession_synonyms")))
    return attach_set(genes, sets, ["__a"], ["__acc"], "accession_synonyms").drop("__a")


def synonym_path_disagreement(src: Sources) -> DataFrame:
    """Genes whose bridged synonym set differs from their set found by accession."""
    parts = []
    for species, bridge_sets, gene_t, acc_col, syn_t in (
            ("mouse", mouse_synonym_sets(src).toDF("gene_id", "bridge_synonyms"), "mouse_gene", "mgi_gene_acc_id",
             "mouse_gene_synonym"),
            ("human", human_synonym_sets(src).toDF("gene_id", "bridge_synonyms"), "human_gene", "hgnc_acc_id",
             "human_gene_synonym")):
        acc = _accession_sets(src, gene_t, acc_col, syn_t, acc_col)
        both = bridge_sets.join(acc, "gene_id")
        parts.append(both.where(F.col("bridge_synonyms") != F.col("accession_synonyms")).select(
            F.lit(species).alias("species"), "gene_id", "bridge_synonyms", "accession_synonyms",
            F.array_sort(F.array_except("bridge_synonyms", "accession_synonyms")).alias("only_bridge"),
            F.array_sort(F.array_except("accession_synonyms", "bridge_synonyms")).alias("only_accession")))
    return parts[0].unionByName(parts[1])


def dangling_bridge_rows(src: Sources) -> DataFrame:
    """Distinct bridge rows whose synonym or gene does not exist, with their copy count."""
    parts = []
    for species, bridge_t, gene_fk, syn_fk, gene_t, syn_t in (
            ("mouse", "mouse_gene_synonym_relation", "mouse_gene_id", "mouse_gene_synonym_id", "mouse_gene",
             "mouse_gene_synonym"),
            ("human", "human_gene_synonym_relation", "human_gene_id", "human_gene_synonym_id", "human_gene",
             "human_gene_synonym")):
        rows = src.raw(bridge_t).groupBy(F.col(gene_fk).alias("gene_id"), F.col(syn_fk).alias("synonym_id")).agg(
            F.count(F.lit(1)).alias("copies"))
        genes = src.raw(gene_t).select(F.col("id").alias("__g"))
        syns = src.raw(syn_t).select(F.col("id").alias("__s"))
        out = left_join(left_join(rows, genes, "gene_id", "__g"), syns, "synonym_id", "__s")
        missing = (F.when(F.col("__g").isNull() & F.col("__s").isNull(), "both")
                   .when(F.col("__s").isNull(), "synonym").when(F.col("__g").isNull(), "gene"))
        parts.append(out.select(F.lit(species).alias("species"), "gene_id", "synonym_id", missing.alias("missing"),
                                "copies").where(F.col("missing").isNotNull()))
    return parts[0].unionByName(parts[1])


def _report(table: str, check: str, column: str, value) -> "F.Column":
    return F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                    F.lit(column).alias("column_name"), F.coalesce(value, F.lit(0)).cast("bigint").alias("bad_rows"))


def validate_source_tables(src: Sources, sent_ids: int = 500_000) -> DataFrame:
    """One row per (table, check, column): NULL foreign keys, dangling foreign keys,
    rows whose id repeats, and repeated whole rows. Zero counts are reported too.

    Per table, one pass counts the NULL keys (a global partial aggregate over the key
    columns only). Identical rows share their id, so the ids of all tables are counted first and whole
    rows compared only where an id repeats. As few ids should, they are sent to the rows, which then need no shuffle;
    more than ``sent_ids`` of them are joined instead. A table without ids is narrow and compared whole. Dangling keys are found per
    target: the keys of every column that points at one target are tagged with their
    table and column, unioned, and anti-joined once against the target's keys, so
    each target key column is read once. Nothing is collected."""
    parts = []
    by_table: dict[str, list] = {}
    by_target: dict[tuple[str, str], list] = {}
    for ref in REFERENCES:
        by_table.setdefault(ref.table, []).append(ref)
        by_target.setdefault((ref.target, ref.target_column), []).append(ref)
    checkpoint_dir(src.spark)
    ids = reduce(DataFrame.unionByName, [src.raw(t).select(F.lit(t).alias("__table"), F.col("id").alias("__id")) for t in ID_TABLES])
    repeats = ids.groupBy("__table", "__id").agg(F.count(F.lit(1)).alias("__m")).where(F.col("__m") > 1).checkpoint()
    few = repeats.count() <= sent_ids
    for table in TABLE_PREFIXES:
        t = src.raw(table)
        refs = by_table.get(table, [])
        if refs:
            nulls = t.agg(*[F.count(F.when(F.col(r.column).isNull(), 1)).alias(r.column) for r in refs])
            parts.append(nulls.select(F.explode(F.array(*[_report(table, "null_key", r.column, F.col(r.column))
                                                          for r in refs])).alias("r")))
        suspects = t
        if table in ID_TABLES:
            ids = repeats.where(F.col("__table") == table)
            parts.append(ids.agg(F.sum("__m").alias("v")).select(_report(table, "duplicate_id", "id", F.col("v")).alias("r")))
            suspects = t.join(F.broadcast(ids) if few else ids, t["id"].eqNullSafe(ids["__id"]), "left_semi")
        rows = suspects.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("__n"))
        repeated = rows.agg(F.sum(F.col("__n") - 1).alias("v"))
        parts.append(repeated.select(_report(table, "repeated_row", "*", F.col("v")).alias("r")))
    for (target_t, target_c), refs in by_target.items():
        target = src.raw(target_t).select(F.col(target_c).alias("__t")).where(F.col("__t").isNotNull())
        if target_c != "id":
            target = target.distinct()
        keys = None
        for ref in refs:
            k = src.raw(ref.table).select(F.lit(ref.table).alias("__tab"), F.lit(ref.column).alias("__col"),
                                          F.col(ref.column).alias("__k")).where(F.col("__k").isNotNull())
            keys = k if keys is None else keys.unionByName(k)
        dangling = keys.join(target, keys["__k"] == target["__t"], "left_anti")
        counts = dangling.agg(*[F.count(F.when((F.col("__tab") == r.table) & (F.col("__col") == r.column), 1))
                                .alias(f"__{i}") for i, r in enumerate(refs)])
        parts.append(counts.select(F.explode(F.array(*[_report(r.table, "dangling_key", r.column, F.col(f"__{i}"))
                                                       for i, r in enumerate(refs)])).alias("r")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("r.*")


# -- (spark, root) queries ---------------------------------------------------------------

def ortholog_link_orphans_query(spark: SparkSession, root: str) -> DataFrame:
    return ortholog_link_orphans(Sources(spark, root))


def genes_without_links_query(spark: SparkSession, root: str) -> DataFrame:
    return genes_without_links(Sources(spark, root))


def repeated_gene_pairs_query(spark: SparkSession, root: str) -> DataFrame:
    return repeated_gene_pairs(Sources(spark, root))


def conflicting_viability_calls_query(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_viability_calls(Sources(spark, root))


def ambiguous_synonyms_query(spark: SparkSession, root: str) -> DataFrame:
    return ambiguous_synonyms(Sources(spark, root))


def fusil_link_mismatch_query(spark: SparkSession, root: str) -> DataFrame:
    return fusil_link_mismatch(Sources(spark, root))


def gene_symbol_collisions_query(spark: SparkSession, root: str) -> DataFrame:
    return gene_symbol_collisions(Sources(spark, root))


def constraint_bound_violations_query(spark: SparkSession, root: str) -> DataFrame:
    return constraint_bound_violations(Sources(spark, root))


def support_count_mismatch_query(spark: SparkSession, root: str) -> DataFrame:
    return support_count_mismatch(Sources(spark, root))


def max_flag_inconsistency_query(spark: SparkSession, root: str) -> DataFrame:
    return max_flag_inconsistency(Sources(spark, root))


def human_synonyms_by_accession_query(spark: SparkSession, root: str) -> DataFrame:
    return human_synonyms_by_accession(Sources(spark, root))


def synonym_path_disagreement_query(spark: SparkSession, root: str) -> DataFrame:
    return synonym_path_disagreement(Sources(spark, root))


def dangling_bridge_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return dangling_bridge_rows(Sources(spark, root))


def validate_source_tables_query(spark: SparkSession, root: str) -> DataFrame:
    return validate_source_tables(Sources(spark, root))
