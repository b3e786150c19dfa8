"""Queries without a SQL statement, checked against brute force or their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import as_bag
from widen.operators.columns import DuplicateColumnError
from widen.operators.graph import bipartite_components
from widen.operators.joins import left_join
from widen.operators.topk import top_k_per_group
from widen.plans import analytics, classifier, links, reports, spec
from widen.sources.tables import Sources


def components_by_hand(pairs):
    """Union-find over (mouse, human) edges; label = smallest mouse id."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, h in pairs:
        a, b = find(("mouse", m)), find(("human", h))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    out = {}
    for nodes in groups.values():
        label = min(n[1] for n in nodes if n[0] == "mouse")
        for n in nodes:
            out[n] = (label, len(nodes))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_clusters_match_union_find(spark, data_dir, scale):
    src = Sources(spark, f"{data_dir}/{scale}")
    pairs = [(r[0], r[1]) for r in src.raw("ortholog").select("mouse_gene_id", "human_gene_id")
             .where("mouse_gene_id IS NOT NULL AND human_gene_id IS NOT NULL").collect()]
    expected = components_by_hand(pairs)
    got = {(r.species, r.gene_id): (r.cluster_id, r.cluster_size)
           for r in analytics.ortholog_gene_clusters(src).collect()}
    assert got == expected
    hist = {r.cluster_size: (r.clusters, r.mouse_genes, r.human_genes)
            for r in analytics.cluster_size_histogram(src).collect()}
    by_size = defaultdict(lambda: [set(), 0, 0])
    for (species, _), (label, size) in expected.items():
        by_size[size][0].add(label)
        by_size[size][1 if species == "mouse" else 2] += 1
    assert hist == {s: (len(v[0]), v[1], v[2]) for s, v in by_size.items()}


def test_approx_distinct_within_bounds(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.01")
    exact = {r.category: (r.links, r.m, r.h) for r in src.raw("ortholog").groupBy("category").agg(
        F.count(F.lit(1)).alias("links"), F.countDistinct("mouse_gene_id").alias("m"),
        F.countDistinct("human_gene_id").alias("h")).collect()}
    got = {r.category: (r.links, r.approx_mouse_genes, r.approx_human_genes)
           for r in analytics.approx_distinct_genes_per_category(src).collect()}
    assert got.keys() == exact.keys()
    for cat, (links_n, m, h) in exact.items():
        g = got[cat]
        assert g[0] == links_n
        for est, true in ((g[1], m), (g[2], h)):
            assert est == true if true < 1000 else abs(est - true) <= 0.05 * true


def test_quantiles_rank_error(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.01")
    g = src.raw("gnomad_plof")
    rows = analytics.approx_constraint_quantiles(src).collect()
    assert len(rows) == 4 * 7
    for r in rows:
        values = sorted(x[0] for x in g.select(r.score_name).where(F.col(r.score_name).isNotNull()).collect())
        n = len(values)
        below = sum(1 for v in values if v < r.value)
        at_or_below = sum(1 for v in values if v <= r.value)
        target = r.p * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_frequent_terms_cover_heavy_hitters(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.01")
    texts = [r[0] for r in src.raw("mouse_gene_synonym").select("synonym").union(
        src.raw("human_gene_synonym").select("synonym")).collect()]
    terms = Counter(t.strip().lower() for t in texts if t is not None and t.strip() != "")
    total = sum(terms.values())
    got = {r.term: r.approx_rows for r in analytics.frequent_synonym_terms(src).collect()}
    assert len(got) == min(20, len(terms))
    for term, n in terms.items():
        if n > 0.01 * total:
            assert term in got
    for term, n in got.items():
        assert abs(n - terms[term]) <= 0.001 * total


def test_top_k_equals_single_window(spark):
    # one hot group holding most rows, plus ties on the order key
    rows = [(1, i, i % 7) for i in range(3000)] + [(g, i, i % 3) for g in range(2, 40) for i in range(5)]
    df = spark.createDataFrame(rows, "g long, id long, score long")
    order = [F.col("score").desc(), F.col("id")]
    got = top_k_per_group(df, ["g"], order, 3).collect()
    w = Window.partitionBy("g").orderBy(*order)
    expected = df.withColumn("rank", F.row_number().over(w)).where("rank <= 3").collect()
    assert as_bag(got) == as_bag(expected)


def test_display_columns_carry_labels(spark, data_dir):
    df = links.display_gene_links(Sources(spark, f"{data_dir}/sf0.001"))
    meta = {f.name: f.metadata.get("display_name") for f in df.schema.fields}
    assert df.columns[-1] == "o_mouse_gene_id"
    assert meta["gnp_pli"] == "Constraint scores (gnomAD)"
    assert meta["f_bin"] == "FUSIL bin categories"
    assert meta["cav_category"] == "IMPC primary / adult viability"


def test_description_rejects_duplicate_columns(spark, data_dir):
    bad = spec.DatasetSpec(root_table="human_gene", root_prefix="hg", key="id",
                           display_columns=("hg_symbol", "hg_symbol"))
    with pytest.raises(DuplicateColumnError):
        spec.build_from_root(spark, f"{data_dir}/sf0.001", bad)


def test_classifier_reads_its_sources_once(spark, data_dir):
    scored = classifier.lethality_classifier(Sources(spark, f"{data_dir}/sf0.001"))
    assert "FileScan" not in scored._jdf.queryExecution().executedPlan().toString()


def test_classifier_shape_and_quality(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.01")
    scored = classifier.lethality_classifier(src)
    rows = scored.collect()
    linked = {r[0] for r in classifier.gene_features(src).select("mouse_gene_id").collect()}
    assert {r.mouse_gene_id for r in rows} == linked and len(rows) == len(linked)
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    labels = {r[0]: r[1] for r in classifier.labels(src).collect()}
    test = [(r.score, labels[r.mouse_gene_id]) for r in rows if r.in_test and r.mouse_gene_id in labels]
    pos = [s for s, y in test if y == 1.0]
    neg = [s for s, y in test if y == 0.0]
    if len(test) >= 200:
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert wins / (len(pos) * len(neg)) >= 0.70


def test_fanout_counts_sum_to_linked_wide_rows(spark, data_dir):
    src = Sources(spark, f"{data_dir}/odd")
    total = reports.wide_gene_links_fanout(src).agg(F.sum("wide_rows")).collect()[0][0]
    linked = links.wide_gene_links(src).where("o_id IS NOT NULL").count()
    assert total == linked


def test_components_converge_fast_on_long_chains(spark):
    # a path m1-h1-m2-h2-...-m200 plus a second path in reverse id order
    edges = [(i, i) for i in range(1, 201)] + [(i + 1, i) for i in range(1, 200)]
    edges += [(1000 - i, 5000 + i) for i in range(50)] + [(999 - i, 5000 + i) for i in range(49)]
    df = spark.createDataFrame(edges, "m long, h long")
    got = {(r.side, r.node): r.label for r in bipartite_components(df, "m", "h", max_iterations=25).collect()}
    expected = components_by_hand(edges)
    assert got == {(("left" if s == "mouse" else "right"), n): lab for (s, n), (lab, _) in expected.items()}


def test_links_of_a_hub_are_gone_after_one_round(spark):
    """A round drops the links it has merged, so later rounds do not move them again."""
    edges = [(m, 1) for m in range(50)] + [(m, 100 + m) for m in range(50)]
    df = spark.createDataFrame(edges, "m long, h long")
    got = bipartite_components(df, "m", "h", max_iterations=1).collect()
    assert {(r.side, r.node, r.label) for r in got} == {("left", m, 0) for m, _ in edges} | {("right", h, 0) for _, h in edges}


def test_description_builds_any_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    desc = spec.DatasetSpec(
        root_table="customer", root_prefix="c", key="c_custkey", public_identifier="c_c_custkey",
        display_columns=("c_c_name",),
        sources=(spec.SourceSpec(table="orders", prefix="o", key="o_custkey", root_key="c_c_custkey", kind="set",
                                 value="o_orderpriority", set_name="o_priorities", display_columns=("o_priorities",)),
                 spec.SourceSpec(table="nation", prefix="n", key="n_nationkey", root_key="c_c_nationkey",
                                 kind="rows", display_name="Nation", display_columns=("n_n_name",))))
    got = spec.build_from_root(spark, root, desc)
    assert got.columns == ["c_c_name", "o_priorities", "n_n_name", "c_c_custkey"]
    con = __import__("duckdb").connect()
    expected = con.execute(f"""
        SELECT c.c_name, COALESCE((SELECT list_sort(list_distinct(list(o.o_orderpriority)))
                                   FROM '{root}/orders.parquet' o WHERE o.o_custkey = c.c_custkey
                                     AND o.o_orderpriority IS NOT NULL), []::VARCHAR[]),
               n.n_name, c.c_custkey
        FROM '{root}/customer.parquet' c LEFT JOIN '{root}/nation.parquet' n ON n.n_nationkey = c.c_nationkey
    """).fetchall()
    assert as_bag(got.collect()) == as_bag(expected)
    assert {f.name: f.metadata.get("display_name") for f in got.schema.fields}["n_n_name"] == "Nation"


def test_distinct_sketch_exact_below_a_thousand(spark):
    import random
    from widen.operators.sketches import approx_distinct
    rng = random.Random(1)
    rows = []
    for g in range(1, 1000, 37):
        rows += [(g, v) for v in rng.sample(range(10 ** 12), g) for _ in range(2)]
    df = spark.createDataFrame(rows, "g long, v long")
    wrong = df.groupBy("g").agg(approx_distinct("v").alias("a"), F.countDistinct("v").alias("e")).where("a != e")
    assert wrong.count() == 0


def test_partition_settings_scale_with_input(spark, data_dir):
    from widen.session import input_bytes, partition_settings
    small = input_bytes(spark, [f"{data_dir}/sf0.001/ortholog.parquet"])
    large = input_bytes(spark, [f"{data_dir}/sf0.1/ortholog.parquet"])
    assert 0 < small < large
    s100tb = partition_settings(100 * 1024 ** 4, cores=8000)
    assert int(s100tb["spark.sql.shuffle.partitions"]) == 100_000
    assert int(s100tb["spark.sql.files.maxPartitionBytes"]) == 256 * 1024 ** 2
    local = partition_settings(large, cores=8)
    assert int(local["spark.sql.shuffle.partitions"]) >= 8


def test_term_normalisation(spark):
    from widen.functions.sets import list_items, norm_term, norm_text
    rows = [("  Abc\t",), ("\nabc \r",), ("ÄBC",), ("",), (" \t ",), (None,), ("a  B",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(norm_term("s")).collect()]
    assert got == ["abc", "abc", "äbc", None, None, None, "a  b"]
    assert [r[0] for r in df.select(norm_text("s")).collect()][:3] == ["abc\t", "\nabc \r", "äbc"]
    items = spark.createDataFrame([("a, B ,,b, c",), (None,)], "s string").select(list_items("s")).collect()
    assert items[0][0] == ["a", "b", "c"] and items[1][0] is None


def test_previous_value_equals_window_lag(spark):
    import random
    from widen.operators.ordered import previous_value
    rng = random.Random(3)
    # one group holds most rows; group keys and values include NULLs
    rows = [(1 if rng.random() < 0.6 else rng.randint(2, 30), rng.choice(["a", "b", None]), rng.randint(0, 50), i,
             rng.choice(["x", "y", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, h string, t long, id long, v string")
    got = previous_value(df, ["g", "h"], ["t", "id"], "v", "pv", F.floor(F.col("t") / 10))
    w = Window.partitionBy("g", "h").orderBy("t", "id")
    expected = df.withColumn("pv", F.lag("v").over(w)).withColumn("pv_exists", F.row_number().over(w) > 1)
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_previous_value_keeps_wide_ids(spark):
    from widen.operators.ordered import previous_value
    wide = 2 ** 53 + 1
    df = spark.createDataFrame([(None, 1, wide - 2), (wide, 1, wide), (wide, 2, wide + 2)], "g long, t long, v long")
    got = previous_value(df, ["g"], ["t"], "v", "pv", F.col("t"))
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()
    assert as_bag(got.collect()) == as_bag([(None, 1, wide - 2, None, False), (wide, 1, wide, None, False),
                                            (wide, 2, wide + 2, wide, True)])


def test_left_join_splits_hot_and_missing_keys(spark):
    """With many rows under one key and many without a key, no link is lost and the join is split,
    although the right side is an aggregate on the same key."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        links_ = spark.range(0, 40_000, 1, 8).select("id", F.when(F.col("id") % 3 == 0, 17).when(
            F.col("id") % 3 == 1, F.col("id")).alias("k"))
        genes = spark.range(0, 30_000).groupBy(F.col("id").alias("g")).agg(F.count(F.lit(1)).alias("n"))
        joined = left_join(links_, genes.where("g != 1"), "k", "g")
        assert len(joined.collect()) == 40_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_every_link_stays_in_each_link_dataset(spark, data_dir):
    src = Sources(spark, f"{data_dir}/odd")
    ids = src.pre("ortholog").select("o_id").distinct().count()
    for build_fn in (links.wide_gene_links, links.ortholog_mapping_by_gene_key, links.ortholog_human_profile,
                     links.ortholog_human_mapping, links.ortholog_mouse_profile, links.ortholog_mouse_mapping):
        got = build_fn(src).where("o_id is not null").select("o_id").distinct().count()
        assert got == ids, build_fn.__name__
