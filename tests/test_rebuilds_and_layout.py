"""Clusters updated from the last build, and datasets laid out for lookups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag
from tests.test_algorithms import components_by_hand
from widen.operators.graph import bipartite_components, updated_components
from widen.plans import analytics, lookups
from widen.sources.layout import key_ranges, write_for_lookups
from widen.sources.tables import Sources


def labels(pairs):
    whole = [p for p in pairs if None not in p]
    return {("left" if side == "mouse" else "right", node): label for (side, node), (label, _) in components_by_hand(whole).items()}


@pytest.mark.parametrize("seed", range(3))
def test_updated_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    before = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(55)] + [(None, 3), (70, None), (80, 80), (81, 80), (81, 81)]
    lost = set(rng.sample(before, 5)) | {(81, 80)}
    after = [p for p in before if p not in lost] + [(rng.randint(1, 90), rng.randint(1, 90)) for _ in range(6)] + before[:2]
    old, new = (spark.createDataFrame(rows, "m long, h long") for rows in (before, after))
    got = updated_components(bipartite_components(old, "m", "h"), old, new, "m", "h").collect()
    assert {(r.side, r.node): r.label for r in got} == labels(after) and len(got) == len(labels(after))


def test_updated_components_of_empty_tables(spark):
    some = spark.createDataFrame([(1, 2), (3, 2)], "m long, h long")
    none = some.limit(0)
    for old, new in ((none, some), (some, none), (none, none), (some, some)):
        got = updated_components(bipartite_components(old, "m", "h"), old, new, "m", "h").collect()
        assert {(r.side, r.node): r.label for r in got} == labels([tuple(r) for r in new.collect()])


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_cluster_changes_match_two_full_builds(spark, data_dir, scale):
    src = Sources(spark, f"{data_dir}/{scale}")
    was, now = (labels([tuple(r) for r in src.raw(t).select("mouse_gene_id", "human_gene_id").collect()])
                for t in ("ortholog_previous", "ortholog"))
    expected = {("mouse" if side == "left" else "human", node, was.get((side, node)), now.get((side, node)))
                for side, node in was.keys() | now.keys() if was.get((side, node)) != now.get((side, node))}
    got = analytics.gene_cluster_changes(src, src.raw("ortholog_previous")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_a_lookup_by_either_key_reads_few_files(spark, tmp_path):
    ids = spark.range(40_000)
    a, b = F.pmod(F.xxhash64("id"), F.lit(5000)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(300))
    df = ids.select("id", F.when(F.col("id") % 50 != 0, a).alias("a"), F.when(F.col("id") % 3 == 0, 17).otherwise(b).alias("b"),
                    F.array("id").alias("c"))
    path = write_for_lookups(df, f"{tmp_path}/laid", ["a", "b"], files=64)
    assert as_bag(spark.read.parquet(path).collect()) == as_bag(df.collect())
    files = key_ranges(spark, path, ["a", "b"]).collect()
    assert len(files) > 50 and max(f.row_count for f in files) < 3 * 40_000 / 64
    for key, values in (("a", range(0, 5000, 100)), ("b", [x for x in range(0, 300, 7) if x != 17])):
        read = [sum(f[f"least_{key}"] is not None and f[f"least_{key}"] <= v <= f[f"greatest_{key}"] for f in files) for v in values]
        assert sum(read) / len(read) < 64 / 3, key


def test_layout_of_empty_and_constant_tables(spark, tmp_path):
    df = spark.range(100).select(F.lit(5).alias("a"), F.lit(None).cast("long").alias("b"))
    for name, rows in (("same", df), ("none", df.limit(0))):
        path = write_for_lookups(rows, f"{tmp_path}/{name}", ["a", "b"], files=4)
        assert spark.read.parquet(path).count() == rows.count() and spark.read.parquet(path).columns == ["a", "b"]


def test_mapping_files_hold_every_link(spark, data_dir, tmp_path):
    src = Sources(spark, f"{data_dir}/odd")
    files = lookups.mapping_lookup_files(src, str(tmp_path), files=4).collect()
    stored = [spark.read.parquet(f"{tmp_path}/{name}") for name in ("ortholog_mapping", "ortholog_mapping_by_gene")]
    assert as_bag(stored[0].collect()) == as_bag(stored[1].collect())
    assert sum(f.row_count for f in files) == stored[0].count()
