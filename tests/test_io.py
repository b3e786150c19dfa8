"""Sinks, sources and restarts: builds, caps, feeds, previews, JDBC and streams."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag
from widen.operators.columns import DuplicateColumnError, prefix
from widen.plans import links, profiles, viability
from widen.sources.tables import Sources
from widen.streaming.changelog import compact
from widen.streaming.links import link_enrichment_result, start_link_enrichment, store_profile
from widen.streaming.viability import (monthly_counts_result, start_monthly_counts, start_viability_sets,
                                       viability_sets_result)


def test_duplicate_prefixed_columns_fail(spark):
    df = spark.createDataFrame([(1, 2)], "id long, x_id long")
    with pytest.raises(DuplicateColumnError):
        prefix(df.toDF("id", "ID"), "x_")


def _stage(spark, df, landing, parts):
    ids = sorted(r[0] for r in df.select("id").collect())
    step = len(ids) // parts + 1
    for i in range(parts):
        chunk = ids[i * step:(i + 1) * step]
        if chunk:
            df.where(F.col("id").between(chunk[0], chunk[-1])).coalesce(1).write.mode("append").parquet(landing)


def test_streaming_sets_resume_without_double_counting(spark, data_dir, tmp_path):
    src = Sources(spark, f"{data_dir}/odd")
    cav = src.raw("combined_adult_viability")
    landing, ckpt, sink = (str(tmp_path / n) for n in ("landing", "ckpt", "sink"))
    first, rest = cav.where("id % 2 = 0"), cav.where("id % 2 = 1")
    _stage(spark, first, landing, 2)
    start_viability_sets(spark, landing, ckpt, sink).awaitTermination()
    assert compact(spark, sink, ["mouse_gene_id", "allele_accession_id"]) >= 0
    _stage(spark, rest, landing, 2)
    start_viability_sets(spark, landing, ckpt, sink).awaitTermination()
    assert as_bag(viability_sets_result(spark, sink).collect()) == \
        as_bag(profiles.viability_category_sets(src).collect())
    compact(spark, sink, ["mouse_gene_id", "allele_accession_id"])
    assert as_bag(viability_sets_result(spark, sink).collect()) == \
        as_bag(profiles.viability_category_sets(src).collect())


def test_streaming_monthly_counts_match_batch(spark, data_dir, tmp_path):
    src = Sources(spark, f"{data_dir}/sf0.001")
    cav = src.raw("combined_adult_viability")
    landing, ckpt, sink = (str(tmp_path / n) for n in ("landing", "ckpt", "sink"))
    _stage(spark, cav, landing, 4)
    start_monthly_counts(spark, landing, ckpt, sink).awaitTermination()
    batch = cav.groupBy(F.date_trunc("month", "updated_at").alias("month"),
                        F.lower(F.trim("category")).alias("category")).count()
    assert as_bag(monthly_counts_result(spark, sink).collect()) == as_bag(batch.collect())


def test_streaming_link_enrichment_restart(spark, data_dir, tmp_path):
    src = Sources(spark, f"{data_dir}/sf0.001")
    profile = store_profile(profiles.mouse_gene_profile(src), str(tmp_path / "profile"), buckets=8)
    o = src.raw("ortholog")
    landing, ckpt, sink = (str(tmp_path / n) for n in ("landing", "ckpt", "sink"))
    _stage(spark, o.where("id % 3 = 0"), landing, 2)
    start_link_enrichment(spark, landing, profile, ckpt, sink, buckets=8).awaitTermination()
    _stage(spark, o.where("id % 3 <> 0"), landing, 2)
    start_link_enrichment(spark, landing, profile, ckpt, sink, buckets=8).awaitTermination()
    assert as_bag(link_enrichment_result(spark, sink).collect()) == \
        as_bag(links.ortholog_mouse_profile(src).collect())


def test_quarantine_partitions_calls(spark, data_dir, tmp_path):
    src = Sources(spark, f"{data_dir}/odd")
    quarantined = viability.quarantine_viability_rows(src, str(tmp_path / "q"))
    clean = spark.read.parquet(str(tmp_path / "q" / "clean"))
    total = src.raw("combined_adult_viability").count()
    assert quarantined.count() + clean.count() == total
    assert clean.join(quarantined, "id").count() == 0


def test_merge_equals_full_rebuild(spark, data_dir, tmp_path):
    src = Sources(spark, f"{data_dir}/odd")
    merged = viability.merge_viability_updates(src, str(tmp_path / "m"))
    assert as_bag(merged.collect()) == as_bag(profiles.mouse_gene_profile(src).collect())


def test_repeated_merges_equal_full_rebuild(spark, data_dir, tmp_path):
    src = Sources(spark, f"{data_dir}/odd")
    cav = src.raw("combined_adult_viability")
    table = str(tmp_path / "t")
    t1, t2 = "2019-01-01 00:00:00", "2022-01-01 00:00:00"
    first = cav.where((F.col("updated_at") < F.lit(viability.utc_instant(t1))) | F.col("updated_at").isNull())
    so_far = cav.where((F.col("updated_at") < F.lit(viability.utc_instant(t2))) | F.col("updated_at").isNull())
    viability.store_profile_table(src, table, first)
    viability.merge_calls(src, table, so_far.subtract(first), so_far)
    viability.merge_calls(src, table, cav.subtract(so_far), cav)
    merged = viability.merge_calls(src, table, cav.subtract(so_far), cav)
    assert as_bag(merged.collect()) == as_bag(profiles.mouse_gene_profile(src).collect())


def test_files_per_batch_bounds_a_micro_batch(spark, data_dir, tmp_path):
    cav = Sources(spark, f"{data_dir}/sf0.001").raw("combined_adult_viability")
    landing = str(tmp_path / "landing")
    _stage(spark, cav, landing, 4)
    counts = []
    for name, files in (("all", None), ("two", 2)):
        query = start_monthly_counts(spark, landing, str(tmp_path / f"{name}-ckpt"), str(tmp_path / name), files_per_batch=files)
        query.awaitTermination()
        counts.append(as_bag(monthly_counts_result(spark, str(tmp_path / name)).collect()))
    assert counts[0] == counts[1]
    assert [len(list((tmp_path / name).glob("batch_id=*"))) for name in ("all", "two")] == [1, 2]


def test_compact_without_batches(spark, tmp_path):
    assert compact(spark, str(tmp_path / "empty"), ["k"]) == -1
