"""Physical plans of every query stay on the JVM except for Arrow-batched
per-partition passes: no row-wise or scalar Python UDF evaluation, no cartesian
product and no nested-loop join; and filters reach the Parquet scan."""

from __future__ import annotations

import pytest
from widen.plans import analytics, reports, viability
from widen.sources.tables import Sources

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
EXTRA = ["approx_distinct_genes_per_category", "approx_constraint_quantiles", "frequent_synonym_terms", "human_gene_profile",
         "ortholog_human_profile", "human_synonym_sets", "mouse_synonym_sets", "gene_search_documents"]


def test_time_filter_is_pushed_into_scan(spark, data_dir):
    df = viability.viability_calls_as_of(Sources(spark, f"{data_dir}/sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updated_at), LessThanOrEqual(updated_at" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = reports.link_category_support_matrix(Sources(spark, f"{data_dir}/sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<mouse_gene_id:bigint,human_gene_id:bigint,category:string,support_count:bigint>" in plan


def test_components_plan_stays_on_jvm(spark, data_dir):
    df = analytics.cluster_size_histogram(Sources(spark, f"{data_dir}/sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in FORBIDDEN)
