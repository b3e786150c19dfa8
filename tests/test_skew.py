"""A gene that a large share of all links names is spread over several tasks in every dataset and report."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from widen.plans import classifier, links, quality, reports
from widen.sources.tables import Sources

# Adaptive execution as on large inputs: no broadcasts, and partitions count as skewed at these sizes.
LARGE = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
         "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
         "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
         "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
         "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}


@pytest.fixture(scope="module")
def hot_root(spark, data_dir, tmp_path_factory):
    """The small tables in eight files each. Made up for the test: every third link names the same human gene
    as a partner, and every third one no mouse gene."""
    root = tmp_path_factory.mktemp("hot")
    src = Sources(spark, f"{data_dir}/sf0.01")
    hot = src.raw("ortholog").groupBy("human_gene_id").count().orderBy(F.desc("count")).first()[0]
    for name in ("ortholog", "fusil", "mouse_gene", "human_gene", "combined_adult_viability", "gnomad_plof",
                 "mouse_gene_synonym", "mouse_gene_synonym_relation", "human_gene_synonym", "human_gene_synonym_relation",
                 "mouse_mapping_filter", "human_mapping_filter"):
        df = src.raw(name)
        if name == "ortholog":
            third = F.pmod(F.xxhash64("id"), F.lit(3))
            df = (df.withColumn("human_gene_id", F.when(third == 0, F.lit(hot)).otherwise(F.col("human_gene_id")))
                  .withColumn("mouse_gene_id", F.when(third == 1, F.lit(None)).otherwise(F.col("mouse_gene_id"))))
        df.repartition(8).write.parquet(f"{root}/{name}.parquet")
    before = {k: spark.conf.get(k, None) for k in LARGE}
    for k, v in LARGE.items():
        spark.conf.set(k, v)
    yield str(root)
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def split_keys(df) -> set[str]:
    """The left keys of all joins that adaptive execution split when ``df`` ran."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("+- == Initial Plan ==")[0]
    return {key for line in final.splitlines() if "skew=true" in line for key in re.findall(r"\[(\w+)#", line)}


@pytest.mark.parametrize("build, keys", [
    (links.ortholog_human_profile, {"o_human_gene_id"}),
    (links.ortholog_human_mapping, {"o_human_gene_id"}),
    (links.ortholog_mouse_profile, {"o_mouse_gene_id"}),
    (links.ortholog_mouse_mapping, {"o_mouse_gene_id"}),
    (links.ortholog_mapping, {"o_human_gene_id", "o_mouse_gene_id"}),
    (links.ortholog_mapping_by_gene_key, {"o_human_gene_id", "o_mouse_gene_id"}),
    (links.wide_gene_links, {"o_human_gene_id", "o_mouse_gene_id"}),
    (links.mapping_key_discrepancy, {"__g"}),
    (reports.wide_gene_links_fanout, {"human_gene_id", "mouse_gene_id"}),
    (reports.lethality_by_constraint_decile, {"human_gene_id"}),
    (reports.essential_ortholog_pairs, {"human_gene_id"}),
    (reports.one_to_one_orthologs, {"human_gene_id"}),
    (quality.max_flag_inconsistency, {"human_gene_id"}),
    (classifier.gene_features, {"human_gene_id"}),
], ids=lambda v: getattr(v, "__name__", ""))
def test_hot_gene_is_split(spark, hot_root, build, keys):
    assert keys <= split_keys(build(Sources(spark, hot_root)))


def test_links_of_a_hot_gene_are_checked_by_several_tasks(spark, hot_root):
    df = reports.one_to_one_orthologs(Sources(spark, hot_root))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]
    checks = [line for line in final.splitlines() if "SortMergeJoin" in line and "__hid#" in line and "LeftSemi" in line]
    assert checks and all("skew=true" in line for line in checks)


def test_rows_with_unique_ids_are_validated_in_place(spark, hot_root, data_dir):
    """Whole rows are compared without a shuffle, and the report is the same if the repeated ids are too many for that."""
    df = quality.validate_source_tables(Sources(spark, hot_root))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]
    assert not [line for line in final.splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]
    src = Sources(spark, f"{data_dir}/sf0.001")
    # Made up for the test: some links appear twice, some ids are NULL or name two different links.
    o = src.raw("ortholog")
    src._raw["ortholog"] = o.unionByName(o.where("id % 7 = 0")).unionByName(o.where("id % 5 = 0").withColumn("category", F.lit("other"))) \
        .withColumn("id", F.when(F.col("id") % 11 != 0, F.col("id")))
    found = [{tuple(r) for r in quality.validate_source_tables(src, n).collect()} for n in (0, 500_000)]
    rows = src.raw("ortholog").collect()
    assert found[0] == found[1] and ("ortholog", "repeated_row", "*", len(rows) - len({tuple(r) for r in rows})) in found[0]
