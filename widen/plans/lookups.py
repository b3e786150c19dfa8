"""The mapping dataset stored for lookups by either gene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widen.plans.links import ortholog_mapping
from widen.session import work_dir
from widen.sources.layout import key_ranges, write_for_lookups
from widen.sources.sinks import read_dataset, write_dataset
from widen.sources.tables import Sources

GENE_KEYS = ("o_mouse_gene_id", "o_human_gene_id")


def mapping_lookup_files(src: Sources, out_root: str, files: int = 64) -> DataFrame:
    """Write the mapping dataset so that a lookup by mouse gene or by human gene reads few of its files.

    The joined rows are stored as ``ortholog_mapping`` under ``out_root`` first, then laid out as ``ortholog_mapping_by_gene``.
    Returns the gene ids that each file spans."""
    plain = write_dataset(ortholog_mapping(src), f"{out_root}/ortholog_mapping", [src.root])
    laid = write_for_lookups(read_dataset(src.spark, plain), f"{out_root}/ortholog_mapping_by_gene", GENE_KEYS, files,
                             inputs=[src.root, plain])
    return key_ranges(src.spark, laid, GENE_KEYS)


def mapping_lookup_files_query(spark: SparkSession, root: str) -> DataFrame:
    return mapping_lookup_files(Sources(spark, root), work_dir(spark, "lookups"))
