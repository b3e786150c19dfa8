"""Differences between two builds of the wide link dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.operators.joins import Side, enrich
from widen.plans.profiles import human_gene_profile, mouse_gene_profile
from widen.sources.tables import Sources


def _signed(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that two tables hold in different numbers, with ``__copies`` (after less before)."""
    both = before.withColumn("__n", F.lit(-1)).unionByName(after.withColumn("__n", F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum("__n").alias("__copies")).where("__copies <> 0")


def _turned(rows: DataFrame, key: str, before: DataFrame, after: DataFrame, link_key: str) -> DataFrame:
    """The ``rows`` that gained their first link (``__copies`` -1, as they left the unlinked rows) or lost
    their last one (1)."""
    keys = before.select(F.col(link_key).alias("__k"), F.lit(1).alias("__sign")).unionByName(
        after.select(F.col(link_key).alias("__k"), F.lit(-1).alias("__sign"))).where(F.col("__k").isNotNull())
    turned = (keys.groupBy("__k").agg(F.min("__sign").alias("__low"), F.max("__sign").alias("__copies"))
              .where(F.col("__low") == F.col("__copies")))
    return rows.join(turned, rows[key] == turned["__k"]).select(*rows.columns, F.col("__copies").cast("long"))


def wide_gene_links_changes(src: Sources, before: DataFrame) -> DataFrame:
    """Rows that the wide link dataset gained and lost since it was built from the links ``before``.

    The other tables are those of today, so only changed links, and genes and annotations that gained their first
    link or lost their last, can differ. The dataset's rows are built for these alone. Returns each row that the
    builds hold in different numbers once: ``change`` (``added`` or ``removed``), ``copies``, then the row."""
    links = src.pre("ortholog")
    fusil, mouse, human = src.pre("fusil"), mouse_gene_profile(src), human_gene_profile(src)
    columns = links.columns + fusil.columns + mouse.columns + human.columns
    parts = [enrich(_signed(before, links), [Side(fusil, "o_id", "f_ortholog_id"), Side(mouse, "o_mouse_gene_id", "mg_id"),
                                             Side(human, "o_human_gene_id", "hg_id")]),
             _turned(fusil, "f_ortholog_id", before, links, "o_id")]
    for table, key, link_key, profile in (("mouse_gene", "mg_id", "o_mouse_gene_id", mouse_gene_profile),
                                          ("human_gene", "hg_id", "o_human_gene_id", human_gene_profile)):
        genes = _turned(src.pre(table), key, before, links, link_key)
        parts.append(profile(src, genes=genes))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    copies = rows.groupBy(*columns).agg(F.sum("__copies").alias("__copies")).where("__copies <> 0")
    change = F.when(F.col("__copies") > 0, "added").otherwise("removed")
    return copies.select(change.alias("change"), F.abs("__copies").alias("copies"), *columns)


def wide_gene_links_changes_query(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return wide_gene_links_changes(src, src.pre("ortholog_previous"))
