"""Viability calls over time: current and as-of state, incremental profile merges and
quarantine of unusable calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.functions.sets import norm_term, norm_text, utc_month
from widen.operators.joins import left_join
from widen.operators.ordered import previous_value
from widen.plans.profiles import mouse_gene_profile
from widen.session import checkpoint_dir, work_dir
from widen.sources.sinks import complete_parts
from widen.sources.tables import Sources

VALID_CATEGORIES = ("lethal", "subviable", "viable")


def latest_calls(cav: DataFrame) -> DataFrame:
    """Per (gene, accession) - a NULL accession is its own group - the call with the
    greatest ``updated_at``, ties broken by the greatest id.

    ``max_by`` over a struct is a partially aggregated reduction, so a gene with very
    many calls never has to be sorted in one task; file order plays no part."""
    best = F.max_by(F.struct(*[F.col(c) for c in ("id", "allele_symbol", "category", "updated_at")]),
                    F.struct("updated_at", "id"))
    out = cav.groupBy("mouse_gene_id", "allele_accession_id").agg(best.alias("__b"))
    return out.select("mouse_gene_id", "allele_accession_id", "__b.id", "__b.allele_symbol", "__b.category",
                      "__b.updated_at")


def utc_instant(value: dt.datetime | str) -> dt.datetime:
    """A timestamp parameter as an aware UTC datetime (naive text is read as UTC), so
    the literal means the same instant whatever the session time zone."""
    t = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def latest_viability_call(src: Sources) -> DataFrame:
    return latest_calls(src.raw("combined_adult_viability"))


def viability_calls_as_of(src: Sources, as_of: dt.datetime | str = "2020-01-01 00:00:00") -> DataFrame:
    """Latest call per gene and allele among calls recorded at or before ``as_of`` (UTC).
    The time filter is pushed into the Parquet scan."""
    t = F.lit(utc_instant(as_of))
    return latest_calls(src.raw("combined_adult_viability").where(F.col("updated_at") <= t))


def _write_generation(profile: DataFrame, table_dir: str, number: int, mode: str) -> None:
    profile.write.mode(mode).parquet(f"{table_dir}/profile/generation={number}")


def store_profile_table(src: Sources, table_dir: str, calls: DataFrame) -> None:
    """Build the mouse profile from ``calls`` and store it as the first generation of a new table."""
    _write_generation(mouse_gene_profile(src, cav=calls), table_dir, 0, "errorifexists")


def read_profile_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored profile: the rows of each gene's newest generation. Unfinished writes are not read."""
    root = f"{table_dir}/profile"
    paths = [f"{root}/generation={n}" for n in complete_parts(spark, root, "generation")]
    rows = spark.read.option("basePath", root).parquet(*paths)
    newer = (rows.where("generation > 0").groupBy(F.col("mg_id").alias("__gene"))
             .agg(F.max("generation").alias("__newest")))
    newest = F.coalesce("__newest", F.lit(0))
    return (left_join(rows, newer, "mg_id", "__gene").where(F.col("generation") == newest)
            .drop("generation", "__gene", "__newest"))


def merge_calls(src: Sources, table_dir: str, new_calls: DataFrame, all_calls: DataFrame) -> DataFrame:
    """Merge newly recorded calls into the stored profile table and return the merged table.

    Every gene named by ``new_calls`` is rebuilt from its calls in ``all_calls`` (the calls recorded so far,
    new ones included) and stored as a new generation; rows of other genes are neither read nor written.
    Replaying a merge gives the same table, and a stopped merge leaves the table as it was."""
    touched = new_calls.select(F.col("mouse_gene_id").alias("__t")).where(F.col("__t").isNotNull()).distinct()
    genes = src.pre("mouse_gene").join(touched, F.col("mg_id") == touched["__t"], "left_semi")
    calls = all_calls.join(touched, all_calls["mouse_gene_id"] == touched["__t"], "left_semi")
    number = complete_parts(src.spark, f"{table_dir}/profile", "generation")[-1] + 1
    _write_generation(mouse_gene_profile(src, cav=calls, genes=genes), table_dir, number, "overwrite")
    return read_profile_table(src.spark, table_dir)


def merge_viability_updates(src: Sources, table_dir: str, cutoff: str = "2023-01-01 00:00:00") -> DataFrame:
    """Build and store the mouse profile from calls recorded before ``cutoff``, then
    merge the calls recorded at or after it (late ones included) with
    :func:`merge_calls`. The result equals a full rebuild over all calls."""
    cav = src.raw("combined_adult_viability")
    t = F.lit(utc_instant(cutoff))
    before = cav.where((F.col("updated_at") < t) | F.col("updated_at").isNull())
    after = cav.where(F.col("updated_at") >= t)
    store_profile_table(src, table_dir, before)
    return merge_calls(src, table_dir, after, cav)


def viability_call_changes(src: Sources) -> DataFrame:
    """Calls whose normalised category (trimmed, lower case) differs from the previous
    call of the same gene and non-NULL allele accession, in recording order (NULL times
    oldest, ties by id). The first call of an allele is not a change; a change to or
    from a NULL category is.

    The previous call comes from :func:`~widen.operators.ordered.previous_value`, which
    orders the calls month by month, so an allele with very many calls is ordered by many
    tasks rather than one."""
    cav = src.raw("combined_adult_viability").where(F.col("allele_accession_id").isNotNull())
    calls = cav.select("mouse_gene_id", "allele_accession_id", "id", "updated_at",
                       norm_term("category").alias("new_category"))
    with_prev = previous_value(calls, ["mouse_gene_id", "allele_accession_id"], ["updated_at", "id"],
                               "new_category", "previous_category", utc_month("updated_at"))
    changed = F.col("previous_category_exists") & ~F.col("new_category").eqNullSafe(F.col("previous_category"))
    return with_prev.where(changed).select("mouse_gene_id", "allele_accession_id", "id", "updated_at",
                                           "previous_category", "new_category")


def quarantine_reason(known_gene: str = "__known"):
    """First reason that applies to a call, or NULL for a clean call."""
    cat = norm_text("category")
    return (F.when(F.col(known_gene).isNull(), "unknown_gene")
            .when(F.col("category").isNull() | (F.trim("category") == ""), "null_category")
            .when(~cat.isin(*VALID_CATEGORIES), "bad_category")
            .when(F.col("allele_accession_id").isNull(), "null_accession"))


def quarantine_viability_rows(src: Sources, table_dir: str) -> DataFrame:
    """Split the calls into a clean table and a quarantine table (with reasons), both
    written under ``table_dir``; returns the quarantine as written. Every call lands
    in exactly one of the two, repeated calls judged one by one."""
    spark = src.spark
    cav = src.raw("combined_adult_viability")
    genes = src.raw("mouse_gene").select(F.col("id").alias("__known"))
    judged = cav.join(genes, cav["mouse_gene_id"] == genes["__known"], "left") \
        .withColumn("reason", quarantine_reason()).drop("__known")
    checkpoint_dir(spark)
    judged = judged.checkpoint()  # both tables are written from one join
    judged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{table_dir}/clean")
    judged.where(F.col("reason").isNotNull()).select("id", "mouse_gene_id", "category", "reason") \
        .write.mode("overwrite").parquet(f"{table_dir}/quarantine")
    return spark.read.parquet(f"{table_dir}/quarantine")


# -- (spark, root) queries ---------------------------------------------------------------

def latest_viability_call_query(spark: SparkSession, root: str) -> DataFrame:
    return latest_viability_call(Sources(spark, root))


def viability_calls_as_of_query(spark: SparkSession, root: str) -> DataFrame:
    return viability_calls_as_of(Sources(spark, root))


def merge_viability_updates_query(spark: SparkSession, root: str) -> DataFrame:
    return merge_viability_updates(Sources(spark, root), work_dir(spark, "viability-profile"))


def viability_call_changes_query(spark: SparkSession, root: str) -> DataFrame:
    return viability_call_changes(Sources(spark, root))


def quarantine_viability_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_viability_rows(Sources(spark, root), work_dir(spark, "viability-quarantine"))
