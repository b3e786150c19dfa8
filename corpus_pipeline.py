"""Prepare a corpus for training: filter, deduplicate, decontaminate and mix documents.

Every stage takes all documents that the one before it kept, and all but the last return the columns of
``documents``, with their own values also where an operator names its results like a column. ``run`` writes each stage's result to the session's shared checkpoint folder and reads it back, so
a failure repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widen.llm import mixing, quality, repeats, simhash, wu_manber
from widen.llm.queries import table
from widen.llm.staging import stored


#: Columns that the stages read or write; all others only pass through.
USED = ("doc_id", "text", "source", "n_chars")
#: Bytes of the shortest passage that is cut. Passages of over 50 words are longer, but for about one in a hundred.
PASSAGE_BYTES = 240


def keeps_other_columns(stage: Callable) -> Callable:
    """Hide columns that the stage does not use behind names that no operator has."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        hidden = {c: f"__other_{i}" for i, c in enumerate(docs.columns) if c not in USED}
        return stage(spark, docs.withColumnsRenamed(hidden), root).withColumnsRenamed({v: k for k, v in hidden.items()})

    return run


@keeps_other_columns
def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the quality model scores at one half or more."""
    model = quality.fit_quality_model(docs, table(spark, root, "labels"))
    return quality.score_quality(docs, model).where("score >= 0.5").select(docs.columns)


@keeps_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Rows are told apart by a number of their own, so ids may repeat or be missing. Of several rows with the smallest id, a
    hash of the text decides; a row without an id stays only if its whole group has none."""
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicate_groups(rows, shingle=3, max_bits=2, id_col="__row")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"), "__row")
    kept = (groups.select(F.col("id").alias("__row"), "component").join(rows.select("__row", rank.alias("rank")), "__row")
            .groupBy("component").agg(F.min("rank").alias("rank")).select("rank.__row"))
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


@keeps_other_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of :data:`PASSAGE_BYTES` or more that occur more than once, wherever they occur. Characters that
    a cut divides go as a whole."""
    found = repeats.remove_repeats(docs, length=PASSAGE_BYTES, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@keeps_other_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth of, or more."""
    return wu_manber.find_contamination(docs, table(spark, root, "benchmark")).where("not contaminated").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and shuffle documents so that a source weighs the square root of its size."""
    return mixing.mix_sources(docs, smoothing=0.5)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
