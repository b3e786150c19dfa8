"""Score documents for quality with boosted trees over statistics of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widen.llm import boosted_trees, features
from widen.llm.staging import extended, stored

#: Labelled documents that a model is fitted on at most; those with the smallest hashes are taken.
SAMPLE_ROWS = 20_000


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality") -> boosted_trees.Forest:
    """Learn which of ``docs`` have label 1 in ``labels`` (same id column).

    The model sees only text statistics. At most ``sample_rows`` labelled ids are used, so
    their features fit on the driver whatever the size of the corpus. Labels that are neither
    0 nor 1, or that contradict another label of the same id, are ignored."""
    known = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col)
             .agg(F.min(label_col).alias("__label"), F.max(label_col).alias("__other")).where("__label = __other")
             .orderBy(F.xxhash64(id_col), id_col).limit(sample_rows).select(id_col, "__label"))
    known = stored(known, "labels")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features.statistics(t or b"") for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1), batch.column(2)],
                                             ["x", "y", "order"])

    labelled = docs.join(F.broadcast(known), id_col).select(
        F.col(text_col).cast("binary"), F.col("__label").cast("int"), F.xxhash64(id_col, text_col))
    rows = (labelled.mapInArrow(run, "x array<double>, y int, order long").orderBy("order").limit(sample_rows)
            .select("x", "y").toArrow())
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(features.NAMES))
    return boosted_trees.fit(x, rows["y"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: boosted_trees.Forest, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, for each whole text.

    A column of ``docs`` called ``score`` is replaced. NULL texts score as empty ones."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = extended(docs, "score double")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([features.statistics((t or "").encode()) for t in batch.column(at).to_pylist()])
            scores = shared.value.score(x) if len(x) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema)


def crc_remainder(id_col: str, parts: int) -> Column:
    """The part of a fixed split that an id belongs to: CRC-32 of the id as text, modulo ``parts``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts
