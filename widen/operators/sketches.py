"""Approximate aggregates built on Spark's mergeable sketches.

All of these are partial aggregations: each task folds its rows into a small
sketch and only sketches cross the shuffle, so the cost does not depend on how the
rows are distributed over keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, lg_config_k: int = 14) -> Column:
    """Estimated distinct non-NULL values (HLL sketch, ``2**lg_config_k`` buckets).

    The sketch keeps exact coupons while the count is small and switches to the HLL
    array only when it grows, so small counts come out exact; at ``lg_config_k=14`` the
    relative standard error of large counts is about 0.8%."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                     accuracy: int = 10_000, name_col: str = "score_name", p_col: str = "p",
                     value_col: str = "value") -> DataFrame:
    """One row per (column, p): a value whose rank among the column's non-NULL values
    is within ``n / accuracy`` of ``p * n``. All columns are summarised in one pass."""
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [F.percentile_approx(F.col(c), ps, accuracy).alias(c) for c in columns]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).alias("__v")) for c in columns])
    long = wide.select(F.explode(rows).alias("__r")).select(f"__r.{name_col}", "__r.__v")
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return long.select(name_col, F.explode(F.arrays_zip(probs.alias(p_col), F.col("__v").alias(value_col))).alias("__z")) \
        .select(name_col, F.col(f"__z.{p_col}").alias(p_col), F.col(f"__z.{value_col}").alias(value_col))


def top_terms(df: DataFrame, term_col: str, k: int, count_col: str = "approx_rows") -> DataFrame:
    """The ``k`` most frequent values with their counts. Counting is a partial
    aggregate and the top-k a bounded per-task heap merged once, so no global sort and
    no group of rows ever meets in one task. Ties at the cut are broken by the term."""
    counts = df.groupBy(term_col).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), F.col(term_col)).limit(k)
