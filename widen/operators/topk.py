"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), as ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a hot group sends at most
    ``k`` rows per task to the one that ranks it.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)
