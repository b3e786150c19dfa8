"""Overlapping intervals by an equality join on position bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(df: DataFrame, id_col: str, group: str, start: str, end: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every two rows of a ``group`` whose closed intervals share a position, once: ``a``, ``b`` and ``shared`` (positions).

    Each interval lies in one or two bins of its own level, where bins double in width from level to level and are at
    least as wide as its intervals. It looks for partners in its bins of that level and all higher ones, so an interval
    of any length costs a few rows, and only intervals that are near each other meet. Ids are unique; an interval
    needs all four columns and a start not after its end. Each column of ``keep`` is added for both rows, as ``a_<name>``
    and ``b_<name>``: there may be far more pairs than rows, so what is known of a row is cheaper to join before."""
    rows = df.select(F.col(id_col).alias("id"), F.col(group).alias("grp"), F.col(start).cast("long").alias("first"),
                     F.col(end).cast("long").alias("last"), *[F.col(c).alias(f"keep_{c}") for c in keep]).where("id IS NOT NULL AND grp IS NOT NULL AND first <= last")
    rows = rows.withColumn("level", F.length(F.bin(F.col("last") - F.col("first"))))
    carried = ["id", "first", "last", *[f"keep_{c}" for c in keep]]
    top = rows.agg(F.max("level")).first()[0] or 1

    def binned(levelled: DataFrame, side: str) -> DataFrame:
        bins = F.expr(f"sequence(shiftright({side}_first, level), shiftright({side}_last, level))")
        return levelled.withColumn("bin", F.explode(bins))

    held = binned(rows.select("grp", "level", *[F.col(c).alias(f"b_{c}") for c in carried]), "b")
    asked = binned(rows.select("grp", F.col("level").alias("own"), F.explode(F.sequence("level", F.lit(top))).alias("level"),
                               *[F.col(c).alias(f"a_{c}") for c in carried]), "a")
    begin, finish = F.greatest("a_first", "b_first"), F.least("a_last", "b_last")
    met = asked.join(held, ["grp", "level", "bin"]).where(
        (begin <= finish) & ((F.col("own") < F.col("level")) | (F.col("a_id") < F.col("b_id"))))
    # Two intervals may meet in two bins; the one where their common part begins counts.
    return met.withColumn("begin", begin).where("bin = shiftright(begin, level)").select(
        F.col("a_id").alias("a"), F.col("b_id").alias("b"), (finish - F.col("begin") + 1).alias("shared"),
        *[F.col(f"{side}_keep_{c}").alias(f"{side}_{c}") for c in keep for side in "ab"])
