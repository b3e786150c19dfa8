"""Previous-row lookups in the order of a group, without sorting a whole group in one task.

A window ``lag`` sorts every group in a single task; a group holding a third of all rows would
then run on one core. Here a group is cut into slices that follow each other in its order, such
as months. Rows find their predecessor inside the slice; the first row of a slice takes the last
row of the slice before it, from a table with one row per group and slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str,
                   slice_by: Column) -> DataFrame:
    """Add ``out`` (``value`` of the previous row of the same group in ``order``,
    ascending with NULLs first) and ``out + '_exists'`` (whether there is a previous
    row). ``order`` must be a total order within each group, and ``slice_by`` may never
    fall along it (NULL counts as lowest)."""
    sliced = df.withColumn("__slice", slice_by)
    within = Window.partitionBy(*group, "__slice").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rows = sliced.withColumn("__before", F.lag(F.struct(F.col(value).alias("value"))).over(within))
    last = sliced.groupBy(*group, "__slice").agg(
        F.max_by(F.struct(F.col(value).alias("value")), F.struct(*order)).alias("__last"))
    slices = Window.partitionBy(*[f"__{g}" for g in group]).orderBy(F.col("__of").asc_nulls_first())
    earlier = last.select(*[F.col(g).alias(f"__{g}") for g in group], F.col("__slice").alias("__of"), "__last").withColumn(
        "__earlier", F.lag("__last").over(slices)).drop("__last")
    same = F.col("__slice").eqNullSafe(F.col("__of"))
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"__{g}"))
    before = F.coalesce("__before", "__earlier")
    return rows.join(earlier, same, "left").select(
        *df.columns, before["value"].alias(out), before.isNotNull().alias(f"{out}_exists"))
