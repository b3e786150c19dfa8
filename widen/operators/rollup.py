"""Set roll-ups: distinct values per entity, attached without changing row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widen.functions.sets import empty_if_null, sorted_set


def bridge_sets(bridge: DataFrame, values: DataFrame, bridge_entity_col: str, bridge_value_col: str,
                value_id_col: str, value_col: str, out_entity: str, out_set: str) -> DataFrame:
    """Roll a many-to-many bridge into one sorted set per entity.

    Inner join of bridge rows to existing value rows (dangling bridge rows drop
    out), then the distinct non-NULL values per entity. ``collect_set`` is combined
    map-side, so repeated bridge rows and a gene with thousands of bridge rows cost
    one distinct value each per task before the shuffle.
    """
    pairs = (bridge.join(values, bridge[bridge_value_col] == values[value_id_col], "inner")
             .where(F.col(value_col).isNotNull())
             .select(F.col(bridge_entity_col).alias(out_entity), F.col(value_col).alias("__v")))
    return pairs.groupBy(out_entity).agg(sorted_set("__v").alias(out_set))


def attach_set(root: DataFrame, sets: DataFrame, root_keys: Sequence[str], set_keys: Sequence[str],
               set_col: str, on_empty: str = "empty", element_type: str = "string") -> DataFrame:
    """Left-join a keyed set onto ``root`` (at most one set row per key, so the row
    count is unchanged). Unmatched rows get ``[]`` (``on_empty='empty'``) or NULL."""
    cond = None
    for rk, sk in zip(root_keys, set_keys):
        c = root[rk] == sets[sk]
        cond = c if cond is None else cond & c
    joined = root.join(sets, cond, "left")
    keep = [root[c] for c in root.columns]
    value = empty_if_null(sets[set_col], element_type) if on_empty == "empty" else sets[set_col]
    return joined.select(*keep, value.alias(set_col))


def dedupe(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication; NULLs compare equal, arrays compare element-wise."""
    return df.distinct()
