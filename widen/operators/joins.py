"""Join operators: star enrichment, outer link chains, bridge expansion.

All joins are expressed with column conditions (never ``on='name'``), so both key
columns survive and NULL keys match nothing. Spark picks the physical join; with
adaptive execution it broadcasts a side only once its runtime size is known to be
under ``spark.sql.autoBroadcastJoinThreshold``, and splits skewed partitions of the
streamed side of inner and left outer joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Side:
    """One table attached to a root: ``root[root_col] == side[side_col]``."""

    df: DataFrame
    root_col: str
    side_col: str


def key_slice(key: Column) -> Column:
    """A second join key, a hash of the first.

    Adaptive execution splits a skewed join partition only where both inputs were shuffled for
    that join. An input that lies partitioned by the key already (an aggregate, an earlier join) is
    shuffled anew once the join also compares this value."""
    return F.pmod(F.xxhash64(key), F.lit(1024))


def split_join(left: DataFrame, right: DataFrame, left_col: str, right_col: str, how: str = "inner") -> DataFrame:
    """Join on one key that may be hot in ``left``: adaptive execution can spread its rows over several tasks."""
    a, b = left[left_col], right[right_col]
    return left.join(right, (a == b) & (key_slice(a) == key_slice(b)), how)


def left_join(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Keep every left row, once per matching right row (NULL padded if none). A hot or NULL key is split.

    ``right`` must not itself lie partitioned by :func:`key_slice` of the same key, or it is not shuffled again and
    nothing is split: build it with :func:`entity_join`."""
    return split_join(left, right, left_col, right_col, "left")


def entity_join(entities: DataFrame, right: DataFrame, key: str, right_col: str, how: str = "left") -> DataFrame:
    """Join to a table whose ``key`` is unique, where no left row can be hot.

    The result stays partitioned by the key alone: further joins on it need no shuffle, and a later
    :func:`left_join` from links shuffles it anew, which lets hot links be split."""
    return entities.join(right, entities[key] == right[right_col], how)


def enrich(root: DataFrame, sides: Sequence[Side]) -> DataFrame:
    """Star enrichment: left-join each side in turn. Fan-outs multiply: a root row
    with 2 matches in one side and 3 in another gives 6 rows."""
    out = root
    for s in sides:
        out = left_join(out, s.df, s.root_col, s.side_col)
    return out


def unmatched(rows: DataFrame, key: str, others: DataFrame, other_key: str) -> DataFrame:
    """The ``rows`` whose ``key`` no row of ``others`` carries as ``other_key`` (a NULL key never matches)."""
    keys = others.select(F.col(other_key).alias("__k")).where(F.col("__k").isNotNull())
    return rows.join(keys, rows[key] == keys["__k"], "left_anti")


def outer_link_chain(root: DataFrame, sides: Sequence[Side], columns: Sequence[str] | None = None,
                     orphans: Sequence[DataFrame] | None = None) -> DataFrame:
    """Full outer join chain ``root FULL s1 ... FULL sn`` where every condition uses
    a column of ``root``.

    Because each condition reads a root column, an unmatched side row carries NULL
    root columns and can never match a later side. The chain is therefore the union
    of the root left-joined to every side (one row per combination of matches) and,
    for each side, its rows whose key no root row carries, NULL padded everywhere else.
    Left and anti joins let adaptive execution split a hot key's partition, which a
    full outer join cannot. Where a side is costly to build, pass ``orphans``: the unmatched
    rows of each side, built from its unmatched keys alone.
    """
    linked = enrich(root, sides)
    if orphans is None:
        orphans = [unmatched(s.df, s.side_col, root, s.root_col) for s in sides]
    out = linked
    for rows in orphans:
        out = out.unionByName(rows, allowMissingColumns=True)
    return out.select(*(columns or linked.columns))


def bridge_expand(entity: DataFrame, bridge: DataFrame, values: DataFrame, entity_col: str,
                  bridge_entity_col: str, bridge_value_col: str, value_col: str) -> DataFrame:
    """``entity LEFT JOIN bridge LEFT JOIN values``: one row per bridge row of the
    entity (repeats kept), NULL value columns for a dangling bridge row, and one
    NULL-padded row for an entity with no bridge rows.

    Evaluated as ``entity LEFT JOIN (bridge LEFT JOIN values)`` (equal, because the
    second condition rejects a NULL-padded bridge), so the result stays partitioned
    by the entity key for further joins on it.
    """
    rows = left_join(bridge, values, bridge_value_col, value_col)
    return left_join(entity, rows, entity_col, bridge_entity_col)
