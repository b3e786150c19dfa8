"""Column-level operators: prefixing, duplicate checks, display projections."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateColumnError(ValueError):
    """Two output columns would carry the same name."""


def check_unique(names: Iterable[str], what: str = "output") -> None:
    """Raise :class:`DuplicateColumnError` if a name occurs twice (case-insensitive,
    as Spark resolves names and as Parquet readers compare them)."""
    counts = Counter(n.lower() for n in names)
    dupes = sorted(n for n, c in counts.items() if c > 1)
    if dupes:
        raise DuplicateColumnError(f"duplicate {what} column names: {', '.join(dupes)}")


def prefix(df: DataFrame, pfx: str) -> DataFrame:
    """Rename every column to ``pfx + name``, keeping order, types and values.

    Plain concatenation: a column already starting with the prefix gets it twice.
    This is a projection only, so Catalyst still prunes columns and pushes filters
    through it into the scan.
    """
    names = [pfx + c for c in df.columns]
    check_unique(names, "prefixed")
    return df.toDF(*names)


def exclude(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the listed columns; naming a column that does not exist is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"cannot exclude unknown columns: {', '.join(missing)}")
    return df.drop(*columns)


def labelled(name: str, label: str | None) -> Column:
    """Column ``name`` carrying a display label in its field metadata."""
    return F.col(name).alias(name, metadata={"display_name": label or ""})


def display(df: DataFrame, groups: Sequence[tuple[str | None, Sequence[str]]],
            public_identifier: str | None = None, public_label: str | None = None) -> DataFrame:
    """Keep only the display columns, in order, each labelled with its source's name.

    ``groups`` is a sequence of ``(label, columns)`` pairs, one per source; a source
    with an empty column list contributes nothing. The public identifier, if given
    and not already listed, is appended last.
    """
    cols: list[Column] = []
    names: list[str] = []
    for label, columns in groups:
        for c in columns:
            cols.append(labelled(c, label))
            names.append(c)
    if public_identifier and public_identifier not in names:
        cols.append(labelled(public_identifier, public_label))
        names.append(public_identifier)
    check_unique(names, "display")
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"display columns not in dataset: {', '.join(missing)}")
    return df.select(*cols)
