"""Column expressions for sets and normalised text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_set(col: str | Column) -> Column:
    """Aggregate: distinct non-NULL values, sorted ascending (binary / code point order).

    ``collect_set`` is partially aggregated map-side, so only distinct values per
    group cross the shuffle.
    """
    return F.array_sort(F.collect_set(col))


def empty_if_null(col: str | Column, element_type: str = "string") -> Column:
    """A set column that is NULL (no matching group) becomes the empty array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.array().cast(f"array<{element_type}>"))


def norm_text(col: str | Column) -> Column:
    """Trimmed, lower-case text; NULL stays NULL.

    ``trim`` removes spaces, ``lower`` is Unicode-aware. Use :func:`norm_term` where
    any white space (tabs, newlines) must also be removed from the ends.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


# The Unicode white-space characters, removed from both ends of a term.
WHITE_SPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def norm_term(col: str | Column, drop_empty: bool = True) -> Column:
    """Leading/trailing white space removed, Unicode lower case; empty becomes NULL if ``drop_empty``."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.lower(F.btrim(c, F.lit(WHITE_SPACE)))
    if not drop_empty:
        return t
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def utc_month(col: str | Column) -> Column:
    """The first instant of a timestamp's UTC calendar month, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(col) if isinstance(col, str) else col) / 86_400_000_000).cast("int"))
    return F.timestamp_seconds(F.unix_date(F.trunc(day, "month")).cast("long") * 86_400)


def list_items(col: str | Column, sep: str = ",") -> Column:
    """Comma-separated list -> array of trimmed, lower-case, non-empty, distinct items."""
    c = F.col(col) if isinstance(col, str) else col
    items = F.transform(F.split(c, sep), lambda x: F.lower(F.trim(x)))
    return F.array_distinct(F.filter(items, lambda x: x != ""))
