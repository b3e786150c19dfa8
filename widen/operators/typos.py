"""Terms that one typing error turns into each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(term: Column) -> Column:
    """Hashes of a term and of all that is left of it when one character is taken out."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(term) + 1), lambda i: F.xxhash64(
        F.concat(F.substr(term, F.lit(1), i - 1), F.substr(term, i + 1)))))


def one_typo_apart(a: Column, b: Column) -> Column:
    """True if one character added, left out or replaced, or two neighbours swapped, turns ``a`` into ``b``."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a)), lambda i: F.concat(
        F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b)
    edits = F.levenshtein(a, b, 2)
    return (edits == 1) | ((edits == 2) & (F.length(a) == F.length(b)) & swapped)


def typo_matches(asked: DataFrame, known: DataFrame) -> DataFrame:
    """``asked`` and ``known``: each pair of different terms that are one typing error apart.

    Both tables have a column ``term``; repeats count once and NULL matches nothing. Such terms are equal once a character
    is taken out of one or both, so they meet by an equality join on these shortened forms. Few different terms can share
    a form, as they differ in one character of it, which keeps every join key small. The work for a term grows with the
    square of its length."""
    sides = []
    for df, name in ((asked, "asked"), (known, "known")):
        terms = df.select(F.col("term").alias(name)).where(F.col("term").isNotNull()).distinct()
        sides.append(terms.select(name, F.explode(_shortened(F.col(name))).alias("form")))
    return sides[0].join(sides[1], "form").where(one_typo_apart(F.col("asked"), F.col("known"))).select("asked", "known").distinct()
