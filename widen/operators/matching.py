"""One-to-one assignment between the two sides of a link table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widen.operators.joins import key_slice
from widen.session import checkpoint_dir


def _free(links: DataFrame, chosen: DataFrame, end: str) -> DataFrame:
    taken = chosen.select(F.col(end).alias("__end"))
    same = (links[end] == taken["__end"]) & (key_slice(links[end]) == key_slice(taken["__end"]))
    return links.join(taken, same, "left_anti")


def strongest_matching(links: DataFrame, left: str, right: str, strength: Sequence[F.Column], row_id: str) -> DataFrame:
    """The links chosen when links are taken from strongest to weakest, skipping any with an end already taken.

    ``strength`` orders the links, greatest first and NULL lowest, and no two links may be equal in it; ``row_id``
    names a link. Returns ``row_id``, ``left`` and ``right`` of the chosen links; NULL ends are never linked.

    A link that is the strongest at both its ends is chosen in any such order, so each round chooses all of these
    at once and drops every link that shares an end with them. The strongest link of an end is a partially
    aggregated maximum, and rounds go on until no link is left. Each is written to the checkpoint folder.
    """
    checkpoint_dir(links.sparkSession)
    open_links = (links.where(F.col(left).isNotNull() & F.col(right).isNotNull())
                  .select(row_id, left, right, F.struct(*strength).alias("__strength")).checkpoint())
    rounds = [open_links.select(row_id, left, right).limit(0)]
    while not open_links.isEmpty():
        link = F.struct(row_id, left, right)
        best_left = open_links.groupBy(left).agg(F.max_by(link, "__strength").alias("__link")).select("__link.*")
        best_right = open_links.groupBy(right).agg(F.max_by(F.col(row_id), "__strength").alias("__id"))
        chosen = best_left.join(best_right.select("__id"), F.col(row_id) == F.col("__id"), "left_semi").checkpoint()
        rounds.append(chosen)
        open_links = _free(_free(open_links, chosen, left), chosen, right).checkpoint()
    out = rounds[0]
    for chosen in rounds[1:]:
        out = out.unionByName(chosen)
    return out
