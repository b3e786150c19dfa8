"""Exact search for the vectors with the largest inner products, by distance to pivots.

Vectors are lifted to one length by an extra component, so the largest inner product is the
smallest distance. Every vector is keyed by its nearest pivot and its distance to it, and the
sorted keys are cut into annuli of at most ``annulus_rows`` vectors. A search starts in the annulus
that holds the query and then expands to the others. By the triangle inequality, no vector
in an annulus is nearer than the gap between the query's distance to the pivot and the distances that
the annulus covers; where that bound is worse than the scores at hand, the annulus is not read.

The bound is applied three times, from coarse to fine: query blocks are only sent to shelves (neighbouring
annuli of one pivot) that they may need, then only meet the annuli that they may need, and
each query of a block leaves out the annuli that cannot improve on what it has found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from widen.llm.staging import stored

#: Neighbouring annuli that are searched by one task.
_SHELF_ANNULI = 16
#: Query blocks whose scores at hand a task remembers from one annulus to the next.
_BLOCKS_REMEMBERED = 4096
_LOWEST = -(1 << 63)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2 ** 53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def _tightened(scores: np.ndarray, k: int, least: np.ndarray) -> np.ndarray:
    """``least``, raised to a score that at least ``k`` other vectors reach."""
    if scores.shape[1] <= k:
        return least
    return np.maximum(least, np.partition(scores, -k - 1, axis=1)[:, -k - 1])  # one more, as the query may be among them


def _best(scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray) -> list[np.ndarray]:
    """Query id, id and score of up to ``k`` results for each query, no score below ``least``."""
    rows, columns = np.nonzero((scores >= least[:, None]) & (ids[None, :] != query_ids[:, None]))
    found = scores[rows, columns]
    order = np.lexsort((ids[columns], -found, rows))
    rows, columns, found = rows[order], columns[order], found[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    kept = place < k
    return [query_ids[rows[kept]], ids[columns[kept]], found[kept]]


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray, length: float, as_queries: bool) -> np.ndarray:
    """Distances of ``vectors`` to the lifted ``pivots``. Queries get no extra component."""
    v, p = vectors.astype(np.float64), pivots.astype(np.float64)
    own, lift = (v ** 2).sum(1), np.sqrt(np.maximum(length - (p ** 2).sum(1), 0))
    inner = v @ p.T
    if as_queries:
        return np.sqrt(np.maximum(own[:, None] + length - 2 * inner, 0))
    return np.sqrt(np.maximum(2 * (length - inner - np.sqrt(np.maximum(length - own, 0))[:, None] * lift), 0))


def _separate(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Up to ``pivots`` different vectors of ``sample``, each as far as possible from those before it."""
    points = sample.astype(np.float64)
    chosen, distance = [0], ((points - points[0]) ** 2).sum(1)
    while len(chosen) < pivots and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((points - points[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors of any length as rows of ``width`` numbers, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _packed(rows: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names)


def _blocks(rows_in_block: int):
    """Gather sorted rows into one row for each block of one pivot, the vectors as arrays of raw bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, shelf, before, on_shelf = TaskContext.get().partitionId() << 40, 0, None, 0
        for batch in batches:
            pivot = batch.column("pivot").to_numpy()
            starts = np.unique(np.concatenate([np.flatnonzero(np.diff(pivot)) + 1, np.arange(0, len(pivot), rows_in_block)]))
            for start, end in zip(starts, [*starts[1:], len(pivot)]):
                part = batch.slice(start, end - start)
                distance = part.column("distance").to_numpy()
                if pivot[start] != before or on_shelf == _SHELF_ANNULI:
                    shelf, before, on_shelf = block, pivot[start], 0
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "shelf": shelf, "pivot": int(before), "near": float(distance.min()), "far": float(distance.max()),
                    "ids": part.column("id").to_numpy().tobytes(), "vectors": b"".join(part.column("vector").to_pylist()),
                    "least": part.column("least").to_numpy().tobytes()}], _ARROW)
                block, on_shelf = block + 1, on_shelf + 1

    return run


_ARROW = pa.schema([("block", pa.int64()), ("shelf", pa.int64()), ("pivot", pa.int32()), ("near", pa.float64()), ("far", pa.float64()),
                    ("ids", pa.binary()), ("vectors", pa.binary()), ("least", pa.binary())])
_BLOCK = "block long, shelf long, pivot int, near double, far double, ids binary, vectors binary, least binary"


def _within_reach(slack: float, length: float) -> Column:
    """Whether some vector of an annulus or shelf may reach the lowest score that a query block has at hand."""
    gap = F.greatest(F.lit(0.0), F.col("near") - F.get("q_far", "pivot") - slack, F.get("q_near", "pivot") - F.col("far") - slack)
    return (F.col("q_squares") + length - gap * gap) / 2 + 1 >= F.col("q_lowest")


def top_inner_products(vectors: DataFrame, k: int = 5, pivots: int = 64, annulus_rows: int = 4096,
                       block_queries: int = 1024, compared: Accumulator | None = None) -> DataFrame:
    """The ``k`` largest inner products of every query with all other vectors, exactly.

    ``vectors`` has ``id`` (long), ``vector`` (array of long) and ``query`` (whether the row asks). Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id, and a query gets
    fewer rows where there are fewer vectors. Rows with a NULL in the id or vector take no part, of
    repeated ids the smallest vector does; shorter vectors count as filled up with zeros.
    An empty table gives no rows.

    At most ``pivots`` vectors, far from each other, are chosen as pivots from a sample of 32 times as many; all vectors
    are indexed. Queries are compared in blocks of ``block_queries`` with whole annuli, and only pairs that pass
    the distance bound are. ``compared``, an accumulator of the session, is raised by the number of scores
    computed once the first results are at hand."""
    rows = (vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query")))
    rows = stored(rows.withColumn("squares", F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)),
                  "vectors")
    width, length = rows.agg(F.max(F.size("vector")), F.max("squares")).first()
    width, length = max(width or 1, 1), (length or 0.0) + 1.0
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(32 * pivots).select("vector").toArrow()["vector"].combine_chunks()
    centres = _separate(_matrix(sample, width), pivots) if len(sample) else np.zeros((1, width), np.int64)
    slack = 1e-6 * float(np.sqrt(length)) + 1e-6

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column("vector"), width)
            distance = _pivot_distances(v, centres, length, False)
            yield _packed([batch.column("id"), batch.column("query"), distance.argmin(1).astype(np.int32), distance.min(1),
                           [row.tobytes() for row in v]], ["id", "query", "pivot", "distance", "vector"])

    keyed = stored(rows.mapInArrow(key, "id long, query boolean, pivot int, distance double, vector binary"), "keys")
    none = F.lit(_LOWEST).cast("long")
    asks = F.when(F.col("query"), none)  # NULL for rows that do not ask

    def sorted_blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        in_order = df.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
        return stored(in_order.select("id", "pivot", "distance", "vector", "least").mapInArrow(
            _blocks(size), _BLOCK), name)

    annuli = sorted_blocks(keyed.withColumn("least", F.coalesce(asks, F.lit(0).cast("long"))), annulus_rows, "annuli")

    def search_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, v = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.int64).reshape(-1, width)
                q = np.flatnonzero(np.frombuffer(row["least"], np.int64) < 0)
                for part in np.array_split(q, -(-len(q) // 256)) if len(q) else []:
                    scores = _scores(v[part], v)
                    least = _tightened(scores, k, np.full(len(part), _LOWEST))
                    yield _packed(_best(scores, ids[part], ids, k, least), ["query_id", "vec_id", "score"])

    found = "query_id long, vec_id long, score long"
    reached = (annuli.mapInArrow(search_own, found).groupBy(F.col("query_id").alias("id"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).where(F.col("n") == k).drop("n"))
    queries = keyed.where("query").join(reached, "id", "left").withColumn("least", F.coalesce("least", none))
    blocks = sorted_blocks(queries, block_queries, "query-blocks")

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q = np.frombuffer(row["vectors"], np.int64).reshape(-1, width)
                distance = _pivot_distances(q, centres, length, True)
                yield pa.RecordBatch.from_pylist([{
                    "q_block": row["block"], "q_ids": row["ids"], "q_vectors": row["vectors"], "q_least": row["least"],
                    "q_near": distance.min(0).tolist(), "q_far": distance.max(0).tolist(),
                    "q_squares": float((q.astype(np.float64) ** 2).sum(1).max()),
                    "q_lowest": int(np.frombuffer(row["least"], np.int64).min())}])

    blocks = stored(blocks.mapInArrow(reach, "q_block long, q_ids binary, q_vectors binary, q_least binary, q_near array<double>, "
                                             "q_far array<double>, q_squares double, q_lowest long"), "reaches")
    passes = _within_reach(slack, length)
    shelves = annuli.groupBy("shelf", "pivot").agg(F.min("near").alias("near"), F.max("far").alias("far"))
    by_pivot = blocks.select("q_block", "q_near", "q_far", "q_squares", "q_lowest",
                             F.explode(F.sequence(F.lit(0), F.size("q_near") - 1)).alias("pivot"))
    needed = shelves.join(by_pivot, "pivot").where(passes).select("shelf", "q_block")
    pairs = annuli.drop("least").join(blocks.join(needed, "q_block"), "shelf").where(passes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at_hand: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                q = np.frombuffer(row["q_vectors"], np.int64).reshape(-1, width)
                q_ids, block, pivot = np.frombuffer(row["q_ids"], np.int64), row["q_block"], row["pivot"]
                if block not in at_hand:
                    if len(at_hand) == _BLOCKS_REMEMBERED:
                        at_hand.pop(next(iter(at_hand)))
                    at_hand[block] = np.frombuffer(row["q_least"], np.int64).copy()
                least = at_hand[block]
                distance = _pivot_distances(q, centres[pivot:pivot + 1], length, True)[:, 0]
                gap = np.maximum(np.maximum(row["near"] - distance, distance - row["far"]) - slack, 0)
                asks = np.flatnonzero(((q.astype(np.float64) ** 2).sum(1) + length - gap ** 2) / 2 + 1 >= least)
                if not len(asks):
                    continue
                ids, v = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], np.int64).reshape(-1, width)
                if compared is not None:
                    compared.add(len(asks) * len(ids))
                scores = _scores(q[asks], v)
                least[asks] = _tightened(scores, k, least[asks])
                yield _packed(_best(scores, q_ids[asks], ids, k, least[asks]), ["query_id", "vec_id", "score"])

    candidates = pairs.select("pivot", "near", "far", "ids", "vectors", "q_block", "q_ids", "q_vectors", "q_least").mapInArrow(search, found)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
