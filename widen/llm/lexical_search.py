"""Ranked search for texts by their words, over K2-treaps of terms and documents.

Each task indexes its documents in shards of bounded size. A shard is a grid with a row for each term, the frequent
ones first, and a column for each document; a point is the impact of the term on the document, which depends on
how often it occurs, the length of the text and the corpus. A search weighs terms by their rarity in the whole corpus and
lets every task find the best documents of its shards, so only a few results per task are compared in the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from widen.llm.k2_treap import K2Treap
from widen.llm.staging import single_row_batches, stored
from widen.llm.wu_manber import words_of

INDEX = ("ids array<long>, terms array<string>, frequencies array<int>, height int, children binary, first binary, "
         "largest binary, rows binary, columns binary")
_ARROW = pa.schema([("ids", pa.list_(pa.int64())), ("terms", pa.list_(pa.string())), ("frequencies", pa.list_(pa.int32())),
                    ("height", pa.int32()), *((name, pa.binary()) for name in ("children", "first", "largest", "rows", "columns"))])
_TREE = {"children": np.uint8, "first": np.int32, "largest": np.int32, "rows": np.int32, "columns": np.int32}


def corpus_size(docs: DataFrame, text_col: str = "text") -> tuple[int, int]:
    """The number of texts with a term, and of all terms with their repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(words_of(text)) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([sum(n > 0 for n in sizes)]), pa.array([sum(sizes)])], ["texts", "terms"])

    counted = docs.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(run, "texts long, terms long")
    texts, terms = counted.agg(F.sum("texts"), F.sum("terms")).first()
    return texts or 0, terms or 0


def _shard(ids: list, terms: dict[bytes, int], found: list[np.ndarray], impacts: list[np.ndarray]) -> pa.RecordBatch:
    """One row of the index."""
    rows = np.concatenate(found)
    columns = np.repeat(np.arange(len(found)), [len(f) for f in found])
    frequency = np.bincount(rows, minlength=len(terms))
    order = np.argsort(-frequency, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    tree = K2Treap.build(place[rows], columns, np.concatenate(impacts))
    names = list(terms)
    return pa.RecordBatch.from_pylist([{
        "ids": ids, "terms": [names[i].decode() for i in order.tolist()], "frequencies": frequency[order], "height": tree.height,
        **{name: getattr(tree, name).astype(kind).tobytes() for name, kind in _TREE.items()}}], _ARROW)


def build_index(docs: DataFrame, texts: int, terms: int, points: int = 1 << 19, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Index every text of ``docs``; ``texts`` and ``terms`` are its :func:`corpus_size`.

    Returns a row for each shard, in the columns :data:`INDEX`. A shard ends once it holds ``points`` different pairs of
    term and document. Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case.
    Texts that are NULL or have no term are in no shard; an empty table has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, impacts, size = [], [], [], 0
        known: dict[bytes, int] = {}
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                if not words:
                    continue
                length = 10 + 90 * len(words) * texts // terms
                counts = Counter(words)
                times = np.fromiter(counts.values(), np.int64, len(counts))
                ids.append(doc_id)
                found.append(np.fromiter((known.setdefault(w, len(known)) for w in counts), np.int64, len(counts)))
                impacts.append(1_000_000_000 * times // (1000 * times + 8 * length))
                size += len(counts)
                if size >= points:
                    yield _shard(ids, known, found, impacts)
                    ids, found, impacts, size, known = [], [], [], 0, {}
        if ids:
            yield _shard(ids, known, found, impacts)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, INDEX)


def stored_index(docs: DataFrame, texts: int, terms: int, **options) -> DataFrame:
    """:func:`build_index`, written to files from which a task reads one shard at a time, however many it searches."""
    return stored(build_index(docs, texts, terms, **options), "lexical-index", rows_at_once=1)


def item_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item`` and ``term``, each pair once. Rows with the same id are one item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(words_of(text))) for text in batch.column(1).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array([w.decode() for f in found for w in f], pa.string())], ["item", "term"])

    rows = items.select(F.col(id_col).alias("item"), F.col(text_col).cast("binary").alias("text"))
    item = items.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"item {item}, term string").distinct()


def weighted_items(index: DataFrame, items: DataFrame, texts: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item``, ``terms`` and ``weights``: the rarer a term is among all indexed texts, the more it weighs."""
    known = index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("t")).groupBy(F.col("t.terms").alias("term")).agg(
        F.sum("t.frequencies").alias("frequency"))
    weight = F.floor(1000 * F.log((2 * F.lit(texts) + 2) / (2 * F.col("frequency") + 1)))
    return (item_terms(items, id_col, text_col).join(known, "term").withColumn("weight", weight).where("weight > 0")
            .groupBy("item").agg(F.collect_list(F.struct("term", "weight")).alias("t"))
            .select("item", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")))


def search_index(index: DataFrame, items: DataFrame, texts: int, k: int = 10, block_terms: int = 1 << 20,
                 id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` indexed texts with the highest scores for each of ``items``: ``item``, ``rank``, ``doc_id``, ``score``.

    A score adds up weight times impact over the terms of the item, each once, in whole numbers. Equal scores go by
    ascending id; items without a term in any text have no row. ``index`` should be a table from :func:`stored_index`.

    All tasks get the items in blocks of about ``block_terms`` terms, one block after another, each in a job of its own."""
    spark = index.sparkSession
    weighted = stored(weighted_items(index, items, texts, id_col, text_col), "weighted-items")
    blocks = -(-(weighted.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms)
    results = []
    for number in range(blocks):
        rows = weighted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number)
        block = spark.sparkContext.broadcast(rows.toArrow())
        with single_row_batches(spark):
            results.append(stored(_search_block(index, block, k, weighted.schema["item"].dataType.simpleString()), "matches"))
        block.unpersist()
    found = weighted.select("item", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    for matches in results:
        found = found.unionByName(matches)
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item", "rank", "doc_id", "score")


def _search_block(index: DataFrame, block, k: int, item_type: str) -> DataFrame:
    """The best ``k`` documents for each item of ``block`` in the shards of each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = block.value.to_pylist()
        best: list[list[tuple]] = [[] for _ in items]
        for batch in batches:
            for number in range(len(batch)):
                shard = batch.slice(number, 1).to_pylist()[0]
                tree = K2Treap(shard["height"], *(np.frombuffer(shard[name], kind) for name, kind in _TREE.items()))
                place = {term: row for row, term in enumerate(shard["terms"])}
                for item, top in zip(items, best):
                    known = [(place[t], w) for t, w in zip(item["terms"], item["weights"]) if t in place]
                    if not known:
                        continue
                    rows, weights = np.array(known, np.int64).T
                    columns, scores = tree.best_columns(rows, weights, k, -top[-1][0] if len(top) == k else 1)
                    ids = [shard["ids"][c] for c in columns.tolist()]
                    top += [(-s, i is None, i) for s, i in zip(scores.tolist(), ids)]
                    top.sort(key=lambda r: (r[0], r[1], r[2] or 0))
                    del top[k:]
        item, doc_id, score = [], [], []
        for asked, top in zip(items, best):
            item += [asked["item"]] * len(top)
            doc_id += [i for _, _, i in top]
            score += [-s for s, _, _ in top]
        yield pa.RecordBatch.from_arrays([pa.array(item, block.value.schema.field("item").type), pa.array(doc_id, pa.int64()),
                                          pa.array(score, pa.int64())], ["item", "doc_id", "score"])

    return index.drop("frequencies").mapInArrow(run, f"item {item_type}, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Index ``docs`` and search it for ``items``; see :func:`build_index` and :func:`search_index`."""
    texts, terms = corpus_size(docs, text_col)
    index = stored_index(docs, texts, terms, id_col=id_col, text_col=text_col)
    return search_index(index, items, texts, k, id_col=item_id_col, text_col=item_text_col)
