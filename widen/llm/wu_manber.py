"""Find benchmark passages in documents with Wu-Manber search over words.

Patterns are word sequences of one length ``m``. For every block of ``b`` words that occurs in a
pattern, the shift table holds how far a scan may move on after reading the block; a block in
no pattern allows the most, ``m - b + 1`` words. Where the shift is zero, the block ends a
pattern: its bucket holds the patterns with that ending, and they are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widen.llm.staging import extended, stored

#: Blocks of the benchmark that one stage searches for.
_BLOCKS_AT_ONCE = 4

_LETTERS = bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256))
#: Lower-cases A-Z and turns every byte that is no part of a word into a space.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b in _LETTERS else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(_TO_WORDS).split()


class PatternSet:
    """Search tables for windows of ``window`` words over texts; a shorter text is one window of its own.

    ``items`` are pairs of an id and a UTF-8 text. Windows of each length have their own tables, so a
    few short texts do not shorten the shifts of all others."""

    def __init__(self, items: list[tuple[object, bytes | None]], window: int = 13, block: int = 3):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[int, dict[tuple, tuple]] = defaultdict(dict)
        for item, text in items:
            ids = tuple(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text))
            size, own = min(window, len(ids)), (item,)  # one tuple for all windows that no other item has
            for start in range(len(ids) - size + 1 if size else 0):
                before = owners[size].setdefault(ids[start:start + size], own)
                if item not in before:
                    owners[size][ids[start:start + size]] = before + own
        self.tables = []
        for size, patterns in sorted(owners.items()):
            b = min(block, size)
            shifts: dict[tuple, int] = {}
            buckets: dict[tuple, list] = defaultdict(list)
            for pattern, own in patterns.items():
                for end in range(b, size + 1):
                    key = pattern[end - b:end]
                    shifts[key] = min(shifts.get(key, size), size - end)
                buckets[pattern[-b:]].append((pattern, own))
            self.tables.append((size, b, shifts, dict(buckets)))

    def search(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set]:
        """The number of words, the merged word ranges inside occurrences, and the ids of the items found."""
        words = words_of(text)
        ids = [self.vocabulary.get(w, 0) for w in words]
        ranges, found = [], set()
        for size, b, shifts, buckets in self.tables:
            end, n, most, get = size, len(ids), size - b + 1, shifts.get
            while end <= n:
                key = tuple(ids[end - b:end])
                shift = get(key, most)
                if shift:
                    end += shift
                    continue
                here = tuple(ids[end - size:end])
                for pattern, own in buckets[key]:
                    if pattern == here:
                        ranges.append((end - size, end))
                        found.update(own)
                end += 1
        merged: list[tuple[int, int]] = []
        for start, end in sorted(ranges):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end))
            else:
                merged.append((start, end))
        return len(words), merged, found


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list]:
    """The benchmark in lists of about ``block_bytes`` of text."""
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-total // block_bytes)
    for part in range(parts):
        yield [(r.id, bytes(r.text)) for r in items.where(
            (F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part) & F.col("text").isNotNull()).collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20,
                       id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", block_bytes: int = 2 << 20) -> DataFrame:
    """Mark the words of every document that lie inside a benchmark window.

    Returns the columns of ``docs`` and ``n_words``, ``n_hit``, ``hits`` (word ranges, end
    excluded), ``items`` (ids of the texts found, as sorted texts), ``items_sha256`` and
    ``contaminated`` (at least one word in ``one_in`` is hit, and one at all). Columns of
    ``docs`` with these names are replaced. NULL and empty texts have no words. An item without
    an id counts for the hits but is not listed. Repeated rows are judged alike.

    The search tables are sent to all tasks in blocks of ``block_bytes`` of benchmark text, and take up to a hundred
    times that room. One scan of the documents searches for four blocks; its result is stored before the next
    scan, so a larger benchmark needs more time but no more memory."""
    added = {"n_words": "long", "hits": "array<struct<start:bigint,end:bigint>>", "items": "array<string>"}
    docs = docs.drop(*added, "n_hit", "items_sha256", "contaminated")
    schema = extended(docs, ", ".join(f"{name} {kind}" for name, kind in added.items()))
    at, width = docs.columns.index(text_col), len(docs.columns)
    types = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]
    result = docs.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in added.items()])

    def scan(tables):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows: list[list] = [[], [], []]
                for text, hits, items in zip(*(batch.column(i).to_pylist() for i in (at, width + 1, width + 2))):
                    n, ranges, found = tables.value.search(None if text is None else text.encode())
                    rows[0].append(n)
                    rows[1].append((hits or []) + [{"start": a, "end": b} for a, b in ranges])
                    rows[2].append(sorted({*(items or []), *(str(i) for i in found if i is not None)}))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:width], *(pa.array(r, t) for r, t in zip(rows, types))], batch.schema.names)
        return run

    context, sent = docs.sparkSession.sparkContext, []
    for block in _blocks(benchmark, item_id_col, item_text_col, block_bytes):
        if len(sent) == _BLOCKS_AT_ONCE:
            result = stored(result, "searched")
            while sent:
                sent.pop().unpersist()
        sent.append(context.broadcast(PatternSet(block, window)))
        result = result.mapInArrow(scan(sent[-1]), schema)
    if not sent:
        result = result.mapInArrow(scan(context.broadcast(PatternSet([], window))), schema)
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("last"))
    n_hit = F.aggregate(F.array_sort("hits"), start, lambda acc, r: F.struct(
        (acc["n"] + F.greatest(F.lit(0).cast("long"), r["end"] - F.greatest(acc["last"], r["start"]))).alias("n"),
        F.greatest(acc["last"], r["end"]).alias("last")), lambda acc: acc["n"])
    return (result.withColumn("n_hit", n_hit).withColumn("items_sha256", F.sha2(F.concat_ws(",", "items"), 256))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))))
