"""Score texts with a byte-context model and a word-count model learnt from a corpus.

Word counts are a distributed table. Frequent words, at most ``1 / word_share`` of them by arithmetic, are
sent to all tasks; the others are looked up by a join, so every word has its exact count and no task
gathers the documents of a frequent word. The bytes of the texts are counted with the bytes before them, and their
probabilities are a distributed table too: those with at least ``context_share`` of all uses are sent to all
tasks, the others are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widen.llm.byte_trie import END, ByteTrie, contexts, shorter_levels
from widen.llm.staging import stored

#: Texts that are scored together. Their numbers are packed into one byte beside the contexts, so that both are sorted at once.
_ROWS_AT_ONCE = 256
#: Distinct contexts that a task holds while it counts them.
_CODES_AT_ONCE = 1 << 21
SCORED = ("row long, id long, learnt boolean, n_tokens long, n_known long, log_counts double, score double, "
          "rare array<struct<word:binary,n:long>>, rare_codes array<long>")


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` over all texts, each text adding one end mark. A-Z count as a-z."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0).to_pylist():
                counts.update((text or b"").lower().split())
            counts[END] = len(batch)
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                             ["word", "n"])

    counted = docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _normal(text: bytes | None) -> bytes:
    """The words of a text in lower case, one blank between them, and the end mark."""
    return b" ".join((text or b"").lower().split()) + END


def count_contexts(docs: DataFrame, order: int, learnt: str = "learnt", text_col: str = "text") -> DataFrame:
    """``code`` (a byte of a text after ``order`` others), its ``uses`` in all texts and in the ``learnt`` ones."""
    def merged(parts: list[np.ndarray]) -> np.ndarray:
        codes, uses = np.concatenate(parts, axis=1)
        order = np.argsort(codes, kind="stable")  # merges the sorted parts
        codes = codes[order]
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        return np.stack([codes[first], np.add.reduceat(uses[order], first)])

    def rows(part: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, part.shape[1], _CODES_AT_ONCE // 8):
            code, uses = part[:, at:at + _CODES_AT_ONCE // 8]
            yield pa.RecordBatch.from_arrays([pa.array(code >> 1), pa.array(uses), pa.array(uses * (code & 1))],
                                             ["code", "uses", "learnt"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            marks = np.array(batch.column(0).to_pylist(), np.int64)
            for codes, text in contexts((_normal(t.as_py()) for t in batch.column(1)), order):
                parts.append(np.stack(np.unique((codes << 1) | marks[text], return_counts=True)))
                size += parts[-1].shape[1]
                if size >= 2 * _CODES_AT_ONCE:
                    parts = [merged(parts)]
                    size = parts[0].shape[1]
                    if size >= _CODES_AT_ONCE:
                        yield from rows(parts[0])
                        parts, size = [], 0
        if parts:
            yield from rows(merged(parts))

    counted = docs.select(learnt, F.col(text_col).cast("binary")).mapInArrow(run, "code long, uses long, learnt long")
    return counted.groupBy("code").agg(F.sum("uses").alias("uses"), F.sum("learnt").alias("learnt"))


def code_contexts(counts: DataFrame, order: int) -> DataFrame:
    """``code``, ``uses`` and ``log`` (log10 probability of the last byte after the others) for all rows of ``counts``.

    Contexts that share their last bytes are coded together, by a trie of all that was learnt about them. Only the
    counts of the shortest contexts, at most two bytes, are sent to all tasks."""
    near = min(order, 3)
    last = F.col("code").bitwiseAND(F.lit((1 << 8 * (near + 1)) - 1))
    short = counts.where("learnt > 0").select(last.alias("code")).distinct()
    short = short.groupBy(F.col("code").bitwiseAND(F.lit((1 << 8 * near) - 1)).alias("code")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    codes, uses = (column.to_numpy() for column in short.columns)
    by_code = np.argsort(codes)
    top = (codes[by_code], uses[by_code])
    sent = counts.sparkSession.sparkContext.broadcast([*shorter_levels(top[0], near - 1), top])

    def coded(columns: np.ndarray) -> pa.RecordBatch:
        code, uses, learnt = columns[:3]
        known = np.flatnonzero(learnt)
        known = known[np.argsort(code[known])]
        levels = [*sent.value, *shorter_levels(code[known], order)[near:], (code[known], learnt[known])]
        return pa.RecordBatch.from_arrays([pa.array(code), pa.array(uses), pa.array(ByteTrie(levels).log10(code))],
                                          ["code", "uses", "log"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns]))
            size += len(batch)
            if size >= _CODES_AT_ONCE // 2 and held[-1][3, 0] != held[-1][3, -1]:
                cut = np.searchsorted(held[-1][3], held[-1][3, -1])
                rest = held[-1][:, cut:]
                yield coded(np.concatenate([*held[:-1], held[-1][:, :cut]], axis=1))
                held, size = [rest], rest.shape[1]
        if size:
            yield coded(np.concatenate(held, axis=1))

    group = F.shiftright(last, 8)
    return (counts.select("code", "uses", "learnt", group.alias("near")).repartition("near").sortWithinPartitions("near")
            .mapInArrow(run, "code long, uses long, log double"))


def score_texts(docs: DataFrame, learn: Column, order: int = 6, word_share: float = 2e-6, context_share: float = 5e-8,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text of ``docs`` by models of the rows for which ``learn`` is true.

    Returns for each row ``id``, ``learnt``, ``n_tokens`` (words and one end), ``n_known`` (tokens that the learnt
    texts have), ``train_tokens`` (number of learnt tokens), ``base_score`` (log10 probability by word counts,
    0.1 added to each) and ``score`` (log10 probability by the byte trie). NULL texts count as empty, and a NULL
    ``learn`` as true. Repeated rows are scored and counted one by one. An empty table gives no rows; if nothing is
    learnt, all bytes and words are equally likely."""
    learnt = F.coalesce(learn, F.lit(True))
    counts = stored(word_counts(docs.where(learnt), text_col), "word-counts")
    train_tokens, kinds = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    train_tokens = train_tokens or 0
    frequent = counts.where(F.col("n") >= max(train_tokens * word_share, 1)).toArrow()
    known = {w: float(np.log10(n + 0.1)) for w, n in zip(frequent["word"].to_pylist(), frequent["n"].to_pylist())}
    context = docs.sparkSession.sparkContext
    marked = docs.select(F.col(id_col).cast("long").alias("id"), learnt.alias("learnt"), F.col(text_col).alias("text"))
    coded = stored(code_contexts(stored(count_contexts(marked, order), "contexts"), order), "coded-contexts")
    least = max((coded.agg(F.sum("uses")).first()[0] or 0) * context_share, 1)
    common = coded.where(F.col("uses") >= least).select("code", "log").toArrow().sort_by("code")
    words_sent = context.broadcast(known)
    codes_sent = context.broadcast(tuple(column.to_numpy() for column in common.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, (common_codes, common_logs) = words_sent.value, codes_sent.value
        row = TaskContext.get().partitionId() << 40
        for batch in (b.slice(at, _ROWS_AT_ONCE) for b in batches for at in range(0, len(b), _ROWS_AT_ONCE)):
            sums, rare = [], []
            for text in batch.column(2).to_pylist():
                words = [*(text or b"").lower().split(), END]
                own = np.fromiter(map(logs.get, words, repeat(np.nan)), float, len(words))
                unsure = np.isnan(own)
                rare.append(Counter(compress(words, unsure.tolist())))
                sums.append((len(words), len(words) - int(unsure.sum()), float(own[~unsure].sum())))
            ends = np.concatenate([[0], np.cumsum([len(r) for r in rare])])
            columns = list(zip(*sums)) or [[]] * 3
            scores, missing = np.zeros(len(sums)), [np.zeros((2, 0), np.int64)]
            for codes, text in contexts((_normal(t.as_py()) for t in batch.column(2)), order):
                packed = np.sort((codes.astype(np.uint64) << np.uint64(8)) | text.astype(np.uint64))
                codes, text = (packed >> np.uint64(8)).view(np.int64), (packed & np.uint64(255)).view(np.int64)
                first = np.flatnonzero(np.diff(codes, prepend=-1))
                uses = np.diff(first, append=len(codes))
                at = np.minimum(np.searchsorted(common_codes, codes[first]), max(len(common_codes) - 1, 0))
                hit = common_codes[at] == codes[first] if len(common_codes) else np.zeros(len(first), bool)
                found = np.repeat(hit, uses)
                log = np.repeat(np.where(hit, common_logs[at], 0.0) if len(common_codes) else np.zeros(len(first)), uses)
                scores += np.bincount(text, log, len(sums))
                missing.append(np.stack([text[~found], codes[~found]]))
            text, codes = np.concatenate(missing, axis=1)
            code_ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(sums)))])
            looked_up = pa.StructArray.from_arrays([pa.array([w for r in rare for w in r], pa.binary()),
                                                    pa.array([n for r in rare for n in r.values()], pa.int64())], ["word", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(sums))), batch.column(0), batch.column(1),
                 *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))), pa.array(scores),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), looked_up),
                 pa.ListArray.from_arrays(pa.array(code_ends, pa.int32()), pa.array(codes[np.argsort(text, kind="stable")]))],
                [c.split()[0] for c in SCORED.split(", ")])
            row += len(sums)

    scored = stored(marked.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, SCORED), "scored")
    by_word = (scored.select("row", F.inline("rare")).join(counts.withColumnRenamed("n", "count"), "word", "left")
               .select("row", F.when(F.col("count") > 0, F.col("n")).otherwise(0).alias("known"),
                       (F.col("n") * F.log10(F.coalesce("count", F.lit(0)) + F.lit(0.1))).alias("logs"), F.lit(0.0).alias("log")))
    by_code = (scored.select("row", F.explode("rare_codes").alias("code")).join(coded.where(F.col("uses") < least), "code")
               .select("row", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("logs"), "log"))
    rare = by_word.unionByName(by_code).groupBy("row").agg(
        F.sum("known").alias("rare_known"), F.sum("logs").alias("rare_logs"), F.sum("log").alias("rare_score"))
    smooth = float(np.log10(train_tokens + 0.1 * (kinds + 1)))
    return scored.join(rare, "row", "left").select(
        "id", "learnt", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(smooth)).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))
