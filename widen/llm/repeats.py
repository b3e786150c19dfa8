"""Remove long byte strings that occur more than once in a corpus, with suffix arrays.

Equal strings must meet in one task, so texts are first cut into overlapping pieces. The key of a string of
``length`` bytes is the smallest hash of the shorter anchors inside it, which equal strings share. Neighbouring
strings with the same key form one piece. Pieces whose key occurs once are done; equal pieces are counted as one.
What is left is gathered by key into shards, and the suffix array of a shard shows which strings occur again.
A key with more text than one task should hold (a phrase inside very many different passages) is not gathered:
its strings are hashed one by one and counted across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from widen.llm.staging import extended, split_join, stored
from widen.llm.suffix_array import repeated_starts

_PRIMES = [np.uint64(p) for p in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
#: Starts in one piece at most: long periodic texts become many equal pieces instead of one long one.
_PIECE_STARTS = 1024
_CHUNK = 1 << 18

PIECES = "doc long, check int, start long, size int, key long, digest long, hits int"


def anchor_hashes(text: bytes, anchor: int) -> np.ndarray:
    """A hash of the ``anchor`` bytes from each place on. ``anchor`` is 16 or more and a power of two."""
    words = np.ndarray((len(text) - 7,), np.uint64, buffer=text, strides=(1,))
    size, h = 8, words * _PRIMES[0]
    while size < anchor:
        h = h[:-size] * _PRIMES[1] + (h[size:] ^ (h[size:] >> np.uint64(31))) * _PRIMES[2]
        h ^= h >> np.uint64(29)
        size *= 2
    return h


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from prefix and suffix minima of blocks."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:len(values) - width + 1], from_left[width - 1:len(values)])


def pieces(text: bytes, length: int, anchor: int) -> Iterator[tuple[int, int, int, int]]:
    """Start, size, key and number of key anchors of the pieces of a text of at least ``length`` bytes.

    Each string of ``length`` bytes lies in exactly one piece, as one of its first ``size - length + 1`` strings."""
    for base in range(0, len(text) - length + 1, _CHUNK):
        part = text[base:base + _CHUNK + length - 1]
        hashes = anchor_hashes(part, anchor)
        keys = sliding_least(hashes, length - anchor + 1)
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        if np.diff(starts, append=len(keys)).max() > _PIECE_STARTS:
            starts = np.unique(np.concatenate([starts, *(np.arange(a, b, _PIECE_STARTS) for a, b in zip(
                starts, [*starts[1:], len(keys)]) if b - a > _PIECE_STARTS)]))
        ends = np.append(starts[1:], len(keys)) + length - 1
        for start, end, key in zip(starts.tolist(), ends.tolist(), keys[starts]):
            yield base + start, end - start, key, np.count_nonzero(hashes[start:end - anchor + 1] == key)


def _merged(spans: list[dict], size: int) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(start, min(end, size)) for start, end in out]


def _cut_out(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """One ``piece`` of text for each class: ``key``, ``digest``, ``piece``."""
    lists = classes.groupBy("at.doc", "at.check").agg(F.collect_list(F.struct("key", "digest", "at.start", "size")).alias("cuts"))

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(*(batch.column(c).to_pylist() for c in ("bytes", "cuts"))):
                rows = [(c["key"], c["digest"], text[c["start"]:c["start"] + c["size"]]) for c in cuts]
                key, digest, piece = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(digest), pa.array(piece, pa.binary())],
                                                 ["key", "digest", "piece"])

    found = split_join(texts, lists, ["doc", "check"])
    return found.select("bytes", "cuts").mapInArrow(take, "key long, digest long, piece binary")


def _counted(cuts: DataFrame, length: int) -> DataFrame:
    """The repeated ranges of pieces by counting the hashes of all their strings, in tasks of any number.

    A string is known by the hashes of its first and last bytes, which together reach over all of it."""
    part = 1 << (length.bit_length() - 1)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, digest, piece in zip(*(batch.column(c).to_pylist() for c in ("key", "digest", "piece"))):
                hashes, n = anchor_hashes(piece, part).view(np.int64), len(piece) - length + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, key)), pa.array(np.full(n, digest)), pa.array(np.arange(n)),
                     pa.array(hashes[:n]), pa.array(hashes[length - part:][:n])], ["key", "digest", "start", "head", "tail"])

    found = cuts.mapInArrow(strings, "key long, digest long, start long, head long, tail long")
    again = found.groupBy("head", "tail").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("head", "tail")
    # A piece has a bounded number of starts, so its window is small.
    run = F.col("start") - F.row_number().over(Window.partitionBy("key", "digest").orderBy("start"))
    return (split_join(found, again, ["head", "tail"]).withColumn("run", run).groupBy("key", "digest", "run")
            .agg(F.min("start").alias("start"), (F.max("start") + length).alias("end")).drop("run"))


def _covered(classes: DataFrame, texts: DataFrame, length: int, shard_bytes: int, key_bytes: int) -> DataFrame:
    """The ranges of each class of equal pieces that lie in repeated strings: ``key``, ``digest``, ``start``, ``end``.

    A class with several copies is repeated as a whole. Classes with a single copy that share their key with other
    classes, or have the key's anchor twice, are compared with one text of each class: by suffix arrays, or by
    counting where the texts of one key exceed ``key_bytes``."""
    whole = classes.where("copies > 1").select("key", "digest", F.lit(0).cast("long").alias("start"),
                                               F.col("size").cast("long").alias("end"))
    mixed = (classes.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"), F.max("hits").alias("most"),
                                        F.min("copies").alias("fewest"), (F.sum("size") > key_bytes).alias("wide"))
             .where("fewest = 1 and (kinds > 1 or most > 1)").select("key", "wide"))
    wanted = split_join(classes, mixed, ["key"])
    total, any_wide = wanted.agg(F.sum(F.when(~F.col("wide"), F.col("size"))), F.max("wide")).first()
    shards = max(1, (total or 0) // shard_bytes)

    def compare(shard: pa.Table) -> pa.Table:
        shard = pa.table({"key": shard["key"], "digest": shard["digest"], "piece": shard["piece"]})
        found = repeated_starts(shard["piece"].to_pylist(), length)
        of, start, end = [], [], []
        for number, at in enumerate(found):
            if len(at):
                first = np.append(True, np.diff(at) > length)
                last = np.append(first[1:], True)
                of += [number] * int(first.sum())
                start += at[first].tolist()
                end += (at[last] + length).tolist()
        rows = pa.array(of, pa.int64())
        return pa.table({"key": shard["key"].take(rows), "digest": shard["digest"].take(rows),
                         "start": pa.array(start, pa.int64()), "end": pa.array(end, pa.int64())})

    in_shards = _cut_out(wanted.where("not wide"), texts).groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
    spans = whole.unionByName(in_shards.applyInArrow(compare, "key long, digest long, start long, end long"))
    return spans.unionByName(_counted(_cut_out(wanted.where("wide"), texts), length)) if any_wide else spans


def _whole_characters(text: bytes, start: int, end: int) -> dict:
    """The range widened to the borders of UTF-8 characters."""
    while start and text[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(text) and text[end] & 0xC0 == 0x80:
        end += 1
    return {"start": start, "end": end}


def _without(marked: DataFrame, removed: DataFrame, docs: DataFrame, text_col: str, whole_characters: bool) -> DataFrame:
    """Take the ranges in ``removed`` out of the texts in ``marked``."""
    schema = extended(docs, "kept binary, removed array<struct<start:bigint,end:bigint>>, n_bytes long")
    width, at = len(docs.columns), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, gone, sizes = [], [], []
            for text, spans in zip(batch.column(at).to_pylist(), batch.column(width).to_pylist()):
                text = (text or "").encode()
                spans = _merged(spans or [], len(text))
                if whole_characters:
                    spans = _merged([_whole_characters(text, *span) for span in spans], len(text))
                edges = [0, *(edge for span in spans for edge in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                gone.append([{"start": a, "end": b} for a, b in spans])
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], pa.array(kept, pa.binary()),
                 pa.array(gone, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(sizes, pa.int64())],
                schema.names)

    joined = split_join(marked, removed, ["doc", "check"], "left")
    return joined.select(*docs.columns, "removed").mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, length: int = 400, anchor: int = 128, shard_bytes: int = 1 << 20,
                   key_bytes: int = 1 << 23, id_col: str = "doc_id",
                   text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """Find every byte that lies in a string of ``length`` bytes which also starts elsewhere in the corpus.

    Texts are compared as UTF-8 bytes and as they are given, the same text included; no match crosses two texts.
    Returns the columns of ``docs`` and ``kept`` (the other bytes, joined), ``removed`` (ranges of removed bytes, end
    excluded, none touching) and ``n_bytes``; columns of ``docs`` with these names are replaced. A NULL text is
    empty. Repeated rows repeat each other, so long ones lose all their bytes. An empty table gives an empty one.
    ``key_bytes`` bounds the text that one suffix array takes for a single key; it never changes the result.
    With ``whole_characters``, a character that a range would divide is removed too, so ``kept`` is valid UTF-8."""
    if anchor < 16 or anchor & (anchor - 1) or anchor > length:
        raise ValueError("anchor must be a power of two from 16 to length")
    docs = docs.drop("kept", "removed", "n_bytes")
    identity = {"doc": F.xxhash64(F.col(id_col), F.col(text_col)), "check": F.hash(F.col(text_col))}
    texts = docs.select(*[c.alias(n) for n, c in identity.items()], F.col(text_col).cast("binary").alias("bytes"))
    texts = texts.where(F.length("bytes") >= length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, of = [], []
            for number, text in enumerate(batch.column("bytes").to_pylist()):
                for start, size, key, hits in pieces(text, length, anchor):
                    rows.append((start, size, key, xxh3_64_intdigest(text[start:start + size]), hits))
                    of.append(number)
            start, size, key, digest, hits = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(of)), batch.column("check").take(pa.array(of)),
                 pa.array(start, pa.int64()), pa.array(size, pa.int32()), pa.array(np.array(key, np.uint64).view(np.int64)),
                 pa.array(np.array(digest, np.uint64).view(np.int64)), pa.array(hits, pa.int32())],
                [c.split()[0] for c in PIECES.split(", ")])

    found = stored(texts.mapInArrow(cut, PIECES), "pieces")
    again = found.groupBy("key").agg(F.sum("hits").alias("n")).where("n > 1").select("key")
    found = stored(split_join(found, again, ["key"]), "shared-pieces")
    classes = found.groupBy("key", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.max("hits").alias("hits"), F.max("size").alias("size"),
        F.min(F.struct("doc", "check", "start")).alias("at"))
    classes = stored(classes, "piece-classes")
    spans = _covered(classes, texts, length, shard_bytes, key_bytes)
    removed = (split_join(found.select("key", "digest", "doc", "check", F.col("start").alias("from")), spans, ["key", "digest"])
               .groupBy("doc", "check").agg(F.collect_list(F.struct(
                   (F.col("from") + F.col("start")).alias("start"), (F.col("from") + F.col("end")).alias("end"))).alias("removed")))
    return _without(docs.withColumns(identity), removed, docs, text_col, whole_characters)
