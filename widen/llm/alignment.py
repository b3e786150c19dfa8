"""Align the tokens that two tokenizers make of the same texts.

Each tokenizer gives a sparse matrix of tokens by bytes. The product of one with the transpose of the other links all
tokens that share a byte. Where neither token of a link also belongs to the link before it, both tokenizers begin a new
token, and with it a new group. The matrices of token ids by groups then give, as a second product, how often two ids stand
in the same group of a text.

How many texts link two ids is counted over the whole corpus. Pairs with a large share of all links are sent to all
tasks, at most ``1 / share`` of them by arithmetic; the others are looked up by a join.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widen.llm.sparse import Rows
from widen.llm.staging import split_join, stored

#: How byte-level BPE files of this kind cut a text before merging: word endings, letters, numbers, marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are aligned together.
_BYTES_AT_ONCE = 1 << 19
ALIGNED = ("row long, id long, n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups string, "
           "pairs array<long>, times array<long>")


def _byte_level_table() -> dict[str, int]:
    """The bytes behind the characters of a byte-level vocabulary: printable characters of Latin-1 stand for
    themselves, all other bytes for the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}


class TokenizerPair:
    """Tokenizer A, a byte-level BPE file, and B, a sentence-piece model, with the bytes of all their tokens.

    A is run by ranks: a token's rank is its place among the merges of the file, after the single bytes. Special tokens
    are left out, so their names in a text are ordinary text."""

    def __init__(self, byte_level_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_level_path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        table = _byte_level_table()
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        tokens = list(dict.fromkeys([*table, *merged]))
        self.ids_a = np.array([model["vocab"][t] for t in tokens])
        self.bytes_a = [b""] * (max(model["vocab"].values()) + 1)
        for token, number in zip(tokens, self.ids_a):
            self.bytes_a[number] = bytes(table[c] for c in token)
        self.a = Encoding("byte-level", pat_str=SPLIT, special_tokens={},
                          mergeable_ranks={self.bytes_a[number]: rank for rank, number in enumerate(self.ids_a)})
        self.b = SentencePieceProcessor(model_file=piece_path)
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Ids of A and B for each text; none where a text is NULL or empty, or where the tokens do not spell a
        space and the text."""
        asked = [t or "" for t in texts]
        found = []
        for text, b in zip(asked, self.b.encode(asked, num_threads=1)):
            whole = b" " + text.encode()
            if not text or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
                found.append(([], []))
                continue
            a = self.ids_a[self.a.encode_ordinary(" " + text)].tolist()
            found.append((a, b) if b"".join(map(self.bytes_a.__getitem__, a)) == whole else ([], []))
        return found


def piece_count(piece_path: str) -> int:
    """The size of a sentence-piece vocabulary."""
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=piece_path).get_piece_size()


def incidence(sizes: np.ndarray) -> Rows:
    """The matrix of tokens by bytes for tokens that follow each other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return Rows(np.concatenate([[0], ends]).astype(np.int64), np.arange(total), np.ones(total, np.int64), total)


def overlap_groups(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[Rows, np.ndarray, np.ndarray]:
    """Links between tokens that share bytes (valued by how many), and the group of every token of A and of B.
    Both kinds of tokens must cover the same bytes."""
    links = incidence(sizes_a).times(incidence(sizes_b).transposed())
    a, b = links.entry_rows, links.columns
    group = np.cumsum((np.diff(a, prepend=-1) > 0) & (np.diff(b, prepend=-1) > 0)) - 1
    of_a, of_b = np.zeros(len(sizes_a), np.int64), np.zeros(len(sizes_b), np.int64)
    of_a[a], of_b[b] = group, group
    return links, of_a, of_b


def _shared_groups(doc: np.ndarray, ids: np.ndarray, groups: np.ndarray, width: int, n_groups: int) -> tuple[np.ndarray, Rows]:
    """The distinct pairs of text and token id, and their matrix by groups with the number of tokens."""
    keys, row = np.unique(doc * width + ids, return_inverse=True)
    return keys, Rows.of(row, groups, np.ones(len(row), np.int64), len(keys), n_groups)


def align(encoded: list[tuple[list[int], list[int]]], tokenizers: TokenizerPair, spelling: np.ndarray) -> list[dict]:
    """Counts, written groups and linked pairs of ids for each encoded text."""
    width_a, width_b = len(tokenizers.bytes_a), len(tokenizers.bytes_b)
    n_a, n_b = (np.array([len(e[i]) for e in encoded], np.int64) for i in (0, 1))
    a, b = (np.array([t for e in encoded for t in e[i]], np.int64) for i in (0, 1))
    doc_a, doc_b = np.repeat(np.arange(len(encoded)), n_a), np.repeat(np.arange(len(encoded)), n_b)
    sizes_a = np.fromiter(map(len, tokenizers.bytes_a), np.int64)[a]
    sizes_b = np.fromiter(map(len, tokenizers.bytes_b), np.int64)[b]
    overlaps, group_a, group_b = overlap_groups(sizes_a, sizes_b)
    n_groups = int(group_a[-1]) + 1 if len(a) else 0
    keys_a, by_group_a = _shared_groups(doc_a, a, group_a, width_a, n_groups)
    keys_b, by_group_b = _shared_groups(doc_b, b, group_b, width_b, n_groups)
    links = by_group_a.times(by_group_b.transposed())
    doc, id_a = np.divmod(keys_a[links.entry_rows], width_a)
    pairs = id_a * width_b + keys_b[links.columns] % width_b

    # Written order: the A tokens of a group, then its B tokens, each with the sign that follows it.
    last_a, last_b = np.diff(group_a, append=n_groups) > 0, np.diff(group_b, append=n_groups) > 0
    before_a = np.concatenate([[0], np.cumsum(np.bincount(group_b, minlength=n_groups))]).astype(np.int64)[group_a]
    before_b = np.cumsum(np.bincount(group_a, minlength=n_groups)).astype(np.int64)[group_b]
    signs = np.zeros(len(a) + len(b), np.int64)
    signs[np.arange(len(a)) + before_a] = 2 * a + last_a
    signs[np.arange(len(b)) + before_b] = 2 * (width_a + b) + last_b
    ends = np.cumsum(n_a + n_b)
    cuts = np.searchsorted(doc, np.arange(len(encoded) + 1))
    count = np.bincount(doc_a[last_a], minlength=len(encoded))
    n_overlaps = np.bincount(doc_a[overlaps.entry_rows], minlength=len(encoded))
    return [{"n_a": int(n_a[i]), "n_b": int(n_b[i]), "n_groups": int(count[i]), "n_overlaps": int(n_overlaps[i]),
             "n_links": int(links.values[cuts[i]:cuts[i + 1]].sum()),
             "groups": "".join(spelling[signs[ends[i] - n_a[i] - n_b[i]:ends[i]]].tolist())[:-1],
             "pairs": pairs[cuts[i]:cuts[i + 1]], "times": links.values[cuts[i]:cuts[i + 1]]} for i in range(len(encoded))]


def _portions(texts: list[str | None]) -> Iterator[slice]:
    """Slices of about :data:`_BYTES_AT_ONCE` characters; a longer text is one by itself."""
    start = size = 0
    for end, text in enumerate(texts):
        if size and size + len(text or "") > _BYTES_AT_ONCE:
            yield slice(start, end)
            start, size = end, 0
        size += len(text or "")
    yield slice(start, len(texts))


def align_texts(docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every text of ``docs`` with both tokenizers and align the tokens.

    Returns the columns :data:`ALIGNED`: a number of the row, its id, the numbers of tokens, groups, overlapping pairs of
    tokens and pairs of tokens in one group, the groups written as ``a1,a2|b1;a3|b2,b3`` in ids of A and B, and each
    linked pair of ids (``a * size of B + b``) with how often it is linked. Texts that are NULL, empty or not spelled
    by the tokens (a tokenizer may fold some characters) have zeros and an empty text. Repeated rows are aligned
    each for itself; other columns of ``docs`` are not read; an empty table gives no rows.

    The files must lie at the same paths on all executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(byte_level_path, piece_path)
        spelling = np.array([f"{i}{sign}" for size, signs in ((len(tokenizers.bytes_a), ",|"), (len(tokenizers.bytes_b), ",;"))
                             for i in range(size) for sign in signs], object)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in _portions(texts) if texts else ():
                found = align(tokenizers.encode(texts[part]), tokenizers, spelling)
                here = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([here.column("row"), here.column("id"), *(
                    pa.array([f[name] for f in found], kind) for name, kind in kinds)], [c.split()[0] for c in ALIGNED.split(", ")])

    kinds = [(c.split()[0], {"long": pa.int64(), "string": pa.string()}.get(c.split()[1], pa.list_(pa.int64())))
             for c in ALIGNED.split(", ")[2:]]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, width_b: int) -> DataFrame:
    """``pair``, ``n`` (how many texts link it) and ``best`` (whether no other pair with its A id has more)."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    counts = counts.withColumn("a", F.floor(F.col("pair") / width_b))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))  # at most a row for each id of A
    return stored(counts.join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")


def with_corpus_counts(aligned: DataFrame, width_b: int, share: float = 1e-6) -> DataFrame:
    """Add ``count_sum`` (texts that link its ids, summed over the links of a text) and ``n_best`` (links whose ids are
    linked in more texts than any other pair with that A id, or as many), in place of ``pairs`` and ``times``.

    ``aligned`` is a stored table as :func:`align_texts` gives it; ``width_b`` is the size of vocabulary B."""
    known = pair_counts(aligned, width_b)
    total = known.agg(F.sum("n")).first()[0] or 0
    frequent = known.where(F.col("n") > total * share).orderBy("pair").toArrow()
    tables = aligned.sparkSession.sparkContext.broadcast(
        [frequent[c].to_numpy() for c in ("pair", "n", "best")] if len(frequent) else [np.array([-1]), np.zeros(1, int), np.zeros(1, bool)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts, best = tables.value
        for batch in batches:
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            row = np.repeat(np.arange(len(batch)), batch.column("pairs").value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(codes, pairs), len(codes) - 1)
            found = codes[at] == pairs
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], row[found], (counts[at] * times)[found])
            np.add.at(sums[1], row[found], (best[at] * times)[found])
            cuts = np.searchsorted(row[~found], np.arange(len(batch) + 1))
            rare = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(times[~found])], ["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sums[0]), pa.array(sums[1]), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rare)],
                ["row", "count_sum", "n_best", "rare"])

    counted = stored(aligned.select("row", "pairs", "times").mapInArrow(
        run, "row long, count_sum long, n_best long, rare array<struct<pair:long,times:long>>"), "frequent-pairs")
    rare = split_join(counted.select("row", F.inline("rare")), known, ["pair"]).groupBy("row").agg(
        F.sum(F.col("n") * F.col("times")).alias("more"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
    sums = counted.drop("rare").join(rare, "row", "left").select(
        "row", (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"))
    return aligned.drop("pairs", "times").join(sums, "row")
