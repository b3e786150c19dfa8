"""Quality rules on how much of a text repeats itself.

Every word gets a random-looking number. Prefix sums of these numbers, each weighted by a power of an odd base,
give the hash of any run of words as one difference, so the hashes of all n-grams of one length cost one numpy
pass over the text. N-grams whose hash occurs more than once are repeated; the words under them are marked once
each, however many repeated n-grams cover them, and their characters are added up. Lines are compared as they are.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest share of a text's word characters inside repeated n-grams, by n-gram length in words.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's word characters in lines that repeat an earlier line.
LINE_LIMIT = 0.20
_SYMBOLS = b"#*$%&|<>"
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
COLUMNS = ("id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, dup_line_chars long, "
           "repeat_words array<long>, repeat_chars array<long>")


def _characters(text: bytes) -> int:
    """Code points of a UTF-8 text outside white space."""
    return len(b"".join(text.split()).decode("utf-8", "replace"))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread small numbers over all 64 bits."""
    x = (numbers + np.uint64(1)) * np.uint64(_BASE)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def repeated_coverage(words: list[bytes], sizes: tuple[int, ...]) -> tuple[list[int], list[int], int]:
    """For each n-gram length, the words inside n-grams that occur more than once and their characters; then the
    characters of all words. ``sizes`` must rise: where no n-gram is repeated, no longer one is looked for."""
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    chars = np.fromiter((_characters(w) for w in known), np.int64, len(known))[ids]
    powers = np.cumprod(np.full(len(words), _BASE, np.uint64))
    inverse = np.cumprod(np.full(len(words), pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(ids.astype(np.uint64)) * powers)])
    n_words, n_chars = [0] * len(sizes), [0] * len(sizes)
    for place, size in enumerate(sizes):
        starts = max(len(words) - size + 1, 0)
        hashes = (sums[size:] - sums[:starts]) * inverse[:starts]
        ordered = np.sort(hashes)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            break
        repeated = twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes
        edges = np.zeros(len(words) + 1, np.int64)
        edges[:starts] += repeated
        edges[size:] -= repeated
        covered = np.cumsum(edges[:-1]) > 0
        n_words[place] = int(covered.sum())
        n_chars[place] = int(chars[covered].sum())
    return n_words, n_chars, int(chars.sum())


def repetition_statistics(docs: DataFrame, sizes: tuple[int, ...], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts for every row of ``docs``, in the columns :data:`COLUMNS`.

    Words are runs without ASCII white space, compared exactly; characters are code points of words. ``n_symbols``
    counts the characters ``#*$%&|<>``. ``n_dup_lines`` are lines with a word that equal an earlier line, and
    ``dup_line_chars`` their characters. The arrays follow ``sizes``. A NULL text counts as an empty one, with zeros
    throughout; repeated rows each give a row; an empty table gives none. Other columns of ``docs`` are not read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                text = text or b""
                words = text.split()
                repeat_words, repeat_chars, word_chars = repeated_coverage(words, sizes)
                seen: set[bytes] = set()
                again = []
                for line in text.split(b"\n"):
                    if line in seen:
                        again.append(_characters(line))
                    elif line and not line.isspace():
                        seen.add(line)
                rows.append((len(words), word_chars, len(text) - len(text.translate(None, _SYMBOLS)), len(again), sum(again),
                             repeat_words, repeat_chars))
            counts = [pa.array(c) for c in zip(*rows)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *counts], [c.split()[0] for c in COLUMNS.split(", ")])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, COLUMNS)


def _share(part: Column) -> Column:
    return F.coalesce(F.try_divide(part, F.col("word_chars")), F.lit(0.0))


def apply_repetition_rules(docs: DataFrame, ngram_limits: Mapping[int, float] = NGRAM_LIMITS, line_limit: float = LINE_LIMIT,
                           also: tuple[int, ...] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`repetition_statistics` with ``broken_rules``, the names of all rules that the text breaks.

    The rules are ``repeated_lines`` and ``repeated_N_grams`` for each length N in ``ngram_limits``. A text without words
    breaks none. ``also`` names further n-gram lengths to count without a rule; the arrays list all lengths in order."""
    sizes = tuple(sorted({*ngram_limits, *also}))
    found = repetition_statistics(docs, sizes, id_col, text_col)
    rules = [F.when(_share(F.col("dup_line_chars")) > line_limit, "repeated_lines")]
    rules += [F.when(_share(F.col("repeat_chars")[sizes.index(n)]) > limit, f"repeated_{n}_grams")
              for n, limit in sorted(ngram_limits.items())]
    return found.withColumn("broken_rules", F.array_compact(F.array(*rules)))
