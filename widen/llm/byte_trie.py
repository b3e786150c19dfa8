"""Prediction by partial matching over the bytes of texts.

The trie holds, for contexts of zero to ``order`` bytes, how often each byte followed. A byte is coded in
the longest known context. If it never followed there, an escape is coded (half a count for each distinct
follower) and the next shorter context takes over, without the bytes that the longer one would have coded. Below the empty context all remaining byte values are equally likely.

The longest contexts count every use. Shorter ones only come into play for what is new after a longer
one, and count each distinct longer context once, so that a few frequent passages do not speak for all.

A context with the byte after it is one number, the last byte lowest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

END = b"\n"
#: Taken off every count and given to the escape.
DISCOUNT = 0.5
#: Bounds the working memory of counting and scoring, also within one long text.
_BYTES_AT_ONCE = 1 << 21

Level = tuple[np.ndarray, np.ndarray]


def _coded(parts: list[bytes], numbers: list[int], order: int) -> tuple[np.ndarray, np.ndarray]:
    joined = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    codes = np.zeros(len(joined) - order, np.int64)
    for at in range(order + 1):
        codes <<= 8
        codes |= joined[at:at + len(codes)]
    inside = np.ones(len(codes), bool)
    inside[(np.cumsum(sizes)[:-1, None] - np.arange(1, order + 1)).ravel()] = False
    return codes[inside], np.repeat(np.array(numbers), sizes - order)


def contexts(texts: Iterable[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of ``texts`` with the ``order`` bytes before it (blanks before the first), and the number of its
    text, a bounded number of bytes at a time."""
    parts, numbers, size = [], [], 0
    for number, text in enumerate(texts):
        padded = b" " * order + text
        for start in range(0, len(text), _BYTES_AT_ONCE):
            parts.append(padded[start:start + _BYTES_AT_ONCE + order])
            numbers.append(number)
            size += len(parts[-1])
            if size >= _BYTES_AT_ONCE:
                yield _coded(parts, numbers, order)
                parts, numbers, size = [], [], 0
    if parts:
        yield _coded(parts, numbers, order)


def shorter_levels(codes: np.ndarray, length: int) -> list[Level]:
    """The levels of contexts below ``length`` bytes, shortest first, from the distinct ``codes`` of that length."""
    levels = []
    for k in range(length - 1, -1, -1):
        codes, counts = np.unique(codes & ((1 << 8 * (k + 1)) - 1), return_counts=True)
        levels.insert(0, (codes, counts))
    return levels


class ByteTrie:
    """Counts of contexts as sorted arrays. ``levels`` are, for contexts of 0, 1, ... bytes, the sorted distinct codes and
    their counts. A context must come with all its followers, and they must follow the shorter contexts too."""

    def __init__(self, levels: list[Level]):
        self.order = len(levels) - 1
        self.levels = []
        for k, (entry, count) in enumerate(levels):
            count = count.astype(float)
            context, place = np.unique(entry >> 8, return_inverse=True)
            total = np.bincount(place, count, len(context))
            escape = DISCOUNT * np.bincount(place, minlength=len(context))
            rest_total = rest_escape = np.zeros(0)
            if k and len(context):
                lower, lower_count, lower_context, lower_total, lower_escape, *_ = self.levels[-1]
                mask = (1 << 8 * k) - 1
                shorter = np.searchsorted(lower_context, context & (mask >> 8))
                seen = np.bincount(place, lower_count[np.searchsorted(lower, entry & mask)], len(context))
                rest_total = lower_total[shorter] - seen
                rest_escape = lower_escape[shorter] - escape
            self.levels.append((entry, count, context, total, escape, rest_total, rest_escape))

    @staticmethod
    def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Places of ``values`` in a sorted table, -1 where there is none."""
        if not len(table):
            return np.full(len(values), -1)
        at = np.minimum(np.searchsorted(table, values), len(table) - 1)
        return np.where(table[at] == values, at, -1)

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte in each of ``codes``, given the bytes before it."""
        result = np.zeros(len(codes))
        open_, longer = np.arange(len(codes)), np.full(len(codes), -1)
        for k in range(self.order, -1, -1):
            entry, count, context, total, escape, *_ = self.levels[k]
            if not len(context):
                continue
            code = codes[open_] & ((1 << 8 * (k + 1)) - 1)
            known, hit = self._find(context, code >> 8), self._find(entry, code)
            whole, part = total[known], escape[known]
            if k < self.order and len(self.levels[k + 1][2]):
                whole = np.where(longer >= 0, self.levels[k + 1][5][longer], whole)
                part = np.where(longer >= 0, self.levels[k + 1][6][longer], part)
            part = np.where(hit >= 0, count[hit] - DISCOUNT, part)
            usable = (known >= 0) & (whole > 0)
            result[open_] += np.log10(np.where(usable, part, 1) / np.where(usable, whole, 1))
            left = hit < 0
            open_, longer = open_[left], known[left]
        result[open_] -= np.log10(max(256 - len(self.levels[0][0]), 1))
        return result
