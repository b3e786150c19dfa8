"""Suffix arrays by induced sorting, and common prefixes in text order, over numpy arrays.

A suffix is S-type if it is smaller than the one that starts after it, else L-type. An S-type suffix after an
L-type one is leftmost-smaller (LMS). The LMS substrings are sorted, numbered, and their sequence is sorted by
recursion; from the order of the LMS suffixes that of all others follows in two linear scans.

Where symbols are used many times each, a scan handles a bucket (the suffixes with one first symbol) at a time
with array operations; where they are not, it goes entry by entry.
"""

from __future__ import annotations

import numpy as np

#: Uses of a symbol, on average, from which buckets are the faster way.
BUCKET_ENTRIES = 100


def _smaller_than_next(s: np.ndarray) -> np.ndarray:
    """Which suffixes are S-type. The last symbol of ``s`` is the smallest and unique."""
    change = np.diff(s)
    at = np.where(change != 0, np.arange(len(change)), len(change))
    return np.append(change[np.minimum.accumulate(at[::-1])[::-1]] > 0, True)


def _induce_by_bucket(s: np.ndarray, s_type: np.ndarray, lms: np.ndarray, width: int) -> np.ndarray:
    sizes = np.bincount(s, minlength=width)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    order = np.empty(len(s), np.int64)
    symbols = s.astype(np.uint16)

    def place(found: np.ndarray, edge: np.ndarray, direction: int) -> None:
        symbol = symbols[found]
        if not len(symbol):
            return
        by_symbol = np.argsort(symbol, kind="stable")
        symbol = symbol[by_symbol]
        first = np.concatenate([[0], np.flatnonzero(symbol[1:] != symbol[:-1]) + 1])
        count = np.diff(first, append=len(symbol))
        nth = np.arange(len(symbol)) - np.repeat(first, count)
        order[edge[symbol] + (nth if direction > 0 else -1 - nth)] = found[by_symbol]
        edge[symbol[first]] += direction * count

    by_symbol = lms[np.argsort(symbols[lms], kind="stable")]
    cuts = np.searchsorted(symbols[by_symbol], np.arange(width + 1))
    used = np.flatnonzero(sizes)
    heads = starts.copy()
    for c in used:
        at = starts[c]
        while at < heads[c]:
            end = heads[c]
            before = order[at:end] - 1
            before = before[before >= 0]
            place(before[~s_type[before]], heads, 1)
            at = end
        place(by_symbol[cuts[c]:cuts[c + 1]] - 1, heads, 1)
    tails = ends.copy()
    order[0] = len(s) - 1
    tails[0] = 0
    for c in used[::-1]:
        end = ends[c]
        while end > tails[c]:
            at = tails[c]
            before = order[at:end][::-1] - 1
            before = before[before >= 0]
            place(before[s_type[before]], tails, -1)
            end = at
        before = order[starts[c]:heads[c]][::-1] - 1
        before = before[before >= 0]
        place(before[s_type[before]], tails, -1)
    return order


def _induce_by_entry(s: np.ndarray, s_type: np.ndarray, lms: np.ndarray, width: int) -> np.ndarray:
    ends = np.cumsum(np.bincount(s, minlength=width))
    heads, tails = (ends - np.bincount(s, minlength=width)).tolist(), ends.tolist()
    symbol, smaller = s.tolist(), s_type.tolist()
    order = [0] * len(s)  # 0 has no suffix before it, so it also serves as an empty entry
    for i in reversed(lms.tolist()):
        tails[symbol[i]] -= 1
        order[tails[symbol[i]]] = i
    for i in order:
        if i and not smaller[i - 1]:
            c = symbol[i - 1]
            order[heads[c]] = i - 1
            heads[c] += 1
    tails = ends.tolist()
    for at in range(len(order) - 1, -1, -1):
        i = order[at]
        if i and smaller[i - 1]:
            c = symbol[i - 1]
            tails[c] -= 1
            order[tails[c]] = i - 1
    order[0] = len(s) - 1
    return np.array(order)


def _name_substrings(s: np.ndarray, s_type: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """Number the LMS substrings by their order, equal ones alike.

    A rank is the number of smaller substrings as far as they are read. Each step reads one more symbol of those
    that still share a rank; of equal symbols, an L-type one is smaller."""
    symbol, length = 2 * s + s_type, np.diff(lms, append=lms[-1])
    rank = np.zeros(len(lms), np.int64)
    tied, step = np.arange(len(lms)), 0
    while len(tied):
        key = (rank[tied] << 32) | symbol[lms[tied] + step]
        by_key = np.argsort(key)
        tied, key = tied[by_key], key[by_key]
        place = np.arange(len(tied))
        new = np.append(True, key[1:] != key[:-1])
        old = np.append(True, (key[1:] >> 32) != (key[:-1] >> 32))
        group = np.maximum.accumulate(np.where(new, place, 0))
        rank[tied] += group - np.maximum.accumulate(np.where(old, place, 0))
        alone = new & np.append(new[1:], True)
        step += 1
        tied = tied[~alone & (length[tied] >= step)]
    used = np.zeros(len(lms), np.int64)
    used[rank] = 1
    return np.cumsum(used)[rank] - 1


def suffix_array(s: np.ndarray, width: int) -> np.ndarray:
    """The starts of all suffixes of ``s`` in order. Symbols are below ``width``; the last one is 0 and unique."""
    if len(s) == 1:
        return np.zeros(1, np.int64)
    s_type = _smaller_than_next(s)
    lms = np.flatnonzero(s_type[1:] & ~s_type[:-1]) + 1
    names = _name_substrings(s, s_type, lms)
    kinds = int(names.max()) + 1
    order = lms[np.argsort(names) if kinds == len(lms) else suffix_array(names, kinds)]
    induce = _induce_by_bucket if width * BUCKET_ENTRIES < len(s) and width <= 1 << 16 else _induce_by_entry
    return induce(s, s_type, order, width)


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common prefix at ``a`` and ``b``, at most ``most``, eight bytes at a time."""
    length = np.zeros(len(a), np.int64)
    open_ = np.flatnonzero(most > 0)
    while len(open_):
        differs = words[a[open_] + length[open_]] ^ words[b[open_] + length[open_]]
        equal = np.where(differs == 0, 8, np.bitwise_count((differs & -differs) - np.uint64(1)) >> 3)
        length[open_] += equal
        open_ = open_[(equal == 8) & (length[open_] < most[open_])]
    return np.minimum(length, most)


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the places where a string of ``length`` bytes starts that also starts at another place
    in any of ``texts``.

    The texts are joined with separators and their suffixes sorted. A string occurs again if a neighbour in that
    order has a common prefix of ``length``. Prefixes are computed in text order: where the bytes before two
    neighbours agree, the common prefix is one less than at the place before, so few comparisons are needed."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    joined = np.frombuffer(b"\0".join(texts) + bytes(16), np.uint8)
    n = int(sizes.sum()) + len(texts)
    ends = np.cumsum(sizes + 1) - 1
    s = joined[:n + 1].astype(np.int64) + 2
    s[ends], s[n] = 1, 0
    order = suffix_array(s, 258)
    before = np.empty(n + 1, np.int64)
    before[order[1:]], before[n] = order[:-1], n
    rest = np.repeat(ends, sizes + 1) - np.arange(n)
    rest = np.append(rest, 0)
    direct = np.append(True, s[:n] != s[before[1:] - 1])
    direct[before == 0] = True
    direct[ends + 1] = True
    at = np.flatnonzero(direct)
    words = np.ndarray((len(joined) - 7,), np.uint64, buffer=joined, strides=(1,))
    common = np.zeros(n + 1, np.int64)
    common[at] = _common(words, at, before[at], np.minimum(rest[at], rest[before[at]]))
    last = np.maximum.accumulate(np.where(direct, np.arange(n + 1), 0))
    common = common[last] - (np.arange(n + 1) - last)
    found = np.zeros(n + 1, bool)
    long = np.flatnonzero(common >= length)
    found[long] = found[before[long]] = True
    return [np.flatnonzero(found[end - size:end]) for end, size in zip(ends, sizes)]
