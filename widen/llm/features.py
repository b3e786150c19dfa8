"""Statistics of a text that tell prose from junk, for the quality classifier."""

from __future__ import annotations

import numpy as np

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
#: Byte classes that are counted: name and members.
CLASSES = {
    "letters": _LETTERS, "capitals": bytes(range(65, 91)), "digits": bytes(range(48, 58)), "blanks": b" \t",
    "line_ends": b"\n", "stops": b".!?", "commas": b",;:", "bars": b"|", "marks": b"#$%&*+/<=>@\\^_`~",
    "brackets": b"()[]{}", "quotes": b"\"'", "beyond_ascii": bytes(range(128, 256)),
}
NAMES = [*CLASSES, "log_bytes", "log_words", "word_length", "word_spread", "long_words", "short_words",
         "distinct_words", "top_word", "repeated_neighbours", "capital_words", "upper_words", "marked_words",
         "log_lines", "distinct_lines", "line_length", "distinct_characters", "entropy"]


def _table() -> np.ndarray:
    table = np.zeros((len(CLASSES), 256))
    for row, members in enumerate(CLASSES.values()):
        table[row, list(members)] = 1
    return table


_TABLE = _table()


def statistics(text: bytes) -> np.ndarray:
    """One number for each of :data:`NAMES`; all zero for an empty text."""
    if not text:
        return np.zeros(len(NAMES))
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    share = counts / len(text)
    words = text.split()
    n = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1, np.int64)
    ids: dict[bytes, int] = {}
    order = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    uses = np.bincount(order, minlength=1)
    distinct = np.fromiter(((w[:1].isupper(), len(w) > 1 and w.isupper(), not w[-1:].isalnum() and w[-1] < 128)
                            for w in ids), np.dtype((np.int64, 3)), len(ids)).reshape(-1, 3)
    shapes = uses[:len(ids)] @ distinct / n if ids else np.zeros(3)
    lines = text.split(b"\n")
    full = share[share > 0]
    rest = [np.log1p(len(text)), np.log1p(len(words)), lengths.mean(), lengths.std(), (lengths > 15).mean(),
            (lengths < 3).mean(), len(ids) / n, uses.max() / n, float((order[1:] == order[:-1]).sum()) / n, *shapes,
            np.log1p(len(lines)), len(set(lines)) / len(lines), np.log1p(len(text) / len(lines)), float((counts > 0).sum()),
            float(-(full * np.log2(full)).sum())]
    return np.concatenate([_TABLE @ share, rest])
