"""Sparse matrices as compressed rows, and their product by rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of ``sizes``, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)


@dataclass
class Rows:
    """Row ``i`` holds the entries ``starts[i]`` to ``starts[i + 1]`` of ``columns`` and ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Rows:
        """From entries in any order. Values of the same place are added up."""
        keys = rows * width + columns
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        total = np.add.reduceat(values[order], first) if len(first) else values
        rows, columns = np.divmod(keys[first], width)
        return cls(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=height))]), columns, total, width)

    @property
    def entry_rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        return Rows.of(self.columns, self.entry_rows, self.values, self.width, len(self.starts) - 1)

    def times(self, other: Rows, at_once: int = 1 << 22) -> Rows:
        """The product with ``other``: each row is the sum of the rows of ``other`` that its columns name, times its values.

        About ``at_once`` partial products are held at a time, or those of one row if there are more."""
        sizes = np.diff(other.starts)[self.columns]
        work = np.concatenate([[0], np.cumsum(sizes)])[self.starts]
        height, parts, row = len(self.starts) - 1, [], 0
        while row < height:
            end = max(row + 1, int(np.searchsorted(work, work[row] + at_once, "right")) - 1)
            entries = slice(self.starts[row], self.starts[end])
            n = sizes[entries]
            source = np.repeat(other.starts[self.columns[entries]], n) + runs(n)
            rows = np.repeat(np.repeat(np.arange(end - row), np.diff(self.starts[row:end + 1])), n)
            parts.append(Rows.of(rows, other.columns[source], np.repeat(self.values[entries], n) * other.values[source],
                                 end - row, other.width))
            row = end
        if len(parts) == 1:
            return parts[0]
        none = np.zeros(0, np.int64)
        lengths = [np.diff(p.starts) for p in parts]
        return Rows(np.concatenate([[0], np.cumsum(np.concatenate([none, *lengths]))]).astype(np.int64),
                    np.concatenate([none, *(p.columns for p in parts)]), np.concatenate([none, *(p.values for p in parts)]), other.width)
