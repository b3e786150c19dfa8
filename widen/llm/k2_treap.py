"""A K2-treap: the weighted points of a large sparse grid as a compressed quadtree of maxima.

Every cell of the tree is a square of the grid and holds the largest value in it. A cell with one point is not
divided further. Reading one row of the grid means to follow one path of cells for each range of columns; reading
several rows at once, ranges of columns can be ranked by the sum of the rows' maxima, which no column in them exceeds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Children of a cell that come before the quadrant, for each pattern of present children.
_BEFORE = np.array([[bin(mask & ((1 << q) - 1)).count("1") for q in range(4)] for mask in range(16)], np.int32)


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before each of the lowest 32 bits."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333),
                        (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


@dataclass
class K2Treap:
    """``children``: the quadrants present below each cell, as bits (0: the cell has one point). ``first``: the first
    child, or the point. ``largest``: the maximum. ``rows`` and ``columns`` belong to the points; the root is cell 0."""

    height: int
    children: np.ndarray
    first: np.ndarray
    largest: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> K2Treap:
        """The tree over at least one point. No two points may share row and column; values are positive."""
        height = max(int(rows.max()), int(columns.max()), 1).bit_length()
        codes = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(codes)
        codes, values = codes[order], values[order]
        alive = np.arange(len(codes))  # points in cells that are still to be divided
        divided, size = np.zeros(0, np.int64), 0
        children, first, largest = [], [], []
        for level in range(height + 1):
            cell = codes[alive] >> np.uint64(2 * (height - level))
            begins = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            points = np.diff(np.append(begins, len(alive)))
            if level:
                quadrant, parent = cell[begins] & np.uint64(3), cell[begins] >> np.uint64(2)
                families = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]]))
                children[-1][divided] = np.bitwise_or.reduceat(1 << quadrant.astype(np.uint8), families)
                first[-1][divided] = size + families
            children.append(np.zeros(len(begins), np.uint8))
            first.append(alive[begins].astype(np.int32))
            largest.append(np.maximum.reduceat(values[alive], begins).astype(np.int32))
            divided = np.flatnonzero(points > 1)
            size += len(begins)
            alive = alive[np.repeat(points > 1, points)]
            if not len(alive):
                break
        return cls(height, np.concatenate(children), np.concatenate(first), np.concatenate(largest),
                   rows[order].astype(np.int32), columns[order].astype(np.int32))

    def _below(self, cells: np.ndarray, rows: np.ndarray, shift: np.ndarray, half: int) -> np.ndarray:
        """The cells that ``rows`` reach in one half of the column ranges of ``cells``; -1 where there is no point."""
        mask, first = self.children[cells], self.first[cells]
        quadrant = ((rows >> shift) & 1) * 2 + half
        below = np.where((mask >> quadrant) & 1, first + _BEFORE[mask, quadrant], -1)
        single = mask == 0
        below[single] = np.where((self.columns[first[single]] >> shift[single]) & 1 == half, cells[single], -1)
        below[cells < 0] = -1
        point = np.where((below >= 0) & (self.children[below] == 0), self.first[below], -1)
        below[(point >= 0) & (self.rows[point] != rows)] = -1
        return below

    def best_columns(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the ``k`` largest weighted sums of ``rows``, and all that tie with the last of them.

        Scores below ``least`` are left out. Column ranges are opened from the largest bound down, many at a time;
        those with a bound below the ``k``-th score found so far are never opened."""
        at_once = max(1, (1 << 13) // len(rows))
        cells = np.zeros((1, len(rows)), np.int64)
        if self.children[0] == 0:  # the whole grid has one point
            cells[0, rows != self.rows[0]] = -1
        level, bound = np.zeros(1, np.int64), np.full(1, np.iinfo(np.int64).max)
        columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bound):
            if len(bound) > at_once:
                order = np.argpartition(-bound, at_once)
                now, later = order[:at_once], order[at_once:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            shift = np.repeat(self.height - 1 - level[now], len(rows))
            flat, wanted = cells[now].ravel(), np.tile(rows, len(now))
            new = np.concatenate([self._below(flat, wanted, shift, half) for half in (0, 1)]).reshape(-1, len(rows))
            value = np.where(new >= 0, self.largest[new], 0) @ weights
            new_level = np.tile(level[now] + 1, 2)
            keep = value >= least
            new, value, new_level = new[keep], value[keep], new_level[keep]
            # Where single points are all that is left of a range, its columns can be scored at once.
            settled = ((new < 0) | (self.children[new] == 0)).all(1)
            at, row = np.nonzero(new[settled] >= 0)
            point = self.first[new[settled][at, row]]
            found, place = np.unique(self.columns[point], return_inverse=True)
            total = np.zeros(len(found), np.int64)
            np.add.at(total, place, self.largest[new[settled][at, row]] * weights[row])
            columns, scores = np.concatenate([columns, found]), np.concatenate([scores, total])
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            good = scores >= least
            columns, scores = columns[good], scores[good]
            cells = np.concatenate([cells[later], new[~settled]])
            level = np.concatenate([level[later], new_level[~settled]])
            bound = np.concatenate([bound[later], value[~settled]])
            open_ranges = bound >= least
            cells, level, bound = cells[open_ranges], level[open_ranges], bound[open_ranges]
        return columns, scores
