"""A ball tree over sparse rows of whole numbers, for exact inner-product search.

Every node keeps the centre of its rows and the distance to the farthest one. No row
of a node can score more than the query with the centre plus the query's length
times that radius, so a search opens nodes from the highest bound down and stops
when no bound reaches the results it has. Bounds are rounded up; scores at the
leaves are 64-bit integers.
"""

from __future__ import annotations

import heapq

import numpy as np

# Bounds are raised by this share, far above what sums of doubles can be off.
_ROUNDING = 1e-9
HALVINGS = 4


class SparseRows:
    """Rows of (column, value) pairs, none of them empty, laid end to end."""

    def __init__(self, sizes: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.sizes, self.columns, self.values = sizes, columns, values
        self.starts = np.cumsum(sizes) - sizes

    def __len__(self) -> int:
        return len(self.sizes)

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.sizes[rows]
        places = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - (np.cumsum(sizes) - sizes), sizes)
        return SparseRows(sizes, self.columns[places], self.values[places])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Each row's inner product with ``dense``, in the type of the two."""
        return np.add.reduceat(dense[self.columns] * self.values, self.starts)

    def dense(self, row: int, width: int) -> np.ndarray:
        found, at = np.zeros(width), slice(self.starts[row], self.starts[row] + self.sizes[row])
        found[self.columns[at]] = self.values[at]
        return found


class BallTree:
    def __init__(self, rows: SparseRows, scale: np.ndarray, leaf_rows: int = 128):
        """``scale`` weighs the columns when distances are measured; any positive values give exact results."""
        width = len(scale)
        self.scale, self.leaves, self.children = scale, {}, {}
        centres, radii = [], []
        waiting = [(np.arange(len(rows)), None)]
        while waiting:
            members, parent = waiting.pop()
            node = len(centres)
            if parent is not None:
                self.children.setdefault(parent, []).append(node)
            own = rows.take(members)
            scaled = SparseRows(own.sizes, own.columns, own.values * scale[own.columns])
            centre = np.bincount(scaled.columns, scaled.values, width) / len(own)
            squares = np.add.reduceat(scaled.values**2, scaled.starts) + centre @ centre
            away = squares * (1 + _ROUNDING) - 2 * scaled.dot(centre)
            centres.append(centre)
            radii.append(np.sqrt(max(away.max(), 0)))
            if len(own) <= leaf_rows:
                self.leaves[node] = (members, own)
                continue
            # Halve the rows along the line between two that lie far apart, then between the halves' centres.
            one = scaled.dense(int(away.argmax()), width)
            line = scaled.dense(int((squares - 2 * scaled.dot(one)).argmax()), width) - one
            for _ in range(HALVINGS):
                order, middle = np.argsort(scaled.dot(line), kind="stable"), len(own) // 2
                upper = np.zeros(len(own))
                upper[order[middle:]] = 1 / (len(own) - middle)
                upper[order[:middle]] = -1 / middle
                line = np.bincount(scaled.columns, scaled.values * np.repeat(upper, scaled.sizes), width)
            waiting += [(members[half], node) for half in (order[:middle], order[middle:])]
        self.centres, self.radii = np.stack(centres, 1), np.array(radii)

    def search(self, columns: np.ndarray, values: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows that may belong to the highest scores for a query, with their scores.

        ``best`` holds the highest scores known so far, lowest first. Returns the rows and scores
        at or above the lowest of them when their leaf was read, and the new ``best``.
        """
        scaled = values / self.scale[columns]
        bounds = (scaled @ self.centres[columns] + np.sqrt(scaled @ scaled) * self.radii) * (1 + _ROUNDING)
        query = np.zeros(len(self.scale), np.int64)
        query[columns] = values
        open_, rows, scores = [(-bounds[0], 0)], [], []
        while open_ and -open_[0][0] >= best[0]:
            _, node = heapq.heappop(open_)
            if node not in self.leaves:
                for child in self.children[node]:
                    heapq.heappush(open_, (-bounds[child], child))
                continue
            members, own = self.leaves[node]
            found = own.dot(query)
            good = found >= best[0]
            if good.any():
                rows.append(members[good])
                scores.append(found[good])
                best = np.sort(np.concatenate([best, found[good]]))[-len(best) :]
        return np.concatenate(rows or [np.empty(0, np.int64)]), np.concatenate(scores or [np.empty(0, np.int64)]), best
