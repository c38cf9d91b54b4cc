"""An R-tree over count vectors, for finding sets that could overlap enough.

The items of a set are hashed into groups, and the group sizes are the set's
point. Two sets share at most the sum of the smaller of their two counts over all
groups. The same holds for boxes of points with each coordinate's largest count, so
two branches that cannot reach the needed overlap are skipped together.
"""

from __future__ import annotations

import numpy as np

LEAF = 32
PAIRS = 16_384  # bounded at once, which takes two count vectors each


def needed_overlap(sizes_a: np.ndarray, sizes_b: np.ndarray, percent: int) -> np.ndarray:
    """The least intersection, times (100 + percent), with which two sets reach a Jaccard similarity of percent / 100."""
    return percent * (sizes_a + sizes_b)


class CountTree:
    """The points ``counts[rows]``, split at the median of the widest coordinate down to leaves of ``LEAF`` rows."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, rows: np.ndarray):
        self.rows = rows
        self.largest, self.least_size, self.most_size = counts[rows].max(axis=0), sizes[rows].min(), sizes[rows].max()
        self.children: tuple[CountTree, ...] = ()
        if len(rows) > LEAF:
            points = np.column_stack([counts[rows], sizes[rows]])
            order = rows[np.argsort(points[:, np.ptp(points, axis=0).argmax()], kind="stable")]
            middle = len(order) // 2
            self.children = (CountTree(counts, sizes, order[:middle]), CountTree(counts, sizes, order[middle:]))

    def may_link(self, other: CountTree, percent: int) -> bool:
        least = max(self.least_size, other.least_size)
        if 100 * min(self.most_size, other.most_size) < percent * least:
            return False
        bound = np.minimum(self.largest, other.largest).sum(dtype=np.int64)
        return (100 + percent) * bound >= needed_overlap(self.least_size, other.least_size, percent)

    def leaf_pairs(self, percent: int):
        """Pairs of leaves, a leaf with itself included, that may hold linked sets."""
        stack = [(self, self)]
        while stack:
            a, b = stack.pop()
            if a is not b and not a.may_link(b, percent):
                continue
            if not a.children and not b.children:
                yield a.rows, b.rows
            elif a is b:
                left, right = a.children
                stack += [(left, left), (right, right), (left, right)]
            elif a.children:
                stack += [(child, b) for child in a.children]
            else:
                stack += [(a, child) for child in b.children]


def surviving_pairs(counts: np.ndarray, sizes: np.ndarray, bounds: np.ndarray, percent: int):
    """Pairs of rows of one segment whose counts allow the needed overlap, in batches, as many as join all such rows.

    ``bounds`` are the bounds of the segments. Segments of one leaf are compared
    together. In a larger one, the first row is compared with all others; only if that
    doesn't join them, a tree finds the other pairs.
    """
    lengths = np.diff(bounds)
    for length in range(2, LEAF + 1):
        starts = bounds[:-1][lengths == length]
        a, b = np.triu_indices(length, 1)
        step = max(1, PAIRS // len(a))
        for low in range(0, len(starts), step):
            some = starts[low:low + step, None]
            yield _bounded(counts, sizes, (some + a).ravel(), (some + b).ravel(), percent)
    for segment in np.flatnonzero(lengths > LEAF):
        rows = np.arange(bounds[segment], bounds[segment + 1])
        joined = _bounded(counts, sizes, np.repeat(rows[:1], len(rows) - 1), rows[1:], percent)
        yield joined
        if len(joined[0]) == len(rows) - 1:
            continue
        tree = CountTree(counts, sizes, rows)
        for a, b in tree.leaf_pairs(percent):
            yield _bounded(counts, sizes, np.repeat(a, len(b)), np.tile(b, len(a)), percent)


def _bounded(counts, sizes, a, b, percent):
    apart = a != b
    a, b = a[apart], b[apart]
    bound = np.minimum(counts[a], counts[b]).sum(axis=1, dtype=np.int64)
    kept = (100 + percent) * bound >= needed_overlap(sizes[a], sizes[b], percent)
    return a[kept], b[kept]
