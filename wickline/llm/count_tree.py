"""An R-tree over the count vectors of sets (based on Zhang, Li, Wang, Zhang, Xing and Yuan, ICDE 2017).

Tokens are hashed into buckets, and each set is represented as a point whose coordinates are its token counts per
bucket. The overlap of two sets is at most the sum of their element-wise minima, so the upper corner of a bounding box
gives an upper bound on the overlap with any set inside it.
"""

import numpy as np

FAN_OUT = 8


class CountTree:
    """A bulk-loaded R-tree. Each level stores the upper corner and minimum set size of every bounding box."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._order = _bulk_load_order(
            np.column_stack([sizes, points]), np.arange(len(points))
        )
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > FAN_OUT:
            upper_corners, min_sizes = self._levels[0]
            node_starts = np.arange(0, len(min_sizes), FAN_OUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(upper_corners, node_starts),
                    np.minimum.reduceat(min_sizes, node_starts),
                ),
            )

    def search(
        self,
        point: np.ndarray,
        size: int,
        threshold_pct: int,
        candidate_mask: np.ndarray,
    ) -> np.ndarray:
        """Return indices of sets in `candidate_mask` whose Jaccard similarity to the query may reach the threshold."""
        nodes = np.zeros(1, np.int64)
        for depth, (upper_corners, min_sizes) in enumerate(self._levels, 1):
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            if depth == len(self._levels):
                nodes = nodes[candidate_mask[self._order[nodes]]]
            max_overlap = np.minimum(upper_corners[nodes], point).sum(axis=1)
            nodes = nodes[
                meets_jaccard_threshold(
                    max_overlap,
                    size,
                    np.maximum(min_sizes[nodes], max_overlap),
                    threshold_pct,
                )
            ]
        return self._order[nodes]


def meets_jaccard_threshold(
    overlap: np.ndarray, size: int, other_sizes: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return whether the Jaccard similarity is at least `threshold_pct` percent, using exact integer arithmetic."""
    return 100 * overlap >= threshold_pct * (size + other_sizes - overlap)


def _bulk_load_order(coordinates: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return point indices in leaf order by recursively sorting on the widest axis and splitting into full subtrees."""
    if len(indices) <= FAN_OUT:
        return indices
    subtree_size = FAN_OUT
    while subtree_size * FAN_OUT < len(indices):
        subtree_size *= FAN_OUT
    widest_axis = np.ptp(coordinates[indices], axis=0).argmax()
    indices = indices[np.argsort(coordinates[indices, widest_axis], kind="stable")]
    return np.concatenate(
        [
            _bulk_load_order(coordinates, indices[start : start + subtree_size])
            for start in range(0, len(indices), subtree_size)
        ]
    )
