"""Set similarity search using an R-tree over count vectors.

Each set's elements are hashed into a few buckets, and the bucket counts form the set's point. The
overlap of two sets is at most the sum of their points' element-wise minima. A node's upper corner
bounds that sum for all sets below it, so whole subtrees are pruned without reading their elements.
"""

from fractions import Fraction

import numpy as np

from edgewarden.llm.arrays import Ragged

_FAN_OUT = 16
# A tight bound needs about one bucket per set element; the bucket count is clamped to this range.
_MIN_GROUPS, _MAX_GROUPS = 32, 1024


def is_similar(
    overlap: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check if Jaccard similarity meets ``threshold``, given two sets' overlap and summed sizes."""
    return threshold.denominator * overlap >= threshold.numerator * (
        total_size - overlap
    )


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` for locality by recursively splitting on the highest-variance axis."""
    if len(indices) <= _FAN_OUT:
        return indices
    subset = points[indices]
    indices = indices[np.argsort(subset[:, subset.var(axis=0).argmax()], kind="stable")]
    split = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [_packing_order(points, part) for part in np.split(indices, [split])]
    )


class CountTree:
    """A bulk-loaded R-tree of ``sets``, each a sorted, non-empty row of distinct hashes."""

    def __init__(self, sets: Ragged):
        self._sets, self._sizes = sets, sets.lengths
        self._n_groups = int(np.clip(self._sizes.mean(), _MIN_GROUPS, _MAX_GROUPS))
        points = np.array([self._point(elements) for elements in sets])
        self._order = _packing_order(points, np.arange(len(sets)))
        # Levels are stored leaves first, with each node's upper corner and minimum set size.
        self._levels = [(points[self._order], self._sizes[self._order])]
        while len(self._levels[-1][0]) > _FAN_OUT:
            corners, sizes = self._levels[-1]
            starts = np.arange(0, len(corners), _FAN_OUT)
            parent_level = np.maximum.reduceat(corners, starts), np.minimum.reduceat(
                sizes, starts
            )
            self._levels.append(parent_level)

    def _point(self, elements: np.ndarray) -> np.ndarray:
        return np.bincount(elements % self._n_groups, minlength=self._n_groups).astype(
            np.int32
        )

    def candidates(
        self, query: np.ndarray, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return ids of sets in ``mask`` whose overlap bound with ``query`` allows a match."""
        point = self._point(query)
        nodes = np.zeros(1, np.int64)
        for height, (corners, sizes) in reversed(list(enumerate(self._levels))):
            nodes = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            if height == 0:
                nodes = nodes[mask[self._order[nodes]]]
            max_overlap = np.minimum(corners[nodes], point).sum(axis=1)
            min_sizes = np.maximum(sizes[nodes], max_overlap)
            nodes = nodes[is_similar(max_overlap, len(query) + min_sizes, threshold)]
        return self._order[nodes]

    def similar(
        self, query: np.ndarray, threshold: Fraction, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that pass exact verification and their overlaps with ``query``."""
        candidates = self.candidates(query, threshold, mask)
        targets = self._sets.take(candidates)
        nearest = query[
            np.minimum(np.searchsorted(query, targets.values), len(query) - 1)
        ]
        overlap = Ragged(
            (nearest == targets.values).astype(np.int64), targets.offsets
        ).sums()
        is_match = is_similar(overlap, len(query) + targets.lengths, threshold)
        return candidates[is_match], overlap[is_match]


def find_similar_pairs(
    sets: Ragged, is_query: np.ndarray, is_target: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return one ``(query, target, overlap)`` row per unordered pair of similar sets."""
    tree = CountTree(sets)
    mask = is_target.copy()
    pairs = [np.empty((0, 3), np.int64)]
    for query in np.flatnonzero(is_query):
        mask[query] = False
        targets, overlaps = tree.similar(sets[query], threshold, mask)
        pairs.append(np.column_stack([np.full(len(targets), query), targets, overlaps]))
    return np.concatenate(pairs)


def connect_similar(
    sets: Ragged, labels: np.ndarray, is_query: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return connected component labels after merging each query with its similar sets.

    Sets that share a label are already connected and are not compared, so a cluster of
    near-duplicates costs about one search instead of one comparison per pair.
    """
    tree, labels = CountTree(sets), labels.copy()
    is_unvisited = np.ones(len(sets), bool)
    for query in np.flatnonzero(is_query):
        is_unvisited[query] = False
        mask = is_unvisited & (labels != labels[query])
        if mask.any():
            matches, _ = tree.similar(sets[query], threshold, mask)
            labels_to_merge = np.append(labels[matches], labels[query])
            labels[(labels[:, None] == labels_to_merge).any(axis=1)] = (
                labels_to_merge.min()
            )
    return labels
