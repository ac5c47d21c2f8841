"""An R-tree over count vectors for exact set similarity search (based on Zhang et al., ICDE 2017).

Elements are hashed into buckets, and each set is represented by its vector of bucket counts. The overlap of two sets
is at most the sum of their element-wise minima, so the upper corner of a bounding box gives an upper bound on the
overlap with any set inside it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

FAN_OUT = 16
MIN_GROUPS, MAX_GROUPS = 32, 4096


def build_count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one count vector per set of hashes. About two buckets per element keep the bound tight for near misses."""
    num_buckets = int(
        np.clip(2 * sum(map(len, sets)) // len(sets), MIN_GROUPS, MAX_GROUPS)
    )
    vectors = np.empty((len(sets), num_buckets), np.int32)
    for vector, hashes in zip(vectors, sets):
        vector[:] = np.bincount(
            (hashes % np.uint64(num_buckets)).astype(np.intp), minlength=num_buckets
        )
    return vectors.astype(np.min_scalar_type(vectors.max()))


class CountTree:
    """A packed R-tree of count vectors sorted by set size. Each node stores its upper corner and minimum set size."""

    def __init__(self, vectors: np.ndarray):
        self.points = vectors
        self.sizes = vectors.sum(axis=1, dtype=np.int64)
        self.order = np.argsort(self.sizes, kind="stable")
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        upper_corners, min_sizes = vectors[self.order], self.sizes[self.order]
        while len(min_sizes) > FAN_OUT:
            starts = np.arange(0, len(min_sizes), FAN_OUT)
            upper_corners = np.stack(
                [upper_corners[start : start + FAN_OUT].max(axis=0) for start in starts]
            )
            min_sizes = min_sizes[starts]
            self.levels.insert(0, (upper_corners, min_sizes))

    def _slack(
        self,
        query_idx: int,
        upper_corners: np.ndarray,
        min_sizes: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        """Return each bounding box's margin, which is non-negative if it may contain a set that meets the threshold."""
        overlap = (
            np.minimum(upper_corners, self.points[query_idx])
            .sum(axis=1, dtype=np.uint32)
            .astype(np.int64)
        )
        union = self.sizes[query_idx] + np.maximum(min_sizes - overlap, 0)
        return threshold.denominator * overlap - threshold.numerator * union

    def search(
        self, query_idx: int, threshold: Fraction, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return the indices in `candidate_mask` whose similarity bound meets the threshold, largest margin first."""
        nodes = np.arange(FAN_OUT)
        for upper_corners, min_sizes in self.levels:
            nodes = nodes[nodes < len(min_sizes)]
            nodes = nodes[
                self._slack(
                    query_idx, upper_corners[nodes], min_sizes[nodes], threshold
                )
                >= 0
            ]
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        candidates = self.order[nodes[nodes < len(self.order)]]
        candidates = candidates[candidate_mask[candidates]]
        margins = self._slack(
            query_idx, self.points[candidates], self.sizes[candidates], threshold
        )
        return candidates[np.argsort(-margins)[: np.count_nonzero(margins >= 0)]]


def _thresholded_jaccard(a: np.ndarray, b: np.ndarray, threshold: Fraction) -> float:
    """Return the Jaccard similarity of two sorted sets, or 0 if it is below the threshold."""
    overlap = np.count_nonzero(a.take(np.searchsorted(a, b), mode="clip") == b)
    union = len(a) + len(b) - overlap
    return (
        overlap / union
        if threshold.denominator * overlap >= threshold.numerator * union
        else 0.0
    )


def find_similar_pairs(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and Jaccard similarity of each pair of sets that meets the threshold and differs in label."""
    tree = CountTree(build_count_vectors(sets))
    for query_idx in range(len(sets) - 1):
        candidate_mask = labels != labels[query_idx]
        candidate_mask[:query_idx] = False
        for candidate_idx in tree.search(query_idx, threshold, candidate_mask).tolist():
            if similarity := _thresholded_jaccard(
                sets[query_idx], sets[candidate_idx], threshold
            ):
                yield query_idx, candidate_idx, similarity


def find_spanning_edges(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that connect all similar sets. Sets sharing a label are already connected and not compared."""
    tree = CountTree(build_count_vectors(sets))
    labels = labels.copy()
    for query_idx in range(len(sets) - 1):
        candidate_mask = labels != labels[query_idx]
        candidate_mask[:query_idx] = False
        if not candidate_mask.any():
            continue
        for candidate_idx in tree.search(query_idx, threshold, candidate_mask).tolist():
            if labels[candidate_idx] != labels[query_idx] and _thresholded_jaccard(
                sets[query_idx], sets[candidate_idx], threshold
            ):
                min_label, max_label = sorted(
                    (int(labels[query_idx]), int(labels[candidate_idx]))
                )
                labels[labels == max_label] = min_label
                yield max_label, min_label
