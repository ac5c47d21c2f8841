"""An SVM word classifier using the gap-weighted subsequence kernel (Lodhi et al., 2002).

The kernel measures word similarity by shared subsequences, with a decay penalty for each skipped character. It is
approximated with Nyström landmarks, whose subsequences are then collapsed into a single weight table so that
scoring cost is independent of the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from vulnlake.functions.batches import CooMatrix
from vulnlake.llm.batches import concat_ranges, run_offsets

LENGTHS, MAX_GAPS, DECAY = (3, 4), 3, 0.7
FEATURE_BITS, WORDS_AT_ONCE = 22, 512

_GAP_BITS = MAX_GAPS.bit_length()
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _enumerate_subsequences(word_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the character positions of each subsequence, padded with the index `word_length`, and its gap count."""
    subsequences = [
        (first, *rest)
        for length in LENGTHS
        for first in range(word_length)
        for rest in combinations(
            range(first + 1, min(first + length + MAX_GAPS, word_length)), length - 1
        )
    ]
    positions = np.array(
        [
            subseq + (word_length,) * (max(LENGTHS) - len(subseq))
            for subseq in subsequences
        ]
    ).T
    return positions, np.array(
        [subseq[-1] - subseq[0] + 1 - len(subseq) for subseq in subsequences], np.uint32
    )


def _hash_subsequences(
    codes: np.ndarray, positions: np.ndarray, gaps: np.ndarray
) -> CooMatrix:
    hashes = np.zeros((len(gaps), codes.shape[1]), np.uint32)
    for position in positions:
        hashes ^= hashes >> np.uint32(15)
        hashes += codes[position]
        hashes *= _HASH_MULTIPLIER
    packed = np.ascontiguousarray(
        (
            hashes >> np.uint32(32 - FEATURE_BITS) << np.uint32(_GAP_BITS)
            | gaps[:, None]
        ).T
    )
    packed.sort()
    features = (packed >> np.uint32(_GAP_BITS)).ravel()
    is_first = np.append(True, features[1:] != features[:-1])
    is_first[:: len(gaps)] = True
    first_indices = np.flatnonzero(is_first)
    duplicate_indices = np.flatnonzero(~is_first)
    weights = (DECAY ** np.arange(1 << _GAP_BITS)).take(
        packed.ravel() & np.uint32((1 << _GAP_BITS) - 1)
    )
    values = weights[first_indices]
    rows = first_indices // len(gaps)
    np.add.at(
        values,
        duplicate_indices - np.arange(len(duplicate_indices)) - 1,
        weights[duplicate_indices],
    )
    return CooMatrix(
        len(packed),
        rows,
        features[first_indices],
        values / np.sqrt(np.bincount(rows, values * values))[rows],
    )


def embed_words(words: Sequence[str]) -> Iterator[tuple[np.ndarray, CooMatrix]]:
    """Yield batches of (word indices, L2-normalized hashed subsequence vectors). Word boundaries count as characters."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        same_length_indices = np.flatnonzero(lengths == length)
        subsequences = _enumerate_subsequences(length + 2)
        for indices in np.split(
            same_length_indices,
            range(WORDS_AT_ONCE, len(same_length_indices), WORDS_AT_ONCE),
        ):
            encoded = "".join(
                [f"<{words[index]}>\0" for index in indices.tolist()]
            ).encode("utf-32-le")
            yield indices, _hash_subsequences(
                np.frombuffer(encoded, "<u4").reshape(len(indices), -1).T.copy(),
                *subsequences,
            )


class Landmarks:
    """The landmark words that span the approximate kernel space, indexed by subsequence."""

    def __init__(self, words: Sequence[str]):
        coo_parts = [
            (indices[batch.rows], batch.columns, batch.values)
            for indices, batch in embed_words(words)
        ]
        landmark_ids, features, values = map(np.concatenate, zip(*coo_parts))
        order = np.argsort(features)
        self.size = len(words)
        self.owners = landmark_ids[order]
        self.features = features[order]
        self.values = values[order]
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(words))
        self.whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

    def kernel(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between `words` and the landmarks."""
        matrix = np.empty((len(words), self.size))
        for indices, batch in embed_words(words):
            starts = np.searchsorted(self.features, batch.columns)
            counts = np.searchsorted(self.features, batch.columns, "right") - starts
            matches = concat_ranges(starts, counts)
            flat_indices = (
                np.repeat(batch.rows * self.size, counts) + self.owners[matches]
            )
            products = np.repeat(batch.values, counts) * self.values[matches]
            matrix[indices] = np.bincount(
                flat_indices, products, batch.size * self.size
            ).reshape(batch.size, -1)
        return matrix


@dataclass(frozen=True)
class KernelMachine:
    """A fitted SVM: a weight per landmark subsequence, and a bias that is the margin of a word containing none of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        words: Sequence[str],
        signs: np.ndarray,
        sample_weights: np.ndarray,
        landmarks: Landmarks,
    ) -> KernelMachine:
        """Minimize the squared hinge loss with Newton steps on the current support vectors (Chapelle, 2007)."""
        design_matrix = np.column_stack(
            [landmarks.kernel(words) @ landmarks.whitening, np.ones(len(words))]
        )
        coef = np.zeros(design_matrix.shape[1])
        support = None
        for _ in range(30):
            support, previous_support = signs * (design_matrix @ coef) < 1, support
            if np.array_equal(support, previous_support):
                break
            weighted = design_matrix[support].T * sample_weights[support]
            coef = np.linalg.solve(
                weighted @ design_matrix[support] + np.eye(len(coef)),
                weighted @ signs[support],
            )
        contributions = (landmarks.whitening @ coef[:-1])[
            landmarks.owners
        ] * landmarks.values
        starts = run_offsets(landmarks.features)[:-1]
        return cls(
            landmarks.features[starts],
            np.add.reduceat(contributions, starts).astype(np.float32),
            float(coef[-1]),
        )

    def margins(self, words: Sequence[str]) -> np.ndarray:
        weight_table = np.zeros(1 << FEATURE_BITS, np.float32)
        margins = np.empty(len(words))
        weight_table[self.features] = self.weights
        for indices, batch in embed_words(words):
            margins[indices] = batch.dot(weight_table) + self.bias
        return margins
