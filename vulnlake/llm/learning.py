"""Lightweight models that are trained on a bounded sample with NumPy and shipped to executors for inference."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_BUCKETS = 1 << 40
BINS = 32
DAMPING = 4.0
ROW_SHARE = 0.4
FEATURE_SHARE = 0.6


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so that sampling is reproducible across task retries."""
    return pmod(xxhash64(*columns), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def bounded_sample(df: DataFrame, size: int, *key_columns: Column | str) -> DataFrame:
    """Sample up to `size` rows with the lowest key hashes, pre-filtering so that tasks emit only likely candidates."""
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(deterministic_uniform(*key_columns) < fraction)
        .orderBy(deterministic_uniform(*key_columns))
        .limit(size)
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class PlattCalibrator:
    """Converts margins to calibrated probabilities using Platt scaling (Platt, 1999)."""

    slope: float
    shift: float

    @classmethod
    def fit(
        cls, margins: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
    ) -> PlattCalibrator:
        """Fit by Newton's method, with label smoothing to keep the slope finite when the classes are separable."""
        n_positives = np.count_nonzero(labels)
        targets = np.where(
            labels,
            (n_positives + 1) / (n_positives + 2),
            1 / (len(labels) - n_positives + 2),
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])
        coefs = np.zeros(2)
        for _ in range(50):
            probs = sigmoid(inputs @ coefs)
            hessian = (
                inputs.T * (weights * probs * (1 - probs))
            ) @ inputs + 1e-6 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (weights * (targets - probs)))
            coefs += step / max(1.0, np.abs(step).max())
        return cls(*coefs.tolist())

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.asarray(margins, np.float64) + self.shift)


def _grow_tree(
    bins: np.ndarray, neg_gradients: np.ndarray, hessians: np.ndarray, depth: int
):
    """Grow a full binary tree using histogram-based splits.

    Return the split features, split bins (the last bin of each left child) and leaf values, in heap order.
    """
    n_features = len(bins)
    nodes = np.zeros(bins.shape[1], np.intp)
    splits = []
    for n_nodes in (1 << level for level in range(depth)):
        hist_idx = (
            bins + np.arange(n_features)[:, None] * BINS + nodes * (n_features * BINS)
        ).ravel()
        grad, hess = (
            np.bincount(
                hist_idx, np.tile(values, n_features), n_nodes * n_features * BINS
            )
            .reshape(n_nodes, n_features, BINS)
            .cumsum(2)
            for values in (neg_gradients, hessians)
        )
        gains = grad**2 / (hess + DAMPING) + (grad[..., -1:] - grad) ** 2 / (
            hess[..., -1:] - hess + DAMPING
        )
        split_features, split_bins = np.divmod(
            gains.reshape(n_nodes, -1).argmax(axis=1), BINS
        )
        nodes = 2 * nodes + (
            bins[split_features[nodes], np.arange(len(nodes))] > split_bins[nodes]
        )
        splits.append((split_features, split_bins))
    leaves = np.bincount(nodes, neg_gradients, 1 << depth) / (
        np.bincount(nodes, hessians, 1 << depth) + DAMPING
    )
    return *map(np.concatenate, zip(*splits)), leaves


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees for binary classification. Each array has one row per tree, with nodes in heap order."""

    columns: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        rate: float = 0.25,
    ) -> BoostedTrees:
        """Fit by Newton boosting on labels in [0, 1], with seeded row and feature subsampling for each tree."""
        rng, features = np.random.default_rng(0), features.astype(np.float32)
        edges = np.full((features.shape[1], BINS), np.inf, np.float32)
        for feature_edges, values in zip(edges, features.T):
            thresholds = np.unique(values)
            if len(thresholds) >= BINS:
                thresholds = np.unique(
                    np.quantile(values, np.arange(1, BINS) / BINS, method="lower")
                )
            feature_edges[: len(thresholds)] = thresholds
        bins = np.array(
            [
                np.searchsorted(feature_edges, values)
                for feature_edges, values in zip(edges, features.T)
            ],
            np.uint8,
        )
        margins, ensemble = np.zeros(len(labels)), []
        for _ in range(trees):
            rows = np.flatnonzero(rng.random(len(labels)) < ROW_SHARE)
            feature_idx = rng.permutation(len(bins))[
                : max(round(len(bins) * FEATURE_SHARE), 2)
            ]
            probs = sigmoid(margins[rows])
            split_features, split_bins, leaves = _grow_tree(
                bins[feature_idx][:, rows],
                labels[rows] - probs,
                probs * (1 - probs),
                depth,
            )
            ensemble.append(
                (
                    feature_idx[split_features],
                    edges[feature_idx[split_features], split_bins],
                    rate * leaves,
                )
            )
            margins += cls(*(array[None] for array in ensemble[-1])).margins(features)
        return cls(*map(np.array, zip(*ensemble)))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        flat = np.ascontiguousarray(features, np.float32).ravel()
        row_starts = np.arange(len(features)) * features.shape[1]
        log_odds = np.zeros(len(features))
        for split_features, thresholds, leaves in zip(
            self.columns, self.limits, self.leaves
        ):
            nodes = np.zeros(len(features), np.intp)
            for _ in range(len(split_features).bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (
                        flat.take(row_starts + split_features.take(nodes))
                        > thresholds.take(nodes)
                    )
                )
            log_odds += leaves.take(nodes - len(split_features))
        return log_odds
