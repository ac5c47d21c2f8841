"""A one-class SVM with a Gaussian kernel (Schölkopf et al., 2001) that trains in linear time.

An exact kernel SVM compares all pairs of rows. Random Fourier features (Rahimi and Recht, 2007)
approximate the kernel with a fixed number of frequencies, reducing the task to separating the
transformed rows from the origin with maximum margin. Reflecting half of the rows through the
origin turns this into a binary classification problem that MLlib's linear SVM can solve.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, size, xxhash64

from vulnlake.functions.batches import as_lists, to_matrix
from vulnlake.ml.training_sets import (
    checkpoint_deterministically,
    nominal,
    to_sized_vector,
)
from vulnlake.operators.sampling import SEED
from vulnlake.sources.folders import Folder

NUM_FREQUENCIES = 128
MAX_ITERATIONS = 30


def _fourier_features(points: pa.Array, frequencies: np.ndarray) -> np.ndarray:
    """Map points to unit vectors whose dot products approximate the kernel.

    Uses `einsum` so that identical points get exactly the same features.
    """
    phases = np.einsum("pd,wd->pw", to_matrix(points), frequencies)
    return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(len(frequencies))


@dataclass(frozen=True)
class OneClassSvm:
    """A fitted one-class SVM: the random Fourier frequencies and the weights of their cosine and sine features."""

    frequencies: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, points_df: DataFrame, key_col: str, gamma: float, regularisation: float
    ) -> OneClassSvm:
        """Fit on the `coordinates` column using the kernel exp(-gamma * squared distance).

        Higher `regularisation` leaves more rows outside the margin.
        """
        num_dimensions = points_df.select(size("coordinates")).first()[0]
        frequencies = np.random.default_rng(SEED).normal(
            scale=np.sqrt(2 * gamma), size=(NUM_FREQUENCIES, num_dimensions)
        )

        @arrow_udf("array<double>")
        def compute_signed_features(
            coordinates: pa.Array, labels: pa.Array
        ) -> pa.Array:
            return as_lists(
                _fourier_features(coordinates, frequencies)
                * (2 * labels.to_numpy() - 1)[:, None]
            )

        label = pmod(xxhash64(key_col), lit(2))
        features = to_sized_vector(
            compute_signed_features("coordinates", label),
            "features",
            2 * NUM_FREQUENCIES,
        )
        train_df = checkpoint_deterministically(
            points_df.select(key_col, nominal(label, "label", 2), features),
            [key_col],
            points_df.count(),
        )
        svm = LinearSVC(
            regParam=regularisation,
            maxIter=MAX_ITERATIONS,
            fitIntercept=False,
            standardization=False,
        )
        return cls(frequencies, svm.fit(train_df).coefficients.toArray())

    def score(self, coordinates: Column) -> Column:
        """Return the outlier score: negative inside the margin, and about 1 for points far from all training rows."""
        frequencies = self.frequencies
        weights = self.weights

        @arrow_udf("double")
        def outlier_score(points: pa.Array) -> pa.Array:
            return pa.array(
                1 - (_fourier_features(points, frequencies) * weights).sum(axis=1)
            )

        return outlier_score(coordinates)

    def save(self, folder: Folder) -> None:
        folder.write_document(
            "svm.json", {name: values.tolist() for name, values in vars(self).items()}
        )

    @classmethod
    def load(cls, folder: Folder) -> OneClassSvm:
        return cls(
            **{
                name: np.array(values)
                for name, values in folder.read_document("svm.json").items()
            }
        )
