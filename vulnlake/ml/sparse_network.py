"""MLlib-compatible multilayer perceptron, trained without densifying the input.

MLlib caches eight bytes per row and feature, and multiplies all the zeros too. Here frequent terms use a
dense matrix product and rare terms a sparse one. As in MLlib, hidden layers are sigmoid, the
loss is softmax cross-entropy, and L-BFGS computes each gradient in one pass over all rows.
The networks of different folds share these passes and a single cached copy of the rows.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Generator, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from vulnlake.functions.batches import CooMatrix, as_lists, to_matrix, slice_batch
from vulnlake.ml.model_files import build_mllib_model, metadata
from vulnlake.ml.row_blocks import (
    PACKED_SCHEMA,
    SparseEntries,
    RowBlocks,
    TrainingSubset,
    split_into_fragments,
    narrowed,
    packed,
    reassemble_fragments,
    run_fits_in_lockstep,
    unpack_values,
)
from vulnlake.session import run_concurrently

# Supported MLlib parameters. `blockSize` is accepted but only affects MLlib's own performance.
SUPPORTED_SETTINGS = {"layers", "maxIter", "seed", "tol", "blockSize"}
# Sized so that the working arrays fit in the CPU cache.
BLOCK_ROWS = 1024
BUNDLE_ENTRIES = 4096
SCORED_ROWS = 256
# For features present in at least this fraction of a block's rows, a dense product is cheaper than weight lookups.
MIN_COMMON_INPUT_FRACTION = 0.05
# Above this row count, gradients are pre-aggregated in `SUMMING_TASKS` tasks before being collected to the driver.
SUMMED_FROM_ROWS, SUMMING_TASKS = 2_000_000, 8
CORRECTIONS, MAX_TRIALS = 10, 20
# Wolfe conditions: c1 = MIN_DECREASE (sufficient decrease) and c2 = 1 - MIN_FLATTENING (curvature).
MIN_DECREASE, MIN_FLATTENING = 1e-4, 0.1

# Row indices of a sparse matrix, with the zero-padded column indices and values of each row.
_PaddedBucket = tuple[np.ndarray, np.ndarray, np.ndarray]


class _Block(NamedTuple):
    """A block of rows from a single fold.

    The `common` features are stored as a bitmap plus the non-zero `values`.
    The remaining features are stored as padded buckets, both by row and by feature.
    """

    fold: int
    targets: np.ndarray
    common: np.ndarray
    bits: np.ndarray
    values: np.ndarray
    by_row: list[_PaddedBucket]
    by_input: list[_PaddedBucket]

    def dense(self) -> np.ndarray:
        """Return the common features as a dense matrix of shape (rows, common features)."""
        matrix = np.zeros(len(self.targets) * len(self.common))
        matrix[np.flatnonzero(np.unpackbits(self.bits).view(bool))] = (
            self.values.astype(float)
        )
        return matrix.reshape(len(self.targets), len(self.common))


def _bucket_by_length(
    lines: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> Iterator[_PaddedBucket]:
    """Group the rows of a sparse matrix into buckets of similar length, zero-padded to each bucket's longest row."""
    lengths = np.bincount(lines)
    order = np.argsort(narrowed(lines), kind="stable")
    starts = np.cumsum(lengths) - lengths
    indices = narrowed(indices)[order]
    values = values.astype(np.float32)[order]
    pending = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(pending):
        offsets = np.arange(lengths[pending[0]])
        bucket_rows, pending = np.split(
            pending, [max(1, BUNDLE_ENTRIES // len(offsets))]
        )
        is_entry = offsets < lengths[bucket_rows, None]
        positions = (starts[bucket_rows, None] + offsets) * is_entry
        yield bucket_rows, indices[positions], values[positions] * is_entry


def _add_sparse_product(
    buckets: list[_PaddedBucket], dense: np.ndarray, sums: np.ndarray
) -> None:
    """Add the product of a sparse and a dense matrix to `sums`."""
    for rows, indices, values in buckets:
        sums[rows] += (values[:, None].astype(float) @ dense.take(indices, axis=0))[
            :, 0
        ]


def _batch_by_fold(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Regroup the rows by fold, yielding (fold, batch) pairs of at most `BLOCK_ROWS` rows."""
    buffers = defaultdict(list)
    for batch in batches:
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds).tolist():
            buffers[fold].append(batch.filter(folds == fold))
            while sum(map(len, buffers[fold])) >= BLOCK_ROWS:
                rows = pa.concat_batches(buffers[fold])
                buffers[fold] = [rows.slice(BLOCK_ROWS)]
                yield fold, rows.slice(0, BLOCK_ROWS)
    yield from (
        (fold, pa.concat_batches(rest))
        for fold, rest in buffers.items()
        if any(map(len, rest))
    )


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for fold, batch in _batch_by_fold(batches):
        rows, features, values = SparseEntries.of(batch)
        is_common = np.bincount(features) >= MIN_COMMON_INPUT_FRACTION * len(batch)
        common, is_rare = np.flatnonzero(is_common), ~is_common[features]
        matrix = np.zeros((len(batch), len(common) + 1), np.float32)
        matrix[rows, (np.cumsum(is_common) * is_common)[features]] = values
        cells, (rows, features, values) = matrix[:, 1:].ravel(), (
            arr.compress(is_rare) for arr in (rows, features, values)
        )
        common_fields = common, np.packbits(cells != 0), cells.compress(cells != 0)
        rare_fields = list(_bucket_by_length(rows, features, values)), list(
            _bucket_by_length(features, rows, values)
        )
        yield from split_into_fragments(
            (fold, batch["target"].to_numpy(), *common_fields, *rare_fields)
        )


def split_into_layers(parameters: np.ndarray, sizes: Sequence[int]) -> list[np.ndarray]:
    """Return one view of the parameters per layer, in MLlib's layout: a row of weights per input, then the biases."""
    ends = np.cumsum([(inputs + 1) * outputs for inputs, outputs in pairwise(sizes)])
    return [
        part.reshape(-1, outputs)
        for part, outputs in zip(np.split(parameters, ends[:-1]), sizes[1:])
    ]


def _backpropagate(
    block: _Block,
    dense: np.ndarray,
    layers: list[np.ndarray],
    gradients: list[np.ndarray],
) -> float:
    """Return the block's total loss and add its gradient to `gradients`. `dense` holds the block's common features."""
    rows = np.arange(len(block.targets))
    activations = [dense]
    scores = dense @ layers[0][block.common] + layers[0][-1]
    _add_sparse_product(block.by_row, layers[0], scores)
    for layer in layers[1:]:
        activations.append(1 / (1 + np.exp(np.minimum(-scores, 700))))
        scores = activations[-1] @ layer[:-1] + layer[-1]
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
    errors = np.exp(scores)
    errors[rows, block.targets] -= 1
    for depth in reversed(range(len(layers))):
        gradients[depth][slice(-1) if depth else block.common] += (
            errors.T @ activations[depth]
        ).T
        gradients[depth][-1] += errors.sum(axis=0)
        if depth:
            errors = (
                (errors @ layers[depth][:-1].T)
                * activations[depth]
                * (1 - activations[depth])
            )
    _add_sparse_product(block.by_input, errors, gradients[0])
    return -scores[rows, block.targets].sum()


def _mean_losses(
    blocks: DataFrame,
    subsets: Sequence[TrainingSubset],
    sizes: Sequence[int],
    points: Mapping[int, np.ndarray],
) -> dict[int, tuple[float, np.ndarray]]:
    """Return each fit's mean loss and gradient over its training subset, evaluated at its parameters in `points`."""
    broadcast_params = blocks.sparkSession.sparkContext.broadcast(
        np.array(list(points.values()))
    )
    held_out_folds, row_counts = zip(
        *(
            (subsets[fit_id].held_out, sum(subsets[fit_id].class_rows))
            for fit_id in points
        )
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(held_out_folds), broadcast_params.value.shape[1] + 1))
        for block in map(_Block._make, reassemble_fragments(batches)):
            dense = block.dense()
            for fold, parameters, acc in zip(
                held_out_folds, broadcast_params.value, sums
            ):
                if block.fold != fold:
                    acc[0] += _backpropagate(
                        block,
                        dense,
                        split_into_layers(parameters, sizes),
                        split_into_layers(acc[1:], sizes),
                    )
        yield packed(sums)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield packed(sum(sums for batch in batches for sums in unpack_values(batch)))

    partial_sums_df = blocks.mapInArrow(compute_partial_sums, PACKED_SCHEMA)
    if sum(row_counts) > SUMMED_FROM_ROWS:
        partial_sums_df = partial_sums_df.repartition(SUMMING_TASKS).mapInArrow(
            merge_partial_sums, PACKED_SCHEMA
        )
    means = (
        sum(unpack_values(partial_sums_df.toArrow())) / np.array(row_counts)[:, None]
    )
    broadcast_params.destroy()
    return {
        fit_id: (fit_means[0], fit_means[1:])
        for fit_id, fit_means in zip(points, means)
    }


def lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over recent (parameter delta, gradient delta) pairs."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ direction / (param_delta @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - grad_delta @ direction / (param_delta @ grad_delta)
        ) * param_delta
    return direction


def _minimize_lbfgs(
    point: np.ndarray, max_iter: int, tolerance: float
) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """Run L-BFGS until it converges, the line search fails, or `max_iter` is reached.

    Yields each point to evaluate and expects the caller to send back its loss and gradient.
    """
    loss, gradient = yield point
    history = deque(maxlen=CORRECTIONS)
    losses = deque([np.inf], maxlen=CORRECTIONS)
    for _ in range(max_iter):
        if (
            losses[0] - loss <= tolerance * loss
            or np.linalg.norm(gradient) <= tolerance * loss
        ):
            break
        direction = lbfgs_direction(gradient, history)
        step = 1.0
        lower_bound = 0.0
        upper_bound = np.inf
        slope = gradient @ direction
        for _ in range(MAX_TRIALS):
            new_loss, new_gradient = yield point + step * direction
            if not new_loss <= loss + MIN_DECREASE * step * slope:
                upper_bound = step
            elif new_gradient @ direction < (1 - MIN_FLATTENING) * slope:
                lower_bound = step
            else:
                break
            step = min(4 * step, (lower_bound + upper_bound) / 2)
        else:
            return point + lower_bound * direction
        history.append((step * direction, new_gradient - gradient))
        losses.append(loss)
        point = point + step * direction
        loss = new_loss
        gradient = new_gradient
    return point


def network_model(
    spark: SparkSession, settings: Mapping[str, Any], parameters: np.ndarray
) -> Model:
    model_class = MultilayerPerceptronClassificationModel
    weights_df = spark.createDataFrame(
        pa.table({"weights": as_lists(parameters[None])})
    )
    data = weights_df.select(array_to_vector(col("weights")).alias("weights"))
    return build_mllib_model(
        spark, model_class, metadata(spark, model_class, settings), data=data
    )


def _forward(rows: CooMatrix, layers: list[np.ndarray]) -> np.ndarray:
    """Compute class probabilities from transposed layers (one row of weights per unit).

    Rounding in a matrix product depends on a row's position in the batch, so inputs are summed one at a time
    to give identical rows identical predictions.
    """
    non_empty_rows, starts = np.unique(rows.rows, return_index=True)
    scores = np.zeros((len(layers[0]), rows.size)) + layers[0][:, -1:]
    for unit_scores, weights in zip(scores, layers[0]):
        unit_scores[non_empty_rows] += np.add.reduceat(
            weights.take(rows.columns) * rows.values, starts
        )
    for layer in layers[1:]:
        activations = 1 / (1 + np.exp(np.minimum(-scores, 700)))
        scores = sum(map(np.multiply.outer, layer.T, activations), layer[:, -1:])
    exp_scores = np.exp(scores - scores.max(axis=0))
    return (exp_scores / sum(exp_scores)).T


def probabilities(
    model: MultilayerPerceptronClassificationModel, numeric: Column, terms: Column
) -> Column:
    """Predict class probabilities from the feature columns. Unlike MLlib, this skips the weights of absent terms."""
    layers = [
        layer.T.copy()
        for layer in split_into_layers(model.weights.toArray(), model.getLayers())
    ]

    @arrow_udf("array<double>")
    def predict_probabilities(numeric: pa.Array, terms: pa.Array) -> pa.Array:
        chunks = zip(slice_batch(numeric, SCORED_ROWS), slice_batch(terms, SCORED_ROWS))
        matrices = (
            CooMatrix.from_arrow(term_chunk).after(to_matrix(numeric_chunk))
            for numeric_chunk, term_chunk in chunks
        )
        return as_lists(
            np.concatenate([_forward(matrix, layers) for matrix in matrices])
        )

    return predict_probabilities(numeric, terms)


def fit(
    settings: Mapping[str, Any], source: RowBlocks, subsets: Sequence[TrainingSubset]
) -> list[Model]:
    """Fit one network per subset. The `layers` setting must include the input and output layers."""
    spark = source.rows.sparkSession
    sizes = settings["layers"]
    rng = np.random.default_rng(settings["seed"] % (1 << 64))
    initial_weights = [
        rng.uniform(-2.4, 2.4, (inputs + 1) * units) / np.sqrt(inputs)
        for inputs, units in pairwise(sizes)
    ]
    fits = [
        _minimize_lbfgs(
            np.concatenate(initial_weights), settings["maxIter"], settings["tol"]
        )
        for _ in subsets
    ]
    with source.cached(
        "values", lambda: (source.rows.mapInArrow(_build_blocks, PACKED_SCHEMA), None)
    ) as (blocks, _):
        fitted = run_fits_in_lockstep(
            fits, partial(_mean_losses, blocks, subsets, sizes)
        )
    return run_concurrently(
        spark,
        *(partial(network_model, spark, settings, parameters) for parameters in fitted),
    )
