"""Multilayer perceptron training for many rows with few features, matching MLlib's weights up to rounding.

MLlib scans the data separately for every fold and spends most of each pass applying the sigmoid one value at a time.
Here all folds share each pass and one cached copy of the data, and tasks use vectorized matrix operations.
The initial weights, loss function and step selection match MLlib's.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Generator, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, lit

from vulnlake.functions.batches import to_matrix, slice_batch
from vulnlake.ml.row_blocks import (
    PACKED_SCHEMA,
    split_into_fragments,
    narrowed,
    packed,
    reassemble_fragments,
    run_fits_in_lockstep,
    unpack_values,
)
from vulnlake.ml.sparse_network import (
    CORRECTIONS,
    MIN_DECREASE,
    MIN_FLATTENING,
    SUPPORTED_SETTINGS,
    SUMMING_TASKS,
    split_into_layers,
    lbfgs_direction,
    network_model,
)
from vulnlake.ml.training_sets import to_sized_vector
from vulnlake.session import run_concurrently, use_small_arrow_batches

# Sized so that the working arrays for `STEP_ROWS` rows fit in the CPU cache.
BLOCK_ROWS, STEP_ROWS = 4096, 512
# Above this task count, gradients are partially aggregated on the executors before being collected to the driver.
SUMMED_FROM_TASKS = 64
MAX_TRIALS, REMEMBERED_LOSSES = 10, 20

# The loss and its gradient at a given parameter vector.
_LossAndGradient = tuple[float, np.ndarray]


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the rows into blocks and dictionary-encode each block's feature values, preserving row order."""
    for block in (
        block for batch in batches for block in slice_batch(batch, BLOCK_ROWS)
    ):
        unique_values, codes = np.unique(
            to_matrix(block["inputs"]), return_inverse=True
        )
        folds = block["fold"].to_numpy()
        targets = narrowed(block["target"].to_numpy())
        yield from split_into_fragments(
            (folds, targets, unique_values, narrowed(codes).reshape(len(block), -1))
        )


def _accumulate_loss_and_gradient(
    inputs: np.ndarray, targets: np.ndarray, layers: list[np.ndarray], sums: np.ndarray
) -> None:
    """Run a forward and backward pass, adding the loss to `sums[0]` and the gradient to `sums[1:]` in place."""
    row_indices = np.arange(len(targets))
    activations = [inputs.T]
    for layer in layers[:-1]:
        hidden = -layer[:-1].T @ activations[-1]
        hidden -= layer[-1, :, None]
        with np.errstate(over="ignore"):
            np.exp(hidden, out=hidden)
        hidden += 1
        activations.append(np.divide(1, hidden, out=hidden))
    logits = layers[-1][:-1].T @ activations[-1] + layers[-1][-1, :, None]
    logits -= logits.max(axis=0)
    logits -= np.log(np.exp(logits).sum(axis=0))
    sums[0] -= logits[targets, row_indices].sum()
    deltas, gradients = np.exp(logits), []
    deltas[targets, row_indices] -= 1
    for layer_index in reversed(range(len(layers))):
        gradients += [deltas.sum(axis=1), (activations[layer_index] @ deltas.T).ravel()]
        if layer_index:
            deltas = layers[layer_index][:-1] @ deltas
            deltas *= activations[layer_index]
            deltas *= np.subtract(
                1, activations[layer_index], out=activations[layer_index]
            )
    sums[1:] += np.concatenate(gradients[::-1])


class _TaskLoss:
    """Accumulates one network's loss and gradient over the rows of a Spark task.

    As in MLlib, each group of `stack` consecutive rows (`blockSize`) has equal weight, so rows in a final partial
    group are weighted more heavily.
    """

    def __init__(self, params: np.ndarray, sizes: Sequence[int], stack: int):
        self._layers = split_into_layers(params, sizes)
        self._stack = stack
        self._sums = np.zeros(len(params) + 1)
        self._rows = 0
        self._waiting = np.zeros((0, sizes[0])), np.zeros(0, np.intp)

    def add(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        inputs, targets = map(np.concatenate, zip(self._waiting, (inputs, targets)))
        num_grouped = len(targets) - len(targets) % self._stack
        for start in range(0, num_grouped, STEP_ROWS):
            chunk = slice(start, min(start + STEP_ROWS, num_grouped))
            _accumulate_loss_and_gradient(
                inputs[chunk], targets[chunk], self._layers, self._sums
            )
        self._rows, self._waiting = self._rows + num_grouped, (
            inputs[num_grouped:],
            targets[num_grouped:],
        )

    def totals(self) -> np.ndarray:
        """Return the number of row groups, followed by the sums of their mean losses and mean gradients."""
        tail_sums = np.zeros(len(self._sums))
        tail_rows = len(self._waiting[1])
        _accumulate_loss_and_gradient(*self._waiting, self._layers, tail_sums)
        return np.append(
            self._rows // self._stack + (tail_rows > 0),
            self._sums / self._stack + tail_sums / max(tail_rows, 1),
        )


def _mean_losses(
    blocks: DataFrame,
    tasks: int,
    held_out: Sequence[int],
    sizes: Sequence[int],
    stack: int,
    points: Mapping[int, np.ndarray],
) -> dict[int, _LossAndGradient]:
    """Compute each fit's mean loss and gradient at its parameters in `points`, excluding its held-out fold."""

    def compute_partition_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        losses = {
            fit_id: _TaskLoss(params, sizes, stack) for fit_id, params in points.items()
        }
        for folds, targets, unique_values, codes in reassemble_fragments(batches):
            inputs = unique_values.take(codes)
            for fit_id, loss in losses.items():
                train_indices = np.flatnonzero(folds != held_out[fit_id])
                loss.add(
                    inputs.take(train_indices, axis=0), targets.take(train_indices)
                )
        yield packed(np.array([loss.totals() for loss in losses.values()]))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield packed(sum(sums for batch in batches for sums in unpack_values(batch)))

    sums_df = blocks.mapInArrow(compute_partition_sums, PACKED_SCHEMA)
    if tasks > SUMMED_FROM_TASKS:
        sums_df = sums_df.repartition(SUMMING_TASKS).mapInArrow(
            merge_partial_sums, PACKED_SCHEMA
        )
    return {
        fit_id: (totals[1] / totals[0], totals[2:] / totals[0])
        for fit_id, totals in zip(points, sum(unpack_values(sums_df.toArrow())))
    }


class _LineSearchPoint(NamedTuple):
    """A line search step size with the loss, directional derivative and full gradient at that step."""

    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def _interpolate_cubic_step(first: _LineSearchPoint, second: _LineSearchPoint) -> float:
    """Return the step size that minimizes the cubic interpolant of two trials, clipped away from both endpoints."""
    left, right = sorted((first, second), key=lambda trial: trial.step)
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
    return right.step - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )


def _line_search(
    params: np.ndarray, direction: np.ndarray, start: _LineSearchPoint, step: float
) -> Generator[np.ndarray, _LossAndGradient, _LineSearchPoint | None]:
    """Bracket, then zoom in on a step that satisfies the strong Wolfe conditions. Return None if none is found."""
    best, bracket_end, num_trials = start, None, 0
    while num_trials < MAX_TRIALS:
        loss, gradient = yield params + step * direction
        trial = _LineSearchPoint(step, loss, gradient @ direction, gradient)
        num_trials = num_trials + 1
        was_unbracketed = bracket_end is None
        if not (
            loss <= start.loss + MIN_DECREASE * step * start.slope and loss < best.loss
        ):
            bracket_end = trial
        elif abs(trial.slope) <= (1 - MIN_FLATTENING) * abs(start.slope):
            return trial
        else:
            overshot_minimum = (
                trial.slope * (1 if was_unbracketed else bracket_end.step - best.step)
                >= 0
            )
            best, bracket_end = trial, best if overshot_minimum else bracket_end
        if was_unbracketed and bracket_end:
            num_trials = 0
        step = _interpolate_cubic_step(best, bracket_end) if bracket_end else 1.5 * step
    return None


def _minimize_lbfgs(
    params: np.ndarray, max_iter: int, tolerance: float
) -> Generator[np.ndarray, _LossAndGradient, np.ndarray]:
    """Minimize the loss with L-BFGS, resetting the history when the line search fails.

    Yields each parameter vector to evaluate and expects its `_LossAndGradient` to be sent back.
    """
    loss, gradient = yield params
    history = deque(maxlen=CORRECTIONS)
    recent_losses = deque([np.inf], maxlen=REMEMBERED_LOSSES)
    initial_loss, iteration = loss, 0
    while iteration < max_iter:
        gradient_norm = np.linalg.norm(gradient)
        if recent_losses[0] - loss <= tolerance * initial_loss or gradient_norm <= max(
            tolerance * loss, 1e-8
        ):
            break
        direction = lbfgs_direction(gradient, history)
        step = gradient_norm if iteration and not history else 1.0
        accepted = yield from _line_search(
            params,
            direction,
            _LineSearchPoint(0.0, loss, gradient @ direction, gradient),
            step,
        )
        if accepted:
            history.append((accepted.step * direction, accepted.gradient - gradient))
            params = params + accepted.step * direction
            loss = accepted.loss
            gradient = accepted.gradient
            iteration = iteration + 1
            recent_losses.append(loss)
        elif history:
            history.clear()
        else:
            break
    return params


def _get_initial_weights(
    estimator: MultilayerPerceptronClassifier, rows: DataFrame
) -> np.ndarray:
    """Return MLlib's initial weights. They do not depend on the data, so a zero-iteration fit on a dummy row works."""
    num_features = estimator.getLayers()[0]
    features = to_sized_vector(
        array_repeat(lit(0.0), num_features), "features", num_features
    )
    dummy_df = rows.sparkSession.range(1, numPartitions=1).select(
        features, lit(0.0).alias("label")
    )
    return estimator.fit(dummy_df, {estimator.maxIter: 0}).weights.toArray()


def fit(
    estimator: MultilayerPerceptronClassifier, rows: DataFrame, held_out: Sequence[int]
) -> list[Model]:
    """Fit one model per held-out fold on the remaining folds. Requires `fold`, `target` and `features` columns."""
    spark = rows.sparkSession
    settings = {name: estimator.getOrDefault(name) for name in SUPPORTED_SETTINGS}
    initial_weights = _get_initial_weights(estimator, rows)
    num_partitions = rows.rdd.getNumPartitions()
    optimizers = [
        _minimize_lbfgs(initial_weights, settings["maxIter"], settings["tol"])
        for _ in held_out
    ]
    use_small_arrow_batches(spark)
    inputs_df = rows.select(
        "fold", "target", vector_to_array("features").alias("inputs")
    )
    # Spark shares a cache entry between identical plans. The UID makes this plan unique, so no other fit unpersists it.
    blocks_df = (
        inputs_df.mapInArrow(_encode_blocks, PACKED_SCHEMA)
        .withColumn("owner", lit(estimator.uid))
        .persist()
    )
    try:
        compute_losses = partial(
            _mean_losses,
            blocks_df,
            num_partitions,
            held_out,
            settings["layers"],
            settings["blockSize"],
        )
        fitted_params = run_fits_in_lockstep(optimizers, compute_losses)
    finally:
        blocks_df.unpersist()
    return run_concurrently(
        spark,
        *(partial(network_model, spark, settings, params) for params in fitted_params),
    )
