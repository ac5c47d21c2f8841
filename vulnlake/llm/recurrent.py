"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labeling, implemented and trained in NumPy.

Batches of byte windows have shape (step, window). `PADDING` pads short windows and leaves the hidden state unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

PADDING, SYMBOLS = 256, 257
LEARNING_RATE, GRADIENT_LIMIT = 0.03, 1.0

_DIRECTIONS = (slice(None), slice(None, None, -1))


def _run(
    input_weights: np.ndarray,
    recurrent_weights: np.ndarray,
    symbols: np.ndarray,
    cache: list | None = None,
) -> np.ndarray:
    """Run the forward pass for one direction and return its hidden states, including the initial state."""
    states = np.zeros(
        (len(symbols) + 1, symbols.shape[1], recurrent_weights.shape[1]),
        input_weights.dtype,
    )
    for symbol, state, new_state in zip(symbols, states, states[1:]):
        input_proj = input_weights.take(symbol, axis=1)
        hidden_proj = state @ recurrent_weights
        gates, (update, reset, candidate) = input_proj[:2], input_proj
        gates += hidden_proj[:2]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate += reset * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        np.subtract(candidate, state, out=new_state)
        new_state *= update
        new_state += state
        if cache is not None:
            cache.append((update, reset, candidate, hidden_proj[2]))
    return states


def _backpropagate_through_time(
    recurrent_weights: np.ndarray,
    symbols: np.ndarray,
    states: np.ndarray,
    cache: list,
    state_grads: np.ndarray,
):
    """Return the gradients of the input and recurrent weights, given the gradient at each hidden state."""
    d_input_proj = np.empty((3, *state_grads.shape), state_grads.dtype)
    d_hidden_proj = np.empty_like(d_input_proj)
    d_state = 0
    transposed_weights = recurrent_weights.transpose(0, 2, 1).copy()
    for step in reversed(range(len(symbols))):
        update, reset, candidate, hidden_proj = cache[step]
        d_state = d_state + state_grads[step]
        d_candidate = d_state * update
        d_preactivation = d_input_proj[2, step] = d_candidate * (
            1 - candidate * candidate
        )
        d_input_proj[0, step] = (
            2 * d_candidate * (1 - update) * (candidate - states[step])
        )
        d_input_proj[1, step] = 2 * d_preactivation * reset * (1 - reset) * hidden_proj
        d_hidden_proj[:2, step], d_hidden_proj[2, step] = (
            d_input_proj[:2, step],
            d_preactivation * reset,
        )
        d_state = (
            d_state
            - d_candidate
            + (d_hidden_proj[:, step] @ transposed_weights).sum(axis=0)
        )
    hidden_size = state_grads.shape[-1]
    one_hot = np.zeros((SYMBOLS, symbols.size), state_grads.dtype)
    one_hot[symbols.ravel(), np.arange(symbols.size)] = 1
    return one_hot @ d_input_proj.reshape(3, -1, hidden_size), states[:-1].reshape(
        -1, hidden_size
    ).T @ d_hidden_proj.reshape(3, -1, hidden_size)


class BidirectionalGru(NamedTuple):
    """Weights indexed by direction. The second axis of `inputs` and `recurrence` is (update gate, reset gate, candidate)."""

    inputs: np.ndarray
    recurrence: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> BidirectionalGru:
        input_weights = rng.normal(0, 0.3, (2, 3, SYMBOLS, hidden_size))
        # Stagger the update gate bias so that hidden units start with different memory timescales.
        input_weights[:, 0] -= np.linspace(0, 1.5, hidden_size)
        input_weights[:, 0, PADDING] = -100
        recurrent_weights = rng.normal(
            0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)
        )
        output_weights = rng.normal(
            0, 0.5 / hidden_size**0.5, (2, num_classes, hidden_size)
        )
        return cls(
            *(
                param.astype(np.float32)
                for param in (
                    input_weights,
                    recurrent_weights,
                    output_weights,
                    np.zeros((num_classes, 1)),
                )
            )
        )

    @classmethod
    def trained(
        cls, next_batch: Callable, num_classes: int, hidden_size: int, num_steps: int
    ) -> BidirectionalGru:
        """Train with Adam and learning rate decay on the (symbols, labels) that `next_batch` samples from a seeded RNG."""
        rng = np.random.default_rng(0)
        network = cls.untrained(num_classes, hidden_size, rng)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        for step in range(1, num_steps + 1):
            gradients = network.gradients(*next_batch(rng))
            clip_factor = max(
                1.0,
                sum(float(np.sum(grad * grad)) for grad in gradients) ** 0.5
                / GRADIENT_LIMIT,
            )
            step_size = (
                LEARNING_RATE
                * min(1.0, 2 * (1 - step / (num_steps + 1)))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weights, gradient, first_moment, second_moment in zip(
                network, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient / clip_factor - first_moment)
                second_moment += 0.01 * ((gradient / clip_factor) ** 2 - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
        return network

    def _states(
        self, symbols: np.ndarray, caches: tuple = (None, None)
    ) -> list[np.ndarray]:
        directions = zip(self.inputs, self.recurrence, _DIRECTIONS, caches)
        return [
            _run(input_weights, recurrent_weights, symbols[order], cache)
            for input_weights, recurrent_weights, order, cache in directions
        ]

    def _softmax(self, states: list[np.ndarray]) -> np.ndarray:
        forward, backward = (
            weights @ hidden[1:].transpose(0, 2, 1)
            for weights, hidden in zip(self.outputs, states)
        )
        scores = forward + backward[::-1] + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the class probabilities at every position, with shape (step, class, window)."""
        return self._softmax(self._states(symbols))

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> BidirectionalGru:
        """Return the gradient of the mean cross-entropy over non-padding positions, given one label per window."""
        caches, mask = ([], []), symbols != PADDING
        states = self._states(symbols, caches)
        d_logits = self._softmax(states)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= mask[:, None] / mask.sum()
        direction_grads = []
        for direction, order in enumerate(_DIRECTIONS):
            state_grads = d_logits[order].transpose(0, 2, 1) @ self.outputs[direction]
            gru_grads = _backpropagate_through_time(
                self.recurrence[direction],
                symbols[order],
                states[direction],
                caches[direction],
                state_grads,
            )
            direction_grads.append(
                (*gru_grads, (d_logits[order] @ states[direction][1:]).sum(axis=0))
            )
        return BidirectionalGru(
            *map(np.stack, zip(*direction_grads)), d_logits.sum(axis=(0, 2))[:, None]
        )
