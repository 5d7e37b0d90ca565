"""A GRU language model (Cho et al., 2014) over a small symbol vocabulary, with a class-factored softmax.

Texts are batched into parallel sequences called *lanes* and processed one window of time steps at a time. A lane's
hidden state carries over between windows and is reset at the end of each text. The lane (batch) axis comes last.
"""

import heapq
import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wickline.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    segment_sums,
)

END_SYMBOL = 0

# Within these bounds, training uses the most lanes that still give `UPDATES_PER_BLOCK` updates per block of text.
MIN_LANES, MAX_LANES = 4, 256
UPDATES_PER_BLOCK = 128


class Weights(NamedTuple):
    """Views into a flat parameter vector. The last column of each output matrix is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray


class StepCache(NamedTuple):
    """Activations from one forward step, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates the parameter vector in place."""

    def __init__(self, params: np.ndarray, rate: float):
        self.vector = params
        self._rate, self._steps = rate, 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def update(self, gradient: np.ndarray) -> None:
        """Apply one optimization step."""
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self.vector -= step_size * self._mean / (np.sqrt(self._square) + 1e-5)


@dataclass(frozen=True)
class Gru:
    """GRU dimensions. The output layer predicts one of `classes` classes, then one of its `members` symbols."""

    hidden: int = 16
    classes: int = 16
    members: int = 24
    window: int = 32

    @property
    def symbols(self) -> int:
        """The vocabulary size."""
        return self.classes * self.members

    def weights(self, params: np.ndarray) -> Weights:
        """Return the weight matrices as views into a flat parameter vector."""
        parts = np.split(
            params, np.cumsum([math.prod(shape) for shape in self._shapes()])[:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes()))
        )

    def initial_vector(self, frequencies: np.ndarray) -> np.ndarray:
        """Return initial parameters that predict unigram frequencies, with update gates spanning many timescales."""
        params = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        weights = self.weights(params)
        rng = np.random.default_rng(0)
        for matrix in (weights.embedding, weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, self.hidden**-0.5, matrix.shape)
        weights.gate_bias[: self.hidden, 0] = np.linspace(-2, 3, self.hidden)
        freq_by_class = np.maximum(frequencies, 1e-9).reshape(
            self.classes, self.members
        )
        weights.to_class[:, -1] = np.log(
            freq_by_class.sum(axis=1) / freq_by_class.sum()
        )
        weights.to_member[:, :, -1] = np.log(
            freq_by_class / freq_by_class.sum(axis=1, keepdims=True)
        )
        return params

    def train(self, optimizer: Adam, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated texts with truncated BPTT, carrying hidden state across windows."""
        num_lanes = min(
            max(len(symbols) // (self.window * UPDATES_PER_BLOCK), MIN_LANES), MAX_LANES
        )
        stream = np.resize(symbols, num_lanes * math.ceil(len(symbols) / num_lanes))
        state = np.zeros((self.hidden, num_lanes), optimizer.vector.dtype)
        for inputs, targets in self._windows(stream, num_lanes):
            gradient, state = self.gradient(optimizer.vector, inputs, targets, state)
            optimizer.update(gradient)

    def log_likelihoods(
        self, params: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each text's natural log-likelihood. Texts end with `END_SYMBOL` and are never split across lanes."""
        lengths = np.diff(offsets)
        num_lanes = min(max(len(symbols) // lengths.max(), 1), MAX_LANES)
        starts, num_steps = _pack_into_lanes(lengths, num_lanes)
        positions = starts[segment_ids(offsets)] + segment_positions(offsets)
        stream = np.full(num_lanes * num_steps, END_SYMBOL, symbols.dtype)
        stream[positions] = symbols
        weights = self.weights(params)
        state = np.zeros((self.hidden, num_lanes), params.dtype)
        log_probs = []
        for inputs, targets in self._windows(stream, num_lanes):
            _, _, states = self._run(weights, inputs, state)
            state = states[:-1, -1]
            log_probs.append(
                self._predict(weights, states, targets)[0].reshape(targets.shape)
            )
        return segment_sums(
            np.concatenate(log_probs).T.ravel()[positions], offsets, np.float64
        )

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over one window, and the final hidden state."""
        dim = self.hidden
        flat_grads = np.zeros_like(params)
        weights = self.weights(params)
        grads = self.weights(flat_grads)
        embedded, caches, states = self._run(weights, inputs, state)
        d_outputs = self._predict(weights, states, targets, grads)[1].reshape(
            dim, *inputs.shape
        )
        d_input_proj = np.empty((len(caches), 3 * dim, inputs.shape[1]), params.dtype)
        state_mask = (inputs != END_SYMBOL).astype(params.dtype)
        d_state = np.zeros_like(state)
        for t in reversed(range(len(caches))):
            (prev_state, gates, state_proj, candidate), d_preact = (
                caches[t],
                d_input_proj[t],
            )
            d_state += d_outputs[:, t]
            d_carry = d_state * gates[:dim]
            np.multiply(
                d_state - d_carry, 1 - candidate * candidate, out=d_preact[2 * dim :]
            )
            np.multiply(d_state, prev_state - candidate, out=d_preact[:dim])
            np.multiply(d_preact[2 * dim :], state_proj, out=d_preact[dim : 2 * dim])
            d_preact[: 2 * dim] *= gates - gates * gates
            d_state_proj = d_preact.copy()
            d_state_proj[2 * dim :] *= gates[dim:]
            grads.from_state[:] += d_state_proj @ prev_state.T
            d_state = (d_carry + weights.from_state.T @ d_state_proj) * state_mask[t]
        grads.gate_bias[:] = d_input_proj.sum(axis=0).sum(axis=1, keepdims=True)
        grads.from_input[:] = (d_input_proj @ embedded).sum(axis=0)
        d_embedded = (weights.from_input.T @ d_input_proj).transpose(1, 0, 2)
        input_ids = inputs.ravel().astype(np.int64)
        for unit in range(dim):
            grads.embedding[:, unit] = np.bincount(
                input_ids, d_embedded[unit].ravel(), self.symbols
            )
        return flat_grads / inputs.size, states[:-1, -1]

    def _shapes(self) -> list[tuple[int, ...]]:
        dim, gate_dim = self.hidden, 3 * self.hidden
        recurrent_shapes = [
            (self.symbols, dim),
            (gate_dim, dim),
            (gate_dim, dim),
            (gate_dim, 1),
        ]
        return [
            *recurrent_shapes,
            (self.classes, dim + 1),
            (self.classes, self.members, dim + 1),
        ]

    def _windows(
        self, stream: np.ndarray, num_lanes: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        inputs, targets = (
            symbols.reshape(num_lanes, -1).T.copy()
            for symbols in (np.roll(stream, 1), stream)
        )
        split_points = range(self.window, len(inputs), self.window)
        return list(
            zip(np.split(inputs, split_points), np.split(targets, split_points))
        )

    def _run(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[StepCache], np.ndarray]:
        """Run the forward pass. Return embeddings, step caches, and hidden states with a final bias row of ones."""
        dim, caches = self.hidden, []
        embedded = weights.embedding.take(inputs, axis=0)
        input_proj = weights.from_input @ embedded.transpose(0, 2, 1)
        input_proj += weights.gate_bias
        states = np.ones((dim + 1, *inputs.shape), state.dtype)
        for t, state_mask in enumerate((inputs != END_SYMBOL).astype(state.dtype)):
            prev_state = state * state_mask
            state_proj = weights.from_state @ prev_state
            gates = _sigmoid(input_proj[t, : 2 * dim] + state_proj[: 2 * dim])
            candidate = np.tanh(
                input_proj[t, 2 * dim :] + gates[dim:] * state_proj[2 * dim :]
            )
            states[:-1, t] = state = candidate + gates[:dim] * (prev_state - candidate)
            caches.append(
                StepCache(prev_state, gates, state_proj[2 * dim :], candidate)
            )
        return embedded, caches, states

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given `grads`, also fill its output layers and return state gradients."""
        class_ids, member_ids = np.divmod(targets.ravel(), self.members)
        order = np.argsort(class_ids, kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        states = states.reshape(len(states), -1).take(order, axis=1)
        spans = [
            slice(*span)
            for span in pairwise(
                sizes_to_offsets(np.bincount(class_ids, minlength=self.classes))
            )
        ]
        class_logits = weights.to_class @ states
        member_logits = np.empty((self.members, len(order)), states.dtype)
        for matrix, span in zip(weights.to_member, spans):
            np.matmul(matrix, states[:, span], out=member_logits[:, span])
        training = grads is not None
        log_probs = _softmax(class_logits, class_ids[order], training) + _softmax(
            member_logits, member_ids[order], training
        )
        if not training:
            return log_probs[inverse_order], None
        grads.to_class[:] = class_logits @ states.T
        d_states = weights.to_class[:, :-1].T @ class_logits
        for class_id, span in enumerate(spans):
            grads.to_member[class_id] = member_logits[:, span] @ states[:, span].T
            d_states[:, span] += (
                weights.to_member[class_id, :, :-1].T @ member_logits[:, span]
            )
        return log_probs[inverse_order], d_states.take(inverse_order, axis=1)


def _softmax(logits: np.ndarray, targets: np.ndarray, training: bool) -> np.ndarray:
    """Return each column's target log probability. Overwrites `logits`, leaving the loss gradient if `training`."""
    target_indices = targets.astype(np.int64) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(target_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if training:
        logits *= 1 / sum_exp
        logits.ravel()[target_indices] -= 1
    return target_logits - np.log(sum_exp)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def _pack_into_lanes(lengths: np.ndarray, num_lanes: int) -> tuple[np.ndarray, int]:
    """Assign texts, longest first, to the least-loaded lane. Return their flat start offsets and the lane length."""
    load_heap = [(0, lane) for lane in range(num_lanes)]
    start_steps, lane_ids = np.zeros((2, len(lengths)), np.int64)
    for text_index in np.argsort(-lengths).tolist():
        start_steps[text_index], lane_ids[text_index] = load, least_loaded = load_heap[
            0
        ]
        heapq.heapreplace(load_heap, (load + int(lengths[text_index]), least_loaded))
    num_steps = max(load_heap)[0]
    return lane_ids * num_steps + start_steps, num_steps
