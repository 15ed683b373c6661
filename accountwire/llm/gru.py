"""A bidirectional GRU that classifies every byte of a window.

Windows are batched and both directions share one array, so a time step takes about a dozen NumPy
calls. Arrays are indexed by time, gate (reset, update, candidate), direction, window, unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from accountwire.llm.optimizer import Parameters

# This byte never occurs in UTF-8, so it is safe to use as padding.
PADDING = 0xFF


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation."""

    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteGru:
    """Byte-level GRU weights, with the forward pass and backpropagation through time."""

    def __init__(
        self, n_classes: int, units: int, rng: np.random.Generator, dtype=np.float32
    ):
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(dtype)

        self.parameters: Parameters = {
            # Per-gate byte embeddings; the second 256 rows belong to the backward direction.
            "inputs": init_weights(0.1, 3, 512, units),
            "recurrent": init_weights(units**-0.5, 3, 2, units, units),
            "outputs": init_weights(units**-0.5, 2, n_classes, units),
            "bias": init_weights(0, n_classes, 1),
        }
        # Bias the update gate toward keeping the state, so early gradients span many time steps.
        self.parameters["inputs"][1] += 1.5
        # Padding saturates the update gate, so it leaves the state unchanged and gets no gradient.
        self.parameters["inputs"][1, [PADDING, 256 + PADDING]] = 1000

    @staticmethod
    def _symbols(windows: np.ndarray) -> np.ndarray:
        time_major = windows.T.astype(np.intp)
        return np.stack([time_major, time_major[::-1] + 256], axis=1)

    def _steps(self, symbols: np.ndarray) -> Iterator[_StepCache]:
        inputs = self.parameters["inputs"]
        recurrent = self.parameters["recurrent"]
        state = np.zeros((*symbols.shape[1:], inputs.shape[-1]), inputs.dtype)
        for step_symbols in symbols:
            input_proj = inputs.take(step_symbols, axis=1)
            hidden_proj = state @ recurrent
            # Compute the sigmoid via tanh, which NumPy vectorizes best.
            gates = input_proj[:2]
            gates += hidden_proj[:2]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate = input_proj[2]
            candidate += gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[1]
            state += candidate
            yield _StepCache(gates, hidden_proj[2], candidate, state)

    def _softmax(self, logits: np.ndarray) -> np.ndarray:
        scores = logits[:, 0] + logits[::-1, 1] + self.parameters["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (time, class, window), given one row of bytes per window."""
        outputs = np.ascontiguousarray(self.parameters["outputs"].mT)
        logits = np.empty(
            (windows.shape[1], 2, outputs.shape[-1], len(windows)), outputs.dtype
        )
        for t, step in enumerate(self._steps(self._symbols(windows))):
            logits[t] = (step.state @ outputs).mT
        return self._softmax(logits)

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[float, Parameters]:
        """Return mean cross-entropy over ``loss_mask`` and its gradients. Labels are per window."""
        inputs, recurrent, outputs, _ = self.parameters.values()
        symbols = self._symbols(windows)
        gates, hidden_proj, candidate, state = map(np.array, zip(*self._steps(symbols)))
        prev_state = np.concatenate([np.zeros_like(state[:1]), state[:-1]])
        loss_weights = (loss_mask.T / loss_mask.sum()).astype(inputs.dtype)

        error = self._softmax(outputs @ state.mT)
        target_idx = (slice(None), labels, np.arange(len(labels)))
        loss = -float((loss_weights * np.log(error[target_idx] + 1e-12)).sum())
        error[target_idx] -= 1
        error *= loss_weights[:, None]
        d_logits = np.stack([error, error[::-1]], axis=1)
        d_state_from_logits = d_logits.mT @ outputs

        # Precompute local derivatives for the input and hidden projections; only d_state needs a loop.
        reset, update = gates[:, 0], gates[:, 1]
        d_candidate = (1 - update) * (1 - candidate * candidate)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_update = (prev_state - candidate) * update * (1 - update)
        d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset], axis=1)
        d_state = np.zeros_like(state[0])
        recurrent_transposed = np.ascontiguousarray(recurrent.mT)
        for t in reversed(range(len(state))):
            d_state += d_state_from_logits[t]
            d_hidden_proj[t] *= d_state
            d_candidate[t] *= d_state
            d_state = d_state * update[t] + (
                d_hidden_proj[t] @ recurrent_transposed
            ).sum(axis=0)

        flat_idx = (
            symbols[..., None] * inputs.shape[-1] + np.arange(inputs.shape[-1])
        ).ravel()
        d_input_proj = (d_hidden_proj[:, 0], d_hidden_proj[:, 1], d_candidate)
        d_inputs = [
            np.bincount(flat_idx, grad.ravel(), inputs[0].size) for grad in d_input_proj
        ]
        return loss, {
            "inputs": np.reshape(d_inputs, inputs.shape).astype(inputs.dtype),
            "recurrent": (prev_state.mT[:, None] @ d_hidden_proj).sum(axis=0),
            "outputs": (d_logits @ state).sum(axis=0),
            "bias": error.sum(axis=(0, 2))[:, None],
        }
