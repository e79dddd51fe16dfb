"""NumPy forward and backward passes for a small bidirectional GRU with attention pooling.

Arrays have shape (step, direction, unit, window). Keeping the window (batch) axis last makes each time step
a few operations on long contiguous rows, with both directions computed together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from doorpulse.llm.batches import sigmoid

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Forward pass results: one logit per window, plus the activations needed for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    outputs: np.ndarray
    attention: np.ndarray
    values: np.ndarray


def init_weights(input_size: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights. The two ``heads`` rows produce each step's attention score and logit contribution."""
    shapes = {
        "input": (2, 3 * units, input_size),
        "recurrent": (2, 3 * units, units),
        "heads": (2, 2 * units),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * units, 1)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, windows: np.ndarray, attention_mask: np.ndarray
) -> ForwardCache:
    """Run the forward pass on windows of shape (step, window, input). Each window needs at least one unmasked step."""
    seq_len, batch_size, _ = windows.shape
    units = weights["recurrent"].shape[-1]
    inputs = np.stack([windows, windows[::-1]], axis=1)
    states = np.zeros((seq_len + 1, 2, units, batch_size), windows.dtype)
    steps = []
    for step in range(seq_len):
        input_proj = weights["input"] @ inputs[step].mT
        hidden_proj = weights["recurrent"] @ states[step]
        input_proj += weights["gate_bias"]
        gates = sigmoid(input_proj[:, units:] + hidden_proj[:, units:])
        reset, update = gates[:, :units], gates[:, units:]
        candidate = np.tanh(input_proj[:, :units] + reset * hidden_proj[:, :units])
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        steps.append((gates, candidate, hidden_proj[:, :units]))
    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    scores, values = (weights["heads"] @ outputs).swapaxes(0, 1)
    scores = np.where(attention_mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return ForwardCache(
        (attention * values).sum(axis=0) + weights["bias"],
        inputs,
        states,
        steps,
        outputs,
        attention,
        values,
    )


def backward(
    weights: Weights, cache: ForwardCache, grad_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``grad_logits`` and return the gradients with respect to the weights and the input windows."""
    units = weights["recurrent"].shape[-1]
    grad_values = grad_logits * cache.attention
    grad_heads = np.stack(
        [grad_values * (cache.values - cache.logits + weights["bias"]), grad_values],
        axis=1,
    )
    grad_outputs = weights["heads"].T @ grad_heads
    grad_outputs = np.stack(
        [grad_outputs[:, :units], grad_outputs[::-1, units:]], axis=1
    )

    grad_input_proj, grad_hidden_proj = np.empty(
        (2, len(cache.steps), 2, 3 * units, len(grad_logits)), cache.states.dtype
    )
    grad_state = np.zeros_like(cache.states[0])
    for step, (gates, candidate, hidden_proj) in reversed(list(enumerate(cache.steps))):
        reset, update = gates[:, :units], gates[:, units:]
        grad_state = grad_state + grad_outputs[step]
        grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
        grad_gates = np.concatenate(
            [
                grad_candidate * hidden_proj,
                grad_state * (cache.states[step] - candidate),
            ],
            axis=1,
        )
        grad_gates *= gates * (1 - gates)
        grad_input_proj[step] = np.concatenate([grad_candidate, grad_gates], axis=1)
        grad_hidden_proj[step] = np.concatenate(
            [grad_candidate * reset, grad_gates], axis=1
        )
        grad_state = (
            grad_state * update + weights["recurrent"].mT @ grad_hidden_proj[step]
        )

    gradients = {
        "input": (grad_input_proj @ cache.inputs).sum(axis=0),
        "recurrent": (grad_hidden_proj @ cache.states[:-1].mT).sum(axis=0),
        "heads": (grad_heads @ cache.outputs.mT).sum(axis=0),
        "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
        "bias": grad_logits.sum(keepdims=True),
    }
    grad_inputs = grad_input_proj.mT @ weights["input"]
    return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights):
        self.weights, self.steps = weights, 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            self.weights[name] -= (
                learning_rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-7)
            )
