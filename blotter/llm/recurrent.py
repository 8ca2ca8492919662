"""Forward and backward passes for a bidirectional GRU with attention pooling.

See Cho et al., "Learning phrase representations using RNN encoder-decoder", 2014, and Yang et al.,
"Hierarchical attention networks", 2016. Arrays have shape (step, direction, unit, sequence), so one
matrix multiplication processes both directions of a whole batch.
"""

from __future__ import annotations

import numpy as np

from blotter.llm.training import Weights, random_weights, sigmoid


def init_weights(rng: np.random.Generator, inputs: int, hidden_size: int) -> Weights:
    """Initialise weights for `hidden_size` units per direction, so that every sequence starts with a logit of 0."""
    return {
        "input": random_weights(rng, inputs**-0.5, 2, 3 * hidden_size, inputs),
        "state": random_weights(
            rng, 0.5 * hidden_size**-0.5, 2, 3 * hidden_size, hidden_size
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": random_weights(rng, 0.1, 2 * hidden_size),
        "output": np.zeros(2 * hidden_size, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass over `inputs` (step, feature, sequence) that computes `logits`, one per sequence.

    Attention covers only the steps where `mask` is true; every sequence must have at least one such step.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        seq_len, _, batch_size = inputs.shape
        hidden_size = weights["state"].shape[-1]

        self._states = np.zeros((seq_len + 1, 2, hidden_size, batch_size), inputs.dtype)
        self._gates = []
        for step, state in enumerate(self._states[:-1]):
            input_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
            state_proj = weights["state"] @ state
            gates = sigmoid(input_proj[:, hidden_size:] + state_proj[:, hidden_size:])
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, :hidden_size] + reset * state_proj[:, :hidden_size]
            )
            self._states[step + 1] = candidate + update * (state - candidate)
            self._gates.append((reset, update, candidate, state_proj[:, :hidden_size]))

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        attention_scores = np.where(mask, weights["attention"] @ self._outputs, -np.inf)
        exp_scores = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention = exp_scores / exp_scores.sum(axis=0)
        # The output layer is linear, so it can be applied first, leaving far fewer values to pool.
        self._votes = weights["output"] @ self._outputs
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def backward(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `grad_logits` and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        hidden_size = self._states.shape[2]
        grad_step_logits = self._attention * grad_logits
        grad_attention_scores = grad_step_logits * (self._votes - self._pooled)
        grad_outputs = grad_step_logits[:, None] * weights["output"][:, None]
        grad_outputs += grad_attention_scores[:, None] * weights["attention"][:, None]
        grad_states = np.stack(
            [grad_outputs[:, :hidden_size], grad_outputs[::-1, hidden_size:]], axis=1
        )

        grad_input_proj = []
        grad_state_proj = []
        grad_recurrent = 0
        for step in reversed(range(len(self._gates))):
            reset, update, candidate, state_proj = self._gates[step]
            grad_state = grad_states[step] + grad_recurrent
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_reset = grad_candidate * state_proj * reset * (1 - reset)
            grad_update = (
                grad_state * (self._states[step] - candidate) * update * (1 - update)
            )
            grad_input_proj.append(
                np.concatenate([grad_candidate, grad_reset, grad_update], axis=1)
            )
            grad_state_proj.append(
                np.concatenate(
                    [grad_candidate * reset, grad_reset, grad_update], axis=1
                )
            )
            grad_recurrent = (
                grad_state * update
                + weights["state"].swapaxes(1, 2) @ grad_state_proj[-1]
            )
        grad_input_proj = np.array(grad_input_proj[::-1])
        grad_state_proj = np.array(grad_state_proj[::-1])

        gradients = {
            "input": (grad_input_proj @ self._inputs.swapaxes(2, 3)).sum(axis=0),
            "state": (grad_state_proj @ self._states[:-1].swapaxes(2, 3)).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[:, :, None],
            "attention": np.einsum("sun,sn->u", self._outputs, grad_attention_scores),
            "output": np.einsum("sun,sn->u", self._outputs, grad_step_logits),
            "output_bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = weights["input"].swapaxes(1, 2) @ grad_input_proj
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]
