"""A bidirectional GRU (Cho et al., 2014) with attention pooling, in NumPy.

Array axes are time step, direction (where applicable), unit and window. The window (batch) axis
comes last so that every operation works on long contiguous rows.
"""

from typing import NamedTuple

import numpy as np

from tillstar.llm.training import Weights, init_weight_matrix, sigmoid


class ForwardPass(NamedTuple):
    """The ``logits`` for a batch of windows and the activations cached for :func:`backward`."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(rng: np.random.Generator, input_size: int, units: int) -> Weights:
    """Initialise weights, with each direction's rows ordered as update gate, reset gate, candidate."""
    return {
        "input": init_weight_matrix(rng, 6 * units, input_size).reshape(
            2, 3 * units, input_size
        ),
        "recurrent": 0.5
        * init_weight_matrix(rng, 6 * units, units).reshape(2, 3 * units, units),
        "gate_bias": np.zeros((2, 3 * units, 1), np.float32),
        "attention": np.zeros(2 * units, np.float32),
        "output": np.zeros(2 * units, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def forward(w: Weights, inputs: np.ndarray, valid_mask: np.ndarray) -> ForwardPass:
    """Run the bidirectional forward pass, ignoring padding steps where ``valid_mask`` is false."""
    units = w["recurrent"].shape[-1]
    inputs, masks = _stack_bidirectional(inputs), _stack_bidirectional(
        valid_mask[:, None].astype(inputs.dtype)
    )
    state = np.zeros((2, units, inputs.shape[-1]), inputs.dtype)
    steps = []
    outputs = np.empty((len(inputs), *state.shape), inputs.dtype)
    for step, (x, mask) in enumerate(zip(inputs, masks)):
        input_proj = w["input"] @ x + w["gate_bias"]
        hidden_proj = w["recurrent"] @ state
        gates = sigmoid(input_proj[:, :-units] + hidden_proj[:, :-units])
        update = gates[:, :units] * mask
        reset = gates[:, units:]
        recurrent_term = hidden_proj[:, -units:]
        candidate = np.tanh(input_proj[:, -units:] + reset * recurrent_term)
        steps.append((state, update, reset, recurrent_term, candidate))
        outputs[step] = state = state + update * (candidate - state)

    states = np.concatenate([outputs[:, 0], outputs[::-1, 1]], axis=1)
    scores = np.where(valid_mask, w["attention"] @ states, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,suw->uw", attention, states)
    return ForwardPass(
        w["output"] @ pooled + w["output_bias"],
        inputs,
        steps,
        states,
        attention,
        pooled,
    )


def backward(
    w: Weights, cache: ForwardPass, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute weight and input gradients by backpropagation through time."""
    d_pooled = np.outer(w["output"], d_logits)
    d_scores = cache.attention * np.einsum(
        "uw,suw->sw", d_pooled, cache.states - cache.pooled
    )
    d_states = (
        cache.attention[:, None] * d_pooled
        + d_scores[:, None] * w["attention"][:, None]
    )
    d_forward, d_backward = np.split(d_states, 2, axis=1)
    d_outputs = np.stack([d_forward, d_backward[::-1]], axis=1)

    d_state, d_recurrent, d_input_projs = 0, 0, []
    for d_output, (prev_state, update, reset, recurrent_term, candidate) in zip(
        d_outputs[::-1], cache.steps[::-1]
    ):
        d_state = d_state + d_output
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * update * (1 - update)
        d_reset = d_candidate * recurrent_term * reset * (1 - reset)
        d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        d_input_projs.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_recurrent = d_recurrent + d_hidden_proj @ prev_state.mT
        d_state = d_state * (1 - update) + w["recurrent"].mT @ d_hidden_proj
    d_gates = np.stack(d_input_projs[::-1])
    d_inputs = w["input"].mT @ d_gates
    gradients = {
        "input": (d_gates @ cache.inputs.mT).sum(axis=0),
        "recurrent": d_recurrent,
        "gate_bias": d_gates.sum(axis=0).sum(axis=-1, keepdims=True),
        "attention": np.einsum("sw,suw->u", d_scores, cache.states),
        "output": cache.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
