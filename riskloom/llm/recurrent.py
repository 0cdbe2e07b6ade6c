"""Forward and backward passes of a bidirectional GRU (Cho et al., 2014) with attention pooling.

Windows are processed in batches. Inputs have shape (steps, batch, features). Hidden states have shape
(steps, directions, units, batch), so that one matrix multiplication covers both directions and each gate is contiguous.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    result = np.tanh(x * 0.5)
    result *= 0.5
    result += 0.5
    return result


def init_weights(n_features: int, units: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. ``input``, ``state`` and ``bias`` stack the update gate, reset gate and candidate."""
    shapes = {
        "input": (2, 3 * units, n_features),
        "state": (2, 3 * units, units),
        "bias": (2, 3 * units, 1),
        "attention": (2, 1, units),
        "output": (2, 1, units),
        "output_bias": (1,),
    }
    return {
        name: np.float32(rng.uniform(-1, 1, shape) / units**0.5)
        for name, shape in shapes.items()
    }


def forward(
    weights: Weights,
    inputs: np.ndarray,
    attention_mask: np.ndarray,
    learning: bool = False,
) -> tuple[np.ndarray, Backward]:
    """Return one logit per window and a backward function, attending only to steps where ``attention_mask`` is true.

    The backward function requires ``learning=True``. It maps logit gradients to weight and input gradients.
    """
    units = weights["state"].shape[-1]
    w_readout = np.concatenate([weights["attention"], weights["output"]], axis=1)
    bidirectional_inputs = _stack_directions(inputs)
    h = np.zeros((2, units, inputs.shape[1]), inputs.dtype)
    readouts, cache = [], []
    for x_t in bidirectional_inputs:
        x_proj = weights["input"] @ x_t.mT + weights["bias"]
        h_proj = weights["state"] @ h
        gates = sigmoid(x_proj[:, :-units] + h_proj[:, :-units])
        candidate = np.tanh(x_proj[:, -units:] + gates[:, units:] * h_proj[:, -units:])
        h_prev, h = h, h + gates[:, :units] * (candidate - h)
        readouts.append(w_readout @ h)
        if learning:
            cache.append((x_t, h_prev, h_proj[:, -units:], gates, candidate, h))

    # Pooling and the output layer are both linear in the hidden states, so project each state before pooling.
    scores, values = _sum_directions(np.stack(readouts)).swapaxes(0, 1)
    scores = np.where(attention_mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = (attention * values).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = attention * d_logits
        d_readouts = _stack_directions(
            np.stack([d_values * (values - pooled), d_values], axis=1)
        )
        grads = {
            name: np.zeros_like(weights[name]) for name in ("input", "state", "bias")
        }
        d_w_readout = np.zeros_like(w_readout)
        d_h = 0
        d_inputs = []
        for d_readout, (x_t, h_prev, h_proj_cand, gates, candidate, h_t) in zip(
            d_readouts[::-1], cache[::-1]
        ):
            d_w_readout += d_readout @ h_t.mT
            d_h = d_h + w_readout.mT @ d_readout
            d_candidate = d_h * gates[:, :units] * (1 - candidate**2)
            d_gates = (
                np.concatenate(
                    [d_h * (candidate - h_prev), d_candidate * h_proj_cand], 1
                )
                * gates
                * (1 - gates)
            )
            d_x_proj = np.concatenate([d_gates, d_candidate], axis=1)
            d_h_proj = np.concatenate([d_gates, d_candidate * gates[:, units:]], axis=1)
            grads["input"] += d_x_proj @ x_t
            grads["state"] += d_h_proj @ h_prev.mT
            grads["bias"] += d_x_proj.sum(axis=2, keepdims=True)
            d_inputs.append(d_x_proj.mT @ weights["input"])
            d_h = d_h * (1 - gates[:, :units]) + weights["state"].mT @ d_h_proj
        grads |= {
            "attention": d_w_readout[:, :1],
            "output": d_w_readout[:, 1:],
            "output_bias": d_logits.sum(),
        }
        return grads, _sum_directions(np.stack(d_inputs[::-1]))

    return pooled + weights["output_bias"], backward


def _stack_directions(sequence: np.ndarray) -> np.ndarray:
    """Stack the sequence and its reverse along a new direction axis."""
    return np.stack([sequence, sequence[::-1]], axis=1)


def _sum_directions(sequence: np.ndarray) -> np.ndarray:
    """Sum over the direction axis after restoring the reversed sequence to its original order."""
    return sequence[:, 0] + sequence[::-1, 1]
