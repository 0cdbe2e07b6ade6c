"""The arithmetic that a task does on one batch of examples.

Between the layers a batch is a matrix with one column per example. Each layer returns its output and a function
that takes the gradient of that output back to its input. That function is called once, and may overwrite its argument.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np

from riskloom.functions.losses import CLIP_EPSILON
from riskloom.models.arrays import aligned_empty, row_ranges
from riskloom.models.network.weights import GATES, TOWERS, Weights, head_count

NORMALIZATION_EPSILON = 1e-3

# A training pass keeps this much of its attention matrices for the way back.
KEPT_ATTENTION_BYTES = 64 << 20

Backward = Callable[[np.ndarray], np.ndarray]
Step = tuple[np.ndarray, Backward]
Layer = Callable[[np.ndarray], Step]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Probabilities from log odds of any size."""
    return np.exp(-np.logaddexp(0, -logits))


def weighted_cross_entropy(
    probabilities: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """The loss of each example and label."""
    clipped = np.clip(probabilities.astype(np.float64), CLIP_EPSILON, 1 - CLIP_EPSILON)
    return -weights * np.log(np.where(labels == 1, clipped, 1 - clipped))


def _chain(x: np.ndarray, layers: list[Layer]) -> Step:
    backwards = []
    for layer in layers:
        x, backward = layer(x)
        backwards.append(backward)

    def through_all(gradient: np.ndarray) -> np.ndarray:
        for backward in reversed(backwards):
            gradient = backward(gradient)
        return gradient

    return x, through_all


def _relu(x: np.ndarray) -> None:
    """In place. NumPy compares with a row of zeros several times faster than with the number 0."""
    np.maximum(x, np.zeros(x.shape[-1], x.dtype), out=x)


def _to_float_mask(mask: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Ones and zeros. NumPy converts bytes faster than truth values."""
    return mask.view(np.uint8).astype(dtype)


def _matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right``. A single column times a single row is faster as a plain multiplication."""
    result = aligned_empty((len(left), right.shape[1]), np.result_type(left, right))
    return (np.multiply if len(right) == 1 else np.matmul)(left, right, out=result)


def _attention_row(x: np.ndarray, affinity: np.ndarray, query: int) -> np.ndarray:
    """Row ``query`` of every example's attention matrix, as a column.

    Rows are computed one at a time, and those that were not kept again on the way back. Whole matrices would take
    gigabytes for a batch with a few hundred features.
    """
    shares = np.multiply(
        x,
        affinity[query][:, None],
        out=aligned_empty(x.shape, np.result_type(x, affinity)),
    )
    shares *= x[query]
    shares -= shares.max(axis=0)
    np.exp(shares, out=shares)
    shares *= 1 / shares.sum(axis=0)
    return shares


def _attention_for_training(
    x: np.ndarray, heads: Sequence, kept: Sequence[list]
) -> Iterator[list[np.ndarray]]:
    """For each query in turn, the output of every head. The first attention rows are added to ``kept``."""
    affinities = [queries @ keys.T for queries, keys, _ in heads]
    weighted = aligned_empty(x.shape, x.dtype)
    n_kept = KEPT_ATTENTION_BYTES // (len(heads) * x.nbytes)
    for query in range(len(x)):
        outputs = []
        for rows, affinity, (_, _, values) in zip(kept, affinities, heads):
            shares = _attention_row(x, affinity, query)
            outputs.append(values.T @ np.multiply(shares, x, out=weighted))
            if query < n_kept:
                rows.append(shares)
        yield outputs


def _attention_for_scoring(
    x: np.ndarray, heads: Sequence
) -> Iterator[list[np.ndarray]]:
    """The same outputs in fewer passes, since nothing needs the attention rows themselves.

    The softmax divides the outputs instead of the rows. An example's energies are shifted only if their
    exponentials could leave the range of floats, which depends on that example alone.
    """
    affinities = [queries @ keys.T for queries, keys, _ in heads]
    largest_products = np.abs(x) * np.abs(x).max(axis=0)
    safe_energy = np.log(np.finfo(x.dtype).max) / 4
    to_shift = [
        largest_products * np.abs(each).max(axis=1)[:, None] > safe_energy
        for each in affinities
    ]
    products, shares = aligned_empty((2, *x.shape), x.dtype)
    for query in range(len(x)):
        np.multiply(x, x[query], out=products)
        outputs = []
        for is_large, affinity, (_, _, values) in zip(to_shift, affinities, heads):
            np.multiply(products, affinity[query][:, None], out=shares)
            if is_large[query].any():
                shares -= np.where(is_large[query], shares.max(axis=0), 0)
            inverse_total = 1 / np.exp(shares, out=shares).sum(axis=0)
            shares *= x
            outputs.append(values.T @ shares * inverse_total)
        yield outputs


def _head_gradients(
    x: np.ndarray,
    gradient: np.ndarray,
    kept: Sequence,
    queries: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """The gradient of one head's output, taken back to ``x`` and to its queries, keys and values.

    ``kept`` holds the first rows of its attention matrices, which are overwritten.
    """
    affinity = queries @ keys.T
    of_affinity = np.zeros_like(affinity)
    of_values = np.zeros_like(values)
    of_x, of_energy = aligned_empty((2, *x.shape), x.dtype)
    of_x.fill(0)
    for query in range(len(x)):
        shares = (
            kept[query] if query < len(kept) else _attention_row(x, affinity, query)
        )
        of_values += np.multiply(shares, x, out=of_energy) @ gradient[query].T
        np.matmul(values, gradient[query], out=of_energy)
        of_energy *= shares
        of_x += of_energy
        of_energy *= x
        of_energy -= np.multiply(shares, of_energy.sum(axis=0), out=shares)
        of_x[query] += affinity[query] @ np.multiply(of_energy, x, out=shares)
        of_energy *= x[query]
        of_affinity[query] = np.vecdot(of_energy, x)
        of_energy *= affinity[query][:, None]
        of_x += of_energy
    return of_x, of_affinity @ keys, of_affinity.T @ queries, of_values


class BatchPass:
    """One pass over one batch.

    With ``rng`` it is a training pass: dropout is on, normalisation uses the batch's own ``moments``, and
    going backward fills ``gradients``. Without, a row's output depends on that row alone.
    """

    def __init__(
        self,
        weights: Weights,
        rng: np.random.Generator | None = None,
        attention_dropout: float = 0.0,
        tower_dropout: float = 0.0,
    ):
        self.weights, self.rng = weights, rng
        self.attention_dropout = attention_dropout
        self.tower_dropout = tower_dropout
        self.gradients: Weights = {}
        self.moments: Weights = {}

    def logits(self, inputs: np.ndarray) -> Step:
        """A row with one logit per label, for each row of ``f``, ``f_nan`` and ``f_qcut`` end to end.

        The gated inputs feed both towers three times over: as they are, through attention, and through deep layers.
        """
        wide, wide_back = self._wide(inputs)
        deep_layers = [
            *self._hidden("deep1"),
            *self._hidden("deep2"),
            partial(self._dense, "deep3"),
        ]
        deep, deep_back = _chain(wide, deep_layers)
        cross_layers = [
            self._attend,
            partial(self._dropout, self.attention_dropout),
            partial(self._dense, "proj"),
        ]
        crossed, crossed_back = _chain(wide, cross_layers)
        shared = np.vstack([wide, crossed, deep])
        outputs, tower_backs = zip(
            *(_chain(shared, self._tower(name)) for name in TOWERS)
        )

        def backward(gradient: np.ndarray) -> np.ndarray:
            of_shared = sum(
                back(gradient.T[[label]]) for label, back in enumerate(tower_backs)
            )
            of_wide, of_crossed, of_deep = np.split(
                of_shared, [len(wide), 2 * len(wide)]
            )
            return wide_back(of_wide + crossed_back(of_crossed) + deep_back(of_deep)).T

        return np.vstack(outputs).T, backward

    def attention_sums(self, inputs: np.ndarray) -> np.ndarray:
        """The attention matrices summed over the batch: heads by querying input by attended input."""
        wide, _ = self._wide(inputs)
        affinities = [queries @ keys.T for queries, keys, _ in self._heads()]
        rows = range(len(wide))
        return np.array(
            [
                [_attention_row(wide, each, row).sum(axis=1) for row in rows]
                for each in affinities
            ]
        )

    def _wide(self, inputs: np.ndarray) -> Step:
        """Inputs may be of any size until they are normalised, so this first step always runs in double precision."""
        layers = [self._gates, partial(self._normalize, "wide")]
        wide, backward = _chain(np.ascontiguousarray(inputs.T, np.float64), layers)
        rounded = aligned_empty(wide.shape, inputs.dtype)
        rounded[:] = wide
        return rounded, backward

    def _hidden(self, name: str) -> list[Layer]:
        return [partial(self._dense, name), partial(self._normalize, name)]

    def _tower(self, name: str) -> list[Layer]:
        drop = partial(self._dropout, self.tower_dropout)
        output = partial(self._dense, f"{name}c", relu=False)
        return [
            drop,
            *self._hidden(f"{name}a"),
            drop,
            *self._hidden(f"{name}b"),
            drop,
            output,
        ]

    def _gates(self, x: np.ndarray) -> Step:
        """Scale every input. The scaled missing flag is added to both other views, as a learned fill value."""
        gates = np.concatenate([self.weights[name] for name in GATES])[:, None]
        value, fill, binned = np.split(x * gates, 3)

        def backward(gradient: np.ndarray) -> np.ndarray:
            of_value, of_binned = np.split(gradient, 2)
            of_gated = np.vstack([of_value, of_value + of_binned, of_binned])
            self.gradients |= zip(GATES, np.split(np.vecdot(of_gated, x), 3))
            return of_gated * gates

        return np.vstack([value + fill, fill + binned]), backward

    def _dense(self, name: str, x: np.ndarray, relu: bool = True) -> Step:
        kernel = self.weights[f"{name}_w"]
        y = _matmul(kernel.T, x)
        for rows in row_ranges(y):
            y[rows] += self.weights[f"{name}_b"][rows, None]
            if relu:
                _relu(y[rows])

        def backward(gradient: np.ndarray) -> np.ndarray:
            of_bias = np.empty(len(y), gradient.dtype)
            for rows in row_ranges(y):
                if relu:
                    gradient[rows] *= _to_float_mask(y[rows] > 0, gradient.dtype)
                of_bias[rows] = gradient[rows].sum(axis=1)
            self.gradients |= {f"{name}_w": x @ gradient.T, f"{name}_b": of_bias}
            return _matmul(kernel, gradient)

        return y, backward

    def _normalize(self, name: str, x: np.ndarray) -> Step:
        """Batch normalisation. ``x`` is left as it is, and centred again on the way back."""
        scale, shift, mean, variance = self.weights[f"{name}_bn"]
        examples = x.shape[1]
        y = aligned_empty(x.shape, x.dtype)
        if self.rng:
            mean, variance = self.moments[f"{name}_bn"] = np.empty((2, len(x)), x.dtype)
        inverse = np.empty_like(variance)
        for rows in row_ranges(x):
            if self.rng:
                mean[rows] = x[rows].mean(axis=1)
            block = np.subtract(x[rows], mean[rows, None], out=y[rows])
            if self.rng:
                variance[rows] = np.vecdot(block, block) / examples
            inverse[rows] = 1 / np.sqrt(variance[rows] + NORMALIZATION_EPSILON)
            block *= scale[rows, None] * inverse[rows, None]
            block += shift[rows, None]

        def backward(gradient: np.ndarray) -> np.ndarray:
            of_scale, of_shift, _, _ = self.gradients[f"{name}_bn"] = np.zeros(
                (4, len(x)), x.dtype
            )
            of_x = gradient if gradient.dtype == x.dtype else np.empty_like(x)
            for rows in row_ranges(x):
                block = x[rows] - mean[rows, None]
                of_scale[rows] = np.vecdot(gradient[rows], block) * inverse[rows]
                of_shift[rows] = sums = gradient[rows].sum(axis=1)
                block *= -of_scale[rows, None] * inverse[rows, None] / examples
                block += gradient[rows]
                block -= sums[:, None] / examples
                np.multiply(
                    block, scale[rows, None] * inverse[rows, None], out=of_x[rows]
                )
            return of_x

        return y, backward

    def _dropout(self, rate: float, x: np.ndarray) -> Step:
        if not self.rng or not rate:
            return x, lambda gradient: gradient
        # Each 64-bit draw decides four values.
        decisions = np.empty((-(-x.size // 4), 4), bool)
        for rows in row_ranges(decisions):
            draws = self.rng.bit_generator.random_raw(len(decisions[rows])).view(
                np.uint16
            )
            np.greater_equal(
                draws.reshape(-1, 4), round(rate * 2**16), out=decisions[rows]
            )
        is_kept = decisions.ravel()[: x.size].reshape(x.shape)

        def thin_out(values: np.ndarray, thinned: np.ndarray) -> np.ndarray:
            for rows in row_ranges(values):
                block = np.multiply(
                    values[rows],
                    _to_float_mask(is_kept[rows], values.dtype),
                    out=thinned[rows],
                )
                block *= 1 / (1 - rate)
            return thinned

        return thin_out(x, aligned_empty(x.shape, x.dtype)), lambda gradient: thin_out(
            gradient, gradient
        )

    def _heads(self) -> list[list[np.ndarray]]:
        """Per head, the queries, keys and values of the unscaled embeddings."""
        embed = self.weights["embed"]
        heads = range(1, head_count(self.weights) + 1)
        return [
            [embed @ self.weights[f"{role}{head}"] for role in "qkv"] for head in heads
        ]

    def _attend(self, x: np.ndarray) -> Step:
        """Multi-head self-attention between the inputs, with a residual (Song et al., 2019).

        An input's embedding is its value times a learned vector. The projections of those vectors are the
        same for all examples, so they are computed once, and examples only contribute the scalar factors.
        """
        embed = self.weights["embed"]
        heads = self._heads()
        x = x.astype(np.result_type(x, embed), copy=False)
        residual = embed @ self.weights["res"]
        y = aligned_empty((*residual.shape, x.shape[1]), x.dtype)
        kept = [[] for _ in heads]
        parts = np.split(y, len(heads), axis=1)
        attended = (
            _attention_for_training(x, heads, kept)
            if self.rng
            else _attention_for_scoring(x, heads)
        )
        for query, outputs in enumerate(attended):
            np.multiply(residual[query][:, None], x[query], out=y[query])
            for part, output in zip(parts, outputs):
                part[query] += output
            _relu(y[query])

        def backward(gradient: np.ndarray) -> np.ndarray:
            gradient = gradient.reshape(y.shape)
            of_x, of_projected = np.empty_like(x), {
                "res": np.empty(residual.shape, x.dtype)
            }
            for rows in row_ranges(y):
                gradient[rows] *= _to_float_mask(y[rows] > 0, gradient.dtype)
                of_x[rows] = (residual[rows, None] @ gradient[rows])[:, 0]
                of_projected["res"][rows] = np.vecdot(gradient[rows], x[rows, None])
            for head, part in enumerate(
                np.split(gradient, len(heads), axis=1), start=1
            ):
                of_inputs, *of_roles = _head_gradients(
                    x, part, kept[head - 1], *heads[head - 1]
                )
                kept[head - 1].clear()
                of_x += of_inputs
                of_projected |= {
                    f"{role}{head}": each for role, each in zip("qkv", of_roles)
                }
            self.gradients |= {
                name: embed.T @ each for name, each in of_projected.items()
            }
            self.gradients["embed"] = sum(
                each @ self.weights[name].T for name, each in of_projected.items()
            )
            return of_x

        return y.reshape(-1, x.shape[1]), backward
