"""Network weights: tensor shapes, initialisation, validation and table storage."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import require_columns
from riskloom.sources.tables import inline_table, write_table

Weights = dict[str, np.ndarray]

WEIGHTS_SCHEMA = "tensor string, shape array<int>, vals array<float>"
GATES = ("gate_f", "gate_nan", "gate_qcut")
TOWERS = ("t1", "t2")
OUTPUT_SCALE = 0.1

# Weights are collected and broadcast, so their size is capped. It depends only on the feature count.
MAX_PARAMETERS = 64_000_000


class WeightsError(ValueError):
    """Raised when a set of tensors does not form a complete, valid network."""


@dataclass(frozen=True)
class Architecture:
    """Dimensions of the deep layers, the self-attention block and each label's tower."""

    deep: tuple[int, int, int] = (64, 32, 16)
    embedding: int = 16
    heads: int = 2
    head_width: int = 16
    tower: tuple[int, int] = (512, 256)

    def shapes(self, n_features: int) -> dict[str, tuple[int, ...]]:
        """Return each tensor's shape. A ``_bn`` tensor stacks the batch norm scale, shift, mean and variance."""
        wide_dim = 2 * n_features
        attn_dim = self.heads * self.head_width
        shapes = {name: (n_features,) for name in GATES}
        shapes |= {
            "wide_bn": (4, wide_dim),
            "embed": (wide_dim, self.embedding),
            "res": (self.embedding, attn_dim),
        }
        for head in range(1, self.heads + 1):
            shapes |= {
                f"{projection}{head}": (self.embedding, self.head_width)
                for projection in "qkv"
            }
        stacks = {
            ("deep1", "deep2", "deep3"): (wide_dim, *self.deep),
            ("proj",): (wide_dim * attn_dim, wide_dim),
        }
        for tower in TOWERS:
            stacks[f"{tower}a", f"{tower}b", f"{tower}c"] = (
                2 * wide_dim + self.deep[-1],
                *self.tower,
                1,
            )
        for names, widths in stacks.items():
            for name, fan_in, fan_out in zip(names, widths, widths[1:]):
                shapes |= {f"{name}_w": (fan_in, fan_out), f"{name}_b": (fan_out,)}
                if name != names[-1]:
                    shapes[f"{name}_bn"] = (4, fan_out)
        if sum(map(math.prod, shapes.values())) > MAX_PARAMETERS:
            raise WeightsError(
                f"a network on {n_features} features has more than {MAX_PARAMETERS:,} values"
            )
        return shapes


def feature_count(weights: Weights) -> int:
    """Return the number of features, which is the length of each of the network's three input arrays."""
    return len(weights["gate_f"])


def head_count(weights: Weights) -> int:
    """Return the number of attention heads."""
    return weights["res"].shape[1] // weights["q1"].shape[1]


def init_weights(
    architecture: Architecture,
    n_features: int,
    seed: int,
    odds: Sequence[float] = (1, 1),
) -> Weights:
    """Initialise weights: Glorot-uniform layers, truncated-normal attention, and U(-0.05, 0.05) gates and embedding.

    Output weights are scaled down and output biases are set to the log of each label's ``odds``. Parallel training
    takes few steps on a small table, and would otherwise spend them all learning the base rate and suppressing
    dropout noise.
    """
    rng = np.random.default_rng(seed)

    def init_tensor(name: str, shape: tuple[int, ...]) -> np.ndarray:
        if name.endswith("_bn"):
            return np.outer([1, 0, 0, 1], np.ones(shape[1]))
        if name.endswith("_b"):
            return np.zeros(shape)
        if name.endswith("_w"):
            return rng.uniform(-1, 1, shape) * math.sqrt(6 / sum(shape))
        if name.startswith(("gate", "embed")):
            return rng.uniform(-0.05, 0.05, shape)
        values = rng.standard_normal(shape)
        while (out_of_bounds := np.abs(values) > 2).any():
            values[out_of_bounds] = rng.standard_normal(out_of_bounds.sum())
        return values

    weights = {
        name: init_tensor(name, shape)
        for name, shape in architecture.shapes(n_features).items()
    }
    for tower, label_odds in zip(TOWERS, odds):
        weights[f"{tower}c_w"] *= OUTPUT_SCALE
        weights[f"{tower}c_b"] += math.log(label_odds)
    return {name: tensor.astype(np.float32) for name, tensor in weights.items()}


def load_weights(weights_df: DataFrame) -> Weights:
    """Load weights from a table of ``tensor``, ``shape`` and ``vals``. Fails on a missing or malformed tensor."""
    require_columns(weights_df, ["tensor", "shape", "vals"])
    if (
        weights_df.agg(F.sum(F.array_size("vals"))).collect()[0][0] or 0
    ) > MAX_PARAMETERS:
        raise WeightsError(f"the table has more than {MAX_PARAMETERS:,} values")
    weights = {}
    for name, shape, values in zip(
        *weights_df.select("tensor", "shape", "vals").dropna().toArrow().columns
    ):
        name = name.as_py()
        shape = shape.as_py()
        values = values.values.to_numpy(zero_copy_only=False)
        if (
            name in weights
            or len(values) != math.prod(shape)
            or not np.isfinite(values).all()
        ):
            raise WeightsError(
                f"tensor {name} is repeated, does not fill its shape, or is not finite"
            )
        weights[name] = values.astype(np.float32).reshape(shape)
    return _validate_weights(weights)


def _validate_weights(weights: Weights) -> Weights:
    """Infer the architecture from a few tensors and validate all tensor shapes against it."""

    def get_width(name: str) -> int:
        if name not in weights or not weights[name].shape or not weights[name].size:
            raise WeightsError(f"tensor {name} is absent")
        return weights[name].shape[-1]

    architecture = Architecture(
        deep=(get_width("deep1_b"), get_width("deep2_b"), get_width("deep3_b")),
        embedding=get_width("embed"),
        heads=get_width("res") // get_width("q1"),
        head_width=get_width("q1"),
        tower=(get_width("t1a_b"), get_width("t1b_b")),
    )
    expected_shapes = architecture.shapes(get_width("gate_f"))
    for name, shape in expected_shapes.items():
        if name not in weights:
            raise WeightsError(f"tensor {name} is absent")
        if weights[name].shape != shape:
            raise WeightsError(
                f"tensor {name} has shape {weights[name].shape}, not {shape}"
            )
    return {name: weights[name] for name in expected_shapes}


def save_weights(spark: SparkSession, weights: Weights, path: str) -> DataFrame:
    """Write one row per tensor, flattened in row-major order, and return the stored table."""
    rows = [(name, tensor.shape, tensor.ravel()) for name, tensor in weights.items()]
    return write_table(inline_table(spark, rows, WEIGHTS_SCHEMA).coalesce(1), path)
