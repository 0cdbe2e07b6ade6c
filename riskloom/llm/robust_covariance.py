"""Minimum covariance determinant (MCD) estimation (Rousseeuw and Van Driessen, 1999) for many groups at once.

A group's estimate is the mean and covariance of the most tightly clustered half of its rows. It is computed with
concentration steps (C-steps) starting from the median. Each step is one aggregation over all rows: moments are
summed per distance bucket (shell), and the innermost shells covering half the group give the next estimate.
No task ever loads an entire group into memory.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import array_literal
from riskloom.llm.batches import Batches, Columns, map_batches, lengths_to_offsets
from riskloom.llm.lookups import Lookup
from riskloom.models.arrays import to_list_array

MODEL_SCHEMA = "scope string, center array<double>, whitening array<double>, log_det double, gain double"

MAX_ITERATIONS = 8

# Stop iterating once no group's covariance log-determinant decreases by more than this.
TOLERANCE = 0.02

SHELLS_PER_DOUBLING = 8
MIN_SHELL_DISTANCE = 2.0**-10

# The final estimate uses all rows within this quantile of the distances expected for normally distributed data.
REWEIGHTING_QUANTILE = 0.975


def fit_robust_covariance(
    points: DataFrame, resolutions: Sequence[float], min_rows: int
) -> Lookup:
    """Fit a ``center`` and ``whitening`` matrix to ``point`` for each ``scope`` with at least ``min_rows`` rows.

    ``resolutions`` gives the smallest meaningful spread in each dimension. Their squares are added to the
    variances, so the covariance stays invertible even if most rows are identical.
    """
    n_dims = len(resolutions)
    regularization = np.diag(np.square(resolutions))
    model_bytes = estimate_model_bytes(n_dims)
    # Rounding reduces cardinality, which bounds the memory used by an exact median.
    medians = [
        F.median(F.round(F.col("point")[axis] / step, 1)) * step
        for axis, step in enumerate(resolutions)
    ]
    scope_stats = points.groupBy("scope").agg(
        F.count("*").alias("n_rows"), F.array(*medians).alias("center")
    )
    whitening = array_literal(
        np.diag(np.reciprocal(resolutions)).ravel().tolist()
    ).alias("whitening")
    initial_models = scope_stats.where(F.col("n_rows") >= min_rows).select(
        "*", whitening, F.lit(math.inf).alias("log_det")
    )
    models = Lookup.store(initial_models, "covariances", model_bytes)

    def refit(
        points_with_model: DataFrame, support_fraction: float, quantile: float
    ) -> Lookup:
        # Truncating normally distributed data at a quantile shrinks its covariance by a known factor.
        consistency_factor = quantile / chi_squared_cdf(
            chi_squared_quantile(quantile, n_dims), n_dims + 2
        )
        return Lookup.store(
            _estimate_covariance(
                _aggregate_shell_moments(points_with_model, n_dims),
                support_fraction,
                consistency_factor,
                regularization,
            ),
            "covariances",
            model_bytes,
        )

    for _ in range(MAX_ITERATIONS):
        models = refit(models.join(points, ["scope"]), 0.5, 0.5)
        if models.table.where(F.col("gain") > TOLERANCE).isEmpty():
            break
    is_inlier = squared_distance(n_dims) <= chi_squared_quantile(
        REWEIGHTING_QUANTILE, n_dims
    )
    return refit(
        models.join(points, ["scope"]).where(is_inlier), 1.0, REWEIGHTING_QUANTILE
    )


def estimate_model_bytes(n_dims: int) -> Column:
    """Return an upper bound on the size in bytes of a scope's name and model."""
    return F.octet_length("scope") + 8 * (n_dims + 2) ** 2


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``center``. ``whitening`` must be lower triangular."""
    rows = (
        " + ".join(
            f"whitening[{row * n_dims + axis}] * (point[{axis}] - center[{axis}])"
            for axis in range(row + 1)
        )
        for row in range(n_dims)
    )
    return F.expr(" + ".join(f"power({row}, 2)" for row in rows))


def chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using the series expansion of the incomplete gamma function."""
    powers = (dof / 2 + term for term in range(math.ceil(value) + 100))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_squared_cdf` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _aggregate_shell_moments(points_with_model: DataFrame, n_dims: int) -> DataFrame:
    """Sum the pairwise products of ``[1, *point]`` per scope and shell, with shells sorted by ascending distance."""
    shell = F.floor(
        F.log2(squared_distance(n_dims) + MIN_SHELL_DISTANCE) * SHELLS_PER_DOUBLING
    ).alias("shell")
    factors = ["1D", *(f"point[{axis}]" for axis in range(n_dims))]
    sums = F.expr(
        f"array({', '.join(f'sum({a} * {b})' for a, b in combinations_with_replacement(factors, 2))})"
    )
    shell_moments = points_with_model.groupBy("scope", "log_det", shell).agg(
        sums.alias("sums")
    )
    sorted_sums = F.sort_array(F.collect_list(F.struct("shell", "sums")))["sums"]
    return shell_moments.groupBy("scope", "log_det").agg(sorted_sums.alias("shells"))


def _estimate_covariance(
    shells: DataFrame,
    support_fraction: float,
    consistency_factor: float,
    regularization: np.ndarray,
) -> DataFrame:
    """Fit each scope on the innermost ``support_fraction`` of its rows. The boundary shell gets a fractional weight."""
    matrix_size = len(regularization) + 1
    row_idx, col_idx = np.triu_indices(matrix_size)

    def estimate(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            sums = (
                batch["shells"].flatten().flatten().to_numpy().reshape(-1, len(row_idx))
            )
            scope_offsets = lengths_to_offsets(
                batch["shells"].value_lengths().to_numpy()
            )
            row_offsets = lengths_to_offsets(sums[:, 0])
            cutoffs = np.repeat(
                row_offsets[scope_offsets[:-1]]
                + support_fraction * np.diff(row_offsets[scope_offsets]),
                np.diff(scope_offsets),
            )
            shell_weights = np.clip((cutoffs - row_offsets[:-1]) / sums[:, 0], 0, 1)
            weighted_sums = np.add.reduceat(
                sums * shell_weights[:, None], scope_offsets[:-1]
            )

            moments = np.zeros((len(batch), matrix_size, matrix_size))
            moments[:, row_idx, col_idx] = moments[:, col_idx, row_idx] = (
                weighted_sums / weighted_sums[:, :1]
            )
            centers = moments[:, 0, 1:]
            covariances = (
                consistency_factor
                * (moments[:, 1:, 1:] - centers[:, :, None] * centers[:, None])
                + regularization
            )
            log_dets = np.linalg.slogdet(covariances).logabsdet
            yield {
                "scope": batch["scope"],
                "center": to_list_array(centers),
                "whitening": to_list_array(
                    np.linalg.inv(np.linalg.cholesky(covariances)).reshape(
                        len(batch), -1
                    )
                ),
                "log_det": log_dets,
                "gain": batch["log_det"].to_numpy() - log_dets,
            }

    return map_batches(shells, estimate, MODEL_SCHEMA)
