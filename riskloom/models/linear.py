"""Weighted ridge logistic regression for each label, used as a baseline for the network.

With about a hundred inputs the Hessian is small, so Newton's method reaches the exact minimum for both
labels in about ten passes over the data, whereas a quasi-Newton solver needs hundreds per label.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import LABELS, PROBABILITIES, VECTORS, WEIGHTS, require_columns
from riskloom.functions.labels import is_known
from riskloom.functions.literals import array_literal
from riskloom.models.arrays import (
    example_batches,
    model_columns,
    model_inputs,
    sum_over_partitions,
)
from riskloom.models.network.layers import sigmoid
from riskloom.sources.tables import inline_table
from riskloom.sources.workspace import materialize

MODEL_SCHEMA = "target string, intercept double, coefficients array<double>"

ROWS_PER_BATCH = 4096
MAX_ITERATIONS = 100
MAX_UNROLLED_INPUTS = 128

# Newton's method has converged when the expected decrease in the objective is below this threshold.
CONVERGENCE_TOLERANCE = 1e-15


def fit_linear(examples: DataFrame, penalty: float = 1e-3) -> DataFrame:
    """Fit the models and return one row per label (``target``) with its ``intercept`` and ``coefficients``.

    Minimises the mean weighted cross-entropy plus ``penalty`` times the squared coefficients. Each model uses rows
    with a known label and a non-negative weight, and is null unless both classes have positive weight.
    """
    require_columns(examples, [*VECTORS, *LABELS, *WEIGHTS])
    valid_masks = [
        is_known(label) & (F.col(weight) >= 0) for label, weight in zip(LABELS, WEIGHTS)
    ]
    labels = {
        name: F.when(is_valid, F.col(name)).otherwise(-1)
        for name, is_valid in zip(LABELS, valid_masks)
    }
    weights = {
        name: F.when(is_valid, F.col(name)).otherwise(0)
        for name, is_valid in zip(WEIGHTS, valid_masks)
    }
    train_df = materialize(
        examples.withColumns(labels | weights).select(model_columns()), "examples"
    )

    counts = [f"count_if(labels[{i}] >= 0)" for i in (0, 1)]
    has_both_classes = [
        " AND ".join(
            f"any(labels[{i}] = {value} AND weights[{i}] > 0)" for value in (0, 1)
        )
        for i in (0, 1)
    ]
    width, *stats = train_df.selectExpr(
        "max(size(inputs))", *counts, *has_both_classes
    ).first()
    row_counts = {
        label: count
        for label, (count, can_fit) in enumerate(zip(stats[:2], stats[2:]))
        if can_fit
    }
    models = dict.fromkeys(LABELS, (None, None))
    for label, parameters in (
        _minimize(train_df, width, row_counts, penalty) if row_counts else {}
    ).items():
        models[LABELS[label]] = (parameters[0], parameters[1:])
    return inline_table(
        examples.sparkSession,
        [(name, *model) for name, model in models.items()],
        MODEL_SCHEMA,
    )


def _minimize(
    train_df: DataFrame, width: int, row_counts: dict[int, int], penalty: float
) -> dict[int, np.ndarray]:
    """Run Newton's method for all labels in shared passes, halving any step that increases the objective."""
    n_partitions = train_df.rdd.getNumPartitions()
    ridge = np.r_[0, np.full(width, penalty)]
    trial = np.zeros((2, width + 1))
    accepted = np.zeros((2, width + 1))
    best_objective = np.full(2, np.inf)
    fitted: dict[int, np.ndarray] = {}
    for _ in range(MAX_ITERATIONS):
        sums = sum_over_partitions(
            train_df,
            n_partitions,
            lambda batches: _derivatives(batches, trial),
            _derivatives([], trial),
        )
        for label in row_counts.keys() - fitted.keys():
            loss, gradient, hessian = (
                total[label] / row_counts[label] for total in sums
            )
            objective = loss + ridge @ trial[label] ** 2
            if objective > best_objective[label] * (1 + 1e-12):
                trial[label] = (trial[label] + accepted[label]) / 2
                continue
            accepted[label], best_objective[label] = trial[label], objective
            gradient = gradient + 2 * ridge * trial[label]
            step = np.linalg.solve(hessian + 2 * np.diag(ridge), gradient)
            trial[label] -= step
            if gradient @ step < CONVERGENCE_TOLERANCE:
                fitted[label] = trial[label]
        if len(fitted) == len(row_counts):
            return fitted
    raise ArithmeticError(
        f"the linear model did not converge in {MAX_ITERATIONS} passes"
    )


def _derivatives(
    batches: Iterator[pa.RecordBatch], parameters: np.ndarray
) -> Sequence[np.ndarray]:
    """Return each label's loss, gradient and Hessian, summed over a partition."""
    n_labels, n_params = parameters.shape
    loss = np.zeros(n_labels)
    gradient = np.zeros((n_labels, n_params))
    hessian = np.zeros((n_labels, n_params, n_params))
    for inputs, labels, weights in example_batches(
        batches, ROWS_PER_BATCH, n_params - 1
    ):
        x = np.pad(inputs, [(0, 0), (1, 0)], constant_values=1)
        logits = x @ parameters.T
        probabilities = sigmoid(logits)
        loss += np.sum(weights * (np.logaddexp(0, logits) - labels * logits), axis=0)
        gradient += (weights * (probabilities - labels)).T @ x
        for label, curvature in enumerate(
            (weights * probabilities * (1 - probabilities)).T
        ):
            scaled = x * np.sqrt(curvature)[:, None]
            hessian[label] += scaled.T @ scaled
    return loss, gradient, hessian


def score_linear(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Replace the feature arrays with ``prob`` and ``prob2``, computed in the JVM. Labels without a model get nulls."""
    require_columns(examples, VECTORS)
    logits = {
        target: _logit(intercept, coefs)
        for target, intercept, coefs in models.dropna().collect()
    }
    probabilities = [
        1 / (1 + F.exp(-logits.get(label, F.lit(None).cast("double"))))
        for label in LABELS
    ]
    return examples.withColumns(dict(zip(PROBABILITIES, probabilities))).drop(*VECTORS)


def _logit(intercept: float, coefs: Sequence[float]) -> Column:
    """Build the logit expression, unrolling the dot product when it is small enough for the JVM to compile."""
    if len(coefs) > MAX_UNROLLED_INPUTS:
        weighted = F.zip_with(
            model_inputs(), array_literal(coefs), lambda value, coef: value * coef
        )
        return F.aggregate(weighted, F.lit(intercept), lambda acc, term: acc + term)
    inputs = product(VECTORS, range(len(coefs) // len(VECTORS)))
    return intercept + F.expr(
        " + ".join(
            f"{name}[{pos}] * {coef!r}D" for (name, pos), coef in zip(inputs, coefs)
        )
    )
