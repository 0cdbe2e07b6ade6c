"""Tests for convergence and scoring of the linear baseline model."""

import numpy as np
import pytest

from riskloom.models.linear import MODEL_SCHEMA, fit_linear, score_linear
from tests import made_up

VALID_ROWS = made_up.examples(400)
UNLABELLED_ROW = (
    "open",
    "2024-01-01",
    "train",
    None,
    1,
    1,
    1,
    [40.0, 0.0, 0.0],
    [0.0] * 3,
    [0.0] * 3,
)
INVALID_WEIGHT_ROW = (
    "weightless",
    "2024-01-01",
    "train",
    1,
    1,
    -1,
    None,
    [-9.0] * 3,
    [0.0] * 3,
    [0.0] * 3,
)


def test_fit_converges_to_zero_gradient_on_valid_rows_per_label(table):
    examples_df = table(
        [*VALID_ROWS, UNLABELLED_ROW, INVALID_WEIGHT_ROW], made_up.EXAMPLE_SCHEMA
    )
    models_df = fit_linear(examples_df)
    predictions = np.array(
        score_linear(examples_df, models_df).select("prob", "prob2").collect()
    )
    for label_index, (model, rows) in enumerate(
        zip(models_df.collect(), (VALID_ROWS, [*VALID_ROWS, UNLABELLED_ROW]))
    ):
        inputs = made_up.build_input_matrix(rows)
        coefficients = np.array(model.coefficients)
        probabilities = 1 / (1 + np.exp(-model.intercept - inputs @ coefficients))
        residuals = np.array(
            [
                row[5 + label_index] * (p - row[3 + label_index])
                for row, p in zip(rows, probabilities)
            ]
        ) / len(rows)
        assert [
            residuals.sum(),
            *(residuals @ inputs + 0.002 * coefficients),
        ] == pytest.approx([0] * 10, abs=1e-9)
        assert predictions[: len(rows), label_index] == pytest.approx(probabilities)


def test_single_class_label_has_no_model(table):
    examples_df = table(VALID_ROWS, made_up.EXAMPLE_SCHEMA).where(
        "label = 1 OR label_wgt = 0"
    )
    predictions = score_linear(examples_df, fit_linear(examples_df)).collect()
    assert all(row.prob is None and 0 < row.prob2 < 1 for row in predictions)


@pytest.mark.parametrize("features", [1, 42, 500])
def test_scoring_handles_any_feature_count_and_saturates_without_overflow(
    table, features
):
    rng = np.random.default_rng(0)
    coefficients = rng.normal(size=3 * features) / features
    inputs = rng.normal(size=(3, 3 * features))
    inputs[1], inputs[2] = 1e12 * coefficients, -1e12 * coefficients
    examples_df = table(
        inputs.reshape(3, 3, -1).tolist(),
        "f array<double>, f_nan array<double>, f_qcut array<double>",
    )
    predictions = score_linear(
        examples_df.repartition(1),
        table([("label", -0.5, coefficients.tolist())], MODEL_SCHEMA),
    ).collect()
    assert [row.prob for row in predictions] == pytest.approx(
        [1 / (1 + np.exp(0.5 - inputs[0] @ coefficients)), 1, 0]
    )
