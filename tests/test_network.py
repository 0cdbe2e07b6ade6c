"""Tests for the two-label network: scoring, gradients, weight persistence, inspection and memory usage."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.models.network import inspection, layers
from riskloom.models.network.layers import BatchPass
from riskloom.models.network.scoring import predict, score
from riskloom.models.network.weights import (
    Architecture,
    WeightsError,
    init_weights,
    load_weights,
    save_weights,
)
from tests import brute_force, made_up
from tests.made_up import EXAMPLE_SCHEMA

WEIGHTS = made_up.weights()
ROWS = made_up.examples(60, seed=3)
ROWS += [
    ROWS[0],
    (
        "far out",
        "2024-01-01",
        "train",
        0,
        1,
        1,
        1,
        [1e9, -1e9, 0.0],
        [0.0] * 3,
        [0.0] * 3,
    ),
]


def assert_same_weights(actual, expected):
    assert list(actual) == list(expected)
    for name, tensor in actual.items():
        np.testing.assert_array_equal(tensor, expected[name], err_msg=name)


def compute_masked_loss(masked_positions):
    inputs = made_up.build_input_matrix(ROWS).reshape(len(ROWS), 3, 3)
    for pos in masked_positions:
        inputs[:, :, pos] = [0, 1, 0]
    probabilities, _ = brute_force.network(WEIGHTS, inputs.reshape(len(ROWS), 9))
    labels, sample_weights = np.hsplit(np.array([row[3:7] for row in ROWS]), 2)
    return (
        brute_force.log_loss(probabilities, labels, sample_weights).sum(),
        probabilities,
    )


@pytest.fixture(scope="module")
def sets(table):
    rows_with_duplicates = made_up.examples(900) + made_up.examples(1) * 100
    return table(rows_with_duplicates, EXAMPLE_SCHEMA), table(
        [*made_up.examples(299, seed=1), ROWS[-1]], EXAMPLE_SCHEMA
    )


def test_scores_match_reference_network(table):
    predictions = (
        score(table(ROWS, EXAMPLE_SCHEMA), WEIGHTS).select("prob", "prob2").collect()
    )
    np.testing.assert_allclose(
        predictions,
        brute_force.network(WEIGHTS, made_up.build_input_matrix(ROWS))[0],
        atol=1e-12,
    )


def test_predictions_are_independent_of_batch_size():
    weights = {
        name: tensor.astype(float)
        for name, tensor in init_weights(Architecture(), 12, seed=0).items()
    }
    inputs = np.random.default_rng(0).normal(size=(7, 36))
    small_batch_probs = predict(weights, inputs)
    large_batch_probs = predict(weights, np.tile(inputs, (99, 1)))
    np.testing.assert_array_equal(
        large_batch_probs, np.tile(small_batch_probs, (99, 1))
    )


@pytest.mark.parametrize("heads", [1, 3])
def test_gradients_match_finite_differences(heads):
    rng = np.random.default_rng(0)
    initial_weights = made_up.weights(3, replace(made_up.SMALL_NETWORK, heads=heads))
    weights = {name: tensor.astype(float) for name, tensor in initial_weights.items()}
    inputs = rng.normal(size=(16, 9))
    logit_gradients = rng.normal(size=(16, 2))

    def build_training_pass(tensors):
        return BatchPass(
            tensors, np.random.default_rng(1), attention_dropout=0.2, tower_dropout=0.5
        )

    analytic_pass = build_training_pass(weights)
    analytic_pass.logits(inputs)[1](logit_gradients)
    for name, tensor in weights.items():
        step = 1e-7 * rng.normal(size=tensor.shape)
        logits_plus, logits_minus = (
            build_training_pass(weights | {name: tensor + delta}).logits(inputs)[0]
            for delta in (step, -step)
        )
        central_difference = np.sum((logits_plus - logits_minus) * logit_gradients) / 2
        assert np.sum(analytic_pass.gradients[name] * step) == pytest.approx(
            central_difference, rel=1e-4, abs=1e-13
        ), name


def test_weights_round_trip_and_invalid_weights_are_rejected(spark, output):
    weights_df = save_weights(spark, WEIGHTS, output)
    assert_same_weights(load_weights(weights_df), WEIGHTS)
    invalid_cases = {
        "absent": weights_df.where("tensor <> 'k2'"),
        "has shape": weights_df.withColumn(
            "shape", F.expr("if(tensor = 'proj_w', reverse(shape), shape)")
        ),
        "repeated": weights_df.union(weights_df.where("tensor = 'res'")),
    }
    for expected_error, invalid_df in invalid_cases.items():
        with pytest.raises(WeightsError, match=expected_error):
            load_weights(invalid_df)


def test_ablation_masks_one_feature_at_a_time(table):
    actual = sorted(
        inspection.feature_ablation(table(ROWS, EXAMPLE_SCHEMA), WEIGHTS).collect()
    )
    for row, masked_positions in zip(actual, ([], [0], [1], [2]), strict=True):
        loss, probabilities = compute_masked_loss(masked_positions)
        assert row[1:] == pytest.approx(
            (
                len(ROWS),
                loss,
                *np.abs(probabilities - compute_masked_loss([])[1]).mean(axis=0),
            )
        )


def test_greedy_elimination_removes_least_important_feature_first(table):
    eliminated = []
    for row in inspection.greedy_elimination(
        table(ROWS, EXAMPLE_SCHEMA), WEIGHTS
    ).collect():
        loss, pos = min(
            (compute_masked_loss([*eliminated, pos])[0], pos)
            for pos in range(3)
            if pos not in eliminated
        )
        eliminated.append(pos)
        assert row == (len(eliminated), pos, pytest.approx(loss))
    assert len(eliminated) == 3


def test_explanations_rank_features_by_probability_drop_when_masked(table):
    all_missing_row = (
        "unknown",
        "2024-01-01",
        "train",
        0,
        0,
        1,
        1,
        [0.0] * 3,
        [1.0] * 3,
        [0.0] * 3,
    )
    explanations_df = inspection.explain_predictions(
        table([*ROWS[:60], all_missing_row], EXAMPLE_SCHEMA), WEIGHTS, most=2
    )
    effects = np.column_stack(
        [
            compute_masked_loss([])[1][:60, 0] - compute_masked_loss([pos])[1][:60, 0]
            for pos in range(3)
        ]
    )
    expected = []
    for row, row_effects in zip(ROWS, effects):
        ranked = enumerate(
            [pos for pos in np.argsort(-row_effects)[:2] if row_effects[pos] > 0],
            start=1,
        )
        expected += [
            (row[0], rank, pos, pytest.approx(row_effects[pos])) for rank, pos in ranked
        ] or [(row[0], *[None] * 3)]
    assert explanations_df.select("uid", "place", "pos", "effect").collect() == [
        *expected,
        ("unknown", None, None, None),
    ]


def test_mean_attention_averages_attention_matrices(table):
    actual = sorted(
        inspection.mean_attention(table(ROWS, EXAMPLE_SCHEMA), WEIGHTS).collect()
    )
    expected = brute_force.network(WEIGHTS, made_up.build_input_matrix(ROWS))[1].mean(
        axis=0
    )
    assert [row.mean_attention for row in actual] == pytest.approx(expected.ravel())


def test_inspection_returns_no_rows_for_empty_input(table):
    for inspect_fn in (
        inspection.feature_ablation,
        inspection.greedy_elimination,
        inspection.mean_attention,
    ):
        assert inspect_fn(table([], EXAMPLE_SCHEMA), WEIGHTS).collect() == []


def test_attention_rows_are_recomputed_only_beyond_cache_limit(monkeypatch):
    calls = []
    original_attention_row = layers._attention_row
    inputs = made_up.build_input_matrix(ROWS[:16])
    monkeypatch.setattr(
        layers,
        "_attention_row",
        lambda *args: calls.append(1) or original_attention_row(*args),
    )

    def compute_gradients():
        calls.clear()
        batch = BatchPass(WEIGHTS, np.random.default_rng(1))
        batch.logits(inputs)[1](np.ones((16, 2)))
        return batch.gradients

    gradients = compute_gradients()
    assert len(calls) == 2 * 6
    monkeypatch.setattr(layers, "KEPT_ATTENTION_BYTES", 2 * 2 * 6 * 16 * 8)
    assert_same_weights(compute_gradients(), gradients)
    assert len(calls) == 2 * (6 + 4)


def test_tower_layer_backward_pass_does_not_copy_full_batch():
    rng = np.random.default_rng(0)
    weights = init_weights(Architecture(), 3, seed=0)
    batch = BatchPass(weights, rng, tower_dropout=0.5)
    first_layer = batch._tower("t1")[1:4]
    outputs, backward = layers._chain(
        rng.normal(size=(28, 1024)).astype(np.float32), first_layer
    )
    gradient = rng.normal(size=outputs.shape).astype(np.float32)
    tracemalloc.start()
    try:
        backward(gradient)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < gradient.nbytes / 2


def test_scoring_builds_no_attention_rows_and_is_accurate_across_input_magnitudes(
    monkeypatch,
):
    monkeypatch.setattr(
        layers, "_attention_row", lambda *_: pytest.fail("an attention row was built")
    )
    weights = {name: tensor.astype(float) for name, tensor in WEIGHTS.items()}
    inputs = made_up.build_input_matrix(ROWS[:60]) * np.logspace(-3, 6, 60)[:, None]
    batch_probs = predict(weights, inputs)
    np.testing.assert_allclose(
        batch_probs, brute_force.network(WEIGHTS, inputs)[0], rtol=1e-9, atol=1e-12
    )
    np.testing.assert_array_equal(
        batch_probs, np.vstack([predict(weights, row[None]) for row in inputs])
    )
