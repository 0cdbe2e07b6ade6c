"""Tests for feature selection by AUC and pairwise correlation. The small tables are synthetic."""

import math
import statistics
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from riskloom.jobs.prepare import run_feature_selection, load_feature_list
from riskloom.operators.correlations import correlations
from riskloom.plans import features, features_sql
from riskloom.plans.lender import FEATURES
from tests.comparing import run_sql


def pearson(xs, ys):
    complete_pairs = [pair for pair in zip(xs, ys) if None not in pair]
    columns = list(zip(*complete_pairs))
    if not complete_pairs or any(len(set(column)) < 2 for column in columns):
        return 0.0
    shifted = [np.subtract(column, column[0]) for column in columns]
    return statistics.correlation(
        *((column / np.abs(column).max()).tolist() for column in shifted)
    )


def reference_selection_results(columns, names, correlation_limit=0.7):
    auc = {}
    for name in names:
        value_label_pairs = [
            pair for pair in zip(columns[name], columns["label"]) if pair[0] is not None
        ]
        negatives, positives = (
            np.array(
                [value for value, label in value_label_pairs if label == class_label]
            )
            for class_label in (0, 1)
        )
        if len(negatives) and len(positives):
            net_concordant_pairs = int(np.sign(positives[:, None] - negatives).sum())
            auc[name] = Fraction(1, 2) + Fraction(
                abs(net_concordant_pairs), 2 * len(negatives) * len(positives)
            )
    selected, results = [], {}
    for name in sorted(
        (name for name in auc if len(set(columns[name]) - {None}) > 1),
        key=lambda name: -auc[name],
    ):
        correlated = [
            (selected_name, corr)
            for selected_name in selected
            if abs(corr := pearson(columns[selected_name], columns[name]))
            > correlation_limit
        ]
        results[name] = (
            ("redundant", *correlated[0]) if correlated else ("kept", None, None)
        )
        selected += [] if correlated else [name]
    return [
        (
            name,
            pos,
            float(auc[name]) if name in auc else None,
            *results.get(name, ("unusable", None, None)),
        )
        for pos, name in enumerate(names)
    ]


def test_correlations_handle_large_offsets_outliers_and_pairwise_constant_columns(
    table, configure
):
    noise = np.random.default_rng(0).normal(size=(300, 3)).tolist()
    rows = [
        (
            a if i % 3 == 0 else None,
            1.7e15 + 8 * (a + b),
            1e200 if i == 1 else a - c,
            0.1 if i % 3 == 0 else 50 + b,
            1e9 + a * 1e-3 if i % 3 == 0 else c,
            a * 1e-200 if i % 3 == 1 else None,
        )
        for i, (a, b, c) in enumerate(noise)
    ]
    columns = list(zip(*rows))
    names = ["a", "b", "n", "with.dot", "far", "tiny"]
    max_abs_values = [max(abs(value or 0) for value in column) for column in columns]
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    df = table(rows, ", ".join(f"`{name}` double" for name in names)).repartition(5)
    actual = {
        (a, b): corr for a, b, corr in correlations(df, names, max_abs_values).collect()
    }
    assert actual[0, 3] == 0 and (0, 5) not in actual
    for a, b in combinations(range(len(names)), 2):
        assert actual.get((a, b), 0) == pytest.approx(
            pearson(columns[a], columns[b]), abs=1e-9
        ), (a, b)


def test_selection_matches_hand_computed_results_and_is_saved_in_candidate_order(
    spark, table, output
):
    names = [
        "weak",
        "strong",
        "mirror",
        "constant",
        "absent",
        "only_bad",
        "varies_unlabelled",
    ]
    rows = [
        ("train", 0, 1.0, 1.0, -1.0, 7.0, None, None, 1.0),
        ("train", 0, 4.0, 2.0, -2.0, 7.0, math.nan, None, 1.0),
        ("train", 1, 5.0, 3.0, -3.0, 7.0, math.inf, 1.0, 1.0),
        ("train", 1, 0.0, 4.0, -4.0, 7.0, None, 2.0, 1.0),
        ("train", None, 2.5, 2.5, -2.5, 7.0, None, 3.0, 2.0),
        ("testA", 0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0),
    ]
    loans_df = table(
        rows,
        "train_test string, label long, "
        + ", ".join(f"{name} double" for name in names),
    )
    assert [
        row[2:] for row in run_feature_selection(loans_df, names, output).collect()
    ] == [
        (0.5, "kept", None, None),
        (1.0, "kept", None, None),
        (1.0, "redundant", "strong", pytest.approx(-1)),
        (0.5, "unusable", None, None),
        (None, "unusable", None, None),
        (None, "unusable", None, None),
        (0.5, "kept", None, None),
    ]
    assert load_feature_list(spark, f"{output}/features") == [
        "weak",
        "strong",
        "varies_unlabelled",
    ]
    assert {
        row.status
        for row in run_feature_selection(loans_df.limit(0), names, output).collect()
    } == {"unusable"}
    assert load_feature_list(spark, f"{output}/features") == []


def test_selection_matches_reference_on_lender_tables(spark, data_dir):
    labels_subquery = "(SELECT train_test, label FROM loan_features)"
    all_columns = (
        run_sql(features_sql.COERCE_NUMERIC, data_dir).to_pydict()
        | run_sql(f"FROM {labels_subquery}", data_dir).to_pydict()
    )
    train_mask = [split == "train" for split in all_columns["train_test"]]
    train_columns = {
        name: [value for value, is_train in zip(values, train_mask) if is_train]
        for name, values in all_columns.items()
    }
    actual = features.select_features(spark, data_dir).collect()
    expected = reference_selection_results(train_columns, FEATURES)
    assert {row.status for row in actual} == {"kept", "redundant", "unusable"}
    assert list(map(tuple, actual)) == [
        pytest.approx(row, abs=1e-12) for row in expected
    ]
