"""Tests for AUC, KS and the reports built on them, using a brute-force pairwise reference."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.columns import SchemaError
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.rolling import rolling_auc_ks
from riskloom.operators.score_reports import (
    auc_ks_report,
    ks_cutoffs,
    compute_score_metrics,
    score_summary,
    swap_sets,
)
from riskloom.operators.separation import (
    approximate_auc_ks,
    auc_ks,
    auc_standard_errors,
    class_weights,
    roc_curve,
    count_by_value,
)
from tests import brute_force
from tests.comparing import max_partition_fraction


def generate_noisy_scores(count, seed=0):
    """Generate scores with many ties and some null or non-finite values, and labels including -1 and None."""
    rng = np.random.default_rng(seed)
    labels = rng.choice([0, 0, 0, 1, 1, -1, None], count).tolist()
    scores = [round(rng.normal(label == 1), 1) for label in labels]
    return [None, math.nan, math.inf, -math.inf, -0.0, 0.0, *scores[6:]], labels


def test_report_handles_ties_nulls_inverted_scores_and_single_class_groups(table):
    rows = [
        *[
            ("train", 1, 0.9, 0.1),
            ("train", 0, 0.8, 0.7),
            ("train", 1, 0.8, 0.2),
            ("train", 0, 0.3, 0.15),
        ],
        *[
            ("train", 0, 0.1, 0.9),
            ("train", 1, None, 0.3),
            ("testA", 0, 0.4, 0.5),
            ("testA", 0, 0.6, 0.5),
        ],
        *[
            ("testB", 1, 0.7, 0.5),
            ("testB", 0, 0.2, 0.5),
            ("other", 1, 0.5, 0.5),
            (None, 1, 0.5, 0.5),
        ],
    ]
    scored = table(rows, "train_test string, y int, b double, a double")
    report = auc_ks_report(scored, ["b", "a"], "y", "train_test")
    assert report.columns == ["group", "size", "mean", "b_ks", "a_ks", "b_auc", "a_auc"]
    assert report.collect() == [
        ("testA", 2, 0.0, None, None, None, None),
        ("testB", 2, 0.5, 1.0, 0.0, 1.0, 0.5),
        ("train", 6, 0.5, 0.6667, 0.6667, 0.9167, 0.7778),
    ]


def test_segment_report_uses_test_split_and_drops_null_segments(table):
    rows = [
        ("testB", "", 1, 2),
        ("testB", "", 0, 1),
        ("testB", None, 1, 1),
        ("train", "web", 1, 1),
    ]
    scored = table(rows, "train_test string, channel string, y int, points int")
    assert auc_ks_report(scored, ["points"], "y", "channel").collect() == [
        ("", 2, 0.5, 1.0, 1.0)
    ]
    with pytest.raises(SchemaError, match="score9"):
        auc_ks_report(scored, ["score9"], "y", "channel")


def test_report_supports_arbitrary_column_names(table):
    scored = table(
        [("testB", "a", 1, 2), ("testB", "a", 0, 1)],
        "train_test string, pos string, value int, `v1.2` int",
    )
    assert auc_ks_report(scored, ["v1.2"], "value", "pos").collect() == [
        ("a", 2, 0.5, 1.0, 1.0)
    ]


def test_metrics_match_brute_force_and_are_invariant_to_monotonic_transforms(table):
    scores, labels = generate_noisy_scores(1500)
    groups = ["large" if i % 10 else "small" for i in range(1500)]
    scored = table(
        zip(groups, scores, labels), "g string, x double, y int"
    ).repartition(5)
    transformed = scored.withColumns(
        {"cubed": F.col("x") ** 3, "mirrored": 7 - F.col("x")}
    )
    actual = compute_score_metrics(
        transformed, ["x", "cubed", "mirrored"], ["y"], ["g"]
    ).collect()
    assert len(actual) == 6
    for row in actual:
        samples = [
            (score, label)
            for group, score, label in zip(groups, scores, labels)
            if group == row.g
        ]
        assert (row.size, row.auc, row.ks) == pytest.approx(
            (len(samples), *brute_force.auc_ks(*zip(*samples)))
        )


def test_sample_weights_are_equivalent_to_replicated_rows(table):
    scores, labels = generate_noisy_scores(300)
    weights = [[1, 5, 0, None, -2, 2][i % 6] for i in range(300)]
    rows = list(zip(scores, labels, weights))
    actual = compute_score_metrics(
        table(rows, "x double, y int, w long"), ["x"], ["y"], weight="w"
    ).first()
    replicated = [
        (score, label) for score, label, weight in rows for _ in range(weight or 0)
    ]
    assert (actual.auc, actual.ks) == pytest.approx(
        brute_force.auc_ks(*zip(*replicated))
    )


def test_single_large_group_is_sorted_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    values = spark.range(60_000).selectExpr(
        "'all' AS g", "if(id < 20000, 0D, 1e9 + id / 1e3) AS value", "id % 2 AS y"
    )
    curve = with_running_totals(
        count_by_value(values, ["g"], [class_weights("y")]), ["g"], ["value"], ["rows"]
    )
    assert max_partition_fraction(curve) < 0.35
    assert curve.where(
        "rows_through <> if(value = 0, 20000, rint((value - 1e9) * 1e3) + 1)"
    ).isEmpty()


def test_roc_curve_has_one_point_per_distinct_score(table):
    values = table(
        [(2.0, 1), (0.0, 1), (-0.0, 0), (-1.0, 0), (None, 1), (5.0, None)],
        "value double, y int",
    )
    points = (
        roc_curve(values, [], "y")
        .select("threshold", "tp", "fp", "tpr", "fpr")
        .collect()
    )
    assert sorted(points) == [(-1, 2, 2, 1, 1), (0, 2, 1, 1, 0.5), (2, 1, 0, 0.5, 0)]


@pytest.mark.parametrize("days", [1, 5])
def test_rolling_metrics_aggregate_all_days_in_window(table, days):
    scores, labels = generate_noisy_scores(600)
    dates = [
        date(1969, 12, 25) + timedelta([0, 1, 2, 5, 6, 7, 9, 11, 30][i % 9])
        for i in range(600)
    ]
    rows = [
        *zip(map(str, dates), scores, labels),
        ("1970-02-30", 1.0, 1),
        ("1970-1-2", 1.0, 1),
        ("1971-01-01", 1.0, 1),
    ]
    actual = rolling_auc_ks(
        table(rows, "biz_date string, x double, y int"), "x", "y", days=days
    ).collect()
    assert {row.biz_date for row in actual} == {*map(str, dates), "1971-01-01"}
    for row in actual:
        window = [
            str(date.fromisoformat(row.biz_date) - timedelta(lag))
            for lag in range(days)
        ]
        scores_and_labels = list(
            zip(*((score, label) for day, score, label in rows if day in window))
        )
        n_bad, n_good = map(len, brute_force.split_scores_by_class(*scores_and_labels))
        assert row[1:] == pytest.approx(
            (n_bad + n_good, n_bad, *brute_force.auc_ks(*scores_and_labels))
        )


def test_auc_standard_error_matches_delong_estimate(table):
    scores, labels = generate_noisy_scores(400)
    rows = [
        ("large", brute_force.number(score), label)
        for score, label in zip(scores, labels)
    ]
    values = table(
        [*rows, ("small", 1.0, 1), ("small", 0.0, 0)], "g string, value double, y int"
    )
    large, small = auc_standard_errors(values, ["g"], "y").orderBy("g").collect()
    concordance = brute_force.pairwise_concordance(scores, labels)
    variance = sum(
        concordance.mean(axis=axis).var(ddof=1) / concordance.shape[1 - axis]
        for axis in (0, 1)
    )
    assert large[1:] == pytest.approx(
        (*concordance.shape, concordance.mean(), math.sqrt(variance))
    )
    assert small[1:] == (1, 1, 1.0, None)


def test_approximate_metrics_stay_within_tolerance_with_skew_and_ties(spark):
    samples = spark.range(300_000).selectExpr(
        "id % 3 AS g", "int(rand(1) < 0.1) AS y", "randn(2) AS noise"
    )
    values = samples.selectExpr(
        "g",
        "y",
        "CASE g WHEN 0 THEN exp(9 * (noise + y)) WHEN 1 THEN rint(noise - y) END value",
    )
    exact = (
        auc_ks(values, ["g"], {"y": class_weights("y")})
        .select("g", "n_rows", "auc", "ks")
        .collect()
    )
    for estimate, expected in zip(
        sorted(approximate_auc_ks(values, ["g"], "y").collect()),
        sorted(exact),
        strict=True,
    ):
        assert tuple(estimate) == pytest.approx(tuple(expected), abs=0.002)


def test_ks_cutoff_flags_low_values_for_inverted_score(table):
    rows = [
        ("train", 1, 300),
        ("train", 1, 400),
        ("train", 0, 500),
        ("testB", 1, 500),
        ("testB", 1, 100),
    ]
    actual = ks_cutoffs(
        table(rows, "train_test string, y int, points int"), ["points"], "y"
    )
    assert sorted(actual.collect()) == [
        ("points", "testB", 500, False, 2, 1, 0.5, None),
        ("points", "train", 500, False, 3, 2, 1.0, 0.0),
    ]


def test_swap_sets_contain_rows_where_score_decisions_differ(table):
    rows = [
        *[
            ("train", 1, 0.9, 300),
            ("train", 0, 0.1, 700),
            ("testB", 0, 0.95, 800),
            ("testB", 1, 0.2, 400),
        ],
        *[
            ("testB", 0, 0.2, 400),
            ("testB", 1, math.nan, 400),
            ("testB", 1, 0.2, None),
            ("testB", None, 0.2, 400),
        ],
    ]
    scored = table(rows, "train_test string, y int, p double, points int").withColumn(
        "retired", F.lit(None)
    )
    assert sorted(swap_sets(scored, "p", ["points", "retired"], "y").collect()) == [
        ("points", "testB", "swap_in", 1, 0, 0.0),
        ("points", "testB", "swap_out", 2, 1, 0.5),
        ("points", "train", "approved", 1, 0, 0.0),
        ("points", "train", "declined", 1, 1, 1.0),
    ]


def test_score_summary_handles_empty_table(table):
    assert score_summary(table([], "x double, y int"), ["x"], ["y"]).collect() == [
        ("x", "y", 0, 0, None, None)
    ]
