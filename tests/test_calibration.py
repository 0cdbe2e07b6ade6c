"""Tests for isotonic calibration of scores to probabilities. The small tables are synthetic."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.jobs.calibration import calibrate_scores
from riskloom.operators.calibration import (
    apply_calibration_maps,
    fit_calibration_maps,
    pool_adjacent_violators,
)
from riskloom.plans import scores
from riskloom.plans.lender import SCORES
from tests.comparing import count_rows_by_value, get_query_plan, read_rows

SCHEMA = "uid string, biz_date string, train_test string, label long, label_wgt long, risk double"


def is_finite(value):
    return value is not None and math.isfinite(value)


def fit_reference_isotonic(rows, score_col, sign=1):
    """Fit isotonic regression as the slopes of the lower convex hull of cumulative weights, using exact arithmetic."""
    weight_sums = defaultdict(lambda: np.zeros(2, int))
    for row in rows:
        if (
            row["train_test"] == "train"
            and row["label"] in (0, 1)
            and (row["label_wgt"] or 0) > 0
        ):
            if is_finite(row[score_col]):
                weight_sums[row[score_col]] += [
                    row["label_wgt"],
                    sign * row["label"] * row["label_wgt"],
                ]

    def slope(left, right):
        return Fraction(int(right[2] - left[2]), int(right[1] - left[1]))

    values, hull = sorted(weight_sums), []
    for i, totals in enumerate(
        accumulate(map(weight_sums.get, values), initial=np.zeros(2, int))
    ):
        while len(hull) > 1 and slope(hull[-2], hull[-1]) >= slope(
            hull[-1], (i, *totals)
        ):
            hull.pop()
        hull.append((i, *totals))
    probs = [
        float(abs(slope(left, right)))
        for left, right in pairwise(hull)
        for _ in range(right[0] - left[0])
    ]
    return lambda value: (
        probs[max(bisect_right(values, value) - 1, 0)]
        if values and is_finite(value)
        else None
    )


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)).filter(sum), max_size=12)
)
def test_pool_adjacent_violators_matches_max_min_formula(counts):
    rows = np.array(
        [(value, bad, bad + good) for value, (bad, good) in enumerate(counts)], float
    ).reshape(-1, 3)
    pools = pool_adjacent_violators(rows)

    def weighted_mean(first, last):
        return rows[first : last + 1, 1].sum() / rows[first : last + 1, 2].sum()

    for value in range(len(rows)):
        _, bad, weight = pools[pools[:, 0] <= value][-1]
        end_indices = range(value, len(rows))
        assert bad / weight == max(
            min(weighted_mean(first, last) for last in end_indices)
            for first in range(value + 1)
        )


def test_saves_expected_calibration_maps_and_applies_them_to_edge_case_rows(
    spark, table, output
):
    valid_samples = [
        (0, 3, -0.0),
        (1, 1, 0.0),
        (1, 2, 1.0),
        (0, 1, 2.0),
        (0, 1, 2.0),
        (1, 5, 4.0),
    ]
    invalid_samples = [
        (1, 0, -5.0),
        (1, -1, 0.5),
        (None, 1, 3.9),
        (-1, 1, 9.0),
        (1, None, 1.5),
        (0, 1, math.inf),
        (0, 1, None),
    ]
    rows = [
        (str(value), "", "train", label, weight, value)
        for label, weight, value in valid_samples + invalid_samples
    ]
    loans_df = table(
        [*rows, ("nan", None, None, 1, 1, math.nan), ("4.0", "", "testB", 0, 9, 4.0)],
        SCHEMA,
    )
    loans_df = loans_df.selectExpr("*", "-risk AS safety", "double(NULL) AS unused")
    calibrated_df = calibrate_scores(
        loans_df, ["risk", "safety", "unused"], output, high_is_safe=["safety"]
    )

    assert sorted(
        count_rows_by_value(
            spark.read.parquet(f"{output}/maps"),
            "score",
            "step",
            "start",
            "prob",
            "weight",
        )
    ) == [
        *[
            ("risk", 0, 0.0, 0.25, 4),
            ("risk", 1, 1.0, 0.5, 4),
            ("risk", 2, 4.0, 1.0, 5),
        ],
        *[
            ("safety", 0, -4.0, 1.0, 5),
            ("safety", 1, -2.0, 0.5, 4),
            ("safety", 2, 0.0, 0.25, 4),
        ],
    ]
    probs = {(row.score, row.uid): row.prob for row in calibrated_df.collect()}
    excluded_uids = ["-5.0", "0.5", "3.9", "9.0", "inf", "nan", "None"]
    assert [probs["risk", uid] for uid in excluded_uids] == [
        0.25,
        0.25,
        0.5,
        1.0,
        None,
        None,
        None,
    ]
    assert [probs["safety", uid] for uid in excluded_uids] == [
        0.25,
        0.5,
        1.0,
        1.0,
        None,
        None,
        None,
    ]
    assert count_rows_by_value(calibrated_df.where("score = 'unused'"), "prob") == {
        (None,): loans_df.count()
    }
    assert calibrate_scores(loans_df.limit(0), ["risk"], output).count() == 0


def test_probabilities_are_independent_of_batch_size_page_count_and_join_strategy(
    table, configure, monkeypatch
):
    rng = np.random.default_rng(0)
    values = np.where(rng.random(9000) < 1 / 3, 0.5, rng.random(9000)).tolist()
    loans_df = table(
        [("u", "", "train", int(rng.random() < value), 2, value) for value in values],
        SCHEMA,
    )
    predict_prob = fit_reference_isotonic(loans_df.toArrow().to_pylist(), "risk")
    expected = Counter((value, predict_prob(value)) for value in values)

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    fitted_df = fit_calibration_maps(loans_df, ["risk"], "label", "label_wgt")
    maps_df = table(fitted_df.collect(), fitted_df.schema.toDDL())
    calibrated_df = apply_calibration_maps(loans_df, maps_df, ["risk"], ["risk"])
    assert "BroadcastHashJoin" in get_query_plan(
        calibrated_df
    ) and "Python" not in get_query_plan(calibrated_df)
    assert count_rows_by_value(calibrated_df, "risk", "prob") == expected
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("riskloom.operators.joins.BROADCAST_BYTES", 0)
    assert (
        count_rows_by_value(
            apply_calibration_maps(loans_df, maps_df, ["risk"], ["risk"], most_pages=4),
            "risk",
            "prob",
        )
        == expected
    )


def test_calibration_matches_reference_on_lender_tables(spark, data_dir):
    rows = read_rows(data_dir, "loan_scores")
    calibrators = {
        score_col: fit_reference_isotonic(
            rows, score_col, -1 if score_col == "bureau_score" else 1
        )
        for score_col in SCORES
    }
    expected = Counter(
        (
            row["uid"],
            row["biz_date"],
            row["train_test"],
            score_col,
            calibrators[score_col](row[score_col]),
        )
        for row in rows
        for score_col in SCORES
    )
    assert count_rows_by_value(scores.calibrate_scores(spark, data_dir)) == expected
