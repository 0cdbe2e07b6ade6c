"""Check reports that have SQL equivalents against plain Python references on the lender's smallest tables."""

from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import fmean, stdev

import numpy as np
import pytest

from riskloom.plans import apps, features, scores, updates
from riskloom.plans.lender import FEATURES, SCORES
from tests import brute_force
from tests.brute_force import auc_ks, number
from tests.comparing import read_rows, get_selected_param_values, started

SPLITS = ("train", "testA", "testB")


def of(query):
    return pytest.mark.parametrize("query", [query])


@pytest.fixture(scope="module")
def results(request, spark, data_root):
    with started(
        spark, f"{data_root}/sf0.001", get_selected_param_values(request, "query")
    ) as futures:
        yield futures


@pytest.fixture
def read(data_root):
    return lambda table_name: read_rows(f"{data_root}/sf0.001", table_name)


@pytest.fixture
def check(results, query):
    """Return a function asserting that the query's rows match a mapping of key columns to value columns."""

    def assert_matches(expected):
        key_length = len(next(iter(expected)))
        rows = [tuple(row.values()) for row in results[query].result().to_pylist()]
        assert Counter(row[:key_length] for row in rows) == Counter(expected.keys())
        for row in rows:
            assert row[key_length:] == tuple(
                map(about, expected[row[:key_length]])
            ), row[:key_length]

    return assert_matches


def about(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def tagged(rows, *splits):
    return [row for row in rows if row["train_test"] in splits]


def values(rows, column):
    return [value for row in rows if (value := number(row[column])) is not None]


def get_valid_labels(rows, label_col="label"):
    return [row[label_col] for row in rows if row[label_col] in (0, 1)]


def mean(numbers):
    return fmean(numbers) if numbers else None


def moments(numbers):
    return mean(numbers), stdev(numbers) if len(numbers) > 1 else None


def label_rates(rows):
    return (
        len(rows),
        mean(get_valid_labels(rows)),
        mean(get_valid_labels(rows, "label2")),
    )


def compute_bin_edges(rows, column):
    return np.unique(
        np.quantile(values(rows, column), np.arange(17) / 16)
        if values(rows, column)
        else []
    )


def band(value, edges):
    return -1 if number(value) is None else int(sum(edges[1:-1] < number(value)))


def assign_bin(value, edges):
    """Return the bin index using rounded edges: -1 if missing, -2 if below range and -3 if above range."""
    value, rounded = number(value), edges.round(4)
    if value is None or not len(edges) or not rounded[0] <= value <= rounded[-1]:
        return -1 if value is None else -3 if len(edges) and value > rounded[-1] else -2
    return int(sum(rounded[1:-1] <= value))


def get_latest_reports(reports):
    sorted_reports = sorted(
        reports, key=lambda row: (row["reported_at"], row["report_id"])
    )
    return {
        key: row
        for row in sorted_reports
        if None not in (key := (row["uid"], row["biz_date"]))
    }


def compute_user_tfidf(users):
    texts = [user["applist"] for user in users]
    return [
        (user["credit_risk"], weights)
        for user, weights in zip(users, brute_force.tfidf(texts, texts))
    ]


@of(scores.group_profile)
def test_group_profile(read, check):
    populations = {
        "train_test": SPLITS,
        "biz_date": SPLITS,
        "channel": ["testB"],
        "product": ["testB"],
    }
    expected = {}
    for column, splits in populations.items():
        groups = group_rows(
            tagged(read("loan_scores"), *splits), lambda row: row[column]
        )
        expected |= {
            (column, group): label_rates(rows)
            for group, rows in groups
            if group is not None
        }
    check(expected)


@of(scores.cutoff_sweep)
def test_cutoff_sweep(read, check):
    expected = {}
    scored = [row for row in read("loan_scores") if number(row["old_prob"]) is not None]
    for split, step in product(SPLITS, range(200)):
        confusion = Counter(
            (row["old_prob"] > step / 199, row["label"])
            for row in tagged(scored, split)
        )
        tp = confusion[True, 1]
        fp = confusion[True, 0]
        fn = confusion[False, 1]
        tn = confusion[False, 0]
        ratios = [
            (tp + tn, tp + fp + fn + tn),
            (tp, tp + fp),
            (tp, tp + fn),
            (2 * tp, 2 * tp + fp + fn),
        ]
        expected[split, step] = (
            step / 199,
            tp,
            fp,
            fn,
            tn,
            *(num / max(denom, 1) for num, denom in ratios),
        )
    check(expected)


@of(scores.compare_scores_common_rows)
def test_compare_scores_common_rows(read, check):
    expected = {}
    test_rows = [
        row for row in tagged(read("loan_scores"), "testB") if row["label"] in (0, 1)
    ]
    for pair in combinations(sorted(SCORES), 2):
        rows = [
            row
            for row in test_rows
            if all(number(row[name]) is not None for name in pair)
        ]
        auc_values, ks_values = zip(
            *(auc_ks(values(rows, name), get_valid_labels(rows)) for name in pair)
        )
        expected[pair] = len(rows), *auc_values, *ks_values
    check(expected)


@of(scores.score_band_profile)
def test_score_band_profile(read, check):
    expected = {}
    loans = tagged(read("loan_scores"), *SPLITS)
    for name in SCORES:
        edges = compute_bin_edges(tagged(loans, "train"), name)
        for key, rows in group_rows(
            loans, lambda row: (name, row["train_test"], band(row[name], edges))
        ):
            expected[key] = (
                len(rows),
                len(get_valid_labels(rows)),
                sum(get_valid_labels(rows)),
                mean(get_valid_labels(rows)),
            )
    check(expected)


@of(scores.auc_ks_latest_labels)
def test_auc_ks_latest_labels(read, check):
    expected = {}
    latest = get_latest_reports(
        row for row in read("loan_outcomes") if row["label"] in (0, 1)
    )
    for month, loans in group_rows(
        tagged(read("loan_scores"), *SPLITS), lambda row: row["biz_date"][:7]
    ):
        relabelled = [
            row | {"label": latest.get((row["uid"], row["biz_date"]), row)["label"]}
            for row in loans
        ]
        for name, (basis, rows) in product(
            SCORES, {"stored": loans, "latest": relabelled}.items()
        ):
            valid_rows = [
                row
                for row in rows
                if row["label"] in (0, 1) and number(row[name]) is not None
            ]
            expected[month, name, basis] = len(valid_rows), *auc_ks(
                values(valid_rows, name), get_valid_labels(valid_rows)
            )
    check(expected)


@of(updates.attach_labels)
def test_attach_labels(read, results, query):
    latest = get_latest_reports(read("loan_outcomes"))
    expected = Counter()
    for row in read("loan_scores"):
        if report := latest.get((row["uid"], row["biz_date"])):
            loan_fields = (
                row["uid"],
                row["biz_date"],
                row["train_test"],
                number(row["old_prob"]),
                number(row["old_prob2"]),
            )
            expected[
                *loan_fields, report["report_id"], report["label"], report["label2"]
            ] += 1
    assert (
        Counter(tuple(row.values()) for row in results[query].result().to_pylist())
        == expected
    )


@of(features.feature_moments)
def test_feature_moments(read, check):
    expected, loans = {}, read("loan_features")
    for pos, name in enumerate(FEATURES):
        valid_values = values(loans, name)
        expected[name, pos] = (
            len(valid_values),
            len(loans) - len(valid_values),
            *moments(valid_values),
        )
    check(expected)


@of(features.feature_bin_counts)
def test_feature_bin_counts(read, check):
    expected, loans = {}, read("loan_features")
    for name in FEATURES:
        edges = compute_bin_edges(loans, name)
        feature_values = [row[name] if len(edges) > 1 else None for row in loans]
        fitted = Counter(band(value, edges) for value in feature_values)
        applied = Counter(max(assign_bin(value, edges), -1) for value in feature_values)
        expected |= {
            (name, index): (fitted[index], applied[index])
            for index in [-1, *range(len(edges) - 1)]
        }
    check(expected)


@of(features.bin_label_rates)
def test_bin_label_rates(read, check):
    expected, loans = {}, read("loan_features")
    for name in FEATURES:
        edges = compute_bin_edges(loans, name)
        groups = group_rows(
            tagged(loans, *SPLITS),
            lambda row: (name, row["train_test"], band(row[name], edges)),
        )
        expected |= {key: label_rates(rows) for key, rows in groups}
    check(expected)


@of(features.feature_drift_by_month)
def test_feature_drift_by_month(read, check):
    expected, loans = {}, read("loan_features")
    for name in FEATURES:
        train_mean, train_std = moments(values(tagged(loans, "train"), name))
        for month, rows in group_rows(loans, lambda row: row["biz_date"][:7]):
            valid_values = values(rows, name)
            shift = (
                (mean(valid_values) - train_mean) / train_std
                if valid_values and train_std
                else None
            )
            expected[month, name] = (
                len(rows),
                1 - len(valid_values) / len(rows),
                *moments(valid_values),
                shift,
            )
    check(expected)


@of(features.feed_bin_shift)
def test_feed_bin_shift(read, check):
    expected = {}
    datasets = [
        read("loan_features"),
        list({row["msg_id"]: row for row in read("feature_feed")}.values()),
    ]
    for name in FEATURES:
        edges = compute_bin_edges(datasets[0], name)
        base, feed = (
            Counter(assign_bin(row[name], edges) for row in rows) for rows in datasets
        )
        for index in base | feed:
            expected[name, index] = (
                base[index],
                feed[index],
                base[index] / base.total(),
                feed[index] / feed.total(),
            )
    check(expected)


@of(apps.unseen_terms)
def test_unseen_terms(read, check):
    vocabulary = {
        term for row in read("app_lists") for term in brute_force.tokens(row["applist"])
    }
    uploads = {row["upload_id"]: row for row in read("app_uploads")}.values()
    term_rows = [
        row | {"term": term}
        for row in uploads
        for term in set(brute_force.tokens(row["applist"])) - vocabulary
    ]
    expected = {}
    for key, rows in group_rows(term_rows, lambda row: (row["term"],)):
        first_day = min(row["uploaded_at"] for row in rows).date().isoformat()
        expected[key] = (
            len(rows),
            len({row["user_id"] for row in rows} - {None}),
            len(rows) / len(uploads),
            first_day,
        )
    check(expected)


@of(apps.term_risk_profile)
def test_term_risk_profile(read, check):
    users = [
        (risk, weights)
        for risk, weights in compute_user_tfidf(read("app_lists"))
        if risk is not None
    ]
    term_rows = [
        (term, risk, weight)
        for risk, weights in users
        for term, weight in weights.items()
    ]
    class_counts = Counter(risk for risk, _ in users)
    term_counts = Counter(row[0] for row in term_rows)
    expected = {}
    for (term, risk), rows in group_rows(term_rows, lambda row: row[:2]):
        expected[term, risk] = (
            len(rows),
            len(rows) / term_counts[term],
            sum(row[2] for row in rows) / class_counts[risk],
        )
    check(expected)


@of(apps.term_auc_ks)
def test_term_auc_ks(read, check):
    users = [
        user
        for user in compute_user_tfidf(read("app_lists"))
        if user[0] in ("high", "low")
    ]
    labels = [int(risk == "high") for risk, _ in users]
    expected = {}
    for term in {term for _, weights in users for term in weights}:
        class_counts = Counter(risk for risk, weights in users if term in weights)
        metrics = auc_ks(
            [round(weights.get(term, 0), 9) for _, weights in users], labels
        )
        expected[term,] = class_counts["high"], class_counts["low"], *metrics
    check(expected)
