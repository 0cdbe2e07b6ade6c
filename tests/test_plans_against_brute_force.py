"""Test built-in queries with no SQL equivalent on the lender's tables, using Python references or held-out rows."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.plans import (
    apps,
    apps_sql,
    examples,
    features,
    features_sql,
    networks,
    scores,
)
from riskloom.plans.lender import FEATURES, SCORES
from tests import brute_force, example_messages
from tests.comparing import read_rows, run_sql, get_selected_param_values, started
from tests.example_messages import ARRAY_FIELDS, INTEGER_FIELDS, STRING_FIELDS


def of(*queries):
    return pytest.mark.parametrize("query", queries)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    with started(
        spark, data_dir, get_selected_param_values(request, "query")
    ) as futures:
        yield futures


@pytest.fixture
def rows(results, query):
    return results[query].result().to_pylist()


def columns(rows, *names):
    return [tuple(row[name] for name in names) for row in rows]


def area(rows, score_col, label_col, positive_label=1):
    labelled_rows = [row for row in rows if row[label_col] not in (None, -1)]
    return brute_force.plain_auc(
        [row[score_col] for row in labelled_rows],
        [int(row[label_col] == positive_label) for row in labelled_rows],
    )


def is_scorable(example):
    vectors = [
        [brute_force.number(value) for value in example[name] or []]
        for name in ARRAY_FIELDS
    ]
    return None not in (example["uid"], example["biz_date"]) and all(
        len(x) == 12 and None not in x for x in vectors
    )


def is_trainable(example):
    label, label2, *sample_weights = (example[name] for name in INTEGER_FIELDS)
    return (
        is_scorable(example)
        and {label, label2} <= {0, 1}
        and None not in sample_weights
        and min(sample_weights) >= 0
    )


@pytest.fixture(scope="module")
def shards(data_dir):
    files = [
        file
        for file in read_rows(data_dir, "record_files")
        if file["path"].split("/")[-1].startswith("part")
    ]
    return {file["path"]: brute_force.read_frames(file["content"]) for file in files}


@pytest.fixture(scope="module")
def records(shards):
    """Return every valid message, decoded, with its path, folder and record number."""
    return [
        dict(
            example,
            path=path,
            folder=path.rpartition("/")[0],
            record_no=record_no,
            message=message,
        )
        for path, (messages, _) in shards.items()
        for record_no, message in enumerate(messages)
        if message is not None and (example := example_messages.decode(message))
    ]


def read_examples(data_dir):
    return [
        row
        | {
            name: list(
                map(brute_force.number, (row[f"{name}_str"] or "").split("#DD#"))
            )
            for name in ARRAY_FIELDS
        }
        for row in read_rows(data_dir, "packed_examples")
    ]


def read_weights(data_dir):
    return {
        row["tensor"]: np.reshape(row["vals"], row["shape"])
        for row in read_rows(data_dir, "net_weights")
    }


@pytest.fixture(scope="module")
def unpacked(data_dir):
    return read_examples(data_dir)


@pytest.fixture(scope="module")
def validation(unpacked):
    return [
        row for row in unpacked if is_trainable(row) and row["train_test"] == "testA"
    ]


@pytest.fixture(scope="module")
def weights(data_dir):
    return read_weights(data_dir)


def apply(weights, examples, masked_positions=()):
    inputs = np.array(columns(examples, *ARRAY_FIELDS))
    inputs[:, :, list(masked_positions)] = [[0], [1], [0]]
    return brute_force.network(weights, inputs.reshape(len(examples), -1))


def losses(probabilities, examples):
    return brute_force.log_loss(
        probabilities, *np.hsplit(np.array(columns(examples, *INTEGER_FIELDS)), 2)
    )


def assert_scored(rows, examples, weights):
    actual = sorted(columns(rows, "uid", "biz_date", "prob", "prob2"))
    expected = sorted(
        zip(columns(examples, "uid", "biz_date"), apply(weights, examples)[0].tolist())
    )
    assert [row[:2] for row in actual] == [key for key, _ in expected]
    np.testing.assert_allclose(
        [row[2:] for row in actual],
        [probs for _, probs in expected],
        rtol=1e-9,
        atol=1e-14,
    )


@of(examples.scan_record_files)
def test_scan_returns_every_scorable_record(rows, records):
    names = ["path", "record_no", *STRING_FIELDS, *INTEGER_FIELDS]
    expected = [
        (
            *(record[name] for name in names),
            is_trainable(record),
            pos,
            *(record[name][pos] for name in ARRAY_FIELDS),
        )
        for record in filter(is_scorable, records)
        for pos in range(12)
    ]
    assert Counter(columns(rows, *names, "trainable", "pos", *ARRAY_FIELDS)) == Counter(
        expected
    )


@of(examples.audit_record_files)
def test_audit_counts_every_frame(rows, shards, records, data_dir):
    assert sorted(columns(rows, "path")) == sorted(
        columns(read_rows(data_dir, "record_files"), "path")
    )
    for path, *actual in (row.values() for row in rows):
        (messages, status), valid_records = shards.get(path, ([], "ignored")), [
            x for x in records if x["path"] == path
        ]
        corrupt_counts = [
            messages.count(None),
            len(messages) - messages.count(None) - len(valid_records),
        ]
        assert actual == [
            status,
            len(messages),
            *corrupt_counts,
            sum(map(is_scorable, valid_records)),
            sum(map(is_trainable, valid_records)),
        ]


@of(examples.reshard_record_files)
def test_resharding_preserves_every_scorable_message(rows, records):
    scorable_messages = columns(filter(is_scorable, records), "folder", "message")
    expected = Counter(
        (folder, hashlib.sha256(message).hexdigest(), len(message))
        for folder, message in scorable_messages
    )
    assert {
        (row["folder"], row["digest"], row["n_bytes"]): row["copies"] for row in rows
    } == expected


@of(networks.score_record_files)
def test_dataset_folder_scores_match_reference(rows, records, weights):
    assert_scored(
        rows,
        [row for row in records if row["folder"] == "dataset" and is_scorable(row)],
        weights,
    )


@of(networks.multitask_validate)
def test_validation_metrics_match_reference(rows, validation, weights):
    probabilities, _ = apply(weights, validation)
    actual = sorted(
        columns(
            rows,
            "train_test",
            "target",
            "n_rows",
            "mean",
            "mean_prob",
            "loss",
            "auc",
            "ks",
        )
    )
    for row, label, label_probs, loss in zip(
        actual, INTEGER_FIELDS, probabilities.T, losses(probabilities, validation)
    ):
        y_true = [example[label] for example in validation]
        expected = (
            len(y_true),
            np.mean(y_true),
            label_probs.mean(),
            loss,
            *brute_force.auc_ks(label_probs, y_true),
        )
        assert (row[:2], row[2:]) == (("testA", label), pytest.approx(expected))


@of(networks.feature_ablation)
def test_ablation_losses_match_reference(rows, validation, weights):
    masked_probs = {
        pos: apply(weights, validation, {pos} - {-1})[0] for pos in range(-1, 12)
    }
    expected = {
        pos: losses(probabilities, validation).sum()
        for pos, probabilities in masked_probs.items()
    }
    assert dict(columns(rows, "pos", "total_loss")) == pytest.approx(expected)


@of(networks.greedy_feature_elimination)
def test_elimination_order_matches_reference(rows, validation, weights):
    eliminated = []
    for step, pos, loss in sorted(columns(rows, "step", "pos", "total_loss")):
        remaining = sorted(set(range(12)) - set(eliminated))
        candidate_losses = [
            losses(
                apply(weights, validation, [*eliminated, candidate])[0], validation
            ).sum()
            for candidate in remaining
        ]
        eliminated.append(remaining[np.argmin(candidate_losses)])
        assert (step, pos, loss) == (
            len(eliminated),
            eliminated[-1],
            pytest.approx(min(candidate_losses)),
        )
    assert len(eliminated) == 12


@of(networks.prediction_reasons)
def test_largest_effect_ranks_first_for_every_scorable_example(rows, unpacked, weights):
    scorable = list(filter(is_scorable, unpacked))
    baseline_probs, *masked_probs = (
        apply(weights, scorable, {pos} - {-1})[0][:, 0] for pos in range(-1, 12)
    )
    actual = [row["effect"] or 0 for row in rows if row["place"] in (1, None)]
    assert sorted(actual) == pytest.approx(
        sorted((baseline_probs - masked_probs).max(axis=0).clip(0))
    )


@of(networks.attention_by_input_pair)
def test_mean_attention_matches_reference(rows, unpacked, weights):
    actual = [
        row[-1]
        for row in sorted(
            columns(rows, "head", "query_pos", "key_pos", "mean_attention")
        )
    ]
    assert actual == pytest.approx(
        apply(weights, list(filter(is_scorable, unpacked)))[1].mean(axis=0).ravel()
    )


@of(networks.multitask_fit)
def test_training_uses_every_trainable_record_in_every_epoch(rows, records):
    split_sizes = Counter(x["folder"] for x in records if is_trainable(x))
    history = sorted(rows, key=lambda x: x["epoch"])
    expected = [
        (epoch, split_sizes["train"], split_sizes["testA"])
        for epoch in range(len(rows))
    ]
    assert columns(history, "epoch", "train_rows", "val_rows") == expected
    assert [row for row in history if row["is_best"]] == [
        min(history, key=lambda row: row["val_loss"])
    ]
    assert len(rows) == min(
        30, max(history, key=lambda row: row["train_auc"])["epoch"] + 6
    )


def test_training_on_largest_dataset_exceeds_auc_threshold(spark, data_root):
    history = networks.multitask_fit(spark, f"{data_root}/sf0.1").collect()
    assert (
        history[0].train_rows >= 4000 and max(row.train_auc for row in history) > 0.57
    )


def test_fine_tuning_updates_every_tensor_and_maintains_test_auc(spark, data_root):
    """Only the largest dataset has enough test rows to detect an AUC change of 0.03."""
    largest_data_dir = f"{data_root}/sf0.1"
    weights = read_weights(largest_data_dir)
    tuned_weights = {
        name: np.full(tensor.shape, np.nan) for name, tensor in weights.items()
    }
    for name, index, value in networks.multitask_fine_tune(
        spark, largest_data_dir
    ).collect():
        tuned_weights[name].flat[index] = value
    assert all(
        np.isfinite(tuned_weights[name]).all()
        and (tuned_weights[name] != weights[name]).any()
        for name in weights
    )
    test_rows = [
        row
        for row in read_examples(largest_data_dir)
        if is_trainable(row) and row["train_test"] == "testB"
    ]
    assert len(test_rows) > 1000
    for label, baseline_probs, tuned_probs in zip(
        INTEGER_FIELDS,
        apply(weights, test_rows)[0].T,
        apply(tuned_weights, test_rows)[0].T,
    ):
        y_true = [row[label] for row in test_rows]
        assert (
            brute_force.plain_auc(tuned_probs, y_true)
            > brute_force.plain_auc(baseline_probs, y_true) - 0.03
        )


@of(scores.approx_auc_ks)
def test_approximate_metrics_are_within_error_bound(rows, data_dir):
    loans = read_rows(data_dir, "loan_scores")
    assert len(rows) == 3 * len(SCORES)
    for row in rows:
        scores_and_labels = list(
            zip(
                *columns(
                    [x for x in loans if x["train_test"] == row["train_test"]],
                    row["score"],
                    "label",
                )
            )
        )
        assert row["n_rows"] == sum(
            map(len, brute_force.split_scores_by_class(*scores_and_labels))
        )
        assert (row["auc"], row["ks"]) == pytest.approx(
            brute_force.auc_ks(*scores_and_labels), abs=0.002
        )


@pytest.mark.parametrize(
    ("query", "error"),
    [
        (features.approx_feature_config, 0.001),
        (features.approx_quantiles_by_month, 0.005),
    ],
)
def test_approximate_edges_are_within_rank_error(rows, data_dir, error):
    values_by_group = defaultdict(list)
    for loan in read_rows(data_dir, "loan_features"):
        for feature in FEATURES:
            if (value := brute_force.number(loan[feature])) is not None:
                values_by_group[
                    loan["biz_date"][:7] if "month" in rows[0] else None, feature
                ].append(value)
    assert len(rows) == 17 * len(values_by_group)
    for row in rows:
        group = np.array(values_by_group[row.get("month"), row["feature"]])
        assert row["n_values"] == len(group)
        assert np.sum(group < row["edge"]) <= (row["i"] / 16 + error) * len(group) + 1
        assert np.sum(group <= row["edge"]) >= (row["i"] / 16 - error) * len(group) - 1


@of(apps.approx_vocabulary_size)
def test_approximate_vocabulary_size_is_within_tolerance(rows, data_dir):
    terms = run_sql(apps_sql.TOKENIZE, data_dir)["term"]
    row = min(rows, key=lambda row: row["source"])
    assert (row["tokens"], row["distinct_terms"]) == (
        len(terms),
        pytest.approx(len(terms.unique()), rel=0.05),
    )


@of(apps.tfidf_columns)
def test_most_common_apps_each_have_a_tfidf_column(rows, data_dir):
    user_ids, texts = zip(
        *columns(read_rows(data_dir, "app_lists"), "user_id", "applist")
    )
    tfidf_by_user = dict(zip(user_ids, brute_force.tfidf(texts, texts)))
    top_terms = Counter(
        sorted(term for term_weights in tfidf_by_user.values() for term in term_weights)
    ).most_common(20)
    assert sorted(row["user_id"] for row in rows) == sorted(user_ids)
    for row in rows:
        expected_weights = {
            f"app_{term}": tfidf_by_user[row["user_id"]].get(term, 0)
            for term, _ in top_terms
        }
        assert row == pytest.approx({"user_id": row["user_id"], **expected_weights})


@of(features.pack_features)
def test_packed_strings_deserialize_to_feature_vectors(rows, data_dir):
    actual = [
        (row["uid"], row["biz_date"], pos, *map(float, tokens))
        for row in rows
        for pos, tokens in enumerate(
            zip(
                *(row[f"{name}_str"].split("#DD#") for name in ARRAY_FIELDS),
                strict=True,
            )
        )
    ]
    expected = columns(
        run_sql(features_sql.FEATURE_VECTORS, data_dir).to_pylist(),
        "uid",
        "biz_date",
        "pos",
        *ARRAY_FIELDS,
    )
    assert Counter(actual) == Counter(expected)


@of(examples.epoch_batches)
def test_every_training_row_has_one_slot_per_epoch(rows, data_dir):
    train_rows = [
        loan
        for loan in read_rows(data_dir, "loan_features")
        if loan["train_test"] == "train"
    ]
    assert Counter(columns(rows, "uid", "biz_date")) == Counter(
        3 * columns(train_rows, "uid", "biz_date")
    )
    expected_slots = [
        (epoch, *divmod(row_index, 1024))
        for epoch in range(3)
        for row_index in range(len(train_rows))
    ]
    assert sorted(columns(rows, "epoch", "batch", "slot")) == expected_slots
