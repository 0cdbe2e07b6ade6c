"""Tests that merges are idempotent, independent of batching and order, and leave the table unchanged on failure."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.columns import SchemaError
from riskloom.jobs import network, updates
from riskloom.jobs.app_lists import AppListStore
from riskloom.operators.feature_config import FeatureStats
from riskloom.operators.feature_vectors import feature_vectors
from riskloom.operators.tfidf import document_frequencies
from tests import brute_force, made_up
from tests.comparing import assert_same_rows, count_rows_by_value

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)
JANUARY, FEBRUARY = "2024-01-05", "2024-02-05"

STORED_SCHEMA = "uid string, biz_date string, label long, label2 long, debt double"
STORED_ROWS = [("a", JANUARY, 0, None, 1.0)] * 2 + [
    ("b", JANUARY, -1, 1, 2.0),
    ("a", FEBRUARY, 1, 1, 3.0),
]

FEED_SCHEMA = (
    "msg_id long, uid string, biz_date string, sent_at timestamp_ntz, debt double"
)
FEED_ROWS = [
    (9, "a", JANUARY, EARLY, 10.0),
    (1, "a", JANUARY, LATE, 11.0),
    (2, "a", JANUARY, LATE, None),
    (3, "A", "../2024", EARLY, 12.0),
    (4, "A", "../2024", LATE, 13.0),
    (5, None, JANUARY, LATE, 14.0),
]
LOAD_SCENARIOS = {
    "at once": [slice(None)],
    "backwards and repeated": [slice(2, None, 2), slice(0, 4), slice(0, 4)],
}


@pytest.mark.parametrize("loads", LOAD_SCENARIOS.values(), ids=LOAD_SCENARIOS)
def test_merge_upserts_latest_message_per_key(table, output, loads):
    feature_table = updates.create_feature_table(
        table(STORED_ROWS, STORED_SCHEMA), output
    )
    original_february_dir = feature_table.live_folders()["2024-02"]
    for batch_slice in loads:
        updates.merge_feature_feed(
            feature_table,
            table(FEED_ROWS[batch_slice], FEED_SCHEMA),
            ["debt"],
            f"{output}-quarantine",
        )
    assert count_rows_by_value(
        feature_table.read(), "uid", "biz_date", "label", "debt", "action", "msg_id"
    ) == {
        ("a", JANUARY, 0, None, "updated", 2): 2,
        ("b", JANUARY, -1, 2.0, "kept", None): 1,
        ("a", FEBRUARY, 1, 3.0, "kept", None): 1,
        ("A", "../2024", None, 13.0, "inserted", 4): 1,
    }
    assert feature_table.live_folders()["2024-02"] == original_february_dir


def test_writes_one_file_per_month_from_many_input_partitions(table, output):
    feature_table = updates.create_feature_table(
        table(STORED_ROWS * 50, STORED_SCHEMA).repartition(16), output
    )
    updates.merge_feature_feed(
        feature_table, table(FEED_ROWS, FEED_SCHEMA), ["debt"], f"{output}-quarantine"
    )
    assert (
        len(feature_table.read().inputFiles()) == len(feature_table.live_folders()) == 3
    )


def test_failed_merge_leaves_table_unchanged_and_next_merge_succeeds(
    spark, table, output
):
    feature_table = updates.create_feature_table(
        table(STORED_ROWS, STORED_SCHEMA), output
    )
    feed_df = table(FEED_ROWS, FEED_SCHEMA)
    counts_before = count_rows_by_value(feature_table.read())
    quarantine_path = f"{output}-quarantine"
    with pytest.raises(SchemaError, match="debt is string"):
        updates.merge_feature_feed(
            feature_table,
            feed_df.withColumn("debt", F.lit("1")),
            ["debt"],
            quarantine_path,
        )
    with pytest.raises(PySparkException, match="disk full"):
        feature_table.replace_months(
            feature_table.read().withColumn(
                "debt", F.expr("if(uid = 'b', raise_error('disk full'), 0D)")
            )
        )
    with pytest.raises(FileExistsError):
        updates.create_feature_table(table([], STORED_SCHEMA), output)
    assert count_rows_by_value(feature_table.read()) == counts_before
    updates.merge_feature_feed(feature_table, feed_df, ["debt"], quarantine_path)
    assert (
        feature_table.read().count(),
        count_rows_by_value(spark.read.parquet(quarantine_path)),
    ) == (5, {FEED_ROWS[-1]: 1})


def test_refresh_vectors_uses_saved_feature_config(table, output):
    config = [FeatureStats("debt", mean=1.0, std=2.0)]
    vectors_df = feature_vectors(
        table(STORED_ROWS, STORED_SCHEMA), config, ["uid", "biz_date"]
    )
    vector_table = updates.create_feature_table(vectors_df, output)
    for batch_slice in LOAD_SCENARIOS["backwards and repeated"]:
        updates.refresh_vectors(
            vector_table, table(FEED_ROWS[batch_slice], FEED_SCHEMA), config
        )
    actual = count_rows_by_value(
        vector_table.read().selectExpr("uid", "msg_id", "f[0]", "f_nan[0]")
    )
    assert actual == {
        ("a", 2, 0, 1): 2,
        ("b", None, 0.5, 0): 1,
        ("a", None, 1, 0): 1,
        ("A", 4, 6, 0): 1,
    }


@pytest.mark.parametrize("loads", LOAD_SCENARIOS.values(), ids=LOAD_SCENARIOS)
def test_merge_keeps_latest_non_null_value_per_label(table, output, loads):
    schema = "report_id long, uid string, biz_date string, reported_at timestamp_ntz, label long, label2 long"
    reports = [
        (9, "a", JANUARY, EARLY, 0, 1),
        (1, "b", JANUARY, LATE, None, None),
        (2, "a", JANUARY, LATE, 1, None),
        (3, "nobody", JANUARY, LATE, 1, 1),
        (4, "a", None, LATE, 0, 0),
    ]
    label_table = updates.create_label_table(table(STORED_ROWS, STORED_SCHEMA), output)
    for batch_slice in loads:
        updates.merge_label_reports(
            label_table, table(reports[batch_slice], schema), f"{output}-quarantine"
        )
        unmatched_df = label_table.spark.read.parquet(f"{output}-quarantine")
        assert count_rows_by_value(unmatched_df) == Counter(
            report for report in reports[batch_slice] if report[0] in (3, 4)
        )
    actual = count_rows_by_value(label_table.read(), "uid", "label", "label2", "debt")
    assert actual == {("a", 1, 1, 1): 2, ("b", -1, 1, 2): 1, ("a", 1, 1, 3): 1}


def test_rescoring_batch_keeps_highest_risk_prediction_per_key(spark, table, output):
    rows = [(f"u{i % 4}", *row[1:]) for i, row in enumerate(made_up.examples(20))]
    batches = {
        "a": [*map(made_up.packed, rows[:12]), (None,) * 10],
        "b": list(map(made_up.packed, rows[12:])),
    }
    for batch_id in "baa":
        network.score_load(
            table(batches[batch_id], made_up.PACKED_SCHEMA),
            batch_id,
            made_up.weights(),
            output,
        )
    probabilities = brute_force.network(
        made_up.weights(), made_up.build_input_matrix(rows)
    )[0].tolist()
    predictions = sorted(network.predictions_table(spark, output).read().collect())
    assert [row[2:] for row in predictions] == [
        pytest.approx(max(probabilities[key::4])) for key in range(4)
    ]
    assert spark.read.parquet(f"{output}/quarantine").count() == 1


def test_incremental_vocabulary_update_matches_full_refit(spark, table, output):
    store = AppListStore(spark, output)
    store.create(
        table(
            [(1, "chat rare", "low"), (2, "chat bank", "high"), (3, None, None)],
            made_up.USER_SCHEMA,
        )
    )
    schema = "upload_id long, user_id long, uploaded_at timestamp_ntz, applist string"
    newer_uploads = [
        (1, 1, LATE, None),
        (2, 4, LATE, "Bank new NEW"),
        (3, None, LATE, "anonymous"),
    ]
    for batch in (
        newer_uploads,
        [(9, 1, EARLY, "stale"), (8, 3, EARLY, "chat"), *newer_uploads],
    ):
        store.merge(table(batch, schema), f"{output}-quarantine")
    app_lists = sorted(store.lists().collect())
    assert app_lists == [
        (1, None, "low"),
        (2, "chat bank", "high"),
        (3, "chat", None),
        (4, "Bank new NEW", None),
    ]
    assert_same_rows(
        store.vocabulary().drop("idx"), document_frequencies(store.lists(), "applist")
    )
