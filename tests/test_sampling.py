"""Tests that splits, folds and shuffles have exact sizes and are deterministic for a given seed and input."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.sampling import (
    build_epoch_batches,
    with_duplicate_index,
    shuffle_examples,
    train_test_split,
    with_folds,
)
from riskloom.operators.validation import split_overlap
from tests.comparing import assert_same_rows, count_rows_by_value, get_query_plan


def held_out(df, **options):
    return {
        row.id
        for row in train_test_split(df, ["id"], **options).collect()
        if row.split == "test"
    }


@pytest.mark.parametrize("count", [0, 1, 15, 1001, 150_001])
def test_holdout_size_is_20_percent_rounded_up(spark, count):
    sizes = count_rows_by_value(train_test_split(spark.range(count), ["id"]), "split")
    assert (sizes["test",], sizes.total()) == (math.ceil(count / 5), count)


def test_split_depends_on_seed_not_partitioning(spark, configure):
    ids = spark.range(2000)
    holdout_ids = held_out(ids)
    assert all(
        60 < count < 140
        for count in Counter(row_id // 500 for row_id in holdout_ids).values()
    )
    assert held_out(ids, seed=7) != holdout_ids
    configure("spark.sql.shuffle.partitions", 33)
    assert held_out(ids.orderBy(F.desc("id")).repartition(3)) == holdout_ids


def test_split_avoids_shuffle_and_keeps_rows_with_same_key_together(spark):
    split_df = train_test_split(spark.range(990).selectExpr("id % 9 AS id"), ["id"])
    assert "Exchange" not in get_query_plan(split_df)
    assert set(count_rows_by_value(split_df).values()) == {110}
    assert count_rows_by_value(split_df, "split")["test",] == 220


def test_approximate_split_is_stable_when_rows_are_added(spark):
    before = held_out(spark.range(5000), exact=False)
    after = held_out(spark.range(9000), exact=False)
    assert 900 < len(before) < 1100
    assert before == {row_id for row_id in after if row_id < 5000}


def test_fold_sizes_differ_by_at_most_one(spark):
    assert sorted(
        count_rows_by_value(with_folds(spark.range(103), ["id"]), "fold").values()
    ) == [20, 20, 21, 21, 21]


def test_duplicate_index_is_contiguous_for_heavily_duplicated_row(spark):
    indexed_df = with_duplicate_index(
        spark.range(25_001).selectExpr("if(id = 0, 'once', NULL) AS uid")
    )
    assert count_rows_by_value(indexed_df) == Counter(
        [("once", 0), *((None, i) for i in range(25_000))]
    )


def test_each_epoch_reshuffles_all_rows(spark):
    df = spark.range(1500).selectExpr("if(id < 500, 0, id) AS uid")
    batched_df = build_epoch_batches(df, epochs=2, batch_size=400)
    orders = []
    for epoch in (0, 1):
        epoch_rows = sorted(row for row in batched_df.collect() if row.epoch == epoch)
        assert [row[1:4] for row in epoch_rows] == [
            (*divmod(pos, 400), pos < 1200) for pos in range(1500)
        ]
        orders.append([row.uid for row in epoch_rows])
        assert sorted(orders[-1]) == [0] * 500 + list(range(500, 1500))
    assert np.abs(np.corrcoef([*orders, range(1500)]) - np.eye(3)).max() < 0.1
    assert_same_rows(
        build_epoch_batches(df.repartition(3), epochs=2, batch_size=400), batched_df
    )


def test_shuffle_varies_by_epoch_and_is_reproducible_across_runs(spark):
    ids = spark.range(200)
    first_epoch, rerun, second_epoch = (
        shuffle_examples(df, ["id"], 4, 1, epoch).collect()
        for df, epoch in ((ids, 0), (ids.coalesce(1), 0), (ids, 1))
    )
    assert first_epoch == rerun != second_epoch
    assert sorted(first_epoch) == sorted(second_epoch)


def test_split_overlap_counts_shared_users_in_both_directions(table):
    rows = [("a", "train")] * 3 + [
        ("a", "testB"),
        ("b", "train"),
        ("b", "Test"),
        ("c", None),
        (None, "testB"),
    ]
    assert sorted(
        split_overlap(table(rows, "uid string, train_test string")).collect()
    ) == [
        ("testB", "testA", 1, 0, 1, 0),
        ("testB", "train", 1, 1, 1, 1),
        ("train", "testA", 2, 0, 4, 0),
        ("train", "testB", 2, 1, 4, 3),
    ]
