"""Tests for join correctness and partition balance on skewed data, where one key holds a third of the rows."""

import pytest

from riskloom.operators.joins import (
    BROADCAST_BYTES,
    latest,
    lookup_join,
    estimate_size_bytes,
    split_by_bloom_filter,
)
from tests.comparing import count_rows_by_value, max_partition_fraction, get_query_plan


@pytest.fixture
def facts(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(9000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 8, nullif(id % 1000, 1)) AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 2000, 2).selectExpr("int(id) AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    assert count_rows_by_value(
        lookup_join(facts, lookup, ["key"], how)
    ) == count_rows_by_value(facts.join(lookup, "key", how))


def test_hot_key_is_distributed_across_partitions(facts, lookup):
    assert max_partition_fraction(facts.join(lookup, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup_join(facts, lookup, ["key"], "left")) < 0.3


def test_lookup_is_broadcast_only_when_estimated_size_is_within_threshold(
    facts, lookup
):
    assert "Broadcast" in get_query_plan(
        lookup_join(
            facts, lookup, ["key"], lookup_bytes=estimate_size_bytes(lookup, "name")
        )
    )
    assert "Broadcast" not in get_query_plan(
        lookup_join(facts, lookup, ["key"], lookup_bytes=BROADCAST_BYTES + 1)
    )


@pytest.mark.parametrize(("words", "most_in_vain"), [(1, 1.0), (1000, 0.05)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    facts, lookup, words, most_in_vain
):
    candidates_df, unmatched_df = split_by_bloom_filter(facts, lookup, ["key"], words)
    match_counts = count_rows_by_value(
        facts.join(lookup, "key", "left_semi"), "id", "key"
    )
    assert count_rows_by_value(candidates_df) + count_rows_by_value(
        unmatched_df
    ) == count_rows_by_value(facts)
    assert match_counts <= count_rows_by_value(candidates_df)
    assert candidates_df.count() - match_counts.total() <= most_in_vain * (
        9000 - match_counts.total()
    )
    assert "hashpartitioning(key" not in get_query_plan(unmatched_df)


def test_latest_returns_entire_row_per_key_including_nulls(table):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tie"),
        ("a", 2, 2, None),
        ("a", 2, 2, None),
        ("b", None, 1, "only"),
    ]
    latest_df = latest(
        table(rows, "key string, time int, serial int, note string"),
        ["key"],
        ["time", "serial"],
    )
    assert sorted(latest_df.collect()) == [("a", 2, 2, None), ("b", None, 1, "only")]
