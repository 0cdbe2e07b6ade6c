"""Tests for how much data the driver collects when summing per-partition results."""

import numpy as np
import pytest
from pyspark import TaskContext

from riskloom.models import arrays


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the size in bytes of each Arrow table collected during the test."""
    sizes, dataframe_cls = [], type(spark.range(1))
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        result = original_to_arrow(df)
        sizes.append(result.nbytes)
        return result

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


def sum_partitions(spark, num_partitions):
    def generate_partial_sums(batches):
        list(batches)
        return [
            np.random.default_rng(TaskContext.get().partitionId())
            .normal(size=10**6)
            .astype(np.float32)
        ]

    df = spark.range(num_partitions, numPartitions=num_partitions)
    return arrays.sum_over_partitions(
        df, num_partitions, generate_partial_sums, [np.zeros(10**6, np.float32)]
    )[0]


def test_collected_size_does_not_grow_with_partitions_and_sums_match_direct_collect(
    spark, collected, monkeypatch
):
    five_partition_sum = sum_partitions(spark, 5)
    _ = sum_partitions(spark, 10)
    assert collected == pytest.approx([8e6, 8e6], rel=0.01)
    monkeypatch.setattr(arrays, "COLLECT_BYTES", arrays.GATHER_BYTES)
    np.testing.assert_array_equal(sum_partitions(spark, 5), five_partition_sum)
