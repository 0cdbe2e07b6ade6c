"""Running totals and row numbers over groups that are too large for one task.

A window over a whole group sorts the group in a single task. Here each group is split into range buckets,
every bucket is summed independently, and only the bucket totals are accumulated across the group.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions.bins import Steps
from riskloom.functions.literals import array_literal
from riskloom.operators.reshape import with_step_function
from riskloom.operators.sketches import MIN_RANK_ERROR, sketch_quantiles
from riskloom.session import get_shuffle_partitions
from riskloom.sources.workspace import materialize

BUCKETS_PER_TASK = 4
MIN_BUCKET_ROWS = 2000

# monotonically_increasing_id stores the row number in this many low bits, and the partition ID above them.
ROW_NUMBER_BITS = 33


def bucket_count(spark: SparkSession) -> int:
    """Return the number of range buckets: a few per task, so that hash partitioning spreads them evenly."""
    return BUCKETS_PER_TASK * get_shuffle_partitions(spark)


def with_value_buckets(counts_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Add ``bucket``, the ascending range bucket index of ``value``, or -1 for null.

    Buckets hold roughly equal numbers of rows from ``values_df``, the source of ``counts_df``. Small tables get
    fewer buckets. Bucketing only balances the load and never affects results.
    """
    n_buckets = bucket_count(values_df.sparkSession)
    probabilities = [index / n_buckets for index in range(1, n_buckets)]
    quantiles_df = sketch_quantiles(
        values_df, ["value"], [], probabilities, max(2 / n_buckets, MIN_RANK_ERROR)
    )
    boundaries = []
    for row in quantiles_df.collect():
        stride = math.ceil(n_buckets * MIN_BUCKET_ROWS / row.n_values)
        boundaries = sorted(set(row.quantiles[stride - 1 :: stride]))
    return with_step_function(
        counts_df, "bucket", Steps(boundaries, range(len(boundaries) + 1), missing=-1)
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running sum ``<col>_through`` and the group total ``<col>_total`` for each of ``sum_cols``.

    Within each group, rows are ordered by the ``bucket`` column and then by ``order_by``. Each bucket gets
    a leading offset row with the sum of the preceding buckets, so no join or broadcast is needed.
    """
    group_window = Window.partitionBy(*group_by).orderBy("bucket")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # If a sort column is an aggregate, referencing it in both branches lets Spark reuse the shuffle that produced it.
    numeric_cols = [
        name for name in order_by if isinstance(df.schema[name].dataType, NumericType)
    ]
    offsets_df = (
        df.groupBy(*group_by, "bucket")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            *(F.min(name).alias(name) for name in numeric_cols),
        )
        .select(
            *group_by,
            "bucket",
            *numeric_cols,
            F.lit(False).alias("is_data"),
            *(
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in sum_cols
            ),
            *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
        )
    )
    running_window = (
        Window.partitionBy(*group_by, "bucket")
        .orderBy("is_data", *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_through": F.sum(name).over(running_window) for name in sum_cols
    }
    totals = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in sum_cols
    }
    combined_df = df.withColumn("is_data", F.lit(True)).unionByName(
        offsets_df, allowMissingColumns=True
    )
    return (
        combined_df.withColumns({**running_sums, **totals})
        .where("is_data")
        .drop("is_data", "bucket")
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add ``name``, the zero-based row index in the total order given by ``order_by`` columns of any type.

    Spark samples the range partition boundaries, so the sorted rows are materialized before partitions are counted.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id()),
        "sorted",
    )
    partition_id = F.shiftright(name, ROW_NUMBER_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    return sorted_df.withColumn(
        name,
        F.get(array_literal(offsets, "long"), partition_id)
        + F.col(name) % (1 << ROW_NUMBER_BITS),
    )
