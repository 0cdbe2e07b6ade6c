"""Single-pass numeric summaries: exact counts and moments, and approximate quantiles with bounded rank error."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import quoted
from riskloom.functions.literals import array_literal
from riskloom.session import get_shuffle_partitions

# A KLL sketch of size k has a rank error of at most 2.296 / k ** 0.9723 with 99% confidence (Karnin, Lang and
# Liberty, 2016, as measured by Apache DataSketches). A safety factor of 4 gives about ten standard deviations.
ERROR_SCALE = 2.296
ERROR_POWER = 0.9723
SAFETY = 4
SMALLEST_SKETCH, LARGEST_SKETCH = 200, 65535
MIN_RANK_ERROR = 0.0002

TASKS_PER_MERGE = 16


def moments(values_df: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Compute ``size``, ``n_values``, ``mean``, sample ``std`` and ``extra_aggs`` per group of long-format values.

    Constant groups get their exact value as the mean and a standard deviation of 0, avoiding floating-point error.
    """
    n_values = F.count("value")
    is_constant = F.min("value") == F.max("value")
    return values_df.groupBy(*by).agg(
        F.count("*").alias("size"),
        n_values.alias("n_values"),
        F.when(is_constant, F.min("value")).otherwise(F.avg("value")).alias("mean"),
        F.when(
            n_values > 1, F.when(is_constant, 0.0).otherwise(F.stddev_samp("value"))
        ).alias("std"),
        *extra_aggs,
    )


def sketch_quantiles(
    df: DataFrame,
    names: Sequence[str],
    by: Sequence[str],
    ranks: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return the column index (``place``), ``n_values`` and ``quantiles`` per group and non-empty double column.

    For each target in ``ranks``, ``quantiles`` holds a value whose rank is within ``rank_error`` of it. Ranks 0
    and 1 give the exact minimum and maximum. On large clusters the sketches are merged in two stages, so that
    no single task has to merge a sketch from every input partition.
    """
    size = _sketch_size(rank_error)
    sketches = F.expr(
        f"array({', '.join(f'kll_sketch_agg_double({quoted(name)}, {size})' for name in names)})"
    )
    sketch_agg = F.posexplode(sketches).alias("place", "sketch")
    n_merge_groups = get_shuffle_partitions(df.sparkSession) // TASKS_PER_MERGE
    if n_merge_groups > 1:
        partial_df = (
            df.withColumn("merge_lane", F.spark_partition_id() % n_merge_groups)
            .groupBy(*by, "merge_lane")
            .agg(sketch_agg)
        )
        merged_df = partial_df.groupBy(*by, "place").agg(
            F.kll_merge_agg_double("sketch", size).alias("sketch")
        )
    else:
        merged_df = df.groupBy(*by).agg(sketch_agg)
    quantiles = F.kll_sketch_get_quantile_double("sketch", array_literal(ranks)).alias(
        "quantiles"
    )
    counts_df = merged_df.withColumn("n_values", F.kll_sketch_get_n_double("sketch"))
    return counts_df.where("n_values > 0").select(*by, "place", "n_values", quantiles)


def _sketch_size(rank_error: float) -> int:
    if rank_error < MIN_RANK_ERROR:
        raise ValueError(
            f"rank_error must be at least {MIN_RANK_ERROR}; use exact quantiles below that"
        )
    required_size = math.ceil((SAFETY * ERROR_SCALE / rank_error) ** (1 / ERROR_POWER))
    return min(max(required_size, SMALLEST_SKETCH), LARGEST_SKETCH)
