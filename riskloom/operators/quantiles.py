"""Exact and approximate equal-frequency bin edges for multiple columns.

Exact edges take two scans and no global sort. The first scan uses a sketch to estimate a narrow bracket around
each target rank, splitting a column's range into segments that alternate between gaps and brackets. The second
aggregates each gap to one row, and counts by distinct value for the few percent of values inside brackets. The
target ranks are then looked up in those counts. Sketch accuracy affects only performance, never the result.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.functions.bins import Steps, just_above
from riskloom.functions.literals import array_literal
from riskloom.operators.reshape import coerce_numeric, stack_values, with_step_function
from riskloom.operators.sketches import MIN_RANK_ERROR, sketch_quantiles
from riskloom.session import get_shuffle_partitions
from riskloom.sources.tables import inline_table

DEFAULT_BINS = 16

# Half-width of the bracket around a target rank, as a fraction of the value count.
BRACKET_MARGIN = 0.001

# Roughly the number of values that the most accurate sketch retains within one bracket.
MAX_CUTS_PER_BRACKET = 256

# Below this count a bracket would span too few ranks, so the whole column is counted by distinct value.
MIN_VALUES_TO_BRACKET = 10_000

# Additive aggregates: count, sum of values, sum of offsets from the median, and sum of squared offsets.
SUM_COLUMNS = ("n", "total", "offsets", "squares")


@dataclass(frozen=True)
class Distribution:
    """A column's mean, sample standard deviation, distinct quantile edges, and right-closed bin sizes."""

    mean: float | None = None
    std: float | None = None
    edges: Sequence[float] = ()
    bin_sizes: Sequence[int] = ()


def compute_exact_distributions(
    df: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> list[Distribution]:
    """Compute the distribution of each column's finite values. Quantiles are linearly interpolated."""
    if not 1 <= bins < 0.5 / BRACKET_MARGIN:
        raise ValueError(f"bins must be between 1 and {int(0.5 / BRACKET_MARGIN) - 1}")
    medians, steps = _estimate_brackets(df, columns, bins)
    values_df = with_step_function(
        stack_values(df, columns).where("value IS NOT NULL"), "stretch", steps
    )
    stats_df = _aggregate_segments(values_df, medians).persist()
    try:
        segments = _summarize_segments(stats_df)
        order_stats = _look_up_ranks(values_df, stats_df, segments, bins)
    finally:
        stats_df.unpersist()
    return [
        _build_distribution(segments[pos], order_stats[pos], bins)
        for pos in range(len(columns))
    ]


def compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Return each column's distinct exact bin edges as rows of ``feature``, zero-based ``idx`` and ``edge``."""
    distributions = zip(columns, compute_exact_distributions(df, columns, bins))
    rows = [
        (name, idx, edge)
        for name, dist in distributions
        for idx, edge in enumerate(dist.edges)
    ]
    return inline_table(df.sparkSession, rows, "feature string, idx int, edge double")


def approximate_quantile_edges(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    rank_error: float,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Estimate ``bins + 1`` ascending ``edges`` per group and non-empty column (``pos``) in a single scan.

    The outer edges are the exact minimum and maximum; the others are within ``rank_error`` of their target rank.
    The result also includes the value count, ``n_values``.
    """
    ranks = [edge / bins for edge in range(bins + 1)]
    quantiles_df = sketch_quantiles(
        coerce_numeric(df, columns), columns, by, ranks, rank_error
    )
    return quantiles_df.withColumnsRenamed({"place": "pos", "quantiles": "edges"})


def _estimate_brackets(
    df: DataFrame, columns: Sequence[str], bins: int
) -> tuple[list[float], list[Steps]]:
    """Estimate each column's median and value-to-segment step function (first scan). Gaps have negative IDs."""
    # On large clusters, subdivide each bracket so that its values are spread across several tasks.
    cuts_per_bracket = min(
        2 + get_shuffle_partitions(df.sparkSession) // 32, MAX_CUTS_PER_BRACKET
    )
    offsets = np.linspace(-BRACKET_MARGIN, BRACKET_MARGIN, cuts_per_bracket)
    ranks = [
        0.5,
        *(edge / bins + offset for edge in range(1, bins) for offset in offsets),
    ]
    rank_error = max(2 * BRACKET_MARGIN * min(16 / cuts_per_bracket, 1), MIN_RANK_ERROR)
    quantiles_df = sketch_quantiles(
        coerce_numeric(df, columns), columns, [], ranks, rank_error
    )

    medians = [0.0] * len(columns)
    steps = [Steps([], [0])] * len(columns)
    for pos, n_values, (median, *bounds) in quantiles_df.collect():
        medians[pos] = median
        if n_values >= MIN_VALUES_TO_BRACKET:
            segment_ids = [
                idx if idx % cuts_per_bracket else -1 - idx
                for idx in range(len(bounds) + 1)
            ]
            cuts = (
                just_above(bound) if segment < 0 else bound
                for bound, segment in zip(bounds, segment_ids[1:])
            )
            steps[pos] = Steps(list(accumulate(cuts, max)), segment_ids)
    return medians, steps


def _aggregate_segments(values_df: DataFrame, medians: Sequence[float]) -> DataFrame:
    """Compute the min, max and ``SUM_COLUMNS`` per gap and per distinct value in a bracket (second scan)."""
    offset = F.col("value") - F.get(array_literal(medians), "pos")
    return values_df.groupBy(
        "pos", "stretch", F.expr("if(stretch < 0, NULL, value)").alias("bracketed")
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("n"),
        F.sum("value").alias("total"),
        F.sum(offset).alias("offsets"),
        F.sum(offset * offset).alias("squares"),
    )


def _summarize_segments(stats_df: DataFrame) -> dict[int, list[Row]]:
    """Collect each segment's min, max and ``SUM_COLUMNS``, keyed by ``pos`` and sorted by ascending value."""
    aggs = [
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
    ]
    segments = defaultdict(list)
    for row in sorted(
        stats_df.groupBy("pos", "stretch").agg(*aggs).collect(), key=lambda row: row.low
    ):
        segments[row.pos].append(row)
    return segments


def _interpolation_ranks(n_values: int, bins: int) -> list[tuple[int, int, float]]:
    """Return the lower rank, upper rank and interpolation fraction for each interior quantile."""
    positions = (divmod((n_values - 1) * edge, bins) for edge in range(1, bins))
    return [
        (lower_rank, lower_rank + (remainder > 0), remainder / bins)
        for lower_rank, remainder in positions
    ]


def _look_up_ranks(
    values_df: DataFrame,
    stats_df: DataFrame,
    segments: Mapping[int, list[Row]],
    bins: int,
) -> dict[int, dict[int, Row]]:
    """Look up the ``value`` and its inclusive cumulative count (``through``) for each ``pos`` and target rank."""
    ranks_by_segment = defaultdict(set)
    for pos, rows in segments.items():
        *starts, n_values = accumulate((row.n for row in rows), initial=0)
        for lower_rank, upper_rank, _ in _interpolation_ranks(n_values, bins):
            for rank in (lower_rank, upper_rank):
                idx = bisect_right(starts, rank) - 1
                ranks_by_segment[pos, rows[idx].stretch, starts[idx]].add(rank)

    # Safe to broadcast: there are at most two target segments per bin and column, regardless of data size.
    target_rows = [(*key, sorted(ranks)) for key, ranks in ranks_by_segment.items()]
    schema = "pos int, stretch int, start long, ranks array<long>"
    keys = ["pos", "stretch"]
    targets_df = F.broadcast(inline_table(values_df.sparkSession, target_rows, schema))
    if all(segment >= 0 for _, segment, _ in ranks_by_segment):
        counts_df = stats_df.selectExpr(*keys, "bracketed AS value", "n")
    else:
        # Very rarely, a target rank falls outside the estimated brackets. A third scan counts its gap by value.
        counts_df = (
            values_df.join(targets_df, keys, "left_semi")
            .groupBy(*keys, "value")
            .agg(F.count("*").alias("n"))
        )

    window = (
        Window.partitionBy(*keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = counts_df.join(targets_df, keys).withColumn(
        "through", F.col("start") + F.sum("n").over(window)
    )
    matched_df = cumulative_df.withColumn("rank", F.explode("ranks")).where(
        "rank >= through - n AND rank < through"
    )
    order_stats = defaultdict(dict)
    for row in matched_df.select("pos", "rank", "value", "through").collect():
        order_stats[row.pos][row.rank] = row
    return order_stats


def _build_distribution(
    segments: Sequence[Row], order_stats: Mapping[int, Row], bins: int
) -> Distribution:
    if not segments:
        return Distribution()
    n, total, sum_offsets, sum_squares = (
        sum(row[name] for row in segments) for name in SUM_COLUMNS
    )
    low, high = segments[0].low, segments[-1].high
    if low == high:
        return Distribution(low, 0.0 if n > 1 else None, (low,))

    cumulative_by_edge = {high: n}
    for lower_rank, upper_rank, fraction in _interpolation_ranks(n, bins):
        left = order_stats[lower_rank]
        right = order_stats[upper_rank]
        edge = min(left.value + (right.value - left.value) * fraction, right.value)
        cumulative_by_edge[edge] = left.through if edge < right.value else right.through
    # The lowest edge is the first bin's inclusive lower bound, so its cumulative count is set to 0.
    edges, cumulative_counts = zip(*sorted((cumulative_by_edge | {low: 0}).items()))
    # The median is within one standard deviation of the mean, so this subtraction is numerically stable.
    sum_squared_deviations = (
        sum_squares - sum_offsets * sum_offsets / n
        if math.isfinite(sum_squares)
        else math.inf
    )
    bin_sizes = tuple(end - start for start, end in pairwise(cumulative_counts))
    return Distribution(
        total / n, math.sqrt(max(sum_squared_deviations, 0) / (n - 1)), edges, bin_sizes
    )
