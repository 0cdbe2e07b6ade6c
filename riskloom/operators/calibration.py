"""Monotonic calibration of scores to probabilities using exact weighted isotonic regression.

The pool adjacent violators algorithm (PAVA) merges adjacent values until their bad rates are monotonic. Values
pooled within a range bucket are also pooled in the global solution, so buckets are processed independently in
parallel, and only the few remaining pools are merged across buckets. Values are never discretised or rounded.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import quoted, require_columns
from riskloom.functions.bins import Steps
from riskloom.functions.labels import is_known
from riskloom.functions.literals import array_literal, name_at
from riskloom.functions.numeric import to_number
from riskloom.operators.joins import BYTES_PER_ROW, lookup_join
from riskloom.operators.reshape import stack_values, with_step_function
from riskloom.operators.separation import class_weights, count_by_value
from riskloom.sources.workspace import distribute_package

POOL_SCHEMA = "pos int, value double, bad double, weight double"

# Approximate cap on pages of steps across all maps. Each page's start value is a literal in the query plan.
MAX_PAGES = 4096


def fit_calibration_maps(
    df: DataFrame,
    scores: Sequence[str],
    label: str,
    weight: str,
    decreasing_scores: Collection[str] = (),
) -> DataFrame:
    """Fit, for each ``score``, the monotonic step function that minimises weighted squared error against ``label``.

    Returns one row per zero-based ``step``, with its lowest fitted value ``start``, its ``prob`` and total ``weight``.
    Probabilities increase with the score, or decrease for those in ``decreasing_scores``. Only rows with a finite
    score, a known label and a positive weight are used; a score without such rows has no steps.
    """
    require_columns(df, [*scores, label, weight])
    distribute_package(df.sparkSession)
    row_weight = to_number(F.col(quoted(weight)), df.schema[weight].dataType)
    valid_df = df.where(is_known(label) & (row_weight > 0))
    values_df = stack_values(
        valid_df,
        scores,
        [F.col(quoted(label)).alias("label"), row_weight.alias("weight")],
    )
    counts_df = count_by_value(
        values_df.dropna(subset=["value"]),
        ["pos"],
        [class_weights("label", F.col("weight"))],
    )

    # Fit a decreasing map as an increasing map on the negated labels.
    is_decreasing = F.col("pos").isin(
        [pos for pos, score in enumerate(scores) if score in decreasing_scores]
    )
    bad = F.when(is_decreasing, -F.col("bad0")).otherwise(F.col("bad0"))
    pools_df = counts_df.select(
        "pos", "bucket", "value", bad.alias("bad"), F.expr("bad0 + good0 AS weight")
    )
    return _pool_within_buckets(
        _pool_within_buckets(pools_df).withColumn("bucket", F.lit(0))
    ).select(
        name_at(scores).alias("score"),
        (F.row_number().over(Window.partitionBy("pos").orderBy("value")) - 1).alias(
            "step"
        ),
        F.col("value").alias("start"),
        F.expr("abs(bad) / weight AS prob"),
        "weight",
    )


def apply_calibration_maps(
    df: DataFrame,
    maps_df: DataFrame,
    scores: Sequence[str],
    keep: Sequence[str],
    most_pages: int = MAX_PAGES,
) -> DataFrame:
    """Return one row per input row and ``score``, with ``keep`` and the calibrated ``prob`` from ``maps_df``.

    Uses the last step that starts at or below the value, falling back to the first step. ``prob`` is null if the
    value is missing or the score has no map. A binary search finds the value's page of steps and a join fetches
    that page, so ``df`` is shuffled only if the maps are too large to broadcast.
    """
    require_columns(df, keep)
    pos = (F.array_position(array_literal(scores, "string"), F.col("score")) - 1).cast(
        "int"
    )
    steps_df = maps_df.withColumn("pos", pos).where("pos >= 0")
    n_steps = steps_df.count()
    page = F.expr(f"int(step div {max(math.ceil(n_steps / most_pages), 1)}) AS page")
    start = (
        F.when(F.col("step") > 0, F.col("start")).otherwise(-math.inf).alias("start")
    )
    pages_df = steps_df.groupBy("pos", page).agg(
        F.sort_array(F.collect_list(F.struct(start, "prob"))).alias("steps")
    )

    page_starts = [[] for _ in scores]
    for score_pos, page_start in sorted(
        pages_df.where("page > 0").selectExpr("pos", "steps[0].start").collect()
    ):
        page_starts[score_pos].append(page_start)
    rules = [
        Steps(starts, range(len(starts) + 1), missing=-1) for starts in page_starts
    ]
    paged_df = with_step_function(stack_values(df, scores, keep), "page", rules)
    joined_df = lookup_join(
        paged_df,
        pages_df,
        ["pos", "page"],
        "left",
        lookup_bytes=n_steps * BYTES_PER_ROW,
    )
    matches = F.filter("steps", lambda step: step.start <= F.col("value"))
    return joined_df.select(
        *keep,
        name_at(scores).alias("score"),
        F.try_element_at(matches, F.lit(-1)).prob.alias("prob"),
    )


def _pool_within_buckets(pools_df: DataFrame) -> DataFrame:
    """Run PAVA per ``pos`` and ``bucket``. A task holds one batch and the accumulated pools, not the whole bucket."""
    sorted_df = pools_df.repartition("pos", "bucket").sortWithinPartitions(
        "pos", "bucket", "value"
    )
    return sorted_df.mapInArrow(_pool_bucket_batches, POOL_SCHEMA)


def _pool_bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (pos, _), chunks in groupby(_split_batches_by_bucket(batches), itemgetter(0)):
        pools = np.empty((0, 3))
        for _, chunk in chunks:
            pools = pool_adjacent_violators(np.concatenate([pools, chunk]))
        yield pa.record_batch(
            [np.full(len(pools), pos, np.int32), *pools.T],
            ["pos", "value", "bad", "weight"],
        )


def _split_batches_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Split batches wherever the score or the bucket changes."""
    for batch in filter(len, batches):
        keys = np.column_stack([batch["pos"], batch["bucket"]])
        pools = np.column_stack([batch["value"], batch["bad"], batch["weight"]])
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(keys[start]), pools[start:end]


def pool_adjacent_violators(pools: np.ndarray) -> np.ndarray:
    """Merge adjacent rows of (lowest value, bad, weight) until ``bad / weight`` is strictly increasing.

    Vectorised passes merge all non-increasing runs at once for as long as that removes many rows. A stack-based
    pass then finishes in linear time.
    """
    while True:
        rates = pools[:, 1] / pools[:, 2]
        run_starts = np.flatnonzero(np.diff(rates, prepend=-np.inf) > 0)
        if 4 * len(run_starts) >= 3 * len(pools):
            break
        pools = np.column_stack(
            [pools[run_starts, 0], np.add.reduceat(pools[:, 1:], run_starts)]
        )

    stack = []
    for value, bad, weight in pools.tolist():
        while stack and stack[-1][1] / stack[-1][2] >= bad / weight:
            value, prev_bad, prev_weight = stack.pop()
            bad, weight = bad + prev_bad, weight + prev_weight
        stack.append((value, bad, weight))
    return np.array(stack).reshape(-1, 3)
