"""Pearson correlations between all features, using pairwise-complete observations.

All pairs are computed in one scan. Each task aggregates its rows into centred sums with a few matrix products, so
only one row per task and feature pair is shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import quoted
from riskloom.operators.reshape import coerce_numeric
from riskloom.sources.workspace import distribute_package

# Features are scaled to stay below 2 to this power, so squares neither overflow nor underflow, even with outliers.
MAX_EXPONENT = 470

# A centred sum of squares below this fraction of the uncentred sum is unreliable due to catastrophic cancellation.
MIN_VARIANCE_RATIO = 1e-4

PER_FEATURE_STATS = ("origin", "offset", "square")
PAIR_SCHEMA = "a long, b long, n double, product double, " + ", ".join(
    f"{name}_{side} double" for name in PER_FEATURE_STATS for side in "ab"
)


class PairSums(NamedTuple):
    """Pairwise statistics. Entry ``[a, b]`` describes feature ``a`` over the ``n`` rows that also have feature ``b``.

    The mean is stored as an ``offset`` from a nearby ``origin`` to preserve precision when it is far from zero.
    """

    n: np.ndarray
    origin: np.ndarray
    offset: np.ndarray
    square: np.ndarray
    product: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "PairSums":
        """Compute the sums for a matrix with one column per feature and NaN for missing values."""
        present = ~np.isnan(rows)
        medians = np.array(
            [
                np.median(col[valid]) if valid.any() else 0.0
                for col, valid in zip(rows.T, present.T)
            ]
        )
        shifted = np.where(present, rows - medians, 0)
        mask = present.astype(float)
        n = mask.T @ mask
        total = shifted.T @ mask
        sum_squares = np.square(shifted).T @ mask
        offset = total / np.maximum(n, 1)
        origin = np.repeat(medians[:, None], len(medians), axis=1)
        sums = cls(
            n,
            origin,
            offset,
            sum_squares - offset * total,
            shifted.T @ shifted - offset * total.T,
        )

        imprecise = sums.square < MIN_VARIANCE_RATIO * sum_squares
        for a, b in np.argwhere(np.triu(imprecise | imprecise.T, 1)):
            complete_rows = rows[:, [a, b]][present[:, a] & present[:, b]]
            idx = ([a, b], [b, a])
            origin[idx], offset[idx] = complete_rows[0], (
                complete_rows - complete_rows[0]
            ).mean(axis=0)
            centred = complete_rows - origin[idx] - offset[idx]
            sums.square[idx], sums.product[idx] = (
                np.square(centred).sum(axis=0),
                centred[:, 0] @ centred[:, 1],
            )
        return sums

    def merge(self, other: "PairSums") -> "PairSums":
        """Combine the partial sums of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        origin = np.where(self.n > 0, self.origin, other.origin)
        delta = other.origin - origin + other.offset - self.offset
        shift = delta * (other.n / np.maximum(n, 1))
        square = self.square + other.square + self.n * shift * delta
        return PairSums(
            n,
            origin,
            self.offset + shift,
            square,
            self.product + other.product + self.n * shift * delta.T,
        )


def correlations(
    df: DataFrame, features: Sequence[str], max_abs_values: Sequence[float]
) -> DataFrame:
    """Compute the ``correlation`` of each pair of features at positions ``a`` < ``b``.

    ``max_abs_values`` holds each feature's maximum absolute value. The correlation is 0 if either feature is
    constant on the rows where both are present. Pairs with no such rows are omitted.
    """
    distribute_package(df.sparkSession)
    exponents = np.array(
        [MAX_EXPONENT - math.frexp(value)[1] for value in max_abs_values]
    )

    def compute_batch_sums(batch: pa.RecordBatch) -> PairSums:
        rows = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        ).T
        return PairSums.of(np.ldexp(rows, exponents))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        empty_sums = PairSums.of(np.empty((0, len(exponents))))
        sums = reduce(PairSums.merge, map(compute_batch_sums, batches), empty_sums)
        a, b = np.nonzero(np.triu(sums.n, 1))
        indices = {"a": (a, b), "b": (b, a)}
        stats = {
            f"{name}_{side}": getattr(sums, name)[idx]
            for name in PER_FEATURE_STATS
            for side, idx in indices.items()
        }
        yield pa.record_batch(
            {"a": a, "b": b, "n": sums.n[a, b], "product": sums.product[a, b], **stats}
        )

    aliased_cols = [
        F.col(quoted(name)).alias(f"x{pos}") for pos, name in enumerate(features)
    ]
    partials_df = (
        coerce_numeric(df, features)
        .select(*aliased_cols)
        .mapInArrow(aggregate_partition, PAIR_SCHEMA)
    )
    window = Window.partitionBy("a", "b")
    n = F.col("n")
    for side in "ab":
        relative_origin = F.col(f"origin_{side}") - F.min(f"origin_{side}").over(window)
        partials_df = partials_df.withColumn(
            f"mean_{side}", relative_origin + F.col(f"offset_{side}")
        )
    mean_deltas = {
        f"gap_{side}": F.col(f"mean_{side}")
        - F.sum(n * F.col(f"mean_{side}")).over(window) / F.sum(n).over(window)
        for side in "ab"
    }
    norm_a, norm_b = (
        F.expr(f"sqrt(sum(square_{side} + n * gap_{side} * gap_{side}))")
        for side in "ab"
    )
    corr = F.coalesce(
        F.try_divide(F.expr("sum(product + n * gap_a * gap_b)"), norm_a * norm_b),
        F.lit(0.0),
    )
    clipped_corr = F.greatest(F.least(corr, F.lit(1.0)), F.lit(-1.0))
    return (
        partials_df.withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(clipped_corr.alias("correlation"))
    )
