"""Seeded splits, folds and shuffles.

Random values are hashes of the seed and the row, so they do not depend on row order, partitioning or retries.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import quoted, require_columns
from riskloom.operators.ordering import bucket_count, with_running_totals
from riskloom.session import estimate_partition_count

COPIES_PER_BLOCK = 10_000

# Right shift for each pass of the radix selection that finds a hash by rank. Each pass resolves a longer prefix.
SEARCH_SHIFTS = (54, 44, 34, 24, 14, 0)


def draw(seed: int, *columns: str | Column) -> Column:
    """Return a pseudo-random 64-bit hash that depends only on the seed and the columns."""
    return F.xxhash64(F.lit(seed), *columns)


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index among duplicate rows, so that each duplicate gets its own hash.

    Duplicates are counted in one shuffle and then expanded in blocks. Only the blocks of heavily duplicated
    rows are repartitioned, which avoids the skew of indexing all of them in a single task.
    """
    columns = [quoted(name) for name in df.columns]
    first = F.col("first_copy")
    last = F.col("last_copy")
    counts_df = df.groupBy(*columns).agg((F.count("*") - 1).alias("last_copy"))
    blocks_df = counts_df.withColumn(
        "first_copy", F.explode(F.sequence(F.lit(0), last, F.lit(COPIES_PER_BLOCK)))
    )
    is_skewed = last >= COPIES_PER_BLOCK
    balanced_df = blocks_df.where(~is_skewed).union(
        blocks_df.where(is_skewed).repartition(
            estimate_partition_count(df), *columns, first
        )
    )
    copy_indices = F.sequence(first, F.least(first + (COPIES_PER_BLOCK - 1), last))
    return balanced_df.select(*columns, F.explode(copy_indices).alias("copy"))


def with_random_rank(
    df: DataFrame, keys: Sequence[str], seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based random rank (``place``) within each ``by`` group, and the group size (``n_rows``).

    ``keys`` must uniquely identify the rows within a group.
    """
    require_columns(df, [*by, *keys])
    leading_bits = (bucket_count(df.sparkSession) - 1).bit_length()
    hashed_df = df.withColumn("draw", draw(seed, *by, *keys))
    bucketed_df = hashed_df.withColumns(
        {"bucket": F.shiftright("draw", 64 - leading_bits), "one": F.lit(1)}
    )
    ranked_df = with_running_totals(bucketed_df, by, ["draw", *keys], ["one"])
    return ranked_df.selectExpr(
        *map(quoted, df.columns), "one_through - 1 AS place", "one_total AS n_rows"
    )


def is_held_out(
    df: DataFrame,
    keys: Sequence[str],
    test_share: float = 0.2,
    seed: int = 42,
    exact: bool = True,
) -> Column:
    """Return a predicate that selects the ``ceil(test_share * n)`` rows of ``df`` with the lowest key hashes.

    Rows with equal keys stay in the same split. The hash threshold is found in a few scans of the keys, without
    shuffling the rows. With ``exact=False`` no scan is needed and adding rows never reassigns existing ones,
    but the held-out fraction matches ``test_share`` only in expectation.
    """
    require_columns(df, keys)
    if not 0 < test_share < 1:
        raise ValueError("test_share must be between 0 and 1")
    if not exact:
        return draw(seed, *keys) < int((test_share - 0.5) * 2**64)
    return draw(seed, *keys) <= _find_draw_threshold(
        df.select(draw(seed, *keys).alias("draw")), Decimal(str(test_share))
    )


def _find_draw_threshold(hashes_df: DataFrame, fraction: Decimal) -> int:
    """Find the hash at the target rank by radix selection: count by prefix, then narrow to the matching bucket."""
    rank, max_hash = None, 0
    for shift in SEARCH_SHIFTS:
        prefix = F.shiftright("draw", shift)
        buckets = sorted(
            hashes_df.groupBy(prefix).agg(F.count("*"), F.max("draw")).collect()
        )
        rank = rank or math.ceil(fraction * sum(size for _, size, _ in buckets))
        for bucket_prefix, size, max_hash in buckets:
            if rank == size:
                return max_hash
            if rank < size:
                hashes_df = hashes_df.where(prefix == bucket_prefix)
                break
            rank -= size
    return max_hash


def train_test_split(
    df: DataFrame,
    keys: Sequence[str],
    test_share: float = 0.2,
    seed: int = 42,
    exact: bool = True,
) -> DataFrame:
    """Add a ``split`` column: ``test`` where :func:`is_held_out` is true, and ``train`` otherwise."""
    return df.withColumn(
        "split",
        F.when(is_held_out(df, keys, test_share, seed, exact), "test").otherwise(
            "train"
        ),
    )


def with_folds(
    df: DataFrame, keys: Sequence[str], n_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Randomly assign each row to a ``fold``. Fold sizes differ by at most 1."""
    ranked_df = with_random_rank(df, keys, seed)
    return ranked_df.withColumn("fold", (F.col("place") % n_folds).cast("int")).drop(
        "place", "n_rows"
    )


def build_epoch_batches(
    df: DataFrame, epochs: int, batch_size: int = 1024, seed: int = 2024
) -> DataFrame:
    """Repeat, reshuffle and batch the rows for each ``epoch``, adding ``batch``, ``slot`` and ``full_batch``."""
    repeated_df = with_duplicate_index(df).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    )
    return with_random_rank(
        repeated_df, [*df.columns, "copy"], seed, ["epoch"]
    ).selectExpr(
        "epoch",
        f"place div {batch_size} AS batch",
        f"int(place % {batch_size}) AS slot",
        f"place div {batch_size} < n_rows div {batch_size} AS full_batch",
        *map(quoted, df.columns),
    )


def shuffle_examples(
    df: DataFrame, keys: Sequence[str], n_shards: int, seed: int, epoch: int
) -> DataFrame:
    """Repartition the rows into ``n_shards`` partitions, each in a random order determined by the seed and epoch."""
    shuffle_key = draw(seed, F.lit(epoch), *keys)
    return df.repartition(n_shards, shuffle_key).sortWithinPartitions(shuffle_key)
