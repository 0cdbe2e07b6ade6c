"""Skew-resistant joins and deduplication by key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import quoted
from riskloom.functions.literals import array_literal
from riskloom.session import get_shuffle_partitions

# Keys are counted in this many hash slots per task, so few keys collide with a hot key and get salted with it.
HASH_SLOTS_PER_TASK = 32

# Broadcast size threshold, and the size of a narrow row in a join's hash table, excluding string data.
BROADCAST_BYTES = 64 << 20
BYTES_PER_ROW = 64

# Maximum Bloom filter size in 64-bit words, so it can be broadcast regardless of key cardinality.
BLOOM_FILTER_WORDS = BROADCAST_BYTES // BYTES_PER_ROW


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Aggregates map-side before the shuffle."""
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(*map(quoted, df.columns))


def estimate_size_bytes(lookup_df: DataFrame, *string_cols: str) -> int:
    """Estimate the join hash table size of a table with ``string_cols`` and a few numeric columns."""
    return (
        lookup_df.agg(
            F.sum(F.octet_length(F.concat_ws("", *string_cols)) + BYTES_PER_ROW)
        ).first()[0]
        or 0
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a ``lookup_df`` with at most one row per key. ``how`` is inner, left, left_semi or left_anti.

    The lookup is broadcast if ``lookup_bytes`` is within the broadcast threshold. Otherwise the keys of ``fact_df``
    are counted first; hot keys are salted across several tasks, and only their lookup rows are replicated.
    """
    if lookup_bytes is not None and lookup_bytes <= BROADCAST_BYTES:
        return fact_df.join(F.broadcast(lookup_df), list(keys), how)
    salt_factors = compute_salt_factors(fact_df, keys)
    if max(salt_factors) == 1:
        return fact_df.join(lookup_df, list(keys), how)

    n_salts = salt_factor(fact_df, keys, salt_factors)
    # The input partition ID spreads identical rows and, unlike a random salt, is deterministic across task retries.
    salted_df = fact_df.withColumn("salt", F.spark_partition_id() % n_salts)
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def compute_salt_factors(fact_df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Compute a salt factor per key hash slot, so that no salt gets more than half the average rows per task."""
    n_partitions = get_shuffle_partitions(fact_df.sparkSession)
    n_slots = n_partitions * HASH_SLOTS_PER_TASK
    slot_counts = dict(
        fact_df.groupBy(_hash_slot(fact_df, keys, n_slots)).count().collect()
    )
    max_rows_per_salt = max(sum(slot_counts.values()) / n_partitions / 2, 1)
    return [
        max(math.ceil(slot_counts.get(slot, 0) / max_rows_per_salt), 1)
        for slot in range(n_slots)
    ]


def salt_factor(
    fact_df: DataFrame, keys: Sequence[str], salt_factors: Sequence[int]
) -> Column:
    """Look up a key's factor from :func:`compute_salt_factors`. Works on either side of a join with ``fact_df``."""
    return F.get(
        array_literal(salt_factors, "int"), _hash_slot(fact_df, keys, len(salt_factors))
    )


def split_by_bloom_filter(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    n_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``fact_df`` into rows whose key may be in ``lookup_df`` and rows whose key is definitely not.

    Each lookup key sets one bit of a broadcast Bloom filter, so ``fact_df`` is not shuffled. The false positive
    rate grows with the number of keys, but there are no false negatives.
    """
    slot = _hash_slot(fact_df, keys, 64 * n_words)
    word, bit = F.shiftright(slot, 6), slot % 64
    hashed_df = lookup_df.select(word.alias("filter_word"), bit.alias("bit"))
    bloom_df = hashed_df.groupBy("filter_word").agg(
        F.expr("bit_or(shiftleft(1L, bit)) AS filter_bits")
    )
    joined_df = fact_df.join(
        F.broadcast(bloom_df), word == F.col("filter_word"), "left"
    )
    may_match = F.bit_get("filter_bits", bit).eqNullSafe(1)
    return tuple(
        joined_df.where(condition).drop(*bloom_df.columns)
        for condition in (may_match, ~may_match)
    )


def _hash_slot(fact_df: DataFrame, keys: Sequence[str], n_slots: int) -> Column:
    """Hash keys after casting to their ``fact_df`` types, since equal numbers of different types hash differently."""
    cast_keys = [F.col(key).try_cast(fact_df.schema[key].dataType) for key in keys]
    return F.pmod(F.xxhash64(*cast_keys), F.lit(n_slots)).cast("int")
