"""Range-partition documents by id into shards with roughly equal amounts of text."""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import array_literal
from riskloom.llm.batches import Batches
from riskloom.llm.documents import select_id_and_text
from riskloom.operators.ordering import with_running_totals, with_value_buckets
from riskloom.session import get_shuffle_partitions
from riskloom.sources.workspace import materialize

SHARD_BYTES = 4 << 20
RUN_BYTES = 6 << 20

# Shard boundaries are literals in the query plan, so cap the shard count and use larger shards on a huge corpus.
MAX_SHARDS = 1 << 18

# Per-row overhead added to the text size, so that empty texts also count toward the shard size.
ROW_BYTES = 16
MAX_DOC_ID = (1 << 63) - 1


def shard_in_order(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return ``shard``, ``doc_id`` and ``text``, sorted within partitions. Ids ascend across shards, nulls last.

    Boundaries come from exact running totals rather than sampling, so they are the same on every cluster.
    An id with more text than fits in a shard is salted by hash across several shards.
    """
    texts = select_id_and_text(docs).withColumn(
        "key", F.coalesce("doc_id", F.lit(MAX_DOC_ID))
    )
    sizes = materialize(
        texts.groupBy("key").agg(
            F.sum(F.octet_length("text") + ROW_BYTES).alias("size")
        ),
        "id-sizes",
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    shard_bytes = max(shard_bytes, total_bytes // MAX_SHARDS + 1)

    sizes_with_value = sizes.withColumn("value", F.col("key").cast("double"))
    running_totals = with_running_totals(
        with_value_buckets(sizes_with_value, sizes_with_value), [], ["key"], ["size"]
    )
    first_shard_sql = f"(size_through - size) div {shard_bytes}"
    n_shards_sql = f"greatest(size div {shard_bytes}, 1)"
    key_ranges = running_totals.groupBy(
        F.expr(first_shard_sql).alias("first"), F.expr(n_shards_sql).alias("ways")
    ).agg(F.min("key").alias("key"))
    boundaries = key_ranges.toArrow().sort_by("key")

    def get_boundary_value(column: str, index: Column) -> Column:
        return F.get(array_literal(boundaries[column].to_pylist(), "long"), index)

    indexed_texts = texts.withColumn("place", F.lit(0))
    range_index = F.col("place")
    for power in reversed(range(len(boundaries).bit_length())):
        candidate_index = range_index + (1 << power)
        indexed_texts = indexed_texts.withColumn(
            "place",
            F.when(
                get_boundary_value("key", candidate_index) <= F.col("key"),
                candidate_index,
            ).otherwise(range_index),
        )
    salt = F.pmod(
        F.xxhash64("text", F.spark_partition_id()),
        get_boundary_value("ways", range_index),
    )
    shard = get_boundary_value("first", range_index) + F.when(
        get_boundary_value("ways", range_index) > 1, salt
    ).otherwise(0)

    n_partitions = min(
        total_bytes // shard_bytes + 1, get_shuffle_partitions(docs.sparkSession)
    )
    sharded = indexed_texts.select(shard.cast("int").alias("shard"), "doc_id", "text")
    repartitioned = sharded.repartitionById(n_partitions, F.col("shard") % n_partitions)
    return repartitioned.sortWithinPartitions(
        "shard", F.asc_nulls_last("doc_id"), "text"
    )


def shard_runs(
    batches: Batches, run_bytes: int = RUN_BYTES
) -> Iterator[tuple[int, Batches]]:
    """Yield each shard in a partition as batches of about ``run_bytes``, independent of Spark's batch boundaries."""
    for shard, slices in groupby(_split_batches_by_shard(batches), itemgetter(0)):
        yield shard, _coalesce_batches(map(itemgetter(1), slices), run_bytes)


def _split_batches_by_shard(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["shard"]).run_ends.to_pylist()]
        ):
            yield batch["shard"][start].as_py(), batch[start:end]


def _coalesce_batches(batches: Batches, run_bytes: int) -> Batches:
    buffered, remaining_bytes = [], run_bytes
    for batch in batches:
        cumulative_bytes = (
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        ).cumsum(dtype=np.int64)
        while len(batch) and cumulative_bytes[-1] >= remaining_bytes:
            end = int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1
            yield pa.concat_batches([*buffered, batch[:end]])
            buffered = []
            remaining_bytes = run_bytes
            batch = batch[end:]
            cumulative_bytes = cumulative_bytes[end:] - cumulative_bytes[end - 1]
        if len(batch):
            buffered.append(batch)
            remaining_bytes -= cumulative_bytes[-1]
    if buffered:
        yield pa.concat_batches(buffered)
