"""Helpers for converting Spark partitions to NumPy matrices and aggregating per-partition results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import LABELS, VECTORS, WEIGHTS
from riskloom.sources.workspace import distribute_package

# Maximum bytes of partial results that any process receives at once.
GATHER_BYTES = 128 << 20

# Partial results up to this total size are collected directly to the driver to avoid a shuffle.
COLLECT_BYTES = 16 << 20

# Block size, chosen so that a few blocks fit in one core's cache, and the CPU cache line size.
BLOCK_BYTES, CACHE_LINE_BYTES = 128 << 10, 64

CHUNK_SCHEMA = "array int, start long, partition int, content binary"


@contextmanager
def unbuffered() -> Iterator[None]:
    """Prevent NumPy from buffering broadcast operands, which triples the cost of scaling matrix rows."""
    with np.errstate():
        np.setbufsize(256)
        yield


def aligned_empty(shape: Sequence[int], dtype: np.dtype) -> np.ndarray:
    """Like ``np.empty``, but cache-line aligned so that SIMD instructions do not straddle two cache lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)


def row_ranges(array: np.ndarray) -> list[slice]:
    """Return row slices small enough for each block to stay in the CPU cache across consecutive operations."""
    rows_per_block = max(BLOCK_BYTES // max(array[:1].nbytes, 1), 1)
    return [
        slice(start, start + rows_per_block)
        for start in range(0, len(array), rows_per_block)
    ]


def model_inputs(element_type: str = "double") -> Column:
    """Concatenate the three feature arrays into a single ``inputs`` column."""
    return F.concat(*VECTORS).cast(f"array<{element_type}>").alias("inputs")


def model_columns(element_type: str = "double") -> list[Column]:
    """Return the ``inputs`` column and the two-element array columns ``labels`` and ``weights``."""
    pairs = {"labels": LABELS, "weights": WEIGHTS}
    arrays = [
        F.array(*columns).cast(f"array<{element_type}>").alias(name)
        for name, columns in pairs.items()
    ]
    return [model_inputs(element_type), *arrays]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list."""
    if not np.all(column.value_lengths().to_numpy(zero_copy_only=False) == width):
        raise ValueError(
            f"every example must have {width} numbers here; validate the examples first"
        )
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def to_list_array(rows: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel()
    )


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Resize a stream of batches so that all but the last have exactly ``rows`` rows."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= rows:
            combined = pa.concat_batches(pending)
            remainder_start = len(combined) - len(combined) % rows
            yield from (
                combined.slice(start, rows) for start in range(0, remainder_start, rows)
            )
            pending = [combined.slice(remainder_start)]
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)


def example_batches(
    batches: Iterable[pa.RecordBatch], rows: int, inputs: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a partition's :func:`model_columns` as three matrices, in batches of ``rows`` rows."""
    for batch in rebatch(batches, rows):
        yield matrix(batch["inputs"], inputs), matrix(batch["labels"], 2), matrix(
            batch["weights"], 2
        )


def sum_over_partitions(
    df: DataFrame,
    n_partitions: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Sequence[np.ndarray]],
    like: Sequence[np.ndarray],
) -> list[np.ndarray]:
    """Sum the arrays that ``partition_fn`` returns for each partition. ``like`` gives their shapes and dtypes.

    Unless their combined size is small, partial results are split into chunks and reduced on the executors,
    so only the totals are collected. Summation runs in partition order and in double precision, making it
    deterministic. If the partial results exceed ``GATHER_BYTES``, totals are rounded to the dtypes of ``like``.
    """
    distribute_package(df.sparkSession)
    dtypes = [array.dtype for array in like]
    n_bytes = n_partitions * sum(array.nbytes for array in like)
    total_dtypes = dtypes if n_bytes > GATHER_BYTES else [np.float64] * len(like)
    chunk_size = max(GATHER_BYTES // (8 * max(n_partitions, 1)), 1)

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, array in enumerate(partition_fn(batches)):
            flat = np.ravel(array).astype(dtypes[index], copy=False)
            for start in range(0, len(flat), chunk_size):
                yield _make_chunk_batch(
                    index,
                    start,
                    TaskContext.get().partitionId(),
                    flat[start : start + chunk_size],
                )

    def sum_chunks(group: pa.Table) -> pa.Table:
        index = group["array"][0].as_py()
        start = group["start"][0].as_py()
        contents = group.sort_by("partition")["content"]
        total = sum(
            np.frombuffer(content.as_buffer(), dtypes[index]).astype(np.float64)
            for content in contents
        )
        return pa.table(
            _make_chunk_batch(index, start, 0, total.astype(total_dtypes[index]))
        )

    chunks = df.mapInArrow(emit_chunks, CHUNK_SCHEMA)
    chunk_dtypes = dtypes
    if n_bytes > min(COLLECT_BYTES, GATHER_BYTES):
        chunks = chunks.groupBy("array", "start").applyInArrow(sum_chunks, CHUNK_SCHEMA)
        chunk_dtypes = total_dtypes
    totals = [np.zeros(array.size) for array in like]
    collected = chunks.toArrow().sort_by("partition")
    for index, start, content in zip(
        collected["array"].to_pylist(),
        collected["start"].to_pylist(),
        collected["content"],
    ):
        values = np.frombuffer(content.as_buffer(), chunk_dtypes[index])
        totals[index][start : start + len(values)] += values
    return [total.reshape(array.shape) for total, array in zip(totals, like)]


def _make_chunk_batch(
    index: int, start: int, partition_id: int, values: np.ndarray
) -> pa.RecordBatch:
    columns = [
        np.int32([index]),
        np.int64([start]),
        np.int32([partition_id]),
        pa.array([values.tobytes()]),
    ]
    return pa.record_batch(columns, ["array", "start", "partition", "content"])
