"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from riskloom.sources.workspace import distribute_package

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, pa.Array | np.ndarray | list]

MAX_BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size from 64 MB to ``MAX_BATCH_BYTES``, unless it was set explicitly."""
    distribute_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, MAX_BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield dicts of columns whose types are convertible to ``schema``."""
    _configure_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        yield from (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        )
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[bytes], object], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each ``text`` value, using a batched Arrow UDF."""
    _configure_arrow_batch_size(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def map_texts(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return map_texts(text.cast("binary"))


def split_batches(
    batches: Batches, column: str, target_size: int = MAX_BATCH_BYTES
) -> Batches:
    """Split batches at row boundaries to roughly ``target_size``. ``column`` holds each row's text or its size."""
    for batch in batches:
        sizes = (
            batch[column]
            if pa.types.is_integer(batch[column].type)
            else pc.binary_length(batch[column])
        )
        starts = np.unique(
            lengths_to_offsets(sizes.to_numpy())[:-1] // target_size, return_index=True
        )[1]
        yield from (
            batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)])
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lists(
    values: pa.Array | np.ndarray, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    """Build a list array by slicing ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
