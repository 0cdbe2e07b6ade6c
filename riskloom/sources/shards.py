"""Example sets stored as evenly sized shards, for training jobs that read one file per worker."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.columns import SPLIT, TRAIN, VALIDATION
from riskloom.sources import filesystem
from riskloom.sources.tables import write_table

# The three example sets: the training split, the validation split, and the full dataset for scoring.
FULL_DATASET = "dataset"
EXAMPLE_SETS = (TRAIN, VALIDATION, FULL_DATASET)

DEFAULT_SHARDS = 10
SHARD_PREFIX = "part"
LARGEST_SHARD_BYTES = 512 << 20


class UnfinishedFolder(RuntimeError):
    """Raised when a folder is still being written or its writer was interrupted."""


def filter_example_set(
    examples: DataFrame, name: str, split_col: str = SPLIT
) -> DataFrame:
    """Return the rows where ``split_col`` equals ``name``, or all rows for ``FULL_DATASET``."""
    return (
        examples if name == FULL_DATASET else examples.where(F.col(split_col) == name)
    )


def shard_count(n_bytes: int, n_shards: int | None = None) -> int:
    """Return ``n_shards`` if given, otherwise enough shards for each to fit in one task, with a minimum of 10."""
    if n_shards is not None and n_shards < 1:
        raise ValueError("shards must be at least 1")
    return n_shards or max(DEFAULT_SHARDS, math.ceil(n_bytes / LARGEST_SHARD_BYTES))


def estimate_example_set_bytes(examples: DataFrame, vector_size: int) -> dict[str, int]:
    """Estimate the size of each example set, assuming 4 bytes per vector element plus 200 bytes per example."""
    counts = examples.agg(
        F.count_if(F.col(SPLIT) == TRAIN),
        F.count_if(F.col(SPLIT) == VALIDATION),
        F.count("*"),
    )
    return {
        name: n_rows * (12 * vector_size + 200)
        for name, n_rows in zip(EXAMPLE_SETS, counts.collect()[0])
    }


def write_parquet_shards(
    df: DataFrame, folder: str, n_shards: int = DEFAULT_SHARDS
) -> None:
    """Overwrite ``folder`` with ``n_shards`` files. Round-robin partitioning avoids skew from duplicate keys."""
    write_table(df.repartition(n_shards), folder)


def read_parquet_shards(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the shards of a fully written folder into one DataFrame, ignoring any other files."""
    if not filesystem.is_complete(spark, folder):
        raise UnfinishedFolder(folder)
    return (
        spark.read.schema(schema)
        .option("pathGlobFilter", f"{SHARD_PREFIX}*")
        .parquet(folder)
    )
