"""Helpers for Parquet datasets, catalog tables and small inline tables."""

import logging
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.session import get_parallelism
from riskloom.sources import filesystem

log = logging.getLogger(__name__)

# Parquet files above this size always have multiple row groups, so they are already read in parallel.
SINGLE_SPLIT_BYTES = 256 << 20
MAX_READ_TASKS = 64

# Overwrite all partitions and write a success marker, regardless of the session defaults.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def is_path(table: str) -> bool:
    """Return whether ``table`` is a Parquet path rather than a catalog name such as ``risk.features``."""
    return "/" in table or table.endswith(".parquet")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a Parquet path or a catalog table."""
    return spark.read.parquet(table) if is_path(table) else spark.table(table)


def write_new_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rows_per_file: int = 0
) -> DataFrame:
    """Write ``df`` as Parquet and return the written table. Fails if ``path`` already exists.

    If set, ``rows_per_file`` limits the number of rows in each output file.
    """
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    return _write(df, path, partition_by, "errorifexists", **options)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting a previous call's full or partial output, and return the written table.

    A hidden marker file next to the folder records ownership. Fails if ``path`` has files but no marker.
    """
    spark = df.sparkSession
    parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    marker = f"{parent}/.{name}.riskloom"
    if not filesystem.exists(spark, marker):
        if filesystem.list_folder(spark, path):
            raise FileExistsError(f"{path} holds files that this library did not write")
        filesystem.write_bytes(spark, marker, b"")
    log.info("writing %s", path)
    return _write(df, path, partition_by, "overwrite")


def _write(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str, **options: int
) -> DataFrame:
    df.write.mode(mode).options(**WRITE_OPTIONS, **options).partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_table_as(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save ``df`` as the catalog table ``name`` and return it. Fails if the table already exists."""
    df.write.format("parquet").partitionBy(*partition_by).saveAsTable(name)
    return df.sparkSession.table(name)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the Parquet folder ``path`` as external table ``name``. Fails if ``name`` refers to anything else."""
    location = filesystem.qualify_path(spark, path)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, location, "parquet")
    metadata = {
        row[0]: row[1]
        for row in spark.sql("DESCRIBE EXTENDED IDENTIFIER(?)", [name]).collect()
    }
    if (
        "Location" not in metadata
        or filesystem.qualify_path(spark, unquote(metadata["Location"])) != location
    ):
        raise FileExistsError(f"the table {name} already exists elsewhere")
    if "# Partition Information" in metadata:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows. Using Arrow embeds them in the plan and avoids Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def row_bucket(n_buckets: int | Column) -> Column:
    """Return a deterministic bucket ID from the Parquet file name and row index, spreading even duplicate rows."""
    return F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(n_buckets)
    ).cast("int")


def row_sequence_number() -> Column:
    """Return a deterministic sequence number: the Parquet row index offset by a hash of the file path."""
    return F.hash("_metadata.file_path") + F.col("_metadata.row_index")


def read_parquet_parallel(
    spark: SparkSession, path: str, least_bytes: int = 0
) -> DataFrame:
    """Read Parquet with enough partitions to spread expensive per-row work across cores.

    A row group cannot be split across tasks, so a small table with too few row groups is repartitioned after the
    scan, unless it is below ``least_bytes`` and not worth the shuffle. Other tables are not repartitioned.
    """
    df = spark.read.parquet(path)
    n_tasks = min(get_parallelism(spark), MAX_READ_TASKS)
    if least_bytes <= filesystem.size_in_bytes(spark, path) < SINGLE_SPLIT_BYTES:
        if (
            2
            * sum(
                filesystem.count_row_groups(spark, unquote(file))
                for file in df.inputFiles()[:n_tasks]
            )
            < n_tasks
        ):
            return df.repartitionById(n_tasks, row_bucket(n_tasks))
    return df
