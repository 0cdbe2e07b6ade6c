"""Temporary directories on shared storage, so intermediate data survives executor loss."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import warnings
import weakref
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import filesystem
from riskloom.sources.tables import write_new_table

_materialized_paths: list[str] = []
_shipping_lock = threading.Lock()
_shipped_to: weakref.WeakSet = weakref.WeakSet()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        if checkpoint_dir.startswith("file:") and not sc.master.startswith("local"):
            warnings.warn(
                f"spark.checkpoint.dir is {checkpoint_dir}, which works only if every machine mounts it"
            )
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="riskloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_dir}")
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/riskloom/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def mounted_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the ViewFS URI of a new temporary directory. The mount is removed from the session config on exit."""
    fs, hadoop_path = filesystem.get_fs_and_path(
        spark, filesystem.resolve_path(spark, new_temp_path(spark, purpose))
    )
    fs.mkdirs(hadoop_path)
    config_key = f"fs.viewfs.mounttable.{hadoop_path.getName()}.link./{purpose}"
    spark.conf.set(config_key, hadoop_path.toUri().toString())
    try:
        yield f"viewfs://{hadoop_path.getName()}/{purpose}"
    finally:
        spark.conf.unset(config_key)


def materialize(
    df: DataFrame,
    purpose: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = 0,
) -> DataFrame:
    """Write ``df`` to a temporary directory and read it back, avoiding recomputation even after executor loss."""
    path = new_temp_path(df.sparkSession, purpose)
    _materialized_paths.append(path)
    return write_new_table(df, path, partition_by, rows_per_file)


@contextmanager
def temporary_table(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the temporary directory on exit."""
    path = new_temp_path(df.sparkSession, purpose)
    materialized_df = write_new_table(df, path, partition_by)
    try:
        yield materialized_df
    finally:
        _delete_owned_directory(df.sparkSession, path)


def _delete_owned_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = filesystem.get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all tables this process created with :func:`materialize` while the scope was active.

    Results may depend on those tables, so write or collect them inside the scope. Scopes can be nested, but
    must not otherwise overlap.
    """
    initial_count = len(_materialized_paths)
    try:
        yield
    finally:
        while len(_materialized_paths) > initial_count:
            _delete_owned_directory(spark, _materialized_paths.pop())


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python tasks, so it need not be installed on executors."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        if sc in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = filesystem.qualify_path(
            spark, new_temp_path(spark, package_dir.name) + ".zip"
        )
        filesystem.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc)
