"""Copy TFRecord folders byte for byte to an external trainer, via a staging store only the session can access.

Tasks stream the files, so their contents are never shuffled or collected, and task retries are idempotent.
"""

import hashlib
import shutil
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import get_shuffle_partitions
from riskloom.sources.shards import EXAMPLE_SETS, SHARD_PREFIX
from riskloom.sources.tables import inline_table
from riskloom.sources.tfrecord.folders import (
    COMPLETE,
    STATUS_FILE,
    WRITING,
    Folder,
    UnreachableStore,
    resolve_folder,
)
from riskloom.sources.tfrecord.reader import RecordFiles, iter_file_streams
from riskloom.sources.workspace import materialize, distribute_package

# Source file names become part of the target path, so only names made of safe characters are accepted.
SHARD_PATH_PATTERN = rf"/{SHARD_PREFIX}[A-Za-z0-9._-]*\z"
CHUNK_BYTES = 1 << 20


def stage_records(files: RecordFiles, store_path: str, trainer_path: str) -> DataFrame:
    """Copy the ``train``, ``testA`` and ``dataset`` shards to ``store_path``, and from there to ``trainer_path``.

    Returns ``path``, ``n_bytes`` and the SHA-256 ``digest`` of every copied shard, including corrupt and empty ones.
    Existing shards in both destinations are overwritten, or truncated if they are missing from the source.
    Fails before writing any shard if a destination is unreachable or contains another writer's shards.
    """
    spark = files.files.sparkSession
    destinations = [
        _open_staging_folder(spark, store_path),
        _open_staging_folder(spark, trainer_path),
    ]
    if destinations[0] == destinations[1] or files.root in destinations:
        raise FileExistsError(
            "the delivery, the store and the trainer's folder must be different places"
        )
    distribute_package(spark)
    source_shards = RecordFiles(
        files.in_folders(*EXAMPLE_SETS).files.where(
            F.col("path").rlike(SHARD_PATH_PATTERN)
        ),
        files.root,
    )
    staged_shards = _sync_records(source_shards, destinations[0])
    return _compute_digests(_sync_records(staged_shards, destinations[1]))


def _open_staging_folder(spark: SparkSession, path: str) -> Folder:
    """Resolve ``path``, create its three subfolders and check that they contain no shards from another writer."""
    root = resolve_folder(spark, path)
    for folder in map(root.child, EXAMPLE_SETS):
        try:
            folder.system.create_dir(folder.path)
            names = folder.files()
        except OSError as error:
            raise UnreachableStore(
                f"cannot keep record folders at {path}: {error}"
            ) from error
        if STATUS_FILE not in names and any(
            name.startswith(SHARD_PREFIX) for name in names
        ):
            raise FileExistsError(
                f"{folder.path} holds shards that this library did not write"
            )
    return root


def _sync_records(source: RecordFiles, target: Folder) -> RecordFiles:
    """Copy ``source`` to ``target``, truncate stale shards and return the copied files as listed in ``target``."""
    spark = source.files.sparkSession
    source_root = source.root

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, source_stream in iter_file_streams(batch, source_root):
                folder, _, name = path.partition("/")
                with target.child(folder).replacing(name) as target_stream:
                    shutil.copyfileobj(source_stream, target_stream, CHUNK_BYTES)
            yield batch.select(["path"])

    for name in EXAMPLE_SETS:
        target.child(name).set_status(WRITING)
    copied_shards = materialize(
        source.files.mapInArrow(copy_files, "path string"), "delivered"
    )
    target_shards = materialize(_list_shards(spark, target), "listed")
    stale_shards = target_shards.where("n_bytes > 0").join(
        copied_shards, "path", "left_anti"
    )
    stale_shards.repartition(get_shuffle_partitions(spark), "path").foreach(
        lambda shard: target.write(shard.path, b"")
    )
    for name in EXAMPLE_SETS:
        target.child(name).set_status(COMPLETE, shards=None)
    current_shards = target_shards.join(copied_shards, "path", "left_semi").select(
        "path"
    )
    return RecordFiles(
        current_shards.repartition(get_shuffle_partitions(spark), "path"), target
    )


def _list_shards(spark: SparkSession, root: Folder) -> DataFrame:
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            sizes = {
                name: size
                for name, size in root.child(folder).files().items()
                if name.startswith(SHARD_PREFIX)
            }
            if sizes:
                yield pa.record_batch(
                    {
                        "path": [f"{folder}/{name}" for name in sizes],
                        "n_bytes": list(sizes.values()),
                    }
                )

    folders = inline_table(spark, zip(EXAMPLE_SETS), "folder string")
    return folders.mapInArrow(list_folders, "path string, n_bytes long")


def _compute_digests(files: RecordFiles) -> DataFrame:
    root = files.root

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = []
            for path, stream in iter_file_streams(batch, root):
                hasher, n_bytes = hashlib.sha256(), 0
                while chunk := stream.read(CHUNK_BYTES):
                    hasher.update(chunk)
                    n_bytes += len(chunk)
                rows.append(
                    {"path": path, "n_bytes": n_bytes, "digest": hasher.hexdigest()}
                )
            yield pa.RecordBatch.from_pylist(rows)

    return files.files.mapInArrow(
        hash_files, "path string, n_bytes long, digest string"
    )
