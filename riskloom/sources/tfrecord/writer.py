"""Write folders of TFRecord shards, one shard at a time per task.

Each task writes to a hidden file and renames it on completion, so a retry overwrites its shard instead of
duplicating it. A folder's status is set to "complete" only after every task has finished.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import require_columns
from riskloom.session import get_shuffle_partitions
from riskloom.sources.shards import SHARD_PREFIX, DEFAULT_SHARDS
from riskloom.sources.tfrecord.folders import (
    COMPLETE,
    RETIRED,
    STATUS_FILE,
    WRITING,
    Folder,
    resolve_folder,
)
from riskloom.sources.tfrecord.frames import encode_frames
from riskloom.sources.tfrecord.messages import (
    FIELDS,
    INTEGER,
    SPARK_TYPES,
    encode_examples,
)
from riskloom.sources.workspace import distribute_package

Encoder = Callable[[pa.RecordBatch], pa.Array]

SHARD_NAME_PATTERN = re.compile(rf"{SHARD_PREFIX}-([0-9]{{5,}})\.tfrecord")
MAX_CONCURRENT_FOLDERS = 32

# Optional input column holding a sequence number that is stable across task retries.
SHARD_SEQUENCE_COLUMN = "shard_turn"


def shard_name(number: int) -> str:
    """Return the file name for a zero-based shard number."""
    return f"{SHARD_PREFIX}-{number:05d}.tfrecord"


def write_examples(
    examples: DataFrame, root: str, folder: str, shards: int | None = DEFAULT_SHARDS
) -> None:
    """Overwrite ``root/folder`` with ``examples``, distributed round-robin across ``shards`` files.

    With ``shards=None`` there is no shuffle, and each non-empty partition becomes a shard. Otherwise, examples
    without ``SHARD_SEQUENCE_COLUMN`` are sorted first, so shard assignment is deterministic across task retries.
    """
    require_columns(examples, FIELDS)
    if shards and SHARD_SEQUENCE_COLUMN in examples.columns:
        typed_df = examples.select(
            *map(_cast_to_field_type, FIELDS),
            F.pmod(SHARD_SEQUENCE_COLUMN, F.lit(shards))
            .cast("int")
            .alias(SHARD_SEQUENCE_COLUMN),
        )
        partitioned_df = typed_df.repartitionById(shards, SHARD_SEQUENCE_COLUMN).drop(
            SHARD_SEQUENCE_COLUMN
        )
    else:
        typed_df = examples.select(*map(_cast_to_field_type, FIELDS))
        partitioned_df = typed_df.repartition(shards) if shards else typed_df
    sharded_df = partitioned_df.withColumns(
        {"folder": F.lit(folder), "shard": F.spark_partition_id()}
    )
    _write(sharded_df, root, {folder: shards or 0}, encode_examples)


def write_messages(messages: DataFrame, root: str, shards: Mapping[str, int]) -> None:
    """Write each ``message`` verbatim to its ``folder`` and ``shard``. ``shards`` maps folders to shard counts.

    Folders previously written by this library under ``root`` that are not part of this write are marked as
    retired: their files are kept, but are no longer read as records.
    """
    base = resolve_folder(messages.sparkSession, root)
    base.system.create_dir(base.path)
    path_parts = (path.rpartition("/") for path in base.files(recursive=True))
    stale_folders = [
        folder
        for folder, _, name in path_parts
        if name == STATUS_FILE and folder not in shards
    ]
    _map_folders_concurrently(
        lambda folder: base.child(folder).set_status(RETIRED), stale_folders
    )

    num_partitions = (
        min(get_shuffle_partitions(messages.sparkSession), sum(shards.values())) or 1
    )
    sharded_df = messages.select("folder", "shard", "message").repartition(
        num_partitions, "folder", "shard"
    )
    _write(
        sharded_df.sortWithinPartitions("folder", "shard"),
        root,
        shards,
        itemgetter("message"),
    )


def _cast_to_field_type(name: str) -> Column:
    """Cast a column to its record field type. Fractional weights raise an error instead of being truncated."""
    value = F.col(name)
    cast_value = F.col(name).cast(SPARK_TYPES[FIELDS[name]])
    if FIELDS[name] == INTEGER:
        cast_value = F.when(
            value != cast_value,
            F.raise_error(f"record files hold whole numbers in {name}"),
        ).otherwise(cast_value)
    return cast_value.alias(name)


def _write(
    placed: DataFrame, root: str, shards: Mapping[str, int], encode: Encoder
) -> None:
    distribute_package(placed.sparkSession)
    base = resolve_folder(placed.sparkSession, root)
    existing_shards = dict(
        zip(
            shards,
            _map_folders_concurrently(
                lambda name: _begin_write(base.child(name)), shards
            ),
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (folder, shard), slices in groupby(
            _split_batches_by_shard(batches), itemgetter(0)
        ):
            with base.child(folder).replacing(shard_name(shard)) as stream:
                for _, batch in slices:
                    stream.write(encode_frames(encode(batch)))
            yield pa.record_batch({"folder": [folder], "shard": [shard]})

    def commit_folder(name: str) -> None:
        """Write empty files for unused shards, including those from earlier exports, and mark the folder complete."""
        num_shards = max(shards[name], max(written_shards[name], default=-1) + 1)
        for unused in (
            existing_shards[name] | set(map(shard_name, range(num_shards)))
        ) - set(map(shard_name, written_shards[name])):
            base.child(name).write(unused, b"")
        base.child(name).set_status(COMPLETE, num_shards)

    written_shards = {name: [] for name in shards}
    for folder, shard in placed.mapInArrow(
        write_partition, "folder string, shard long"
    ).collect():
        written_shards[folder].append(shard)
    _map_folders_concurrently(commit_folder, shards)


def _map_folders_concurrently(
    func: Callable[[str], object], folders: Iterable[str]
) -> list:
    """Apply ``func`` to each folder in a thread pool, since the calls are I/O-bound."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FOLDERS) as pool:
        return list(pool.map(func, folders))


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Split batches at folder and shard boundaries, yielding each slice with its ``(folder, shard)`` key."""
    for batch in batches:
        ends = {
            end
            for name in ("folder", "shard")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(ends)]):
            yield (
                batch["folder"][start].as_py(),
                batch["shard"][start].as_py(),
            ), batch[start:end]


def _begin_write(folder: Folder) -> set[str]:
    """Mark the folder as in progress and return its existing shards. Fail if another writer created them."""
    folder.system.create_dir(folder.path)
    file_names = folder.files()
    existing_shards = {name for name in file_names if name.startswith(SHARD_PREFIX)}
    if existing_shards and not (
        STATUS_FILE in file_names
        and all(map(SHARD_NAME_PATTERN.fullmatch, existing_shards))
    ):
        raise FileExistsError(
            f"{folder.path} holds shards that this library did not write"
        )
    folder.set_status(WRITING)
    return existing_shards
