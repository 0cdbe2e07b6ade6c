"""Read TFRecord files from folders or from a DataFrame of file contents.

TFRecord is not splittable at arbitrary offsets, so a cheap first pass splits each file into blocks using its
frame headers. The blocks are shuffled before the expensive validation and decoding, which avoids skew from one
huge file or many small ones. The shuffle is skipped for folders of evenly sized shards.
"""

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.session import (
    get_parallelism,
    get_shuffle_partitions,
    estimate_partition_count,
)
from riskloom.sources.shards import SHARD_PREFIX, UnfinishedFolder
from riskloom.sources.tables import inline_table
from riskloom.sources.tfrecord import wire
from riskloom.sources.tfrecord.folders import (
    FINISHED,
    STATUS_FILE,
    Folder,
    resolve_folder,
)
from riskloom.sources.tfrecord.frames import COMPLETE, read_blocks, decode_frames
from riskloom.sources.tfrecord.messages import FIELDS, SPARK_TYPES, decode_examples
from riskloom.sources.tfrecord.writer import SHARD_NAME_PATTERN
from riskloom.sources.workspace import distribute_package

BLOCK_BYTES = 64 << 10
BATCH_BYTES = 2 << 20

BLOCK_SCHEMA = (
    "path string, first_record long, content binary, sizes array<long>, ending string"
)

# Validation states of a complete frame, and the columns of a valid one: the raw message and its decoded features.
STATES = SOUND, BAD_MESSAGE, BAD_CHECKSUM = ("sound", "bad_message", "bad_checksum")
COLUMN_TYPES = {
    "message": "binary",
    **{name: SPARK_TYPES[kind] for name, kind in FIELDS.items()},
}


def is_shard() -> Column:
    """Return whether ``path`` is a shard rather than a marker, checksum or temporary file."""
    return F.substring_index("path", "/", -1).startswith(SHARD_PREFIX)


def parent_folder() -> Column:
    """Return the parent folder of ``path``, or an empty string if it has none."""
    return F.left(
        "path", F.length("path") - F.length(F.substring_index("path", "/", -1)) - 1
    )


@dataclass(frozen=True)
class RecordFiles:
    """A set of TFRecord files: a DataFrame of ``path`` and ``content``, or of paths relative to ``root``."""

    files: DataFrame
    root: Folder | None = None
    is_balanced: bool = False

    @classmethod
    def below(
        cls, spark: SparkSession, path: str, folders: Sequence[str] | None = None
    ) -> "RecordFiles":
        """List all files under ``path``, or only those in the given ``folders``. Fails on an incomplete folder."""
        root = resolve_folder(spark, path)
        if folders is None:
            sizes = root.files(recursive=True)
        else:
            sizes = {
                f"{folder}/{name}": size
                for folder in folders
                for name, size in root.child(folder).files().items()
            }
        sizes = _drop_stale_shards(root, sizes)

        # Assign files round-robin in descending size order so each task reads about the same number of bytes.
        n_tasks = max(min(len(sizes), get_shuffle_partitions(spark)), 1)
        paths_df = inline_table(
            spark,
            enumerate(sorted(sizes, key=sizes.get, reverse=True)),
            "turn int, path string",
        )
        is_balanced = max(sizes.values(), default=0) * get_parallelism(spark) <= sum(
            sizes.values()
        )
        return cls(
            paths_df.repartitionById(n_tasks, F.col("turn") % n_tasks).select("path"),
            root,
            is_balanced,
        )

    def in_folders(self, *names: str) -> "RecordFiles":
        """Filter to files directly inside the named folders. The prefix filter allows Parquet predicate pushdown."""
        has_prefix = reduce(
            or_, (F.col("path").startswith(name and f"{name}/") for name in names)
        )
        return RecordFiles(
            self.files.where(has_prefix & parent_folder().isin(*names)), self.root
        )

    def frames(self, columns: Sequence[str] = tuple(FIELDS)) -> DataFrame:
        """Return ``path``, ``record_no`` and ``frame`` for each frame, plus one end-of-file row per shard.

        ``frame`` is one of ``STATES`` or ``frames.ENDINGS``. The schema also includes all of ``COLUMN_TYPES``,
        but only ``columns`` are populated. A feature is null if it is missing or has the wrong type.
        """
        spark, root = self.files.sparkSession, self.root
        distribute_package(spark)
        columns_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )
        schema = StructType.fromDDL(
            f"path string, record_no long, frame string, {columns_ddl}"
        )
        block_schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))
        frame_schema = to_arrow_schema(schema)

        def split_files(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _read_block_batches(files, root, block_schema)

        def decode(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _decode_batches(blocks, columns, frame_schema)

        shards = self.files.where(is_shard()).select(
            ["path"] if root else ["path", "content"]
        )
        if self.is_balanced:
            return shards.mapInArrow(lambda files: decode(split_files(files)), schema)
        n_tasks = (
            get_shuffle_partitions(spark)
            if root
            else estimate_partition_count(self.files)
        )
        blocks = shards.mapInArrow(split_files, BLOCK_SCHEMA).repartition(
            n_tasks, "path", "first_record"
        )
        return blocks.mapInArrow(decode, schema)

    def sound_frames(self, columns: Sequence[str] = tuple(FIELDS)) -> DataFrame:
        """Return the valid records from :meth:`frames`, failing the job on any corrupt or truncated record."""
        failure = F.raise_error(
            F.format_string("%s: record %d is %s", "path", "record_no", "frame")
        )
        state = F.col("frame")
        return self.frames(columns).where(
            F.when(state.isin(SOUND, COMPLETE), state == SOUND).otherwise(failure)
        )


def iter_file_streams(
    files: pa.RecordBatch, root: Folder | None
) -> Iterator[tuple[str, BinaryIO]]:
    """Yield ``(path, stream)`` for each row of :attr:`RecordFiles.files`, closing each stream before the next."""
    for index, path in enumerate(files["path"].to_pylist()):
        with (
            root.open(path) if root else io.BytesIO(files["content"][index].as_py())
        ) as stream:
            yield path, stream


def _drop_stale_shards(root: Folder, sizes: dict[str, int]) -> dict[str, int]:
    """Exclude shards beyond the count in their folder's status file. Fails on an incomplete folder."""
    shard_counts = {}
    for folder in (
        path.rpartition("/")[0]
        for path in sizes
        if path.rpartition("/")[2] == STATUS_FILE
    ):
        state, shard_counts[folder] = root.child(folder).status()
        if state not in FINISHED:
            raise UnfinishedFolder(root.child(folder).path)

    def is_current(path: str) -> bool:
        folder, _, name = path.rpartition("/")
        shard_match = SHARD_NAME_PATTERN.fullmatch(name)
        return (
            not shard_match
            or shard_counts.get(folder) is None
            or int(shard_match[1]) < shard_counts[folder]
        )

    return {path: size for path, size in sizes.items() if is_current(path)}


def _read_block_batches(
    files: Iterator[pa.RecordBatch], root: Folder | None, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the files' blocks in batches. Files under ``root`` are streamed, so they need not fit in memory."""
    buffer, n_bytes = [], 0
    for batch in files:
        for path, stream in iter_file_streams(batch, root):
            for block in read_blocks(stream, BLOCK_BYTES):
                buffer.append({"path": path, **block._asdict()})
                n_bytes += len(path) + len(block.content)
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_ids = wire.flatten(batch["content"])[1][:-1] // BATCH_BYTES
        for start, end in pairwise(
            [*np.unique(slice_ids, return_index=True)[1], len(batch)]
        ):
            yield _to_record_batch(_decode_blocks(batch[start:end], columns), schema)
        eof_blocks = batch.filter(batch["ending"].is_valid())
        n_records = pc.add(
            eof_blocks["first_record"], eof_blocks["sizes"].value_lengths()
        )
        yield _to_record_batch(
            {
                "path": eof_blocks["path"],
                "record_no": n_records,
                "frame": eof_blocks["ending"],
            },
            schema,
        )


def _decode_blocks(
    blocks: pa.RecordBatch, columns: Sequence[str]
) -> dict[str, pa.Array]:
    """Decode ``blocks`` into column arrays with one row per frame."""
    counts = blocks["sizes"].value_lengths().to_numpy()
    block_ids = np.repeat(np.arange(len(blocks)), counts)
    messages, checksum_ok = decode_frames(
        wire.flatten(blocks["content"])[0], blocks["sizes"].flatten().to_numpy()
    )
    fields = [name for name in columns if name != "message"]
    examples, is_valid = decode_examples(pc.if_else(checksum_ok, messages, b""), fields)
    return {
        "path": blocks["path"].take(block_ids),
        "record_no": (blocks["first_record"].to_numpy() + counts - counts.cumsum())[
            block_ids
        ]
        + np.arange(len(block_ids)),
        "frame": pc.if_else(
            checksum_ok, pc.if_else(is_valid, SOUND, BAD_MESSAGE), BAD_CHECKSUM
        ),
        **({"message": messages} if "message" in columns else {}),
        **examples,
    }


def _to_record_batch(columns: dict[str, pa.Array], schema: pa.Schema) -> pa.RecordBatch:
    n_rows = len(columns["path"])
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )
