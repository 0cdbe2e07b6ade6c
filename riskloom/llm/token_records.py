"""Store token ids as length-delimited binary records, with a separate offset index for shuffled reads.

A dataset is a folder with two parts:

``records/part-NNNNNN.tokens``
    A sequence of frames, one per document: an 8-byte length, its masked CRC-32C, the message, and the message's masked
    CRC-32C. A message is a ``RECORD_PREFIX`` followed by the token ids, two bytes each if the vocabulary allows and
    otherwise four. All numbers are little-endian. Reading the files in name order yields documents sorted by id.
``index``
    A Parquet table with one row per frame: ``doc_id``, ``shard``, ``offset``, ``n_bytes``, ``n_tokens`` and ``start``,
    the number of tokens in all preceding frames. It is written last, so its presence marks the dataset as complete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    Batches,
    Columns,
    map_batches,
    lengths_to_offsets,
    split_batches,
)
from riskloom.llm.shards import SHARD_BYTES, shard_in_order, shard_runs
from riskloom.llm.text_encoder import TextEncoder
from riskloom.llm.tokenizer import ID_COLUMNS, SharedTokenizer, id_columns
from riskloom.session import get_shuffle_partitions
from riskloom.sources import filesystem
from riskloom.sources.shards import UnfinishedFolder
from riskloom.sources.tables import write_new_table
from riskloom.sources.tfrecord import wire
from riskloom.sources.tfrecord.folders import Folder, resolve_folder
from riskloom.sources.tfrecord.frames import (
    FOOTER_BYTES,
    HEADER,
    masked_crc32c,
    encode_frames,
    decode_frames,
)
from riskloom.sources.workspace import materialize

RECORDS, INDEX = "records", "index"

RECORD_PREFIX = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("id_width", "u1")])
FRAME_HEADER = np.dtype([("length", "<u8"), ("checksum", "<u4")])
FRAME_OVERHEAD_BYTES = HEADER.size + FOOTER_BYTES

INDEX_ENTRY_SCHEMA = (
    "doc_id long, shard int, offset long, n_bytes long, n_tokens long, start long"
)

# Sequential reads split the files across tasks in chunks of this size.
CHUNK_BYTES = 1 << 20


class DamagedRecord(ValueError):
    """Raised when a frame is truncated, fails a checksum, or is not at its indexed offset."""


def write_token_records(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Encode every text, append ``end_id``, write the dataset to a new ``folder``, and return its index.

    Every row produces a record. Null or empty texts contain only ``end_id``, and rows with null ids come last.
    Files are renamed into place once complete, so task retries are idempotent.
    """
    spark = docs.sparkSession
    if filesystem.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    tokenizer = SharedTokenizer.load(spark, tokenizer_path)
    records = resolve_folder(spark, folder).child(RECORDS)
    id_width = 2 if max(*tokenizer.pieces(), end_id) < 1 << 16 else 4
    records.system.create_dir(records.path)

    def write_shards(batches: Batches) -> Iterator[Columns]:
        encoder = TextEncoder(tokenizer)
        for shard, shard_batches in shard_runs(batches):
            tokens_written = 0
            with records.replacing(_file_name(shard)) as stream:
                for batch in shard_batches:
                    ids, offsets = encoder.encode(batch["text"], end_id)
                    n_bytes = (
                        np.diff(offsets) * id_width
                        + RECORD_PREFIX.itemsize
                        + FRAME_OVERHEAD_BYTES
                    )
                    yield {
                        "doc_id": batch["doc_id"],
                        "shard": batch["shard"],
                        "offset": stream.tell() + lengths_to_offsets(n_bytes)[:-1],
                        "n_bytes": n_bytes,
                        "n_tokens": np.diff(offsets),
                        "start": tokens_written + offsets[:-1],
                    }
                    stream.write(
                        encode_frames(
                            _serialize(batch["doc_id"], ids, offsets, id_width)
                        )
                    )
                    tokens_written += len(ids)

    entries = materialize(
        map_batches(
            shard_in_order(docs, shard_bytes), write_shards, INDEX_ENTRY_SCHEMA
        ),
        "entries",
    )
    # The unpartitioned window sees one row per shard, so at most shards.MAX_SHARDS rows.
    shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shard_offsets = shard_totals.select(
        "shard",
        (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias(
            "earlier"
        ),
    )
    index = entries.join(F.broadcast(shard_offsets), "shard").withColumn(
        "start", F.col("start") + F.col("earlier")
    )
    return write_new_table(index.select(entries.columns), f"{folder}/{INDEX}")


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``ids`` and ``id_bytes`` per record. Raises :class:`DamagedRecord` on corrupt data.

    With a ``shuffle_seed``, records are returned in a reproducible random order. Only the index rows are
    shuffled; each task then fetches its own records by offset.
    """
    if not filesystem.is_complete(spark, f"{folder}/{INDEX}"):
        raise UnfinishedFolder(folder)
    index = spark.read.parquet(f"{folder}/{INDEX}")
    records = resolve_folder(spark, folder).child(RECORDS)
    if shuffle_seed is None:
        partition_keys = [F.col("shard"), F.floor(F.col("offset") / CHUNK_BYTES)]
        sort_keys = [F.col("start")]
    else:
        partition_keys = sort_keys = [F.xxhash64(F.lit(shuffle_seed), "start")]
    partitioned_index = index.select("shard", "offset", "n_bytes", "start").repartition(
        get_shuffle_partitions(spark), *partition_keys
    )

    def fetch_records(batches: Batches) -> Iterator[Columns]:
        for entries in split_batches(batches, "n_bytes"):
            messages = _extract_verified_messages(
                _read_frames(records, entries), entries
            )
            yield {"start": entries["start"], **_deserialize(messages)}

    return map_batches(
        partitioned_index.sortWithinPartitions(*sort_keys),
        fetch_records,
        f"doc_id long, start long, {ID_COLUMNS}",
    )


def _file_name(shard: int) -> str:
    return f"part-{shard:06d}.tokens"


def _serialize(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, id_width: int
) -> pa.Array:
    prefixes = np.zeros(len(doc_ids), RECORD_PREFIX)
    prefixes["doc_id"], prefixes["id_is_null"], prefixes["id_width"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
        id_width,
    )
    prefix_bytes = wire.binary(
        prefixes.view(np.uint8), np.arange(len(offsets)) * RECORD_PREFIX.itemsize
    )
    return wire.concat(
        prefix_bytes, wire.binary(ids.astype(f"<u{id_width}"), offsets * id_width)
    )


def _deserialize(messages: pa.Array) -> Columns:
    data, offsets = wire.flatten(messages)
    prefixes = _fields_at(data, offsets[:-1], RECORD_PREFIX)
    id_width = int(prefixes["id_width"][0])
    ids, id_offsets = wire.flatten(
        wire.slice_ranges(data, offsets[:-1] + RECORD_PREFIX.itemsize, offsets[1:])
    )
    doc_ids = pa.array(prefixes["doc_id"].copy(), mask=prefixes["id_is_null"].copy())
    return {
        "doc_id": doc_ids,
        **id_columns(ids.view(f"<u{id_width}"), id_offsets // id_width),
    }


def _fields_at(data: np.ndarray, starts: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return wire.flatten(wire.slice_ranges(data, starts, starts + dtype.itemsize))[
        0
    ].view(dtype)


def _read_frames(records: Folder, entries: pa.RecordBatch) -> np.ndarray:
    """Read the frames for ``entries`` into one buffer. Each file is opened once, and adjacent reads are coalesced."""
    shards, offsets, sizes = (
        entries[name].to_numpy() for name in ("shard", "offset", "n_bytes")
    )
    range_starts = np.flatnonzero(
        np.r_[True, (np.diff(shards) != 0) | (np.diff(offsets) != sizes[:-1])]
    )
    bounds = lengths_to_offsets(sizes)[np.r_[range_starts, len(sizes)]]
    data = np.zeros(bounds[-1], np.uint8)
    for shard in np.unique(shards):
        with records.system.open_input_file(
            f"{records.path}/{_file_name(shard)}"
        ) as file:
            for range_index in np.flatnonzero(shards[range_starts] == shard):
                chunk = file.read_at(
                    bounds[range_index + 1] - bounds[range_index],
                    offsets[range_starts[range_index]],
                )
                data[bounds[range_index] : bounds[range_index] + len(chunk)] = (
                    np.frombuffer(chunk, np.uint8)
                )
    return data


def _extract_verified_messages(frames: np.ndarray, entries: pa.RecordBatch) -> pa.Array:
    sizes = entries["n_bytes"].to_numpy()
    starts = lengths_to_offsets(sizes)[:-1]
    headers = _fields_at(frames, starts, FRAME_HEADER)
    messages, is_valid = decode_frames(frames, sizes)
    is_valid &= headers["length"] == sizes - FRAME_OVERHEAD_BYTES
    is_valid &= headers["checksum"] == masked_crc32c(
        wire.slice_ranges(frames, starts, starts + FRAME_HEADER["length"].itemsize)
    )
    if not is_valid.all():
        raise DamagedRecord(
            "shard {shard}, offset {offset}".format(
                **entries.filter(~is_valid).to_pylist()[0]
            )
        )
    return messages
