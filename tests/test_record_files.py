"""Tests for TFRecord files: codec parity with protobuf, corrupt input handling and write safety.

All corrupt files here are synthetic test data.
"""

import io
import math
import random
import struct
import time
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException

from riskloom.jobs import deliveries
from riskloom.jobs.deliveries import audit_records, reshard_records, load_valid_records
from riskloom.jobs.network import score_records
from riskloom.operators.validation import TRAINABLE_STATUSES
from riskloom.sources.shards import UnfinishedFolder
from riskloom.sources.tables import write_table
from riskloom.sources.tfrecord.folders import UnreachableStore, open_folder
from riskloom.sources.tfrecord.frames import masked_crc32c, read_blocks, encode_frames
from riskloom.sources.tfrecord.messages import FIELDS, decode_examples, encode_examples
from riskloom.sources.tfrecord.reader import RecordFiles, parent_folder, is_shard
from riskloom.sources.tfrecord.writer import write_examples
from tests import example_messages, made_up
from tests.brute_force import frame, masked_crc, read_frames
from tests.comparing import assert_same_rows, count_rows_by_value, get_query_plan
from tests.example_messages import ARRAY_FIELDS, INTEGER_FIELDS, STRING_FIELDS

ARROW_SCHEMA = pa.schema(
    dict.fromkeys(STRING_FIELDS, pa.string())
    | dict.fromkeys(INTEGER_FIELDS, pa.int64())
    | dict.fromkeys(ARRAY_FIELDS, pa.list_(pa.float32()))
)
ROW_STRATEGY = st.fixed_dictionaries(
    dict.fromkeys(STRING_FIELDS, st.none() | st.text(max_size=150))
    | dict.fromkeys(INTEGER_FIELDS, st.none() | st.integers(-(2**63), 2**63 - 1))
    | dict.fromkeys(
        ARRAY_FIELDS, st.none() | st.lists(st.floats(width=32), min_size=1, max_size=40)
    )
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def message(**overrides):
    defaults = {
        "uid": [b"u"],
        "biz_date": [b"d"],
        **dict.fromkeys(INTEGER_FIELDS, [1]),
        **dict.fromkeys(ARRAY_FIELDS, [0.5, 1.0]),
    }
    return example_messages.encode(
        **{name: values for name, values in (defaults | overrides).items() if values}
    )


def decoded(messages):
    columns, is_valid = decode_examples(pa.array(messages, pa.binary()), list(FIELDS))
    return [
        row if valid else None
        for row, valid in zip(pa.table(columns).to_pylist(), is_valid)
    ]


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


VALID_FRAME = frame(message())
FILES = {
    "train/part-0": VALID_FRAME
    + flip_bit(VALID_FRAME, 20)
    + frame(b"\x0a\x05ab")
    + VALID_FRAME,
    "train/part-1": VALID_FRAME + VALID_FRAME[:-1],
    "train/part-2": VALID_FRAME + flip_bit(VALID_FRAME, 0) + VALID_FRAME,
    "train/part-3": b"",
    "train/_temporary": VALID_FRAME,
    "../part-0": b"".join(
        frame(message(**overrides))
        for overrides in (
            *(
                {"label": None},
                {"label": [1.0]},
                {"label2": [0, 1]},
                {"label_wgt": [-1]},
            ),
            *(
                {"uid": [b"\xff"]},
                {"uid": [b"a", b"b"]},
                {"f": [1.0]},
                {"f": [1.0, math.nan]},
                {"f": [1, 2]},
            ),
        )
    ),
    "part-0": VALID_FRAME
    + struct.pack("<Q", 2**63)
    + masked_crc(struct.pack("<Q", 2**63)),
}


@pytest.fixture
def delivery(table):
    return RecordFiles(table(FILES.items(), "path string, content binary"))


def test_checksums_match_published_crc32c_values():
    test_vectors = {
        b"123456789": 0xE3069283,
        bytes(32): 0x8A9136AA,
        b"": 0,
        bytes(range(32)): 0x46DD794E,
    }
    expected = [
        ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32 for crc in test_vectors.values()
    ]
    assert masked_crc32c(pa.array(list(test_vectors))).tolist() == expected


def test_long_messages_are_checksummed_in_chunks():
    messages = [
        random.Random(size).randbytes(size)
        for size in (63, 64, 65, 0, 4097, 100_003, 1)
    ]
    assert masked_crc32c(pa.array(messages)).astype("<u4").tobytes() == b"".join(
        map(masked_crc, messages)
    )
    start_time = time.process_time()
    masked_crc32c(pa.array([bytes(range(256)) * 4096]))
    assert time.process_time() - start_time < 0.5


@deterministic_settings
@given(st.lists(st.binary(max_size=200), min_size=1), st.integers(1, 300))
def test_frames_round_trip_at_any_block_size(messages, block_bytes):
    content = encode_frames(pa.array(messages)).tobytes()
    assert read_frames(content) == (messages, "complete")
    blocks = list(read_blocks(io.BytesIO(content), block_bytes))
    assert b"".join(block.content for block in blocks) == content
    assert [size - 16 for block in blocks for size in block.sizes] == list(
        map(len, messages)
    )
    assert (blocks[-1].first_record, blocks[-1].ending) == (len(messages), "complete")


@deterministic_settings
@given(st.lists(ROW_STRATEGY, min_size=2, max_size=5))
def test_examples_round_trip_through_protobuf_and_library_decoders(rows):
    messages = encode_examples(
        pa.RecordBatch.from_pylist(rows, ARROW_SCHEMA)[1:]
    ).to_pylist()
    assert repr(decoded(messages)) == repr(list(map(example_messages.decode, messages)))
    assert repr(decoded(messages)) == repr(
        [{name: row[name] for name in FIELDS} for row in rows[1:]]
    )


def test_decoder_matches_protobuf_for_every_truncation_and_bit_flip():
    original = message(label_wgt=[300], extra=[b"ignored"])
    corrupted = [original[:end] for end in range(len(original))]
    for offset, byte in enumerate(original):
        corrupted += [
            original[:offset] + bytes([byte ^ 1 << bit]) + original[offset + 1 :]
            for bit in range(8)
        ]
    for payload, actual in zip(corrupted, decoded(corrupted)):
        assert repr(actual) == repr(example_messages.decode(payload)), payload


def test_decoder_keeps_last_duplicate_entry_and_accepts_unpacked_floats():
    floats = b"\x0d" + struct.pack("<f", 2) + b"\x0d" + struct.pack("<f", 3)
    unpacked = b"\x0a\x13\x0a\x11\x0a\x01f\x12\x0c\x12\x0a" + floats
    (row,) = decoded([message() + message(uid=[b"later"]) + unpacked])
    assert (row["uid"], row["f"]) == ("later", [2, 3])


def test_audit_reports_each_corruption_type(delivery):
    assert {row.path: row[1:] for row in audit_records(delivery, 2).collect()} == {
        "train/part-0": ("complete", 4, 1, 1, 2, 2),
        "train/part-1": ("cut", 1, 0, 0, 1, 1),
        "train/part-2": ("bad_length", 1, 0, 0, 1, 1),
        "train/part-3": ("complete", 0, 0, 0, 0, 0),
        "train/_temporary": ("ignored", 0, 0, 0, 0, 0),
        "../part-0": ("complete", 9, 0, 0, 4, 0),
        "part-0": ("cut", 1, 0, 0, 1, 1),
    }


def test_corrupt_records_are_quarantined_with_path_and_record_number(
    spark, delivery, output
):
    valid_df = load_valid_records(
        delivery.in_folders("train"), 2, TRAINABLE_STATUSES, output
    )
    assert sorted(valid_df.select("path", "record_no").collect()) == [
        *[("train/part-0", 0), ("train/part-0", 3)],
        *[("train/part-1", 0), ("train/part-2", 0)],
    ]
    assert sorted(
        spark.read.parquet(output).select("path", "record_no", "status").collect()
    ) == [
        *[("train/part-0", 1, "bad_checksum"), ("train/part-0", 2, "bad_message")],
        *[("train/part-1", 1, "cut"), ("train/part-2", 1, "bad_header")],
    ]
    with pytest.raises(PySparkException, match="record 1 is"):
        delivery.in_folders("").sound_frames().collect()


def test_resharding_preserves_message_bytes_and_prevents_path_traversal(
    delivery, output
):
    written = count_rows_by_value(
        reshard_records(delivery, 2, output, shards=3).selectExpr(
            "folder", "hex(message)"
        )
    )
    assert (
        written["train", message().hex().upper()],
        written["", message().hex().upper()],
    ) == (4, 1)
    assert written.total() == 9
    shards = list(Path(output).parent.rglob("part*"))
    assert len(shards) == 9 and all(
        shard.parents[1] == Path(output) for shard in shards
    )


def test_smaller_second_delivery_leaves_ten_shards_and_no_stale_records(
    spark, delivery, output
):
    reshard_records(delivery, 2, output, shards=20)
    reshard_records(delivery.in_folders("train"), 2, output)
    current = RecordFiles.below(spark, output)
    assert count_rows_by_value(current.files.where(is_shard()), parent_folder()) == {
        ("train",): 10
    }
    assert count_rows_by_value(current.sound_frames(), parent_folder()) == {
        ("train",): 4
    }
    assert (
        sum(
            len(read_frames(shard.read_bytes())[0])
            for shard in Path(output, "train").glob("part*")
        )
        == 4
    )


def test_folder_filter_is_pushed_down_to_parquet_scan(delivery, output):
    frames = (
        RecordFiles(write_table(delivery.files, output))
        .in_folders("train", "testA")
        .frames()
    )
    assert "StringStartsWith(path,train/)" in get_query_plan(frames)


def test_scoring_does_not_materialize_decoded_arrays(delivery, output, monkeypatch):
    materialized_cols = []
    materialize = deliveries.materialize
    monkeypatch.setattr(
        deliveries,
        "materialize",
        lambda df, purpose: materialized_cols.extend(df.columns)
        or materialize(df, purpose),
    )
    assert score_records(delivery, made_up.weights(features=2), output).count() == 9
    assert materialized_cols and not set(materialized_cols) & set(ARRAY_FIELDS)


def test_hadoop_storage_config_is_forwarded_or_rejected(monkeypatch):
    # The credentials and hosts are dummy test values.
    hadoop_conf = {
        "fs.s3a.access.key": "a",
        "fs.s3a.bucket.b.access.key": "own",
        "fs.s3a.endpoint": "store.example:9000",
    }
    monkeypatch.setattr("pyarrow.fs.S3FileSystem", dict)
    folder = open_folder("s3a://b/sets", hadoop_conf)
    assert folder.system == {
        "access_key": "own",
        "endpoint_override": "store.example:9000",
        "scheme": "https",
    }
    assert folder.path == "b/sets"
    for uri in ("gs://b/sets", "ftp://host/sets"):
        with pytest.raises(UnreachableStore):
            open_folder(uri, {"fs.gs.auth.type": "made-up"})


def test_large_file_is_decoded_in_parallel_with_correct_record_numbers(table):
    content = encode_frames(
        pa.array([message(label=[i]) for i in range(20_000)])
    ).tobytes()
    frames = RecordFiles(
        table([("a/part-0", content)], "path string, content binary")
    ).sound_frames()
    rows = frames.selectExpr(
        "record_no", "label", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in rows) == [(i, i) for i in range(20_000)]
    assert max(Counter(row.task for row in rows).values()) < 20_000 / 3


def test_second_export_overwrites_first_and_is_read_without_shuffling_records(
    spark, table, output
):
    write_examples(
        table(made_up.examples(80, seed=5), made_up.EXAMPLE_SCHEMA),
        output,
        "set",
        shards=300,
    )
    examples = table(
        [*made_up.examples(900), (None,) * 10],
        made_up.EXAMPLE_SCHEMA.replace("double", "float"),
    )
    write_examples(
        examples, output, "set", shards=4 * spark.sparkContext.defaultParallelism
    )
    records = RecordFiles.below(spark, output).sound_frames()
    assert_same_rows(records.select(examples.columns), examples)
    assert "first_record" not in get_query_plan(records)


def test_task_retry_mid_shard_writes_no_duplicates(
    spark, table, output, monkeypatch, configure
):
    def fail_on_first_attempt(rows):
        batch_sizes.append(len(rows))
        if len(batch_sizes) > 1 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return encode_examples(rows)

    batch_sizes = []
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    monkeypatch.setattr(
        "riskloom.sources.tfrecord.writer.encode_examples", fail_on_first_attempt
    )
    examples = table(made_up.examples(100), made_up.EXAMPLE_SCHEMA)
    write_examples(examples, output, "set", shards=2)
    assert count_rows_by_value(
        RecordFiles.below(spark, output).sound_frames(), "uid"
    ) == count_rows_by_value(examples, "uid")


def test_reader_rejects_incomplete_folder_after_failed_export(spark, table, output):
    examples = table(made_up.examples(5), made_up.EXAMPLE_SCHEMA)
    with pytest.raises(PySparkException, match="whole numbers"):
        write_examples(
            examples.withColumn("label_wgt", examples.label_wgt + 0.5), output, "set"
        )
    for path in (output, f"{output}/set"):
        with pytest.raises(UnfinishedFolder):
            RecordFiles.below(spark, path)


def test_shards_from_another_writer_are_not_overwritten(table, tmp_path):
    (tmp_path / "set").mkdir()
    (tmp_path / "set" / "part-r-00000").write_bytes(VALID_FRAME)
    with pytest.raises(FileExistsError):
        write_examples(
            table(made_up.examples(5), made_up.EXAMPLE_SCHEMA), str(tmp_path), "set"
        )
    assert (tmp_path / "set" / "part-r-00000").read_bytes() == VALID_FRAME
