"""Tests for token record files against a reference reader, and for indexed reads. File corruption is simulated."""

import shutil
import struct
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from riskloom.llm import token_records
from riskloom.llm.shards import shard_runs
from riskloom.llm.token_records import read_token_records, write_token_records
from riskloom.sources.shards import UnfinishedFolder
from tests.brute_force import read_frames
from tests.llm.corpus import EDGE_CASE_ROWS, rows
from tests.llm.plain import nulls_last

SHARD_BYTES = 5000


def read_shards(dataset_dir):
    return [
        path.read_bytes()
        for path in sorted(Path(dataset_dir, "records").glob("part-*"))
    ]


@pytest.fixture(scope="module")
def dataset(odd_documents, byte_vocabulary, tmp_path_factory):
    dataset_dir = str(tmp_path_factory.mktemp("tokens"))
    write_token_records(
        odd_documents, dataset_dir, byte_vocabulary.path, 2, SHARD_BYTES
    )
    return dataset_dir


@pytest.fixture(scope="module")
def expected(byte_vocabulary):
    sorted_rows = sorted(
        EDGE_CASE_ROWS, key=lambda row: (nulls_last(row[0]), row[1] or "")
    )
    return [
        (doc_id, byte_vocabulary.ids(text) + [2]) for doc_id, text, *_ in sorted_rows
    ]


def test_reference_reader_returns_all_documents_in_order(dataset, expected):
    payloads, status = read_frames(b"".join(read_shards(dataset)))
    assert len(read_shards(dataset)) > 3 and status == "complete"
    assert payloads == [
        struct.pack(f"<q?B{len(ids)}H", doc_id or 0, doc_id is None, 2, *ids)
        for doc_id, ids in expected
    ]


def test_shuffled_reads_return_same_records_in_deterministic_order(
    spark, dataset, expected
):
    unshuffled, shuffled, same_seed, other_seed = (
        read_token_records(spark, dataset, seed).collect() for seed in (None, 1, 1, 2)
    )
    assert shuffled == same_seed != other_seed
    for records in (unshuffled, shuffled):
        records.sort(key=lambda record: record.start)
        assert [(record.doc_id, record.ids) for record in records] == expected
        assert [record.start for record in records] == [
            0,
            *accumulate(len(ids) for _, ids in expected[:-1]),
        ]


def test_task_retries_after_partial_writes_are_idempotent(
    odd_documents, byte_vocabulary, dataset, output, monkeypatch
):
    def fail_on_first_attempt(runs):
        yield from runs
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    def flaky_shard_runs(batches):
        return (
            (shard, fail_on_first_attempt(runs))
            for shard, runs in shard_runs(batches, run_bytes=1000)
        )

    monkeypatch.setattr(token_records, "shard_runs", flaky_shard_runs)
    index_df = write_token_records(
        odd_documents, output, byte_vocabulary.path, 2, SHARD_BYTES
    )
    assert read_shards(output) == read_shards(dataset)
    assert set(index_df.collect()) == set(
        index_df.sparkSession.read.parquet(f"{dataset}/index").collect()
    )


@pytest.mark.parametrize("place", [0, 9, 30, None])
def test_rejects_corrupted_or_truncated_file(spark, dataset, output, place):
    shard_path = min(Path(shutil.copytree(dataset, output), "records").glob("part-*"))
    content = bytearray(shard_path.read_bytes())
    if place is None:
        del content[-20:]
    else:
        content[place] ^= 1
    shard_path.write_bytes(content)
    with pytest.raises(PySparkException, match="DamagedRecord"):
        read_token_records(spark, output).collect()


def test_token_ids_exceeding_uint16_are_stored_in_four_bytes(
    spark, documents, byte_vocabulary, output
):
    write_token_records(
        documents(rows([(1, "wide")])), output, byte_vocabulary.path, 70_000
    )
    assert read_token_records(spark, output).first().ids == [
        *byte_vocabulary.ids("wide"),
        70_000,
    ]


def test_write_rejects_existing_dataset_and_read_rejects_incomplete_dataset(
    spark, dataset, no_documents, output
):
    with pytest.raises(FileExistsError):
        write_token_records(no_documents, dataset, "unused.json", 2)
    with pytest.raises(UnfinishedFolder):
        read_token_records(spark, output)
