"""Tests for staging record folders through a mounted store. File contents are dummy bytes, not valid records."""

import hashlib
from collections import Counter

import pytest

from riskloom.jobs.staging import stage_records
from riskloom.sources.tfrecord.folders import UnreachableStore
from riskloom.sources.tfrecord.reader import RecordFiles
from riskloom.sources.tfrecord.writer import write_examples
from tests import made_up
from tests.comparing import count_rows_by_value

ACCEPTED_FILES = {
    "train/part-0": b"same",
    "train/part-1.gz": b"same",
    "testA/part": b"",
    "dataset/part_A": bytes(3 << 20),
}
IGNORED_PATHS = [
    "train/_SUCCESS",
    "Train/part-0",
    "train/Part-0",
    "train/part/../../x",
    "train/part 1",
    "train/part-2\n",
]


@pytest.fixture
def mounted(tmp_path):
    (tmp_path / "behind the mount").mkdir()
    return tmp_path / "behind the mount"


@pytest.fixture
def store(spark, mounted):
    mount_table = hashlib.sha256(bytes(mounted)).hexdigest()[:12]
    spark.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./records", mounted.as_uri()
    )
    yield f"viewfs://{mount_table}/records"
    spark.conf.unset(f"fs.viewfs.mounttable.{mount_table}.link./records")


@pytest.fixture
def files(table):
    return lambda contents: RecordFiles(
        table(contents.items(), "path string, content binary")
    )


def read_shards(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("part*")
    }


def expected_manifest(contents):
    return Counter(
        (path, len(content), hashlib.sha256(content).hexdigest())
        for path, content in contents.items()
    )


def test_shards_with_valid_names_are_copied_unchanged_to_store_and_trainer(
    files, store, mounted, tmp_path
):
    manifest = stage_records(
        files(ACCEPTED_FILES | dict.fromkeys(IGNORED_PATHS, b"x")),
        f"{store}/new/place",
        f"{tmp_path}/trainer",
    )
    assert count_rows_by_value(manifest) == expected_manifest(ACCEPTED_FILES)
    assert (
        read_shards(mounted / "new/place")
        == read_shards(tmp_path / "trainer")
        == ACCEPTED_FILES
    )


@pytest.mark.parametrize("second", [{"train/part-0": b"new", "train/part-9": b""}, {}])
def test_restaging_truncates_stale_shards(files, store, mounted, tmp_path, second):
    stage_records(files(ACCEPTED_FILES), store, f"{tmp_path}/trainer")
    assert count_rows_by_value(
        stage_records(files(second), store, f"{tmp_path}/trainer")
    ) == expected_manifest(second)
    assert (
        read_shards(mounted)
        == read_shards(tmp_path / "trainer")
        == dict.fromkeys(ACCEPTED_FILES, b"") | second
    )


@pytest.mark.parametrize(
    "address",
    ["viewfs://unknown/records", "{store}-unmounted", "nowhere://a/b", "/dev/null/a"],
)
def test_unreachable_store_fails_fast(files, store, tmp_path, address):
    with pytest.raises(UnreachableStore, match="cannot"):
        stage_records(
            files(ACCEPTED_FILES), address.format(store=store), f"{tmp_path}/trainer"
        )
    assert not (tmp_path / "trainer").exists()


def test_staging_does_not_overwrite_store_or_shards_from_another_writer(
    files, store, mounted, tmp_path
):
    (tmp_path / "trainer/testA").mkdir(parents=True)
    (tmp_path / "trainer/testA/part-7").write_bytes(b"theirs")
    for trainer_dir in (tmp_path / "trainer", mounted):
        with pytest.raises(FileExistsError):
            stage_records(files(ACCEPTED_FILES), store, str(trainer_dir))
    assert read_shards(tmp_path) == {"trainer/testA/part-7": b"theirs"}


def test_examples_can_be_written_to_and_staged_from_mount(spark, table, store, output):
    examples = table(made_up.examples(50), made_up.EXAMPLE_SCHEMA)
    write_examples(examples, f"{store}/sets", "train", shards=2)
    assert (
        stage_records(
            RecordFiles.below(spark, f"{store}/sets"), f"{store}/staged", output
        ).count()
        == 2
    )
    assert count_rows_by_value(
        RecordFiles.below(spark, output).sound_frames(), "uid"
    ) == count_rows_by_value(examples, "uid")
