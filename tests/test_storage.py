"""Tests for table I/O, scratch directories and session configuration."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.session import RUNTIME_SETTINGS, get_parallelism, apply_runtime_settings
from riskloom.sources.tables import (
    create_table_as,
    read_parquet_parallel,
    read_table,
    write_table,
)
from riskloom.sources.workspace import (
    materialize,
    new_temp_path,
    scratch_scope,
    get_checkpoint_root,
)
from tests.comparing import count_rows_by_value, max_partition_fraction, get_query_plan


def test_reads_catalog_table_by_name_with_partition_pruning(spark, table):
    df = table([("a", "train"), ("b", "testA")], "uid string, train_test string")
    create_table_as(df, "stored_vectors", partition_by=["train_test"])
    train_df = read_table(spark, "stored_vectors").where("train_test = 'train'")
    assert train_df.collect() == [("a", "train")]
    assert "PartitionFilters: [isnotnull(train_test" in get_query_plan(train_df)


def test_write_table_overwrites_only_its_own_output(spark, tmp_path):
    for num_rows in (5, 2):
        assert (
            write_table(spark.range(num_rows), f"{tmp_path}/ours/").count() == num_rows
        )
    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path / "theirs", tmp_path / "notes.txt", tmp_path):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (
        spark.read.parquet(f"{tmp_path}/theirs").count(),
        (tmp_path / "notes.txt").read_text(),
    ) == (3, "keep")


def test_parallel_read_repartitions_only_files_with_too_few_row_groups(spark, tmp_path):
    paths = {
        group_size: str(tmp_path / f"groups of {group_size}.parquet")
        for group_size in (10, 1000)
    }
    for group_size, path in paths.items():
        pq.write_table(pa.table({"x": [1] * 1000}), path, row_group_size=group_size)
    assert max_partition_fraction(read_parquet_parallel(spark, paths[1000])) <= 2 / min(
        get_parallelism(spark), 8
    )
    assert "Exchange" not in get_query_plan(read_parquet_parallel(spark, paths[10]))
    assert "Exchange" not in get_query_plan(
        read_parquet_parallel(spark, paths[1000], least_bytes=1 << 20)
    )


def test_scratch_scope_cleans_up_only_its_own_temp_tables(spark):
    outer_df = materialize(spark.range(2), "earlier")
    with scratch_scope(spark):
        result_df = write_table(
            materialize(spark.range(2), "inside"), new_temp_path(spark, "result")
        )
        assert list(Path(spark.conf.get("spark.checkpoint.dir")).rglob("inside-*"))
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).rglob("inside-*"))
    assert (
        count_rows_by_value(outer_df)
        == count_rows_by_value(result_df)
        == {(0,): 1, (1,): 1}
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/a/"}
            )
        )
        == "hdfs:/a"
    )
    with pytest.warns(UserWarning, match="every machine"):
        get_checkpoint_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "file:/a"}
            )
        )


def test_runtime_settings_preserve_user_overrides(spark, configure):
    key = "spark.sql.codegen.hugeMethodLimit"
    configure(key, "12345")
    apply_runtime_settings(spark)
    assert spark.conf.get(key) == "12345"
    spark.conf.unset(key)
    apply_runtime_settings(spark)
    assert spark.conf.get(key) == RUNTIME_SETTINGS[key]
