"""Tests for validating, preparing and exporting examples, including interrupted runs and reruns."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.columns import ROW_COLUMNS, VECTORS, SchemaError
from riskloom.jobs import deliveries, prepare
from riskloom.operators.feature_vectors import with_unpacked_vectors
from riskloom.sources.shards import (
    LARGEST_SHARD_BYTES,
    UnfinishedFolder,
    read_parquet_shards,
    shard_count,
)
from riskloom.sources.tables import register_table
from riskloom.sources.tfrecord import writer
from tests import made_up
from tests.comparing import assert_same_rows, count_rows_by_value, get_query_plan
from tests.made_up import FEATURES, LOAN_SCHEMA, PACKED_SCHEMA

LOANS = made_up.loans(120)


def expected_export_counts(rows):
    """Return the expected count of each row in each export folder."""
    split_counts = Counter(
        (row[2], *row[:7]) for row in rows if row[2] in ("train", "testA")
    )
    return split_counts + Counter(("dataset", *row[:7]) for row in rows)


def test_invalid_rows_are_counted_and_quarantined_with_failed_checks(
    spark, table, output
):
    counts = prepare.validate_features(
        table(LOANS, LOAN_SCHEMA), FEATURES, output
    ).collect()
    assert {row.total_rows for row in counts} == {len(LOANS)}
    assert {row.check_name: row.failed_rows for row in counts} == {
        **{"repeated_key": 3, "unknown_split": 2, "bad_number": 4},
        **dict.fromkeys(
            ["bad_label", "bad_label2", "bad_label_wgt", "bad_label2_wgt"], 1
        ),
    }
    quarantined = {
        row.uid: row for row in spark.read.parquet(f"{output}/quarantine").collect()
    }
    assert quarantined["open"].failed_checks == [
        "bad_label",
        "bad_label2",
        "bad_number",
    ]
    assert quarantined["open"].outside == "1,250.00"


def test_missing_required_columns_fail_before_writing(table, output):
    with pytest.raises(SchemaError, match="label2_wgt, income"):
        prepare.prepare_training_sets(
            table(LOANS, LOAN_SCHEMA).drop("label2_wgt"), ["debt", "income"], output
        )
    assert not Path(output).exists()


def test_outputs_are_consistent_and_overwritten_on_rerun(spark, table, output):
    prepare.prepare_training_sets(
        table(made_up.loans(300, seed=9), LOAN_SCHEMA), FEATURES, output, shards=12
    )
    prepare.prepare_training_sets(table(LOANS, LOAN_SCHEMA), FEATURES, output)
    records = prepare.read_training_sets(spark, output)
    vectors = spark.read.parquet(f"{output}/vectors")
    assert set(count_rows_by_value(vectors, "subset")) == {
        ("train",),
        ("testA",),
        ("other",),
    }
    assert count_rows_by_value(
        records, "folder", *ROW_COLUMNS
    ) == expected_export_counts(LOANS)
    float32_vectors = vectors.withColumns(
        {name: vectors[name].cast("array<float>") for name in VECTORS}
    )
    assert_same_rows(
        records.where("folder = 'dataset'").drop("folder"),
        float32_vectors.drop("subset"),
    )
    assert_same_rows(
        with_unpacked_vectors(spark.read.parquet(f"{output}/packed")).select(
            vectors.columns
        ),
        vectors,
    )


def test_prepared_tables_are_registered_and_support_partition_pruning(
    spark, table, output
):
    names = {"vectors": "prepared_vectors", "packed": "prepared_packed"}
    for rows in (LOANS[:2], LOANS):
        prepare.prepare_training_sets(
            table(rows, LOAN_SCHEMA),
            FEATURES,
            output,
            exports=["packed"],
            table_names=names,
        )
        assert [spark.table(name).count() for name in names.values()] == [len(rows)] * 2
    validation_df = spark.table("prepared_vectors").where("subset = 'testA'")
    assert set(count_rows_by_value(validation_df, "train_test")) == {("testA",)}
    assert "PartitionFilters: [isnotnull(subset" in get_query_plan(validation_df)
    with pytest.raises(FileExistsError, match="elsewhere"):
        register_table(spark, "prepared_vectors", f"{output}/packed")


def test_dataset_exceeding_ten_shards_is_written_per_split(
    spark, table, output, monkeypatch
):
    monkeypatch.setattr("riskloom.sources.shards.LARGEST_SHARD_BYTES", 100)
    prepare.prepare_training_sets(
        table(LOANS, LOAN_SCHEMA).coalesce(1), FEATURES, output
    )
    assert count_rows_by_value(
        prepare.read_training_sets(spark, output), "folder", *ROW_COLUMNS
    ) == expected_export_counts(LOANS)
    assert (
        len(list(Path(output, "dataset").glob("part*")))
        == len(list(Path(output, "vectors").rglob("part*")))
        == 3
    )


def test_resume_rewrites_only_incomplete_outputs(spark, table, output, monkeypatch):
    loans = table(LOANS, LOAN_SCHEMA)
    original_write = prepare.write_examples

    def interrupt_validation_write(examples, root, folder, shards):
        original_write(
            examples.limit(3) if folder == "testA" else examples, root, folder, shards
        )
        if folder == "testA":
            raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(prepare, "write_examples", interrupt_validation_write)
        prepare.prepare_training_sets(loans, FEATURES, output)
    with pytest.raises(UnfinishedFolder, match="testA"):
        prepare.read_training_sets(spark, output)
    with pytest.raises(ValueError, match="other features"):
        prepare.prepare_training_sets(loans, FEATURES[:2], output, resume=True)
    with pytest.raises(ValueError, match="other rows"):
        prepare.prepare_training_sets(
            loans.replace("u7", "u77"), FEATURES, output, resume=True
        )

    assert prepare.prepare_training_sets(
        loans.repartition(3), FEATURES, output, resume=True
    ) == ["testA"]
    assert count_rows_by_value(
        prepare.read_training_sets(spark, output), "folder", *ROW_COLUMNS
    ) == expected_export_counts(LOANS)


def test_packed_example_gets_first_matching_status(spark, table, output):
    valid_vector = "1#DD# 2e0 "
    rows = [
        (None, "d", "no_key", None, 1, 1, 1, None, valid_vector, valid_vector),
        (
            "u",
            "d",
            "bad_length",
            None,
            1,
            1,
            1,
            "x#DD#1#DD#",
            valid_vector,
            valid_vector,
        ),
        ("u", "d", "bad_length", 1, 1, 1, 1, valid_vector, None, valid_vector),
        ("u", "d", "bad_number", None, 1, 1, 1, valid_vector, valid_vector, "1#DD#NaN"),
        (
            "u",
            "d",
            "bad_label",
            1,
            -1,
            None,
            1,
            valid_vector,
            valid_vector,
            valid_vector,
        ),
        ("u", "d", "bad_weight", 1, 0, 1, -1, valid_vector, valid_vector, valid_vector),
        ("", "", "ok", 1, 0, 0, 0, valid_vector, valid_vector, valid_vector),
    ]
    validated = deliveries.split_packed_by_status(
        table(rows, PACKED_SCHEMA), 2, output
    ).collect()
    assert [row.status for row in validated] == [row.train_test for row in validated]
    assert [
        spark.read.parquet(f"{output}/{name}").count()
        for name in ("training", "scoring")
    ] == [1, 3]
    assert count_rows_by_value(spark.read.parquet(f"{output}/quarantine")) == Counter(
        (*row, row[2]) for row in rows[:4]
    )


def test_parquet_shards_are_balanced_despite_duplicate_rows(spark, table, output):
    packed = table(
        map(made_up.packed, made_up.examples(400) + made_up.examples(1) * 800),
        PACKED_SCHEMA,
    )
    deliveries.export_shards(packed, 3, output, shards=14)
    assert count_rows_by_value(
        deliveries.export_shards(packed, 3, output), "folder"
    ) == {("train",): 1200, ("dataset",): 1200}
    sizes = np.array(
        [
            pq.read_metadata(path).num_rows
            for path in Path(output, "train").glob("part*")
        ]
    )
    assert len(sizes) == 10 and sizes.max() < 1.5 * sizes.mean()
    with pytest.raises(UnfinishedFolder):
        read_parquet_shards(spark, output, packed.schema)


def test_large_datasets_get_more_than_ten_shards():
    assert [
        shard_count(0),
        shard_count(25 * LARGEST_SHARD_BYTES),
        shard_count(10**15, 3),
    ] == [10, 25, 3]


def test_writing_and_sharding_avoid_local_sorts(spark, table, output, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    sharded_dfs = []
    write_table = prepare.write_table
    write_shards = writer._write
    original_limit = spark.conf.get(conf_key)
    monkeypatch.setattr(
        prepare,
        "write_table",
        lambda *args: writer_limits.append(spark.conf.get(conf_key))
        or write_table(*args),
    )
    monkeypatch.setattr(
        writer,
        "_write",
        lambda df, *args: sharded_dfs.append(df) or write_shards(df, *args),
    )
    loans = table(LOANS[:1] * 100, LOAN_SCHEMA).coalesce(1)
    prepare.prepare_training_sets(
        loans, FEATURES, output, exports=["packed", "dataset"]
    )
    assert (writer_limits, spark.conf.get(conf_key)) == (["4", "4"], original_limit)
    assert "RoundRobinPartitioning" not in get_query_plan(sharded_dfs[0])
    assert count_rows_by_value(sharded_dfs[0], "shard") == {
        (shard,): 10 for shard in range(10)
    }
