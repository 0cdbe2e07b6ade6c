"""Queries that prepare, validate and export example sets for neural network training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import KEYS, ROW_COLUMNS, SPLIT, TRAIN, VECTORS
from riskloom.jobs import deliveries, prepare, staging
from riskloom.operators import sampling, validation
from riskloom.operators.feature_vectors import with_unpacked_vectors
from riskloom.operators.reshape import stack_vectors
from riskloom.plans.lender import (
    FEATURES,
    PARTNER_VECTOR_WIDTH,
    read_applications,
    packed_examples,
    record_files,
    table,
)
from riskloom.sources.shards import filter_example_set
from riskloom.sources.tables import write_table
from riskloom.sources.workspace import mounted_folder, new_temp_path


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the applications to the three record folders and return their contents, exploded by position."""
    output_path = new_temp_path(spark, "training-sets")
    prepare.prepare_training_sets(
        read_applications(spark, data_dir), FEATURES, output_path
    )
    return stack_vectors(
        prepare.read_training_sets(spark, output_path), ["folder", *ROW_COLUMNS]
    )


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training application a batch and slot in each of three shuffled epochs."""
    return sampling.build_epoch_batches(
        filter_example_set(table(spark, data_dir, "loan_features"), TRAIN).select(
            *KEYS
        ),
        epochs=3,
    )


def unpack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the partner's delimited strings as arrays, including malformed ones, and explode them by position."""
    vectors = with_unpacked_vectors(packed_examples(spark, data_dir)).select(
        *ROW_COLUMNS, *VECTORS
    )
    return stack_vectors(
        write_table(vectors, new_temp_path(spark, "vectors")), [*KEYS, SPLIT]
    )


def validate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the partner's examples to training, scoring and quarantine tables, and return each one's status."""
    checked = deliveries.split_packed_by_status(
        packed_examples(spark, data_dir),
        PARTNER_VECTOR_WIDTH,
        new_temp_path(spark, "examples"),
    )
    return checked.select(*KEYS, SPLIT, "status", "scorable", "trainable")


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner's examples that are valid for training, exploded by position."""
    checked = validation.validate_packed_examples(
        packed_examples(spark, data_dir), PARTNER_VECTOR_WIDTH
    )
    return stack_vectors(validation.training_examples(checked), ROW_COLUMNS)


def scoring_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner's examples that are valid for scoring, labelled or not, exploded by position."""
    checked = validation.validate_packed_examples(
        packed_examples(spark, data_dir), PARTNER_VECTOR_WIDTH
    )
    return stack_vectors(validation.scoring_examples(checked), KEYS)


def export_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the partner's scorable examples to three folders of Parquet shards; return them exploded by position."""
    exported_df = deliveries.export_shards(
        packed_examples(spark, data_dir),
        PARTNER_VECTOR_WIDTH,
        new_temp_path(spark, "shards"),
    )
    return stack_vectors(exported_df, ["folder", *ROW_COLUMNS])


def scan_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scorable records from the partner's files into one table and return them exploded by position."""
    output_path = new_temp_path(spark, "records")
    files = record_files(spark, data_dir)
    records = deliveries.load_valid_records(
        files,
        PARTNER_VECTOR_WIDTH,
        validation.SCORABLE_STATUSES,
        f"{output_path}/quarantine",
    )
    flagged_df = records.withColumn(
        "trainable", F.col("status").isin(*validation.TRAINABLE_STATUSES)
    )
    return stack_vectors(
        write_table(flagged_df, f"{output_path}/examples"),
        ["path", "record_no", *ROW_COLUMNS, "trainable"],
    )


def audit_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid and corrupt records for each file in the partner's delivery."""
    return deliveries.audit_records(record_files(spark, data_dir), PARTNER_VECTOR_WIDTH)


def reshard_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the delivery into a few clean shards per folder and count the written messages by digest."""
    resharded_df = deliveries.reshard_records(
        record_files(spark, data_dir),
        PARTNER_VECTOR_WIDTH,
        new_temp_path(spark, "shards"),
    )
    digests = resharded_df.selectExpr(
        "folder", "sha2(message, 256) AS digest", "bigint(length(message)) AS n_bytes"
    )
    return digests.groupBy("folder", "digest", "n_bytes").agg(
        F.count("*").alias("copies")
    )


def stage_record_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the partner's shards in a trainer's folder via mounted storage and return the staged files' digests."""
    with mounted_folder(spark, "store") as store:
        return staging.stage_records(
            record_files(spark, data_dir), store, new_temp_path(spark, "trainer")
        )
