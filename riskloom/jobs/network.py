"""Neural network training and batch scoring jobs for externally prepared examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import KEYS, PROBABILITIES, SPLIT, TRAIN, VALIDATION, VECTORS
from riskloom.jobs.deliveries import (
    validate_records,
    quarantine_rejected,
    load_valid_records,
)
from riskloom.models.network.history import save_history
from riskloom.models.network.scoring import score
from riskloom.models.network.training import Training, fit_network
from riskloom.models.network.weights import Weights, feature_count
from riskloom.operators.validation import (
    SCORABLE_STATUSES,
    TRAINABLE_STATUSES,
    validate_packed_examples,
    is_scorable,
    rejected_examples,
    scoring_examples,
    training_examples,
)
from riskloom.sources.shards import filter_example_set
from riskloom.sources.tables import write_table
from riskloom.sources.tfrecord.reader import RecordFiles, parent_folder
from riskloom.sources.versioned import KeyedTable


def train_from_records(
    files: RecordFiles,
    width: int,
    output: str,
    training_config: Training = Training(),
    pause_after: int | None = None,
) -> DataFrame:
    """Train on the ``train`` folder, validate on ``testA``, and return the per-epoch training history.

    Writes ``quarantine``, ``model`` and ``history`` under ``output``. An interrupted run resumes from its last
    completed epoch.
    """
    records_df = load_valid_records(
        files.in_folders(TRAIN, VALIDATION),
        width,
        TRAINABLE_STATUSES,
        f"{output}/quarantine",
    )
    train_df, validation_df = (
        records_df.where(parent_folder() == split) for split in (TRAIN, VALIDATION)
    )
    history = fit_network(
        train_df,
        validation_df,
        f"{output}/model",
        training_config,
        pause_after=pause_after,
    )
    return save_history(records_df.sparkSession, history, f"{output}/history")


def fine_tune(
    packed_df: DataFrame,
    weights: Weights,
    output: str,
    training_config: Training = Training(),
) -> DataFrame:
    """Fine-tune all layers of a saved network, write it to ``output/model``, and return the per-epoch history."""
    train_validation_df = packed_df.where(F.col(SPLIT).isin(TRAIN, VALIDATION))
    examples_df = training_examples(
        validate_packed_examples(train_validation_df, feature_count(weights))
    )
    train_df, validation_df = (
        filter_example_set(examples_df, split) for split in (TRAIN, VALIDATION)
    )
    history = fit_network(
        train_df, validation_df, f"{output}/model", training_config, weights
    )
    return save_history(packed_df.sparkSession, history, f"{output}/history")


def score_records(files: RecordFiles, weights: Weights, output: str) -> DataFrame:
    """Write ``predictions`` (with row keys) and ``quarantine`` under ``output``, and return the predictions.

    Records are decoded and scored in a single pass, so feature arrays are never materialized. Rejected records
    pass through the model as zero vectors before being quarantined.
    """
    width = feature_count(weights)
    validated_df = validate_records(files, width, ["message", *KEYS, *VECTORS])
    zero_vector = F.array_repeat(F.lit(0.0), width)
    input_cols = [
        F.when(is_scorable(), F.col(name)).otherwise(zero_vector).alias(name)
        for name in VECTORS
    ]
    scored_df = score(
        validated_df.select(
            "path", "record_no", "status", "message", *KEYS, *input_cols
        ),
        weights,
    )
    predictions_df = quarantine_rejected(
        scored_df, SCORABLE_STATUSES, f"{output}/quarantine"
    ).select(*KEYS, *PROBABILITIES)
    return write_table(predictions_df, f"{output}/predictions")


def predictions_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the predictions table, which deduplicates by key and keeps the highest-risk prediction."""
    return KeyedTable(spark, f"{output}/predictions", KEYS, PROBABILITIES)


def score_load(
    packed_df: DataFrame, load_id: str, weights: Weights, output: str
) -> None:
    """Score a batch of packed examples and upsert the results into :func:`predictions_table`. Reruns are idempotent."""
    validated_df = validate_packed_examples(packed_df, feature_count(weights))
    write_table(rejected_examples(validated_df), f"{output}/quarantine/load={load_id}")
    predictions_table(packed_df.sparkSession, output).upsert(
        score(scoring_examples(validated_df), weights)
    )
