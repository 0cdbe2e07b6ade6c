"""Incremental updates that merge late-arriving features, labels and app lists into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import KEYS, LABELS, ROW_COLUMNS, SPLIT, WEIGHTS
from riskloom.jobs import updates
from riskloom.jobs.app_lists import AppListStore
from riskloom.jobs.prepare import fit_and_save_config
from riskloom.operators import merges
from riskloom.operators.feature_vectors import feature_vectors
from riskloom.operators.reshape import coerce_numeric, stack_vectors
from riskloom.plans.lender import (
    FEATURES,
    SCORES,
    app_lists,
    read_applications,
    feature_feed,
    read_label_reports,
    read_scored_loans,
    table,
)
from riskloom.sources.workspace import new_temp_path


def upsert_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feature feed into the applications table and return each row with its merge action."""
    output_dir = new_temp_path(spark, "features")
    feature_table = updates.create_feature_table(
        table(spark, data_dir, "loan_features"), f"{output_dir}/table"
    )
    updates.merge_feature_feed(
        feature_table,
        feature_feed(spark, data_dir),
        FEATURES,
        f"{output_dir}/quarantine",
    )
    merged = coerce_numeric(feature_table.read(), FEATURES)
    return merged.select(*KEYS, "action", "msg_id", SPLIT, *LABELS, *WEIGHTS, *FEATURES)


def refresh_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the vector table from the feature feed and return the model inputs by position."""
    output_dir = new_temp_path(spark, "vectors")
    applications = read_applications(spark, data_dir)
    config = fit_and_save_config(applications, FEATURES, output_dir)
    vector_table = updates.create_feature_table(
        feature_vectors(applications, config, ROW_COLUMNS), f"{output_dir}/table"
    )
    updates.refresh_vectors(vector_table, feature_feed(spark, data_dir), config)
    return stack_vectors(vector_table.read(), [*KEYS, "msg_id"])


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the previous model's predictions to the latest label report for each application."""
    predictions = coerce_numeric(read_scored_loans(spark, data_dir), SCORES[:2]).select(
        *KEYS, SPLIT, *SCORES[:2]
    )
    return merges.attach_labels(predictions, read_label_reports(spark, data_dir))


def merge_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all label reports into the scored loans table and return the labels with a ``changed`` flag."""
    output_dir = new_temp_path(spark, "labels")
    label_table = updates.create_label_table(
        table(spark, data_dir, "loan_scores"), f"{output_dir}/table"
    )
    updates.merge_label_reports(
        label_table, read_label_reports(spark, data_dir), f"{output_dir}/quarantine"
    )
    changed = F.expr("NOT (label <=> label_original AND label2 <=> label2_original)")
    return label_table.read().select(*KEYS, SPLIT, *LABELS, changed.alias("changed"))


def upsert_app_lists_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest upload and return the updated vocabulary with each term's prior document frequency."""
    output_dir = new_temp_path(spark, "app-lists")
    store = AppListStore(spark, output_dir)
    store.create(app_lists(spark, data_dir))
    previous_vocabulary = store.vocabulary().selectExpr("term", "df AS df_before")
    store.merge(table(spark, data_dir, "app_uploads"), f"{output_dir}/quarantine")
    comparison = (
        store.vocabulary()
        .join(previous_vocabulary, "term", "left")
        .fillna(0, ["df_before"])
    )
    return comparison.select("term", "df_before", "df", "idf")
