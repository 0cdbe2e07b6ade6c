"""Incremental updates to the feature, vector and score tables.

Only the months affected by a load are rewritten. Use a separate quarantine path per load to retain all rejected rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.columns import KEYS, VECTORS, SchemaError, require_columns
from riskloom.functions.labels import has_key
from riskloom.operators.feature_config import FeatureConfig, feature_names
from riskloom.operators.feature_vectors import feature_vectors
from riskloom.operators.merges import (
    MESSAGE_ORDER,
    before_any_message,
    before_any_report,
    latest_messages,
    merge_labels,
    merge_messages,
    unmatched_reports,
)
from riskloom.sources.tables import write_table
from riskloom.sources.versioned import MonthlyTable
from riskloom.sources.workspace import materialize


def _create_monthly_table(df: DataFrame, path: str) -> MonthlyTable:
    table = MonthlyTable(df.sparkSession, path)
    if table.version():
        raise FileExistsError(f"{path} already holds a table")
    table.replace_months(df)
    return table


def create_feature_table(df: DataFrame, path: str) -> MonthlyTable:
    """Create a feature or vector table that feature messages can be merged into."""
    return _create_monthly_table(before_any_message(df), path)


def create_label_table(df: DataFrame, path: str) -> MonthlyTable:
    """Create a labelled table that label reports can be merged into."""
    return _create_monthly_table(before_any_report(df), path)


def merge_feature_feed(
    table: MonthlyTable, feed: DataFrame, features: Sequence[str], quarantine_path: str
) -> None:
    """Upsert features from the latest message per key. Messages with an incomplete key go to ``quarantine_path``."""
    target_df = table.read()
    require_columns(target_df, features)
    require_columns(feed, features)
    target_types = dict(target_df.dtypes)
    feed_types = dict(feed.dtypes)
    mismatches = [
        f"{name} is {feed_types[name]}, not {target_types[name]}"
        for name in features
        if target_types[name] != feed_types[name]
    ]
    if mismatches:
        raise SchemaError(f"the feed does not match the table: {'; '.join(mismatches)}")
    write_table(feed.where(~has_key()), quarantine_path)
    _upsert_messages(table, latest_messages(feed, features), features)


def refresh_vectors(
    table: MonthlyTable, feed: DataFrame, config: FeatureConfig
) -> None:
    """Transform the latest message per key with the saved config and upsert the resulting vectors."""
    updates = latest_messages(feed, feature_names(config))
    _upsert_messages(
        table, feature_vectors(updates, config, [*KEYS, *MESSAGE_ORDER]), VECTORS
    )


def _upsert_messages(
    table: MonthlyTable, updates: DataFrame, columns: Sequence[str]
) -> None:
    updates = materialize(updates, "winners")
    table.replace_months(
        merge_messages(table.read(table.months_of(updates)), updates, columns)
    )


def merge_label_reports(
    table: MonthlyTable, reports: DataFrame, quarantine_path: str
) -> None:
    """Update each key with its latest known labels. Unmatched reports go to ``quarantine_path``."""
    target_df = table.read(table.months_of(reports))
    write_table(unmatched_reports(target_df, reports), quarantine_path)
    table.replace_months(merge_labels(target_df, reports))
