"""Command-line interface. Each subcommand is a function whose parameters define its options.

Table arguments accept a Parquet path or a catalog table name. Master, memory and ``spark.checkpoint.dir`` come
from ``spark-submit`` or the Spark defaults.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import SPLIT, SchemaError
from riskloom.jobs import (
    app_risk,
    calibration,
    deliveries,
    loan_models,
    network,
    staging,
    updates,
)
from riskloom.jobs.app_lists import AppListStore
from riskloom.jobs.prepare import (
    run_feature_selection,
    load_feature_list,
    prepare_training_sets,
    validate_features,
)
from riskloom.models.network.training import Training, trained_weights
from riskloom.models.network.weights import WeightsError, load_weights
from riskloom.operators.feature_config import load_config
from riskloom.operators.feature_selection import CORRELATION_LIMIT
from riskloom.operators.score_reports import auc_ks_report
from riskloom.plans.catalog import discover_queries
from riskloom.session import build_session
from riskloom.sources.shards import UnfinishedFolder
from riskloom.sources.tables import create_table_as, is_path, read_table, write_table
from riskloom.sources.tfrecord.folders import UnreachableStore
from riskloom.sources.tfrecord.reader import RecordFiles
from riskloom.sources.versioned import MonthlyTable
from riskloom.sources.workspace import scratch_scope
from riskloom.streaming.replay import read_landing
from riskloom.streaming.serving import application_scores, serve_application_scores
from riskloom.streaming.sinks import Sinks, await_all

MAX_DISPLAY_ROWS = 40

# add_argument kwargs by parameter annotation. Options of any other type are parsed as a single string.
ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    list[str]: {"nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    bool: {"action": "store_true"},
}


class UsageError(ValueError):
    """Raised when command-line options are invalid."""


# User-fixable errors, reported as a message instead of a traceback.
USER_ERRORS = (
    UsageError,
    SchemaError,
    WeightsError,
    UnfinishedFolder,
    UnreachableStore,
    FileExistsError,
    FileNotFoundError,
    AnalysisException,
)


def _save_and_reload(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` to ``table`` and read it back. Return ``df`` unchanged if no table is given."""
    if not table:
        return df
    return write_table(df, table) if is_path(table) else create_table_as(df, table)


def report(
    spark: SparkSession,
    table: str,
    scores: list[str],
    label: str = "label",
    group: str = SPLIT,
    output: str = "",
) -> DataFrame:
    """Report row count, label rate, and each score's KS and AUC per group."""
    return _save_and_reload(
        auc_ks_report(read_table(spark, table), scores, label, group), output
    ).orderBy("group")


def calibrate(
    spark: SparkSession,
    table: str,
    scores: list[str],
    output: str,
    high_is_safe: Sequence[str] = (),
    label: str = "label",
    weight: str = "label_wgt",
) -> DataFrame:
    """Fit and save monotonic mappings from score to probability of default, and apply them to all rows."""
    return calibration.calibrate_scores(
        read_table(spark, table), scores, output, high_is_safe, label, weight
    )


def validate(
    spark: SparkSession, table: str, features: list[str], output: str
) -> DataFrame:
    """Count and quarantine feature table rows that are invalid for training or scoring."""
    return validate_features(read_table(spark, table), features, output)


def select(
    spark: SparkSession,
    table: str,
    features: list[str],
    output: str,
    label: str = "label",
    correlation_limit: float = CORRELATION_LIMIT,
) -> DataFrame:
    """Select the most predictive features, drop unusable and redundant ones, and save the list to OUTPUT/features."""
    return run_feature_selection(
        read_table(spark, table), features, output, label, correlation_limit
    ).orderBy("pos")


def prepare(
    spark: SparkSession,
    table: str,
    output: str,
    features: Sequence[str] = (),
    feature_list: str = "",
    shards: int | None = None,
    resume: bool = False,
) -> None:
    """Write a feature config, model input tables and three TFRecord folders from a feature table."""
    if bool(features) == bool(feature_list):
        raise UsageError(
            "give either --features or the --feature-list that select saved"
        )
    features = features or load_feature_list(spark, feature_list)
    written_outputs = prepare_training_sets(
        read_table(spark, table), features, output, shards, resume
    )
    print(
        f"written to {output}: {', '.join(written_outputs) or 'nothing; all outputs were complete'}"
    )


def audit(spark: SparkSession, records: str, width: int) -> DataFrame:
    """Audit every file in a TFRecord delivery, expecting feature arrays of length WIDTH."""
    return deliveries.audit_records(RecordFiles.below(spark, records), width).orderBy(
        "path"
    )


def reshard(
    spark: SparkSession,
    records: str,
    width: int,
    output: str,
    shards: int | None = None,
) -> DataFrame:
    """Reshard the scorable records in a delivery and report the record count per folder."""
    resharded_df = deliveries.reshard_records(
        RecordFiles.below(spark, records), width, output, shards
    )
    return resharded_df.groupBy("folder").count().orderBy("folder")


def stage(spark: SparkSession, records: str, store: str, trainer: str) -> DataFrame:
    """Upload the train, testA and dataset TFRecord folders to STORE and download exact copies to TRAINER."""
    return staging.stage_records(
        RecordFiles.below(spark, records), store, trainer
    ).orderBy("path")


def train(
    spark: SparkSession,
    records: str,
    width: int,
    output: str,
    epochs: int = Training.epochs,
) -> DataFrame:
    """Train the two-label network from the train and testA TFRecord folders, resuming any interrupted run."""
    return network.train_from_records(
        RecordFiles.below(spark, records), width, output, Training(epochs=epochs)
    )


def fine_tune(
    spark: SparkSession,
    packed: str,
    weights: str,
    output: str,
    epochs: int = Training.epochs,
) -> DataFrame:
    """Fine-tune a saved network on a table of packed examples without modifying the original weights."""
    initial_weights = load_weights(read_table(spark, weights))
    return network.fine_tune(
        read_table(spark, packed), initial_weights, output, Training(epochs=epochs)
    )


def score(spark: SparkSession, records: str, weights: str, output: str) -> DataFrame:
    """Score a folder of TFRecord shards with a saved network."""
    return network.score_records(
        RecordFiles.below(spark, records),
        load_weights(read_table(spark, weights)),
        output,
    )


def train_and_score(
    spark: SparkSession,
    table: str,
    features: list[str],
    output: str,
    epochs: int = Training.epochs,
) -> DataFrame:
    """Train a network on a feature table, then generate predictions and an evaluation report."""
    predictions_df = loan_models.train_and_score(
        read_table(spark, table), features, output, Training(epochs=epochs)
    )
    return loan_models.model_report(predictions_df, output).orderBy(SPLIT, "target")


def score_features(
    spark: SparkSession, table: str, model: str, output: str, best: bool = False
) -> DataFrame:
    """Score a raw feature table using the config and final (or best) weights saved by train-and-score."""
    return _save_and_reload(
        loan_models.score_applications(
            read_table(spark, table), model, "best" if best else "final"
        ),
        output,
    )


def serve(
    spark: SparkSession,
    landing: str,
    like: str,
    model: str,
    output: str,
    interval: str = "",
) -> DataFrame:
    """Score a feature stream using the schema of table LIKE. Without an interval, process available data and stop."""
    stream_df = read_landing(spark, landing, read_table(spark, like).schema)
    sinks = Sinks(output, interval or None)
    config = load_config(spark, f"{model}/config")
    weights = trained_weights(spark, f"{model}/model")
    await_all(serve_application_scores(stream_df, config, weights, sinks))
    return application_scores(spark, sinks).read()


def train_apps(
    spark: SparkSession,
    table: str,
    output: str,
    key: str = "user_id",
    text: str = "applist",
    label: str = "credit_risk",
) -> DataFrame:
    """Train the app-list random forest and evaluate it on held-out users."""
    return app_risk.holdout_report(
        read_table(spark, table), output, app_risk.AppColumns(key, text, label)
    )


def score_apps(
    spark: SparkSession,
    table: str,
    model: str,
    output: str,
    key: str = "user_id",
    text: str = "applist",
) -> DataFrame:
    """Predict a risk class and high-risk probability for each app list using a saved random forest."""
    fitted_model = app_risk.AppRiskModel.load(spark, model)
    return _save_and_reload(
        fitted_model.predict(
            read_table(spark, table), [key], app_risk.AppColumns(key, text)
        ),
        output,
    )


def merge_features(
    spark: SparkSession,
    store: str,
    feed: str,
    features: list[str],
    quarantine: str,
    create_from: str = "",
) -> DataFrame:
    """Merge feature messages into a versioned feature table. Use --create-from to initialize it on the first run."""
    if create_from:
        updates.create_feature_table(read_table(spark, create_from), store)
    feature_table = MonthlyTable(spark, store)
    updates.merge_feature_feed(
        feature_table, read_table(spark, feed), features, quarantine
    )
    return feature_table.read().groupBy("action").count()


def merge_labels(
    spark: SparkSession,
    store: str,
    reports: str,
    quarantine: str,
    create_from: str = "",
) -> DataFrame:
    """Merge label reports into a versioned label table. Use --create-from to initialize it on the first run."""
    if create_from:
        updates.create_label_table(read_table(spark, create_from), store)
    label_table = MonthlyTable(spark, store)
    updates.merge_label_reports(label_table, read_table(spark, reports), quarantine)
    return label_table.read().groupBy("label_original", "label").count()


def merge_apps(
    spark: SparkSession,
    store: str,
    uploads: str,
    quarantine: str,
    create_from: str = "",
) -> DataFrame:
    """Merge uploads into the app-list store and its vocabulary. Use --create-from to initialize it on the first run."""
    app_list_store = AppListStore(spark, store)
    if create_from:
        app_list_store.create(read_table(spark, create_from))
    app_list_store.merge(read_table(spark, uploads), quarantine)
    return app_list_store.vocabulary().orderBy("df", ascending=False)


def query(spark: SparkSession, name: str, data: str, output: str = "") -> DataFrame:
    """Run a built-in query against a folder of lender tables."""
    queries = discover_queries()
    if name not in queries:
        raise UsageError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    return _save_and_reload(queries[name](spark, data), output)


COMMANDS = (
    report,
    calibrate,
    validate,
    select,
    prepare,
    audit,
    reshard,
    stage,
    train,
    fine_tune,
    score,
    train_and_score,
    score_features,
    serve,
    train_apps,
    score_apps,
    merge_features,
    merge_labels,
    merge_apps,
    query,
)


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    _, *params = inspect.signature(command).parameters.values()
    for param in params:
        kwargs = (
            {"required": True}
            if param.default is param.empty
            else {"default": param.default}
        )
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            **kwargs,
            **ARGPARSE_KWARGS_BY_TYPE.get(param.annotation, {}),
        )
    parser.set_defaults(command=command)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, show the first rows of its result, and clean up its scratch tables."""
    parser = argparse.ArgumentParser(
        "riskloom", description="Credit-risk modelling on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler in COMMANDS:
        name = handler.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            ),
            handler,
        )
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session(f"riskloom {command.__name__}")
    try:
        with scratch_scope(spark):
            if (result := command(spark, **options)) is not None:
                result.show(MAX_DISPLAY_ROWS, truncate=False)
    except USER_ERRORS as error:
        parser.exit(2, f"riskloom: {type(error).__name__}: {error}\n")
