"""Readers for the lender's tables and column definitions used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.network.weights import Weights, load_weights
from riskloom.session import apply_runtime_settings
from riskloom.sources.tables import read_parquet_parallel
from riskloom.sources.tfrecord.reader import RecordFiles

# The feature columns of loan_features and feature_feed with their stored types, in model input order.
FEATURE_TYPES = {
    "x_age": "int",
    "x_income": "double",
    "x_loan_amt": "decimal(12,2)",
    "x_term": "int",
    "x_debt_ratio": "double",
    "x_util": "double",
    "x_credit_limit": "bigint",
    "x_balance": "double",
    "x_accounts": "int",
    "x_inq_7d": "int",
    "x_inq_30d": "int",
    "x_inq_180d": "int",
    "x_late_12m": "int",
    "x_max_days_late": "int",
    "x_days_since_late": "int",
    "x_history_months": "int",
    "x_job_months": "int",
    "x_address_months": "int",
    "x_repaid_share": "double",
    "x_cash_share": "double",
    "x_night_share": "double",
    "x_devices": "int",
    "x_home_owner": "int",
    "x_watch_list": "int",
    "x_signup_epoch": "bigint",
    "x_fee_rate": "double",
    "x_policy": "int",
    "x_retired": "double",
    "x_ext_income": "string",
    "x_ext_loans": "string",
    "x_ext_rating": "string",
    "x_ext_spend": "string",
}
FEATURES = tuple(FEATURE_TYPES)

# The score columns of loan_scores. The first two are the previous model's probabilities for the two labels.
SCORES = ("old_prob", "old_prob2", "bureau_score", "vendor_score", "rule_score")
HIGHER_IS_SAFER_SCORES = ("bureau_score",)

# Maps each label-rate output column to its label column.
LABEL_RATES = {"mean": "label", "mean2": "label2"}

# Number of features in the partner lender's tables: packed_examples, record_files and net_weights.
PARTNER_VECTOR_WIDTH = 12

# Streaming sources cannot infer a schema, so tables that are also read as streams need an explicit one.
_FEATURES_DDL = ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_TYPES.items())
_LABELS_DDL = "label long, label2 long, label_wgt long, label2_wgt long"
STREAM_SCHEMAS = {
    "feature_feed": (
        f"msg_id long, uid string, biz_date string, sent_at timestamp_ntz, received_at timestamp_ntz, {_FEATURES_DDL}"
    ),
    "packed_examples": (
        f"uid string, biz_date string, train_test string, {_LABELS_DDL}, f_str string, f_nan_str string, f_qcut_str string"
    ),
    "loan_scores": "uid string, biz_date string, train_test string, label long, old_prob double",
    "loan_outcomes": "report_id long, uid string, biz_date string, reported_at timestamp_ntz, label long, label2 long",
    "app_uploads": "upload_id long, user_id long, uploaded_at timestamp_ntz, applist string",
}

# Narrow tables are cheap to process, so repartitioning them across all cores only pays off above this size.
NARROW_TABLE_BYTES = 4 << 20


def table(
    spark: SparkSession, data_dir: str, name: str, spread_from: int | None = None
) -> DataFrame:
    """Read table ``name``, partitioning it across all cores if it reaches the optional ``spread_from`` size in bytes."""
    apply_runtime_settings(spark)
    path = f"{data_dir}/{name}.parquet"
    return (
        spark.read.parquet(path)
        if spread_from is None
        else read_parquet_parallel(spark, path, spread_from)
    )


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``loan_features``: one row per loan application, with its split, labels, weights and raw features."""
    return table(spark, data_dir, "loan_features", spread_from=0)


def read_scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``loan_scores``: applications with the scores and grade assigned at decision time."""
    return table(spark, data_dir, "loan_scores", spread_from=NARROW_TABLE_BYTES)


def read_label_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``loan_outcomes``: late-arriving label reports from collections, possibly several per application."""
    return table(spark, data_dir, "loan_outcomes")


def feature_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``feature_feed``: messages with features for new applications and corrections to existing ones."""
    return table(spark, data_dir, "feature_feed")


def app_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``app_lists``: each user's installed apps and, where known, risk class."""
    return table(spark, data_dir, "app_lists", spread_from=NARROW_TABLE_BYTES)


def read_deduplicated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``app_uploads``: app list updates sent by devices, deduplicated on ``upload_id``."""
    return table(spark, data_dir, "app_uploads").dropDuplicates(["upload_id"])


def packed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``packed_examples``: the partner's model inputs as delimited text."""
    return table(spark, data_dir, "packed_examples", spread_from=0)


def record_files(spark: SparkSession, data_dir: str) -> RecordFiles:
    """Read ``record_files``: the partner's TFRecord folders, one row per file."""
    return RecordFiles(table(spark, data_dir, "record_files"))


def load_partner_weights(spark: SparkSession, data_dir: str) -> Weights:
    """Load the partner's pretrained network weights from ``net_weights``."""
    return load_weights(table(spark, data_dir, "net_weights"))
