"""Queries that clean, profile and transform loan application features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import KEYS, LABELS, ROW_COLUMNS, SPLIT, TRAIN
from riskloom.functions.labels import has_valid_split, month
from riskloom.jobs import prepare
from riskloom.operators import (
    feature_config,
    feature_reports,
    quantiles,
    reshape,
    validation,
)
from riskloom.operators import feature_vectors as transforms
from riskloom.operators.score_reports import compute_score_metrics
from riskloom.plans.lender import (
    FEATURES,
    LABEL_RATES,
    read_applications,
    feature_feed,
    table,
)
from riskloom.sources.shards import filter_example_set
from riskloom.sources.tables import write_table
from riskloom.sources.workspace import new_temp_path


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's keys and features, with every feature cast to a finite number or null."""
    return reshape.coerce_numeric(
        table(spark, data_dir, "loan_features"), FEATURES
    ).select(*KEYS, *FEATURES)


def validate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid applications and count failures for each key, split, label, weight and numeric check."""
    return prepare.validate_features(
        table(spark, data_dir, "loan_features"),
        FEATURES,
        new_temp_path(spark, "validation"),
    )


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applicants shared between splits, and their applications, to detect train/test leakage."""
    return validation.split_overlap(table(spark, data_dir, "loan_features"))


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, missing count, mean and standard deviation of each feature."""
    return feature_reports.feature_moments(read_applications(spark, data_dir), FEATURES)


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact, distinct edges of 16 equal-frequency bins for each feature."""
    return quantiles.compute_quantile_edges(
        read_applications(spark, data_dir), FEATURES
    )


def fit_feature_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature config, and return a summary of it."""
    config = feature_config.fit_config(read_applications(spark, data_dir), FEATURES)
    return feature_config.describe_config(
        feature_config.save_config(spark, config, new_temp_path(spark, "config"))
    )


def approx_feature_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a config from approximate quantiles (0.1% rank error), and return all 17 edges per feature."""
    df = read_applications(spark, data_dir)
    return prepare.fit_approximate_config(
        df, FEATURES, new_temp_path(spark, "config"), rank_error=0.001
    )


def approx_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's monthly bin edges (0.5% rank error) to detect drift from the fitted bins."""
    df = read_applications(spark, data_dir).withColumn("month", month())
    return feature_reports.quantiles_by(df, FEATURES, "month", rank_error=0.005)


def feature_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per bin under the fit and transform rules, which assign boundary values to different bins."""
    df = read_applications(spark, data_dir)
    return feature_reports.bin_counts(df, feature_config.fit_config(df, FEATURES))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each application's three model input vectors and return them exploded by position."""
    vectors = prepare.build_vectors(
        read_applications(spark, data_dir), FEATURES, new_temp_path(spark, "vectors")
    )
    return reshape.stack_vectors(vectors, [*KEYS, SPLIT])


def feature_vectors_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build :func:`feature_vectors` with a config fitted only on the training split, to avoid test data leakage."""
    df = read_applications(spark, data_dir)
    vectors = prepare.build_vectors(
        df,
        FEATURES,
        new_temp_path(spark, "vectors"),
        fit_on=filter_example_set(df, TRAIN),
    )
    return reshape.stack_vectors(vectors, [*KEYS, SPLIT])


def standardize_fit_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bins and z-scores with the right-closed intervals used in fitting, keeping discrete features centred."""
    df = read_applications(spark, data_dir)
    return transforms.standardized_bins(
        df, feature_config.fit_config(df, FEATURES), KEYS, "right"
    )


def standardize_applied_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bins and z-scores with the left-closed intervals used for model inputs."""
    df = read_applications(spark, data_dir)
    return transforms.standardized_bins(
        df, feature_config.fit_config(df, FEATURES), KEYS, "left"
    )


def pack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model inputs as three delimited strings per application, for systems without array support."""
    df = read_applications(spark, data_dir)
    vectors = transforms.feature_vectors(
        df, feature_config.fit_config(df, FEATURES), ROW_COLUMNS
    )
    return write_table(transforms.pack_vectors(vectors), new_temp_path(spark, "packed"))


def feature_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate AUC and KS for each raw feature, per split and label."""
    metrics = compute_score_metrics(
        read_applications(spark, data_dir).where(has_valid_split()),
        FEATURES,
        LABELS,
        [SPLIT],
    )
    return metrics.selectExpr(
        "score AS feature", SPLIT, "target", "n_rows", "auc", "ks"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and save the model features, and report why each dropped feature is unusable or redundant."""
    return prepare.run_feature_selection(
        read_applications(spark, data_dir), FEATURES, new_temp_path(spark, "selection")
    )


def bin_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both label rates per feature, bin and split."""
    df = read_applications(spark, data_dir)
    config = feature_config.fit_config(df, FEATURES)
    return feature_reports.bin_label_rates(
        df.where(has_valid_split()), config, [SPLIT], LABEL_RATES
    )


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's monthly missing rate and moments with the training split to detect outages and drift."""
    df = read_applications(spark, data_dir).withColumn("month", month())
    return feature_reports.feature_drift(
        df, FEATURES, "month", baseline=F.col(SPLIT) == TRAIN
    )


def feed_bin_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of new feature messages over the fitted bins, including out-of-range counts."""
    df = read_applications(spark, data_dir)
    messages = feature_feed(spark, data_dir).dropDuplicates(["msg_id"])
    return feature_reports.bin_shift(
        df, messages, feature_config.fit_config(df, FEATURES)
    )
