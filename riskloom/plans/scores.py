"""Queries that evaluate the scores used in loan decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import LABELS, SPLIT, TEST
from riskloom.functions.labels import has_valid_split, month
from riskloom.functions.literals import name_at
from riskloom.jobs import calibration
from riskloom.operators import (
    classification,
    probability_metrics,
    rolling,
    score_reports,
    separation,
)
from riskloom.operators.merges import before_any_report, merge_labels
from riskloom.operators.reshape import stack_values
from riskloom.plans.lender import (
    HIGHER_IS_SAFER_SCORES,
    LABEL_RATES,
    SCORES,
    read_label_reports,
    read_scored_loans,
)
from riskloom.sources.workspace import materialize, new_temp_path

DIMENSIONS = (SPLIT, "biz_date", "channel", "product")


def _read_loans_in_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_scored_loans(spark, data_dir).where(has_valid_split())


def auc_ks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, default rate, and each score's KS and AUC for the training, validation and test splits."""
    return score_reports.auc_ks_report(
        read_scored_loans(spark, data_dir), SCORES, "label", SPLIT
    )


def auc_ks_report_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the AUC/KS report per business date, across all three splits."""
    return score_reports.auc_ks_report(
        read_scored_loans(spark, data_dir), SCORES, "label", "biz_date"
    )


def auc_ks_report_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the AUC/KS report per sales channel, on the test split only."""
    return score_reports.auc_ks_report(
        read_scored_loans(spark, data_dir), SCORES, "label", "channel"
    )


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each score's coverage, AUC and KS against both labels over the whole table."""
    return score_reports.score_summary(
        read_scored_loans(spark, data_dir), SCORES, LABELS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each score and split."""
    score_values = stack_values(
        _read_loans_in_splits(spark, data_dir), SCORES, [SPLIT, "label"]
    )
    curve = separation.roc_curve(score_values, [SPLIT, "pos"], "label")
    return curve.select(
        SPLIT, name_at(SCORES).alias("score"), "threshold", "tp", "fp", "tpr", "fpr"
    )


def group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count and both label rates by split, date, channel and product, each on its report population."""
    return score_reports.group_profile(
        read_scored_loans(spark, data_dir), DIMENSIONS, LABEL_RATES
    )


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous model's weighted log loss (the training objective) per split."""
    return probability_metrics.weighted_log_loss(
        _read_loans_in_splits(spark, data_dir), [SPLIT], SCORES[:2]
    )


def threshold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous model's AUC per split and label using the training monitor's 200 thresholds."""
    return probability_metrics.threshold_auc(
        _read_loans_in_splits(spark, data_dir), [SPLIT], dict(zip(LABELS, SCORES))
    )


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix metrics for declining loans above each of 200 default probability cutoffs."""
    return probability_metrics.cutoff_sweep(
        _read_loans_in_splits(spark, data_dir), [SPLIT], "old_prob", "label"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 of the grade assigned at application against the final reviewed grade."""
    return classification.classification_report(
        read_scored_loans(spark, data_dir), "grade_final", "grade_given"
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of reviewed loans whose assigned grade matches the final grade, per split."""
    return classification.accuracy(
        _read_loans_in_splits(spark, data_dir), "grade_final", "grade_given", [SPLIT]
    )


def ks_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each score's KS-optimal training cutoff and report the bad and good loans it flags per split."""
    return score_reports.ks_cutoffs(read_scored_loans(spark, data_dir), SCORES, "label")


def score_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the swap sets and their default rates for each challenger score against the previous model."""
    return score_reports.swap_sets(
        read_scored_loans(spark, data_dir), SCORES[0], SCORES[1:], "label"
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the previous model's mean probability with the observed rate per split, label and 0.05-wide band."""
    return probability_metrics.calibration(
        _read_loans_in_splits(spark, data_dir), [SPLIT], SCORES[:2]
    )


def weighted_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample-weighted AUC and KS per split, so that downsampled data represents the full population."""
    metrics = score_reports.compute_score_metrics(
        _read_loans_in_splits(spark, data_dir), SCORES, ["label"], [SPLIT], "label_wgt"
    )
    return metrics.selectExpr(
        SPLIT, "score", "n_bad AS bad_weight", "n_good AS good_weight", "auc", "ks"
    )


def auc_ks_by_month_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's AUC and KS against both labels by split, month and product, in long format."""
    loans = (
        _read_loans_in_splits(spark, data_dir)
        .dropna(subset=["product"])
        .withColumn("month", month())
    )
    group_cols = [SPLIT, "month", "product"]
    metrics = score_reports.compute_score_metrics(loans, SCORES, LABELS, group_cols)
    return metrics.select(*group_cols, "score", "target", "size", "n_rows", "auc", "ks")


def rolling_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous model's trailing 28-day AUC and KS to reveal degradation hidden by daily noise."""
    return rolling.rolling_auc_ks(
        _read_loans_in_splits(spark, data_dir), "old_prob", "label"
    )


def compare_scores_common_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of scores on the test loans that have both, so coverage does not bias the result."""
    test_loans = read_scored_loans(spark, data_dir).where(F.col(SPLIT) == TEST)
    return score_reports.compare_on_common_rows(test_loans, SCORES, "label")


def score_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count and default rate in 16 equal-frequency bands of each score, per split."""
    return score_reports.score_band_profile(
        read_scored_loans(spark, data_dir), SCORES, "label"
    )


def auc_ks_latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly AUC and KS against both the ``stored`` labels and the ``latest`` labels from collections."""
    loans = before_any_report(_read_loans_in_splits(spark, data_dir), ["label"])
    merged = merge_labels(
        loans, read_label_reports(spark, data_dir), ["label"]
    ).withColumn("month", month())
    scores_with_labels = materialize(
        merged.selectExpr(
            "month", *SCORES, "label_original AS stored", "label AS latest"
        ),
        "labels",
    )
    metrics = score_reports.compute_score_metrics(
        scores_with_labels, SCORES, ["stored", "latest"], ["month"]
    )
    return metrics.selectExpr(
        "month", "score", "target AS basis", "n_rows", "auc", "ks"
    )


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC and KS per split to within 0.002 in a single scan."""
    score_values = stack_values(
        _read_loans_in_splits(spark, data_dir), SCORES, [SPLIT, "label"]
    )
    metrics = separation.approximate_auc_ks(score_values, [SPLIT, "pos"], "label")
    return metrics.select(SPLIT, name_at(SCORES).alias("score"), "n_rows", "auc", "ks")


def auc_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each score's test AUC and standard error per product, to assess whether differences are significant."""
    loans = score_reports.filter_report_population(
        read_scored_loans(spark, data_dir), "product"
    )
    score_values = stack_values(loans, SCORES, ["product", "label"])
    metrics = separation.auc_standard_errors(score_values, ["product", "pos"], "label")
    return metrics.select(
        "product", name_at(SCORES).alias("score"), "n_bad", "n_good", "auc", "std_error"
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each loan's scores to default probabilities using monotonic mappings fitted on the training split."""
    output_dir = new_temp_path(spark, "calibration")
    return calibration.calibrate_scores(
        read_scored_loans(spark, data_dir), SCORES, output_dir, HIGHER_IS_SAFER_SCORES
    )
