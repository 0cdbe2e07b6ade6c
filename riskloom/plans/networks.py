"""Queries for training, scoring and inspecting the two-label multitask network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import KEYS, LABELS, PROBABILITIES, SPLIT, VALIDATION
from riskloom.functions.labels import has_valid_split
from riskloom.jobs import loan_models, network
from riskloom.models.network import inspection
from riskloom.models.network.scoring import score
from riskloom.operators.probability_metrics import prediction_quality
from riskloom.operators.validation import (
    validate_packed_examples,
    scoring_examples,
    training_examples,
)
from riskloom.plans.lender import (
    FEATURES,
    PARTNER_VECTOR_WIDTH,
    read_applications,
    packed_examples,
    load_partner_weights,
    record_files,
)
from riskloom.sources.shards import FULL_DATASET, filter_example_set
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize, new_temp_path


def _read_partner_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_packed_examples(
        packed_examples(spark, data_dir), PARTNER_VECTOR_WIDTH
    )


def train_and_score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network from the raw features and predict both label probabilities for every application."""
    predictions = loan_models.train_and_score(
        read_applications(spark, data_dir), FEATURES, new_temp_path(spark, "network")
    )
    return predictions.select(*KEYS, SPLIT, *LABELS, *PROBABILITIES)


def multitask_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the network on the applications and report its KS and AUC per split and label."""
    output_dir = new_temp_path(spark, "network")
    predictions = loan_models.train_and_score(
        read_applications(spark, data_dir), FEATURES, output_dir
    )
    return loan_models.model_report(predictions, output_dir)


def multitask_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest: retrain monthly on past data only and evaluate on the following month."""
    return loan_models.backtest(
        read_applications(spark, data_dir), FEATURES, new_temp_path(spark, "backtest")
    )


def multitask_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search over widths, heads, dropout and learning rates, keeping the model with the lowest validation loss."""
    return loan_models.search(
        read_applications(spark, data_dir), FEATURES, new_temp_path(spark, "search")
    )


def linear_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict both label probabilities for every application using linear models on the network's inputs."""
    predictions = loan_models.linear_baseline(
        read_applications(spark, data_dir), FEATURES, new_temp_path(spark, "linear")
    )
    return predictions.select(*KEYS, SPLIT, *PROBABILITIES)


def multitask_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new network on the partner's TFRecord files and return the learning rate, loss and AUC per epoch."""
    history = network.train_from_records(
        record_files(spark, data_dir),
        PARTNER_VECTOR_WIDTH,
        new_temp_path(spark, "network"),
    )
    return history.drop("attempt")


def multitask_fine_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the partner's network on its packed examples and return the final weights."""
    output_dir = new_temp_path(spark, "network")
    network.fine_tune(
        packed_examples(spark, data_dir),
        load_partner_weights(spark, data_dir),
        output_dir,
    )
    values = F.posexplode(F.col("vals").cast("array<double>")).alias("idx", "value")
    return read_table(spark, f"{output_dir}/model/final").select("tensor", values)


def score_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict both label probabilities with the partner's network for every scorable record in its scoring folder."""
    files = record_files(spark, data_dir).in_folders(FULL_DATASET)
    return network.score_records(
        files,
        load_partner_weights(spark, data_dir),
        new_temp_path(spark, "predictions"),
    )


def multitask_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict both label probabilities with the partner's network for every scorable packed example."""
    return score(
        scoring_examples(_read_partner_examples(spark, data_dir)),
        load_partner_weights(spark, data_dir),
    )


def multitask_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calibration, loss, AUC and KS of the partner's network on its labelled examples, per split and label."""
    examples = training_examples(_read_partner_examples(spark, data_dir)).where(
        has_valid_split()
    )
    predictions = materialize(
        score(examples.drop(*KEYS), load_partner_weights(spark, data_dir)),
        "predictions",
    )
    metrics = prediction_quality(predictions, [SPLIT])
    return metrics.select(
        SPLIT, "target", "n_rows", "mean", "mean_prob", "loss", "auc", "ks"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the partner network's drop in validation performance when each feature is masked as missing."""
    examples = filter_example_set(
        training_examples(_read_partner_examples(spark, data_dir)), VALIDATION
    )
    return inspection.feature_ablation(examples, load_partner_weights(spark, data_dir))


def greedy_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the partner's features by greedy backward elimination, minimizing validation loss at each step."""
    examples = filter_example_set(
        training_examples(_read_partner_examples(spark, data_dir)), VALIDATION
    )
    return inspection.greedy_elimination(
        examples, load_partner_weights(spark, data_dir)
    )


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase each scorable example's default probability."""
    examples = scoring_examples(_read_partner_examples(spark, data_dir))
    return inspection.explain_predictions(
        examples, load_partner_weights(spark, data_dir)
    )


def attention_by_input_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partner network's mean attention weight per input pair over all scorable examples."""
    examples = scoring_examples(_read_partner_examples(spark, data_dir))
    return inspection.mean_attention(examples, load_partner_weights(spark, data_dir))
