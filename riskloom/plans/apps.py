"""Credit risk queries based on users' installed apps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import text
from riskloom.jobs import app_risk
from riskloom.operators import class_codes, sampling, term_reports
from riskloom.operators import tfidf as weighting
from riskloom.plans.lender import app_lists, read_deduplicated_uploads
from riskloom.sources.tables import write_table
from riskloom.sources.workspace import new_temp_path


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each app list into tokens with their positions."""
    tokens = F.posexplode(text.tokenize(F.col("applist"))).alias("pos", "term")
    return app_lists(spark, data_dir).select("user_id", tokens)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and first position of each term in each user's app list."""
    return weighting.term_counts(app_lists(spark, data_dir), ["user_id"], "applist")


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the full sorted vocabulary with its document frequencies and IDF."""
    frequencies = weighting.document_frequencies(app_lists(spark, data_dir), "applist")
    return weighting.save_vocabulary(frequencies, new_temp_path(spark, "vocabulary"))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2-normalized TF-IDF weight of each term in each user's app list."""
    users = app_lists(spark, data_dir)
    return weighting.tfidf(
        users, ["user_id"], "applist", weighting.fit_idf(users, "applist")
    )


def tfidf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sparse vector and class code per user, and return summary statistics for each vector."""
    return app_risk.build_matrix(
        app_lists(spark, data_dir), new_temp_path(spark, "matrix")
    ).selectExpr(
        "user_id",
        "class_code",
        "width",
        "bigint(size(indices)) AS nonzero",
        "array_join(indices, ',') AS positions",
        "aggregate(values, 0D, (total, x) -> total + x) AS weight_sum",
        "aggregate(zip_with(indices, values, (i, x) -> i * x), 0D, (total, x) -> total + x) AS position_sum",
    )


def tfidf_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each user's TF-IDF weights for the 20 most common apps into ``app_<name>`` columns for inspection."""
    users = app_lists(spark, data_dir)
    vocabulary = weighting.fit_idf(users, "applist")
    return weighting.tfidf_columns(
        users, ["user_id"], "applist", vocabulary, vocabulary.most_common(20), "app_"
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each user's risk class, then decode it using the saved class table."""
    users = app_lists(spark, data_dir)
    classes = write_table(
        class_codes.fit_classes(users, "credit_risk"), new_temp_path(spark, "classes")
    )
    encoded_df = class_codes.encode(users, classes, "credit_risk", "code")
    return class_codes.decode(encoded_df, classes, "code", "decoded").select(
        "user_id", "code", "decoded"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all users to a reproducible random 80/20 train/test split."""
    return sampling.train_test_split(
        app_lists(spark, data_dir).select("user_id", "credit_risk"), ["user_id"]
    )


def tfidf_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for newly uploaded app lists using the saved vocabulary, without refitting."""
    vocabulary = app_risk.fit_vocabulary(
        app_lists(spark, data_dir), "applist", new_temp_path(spark, "vocabulary")
    )
    return weighting.tfidf(
        read_deduplicated_uploads(spark, data_dir),
        ["upload_id", "user_id"],
        "applist",
        vocabulary,
    )


def unseen_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-vocabulary apps in new uploads, to help decide when to refit."""
    known_terms = (
        app_lists(spark, data_dir)
        .select(weighting.distinct_terms("applist"))
        .distinct()
    )
    unseen_df = term_reports.find_unseen_terms(
        read_deduplicated_uploads(spark, data_dir),
        "applist",
        "user_id",
        "uploaded_at",
        known_terms,
    )
    first_day = "string(date(first_seen)) AS first_day"
    return unseen_df.selectExpr(
        "term", "documents AS uploads", "users", "share AS upload_share", first_day
    )


def term_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user count, class share and mean TF-IDF weight per app and risk class."""
    users = app_lists(spark, data_dir)
    vocabulary = weighting.fit_idf(users, "applist")
    return term_reports.term_class_profile(
        users, "user_id", "applist", "credit_risk", vocabulary
    )


def term_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's AUC and KS for separating high-risk from low-risk users."""
    users = app_lists(spark, data_dir)
    risk = F.col("credit_risk")
    is_high_risk = F.when(risk.isin("high", "low"), risk == "high")
    metrics = term_reports.term_auc_ks(
        users, "user_id", "applist", is_high_risk, weighting.fit_idf(users, "applist")
    )
    return metrics.withColumnsRenamed(
        {"bad_users": "high_users", "good_users": "low_users"}
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size of the app lists, the uploads and both combined, without fitting."""
    sources = {
        "app_lists": app_lists(spark, data_dir),
        "app_uploads": read_deduplicated_uploads(spark, data_dir),
    }
    return term_reports.vocabulary_sizes(sources, "applist", total="both")
