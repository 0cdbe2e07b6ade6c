"""Incrementally update stored app lists and their vocabulary from device uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import require_columns
from riskloom.operators.joins import latest
from riskloom.operators.reshape import stack_cases
from riskloom.operators.tfidf import (
    VOCABULARY_SCHEMA,
    distinct_terms,
    document_frequencies,
    save_vocabulary,
    smoothed_idf,
)
from riskloom.sources.tables import write_table
from riskloom.sources.versioned import KeyedTable
from riskloom.sources.workspace import materialize

UPLOAD_ORDER = ("uploaded_at", "upload_id")
LIST_COLUMNS = ("user_id", "applist", "credit_risk")


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload for each non-null ``user_id``."""
    columns = ["user_id", *UPLOAD_ORDER, "applist"]
    require_columns(uploads_df, columns)
    return latest(
        uploads_df.select(columns).dropna(subset=["user_id"]), ["user_id"], UPLOAD_ORDER
    )


class AppListStore:
    """Versioned app lists with an incrementally updated vocabulary that always matches a full refit.

    Each version has its own vocabulary, which is written before the lists are committed. Readers therefore
    see consistent lists and vocabulary even if a merge is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._lists = KeyedTable(spark, f"{path}/lists", ["user_id"], UPLOAD_ORDER)

    def create(self, app_lists_df: DataFrame) -> None:
        """Initialize the store from one row per user and fit the vocabulary. Fails if the store already exists."""
        require_columns(app_lists_df, LIST_COLUMNS)
        if self._lists.version():
            raise FileExistsError(f"{self.path} already holds app lists")
        null_upload_exprs = [
            "CAST(NULL AS timestamp_ntz) AS uploaded_at",
            "bigint(NULL) AS upload_id",
        ]
        self._commit(
            app_lists_df.selectExpr(*LIST_COLUMNS, *null_upload_exprs),
            document_frequencies(app_lists_df, "applist"),
        )

    def lists(self) -> DataFrame:
        """Return each user's current app list and risk class."""
        return self._lists.read().select(*LIST_COLUMNS)

    def vocabulary(self) -> DataFrame:
        """Return the current vocabulary, with ``idx``, ``df`` and ``idf`` for each term."""
        return self.spark.read.schema(VOCABULARY_SCHEMA).parquet(
            self._vocabulary_path(self._lists.version())
        )

    def merge(self, uploads_df: DataFrame, quarantine: str) -> None:
        """Upsert each user's latest upload. Rows with a null ``user_id`` are written to ``quarantine``.

        Only changed lists are tokenized: document frequencies are decremented for their old terms and
        incremented for their new terms.
        """
        latest_df = get_latest_uploads(uploads_df)
        stored_df = self._lists.read()
        write_table(uploads_df.where(F.col("user_id").isNull()), quarantine)
        stored_order_key = F.struct(*UPLOAD_ORDER).alias("held")
        previous_df = stored_df.select(
            "user_id", "credit_risk", stored_order_key, F.col("applist").alias("old")
        )
        is_newer = F.col("held").isNull() | (F.struct(*UPLOAD_ORDER) > F.col("held"))
        changed_df = materialize(
            latest_df.join(previous_df, "user_id", "left").where(is_newer), "changed"
        )

        delta_cases = {
            "old": {"text": F.col("old"), "df": F.lit(-1)},
            "new": {"text": F.col("applist"), "df": F.lit(1)},
        }
        deltas_df = changed_df.select(stack_cases(delta_cases, "side")).select(
            distinct_terms("text"), "df"
        )
        grouped_by_term = (
            self.vocabulary()
            .select("term", "df")
            .unionByName(deltas_df)
            .groupBy("term")
        )
        user_count = (
            stored_df.count() + changed_df.where(F.col("held").isNull()).count()
        )
        frequencies_df = (
            grouped_by_term.agg(F.sum("df").alias("df"))
            .where("df > 0")
            .withColumn("idf", smoothed_idf(user_count))
        )
        self._commit(changed_df.select(*LIST_COLUMNS, *UPLOAD_ORDER), frequencies_df)

    def _commit(self, app_lists_df: DataFrame, frequencies_df: DataFrame) -> None:
        save_vocabulary(
            frequencies_df, self._vocabulary_path(self._lists.version() + 1)
        )
        self._lists.upsert(app_lists_df)

    def _vocabulary_path(self, version: int) -> str:
        return f"{self.path}/vocabulary/v{version:08d}"
