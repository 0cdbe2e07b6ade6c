"""Streaming feature and score monitoring. Each ``start_*`` function starts a job and returns its queries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.columns import KEYS, LABELS
from riskloom.functions.labels import has_key, has_valid_split, is_known
from riskloom.functions.literals import name_at
from riskloom.operators.merges import REPORT_ORDER
from riskloom.operators.probability_metrics import grid_auc, grid_counts
from riskloom.operators.reshape import stack_values
from riskloom.operators.sketches import moments
from riskloom.sources.tables import row_bucket
from riskloom.sources.versioned import KeyedTable
from riskloom.streaming.sinks import Sinks
from riskloom.streaming.state import (
    EVENT_TIME,
    with_optional_watermark,
    deduplicate_by_key,
)


def _batch_versioned_table(
    spark: SparkSession, sinks: Sinks, name: str, keys: Sequence[str]
) -> KeyedTable:
    """Return a table of running aggregates that keeps the row from the latest ``batch`` for each key."""
    return KeyedTable(spark, sinks.path(name), keys, ["batch"])


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", F.lit(batch_id).cast("long"))


def daily_moments_table(spark: SparkSession, sinks: Sinks) -> KeyedTable:
    """Return the table of ``messages``, ``n_missing``, ``mean`` and ``std`` per ``sent_day`` and ``feature``."""
    return _batch_versioned_table(spark, sinks, "moments", ["sent_day", "feature"])


def start_feature_monitor(
    feed_df: DataFrame,
    features: Sequence[str],
    sinks: Sinks,
    watermark_delay: str | None = None,
) -> list[StreamingQuery]:
    """Start a query that updates :func:`daily_moments_table`. Each message is counted once, on the day it was sent."""
    sent_day = F.date_format("sent_at", "yyyy-MM-dd").alias("sent_day")
    values_df = stack_values(
        deduplicate_by_key(feed_df, "msg_id", "sent_at", watermark_delay),
        features,
        [sent_day],
    )
    moments_df = (
        moments(values_df, ["sent_day", "pos"])
        .withColumn("feature", name_at(features))
        .selectExpr(
            "sent_day",
            "feature",
            "size AS messages",
            "size - n_values AS n_missing",
            "mean",
            "std",
        )
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        daily_moments_table(batch_df.sparkSession, sinks).upsert(
            _with_batch_id(batch_df, batch_id)
        )

    return [sinks.each_batch(moments_df, "moments", upsert)]


def daily_auc_table(spark: SparkSession, sinks: Sinks) -> KeyedTable:
    """Return the table of ``n_rows``, label rate (``mean``) and threshold-grid ``auc`` per ``biz_date``."""
    return _batch_versioned_table(spark, sinks, "report", ["biz_date"])


def start_auc_monitor(
    scored_df: DataFrame, probability_col: str, label_col: str, sinks: Sinks
) -> list[StreamingQuery]:
    """Start a query that updates :func:`daily_auc_table`. State is one pair of counts per date and grid cell."""
    valid_df = scored_df.where(
        has_valid_split() & is_known(label_col) & F.col(probability_col).between(0, 1)
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        cells_table = _batch_versioned_table(
            spark, sinks, "cells", ["biz_date", "cell"]
        )
        cells_table.upsert(_with_batch_id(batch_df, batch_id))
        daily_auc_table(spark, sinks).upsert(
            _with_batch_id(grid_auc(cells_table.read(), ["biz_date"]), batch_id)
        )

    return [
        sinks.each_batch(
            grid_counts(valid_df, ["biz_date"], probability_col, label_col),
            "report",
            upsert,
        )
    ]


def start_label_join(
    scored_df: DataFrame,
    reports_df: DataFrame,
    columns: Sequence[str | Column],
    sinks: Sinks,
    num_salts: int = 1024,
    horizon: str | None = None,
) -> list[StreamingQuery]:
    """Join scored rows to label reports, appending each row's ``columns`` to ``labelled`` once per matching report.

    Scored rows must come from a file stream and are randomly salted into ``num_salts`` state partitions per key.
    Each report is replicated only to the salts of its key that have a row, now or later. A typical key therefore
    uses one salt, while a hot key spreads across more tasks as it grows, with no prior knowledge of the skew.

    Reports arrive weeks or months later, and may also arrive first, so by default neither side's state expires. With
    a ``horizon`` such as ``"540 days"``, an application's state is evicted once both streams have advanced that far
    past its business date. In that case, only keys with a valid date that is not in the future are joined.
    """
    join_keys, is_joinable = list(KEYS), has_key()
    if horizon is not None:
        join_keys.append(EVENT_TIME)
        is_joinable &= F.col("biz_date").try_cast("timestamp") <= F.date_add(
            F.current_date(), 1
        )

    salted_df = scored_df.where(is_joinable).select(
        *KEYS, *columns, row_bucket(num_salts).alias("lane")
    )
    watermarked_df = with_optional_watermark(salted_df, "biz_date", horizon)
    active_salts_df = watermarked_df.select(*join_keys, "lane").dropDuplicates()
    valid_reports_df = reports_df.where(is_joinable).select(
        *KEYS, *REPORT_ORDER, *LABELS
    )
    salted_reports_df = deduplicate_by_key(
        valid_reports_df, "report_id", "biz_date", horizon
    ).join(active_salts_df, join_keys)
    return [
        sinks.append(
            watermarked_df.join(salted_reports_df, [*join_keys, "lane"]).drop(
                "lane", EVENT_TIME
            ),
            "labelled",
        )
    ]
