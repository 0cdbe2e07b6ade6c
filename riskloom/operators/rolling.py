"""Exact AUC and KS over trailing windows of days, without replicating each row for every window.

Rows are partitioned by window-length date span and by score bucket. Each row is replicated to at most two
spans: those in which its windows end. Each (span, bucket) group is sorted once and scanned for each window,
using that window's counts in lower buckets as starting offsets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import quoted, require_columns
from riskloom.functions.labels import is_known
from riskloom.operators.reshape import stack_values
from riskloom.operators.separation import fold_auc, class_weights, count_by_value
from riskloom.sources.workspace import distribute_package

DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LABEL_CLASSES = ("bad", "good")
WINDOW_STATS_SCHEMA = (
    "last_day int, on_last_day boolean, bad long, good long, pairs double, ks double"
)


def rolling_auc_ks(
    df: DataFrame, score: str, label: str, date_col: str = "biz_date", days: int = 28
) -> DataFrame:
    """Compute rolling ``n_rows``, ``n_bad``, ``auc`` and ``ks`` for each ``yyyy-MM-dd`` date with valid rows.

    Each window covers that date and the preceding ``days - 1`` days. Rows without a valid date, a
    finite score or a known label are excluded.
    """
    require_columns(df, [label, date_col])
    if days < 1:
        raise ValueError("a window must have at least one day")
    distribute_package(df.sparkSession)
    date_str = F.col(quoted(date_col)).cast("string")
    day = F.unix_date(F.when(date_str.rlike(DATE_PATTERN), date_str.try_cast("date")))
    values_df = stack_values(
        df.where(is_known(label)), [score], [day.alias("day"), quoted(label)]
    ).dropna()
    daily_df = (
        count_by_value(values_df, ["day"], [class_weights(label)])
        .drop("rows")
        .withColumnsRenamed({"bad0": "bad", "good0": "good"})
    )

    counts_df = daily_df.withColumn(
        "span", F.expr(f"explode(sequence(floor(day / {days}), ceil(day / {days})))")
    )
    windows_df = _window_counts(daily_df, days).withColumn(
        "span", F.floor(F.col("last_day") / days)
    )
    cogrouped = counts_df.groupBy("span", "bucket").cogroup(
        windows_df.groupBy("span", "bucket")
    )
    stats_df = cogrouped.applyInArrow(
        lambda left, right: _compute_window_stats(left, right, days),
        WINDOW_STATS_SCHEMA,
    )
    auc = F.expr("try_divide(sum(pairs), double(sum(bad)) * sum(good))")
    return (
        stats_df.groupBy(
            F.date_from_unix_date("last_day").cast("string").alias(date_col)
        )
        .agg(
            F.bool_or("on_last_day").alias("has_rows"),
            F.expr("sum(bad + good)").alias("n_rows"),
            F.sum("bad").alias("n_bad"),
            fold_auc(auc).alias("auc"),
            F.when(auc.isNotNull(), F.max("ks")).alias("ks"),
        )
        .where("has_rows")
        .drop("has_rows")
    )


def _window_counts(daily_df: DataFrame, days: int) -> DataFrame:
    """Count ``bad`` and ``good`` rows per window (``last_day``) and bucket.

    The ``_below`` columns hold the counts in lower buckets, and the ``_total`` columns those of the whole window.
    """
    class_sums = [F.sum(cls).alias(cls) for cls in LABEL_CLASSES]
    counts_df = (
        daily_df.groupBy("day", "bucket")
        .agg(*class_sums)
        .withColumn("last_day", F.expr(f"explode(sequence(day, day + {days - 1}))"))
        .groupBy("last_day", "bucket")
        .agg(F.expr("bool_or(day = last_day)").alias("on_last_day"), *class_sums)
    )
    bucket_window = Window.partitionBy("last_day").orderBy("bucket")
    frames = {
        "below": bucket_window.rowsBetween(Window.unboundedPreceding, -1),
        "total": bucket_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    window_sums = {
        f"{cls}_{name}": F.sum(cls).over(frame)
        for cls in LABEL_CLASSES
        for name, frame in frames.items()
    }
    return counts_df.withColumns(window_sums).fillna(0, list(window_sums))


def _compute_window_stats(
    daily_counts: pa.Table, windows: pa.Table, days: int
) -> pa.Table:
    """Compute one bucket's concordant pair count (ties count half) and maximum KS distance for each window."""
    sorted_counts = daily_counts.sort_by("value")
    day, value, bad, good = (
        sorted_counts[name].to_numpy() for name in ("day", "value", *LABEL_CLASSES)
    )
    concordant_pairs, ks_stats = [], []
    for window in windows.to_pylist():
        indices = np.flatnonzero(
            (day > window["last_day"] - days) & (day <= window["last_day"])
        )
        tie_starts = np.flatnonzero(
            np.r_[True, value[indices[1:]] != value[indices[:-1]]]
        )
        bad_counts, good_counts = (
            np.add.reduceat(class_counts[indices], tie_starts)
            for class_counts in (bad, good)
        )
        cum_bad = window["bad_below"] + bad_counts.cumsum()
        cum_good = window["good_below"] + good_counts.cumsum()
        cdf_diff = cum_bad / max(window["bad_total"], 1) - cum_good / max(
            window["good_total"], 1
        )
        concordant_pairs.append(bad_counts @ (cum_good - good_counts / 2))
        ks_stats.append(np.abs(cdf_diff).max())
    counts = windows.select(["last_day", "on_last_day", *LABEL_CLASSES])
    return counts.append_column("pairs", pa.array(concordant_pairs)).append_column(
        "ks", pa.array(ks_stats)
    )
