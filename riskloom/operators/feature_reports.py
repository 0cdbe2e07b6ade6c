"""Feature profiling reports: moments, bin counts, label rates and drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.bins import (
    Steps,
    just_above,
    left_closed_bins,
    open_ended_bins,
    right_closed_bins,
)
from riskloom.functions.labels import label_rate
from riskloom.functions.literals import name_at
from riskloom.functions.numeric import ratio_or_zero
from riskloom.operators.feature_config import FeatureConfig, feature_names
from riskloom.operators.quantiles import approximate_quantile_edges
from riskloom.operators.reshape import stack_cases, stack_values, with_step_function
from riskloom.operators.sketches import moments
from riskloom.sources.tables import inline_table

# Sentinel bin indices for missing and out-of-range values.
MISSING, BELOW_RANGE, ABOVE_RANGE = -1, -2, -3


def feature_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``pos``, ``n_values``, ``n_missing``, ``mean`` and the sample standard deviation ``std`` per feature."""
    features_df = inline_table(
        df.sparkSession, enumerate(features), "pos int, feature string"
    )
    moments_df = moments(stack_values(df, features), ["pos"]).withColumn(
        "n_missing", F.expr("size - n_values")
    )
    joined_df = features_df.join(moments_df, "pos", "left").fillna(
        0, ["n_values", "n_missing"]
    )
    return joined_df.select("feature", "pos", "n_values", "n_missing", "mean", "std")


def feature_drift(
    df: DataFrame, features: Sequence[str], period: str, baseline: Column
) -> DataFrame:
    """Compute row count, missing rate, moments and mean ``shift`` from the baseline, per ``period`` and feature.

    The shift is in baseline standard deviations. Baseline rows are aggregated as an extra group in the same scan.
    """
    period_key = F.struct(F.lit(False).alias("is_baseline"), F.col(period))
    base_key = F.struct(F.lit(True).alias("is_baseline"), F.lit(None).alias(period))
    keyed_df = df.withColumn(
        "groups",
        F.when(baseline, F.array(period_key, base_key)).otherwise(F.array(period_key)),
    )
    values_df = stack_values(keyed_df, features, ["groups"]).select(
        "pos", "value", F.inline("groups")
    )

    def get_baseline_stat(name: str) -> Column:
        return F.max(F.when(F.col("is_baseline"), F.col(name))).over(
            Window.partitionBy("pos")
        )

    return (
        moments(values_df, ["is_baseline", period, "pos"])
        .withColumn(
            "shift",
            F.try_divide(
                F.col("mean") - get_baseline_stat("mean"), get_baseline_stat("std")
            ),
        )
        .where("NOT is_baseline")
        .withColumns(
            {
                "feature": name_at(features),
                "missing_rate": F.expr("(size - n_values) / size"),
            }
        )
        .select(period, "feature", "size", "missing_rate", "mean", "std", "shift")
    )


def quantiles_by(
    df: DataFrame, features: Sequence[str], group: str, rank_error: float
) -> DataFrame:
    """Approximate each ``edge`` (index ``i``) of 16 equal-frequency bins, per ``group`` and feature with values."""
    edges_df = approximate_quantile_edges(df, features, [group], rank_error).select(
        "*", F.posexplode("edges").alias("i", "edge")
    )
    return edges_df.select(
        group, name_at(features).alias("feature"), "i", "n_values", "edge"
    )


def bin_counts(df: DataFrame, config: FeatureConfig) -> DataFrame:
    """Count rows per feature and bin under the fit-time and apply-time binning rules, including empty bins."""
    values_df = stack_values(df, feature_names(config))
    fit_df = with_step_function(
        values_df, "fit", [right_closed_bins(stats.edges, MISSING) for stats in config]
    )
    binned_df = with_step_function(
        fit_df,
        "apply",
        [left_closed_bins(stats.rounded().edges, MISSING) for stats in config],
    )
    rules = {rule: {"bin": F.col(rule)} for rule in ("fit", "apply")}
    counts_df = (
        binned_df.groupBy("pos", *rules)
        .count()
        .select("pos", "count", stack_cases(rules, "rule"))
    )
    all_bins = [
        (pos, index)
        for pos, stats in enumerate(config)
        for index in (MISSING, *range(len(stats.edges) - 1))
    ]
    return (
        counts_df.unionByName(
            inline_table(df.sparkSession, all_bins, "pos int, bin int"),
            allowMissingColumns=True,
        )
        .groupBy(name_at(feature_names(config)).alias("feature"), "bin")
        .agg(
            *(
                F.expr(f"sum(if(rule = '{rule}', count, 0))").alias(f"{rule}_rows")
                for rule in rules
            )
        )
    )


def bin_label_rates(
    df: DataFrame,
    config: FeatureConfig,
    group_by: Sequence[str],
    rates: Mapping[str, str],
) -> DataFrame:
    """Compute ``size`` and label rates per feature, group and fitted bin. ``rates`` maps output columns to labels."""
    values_df = stack_values(df, feature_names(config), [*group_by, *rates.values()])
    return (
        with_step_function(
            values_df,
            "bin",
            [open_ended_bins(stats.edges, MISSING) for stats in config],
        )
        .groupBy("pos", *group_by, "bin")
        .agg(
            F.count("*").alias("size"),
            *(label_rate(label).alias(name) for name, label in rates.items()),
        )
        .select(
            name_at(feature_names(config)).alias("feature"),
            *group_by,
            "bin",
            "size",
            *rates,
        )
    )


def bin_shift(
    base_df: DataFrame, feed_df: DataFrame, config: FeatureConfig
) -> DataFrame:
    """Compare row counts and shares per apply-time bin between the data the config was fitted on and new data.

    Values outside the fitted range, which the transforms silently map to 0, are reported in separate bins.
    """
    names = feature_names(config)
    sides = ("base", "feed")
    old_df = stack_values(base_df, names, [F.lit(False).alias("is_feed")])
    new_df = stack_values(feed_df, names, [F.lit(True).alias("is_feed")])
    counts_df = (
        with_step_function(
            old_df.unionByName(new_df),
            "bin",
            [_bins_with_out_of_range(stats.rounded().edges) for stats in config],
        )
        .groupBy("pos", "bin")
        .agg(
            F.count_if(~F.col("is_feed")).alias("base_rows"),
            F.count_if("is_feed").alias("feed_rows"),
        )
    )
    feature_window = Window.partitionBy("pos")
    shares = [
        ratio_or_zero(
            F.col(f"{side}_rows"), F.sum(f"{side}_rows").over(feature_window)
        ).alias(f"{side}_share")
        for side in sides
    ]
    return counts_df.select(
        name_at(names).alias("feature"), "bin", "base_rows", "feed_rows", *shares
    )


def _bins_with_out_of_range(edges: Sequence[float]) -> Steps:
    if not edges:
        return Steps([], [BELOW_RANGE], MISSING)
    starts = edges[:-1] or edges
    return Steps(
        [*starts, just_above(edges[-1])],
        [BELOW_RANGE, *range(len(starts)), ABOVE_RANGE],
        MISSING,
    )
