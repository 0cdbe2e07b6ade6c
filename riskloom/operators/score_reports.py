"""Score performance reports by split, date or segment."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.columns import SPLIT, TEST, TRAIN, quoted, require_columns
from riskloom.functions.bins import open_ended_bins
from riskloom.functions.labels import has_valid_split, is_known, label_rate
from riskloom.functions.literals import array_literal, name_at
from riskloom.functions.numeric import round_metric
from riskloom.operators.quantiles import DEFAULT_BINS, compute_exact_distributions
from riskloom.operators.reshape import (
    coerce_numeric,
    stack_cases,
    stack_values,
    with_step_function,
)
from riskloom.operators.separation import auc_ks, class_weights, roc_curve
from riskloom.sources.tables import inline_table

# Reports grouped by these columns cover all three splits. All other groupings use only the test split.
CROSS_SPLIT_DIMENSIONS = (SPLIT, "biz_date")


def in_population(group_col: str) -> Column:
    """Return a predicate that selects the rows to include in a report grouped by ``group_col``."""
    return (
        has_valid_split()
        if group_col in CROSS_SPLIT_DIMENSIONS
        else F.col(SPLIT) == TEST
    )


def filter_report_population(df: DataFrame, group_col: str) -> DataFrame:
    """Filter to the population of a report grouped by ``group_col``, dropping rows with a missing group value."""
    require_columns(df, [SPLIT, group_col])
    return df.where(in_population(group_col)).dropna(subset=[quoted(group_col)])


def compute_score_metrics(
    df: DataFrame,
    scores: Sequence[str],
    labels: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute :func:`~riskloom.operators.separation.auc_ks` metrics per group, ``score`` and label (``target``).

    Each score is evaluated on the rows where it is finite. ``weight`` names an optional sample weight column.
    """
    require_columns(df, [*by, *labels, *([weight] if weight else [])])
    row_weight = F.greatest(F.col(quoted(weight)), F.lit(0)) if weight else F.lit(1)
    aliases = {label: f"truth{index}" for index, label in enumerate(labels)}
    keep_cols = [
        *by,
        row_weight.alias("times"),
        *(F.col(quoted(label)).alias(name) for label, name in aliases.items()),
    ]
    outcomes = {
        label: class_weights(name, F.col("times")) for label, name in aliases.items()
    }
    metrics_df = auc_ks(stack_values(df, scores, keep_cols), [*by, "pos"], outcomes)
    return metrics_df.withColumn("score", name_at(scores)).drop("pos")


def pivot_score_metrics(
    df: DataFrame, by: Sequence[str], scores: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Pivot :func:`compute_score_metrics` output to one row per group, with ``<score>_<metric>`` columns."""
    pivot_cols = [
        F.max(F.when(F.col("score") == score, F.col(metric))).alias(f"{score}_{metric}")
        for metric in metrics
        for score in scores
    ]
    return df.groupBy(*by).agg(*pivot_cols)


def auc_ks_report(
    df: DataFrame, scores: Sequence[str], label: str, group_col: str
) -> DataFrame:
    """Report ``size``, label rate (``mean``), and each score's KS and AUC per ``group_col`` value, sorted ascending.

    Metrics are rounded to four decimals, and are null if a group has a single class or no values for that score.
    """
    require_columns(df, [label, *scores])
    population_df = filter_report_population(df, group_col).withColumn(
        "group", F.col(quoted(group_col))
    )
    metrics_df = compute_score_metrics(population_df, scores, [label], ["group"])
    rounded_df = metrics_df.withColumns(
        {metric: round_metric(F.col(metric)) for metric in ("ks", "auc")}
    )
    return pivot_score_metrics(
        rounded_df, ["group", "size", "mean"], scores, ["ks", "auc"]
    ).orderBy("group")


def score_summary(
    df: DataFrame, scores: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Report total rows, scored rows, AUC and KS (to four decimals) per score and label over the whole table."""
    pairs_df = inline_table(
        df.sparkSession,
        [(score, label) for score in scores for label in labels],
        "score string, target string",
    )
    return pairs_df.join(
        compute_score_metrics(df, scores, labels), ["score", "target"], "left"
    ).select(
        "score",
        "target",
        F.coalesce("size", F.lit(0)).alias("total_rows"),
        F.coalesce("n_scored", F.lit(0)).alias("scored_rows"),
        round_metric(F.col("auc")).alias("auc"),
        round_metric(F.col("ks")).alias("ks"),
    )


def group_profile(
    df: DataFrame, dimensions: Sequence[str], rate_labels: dict[str, str]
) -> DataFrame:
    """Compute ``size`` and label rates for each ``group`` of each ``dimension`` in a single scan.

    ``rate_labels`` maps each output column to the label it averages.
    """
    require_columns(df, [SPLIT, *dimensions, *rate_labels.values()])
    groups = {
        name: {"group": F.when(in_population(name), F.col(quoted(name)).cast("string"))}
        for name in dimensions
    }
    return (
        df.where(has_valid_split())
        .select(*map(quoted, rate_labels.values()), stack_cases(groups, "dimension"))
        .where(F.col("group").isNotNull())
        .groupBy("dimension", "group")
        .agg(
            F.count("*").alias("size"),
            *(label_rate(label).alias(name) for name, label in rate_labels.items()),
        )
    )


def compare_on_common_rows(
    df: DataFrame, scores: Sequence[str], label: str
) -> DataFrame:
    """Compute AUC and KS for each pair of scores on the rows where both are present.

    Each score is sorted once; the other score in a pair only determines which rows are counted.
    """
    numeric_df = coerce_numeric(df.where(is_known(label)), scores)
    coverage_mask = F.array(
        *(F.col(quoted(score)).isNotNull().cast("int") for score in scores)
    )
    values_df = stack_values(
        numeric_df.withColumn("covered", coverage_mask),
        scores,
        [quoted(label), "covered"],
    )
    coverage_weights = {
        score: class_weights(label, F.col("covered")[pos])
        for pos, score in enumerate(scores)
    }
    metrics_df = auc_ks(values_df, ["pos"], coverage_weights).withColumn(
        "score", name_at(scores)
    )
    pair_metrics_df = metrics_df.where(F.col("score") != F.col("target")).select(
        F.least("score", "target").alias("score_a"),
        F.greatest("score", "target").alias("score_b"),
        *("score", "n_rows", "auc", "ks"),
    )
    pairs_df = inline_table(
        df.sparkSession,
        combinations(sorted(scores), 2),
        "score_a string, score_b string",
    )
    pivot_cols = [
        F.max(F.when(F.col("score") == F.col(f"score_{suffix}"), F.col(metric))).alias(
            f"{metric}_{suffix}"
        )
        for metric in ("auc", "ks")
        for suffix in "ab"
    ]
    return (
        pair_metrics_df.unionByName(pairs_df, allowMissingColumns=True)
        .groupBy("score_a", "score_b")
        .agg(F.coalesce(F.max("n_rows"), F.lit(0)).alias("n_rows"), *pivot_cols)
    )


def _find_ks_points(df: DataFrame, scores: Sequence[str], label: str) -> dict[str, Row]:
    """Find the KS point (``threshold`` and ``high_is_bad``) of each score whose training rows contain both classes.

    KS distances are compared as exact integers, and ties are broken by the highest threshold.
    """
    train_df = stack_values(df.where(F.col(SPLIT) == TRAIN), scores, [quoted(label)])
    scaled_diff = F.expr(
        "CAST(tp AS decimal(18)) * n_good - CAST(fp AS decimal(18)) * n_bad"
    )
    ks_points_df = (
        roc_curve(train_df, ["pos"], label)
        .where("n_bad > 0 AND n_good > 0")
        .groupBy("pos")
        .agg(
            F.max(
                F.struct(
                    F.abs(scaled_diff),
                    "threshold",
                    (scaled_diff >= 0).alias("high_is_bad"),
                )
            ).alias("point")
        )
    )
    return {scores[pos]: point for pos, point in ks_points_df.collect()}


def _apply_cutoffs(
    df: DataFrame,
    scores: Sequence[str],
    ks_points: Mapping[str, Row],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``cutoff``, ``high_is_bad`` and ``is_flagged`` per row and ``score`` that has a value and a KS point."""

    def look_up(field: str, dtype: str) -> Column:
        field_values = (
            ks_points[score][field] if score in ks_points else None for score in scores
        )
        return F.get(array_literal(field_values, dtype), "pos")

    return (
        stack_values(df, scores, keep_cols)
        .withColumns(
            {
                "cutoff": look_up("threshold", "double"),
                "high_is_bad": look_up("high_is_bad", "boolean"),
            }
        )
        .dropna(subset=["value", "cutoff"])
        .withColumns(
            {
                "score": name_at(scores),
                "is_flagged": F.expr("(value >= cutoff) = high_is_bad"),
            }
        )
    )


def _filter_labelled(df: DataFrame, label: str) -> DataFrame:
    return df.where(has_valid_split() & is_known(label)).withColumn(
        "is_bad", F.col(quoted(label)) == 1
    )


def ks_cutoffs(df: DataFrame, scores: Sequence[str], label: str) -> DataFrame:
    """Threshold each score at its training KS point and report the true and false positive rates per split.

    A score whose training rows lack either class has no cutoff and is omitted.
    """
    return (
        _apply_cutoffs(
            _filter_labelled(df, label),
            scores,
            _find_ks_points(df, scores, label),
            [SPLIT, "is_bad"],
        )
        .groupBy("score", SPLIT, "cutoff", "high_is_bad")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_flagged").alias("flagged"),
            F.expr("avg(int(is_flagged)) FILTER (WHERE is_bad) AS bad_caught"),
            F.expr("avg(int(is_flagged)) FILTER (WHERE NOT is_bad) AS good_lost"),
        )
    )


def swap_sets(
    df: DataFrame, champion: str, challengers: Sequence[str], label: str
) -> DataFrame:
    """Run a swap-set analysis of each ``challenger`` against the ``champion`` score, using KS points as cutoffs.

    Per split, rows with both scores and a known label are grouped by ``decision``: ``approved`` or ``declined``
    by both, ``swap_in`` if only the challenger approves, and ``swap_out`` if only the challenger declines.
    A challenger is better if its swap-ins have a lower ``bad_rate`` than its swap-outs.
    """
    ks_points = _find_ks_points(df, [champion, *challengers], label)
    champion_df = _apply_cutoffs(
        _filter_labelled(df, label),
        [champion],
        ks_points,
        [SPLIT, "is_bad", *map(quoted, challengers)],
    )
    keep_cols = [SPLIT, "is_bad", "was_flagged"]
    flags_df = _apply_cutoffs(
        champion_df.withColumnRenamed("is_flagged", "was_flagged"),
        challengers,
        ks_points,
        keep_cols,
    )
    decision = "if(was_flagged, if(is_flagged, 'declined', 'swap_in'), if(is_flagged, 'swap_out', 'approved'))"
    return (
        flags_df.groupBy(
            F.col("score").alias("challenger"),
            SPLIT,
            F.expr(decision).alias("decision"),
        )
        .agg(F.count("*").alias("n_rows"), F.count_if("is_bad").alias("n_bad"))
        .withColumn("bad_rate", F.expr("n_bad / n_rows"))
    )


def score_band_profile(
    df: DataFrame, scores: Sequence[str], label: str, bands: int = DEFAULT_BINS
) -> DataFrame:
    """Report size and bad rate per split and equal-frequency score band.

    Bands are fitted on the training rows. Band -1 holds rows with a missing score.
    """
    distributions = compute_exact_distributions(
        df.where(F.col(SPLIT) == TRAIN), scores, bands
    )
    values_df = stack_values(
        df.where(has_valid_split()), scores, [SPLIT, quoted(label)]
    )
    return (
        with_step_function(
            values_df,
            "band",
            [open_ended_bins(dist.edges, missing=-1) for dist in distributions],
        )
        .groupBy("pos", SPLIT, "band")
        .agg(
            F.count("*").alias("size"),
            F.count_if(is_known(label)).alias("n_known"),
            F.count_if(F.col(quoted(label)) == 1).alias("n_bad"),
            label_rate(label).alias("bad_rate"),
        )
        .select(
            name_at(scores).alias("score"),
            SPLIT,
            "band",
            "size",
            "n_known",
            "n_bad",
            "bad_rate",
        )
    )
