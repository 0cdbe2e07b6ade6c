"""ROC curves, AUC and KS for measuring how well a score separates bad loans (label 1) from good ones (label 0).

The operators take long-format rows with the score in ``value`` (null if missing). Rows are pre-aggregated by
distinct value, so ties are combined before any shuffle, and a large group is never sorted in a single task.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import quoted
from riskloom.functions.labels import is_known
from riskloom.operators.ordering import with_running_totals, with_value_buckets
from riskloom.operators.reshape import stack_cases
from riskloom.operators.sketches import sketch_quantiles


class ClassWeights(NamedTuple):
    """A row's weights in the bad and good loan classes."""

    bad: Column
    good: Column


def class_weights(label: str, weight: Column | int = 1) -> ClassWeights:
    """Assign ``weight`` to each row's label class. Labels other than 0 or 1 get zero weight in both classes."""
    return ClassWeights(
        *(
            F.when(F.col(quoted(label)) == value, weight).otherwise(0)
            for value in (1, 0)
        )
    )


def fold_auc(auc: Column) -> Column:
    """Return ``max(auc, 1 - auc)``, which is independent of the score's direction."""
    return F.greatest(auc, 1 - auc)


def count_by_value(
    values_df: DataFrame, by: Sequence[str], outcomes: Sequence[ClassWeights]
) -> DataFrame:
    """Count ``rows`` and each outcome's ``bad<i>`` and ``good<i>`` per group and ``value``, and add a ``bucket``."""
    class_sums = [
        F.sum(weight).alias(f"{cls}{index}")
        for index, weights in enumerate(outcomes)
        for cls, weight in weights._asdict().items()
    ]
    return with_value_buckets(
        values_df.groupBy(*by, "value").agg(F.count("*").alias("rows"), *class_sums),
        values_df,
    )


def auc_ks(
    values_df: DataFrame, by: Sequence[str], outcomes: Mapping[str, ClassWeights]
) -> DataFrame:
    """Compute exact AUC and KS per group and outcome. All outcomes share one scan and one sort.

    Output columns: ``by``; ``target``, the outcome's name; ``size`` and ``mean`` (the bad rate) over all rows;
    ``n_scored``, ``n_bad``, ``n_good`` and ``n_rows`` (bad plus good) over scored rows; ``plain_auc`` and ``auc``,
    before and after :func:`fold_auc`; and ``ks``. Metrics are null unless both classes are present.
    """
    return auc_ks_from_counts(
        count_by_value(values_df, by, list(outcomes.values())), by, list(outcomes)
    )


def auc_ks_from_counts(
    counts_df: DataFrame,
    by: Sequence[str],
    targets: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`auc_ks` from :func:`count_by_value` output. Extra counts in ``carry`` are summed per group."""
    count_cols = [
        "rows",
        *carry,
        *(
            f"{cls}{index}"
            for index in range(len(targets))
            for cls in ClassWeights._fields
        ),
    ]
    flags_df = counts_df.withColumn("scored", F.col("value").isNotNull())
    return _aggregate_metrics(
        with_running_totals(flags_df, [*by, "scored"], ["value"], count_cols),
        by,
        targets,
        carry,
    )


def _aggregate_metrics(
    df: DataFrame, by: Sequence[str], targets: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Aggregate counts and running totals into metrics. AUC is the fraction of concordant pairs (ties count half)."""
    aggregates = ["sum(rows) AS size", "sum(if(scored, rows, 0)) AS n_scored"]
    aggregates += [f"sum({name}) AS {name}" for name in carry]
    metrics_by_target = {}
    for index, target in enumerate(targets):
        bad, good = f"bad{index}", f"good{index}"
        bad_above = f"{bad}_total - {bad}_through + {bad} / 2"
        cdf_diff = f"try_divide({bad}_through, {bad}_total) - try_divide({good}_through, {good}_total)"
        aggregates += [
            f"try_divide(sum({bad}), sum({bad} + {good})) AS mean{index}",
            f"sum(if(scored, {bad}, 0)) AS n_{bad}",
            f"sum(if(scored, {good}, 0)) AS n_{good}",
            f"sum({good} * ({bad_above})) FILTER (WHERE scored) AS pairs{index}",
            f"max(abs({cdf_diff})) FILTER (WHERE scored) AS ks{index}",
        ]
        metrics_by_target[target] = {
            "mean": F.col(f"mean{index}"),
            "n_bad": F.col(f"n_{bad}"),
            "n_good": F.col(f"n_{good}"),
            "plain_auc": F.expr(
                f"try_divide(pairs{index}, double(n_{bad}) * n_{good})"
            ),
            "ks": F.col(f"ks{index}"),
        }
    return (
        df.groupBy(*by)
        .agg(*map(F.expr, aggregates))
        .select(
            *by, "size", "n_scored", *carry, stack_cases(metrics_by_target, "target")
        )
        .withColumns(
            {"n_rows": F.expr("n_bad + n_good"), "auc": fold_auc(F.col("plain_auc"))}
        )
    )


def roc_curve(values_df: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Compute one ROC point per group and distinct score (``threshold``) from scored rows with a known label.

    ``bad`` and ``good`` count the rows at the threshold, ``tp`` and ``fp`` those at or above it, and
    ``n_bad`` and ``n_good`` are the group totals. ``tpr`` and ``fpr`` are null if their class is absent.
    """
    valid_df = values_df.where(F.col("value").isNotNull() & is_known(label))
    cumulative_df = with_running_totals(
        count_by_value(valid_df, by, [class_weights(label)]),
        by,
        ["value"],
        ["bad0", "good0"],
    )
    return cumulative_df.selectExpr(
        *map(quoted, by),
        "value AS threshold",
        "bad0 AS bad",
        "good0 AS good",
        "bad0_total - bad0_through + bad0 AS tp",
        "good0_total - good0_through + good0 AS fp",
        "bad0_total AS n_bad",
        "good0_total AS n_good",
    ).withColumns(
        {"tpr": F.try_divide("tp", "n_bad"), "fpr": F.try_divide("fp", "n_good")}
    )


def count_concordant_pairs(
    values_df: DataFrame, by: Sequence[str], label: str
) -> DataFrame:
    """Compute the integer terms of the AUC, ``half_wins / (2 * n_bad * n_good)``, for each group with a value.

    Unlike rounded AUCs, these distinguish exact ties from very small differences. The minimum (``least``) and
    maximum (``greatest``) include unlabelled rows.
    """
    counts_df = count_by_value(
        values_df.dropna(subset=["value"]), by, [class_weights(label)]
    )
    return (
        with_running_totals(counts_df, by, ["value"], ["bad0", "good0"])
        .groupBy(*by)
        .agg(
            F.sum("bad0").alias("n_bad"),
            F.sum("good0").alias("n_good"),
            F.expr(
                "sum(bad0 * CAST(2 * good0_through - good0 AS decimal(18))) AS half_wins"
            ),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )


def auc_standard_errors(
    values_df: DataFrame, by: Sequence[str], label: str, min_class_rows: int = 20
) -> DataFrame:
    """Compute ``n_bad``, ``n_good``, the folded ``auc`` and its ``std_error`` per group (DeLong et al., 1988).

    The standard error is exact, needs no resampling, and is null if either class has fewer than ``min_class_rows``.
    """
    counts_df = count_by_value(
        values_df, by, [class_weights(label, F.col("value").isNotNull().cast("int"))]
    )
    # Doubling the pair counts keeps them integers despite ties, so their sums do not depend on row order.
    placements_df = with_running_totals(
        counts_df, by, ["value"], ["bad0", "good0"]
    ).selectExpr(
        "*",
        "CAST(2 * good0_through - good0 AS decimal(18)) AS wins",
        "CAST(2 * (bad0_total - bad0_through) + bad0 AS decimal(18)) AS losses",
    )
    stats_df = placements_df.groupBy(*by).agg(
        F.sum("bad0").alias("n_bad"),
        F.sum("good0").alias("n_good"),
        F.expr("try_divide(sum(bad0 * wins), 2D * sum(good0) * sum(bad0)) AS area"),
        F.expr(
            "try_divide(sum(bad0 * wins * wins), power(2 * sum(good0), 2) * sum(bad0)) AS bad_square"
        ),
        F.expr(
            "try_divide(sum(good0 * losses * losses), power(2 * sum(bad0), 2) * sum(good0)) AS good_square"
        ),
    )
    variance = F.expr(
        "(bad_square - area * area) / (n_bad - 1) + (good_square - area * area) / (n_good - 1)"
    )
    has_min_rows = F.least("n_bad", "n_good") >= max(min_class_rows, 2)
    std_error = F.when(has_min_rows, F.sqrt(F.greatest(variance, F.lit(0.0))))
    return stats_df.select(
        *by,
        "n_bad",
        "n_good",
        fold_auc(F.col("area")).alias("auc"),
        std_error.alias("std_error"),
    )


def approximate_auc_ks(
    values_df: DataFrame, by: Sequence[str], label: str, max_error: float = 0.002
) -> DataFrame:
    """Estimate ``auc`` and ``ks`` per group within ``max_error``, in a single scan and without sorting the input.

    Each class is summarized by evenly spaced score quantiles. Their CDF is within ``max_error / 2`` of the true
    CDF at every threshold, regardless of ties, which bounds the error of both metrics. ``n_rows`` is exact.
    """
    n_quantiles = round(2 / max_error)
    scores = {
        cls: F.when(F.col(quoted(label)) == value, F.col("value"))
        for cls, value in (("bad", 1), ("good", 0))
    }
    # The placeholder is non-null wherever both class columns are null, which preserves groups with no valid rows.
    placeholder = F.when(F.coalesce(*scores.values()).isNull(), 0.0)
    scores_df = values_df.select(
        *by,
        *(col.alias(name) for name, col in {**scores, "unused": placeholder}.items()),
    )
    ranks = [(index + 0.5) / n_quantiles for index in range(n_quantiles)]
    counts_df = (
        sketch_quantiles(scores_df, [*scores, "unused"], by, ranks, max_error / 4)
        .withColumn("value", F.explode("quantiles"))
        .groupBy(*by, "value")
        .agg(
            F.expr("sum(if(place < 2, n_values, 0)) AS rows"),
            F.expr("count_if(place = 0) AS bad0"),
            F.expr("count_if(place = 1) AS good0"),
        )
    )
    # Each group now has at most 2 * n_quantiles rows, so a window without bucketing is sufficient.
    value_window = Window.partitionBy(*by).orderBy("value")
    frame_ends = {"through": Window.currentRow, "total": Window.unboundedFollowing}
    window_sums = {
        f"{count_col}_{name}": F.sum(count_col).over(
            value_window.rowsBetween(Window.unboundedPreceding, end)
        )
        for count_col in ("bad0", "good0")
        for name, end in frame_ends.items()
    }
    cumulative_df = counts_df.withColumns({"scored": F.lit(True), **window_sums})
    return _aggregate_metrics(cumulative_df, by, [label]).select(
        *by, F.expr(f"size div {n_quantiles}").alias("n_rows"), "auc", "ks"
    )
