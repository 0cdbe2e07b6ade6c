"""Feature config: per-feature statistics that are fitted once and applied unchanged to all later data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.bins import right_closed_bins
from riskloom.functions.numeric import round_constant
from riskloom.operators.quantiles import DEFAULT_BINS, compute_exact_distributions
from riskloom.operators.reshape import stack_values, with_step_function
from riskloom.operators.sketches import moments
from riskloom.sources.tables import inline_table, write_table

SCHEMA = "pos int, feature string, mean double, std double, edges array<double>, bin_mean double, bin_std double"
MOMENTS = ("mean", "std", "bin_mean", "bin_std")


@dataclass(frozen=True)
class FeatureStats:
    """A feature's moments, its distinct quantile edges, and the moments of its right-closed bin indices."""

    feature: str
    mean: float | None = None
    std: float | None = None
    edges: Sequence[float] = ()
    bin_mean: float | None = None
    bin_std: float | None = None

    def rounded(self) -> "FeatureStats":
        """Return a copy rounded to four decimal places, the precision used by the transforms."""
        rounded_moments = {
            name: round_constant(getattr(self, name)) for name in MOMENTS
        }
        return replace(
            self, edges=tuple(map(round_constant, self.edges)), **rounded_moments
        )


# One entry per feature, in the order of the model's input arrays.
FeatureConfig = Sequence[FeatureStats]


def feature_names(config: FeatureConfig) -> list[str]:
    """Return the feature column names in config order."""
    return [stats.feature for stats in config]


def fit_config(
    df: DataFrame, features: Sequence[str], n_bins: int = DEFAULT_BINS
) -> FeatureConfig:
    """Fit exact statistics on all rows of ``df``, in two scans regardless of the number of features."""
    return [
        FeatureStats(
            feature, dist.mean, dist.std, dist.edges, *_bin_moments(dist.bin_sizes)
        )
        for feature, dist in zip(
            features, compute_exact_distributions(df, features, n_bins)
        )
    ]


def _bin_moments(bin_sizes: Sequence[int]) -> tuple[float | None, float | None]:
    if not bin_sizes:
        return None, None
    n, total, sum_squares = (
        sum(size * index**power for index, size in enumerate(bin_sizes))
        for power in range(3)
    )
    return total / n, math.sqrt((n * sum_squares - total**2) / (n * (n - 1)))


def fit_config_on_edges(
    df: DataFrame, feature_edges: Mapping[str, Sequence[float]]
) -> FeatureConfig:
    """Fit exact moments in one scan using precomputed ``feature_edges``, e.g. from a quantile sketch."""
    features = list(feature_edges)
    bin_edges = [tuple(sorted(set(edges))) for edges in feature_edges.values()]
    binned_df = with_step_function(
        stack_values(df, features),
        "bin",
        [right_closed_bins(edges) for edges in bin_edges],
    )
    config = [
        FeatureStats(feature, edges=edges)
        for feature, edges in zip(features, bin_edges)
    ]
    for row in moments(
        binned_df,
        ["pos"],
        F.avg("bin").alias("bin_mean"),
        F.stddev("bin").alias("bin_std"),
    ).collect():
        config[row.pos] = replace(
            config[row.pos], **{name: row[name] for name in MOMENTS}
        )
    return config


def config_table(spark: SparkSession, config: FeatureConfig) -> DataFrame:
    """Convert the config to a DataFrame with one row per feature."""
    return inline_table(
        spark, [(pos, *astuple(stats)) for pos, stats in enumerate(config)], SCHEMA
    )


def save_config(spark: SparkSession, config: FeatureConfig, path: str) -> DataFrame:
    """Write the unrounded config and return the stored table."""
    return write_table(config_table(spark, config).coalesce(1), path)


def load_config(spark: SparkSession, path: str) -> FeatureConfig:
    """Load a config written by :func:`save_config`. Fails if a feature's row is missing."""
    rows = sorted(
        spark.read.schema(SCHEMA).parquet(path).collect(), key=lambda row: row.pos
    )
    if not rows or [row.pos for row in rows] != list(range(len(rows))):
        raise ValueError(f"{path} holds no complete feature config")
    return [
        FeatureStats(
            row.feature, row.mean, row.std, tuple(row.edges), row.bin_mean, row.bin_std
        )
        for row in rows
    ]


def describe_config(config_df: DataFrame) -> DataFrame:
    """Summarise a config table, replacing the ``edges`` array with its size and its lowest and highest edge."""
    bounds = [
        F.try_element_at("edges", F.lit(idx)).alias(name)
        for idx, name in ((1, "low_edge"), (-1, "high_edge"))
    ]
    n_edges = F.size("edges").alias("n_edges")
    return config_df.select(
        "feature", "pos", "mean", "std", n_edges, *bounds, "bin_mean", "bin_std"
    )
