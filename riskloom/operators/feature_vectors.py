"""Apply a fitted feature config. These projections need no shuffle or action, so they also support streaming."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import PACKED, VECTORS, quoted, require_columns
from riskloom.functions.bins import Steps, left_closed_bins, right_closed_bins
from riskloom.functions.literals import array_literal
from riskloom.functions.packing import pack, cast_to_strings, unpack
from riskloom.functions.scaling import (
    bin_z_scores,
    missing_indicator,
    standardize,
    standardize_bin,
)
from riskloom.operators.feature_config import FeatureConfig, FeatureStats, feature_names
from riskloom.operators.reshape import coerce_numeric, stack_values, with_step_function

Closed = Literal["left", "right"]


def _bin_rules(
    config: FeatureConfig, closed: Closed
) -> list[tuple[FeatureStats, Steps]]:
    """Return left-closed bins with rounded statistics, or the fitted right-closed bins with exact statistics."""
    if closed == "left":
        return [
            (stats, left_closed_bins(stats.edges))
            for stats in map(FeatureStats.rounded, config)
        ]
    if closed == "right":
        return [(stats, right_closed_bins(stats.edges)) for stats in config]
    raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")


def feature_vectors(
    df: DataFrame, config: FeatureConfig, keep: Sequence[str], closed: Closed = "left"
) -> DataFrame:
    """Return the ``keep`` columns and the three model input arrays, each in config order.

    ``f`` holds z-scores, ``f_nan`` missing indicators and ``f_qcut`` z-scores of bin indices. By default a value
    on an inner edge is assigned one bin higher than at fit time, so ``f_qcut`` of a discrete feature is not
    zero-centred; ``closed="right"`` applies the fitted bins instead.
    """
    require_columns(df, keep)
    names = feature_names(config)
    rounded = map(FeatureStats.rounded, config)
    scaled = [
        standardize(F.col(quoted(stats.feature)), F.lit(stats.mean), F.lit(stats.std))
        for stats in rounded
    ]
    binned = [
        standardize_bin(stats.feature, bins, stats.bin_mean, stats.bin_std)
        for stats, bins in _bin_rules(config, closed)
    ]
    # The higher-order function makes Spark compile this projection as many small methods. Whole-stage codegen
    # would otherwise fuse it with the scan into one method that exceeds the JVM's method size limit.
    missing_flags = F.transform(F.array(*map(quoted, names)), missing_indicator)
    arrays = (F.array(*scaled), missing_flags, F.array(*binned))
    return coerce_numeric(df, names).select(
        *keep, *(array.alias(name) for array, name in zip(arrays, VECTORS))
    )


def standardized_bins(
    df: DataFrame, config: FeatureConfig, keep: Sequence[str], closed: Closed
) -> DataFrame:
    """Return ``keep``, ``pos``, ``bin`` (null if none) and its z-score ``f_qcut`` for each input row and feature."""
    feature_stats, rules = zip(*_bin_rules(config, closed))
    mean = F.get(array_literal(stats.bin_mean for stats in feature_stats), "pos")
    std = F.get(array_literal(stats.bin_std for stats in feature_stats), "pos")
    binned_df = with_step_function(
        stack_values(df, feature_names(config), keep), "bin", rules
    )
    return binned_df.select(
        *keep, "pos", "bin", standardize(F.col("bin"), mean, std).alias("f_qcut")
    )


def pack_vectors(df: DataFrame, config: FeatureConfig | None = None) -> DataFrame:
    """Replace the three arrays with delimited strings. Passing their ``config`` is faster and gives the same output."""
    require_columns(df, VECTORS)
    if config:
        levels = [
            bin_z_scores(bins, stats.bin_mean, stats.bin_std).levels
            for stats, bins in _bin_rules(config, "left")
        ]
        df = df.withColumn(VECTORS[-1], cast_to_strings(F.col(VECTORS[-1]), levels))
    return df.withColumns(
        {packed: pack(F.col(vector)) for vector, packed in zip(VECTORS, PACKED)}
    ).drop(*VECTORS)


def with_unpacked_vectors(df: DataFrame) -> DataFrame:
    """Add the three arrays parsed from the delimited string columns."""
    require_columns(df, PACKED)
    arrays = F.struct(
        *(
            unpack(F.col(packed)).alias(vector)
            for vector, packed in zip(VECTORS, PACKED)
        )
    )
    # Use a generator so the arrays are parsed once; with a projection, a downstream filter would parse them again.
    return df.select("*", F.inline(F.array(arrays)))
