"""Feature encodings for model input: z-score, missing indicator and bin z-score. Outputs are never null."""

from pyspark.sql import Column

from riskloom.functions.bins import Steps
from riskloom.functions.numeric import ratio_or_zero


def standardize(value: Column, mean: Column, std: Column) -> Column:
    """Return the z-score, or 0 for missing values and zero-variance features."""
    return ratio_or_zero(value - mean, std)


def missing_indicator(value: Column) -> Column:
    """Return 1.0 where the value is null and 0.0 otherwise."""
    return value.isNull().cast("double")


def bin_z_scores(bins: Steps, mean: float | None, std: float | None) -> Steps:
    """Map bin indices to z-scores, using 0 for unbinned values or when ``std`` is zero or None."""
    return bins.map(
        lambda bin_index: (
            0.0 if bin_index is None or not std else (bin_index - mean) / std
        )
    )


def standardize_bin(
    column: str, bins: Steps, mean: float | None, std: float | None
) -> Column:
    """Apply :func:`bin_z_scores` to a column."""
    return bin_z_scores(bins, mean, std).of(column)
