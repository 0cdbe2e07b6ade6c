"""Calibrate scores to probabilities of default."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from riskloom.columns import KEYS, LABELS, SPLIT, TRAIN, WEIGHTS, require_columns
from riskloom.operators.calibration import apply_calibration_maps, fit_calibration_maps
from riskloom.sources.shards import filter_example_set
from riskloom.sources.tables import write_table


def calibrate_scores(
    df: DataFrame,
    score_cols: Sequence[str],
    output: str,
    high_is_safe: Collection[str] = (),
    label_col: str = LABELS[0],
    weight_col: str = WEIGHTS[0],
) -> DataFrame:
    """Fit a calibration map for each score on the training split and save the maps to ``output/maps``.

    The saved maps are then applied to all rows. The result is written to ``output/probabilities`` and returned.
    """
    passthrough_cols = [*KEYS, SPLIT]
    require_columns(df, [*passthrough_cols, *high_is_safe])
    maps_df = write_table(
        fit_calibration_maps(
            filter_example_set(df, TRAIN),
            score_cols,
            label_col,
            weight_col,
            high_is_safe,
        ),
        f"{output}/maps",
    )
    return write_table(
        apply_calibration_maps(df, maps_df, score_cols, passthrough_cols),
        f"{output}/probabilities",
    )
