"""Row-level expressions for the training loss and monitoring metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [epsilon, 1 - epsilon] to avoid log(0).
CLIP_EPSILON = 1e-7

# Monitoring metrics use a grid of 200 thresholds, spaced 1/199 apart.
GRID_STEPS = 199


def cross_entropy(probability: Column, label: Column) -> Column:
    """Compute binary cross-entropy from the clipped probability."""
    clipped = F.least(
        F.greatest(probability, F.lit(CLIP_EPSILON)), F.lit(1 - CLIP_EPSILON)
    )
    return -F.log(F.when(label == 1, clipped).otherwise(1 - clipped))


def count_thresholds_below(probability: Column, steps: int = GRID_STEPS) -> Column:
    """Count the thresholds ``0/steps, 1/steps, ..., steps/steps`` strictly below a finite ``probability``.

    Floating-point error in the multiplication can cross a threshold, so the nearest one is compared directly.
    """
    nearest_index = F.rint(
        F.least(F.greatest(probability, F.lit(0.0)), F.lit(1.0)) * steps
    )
    return nearest_index.cast("int") + (probability > nearest_index / steps).cast("int")


def threshold_bucket(probability: Column, steps: int = GRID_STEPS) -> Column:
    """Return the monitoring bucket index, 0 to ``steps - 1``. The outer thresholds lie just outside [0, 1]."""
    return F.greatest(count_thresholds_below(probability, steps) - 1, F.lit(0))
