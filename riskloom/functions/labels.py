"""Column expressions for validating labels, sample weights and splits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.columns import KEYS, LABELS, SPLIT, SPLITS, WEIGHTS, quoted


def is_known(label: str) -> Column:
    """Return true where the label is 0 or 1. Any other value means the outcome is not yet known."""
    return F.col(quoted(label)).isin(0, 1)


def label_rate(label: str) -> Column:
    """Aggregate known labels into a positive rate, or null if there are none."""
    return F.avg(F.when(is_known(label), F.col(quoted(label))))


def has_valid_split() -> Column:
    """Return true where the split value exactly matches the training, validation or test split name."""
    return F.col(SPLIT).isin(*SPLITS)


def has_key() -> Column:
    """Return true where both key columns are non-null. Never returns null."""
    return F.col(KEYS[0]).isNotNull() & F.col(KEYS[1]).isNotNull()


def has_labels() -> Column:
    """Return true where both labels are known. Never returns null."""
    return F.coalesce(is_known(LABELS[0]) & is_known(LABELS[1]), F.lit(False))


def has_valid_weights() -> Column:
    """Return true where both sample weights are non-negative. Never returns null."""
    return F.coalesce((F.col(WEIGHTS[0]) >= 0) & (F.col(WEIGHTS[1]) >= 0), F.lit(False))


def is_trainable() -> Column:
    """Return true where the labels and weights are valid for training a two-label model. Never returns null."""
    return has_labels() & has_valid_weights()


def month() -> Column:
    """Extract ``yyyy-MM`` from the business date, which is stored as a string."""
    return F.substring("biz_date", 1, 7)
