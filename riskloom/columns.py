"""Column names shared by all modelling tables, and schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

KEYS = ("uid", "biz_date")
SPLIT = "train_test"
LABELS = ("label", "label2")
WEIGHTS = ("label_wgt", "label2_wgt")
PROBABILITIES = ("prob", "prob2")
ROW_COLUMNS = (*KEYS, SPLIT, *LABELS, *WEIGHTS)

# Model inputs: standardized values, missing indicators and standardized bins, as arrays and as delimited strings.
VECTORS = ("f", "f_nan", "f_qcut")
PACKED = ("f_str", "f_nan_str", "f_qcut_str")

# Split column values for the training, validation and held-out test sets.
TRAIN, VALIDATION, TEST = SPLITS = ("train", "testA", "testB")


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unsupported type."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with :class:`SchemaError` if ``df`` is missing any of the given columns."""
    available = set(df.columns)
    missing = [name for name in names if name not in available]
    if missing:
        raise SchemaError(f"missing columns: {', '.join(missing)}")


def quoted(name: str) -> str:
    """Backtick-quote ``name`` so Spark treats it as one identifier, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
