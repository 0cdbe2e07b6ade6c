"""Label encoding: convert class names to integer codes and back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import require_columns
from riskloom.operators.joins import lookup_join, estimate_size_bytes
from riskloom.operators.ordering import with_row_index


def fit_classes(df: DataFrame, column: str) -> DataFrame:
    """Assign each distinct non-null ``class_name`` a zero-based ``code`` in code point order, not by frequency."""
    require_columns(df, [column])
    names_df = df.select(F.col(column).alias("class_name")).dropna().distinct()
    return with_row_index(names_df, ["class_name"], "code")


def encode(df: DataFrame, classes_df: DataFrame, column: str, output: str) -> DataFrame:
    """Add ``output`` with the code of the class in ``column``, or null if the class is null or unknown."""
    codes_df = classes_df.withColumnsRenamed({"class_name": column, "code": output})
    return lookup_join(
        df, codes_df, [column], "left", estimate_size_bytes(classes_df, "class_name")
    )


def decode(df: DataFrame, classes_df: DataFrame, column: str, output: str) -> DataFrame:
    """Add ``output`` with the class name for the code in ``column``."""
    names_df = classes_df.withColumnsRenamed({"code": column, "class_name": output})
    return lookup_join(
        df, names_df, [column], "left", estimate_size_bytes(classes_df, "class_name")
    )
