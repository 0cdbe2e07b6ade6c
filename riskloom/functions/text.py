"""Text tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two or more Unicode letters, numbers or underscores. Java's \w would match ASCII only.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens, preserving order. Null input yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )
