"""Array literals that are cheap to add to a query plan regardless of length."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str = "double") -> Column:
    """Build an array literal from JSON, avoiding the per-element JVM calls of ``F.lit(list)``."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def name_at(names: Sequence[str], index_col: str = "pos") -> Column:
    """Look up the entry of ``names`` at the zero-based index in ``index_col``."""
    return F.get(array_literal(names, "string"), F.col(index_col).cast("int"))
