"""Reshape features between wide format (one column per feature) and long format (one row per feature)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import VECTORS, quoted, require_columns
from riskloom.functions.bins import Steps
from riskloom.functions.literals import array_literal
from riskloom.functions.numeric import to_number


def _numeric_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    require_columns(df, columns)
    schema = df.schema
    return [to_number(F.col(quoted(name)), schema[name].dataType) for name in columns]


def coerce_numeric(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast each feature to a finite double or null, leaving other columns unchanged."""
    return df.withColumns(dict(zip(features, _numeric_columns(df, features))))


def stack_values(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep_cols``, the column index ``pos`` and a finite or null ``value``.

    Statistics over this format need a single scan, and the plan size does not grow with the number of columns.
    """
    return df.select(
        *keep_cols,
        F.posexplode(F.array(*_numeric_columns(df, columns))).alias("pos", "value"),
    )


def stack_cases(cases: Mapping[str, Mapping[str, Column]], key_col: str) -> Column:
    """Return a generator expression that emits one row per case, with its key in ``key_col`` and its columns."""
    structs = [
        F.struct(
            F.lit(key).alias(key_col),
            *(value.alias(column) for column, value in columns.items()),
        )
        for key, columns in cases.items()
    ]
    return F.inline(F.array(*structs))


def stack_vectors(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode the model input vectors into one row per example and position (``pos``), retaining ``keep_cols``."""
    placeholders = F.array_repeat(F.lit(True), F.greatest(*map(F.array_size, VECTORS)))
    exploded_df = df.select(
        *keep_cols, *VECTORS, F.posexplode(placeholders).alias("pos", "is_place")
    )
    return exploded_df.select(
        *keep_cols,
        "pos",
        *(F.get(name, "pos").cast("double").alias(name) for name in VECTORS),
    )


def with_step_function(
    values_df: DataFrame, out_col: str, steps: Steps | Sequence[Steps]
) -> DataFrame:
    """Add the integer column ``out_col`` by applying a step function to ``value``, either shared or per ``pos``.

    Uses an unrolled binary search over literal arrays of cut points. This keeps the generated code small
    enough for the JVM to compile, regardless of the number of features and cut points.
    """
    rules, rule_idx = (
        ([steps], 0) if isinstance(steps, Steps) else (steps, F.col("pos"))
    )
    cuts = F.get(
        array_literal((list(rule.cuts) for rule in rules), "array<double>"), rule_idx
    )
    levels = F.get(
        array_literal(([rule.missing, *rule.levels] for rule in rules), "array<int>"),
        rule_idx,
    )

    df = values_df.withColumns({"cuts": cuts, out_col: F.lit(0)})
    for power in reversed(range(max(len(rule.cuts) for rule in rules).bit_length())):
        probe_idx = f"{out_col} + {1 << power}"
        df = df.withColumn(
            out_col,
            F.expr(
                f"if(try_element_at(cuts, {probe_idx}) <= value, {probe_idx}, {out_col})"
            ),
        )
    return df.withColumn(
        out_col, F.get(levels, F.expr(f"if(value IS NULL, 0, {out_col} + 1)"))
    ).drop("cuts")
