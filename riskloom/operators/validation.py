"""Data quality checks for training and scoring inputs."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
)

from riskloom.columns import (
    KEYS,
    LABELS,
    ROW_COLUMNS,
    SPLIT,
    SPLITS,
    VECTORS,
    WEIGHTS,
    SchemaError,
    quoted,
    require_columns,
)
from riskloom.functions.labels import (
    has_key,
    has_labels,
    has_valid_weights,
    has_valid_split,
    is_known,
)
from riskloom.functions.numeric import is_finite, to_number
from riskloom.operators.feature_vectors import with_unpacked_vectors
from riskloom.operators.joins import lookup_join, estimate_size_bytes
from riskloom.operators.reshape import stack_cases
from riskloom.sources.tables import inline_table
from riskloom.sources.workspace import materialize

CHECKS = (
    "repeated_key",
    "unknown_split",
    *(f"bad_{name}" for name in (*LABELS, *WEIGHTS)),
    "bad_number",
)

TRAINABLE_STATUSES = ("ok",)
SCORABLE_STATUSES = (*TRAINABLE_STATUSES, "bad_label", "bad_weight")


def validate_feature_schema(df: DataFrame, features: Sequence[str]) -> None:
    """Require string keys and split, numeric labels and weights, and feature types convertible to numbers."""
    if not features or len(set(features)) < len(features):
        raise SchemaError(
            "the feature list must name at least one column, and none twice"
        )
    require_columns(df, [*ROW_COLUMNS, *features])
    allowed = {
        **dict.fromkeys((*KEYS, SPLIT), StringType),
        **dict.fromkeys((*LABELS, *WEIGHTS), NumericType),
        **dict.fromkeys(features, (NumericType, StringType, BooleanType, NullType)),
    }
    types = {field.name: field.dataType for field in df.schema}
    invalid = [
        f"{name} {types[name].simpleString()}"
        for name in allowed
        if not isinstance(types[name], allowed[name])
    ]
    if invalid:
        raise SchemaError(f"columns of the wrong type: {', '.join(invalid)}")


def find_invalid_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the feature table rows that fail validation, adding a ``failed_checks`` array of check names."""
    validate_feature_schema(df, features)
    key_flags_df = df.groupBy(*KEYS).agg((F.count("*") > 1).alias("is_repeated"))
    duplicate_keys_df = materialize(key_flags_df.where("is_repeated"), "repeated-keys")
    schema = df.schema
    numeric_conditions = [
        F.col(quoted(name)).isNull()
        | to_number(F.col(quoted(name)), schema[name].dataType).isNotNull()
        for name in features
        if not isinstance(schema[name].dataType, (IntegralType, DecimalType))
    ]
    pass_conditions = [
        F.col("is_repeated").isNull(),
        has_valid_split(),
        *map(is_known, LABELS),
        *(F.col(weight) >= 0 for weight in WEIGHTS),
        F.array_min(F.array(F.lit(True), *numeric_conditions)),
    ]
    failed_checks = [
        F.when(passed, None).otherwise(name)
        for name, passed in zip(CHECKS, pass_conditions, strict=True)
    ]
    flagged_df = lookup_join(
        df,
        duplicate_keys_df,
        KEYS,
        "left",
        estimate_size_bytes(duplicate_keys_df, *KEYS),
    )
    checked_df = flagged_df.withColumn(
        "failed_checks", F.array_compact(F.array(*failed_checks))
    )
    return checked_df.where(F.size("failed_checks") > 0).drop("is_repeated")


def count_failures(invalid_df: DataFrame) -> DataFrame:
    """Return the ``failed_rows`` count for each ``check_name``, including checks with no failures."""
    checks_df = inline_table(
        invalid_df.sparkSession,
        [(name, 0) for name in CHECKS],
        "check_name string, n long",
    )
    failures_df = invalid_df.select(
        F.explode("failed_checks").alias("check_name"), F.lit(1).alias("n")
    )
    return (
        checks_df.unionByName(failures_df)
        .groupBy("check_name")
        .agg(F.sum("n").alias("failed_rows"))
    )


def split_overlap(df: DataFrame, id_col: str = KEYS[0]) -> DataFrame:
    """For each non-empty split, count the people who also appear in each ``other_split``, and their rows.

    Having the same people in the training and test splits is a form of data leakage that inflates model metrics.
    """
    require_columns(df, [id_col, SPLIT])
    row_counts = [F.count_if(F.col(SPLIT) == name).alias(name) for name in SPLITS]
    people_df = (
        df.where(has_valid_split())
        .dropna(subset=[quoted(id_col)])
        .groupBy(quoted(id_col))
        .agg(*row_counts)
    )
    split_pairs = {
        f"{own} {other}": {
            SPLIT: F.lit(own),
            "other_split": F.lit(other),
            "n": F.col(own),
            "shared": F.col(other) > 0,
        }
        for own, other in permutations(SPLITS, 2)
    }
    return (
        people_df.select(stack_cases(split_pairs, "pair"))
        .where("n > 0")
        .groupBy(SPLIT, "other_split")
        .agg(
            F.count("*").alias("people"),
            F.count_if("shared").alias("shared_people"),
            F.sum("n").alias("n_rows"),
            F.expr("sum(if(shared, n, 0)) AS shared_rows"),
        )
    )


def example_status(width: int) -> Column:
    """Return an example's first failed check, or ``ok``. ``width`` is the expected length of each feature vector."""
    has_valid_length = F.array(*(F.array_size(name) for name in VECTORS)).eqNullSafe(
        F.array_repeat(F.lit(width), 3)
    )
    has_bad_number = F.exists(
        F.concat(*VECTORS), lambda value: value.isNull() | ~is_finite(value)
    )
    return (
        F.when(~has_key(), "no_key")
        .when(~has_valid_length, "bad_length")
        .when(has_bad_number, "bad_number")
        .when(~has_labels(), "bad_label")
        .when(~has_valid_weights(), "bad_weight")
        .otherwise("ok")
    )


def validate_packed_examples(packed_df: DataFrame, width: int) -> DataFrame:
    """Unpack the three feature vectors and add a ``status``. Missing label and weight columns are treated as null."""
    require_columns(packed_df, KEYS)
    missing_columns = {
        name: F.lit(None).cast("long")
        for name in (*LABELS, *WEIGHTS)
        if name not in packed_df.columns
    }
    return with_unpacked_vectors(packed_df.withColumns(missing_columns)).withColumn(
        "status", example_status(width)
    )


def is_scorable() -> Column:
    """Return whether a validated example has a key and three valid feature vectors, ignoring labels and weights."""
    return F.col("status").isin(*SCORABLE_STATUSES)


def scoring_examples(checked: DataFrame) -> DataFrame:
    """Select the keys and feature vectors of examples that are valid for scoring."""
    return checked.where(is_scorable()).select(*KEYS, *VECTORS)


def training_examples(checked: DataFrame) -> DataFrame:
    """Select the keys, split, labels, weights and feature vectors of examples that are valid for training."""
    return checked.where(F.col("status").isin(*TRAINABLE_STATUSES)).select(
        *ROW_COLUMNS, *VECTORS
    )


def rejected_examples(checked: DataFrame) -> DataFrame:
    """Return the examples that cannot be scored, in their original packed form, with their status."""
    return checked.where(~is_scorable()).drop(*VECTORS)
