"""Numeric helpers for normalizing values to finite doubles or null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NullType,
    NumericType,
    StringType,
)

from riskloom.columns import SchemaError

# ASCII digits with an optional sign, decimal point and exponent. A plain cast would also accept "1d" or "0x1p3".
DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)

# Rounding precision for fitted constants and reported metrics.
DECIMAL_PLACES = 4


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite, propagating nulls. NaN is false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite double, ignoring surrounding whitespace. Return null for invalid input."""
    # Modulo infinity preserves finite values and turns overflow into NaN. A separate check would parse twice.
    return F.when(
        text.rlike(DECIMAL_PATTERN),
        F.nanvl(text.try_cast("double") % math.inf, F.lit(None)),
    )


def to_number(value: Column, data_type: DataType) -> Column:
    """Convert a column to finite doubles. Invalid values become null; only an unsupported ``data_type`` raises."""
    if isinstance(data_type, StringType):
        return parse_decimal(value)
    if isinstance(data_type, (DoubleType, FloatType)):
        return finite_or_null(value.cast("double"))
    if isinstance(data_type, (NumericType, BooleanType, NullType)):
        return value.cast("double")
    raise SchemaError(
        f"{value} has type {data_type.simpleString()}, which cannot be read as a number"
    )


def round_metric(value: Column, places: int = DECIMAL_PLACES) -> Column:
    """Round ``value`` to ``places`` decimal places using half-to-even rounding, matching NumPy exactly."""
    scale = 10.0**places
    return F.rint(value * scale) / scale


def round_constant(value: float | None, places: int = DECIMAL_PLACES) -> float | None:
    """Round a fitted constant using the same rule as :func:`round_metric`."""
    scale = 10.0**places
    if value is None or not abs(value * scale) < 2**53:
        return value
    return round(value * scale) / scale


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
