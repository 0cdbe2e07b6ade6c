"""Serialize numeric arrays as delimited strings for systems without array columns."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.literals import array_literal
from riskloom.functions.numeric import parse_decimal

# Delimiter between values in the packed format.
SEPARATOR = "#DD#"


def pack(values: Column, separator: str = SEPARATOR) -> Column:
    """Losslessly serialize an array of doubles to a delimited string. Null elements become empty fields."""
    return F.array_join(values.cast("array<string>"), separator, "")


def cast_to_strings(values: Column, common_values: Sequence[Sequence[float]]) -> Column:
    """Cast an array of doubles to strings. Casting is slow, so each position's ``common_values`` are cast only once."""
    # Exclude zero because the lookup cannot distinguish 0.0 from -0.0.
    lookup_values = array_literal(
        ([value for value in candidates if value] for candidates in common_values),
        "array<double>",
    )
    lookup_strings = lookup_values.cast("array<array<string>>")

    def lookup_or_cast(value: Column, pos: Column) -> Column:
        lookup_index = (
            F.array_position(F.get(lookup_values, pos), value).cast("int") - 1
        )
        return F.coalesce(
            F.get(F.get(lookup_strings, pos), lookup_index), value.cast("string")
        )

    return F.transform(values, lookup_or_cast)


def unpack(text: Column, separator: str = SEPARATOR) -> Column:
    """Parse a delimited string into an array of doubles. Empty, invalid and non-finite fields become null."""
    return F.transform(F.split(text, re.escape(separator), -1), parse_decimal)
