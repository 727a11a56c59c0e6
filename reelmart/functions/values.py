"""Scalar parsing, validation and formatting. Invalid input returns null, even in ANSI mode."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FloatType, IntegralType, LongType

from reelmart.functions.dates import to_iso_date

# Stricter than Spark's casts, which also accept "NaN", "1d" and "0x1p3".
_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\s*$"


def to_integer(text: Column, data_type: DataType = LongType()) -> Column:
    """Parse a number and truncate it to an integer, returning null on invalid input or overflow."""
    decimal_value = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(38,18)"))
    return F.coalesce(text.try_cast(data_type), decimal_value.try_cast(data_type))


def to_float(text: Column) -> Column:
    """Parse a finite 32-bit float, returning null on invalid input or overflow."""
    value = text.try_cast("float")
    return F.when((F.abs(value) < float("inf")) & text.rlike(_NUMBER_PATTERN), value)


def to_flag(text: Column) -> Column:
    """Return 1 for true or 1, 0 for false or 0, and null otherwise."""
    return F.when(text.isin("true", "1", "1.0"), 1).when(
        text.isin("false", "0", "0.0"), 0
    )


def cast_json_value(text: Column, data_type: DataType) -> Column:
    """Cast the string form of a JSON value to ``data_type``."""
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type)
    if isinstance(data_type, FloatType):
        return to_float(text)
    if isinstance(data_type, DateType):
        return to_iso_date(text)
    return text.try_cast(data_type)


def percent_of(count: Column, total: Column) -> Column:
    """Return ``100 * count / total`` for integer counts, rounded half up to two decimals.

    Rounding uses integer arithmetic: in floating point, 201 of 20,000 would give 1.0, not 1.01.
    """
    return F.call_function("div", count * 20_000 + total, total * 2) / 100.0


def is_language_code(text: Column) -> Column:
    """Check whether a string is exactly two lowercase letters."""
    return text.rlike(r"^[a-z]{2}\z")


def words(text: Column, min_letters: int = 4) -> Column:
    """Extract distinct lowercase words of at least ``min_letters`` letters; null yields ``[]``."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.array_distinct(
        F.regexp_extract_all(lowercased, F.lit(rf"\p{{L}}{{{min_letters},}}"), 0)
    )


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(map_col, key)
