"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from reelmart.operators.rows import unused_column_name

_HASHABLE_TYPES = (
    StringType,
    BinaryType,
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
)


def encode_utf8(text_column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash the values to a uniform number in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting any columns with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    field_cols = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(field_cols).drop(temp_col)


def row_key(df: DataFrame, id_column: str) -> Column:
    """Build a join key that distinguishes rows with null or duplicate ids, unless they are equal."""
    hashable_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _HASHABLE_TYPES)
    ]
    values = [F.col("`" + name.replace("`", "``") + "`") for name in hashable_cols]
    # xxhash64 skips nulls, so include a null indicator for each column.
    content_hash = F.xxhash64(*values, *(value.isNull() for value in values))
    # Use nullable fields, as after a Parquet round trip, so joins need no cast on the key.
    key_schema = (
        StructType().add("id", df.schema[id_column].dataType).add("content", "long")
    )
    return F.struct(id_column, content_hash).cast(key_schema)
