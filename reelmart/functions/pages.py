"""Column expressions for feed page requests, storage keys and JSON bodies."""

from __future__ import annotations

import secrets
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

# Matches the suffix of a page key and captures the page number.
PAGE_NAME_PATTERN = r"page_([1-9]\d{0,8})\.json\z"

# Random field name, so that a page body cannot spoof it.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
    # With the default limit, one 20-million-character string would drop all of a page's records.
    "maxStringLen": str(2**31 - 1),
}


def build_page_request(endpoint: Column, locale: str, page: Column) -> Column:
    """Build the API request string for one page. It never includes the API key."""
    return F.concat(endpoint, F.lit(f"?language={locale}&page="), page.cast("string"))


def build_page_key(prefix: Column, day: Column, page: Column) -> Column:
    """Build the bronze object key ``PREFIX/yyyy-MM-dd/page_N.json``."""
    return F.concat(
        prefix,
        F.lit("/"),
        day.cast("string"),
        F.lit("/page_"),
        page.cast("string"),
        F.lit(".json"),
    )


def in_folders(folders: Iterable[str]) -> Column:
    """Check whether ``object_key`` is under any of ``folders``. Allows Parquet filter pushdown."""
    conditions = (F.col("object_key").startswith(f"{folder}/") for folder in folders)
    return reduce(or_, conditions, F.lit(False))


def build_results_schema(fields: Iterable[str]) -> ArrayType:
    """Build the schema of a page's results array.

    Every field is read as a string and cast later, so that a quoted or malformed number
    does not affect other fields.
    """
    return ArrayType(StructType([StructField(name, StringType()) for name in fields]))


def parse_json_strict(body: Column, schema: StructType) -> Column:
    """Parse ``body`` as a struct; null unless it is exactly one JSON object matching ``schema``.

    ``from_json`` stops after the first value and so accepts trailing garbage. Wrapping the body in
    an envelope forces it to parse the whole input. The envelope's array and the sentinel after the
    body use a random field name, so a body cannot escape the array by closing and reopening it.
    """
    item_schema = StructType([*schema]).add(_END_SENTINEL, BooleanType())
    envelope_schema = (
        StructType()
        .add(_END_SENTINEL, ArrayType(item_schema))
        .add("rejected", StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['), body, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed[_END_SENTINEL]
        is_valid = F.get(values, 1)[_END_SENTINEL] & parsed["rejected"].isNull()
        return F.when(is_valid, F.get(values, 0))

    # Bind the parsed value to a lambda variable so repeated references do not reparse the body.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )


def is_json_object(body: Column) -> Column:
    """Check whether ``body`` is exactly one valid JSON object. Never returns null."""
    return parse_json_strict(body, StructType()).isNotNull()


def parse_results_lenient(body: Column, data_type: ArrayType) -> Column:
    """Parse a valid page's results array. Elements that do not match the schema become null."""
    return F.try_variant_get(
        F.try_parse_json(body), "$.results", data_type.simpleString()
    )


def page_size(results: Column) -> Column:
    """Return the size of a results array, or 0 if it is null."""
    return F.coalesce(F.array_size(results), F.lit(0))


def serialize_page(page: Column, results: Column) -> Column:
    """Serialize a page to JSON, keeping null fields and leaving accented characters unescaped."""
    payload = F.struct(page.alias("page"), results.alias("results"))
    return F.to_json(payload, {"ignoreNullFields": "false"})
