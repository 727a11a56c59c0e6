"""Tests for scalar column functions and page body parsing. The malformed JSON is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from reelmart.functions import dates, pages, values
from reelmart.models.pages import parse_bodies
from reelmart.session import create_local_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, setting, request):
    """Return a helper that asserts an expression maps each key of a dict to its value."""
    setting("spark.sql.ansi.enabled", request.param)

    def assert_cases(expression, cases):
        input_df = spark.createDataFrame(pa.table({"given": list(cases)}))
        results = input_df.select(expression(F.col("given"))).collect()
        assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases

    return assert_cases


def test_to_integer_truncates_fractions_without_precision_loss(check):
    valid = {
        "12": 12,
        "12.9": 12,
        "-12.9": -12,
        "1e3": 1000,
        "9007199254740993.5": 2**53 + 1,
    }
    invalid = ["", "x123", "1d", "NaN", ".", str(2**63), "1e999999999", None]
    check(values.to_integer, valid | dict.fromkeys(invalid))
    check(
        lambda text: values.to_integer(text, IntegerType()),
        {"2147483647.9": 2**31 - 1, "2147483648": None},
    )


def test_to_float_returns_finite_value_or_null(check):
    invalid = ["n/a", "NaN", "Infinity", "1e50", "1f", "0x1p3", "", None]
    valid = {"7.5": 7.5, "6.9999999": 7.0, "-1e1": -10.0}
    check(values.to_float, valid | dict.fromkeys(invalid))


def test_to_flag_parses_boolean_strings(check):
    check(
        values.to_flag, {"true": 1, "1": 1, "false": 0, "0": 0, "2": None, "yes": None}
    )


def test_to_iso_date_parses_only_valid_iso_dates(check):
    invalid = [
        "2023-02-29",
        "2024-2-3",
        "2024",
        " 2024-02-03",
        "2024-02-03T10:00:00",
        "0000-01-01",
    ]
    check(dates.to_iso_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid))


def test_utc_date_uses_utc_day_boundaries(check):
    timestamps = [
        datetime(2026, 5, 6, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    check(
        dates.utc_date, {t.replace(tzinfo=timezone.utc): t.date() for t in timestamps}
    )


def test_percent_of_rounds_half_up_exactly(check):
    total = F.lit(20_000).cast("bigint")
    check(
        lambda part: values.percent_of(part, total), {201: 1.01, 1: 0.01, 20_000: 100.0}
    )


def test_words_splits_on_non_letters_and_drops_short_tokens(check):
    check(
        values.words, {"L'Hiver, hiver2été PIÈGE": ["hiver", "piège"], "": [], None: []}
    )


def test_is_json_object_requires_exactly_one_object(check):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"rejected": 1, "closed": false}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        '{"a": 1',
        "{'a': 1}",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        '{"a": "\\q"}',
        '"{}"',
    ]
    check(
        pages.is_json_object, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_malformed_element_does_not_invalidate_page(spark):
    body = '{"results": [{"id": 1}, 5, null, [2], "{\\"id\\": 3}", {"ID": 4}, {"id": "6"}]}'
    [parsed] = parse_bodies(
        create_local_df(spark, [[body]], "body string"), ["id"]
    ).collect()
    assert parsed.results == [("1",), None, None, None, None, (None,), ("6",)]


def test_large_string_is_parsed_without_truncation(spark):
    text = F.repeat(F.lit("mot "), F.col("id").cast("int") + 5_100_000)
    body = F.concat(F.lit('{"results": [{"overview": "'), text, F.lit('"}]}'))
    parsed_df = parse_bodies(spark.range(1).select(body.alias("body")), ["overview"])
    assert parsed_df.select(F.length(F.col("results")[0].overview)).first() == (
        20_400_000,
    )


def test_parsing_corrupted_pages_matches_strict_json_parser(spark):
    valid = '{"page":1,"results":[{"id":-1.5e2,"a":[true,{}]},null,{"id":"\\u00e9"}],"z":"é\\n"}'
    bodies = {
        mutated
        for pos in range(len(valid) + 1)
        for char in ["", *'{}[],:"\\ 0.e-x/\t']
        for mutated in (
            valid[:pos] + char + valid[end:] for end in (pos, pos + 1, len(valid))
        )
    }

    def parse_reference(body: str) -> tuple[str, bool, int | None]:
        try:
            page = json.loads(body)
        except ValueError:
            page = None
        results = page.get("results") if isinstance(page, dict) else None
        return (
            body,
            isinstance(page, dict),
            len(results) if isinstance(results, list) else None,
        )

    parsed_df = parse_bodies(
        create_local_df(spark, [[body] for body in bodies], "body string"), ["id"]
    )
    actual = parsed_df.select("body", "is_object", F.array_size("results")).collect()
    assert set(actual) == set(map(parse_reference, bodies))


def test_body_cannot_escape_json_parsing_wrapper(check):
    page = '{"results":[{"id":1}]}'
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        ",{}]} junk",
        '],"values":[{}',
        ",{}",
    ]
    check(
        pages.is_json_object,
        {page: True} | {page + suffix: False for suffix in suffixes},
    )
