"""Column helpers for text spans: arrays of zero-based, end-exclusive ``(start, end)`` intervals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.llm.columns import let

SPANS_SCHEMA = "array<struct<start: int, end: int>>"

# Matches a truncated UTF-8 sequence at the start or end of a string.
_PARTIAL_UTF8_PATTERN = (
    r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_SCHEMA)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return let(
        F.struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of already merged spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def remove_spans_from_bytes(data: Column, spans: Column) -> Column:
    """Remove merged spans from binary data. The result may not be valid UTF-8."""
    return F.array_join(_slices_outside_spans(data, spans), "").cast("binary")


def remove_spans_from_text(text: Column, spans: Column) -> Column:
    """Remove merged byte spans from text, including any partially covered characters."""

    def trim_partial_characters(segment: Column) -> Column:
        # ISO-8859-1 maps each byte to one character, so the regex can match raw bytes.
        trimmed = F.regexp_replace(
            F.decode(segment.cast("binary"), "ISO-8859-1"), _PARTIAL_UTF8_PATTERN, ""
        )
        repaired = F.encode(trimmed, "ISO-8859-1").cast("string")
        return F.when(F.is_valid_utf8(segment), segment).otherwise(repaired)

    remaining_text = F.array_join(
        F.transform(
            _slices_outside_spans(text.cast("binary"), spans), trim_partial_characters
        ),
        "",
    )
    return F.when(F.size(spans) > 0, remaining_text).otherwise(text)


def _slices_outside_spans(data: Column, spans: Column) -> Column:
    def extract_slices(content: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(content)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )

    return let(data, extract_slices)
