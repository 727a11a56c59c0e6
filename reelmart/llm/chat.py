"""Deduplicate cumulative chat log snapshots and format them as training text.

A service that logs the full history with every request stores a conversation once per exchange,
each log a prefix of the next. Training on all of them would repeat the early turns many times.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers are used
only for ordering. Null turns sort last, null roles become ``unknown`` and null text becomes empty.
Duplicate rows are removed; distinct rows with the same turn number are all kept, ordered by content
hash. Rows with a null ``conv_id`` belong to no conversation and are dropped. Other columns are
ignored, and text is never truncated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.operators.ordering import number_rows
from reelmart.operators.skew import lookup_join, apply_per_key

MAX_TURNS_PER_PART = 10_000

_HASH_COLUMNS = ("hash_a", "hash_b")
_PART_KEYS = ("conv_id", "part")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``separator``, text, ``closing``, ``separator``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


CHATML = ChatTemplate()


def deduplicate_conversations(
    turns_df: DataFrame, part_turns: int = MAX_TURNS_PER_PART
) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` for each deduplicated conversation.

    Prefixes of longer conversations are dropped, and exact duplicates keep the lowest id. Only
    hashes are shuffled, and they are deduplicated map-side, so a common prefix is not a hot key.
    """
    # The 128-bit rolling prefix hash XORs one term per turn, hashed from its content and position.
    hashes_df = _number_turns(
        _normalize_turns(turns_df).drop("role", "text"), part_turns
    ).withColumns({name: F.xxhash64("n_before", name) for name in _HASH_COLUMNS})
    xor_aggs = [F.bit_xor(name).alias(name) for name in _HASH_COLUMNS]
    preceding_parts = _preceding_rows_window(["conv_id"], "part")
    carried_hashes = [
        F.bit_xor(name).over(preceding_parts).alias(f"carried_{name}")
        for name in _HASH_COLUMNS
    ]
    parts_df = (
        hashes_df.groupBy(*_PART_KEYS)
        .agg(*xor_aggs)
        .select(*_PART_KEYS, *carried_hashes)
    )

    def compute_prefix_hash(name: str) -> Column:
        part_hash = F.bit_xor(name).over(_preceding_rows_window(_PART_KEYS, "n_before"))
        return (
            F.zeroifnull(part_hash)
            .bitwiseXOR(F.zeroifnull(f"carried_{name}"))
            .alias(name)
        )

    prefixes_df = lookup_join(
        hashes_df, parts_df.filter(F.col("part") > 0), _PART_KEYS, "left"
    ).select(
        F.col("n_before").alias("n_turns"), *map(compute_prefix_hash, _HASH_COLUMNS)
    )
    return (
        hashes_df.groupBy("conv_id")
        .agg(F.count("*").alias("n_turns"), *xor_aggs)
        .groupBy("n_turns", *_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(prefixes_df.distinct(), ["n_turns", *_HASH_COLUMNS], "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation kept by :func:`deduplicate_conversations` as one ``text``.

    Conversations over ``part_turns`` turns might not fit in one row, so they are split without
    truncation across rows numbered by ``part`` from 0. ``trained_spans`` holds the zero-based,
    end-exclusive code point ranges to train on: each reply of the trained role and its closing
    marker. ``has_markers`` flags a role or message that contains a template marker and could be
    mistaken for a separate turn.
    """
    deduped_df = lookup_join(
        _normalize_turns(turns_df),
        deduplicate_conversations(turns_df, part_turns),
        ["conv_id"],
    )
    header = F.concat(F.lit(template.opening), "role", F.lit(template.separator))
    rendered = F.concat(header, "text", F.lit(template.closing + template.separator))
    turn_offset = F.zeroifnull(
        F.sum(F.length(rendered)).over(_preceding_rows_window(_PART_KEYS, "n_before"))
    )
    offsets_df = _number_turns(deduped_df, part_turns).withColumn(
        "start", turn_offset + F.length(header)
    )

    end = F.col("start") + F.length("text") + len(template.closing)
    trained_span = F.when(
        F.col("role") == template.trained_role, F.struct("start", end.alias("end"))
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("n_before", rendered.alias("rendered")))
    )
    content = F.concat_ws(" ", "role", "text")
    has_marker = content.contains(template.opening) | content.contains(template.closing)
    return offsets_df.groupBy(*_PART_KEYS, "n_turns", "n_copies").agg(
        F.array_join(sorted_turns["rendered"], "").alias("text"),
        F.sort_array(F.collect_list(trained_span)).alias("trained_spans"),
        F.bool_or(has_marker).alias("has_markers"),
    )


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    hashes = (F.xxhash64(F.lit(name), role, text).alias(name) for name in _HASH_COLUMNS)
    valid_df = turns_df.filter(F.col("conv_id").isNotNull())
    return valid_df.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), *hashes
    )


def _number_turns(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Deduplicate turns and add the zero-based turn index ``n_before`` and the ``part`` number."""
    order = [F.asc_nulls_last("turn"), *_HASH_COLUMNS]

    def number_with_window(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
        return df.distinct().withColumn("number", row_number.cast("long"))

    def number_distributed(df: DataFrame) -> DataFrame:
        return number_rows(df.distinct(), ["conv_id"], order, "number")

    numbered_df = apply_per_key(
        turns_df, ["conv_id"], number_with_window, number_distributed, part_turns
    )
    return numbered_df.selectExpr(
        "* EXCEPT (number)",
        "number - 1 AS n_before",
        f"(number - 1) div {part_turns:d} AS part",
    )


def _preceding_rows_window(keys: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
