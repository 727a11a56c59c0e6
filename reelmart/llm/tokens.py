"""Exact token counts for a byte-level BPE tokenizer, without materializing a text's token ids.

Byte-level BPE first splits a text into *pre-tokens*, roughly words, and never merges across them.
The merges therefore run once per distinct pre-token in the corpus, and a text's token count is the
sum of each pre-token's frequency times its subword count.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from reelmart.llm.arrays import lists, records, expand_ranges
from reelmart.llm.columns import encode_utf8
from reelmart.llm.texts import (
    TextShard,
    build_byte_class_table,
    map_shards,
    iter_shards,
)
from reelmart.operators.skew import salted_join
from reelmart.session import store

MAX_COMMON_VOCAB_BYTES = 2**24

# The pre-tokenization regex used by byte-level BPE tokenizers.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that cannot start a whitespace character in UTF-8.
_NON_SPACE_CLASSES = build_byte_class_table(rb"[^\x00-\x20\xC2\xE1-\xE3]")

_RARE_PRE_TOKENS_TYPE = "array<struct<pre_token: string, frequency: long>>"
_USAGE_SCHEMA = pa.schema({"pre_token": pa.string(), "n_uses": pa.int64()})
_SHARD_BYTES = 2**23


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs_df: DataFrame,
    tokenizer_path: str | Path,
    text_column: str = "text",
    id_column: str = "doc_id",
    common_bytes: int = MAX_COMMON_VOCAB_BYTES,
) -> DataFrame:
    """Return each row's id, ``n_bytes`` and ``n_tokens``, matching the ``tokenizers`` library.

    No special tokens are added and nothing is truncated; a special token within a text counts as
    one token. Null and empty texts have 0 bytes and 0 tokens. Duplicate rows are preserved, and
    rows with a duplicate or null id are counted independently.

    The most frequent pre-tokens, up to ``common_bytes`` in total, are broadcast for a map-side
    join. The frequencies of the remaining pre-tokens go through a shuffle join. Only the driver
    needs the tokenizer file.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    pre_tokenizer = PreTokenizer(tokenizer_json)
    shard_counts_df = docs_df.select(encode_utf8(text_column)).mapInArrow(
        pre_tokenizer.tally, "pre_token string, n_uses long"
    )
    corpus_counts_df = shard_counts_df.groupBy("pre_token").agg(
        F.sum("n_uses").alias("n_uses")
    )
    vocab_df = store(
        corpus_counts_df.withColumn("n_pieces", _count_subwords(tokenizer_json)),
        "pre-tokens",
    )

    count_common = partial(
        _count_common_tokens,
        cutter=pre_tokenizer,
        common=_collect_common_vocab(vocab_df, common_bytes),
    )
    counts_schema = f"n_bytes long, n_common long, rare {_RARE_PRE_TOKENS_TYPE}"
    joined_df = docs_df.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        map_shards(count_common, text_column, counts_schema, _SHARD_BYTES).alias(
            "sums"
        ),
    )
    doc_counts_df = store(joined_df.select("row", "id", "sums.*"), "token-sums")
    rare_df = salted_join(
        doc_counts_df.select("row", F.inline("rare")), vocab_df, ["pre_token"]
    )
    rare_counts_df = rare_df.groupBy("row").agg(
        F.expr("sum(frequency * n_pieces) AS n_rare")
    )
    n_tokens = F.col("n_common") + F.zeroifnull("n_rare")
    return doc_counts_df.join(rare_counts_df, "row", "left").select(
        F.col("id").alias(id_column), "n_bytes", n_tokens.alias("n_tokens")
    )


class PreTokenizer:
    """Reproduces a tokenizer's pre-tokenization from its JSON definition, several times faster."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        pre_tokenizer_config = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or pre_tokenizer_config.get("type") != "ByteLevel"
            or pre_tokenizer_config["add_prefix_space"]
            or not pre_tokenizer_config.get("use_regex", True)
            or any(
                token["single_word"] or token["lstrip"] or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError(
                "the tokenizer must be a plain byte-level BPE without a normalizer"
            )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._pre_token = regex.compile(_PRE_TOKEN_PATTERN)
        self._beyond_latin = regex.compile(r"[^\x00-\u036F]")
        is_word_start = np.frombuffer(_NON_SPACE_CLASSES, bool) & all(
            " " not in s for s in special_tokens
        )
        is_word_start[[token.encode()[0] for token in special_tokens]] = False
        self._opens_word = is_word_start.tobytes()

    def cut(self, text: str) -> list[str]:
        """Split a text into pre-tokens, preserving order."""
        pre_tokens = []
        for index, part in enumerate(self._special.split(text)):
            pre_tokens += [part] if index % 2 else self._cut_ordinary(part)
        return pre_tokens

    def number(self, texts: TextShard) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, and each occurrence's dictionary index and text index.

        The texts are first split into words at context-independent boundaries. Each distinct
        word is then pre-tokenized once, regardless of its frequency.
        """
        texts = TextShard.of(text.decode(errors="replace").encode() for text in texts)
        is_boundary = self._sure_borders(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        encoded_words = words.dictionary_encode()
        distinct_words = TextShard.of(
            encoded_words.dictionary.to_numpy(zero_copy_only=False)
        )

        # Batch words that are separated by a safe boundary, to avoid one call per word.
        chunk_offsets = distinct_words.offsets[
            ~self._sure_borders(distinct_words)[distinct_words.offsets]
        ]
        chunks = (
            chunk.decode()
            for chunk in TextShard(distinct_words.data, np.union1d(0, chunk_offsets))
        )
        pre_tokens = pa.array(
            list(chain.from_iterable(map(self.cut, chunks))), pa.string()
        )
        end_offsets = np.cumsum(pc.binary_length(pre_tokens).to_numpy())
        word_starts = np.searchsorted(end_offsets, distinct_words.offsets, side="right")

        word_ids = encoded_words.indices.to_numpy()
        encoded_pre_tokens = pre_tokens.dictionary_encode()
        word_indices, positions = expand_ranges(
            word_starts[word_ids], np.diff(word_starts)[word_ids]
        )
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(boundaries, texts.offsets))
        )
        return (
            encoded_pre_tokens.dictionary,
            encoded_pre_tokens.indices.to_numpy()[positions],
            text_indices[word_indices],
        )

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield pre-token frequencies for each shard of the texts in the first column."""
        for batch in batches:
            for shard in iter_shards(batch[0], _SHARD_BYTES):
                pre_tokens, pre_token_ids, _ = self.number(shard)
                yield pa.record_batch(
                    [pre_tokens, np.bincount(pre_token_ids)], schema=_USAGE_SCHEMA
                )

    def _sure_borders(self, texts: TextShard) -> np.ndarray:
        """Return, per offset including the end, whether a space starts a word in the same text."""
        is_space = np.frombuffer(texts.data, np.uint8) == ord(" ")
        is_word_start = np.frombuffer(texts.data.translate(self._opens_word), bool)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[:-2] = is_space[:-1] & is_word_start[1:]
        is_boundary[texts.offsets - 1] = False
        return is_boundary

    def _cut_ordinary(self, text: str) -> list[str]:
        # Regex engines disagree on new Unicode characters, so fall back to the tokenizer's engine.
        if any(
            unicodedata.category(c) == "Cn"
            for c in set(self._beyond_latin.findall(text))
        ):
            splits = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
            return [text[start:end] for _, (start, end) in splits]
        return self._pre_token.findall(text)


def _count_common_tokens(
    texts: TextShard, cutter: PreTokenizer, common: Mapping[str, int]
) -> pa.StructArray:
    """Count each text's bytes and tokens from common pre-tokens, and list rare frequencies."""
    pre_tokens, pre_token_ids, text_indices = cutter.number(texts)
    packed_keys, frequencies = np.unique(
        text_indices << 32 | pre_token_ids, return_counts=True
    )
    text_indices = packed_keys >> 32
    pre_token_ids = packed_keys & (2**32 - 1)
    pre_token_strings = pre_tokens.to_numpy(zero_copy_only=False)
    n_subwords = np.fromiter(map(common.get, pre_token_strings, repeat(0)), np.int64)[
        pre_token_ids
    ]
    is_rare = n_subwords == 0
    rare_records = records(
        pre_token=pre_tokens.take(pre_token_ids[is_rare]),
        frequency=frequencies[is_rare],
    )
    return records(
        n_bytes=np.diff(texts.offsets),
        n_common=np.bincount(text_indices, frequencies * n_subwords, len(texts)).astype(
            np.int64
        ),
        rare=lists(rare_records, text_indices[is_rare], len(texts)),
    )


def _count_subwords(tokenizer_json: str) -> Column:
    def count_subwords_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            words = batch.to_pylist()
            encodings = (
                tokenizer.encode(word, add_special_tokens=False) for word in words
            )
            yield pa.array(map(len, encodings), pa.int64())

    return F.arrow_udf(count_subwords_udf, "long")("pre_token")


def _collect_common_vocab(vocab_df: DataFrame, max_bytes: int) -> dict[str, int]:
    """Collect subword counts for the highest log2 frequency buckets that fit in ``max_bytes``."""
    bucket = F.floor(F.log2("n_uses"))
    bucket_sizes = (
        vocab_df.groupBy(bucket).agg(F.sum(F.octet_length("pre_token") + 32)).collect()
    )
    cutoffs = [
        low
        for low, _ in bucket_sizes
        if sum(n for high, n in bucket_sizes if high >= low) <= max_bytes
    ]
    common_vocab = vocab_df.filter(bucket >= min(cutoffs, default=64)).toArrow()
    return dict(
        zip(
            common_vocab["pre_token"].to_pylist(),
            common_vocab["n_pieces"].to_pylist(),
            strict=True,
        )
    )
