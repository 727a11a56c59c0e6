"""Benchmark decontamination of training texts, using one FM-index per shard.

Each task indexes its texts a few megabytes at a time, searches the index for every benchmark
n-gram, locates the matches and merges them into spans. The corpus is read once and is not
shuffled. A benchmark that is too large to send to the tasks is searched block by block.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import lists, records, expand_ranges
from reelmart.llm.columns import row_key, encode_utf8, with_struct_fields
from reelmart.llm.fm_index import FMIndex
from reelmart.llm.spans import (
    SPANS_SCHEMA,
    total_span_length,
    merge_spans,
    remove_spans_from_text,
)
from reelmart.llm.texts import TextShard, WordSpans, build_byte_class_table, map_shards
from reelmart.operators.rows import unused_column_name, union_all
from reelmart.operators.skew import lookup_join
from reelmart.session import store

INDEX_SHARD_BYTES = 2**21

_WORD_BYTES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
_LIST_FIELDS = ("word_spans", "byte_spans", "item_ids")

# Separator symbol that prevents matches across text boundaries. Word symbols start above it.
_END_OF_TEXT = 1


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items, as rows of ``item_id`` and ``text``, and their matching settings.

    Words are runs of digits, case-insensitive ASCII letters, and non-ASCII characters. A *window*
    is an n-gram of ``window_words`` words from an item, or the whole item if it is shorter and has
    at least one word. A *hit* is a word of a text that is covered by a matching window. A text is
    contaminated if at least one in ``words_per_hit`` of its words is a hit.

    Items that share an id count as one. Items with a null id produce hits but are not listed. About
    ``block_bytes`` of the items are held in memory at a time; this does not affect the result.
    """

    items: DataFrame
    window_words: int = 13
    words_per_hit: int = 20
    block_bytes: int = 2**24


def find_contamination(
    docs: DataFrame, benchmark: Benchmark, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``removal_spans`` and ``contaminated``.

    Spans are byte ranges from a matched word up to the next unmatched word. Each row is evaluated
    on its own full text, so duplicate rows and null ids need no special handling. A null or empty
    text has no words and is clean, as is every text if the benchmark is empty.
    """
    annotated_df, result_col = _with_benchmark_matches(docs, benchmark, text, id_column)
    return with_struct_fields(annotated_df, F.col(result_col)).drop(result_col)


def decontaminate(
    docs: DataFrame,
    benchmark: Benchmark,
    text: str = "text",
    id_column: str = "doc_id",
    cut_hits: bool = False,
) -> DataFrame:
    """Drop contaminated rows. With ``cut_hits``, also remove matched spans from the other rows."""
    annotated_df, result_col = _with_benchmark_matches(docs, benchmark, text, id_column)
    clean_df = annotated_df.filter(~F.col(result_col)["contaminated"])
    if cut_hits:
        clean_df = clean_df.withColumn(
            text,
            remove_spans_from_text(F.col(text), F.col(result_col)["removal_spans"]),
        )
    return clean_df.drop(result_col)


def _with_benchmark_matches(
    docs: DataFrame, benchmark: Benchmark, text: str, id_column: str
) -> tuple[DataFrame, str]:
    """Add a struct column of match results; return the DataFrame and the column's name."""
    items_df = benchmark.items.select("item_id", encode_utf8("text").alias("text"))
    n_bytes = items_df.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    n_blocks = n_bytes // benchmark.block_bytes + 1
    ids_type = f"array<{items_df.schema['item_id'].dataType.simpleString()}>"

    def search_block(block: int) -> Column:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
        ).distinct()
        windows = _BenchmarkNgrams.of(block_df.toArrow(), benchmark.window_words)
        schema = f"n_words long, word_spans {SPANS_SCHEMA}, byte_spans {SPANS_SCHEMA}, item_ids {ids_type}"
        search = partial(_search_shard, windows=windows)
        return map_shards(search, text, schema, INDEX_SHARD_BYTES)

    result_col = unused_column_name(docs)
    key_col = f"{result_col}_key"
    extra_hits_col = f"{result_col}_more"
    hits = {field: F.col(result_col)[field] for field in _LIST_FIELDS}
    if n_blocks > 1:
        keyed_df = docs.withColumn(key_col, row_key(docs, id_column))
        block_results = (
            keyed_df.select(key_col, search_block(block).alias(result_col))
            for block in range(1, n_blocks)
        )
        extra_hits_df = union_all(
            store(df.filter(F.size(hits["word_spans"]) > 0), "hits")
            for df in block_results
        )
        merged_hits = F.struct(
            *(
                F.flatten(F.collect_set(hits[field])).alias(field)
                for field in _LIST_FIELDS
            )
        )
        row_hits_df = extra_hits_df.groupBy(key_col).agg(
            merged_hits.alias(extra_hits_col)
        )
        docs = lookup_join(keyed_df, row_hits_df, [key_col], "left").drop(key_col)
        for field, base_hits in hits.items():
            hits[field] = F.coalesce(
                F.concat(base_hits, F.col(extra_hits_col)[field]), base_hits
            )

    n_words = F.col(result_col)["n_words"]
    n_hit = total_span_length(merge_spans(hits["word_spans"]))
    result = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact(hits["item_ids"]))).alias(
            "item_ids"
        ),
        merge_spans(hits["byte_spans"]).alias("removal_spans"),
        ((n_hit > 0) & (n_hit * benchmark.words_per_hit >= n_words)).alias(
            "contaminated"
        ),
    )
    annotated_df = docs.withColumn(result_col, search_block(0)).withColumn(
        result_col, result
    )
    return (
        annotated_df.drop(extra_hits_col) if n_blocks > 1 else annotated_df
    ), result_col


def _dictionary_encode_words(
    texts: TextShard,
) -> tuple[WordSpans, np.ndarray, pa.Array]:
    """Tokenize the texts and return the word spans, word ids and vocabulary."""
    words = texts.words(_WORD_BYTES)
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(texts.data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data.lower())]
    words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    encoded = words_and_gaps.take(np.arange(0, len(offsets) - 1, 2)).dictionary_encode()
    return words, encoded.indices.to_numpy(), encoded.dictionary


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """Dictionary-encoded n-grams of one benchmark block.

    Window ``i`` is the ``lengths[i]`` words before ``ends[i]``, from item ``items[i]``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> _BenchmarkNgrams:
        words, word_ids, vocabulary = _dictionary_encode_words(
            TextShard.of(block["text"].to_pylist())
        )
        lengths = np.minimum(words.counts(), window_words)
        n_windows = (words.counts() - lengths + 1) * (lengths > 0)
        items, ends = expand_ranges(words.offsets[:-1] + lengths, n_windows)
        int32_arrays = (
            values.astype(np.int32) for values in (ends, lengths[items], items)
        )
        return cls(
            vocabulary, word_ids, *int32_arrays, block["item_id"].combine_chunks()
        )


def _search_shard(texts: TextShard, windows: _BenchmarkNgrams) -> pa.StructArray:
    words, word_ids, vocabulary = _dictionary_encode_words(texts)
    index = FMIndex(
        np.insert(word_ids + _END_OF_TEXT + 1, words.offsets[1:], _END_OF_TEXT)
    )

    # Skip windows with out-of-vocabulary words, which have no symbol in this shard's index.
    query_word_ids = (
        pc.index_in(windows.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[windows.words]
    )
    n_unknown = np.r_[0, np.cumsum(query_word_ids < 0)]
    candidates = np.flatnonzero(
        n_unknown[windows.ends] == n_unknown[windows.ends - windows.lengths]
    )
    lo, hi = index.search(
        query_word_ids + _END_OF_TEXT + 1,
        windows.ends[candidates],
        windows.lengths[candidates],
    )

    # Identical windows share a suffix array range; deduplicate to locate each n-gram only once.
    ranges = np.column_stack([lo, hi - lo, windows.lengths[candidates]])[lo < hi]
    ngrams, window_to_ngram = np.unique(ranges, axis=0, return_inverse=True)
    ngram_indices, rows = expand_ranges(ngrams[:, 0], ngrams[:, 1])
    positions = index.locate(rows)
    text_indices = (
        np.searchsorted(words.offsets + np.arange(len(texts) + 1), positions, "right")
        - 1
    )
    starts = positions - text_indices

    text_ngrams = _distinct_pairs(text_indices, ngram_indices)
    ngram_items = _distinct_pairs(
        window_to_ngram.ravel(), windows.items[candidates[lo < hi]]
    )
    n_items = np.bincount(ngram_items[0], minlength=len(ngrams))
    left_rows, right_rows = expand_ranges(
        (np.cumsum(n_items) - n_items)[text_ngrams[1]], n_items[text_ngrams[1]]
    )
    hit_texts, hit_items = _distinct_pairs(
        text_ngrams[0][left_rows], ngram_items[1][right_rows]
    )
    return records(
        n_words=words.counts(),
        **_merge_hit_spans(
            texts, words, text_indices, starts, starts + ngrams[ngram_indices, 2]
        ),
        item_ids=lists(windows.item_ids.take(hit_items), hit_texts, len(texts)),
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 2**32)


def _merge_hit_spans(
    texts: TextShard,
    words: WordSpans,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict[str, pa.ListArray]:
    """Merge matches, given as word offsets in the shard, into word and byte spans per text."""
    text_indices, starts, ends = np.sort(text_indices), np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    text_indices, starts, ends = (
        text_indices[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )
    next_word_starts = np.append(words.starts, len(texts.data))[ends]
    byte_ends = np.minimum(next_word_starts, texts.offsets[text_indices + 1])

    def build_spans(
        span_starts: np.ndarray, span_ends: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        start, end = (
            (bound - offsets[text_indices]).astype(np.int32)
            for bound in (span_starts, span_ends)
        )
        return lists(records(start=start, end=end), text_indices, len(texts))

    return {
        "word_spans": build_spans(starts, ends, words.offsets),
        "byte_spans": build_spans(words.starts[starts], byte_ends, texts.offsets),
    }
