"""Exact substring deduplication with a distributed sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes. Sorting one suffix per window would shuffle
hundreds of times the corpus size, so windows share suffixes:

1. Each window selects its minimizer: the shorter substring, or *key*, with the lowest hash. The
   key's start is the *anchor*. Identical windows select the same key at the same offset. Adjacent
   windows usually share an anchor, and the bytes they cover form a *piece*. Each text emits a
   distinct piece once, with all its start offsets, so a long run of one word contributes only a
   few rows to the joins rather than one per word.
2. The key's hash identifies a suffix array *bucket*. A bucket that occurs once has no repeats, so
   its bytes are never shuffled. Identical pieces are shuffled once, weighted by their count.
3. Tasks deep-shallow sort the suffixes at the anchors and the reversed prefixes before them. The
   two longest common prefix (LCP) arrays determine exactly which windows are equal.
4. A bucket with too many distinct pieces for one task is split recursively. Its pieces are treated
   as separate texts, with longer keys at each level, until a key spans the whole window.

A word threshold also matches passages that have enough words but are shorter than a window. Each
is a single window of its own length, so duplicates are aggregated like pieces, without sorting.
Reporting these passages can require a comparison at nearly every word, so that path first groups
them into anchors and pieces as in steps 1 and 2, using words instead of bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import GOLDEN_RATIO_64, lists, records, mix_hash64
from reelmart.llm.columns import let, row_key, encode_utf8
from reelmart.llm.deep_shallow import sort_suffixes
from reelmart.llm.spans import SPANS_SCHEMA, merge_spans, remove_spans_from_text
from reelmart.llm.texts import TextShard, WordSpans, build_byte_class_table, map_shards
from reelmart.operators.rows import first_per_key, unused_column_name, union_all
from reelmart.operators.skew import HotKeys, lookup_join, salted_join
from reelmart.session import checkpoint_with_metric, store

MIN_BYTES = 400
MAX_BUCKET_PIECES = 8192

_PIECES_SCHEMA = "array<struct<starts: array<int>, length: int, anchor: int, bucket: long, digest: long>>"
_PASSAGES_SCHEMA = (
    "array<struct<starts: array<int>, length: int, bucket: long, digest: long>>"
)
_PIECE_KEY = ("bucket", "digest")
_WORD_BYTES = build_byte_class_table(rb"\S")

# Number of windows hashed per block, chosen so that the arrays fit in the CPU cache.
_BLOCK_SIZE = 2**15


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    text: str = "text",
    id_column: str = "doc_id",
    name: str = "repeated_spans",
    max_bucket_pieces: int = MAX_BUCKET_PIECES,
    min_words: int | None = None,
    report_words: int | None = None,
) -> DataFrame:
    """Add a column of maximal byte spans covered by repeated substrings of ``min_bytes`` bytes.

    Occurrences may be in the same row or different rows and may overlap, but never cross a text
    boundary. Every occurrence is marked, so identical texts and duplicate rows are marked in full.
    Null texts and texts shorter than the threshold have no spans. All rows are returned, including
    those with duplicate or null ids, and texts are never truncated. A heavily duplicated row is
    spread across tasks to avoid skew.
    ``max_bucket_pieces`` limits per-task memory and does not affect the result.

    ``min_words`` also marks byte-identical repeats of that many whole words, regardless of their
    byte length. Words are delimited by ASCII whitespace.
    ``report_words`` does not affect the marked spans. It adds a ``short_<name>`` column with the
    spans covered by repeated passages of that many words that are shorter than ``min_bytes``.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    if report_words is not None and report_words < 1:
        raise ValueError("report_words must be positive")
    key = row_key(docs, id_column)
    key_column = unused_column_name(docs)
    texts = docs.select(
        key.alias("key"), F.col(text).alias("text"), F.lit(1).alias("weight")
    )

    # Reuse one shuffle for both joins with the texts, unless a hot key could skew a partition.
    has_hot_keys = bool(HotKeys(docs, [id_column]))
    keyed_docs = (docs if has_hot_keys else docs.repartition(key)).withColumn(
        key_column, key
    )
    unique_texts = keyed_docs.select(
        F.col(key_column).alias("key"), F.col(text).alias("text")
    )
    unique_texts = first_per_key(unique_texts, ["key"], ["key"])

    spans = _find_repeated_spans(
        texts, unique_texts, min_bytes, -(-min_bytes // 3), max_bucket_pieces
    )
    if min_words is not None:
        spans = union_all([spans, _find_short_repeats(texts, min_words, min_bytes)])
    join_key = F.col("key").alias(key_column)
    span = F.struct("start", "end")
    span_rows = spans.select(join_key, span.alias(name))
    if report_words is not None:
        short_spans = _find_short_repeats_by_anchor(
            texts, unique_texts, report_words, min_bytes, max_bucket_pieces
        )
        short_span_rows = short_spans.select(join_key, span.alias(f"short_{name}"))
        span_rows = span_rows.unionByName(short_span_rows, allowMissingColumns=True)
    span_columns = span_rows.columns[1:]
    merged = span_rows.groupBy(key_column).agg(
        *(merge_spans(F.collect_set(c)).alias(c) for c in span_columns)
    )
    join_fn = salted_join if has_hot_keys else type(docs).join
    joined = join_fn(keyed_docs.drop(*span_columns), merged, [key_column], "left").drop(
        key_column
    )
    return joined.withColumns(
        {c: F.coalesce(c, F.array().cast(SPANS_SCHEMA)) for c in span_columns}
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    text: str = "text",
    id_column: str = "doc_id",
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans marked by :func:`find_repeats` from each text.

    A row is dropped if removal leaves only whitespace. Rows without repeats are returned
    unchanged, including those with null or empty text.
    """
    spans_column = f"{unused_column_name(docs)}_spans"
    with_spans = find_repeats(
        docs, min_bytes, text, id_column, spans_column, min_words=min_words
    )
    cleaned = with_spans.withColumn(
        text, remove_spans_from_text(F.col(text), F.col(spans_column))
    )
    return cleaned.filter((F.size(spans_column) == 0) | F.col(text).rlike(r"\S")).drop(
        spans_column
    )


def _find_repeated_spans(
    texts: DataFrame,
    unique_texts: DataFrame,
    min_bytes: int,
    key_bytes: int,
    max_bucket_pieces: int,
) -> DataFrame:
    """Return ``key, start, end`` spans covering the repeated windows in ``key, text, weight`` rows.

    ``unique_texts`` holds the texts deduplicated by key.
    """

    def search_with_longer_keys(pieces: DataFrame) -> DataFrame:
        next_key_bytes = min_bytes - (min_bytes - key_bytes) // 8
        return _find_repeated_spans(
            pieces, pieces, min_bytes, next_key_bytes, max_bucket_pieces
        )

    split_fn = partial(_split_into_pieces, min_bytes=min_bytes, key_bytes=key_bytes)
    compare_fn = partial(_find_repeats_in_pieces, min_bytes=min_bytes)
    fallback_fn = search_with_longer_keys if key_bytes < min_bytes else None
    return _search_pieces(
        texts, unique_texts, split_fn, compare_fn, fallback_fn, max_bucket_pieces
    )


def _find_short_repeats_by_anchor(
    texts: DataFrame,
    unique_texts: DataFrame,
    min_words: int,
    min_bytes: int,
    max_bucket_pieces: int,
) -> DataFrame:
    """Find the same repeats as :func:`_find_short_repeats` without emitting a row per passage."""
    limits = {"min_words": min_words, "min_bytes": min_bytes}
    split_fn = partial(_split_into_word_pieces, **limits)
    compare_fn = partial(_find_short_repeats_in_pieces, **limits)
    fallback_fn = partial(_find_short_repeats, **limits)
    return _search_pieces(
        texts, unique_texts, split_fn, compare_fn, fallback_fn, max_bucket_pieces
    )


def _search_pieces(
    texts: DataFrame,
    unique_texts: DataFrame,
    split_fn: Callable[[TextShard], pa.ListArray],
    compare_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    fallback_fn: Callable[[DataFrame], DataFrame] | None,
    max_bucket_pieces: int,
) -> DataFrame:
    """Split texts into pieces, compare them per bucket and return ``key, start, end`` spans.

    If ``fallback_fn`` is given, it searches the pieces of oversized buckets as separate texts.
    """
    pieces = store(_explode_pieces(texts, split_fn, _PIECES_SCHEMA), "pieces")
    total_weight = F.sum("weight").alias("weight")
    candidate_buckets = (
        pieces.groupBy("bucket")
        .agg(total_weight)
        .filter(F.col("weight") > 1)
        .select("bucket")
    )
    candidates = store(
        salted_join(pieces, candidate_buckets, ["bucket"], "left_semi"), "shared-pieces"
    )

    start = F.col("starts")[0].alias("start")
    first_occurrence = F.min(F.struct("key", start, "length", "anchor")).alias("place")
    distinct_pieces = store(
        candidates.groupBy(*_PIECE_KEY).agg(total_weight, first_occurrence),
        "distinct-pieces",
    )
    bucket_sizes = distinct_pieces.groupBy("bucket").count()
    over_limit = bucket_sizes.filter(F.col("count") > max_bucket_pieces).select(
        "bucket"
    )
    oversized_buckets, n_oversized = checkpoint_with_metric(over_limit, F.count("*"))

    fallback_results = []
    if n_oversized and fallback_fn:
        piece_texts = _pieces_to_texts(
            lookup_join(distinct_pieces, oversized_buckets, ["bucket"], "left_semi"),
            texts,
        )
        fallback_results.append(
            fallback_fn(piece_texts).select("key.*", "start", "end")
        )
        distinct_pieces = lookup_join(
            distinct_pieces, oversized_buckets, ["bucket"], "left_anti"
        )
    repeats = union_all(
        [
            *fallback_results,
            _find_repeats_in_buckets(
                _with_piece_bytes(distinct_pieces, unique_texts), compare_fn
            ),
        ]
    )

    repeated_pieces = salted_join(
        candidates.select(*_PIECE_KEY, "key", "starts"), repeats, _PIECE_KEY
    )
    return _explode_occurrence_spans(repeated_pieces, F.col("start"), F.col("end"))


def _find_short_repeats(texts: DataFrame, min_words: int, min_bytes: int) -> DataFrame:
    """Return ``key, start, end`` spans for repeats of ``min_words`` words under ``min_bytes``."""
    split_fn = partial(
        _extract_short_passages, min_words=min_words, min_bytes=min_bytes
    )
    passages = store(
        _explode_pieces(texts, split_fn, _PASSAGES_SCHEMA), "short-passages"
    )
    passage_counts = passages.groupBy(*_PIECE_KEY).agg(F.sum("weight").alias("weight"))
    duplicate_keys = passage_counts.filter(F.col("weight") > 1).drop("weight")
    repeated_passages = salted_join(passages, duplicate_keys, _PIECE_KEY, "left_semi")
    return _explode_occurrence_spans(repeated_passages, F.lit(0), F.col("length"))


def _explode_pieces(
    texts: DataFrame, split_fn: Callable[[TextShard], pa.ListArray], return_type: str
) -> DataFrame:
    """Explode each text into one row per piece, multiplying ``weight`` by its occurrence count."""
    piece_lists = texts.select(
        "key", "weight", map_shards(split_fn, "text", return_type).alias("pieces")
    )
    pieces = piece_lists.select("key", "weight", F.inline("pieces"))
    return pieces.withColumn("weight", F.col("weight") * F.size("starts"))


def _explode_occurrence_spans(
    pieces: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Convert piece-relative spans to text-relative ``key, start, end`` rows, one per occurrence."""
    offset = F.col("offset")
    occurrences = pieces.withColumn("offset", F.explode("starts"))
    return occurrences.select(
        "key", (offset + start).alias("start"), (offset + end).alias("end")
    )


def _with_piece_bytes(distinct_pieces: DataFrame, unique_texts: DataFrame) -> DataFrame:
    """Extract each piece's bytes as ``text`` from the source text referenced by its ``place``."""

    def extract_piece(data: Column, piece: Column) -> Column:
        location = piece["place"]
        content = data.substr(location["start"] + 1, location["length"]).alias("text")
        passthrough_fields = (
            piece[name].alias(name) for name in (*_PIECE_KEY, "weight")
        )
        return F.struct(
            *passthrough_fields, location["anchor"].alias("anchor"), content
        )

    pieces_by_text = distinct_pieces.groupBy(F.col("place.key").alias("key")).agg(
        F.collect_list(F.struct(*_PIECE_KEY, "weight", "place")).alias("wanted")
    )
    extracted = let(
        encode_utf8("text"),
        lambda data: F.transform("wanted", lambda p: extract_piece(data, p)),
    )
    return unique_texts.join(pieces_by_text, "key").select(F.inline(extracted))


def _pieces_to_texts(distinct_pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize pieces as ``key, text, weight`` rows, shuffling only their source texts."""
    source_texts = lookup_join(
        texts, distinct_pieces.select("place.key").distinct(), ["key"], "left_semi"
    )
    with_bytes = _with_piece_bytes(
        distinct_pieces, first_per_key(source_texts, ["key"], ["key"])
    )
    return store(
        with_bytes.select(F.struct(*_PIECE_KEY).alias("key"), "text", "weight"),
        "piece-bytes",
    )


def _find_repeats_in_buckets(
    pieces: DataFrame, compare_fn: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Return the piece-relative span covered by repeated windows for each piece that has any."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (compare_fn(batch) for batch in _align_batches_to_buckets(batches))

    partitioned = pieces.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned.mapInArrow(
        search_partition, "bucket long, digest long, start int, end int"
    )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by bucket so that no bucket is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        buckets = combined["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        buffered = [combined[last_bucket_start:]]
        if last_bucket_start:
            yield combined[:last_bucket_start]
    yield from buffered


def _find_repeats_in_pieces(pieces: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    texts = TextShard.of(pieces["text"].to_pylist())
    weights = pieces["weight"].to_numpy()
    prefix_lengths = pieces["anchor"].to_numpy()
    starts = texts.offsets[:-1]
    ends = texts.offsets[1:]
    size = len(texts.data)
    anchors = starts + prefix_lengths
    suffix_lengths = ends - anchors
    forward_order, forward_lcp = sort_suffixes(texts.data, anchors, ends)
    backward_order, backward_lcp = sort_suffixes(
        texts.data[::-1], size - anchors, size - starts
    )
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)

    # Two windows starting `offset` bytes before their anchors are equal if and only if the anchors
    # share a run in both sort orders: `offset` bytes match backwards and the rest match forwards.
    first_start = np.full(len(texts), -1, np.int32)
    last_start = np.full(len(texts), -1, np.int32)
    for offset in range(prefix_lengths.max() + 1):
        candidates = np.flatnonzero(
            (prefix_lengths >= offset) & (suffix_lengths >= min_bytes - offset)
        )
        forward_run = np.cumsum(forward_lcp < min_bytes - offset)[
            forward_rank[candidates]
        ]
        backward_run = np.cumsum(backward_lcp < offset)[backward_rank[candidates]]
        _, window_ids = np.unique(forward_run << 32 | backward_run, return_inverse=True)
        repeated = candidates[
            np.bincount(window_ids, weights[candidates])[window_ids] > 1
        ]
        first_start[repeated] = prefix_lengths[repeated] - offset
        last_start[repeated] = np.maximum(last_start[repeated], first_start[repeated])

    # Every window in a piece contains the anchor, so repeated windows form one contiguous span.
    result = pieces.select(_PIECE_KEY).append_column("start", pa.array(first_start))
    return result.append_column("end", pa.array(last_start + min_bytes)).filter(
        first_start >= 0
    )


def _find_short_repeats_in_pieces(
    pieces: pa.RecordBatch, min_words: int, min_bytes: int
) -> pa.RecordBatch:
    texts = TextShard.of(pieces["text"].to_pylist())
    piece_indices, starts, ends, *hash_halves = _hash_short_passages(
        texts, min_words, min_bytes
    )
    high_ids, low_ids = (
        np.unique(half, return_inverse=True)[1] for half in hash_halves
    )
    _, passage_ids = np.unique(high_ids << 32 | low_ids, return_inverse=True)
    is_repeated = (
        np.bincount(passage_ids, pieces["weight"].to_numpy()[piece_indices])[
            passage_ids
        ]
        > 1
    )

    # Every passage in a piece contains the anchor, so repeated passages form one contiguous span.
    piece_indices = piece_indices[is_repeated]
    starts = starts[is_repeated]
    ends = ends[is_repeated]
    is_first, is_last = _run_boundary_masks(piece_indices)
    result = pieces.select(_PIECE_KEY).take(piece_indices[is_first])
    result = result.append_column("start", pa.array(starts[is_first]))
    return result.append_column("end", pa.array(ends[is_last]))


def _split_into_pieces(
    texts: TextShard, min_bytes: int, key_bytes: int
) -> pa.ListArray:
    """Split each text into pieces so that every window belongs to exactly one piece."""
    run_starts, anchors, buckets = _find_anchors(
        np.frombuffer(texts.data, np.uint8), min_bytes, key_bytes
    )
    text_starts = texts.offsets[:-1]
    window_limits = np.maximum(texts.offsets[1:] - min_bytes + 1, text_starts)
    boundaries = np.unique(np.concatenate([run_starts, text_starts, window_limits]))
    text_indices = np.searchsorted(text_starts, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < window_limits[text_indices]
    text_indices = text_indices[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds] + min_bytes - 1

    run_ids = np.searchsorted(run_starts, starts, side="right") - 1
    return _build_piece_lists(
        texts, text_indices, starts, ends, anchors[run_ids], buckets[run_ids]
    )


def _split_into_word_pieces(
    texts: TextShard, min_words: int, min_bytes: int
) -> pa.ListArray:
    """Split texts into word-aligned pieces so that every short passage belongs to exactly one."""
    words = texts.words(_WORD_BYTES)
    # A word's first eight bytes suffice to select anchors because passages are compared in full.
    unused_bits = 8 * np.maximum(8 - (words.ends - words.starts), 0).astype(np.uint64)
    prefix_hashes = mix_hash64(
        texts.octets()[words.starts] << unused_bits >> unused_bits
    )
    run_starts, anchors, buckets = _find_anchors(
        prefix_hashes, min_words, -(-min_words // 4)
    )

    start_words = _find_short_passage_starts(texts, words, min_words, min_bytes)
    run_ids = np.searchsorted(run_starts, start_words, side="right") - 1
    is_first, is_last = _run_boundary_masks(run_ids)
    text_indices = words.owners()[start_words[is_first]]
    run_ids = run_ids[is_first]
    starts = words.starts[start_words[is_first]]
    ends = words.ends[start_words[is_last] + min_words - 1]
    return _build_piece_lists(
        texts,
        text_indices,
        starts,
        ends,
        words.starts[anchors[run_ids]],
        buckets[run_ids],
    )


def _build_piece_lists(
    texts: TextShard,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: np.ndarray,
    buckets: np.ndarray,
) -> pa.ListArray:
    contents = map(texts.data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return _group_distinct_pieces(
        texts,
        text_indices,
        (starts - texts.offsets[text_indices]).astype(np.int32),
        length=(ends - starts).astype(np.int32),
        anchor=(anchors - starts).astype(np.int32),
        bucket=buckets,
        digest=np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64).view(
            np.int64
        ),
    )


def _group_distinct_pieces(
    texts: TextShard, text_indices: np.ndarray, starts: np.ndarray, **fields: np.ndarray
) -> pa.ListArray:
    """Deduplicate pieces within each text, collecting their ``starts`` and keeping ``fields``."""
    sort_keys = [*(fields[name] for name in _PIECE_KEY), text_indices]
    order = np.lexsort(sort_keys)
    is_first = np.ones(len(order), bool)
    is_first[1:] = np.any(
        [key[order[1:]] != key[order[:-1]] for key in sort_keys], axis=0
    )
    first_indices = order[is_first]
    grouped_starts = lists(
        pa.array(starts[order]), np.cumsum(is_first) - 1, len(first_indices)
    )
    pieces = records(
        starts=grouped_starts,
        **{name: field[first_indices] for name, field in fields.items()},
    )
    return lists(pieces, text_indices[first_indices], len(texts))


def _extract_short_passages(
    texts: TextShard, min_words: int, min_bytes: int
) -> pa.ListArray:
    """Return each text's n-grams of ``min_words`` words that are shorter than ``min_bytes``."""
    text_indices, starts, ends, hash_high, hash_low = _hash_short_passages(
        texts, min_words, min_bytes
    )
    return _group_distinct_pieces(
        texts,
        text_indices,
        starts,
        length=ends - starts,
        bucket=hash_high,
        digest=hash_low,
    )


def _hash_short_passages(
    texts: TextShard, min_words: int, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return text indices, text-relative starts and ends, and both hash halves, in passage order."""
    words = texts.words(_WORD_BYTES)
    start_words = _find_short_passage_starts(texts, words, min_words, min_bytes)
    text_indices = words.owners()[start_words]
    starts = words.starts[start_words]
    ends = words.ends[start_words + min_words - 1]

    contents = map(texts.data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, contents)), "<i8")
    relative_bounds = (
        (bound - texts.offsets[text_indices]).astype(np.int32)
        for bound in (starts, ends)
    )
    return text_indices, *relative_bounds, hashes[::2], hashes[1::2]


def _find_short_passage_starts(
    texts: TextShard, words: WordSpans, min_words: int, min_bytes: int
) -> np.ndarray:
    """Return the first word index of each ``min_words``-gram under ``min_bytes`` within a text."""
    ends = words.ends[min_words - 1 :]
    starts = words.starts[: len(ends)]
    text_indices = words.owners()[: len(ends)]
    return np.flatnonzero(
        (ends - starts < min_bytes) & (ends <= texts.offsets[text_indices + 1])
    )


def _run_boundary_masks(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first and last element of each run of equal indices."""
    return np.diff(indices, prepend=-1) != 0, np.diff(indices, append=-1) != 0


def _find_anchors(data: np.ndarray, min_bytes: int, key_bytes: int) -> np.ndarray:
    """Return three rows: window offsets where the anchor changes, new anchors and their buckets."""
    block_results = [np.empty((3, 0), np.int64)]
    position_mask = np.uint64(2 ** (_BLOCK_SIZE + min_bytes).bit_length() - 1)
    for block_start in range(0, len(data) - min_bytes + 1, _BLOCK_SIZE):
        block = data[block_start : block_start + _BLOCK_SIZE + min_bytes - 1].astype(
            np.uint64
        )
        key_hashes = mix_hash64(
            _sliding_window_reduce(block, key_bytes, _combine_hashes)
        )
        packed_keys = key_hashes & ~position_mask | np.arange(
            len(key_hashes), dtype=np.uint64
        )
        minimizers = _sliding_window_reduce(
            packed_keys, min_bytes - key_bytes + 1, np.minimum
        )
        run_starts = np.flatnonzero(np.r_[True, minimizers[1:] != minimizers[:-1]])
        anchors = (minimizers[run_starts] & position_mask).astype(np.int64)
        block_results.append(
            np.stack(
                [
                    block_start + run_starts,
                    block_start + anchors,
                    key_hashes[anchors].view(np.int64),
                ]
            )
        )
    combined = np.concatenate(block_results, axis=1)
    return combined[:, np.diff(combined[1], prepend=-1) != 0]


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ left >> np.uint64(29)) * GOLDEN_RATIO_64 + right * np.uint64(3)


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine_fn(values[:-step], values[step:])
        current_width = current_width + step
    return values
