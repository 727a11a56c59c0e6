"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its characteristic byte n-grams. The filters share their hash
functions and are stored slot by slot, one bit per language, so a few lookups and a bitwise AND
return every language that contains an n-gram. The predicted language is the one that matches the
most n-grams in a text, after correcting for its filter's false positive rate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.arrays import GOLDEN_RATIO_64, records, mix_hash64
from reelmart.llm.columns import deterministic_uniform, encode_utf8, with_struct_fields
from reelmart.llm.texts import TextShard, map_shards, iter_shards
from reelmart.operators.rows import unused_column_name
from reelmart.operators.skew import lookup_join
from reelmart.session import cut_lineage

UNDETERMINED = "und"
MAX_EXAMPLES = 5000
MAX_LANGUAGES = 256
MIN_SCORE = 0.25

_NGRAM_ORDERS = (2, 4, 6)
_N_HASHES = 2

# An n-gram is characteristic of a language if its relative frequency is at least _MIN_RATE and no
# other language uses it more than _MAX_RATIO times as often. This excludes foreign quotations.
_MIN_RATE = 2e-6
_MAX_RATIO = 4

_LETTERS_ONLY_TABLE = re.sub(rb"[^a-z\x80-\xFF]", b" ", bytes(range(256)))
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_PREDICTION_SHARD_BYTES = 2**16
_NGRAM_CHUNK_SIZE = 2**20


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``. Language ``i`` is bit ``i % 8`` of ``masks[i // 8]``."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: TextShard) -> np.ndarray:
        """Return the n-gram hit rate per text and language, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        n_ngrams = np.zeros(len(texts))
        for ngrams, text_indices in _iter_ngrams(texts):
            n_ngrams += np.bincount(text_indices, minlength=len(texts))
            slots = list(_hash_to_slots(ngrams, self.masks.shape[1].bit_length() - 1))
            for plane, masks in enumerate(self.masks):
                match_bits = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                histogram = np.bincount(
                    256 * text_indices + match_bits, minlength=256 * len(texts)
                )
                hits[:, plane] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / n_ngrams.clip(1)[:, None]
        )
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)


def fit_language_filters(
    labelled_docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_examples: int = MAX_EXAMPLES,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Fit Bloom filters with ``2**slot_bits`` slots on about ``max_examples`` texts per language.

    Texts are sampled by hash and deduplicated. Rows with a null or ``und`` label are ignored.
    """
    examples = labelled_docs.select(
        F.col(label).alias("language"), encode_utf8(text).alias("text")
    )
    examples = examples.filter(F.col("language") != UNDETERMINED)
    doc_counts = examples.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} different values")
    fractions = F.create_map(
        *(F.lit(v) for name, n in doc_counts for v in (name, max_examples / n))
    )
    fraction = fractions.cast("map<string, double>")[F.col("language")]
    sample = examples.filter(deterministic_uniform("text") < fraction).distinct()

    partial_counts = sample.mapInArrow(
        _count_ngrams, "language string, ngram long, n long"
    )
    counts = cut_lineage(
        partial_counts.groupBy("language", "ngram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    rate = F.col("n") / F.col("total")
    selected_ngrams = (
        lookup_join(counts, totals, ["language"])
        .filter(rate >= _MIN_RATE)
        .withColumn("highest", F.max(rate).over(Window.partitionBy("ngram")))
        .filter(rate * _MAX_RATIO >= F.col("highest"))
    )

    # _MIN_RATE bounds the size of each collected list.
    ngram_lists = selected_ngrams.groupBy("language").agg(
        F.collect_list("ngram").alias("ngrams")
    )
    build_filters = partial(_build_bloom_filters, slot_bits=slot_bits)
    filters = sorted(
        ngram_lists.mapInArrow(build_filters, "language string, bits binary").collect()
    )
    masks = np.zeros((-(-len(filters) // 8), 2**slot_bits), np.uint8)
    fill_ratios = []
    for i, (_, packed) in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        masks[i // 8] |= bits << i % 8
        fill_ratios.append(min(bits.mean(), 0.999))
    return LanguageFilters(
        tuple(name for name, _ in filters), masks, np.array(fill_ratios) ** _N_HASHES
    )


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its n-gram coverage as ``score``.

    Each row is classified independently on its full text. Null texts and texts without letters get
    ``und`` with a score of 0, as do all texts if ``filters`` has no languages. Ties go to the first
    language in alphabetical order.
    """
    temp_column = unused_column_name(docs)
    scored = docs.withColumn(temp_column, _predict_language(filters, text))
    prediction = F.when(_has_letter(text), F.col(temp_column)).otherwise(
        _undetermined_prediction()
    )
    return with_struct_fields(scored, prediction).drop(temp_column)


def keep_known_languages(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Filter to rows whose text has a letter and scores at least ``min_score`` in some language.

    If ``filters`` has no languages, texts cannot be scored, so every row with a letter is kept.
    """
    candidates = docs.filter(_has_letter(text))
    temp_column = unused_column_name(docs)
    if not filters.languages:
        return candidates
    scored = candidates.withColumn(temp_column, _predict_language(filters, text))
    return scored.filter(F.col(temp_column)["score"] >= min_score).drop(temp_column)


def _has_letter(text: str) -> Column:
    return F.col(text).rlike(r"\p{L}")


def _undetermined_prediction() -> Column:
    return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))


def _predict_language(filters: LanguageFilters, text: str) -> Column:
    def predict_shard(texts: TextShard) -> pa.StructArray:
        coverage = filters.coverage(texts)
        predictions = pa.array(filters.languages).take(coverage.argmax(axis=1))
        return records(lang_pred=predictions, score=coverage.max(axis=1).clip(0, 1))

    if not filters.languages:
        return _undetermined_prediction()
    return map_shards(
        predict_shard, text, "lang_pred string, score double", _PREDICTION_SHARD_BYTES
    )


def _iter_ngrams(texts: TextShard) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield integer-encoded n-grams and their text indices in chunks of bounded size.

    Each text is lowercased and padded with a space at both ends. Runs of ASCII digits, punctuation
    and whitespace are collapsed into a single space.
    """
    lowered = (text.decode(errors="replace").lower().encode() for text in texts)
    normalized = TextShard.of(
        b" %b " % b" ".join(text.translate(_LETTERS_ONLY_TABLE).split())
        for text in lowered
    )
    octets = normalized.octets()
    for start in range(0, len(octets), _NGRAM_CHUNK_SIZE):
        chunk = octets[start : start + _NGRAM_CHUNK_SIZE].copy()
        sizes = np.diff(normalized.offsets.clip(start, start + _NGRAM_CHUNK_SIZE))
        text_indices = np.repeat(np.arange(len(texts)), sizes)
        remaining_bytes = np.repeat(normalized.offsets[1:] - start, sizes) - np.arange(
            len(chunk)
        )
        for order in _NGRAM_ORDERS:
            in_bounds = remaining_bytes >= order
            yield chunk[in_bounds] & np.uint64(256**order - 1), text_indices[in_bounds]


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    hashes = mix_hash64(ngrams)
    for _ in range(_N_HASHES):
        yield (hashes >> np.uint64(64 - slot_bits)).view(np.int64)
        hashes *= GOLDEN_RATIO_64


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            shards = iter_shards(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            for chunk, _ in chain.from_iterable(map(_iter_ngrams, shards)):
                ngrams, counts = np.unique(chunk.view(np.int64), return_counts=True)
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"language": languages, "ngram": ngrams, "n": counts}
                )


def _build_bloom_filters(
    batches: Iterator[pa.RecordBatch], slot_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, ngrams in zip(
            batch["language"].to_pylist(), batch["ngrams"], strict=True
        ):
            bits = np.zeros(2**slot_bits, bool)
            for slots in _hash_to_slots(
                ngrams.values.to_numpy().view(np.uint64), slot_bits
            ):
                bits[slots] = True
            yield pa.record_batch(
                {"language": [language], "bits": [np.packbits(bits).tobytes()]}
            )
