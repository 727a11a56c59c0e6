"""Queries that run each operator on a full corpus table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.chat import format_chats
from reelmart.llm.columns import encode_utf8
from reelmart.llm.decontamination import Benchmark, find_contamination
from reelmart.llm.extraction import extract_main_text
from reelmart.llm.languages import identify_languages, fit_language_filters
from reelmart.llm.quality_model import QualityModel, score_quality
from reelmart.llm.quality_rules import evaluate_quality_rules
from reelmart.llm.repeats import find_repeats
from reelmart.llm.simhash import near_duplicate_groups
from reelmart.llm.spans import remove_spans_from_bytes, total_span_length, merge_spans
from reelmart.llm.tables import read_table, fit_training_mix
from reelmart.llm.tokens import count_tokens, resolve_tokenizer_path

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
MIN_QUALITY_SCORE = 0.3
REPORTED_REPEAT_WORDS = 51


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often to sample each document to meet the domain and source target weights."""
    docs = _load_documents(spark, data_dir, "source")
    assigned = fit_training_mix(spark, docs, data_dir).assign(docs)
    return assigned.drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(_load_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        _load_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, excluding snapshots of longer conversations."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not ``held_out``."""
    docs = _load_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    filters = fit_language_filters(docs.filter(~F.col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained without the labels of the ``held_out`` fifth."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality_rules(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the repeated passages in each document and hash the remaining bytes.

    Only repeats of at least 400 bytes are removed. ``n_repeated`` (in bytes) and ``has_repeat``
    also include repeats of more than 50 words that fall below that threshold.
    """
    spans = F.col("repeated_spans")
    all_spans = F.concat(spans, "short_repeated_spans")
    return find_repeats(
        _load_documents(spark, data_dir), report_words=REPORTED_REPEAT_WORDS
    ).select(
        "doc_id",
        F.length(encode_utf8("text")).cast("long").alias("n_bytes"),
        total_span_length(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remove_spans_from_bytes(encode_utf8("text"), spans), 256).alias(
            "kept_sha256"
        ),
        total_span_length(merge_spans(all_spans)).alias("n_repeated"),
        (F.size(all_spans) > 0).alias("has_repeat"),
    )


def _load_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
