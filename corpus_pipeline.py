"""Five-stage pipeline that builds a training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a corpus directory as described in
``reelmart.llm.tables``. All but the last return exactly the columns of ``documents``. Every stage
processes the full text, accepts nulls in any column and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.decontamination import Benchmark, decontaminate
from reelmart.llm.languages import keep_known_languages, fit_language_filters
from reelmart.llm.repeats import remove_repeats
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.llm.tables import read_table, fit_training_mix
from reelmart.session import build_session, store

OUTPUT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Minimum length, in words or in bytes, at which a repeated passage is removed from training data.
MIN_REPEAT_WORDS = 51
MIN_REPEAT_BYTES = 250


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language.

    A row's own ``lang`` is not used to classify it and may be null. Duplicate rows are preserved.
    """
    return keep_known_languages(
        docs.select(*OUTPUT_COLUMNS), fit_language_filters(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs.select(*OUTPUT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicated passages and drop any rows that become empty as a result.

    All other rows are kept, including those with null or empty input text. Recomputes ``n_chars``.
    """
    deduped_df = remove_repeats(
        docs.select(*OUTPUT_COLUMNS), MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    All other rows are returned unchanged, including those with null or empty text.
    """
    return decontaminate(
        docs.select(*OUTPUT_COLUMNS), Benchmark(read_table(spark, sf_dir, "benchmark"))
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows to match the target domain and source weights.

    Adds each row's most likely ``domain``, its sampling ``rate`` and the ``copy`` number. Null and
    empty texts contribute no tokens and are dropped; duplicate rows are sampled equally often.
    """
    docs = docs.select(*OUTPUT_COLUMNS)
    return (
        fit_training_mix(spark, docs, sf_dir)
        .sample(docs)
        .select(*OUTPUT_COLUMNS, "domain", "rate", "copy")
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training corpus."
    )
    parser.add_argument("corpus", help="the folder of the input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)
