"""Corpus table loading and settings shared by the queries and the pipeline.

A corpus directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.domains import DomainClassifier
from reelmart.llm.examples import sample_labelled_examples
from reelmart.llm.mixing import FittedMix, MixTargets, temperature_weights
from reelmart.sources import files

LOW_QUALITY = "low_quality"

# Square-root weights upsample rare languages and sources without excessive repetition.
TRAINING_TARGETS = MixTargets(
    temperature_weights(0.5, without=[LOW_QUALITY]), sources=temperature_weights(0.5)
)

# Unique keys of the tables whose rows cost far more to process than to shuffle.
_REPARTITION_KEYS = {"documents": "doc_id", "pages": "page_id"}

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 2**27


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory.

    ``documents`` and ``pages`` are repartitioned across all cores if they have too few row groups
    to keep half the cores busy. Larger tables keep their input partitioning.
    """
    path = f"{data_dir}/{name}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    cumulative_row_groups = accumulate(
        -(-size // _ROW_GROUP_BYTES) for size in files.sizes(spark, path)
    )
    if name not in _REPARTITION_KEYS or any(
        2 * total >= n_cores for total in cumulative_row_groups
    ):
        return df
    return df.repartition(n_cores, _REPARTITION_KEYS[name])


def fit_training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> FittedMix:
    """Fit sampling rates so that ``docs`` meets ``TRAINING_TARGETS``.

    The domain classifier is trained on the corpus's labelled documents, with one domain per
    language for high-quality text and a single domain for all low-quality text.
    """
    corpus_docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    examples = sample_labelled_examples(
        corpus_docs, read_table(spark, data_dir, "labels"), "quality"
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    classifier = DomainClassifier.fit(examples.withColumn("domain", domain))
    return FittedMix.fit(docs, classifier, TRAINING_TARGETS)
