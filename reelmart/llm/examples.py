"""Bounded samples of labelled texts for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.columns import row_key
from reelmart.operators.rows import first_per_key, unused_column_name
from reelmart.session import store

MAX_EXAMPLES = 20_000


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    id_column: str = "doc_id",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``docs`` by id hash and attach their ``label``.

    Null ids and null labels are skipped. Ids are deduplicated, keeping the minimum label and the
    row with the lowest hash. Only the sampled texts are shuffled.
    """
    valid_labels_df = labels.select(id_column, label).dropna()
    sampled_labels_df = (
        valid_labels_df.join(docs.select(id_column).distinct(), id_column, "left_semi")
        .groupBy(id_column)
        .agg(F.min(label).alias(label))
        .orderBy(F.xxhash64(id_column))
        .limit(max_examples)
    )
    key_col = unused_column_name(docs)
    matched_df = docs.drop(label).join(F.broadcast(sampled_labels_df), id_column)
    keyed_df = matched_df.withColumn(key_col, row_key(matched_df, id_column))
    return store(
        first_per_key(keyed_df, [id_column], [key_col]).drop(key_col), "examples"
    )
