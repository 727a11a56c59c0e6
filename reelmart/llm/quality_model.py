"""A quality classifier on random-indexing word vectors (Kanerva et al., 2000; Sahlgren, 2005).

Every word has a fixed, sparse, random *index vector*. Its embedding is the sum of the index vectors
of its context words across the corpus, computed in one unsupervised pass. A text's word vectors are
pooled into one feature vector, which a small MLP maps to a probability. Words are hashed into a
fixed-size table, so the model does not grow with the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import tally
from reelmart.llm.columns import encode_utf8
from reelmart.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from reelmart.llm.network import MLPClassifier
from reelmart.llm.texts import TextShard, map_shards, iter_shards

WORD_HASH_BITS = 15
EMBEDDING_DIM = 64
N_FEATURES = 2 * EMBEDDING_DIM + 2

_CONTEXT_WORDS = 2
_INDEX_SIGNS = (1, -1, 1, -1)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Learn a unit vector per hashed word from all texts; words with no context get zeros."""

    def accumulate_contexts(table: np.ndarray, batch: pa.RecordBatch) -> None:
        flat_table = table.ravel()
        index_positions = np.random.default_rng(0).integers(
            EMBEDDING_DIM, size=(len(_INDEX_SIGNS), len(table)), dtype=np.uint8
        )
        for shard in iter_shards(batch["text"]):
            words, word_ids = shard.hashed_words(WORD_HASH_BITS)
            text_indices = words.owners()
            for distance in range(1, _CONTEXT_WORDS + 1):
                same_text = text_indices[distance:] == text_indices[:-distance]
                left = word_ids[:-distance][same_text]
                right = word_ids[distance:][same_text]
                for row_offsets, context_ids in (
                    (left * EMBEDDING_DIM, right),
                    (right * EMBEDDING_DIM, left),
                ):
                    for positions, sign in zip(
                        index_positions, _INDEX_SIGNS, strict=True
                    ):
                        np.add.at(
                            flat_table, row_offsets + positions.take(context_ids), sign
                        )

    sums = tally(
        docs.select(encode_utf8(text).alias("text")),
        (2**WORD_HASH_BITS, EMBEDDING_DIM),
        accumulate_contexts,
    )
    vectors = _l2_normalize(sums.astype(np.float32))
    has_context = sums.any(axis=1)
    # Subtract the mean, since frequent context words bias all vectors in the same direction.
    vectors[has_context] -= vectors.sum(axis=0) / max(has_context.sum(), 1)
    return _l2_normalize(vectors)


def pool_word_vectors(texts: TextShard, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into one feature vector.

    The features are the mean and standard deviation of the vectors, the similarity of adjacent
    words, and the log word count.
    """
    words, word_ids = texts.hashed_words(WORD_HASH_BITS)
    features = np.zeros((len(texts), N_FEATURES), np.float32)
    for row, (start, end) in zip(
        features, pairwise(words.offsets.tolist()), strict=True
    ):
        # Sum in chunks to avoid holding all of a long text's vectors in memory.
        for offset in range(start, end, 4096):
            chunk_with_next = vectors.take(
                word_ids[offset : min(offset + 4097, end)], axis=0
            )
            chunk = chunk_with_next[:4096]
            row[:EMBEDDING_DIM] += chunk.sum(axis=0)
            row[EMBEDDING_DIM:-2] += np.einsum("ij,ij->j", chunk, chunk)
            row[-2] += np.einsum("ij,ij->", chunk_with_next[:-1], chunk_with_next[1:])
    features /= words.counts().clip(1)[:, None]
    variances = features[:, EMBEDDING_DIM:-2] - features[:, :EMBEDDING_DIM] ** 2
    features[:, EMBEDDING_DIM:-2] = np.sqrt(variances.clip(0))
    features[:, -1] = np.log1p(words.counts())
    return features


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier head. ``network`` is None if there were no labelled texts."""

    vectors: np.ndarray
    network: MLPClassifier | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        text: str = "text",
        id_column: str = "doc_id",
        max_examples: int = MAX_EXAMPLES,
    ) -> QualityModel:
        """Fit word vectors on all of ``docs`` and the classifier on up to ``max_examples`` texts.

        ``labels`` has ids and a ``label`` column of 1 for good and 0 for bad. Nulls are skipped,
        and an id with conflicting labels is treated as bad.
        """
        vectors = word_vectors(docs, text)

        def extract_features(texts: TextShard) -> pa.Array:
            return pa.array(
                [row.tobytes() for row in pool_word_vectors(texts, vectors)],
                pa.binary(),
            )

        texts = docs.select(id_column, text)
        sampled = sample_labelled_examples(
            texts, labels, label, id_column, max_examples
        ).select(
            F.xxhash64(id_column).alias("draw"),
            F.col(label).cast("double").alias("label"),
            map_shards(extract_features, text, "binary").alias("features"),
        )
        examples = sampled.toArrow().sort_by("draw")
        if not len(examples):
            return cls(vectors, None)
        features = np.frombuffer(b"".join(examples["features"].to_pylist()), np.float32)
        network = MLPClassifier.fit(
            features.reshape(-1, N_FEATURES), examples["label"].to_numpy()
        )
        return cls(vectors, network)

    def probability(self, text: str = "text") -> Column:
        """Return the probability that the text is high quality, or 0.5 without a classifier."""
        vectors, network = self.vectors, self.network
        if network is None:
            return F.lit(0.5)
        return map_shards(
            lambda texts: pa.array(
                network.probabilities(pool_word_vectors(texts, vectors))
            ),
            text,
            "double",
        )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the calibrated probability that a row's full text is high quality.

    The score depends only on the text, so identical texts get the same score. Null and empty texts
    are scored as texts with no words.
    """
    return docs.withColumn("score", model.probability(text))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)
