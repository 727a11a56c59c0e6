"""A naive Bayes classifier that estimates the probability of each domain for a text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.arrays import records, tally
from reelmart.llm.columns import encode_utf8
from reelmart.llm.texts import TextShard, map_shards, iter_shards

MAX_DOMAINS = 64

_WORD_HASH_BITS = 16

# Cap on a text's effective word count, since words are far from independent. Without it, the
# posterior of any longer text would collapse onto one domain, even if the text mixes two.
_EVIDENCE_WORDS = 12

# Total pseudocount for smoothing each domain's word frequencies towards the overall distribution.
_SMOOTHING_WORDS = 1000


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model with a log prior and hashed-word log likelihoods for each domain."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, label: str = "domain", text: str = "text"
    ) -> DomainClassifier:
        """Fit the classifier on all rows of a labelled DataFrame, skipping null labels."""
        domains = F.col(label).cast("string").alias("domain")
        train_df = labelled_df.select(domains, encode_utf8(text).alias("text")).dropna()
        doc_counts = dict(
            sorted(train_df.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect())
        )
        if len(doc_counts) > MAX_DOMAINS:
            raise ValueError(f"{label} has more than {MAX_DOMAINS} different values")

        def update_word_counts(count_matrix: np.ndarray, batch: pa.RecordBatch) -> None:
            for counts, domain in zip(count_matrix, doc_counts, strict=True):
                for shard in iter_shards(
                    batch["text"].filter(pc.equal(batch["domain"], domain))
                ):
                    np.add.at(counts, shard.hashed_words(_WORD_HASH_BITS)[1], 1)

        counts = tally(
            train_df, (len(doc_counts), 2**_WORD_HASH_BITS), update_word_counts
        )
        total_counts = counts.sum(axis=0)
        smoothed_counts = counts + _SMOOTHING_WORDS * total_counts / max(
            total_counts.sum(), 1
        )
        word_probs = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True).clip(
            1
        )
        # Words unseen in training contribute nothing to any domain's score.
        log_likelihoods = np.log(np.where(total_counts > 0, word_probs, 1)).astype(
            np.float32
        )
        return cls(
            tuple(doc_counts), np.log(list(doc_counts.values())), log_likelihoods
        )

    def classify(self, text: str = "text") -> Column:
        """Return a struct column of ``posteriors``, in the order of ``domains``, and ``n_tokens``.

        Tokens are words and runs of punctuation. A text with no tokens falls back to the priors.
        """

        def classify_shard(texts: TextShard) -> pa.StructArray:
            words, word_hashes = texts.hashed_words(_WORD_HASH_BITS)
            text_indices = words.owners()
            logits = np.zeros((len(texts), len(self.domains)))
            for column, weights in zip(logits.T, self.log_likelihoods, strict=True):
                column += np.bincount(
                    text_indices, weights.take(word_hashes), len(texts)
                )
            logits *= (_EVIDENCE_WORDS / words.counts().clip(_EVIDENCE_WORDS))[:, None]
            logits += self.log_priors
            posteriors = np.exp(
                logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
            )
            return records(
                posteriors=pa.array(list(posteriors), pa.list_(pa.float64())),
                n_tokens=words.counts(),
            )

        return map_shards(
            classify_shard, text, "posteriors array<double>, n_tokens long"
        )
