"""Topic modelling on synopses, providing a genre-like dimension for the marts.

Synopses are too short for topic models based on per-document word counts, so topics are learned
from word co-occurrence instead (Yan et al., "Learning Topics in Short Texts by Non-negative Matrix
Factorization on Term Correlation Matrix", 2013). The vocabulary, the sparse association matrix and
its factors are all DataFrames, so none has to be truncated or collected to the driver.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.values import words
from reelmart.operators.rows import spread, top_k_per_key
from reelmart.operators.skew import lookup_join
from reelmart.session import checkpoint_with_metric, cut_lineage

_COOCCURRENCE_WINDOW = 8
_TOP_WORDS_PER_TOPIC = 6
_PAIRS_PER_BLOCK = 2_000_000

# A word or word pair that occurs only once carries no topic information.
_MIN_DOC_FREQUENCY = 2


def tag_topics(
    titles: DataFrame, n_topics: int = 12, max_share: float = 0.08, seed: int = 1
) -> DataFrame:
    """Tag each title with its dominant topic and that topic's top words.

    Words in more than ``max_share`` of the synopses are dropped as uninformative, so no stop word
    list is needed for any language. ``weight`` is the topic's proportion of the synopsis. Titles
    with no informative words get nulls.
    """
    keys = ("content_type", "content_id")
    renamed_df = spread(titles, "id").withColumnRenamed("id", "content_id")
    tokenized_df, n_synopses = checkpoint_with_metric(
        renamed_df.select(*keys, words(F.col("overview")).alias("tokens")),
        F.count_if(F.size("tokens") > 0),
    )
    words_df = tokenized_df.select(*keys, F.explode_outer("tokens").alias("word"))
    frequencies_df = (
        words_df.dropna(subset="word").groupBy("word").agg(F.count("*").alias("n"))
    )
    vocab_df = cut_lineage(
        frequencies_df.filter(
            F.col("n").between(_MIN_DOC_FREQUENCY, n_synopses * max_share)
        )
    )
    weights_df = _factorise(
        _compute_word_associations(tokenized_df, vocab_df), vocab_df, n_topics, seed
    )

    scores = F.array(*(F.sum(F.col("weights")[topic]) for topic in range(n_topics)))
    scored_df = (
        lookup_join(words_df, weights_df, ["word"], "left")
        .groupBy(*keys)
        .agg(scores.alias("scores"))
    )
    max_score = F.nullif(F.array_max("scores"), F.lit(0.0))
    topic = F.array_position("scores", max_score).cast("int")
    return scored_df.select(
        *keys,
        topic.alias("topic"),
        F.get(F.lit(_build_topic_labels(weights_df, n_topics)), topic - 1).alias(
            "topic_words"
        ),
        (max_score / F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + x)).alias(
            "weight"
        ),
    )


def _compute_word_associations(
    tokenized_df: DataFrame, vocab_df: DataFrame
) -> DataFrame:
    """Compute co-occurrence counts of vocabulary word pairs, normalized by word frequency."""
    hashed_df = tokenized_df.select(
        F.transform("tokens", lambda word: F.hash(word)).alias("numbers")
    )
    context_tokens = F.slice("numbers", F.col("place") + 2, _COOCCURRENCE_WINDOW)
    pairs_df = (
        hashed_df.select("numbers", F.posexplode("numbers").alias("place", "first"))
        .select("first", F.explode(context_tokens).alias("next"))
        .groupBy(
            F.least("first", "next").alias("one"),
            F.greatest("first", "next").alias("other"),
        )
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") >= _MIN_DOC_FREQUENCY)
    )
    hash_counts_df = vocab_df.groupBy(F.hash("word")).agg(F.sum("n"))
    for side in ("one", "other"):
        pairs_df = lookup_join(pairs_df, hash_counts_df.toDF(side, f"n_{side}"), [side])
    strength = F.col("together") / F.sqrt("n_one") / F.sqrt("n_other")
    return pairs_df.select("one", "other", strength.alias("strength"))


def _factorise(
    pairs_df: DataFrame, vocab_df: DataFrame, n_topics: int, seed: int
) -> DataFrame:
    """Factorise the associations with ALS into non-negative topic ``weights`` per ``word``."""
    pairs_df, n_pairs = checkpoint_with_metric(pairs_df, F.count("*"))
    if not n_pairs:
        return vocab_df.select("word", F.lit([0.0] * n_topics).alias("weights"))
    als = ALS(
        rank=n_topics,
        userCol="one",
        itemCol="other",
        ratingCol="strength",
        implicitPrefs=True,
        alpha=40,
        nonnegative=True,
        maxIter=6,
        seed=seed,
    ).setNumBlocks(1 + n_pairs // _PAIRS_PER_BLOCK)
    factors_df = als.fit(
        pairs_df.union(pairs_df.select("other", "one", "strength"))
    ).itemFactors
    weights = F.col("features").cast("array<double>").alias("weights")
    word_factors_df = vocab_df.join(factors_df, F.hash("word") == factors_df.id)
    return cut_lineage(word_factors_df.select("word", weights))


def _build_topic_labels(weights_df: DataFrame, n_topics: int) -> list[str]:
    exploded_df = weights_df.select(
        "word", F.posexplode("weights").alias("topic", "weight")
    )
    order = [F.desc("weight"), "word"]
    top_words_df = top_k_per_key(
        exploded_df, ["topic"], order, _TOP_WORDS_PER_TOPIC, "place"
    )
    rows = sorted(
        top_words_df.filter(F.col("weight") > 0)
        .select("topic", "place", "word")
        .collect()
    )
    return [
        ", ".join(row.word for row in rows if row.topic == topic)
        for topic in range(n_topics)
    ]
