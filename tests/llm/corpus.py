"""Synthetic text corpus for the tests. It contains no real text."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po ven dal".split(),
    "bb": "thr ough wh ing sh ea ck by igh ew".split(),
    "cc": "ñe çã ó zü ß éq ür ço ía jö".split(),
    "dd": "да не то ли ски во пре жу ый ще".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key weight start end bucket id n fingerprint component_id root score lang_pred n_words n_hit"
    " item_ids repeated_spans pre_token n_tokens rate domain posteriors group point words label"
    " host cohort n_turns content_a quality _work0 _WORK1 _work2_spans _place _salt"
).split()


def generate_prose(seed: int, n_words: int = 120, language: str = "aa") -> str:
    """Generate seeded random text in a synthetic language, with occasional line breaks."""
    rng = random.Random(f"{language}{seed}")
    syllable_counts = (rng.randint(1, 3) for _ in range(n_words))
    words = (
        "".join(rng.choices(SYLLABLES[language], k=count)) for count in syllable_counts
    )
    return "".join(word + rng.choice([" "] * 9 + [".\n"]) for word in words).strip()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of up to three partitions from ``(id, text[, lang[, source]])`` rows."""
    with_defaults = [
        (*row, "aa", "web")[:4] if len(row) == 2 else (*row, "web")[:4] for row in rows
    ]
    with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in with_defaults
    ]
    return create_local_df(spark, with_lengths, DOCUMENT_SCHEMA).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return ``(id, text)`` rows with nulls, blanks, duplicates, reused ids and a very long text."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r"),
        (904, "Ünï 🎬\u00a0cödé\x00\x1c 𝒳"),
        (905, generate_prose(905)),
        (905, generate_prose(905)),
        (906, generate_prose(906)),
        (906, generate_prose(907)),
        (None, generate_prose(908)),
        (None, generate_prose(909)),
        (None, None),
        (910, generate_prose(910, 120_000)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def find_true_runs(flags: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the half-open ``(start, end)`` range of each maximal run of true values."""
    pairs = enumerate(pairwise([False, *flags, False]))
    boundaries = [index for index, (previous, current) in pairs if previous != current]
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))
