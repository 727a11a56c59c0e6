"""Test token counts and pre-tokenization against the ``tokenizers`` library."""

from __future__ import annotations

import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmart.llm.texts import TextShard
from reelmart.llm.tokens import PreTokenizer, count_tokens, resolve_tokenizer_path
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

FRAGMENTS = [
    *"   \n\ta1.<'\x00\x1c\x85\xa0\u2003\u3000é«да🎬\U000e0080",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def cutter(path) -> PreTokenizer:
    return PreTokenizer(path.read_text("utf-8"))


def pre_tokenize_with_library(tokenizer: Tokenizer, text: str) -> list[str]:
    return [
        text[start:end]
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]


@pytest.mark.parametrize("common_bytes", [2**24, 2000, 0])
def test_token_counts_match_library_for_any_broadcast_size(
    spark, path, library, common_bytes
):
    rows = [
        (n, generate_prose(n, language=lang))
        for n, lang in enumerate(["aa", "bb", "cc", "dd"] * 3)
    ]
    rows += [
        (50, "it's <|endoftext|>  we'll<|endoftext|><|endoftext|> <|endof"),
        *edge_case_rows(),
    ]
    result_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        path,
        common_bytes=common_bytes,
    )
    assert to_multiset(result_df) == to_multiset(
        (
            n,
            len((text or "").encode()),
            len(library.encode(text or "", add_special_tokens=False)),
        )
        for n, text in rows
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text(
        st.sampled_from("as't re1²!  \n\t\x1c\x85\xa0\u180e\u2028")
        | st.characters(codec="utf-8")
    )
)
def test_pre_tokenization_matches_library(library, cutter, text):
    assert cutter.cut(text) == pre_tokenize_with_library(library, text)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_word_deduplication_preserves_pre_tokens(cutter, texts):
    pre_tokens, token_ids, doc_indices = cutter.number(
        TextShard.of(text.encode() for text in texts)
    )
    actual = list(
        zip(doc_indices.tolist(), pre_tokens.take(token_ids).to_pylist(), strict=True)
    )
    assert actual == [
        (n, token) for n, text in enumerate(texts) for token in cutter.cut(text)
    ]


def test_character_classes_match_library_in_first_two_unicode_planes(library, cutter):
    for code_point in (*range(0xD800), *range(0xE000, 0x20000)):
        text = "a{0}1{0}!{0}".format(chr(code_point))
        assert cutter.cut(text) == pre_tokenize_with_library(library, text), hex(
            code_point
        )


def test_rejects_non_byte_level_tokenizer():
    config = {
        "normalizer": None,
        "pre_tokenizer": {"type": "Whitespace"},
        "added_tokens": [],
    }
    with pytest.raises(ValueError, match="byte-level"):
        PreTokenizer(json.dumps(config))
