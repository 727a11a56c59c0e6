"""Tests for conversation deduplication (against brute force) and formatting, on synthetic chats."""

from __future__ import annotations

import random

from reelmart.llm.chat import ChatTemplate, format_chats, deduplicate_conversations
from reelmart.session import create_local_df
from tests.comparing import get_physical_plan
from tests.llm.corpus import to_multiset, with_conflicting_columns


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_removes_duplicate_and_prefix_conversations(spark, as_if_large):
    rng = random.Random(1)
    messages = [
        (role, text) for role in ("user", "assistant") for text in ("yes", "no")
    ]
    chats = {n: tuple(rng.choices(messages, k=rng.randint(1, 4))) for n in range(200)}
    rows = [
        (n, 3 * i + n, *turn)
        for n, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    prefixes = {chat[:size] for chat in chats.values() for size in range(len(chat))}
    chat_ids = {
        chat: [n for n in chats if chats[n] == chat]
        for chat in set(chats.values()) - prefixes
    }
    assert to_multiset(
        deduplicate_conversations(make_turns_df(spark, rows + rows[:50]))
    ) == to_multiset((min(ids), len(chat), len(ids)) for chat, ids in chat_ids.items())


def test_splits_long_conversation_without_losing_turns(spark, as_if_large):
    chat = [(i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(1050)]
    forked = [*chat[:430], (430, "user", "another way")]
    chats = {1: chat[:700], 2: chat, 3: chat[:3], 4: forked, 5: chat[:101]}
    rows = [(n, *turn) for n, turns in chats.items() for turn in turns]
    parts = sorted(
        format_chats(make_turns_df(spark, rows * 2), part_turns=100).collect()
    )
    assert [part[:2] for part in parts] == [(2, n) for n in range(11)] + [
        (4, n) for n in range(5)
    ]
    expected_text = "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in chat
    )
    assert "".join(part.text for part in parts[:11]) == expected_text


def test_trained_spans_match_assistant_replies(spark):
    long_reply = "bla 🎬 " * 200_000
    first = [
        (0, "system", "Be brief."),
        (1, "user", "Héllo 🎬"),
        (2, "assistant", "Hi"),
    ]
    second = [*first, (3, "user", "More"), (4, "assistant", long_reply)]
    rendered = format_chats(
        make_turns_df(spark, [(1, *t) for t in first] + [(2, *t) for t in second])
    )
    assert "Python" not in get_physical_plan(
        rendered
    ) and "InArrow" not in get_physical_plan(rendered)
    [chat] = rendered.collect()
    assert (chat.conv_id, chat.n_turns, chat.has_markers) == (2, 5, False)
    assert chat.text == "".join(
        f"<|im_start|>{r}\n{text}<|im_end|>\n" for _, r, text in second
    )
    replies = [chat.text[start:end] for start, end in chat.trained_spans]
    assert replies == ["Hi<|im_end|>", f"{long_reply}<|im_end|>"]


def test_formats_edge_case_turns_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 2, "user", ""),
        (1, 2, "user", ""),
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (4, 0, "user", "x] [assistant"),
        (None, 0, "user", "lost"),
    ]
    rendered = format_chats(
        with_conflicting_columns(make_turns_df(spark, rows)),
        ChatTemplate("[", "]", " "),
    )
    chats = {chat.conv_id: chat for chat in rendered.collect()}
    assert set(chats) == {1, 2, 4} and chats[4].has_markers
    assert (
        chats[1].text == "[user ] [unknown ] [user last] "
        and chats[1].trained_spans == []
    )
    assert (chats[2].n_turns, chats[2].n_copies) == (2, 2)
