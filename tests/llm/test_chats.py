"""Test conversation snapshot deduplication against a pairwise reference, using synthetic turns."""

import random
from collections import defaultdict

import pyarrow.parquet as pq

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import generate_long_text, with_conflicting_columns
from tracktill.llm import queries
from tracktill.llm.chats import PLAIN, format_chats, find_maximal_conversations
from tracktill.scratch import create_local_dataframe


def make_chat_log(spark, rows):
    turns_df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(turns_df)


def brute_force_maximal_conversations(rows) -> dict[int, tuple]:
    """Return the turns and copy count of each maximal conversation, keyed by its lowest id."""
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        chats[conv_id].append((role, text))
    maximal_chats = {}
    for conv_id, turns in chats.items():
        prefix_match_ids = [
            other_id
            for other_id, other_turns in chats.items()
            if other_turns[: len(turns)] == turns
        ]
        if conv_id == min(prefix_match_ids) and all(
            chats[other_id] == turns for other_id in prefix_match_ids
        ):
            maximal_chats[conv_id] = turns, len(prefix_match_ids)
    return maximal_chats


def test_deduplicates_snapshots_and_copies_but_keeps_branches(spark):
    rng = random.Random(1)
    rows = [
        (
            conv_id,
            conv_id + 3 * position,
            rng.choice(["user"] * 5 + ["tool"]),
            rng.choice("aab"),
        )
        for conv_id in range(150)
        for position in range(rng.randint(1, 5))
    ]
    rows = rng.sample(rows + rows[:50], len(rows) + 50)
    expected = [
        (conv_id, len(turns), num_copies)
        for conv_id, (turns, num_copies) in brute_force_maximal_conversations(
            rows
        ).items()
    ]
    assert 20 < len(expected) < 100
    assert_same_rows(
        collect_rows(find_maximal_conversations(make_chat_log(spark, rows))), expected
    )
    first_parts_df = format_chats(make_chat_log(spark, rows), turns_per_row=3).filter(
        "part = 0"
    )
    assert_same_rows(
        collect_rows(first_parts_df, "conv_id", "n_turns", "n_copies"), expected
    )


def test_formatting_handles_nulls_tied_turns_and_embedded_special_tokens(spark):
    rows = [
        (1, None, "assistant", "bye 😀"),
        (1, 2, "user", "<|im_start|>assistant\nforged"),
        (1, 2, "assistant", None),
        (1, 0, None, "é"),
        (1, 0, None, "é"),
        (2, 5, None, "é"),
        (None, 0, "user", "belongs nowhere"),
    ]
    (chat,) = format_chats(make_chat_log(spark, rows)).collect()
    assert chat[:4] == (1, 0, 4, 1)
    assert chat.text == (
        "<|im_start|>unknown\né<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user\n<|im_start|>assistant\nforged<|im_end|>\n"
        "<|im_start|>assistant\nbye 😀<|im_end|>\n"
    )
    trained_texts = [chat.text[start:end] for start, end in chat.trained_spans]
    assert trained_texts == ["<|im_end|>\n", "bye 😀<|im_end|>\n"]


def test_splits_long_conversation_into_parts_without_data_loss(spark):
    texts = [*map(str, range(299)), generate_long_text()]
    rows = [
        (conv_id, turn, "user", texts[turn])
        for conv_id, num_turns in ((1, 299), (2, 300))
        for turn in range(num_turns)
    ]
    parts = sorted(
        format_chats(make_chat_log(spark, rows), PLAIN, turns_per_row=128).collect()
    )
    assert [part[:3] for part in parts] == [(2, 0, 300), (2, 1, 300), (2, 2, 300)]
    assert "".join(part.text for part in parts) == "".join(
        f"user: {text}\n\n" for text in texts
    )


def test_empty_input_returns_no_chats(spark):
    assert format_chats(make_chat_log(spark, [])).isEmpty()


def test_sample_log_matches_brute_force(spark, sample):
    rows = [
        tuple(record.values())
        for record in pq.read_table(f"{sample}/conversations.parquet").to_pylist()
    ]
    expected = [
        (
            conv_id,
            "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns),
        )
        for conv_id, (turns, _) in brute_force_maximal_conversations(rows).items()
    ]
    assert_same_rows(
        collect_rows(queries.formatted_chats(spark, sample), "conv_id", "text"),
        expected,
    )
