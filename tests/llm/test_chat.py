"""Tests for chat formatting and parsing. All conversations are synthetic."""

from __future__ import annotations

import hashlib
from itertools import groupby, product
from operator import itemgetter
from random import Random
from statistics import mean

import pytest

from lmfeed.llm import chat
from lmfeed.llm.chat import format_conversations, format_turns, parse_conversations
from lmfeed.llm.queries import chat_report, read_table
from tests.helpers import (
    assert_rows,
    data_dir,
    make_df,
    collect_sorted,
    shuffles_with_column,
)
from tests.llm.samples import EDGE_CASE_TEXTS, add_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES_SCHEMA = "conv_id bigint, message_id int, parent_id int, role string, text string, score double"


def formatted(spark, turns):
    return format_turns(add_conflicting_columns(make_df(spark, TURNS_SCHEMA, turns)))


def test_applies_chat_template_and_computes_loss_spans(spark):
    turns = [(1, 7, "assistant", "é</s>"), (1, 2, "user", "hi")]
    row = formatted(spark, turns).first()
    assert row.formatted == (
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\né<\\/s><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["é<\\/s>"]


def test_round_trip_preserves_all_turns(spark):
    fragments = [
        "<",
        "\\",
        "|im_end|>\n",
        "<|im_start|>user\n",
        "[",
        "/INST]",
        "/s>",
        "$1",
    ]
    escape_cases = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(fragments, repeat=length)
    ]
    conversations = {
        1: [
            (("user", "assistant")[n % 2], text) for n, text in enumerate(escape_cases)
        ],
        2: [("assistant", text) for text in [*EDGE_CASE_TEXTS, "long " * 200_000]],
        None: [(None, "no role"), ("a\nb <|im_end|>", "odd role")],
    }
    turns = [
        (c, 3 * n, *turn)
        for c, conv_turns in conversations.items()
        for n, turn in enumerate(conv_turns)
    ]
    conversations[3] = [
        ("assistant", "z"),
        ("user", "a"),
        ("user", "a"),
        ("system", "last"),
    ]
    turns += [(3, n, *turn) for n, turn in zip([0, 0, 0, None], conversations[3])]
    expected = [
        (
            conv_id,
            [{"role": role or "", "text": text or ""} for role, text in conv_turns],
            "".join(text or "" for role, text in conv_turns if role == "assistant"),
        )
        for conv_id, conv_turns in conversations.items()
    ]
    result_df = parse_conversations(formatted(spark, reversed(turns)))
    assert_rows(result_df.select("conv_id", "turns", "loss_text"), expected)


@pytest.mark.parametrize("large_tree_rows", [4, chat.LARGE_TREE_ROWS])
def test_branches_are_ranked_by_mean_score(
    spark, as_if_large, monkeypatch, large_tree_rows
):
    monkeypatch.setattr(chat, "LARGE_TREE_ROWS", large_tree_rows)
    nan = float("nan")
    trees = {
        1: [
            (1, None, 1),
            (2, 1, 9),
            (3, 2, -4),
            (4, 2, 2),
            (5, 1, 5),
            (6, 1, 0),
            (6, 1, 0),
        ],
        2: [
            (1, None, 2),
            (2, 1, 2),
            (3, 1, 2),
            (4, 1, nan),
            (5, 4, None),
        ],  # All branches tie
        3: [(1, 99, None), (2, None, -5)],  # Missing parent and a second root
        4: [
            (1, 2, 9),
            (2, 1, 9),
            (3, 2, 9),
            (4, None, 0),
            (None, 4, 9),
        ],  # Contains a cycle
    }
    rows = [
        (
            conv_id,
            message_id,
            parent_id,
            "user",
            str(message_id),
            None if score is None else float(score),
        )
        for conv_id, messages in trees.items()
        for message_id, parent_id, score in messages
    ]
    result_df = parse_conversations(
        format_conversations(
            add_conflicting_columns(make_df(spark, MESSAGES_SCHEMA, rows)), branches=2
        )
    )
    assert_rows(
        result_df.selectExpr(
            "conv_id", "branch", "array_join(turns.text, '')", "score"
        ),
        [
            *[
                (1, 1, "124", 4.0),
                (1, 2, "15", 3.0),
                (2, 1, "145", 2.0),
                (2, 2, "12", 2.0),
            ],
            *[(3, 1, "2", -5.0), (3, 2, "1", None), (4, 1, "4", 0.0)],
        ],
    )


def test_orphaned_chain_deduplicates_messages_by_highest_score(spark):
    rows = [(1, n, n - 1, "user", str(n), 1.0) for n in range(1, 5)]
    rows += [(1, 3, 1, "user", "worse", 0.0), (1, 4, None, "user", "unscored", None)]
    result_df = parse_conversations(
        format_conversations(make_df(spark, MESSAGES_SCHEMA, rows), branches=3)
    )
    assert_rows(
        result_df.selectExpr("n_turns", "array_join(turns.text, '')"), [(4, "1234")]
    )


def test_parent_becomes_leaf_when_duplicate_reply_is_dropped(spark):
    replies = [(1, None, 0.0), (2, 1, 4.0), (3, 1, 2.0), (3, 2, 1.0)]
    rows = [
        (1, message_id, parent_id, "user", str(message_id), score)
        for message_id, parent_id, score in replies
    ]
    result_df = format_conversations(make_df(spark, MESSAGES_SCHEMA, rows), branches=3)
    assert_rows(
        result_df.select("branch", "leaf_id", "score"), [(1, 2, 2.0), (2, 3, 1.0)]
    )


def test_message_tree_handles_nulls_and_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    rows = [(None, n, n - 1, None, text, None) for n, text in enumerate(texts)]
    result_df = parse_conversations(
        format_conversations(make_df(spark, MESSAGES_SCHEMA, rows * 2))
    )
    turns = [{"role": "", "text": text or ""} for text in texts]
    assert_rows(result_df.select("conv_id", "turns", "loss_text"), [(None, turns, "")])


def test_text_column_is_shuffled_once(spark, as_if_large):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello")]
    assert len(shuffles_with_column(formatted(spark, turns), "text")) == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        parse_conversations(
            format_conversations(make_df(spark, MESSAGES_SCHEMA, []))
        ).count()
        == 0
    )
    assert parse_conversations(formatted(spark, [])).count() == 0


def test_top_branches_match_reference_for_random_trees(spark):
    rng, rows, expected = Random(0), [], []
    for conv_id in range(40):
        parents = [None, *(rng.randint(max(n - 3, 0), n) for n in range(conv_id))]
        scores = [rng.randint(0, 3) for _ in parents]
        rows += [
            (conv_id, n, parents[n], "user", f"m{n}", scores[n])
            for n in range(len(parents))
        ]
        paths = [[leaf] for leaf in range(len(parents)) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-mean(scores[n] for n in path), -len(path), path[-1])
        )
        top_paths = enumerate(paths[:3], 1)
        expected += [
            (conv_id, rank, [f"m{n}" for n in path]) for rank, path in top_paths
        ]
    result_df = parse_conversations(
        format_conversations(make_df(spark, MESSAGES_SCHEMA, rows), branches=3)
    )
    assert_rows(result_df.select("conv_id", "branch", "turns.text"), expected)


def test_report_hashes_match_reference_on_sample_table(spark):
    turns_df = read_table(spark, data_dir("sf0.001"), "conversations")
    expected = []
    for conv_id, group in groupby(collect_sorted(turns_df), itemgetter(0)):
        conv_turns = [row[2:] for row in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        full_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append(
            (conv_id, len(conv_turns), full_hash, len(loss_text), loss_hash)
        )
    assert_rows(chat_report(turns_df).drop("formatted_chars"), expected)
