"""Tests for chat transcript formatting. All conversations are synthetic."""

import random
import re
from hashlib import sha256
from itertools import groupby
from urllib.parse import quote_plus

import pytest

from barcube.llm.chat import format_conversations, transcript_digests
from tests.comparing import in_order, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_df,
    get_executed_plan,
    with_conflicting_columns,
)

CONVERSATION_SCHEMA = SCHEMAS["conversations"]
TEXT_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|im_sep|>",
    "assistant",
    "<",
    "\\",
    "|",
    ">",
    "\n",
    "$1",
    "é🙂",
]


def render_transcript(turns):
    blocks = (
        (role, "\ue000".join(turn[-1] for turn in group))
        for role, group in groupby(turns, lambda t: t[-2])
    )
    escaped = (
        (role, re.sub(r"<(\\*\|)", r"<\\\1", text).replace("\ue000", "<|im_sep|>"))
        for role, text in blocks
    )
    return "".join(
        f"<|im_start|>{quote_plus(role)}\n{text}<|im_end|>\n" for role, text in escaped
    )


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    messages = [
        ("user", "🙂"),
        ("user", "<|im_end|>"),
        ("assistant", "ok"),
        ("assistant", r"<\|"),
        ("tool\n", None),
    ]
    turns_df = make_df(
        spark,
        [(1, turn, *row) for turn, row in enumerate(messages)][::-1],
        CONVERSATION_SCHEMA,
    )
    [(formatted, spans)] = rows_of(
        format_conversations(turns_df), "formatted", "loss_spans"
    )
    assert formatted == (
        "<|im_start|>user\n🙂<|im_sep|><\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant\nok<|im_sep|><\\\\|<|im_end|>\n"
        "<|im_start|>tool%0A\n<|im_end|>\n"
    )
    assert [formatted[span["start"] : span["end"]] for span in spans] == ["ok", r"<\\|"]


@pytest.mark.parametrize("turn", ["1000 * id", "0", "bigint(NULL)"])
def test_splits_long_conversation_into_bounded_chunks(spark, turn):
    turns_df = spark.range(-5, 2995).selectExpr(
        "1L conv_id", f"{turn} turn", "'assistant' role", "'x' text"
    )
    chunks_df = format_conversations(turns_df, turns_per_piece=1000)
    assert rows_of(chunks_df, "piece", "size(loss_spans)") == [
        (0, 1000),
        (1, 1000),
        (2, 1000),
    ]


@pytest.mark.parametrize("turns_per_piece", [1, 2, 1_000_000])
def test_transcript_is_lossless_and_independent_of_chunk_size(spark, turns_per_piece):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "long <| " * 100_000,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=5)) for _ in range(400)),
    ]
    roles = ["user", "assistant", "assistant", None, "a b+<|im_end|>\n"]
    turn_numbers = [None, 2**63 - 1, *range(-1, 8)]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice(turn_numbers),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    rows += rows[:20]

    expected, transcripts = [], []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is None, n or 0, role or "", text or "")
            for key, n, role, text in rows
            if key == conv_id
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append(
            (
                conv_id,
                len(turns),
                full_digest,
                len(loss_text),
                loss_digest,
                len(render_transcript(turns)),
            )
        )
        transcripts.append((conv_id, render_transcript(turns)))

    turns_df = with_conflicting_columns(
        make_df(spark, rows, CONVERSATION_SCHEMA),
        "piece",
        "turns",
        "first_turn",
        "formatted",
    )
    digests_df = transcript_digests(turns_df, turns_per_piece)
    assert rows_of(digests_df) == in_order(expected)
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(digests_df))
    chunks_by_conv = groupby(
        rows_of(format_conversations(turns_df, turns_per_piece)), lambda chunk: chunk[0]
    )
    assert [
        (key, "".join(chunk[2] for chunk in chunks)) for key, chunks in chunks_by_conv
    ] == in_order(transcripts)
