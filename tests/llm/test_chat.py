"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sharesift.llm.chat import (
    INSTRUCT_TEMPLATE,
    START,
    ChatTemplate,
    Role,
    build_chat_segments,
    parse_turns,
    render_segments,
)
from sharesift.llm.queries import chat_digests
from tests.compare import assert_rows_equal
from tests.llm.texts import prose, table


def turns(spark, rows):
    return table(spark, "conv_id bigint, turn bigint, role string, text string", rows)


def summarize_conversation(conversation):
    transcript = "".join(f"{role}\n{text}\n" for role, text in conversation)
    loss_text = "".join(text for role, text in conversation if role == "assistant")
    hashes = (sha256(text.encode()).hexdigest() for text in (transcript, loss_text))
    return len(conversation), next(hashes), len(loss_text), next(hashes)


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = turns(
        spark,
        [
            (1, 0, "system", "be brief"),
            (1, 1, "user", "</s>?"),
            (1, 2, "assistant", "é & b"),
        ],
    )
    (formatted,) = render_segments(build_chat_segments(turns_df)).collect()
    assert (
        formatted.text
        == "<s>[SYS]be brief[/SYS][INST]&#60;/s>?[/INST][ANSWER]é &#38; b</s>"
    )
    assert [
        formatted.text[start:][:length] for start, length in formatted.loss_spans
    ] == ["é &#38; b"]
    loss_segments = build_chat_segments(
        turns_df, replace(INSTRUCT_TEMPLATE, learns_closing=True)
    ).where("loss")
    assert_rows_equal(
        loss_segments.select("segment", "text"), [(1, "é &#38; b"), (2, "</s>")]
    )


@pytest.mark.parametrize("turns_per_part", [1, 2, 1024])
def test_reports_role_validation_errors_for_any_part_size(spark, turns_per_part):
    role_sequences = [
        "system user assistant tool assistant",
        "user user assistant",
        "assistant",
        "user",
        "x tool",
    ]
    rows = [
        (n, turn, role, "")
        for n, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles.split())
    ]
    segments = build_chat_segments(turns(spark, rows), turns_per_part=turns_per_part)
    assert_rows_equal(
        segments.where("segment = 0 AND fault IS NOT NULL").select(
            "conv_id", "position", "fault"
        ),
        [
            (1, 1, "out_of_order"),
            (2, 0, "out_of_order"),
            (3, 0, "unfinished"),
            (4, 0, "unknown_role"),
            (4, 1, "out_of_order"),
        ],
    )


def test_escaping_prevents_marker_injection_in_text_and_role(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCT_TEMPLATE.markers,
        "&#38;",
        "&#91;",
        "#60;",
        "INST]",
        "/s>",
        "$1",
        *"&[<\n\\😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    messages = [
        (
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(800)
    ]
    conversations = [
        messages[start : start + 4] for start in range(0, len(messages), 4)
    ]
    rows = [
        (n, turn, *message)
        for n, conv in enumerate(conversations)
        for turn, message in enumerate(conv)
    ]
    parsed = render_segments(build_chat_segments(turns(spark, rows))).select(
        "conv_id", parse_turns(F.col("text"))
    )
    assert [
        list(map(tuple, conv)) for _, conv in sorted(parsed.collect())
    ] == conversations


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_digests_handle_malformed_and_long_conversations(spark, turns_per_part):
    long_conv = [
        ("assistant" if turn % 2 else "user", prose(turn, 3)) for turn in range(2500)
    ]
    long_text = prose(0, 200_000)
    rows = [
        *((1, turn - 7, *message) for turn, message in enumerate(long_conv)),
        *[
            (2, None, "user", "last"),
            (2, 0, "user", "b"),
            (2, 0, "user", "a"),
            (2, 0, "user", "a"),
        ],
        *[
            (2, 5, None, "who"),
            (2, 6, "assistant", None),
            (None, 0, "assistant", long_text),
        ],
    ]
    malformed_conv = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", "who"),
        ("assistant", ""),
        ("user", "last"),
    ]
    assert_rows_equal(
        chat_digests(turns(spark, rows), turns_per_part).drop(
            "formatted_chars", "n_faults"
        ),
        [
            (1, *summarize_conversation(long_conv)),
            (2, *summarize_conversation(malformed_conv)),
            (None, *summarize_conversation([("assistant", long_text)])),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(turns(spark, [])).collect() == []


def test_query_plan_has_no_python_udfs(spark, capsys):
    chat_digests(turns(spark, [(1, 0, "user", "hi")])).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize(
    "markers", [("User:", "<e>"), ("<u>", "<u>>"), ("<<", "|"), ("<a&b>", "<e>")]
)
def test_rejects_markers_that_cannot_be_escaped_safely(markers):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", {"user": Role(*markers, follows=(START,))})
