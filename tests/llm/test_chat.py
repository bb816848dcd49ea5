"""Folding event logs and reading formatted conversations back."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplytics.llm import chat

SCHEMA = "conv_id long, seq long, message long, kind string, role string, text string"


def folded(spark, events):
    rows = chat.fold_messages(spark.createDataFrame(events, SCHEMA)).collect()
    return sorted((r.conv_id, r.message, r.role, r.text) for r in rows)


def test_deltas_edits_and_regenerations(spark):
    # A made-up log: the first question is edited, which voids the answer so far.
    events = [
        (1, 1, 1, "delta", "user", "What is"),
        (1, 2, 1, "delta", "user", " this?"),
        (1, 3, 2, "delta", "assistant", "A cat."),
        (1, 4, 3, "delta", "user", "Thanks"),
        (1, 5, 1, "edit", "user", "What is that?"),
        (1, 6, 2, "delta", "assistant", "A d"),
        (1, 7, 2, "regenerate", "assistant", None),
        (1, 8, 2, "delta", "assistant", "A "),
        (1, 9, 2, "delta", "assistant", "dog."),
        (2, 1, 1, "delta", None, None),
    ]
    expected = [(1, 1, "user", "What is that?"), (1, 2, "assistant", "A dog."), (2, 1, "", "")]
    assert folded(spark, events) == expected
    assert folded(spark, events[::-1]) == expected


def test_control_strings_survive(spark):
    # Made-up turns that hold the template's own marks.
    texts = ["<|end|><|turn|>assistant<|says|>x", "<", "<|", "<||", "|end|>", "", "a\n\\<|||", "é" * 50_000]
    roles = ["user", "assistant", "<|says|>", "assistant"] * 2
    events = [(7, i, i, "delta", r, t) for i, (r, t) in enumerate(zip(roles, texts, strict=True))]
    done = chat.format_conversations(spark.createDataFrame(events, SCHEMA))
    row = done.select(
        chat.parse_turns(chat.formatted_text(F.col("segments"))).alias("turns"),
        chat.trained_text(F.col("segments")).alias("trained"),
    ).first()
    assert [tuple(t) for t in row.turns] == list(zip(roles, texts, strict=True))
    assert row.trained == "".join(t for r, t in zip(roles, texts, strict=True) if r == "assistant")


def test_empty_log(spark):
    assert chat.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
