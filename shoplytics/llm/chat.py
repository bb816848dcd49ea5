"""Formatting conversations for training from their event logs.

A log holds one row per event: a piece of a message as it was streamed
(``delta``), a replacement of a message by its author (``edit``), or the start
of a new attempt at a message (``regenerate``). An edit or a new attempt voids
what the message held, and all later messages up to then. Folding the events in
order gives the messages that were left, which are then rendered with marks
around each turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double the bar of every ``<|``, so that no text holds a mark."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def fold_messages(events: DataFrame) -> DataFrame:
    """The final messages: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq``, ``message`` (number of the message in
    its conversation), ``kind``, ``role`` and ``text``. Null texts and roles are
    empty, and a message has the role of its first event. Events of equal
    ``seq`` are taken in text order. Messages voided by an earlier one have no
    row.
    """
    starts_over = F.col("kind").isin("edit", "regenerate")
    messages = events.groupBy("conv_id", "message").agg(
        F.array_sort(
            F.collect_list(
                F.struct("seq", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
            )
        ).alias("events"),
        F.max(F.when(starts_over, F.col("seq"))).alias("restart"),
    )
    upto = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, 0)
    valid = messages.withColumn("restart", F.max("restart").over(upto)).select(
        "conv_id",
        "message",
        F.get("events", F.lit(0))["role"].alias("role"),
        F.filter("events", lambda e: F.col("restart").isNull() | (e["seq"] >= F.col("restart"))).alias("events"),
    )
    return valid.where(F.size("events") > 0).select(
        "conv_id", "message", "role", F.array_join(F.transform("events", lambda e: e["text"]), "").alias("text")
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """Render every conversation for training.

    Returns ``conv_id`` and ``segments``: texts that make up the formatted
    conversation, each with ``trained``, whether the loss counts it. Only the
    words of the assistant are trained.
    """
    opening = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    segments = F.array(
        F.struct(opening.alias("text"), F.lit(False).alias("trained")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == TRAINED_ROLE).alias("trained")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("trained")),
    )
    turns = fold_messages(events).select("conv_id", F.struct("message", segments.alias("segments")).alias("turn"))
    ordered = F.array_sort(F.collect_list("turn"))
    return turns.groupBy("conv_id").agg(
        F.flatten(F.transform(ordered, lambda t: t["segments"])).alias("segments")
    )


def formatted_text(segments: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as its author wrote it."""
    return F.array_join(
        F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), ""
    )


def parse_turns(formatted: Column) -> Column:
    """Read roles and texts back from a formatted conversation."""
    pieces = F.split(formatted, r"<\|turn\|>")
    turns = F.slice(pieces, F.lit(2), F.size(pieces))
    parts = F.transform(turns, lambda t: F.split(t, r"<\|says\|>"))
    return F.transform(
        parts,
        lambda p: F.struct(
            unescape(p[0]).alias("role"), unescape(F.substring_index(p[1], END, 1)).alias("text")
        ),
    )
