"""Repair of damaged conversations with the fewest edits.

A sound conversation may open with a system message, and then has pairs of a
user and an assistant message. Rows can be kept, given another role or deleted,
and empty messages inserted. Where a conversation stands in that pattern is one
of four states, so edits are a path through four states.

Hirschberg's divide and conquer finds the cheapest path: costs from the start
and costs to the end meet in the middle, and the best crossing there splits the
conversation in two. Memory stays linear. Long conversations are cut into
segments; the segments' costs between any two states are crossed in the same way
first, and then every segment is solved on its own, by any task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from shoplytics.llm.arrays import slices
from shoplytics.llm.text import ASCII_SPACE
from shoplytics.sources.sinks import checkpoint_table, publish_table, work_dir

# States: nothing yet, after a system message, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
NEXT_ANSWER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# A row as one letter: its role's initial if it may stay, in upper case if it is
# truncated, "o" and "O" for other roles, and "x" if it must go. END closes.
MUST_GO, END = "x", "."
SEGMENT_BITS = 12
TIE_LETTERS = 200

# A step leads from a state to others: {after: (cost, edits)}.
Step = dict[int, dict[int, tuple]]


def _step(row: str) -> Step:
    """All ways to pass one row, with messages inserted before it."""
    steps: Step = {}
    for state in STATES:
        ways: dict[int, tuple[int, str]] = {}

        def offer(after: int, cost: int, edits: str, ways=ways) -> None:
            ways[after] = min(ways.get(after, (cost, edits)), (cost, edits))

        at, cost, edits = state, 0, ""
        for _ in STATES:  # more insertions would come back to a state
            if row == END:
                if at in (START, ASSISTANT):
                    offer(START, cost, edits)
            else:
                offer(at, cost + DELETE_COST, edits + DELETE)
                if row != MUST_GO:
                    stay = cost + (TRUNCATED_COST if row.isupper() else 0)
                    own = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(row.lower())
                    if own == NEXT_ANSWER[at] or own == SYSTEM and at == START:
                        offer(own, stay, edits + KEEP)
                    offer(NEXT_ANSWER[at], stay + REROLE_COST, edits + REROLE)
            at, cost, edits = NEXT_ANSWER[at], cost + INSERT_COST, edits + INSERT
        steps[state] = ways
    return steps


STEPS = {row: _step(row) for row in "suaoSUAO" + MUST_GO + END}


def forward(steps: Sequence[Step], start: int) -> dict[int, tuple[int, int]]:
    """Least cost of reaching each state, and the place of its edits in ASCII order.

    The edits that lead to two states differ before either of them ends, so
    comparing them needs only the places before a step and the step's own edits.
    """
    reached = {start: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for state, (cost, place) in reached.items():
            for after, (more, edits) in step[state].items():
                found = (cost + more, place, edits)
                if after not in best or found < best[after]:
                    best[after] = found
        order = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], place) for place, state in enumerate(order)}
    return reached


def backward(steps: Sequence[Step], end: int) -> dict[int, int]:
    """Least cost from each state to ``end``."""
    left = {end: 0}
    for step in reversed(steps):
        costs = {
            state: min((more + left[after] for after, (more, _) in step[state].items() if after in left), default=None)
            for state in step
        }
        left = {state: cost for state, cost in costs.items() if cost is not None}
    return left


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way, of equal ones that with the ASCII-least edits."""
    states = [end] * len(steps)
    open_parts = [(0, len(steps), start, end)]
    while open_parts:
        first, last, start, end = open_parts.pop()
        if last - first < 2:
            continue
        middle = (first + last) // 2
        left = backward(steps[middle:last], end)
        reached = forward(steps[first:middle], start)
        _, _, state = min((cost + left[s], place, s) for s, (cost, place) in reached.items() if s in left)
        states[middle - 1] = state
        open_parts += [(first, middle, start, state), (middle, last, state, end)]
    return states


@lru_cache(100_000)
def segment_costs(rows: str) -> dict[int, dict[int, tuple[int, int]]]:
    """A whole segment as one step."""
    return {state: forward([STEPS[row] for row in rows], state) for state in STATES}


@lru_cache(100_000)
def segment_edits(rows: str, start: int, end: int) -> list[str]:
    """Edits at each row of a segment: a letter for the row, after one for each insertion before it."""
    steps = [STEPS[row] for row in rows]
    after = crossings(steps, start, end)
    return [step[a][b][1] for step, a, b in zip(steps, [start, *after], after, strict=False)]


def ordered_rows(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each row's ``place`` in the order of all of them.

    Conversations are ordered by turn, null first, then by role and text. A long
    one may lie in several partitions.
    """
    ties = F.substring("text", 1, TIE_LETTERS), F.xxhash64("text")
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), *ties]
    rows = (
        messages.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
    )
    return publish_table(rows, work_dir(messages.sparkSession, "conversations"))


def find_faults(rows: DataFrame) -> DataFrame:
    """``conv_id, place, initial, fault``: the first fault of each row, or null.

    Rows are ``blank`` (only ASCII white space), ``duplicate`` (role and text seen
    earlier in the conversation) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end).
    """
    said = F.btrim("text", F.lit(ASCII_SPACE))
    content = F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)
    short = rows.select(
        "conv_id",
        "place",
        F.substring("role", 1, 1).alias("initial"),
        (said == "").alias("blank"),
        (~F.right(said, F.lit(1)).isin(*".!?")).alias("truncated"),
        content.alias("content"),
    )
    first = short.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = (
        F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated")
    )
    return short.join(first, "place", "left").select("conv_id", "place", "initial", fault.alias("fault"))


def _as_letter(initial: Column, fault: Column) -> Column:
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(fault.isin("blank", "duplicate"), MUST_GO).when(fault == "truncated", F.upper(known)).otherwise(known)


SEGMENT_COSTS = ArrayType(StructType([StructField(c, LongType()) for c in ("start", "end", "cost", "place")]))
SEGMENT_ENDS = ArrayType(StructType([StructField(c, LongType()) for c in ("segment", "start", "end", "closed")]))
ROW_EDITS = ArrayType(ArrayType(StructType([StructField(c, StringType()) for c in ("edit", "role")])))


@F.arrow_udf(SEGMENT_COSTS)
def costs_between_states(rows: pa.Array) -> pa.Array:
    """Costs of each segment between any two states, and the places of their edits in ASCII order."""
    costs = [
        [{"start": a, "end": b, "cost": cost, "place": place} for a, ends in segment_costs(own).items() for b, (cost, place) in ends.items()]
        for own in rows.to_pylist()
    ]
    return pa.array(costs, to_arrow_type(SEGMENT_COSTS))


@F.arrow_udf(SEGMENT_ENDS)
def cross_segments(conversations: pa.Array) -> pa.Array:
    """The states in which each segment of a conversation starts and ends."""
    found = []
    for segments in conversations.to_pylist():
        steps: list[Step] = []
        for segment in segments:
            steps.append({state: {} for state in STATES})
            for way in segment["costs"]:
                steps[-1][way["start"]][way["end"]] = (way["cost"], way["place"])
        after = crossings([*steps, STEPS[END]], START, START)
        ends = zip(segments, [START, *after], after, strict=False)
        found.append([{"segment": s["segment"], "start": a, "end": b, "closed": int(s is segments[-1])} for s, a, b in ends])
    return pa.array(found, to_arrow_type(SEGMENT_ENDS))


@F.arrow_udf(ROW_EDITS)
def edit_rows(rows: pa.Array, starts: pa.Array, ends: pa.Array, closed: pa.Array) -> pa.Array:
    """Edits at each row of a segment, with the new role of inserted and changed messages."""
    found = []
    for own, start, end, last in zip(*(x.to_pylist() for x in (rows, starts, ends, closed)), strict=True):
        edits, state, roles = segment_edits(own, start, end), start, []
        closing = STEPS[END][end][START][1] if last else ""
        for i, (row, at_row) in enumerate(zip(own, edits, strict=True)):
            roles.append([])
            for edit in at_row + (closing if i == len(own) - 1 else ""):
                if edit != DELETE:
                    state = SYSTEM if edit == KEEP and row in "sS" else NEXT_ANSWER[state]
                roles[-1].append({"edit": edit, "role": ROLES[state] if edit in (INSERT, REROLE) else None})
        found.append(roles)
    return pa.array(found, to_arrow_type(ROW_EDITS))


def repair(messages: DataFrame) -> DataFrame:
    """Every message of ``messages`` and every inserted one, with what became of it.

    ``messages`` holds ``conv_id, turn, role, text``; other columns are left out,
    and null roles and texts count as one space. Returns ``conv_id, place, step``
    (the order), ``turn`` and ``old_role`` (null for inserted messages), ``fault``,
    ``edit`` (K kept, R given another role, D deleted, I inserted), ``role`` and
    ``text``. The repaired conversation is all that is not deleted. Of equally
    cheap repairs it is the one whose edits come first in ASCII order.
    """
    rows = ordered_rows(messages)
    own = F.struct("place", "fault", _as_letter(F.col("initial"), F.col("fault")).alias("letter"))
    segments = checkpoint_table(
        find_faults(rows)
        .groupBy("conv_id", F.shiftright("place", SEGMENT_BITS))
        .agg(F.array_sort(F.collect_list(own)).alias("own"))
        .select("conv_id", F.col("own")[0]["place"].alias("segment"), "own", F.array_join("own.letter", "").alias("rows")),
        "conversation segments",
    )
    ends = (
        segments.select("conv_id", "segment", costs_between_states("rows").alias("costs"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("segment", "costs"))).alias("segments"))
        .select(F.inline(cross_segments("segments")))
    )
    edits = (
        segments.join(ends, "segment")
        .select(F.explode(F.arrays_zip("own", edit_rows("rows", "start", "end", "closed").alias("edits"))).alias("row"))
        .select("row.own.place", "row.own.fault", "row.edits")
    )
    done = rows.join(edits, "place").select("*", F.posexplode("edits").alias("step", "done"))
    inserted = F.col("done.edit") == INSERT

    def of_row(column: str) -> Column:
        return F.when(~inserted, F.col(column))

    return done.select(
        "conv_id",
        "place",
        "step",
        of_row("turn").alias("turn"),
        of_row("role").alias("old_role"),
        of_row("fault").alias("fault"),
        F.col("done.edit").alias("edit"),
        F.coalesce("done.role", "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


EDIT_COSTS = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}
EMPTY_SHA256 = hashlib.sha256().hexdigest()
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Summary:
    """What is said of one conversation, gathered row by row."""

    def __init__(self, conv_id: object):
        self.conv_id, self.counts = conv_id, dict.fromkeys(COUNTS, 0)
        self.edits: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True
        self.turn = self.initial = None

    def add(self, turn: int | None, old_role: str | None, fault: str | None, edit: str, role: str, text: str) -> None:
        self.edits.append(edit)
        self.counts["cost"] += EDIT_COSTS[edit]
        if edit != INSERT:
            if turn is not None:
                self.counts["gaps"] += max(turn - self.turn - 1, 0) if self.turn is not None else 0
                self.turn = turn
            if fault:
                self.counts[fault] += 1
                self.counts["cost"] += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
            if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.initial = old_role[:1]
        if edit != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> dict:
        return {"conv_id": self.conv_id, **self.counts, "audit": "".join(self.edits), "repaired_sha256": self.digest.hexdigest()}


def summarize(repaired: DataFrame) -> DataFrame:
    """Faults, cost, edits and a digest of every repaired conversation.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do
    not follow each other. The digest is over ``role:text`` of the repaired
    messages, joined by line feeds. A digest runs through a conversation from its
    first message to its last, so one task reads each conversation, row by row.
    """
    conv_id = repaired.schema["conv_id"].dataType
    columns = ["turn", "old_role", "fault", "edit", "role", "text"]
    counts = [StructField(c, LongType()) for c in COUNTS]
    texts = [StructField(c, StringType()) for c in ("audit", "repaired_sha256")]
    schema = StructType([StructField("conv_id", conv_id), *counts, *texts])

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, current, done = to_arrow_schema(schema), None, []
        for batch in slices(batches, 6):
            for name, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or name != current.conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = Summary(name)
                current.add(*row)
            yield pa.RecordBatch.from_pylist(done, schema=kinds)
            done = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.row()], schema=kinds)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", *columns).mapInArrow(conversations, schema)
