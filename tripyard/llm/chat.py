"""Chat formatting with minimum-cost repair of roles.

A legal conversation is an optional system turn, then user and assistant in
alternation.  Where the recorded roles break this, dynamic programming over the
legal order finds the cheapest repair: turns are merged with the one before,
relabelled, or preceded by an empty turn.  The repaired turns are then rendered.

The cheapest way through a stretch of turns is a small matrix over the states at
its two ends, and matrices of neighbouring stretches combine.  So a conversation
may be spread over many tasks: each sums up its stretch, the driver chooses the
states in between (one matrix per task), and each task repairs its own turns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ordered import ordered_ranges

START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = ["", "system", "user", "assistant"]
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant"}
LEGAL = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
# Costs of a repair.  A role that is null or unknown is cheaper to relabel.
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 2, 3, 4, 1
NEVER = 1 << 40

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


class Step(NamedTuple):
    """What a move from one state to another costs, and how it is made."""

    cost: int
    merged: bool = False
    inserted: int = START  # an empty turn of this role comes first


def _step(before: int, after: int) -> Step:
    if (before, after) in LEGAL:
        return Step(0)
    if before == after != START:
        return Step(MERGE, merged=True)
    between = [x for x in (SYSTEM, USER, ASSISTANT) if (before, x) in LEGAL and (x, after) in LEGAL]
    return Step(INSERT, inserted=between[-1]) if between else Step(NEVER)


STEPS = [[_step(a, b) for b in range(4)] for a in range(4)]
# A conversation ends after a user's or an assistant's turn; a lone system turn gets an empty user turn.
ENDING = np.array([NEVER, INSERT, 0, 0])


def role_state(role: str | None) -> int:
    """The state a role names, 0 if it is null or unknown; case and outer spaces do not matter."""
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return NAMES.index(name) if name in NAMES else START


def _moves(state: int) -> np.ndarray:
    relabel = [NEVER, *[0 if x == state else RELABEL if state else NAME_UNKNOWN for x in (SYSTEM, USER, ASSISTANT)]]
    return np.array([[min(NEVER, STEPS[a][b].cost + relabel[b]) for b in range(4)] for a in range(4)])


MOVES = [_moves(s) for s in range(4)]
NOTHING = np.where(np.eye(4, dtype=bool), 0, NEVER)


def then(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Cheapest ways through two stretches in a row."""
    return np.minimum((first[:, :, None] + second[None]).min(axis=1), NEVER)


def cheapest_states(stretches: Sequence[np.ndarray], start: int = START, end: int | None = None) -> list[int]:
    """The state after each stretch on the cheapest way from ``start`` to ``end``, or to any legal ending."""
    costs, via = np.full(4, NEVER), []
    costs[start] = 0
    for stretch in stretches:
        total = costs[:, None] + stretch
        via.append(total.argmin(axis=0))
        costs = np.minimum(total.min(axis=0), NEVER)
    states = [int((costs + ENDING).argmin()) if end is None else end]
    for back in reversed(via[1:]):
        states.append(int(back[states[-1]]))
    return states[::-1] if stretches else []


def _safe(text: str | None) -> str:
    """The text with marks that would open or close a turn made harmless."""
    return (text or "").replace("<|im_", "<| im_")


def render(before: int, after: int, text: str | None) -> str:
    """A turn's share of the chat: what closes the turn before, an inserted turn, the opening and the text."""
    step = STEPS[before][after]
    if step.merged:
        return "\n\n" + _safe(text)
    out = f"{CLOSE}\n" if before else ""
    if step.inserted:
        out += f"{OPEN}{NAMES[step.inserted]}\n{CLOSE}\n"
    return out + f"{OPEN}{NAMES[after]}\n{_safe(text)}"


def finish(state: int) -> str:
    """What ends a chat after its last turn."""
    return f"{CLOSE}\n" + (f"{OPEN}user\n{CLOSE}\n" if state == SYSTEM else "")


def _runs(keys: Sequence) -> list[tuple[int, int]]:
    cuts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
    return list(zip(cuts, [*cuts[1:], len(keys)]))


def _names(ids: pa.Array | pa.ChunkedArray) -> list[str | None]:
    """Conversation ids of any type as text; a missing one stays missing."""
    return [c if c is None else str(c) for c in ids.to_pylist()]


def repair_chats(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) with its repaired role and its share of the rendered chat.

    Adds position (rising along each conversation), repaired_role, merged
    (into the turn before), inserted_role (an empty turn put before it) and rendered; the rendered shares of a conversation, in
    order, are the whole chat.  Turns are ordered by turn, then role and text, so
    ties and repeated rows have a fixed place and all count.  A null text is an
    empty turn, and turns without a conv_id form one conversation.
    """
    rows = ordered_ranges(turns.select("conv_id", "turn", "role", "text"), [F.col(c) for c in ("conv_id", "turn", "role", "text")])
    summary = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("place", T.IntegerType()), T.StructField("conv", T.StringType()), T.StructField("costs", T.ArrayType(T.LongType()))])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: list[tuple[str | None, np.ndarray]] = []  # the first and the latest conversation of this task
        for batch in batches:
            convs, roles = _names(batch.column(0)), batch.column(1).to_pylist()
            for a, b in _runs(convs):
                if not ends or ends[-1][0] != convs[a]:
                    ends = [*ends[:1], (convs[a], NOTHING)]
                costs = ends[-1][1]
                for role in roles[a:b]:
                    costs = then(costs, MOVES[role_state(role)])
                ends[-1] = convs[a], costs
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"part": part, "place": i, "conv": c, "costs": m.ravel().tolist()} for i, (c, m) in enumerate(ends)], pa.schema([("part", pa.int32()), ("place", pa.int32()), ("conv", pa.string()), ("costs", pa.list_(pa.int64()))]))

    stretches = sorted(rows.select("conv_id", "role").mapInArrow(sum_up, summary).collect(), key=lambda r: (r.part, r.place))
    # (task, place) -> the state before and after its stretch of a conversation, and whether that goes on in another task.
    known: dict[tuple[int, int], tuple[int, int, bool]] = {}
    for a, b in _runs([r.conv for r in stretches]):
        states = cheapest_states([np.array(r.costs).reshape(4, 4) for r in stretches[a:b]])
        for i, r in enumerate(stretches[a:b]):
            known[r.part, r.place] = states[i - 1] if i else START, states[i], a + i + 1 < b

    schema = T.StructType([*rows.schema.fields, T.StructField("position", T.LongType()), T.StructField("repaired_role", T.StringType()), T.StructField("merged", T.BooleanType()), T.StructField("inserted_role", T.StringType()), T.StructField("rendered", T.StringType())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(b.num_rows for b in held):
            return
        table = pa.Table.from_batches(held)
        part = table.column("part")[0].as_py()
        table = table.drop_columns("part")
        convs, roles, texts = (table.column(c).to_pylist() for c in ("conv_id", "role", "text"))
        runs = _runs(_names(table.column("conv_id")))
        new = {name: [] for name in ("repaired_role", "merged", "inserted_role", "rendered")}
        for i, (a, b) in enumerate(runs):
            start, end, more = START, None, False
            if i in (0, len(runs) - 1):
                start, end, more = known[part, min(i, 1)]
            state = start
            for after, text in zip(cheapest_states([MOVES[role_state(r)] for r in roles[a:b]], start, end), texts[a:b]):
                step = STEPS[state][after]
                for name, value in zip(new, (NAMES[after], step.merged, NAMES[step.inserted] or None, render(state, after, text))):
                    new[name].append(value)
                state = after
            if not more:
                new["rendered"][-1] += finish(state)
        table = table.append_column("position", pa.array(np.arange(len(convs)) + (part << 33)))
        for name, values in new.items():
            table = table.append_column(name, pa.array(values, pa.bool_() if name == "merged" else pa.string()))
        yield from table.to_batches(max_chunksize=4096)

    # The stretch's number travels as a column: a task's own number changes when the result is coalesced.
    return rows.withColumn("part", F.spark_partition_id()).mapInArrow(repair, schema)


def join_chats(repaired: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and the whole ``chat``, which has to fit into a row."""
    turns = F.array_sort(F.collect_list(F.struct("position", "rendered")))
    return repaired.groupBy("conv_id").agg(F.array_join(turns["rendered"], "").alias("chat"))
