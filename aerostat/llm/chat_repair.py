"""Repair conversations whose roles don't alternate as training expects, and render them.

Legal conversations open with at most one system turn, then user and
assistant take turns, and the assistant has the last word. Dynamic programming
finds the cheapest way to get there: merge a turn into the one before, relabel
it, or insert an empty turn. Rows are sorted over the whole cluster. A
conversation may span many tasks, since the costs of a stretch of turns form a
small matrix and matrices combine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.common import written
from aerostat.sources.tables import read_table

ROLES = ("system", "user", "assistant")
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "model": "assistant", "gpt": "assistant", "ai": "assistant"}
# States of the automaton: nothing yet, then the role of the last turn. Legal next roles by state.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, INSERT = 1, 2, 3
# What the assistant said stays its own, and nobody else's words become its: an empty turn is cheaper.
RELABEL_ASSISTANT = 4
OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"
# A text can't open or close turns, as its own marks are rendered in another way.
MARK, ESCAPED_MARK = "<|", "<\\|"
# Text handled by one task, about.
PART_BYTES = 32 << 20
OUT = "conv_id {id}, place long, role string, text string, action string, rendered string"


def relabel_cost(role: int | None, to: int) -> int:
    """What it costs to give a turn another role; unknown roles are cheap to settle."""
    if role == to:
        return 0
    return RELABEL_ASSISTANT if role is not None and ASSISTANT in (role, to) else RELABEL


def _moves(role: int | None) -> list[list[tuple[float, tuple[int, ...], bool] | None]]:
    """By state before and after one turn of ``role``: the cheapest cost, the empty turns inserted first, whether it is merged."""
    table: list[list] = [[None] * 4 for _ in range(4)]

    def offer(before: int, after: int, cost: float, inserted: tuple[int, ...], merged: bool) -> None:
        known = table[before][after]
        if known is None or cost < known[0]:
            table[before][after] = (cost, inserted, merged)

    for before in range(4):
        paths = [(before, ())]
        for state, inserted in paths:
            cost = INSERT * len(inserted)
            for after in NEXT[state]:
                offer(before, after, cost + relabel_cost(role, after), inserted, False)
                if len(inserted) < 2:
                    paths.append((after, (*inserted, after)))
            if state != START and not inserted:
                offer(before, state, MERGE + relabel_cost(role, state), (), True)
    return table


MOVES = {role: _moves(role) for role in (SYSTEM, USER, ASSISTANT, None)}
COSTS = {role: np.array([[np.inf if m is None else m[0] for m in row] for row in moves]) for role, moves in MOVES.items()}
# What it costs to end in a state: after a system turn, a question and its answer are missing.
END = np.array([np.inf, 2 * INSERT, INSERT, 0])
MISSING = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}


def role_code(role: str | None) -> int | None:
    """The state that a role name leads to; none for null and unknown names."""
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) + 1 if name in ROLES else None


def stretch_costs(roles: list[int | None]) -> np.ndarray:
    """The least cost to go from each state to each other over some turns."""
    total = np.where(np.eye(4) == 1, 0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role]).min(axis=1)
    return total


def cheapest_states(roles: list[int | None], before: int, after: int) -> list[int]:
    """The state after each turn on the cheapest way between two states; ties go to the earlier role."""
    reached = np.full(4, np.inf)
    reached[before] = 0
    came_from = []
    for role in roles:
        ways = reached[:, None] + COSTS[role]
        came_from.append(ways.argmin(axis=0))
        reached = ways.min(axis=0)
    states = [after]
    for step in came_from[:0:-1]:
        states.append(int(step[states[-1]]))
    return states[::-1]


def repaired(roles: list[int | None], texts: list[str | None], before: int, after: int, is_last: bool) -> Iterator[tuple]:
    """``role, text, action, rendered`` for every turn of a stretch and every turn inserted into it.

    The rendered pieces of a conversation, in their order, make its rendered text.
    """
    state, opened = before, before != START

    def turn(role: int, text: str, action: str) -> tuple:
        nonlocal opened
        rendered = CLOSE * opened + OPEN.format(role=ROLES[role - 1]) + text.replace(MARK, ESCAPED_MARK)
        opened = True
        return ROLES[role - 1], text, action, rendered

    for role, text, then in zip(roles, texts, cheapest_states(roles, before, after)):
        _, inserted, merged = MOVES[role][state][then]
        for empty in inserted:
            yield turn(empty, "", "insert")
        changed = "relabel" if role != then else ""
        if merged:
            yield ROLES[then - 1], text or "", "+".join(filter(None, ["merge", changed])), "\n" + (text or "").replace(MARK, ESCAPED_MARK)
        else:
            yield turn(then, text or "", changed or "keep")
        state = then
    if is_last:
        for empty in MISSING[state]:
            yield turn(empty, "", "insert")
        yield None, None, "end", CLOSE


def _conversations(table: pa.Table) -> Iterator[tuple[object, int, list[int | None], list[str | None]]]:
    """Id, first row, role codes and texts of each conversation in a sorted part."""
    ids = table["conv_id"].to_pylist()
    roles, texts, start = [role_code(r) for r in table["role"].to_pylist()], table["text"].to_pylist(), 0
    for conv_id, rows in groupby(ids):
        end = start + sum(1 for _ in rows)
        yield conv_id, start, roles[start:end], texts[start:end]
        start = end


def _crossings(edges: list) -> dict[tuple[int, int], tuple[int, int, bool]]:
    """States before and after each part's first and last conversation, and whether the conversation ends there.

    ``edges``: part, row, id and costs of those stretches, in order.
    """
    found = {}
    for _, rows in groupby(edges, key=lambda e: (e["conv_id"] is None, e["conv_id"])):
        stretches = list(rows)
        costs = [np.array(s["costs"]).reshape(4, 4) for s in stretches]
        reached, came_from = np.array([0, np.inf, np.inf, np.inf]), []
        for cost in costs:
            ways = reached[:, None] + cost
            came_from.append(ways.argmin(axis=0))
            reached = ways.min(axis=0)
        after, is_last = int((reached + END).argmin()), True
        for stretch, step in zip(reversed(stretches), reversed(came_from)):
            before = int(step[after])
            found[stretch["part"], stretch["start"]] = before, after, is_last
            after, is_last = before, False
    return found


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The legal form of every conversation, as ``conv_id, place, role, text, action, rendered``.

    Turns count in the order of ``turn``, then role and text; repeated rows
    all count. ``place`` orders a conversation's rows. ``action`` is keep,
    merge, relabel, merge+relabel, insert or end; the row "end" closes the
    rendered text. Unknown and null roles are relabelled. A null text counts
    as empty. Turns without ``conv_id`` form one conversation. ``<|`` within a
    text is rendered as ``<\\|``.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "role", "text", "row"]
    numbered = turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("row"))
    size = turns.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    tasks = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    # Equal rows differ by their number, so no range of turns is too large to split.
    parts = written(numbered.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select(
        "conv_id", "role", "text", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "turns")

    def edge_costs(part: pa.Table) -> pa.Table:
        stretches = list(_conversations(part.sort_by("at")))
        edges = stretches[:1] + stretches[1:][-1:]
        return pa.table({
            "part": pa.array([part["part"][0].as_py()] * len(edges), pa.int32()), "start": pa.array([e[1] for e in edges], pa.int32()),
            "conv_id": pa.array([e[0] for e in edges], part.schema.field("conv_id").type),
            "costs": pa.array([stretch_costs(e[2]).ravel().tolist() for e in edges], pa.list_(pa.float64()))})

    # Two small rows for each part reach the driver, however long the conversations are.
    edges = parts.groupBy("part").applyInArrow(edge_costs, f"part int, start int, conv_id {id_type}, costs array<double>")
    crossings = _crossings(edges.orderBy("part", "start").collect())

    def repair(part: pa.Table) -> pa.Table:
        part = part.sort_by("at")
        number, first = part["part"][0].as_py(), part["at"][0].as_py()
        rows = []
        for conv_id, start, roles, texts in _conversations(part):
            before, after, is_last = crossings.get((number, start)) or (
                START, int((stretch_costs(roles)[START] + END).argmin()), True)
            pieces = repaired(roles, texts, before, after, is_last)
            # A turn brings at most two inserted ones, and the end at most three rows: six places a turn suffice.
            rows += [(conv_id, 6 * (first + start) + i, *piece) for i, piece in enumerate(pieces)]
        kinds = [part.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 4]
        names = ["conv_id", "place", "role", "text", "action", "rendered"]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    return parts.groupBy("part").applyInArrow(repair, OUT.format(id=id_type))


def conversation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation in its legal form, a row for each turn."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))
