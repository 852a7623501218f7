"""Repairing the order of roles in conversations at minimum cost, and rendering them.

A legal conversation may open with a system turn; then user and assistant take
turns, the user first.  Dynamic programming over this automaton chooses for each
turn whether to keep it, merge it into the turn before, change its role, or put
an empty turn in front.  The cost of a stretch of turns is a small matrix from
the role before it to its last role, and such matrices can be chained.  So one
conversation may be spread over many tasks: each sums up its stretch, the roles
at the few borders are settled, and each task then repairs its own turns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictkit.llm.wordhash import whole_texts
from verdictkit.session import saved_table

ROLES = ["system", "user", "assistant"]
START = 3  # the state before the first turn
MERGE, INSERT, RELABEL, LABEL_UNKNOWN = 1, 2, 3, 1  # costs
NEVER = 10**9

# Roles of the empty turns to put between a state and the next turn's role.
_BETWEEN = {
    (START, 0): (), (START, 1): (), (START, 2): (1,), (0, 1): (), (0, 2): (1,),
    (1, 2): (), (1, 1): (2,), (2, 1): (), (2, 2): (1,),
}


def _step_cost(role: int, before: int, after: int) -> tuple[int, bool]:
    """Cost of giving a turn the role ``after``, and whether it merges with the turn before."""
    change = 0 if role == after else LABEL_UNKNOWN if role < 0 else RELABEL
    new = INSERT * len(_BETWEEN[before, after]) if (before, after) in _BETWEEN else NEVER
    return (change + MERGE, True) if before == after and new > MERGE else (change + new, False)


@lru_cache(maxsize=100_000)
def _advance(costs: tuple[int, ...], role: int) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    """One turn on: what is added to all costs, the costs by last role, and the best role before each."""
    ways = [min((min(NEVER, costs[b] + _step_cost(role, b, after)[0]), b) for b in range(4)) for after in range(3)]
    least = min(cost for cost, _ in ways)
    return least, (*(min(NEVER, cost - least) if cost < NEVER else NEVER for cost, _ in ways), NEVER), tuple(b for _, b in ways)


def _only(state: int) -> tuple[int, ...]:
    return tuple(0 if s == state else NEVER for s in range(4))


def stretch_costs(roles: Sequence[int]) -> list[list[int]]:
    """Least cost of a stretch of turns from each state before it to each last role."""
    table = []
    for state in range(4):
        costs, total = _only(state), 0
        for role in roles:
            least, costs, _ = _advance(costs, role)
            total += least
        table.append([cost + total if cost < NEVER else NEVER for cost in costs])
    return table


def repair(roles: Sequence[int], before: int = START, last: int | None = None) -> list[int]:
    """The repaired role of each turn, at least cost, between two given states."""
    costs, back = _only(before), []
    for role in roles:
        _, costs, came_from = _advance(costs, role)
        back.append(came_from)
    state = min(range(3), key=lambda s: costs[s]) if last is None else last
    found = []
    for came_from in reversed(back):
        found.append(state)
        state = came_from[state]
    return found[::-1]


def _code(role: str | None) -> int:
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES else -1


def _borders(edges: list[dict]) -> dict[int, tuple[int, int | None, bool]]:
    """State before each part, last role of its last conversation, and whether that goes on.

    ``edges`` has one entry for each part, in order: its first and last
    conversation, and the costs of the first and last stretch.
    """
    edges = sorted(edges, key=lambda e: e["part"])
    before, last = {e["part"]: START for e in edges}, {e["part"]: None for e in edges}
    at = 0
    while at < len(edges):
        chain = [edges[at]]
        while at + 1 < len(edges) and edges[at + 1]["first"] == chain[-1]["last"]:
            at += 1
            chain.append(edges[at])
            if edges[at]["first"] != edges[at]["last"]:
                break
        if len(chain) == 1:
            at += 1
            continue
        stretches = [chain[0]["tail"], *(e["head"] for e in chain[1:])]
        costs, ways = list(_only(START)), []
        for stretch in stretches:
            ways.append([min(range(4), key=lambda b, c=costs, s=stretch, a=a: c[b] + s[b][a]) for a in range(4)])
            costs = [min(min(NEVER, costs[b] + stretch[b][a]) for b in range(4)) for a in range(4)]
        state = min(range(3), key=lambda s: costs[s])
        for i in range(len(chain) - 1, 0, -1):
            # The last part of the chain ends this conversation; its own last one may start another chain.
            if i < len(chain) - 1 or chain[i]["first"] == chain[i]["last"]:
                last[chain[i]["part"]] = state
            state = ways[i][state]
            before[chain[i]["part"]] = state
            last[chain[i - 1]["part"]] = state
        if chain[-1]["first"] == chain[-1]["last"]:
            at += 1
    goes_on = {a["part"]: a["last"] == b["first"] for a, b in zip(edges, edges[1:], strict=False)}
    return {e["part"]: (before[e["part"]], last[e["part"]], goes_on.get(e["part"], False)) for e in edges}


def _piece(text: str, role: int, before: int, merged: bool, ends: bool) -> str:
    """A turn's part of the rendered conversation."""
    text = text.replace("<|", "< |")
    if merged:
        head = "\n"
    else:
        empty = "".join(f"<|{ROLES[r]}|>\n<|end|>\n" for r in _BETWEEN[before, role])
        head = ("" if before == START else "<|end|>\n") + empty + f"<|{ROLES[role]}|>\n"
    return head + text + ("<|end|>\n" if ends else "")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, list[dict]]]:
    """``part, conv_id`` and rows of one stretch after the other, from rows in that order."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (part, conv), members in groupby(rows, key=lambda r: (r["part"], r["conv_id"])):
        yield part, conv, list(members)


def _part_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The costs of the first and the last stretch of each part."""
    for part, stretches in groupby(_stretches(batches), key=lambda s: s[0]):
        first = last = next(stretches)
        head = sum(stretch_costs([_code(r["role"]) for r in first[2]]), [])
        for last in stretches:
            pass
        tail = head if last is first else sum(stretch_costs([_code(r["role"]) for r in last[2]]), [])
        yield pa.RecordBatch.from_pylist([{"part": part, "first": str(first[1]), "last": str(last[1]), "head": head, "tail": tail}], schema=pa.schema([
            ("part", pa.int32()), ("first", pa.string()), ("last", pa.string()), ("head", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64())),
        ]))


_REPAIRED = pa.schema([
    ("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("new_role", pa.string()),
    ("action", pa.string()), ("inserted", pa.int32()), ("rendered", pa.string()),
])


def _repaired(rows: list[dict], state: int, last: int | None, ends: bool) -> Iterator[dict]:
    """The repaired turns of a stretch that starts after ``state`` and has the given last role, if any."""
    codes = [_code(r["role"]) for r in rows]
    for at, (row, code, role) in enumerate(zip(rows, codes, repair(codes, state, last), strict=True)):
        merged = _step_cost(code, state, role)[1]
        yield {
            "conv_id": row["conv_id"], "turn": row["turn"], "role": row["role"], "new_role": ROLES[role],
            "action": "merge" if merged else "keep" if role == code else "relabel",
            "inserted": 0 if merged else len(_BETWEEN[state, role]),
            "rendered": _piece(row["text"] or "", role, state, merged, ends and at == len(rows) - 1),
        }
        state = role


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired role and rendered text of every turn of ``conv_id, turn, role, text``.

    Returns ``conv_id, turn, role, new_role, action, inserted, rendered``:
    ``action`` is keep, merge or relabel, ``inserted`` the number of empty turns
    put in front.  A conversation's ``rendered`` texts, joined in order of
    ``turn``, are the repaired conversation; a long one is spread over many
    parts, and a task holds one part of one conversation at a time.  Unknown and
    null roles are given the role that fits; null texts are empty; turns without
    a number come first; rows without a conversation id are one conversation;
    rows that repeat a turn number follow each other.  An empty table gives no
    rows; other input columns are ignored.
    """
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["conv_id", "turn", "tie"]
    placed = whole_texts(turns).select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("tie"))
    placed = saved_table(placed.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "turns")
    in_order = lambda rows: rows.repartition(parts, "part").sortWithinPartitions("part", *order)

    # One row for each part of the table comes to the driver.
    edges = in_order(placed.select("part", "role", *order)).mapInArrow(
        _part_edges, "part int, first string, last string, head array<long>, tail array<long>"
    ).collect()
    square = lambda flat: [flat[i : i + 4] for i in range(0, 16, 4)]
    borders = _borders([row.asDict() | {"head": square(row["head"]), "tail": square(row["tail"])} for row in edges])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, stretches in groupby(_stretches(batches), key=lambda s: s[0]):
            state, last_role, goes_on = borders[part]
            _, _, rows = next(stretches)
            for _, _, following in stretches:
                yield from batched(_repaired(rows, state, None, True))
                rows, state = following, START
            yield from batched(_repaired(rows, state, last_role, not goes_on))

    def batched(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        while some := list(islice(rows, 1000)):
            yield pa.RecordBatch.from_pylist(some, schema=_REPAIRED)

    return in_order(placed).mapInArrow(
        repaired, "conv_id long, turn long, role string, new_role string, action string, inserted int, rendered string"
    )
