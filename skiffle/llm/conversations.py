"""Repair the structure of chat conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or nothing.  Turns are kept, given another role, deleted or
inserted until that holds.  The choices form a lattice of (turn, role needed
next) with whole costs, on which the cheapest way is found by an auction: nodes
carry prices, a path from the start grows along the arc that its last node's
price allows and shrinks whenever that price has to rise.  Under the final
prices the arcs of all cheapest ways are tight, and the way whose letters come
first in ASCII order is traced along them.

Long conversations are priced in blocks of turns from the end, so the work
grows with their length.  The rows sorted for pricing hold no text, and texts
are streamed past the finished plan, so a task holds one letter per turn of a
conversation, as its plan does.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from skiffle.llm.frames import stored

SPACES = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

BLOCK = 32
BATCH_ROWS = 2_000
# What a conversation holds so far: nothing, a system turn, a user turn last, an assistant turn last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The role that comes next, unless it is a first system turn.
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Turns to insert after the last one, by what the conversation holds.
CLOSING = {EMPTY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

# One letter per turn: its role's initial (x for other roles), upper case if truncated, or a digit if blank or repeated.
INITIALS, BLANK, REPEATED = "suax", "0123", "4567"
LEGAL_PAIRS = {"su", "ua", "au"}
_INITIAL_OF = str.maketrans(INITIALS.upper() + BLANK + REPEATED, INITIALS * 3)
_PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
_TURN = "conv_id bigint, position bigint, role string, text string"


# ---------------------------------------------------------------- the auction


def _after(state: int, letter: str) -> int | None:
    """What the conversation holds once a turn of this role is kept, if it may stand there."""
    if letter == "s":
        return SYSTEM if state == EMPTY else None
    role = {"u": USER, "a": ASSISTANT}.get(letter)
    return role if role == NEXT[state] else None


def _arcs(turns: str, exits: tuple[int, ...]) -> list[list[tuple[str, int, int]]]:
    """Arcs (letter, head, cost) of each node ``4 * turn + state``; the last node is the end."""
    end = 4 * len(turns) + 4
    arcs: list[list[tuple[str, int, int]]] = []
    for at, turn in enumerate(turns):
        letter, extra = turn.lower(), TRUNCATED_COST * turn.isupper()
        for state in range(4):
            node = [(DELETE, 4 * at + 4 + state, DELETE_COST), (INSERT, 4 * at + NEXT[state], INSERT_COST)]
            if not turn.isdigit():
                kept = _after(state, letter)
                if kept is not None:
                    node.append((KEEP, 4 * at + 4 + kept, extra))
                node.append((REROLE, 4 * at + 4 + NEXT[state], REROLE_COST + extra))
            arcs.append(node)
    return arcs + [[("", end, exits[state])] for state in range(4)] + [[]]


@lru_cache(maxsize=200_000)
def _block(turns: str, exits: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Least costs from each state before the turns to the end, and the letters and last state of each such way.

    ``exits`` are the costs from each state after the turns.
    """
    arcs = _arcs(turns, exits)
    end = len(arcs) - 1
    # No arc costs less than the difference of these prices, so the auction can start from them.
    prices = [min(exits)] * 4 + [0]
    for turn in reversed(turns):
        least = DELETE_COST if turn.isdigit() else TRUNCATED_COST * turn.isupper()
        prices = [prices[0] + least] * 4 + prices
    for start in range(4):
        path = [start]
        while path[-1] != end:
            node = path[-1]
            price, head = min((cost + prices[head], head) for _, head, cost in arcs[node])
            if prices[node] < price:
                prices[node] = price
                if len(path) > 1:
                    path.pop()
            else:
                path.append(head)
    tight = [sorted((letter, head) for letter, head, cost in out if prices[at] == cost + prices[head]) for at, out in enumerate(arcs)]
    arrives = [False] * end + [True]
    for first in range(end - 4, -1, -4):
        for _ in range(3):  # inserted turns lead from state to state before the same turn
            for node in range(first, first + 4):
                arrives[node] = any(arrives[head] for _, head in tight[node])
    ways = []
    for node in range(4):
        letters = []
        while node < end - 4:
            letter, node = next(arc for arc in tight[node] if arrives[arc[1]])
            letters.append(letter)
        ways.append(("".join(letters), node % 4))
    return tuple(prices[:4]), tuple(ways)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, given as one letter per turn."""
    blocks = [turns[at : at + BLOCK] for at in range(0, len(turns), BLOCK)]
    costs = tuple(INSERT_COST * CLOSING[state] for state in range(4))
    total, ways = 0, []
    for block in reversed(blocks):
        least = min(costs)
        total += least
        costs, way = _block(block, tuple(cost - least for cost in costs))
        ways.append(way)
    state, letters = EMPTY, []
    for way in reversed(ways):
        part, state = way[state]
        letters.append(part)
    return total + costs[EMPTY], "".join(letters) + INSERT * CLOSING[state]


# ---------------------------------------------------------------- in tasks


class _Conversation:
    """Letters and turn numbers of the conversation being read."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.letters = conv_id, []
        self.first = self.last = None
        self.distinct = 0

    def add(self, turn: int | None, letter: str) -> None:
        self.letters.append(letter)
        if turn is not None and turn != self.last:
            self.distinct += 1
            self.last = turn
            self.first = turn if self.first is None else self.first

    def plan(self) -> dict:
        turns = "".join(self.letters)
        initials = turns.translate(_INITIAL_OF)
        cost, audit = cheapest_edits(turns)
        return {
            "conv_id": self.conv_id,
            "gaps": 0 if self.last is None else self.last - self.first + 1 - self.distinct,
            "blank": sum(map(turns.count, BLANK)),
            "duplicate": sum(map(turns.count, REPEATED)),
            "truncated": sum(map(turns.count, INITIALS.upper())),
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
            "cost": cost,
            "audit": audit,
        }


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    current = None
    for batch in batches:
        for conv_id, turn, letter in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "letter")), strict=True):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current.plan()
                current = _Conversation(conv_id)
            current.add(turn, letter)
    if current is not None:
        yield current.plan()


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str | None, str | None]]:
    """(plan, role, text) of every repaired turn; each conversation ends with its plan and nulls."""
    plan, state, at = None, EMPTY, 0

    def inserted() -> Iterator[tuple[dict, str, str]]:
        nonlocal state, at
        while at < len(plan["audit"]) and plan["audit"][at] == INSERT:
            at, state = at + 1, NEXT[state]
            yield plan, ROLE_NAMES[state], ""

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:  # a plan stands before the turns of its conversation
                if plan is not None:
                    yield from inserted()
                    yield plan, None, None
                plan, state, at = row, EMPTY, 0
                continue
            yield from inserted()
            edit, role, at = plan["audit"][at], row["role"], at + 1
            if edit == DELETE:
                continue
            if edit == REROLE:
                state = NEXT[state]
                role = ROLE_NAMES[state]
            else:
                state = SYSTEM if role[0] == "s" else NEXT[state]
            yield plan, role, row["text"]
    if plan is not None:
        yield from inserted()
        yield plan, None, None


def _turn_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    position = 0
    for plan, role, text in _edited(batches):
        if role is None:
            position = 0
            continue
        yield {"conv_id": plan["conv_id"], "position": position, "role": role, "text": text}
        position += 1


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    digest, between = hashlib.sha256(), b""
    for plan, role, text in _edited(batches):
        if role is None:
            yield plan | {"repaired_sha256": digest.hexdigest()}
            digest, between = hashlib.sha256(), b""
        else:
            digest.update(between + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            between = b"\n"


# ---------------------------------------------------------------- on Spark


def _filled(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, same``; ``same`` is a hash of role and text. Null roles and texts are one space."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    filled = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), text.alias("text"))
    return filled.withColumn("same", F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b")))


def _letter(seen: Column) -> Column:
    """The letter of a turn; ``seen`` tells whether an earlier turn has its role and text."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (
        F.when(F.col("last") == "", F.translate(known, INITIALS, BLANK))
        .when(seen, F.translate(known, INITIALS, REPEATED))
        .when(~F.col("last").isin(".", "!", "?"), F.upper(known))
        .otherwise(known)
    )


def _run(df: DataFrame, rows, schema: str | T.StructType) -> DataFrame:
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: _in_batches(rows(batches), arrow), schema)


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and cost and letters of the cheapest edits.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns are taken in order of ``turn``, nulls first, then role and text hash.
    Each counts for its first fault: ``blank`` (white space only), ``duplicate``
    (role and text seen earlier) or ``truncated`` (ends without ``. ! ?``).
    ``gaps`` are missing turn numbers and ``illegal`` neighbouring roles that
    cannot follow each other.  ``audit`` has a letter per edit: K keeps a turn,
    R gives it the role that is due, D deletes it, I inserts an empty turn.
    Null conversation ids form one conversation; no rows give no rows.
    """
    last = F.substring(F.rtrim(F.col("text"), F.lit(SPACES)), -1, 1)
    narrow = _filled(turns).select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "same", last.alias("last"))
    # Turns of one conversation lie in one partition already, so looking for repeats only sorts them.
    seen = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy(F.col("turn").asc_nulls_first())) > 1
    marked = narrow.repartition("conv_id").select("conv_id", "turn", "role", "same", _letter(seen).alias("letter"))
    ordered = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "same", F.col("letter").desc())
    return _run(ordered.select("conv_id", "turn", "letter"), _plans, _PLAN)


def _beside_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan followed by its turns in order, all in one partition."""
    rows = _filled(turns).unionByName(plans, allowMissingColumns=True)
    order = [F.col("audit").isNull(), F.col("turn").asc_nulls_first(), F.substring("role", 1, 1), "same"]
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).drop("same", "turn")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`repair_plans`: ``conv_id, position, role, text``."""
    return _run(_beside_plans(turns, plans), _turn_rows, _TURN)


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`repair_plans` with ``repaired_sha256``, a hash of the repaired ``role:text`` lines of each conversation."""
    plans = stored(repair_plans(turns), "conversation-plans")
    return _run(_beside_plans(turns, plans), _digests, _PLAN + ", repaired_sha256 string")
