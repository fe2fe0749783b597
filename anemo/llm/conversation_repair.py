"""Cheapest repair of conversations whose turns are missing, doubled, cut off or in the wrong role.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn. Turns can be kept (free), given another role (3), deleted (4) or inserted without text (3); a cut
off turn that stays adds 3. Turns without text and repeated ones must go.

What a turn costs depends only on its role and fault and on the turn that went before. So equal turns in
a row are one run, and the table of least costs from state to state over a run is a power of the table of
one turn, where costs add and the least wins. Powers of two are kept; a run of any length takes a few of
them. A second pass unrolls the runs into single edits, again by halves that are kept.

Faults are found by Spark over all turns at once. Each conversation then goes through one task in order,
first as one code per turn, which the edits are planned on, then as text, which is never held as a whole.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BLANKS = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

#: What went before: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after an inserted turn, or one that gets another role.
NEXT = (USER, USER, ASSISTANT, USER)
#: The states that a kept turn of each role may follow, and the state after it.
FOLLOWS = {"s": ((START,), SYSTEM), "u": ((START, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
#: Least cost of the turns to insert at the end.
ENDING = (0, 2 * INSERT, INSERT, 0)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

#: Roles in turn codes; any other role is "x". The code of a turn is 4 * role + fault.
ROLES = "suax"
FAULTS = ("", "blank", "duplicate", "truncated")
BLOCK_TURNS = 1 << 16

Symbol = tuple[str, str]


def _single_edits(symbol: Symbol, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with one turn: edit, cost and state after it."""
    role, fault = symbol
    ways = [("D", DELETE, state)]
    if fault in ("", "truncated"):
        extra = CUT_OFF if fault else 0
        if role in FOLLOWS and state in FOLLOWS[role][0]:
            ways.append(("K", extra, FOLLOWS[role][1]))
        ways.append(("R", REROLE + extra, NEXT[state]))
    return ways


@lru_cache(maxsize=None)
def passage(symbol: Symbol, doublings: int) -> tuple[tuple[float, ...], ...]:
    """Least cost from each state to each state over 2 ** ``doublings`` equal turns."""
    if doublings:
        half = passage(symbol, doublings - 1)
        return tuple(tuple(min(row[m] + half[m][end] for m in STATES) for end in STATES) for row in half)
    costs = [[float("inf")] * 4 for _ in STATES]
    for state in STATES:
        at = state
        for inserted in range(4):  # more would come back to the same states
            for _, cost, after in _single_edits(symbol, at):
                costs[state][after] = min(costs[state][after], inserted * INSERT + cost)
            at = NEXT[at]
    return tuple(map(tuple, costs))


def costs_before(symbol: Symbol, count: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state to the end, given that after ``count`` equal turns."""
    for doublings in range(count.bit_length()):
        if count >> doublings & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in passage(symbol, doublings))
    return after


def _relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=2048)
def unroll(symbol: Symbol, count: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest edits of ``count`` equal turns, the least in ASCII order among equals, and the
    state after them. ``after`` holds the costs to the end from there, less any constant."""
    if count > 1:
        half = 1 << (count - 1).bit_length() - 1
        first, state = unroll(symbol, half, state, _relative(costs_before(symbol, count - half, after)))
        second, state = unroll(symbol, count - half, state, after)
        return first + second, state
    edits, costs = "", costs_before(symbol, 1, after)
    while True:
        ways = {edit: end for edit, cost, end in _single_edits(symbol, state) if cost + after[end] == costs[state]}
        if "D" not in ways and INSERT + costs[NEXT[state]] == costs[state]:
            edits, state = edits + "I", NEXT[state]
            continue
        edit = min(ways)
        return edits + edit, ways[edit]


def _runs(codes: bytes) -> list[tuple[Symbol, int]]:
    def symbol(code: int) -> Symbol:
        role, fault = ROLES[code >> 2], FAULTS[code & 3]
        return ("", "gone") if fault in ("blank", "duplicate") else (role, fault)

    return [(s, sum(1 for _ in same)) for s, same in groupby(map(symbol, codes))]


def _costs_after(runs: list[tuple[Symbol, int]], after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs to the end after each run, last first, and before the first one."""
    costs = [after]
    for symbol, count in reversed(runs):
        costs.append(costs_before(symbol, count, costs[-1]))
    return costs


def plan(codes: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of the turns with these codes. Costs are held for the
    ends of blocks only and worked out again inside each, so memory stays near one byte a turn."""
    blocks, after = range(0, len(codes), BLOCK_TURNS), [ENDING]
    for at in reversed(blocks):
        after.append(_costs_after(_runs(codes[at : at + BLOCK_TURNS]), after[-1])[-1])
    cost, state, edits = after.pop()[START], START, []
    for at in blocks:
        runs = _runs(codes[at : at + BLOCK_TURNS])
        costs = _costs_after(runs, after.pop())[:-1]
        for symbol, count in runs:
            some, state = unroll(symbol, count, state, _relative(costs.pop()))
            edits.append(some)
    return cost, "".join(edits) + "I" * (ENDING[state] // INSERT)


class _Conversation:
    """The conversation that a task is at."""

    def __init__(self, key):
        self.key, self.codes, self.turns, self.n_turns, self.n_illegal = key, bytearray(), [], 0, 0
        self.edits, self.cost, self.at, self.state = None, 0, 0, START
        self.digest, self.n_kept = hashlib.sha256(), 0

    def add_code(self, turn, code: int) -> None:
        """Turns come in order, so only the first, the last and their number are kept."""
        if self.codes:
            self.n_illegal += (ROLES[self.codes[-1] >> 2], ROLES[code >> 2]) not in LEGAL_PAIRS
        self.codes.append(code)
        if turn is not None and (not self.turns or turn != self.turns[-1]):
            self.turns, self.n_turns = [self.turns[0] if self.turns else turn, turn], self.n_turns + 1

    def _out(self, role: str, text: str) -> tuple:
        self.digest.update(f"{chr(10) if self.n_kept else ''}{role}:{text}".encode())
        self.n_kept += 1
        return self.key, self.n_kept - 1, role, text

    def inserted(self):
        """Turns that are inserted here."""
        while self.edits[self.at : self.at + 1] == "I":
            self.at, self.state = self.at + 1, NEXT[self.state]
            yield self._out(ROLE_NAMES[self.state], "")

    def add_text(self, code: int, role: str | None, text: str | None):
        """The repaired turns up to this one."""
        if self.edits is None:
            self.cost, self.edits = plan(self.codes)
        yield from self.inserted()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit == "K":
            self.state = FOLLOWS[ROLES[code >> 2]][1]
            yield self._out(role, text)
        elif edit == "R":
            self.state = NEXT[self.state]
            yield self._out(ROLE_NAMES[self.state], text)

    def report(self) -> tuple:
        faults = [self.codes.count(bytes([4 * role + fault])) for fault in (1, 2, 3) for role in range(4)]
        gaps = self.turns[1] - self.turns[0] + 1 - self.n_turns if self.turns else 0
        return self.key, gaps, *(sum(faults[i : i + 4]) for i in (0, 4, 8)), self.n_illegal, self.cost, self.edits, self.digest.hexdigest()


def _repair(schema: StructType, turns_wanted: bool):
    """Repaired turns, or one report for each conversation, from rows sorted by conversation, pass and turn."""

    def finished(conversation: _Conversation) -> list[tuple]:
        turns = list(conversation.inserted())
        return turns if turns_wanted else [conversation.report()]

    def repair(batches):
        now = kinds = None

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=schema.fieldNames())

        for batch in batches:
            rest = [pa.int64(), pa.string(), pa.string()] if turns_wanted else [pa.int64()] * 6 + [pa.string()] * 2
            kinds = [batch.schema.field(0).type, *rest]
            for at in range(0, batch.num_rows, 256):
                out = []
                for key, with_text, turn, code, role, text in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    if now is None or key != now.key:
                        out += finished(now) if now else []
                        now = _Conversation(key)
                    if with_text:
                        turns = list(now.add_text(code, role, text))
                        out += turns if turns_wanted else []
                    else:
                        now.add_code(turn, code)
                if out:
                    yield batch_of(out)
        if now and (out := finished(now)):
            yield batch_of(out)

    return repair


def coded_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``code``: the role and first fault of each. A turn is
    a duplicate if one with the same role and text came earlier in its conversation."""
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(trimmed == "", 1).when(earlier, 2).when(~F.substring(trimmed, -1, 1).isin(*SENTENCE_ENDS), 3).otherwise(0)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return turns.select("conv_id", "turn", "role", "text", (role * 4 + fault).alias("code"))


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition: the codes of its turns in order, then their texts."""
    coded = coded_turns(turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")))
    passes = F.explode(F.array(F.lit(False), F.lit(True))).alias("with_text")
    twice = coded.withColumn("same_turn", F.xxhash64("role", "text")).select("*", passes)
    twice = twice.withColumns({c: F.when(F.col("with_text"), F.col(c)) for c in ("role", "text")})
    order = ["conv_id", "with_text", F.col("turn").asc_nulls_first(), "same_turn", F.col("code") % 4 == FAULTS.index("duplicate")]
    return twice.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "with_text", "turn", "code", "role", "text")


def repair_report(turns: DataFrame) -> DataFrame:
    """For each conversation of ``turns`` (conv_id, turn, role, text): gaps in its turn numbers, blank,
    duplicate and truncated turns, neighbours in illegal roles, the cost of the cheapest repair, its
    edits in order (Keep, Rerole, Delete, Insert; the least in ASCII order among equals) and the
    SHA-256 of the repaired turns.

    Only the first fault of a turn counts. Turns go by number, nulls first; those with the same number
    are in a fixed order of their own. A null text is blank; a null role is none of the three. Rows
    without a conversation id are one conversation. Other columns are not looked at.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    fields = [StructField(c, LongType()) for c in counts] + [StructField(c, StringType()) for c in ("audit", "repaired_sha256")]
    schema = StructType([turns.schema["conv_id"], *fields])
    return _in_order(turns).mapInArrow(_repair(schema, False), schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns``: conv_id, turn (numbered from 0), role, text."""
    schema = StructType([turns.schema["conv_id"], StructField("turn", LongType()), StructField("role", StringType()), StructField("text", StringType())])
    return _in_order(turns).mapInArrow(_repair(schema, True), schema)
