"""Repair of conversations: the cheapest edits that make turns alternate between user and assistant.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Turns are kept (K, free), given the other role (R, 1), deleted (D, 2) or inserted empty (I, 5); blank and repeated
turns must go, and a turn that stops without a sentence end costs 5 more to keep.  Of equally cheap repairs the one
whose letters come first in ASCII order is taken.

The least costs to the end are computed backwards and stored only at about every square root of the number of turns;
the walk forwards recomputes one stretch at a time and follows edits that lose nothing.  Conversations
too long for one task are cut into pieces: each piece gives the costs between all states at its two
ends, and these small tables are joined up first to the back, then to the front.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import inf, isqrt

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.texts import map_batches, store

LONG_TURNS = 1_000
LONG_CHARS = 16_000_000
PIECE_TURNS = 500
PIECE_CHARS = 4_000_000

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the role that a turn must take after each state, if not kept
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SPACE = " \t\n\x0b\x0c\r"
GONE = "-"

Costs = tuple[float, float, float, float]
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
TURNS = "conv_id long, turn long, role string, text string"
PIECES = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired string"


def _with_inserts(costs: Costs) -> Costs:
    user, assistant = min(costs[USER], 5 + costs[ASSISTANT]), min(costs[ASSISTANT], 5 + costs[USER])
    return min(costs[EMPTY], 5 + user), min(costs[SYSTEM], 5 + user), user, assistant


END = _with_inserts((0, inf, inf, 0))


def _edits(mark: str, state: int, after: Costs) -> list[tuple[str, float, int]]:
    """What can be done with a turn: letter, least cost to the end, next state; in ASCII order."""
    found = [("D", 2 + after[state], state)]
    if mark != GONE:
        late = 5 if mark.isupper() else 0
        kept = KEPT.get((state, mark.lower()))
        if kept is not None:
            found.append(("K", late + after[kept], kept))
        found.append(("R", late + 1 + after[NEXT[state]], NEXT[state]))
    return found


@lru_cache(100_000)
def costs_before(mark: str, after: Costs) -> Costs:
    """Least costs to the end from before a turn, for each state, given those from behind it."""
    return _with_inserts(tuple(min(cost for _, cost, _ in _edits(mark, state, after)) for state in range(4)))


def cheapest_edits(marks: str, after: Costs, state: int) -> tuple[str, int]:
    """Letters of the edits of some turns and the state behind them; ``after`` holds the costs from there to the end."""
    step = isqrt(len(marks)) + 1
    stored, costs = {len(marks): after}, after
    for at in reversed(range(len(marks))):
        costs = costs_before(marks[at], costs)
        if at % step == 0:
            stored[at] = costs
    letters = []
    for start in range(0, len(marks), step):
        end = min(start + step, len(marks))
        stretch = [stored[end]]
        for mark in reversed(marks[start:end]):
            stretch.append(costs_before(mark, stretch[-1]))
        for mark in marks[start:end]:
            here, behind = stretch.pop(), stretch[-1]
            while True:
                choices = [("I", 5 + here[NEXT[state]], NEXT[state]), *_edits(mark, state, behind)]
                letter, _, state = min(choice for choice in choices if choice[1] == here[state])
                letters.append(letter)
                if letter != "I":
                    break
    return "".join(letters), state


def missing_end(state: int) -> str:
    """Turns to insert at the end of a conversation."""
    return {SYSTEM: "II", USER: "I"}.get(state, "")


def repaired_lines(roles: list[str], texts: list[str], letters: str, state: int) -> Iterator[str]:
    """``role:text`` of each turn that the edits leave or insert."""
    at = 0
    for letter in letters:
        if letter == "K":
            state = KEPT[state, roles[at][0]]
            yield f"{roles[at]}:{texts[at]}"
        elif letter != "D":
            state = NEXT[state]
            yield f"{ROLES[state]}:{texts[at] if letter == 'R' else ''}"
        at += letter != "I"


def examine(turns: list[int | None], roles: list[str], texts: list[str], seen: Iterable[int] = ()) -> tuple[str, list[int]]:
    """A mark for each turn (``GONE`` or its role's initial, upper case if cut off) and the ``COUNTS``; ``seen`` has keys of earlier turns."""
    seen, marks = set(seen), []
    blank = duplicate = truncated = 0
    for role, text in zip(roles, texts):
        key, end = turn_key(role, text), text.rstrip(SPACE)[-1:]
        mark = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if not end or key in seen:
            blank, duplicate, mark = blank + (not end), duplicate + bool(end), GONE
        elif end not in ".!?":
            truncated, mark = truncated + 1, mark.upper()
        seen.add(key)
        marks.append(mark)
    illegal = sum(is_illegal(*pair) for pair in zip(roles, roles[1:]))
    known = {turn for turn in turns if turn is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return "".join(marks), [gaps, blank, duplicate, truncated, illegal]


def is_illegal(role: str, following: str) -> bool:
    return role[:1] + following[:1] not in ("su", "ua", "au")


def turn_key(role: str, text: str) -> int:
    return int.from_bytes(blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=8).digest(), "little", signed=True)


def _groups(batches: Iterator[pa.RecordBatch], turns: float = inf, chars: float = inf) -> Iterator[tuple[int | None, list, list, list]]:
    """Runs of rows of one conversation, cut at about so many turns or characters."""
    group, size = None, 0
    for batch in batches:
        for key, turn, role, text in zip(*(column.to_pylist() for column in batch.columns[:4])):
            if group is None or group[0] != key or len(group[1]) >= turns or size >= chars:
                if group:
                    yield group
                group, size = (key, [], [], []), 0
            for column, value in zip(group[1:], (turn, role, text)):
                column.append(value)
            size += len(text)
    if group:
        yield group


def _batches(rows: Iterator[tuple], schema: pa.Schema, chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of up to 1,000 rows and about so much text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == 1_000 or size > chars:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)


_PIECE = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (*COUNTS, "cost")), ("audit", pa.string()), ("repaired", pa.string())])


def repair(conversations: DataFrame) -> DataFrame:
    """Each conversation of (conv_id, turn, role, text) repaired: counts of its faults, ``cost``, ``audit``, ``repaired``, ``whole``, ``piece``.

    ``audit`` has the letter of every edit in order, ``repaired`` the lines ``role:text`` that result.  Faults are turns that
    are blank, repeat an earlier role and text, or stop without ``.``, ``!`` or ``?`` (the first that applies counts), turn numbers left
    out (``gaps``) and neighbouring roles out of order (``illegal``).

    Turns go by number, nulls first, then by role and text.  A null role or text is taken for a space, so its turn is
    blank or has a role to replace; rows without ``conv_id`` are one conversation.  A conversation of more than ``LONG_TURNS`` turns or
    ``LONG_CHARS`` characters comes in several rows with ``whole`` false: join texts in order of ``piece``, add up numbers.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    sizes = rows.groupBy(F.col("conv_id").alias("long_id")).agg(F.count("*").alias("turns"), F.sum(F.length("text")).alias("chars"))
    long = store(sizes.where((F.col("turns") > LONG_TURNS) | (F.col("chars") > LONG_CHARS)).select("long_id"), "long-conversations")
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    some = not long.isEmpty()
    short = rows.join(F.broadcast(long), is_long, "left_anti") if some else rows  # few can be long: each has its share of all rows

    def repair_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired():
            for key, turns, roles, texts in _groups(batches):
                marks, counts = examine(turns, roles, texts)
                letters, state = cheapest_edits(marks, END, EMPTY)
                letters += missing_end(state)
                yield key, *counts, edit_cost(letters, marks), letters, "\n".join(repaired_lines(roles, texts, letters, EMPTY))

        yield from _batches(repaired(), _PIECE)

    grouped = short.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    whole = map_batches(grouped, repair_whole, PIECES).select("*", F.lit(True).alias("whole"), F.lit(0).cast("long").alias("piece"))
    if not some:
        return whole
    return whole.unionByName(repair_long(rows.join(F.broadcast(long), is_long, "left_semi")).withColumn("whole", F.lit(False)))


def edit_cost(letters: str, marks: str) -> int:
    """Total cost of the edits of turns with these marks."""
    left = [letter for letter in letters if letter != "I"]
    late = sum(letter != "D" and mark.isupper() for letter, mark in zip(left, marks))
    return 2 * letters.count("D") + 5 * letters.count("I") + letters.count("R") + 5 * late


def repair_long(rows: DataFrame) -> DataFrame:
    """``repair`` for conversations of any length, in pieces; no task holds more than a few pieces' texts."""
    spread = F.struct(F.substring("text", 1, 50), F.monotonically_increasing_id())  # equal turns may lie in several pieces
    ordered = rows.repartitionByRange("conv_id", "turn", "role", spread).sortWithinPartitions("conv_id", "turn", "role", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        rows = ((key, first + at, turns, roles, texts, [*map(turn_key, roles, texts)]) for at, (key, turns, roles, texts) in enumerate(_groups(batches, PIECE_TURNS, PIECE_CHARS)))
        for row in rows:
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)], names)

    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int64())]
    names = ["conv_id", "piece", "turns", "roles", "texts", "keys"]
    pieces = store(map_batches(ordered, cut, "conv_id long, piece long, turns array<long>, roles array<string>, texts array<string>, keys array<long>"), "conversation-pieces")

    keys = pieces.select("conv_id", "piece", F.explode(F.array_distinct("keys")).alias("key"))
    shared = keys.groupBy(F.hash("conv_id").alias("of"), "key").agg(F.min("piece").alias("first"), F.count("*").alias("uses")).where("uses > 1")
    repeats = keys.withColumn("of", F.hash("conv_id")).join(shared, ["of", "key"]).where("piece > first").groupBy("piece").agg(F.collect_set("key").alias("seen"))
    pieces = pieces.join(repeats, "piece", "left")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                marks, counts = examine(row["turns"], row["roles"], row["texts"], row["seen"] or ())
                table = []
                for state in range(4):  # costs from every state to this one
                    costs = tuple(0 if state == end else inf for end in range(4))
                    for mark in reversed(marks):
                        costs = costs_before(mark, costs)
                    table += costs
                known = [turn for turn in row["turns"] if turn is not None]
                values = [row["conv_id"], row["piece"], marks, counts, table, min(known, default=None), max(known, default=None), row["roles"][0], row["roles"][-1]]
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values, summary)], [str(at) for at in range(9)])

    summary = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.int64(), pa.int64(), pa.string(), pa.string()]
    schema = "conv_id long, piece long, marks string, counts array<long>, table array<double>, low long, high long, first string, last string"
    known = store(map_batches(pieces.select("conv_id", "piece", "turns", "roles", "texts", "seen"), summarise, schema), "conversation-marks")

    def join_backwards(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("piece", ignore_index=True)
        after, found = END, []
        for table in reversed(pieces["table"].tolist()):
            found.append(list(after))
            after = tuple(min(table[4 * end + state] + after[end] for end in range(4)) for state in range(4))
        counts, before = [], None
        for low, high, first, last, each in zip(*(pieces[name].astype(object).where(pieces[name].notna(), None) for name in ("low", "high", "first", "last", "counts"))):
            each = [int(count) for count in each]
            if before:
                each[0] += max(int(low) - before[0] - 1, 0) if low is not None and before[0] is not None else 0
                each[4] += is_illegal(before[1], first)
            before = (int(high) if high is not None else before and before[0], last)
            counts.append(each)
        return pd.DataFrame({"piece": pieces["piece"], "after": found[::-1], "counts": counts, "is_last": pieces["piece"] == pieces["piece"].max()})

    ends = known.select("conv_id", "piece", "counts", "table", "low", "high", "first", "last").groupBy("conv_id")
    ends = ends.applyInPandas(join_backwards, "piece long, after array<double>, counts array<long>, is_last boolean")
    known = store(known.select("conv_id", "piece", "marks").join(ends, "piece"), "conversation-costs")

    @F.udf("array<int>")
    def states_behind(marks, after):
        return [cheapest_edits(marks, tuple(after), state)[1] for state in range(4)]

    def join_forwards(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("piece", ignore_index=True)
        state, found = EMPTY, []
        for behind in pieces["behind"]:
            found.append(state)
            state = int(behind[state])
        return pd.DataFrame({"piece": pieces["piece"], "state": found})

    starts = known.select("conv_id", "piece", states_behind("marks", "after").alias("behind")).groupBy("conv_id").applyInPandas(join_forwards, "piece long, state int")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                letters, state = cheapest_edits(row["marks"], tuple(row["after"]), row["state"])
                letters += missing_end(state) if row["is_last"] else ""
                lines = "\n".join(repaired_lines(row["roles"], row["texts"], letters, row["state"]))
                values = [row["conv_id"], *row["counts"], edit_cost(letters, row["marks"]), letters, lines or None, row["piece"]]
                yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(values, [*_PIECE, pa.field("piece", pa.int64())])], [*_PIECE.names, "piece"])

    rows = pieces.select("piece", "roles", "texts").join(known.join(starts, "piece"), "piece")
    return map_batches(rows, emit, PIECES + ", piece long")
