"""Conversation repair against trying all edits, on chat turns made up for the test."""

from __future__ import annotations

import random
import re

from quayside.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, piece string"
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
TEXTS = ["One.", "Two!", "Three?", "cut off", "", " \n", "Four.", None, "Five. ", "Ünï."]


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, letters and lines of the best of all edits with up to three inserts in a row."""
    seen: set = set()
    turns = []
    for role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        turns.append((role, text, not end or (role, text) in seen, 5 * (end not in tuple(".!?"))))
        seen.add((role, text))
    best = [(2 * len(turns), "D" * len(turns), "")]

    def go(at: int, order: str, cost: int, letters: str, lines: list[str]) -> None:
        if cost > best[0][0] or not re.fullmatch("s?(ua)*u?", order):
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", order):
            best[0] = min(best[0], (cost, letters, "\n".join(lines)))
        for role in ("user", "assistant") if not letters.endswith("III") else ():
            go(at, order + role[0], cost + 5, letters + "I", [*lines, f"{role}:"])
        if at < len(turns):
            role, text, gone, late = turns[at]
            go(at + 1, order, cost + 2, letters + "D", lines)
            if not gone:
                go(at + 1, order + (role[:1] or "?"), cost + late, letters + "K", [*lines, f"{role}:{text}"])
                for other in ("user", "assistant"):
                    go(at + 1, order + other[0], cost + late + 1, letters + "R", [*lines, f"{other}:{text}"])

    go(0, "", 0, "", [])
    return best[0]


def made_up_turns() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for conversation in range(150):
        for turn in range(rng.randint(1, 6)):
            number = None if rng.random() < 0.1 else 2 * turn if rng.random() < 0.1 else turn
            rows.append((conversation or None, number, rng.choice(ROLES), rng.choice(TEXTS), "clash", "clash"))
    return rows


def repaired(spark, rows) -> dict:
    """Result of each conversation, its pieces put together."""
    parts: dict = {}
    for row in sorted(conversations.repair(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda row: row.piece):
        parts.setdefault(row.conv_id, []).append(row)
    return {
        key: (
            sum(row.cost for row in found),
            "".join(row.audit for row in found),
            "\n".join(row.repaired for row in found if row.repaired),
            *(sum(row[name] for row in found) for name in conversations.COUNTS),
        )
        for key, found in parts.items()
    }


def test_repairs_are_the_cheapest_whole_and_in_pieces(spark, monkeypatch):
    rows = made_up_turns()
    whole = repaired(spark, rows)
    groups: dict = {}
    for key, turn, role, text, *_ in rows:
        groups.setdefault(key, []).append((-1 if turn is None else turn, " " if role is None else role, " " if text is None else text))
    for key, turns in groups.items():
        turns = sorted(turns, key=lambda turn: (turn[0], turn[1].encode(), turn[2].encode()))
        assert whole[key][:3] == cheapest([turn[1:] for turn in turns])
        known = {turn for turn, *_ in turns if turn >= 0}
        assert whole[key][3] == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert whole[key][7] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    monkeypatch.setattr(conversations, "LONG_TURNS", 2)
    monkeypatch.setattr(conversations, "PIECE_TURNS", 2)
    assert repaired(spark, rows) == whole


def test_conversation_of_equal_turns_spreads_over_pieces(spark):
    """Made-up case: 2,500 copies of one turn, of which one can stay."""
    found = repaired(spark, [(7, 0, "user", "Same.", None, None)] * 2500)[7]
    assert found == (5000, "D" * 2500, "", 0, 0, 2499, 0, 2499)


def test_no_turns(spark):
    assert conversations.repair(spark.createDataFrame([], SCHEMA)).collect() == []
