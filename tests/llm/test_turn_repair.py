"""Repairs against a search through all edits of short conversations."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from talentlake.llm import turn_repair
from talentlake.llm.turn_repair import find_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place int, audit string"
SPACE = " \t\n\x0b\f\r"


def _conversations() -> list[tuple]:
    """Made-up turns for the test, with every kind of damage."""
    rng = np.random.default_rng(3)
    roles = ["user", "assistant", "system", "tool", "", None, "user", "assistant"]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Fine. ", "then", "Ok.", "so.", "well?"]
    rows = []
    for conv in range(150):
        for _ in range(rng.integers(1, 6)):
            turn = None if rng.random() < 0.1 else int(rng.integers(0, 7))
            rows.append((conv, turn, roles[rng.integers(0, 8)], texts[rng.integers(0, 12)], 1, "x"))
    rows += [(None, 2**60 + 1, "user", "Big.", 1, "x"), (None, 2**60 + 3, "assistant", "Numbers.", 1, "x")]
    rows += [(200, t, "user" if t % 2 == 0 else "assistant", "Same." if t > 5 else f"New {t}.", 1, "x") for t in range(9)]
    return rows


def _cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[str]]:
    """The best of all edits, tried one by one: rows are ``role, text, fault``."""
    best = None

    def go(at: int, cost: int, edits: str, kept: list[str]) -> None:
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(k[:1] or "?" for k in kept)):
            best = min(best or (cost, edits, kept), (cost, edits, kept))
        if not re.fullmatch("s?(ua)*u?", "".join(k[:1] or "?" for k in kept)):
            return
        if edits[-3:] != "III":
            for role in ("user:", "assistant:"):
                go(at, cost + 2, edits + "I", [*kept, role])
        if at < len(rows):
            role, text, fault = rows[at]
            go(at + 1, cost + 3, edits + "D", kept)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                go(at + 1, cost + more, edits + "K", [*kept, f"{role}:{text}"])
                for new in ("user", "assistant"):
                    go(at + 1, cost + 2 + more, edits + "R", [*kept, f"{new}:{text}"])

    go(0, 0, "", [])
    return best


def _expected(conv, rows) -> tuple:
    rows = sorted((r[1] is not None, r[1] or 0, r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in rows)
    seen, faulty = set(), []
    for _, _, role, text in rows:
        last = text.rstrip(SPACE)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else ""
        seen.add((role, text))
        faulty.append((role, text, fault))
    turns = {turn for numbered, turn, *_ in rows if numbered}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    initials = [role[:1] for role, *_ in faulty]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits, kept = _cheapest(faulty)
    count = lambda kind: sum(f == kind for *_, f in faulty)
    return (conv, gaps, count("blank"), count("duplicate"), count("truncated"), illegal, cost, edits, sha256("\n".join(kept).encode()).hexdigest())


def _by_id(rows):
    return sorted(map(tuple, rows), key=lambda r: (r[0] is not None, r[0] or 0))


def test_repairs_equal_a_search_through_all_edits(spark):
    rows = _conversations()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(999,), (3,)], "conv_id long")
    groups = groupby(_by_id(rows), key=lambda r: r[0])
    expected = [_expected(conv, list(group)) for conv, group in groups] + [(999, 0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())]
    repairs = find_repairs(turns, ids)
    assert _by_id(repairs.collect()) == _by_id(expected)

    mended = repaired_turns(turns, repairs).orderBy("place").groupBy("conv_id")
    lines = {r["conv_id"]: r["lines"] for r in mended.agg(F.sort_array(F.collect_list(F.struct("place", F.concat("role", F.lit(":"), "text").alias("line")))).alias("lines")).collect()}
    for conv, *_, digest in expected:
        text = "\n".join(line["line"] for line in lines.get(conv, []))
        assert sha256(text.encode()).hexdigest() == digest


def test_long_conversations_give_the_same_edits_when_they_spill(monkeypatch):
    def edits() -> tuple:
        found = turn_repair._Alignment()
        for k in range(1000):
            found.add("uasx"[k * k % 7 % 4], k % 13 == 0, k % 5 == 0, "user", f"text {k}")
        return found.end()

    whole = edits()
    monkeypatch.setattr(turn_repair, "SPILL_BYTES", 64)
    assert edits() == whole and len(whole[1]) >= 1000


def test_no_turns_give_no_repairs(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert find_repairs(nothing).count() == 0
