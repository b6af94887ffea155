"""Repairs of damaged conversations with the fewest edits.

A conversation should be an optional system turn, then user and assistant in turn. Its rows are sent to
one partition, sorted by turn, and streamed: an alignment against that pattern goes from batch to batch with one
candidate per state of the pattern, so memory does not grow with the conversation. Of each row it keeps four
bytes that lead back to the edits, which go to a spill file when a conversation is very long.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from tempfile import TemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.tables import stored

SPILL_BYTES = 1 << 24
SPACE = " \t\n\x0b\f\r"

# States of the pattern: nothing kept yet, and the last kept role.
START, SYSTEM, USER, ASSISTANT = range(4)
_ROLE = {USER: b"user:", ASSISTANT: b"assistant:"}
#: The state that an inserted or renamed turn leads to.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: The state that a kept turn leads to, by its role's initial.
_KEEP = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Edits of a row in ASCII order. An insertion stands before the row; next to a deletion it comes later, which reads smaller.
_EDITS = ("D", "IK", "IR", "K", "R")
#: Insertions that complete what is kept.
_ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
DELETE, CHANGE = 3, 2


def _moves(initial: str, unusable: bool, truncated: bool) -> list[tuple[int, int, int, int]]:
    """``state, next state, edit, cost`` of everything that can be done with a row."""
    moves = [(s, s, 0, DELETE) for s in range(4)]
    if not unusable:
        keep = _KEEP.get(initial, {})
        for s in range(4):
            after = _NEXT[s]
            moves += [(s, keep[after], 1, CHANGE + truncated)] if after in keep else []
            moves += [(s, _NEXT[after], 2, 2 * CHANGE + truncated), (s, after, 4, CHANGE + truncated)]
            moves += [(s, keep[s], 3, truncated)] if s in keep else []
    return moves


_MOVES = {(i, u, t): _moves(i, u, t) for i in ("s", "u", "a", "") for u in (False, True) for t in (False, True)}


class _Alignment:
    """One conversation: the cheapest, then ASCII-least, edits that lead to each state, and the digest of what they keep."""

    def __init__(self):
        self.best = {START: (0, 0, sha256())}  # state: cost, rank among equal costs, digest
        self.back, self.spill = bytearray(), None

    def add(self, initial: str, unusable: bool, truncated: bool, role: str, text: str) -> None:
        found: dict[int, tuple] = {}
        for state, after, edit, cost in _MOVES[initial if initial in _KEEP else "", unusable, truncated]:
            if state in self.best:
                so_far = self.best[state]
                way = (so_far[0] + cost, so_far[1], edit, state)
                if after not in found or way < found[after]:
                    found[after] = way
        ranks = {state: k for k, state in enumerate(sorted(found, key=lambda s: found[s][1:3]))}
        best, back = {}, bytearray(4)
        for state, (cost, _, edit, before) in found.items():
            back[state] = edit << 2 | before
            digest = self.best[before][2]
            if edit:
                lines = [_ROLE[_NEXT[before]]] if edit in (1, 2) else []
                lines.append((role.encode() + b":" if edit in (1, 3) else _ROLE[state]) + text.encode())
                digest = digest.copy()
                digest.update((b"\n" if before != START else b"") + b"\n".join(lines))
            best[state] = (cost, ranks[state], digest)
        self.best = best
        self.back += back
        if len(self.back) >= SPILL_BYTES:
            if self.spill is None:
                self.spill = TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
            self.spill.write(self.back)
            self.back = bytearray()

    def _blocks(self) -> Iterator[bytes]:
        """The way back, last block first."""
        yield self.back
        if self.spill is not None:
            for start in range(self.spill.tell() - SPILL_BYTES, -1, -SPILL_BYTES):
                self.spill.seek(start)
                yield self.spill.read(SPILL_BYTES)
            self.spill.close()

    def end(self) -> tuple[int, str, str]:
        """Cost, edits and digest of the best repair."""
        cost, _, state = min((cost + CHANGE * len(_ENDING[s]), rank, s) for s, (cost, rank, _) in self.best.items())
        digest, ending = self.best[state][2].copy(), _ENDING[state]
        if ending:
            digest.update(b"\nuser:\nassistant:" if len(ending) == 2 else b"\nassistant:")
        edits = bytearray(ending.encode())
        for block in self._blocks():
            for k in range(len(block) - 4, -1, -4):
                edit, state = block[k + state] >> 2, block[k + state] & 3
                edits += _EDITS[edit][::-1].encode()
        edits.reverse()
        return cost, edits.decode(), digest.hexdigest()


class _Conversation:
    """Counts and alignment of one conversation, row by row."""

    def __init__(self, key: str | None):
        self.key, self.align = key, _Alignment()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.turns = 0
        self.first = self.last = self.before = None

    def add(self, turn: str | None, role: str, text: str, fault: str | None) -> None:
        if self.before == (turn, role, text) and fault != "blank":
            fault = "duplicate"
        if self.before is not None and self.before[1][:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        if turn is not None and (self.before is None or self.before[0] != turn):
            self.turns += 1
            self.first, self.last = self.first if self.turns > 1 else int(turn), int(turn)
        if fault:
            self.faults[fault] += 1
        self.before = (turn, role, text)
        self.align.add(role[:1], fault in ("blank", "duplicate"), fault == "truncated", role, text)

    def end(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        cost, edits, digest = self.align.end()
        return (self.key, gaps, *self.faults.values(), self.illegal, cost, edits, digest)


_REPAIRS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    now: _Conversation | None = None
    for batch in batches:
        done = []
        for key, is_turn, turn, role, text, fault in zip(*(batch[c] for c in ("conv_id", "is_turn", "turn", "role", "text", "fault"))):
            if now is None or key != now.key:
                done += [now.end()] if now else []
                now = _Conversation(key)
            if is_turn:
                now.add(turn, role, text, fault)
        yield pd.DataFrame(done, columns=_REPAIRS)
    if now:
        yield pd.DataFrame([now.end()], columns=_REPAIRS)


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    key, edits, at, place, last = object(), "", 0, 0, START

    def inserted(rows: list) -> None:
        nonlocal at, place, last
        while edits[at : at + 1] == "I":
            last = _NEXT[last]
            rows.append((key, place, _ROLE[last][:-1].decode(), ""))
            at, place = at + 1, place + 1

    for batch in batches:
        rows: list[tuple] = []
        for conv, is_turn, role, text in zip(*(batch[c] for c in ("conv_id", "is_turn", "role", "text"))):
            if not is_turn:  # the edits of a conversation come before its turns
                key, edits, at, place, last = conv, text, 0, 0, START
                inserted(rows)
                continue
            if edits[at] != "D":
                last = _NEXT[last] if edits[at] == "R" else _KEEP[role[:1]][last]
                rows.append((key, place, _ROLE[last][:-1].decode() if edits[at] == "R" else role, text))
                place += 1
            at += 1
            inserted(rows)
        yield pd.DataFrame(rows, columns=["conv_id", "place", "role", "text"])


def _filled(turns: DataFrame) -> DataFrame:
    """The turns with null roles and texts read as one space."""
    return turns.select("conv_id", F.lit(True).alias("is_turn"), "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def _streamed(rows: DataFrame) -> DataFrame:
    """Each conversation in one partition, its turns in order. Ids and turns go as text, since pandas keeps numbers beside nulls as floats."""
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "is_turn", "turn", "role", "text")]
    return rows.repartition("conv_id").sortWithinPartitions(*order).withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")})


def _fault(repeated: Column) -> Column:
    """A turn's first fault, but for repeats within one turn number."""
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    return F.when(end == "", "blank").when(repeated, "duplicate").when(~end.isin(".", "!", "?"), "truncated")


def find_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id``; ``gaps``, the missing turn numbers; how many turns are ``blank``, a ``duplicate`` of an earlier one or ``truncated``,
    each counted once, by its first fault; ``illegal``, neighbours whose roles may not follow each other; ``cost``; ``audit``, the initials of the
    edits (keep, rename, delete, insert) in order, of equally cheap ones the ASCII-least; and the digest of the repaired
    ``role:text`` lines. Blank and duplicate turns are always deleted.

    Turns without a number come first; those of equal number follow by role and text. Null roles and texts count as one
    space, and null ids as one conversation. Conversations named in ``conversations`` (``conv_id``) that have no turn get zeros and an
    empty audit. Other columns are ignored, and an empty table gives an empty result.
    """
    rows = _filled(turns)
    content = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    often = rows.groupBy("conv_id", content.alias("content")).agg(F.min(place).alias("first"), F.count("role").alias("n")).where("n > 1").drop("n")
    often = stored(often, "repeated-turns").withColumnRenamed("conv_id", "of")  # written first, so that Spark knows its size
    rows = rows.withColumn("content", content)
    rows = rows.join(often, (rows["content"] == often["content"]) & rows["conv_id"].eqNullSafe(often["of"]), "left")
    later = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    rows = rows.select("conv_id", "is_turn", "turn", "role", "text", _fault(later).alias("fault"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn")).distinct(), allowMissingColumns=True)
    longs = ", ".join(f"{c} long" for c in _REPAIRS[1:7])
    found = _streamed(rows).mapInPandas(_find, f"conv_id string, {longs}, audit string, repaired_sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations, ``conv_id, place, role, text``, from the turns and what ``find_repairs`` found for them."""
    edits = repairs.select("conv_id", F.lit(False).alias("is_turn"), F.col("audit").alias("text"))
    rows = _streamed(_filled(turns).unionByName(edits, allowMissingColumns=True))
    found = rows.mapInPandas(_apply, "conv_id string, place long, role string, text string")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
