"""Repair of chat conversations whose turns are missing, repeated, cut off or in a wrong role.

A sound conversation may open with a system turn; user and assistant turns then
alternate, and the assistant has the last word.  Turns are kept, deleted, given
another role or inserted, at the least cost.

Every way to repair a conversation is a path through a graph without cycles,
whose nodes are the last role after each turn, and its weight is one integer.
The high digits hold the cost.  The low digits hold the letters of the edits,
each at its own place, with zeros behind the last.  The smaller of two integers is
therefore the cheaper path, or of equally cheap ones the first in the alphabet.
Conversations are read as streams: a task holds no texts, but the hash of the
repaired text along each path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import xxhash
from pyspark.sql import DataFrame, functions as F

from inkwell.llm.rows import map_rows

BLANKS = " \t\n\v\f\r"
# Edits in alphabetical order; their place here is their digit, and zero means no edit.
EDITS = "\0DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
BITS = 3
# Turns between two checks for edits that all paths share. A turn adds three edits at most: itself and two insertions.
STRETCH = 64
# Two insertions and a deletion turn any last role into any other, so a path that costs more than that above the
# cheapest can't win any more.
LARGEST_LEAD = 2 * COSTS[INSERT] + COSTS[DELETE]
# The role that follows each last role. A system turn can only be kept, as the first.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


class Path(NamedTuple):
    """The best edits that end with one role: their weight, their number and the hash of the turns."""

    weight: int
    length: int
    digest: object


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self, stretch: int = STRETCH):
        self.stretch, self.turns, self.settled = stretch, 0, ""
        self.width = BITS * (3 * stretch + 2)
        self.best = {"": Path(0, 0, hashlib.sha256())}
        self._insert()

    def _offer(self, found: dict, last: str, path: Path, edit: int, extra: int, new: str, line: str | None) -> None:
        weight = (path.weight + (COSTS[edit] + extra << self.width)
                  + (edit << self.width - BITS * (path.length + 1)))
        if new not in found or weight < found[new].weight:
            digest = path.digest
            if line is not None:
                digest = digest.copy()
                digest.update((line if last == "" else "\n" + line).encode())
            found[new] = Path(weight, path.length + 1, digest)

    def _insert(self) -> None:
        for _ in range(2):
            for last, path in list(self.best.items()):
                self._offer(self.best, last, path, INSERT, 0, NEXT[last], ROLES[NEXT[last]] + ":")

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        """Take the next turn, which may have to be deleted."""
        found: dict[str, Path] = {}
        extra = TRUNCATED_COST * truncated
        for last, path in self.best.items():
            self._offer(found, last, path, DELETE, 0, last, None)
            if not must_go:
                if role[:1] == NEXT[last] or (last, role[:1]) == ("", "s"):
                    self._offer(found, last, path, KEEP, extra, role[:1], f"{role}:{text}")
                self._offer(found, last, path, REROLE, extra, NEXT[last], f"{ROLES[NEXT[last]]}:{text}")
        self.best = found
        self._insert()
        self.turns += 1
        if self.turns % self.stretch == 0:
            self._settle()

    def _settle(self) -> None:
        """Drop paths that can't win, set aside the edits that the others begin with, and make room for the next."""
        least = min(path.weight for path in self.best.values()) >> self.width
        self.best = {last: path for last, path in self.best.items() if path.weight >> self.width <= least + LARGEST_LEAD}
        low = (1 << self.width) - 1
        digits = [path.weight & low for path in self.best.values()]
        differing = max((one ^ digits[0]).bit_length() for one in digits)
        shared = min((self.width - differing) // BITS, *(path.length for path in self.best.values()))
        self.settled += letters(digits[0], self.width, shared)
        longest = max(path.length for path in self.best.values()) - shared
        width = BITS * (longest + 3 * self.stretch)
        rest = self.width - BITS * shared
        self.best = {
            last: Path((path.weight >> self.width << width)
                       + ((path.weight & (1 << rest) - 1) << width >> rest), path.length - shared, path.digest)
            for last, path in self.best.items()}
        self.width = width

    def result(self) -> tuple[int, str, str]:
        """The cost, the edits and the hash of the repaired turns."""
        path = min((self.best[last] for last in ("", "a") if last in self.best), key=lambda path: path.weight)
        return (path.weight >> self.width, self.settled + letters(path.weight, self.width, path.length),
                path.digest.hexdigest())


def letters(weight: int, width: int, length: int) -> str:
    """The first ``length`` edits in the low ``width`` bits of a weight."""
    return "".join(EDITS[weight >> width - BITS * (k + 1) & (1 << BITS) - 1] for k in range(length))


def repair(turns: Iterable[tuple[int | None, str, str]]) -> tuple:
    """Faults and the cheapest repair of one conversation, from its ``turn, role, text`` in order."""
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    found, seen, numbers, illegal, before = Repair(), set(), [None, None, 0], 0, None
    for turn, role, text in turns:
        said, key = text.rstrip(BLANKS), xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}".encode())
        fault = ("blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add(key)
        if fault:
            counts[fault] += 1
        found.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        if turn is not None:
            first, last, distinct = numbers
            numbers = [turn if first is None else first, turn, distinct + (turn != last)]
    first, last, distinct = numbers
    gaps = last - first + 1 - distinct if distinct else 0
    return gaps, *counts.values(), illegal, *found.result()


def find_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """How to repair each conversation of ``turns`` (``conv_id, turn, role, text``), one row for each.

    Turns are taken by number, those without one first, and within one number
    by role and text.  A null role or text counts as one space.  ``gaps`` are
    missing numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault; ``illegal`` counts neighbours whose roles may not follow
    each other.  ``audit`` has one letter for each edit: D(elete), I(nsert),
    K(eep) or R(erole).  ``repaired_sha256`` hashes the repaired turns, as lines of
    ``role:text``.  Conversations that only ``conversations`` (``conv_id``) names have no turns.
    """
    rows = turns.select("conv_id", F.lit(True).alias("real"), F.col("turn").cast("bigint").alias("turn"),
                        *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    if conversations is not None:
        none = F.lit(None)
        rows = rows.union(conversations.select("conv_id", F.lit(False), none.cast("bigint"), none.cast("string"),
                                               none.cast("string")))

    def repaired(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(found, key=itemgetter(0)):
            yield key, *repair(row[2:] for row in group if row[1])

    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_rows(dealt, repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps bigint, "
                                     "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
                                     "audit string, repaired_sha256 string")


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns ``conv_id, turn, role, text``, numbered from 0, by the ``audit`` of ``find_repairs``."""
    none = F.lit(None)
    rows = repairs.select("conv_id", F.lit(0).alias("kind"), none.cast("bigint").alias("turn"), none.cast("string").alias(
        "role"), F.col("audit").alias("text")).union(
            turns.select("conv_id", F.lit(1), F.col("turn").cast("bigint"),
                         *(F.coalesce(name, F.lit(" ")) for name in ("role", "text"))))

    def repaired(found: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(found, key=itemgetter(0)):
            last, number = "", 0
            for edit in next(group)[4]:
                role, text = ("", "") if edit == "I" else next(group)[3:]
                if edit != "D":
                    role = role if edit == "K" else ROLES[NEXT[last]]
                    yield key, number, role, text
                    last, number = role[:1], number + 1

    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")
    return map_rows(dealt, repaired, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn bigint, "
                                     "role string, text string")
