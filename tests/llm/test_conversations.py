"""Repairs of conversations against a search through all edits. All chat turns here are made up for the test."""

import hashlib
import random
import re

from inkwell.llm.conversations import Repair, apply_repairs, find_repairs, repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def all_repairs(turns):
    """Every ``cost, audit, lines`` with up to two insertions at each place, and whether it is sound."""
    seen, ways = set(), [(0, "", [])]

    def with_inserts(found):
        more = found
        for _ in range(2):
            more = [(c + 2, a + "I", lines + [f"{role}:"]) for c, a, lines in more for role in ("user", "assistant")]
            found = found + more
        return found

    for _, role, text in turns:
        words = text.strip(" \t\n\v\f\r")
        must_go = not words or (role, text) in seen
        seen.add((role, text))
        cut = not must_go and words[-1] not in ".!?"
        ways = [way for c, a, lines in with_inserts(ways) for way in [
            (c + 3, a + "D", lines), *([] if must_go else [
                (c + cut, a + "K", lines + [f"{role}:{text}"]),
                (c + 2 + cut, a + "R", lines + [f"user:{text}"]),
                (c + 2 + cut, a + "R", lines + [f"assistant:{text}"])])]]
        ways = [way for way in ways if re.fullmatch("(s?(ua)*u?)", "".join(line[0] for line in way[2]))]
    return [way for way in with_inserts(ways) if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in way[2]))]


def test_against_all_edits():
    rng = random.Random(4)
    for _ in range(400):
        turns = [(k, rng.choice(["user", "assistant", "system", " ", "tool", "u"]),
                  rng.choice(["Yes.", "No", "Why? ", "", "\t", "Fine!", f"{rng.random()}."])) for k in range(rng.randint(0, 4))]
        cost, audit, lines = min(all_repairs(turns))
        assert repair(turns)[5:] == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()), turns


def test_long_conversations_settle_edits():
    rng = random.Random(5)
    turns = [(k, rng.choice(["user", "user", "assistant"]), f"{k}.") for k in range(3_000)]
    found, whole = Repair(), Repair(stretch=4_000)
    for _, role, text in turns:
        found.add(role, text, False, False)
        whole.add(role, text, False, False)
    assert found.result() == whole.result()
    assert found.width < 3 * 3 * 500


def test_tables(spark):
    good = [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hello!"), (1, 5, "assistant", "Hello!")]
    odd = [(2, None, None, None), (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (3, None, "system", "Be kind."),
           (4, 0, "user", "x" * 300_000)]
    turns = spark.createDataFrame([(*row, "clash") for row in good + odd], SCHEMA).repartition(4)
    repairs = find_repairs(turns, spark.createDataFrame([(1,), (9,), (9,)], "conv_id long"))
    got = {row.conv_id: tuple(row[1:8]) for row in repairs.collect()}
    assert got == {1: (3, 0, 1, 0, 1, 3, "KKD"), 2: (0, 1, 1, 0, 2, 8, "DKDI"), 3: (0, 0, 0, 0, 0, 3, "D"),
                   4: (0, 0, 0, 1, 0, 3, "D"), 9: (0, 0, 0, 0, 0, 0, "")}
    repaired = {}
    for row in apply_repairs(turns, repairs).orderBy("conv_id", "turn").collect():
        repaired.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    for row in repairs.collect():
        lines = "\n".join(repaired.get(row.conv_id, []))
        assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert find_repairs(turns.limit(0)).count() == 0
