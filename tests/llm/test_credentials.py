"""Secret spans against plain patterns, and ownership over a made-up corpus (no credential is real)."""

import hashlib
import re

from pyspark.sql import functions as F

from inkwell.llm.credentials import scan_secrets

KEY = "Zx81Qw7rT5yU3iOp9AsD"
EXAMPLE = "Ab12Cd34Ef56Gh78Ij90"
TEXTS = [f'api_key = "{KEY}"', f"see {KEY} here", "AKIA" + "X" * 16 + " AKIASHORT", "a" * 23 + " " + "0f" * 12,
         "é TOKEN: token: abcdefgh", "pasſword=abcdef secret=abc", None, "", f"{'w ' * 50_000}passwd:{'q' * 6}"]


def plain(text):
    found = []
    for order, (kind, pattern, group, least) in enumerate((
            ("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
            ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24))):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text, re.ASCII)
                  if len(m[group]) >= least]
    return [name for _, _, name in sorted(found)]


def test_spans(spark):
    rows = [(n, text, "mine", "x") for n, text in enumerate(TEXTS)]
    rows += [(100 + n, f"copy of {EXAMPLE}", f"other{n}", None) for n in range(9)] + [(None, KEY, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, spans string").repartition(4)
    got = {row.doc_id: row for row in scan_secrets(docs, F.col("source"), F.col("source")).collect()}
    assert len(got) == len(rows)
    for n, text in enumerate(TEXTS):
        base = plain(text or "")
        assert got[n].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert got[n].n_assign + got[n].n_access + got[n].n_hex == len(base)
        assert [s for s in got[n].spans.split(",") if s and not s.startswith("owned")] == base
    assert got[1].spans == "owned:4:24" and got[None].spans == "owned:0:20"
    assert got[105].spans == "" and got[105].n_copied == 1 and got[105].most_repositories == 9
    assert scan_secrets(docs.limit(0), F.col("source"), F.col("source")).count() == 0


def test_keys_in_one_case(spark):
    # Made-up keys: upper-case hexadecimal, base32, and lower-case letters with digits.
    keys = ["9F3A7C01E5B82D46F0A9", "MZXW6YTBOI5DK3LQ7NSA", "q7w3zx81rt5yu9iop2ks"]
    rows = [(n, f"see {key} here", "mine") for n, key in enumerate(keys)]
    rows += [(10 + n, "see K5QXE2LTMVZGC7DFNB4A here", f"other{n}") for n in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {row.doc_id: row.spans for row in scan_secrets(docs, F.col("source"), F.col("source")).collect()}
    assert got == {n: "owned:4:24" if n < 3 else "" for n, *_ in rows}


def test_repeated_rows_each_get_the_same_result(spark):
    rows = [(1, f"api_key = '{KEY}'", "mine")] * 3 + [(2, f"see {KEY}", "mine")] * 2 + [(None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = sorted((str(row.doc_id), row.spans.split(",")[0]) for row in scan_secrets(docs, F.col("source"), F.col("source")).collect())
    assert got == [("1", "assign:0:31")] * 3 + [("2", "owned:4:24")] * 2 + [("None", "")] * 2
