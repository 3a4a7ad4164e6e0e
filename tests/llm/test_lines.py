"""Repeated lines against a dictionary of all lines."""

import hashlib
import random

from inkwell.llm.lines import document_lines, remove_repeated_lines

BLANKS = " \t\n\v\f\r"


def key_of(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def expected(texts):
    holders = {}
    for doc in sorted(texts):
        for line in (texts[doc] or "").split("\n"):
            holders.setdefault(key_of(line), set()).add(doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if len(key_of(line)) < 10 or len(holders[key_of(line)]) < 2 or min(holders[key_of(line)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_against_all_lines(spark, tmp_path):
    rng = random.Random(3)
    pool = ["Home | About | Contact", " home | about | CONTACT\t", "short one", "exactly 10", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ",
            "ééééééééé", "", "  ", "a line\rwith a return", "\xa0a hard space stays"]
    texts = {doc: "\n".join(rng.choices(pool + [f"this line is number {rng.random()}"], k=rng.randint(1, 12)))
             for doc in range(0, 900, 3)}
    texts |= {901: None, 902: "", 903: "\n", 904: texts[3], 905: "x" * 500_000, 906: "own line twice\nown line twice",
              907: "X" * 500_000 + "\r\n" + "a new line\n" * 20_000}
    rows = [(doc, text, "clash", 1) for doc, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string, gone int").repartition(7)
    got = {row.doc_id: tuple(row[1:]) for row in remove_repeated_lines(docs).collect()}
    assert got == expected(texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in document_lines(spark, str(tmp_path)).collect():
        assert row.kept_sha256 == hashlib.sha256(got[row.doc_id][0].encode()).hexdigest()


def test_repeated_rows_and_missing_ids(spark):
    line = "the same line in every row"
    docs = spark.createDataFrame([(2, line), (2, line), (None, line), (None, line), (5, line)], "doc_id long, text string")
    got = sorted(((row.doc_id or 0, row.text) for row in remove_repeated_lines(docs).collect()))
    assert got == [(0, line), (0, line), (2, line), (2, line), (5, "")]
    assert remove_repeated_lines(docs.limit(0)).count() == 0
