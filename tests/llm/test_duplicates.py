"""Exact duplicates against a dictionary of texts."""

import hashlib
from collections import defaultdict

import numpy as np

from inkwell.llm.duplicates import build_filter, keep_one_of_each, merge_filters

SCHEMA = "doc_id long, text string, keep_id string"


def test_groups(spark):
    texts = ["Once", "oNCE", "once ", "", None, "É", "é", "x" * 300_000, "X" * 300_000] + ["hot"] * 500
    rows = [(key * 7 % len(texts), text, "clash") for key, text in enumerate(texts)]
    groups = defaultdict(list)
    lower = {key: (text or "").encode().lower() for key, text, _ in rows}
    for key, data in lower.items():
        groups[data].append(key)
    got = keep_one_of_each(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows)
    for row in got:
        same = groups[lower[row.doc_id]]
        assert tuple(row) == (row.doc_id, max(same), len(same), row.doc_id == max(same),
                              hashlib.sha256(lower[row.doc_id]).hexdigest())


def test_empty_table_and_null_id(spark):
    assert keep_one_of_each(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = keep_one_of_each(spark.createDataFrame([(None, "a", ""), (3, "a", ""), (None, "b", "")], SCHEMA)).collect()
    assert {(row.doc_id, row.keep_id, row.kept) for row in rows} == {(None, 3, False), (3, 3, True), (None, None, True)}


def test_filters_merge_without_loss():
    values = np.array([5, 5, 9, 1 << 40, (1 << 63) + 3, 7], np.uint64)
    merged = merge_filters([build_filter(values[:4]), build_filter(values[4:]), build_filter(values[2:4])])
    assert merged.tolist() == [5, 9, 1 << 40]
