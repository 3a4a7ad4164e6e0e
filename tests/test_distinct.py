"""Totals with several distinct counts: exact, with NULL groups, and without repeated rows."""

import pytest
from pyspark.sql import functions as F

from inkwell.operators.distinct import totals_with_distinct


def test_counts_of_null_groups_and_of_no_rows(spark):
    rows = spark.createDataFrame([(1, 5, "a", 2), (1, 5, "b", None), (None, 6, "a", None), (None, 6, None, None), (2, None, None, 1)],
                                 "k long, reader long, session string, n long")
    count = lambda df, keys: sorted(map(tuple, totals_with_distinct(
        df, keys, {"views": F.count(F.lit(1)), "n": F.sum("n")}, {"readers": "reader", "sessions": "session"}).collect()), key=str)
    assert count(rows, ["k"]) == [(1, 2, 2, 1, 2), (2, 1, 1, 0, 0), (None, 2, None, 1, 1)]
    assert count(rows, []) == [(5, 3, 2, 2)]
    assert count(rows.limit(0), ["k"]) == [] and count(rows.limit(0), []) == [(0, None, 0, 0)]
