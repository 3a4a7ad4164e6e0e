import datetime as dt

from inkwell.plans.history import record_extract
from inkwell.sources.store import VersionedTable

MAY, JUNE, JULY = dt.date(2025, 5, 1), dt.date(2025, 6, 1), dt.date(2025, 7, 1)


def test_history_of_extracts(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "plans"))
    extracts = [(MAY, [(1, "a"), (2, None), (3, "c")]), (JUNE, [(1, "b"), (2, None), (4, "")]),
                (JULY, [(1, "a"), (2, "x"), (4, "")])]
    for day, rows in extracts:
        for _ in range(2):  # the same extract again changes nothing
            got = record_extract(table, spark.createDataFrame(rows, "id bigint, plan string"), "id", day)
    assert sorted(map(tuple, got.collect()), key=lambda row: (row[0], row[2])) == [
        (1, "a", MAY, JUNE), (1, "b", JUNE, JULY), (1, "a", JULY, None),
        (2, None, MAY, JULY), (2, "x", JULY, None), (3, "c", MAY, None), (4, "", JUNE, None)]
