"""Daily runs: what a changed table reaches is rebuilt, and all else keeps its stored version."""

import datetime as dt
import os

from inkwell.plans import build
from inkwell.plans.daily import DailyRuns, state_aware_daily_run
from inkwell.sources import RAW_TABLES
from inkwell.sources.raw import file_version
from tests.hand_case import hand_tables

CLOCK = dt.datetime(2024, 4, 1)


def statuses(record):
    return {row.resource: row.status for row in record.collect()}


def test_a_run_that_was_cut_off_is_done_again(spark, tmp_path, monkeypatch):
    raw, runs = hand_tables(spark), DailyRuns(spark, str(tmp_path))
    versions = dict.fromkeys(RAW_TABLES, "1")
    runs.run(raw, versions, CLOCK)
    changed = versions | {"raw_readers": "2"}
    with monkeypatch.context() as patched:
        patched.setattr(runs.record, "write_version", lambda *_: 1 / 0)
        try:
            runs.run(raw, changed, CLOCK)
        except ZeroDivisionError:
            pass
    assert statuses(runs.run(raw, changed, CLOCK))["dim_readers"] == "built"


def test_file_versions_follow_the_files(spark, tmp_path):
    write = lambda n: spark.range(n).write.mode("overwrite").parquet(str(tmp_path / "raw_readers.parquet"))
    write(5)
    first = file_version(spark, str(tmp_path), "raw_readers")
    assert first == file_version(spark, str(tmp_path), "raw_readers")
    write(6)
    assert first != file_version(spark, str(tmp_path), "raw_readers")
