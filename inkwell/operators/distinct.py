"""Totals with several exact distinct counts per group.

Given several ``count_distinct``, Spark repeats every row for each of them and
keeps the values of all columns, beside the running totals, in one hash table per task.
Here each distinct count is an aggregate of its own that reads and holds only
the group and that one column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def totals_with_distinct(rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column],
                         distinct: Mapping[str, str]) -> DataFrame:
    """``rows`` by ``keys`` with aggregates ``totals`` and the number of distinct non-NULL values of each column.

    ``distinct`` names the column to count under each result name.  NULL keys form groups like any others.
    """
    parts = [rows.groupBy(*keys).agg(*[total.alias(name) for name, total in totals.items()])]
    parts += [rows.where(F.col(column).isNotNull()).select(*keys, F.col(column).alias("_value")).distinct()
              .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)) for name, column in distinct.items()]
    # Each part has one row per group, so the greatest value is the only one.
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return together.groupBy(*keys).agg(*[F.max(name).alias(name) for name in totals],
                                       *[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in distinct])
