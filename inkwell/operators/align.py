"""Setting several keyed results side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_outer(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Chain full outer joins on ``keys`` with plain equality, coalescing the keys.

    A NULL key never matches, so a row with a NULL key stays a row of its own
    per input.  Inputs should be aggregates (one row per key), which keeps
    each join small.
    """
    return reduce(lambda left, right: left.join(right, keys, "full"), frames)


def align_null_safe(frames: list[DataFrame], keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` where NULL matches NULL (one row per key value).

    Implemented as a union of the tagged inputs followed by one aggregation
    per key, instead of a chain of joins: one shuffle whatever the number of
    inputs, and NULL keys group together naturally.  Each input must have at
    most one row per key; measures of an input without a row stay NULL.
    """
    value_cols = [[c for c in f.columns if c not in keys] for f in frames]
    all_cols = [c for cols in value_cols for c in cols]
    if len(set(all_cols)) != len(all_cols):
        raise ValueError("measure names must be distinct across inputs")
    types = {c: f.schema[c].dataType for f, cols in zip(frames, value_cols) for c in cols}
    parts = [f.select(*keys, *[(F.col(c) if c in cols else F.lit(None).cast(types[c])).alias(c)
                               for c in all_cols])
             for f, cols in zip(frames, value_cols)]
    unioned = reduce(lambda a, b: a.unionByName(b), parts)
    # Each input has at most one row per key, so max() picks that row's value (or NULL).
    return unioned.groupBy(*keys).agg(*[F.max(c).alias(c) for c in all_cols])
