"""Row-wise Python over a DataFrame, streamed through Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows converted to Python objects at a time; long texts make larger slices costly.
SLICE = 128


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str,
             batch_rows: int = 2000) -> DataFrame:
    """The rows that ``function`` makes of each partition's rows, in their order.

    ``function`` gets an iterator over the partition's rows as tuples and
    yields tuples that fit ``schema`` (a DDL string).  Both sides are streamed,
    so a task holds one input slice and at most ``batch_rows`` results.
    """
    def columns(rows: Iterator[tuple]) -> Iterator[tuple]:
        made = iter(function(rows))
        while chunk := list(islice(made, batch_rows)):
            yield tuple(zip(*chunk))

    return map_to_columns(df, columns, schema)


def map_to_columns(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Like ``map_rows``, but ``function`` yields whole columns of rows, such as numpy arrays."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for start in range(0, batch.num_rows, SLICE):
                    part = batch.slice(start, SLICE)
                    yield from zip(*(column.to_pylist() for column in part.columns))

        for made in function(rows()):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(made, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def table_schema(df: DataFrame) -> str:
    """The columns of ``df`` as a DDL string."""
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)
