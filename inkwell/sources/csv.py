"""Seed-style CSV files: header, fixed column order, LF endings, empty field for NULL.

Timestamps have six digits after the second only where these aren't zero.

Writing keeps text byte for byte: leading and trailing spaces are kept,
fields with a delimiter, quote or line break are quoted and embedded quotes
are doubled.  Loading applies a declared schema (never inferred), reads
quoted line breaks, and fails on the first malformed row.  Spark writes one
part file per partition; a folder of parts is one CSV dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}


def csv_text(value: Column, kind: DataType) -> Column:
    """``value`` as a seed file spells it."""
    text = value.cast("string")
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)
    return text


def write_seed_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write ``df`` (in ``columns`` order) as a headed CSV dataset at ``path``.

    An empty string is written as an empty field, so it loads back as NULL.
    """
    selected = df.select(*[csv_text(F.col(c), df.schema[c].dataType).alias(c) for c in columns or df.columns])
    (selected.write.mode("errorifexists")
     .options(**_COMMON)
     .option("emptyValue", "")
     .option("quoteAll", "false")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def load_seed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a headed CSV with the declared schema; a malformed row fails the load."""
    return (spark.read.schema(schema)
            .options(**_COMMON)
            .option("mode", "FAILFAST")
            .option("enforceSchema", "false")
            .option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
