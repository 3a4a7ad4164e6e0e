"""All raw tables exported to seed CSV, loaded back and profiled column by column."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.operators.distinct import totals_with_distinct
from inkwell.sources import RAW_SCHEMAS, read_raw
from inkwell.sources.csv import csv_text, load_seed_csv, write_seed_csv
from inkwell.sources.store import job_folder, store_as


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, distinct values, and the extremes spelt as in a seed CSV.

    Distinct values are counted exactly, column by column, so that no row is
    repeated for each of its columns.
    """
    fields = df.schema.fields
    measures = {"row_count": F.count(F.lit(1))}
    for f in fields:
        measures |= {f"{f.name}_filled": F.count(f.name), f"{f.name}_low": F.min(f.name), f"{f.name}_high": F.max(f.name)}
    totals = totals_with_distinct(df, [], measures, {f"{f.name}_different": f.name for f in fields})
    rows = F.array(*[F.struct(
        F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"), F.col("row_count"),
        (F.col("row_count") - F.col(f"{f.name}_filled")).alias("null_count"),
        F.col(f"{f.name}_different").alias("distinct_count"),
        csv_text(F.col(f"{f.name}_low"), f.dataType).alias("min_value"),
        csv_text(F.col(f"{f.name}_high"), f.dataType).alias("max_value")) for f in fields])
    return totals.select(F.inline(rows))


def seed_load_all(spark: SparkSession, root: str) -> DataFrame:
    """Write every raw table as seed CSV, load it with its declared schema, store it and profile its columns."""
    folder = job_folder(spark, "seed_load_all")
    profiles = []
    for name, schema in RAW_SCHEMAS.items():
        path = os.path.join(folder, f"{name}.csv")
        write_seed_csv(read_raw(spark, root, name), path, schema.names)
        profiles.append(column_profile(store_as(load_seed_csv(spark, path, schema), name), name))
    return reduce(DataFrame.unionByName, profiles)
