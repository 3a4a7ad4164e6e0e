import os

import duckdb
import pytest

from inkwell.plans.seeds import seed_load_all
from inkwell.sources import RAW_SCHEMAS


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_column_survives_the_csv_files(spark, folder, request):
    root = request.getfixturevalue(folder)
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in seed_load_all(spark, root).collect()}
    assert len(found) == sum(len(schema) for schema in RAW_SCHEMAS.values()) == 56
    for (table, column), got in found.items():
        kind = RAW_SCHEMAS[table][column].dataType.simpleString()
        value = f"nullif({column}, '')" if kind == "string" else column
        seconds = f"strftime(%s({value}), '%%Y-%%m-%%d %%H:%%M:%%S.%%f')"
        low, high = [(seconds % side if kind == "timestamp_ntz" else f"CAST({side}({value}) AS VARCHAR)")
                     for side in ("min", "max")]
        want = duckdb.sql(f"SELECT count(*), count(*) - count({value}), count(DISTINCT {value}), {low}, {high} "
                          f"FROM read_parquet('{os.path.join(root, table)}.parquet')").fetchall()[0]
        if kind == "timestamp_ntz":
            want = want[:3] + tuple(text and text.removesuffix(".000000") for text in want[3:])
        assert got == want, (table, column)
