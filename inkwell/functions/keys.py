"""Surrogate keys and batch-derived ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in text hashed for a NULL key part, so a NULL never collides with a value.
NULL_KEY_TEXT = "__null__"


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(NULL_KEY_TEXT))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the key values written as text, joined by '-'.

    For a single bigint id this is the MD5 of its plain decimal text, e.g.
    the key of 5000000001 is md5('5000000001').
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    if len(cols) == 1:
        return F.md5(_text(cols[0]))
    return F.md5(F.concat_ws("-", *[_text(c) for c in cols]))


def batch_hash(batch_id: Column | str) -> Column:
    """A non-negative 60-bit integer derived only from the batch id text.

    Taken from the first 15 hex digits of the MD5 of the id, so any engine
    with MD5 (the SQL checks included) derives the same number.
    """
    col = F.lit(batch_id) if isinstance(batch_id, str) else batch_id
    return F.conv(F.substring(F.md5(col), 1, 15), 16, 10).cast("bigint")


# Page-view ids of ingested batches start at this offset, with room for ten rows
# per batch slot (slot = hash mod 10^8).
BATCH_ID_OFFSET = 900_000_000_000
BATCH_SLOTS = 100_000_000
ROWS_PER_SLOT = 10


def batch_row_id(batch_hash_col: Column, row_number: Column) -> Column:
    """900000000000 + 10 * (hash mod 10^8) + row number."""
    return (F.lit(BATCH_ID_OFFSET)
            + (batch_hash_col % F.lit(BATCH_SLOTS)) * F.lit(ROWS_PER_SLOT)
            + row_number.cast("bigint"))


def batch_session_id(batch_hash_col: Column, row_number: Column) -> Column:
    """'demo_' || hash || '_' || row number."""
    return F.concat(F.lit("demo_"), batch_hash_col.cast("string"), F.lit("_"),
                    row_number.cast("string"))
