"""Exact duplicates found with counting quotient filters.

A fingerprint splits into a quotient, which names a slot, and a remainder,
which the slot keeps in sorted order with a count.  Sorted filters merge
without loss: equal remainders of one slot add their counts.  Each task builds
filters over its own texts, one for each range of quotients, and the filters of
a range meet in one merge.  A fingerprint counted once proves a text unique;
only texts behind higher counts are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from inkwell.llm.rows import map_rows

# Ranges of quotients that merge apart from each other: a merge holds 1/4096 of all fingerprints.
RANGES = 4096
# Fingerprints a task gathers before it hands over its filters.
FILTER_SIZE = 1 << 20
REMAINDER_BITS = 32


def build_filter(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quotients, remainders and counts, in the order of the slots."""
    values, counts = np.unique(fingerprints, return_counts=True)
    return ((values >> np.uint64(REMAINDER_BITS)).astype(np.uint32), values.astype(np.uint32),
            counts.astype(np.uint32))


def merge_filters(filters: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """The fingerprints that the filters together count more than once."""
    quotients, remainders, counts = (np.concatenate(part) for part in zip(*filters))
    values = (quotients.astype(np.uint64) << np.uint64(REMAINDER_BITS)) | remainders
    order = np.argsort(values, kind="stable")
    values, first = np.unique(values[order], return_index=True)
    return values[np.add.reduceat(counts[order].astype(np.int64), first) > 1]


def _filters(rows: Iterator[tuple]) -> Iterator[tuple]:
    def handed_over(found: list[int]) -> Iterator[tuple]:
        quotients, remainders, counts = build_filter(np.array(found, np.uint64))
        ranges = quotients >> np.uint32(32 - RANGES.bit_length() + 1)
        edges = np.flatnonzero(np.diff(ranges, prepend=-1, append=-1))
        for low, high in zip(edges[:-1], edges[1:]):
            yield (int(ranges[low]), quotients[low:high].tobytes(), remainders[low:high].tobytes(),
                   counts[low:high].tobytes())

    found: list[int] = []
    for (fingerprint,) in rows:
        found.append(fingerprint & 0xFFFFFFFFFFFFFFFF)
        if len(found) == FILTER_SIZE:
            yield from handed_over(found)
            found = []
    if found:
        yield from handed_over(found)


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of a one-column table of 64-bit fingerprints that occur more than once."""
    parts = map_rows(fingerprints, _filters,
                     "part int, quotients binary, remainders binary, counts binary")

    def merged(rows: Iterator[tuple]) -> Iterator[tuple]:
        def repeats(filters: list[tuple]) -> Iterator[tuple]:
            yield from ((value,) for value in merge_filters(filters).view(np.int64).tolist())

        current, filters = None, []
        for part, quotients, remainders, counts in rows:
            if part != current and filters:
                yield from repeats(filters)
                filters = []
            current = part
            filters.append((np.frombuffer(quotients, np.uint32), np.frombuffer(remainders, np.uint32),
                            np.frombuffer(counts, np.uint32)))
        if filters:
            yield from repeats(filters)

    together = parts.repartition("part").sortWithinPartitions("part")
    return map_rows(together, merged, "fingerprint bigint")


def _normalised(value: str | None) -> bytes:
    return (value or "").encode().lower()  # of bytes, lower() changes A-Z only


def _fingerprint(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def _fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
    yield from ((_fingerprint(_normalised(value)),) for (value,) in rows)


def _texts(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, value in rows:
        data = _normalised(value)
        yield key, _fingerprint(data), data


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    yield from ((key, hashlib.sha256(_normalised(value)).hexdigest()) for key, value in rows)


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which document stays of each set of equal texts, one row per document.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty.  The largest ``doc_id`` stays.  Returns ``doc_id, keep_id,
    group_size, kept, text_sha256`` (of the lower-cased text).  Repeated rows
    of the id that stays are all marked kept; a null id stays only among nulls.
    """
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    repeated = repeated_fingerprints(map_rows(source.select("text"), _fingerprints, "fingerprint bigint"))
    texts = map_rows(source, _texts, "doc_id bigint, fingerprint bigint, data binary", batch_rows=500)
    # Equal bytes meet here. Copies inside a task become one row before the shuffle.
    groups = (texts.join(repeated, "fingerprint", "left_semi")
              .groupBy("data").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.sha2("data", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (map_rows(source, _digests, "doc_id bigint, text_sha256 string")
            .join(groups, "text_sha256", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                    F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
                    "text_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents under ``root``."""
    return keep_one_of_each(spark.read.parquet(f"{root}/documents.parquet"))
