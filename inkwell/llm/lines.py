"""Lines that repeat across documents, such as menus, banners and licence notes.

Two Bloom filters sort out the lines that occur in one document only, which are
most.  The first filter holds the lines seen once, the second those seen twice.
Tasks build both over their own lines and send the bits they set.  Where the
parts of the first filter overlap, a line may have been seen by two tasks, so
the overlap goes to the second.  Only lines found in the second are shuffled,
as 128-bit hashes, to confirm the repeat and to choose the document that keeps it.

The filters have a fixed size.  With more lines than they can tell apart, more
lines are shuffled in vain, but the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from inkwell.llm.rows import map_rows, map_to_columns
from inkwell.sources.store import store_as

# Shorter lines, such as "}" or "Yes.", repeat by chance.
LEAST_CODE_POINTS = 10
BLANKS = b" \t\n\v\f\r"
# Each filter has so many bits (32 MB), in sections that merge apart from each other.
FILTER_BITS = 1 << 28
SECTION_BITS = 1 << 16
# Lines a task gathers before it hands over the bits they set.
GATHERED = 1 << 20


def line_hashes(lines: list[bytes]) -> list[bytes | None]:
    """A 128-bit hash of each line without outer blanks and in lower case (A-Z); None for short lines."""
    found = []
    for line in lines:
        key = line.strip(BLANKS).lower()
        # A code point has four bytes at most.
        enough = len(key) >= 4 * LEAST_CODE_POINTS or len(key.decode()) >= LEAST_CODE_POINTS
        found.append(xxhash.xxh3_128_digest(key) if enough else None)
    return found


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode().split(b"\n")


def _distinct(text: str | None) -> list[bytes]:
    return list({found for found in line_hashes(_lines(text)) if found})


def filter_bits(halves: np.ndarray) -> np.ndarray:
    """The two bits that each line has in a filter, from the first half of its hash."""
    return np.stack([halves, halves >> np.uint64(32)]) % np.uint64(FILTER_BITS)


def first_halves(hashes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), np.uint64)[::2]


def _sections(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``section, once, twice``: the bits of a task's lines, as places within the sections of both filters."""
    def handed_over() -> Iterator[tuple]:
        halves, counts = np.unique(first_halves(gathered), return_counts=True)
        once, twice = (np.unique(filter_bits(found)) for found in (halves, halves[counts > 1]))
        edges = np.arange(0, FILTER_BITS + 1, SECTION_BITS, np.uint64)
        single, double = (np.split(bits.astype(np.uint16), np.searchsorted(bits, edges)) for bits in (once, twice))
        for section in np.unique(once // np.uint64(SECTION_BITS)).tolist():
            yield section, single[section + 1].tobytes(), double[section + 1].tobytes()

    gathered: list[bytes] = []
    for (text,) in rows:
        gathered += _distinct(text)
        if len(gathered) >= GATHERED:
            yield from handed_over()
            gathered = []
    if gathered:
        yield from handed_over()


def _merged(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``section, bits`` of the second filter, from the parts of each section."""
    for section, parts in groupby(rows, key=itemgetter(0)):
        once, twice = np.zeros(SECTION_BITS, bool), np.zeros(SECTION_BITS, bool)
        for _, single, double in parts:
            places = np.frombuffer(single, np.uint16)
            twice[places[once[places]]] = True
            twice[np.frombuffer(double, np.uint16)] = True
            once[places] = True
        yield section, np.packbits(twice).tobytes()


def seen_twice(docs: DataFrame) -> np.ndarray:
    """The second filter over the lines of all texts of ``docs``, as packed bits."""
    parts = map_rows(docs.select("text"), _sections, "section int, once binary, twice binary")
    merged = map_rows(parts.repartition("section").sortWithinPartitions("section"), _merged, "section int, bits binary")
    found = np.zeros((FILTER_BITS // SECTION_BITS, SECTION_BITS // 8), np.uint8)
    for section, bits in merged.collect():
        found[section] = np.frombuffer(bits, np.uint8)
    return found.reshape(-1)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text``) without lines that a document with a smaller id has too.

    Lines are compared without outer blanks and with A-Z in lower case; those
    under ``LEAST_CODE_POINTS`` always stay, and so do repeats within the
    document that keeps a line.  Returns ``doc_id, text, n_lines, n_dropped``
    for every row.  A null text is one empty line.  Rows with one id count as
    one document; rows without an id stay whole and make no other line go.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    known = docs.where("doc_id is not null")
    filter_ = docs.sparkSession.sparkContext.broadcast(seen_twice(known))

    def suspects(rows: Iterator[tuple]) -> Iterator[tuple]:
        while chunk := [(key, _distinct(text)) for key, text in islice(rows, 500)]:
            hashes = [found for _, each in chunk for found in each]
            keys = np.repeat(np.array([key for key, _ in chunk], np.int64), [len(each) for _, each in chunk])
            bits = filter_bits(first_halves(hashes))
            found = filter_.value[bits >> np.uint64(3)] << (bits & np.uint64(7)).astype(np.uint8)
            again = np.flatnonzero((found & 128).all(axis=0))
            yield keys[again], [hashes[k] for k in again]

    lines = store_as(map_to_columns(known, suspects, "doc_id bigint, line binary"), "suspected-lines")
    # Stored, so that both sides of the join are plain shuffles: only those are split where a line is very common.
    owners = store_as(lines.groupBy("line").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                      .where("owner < last").select("line", "owner"), "repeated-lines")
    gone = (lines.join(owners, "line").where("doc_id > owner")
            .groupBy("doc_id").agg(F.collect_set("line").alias("gone")))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, gone_ in rows:
            found = kept = _lines(text)
            if gone_:
                drop = set(map(bytes, gone_))
                kept = [line for line, hash_ in zip(found, line_hashes(found)) if hash_ not in drop]
            yield key, b"\n".join(kept).decode(), len(found), len(found) - len(kept)

    return map_rows(docs.join(gone, "doc_id", "left").select("doc_id", "text", "gone"), cut,
                    "doc_id bigint, text string, n_lines bigint, n_dropped bigint", batch_rows=200)


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """What stays of all documents under ``root`` without repeated lines, as a hash of each text."""
    kept = remove_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
