"""Passages that repeat across or within documents, found by sorting hashes of fixed windows.

A passage repeats if ``WINDOW`` consecutive words occur twice.  Each window
becomes two hashes of 64 bits, both over all of its words.  They are dealt out
and sorted, so equal windows meet in one task, which keeps the earliest.
No suffix tree is built: longer repeats are runs of repeated windows.

Most passages occur once, and their suffixes would only cost shuffles.  Every
window has an anchor, its run of ``ANCHOR`` words with the smallest hash, which
is the same wherever the window occurs.  Only windows whose anchor occurs twice
send their hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from inkwell.llm.rows import map_rows, map_to_columns
from inkwell.llm.words import combined, window_hashes, word_hashes

WINDOW = 20
ANCHOR = 6
# A window's hashes combine those of its runs of so many words.
RUN = WINDOW // 4
# Windows a task gathers before it sends them on: of equal ones among them only the first goes.
GATHERED = 1 << 20


def window_anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``ANCHOR`` words, and the smallest within each window."""
    runs = window_hashes(hashes, ANCHOR)
    least, have = runs, 1
    while have < WINDOW - ANCHOR + 1:
        step = min(have, WINDOW - ANCHOR + 1 - have)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        have += step
    return runs, least


def _anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``doc_id, anchor``: an anchor that a document has more than once comes twice."""
    def columns() -> tuple:
        return np.repeat(np.array(keys, np.int64), sizes), np.concatenate(found).view(np.int64)

    keys, sizes, found = [], [], []
    for key, text in rows:
        runs, least = window_anchors(word_hashes((text or "").encode()))
        if not len(least):
            continue
        values, counts = np.unique(runs, return_counts=True)
        used = np.searchsorted(values, np.unique(least))
        anchors = np.repeat(values[used], np.minimum(counts[used], 2))
        keys.append(key)
        sizes.append(len(anchors))
        found.append(anchors)
        if len(keys) == 500:
            yield columns()
            keys, sizes, found = [], [], []
    if keys:
        yield columns()


def _candidates(hashes: np.ndarray, anchors: list[int]) -> np.ndarray:
    """Starts of the windows whose anchor is among ``anchors``."""
    _, least = window_anchors(hashes)
    return np.flatnonzero(np.isin(least.view(np.int64), np.array(anchors, np.int64)))


def _suffixes(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``front, back, doc_id, at``: both hashes of each candidate window and where it starts."""
    def leaves() -> tuple:
        front, back, key, at = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((at, key, back, front))
        front, back, key, at = front[order], back[order], key[order], at[order]
        first = node_starts(front, back)
        return front[first], back[first], key[first], at[first]

    found, size = [], 0
    for key, text, anchors in rows:
        hashes = word_hashes((text or "").encode())
        at = _candidates(hashes, anchors)
        if not len(at):
            continue
        runs = window_hashes(hashes, RUN)
        parts = [runs[at + k] for k in range(0, WINDOW, RUN)]
        front, back = combined(parts).view(np.int64), combined(parts[::-1]).view(np.int64)
        found.append((front, back, np.full(len(at), key, np.int64), at.astype(np.int32)))
        size += len(at)
        if size >= GATHERED:
            yield leaves()
            found, size = [], 0
    if found:
        yield leaves()


def node_starts(front: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Where, in sorted windows, one differs from the window before it."""
    return np.flatnonzero(np.concatenate([[True], (front[1:] != front[:-1]) | (back[1:] != back[:-1])]))


def _first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, at``: the earliest place of each window, from windows in sorted order."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        front, back, key, at = (column.to_numpy() for column in batch.columns)
        first = node_starts(front, back)
        if before == (front[0], back[0]):
            first = first[1:]
        before = front[-1], back[-1]
        yield pa.RecordBatch.from_arrays([pa.array(key[first]), pa.array(at[first])], ["doc_id", "at"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What stays of each text of ``docs`` (``doc_id, text``) once later copies of passages go.

    A word goes if it is covered by ``WINDOW`` consecutive words that also start
    earlier: in a document with a smaller id, or sooner in the same one.
    Windows are judged on the texts as they came.  Returns ``doc_id, n_words,
    n_removed, kept_sha256`` and ``removed``, the spans of words that go.  Null
    texts have no words.  Ids are taken to be unique; rows without one stay whole.
    """
    docs = docs.select("doc_id", "text")  # without a cast, so both joins share one shuffle of the texts
    known = docs.where("doc_id is not null")
    anchors = map_to_columns(known, _anchors, "doc_id bigint, anchor bigint")
    twice = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = anchors.join(twice, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    suffixes = map_to_columns(known.join(shared, "doc_id").select("doc_id", "text", "anchors"), _suffixes,
                              "front bigint, back bigint, doc_id bigint, at int")
    # Hashes spread evenly by themselves; ranges would take a second run of all that comes before, to sample it.
    dealt = suffixes.repartition("front").sortWithinPartitions("front", "back", "doc_id", "at")
    first = (dealt.mapInArrow(_first_places, "doc_id bigint, at int").groupBy("doc_id").agg(F.collect_list("at").alias("first")))

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, anchors_, first_ in rows:
            data = (text or "").encode()
            words, spans, n = data.split(), [], 0
            if anchors_:
                repeated = np.setdiff1d(_candidates(word_hashes(data), anchors_), np.array(first_ or [], np.int64))
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, repeated, 1)
                np.add.at(edges, repeated + WINDOW, -1)
                gone = np.cumsum(edges)[:-1] > 0
                bounds = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                spans, n = list(zip(bounds[::2], bounds[1::2])), int(gone.sum())
            ends = [0, *(edge for span in spans for edge in span), len(words)]
            kept = b" ".join(word for a, b in zip(ends[::2], ends[1::2]) for word in words[a:b])
            yield (key, len(words), n, hashlib.sha256(kept).hexdigest(),
                   [{"start": start, "end": end} for start, end in spans])

    joined = known.join(shared, "doc_id", "left").join(first, "doc_id", "left").select(
        "doc_id", "text", "anchors", "first")
    alone = docs.where("doc_id is null").select("*", F.lit(None).cast("array<bigint>"), F.lit(None).cast("array<int>"))
    return map_rows(joined.union(alone), cut,
                    "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, "
                    "removed array<struct<start: int, end: int>>", batch_rows=500)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of all documents under ``root`` without repeated passages."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
