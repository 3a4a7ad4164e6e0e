"""Near-duplicate documents: an exact Jaccard join over word shingles with Bayesian pruning.

MinHash values that agree in a band make two texts a candidate pair.  Their
values are then compared a few at a time, and the pair is dropped as soon as
the posterior probability that its similarity reaches the threshold falls below
a tolerance.  The pairs left are verified on their whole shingle sets.

Equal texts are one text with a weight.  Pairs never become rows: members of a
band meet in cells of bounded size, and only each text's links and its nearest
root leave a cell, so a large group of copies costs as many rows as it has texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from inkwell.llm.rows import map_rows
from inkwell.llm.words import window_hashes, word_hashes
from inkwell.sources.store import store_as

SHINGLE = 5
THRESHOLD = 0.8
# A pair at the threshold shares none of 24 bands of 4 values with a probability of 3 in a million.
BANDS, BAND_VALUES = 24, 4
# Values compared at a time, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-7
# Texts that meet in one cell, at most twice as many.
CELL = 256
FILTER_BITS = 1 << 26

_random = np.random.default_rng(8)
FLIPS = _random.integers(0, 1 << 32, BANDS * BAND_VALUES, np.uint32)
FACTORS = _random.integers(0, 1 << 31, BANDS * BAND_VALUES, np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str | None) -> np.ndarray:
    """The distinct hashes of all runs of ``SHINGLE`` words, sorted; a shorter text is one shingle."""
    hashes = word_hashes((text or "").encode())
    return np.unique(window_hashes(hashes, min(SHINGLE, len(hashes)))) if len(hashes) else hashes


def signature(found: np.ndarray) -> np.ndarray:
    """16 bits of the smallest of all shingles under each of ``BANDS * BAND_VALUES`` orders."""
    low = (found ^ (found >> np.uint64(32))).astype(np.uint32)
    least = np.full(len(FLIPS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1024):
        mixed = (low[at:at + 1024, None] ^ FLIPS) * FACTORS
        least = np.minimum(least, (mixed ^ (mixed >> np.uint32(15))).min(axis=0))
    return (least ^ (least >> np.uint32(16))).astype(np.uint16)


@lru_cache(maxsize=64)
def fewest_matches(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Agreeing values among ``compared`` below which the threshold is too unlikely.

    With a uniform prior on the similarity s, the posterior after m agreements
    of n is proportional to s^m (1 - s)^(n - m).
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    for matches in range(compared + 1):
        log = matches * np.log(s) + (compared - matches) * np.log1p(-s)
        density = np.exp(log - log.max())
        if density[s >= threshold].sum() / density.sum() >= tolerance:
            return matches
    return compared


def _signed(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, text in rows:
        found = shingles(text)
        yield key, xxhash.xxh3_128_digest((text or "").encode()), signature(found).tobytes() if len(found) else None


def _bands(rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, values in rows:
        for band, part in enumerate(np.frombuffer(values, np.uint64).tolist()):
            yield key, xxhash.xxh3_64_intdigest(f"{band}:{part}") - (1 << 63), band


def _by_cell(rows: Iterator[tuple], compare: Callable[[list[tuple]], Iterator[tuple]]) -> Iterator[tuple]:
    """Apply ``compare`` to the rows of each cell; the cell's three columns come first, in sorted order."""
    cell, members = None, []
    for row in rows:
        if row[:3] != cell and members:
            yield from compare(members)
            members = []
        cell = row[:3]
        members.append(row)
    if members:
        yield from compare(members)


def _likely_pairs(members: list[tuple]) -> Iterator[tuple]:
    """A cell's members that have a likely partner, each with its own partners of larger ids.

    A pair belongs to the first band that it shares, so no two cells report it.
    """
    if len(members) < 2:
        return
    (key, one, other), band = members[0][:3], members[0][3]
    salts = np.array([row[4] for row in members])
    ids = np.array([row[5] for row in members], np.int64)
    values = np.stack([np.frombuffer(row[6], np.uint16) for row in members])
    bands, partners = values.view(np.uint64), {}
    for at in range(len(members) - 1):
        rest = np.arange(at + 1, len(members))
        if one != other:  # texts of one part meet in that part's own cell
            rest = rest[salts[rest] != salts[at]]
        rest = rest[~(bands[rest, :band] == bands[at, :band]).any(axis=1)]
        matches = np.zeros(len(rest), np.int64)
        for start in range(0, values.shape[1], STEP):
            matches += (values[rest, start:start + STEP] == values[at, start:start + STEP]).sum(axis=1)
            likely = matches >= fewest_matches(start + STEP)
            rest, matches = rest[likely], matches[likely]
        if len(rest):
            partners[int(ids[at])] = ids[rest].tolist()
    for member in sorted({*partners, *(partner for found in partners.values() for partner in found)}):
        yield key, one, other, member, partners.get(member, [])


def _links(members: list[tuple]) -> Iterator[tuple]:
    """Verify a cell's pairs: each linked member's root in the cell, its links, and those by weight."""
    sets = {row[3]: np.frombuffer(row[5], np.uint64) for row in members}
    weights = {row[3]: row[4] for row in members}
    root = {key: key for key in sets}
    links, weighted = dict.fromkeys(sets, 0), dict.fromkeys(sets, 0)

    def top(key: int) -> int:
        while root[key] != key:
            root[key] = root[root[key]]
            key = root[key]
        return key

    for _, _, _, key, _, found, partners in members:
        mine = sets[key]
        for partner in partners:
            theirs = sets[partner]
            small, large = sorted((len(mine), len(theirs)))
            if small < THRESHOLD * large:
                continue
            shared = int((theirs[np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)] == mine).sum())
            if shared >= THRESHOLD * (small + large - shared):
                for a, b in ((key, partner), (partner, key)):
                    links[a] += 1
                    weighted[a] += weights[b]
                a, b = top(key), top(partner)
                root[max(a, b)] = min(a, b)
    yield from ((key, top(key), links[key], weighted[key]) for key in sets if links[key])


def components(edges: DataFrame) -> DataFrame:
    """``id, root``: the smallest id that each id of the edges ``a, b`` is connected to.

    Alternates two steps that keep components whole until all are stars around
    their smallest id: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows.
    """
    edges = store_as(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = store_as(small.select("b", "least").union(least).toDF("a", "b").where("a != b").distinct(), "links")


def find_links(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, root, links, weighted`` of linked texts, some rows a text.

    ``texts`` has ``id, copies, signature``, and ``docs`` the text of each ``id``.
    """
    bands = map_rows(texts.select("id", "signature"), _bands, "id bigint, key bigint, band int", batch_rows=20_000)
    groups = bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / CELL).cast("int")
    # Of a group beyond one cell, every two parts meet in a cell of their own.
    cells = (bands.join(groups, "key").withColumn("parts", parts)
             .withColumn("salt", F.pmod(F.xxhash64("id"), "parts").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("key", F.least("salt", "other").alias("low"), F.greatest("salt", "other").alias("high"),
                     "band", "salt", "id"))
    together = (cells.join(texts.select("id", "signature"), "id")
                .select("key", "low", "high", "band", "salt", "id", "signature")
                .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "id"))
    members = store_as(map_rows(together, lambda rows: _by_cell(rows, _likely_pairs),
                               "key bigint, low int, high int, id bigint, partners array<bigint>"), "likely-pairs")
    # Only texts with a likely partner need their shingles; a filter of fixed size passes over most others.
    place = F.xxhash64("id").bitwiseAND(FILTER_BITS - 1)
    used = {row.part: bytes(row.bits) for row in members.select(place.alias("bit")).groupBy(
        F.shiftright("bit", 15).alias("part")).agg(
            F.bitmap_construct_agg(F.col("bit").bitwiseAND(32767)).alias("bits")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(used)

    def sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        filter_ = shared.value
        for key, text, bit in rows:
            if bit >> 15 in filter_ and filter_[bit >> 15][(bit & 32767) >> 3] >> (bit & 7) & 1:
                yield key, shingles(text).tobytes()

    found = map_rows(docs.select("id", "text", place.alias("bit")), sets, "id bigint, shingles binary", batch_rows=200)
    verified = (members.join(found.join(texts.select("id", "copies"), "id"), "id")
                .select("key", "low", "high", "id", "copies", "shingles", "partners")
                .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high"))
    return map_rows(verified, lambda rows: _by_cell(rows, _links),
                    "id bigint, root bigint, links bigint, weighted bigint")


def join_similar(docs: DataFrame) -> DataFrame:
    """Classes of near-duplicates among ``docs`` (``doc_id, text``), one row per document.

    Two documents are linked if the sets of their runs of 5 words have a Jaccard
    similarity of 0.8 or more.  ``class_id`` is the smallest ``doc_id`` that a
    document is linked to directly or through others, ``n_links`` the number of
    documents it is linked to, ``n_text_links`` that of different texts among
    them.  Texts without words, and rows without an id, are linked to none.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = store_as(map_rows(docs, _signed, "doc_id bigint, digest binary, signature binary"), "signatures")
    texts = store_as(signed.where("signature is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("signature").alias("signature")), "texts")
    links = store_as(find_links(texts, docs.withColumnRenamed("doc_id", "id")), "near-links")
    roots = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"), F.sum("weighted").alias("weighted"))
    classes = (texts.select("digest", "id", "copies").join(roots, "id", "left").join(counts, "id", "left")
               .select("digest", F.coalesce("root", "id").alias("class"),
                       (F.coalesce("weighted", F.lit(0)) + F.col("copies") - 1).alias("n"),
                       F.coalesce("links", F.lit(0)).alias("texts")))
    own = F.col("signature").isNotNull() & F.col("doc_id").isNotNull()
    return (signed.select("doc_id", F.when(own, F.col("digest")).alias("digest")).join(classes, "digest", "left")
            .select("doc_id", F.coalesce("class", "doc_id").alias("class_id"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("texts", F.lit(0)).cast("bigint").alias("n_text_links")))


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-duplicates among all documents under ``root``."""
    return join_similar(spark.read.parquet(f"{root}/documents.parquet"))
