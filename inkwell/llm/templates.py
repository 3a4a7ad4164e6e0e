"""Benchmark items leaked into documents, also with other numbers, names or units.

Texts become templates: a number, a unit or a name of any length is a typed
placeholder, and every other word stands for itself.  Windows of template words meet those of
the benchmark in a hash join.  What stood in the placeholders must then fit:
along a match, equal values on one side face equal values on the other, as when
a question was given new parameters throughout.  A value that doesn't fit ends
a match, and another may begin behind it.

Where placeholders leave too little of a template, its windows hold the values
themselves.  Windows of the text's own words, in any case, find copies that
have no template to speak of: titles, capitals, lists and short questions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from inkwell.llm.pretokens import Recent
from inkwell.llm.rows import map_rows
from inkwell.llm.words import window_hashes

UNITS = frozenset("""% percent kg g mg lb lbs oz km m cm mm mi miles mile feet ft inches litres liters l ml
    hours hour minutes minute seconds second days day weeks week months month years year
    dollars dollar euros euro pounds pound cents cent degrees metres meters grams""".split())
WINDOW = 8
# Words of a window that must stand for themselves; with fewer, its values must be the same.
PLAIN_WORDS = 4
# Items with fewer words say too little to be told from running text, so they must be a sentence or line of their own.
SENTENCE_WORDS = 5
# Words that a match spans at least; shorter items must match as a whole.
MATCH_WORDS = 13
PUNCTUATION = "\"'“”‘’()[]{}<>.,;:!?*_-—|"
# Bits of the filter that spares most windows the join: 512 KB, whatever the benchmark's size.
FILTER_BITS = 1 << 22

CAPITAL, ENDS, UNIT, NUMBER, SIGN = (np.uint64(1 << bit) for bit in range(5))
PLACEHOLDERS = {kind: np.uint64(xxhash.xxh3_64_intdigest(kind) & ~31) for kind in ("name", "number", "unit", "sign")}


class Words(Recent):
    """A word's hash without its punctuation; the low 5 bits tell what it may be.

    A word that is all punctuation, such as a minus, keeps it.
    """

    def make(self, raw: bytes) -> int:
        word = raw.decode()
        core = word.strip(PUNCTUATION)
        found = xxhash.xxh3_64_intdigest((core or word).lower()) & ~31 | int(SIGN) * (not core)
        return (found | int(CAPITAL) * core[:1].isupper() | int(ENDS) * word.rstrip("\"'”’)").endswith((".", "!", "?", ":"))
                | int(UNIT) * (core.lower() in UNITS) | int(NUMBER) * bool(re.fullmatch(r"[$€£]?\d[\d.,:/]*[%a-z]{0,3}", core)))


def template(words: list[bytes], cache: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the text's words and of the template's, which of these are placeholders, and where each begins.

    The text's end comes last among the beginnings.

    A capital makes a name except where a sentence begins, unless a name goes on
    there; a unit needs a number before it.  A name's words are one placeholder.
    """
    found = np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))
    has = lambda flag: found & flag != 0
    before = lambda marks, first: np.concatenate([[first], marks[:-1]]).astype(bool)[:len(words)]
    number = has(NUMBER)
    unit = has(UNIT) & before(number, False) & ~number
    opens = before(has(ENDS), True)
    capital = has(CAPITAL) & ~number & ~unit
    name = capital & ~opens
    name[:-1] |= capital[:-1] & name[1:]
    starts = np.flatnonzero(~(name & before(name, False)) | opens)
    plain = found & ~np.uint64(31)
    hashes = np.select([number, unit, name, has(SIGN)], [PLACEHOLDERS[kind] for kind in ("number", "unit", "name", "sign")],
                       plain)
    return plain, hashes[starts], (number | unit | name)[starts], np.append(starts, len(words))


def own_sentences(text: str, size: int, cache: Words) -> np.ndarray:
    """Where ``size`` words of a text begin and end with a sentence or a line."""
    ends: list[bool] = []
    for line in text.encode().split(b"\n"):
        if words := line.split():
            ends += [cache[word] & int(ENDS) != 0 for word in words[:-1]] + [True]
    closed = np.array(ends)
    return np.flatnonzero(np.concatenate([[True], closed[:-1]])[:len(closed) - size + 1] & closed[size - 1:])


def literal_windows(plain: np.ndarray, edges: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the text's own words behind ``size`` template words, for each window in ``at``."""
    order = np.arange(len(plain)) - np.repeat(edges[:-1], np.diff(edges))
    values = np.add.reduceat(plain * (2 * order + 1).astype(np.uint64), edges[:-1])
    return window_hashes(values[at + np.arange(size)[:, None]], size)[0]


def template_windows(texts: DataFrame, bitmap: dict[int, bytes] | None = None,
                     sizes: set[tuple[bool, int]] | None = None) -> DataFrame:
    """``id, window, literal, size, at, slots, step, span, least`` for the windows of a table of ``id, text``.

    A window has ``size`` words, ``WINDOW`` or all there are: of the text itself if
    ``literal``, else of its template, with ``slots`` as the values behind placeholders.
    In words of the text, it spans ``span``, the next one begins after ``step``, and
    ``least`` make a match.  Texts under ``WINDOW`` words only have a literal window.
    Given a ``bitmap``, only windows found in it come, of the kinds and ``sizes`` given.
    """
    bits = None if bitmap is None else np.zeros(FILTER_BITS // 8, np.uint8)
    for part, data in (bitmap or {}).items():
        bits[part * 4096:(part + 1) * 4096] = np.frombuffer(data, np.uint8)

    def windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        cache = Words(300_000)
        for key, text in rows:
            words = (text or "").encode().split()
            if not words:
                continue
            plain, hashes, slots, edges = template(words, cache)
            own = {(True, min(len(words), WINDOW))}
            if len(words) >= WINDOW and len(hashes) >= PLAIN_WORDS:
                own.add((False, min(len(hashes), WINDOW)))
            sums = np.concatenate([[0], np.cumsum(slots)])
            for literal, size in own if sizes is None else sizes:
                if len(plain if literal else hashes) < size:
                    continue
                found = window_hashes(plain if literal else hashes, size)
                if not literal:
                    full = np.flatnonzero(sums[size:] - sums[:-size] > size - PLAIN_WORDS)
                    if len(full):
                        found[full] = literal_windows(plain, edges, full, size)
                places = np.arange(len(found))
                if bits is not None:
                    place = (found % np.uint64(FILTER_BITS)).astype(np.int64)
                    places = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                    if literal and size < SENTENCE_WORDS and len(places):
                        places = np.intersect1d(places, own_sentences(text, size, cache))
                    if literal and size < WINDOW:  # a whole item, which one place is enough for
                        places = places[np.unique(found[places], return_index=True)[1]]
                # The first word may pass for a name where no sentence begins, so a template can do without it.
                least = min(MATCH_WORDS, len(words) if literal else max(len(words) - int(edges[1]), WINDOW))
                for at in places.tolist():
                    values = [] if literal else [
                        " ".join(word.decode().lower().strip(PUNCTUATION) for word in words[edges[k]:edges[k + 1]])
                        for k in range(at, at + size) if slots[k]]
                    step, span = (1, size) if literal else (edges[at + 1] - edges[at], edges[at + size] - edges[at])
                    yield key, int(found[at].view(np.int64)), literal, size, at, values, int(step), int(span), least

    return map_rows(texts, windows, "id bigint, window bigint, literal boolean, size int, at int, "
                                    "slots array<string>, step int, span int, least int")


def longest_fit(windows: list[tuple]) -> int:
    """The most words in consecutive ones of an alignment's windows whose values fit.

    Each window is ``at, step, span`` and the pairs of values that face each other.
    """
    seen, start, best, place, places, last = {}, 0, 0, 0, [], None
    for n, (at, step, span, pairs) in enumerate(sorted(windows)):
        places.append(place if at != last else places[-1])
        place, last = places[-1] + step, at
        for pair in pairs:
            for side in (0, 1):
                faced = seen.setdefault((side, pair[side]), {})
                # A run begins after the last window where the value faced another one.
                start = max([start, *(seen_at + 1 for value, seen_at in faced.items() if value != pair[1 - side])])
                faced[pair[1 - side]] = n
        if start <= n:
            best = max(best, places[n] - places[start] + span)
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Matches of benchmark items in documents: ``doc_id, item_id, words`` (how many of the item's words match).

    An item matches where consecutive windows of one alignment span ``MATCH_WORDS`` words,
    or a whole shorter item but its first word, with values that fit among them.  Items under
    ``WINDOW`` words match word by word, those under ``SENTENCE_WORDS`` only as a sentence or line
    of their own.  Null and empty texts match nothing, nor do rows
    without an id.
    """
    items = template_windows(benchmark.where("item_id is not null").select(F.col("item_id").cast("bigint"), "text"))
    # The low bits of a window's hash are its place in the filter.
    place = F.col("window").bitwiseAND(FILTER_BITS - 1)
    parts = items.select("literal", "size", place.alias("bit")).groupBy(F.shiftright("bit", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("bit").bitwiseAND(32767)).alias("bits"),
        F.collect_set(F.struct("literal", "size")).alias("sizes")).collect()
    seen = template_windows(docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text"),
                            {row.part: bytes(row.bits) for row in parts}, {tuple(kind) for row in parts for kind in row.sizes})
    pairs = (seen.alias("d").join(items.alias("b"), ["window", "literal", "size"])
             .groupBy(F.col("d.id").alias("doc_id"), F.col("b.id").alias("item_id"), "literal",
                      (F.col("d.at") - F.col("b.at")).alias("shift"))
             .agg(F.max("b.least").alias("least"), F.collect_set(F.struct(
                 "b.at", "b.step", "b.span", F.arrays_zip(F.col("b.slots").alias("b"), F.col("d.slots").alias("d"))
                 .alias("pairs"))).alias("windows")))

    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, item, least, windows in rows:
            fit = longest_fit([(w["at"], w["step"], w["span"], [(pair["b"], pair["d"]) for pair in w["pairs"]])
                               for w in windows])
            if fit >= least:
                yield doc, item, fit

    return (map_rows(pairs.select("doc_id", "item_id", "least", "windows"), judge,
                     "doc_id bigint, item_id bigint, words int")
            .groupBy("doc_id", "item_id").agg(F.max("words").alias("words")))


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, leaked, items`` (the ids of its benchmark items, ascending)."""
    found = find_leaks(docs, benchmark).groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return docs.select(F.col("doc_id").cast("bigint")).join(found, "doc_id", "left").select(
        "doc_id", F.col("items").isNotNull().alias("leaked"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents under ``root`` hold items of ``benchmark``."""
    return mark_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
