"""URL filtering by rules first, then by the words inside host names and paths.

Host names run words together (``cheappills``).  A unigram model of the pages'
own words splits them at the most probable places (Viterbi), and multinomial
naive Bayes weighs the words of host and path.  It learns from labelled URLs.
Without any, it learns from the pages' own: those whose host has one of a few seed
words of unwanted sites, so it also blocks hosts that only use the words beside those.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from inkwell.llm.rows import map_rows
from inkwell.sources.store import store_as

# A rule names a host with its subdomains, then the path's beginning.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# Words that mark hosts of unwanted sites.
SEEDS = ("ads", "adult", "bets", "casino", "escort", "pills", "poker", "porn", "spam", "viagra", "xxx")
# Words of hosts and paths fall into so many counters, whatever their number.
BUCKETS = 1 << 16
LONGEST_WORD = 24
LEAST_BESIDE = 3


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.DOTALL)
    if not found:
        return "", ""
    return re.sub("[A-Z]+", lambda upper: upper[0].lower(), found[1]), found[2]


def longest_rule(host: str, path: str, rules: dict[str, str]) -> str | None:
    """The longest rule that fits a URL: tried for the host and each domain above it."""
    address, starts = host + path, [0, *(dot.end() for dot in re.finditer(r"\.", host))]
    sizes = sorted({len(rule) for rule in rules}, reverse=True)
    return next((address[start:start + size] for size in sizes for start in starts
                 if start + size > len(host) and address[start:start + size] in rules), None)


def letter_runs(host: str, path: str) -> tuple[list[str], list[str]]:
    """Runs of letters and of digits in a host without its top domain, and in a path, in lower case."""
    return tuple(re.findall(r"[^\W\d_]+|\d+", text.lower()) for text in (host.rpartition(".")[0], path))


class WordModel:
    """Splits run-together words by the product of their frequencies; ``others`` counts words not in ``counts``."""

    def __init__(self, counts: dict[str, int], others: int = 0):
        self.total = sum(counts.values()) + others + 1
        self.cost = {word: math.log(self.total / n) for word, n in counts.items()}
        self.split = lru_cache(maxsize=100_000)(self._split)

    def _split(self, text: str) -> tuple[str, ...]:
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            choices = []
            for start in range(max(0, end - LONGEST_WORD), end):
                # An unknown word costs more than any known one and more with each letter.
                cost = self.cost.get(text[start:end], math.log(self.total) + 3.0 * (end - start))
                choices.append((best[start][0] + cost, start))
            best.append(min(choices))
        words, end = [], len(text)
        while end:
            start = best[end][1]
            words.append(text[start:end])
            end = start
        return tuple(reversed(words))

    def words(self, host: str, path: str) -> tuple[list[str], list[str]]:
        """The words of a host without its top domain, and those of a path; numbers become ``0``."""
        return tuple([word for part in parts for word in (("0",) if part[0].isdigit() else self.split(part))]
                     for parts in letter_runs(host, path))


    def has_seed(self, host: str, seeds: frozenset[str]) -> bool:
        """Whether a seed is a word of the host, alone or beside words of ``LEAST_BESIDE`` letters or more.

        Shorter ones are mostly the rest of an unknown word, as in ``he-ads``.
        """
        return any(not seeds.isdisjoint(found) and all(len(word) >= LEAST_BESIDE for word in found)
                   for found in map(self.split, letter_runs(host, "")[0]))


def bucket(kind: str, word: str) -> int:
    return xxhash.xxh3_64_intdigest(kind + word) % BUCKETS


def page_words(pages: DataFrame, html: str = "html", url: str = "url") -> tuple[dict[str, int], int]:
    """Counts, in all pages' visible text, of the words that occur inside their hosts and paths.

    Also returns how often all other words occur.
    """
    def inside(rows: Iterator[tuple]) -> Iterator[tuple]:
        runs, parts = set(), set()
        for value, in rows:
            for run in {run for runs_ in letter_runs(*split_url(value)) for run in runs_} - runs:
                runs.add(run)
                new = {run[start:start + size] for size in range(2, LONGEST_WORD + 1)
                       for start in range(len(run) - size + 1)} - parts
                parts |= new
                yield from ((part,) for part in new)
            if len(parts) > 500_000:  # only spares repeats, which are dropped later anyway
                runs, parts = set(), set()

    text = F.regexp_replace(F.lower(html), "(?s)<script.*?</script>|<style.*?</style>|<[^>]*>", " ")
    words = pages.select(F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}{2,24}"), F.lit(0))).alias("word"))
    counts = store_as(words.groupBy("word").agg(F.count("*").alias("n")), "page-words")
    parts = map_rows(pages.select(url), inside, "word string").distinct()
    found = {row.word: row.n for row in counts.join(parts, "word", "left_semi").collect()}
    return found, (counts.agg(F.sum("n")).first()[0] or 0) - sum(found.values())


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, seeds: tuple[str, ...] = SEEDS,
               page_id: str = "page_id", url: str = "url", html: str = "html",
               labelled: DataFrame | None = None) -> DataFrame:
    """A verdict on every URL: ``page_id, host, path, rule, verdict, score, words``.

    The longest fitting rule decides.  Without one, ``score`` does: the log odds
    of naive Bayes that the URL is unwanted, above 0 for ``block``, which begin with
    the ratio of unwanted URLs to others.  It is learnt from ``labelled`` (``url,
    unwanted``) or, without that, from the pages whose host has a seed.  A null URL,
    or one without ``://``, has an empty host and path and no words: ``allow``.
    """
    verdicts = dict(rules)
    source = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    counts, others = page_words(pages, html, url)
    counts = dict.fromkeys(seeds, 1) | counts
    marks = frozenset(seeds)
    lessons = (source.select(F.lit(None).cast("boolean"), "url") if labelled is None
               else labelled.where("unwanted is not null").select("unwanted", "url"))

    def learn(rows: Iterator[tuple]) -> Iterator[tuple]:
        model = WordModel(counts, others)
        for unwanted, value in rows:
            parts = split_url(value)
            host, path = model.words(*parts)
            if unwanted is None:
                unwanted = model.has_seed(parts[0], marks)
            if host or path:
                yield unwanted, None  # counts the URL itself
            yield from ((unwanted, place) for place in
                        [*(bucket("host ", word) for word in host), *(bucket("path ", word) for word in path)])

    seen = map_rows(lessons, learn, "unwanted boolean, bucket int").groupBy("bucket").agg(
        F.count_if("unwanted").alias("bad"), F.count_if(~F.col("unwanted")).alias("good")).collect()
    prior = sum(math.log((row.bad + 1) / (row.good + 1)) for row in seen if row.bucket is None)
    seen = [row for row in seen if row.bucket is not None]
    bad, good = (sum(row[name] for row in seen) + len(seen) for name in ("bad", "good"))
    weights = {row.bucket: math.log((row.bad + 1) / bad) - math.log((row.good + 1) / good) for row in seen}

    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        model = WordModel(counts, others)
        for key, value in rows:
            host, path = split_url(value)
            rule = longest_rule(host, path, verdicts)
            words = model.words(host, path)
            score = sum((weights.get(bucket(kind, word), 0.0)
                         for kind, part in zip(("host ", "path "), words) for word in part),
                        prior if any(words) else 0.0)
            verdict = verdicts[rule] if rule else "block" if score > 0 else "allow"
            yield key, host, path, rule, verdict, score, " ".join(words[0] + words[1])

    key = source.schema["page_id"].dataType.simpleString()
    return map_rows(source, judge, f"page_id {key}, host string, path string, rule string, verdict string, "
                                   "score double, words string")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the URLs of all pages under ``root``."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
