"""Secrets in texts, told apart from widely copied examples by who owns them.

Patterns find assignments, access keys and long hexadecimal strings.  Other
random-looking strings are only suspects: an example from a manual turns up in
the repositories of many owners, a live credential in those of one.  So the
hash of every candidate is counted by distinct owners and repositories over the
whole corpus, and a suspect is reported if few own it.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from inkwell.llm.rows import map_rows
from inkwell.sources.store import store_as

KINDS = ("assign", "access", "hex", "owned")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SUSPECT = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# A suspect's characters carry at least so many bits each.
SUSPECT_BITS = 3.5
# Owners up to which a value counts as somebody's own.
OWNERS = 2


def looks_random(value: str) -> bool:
    """Characters with digits among them, mixed as evenly as random keys are; letters may be of one case."""
    counts = Counter(value)
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    return bits >= SUSPECT_BITS and any(c.isdigit() for c in value)


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``start, kind, end, value`` of each candidate; a suspect never overlaps another kind."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), kind, m.end(), m[0]) for kind, pattern in ((1, ACCESS), (2, HEX))
              for m in pattern.finditer(text)]
    taken = sorted((start, end) for start, _, end, _ in found)
    at = 0
    for m in SUSPECT.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if (at == len(taken) or taken[at][0] >= m.end()) and looks_random(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _joined(spans: Column) -> Column:
    named = F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"]))
    return F.array_join(named, ",")


def _of_kind(kind: int) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")


def scan_secrets(docs: DataFrame, owner: Column, repository: Column, owners: int = OWNERS,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every text: one row per document.

    ``n_assign, n_access, n_hex`` count the patterns' spans and ``base_sha256``
    digests them; ``spans`` lists all spans as ``kind:start:end`` in code points,
    with suspects that at most ``owners`` own as kind ``owned``.  ``n_live``
    counts the spans whose value is that rare, ``n_copied`` the others and
    ``most_repositories`` the repositories of the most widespread value.  A null
    text counts as empty, and a null owner or repository as one of its own.
    """
    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        number = TaskContext.get().partitionId() << 40
        for at, (key, value, who, where) in enumerate(rows):
            spans = [{"start": start, "kind": kind, "end": end,
                      "value": hashlib.blake2b(secret.encode(), digest_size=16).digest()}
                     for start, kind, end, secret in find_spans(value or "")]
            yield number + at, key, who, where, spans

    found = store_as(map_rows(
        docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"),
                    owner.cast("string").alias("owner"), repository.cast("string").alias("repository")),
        scan, "row bigint, doc_id bigint, owner string, repository string, "
              "spans array<struct<start: int, kind: int, end: int, value: binary>>"), "secret-candidates")
    candidates = found.select("row", "owner", "repository", F.explode("spans").alias("span"))
    # Each owner and repository counts once a value, which also folds copies before the count.
    spread = (candidates.select(F.col("span.value").alias("value"), F.coalesce("owner", F.lit("")).alias("owner"),
                                F.coalesce("repository", F.lit("")).alias("repository")).distinct()
              .groupBy("value", "owner").agg(F.count("*").alias("n"))
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories")))
    judged = (candidates.select("row", "span", F.col("span.value").alias("value")).join(spread, "value")
              .groupBy("row").agg(
                  F.array_sort(F.collect_list(F.when((F.col("span.kind") < 3) | (F.col("owners") <= owners),
                                                     F.struct("span.start", "span.kind", "span.end")))).alias("all"),
                  F.count_if(F.col("owners") <= owners).alias("n_live"),
                  F.count_if(F.col("owners") > owners).alias("n_copied"),
                  F.max("repositories").alias("most_repositories")))
    base = F.filter("spans", lambda s: s["kind"] < 3)
    return (found.join(judged, "row", "left").select(
        "doc_id",
        *(_of_kind(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS[:3])),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        F.coalesce(_joined(F.col("all")), F.lit("")).alias("spans"),
        *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
          for name in ("n_live", "n_copied", "most_repositories"))))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents under ``root``: a source is an owner, each of its languages a repository."""
    return scan_secrets(spark.read.parquet(f"{root}/documents.parquet"),
                        F.col("source"), F.concat_ws("/", "source", "lang"))
