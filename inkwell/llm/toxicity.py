"""Toxicity of documents by multiple-instance learning over their sentences.

Labels say that a document is toxic, not where.  So every sentence gets a
probability of its own and a document is toxic if any sentence is (noisy-or):
``P = 1 - prod(1 - p)``.  Fitting P to the labels teaches the sentence scores,
which then also locate the offending sentences.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from inkwell.llm.pretokens import Recent
from inkwell.llm.rows import map_rows, table_schema
from inkwell.sources.store import store_as

SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
# Labelled documents that the model is fitted on, at most; under 1 MB of ids.
FIT_DOCUMENTS = 20_000
# Hashed features and those that enter the model, the most telling ones.
BUCKETS = 1 << 20
FEATURES = 8_192
THRESHOLD = 0.3


def word_features(word: str) -> list[int]:
    """Buckets of a word, lower-cased and without punctuation at its ends, and of its beginnings.

    Beginnings of 4 to 8 letters recognise compounds and inflected forms.
    """
    word = word.lower().strip("\"'()[]{}<>.,;:!?*_-|#$%&")
    return [xxhash.xxh32_intdigest(part) % BUCKETS
            for part in {word + "$", *(word[:n] for n in range(4, min(8, len(word)) + 1))} if word]


class FeatureCache(Recent):
    def make(self, word: str) -> list[int]:
        return word_features(word)


def _telling_features(docs: DataFrame) -> np.ndarray:
    """Features that toxic documents have more often than chance allows, the strongest first."""
    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen, cache = np.zeros((3, BUCKETS), np.int64), FeatureCache(100_000)
        for text, toxic in rows:
            found = {bucket for word in set((text or "").split()) for bucket in cache[word]}
            seen[int(toxic), list(found)] += 1
        used = np.flatnonzero(seen[0] + seen[1])
        yield from zip(used.tolist(), seen[0, used].tolist(), seen[1, used].tolist())

    sums = map_rows(docs.select("text", "toxic"), count, "bucket int, clean bigint, toxic bigint").groupBy(
        "bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    total = docs.agg(F.avg("toxic")).first()[0] or 0.0
    n = F.col("clean") + F.col("toxic")
    excess = (F.col("toxic") - n * total) / F.sqrt(n * total * (1 - total) + 1)
    return np.array([row.bucket for row in sums.where(excess > 2).orderBy(excess.desc(), "bucket")
                     .limit(FEATURES).collect()], np.int64)


def _fit(label: np.ndarray, plain: np.ndarray, of_doc: np.ndarray, row: np.ndarray, column: np.ndarray,
         features: int, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient descent (Adam) on the log loss of the noisy-or.

    A document has its label and its number of ``plain`` sentences, which have no
    feature.  Of the others, ``of_doc`` names the document; ``row`` and ``column``
    pair those sentences with their features.
    """
    docs, sentences = len(label), len(of_doc)
    weights, rate = np.append(np.zeros(features), -6.0), 0.1
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(weights[-1] + np.bincount(row, weights[column], sentences))))
        base = 1 / (1 + math.exp(-weights[-1]))
        clean = plain * math.log1p(-base) + np.bincount(of_doc, np.log1p(-np.minimum(p, 1 - 1e-9)), docs)
        toxic = np.maximum(-np.expm1(clean), 1e-9)
        pull = (1 - label) - label * (1 - toxic) / toxic
        slope = pull[of_doc] * p
        gradient = np.append(np.bincount(column, slope[row], features) + 0.05 * weights[:-1],
                             slope.sum() + (pull * plain).sum() * base) / docs
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit_sentence_model(docs: DataFrame, labels: DataFrame, limit: int = FIT_DOCUMENTS) -> tuple[dict[int, float], float]:
    """Weights by feature and the bias of a sentence's log odds.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); of more than ``limit``
    labelled documents, a pseudorandom choice of that size is used.  Without
    labels every sentence has the bias alone.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    train = store_as(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    features = _telling_features(train)
    place = {bucket: k for k, bucket in enumerate(features.tolist())}

    class Known(Recent):
        def make(self, word: str) -> list[int]:
            return [place[bucket] for bucket in word_features(word) if bucket in place]

    def sentences(rows: Iterator[tuple]) -> Iterator[tuple]:
        known = Known(100_000)
        for text, toxic in rows:
            parts = [sorted({k for word in m[0].split() for k in known[word]}) for m in SENTENCE.finditer(text or "")]
            found = [part for part in parts if part]
            yield (toxic, len(parts) - len(found), np.array([len(part) for part in found], np.int32).tobytes(),
                   np.array([k for part in found for k in part], np.int32).tobytes())

    # Packed, so that the driver holds four bytes a feature and no lists.
    rows = map_rows(train.select("text", "toxic"), sentences,
                    "toxic int, plain int, sizes binary, features binary").orderBy(
                        "toxic", "plain", "sizes", "features").collect()
    if not rows:
        return {}, -6.0
    sizes = np.frombuffer(b"".join(row.sizes for row in rows), np.int32)
    weights, bias = _fit(
        np.array([row.toxic for row in rows], float), np.array([row.plain for row in rows], float),
        np.repeat(np.arange(len(rows)), [len(row.sizes) // 4 for row in rows]),
        np.repeat(np.arange(len(sizes)), sizes),
        np.frombuffer(b"".join(row.features for row in rows), np.int32), len(features))
    return dict(zip(features.tolist(), weights.tolist())), bias


class WordWeights(Recent):
    """A word's share of its sentence's log odds: the sets of its features that the model knows."""

    def __init__(self, weights: dict[int, float]):
        super().__init__(300_000)
        self.weights = weights

    def make(self, word: str) -> dict[int, float]:
        return {bucket: self.weights[bucket] for bucket in word_features(word) if bucket in self.weights}


class Scorer:
    """Scores texts with the weights and bias of a sentence model."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.known, self.bias = WordWeights(weights), bias
        self.plain = math.log1p(-1 / (1 + math.exp(-bias)))

    def score(self, text: str | None) -> tuple[float, list[str]]:
        """The probability that any sentence is toxic, and the spans of those at one half or more."""
        clean, toxic = 0.0, []
        for m in SENTENCE.finditer(text or ""):
            found: dict[int, float] = {}
            for part in filter(None, map(self.known.__getitem__, m[0].split())):
                found |= part
            if not found:
                clean += self.plain
                continue
            p = 1 / (1 + math.exp(-max(-50.0, min(20.0, self.bias + sum(found.values())))))
            clean += math.log1p(-p)
            if p >= 0.5:
                toxic.append(f"{m.start()}:{m.end()}")
        return -math.expm1(clean), toxic


def score_documents(docs: DataFrame, model: tuple[dict[int, float], float], threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted, sentences`` of every row of ``docs`` (``doc_id, text``).

    ``score`` is the probability that any sentence is toxic, ``sentences`` the
    ones with a probability of at least one half, as ``start:end`` in code
    points.  A null or empty text has no sentence and scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        scorer = Scorer(*shared.value)
        for key, text in rows:
            value, toxic = scorer.score(text)
            yield key, value, int(value >= threshold), ",".join(toxic)

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), "text"), score,
                    "doc_id bigint, score double, predicted int, sentences string")


def drop_toxic(docs: DataFrame, model: tuple[dict[int, float], float], threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def clean(rows: Iterator[tuple]) -> Iterator[tuple]:
        scorer = Scorer(*shared.value)
        yield from (row for row in rows if scorer.score(row[at])[0] < threshold)

    return map_rows(docs, clean, table_schema(docs), batch_rows=500)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def score_with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of all of ``docs`` by a model of those labels that aren't held out."""
    model = fit_sentence_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_documents(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                               "score", "predicted", "sentences")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents under ``root``, learned from ``labels``."""
    return score_with_labels(spark.read.parquet(f"{root}/documents.parquet"),
                             spark.read.parquet(f"{root}/labels.parquet"))
