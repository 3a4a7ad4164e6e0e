"""Token counts of documents by a two-tier lookup on the map side.

The most frequent pre-tokens of the corpus and their lengths in tokens are a
table of fixed size that every worker gets; other pre-tokens are encoded
through the worker's own caches.  No pre-token is ever shuffled: each task only
reports its own most frequent ones.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, functions as F

from inkwell.llm.pretokens import CHUNKS, Recent, read_definition, splits_at_spaces, text_encoder
from inkwell.llm.rows import map_rows

# Pre-tokens in the table that all workers share: under 2 MB.
TABLE_SIZE = 32_768
# Frequent pre-tokens that each task reports towards that table, and distinct ones it tracks.
REPORTED = 4_096
TRACKED = 200_000


def frequent_pretokens(docs: DataFrame, text: str = "text", size: int = TABLE_SIZE) -> list[str]:
    """The up to ``size`` most frequent white-space separated pre-tokens of all texts.

    Each task counts its own texts in bounded memory, halving its counts when
    it meets too many different ones, so a place in the table is approximate.
    The table only saves time: counts of tokens don't depend on it.
    """
    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen: Counter = Counter()
        for (value,) in rows:
            seen.update((value or "").encode().split())
            if len(seen) > TRACKED:
                seen = Counter({word: n // 2 for word, n in seen.items() if n > 1})
        yield from ((word.decode(), n) for word, n in seen.most_common(REPORTED) if len(word) <= 32)

    top = (map_rows(docs.select(F.col(text).alias("text")), count, "word string, n bigint")
           .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size))
    return [row.word for row in top.collect()]


class Lengths(Recent):
    """Lengths in tokens of pre-tokens outside the shared table, as this worker has met them."""

    def __init__(self, definition: str, table: dict[bytes, int]):
        super().__init__(CHUNKS)
        self.table, self.chunks = table, text_encoder(definition).chunks

    def make(self, chunk: bytes) -> int:
        return self.table.get(chunk) or len(self.chunks.make(chunk)) // 4


@lru_cache(maxsize=1)
def _lengths(definition: str, table: tuple[tuple[bytes, int], ...]) -> Lengths:
    return Lengths(definition, dict(table))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens, over_limit``.

    Counts equal those of the tokenizer's library over the whole text, without
    begin, end or padding tokens; special strings inside a text count as the
    library takes them.  ``tokenizer_file`` is a ``.json`` file of the
    tokenizers library or a ``.model`` file of sentencepiece, which every worker
    opens by its path.  A null text counts as empty; repeated rows stay.
    """
    source = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    if tokenizer_file.endswith(".model"):
        def counts(rows: Iterator[tuple]) -> Iterator[tuple]:
            from sentencepiece import SentencePieceProcessor
            model = SentencePieceProcessor(model_file=tokenizer_file)
            for key, value in rows:
                n = len(model.encode(value or ""))
                yield key, len((value or "").encode()), n, n > limit
        return map_rows(source, counts, schema)

    definition = read_definition(tokenizer_file)
    if not splits_at_spaces(definition):
        def counts(rows: Iterator[tuple]) -> Iterator[tuple]:
            encoder = text_encoder(definition)
            for key, value in rows:
                n = len(encoder.ids(value)) // 4
                yield key, len((value or "").encode()), n, n > limit
        return map_rows(source, counts, schema)

    encoder = text_encoder(definition)
    table = tuple((word.encode(), len(encoder.ids(word)) // 4)
                  for word in frequent_pretokens(source))
    shared = docs.sparkSession.sparkContext.broadcast((definition, table))

    def counts(rows: Iterator[tuple]) -> Iterator[tuple]:
        lengths = _lengths(*shared.value)
        for key, value in rows:
            data = (value or "").encode()
            n = sum(map(lengths.__getitem__, data.split()))
            yield key, len(data), n, n > limit

    return map_rows(source, counts, schema)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under ``root`` with the word-level tokenizer of TOKENIZER_DIR."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
