"""Token files as wavelet matrices: one succinct, searchable row of bit-planes per shard.

A wavelet matrix stores a sequence of ids as one bit-plane per bit of the
largest id.  Each plane's bits reorder the sequence for the next plane, zeros
before ones, which lets counts of set bits (rank) answer three questions from
the stored planes alone: which token stands at a position, how often a token
occurs in a range, and where it occurs.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from inkwell.llm.pretokens import read_definition, text_encoder
from inkwell.llm.rows import map_rows
from inkwell.sources.store import job_folder

# Tokens after which a shard is closed; 16 planes of this length take 2 MB.
SHARD_TOKENS = 1 << 20
END_ID = 1


class WaveletMatrix:
    """Bit-planes of a sequence of ids, the highest bit first."""

    def __init__(self, length: int, planes: np.ndarray):
        self.length = length
        self.planes = planes
        counts = np.bitwise_count(planes).astype(np.int64)
        self.ranks = np.concatenate([np.zeros((len(planes), 1), np.int64), np.cumsum(counts, axis=1)], axis=1)
        self.zeros = length - self.ranks[:, -1]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        planes = np.zeros((bits, -(-len(ids) // 64)), np.uint64)
        for row, shift in enumerate(reversed(range(bits))):
            ones = (ids >> np.uint32(shift)) & np.uint32(1) == 1
            packed = np.packbits(ones, bitorder="little")
            planes[row].view(np.uint8)[:len(packed)] = packed
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        return struct.pack("<QI", self.length, len(self.planes)) + self.planes.astype("<u8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, bits = struct.unpack_from("<QI", data)
        return cls(length, np.frombuffer(data, "<u8", offset=12).reshape(bits, -1))

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Set bits of a plane before each position."""
        word, bit = positions >> 6, (positions & 63).astype(np.uint64)
        inside = np.append(self.planes[plane], np.uint64(0))[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.ranks[plane][word] + np.bitwise_count(inside)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The ids at ``positions``."""
        at, ids = np.asarray(positions, np.int64), np.zeros(len(positions), np.uint32)
        if len(at) and (at.min() < 0 or at.max() >= self.length):
            raise IndexError("position outside the shard")
        for plane in range(len(self.planes)):
            bit = (self.planes[plane][at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)
            ones = self._rank(plane, at)
            ids = (ids << np.uint32(1)) | bit.astype(np.uint32)
            at = np.where(bit == 1, self.zeros[plane] + ones, at - ones)
        return ids

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` between two positions lie below the last plane."""
        edges = np.array([start, max(start, end)], np.int64)
        if token >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            ones = self._rank(plane, edges)
            if token >> (len(self.planes) - 1 - plane) & 1:
                edges = self.zeros[plane] + ones
            else:
                edges = edges - ones
        return int(edges[0]), int(edges[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs at positions from ``start`` to before ``end``."""
        low, high = self._range(token, start, self.length if end is None else end)
        return high - low

    def positions(self, token: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """Where ``token`` occurs, in ascending order (select, plane by plane upwards)."""
        low, high = self._range(token, start, self.length if end is None else end)
        at = np.arange(low, high)
        for plane in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[plane].view(np.uint8), bitorder="little", count=self.length)
            set_bit = token >> (len(self.planes) - 1 - plane) & 1
            at = np.flatnonzero(bits == set_bit)[at - (self.zeros[plane] if set_bit else 0)]
        return at

    def decode(self) -> np.ndarray:
        """All ids in their order."""
        ids = np.zeros(self.length, np.uint32)
        for plane in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[plane].view(np.uint8), bitorder="little",
                                 count=self.length).view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[:self.zeros[plane]]
            above[ones] = ids[self.zeros[plane]:] | np.uint32(1 << (len(self.planes) - 1 - plane))
            ids = above
        return ids


def write_shards(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID,
                 shard_tokens: int = SHARD_TOKENS, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode all texts and store them in ``folder``, in ascending order of document.

    A shard is one row of a compressed Parquet file: its number (``shard``,
    ascending in the order of the tokens), the ids and lengths of its documents,
    and their tokens as a wavelet matrix.  A document is never split.  Each ends
    with ``end_id``, so a null or empty text has one token.  Documents of one id
    stand in the order of their texts; a null id comes first.
    """
    definition = read_definition(tokenizer_file)

    def shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder, end = text_encoder(definition), np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 32
        keys, lengths, parts, size = [], [], [], 0

        def shard() -> tuple:
            matrix = WaveletMatrix.of(np.frombuffer(b"".join(parts), "<u4"))
            return number, keys, lengths, matrix.to_bytes()

        for key, value in rows:
            ids = encoder.ids(value) + end
            keys.append(key)
            lengths.append(len(ids) // 4)
            parts.append(ids)
            size += len(ids) // 4
            if size >= shard_tokens:
                yield shard()
                number, keys, lengths, parts, size = number + 1, [], [], [], 0
        if keys:
            yield shard()

    ordered = (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (map_rows(ordered, shards, "shard bigint, doc_ids array<bigint>, lengths array<bigint>, matrix binary",
              batch_rows=1)
     .write.option("compression", "zstd").parquet(folder))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document, read from the shards' planes.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers.
    """
    shards = spark.read.parquet(folder)
    starts = (shards.select("shard", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)
                            .alias("size"))
              .select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("first")))

    def documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, keys, lengths, matrix in rows:
            ids, at = WaveletMatrix.from_bytes(matrix).decode().astype("<u4"), 0
            for key, n in zip(keys, lengths):
                yield shard, key, at, n, zlib.crc32(ids[at:at + n])
                at += n

    found = map_rows(shards.select("shard", "doc_ids", "lengths", "matrix"), documents,
                     "shard bigint, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    return (found.join(starts, "shard")
            .select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def store_and_read(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Store all texts as shards in the shared workspace and return what the files hold."""
    spark = docs.sparkSession
    folder = os.path.join(job_folder(spark, "token-shards"), "shards")
    write_shards(docs, folder, tokenizer_file)
    return read_documents(spark, folder)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files of all documents under ``root`` with the word-level tokenizer of TOKENIZER_DIR."""
    return store_and_read(spark.read.parquet(f"{root}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
