"""Mixing sources to target weights, block by block.

The words of each source form one stream of fixed-length blocks.  Every output
shard draws how many blocks it takes of each source from a multinomial
distribution over what the sources still owe.  A source's drawn slots run
through a pseudorandom permutation of its block indices, again and again if it
is to repeat, so a block is taken equally often up to one, and slots meet
blocks in a join by index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from inkwell.llm.rows import map_rows, table_schema
from inkwell.sources.store import store_as

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
SHARD_BLOCKS = 1 << 18
# Slots that one task makes, on average.
TASK_SLOTS = 1 << 18
# A source takes at most so many times its own size.
MOST_REPEATS = 3
# Parts of a source whose documents are numbered apart from each other.
PARTS = 1024


def weighted_targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Shares of the sum of ``sizes`` by weight, none above ``MOST_REPEATS`` times its own size.

    What a source can't take is shared again among the others by weight.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if weights[k] * unit > MOST_REPEATS * sizes[k]}
        for k in full or open_:
            targets[k] = float(MOST_REPEATS * sizes[k]) if full else weights[k] * unit
        left -= sum(targets[k] for k in full)
        open_ = open_ - full if full else set()
    return targets


def draw_shards(slots: list[int], shard_blocks: int, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """``shard, source, first slot, number of slots`` until every source has given all its slots."""
    rng, owed = np.random.default_rng(seed), np.array(slots, np.int64)
    shard = 0
    while owed.sum():
        wanted, taken = min(shard_blocks, int(owed.sum())), np.zeros_like(owed)
        while missing := wanted - int(taken.sum()):
            rest = owed - taken
            taken += np.minimum(rng.multinomial(missing, rest / rest.sum()), rest)
        for source in np.flatnonzero(taken).tolist():
            yield shard, source, slots[source] - int(owed[source]), int(taken[source])
        owed -= taken
        shard += 1


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``size`` - 1: a Feistel network, walked until it lands inside."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask, index, outside = np.uint64((1 << half) - 1), index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = index[outside] >> np.uint64(half), index[outside] & mask
        for turn in range(4):
            mixed = (right + np.uint64(key * 4 + turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        index[outside] = (left << np.uint64(half)) | right
        outside = index >= np.uint64(size)
    return index.astype(np.int64)


def _numbered(docs: DataFrame) -> tuple[DataFrame, list[dict]]:
    """Documents with their place in the stream of their source; each source's size and target."""
    sized = store_as(docs, "mix-sizes")
    totals = {row.source: int(row.size or 0) for row in
              sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    targets = weighted_targets([totals[name] for name in names], [1.0 + k % 3 for k in range(len(names))])
    sources = [{"number": k, "source": name, "source_size": totals[name], "target": target}
               for k, (name, target) in enumerate(zip(names, targets))]
    known = docs.sparkSession.createDataFrame(
        sources, "number int, source string, source_size bigint, target double")
    placed = sized.join(known.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    parts = placed.groupBy("number", "part").agg(F.sum("size").alias("part_size"))
    before = parts.select("number", "part", (F.sum("part_size").over(
        Window.partitionBy("number").orderBy("part")) - F.col("part_size")).alias("before"))
    order = Window.partitionBy("number", "part").orderBy("doc_id", "text_hash").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (placed.join(before, ["number", "part"])
            .withColumn("first", F.col("before") + F.sum("size").over(order) - F.col("size"))
            .drop("part", "before")), sources


def plan_mix(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0,
             doc_id: str = "doc_id", text: str = "text", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and how often the mix takes each piece of them.

    Sources, ordered by code point and null last, weigh 1, 2, 3, 1, 2, 3 and so
    on.  The pieces have the document's place (``number, first``), the words
    ``start`` to ``end`` and ``times``.  A text without words has no piece.
    """
    spark = docs.sparkSession
    placed, sources = _numbered(docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(text).alias("text_hash")))
    blocks = [-(-s["source_size"] // block_words) for s in sources]
    slots = [min(MOST_REPEATS * n, round(s["target"] * n / max(1, s["source_size"]))) for n, s in zip(blocks, sources)]

    def indices(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, number, first, n in rows:
            for at in range(first, first + n, 4096):
                slot = np.arange(at, min(at + 4096, first + n))
                yield shard, number, permute(slot % blocks[number], blocks[number], seed + number)

    draws = spark.createDataFrame(list(draw_shards(slots, shard_blocks, seed)),
                                  "shard int, number int, first bigint, n bigint")
    # A given number of tasks isn't merged, though the draws are small: each makes many slots.
    tasks = 1 + sum(slots) // TASK_SLOTS
    taken = (map_rows(draws.repartition(tasks, "shard", "number"), indices, "shard int, number int, blocks array<bigint>", 64)
             .select("number", F.explode("blocks").alias("block"))
             .groupBy("number", "block").agg(F.count("*").alias("times")))
    width = F.lit(block_words)
    pieces = placed.where("size > 0").select("number", "first", "size", F.explode(F.sequence(
        F.floor(F.col("first") / width), F.floor((F.col("first") + F.col("size") - 1) / width))).alias("block"))
    # The planner takes the slots for as few as the draws they come from and would broadcast them.
    return placed, pieces.join(taken.hint("merge"), ["number", "block"]).select(
        "number", "first", F.greatest(F.lit(0), F.col("block") * width - F.col("first")).alias("start"),
        F.least("size", (F.col("block") + 1) * width - F.col("first")).alias("end"), "times")


def mix_sizes(docs: DataFrame, **settings) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target, taken`` in words."""
    placed, pieces = plan_mix(docs, **settings)
    words = pieces.groupBy("number", "first").agg(
        F.sum((F.col("end") - F.col("start")) * F.col("times")).alias("taken"))
    # Texts without words share their place with the next document but take nothing.
    return placed.join(words, ["number", "first"], "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("bigint").alias("taken"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus with the columns of ``docs`` (``doc_id, text, source`` among them).

    A document comes once for each time the mix goes through its source, with
    the words taken then: its blocks in their order, a line break where one was
    left out.  Blocks that no shard drew don't come, nor do texts without words.
    """
    placed, pieces = plan_mix(docs, **settings)
    chosen = (pieces.groupBy("number", "first")
              .agg(F.array_sort(F.collect_list(F.struct("start", "end", "times"))).alias("pieces"))
              .join(placed.where("size > 0").select("number", "first", "doc_id", "text_hash"), ["number", "first"])
              .groupBy("doc_id", "text_hash").agg(F.collect_list("pieces").alias("mix_pieces")))
    # Equal rows are one here and have one list of pieces each.
    rows = (docs.groupBy(F.col("doc_id").alias("mix_id"), F.xxhash64("text").alias("mix_hash"))
            .agg(F.first(F.struct(*docs.columns)).alias("row")))
    joined = rows.join(chosen, F.col("mix_id").eqNullSafe(F.col("doc_id")) & (F.col("mix_hash") == F.col("text_hash")))
    at = docs.columns.index("text")

    def cut(found: Iterator[tuple]) -> Iterator[tuple]:
        for *values, lists in found:
            data = values[at].encode()
            words = [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
            for pieces_ in lists:
                for turn in range(max(piece["times"] for piece in pieces_)):
                    runs: list[list[int]] = []
                    for piece in pieces_:
                        if piece["times"] > turn:
                            if runs and runs[-1][1] == piece["start"]:
                                runs[-1][1] = piece["end"]
                            else:
                                runs.append([piece["start"], piece["end"]])
                    values[at] = b"\n".join(data[words[a][0]:words[b - 1][1]] for a, b in runs).decode()
                    yield tuple(values)

    return map_rows(joined.select("row.*", "mix_pieces"), cut, table_schema(docs), batch_rows=500)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a weighted mix takes of all documents under ``root``."""
    return mix_sizes(spark.read.parquet(f"{root}/documents.parquet"))
