"""From raw documents to token files: the stages of the corpus pipeline, one after another.

    corpus_pipeline.run(spark, "/data/corpus")

``/data/corpus`` holds ``documents``, ``labels`` and ``benchmark`` as Parquet.
Each stage gets the documents that the one before it kept, stored in the
workspace, and all but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from inkwell.llm import mixing, near_duplicates, templates, toxicity, wavelet
from inkwell.sources.store import store_as


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the toxicity labels accepts."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, toxicity.fit_sentence_model(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates; rows without an id stay."""
    others = near_duplicates.join_similar(docs).where("class_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without an item of the benchmark; rows without an id stay."""
    leaks = templates.find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' words in the proportions of their sources' weights; some come several times."""
    mixed = mixing.mix_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(mixed.schema["n_chars"].dataType))


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the mix, and where each document's tokens are in them."""
    return wavelet.store_and_read(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; return what the last one does."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = store_as(stage(spark, docs, root), f"pipeline-{name.replace(' ', '-')}")
    return docs
