"""The pipeline's stages on a small table: each keeps the columns and the clean documents."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    benchmark = spark.read.parquet(os.path.join(sf001, "benchmark.parquet"))
    leak = benchmark.orderBy(F.length("text").desc()).first().text
    # Made-up rows with nulls, an empty text, a leak, and two near copies.
    long = " ".join(f"word{k}" for k in range(100))
    odd = spark.createDataFrame([(None, None, None, None, None), (10_001, "", None, "src0", 0), (10_002, leak, "en", None, 1),
                                 (10_003, long, "en", "src1", 1), (10_004, long + " more", "en", "src1", 1)], docs.schema)
    docs, kept = docs.union(odd), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf001)
        assert found.columns == docs.columns
        docs = spark.createDataFrame(found.collect(), docs.schema)
        kept.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert {None, 10_001, 10_002, 10_003, 10_004} <= kept[0]
    assert kept[0] - kept[1] >= {10_004} and {None, 10_001, 10_002, 10_003} <= kept[1]
    assert 10_002 not in kept[2] and len(kept[2]) > 0.5 * len(kept[0])
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert tokens.count() == docs.count()
    assert corpus_pipeline.run(spark, sf001).count() > 0


def test_empty_tables_give_an_empty_result(spark, sf001, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        table.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() == 0 and "n_tokens" in tokens.columns
