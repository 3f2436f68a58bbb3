"""The corpus pipeline as a whole, on a small table written by the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)

    def text(n: int) -> str:
        return " ".join(f"w{rng.randrange(500)}" for _ in range(n))

    leak = text(30)
    docs = [(i, text(60), "en", f"src{i % 3}", 0) for i in range(90)]
    docs += [(100 + i, docs[i][1], "en", "src1", 0) for i in range(5)]
    docs += [(200 + i, f"{text(20)} {leak} {text(20)}", "en", "src2", 0) for i in range(5)]
    junk = [(300 + i, "BUY!! " * rng.randrange(20, 40), "en", "src0", 0) for i in range(30)]
    spark.createDataFrame(docs + junk, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(d[0], int(d[0] < 300)) for d in docs[::2] + junk[::2]], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    times = Counter(r.doc_id for r in result)
    assert set(times) <= set(range(90)) and max(times.values()) <= 3
    sources = Counter(r.source for r in result)
    assert sources["src2"] > sources["src1"] > sources["src0"] > 0
    assert sorted((r.shard, r.slot) for r in result) == sorted((i % 24, i // 24) for i in range(len(result)))


def test_shards_replace_columns_of_their_names(spark):
    docs = spark.createDataFrame([(1, "a", 7, 8), (None, None, 7, 8)], "doc_id long, text string, shard int, slot string")
    got = corpus_pipeline.assign_shards(spark, docs, "")
    assert got.columns == ["doc_id", "text", "shard", "slot"] and got.count() == 2


def test_labels_of_one_class_are_an_error(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text"), (2, "more text")], "doc_id long, text string")
    spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    with pytest.raises(ValueError, match="one class"):
        corpus_pipeline.accept_quality(spark, docs, str(tmp_path))
