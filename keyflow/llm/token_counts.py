"""Token counts of whole texts, from one tokenizer call per distinct word."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import run_dir, ship_library

TOKEN_LIMIT = 2048
COMMON_WORDS = 200_000
ENCODE_WORDS = 4096


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, from a folder that defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _count_pieces(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_str(tokenizer)
        encoder.no_truncation()
        encoder.no_padding()
        for batch in batches:
            for at in range(0, batch.num_rows, ENCODE_WORDS):
                part = batch.slice(at, ENCODE_WORDS)
                encoded = encoder.encode_batch(part.column("word").to_pylist(), add_special_tokens=False)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([len(x) for x in encoded], pa.int32())], ["word", "n", "pieces"])

    return run


def _sum_common(common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = common.value
        for batch in batches:
            tokens, rest, times = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                total, rare = 0, Counter()
                # bytes.split() parts at space and at TAB to CR, which every pre-tokenizer parts at too.
                for word in (text or b"").split():
                    known = pieces.get(word)
                    if known is None:
                        rare[word] += 1
                    else:
                        total += known
                tokens.append(total)
                rest.append(list(rare.keys()))
                times.append(list(rare.values()))
            columns = [pa.array(tokens, pa.int64()), pa.array(rest, pa.list_(pa.binary())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "doc_id", "n_bytes")), *columns], ["row", "doc_id", "n_bytes", "common", "words", "times"])

    return run


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT, common_words: int = COMMON_WORDS) -> DataFrame:
    """Number of tokens of each text of ``docs`` (doc_id, text), as the tokenizer would give them.

    ``tokenizer`` is the JSON definition of one that never joins text across white
    space.  The corpus's distinct words are counted and encoded once each.  The
    most frequent ones, at most ``common_words``, go to every executor; the other words of
    each document find their piece counts by a join.  No token ids are kept.

    One row per input row: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more
    than ``limit`` tokens).  Start, end and padding tokens are not added and
    nothing is cut off.  Null and empty texts have no tokens.
    """
    spark = docs.sparkSession
    ship_library(spark)
    words = docs.select(F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
    path = run_dir(spark, "word-pieces")
    words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).mapInArrow(_count_pieces(tokenizer), "word string, n long, pieces int").write.parquet(path)
    pieces = spark.read.schema("word string, n long, pieces int").parquet(path)
    # The smallest count above which there are no more than common_words words.
    down = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = pieces.groupBy("n").agg(F.count(F.lit(1)).alias("_words")).withColumn("_so_far", F.sum("_words").over(down))
    least = ranked.where(F.col("_so_far") <= common_words).agg(F.min("n")).first()[0]
    top = pieces.where(F.col("n") >= F.lit(least)).select("word", "pieces").toPandas()
    common = spark.sparkContext.broadcast({w.encode(): int(p) for w, p in zip(top["word"], top["pieces"])})

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    summed = rows.mapInArrow(_sum_common(common), "row long, doc_id long, n_bytes long, common long, words array<binary>, times array<int>")
    # A document without a rare word gets one that no text holds, as a null would bring all of them to one task.
    word = F.coalesce(F.col("rare.words").cast("string"), F.concat(F.lit("\n"), F.col("row").cast("string")))
    # The first of a document's rare words carries the sum of its common ones.
    rare = summed.select("row", "doc_id", "n_bytes", "common", F.posexplode_outer(F.arrays_zip("words", "times")).alias("at", "rare")).select(
        "row", "doc_id", "n_bytes", F.when(F.coalesce("at", F.lit(0)) == 0, F.col("common")).otherwise(0).alias("common"), word.alias("word"), F.col("rare.times").alias("times")
    )
    known = rare.join(pieces.select("word", "pieces"), "word", "left")
    tokens = F.sum(F.col("common") + F.coalesce(F.col("times") * F.col("pieces"), F.lit(0)))
    return known.groupBy("row", "doc_id", "n_bytes").agg(tokens.alias("n_tokens")).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
