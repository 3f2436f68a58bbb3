"""A word index over documents: the places of every word, laid out so that a search reads a small part of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.columns import tokens
from keyflow.plans.user_jobs import TOKEN_REGEX
from keyflow.session import run_dir
from keyflow.sources.tables import read_table, write_replacing

# Folders of the stored index.  A word lies in one of them.
PARTS = 64

DOCUMENT_SEARCH_INDEX_SQL = rf"""WITH t AS (
    SELECT doc_id, list_transform(regexp_extract_all(text, '{TOKEN_REGEX}'), lambda x: lower(x)) AS tokens FROM documents),
p AS (SELECT doc_id, unnest(tokens) AS token, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS position FROM t)
SELECT token, doc_id, list(position ORDER BY position) AS positions FROM p GROUP BY token, doc_id"""


def word_positions(docs: DataFrame) -> DataFrame:
    """``token, doc_id, positions``: where each lower-cased word stands among the words of each document, from 0."""
    # A text takes less room than its words one by one, and where it arrives its words need no further shuffle.
    texts = docs.select("doc_id", "text").repartition("doc_id")
    words = texts.select("doc_id", F.posexplode(tokens("text")).alias("position", "token"))
    return words.groupBy("token", "doc_id").agg(F.sort_array(F.collect_list("position")).alias("positions"))


def _part(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(PARTS)).cast("int")


def write_index(docs: DataFrame, output: str) -> None:
    """Replace the index at ``output`` with one of ``docs``.

    Words are dealt to folders by hash and sorted within them, so a look-up opens
    one folder and skips most of its row groups.  The sort goes on by document,
    which spreads a very common word over several tasks and files.
    """
    index = word_positions(docs).withColumn("part", _part(F.col("token")))
    write_replacing(index, output, partition_by=["part"], sort_by=["part", "token", "doc_id"])


def find_word(index: DataFrame, word: str) -> DataFrame:
    """``doc_id, positions`` of the documents that hold ``word``, in any case."""
    token = F.lower(F.lit(word))
    return index.where((F.col("part") == _part(token)) & (F.col("token") == token)).select("doc_id", "positions")


def find_phrase(index: DataFrame, words: list[str]) -> DataFrame:
    """``doc_id, positions`` of the documents that hold ``words`` in a row; positions are those of the first word."""
    if not words:
        raise ValueError("a phrase needs at least one word")

    def starts(k: int) -> DataFrame:
        """Where a phrase would start whose word ``k`` is at each of the word's positions."""
        return find_word(index, words[k]).select("doc_id", F.transform("positions", lambda p: p - k).alias(f"_{k}"))

    joined = reduce(lambda a, b: a.join(b, "doc_id"), map(starts, range(len(words))))
    common = reduce(F.array_intersect, [F.col(f"_{k}") for k in range(len(words))])
    return joined.select("doc_id", F.sort_array(common).alias("positions")).where(F.size("positions") > 0)


def document_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored word index of all documents."""
    output = run_dir(spark, "search-index")
    write_index(read_table(spark, data_dir, "documents"), output)
    return spark.read.parquet(output).select("token", "doc_id", "positions")
