"""Keyed jobs with user code, text sinks and sharded outputs.

The tokenizer, reducer and combiner below are ordinary Python objects run by
:mod:`keyflow.operators.jobs`; they stand for code a data team brings along.
Word counts that need no user code run on built-in expressions instead, where
Spark's partial aggregation plays the combiner.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.columns import words
from keyflow.operators import jobs, keyed
from keyflow.plans import common
from keyflow.session import run_dir
from keyflow.sources.tables import read_table, write_replacing
from keyflow.sources.text import write_key_value_text

# --- tokenizer (user mapper) -------------------------------------------------------------------

# A token is a maximal run of Unicode letters or decimal digits.
TOKEN_REGEX = r"[\p{L}\p{Nd}]+"


class ReviewTokenizer:
    """User mapper: one ``(rating_id, pos, token)`` row per lower-cased token of a review."""

    def __init__(self):
        self.pattern = None
        self.partitions_set_up = 0

    def setup(self) -> None:
        import regex

        self.pattern = regex.compile(TOKEN_REGEX)
        self.partitions_set_up += 1

    def tokens(self, text: str) -> list[str]:
        return [m.group(0).lower() for m in self.pattern.finditer(text)]

    def map(self, record: dict) -> Iterable[tuple]:
        text = record.get("review")
        if text is None:
            return ()
        return [(record["rating_id"], i, t) for i, t in enumerate(self.tokens(text))]

    def cleanup(self) -> Iterable[tuple]:
        self.pattern = None
        return ()


TOKENIZE_REVIEWS_CUSTOM_MAPPER_SQL = r"""WITH t AS (
    SELECT rating_id, list_transform(regexp_extract_all(review, '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS toks
    FROM ratings WHERE review IS NOT NULL)
SELECT rating_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM t"""


def tokenize_reviews(ratings: DataFrame) -> DataFrame:
    """Run the user tokenizer over review texts: ``rating_id, pos, token``."""
    return jobs.custom_mapper(
        ratings.select("rating_id", "review").where(F.col("review").isNotNull()),
        ReviewTokenizer,
        "rating_id long, pos int, token string",
    )


def tokenize_reviews_custom_mapper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token rows of every review, produced by a user-written tokenizer."""
    return tokenize_reviews(read_table(spark, data_dir, "ratings"))


# --- word count as one keyed job (user mapper, combiner, reducer) -----------------------------------


class TokenOnes:
    """User mapper: ``(token, 1)`` for every token of a review."""

    def setup(self) -> None:
        self.tokenizer = ReviewTokenizer()
        self.tokenizer.setup()

    def map(self, record: dict) -> Iterable[tuple]:
        text = record.get("review")
        return () if text is None else [(t, 1) for t in self.tokenizer.tokens(text)]

    def cleanup(self) -> Iterable[tuple]:
        return ()


def add(a: int, b: int) -> int:
    """User combiner: partial counts add up."""
    return a + b


def total_count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterable[tuple]:
    """User reducer: the sum of a token's partial counts."""
    total = 0
    for b in batches:
        total += sum(b.column("n").to_pylist())
    yield (key[0], total)


REVIEW_WORD_COUNT_KEYED_JOB_SQL = r"""WITH t AS (
    SELECT unnest(list_transform(regexp_extract_all(review, '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS token
    FROM ratings WHERE review IS NOT NULL)
SELECT token, count(*) AS n FROM t GROUP BY token"""


def review_word_count(ratings: DataFrame) -> DataFrame:
    """Token counts of reviews as a keyed job: mapper, combiner before the shuffle, reducer."""
    return jobs.keyed_job(
        ratings.select("review").where(F.col("review").isNotNull()),
        mapper=TokenOnes,
        map_schema="token string, n long",
        key="token",
        value="n",
        combiner=add,
        reducer=total_count,
        out_schema="token string, n long",
    )


def review_word_count_keyed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_word_count(read_table(spark, data_dir, "ratings"))


REVIEW_WORD_COUNT_HISTOGRAM_SQL = "WITH c AS (" + REVIEW_WORD_COUNT_KEYED_JOB_SQL + """)
SELECT n AS occurrences, count(*) AS tokens FROM c GROUP BY n"""


def count_histogram(counts: DataFrame) -> DataFrame:
    """Second job of the chain: how many tokens occur each number of times."""
    return counts.groupBy(F.col("n").alias("occurrences")).agg(F.count(F.lit(1)).alias("tokens"))


def word_count_histogram(ratings: DataFrame, save_to: str | None = None) -> DataFrame:
    """Two chained keyed jobs: token counts, saved under ``save_to`` if given, then a histogram of the counts."""
    return jobs.chain(ratings, review_word_count, count_histogram, save_to=save_to)


def review_word_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many review words occur each number of times."""
    return word_count_histogram(read_table(spark, data_dir, "ratings"))


# Unicode white space in DuckDB regular expressions (its \s is ASCII only).
_UNICODE_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

DOCUMENT_WORD_COUNT_SQL = f"""WITH w AS (
    SELECT lang, unnest(regexp_split_to_array(text, '{_UNICODE_WS}')) AS word FROM documents WHERE text IS NOT NULL)
SELECT lang, word, count(*) AS n FROM w WHERE word <> '' GROUP BY 1, 2"""


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per language over the document corpus; partial aggregation combines map-side."""
    docs = read_table(spark, data_dir, "documents").select("lang", "text").where(F.col("text").isNotNull())
    flat = keyed.map_flatten(docs, words("text"), "word", keep=["lang"])
    return keyed.reduce_by_key(flat, ["lang", "word"], F.count(F.lit(1)).alias("n"))


# --- ordered user reducer ---------------------------------------------------------------------


class LongestGap:
    """User reducer over stretches of one user's time in order: their events and the longest pause in and between them."""

    def __init__(self):
        self.user = self.day = self.start = self.end = None
        self.events, self.longest = 0, 0

    def add(self, records: pa.RecordBatch) -> None:
        starts, ends = (records.column(c).to_numpy(zero_copy_only=False).astype("datetime64[us]") for c in ("start_ts", "end_ts"))
        if self.end is None:
            self.user, self.day, self.start = records.column("user_id")[0].as_py(), records.column("day")[0].as_py(), starts[0]
            self.end = starts[0]
        pauses = (starts - np.concatenate(([self.end], ends[:-1]))).astype("int64")
        self.longest = max(self.longest, int(pauses.max()), *records.column("max_gap_us").to_pylist())
        self.events += sum(records.column("events").to_pylist())
        self.end = ends[-1]

    def finish(self) -> Iterable[tuple]:
        yield self.user, self.day, self.start.item(), self.end.item(), self.events, self.longest


LONGEST_GAP_CUSTOM_REDUCER_SQL = "WITH " + common.EVENTS_ONCE_SQL + f""",
o AS (SELECT user_id, date_diff('microsecond', lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id), ts) AS gap
      FROM events_once WHERE user_id IS NOT NULL AND ts >= TIMESTAMP '{common.SPAN_START}')
SELECT user_id, count(*) AS events, coalesce(max(gap), 0) AS max_gap_us FROM o GROUP BY user_id HAVING count(*) >= 2"""


def longest_gap_custom_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the longest pause between consecutive events, from a user-written reducer run by day and then over the days."""
    ev = common.events_once(spark, data_dir, ["user_id", "ts"])
    ev = ev.where(F.col("user_id").isNotNull() & (F.col("ts") >= F.lit(common.SPAN_START).cast("timestamp_ntz")))
    moments = ev.select(
        "user_id", F.to_date("ts").alias("day"), F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"),
        F.lit(1).cast("long").alias("events"), F.lit(0).cast("long").alias("max_gap_us"),
    )
    found = jobs.reduce_in_parts(moments, ["user_id"], "day", ["start_ts"], LongestGap)
    return found.where(F.col("events") >= 2).select("user_id", "events", "max_gap_us")


# --- sinks and shards ----------------------------------------------------------------------------

SINK_KEY_VALUE_TEXT_SQL = """SELECT concat_ws(chr(9), CAST(user_id AS VARCHAR), CAST(count(*) AS VARCHAR)) AS line
FROM interaction_log GROUP BY user_id"""


def sink_key_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user row counts written as ``user<TAB>count`` text and read back as lines."""
    log = common.log(spark, data_dir)
    counts = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    out = run_dir(spark, "user_counts_text")
    write_key_value_text(counts, "user_id", "n", out)
    return spark.read.text(out).select(F.col("value").alias("line"))


SINK_OVERWRITE_SQL = "SELECT * FROM catalog WHERE is_active"


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog, then overwrite the folder with its active items only, and read it back."""
    catalog = read_table(spark, data_dir, "catalog")
    out = run_dir(spark, "active_catalog")
    write_replacing(catalog, out)
    write_replacing(catalog.where(F.col("is_active")), out)
    return spark.read.parquet(out)


SHARDS = 8


def write_user_shards(events: DataFrame, output: str, shards: int = SHARDS) -> None:
    """Write ``shards`` key-disjoint files: all rows of a user in one file, sorted by (user_id, ts, event_id)."""
    sharded = keyed.partition_and_sort(events, shards, ["user_id"], ["user_id", "ts", "event_id"])
    write_replacing(sharded, output, inputs=[])


def check_user_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per user: rows, distinct files holding them, and whether they are in (ts, event_id) order in the file."""
    rows = spark.read.parquet(path).select(
        "user_id", "ts", "event_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    w = Window.partitionBy("user_id", "file").orderBy("row")
    prev = F.lag(F.struct("ts", "event_id")).over(w)
    ordered = rows.select("user_id", "file", F.coalesce(prev <= F.struct("ts", "event_id"), F.lit(True)).alias("ok"))
    return ordered.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file").alias("files"), F.bool_and("ok").alias("sorted")
    )


PARTITION_AND_SORT_SHARDS_SQL = "WITH " + common.EVENTS_ONCE_SQL + """
SELECT user_id, count(*) AS rows, 1::BIGINT AS files, true AS sorted FROM events_once GROUP BY user_id"""


def partition_and_sort_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated events as 8 key-disjoint sorted shards, checked after reading them back."""
    ev = common.events_once(spark, data_dir, ["user_id", "item_id", "action", "qty", "ts", "session_id", "source", "props"])
    out = run_dir(spark, "user_shards")
    write_user_shards(ev, out)
    return check_user_shards(spark, out)
