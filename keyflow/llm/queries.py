"""The operators of this package over a folder of tables, one ready-made query each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (
    collocations,
    decontamination,
    jaccard_join,
    line_dedup,
    mixing,
    quality_classifier,
    repetition,
    secret_scan,
    sharding,
    surrogates,
    token_counts,
    url_filter,
)
from keyflow.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
SURROGATE_KEY = "demonstration key; use a secret of your own"
HELD_OUT_FOLD, FOLDS = 2, 4
# Host, path and verdict of each rule.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, to give sources their target weights."""
    mixed = mixing.mix_sources(_documents(spark, data_dir))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of each document, and whether it passes the rules."""
    return repetition.repetition_rules(_documents(spark, data_dir))


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    return secret_scan.secret_digest(_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or slightly changed."""
    return decontamination.benchmark_matches(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return surrogates.replace_personal_data(_documents(spark, data_dir), SURROGATE_KEY)


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; a quarter of the labels is held out for evaluation."""
    docs, labels = _documents(spark, data_dir), read_table(spark, data_dir, "labels")
    weights = quality_classifier.train(docs, labels.where(~_held_out(F.col("doc_id"))))
    scored = quality_classifier.score_quality(docs, weights)
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it is over the token limit."""
    return token_counts.count_tokens(_documents(spark, data_dir), token_counts.tokenizer_json(TOKENIZER))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the later copies of passages of three lines or more."""
    return line_dedup.drop_repeated_lines(_documents(spark, data_dir))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document in a reproducible shuffle."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _documents(spark, data_dir).select("doc_id", "text")
    # Only sizes and checksums are sorted, not the texts.
    small = docs.select("doc_id", F.sha2(text, 256).alias("text"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(small)
    return placed.select("doc.doc_id", "doc.size", "doc.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return jaccard_join.jaccard_components(_documents(spark, data_dir), shingle_words=4, percent=85)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading phrases of two to four words in each language."""
    return collocations.phrase_collocations(_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), rules)
