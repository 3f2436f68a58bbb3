"""The words that tell documents apart, from three chained jobs: words per document, documents per word, top ten."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.operators import jobs
from keyflow.plans.user_jobs import TOKEN_REGEX
from keyflow.session import run_dir
from keyflow.sources.tables import read_table

KEYWORDS = 10

DOCUMENT_KEYWORDS_SQL = rf"""WITH t AS (
    SELECT doc_id, unnest(list_transform(regexp_extract_all(text, '{TOKEN_REGEX}'), lambda x: lower(x))) AS token FROM documents),
tf AS (SELECT doc_id, token, count(*) AS tf FROM t GROUP BY 1, 2),
df AS (SELECT token, count(*) AS df FROM tf GROUP BY 1),
s AS (
    SELECT doc_id, token, tf, df, CAST(round(tf * ln((SELECT count(DISTINCT doc_id) FROM tf) / df), 6) AS DECIMAL(18, 6)) AS score
    FROM tf JOIN df USING (token)),
r AS (SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, token) AS rank, token, tf, df, score FROM s WHERE score > 0)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, token, tf, df, score FROM r WHERE rank <= {KEYWORDS}"""


def words_per_document(docs: DataFrame) -> DataFrame:
    """doc_id, token and tf: how often each lower-cased word occurs in each document."""
    # A text takes less room than its words one by one, and where it arrives its words need no further shuffle.
    texts = docs.select("doc_id", "text").repartition("doc_id")
    tokens = texts.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(TOKEN_REGEX), F.lit(0))).alias("token"))
    return tokens.groupBy("doc_id", F.lower("token").alias("token")).agg(F.count(F.lit(1)).alias("tf"))


def with_document_counts(words: DataFrame) -> DataFrame:
    """Add df, the number of documents that hold the word, and n_docs, the number of all documents with words."""
    counts = words.groupBy("token").agg(F.count(F.lit(1)).alias("df"), F.xxhash64(F.first("token")).alias("_hash"))
    # The second key makes Spark shuffle both sides for this join, which lets it split the most common words.
    joined = words.withColumn("_hash", F.xxhash64("token")).join(counts, ["token", "_hash"]).drop("_hash")
    return joined.withColumn("n_docs", words.select(F.count_distinct("doc_id")).scalar())


def top_words(counted: DataFrame, n: int = KEYWORDS) -> DataFrame:
    """Each document's first ``n`` words by tf * ln(n_docs / df), then by word."""
    score = F.round(F.col("tf") * F.log(F.col("n_docs") / F.col("df")), 6).cast("decimal(18,6)")
    order = Window.partitionBy("doc_id").orderBy(F.desc("score"), F.asc("token"))
    ranked = counted.withColumn("score", score).where("score > 0").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select("doc_id", "rank", "token", "tf", "df", "score")


def keyword_job(docs: DataFrame, n: int = KEYWORDS, save_to: str | None = None) -> DataFrame:
    """The three jobs in a chain; with ``save_to``, the results of the first two are kept there as tables."""
    return jobs.chain(docs, words_per_document, with_document_counts, partial(top_words, n=n), save_to=save_to)


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that are most telling for each document, with the steps saved."""
    return keyword_job(read_table(spark, data_dir, "documents"), save_to=run_dir(spark, "keywords"))
