"""Which recommender to ship: several methods judged on the same users and their later events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import itemcf
from keyflow.plans import common
from keyflow.plans.common import CLEAN_SQL, HISTORY_CAP, HOLDOUT_START, LIST_LENGTH, NEIGHBOURS
from keyflow.plans.recommend import RECOMMEND_FROM_INTERACTION_LOG_SQL
from keyflow.plans.recommend_variants import (
    POPULARITY_BASELINE_TOP_N_SQL,
    RECOMMEND_COSINE_NEIGHBOURS_SQL,
    popularity_ranking,
    top_unseen_by_rank,
)
from keyflow.session import run_dir

COSINE_NEIGHBOURS = 10


def _trained_sql(sql: str) -> str:
    """A recommender's SQL with preferences from events before the split only."""
    return sql.replace("FROM clean GROUP BY", f"FROM clean WHERE ts < TIMESTAMP '{HOLDOUT_START}' GROUP BY")


COMPARE_RECOMMENDERS_HOLDOUT_SQL = f"""WITH {_trained_sql(CLEAN_SQL)},
test AS (
    SELECT DISTINCT user_id, item_id FROM clean c WHERE ts >= TIMESTAMP '{HOLDOUT_START}' AND user_id IN (SELECT user_id FROM prefs)
      AND NOT EXISTS (SELECT 1 FROM prefs p WHERE p.user_id = c.user_id AND p.item_id = c.item_id)),
judged AS (SELECT user_id, count(*) AS test_items FROM test GROUP BY 1),
recs AS (
    SELECT 'count' AS method, user_id, item_id FROM ({_trained_sql(RECOMMEND_FROM_INTERACTION_LOG_SQL)})
    UNION ALL SELECT 'cosine', user_id, item_id FROM ({_trained_sql(RECOMMEND_COSINE_NEIGHBOURS_SQL)})
    UNION ALL SELECT 'popularity', user_id, item_id FROM ({_trained_sql(POPULARITY_BASELINE_TOP_N_SQL)})),
u AS (
    SELECT m.method, j.user_id, j.test_items, count(t.item_id) AS hits
    FROM (VALUES ('count'), ('cosine'), ('popularity')) m(method) CROSS JOIN judged j
    LEFT JOIN recs r ON r.method = m.method AND r.user_id = j.user_id
    LEFT JOIN test t ON t.user_id = r.user_id AND t.item_id = r.item_id GROUP BY ALL)
SELECT method, count(*) AS users, CAST(sum(hits) AS BIGINT) AS hits, count(*) FILTER (hits > 0) AS users_hit, avg(hits / test_items) AS recall,
       (SELECT count(DISTINCT item_id) FROM recs r JOIN judged USING (user_id) WHERE r.method = u.method) AS items
FROM u GROUP BY method"""


def judge(lists: dict[str, DataFrame], test: DataFrame) -> DataFrame:
    """One row per method: how well its ``lists`` (user_id, item_id) foresee ``test`` (user_id, item_id, no row twice).

    The users of ``test`` are judged, the same for all methods.  ``recall`` is
    the mean over them of hits per test item; a user without a list counts as 0.
    """
    users = test.groupBy("user_id").agg(F.count(F.lit(1)).alias("test_items"))
    every = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("method"), "user_id", "item_id") for name, df in lists.items()])
    every = every.join(users, "user_id", "left_semi")
    hits = every.join(test, ["user_id", "item_id"]).groupBy("method", "user_id").agg(F.count(F.lit(1)).alias("n"))
    hit = hits.join(users, "user_id").groupBy("method").agg(
        F.sum("n").alias("hits"), F.count(F.lit(1)).alias("users_hit"), F.sum(F.col("n") / F.col("test_items")).alias("found"))
    items = every.select("method", "item_id").distinct().groupBy("method").agg(F.count(F.lit(1)).alias("items"))
    methods = test.sparkSession.createDataFrame([(name,) for name in lists], "method string")
    table = methods.withColumn("users", users.select(F.count(F.lit(1))).scalar()).join(hit, "method", "left").join(items, "method", "left")
    recall = F.coalesce(F.try_divide(F.col("found"), F.col("users")), F.lit(0.0))
    return table.fillna(0, ["hits", "users_hit", "items"]).select("method", "users", "hits", "users_hit", recall.alias("recall"), "items")


def compare_recommenders_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item co-occurrence, its cosine form and best sellers, trained before June 2026 and judged on what users took up later.

    All methods share one table of pair counts, and only judged users are scored.
    """
    work = run_dir(spark, "comparison")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    clean = stored(common.clean_interactions(spark, data_dir, extra=["ts"]), "clean")
    split = F.lit(HOLDOUT_START).cast("timestamp_ntz")
    train = stored(itemcf.preferences(clean.where(F.col("ts") < split)), "train")
    later = clean.where(F.col("ts") >= split).select("user_id", "item_id").distinct()
    test = stored(later.join(train, ["user_id", "item_id"], "left_anti").join(train, "user_id", "left_semi"), "test")
    judged = train.join(test, "user_id", "left_semi")
    pairs = stored(itemcf.cooccurrence(itemcf.capped_history(train, HISTORY_CAP), with_sizes=True), "pairs")

    by_count = itemcf.scores(itemcf.partial_scores(judged, itemcf.neighbours(pairs, NEIGHBOURS, "count")))
    by_cosine = itemcf.scores(
        itemcf.partial_scores(judged, itemcf.neighbours(pairs, COSINE_NEIGHBOURS, "cosine"), exact_decimal=True), decimal_scale=6)
    return judge({
        "count": stored(itemcf.top_n(by_count, judged, LIST_LENGTH), "count"),
        "cosine": stored(itemcf.top_n(by_cosine, judged, LIST_LENGTH), "cosine"),
        "popularity": stored(top_unseen_by_rank(judged, popularity_ranking(train), LIST_LENGTH), "popularity"),
    }, test)
