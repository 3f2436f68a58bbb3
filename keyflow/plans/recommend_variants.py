"""Variants of the recommender, baselines, explanations and offline evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.columns import trimmed_lower
from keyflow.operators import itemcf
from keyflow.plans import catalog, common
from keyflow.plans.catalog import global_positions
from keyflow.plans.recommend import RECOMMEND_FROM_INTERACTION_LOG_SQL
from keyflow.plans.common import CLEAN_SQL, EVENTS_ONCE_SQL, HISTORY_CAP, HOLDOUT_START, LIST_LENGTH, NEIGHBOURS
from keyflow.session import shared_dir
from keyflow.sources.tables import read_table

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_ACT = f"lower(trim(action, {_WS}))"


def _flagship_parts(prefs: DataFrame, cap: int | None = HISTORY_CAP, k: int | None = NEIGHBOURS):
    cooc = itemcf.cooccurrence(itemcf.capped_history(prefs, cap))
    return cooc, itemcf.neighbours(cooc, k, "count")


# --- explanations and variants ------------------------------------------------------------

def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every flagship recommendation, the user's items that contributed and how much."""
    prefs = common.prefs_from_log(spark, data_dir)
    _, nbrs = _flagship_parts(prefs)
    sc = itemcf.scores(itemcf.partial_scores(prefs, nbrs))
    recs = itemcf.top_n(sc, prefs, LIST_LENGTH)
    return itemcf.explain(prefs, recs, nbrs)


RECOMMEND_COSINE_NEIGHBOURS_SQL = "WITH " + CLEAN_SQL + f""",
hist AS (
    SELECT user_id, item_id FROM (
        SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY pref DESC, item_id) AS pos FROM prefs)
    WHERE pos <= {HISTORY_CAP}),
cooc AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n FROM hist a JOIN hist b USING (user_id) GROUP BY 1, 2),
diag AS (SELECT item_a AS item_id, n AS n_item FROM cooc WHERE item_a = item_b),
sims AS (
    SELECT c.item_a, c.item_b, CAST(round(c.n / sqrt(CAST(da.n_item AS DOUBLE) * db.n_item), 6) AS DECIMAL(10,6)) AS sim
    FROM cooc c JOIN diag da ON c.item_a = da.item_id JOIN diag db ON c.item_b = db.item_id WHERE c.item_a <> c.item_b),
nbrs AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_a ORDER BY sim DESC, item_b) AS r FROM sims) WHERE r <= 10),
scores AS (
    SELECT p.user_id, nb.item_b AS item_id, CAST(sum(CAST(p.pref AS DECIMAL(20,0)) * nb.sim) AS DECIMAL(38,6)) AS score
    FROM prefs p JOIN nbrs nb ON p.item_id = nb.item_a GROUP BY 1, 2),
cand AS (SELECT s.* FROM scores s WHERE NOT EXISTS (SELECT 1 FROM prefs p WHERE p.user_id = s.user_id AND p.item_id = s.item_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM cand)
WHERE rank <= 10"""


def recommend_cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 per user scored with the 10 best cosine neighbours, exact decimal scores."""
    prefs = common.prefs_from_log(spark, data_dir)
    return itemcf.recommend(prefs, n=LIST_LENGTH, k=10, cap=HISTORY_CAP, measure="cosine")


def recommend_active_catalog_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship recommendations restricted to items active after the catalog change feed."""
    prefs = common.prefs_from_log(spark, data_dir)
    return itemcf.recommend(prefs, n=LIST_LENGTH, k=NEIGHBOURS, cap=HISTORY_CAP,
                            allowed_items=catalog.active_items(spark, data_dir))


RECOMMENDATION_CATALOG_COVERAGE_SQL = f"""WITH recs AS ({RECOMMEND_FROM_INTERACTION_LOG_SQL}),
ri AS (SELECT DISTINCT item_id FROM recs),
cat AS (SELECT item_id, lower(trim(category, {_WS})) AS category FROM catalog)
SELECT category, count(*) AS items, count(ri.item_id) AS recommended, count(ri.item_id) / count(*) AS coverage
FROM cat LEFT JOIN ri USING (item_id) GROUP BY category"""


def recommendation_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog category: its items, how many the flagship recommends, and the share."""
    prefs = common.prefs_from_log(spark, data_dir)
    recs = itemcf.recommend(prefs, n=LIST_LENGTH, k=NEIGHBOURS, cap=HISTORY_CAP)
    rec_items = recs.select("item_id").distinct()
    cat = read_table(spark, data_dir, "catalog").select("item_id", trimmed_lower("category").alias("category"))
    flagged = cat.join(rec_items.withColumn("_rec", F.lit(1)), "item_id", "left")
    return flagged.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"), F.count("_rec").alias("recommended")
    ).select("category", "items", "recommended", (F.col("recommended") / F.col("items")).cast("double").alias("coverage"))


def recommend_from_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 per user with current star ratings as preferences."""
    cur = catalog.current_ratings(read_table(spark, data_dir, "ratings"))
    prefs = cur.select("user_id", "item_id", F.col("stars").cast("long").alias("pref"))
    return itemcf.recommend(prefs, n=LIST_LENGTH, k=NEIGHBOURS, cap=HISTORY_CAP)


# --- popularity baselines ------------------------------------------------------------------

POPULARITY_BASELINE_TOP_N_SQL = "WITH " + CLEAN_SQL + """,
pop AS (SELECT item_id, count(*) AS users FROM prefs GROUP BY 1),
users AS (SELECT DISTINCT user_id FROM prefs),
cand AS (
    SELECT u.user_id, p.item_id, p.users FROM users u CROSS JOIN pop p
    WHERE NOT EXISTS (SELECT 1 FROM prefs q WHERE q.user_id = u.user_id AND q.item_id = p.item_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, users FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY users DESC, item_id) AS rank FROM cand)
WHERE rank <= 10"""


def popularity(prefs: DataFrame) -> DataFrame:
    """popularity(i) = number of distinct users with a pref for i."""
    return prefs.groupBy("item_id").agg(F.count(F.lit(1)).alias("users"))


def first_free_positions(taken: DataFrame, n: int) -> DataFrame:
    """For each user in ``taken`` (user_id, pos), the ``n`` smallest positions from 1 on that are not taken, ranked.

    The gaps between a user's taken positions are computed with a window, and
    only positions inside the first ``n`` free slots are generated.
    """
    w = Window.partitionBy("user_id").orderBy("pos")
    s = taken.select(
        "user_id", "pos",
        F.row_number().over(w).alias("r"),
        F.coalesce(F.lag("pos").over(w), F.lit(0)).alias("prev"),
        F.lead("pos").over(w).alias("next"),
    )
    big = F.lit(1 << 62)
    gaps_before = s.select(
        "user_id", (F.col("prev") + 1).alias("start"), (F.col("pos") - 1).alias("end"),
        (F.col("prev") - (F.col("r") - 1)).alias("before"),
    )
    tail = s.where(F.col("next").isNull()).select(
        "user_id", (F.col("pos") + 1).alias("start"), big.alias("end"), (F.col("pos") - F.col("r")).alias("before"),
    )
    gaps = gaps_before.unionByName(tail).where((F.col("before") < n) & (F.col("start") <= F.col("end")))
    take = F.least(F.col("end") - F.col("start") + 1, F.lit(n) - F.col("before"))
    return gaps.select(
        "user_id", "start", "before", F.explode(F.sequence(F.col("start"), F.col("start") + take - 1)).alias("pos")
    ).select("user_id", "pos", (F.col("before") + F.col("pos") - F.col("start") + 1).alias("rank"))


def top_unseen_by_rank(seen: DataFrame, ranked: DataFrame, n: int) -> DataFrame:
    """For each user in ``seen``, the first ``n`` items of a global ranking the user has not seen.

    ``ranked`` has ``pos`` (1..M, no gaps) per ``item_id``.  Free positions are
    looked up with an equi-join, so no step pairs every user with every item.
    """
    taken = seen.join(ranked.select("item_id", "pos"), "item_id").select("user_id", "pos")
    slots = first_free_positions(taken, n)
    return slots.join(ranked, "pos").select("user_id", F.col("rank").cast("int").alias("rank"), "item_id", "users")


def popularity_ranking(prefs: DataFrame) -> DataFrame:
    """Items numbered 1..M by popularity desc, item_id asc."""
    shared_dir(prefs.sparkSession)
    return global_positions(popularity(prefs), [F.col("users").desc(), F.col("item_id").asc()])


def popularity_baseline_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 10 most popular items they have no pref for."""
    prefs = common.prefs_from_log(spark, data_dir).select("user_id", "item_id")
    return top_unseen_by_rank(prefs, popularity_ranking(prefs), LIST_LENGTH)


COLD_START_RECOMMENDATIONS_SQL = "WITH " + CLEAN_SQL + """,
pop AS (SELECT item_id, count(*) AS users, row_number() OVER (ORDER BY count(*) DESC, item_id) AS rank FROM prefs GROUP BY 1),
cold AS (SELECT user_id FROM members WHERE user_id NOT IN (SELECT user_id FROM prefs))
SELECT c.user_id, CAST(p.rank AS INTEGER) AS rank, p.item_id, p.users FROM cold c CROSS JOIN pop p WHERE p.rank <= 10"""


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most popular items for members without any usable interaction.

    The top 10 is one small array computed once (a scalar subquery) and
    attached to every cold member, so no join pairs members with items.
    """
    prefs = common.prefs_from_log(spark, data_dir).select("user_id", "item_id")
    best = popularity(prefs).orderBy(F.col("users").desc(), F.col("item_id").asc()).limit(LIST_LENGTH)
    packed = F.sort_array(F.collect_list(F.struct((-F.col("users")).alias("k"), "item_id", "users")))
    ranked = F.transform(
        packed, lambda x, i: F.struct((i + 1).cast("int").alias("rank"), x["item_id"].alias("item_id"), x["users"].alias("users"))
    )
    top = best.select(ranked).scalar()
    members = read_table(spark, data_dir, "members").select("user_id")
    cold = members.join(prefs.select("user_id").distinct(), "user_id", "left_anti")
    return cold.select("user_id", F.inline(top))


# --- neighbours from other signals ----------------------------------------------------------------

ALSO_BOUGHT_ITEMS_SQL = "WITH " + EVENTS_ONCE_SQL + f""",
b AS (SELECT user_id, item_id, count(*) AS c FROM events_once
      WHERE {_ACT} = 'purchase' AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2),
h AS (SELECT user_id, item_id FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, item_id) AS pos FROM b) WHERE pos <= 100),
cooc AS (SELECT a.item_id AS item_a, x.item_id AS item_b, count(*) AS n FROM h a JOIN h x USING (user_id)
         WHERE a.item_id <> x.item_id GROUP BY 1, 2)
SELECT item_a, CAST(rank AS INTEGER) AS rank, item_b, n AS users FROM (
    SELECT *, row_number() OVER (PARTITION BY item_a ORDER BY n DESC, item_b) AS rank FROM cooc)
WHERE rank <= 10"""


def also_bought_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the 10 items most often bought by the same users (purchases only, 100 per user)."""
    ev = common.events_once_normalised(spark, data_dir, ["user_id", "item_id", "action"])
    bought = (
        ev.where((F.col("action") == "purchase") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(F.count(F.lit(1)).alias("pref"))
    )
    cooc = itemcf.cooccurrence(itemcf.capped_history(bought, 100))
    return itemcf.neighbours(cooc, 10, "count").select("item_a", "rank", "item_b", F.col("sim").alias("users"))


SESSION_CO_VIEWS_SQL = "WITH " + EVENTS_ONCE_SQL + f""",
v AS (SELECT session_id, item_id, min((ts, event_id)) AS first_view FROM events_once
      WHERE {_ACT} = 'view' AND session_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2),
h AS (SELECT session_id, item_id FROM (
        SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY first_view) AS pos FROM v) WHERE pos <= 50),
cooc AS (SELECT a.item_id AS item_a, x.item_id AS item_b, count(*) AS n FROM h a JOIN h x USING (session_id)
         WHERE a.item_id <> x.item_id GROUP BY 1, 2)
SELECT item_a, CAST(rank AS INTEGER) AS rank, item_b, n AS sessions FROM (
    SELECT *, row_number() OVER (PARTITION BY item_a ORDER BY n DESC, item_b) AS rank FROM cooc)
WHERE rank <= 10"""


def session_co_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items viewed in the same session (first 50 per session), the 10 strongest per item."""
    ev = common.events_once_normalised(spark, data_dir, ["session_id", "item_id", "action", "ts"])
    views = ev.where((F.col("action") == "view") & F.col("session_id").isNotNull() & F.col("item_id").isNotNull())
    first = views.groupBy("session_id", "item_id").agg(F.min(F.struct("ts", "event_id")).alias("first_view"))
    ranked = itemcf.top_k_per_key(first, "session_id", [F.col("first_view").asc()], 50)
    hist = ranked.select(F.col("session_id").alias("user_id"), "item_id")
    nbrs = itemcf.neighbours(itemcf.cooccurrence(hist), 10, "count")
    return nbrs.select("item_a", "rank", "item_b", F.col("sim").alias("sessions"))


SIMILAR_ITEMS_SAME_CATEGORY_SQL = "WITH " + CLEAN_SQL + f""",
hist AS (
    SELECT user_id, item_id FROM (
        SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY pref DESC, item_id) AS pos FROM prefs)
    WHERE pos <= {HISTORY_CAP}),
cooc AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n FROM hist a JOIN hist b USING (user_id)
         WHERE a.item_id <> b.item_id GROUP BY 1, 2),
cat AS (SELECT item_id, lower(trim(category, {_WS})) AS category FROM catalog WHERE category IS NOT NULL),
j AS (SELECT c.item_a, c.item_b, ca.category, c.n FROM cooc c JOIN cat ca ON c.item_a = ca.item_id
      JOIN cat cb ON c.item_b = cb.item_id WHERE ca.category = cb.category)
SELECT item_a, CAST(rank AS INTEGER) AS rank, item_b, category, n AS users FROM (
    SELECT *, row_number() OVER (PARTITION BY item_a ORDER BY n DESC, item_b) AS rank FROM j)
WHERE rank <= 10"""


def similar_items_same_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, its 10 most co-occurring items of the same catalog category."""
    prefs = common.prefs_from_log(spark, data_dir)
    cooc = itemcf.cooccurrence(itemcf.capped_history(prefs, HISTORY_CAP)).where(F.col("item_a") != F.col("item_b"))
    cat = read_table(spark, data_dir, "catalog").select("item_id", trimmed_lower("category").alias("category"))
    cat = cat.where(F.col("category").isNotNull())
    j = cooc.join(cat.withColumnRenamed("item_id", "item_a"), "item_a").join(
        cat.select(F.col("item_id").alias("item_b"), F.col("category").alias("_cb")), "item_b"
    ).where(F.col("category") == F.col("_cb"))
    ranked = itemcf.top_k_per_key(j, "item_a", [F.col("n").desc(), F.col("item_b").asc()], 10)
    return ranked.select("item_a", F.col("rank").cast("int"), "item_b", "category", F.col("n").alias("users"))


ITEM_ASSOCIATION_RULES_SQL = "WITH " + EVENTS_ONCE_SQL + f""",
b AS (SELECT DISTINCT session_id, item_id FROM events_once
      WHERE {_ACT} IN ('cart', 'purchase') AND session_id IS NOT NULL AND item_id IS NOT NULL),
nb AS (SELECT count(DISTINCT session_id) AS n FROM b),
s1 AS (SELECT item_id, count(*) AS s FROM b GROUP BY 1),
s2 AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS s FROM b x JOIN b y USING (session_id)
       WHERE x.item_id <> y.item_id GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT s2.item_a, s2.item_b, s2.s AS support, s2.s / sa.s AS confidence, (s2.s / sa.s) * (SELECT n FROM nb) / sb.s AS lift
FROM s2 JOIN s1 sa ON s2.item_a = sa.item_id JOIN s1 sb ON s2.item_b = sb.item_id"""


def item_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules a -> b between items carted or bought in one session: support, confidence, lift."""
    ev = common.events_once_normalised(spark, data_dir, ["session_id", "item_id", "action"])
    baskets = ev.where(
        F.col("action").isin("cart", "purchase") & F.col("session_id").isNotNull() & F.col("item_id").isNotNull()
    ).select(F.col("session_id").alias("user_id"), "item_id").distinct()
    n_baskets = baskets.select(F.count_distinct("user_id")).scalar()
    pairs = itemcf.cooccurrence(baskets)
    single = itemcf.diagonal(pairs)
    rules = pairs.where((F.col("item_a") != F.col("item_b")) & (F.col("n") >= 3))
    rules = rules.join(single.select(F.col("item_id").alias("item_a"), F.col("n_item").alias("s_a")), "item_a")
    rules = rules.join(single.select(F.col("item_id").alias("item_b"), F.col("n_item").alias("s_b")), "item_b")
    conf = F.col("n") / F.col("s_a")
    return rules.select(
        "item_a", "item_b", F.col("n").alias("support"), conf.cast("double").alias("confidence"),
        (conf * n_baskets / F.col("s_b")).cast("double").alias("lift"),
    )


# --- distributions and evaluation --------------------------------------------------------------

USER_HISTORY_LENGTH_DISTRIBUTION_SQL = "WITH " + CLEAN_SQL + """,
l AS (SELECT user_id, count(*) AS len FROM prefs GROUP BY 1)
SELECT len AS history_length, count(*) AS users, CAST(count(*) * least(len, 100) * least(len, 100) AS BIGINT) AS capped_pairs
FROM l GROUP BY len"""


def user_history_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users hold each number of distinct items, and the pairs they feed under a cap of 100."""
    prefs = common.prefs_from_log(spark, data_dir)
    lengths = prefs.groupBy("user_id").agg(F.count(F.lit(1)).alias("history_length"))
    capped = F.least(F.col("history_length"), F.lit(HISTORY_CAP))
    return lengths.groupBy("history_length").agg(F.count(F.lit(1)).alias("users")).select(
        "history_length", "users", (F.col("users") * capped * capped).cast("long").alias("capped_pairs")
    )


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offline evaluation by time split: train before June 2026, count hits on later new items."""
    clean = common.clean_interactions(spark, data_dir, extra=["ts"])
    split = F.lit(HOLDOUT_START).cast("timestamp_ntz")
    train = itemcf.preferences(clean.where(F.col("ts") < split))
    recs = itemcf.recommend(train, n=LIST_LENGTH, k=NEIGHBOURS, cap=HISTORY_CAP)
    test = clean.where(F.col("ts") >= split).select("user_id", "item_id").distinct()
    test = test.join(train.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    rec_counts = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("recommended"))
    test_counts = test.groupBy("user_id").agg(F.count(F.lit(1)).alias("test_items"))
    hits = recs.join(test, ["user_id", "item_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"))
    out = rec_counts.join(test_counts, "user_id").join(hits, "user_id", "left").fillna(0, ["hits"])
    return out.select(
        "user_id", "recommended", "test_items", "hits",
        (F.col("hits") / F.col("recommended")).cast("double").alias("precision"),
        (F.col("hits") / F.col("test_items")).cast("double").alias("recall"),
    )
