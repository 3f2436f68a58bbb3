"""The table of recommendations that a site serves: a full list for every member, checked before it is released."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import itemcf
from keyflow.plans import catalog, common
from keyflow.plans.catalog import MERGE_CATALOG_CHANGES_SQL, global_positions
from keyflow.plans.common import CLEAN_SQL, HISTORY_CAP, LIST_LENGTH, NEIGHBOURS
from keyflow.plans.recommend import recommend_tail_sql
from keyflow.plans.recommend_variants import first_free_positions, popularity
from keyflow.session import run_dir
from keyflow.sources.tables import read_table, write_replacing

PUBLISH_MEMBER_RECOMMENDATIONS_SQL = f"""WITH {CLEAN_SQL},
active AS (SELECT item_id FROM ({MERGE_CATALOG_CHANGES_SQL}) WHERE is_active),
scored AS (WITH {CLEAN_SQL}{recommend_tail_sql(HISTORY_CAP, NEIGHBOURS, 1 << 40)}),
personal AS (
    SELECT * FROM (
        SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS rank
        FROM scored JOIN active USING (item_id) JOIN members USING (user_id))
    WHERE rank <= {LIST_LENGTH}),
pop AS (SELECT item_id, count(user_id) AS users FROM active LEFT JOIN prefs USING (item_id) GROUP BY 1),
have AS (SELECT m.user_id, count(p.item_id) AS n FROM members m LEFT JOIN personal p USING (user_id) GROUP BY 1),
fill AS (
    SELECT h.user_id, pop.item_id, h.n + row_number() OVER (PARTITION BY h.user_id ORDER BY pop.users DESC, pop.item_id) AS rank
    FROM have h CROSS JOIN pop
    WHERE h.n < {LIST_LENGTH}
      AND NOT EXISTS (SELECT 1 FROM prefs q WHERE q.user_id = h.user_id AND q.item_id = pop.item_id)
      AND NOT EXISTS (SELECT 1 FROM personal q WHERE q.user_id = h.user_id AND q.item_id = pop.item_id))
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, 'personal' AS origin FROM personal
UNION ALL
SELECT user_id, CAST(rank AS INTEGER), item_id, 'popular' FROM fill WHERE rank <= {LIST_LENGTH}"""


class ListsBreakRules(ValueError):
    """Raised when finished lists break a rule of :func:`check_lists`, so they must not be served."""


def fill_with_popular(personal: DataFrame, prefs: DataFrame, members: DataFrame, active: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Personal lists (user_id, rank, item_id) filled up to ``n`` items with the most popular active ones.

    Every member gets a list.  ``origin`` tells personal items from popular
    ones, which come in order of the users who have a pref for them, then by
    item.  Items that the member has a pref for or that are listed already are
    left out by their positions in the ranking, without pairing members and items.
    """
    have = personal.groupBy("user_id").agg(F.count(F.lit(1)).alias("have"))
    short = members.join(have, "user_id", "left").fillna(0, ["have"]).where(F.col("have") < n)
    counted = active.join(popularity(prefs), "item_id", "left").fillna(0, ["users"])
    ranked = global_positions(counted, [F.desc("users"), F.asc("item_id")]).select("item_id", "pos")
    known = prefs.select("user_id", "item_id").unionByName(personal.select("user_id", "item_id")).join(short, "user_id", "left_semi")
    # Position 1 is taken for everybody, so members without any known item have a row too; items start at 2.
    taken = known.join(ranked, "item_id").select("user_id", (F.col("pos") + 1).alias("pos"))
    taken = taken.unionByName(short.select("user_id", F.lit(1).cast("long").alias("pos")))
    slots = first_free_positions(taken, n).join(short, "user_id").where(F.col("rank") + F.col("have") <= n)
    slots = slots.select("user_id", (F.col("rank") + F.col("have")).cast("int").alias("rank"), (F.col("pos") - 1).alias("pos"))
    popular = slots.join(ranked, "pos").select("user_id", "rank", "item_id", F.lit("popular").alias("origin"))
    return personal.select("user_id", "rank", "item_id", F.lit("personal").alias("origin")).unionByName(popular)


def check_lists(lists: DataFrame, prefs: DataFrame, members: DataFrame, active: DataFrame, n: int = LIST_LENGTH) -> None:
    """Raise :class:`ListsBreakRules` unless ``lists`` may be served.

    Every member has ``n`` items, or all that are left if fewer are active and
    new to the member; ranks run from 1 without gaps; no item stands twice in a
    list, is inactive or has a pref of the member; nobody else has a list.
    """
    known = prefs.join(active, "item_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("known"))
    left = F.lit(active.count()) - F.coalesce("known", F.lit(0))
    due = members.join(known, "user_id", "left").select("user_id", F.least(left, F.lit(n)).alias("due"))
    found = lists.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.size(F.collect_set("item_id")).alias("items"),
        F.size(F.collect_set("rank")).alias("ranks"), F.min("rank").alias("first"), F.max("rank").alias("last"))
    both = due.join(found, "user_id", "full")
    rows = F.coalesce("rows", F.lit(0))
    broken = {
        "lists of users who are no members": both.where("due IS NULL"),
        "lists of a wrong length": both.where(F.col("due") != rows),
        "lists with an item twice": both.where("items != rows"),
        "lists with gaps or repeats in their ranks": both.where("ranks != rows OR first != 1 OR last != rows"),
        "inactive items": lists.join(active, "item_id", "left_anti"),
        "items that the member knows": lists.join(prefs, ["user_id", "item_id"], "left_semi"),
    }
    counts = None
    for rule, rows_of_rule in broken.items():
        one = rows_of_rule.select(F.lit(rule).alias("rule")).groupBy("rule").count()
        counts = one if counts is None else counts.unionByName(one)
    faults = [f"{r['count']} {r['rule']}" for r in counts.collect()]
    if faults:
        raise ListsBreakRules("not released: " + ", ".join(sorted(faults)))


def publish_lists(prefs: DataFrame, members: DataFrame, active: DataFrame, output: str, n: int = LIST_LENGTH) -> None:
    """Replace the served table ``output`` with new lists for all members, after checking them as they were written.

    If the job or the check fails, the served table stays as it was.  ``prefs``,
    ``members`` and ``active`` are read several times, so pass stored tables.
    """
    personal = itemcf.recommend(prefs, n=n, k=NEIGHBOURS, cap=HISTORY_CAP, allowed_items=active).join(members, "user_id", "left_semi")
    stored = run_dir(prefs.sparkSession, "personal-lists")
    personal.write.parquet(stored)
    lists = fill_with_popular(prefs.sparkSession.read.parquet(stored), prefs, members, active, n)
    write_replacing(lists, output, check=partial(check_lists, prefs=prefs, members=members, active=active, n=n))


def publish_member_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten active items for every member, personal recommendations first, then best sellers, as released."""
    work = run_dir(spark, "member-lists")
    common.prefs_from_log(spark, data_dir).write.parquet(f"{work}/prefs")
    catalog.active_items(spark, data_dir).write.parquet(f"{work}/active")
    members = read_table(spark, data_dir, "members").select("user_id").distinct()
    publish_lists(spark.read.parquet(f"{work}/prefs"), members, spark.read.parquet(f"{work}/active"), f"{work}/served")
    return spark.read.parquet(f"{work}/served")
