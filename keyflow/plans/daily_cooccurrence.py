"""Item pair counts kept current from each day's events.

A full count expands every user's history into pairs.  Here only users with new
events are expanded, and of their pairs only those that an item's entry into or
exit from the capped history changes.

The stored table is a list of changes (item_a <= item_b, change, changed_on),
so a day writes no more than it changes.  After ``FOLD_AFTER`` commits the next
one writes the sums instead, which bounds what readers have to add up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.columns import normalise_action
from keyflow.operators.itemcf import one_row_per_event
from keyflow.plans import common
from keyflow.plans.common import HISTORY_CAP
from keyflow.plans.pipelines import arrival_days
from keyflow.session import run_dir
from keyflow.sources.tables import VersionedTable

FOLD_AFTER = 30
BEFORE = dt.date(1000, 1, 1)

REFRESH_COOCCURRENCE_DAILY_SQL = "WITH " + common.EVENTS_ONCE_SQL + f""",
day_prefs AS (
    SELECT e.user_id, e.item_id, CAST(e.ingested_at AS DATE) AS day, sum(w.weight) AS pref
    FROM events_once e
    JOIN action_weights w ON lower(trim(e.action, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = w.action
    WHERE e.user_id IS NOT NULL AND e.item_id IS NOT NULL
    GROUP BY ALL),
user_days AS (
    SELECT user_id, day, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS next_day
    FROM (SELECT DISTINCT user_id, day FROM day_prefs)),
held AS (
    SELECT u.user_id, u.day, u.next_day, p.item_id
    FROM user_days u JOIN day_prefs p ON u.user_id = p.user_id AND p.day <= u.day
    GROUP BY u.user_id, u.day, u.next_day, p.item_id
    QUALIFY row_number() OVER (PARTITION BY u.user_id, u.day ORDER BY sum(p.pref) DESC, p.item_id) <= {HISTORY_CAP}),
pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, a.day, a.next_day
    FROM held a JOIN held b ON a.user_id = b.user_id AND a.day = b.day),
changes AS (
    SELECT item_a, item_b, day, sum(change) AS change
    FROM (SELECT item_a, item_b, day, 1 AS change FROM pairs
          UNION ALL SELECT item_a, item_b, next_day, -1 FROM pairs WHERE next_day IS NOT NULL)
    GROUP BY ALL HAVING sum(change) <> 0)
SELECT item_a, item_b, CAST(sum(change) AS BIGINT) AS n, max(day) AS changed_on
FROM changes GROUP BY ALL HAVING sum(change) > 0"""


def leading_spans(day_prefs: DataFrame, cap: int) -> DataFrame:
    """user_id, item_id, day, until, pref: the preferences that can stand among a user's first ``cap`` on some day.

    A preference stays the same from ``day`` up to the day before ``until`` (null: for good).
    Where more than ``cap`` items of a user do so over the same days, the first ``cap``
    outrank the others on each of them.  So a very long history is cut before it is ranked
    day by day.
    """
    by_day = Window.partitionBy("user_id", "item_id").orderBy("day")
    spans = day_prefs.select("user_id", "item_id", "day", F.lead("day").over(by_day).alias("until"), F.sum("pref").over(by_day).alias("pref"))
    best_first = Window.partitionBy("user_id", "day", "until").orderBy(F.col("pref").desc(), "item_id")
    return spans.withColumn("_pos", F.row_number().over(best_first)).where(F.col("_pos") <= cap).drop("_pos")


def history_moves(day_prefs: DataFrame, cap: int) -> DataFrame:
    """Which items each user's capped history held before and after each day.

    ``day_prefs`` (user_id, item_id, day, pref) holds what each day adds to a
    preference; the day ``BEFORE`` stands for all that was stored earlier.  One row per
    user, day with events and item held before or after it: was and now (0 or 1).
    """
    days = day_prefs.select("user_id", "day").distinct().where(F.col("day") > BEFORE)
    days = days.unionByName(days.select("user_id", F.lit(BEFORE).alias("day")).distinct())
    days = days.withColumn("next_day", F.lead("day").over(Window.partitionBy("user_id").orderBy("day")))
    upto = days.select(F.col("user_id").alias("_user"), F.col("day").alias("_day"), "next_day")
    lasts = (F.col("day") <= F.col("_day")) & (F.col("until").isNull() | (F.col("_day") < F.col("until")))
    prefs = leading_spans(day_prefs, cap).join(upto, (F.col("user_id") == F.col("_user")) & lasts)
    best_first = Window.partitionBy("user_id", "_day").orderBy(F.col("pref").desc(), "item_id")
    held = prefs.withColumn("_pos", F.row_number().over(best_first)).where(F.col("_pos") <= cap)
    after = F.struct(F.col("_day").alias("day"), F.lit(0).alias("was"), F.lit(1).alias("now"))
    before = F.struct(F.col("next_day").alias("day"), F.lit(1).alias("was"), F.lit(0).alias("now"))
    moves = held.select("user_id", "item_id", F.inline(F.array(after, before))).where(F.col("day") > BEFORE)
    return moves.groupBy("user_id", "day", "item_id").agg(F.max("was").alias("was"), F.max("now").alias("now"))


def pair_changes(moves: DataFrame) -> DataFrame:
    """What each day adds to or takes from n(item_a, item_b), item_a <= item_b: item_a, item_b, change, changed_on."""
    moved = moves.where("was <> now").select("user_id", "day", *(F.col(c).alias(f"_{c}") for c in ("item_id", "was", "now")))
    # Two items that both moved meet twice, so one of the two meetings counts.
    once = (F.col("was") == F.col("now")) | (F.col("_item_id") <= F.col("item_id"))
    pairs = moved.join(moves, ["user_id", "day"]).where(once)
    ends = [F.least("_item_id", "item_id").alias("item_a"), F.greatest("_item_id", "item_id").alias("item_b")]
    change = (F.col("_now") * F.col("now") - F.col("_was") * F.col("was")).cast("long")
    counted = pairs.select(*ends, change.alias("change"), F.col("day").alias("changed_on")).where("change <> 0")
    return counted.groupBy("item_a", "item_b", "changed_on").agg(F.sum("change").alias("change")).where("change <> 0")


def _sum_pairs(changes: DataFrame) -> DataFrame:
    summed = changes.groupBy("item_a", "item_b").agg(F.sum("change").alias("change"), F.max("changed_on").alias("changed_on"))
    return summed.where("change <> 0")


def _sum_prefs(prefs: DataFrame) -> DataFrame:
    return prefs.groupBy("user_id", "item_id").agg(F.sum("pref").alias("pref"))


def _live(table: VersionedTable, part: str) -> DataFrame | None:
    """The rows of ``part`` since it was last folded."""
    commits = table.meta().get("live", 0)
    return table.spark.read.parquet(*table.read_parts(part)[-commits:]) if commits else None


def pair_counts(table: VersionedTable) -> DataFrame:
    """The stored counts: item_a, item_b (both orders), n and changed_on, the last day that changed n."""
    half = _sum_pairs(_live(table, "pairs")).withColumnRenamed("change", "n")
    there = F.struct("item_a", "item_b", "n", "changed_on")
    back = F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "n", "changed_on")
    return half.select(F.inline(F.when(F.col("item_a") == F.col("item_b"), F.array(there)).otherwise(F.array(there, back))))


def refresh_cooccurrence(spark: SparkSession, log: DataFrame, weights: DataFrame, table_dir: str, cap: int = HISTORY_CAP,
                         days_per_commit: int = 1, stop_after_commits: int | None = None) -> VersionedTable:
    """Bring the pair counts in ``table_dir`` up to date with all arrival days of ``log``.

    Days are taken in order, and finished ones are skipped.  A commit holds whole
    days: their pair changes, preferences, event ids and names appear together
    or not at all.  A backlog can share commits (``days_per_commit``); each day's
    changes are still worked out apart.  An event counts by its earliest copy.
    A new day before a finished one raises ValueError.
    """
    table = VersionedTable(spark, table_dir)
    finished = table.meta().get("days", [])
    waiting = [day for day in arrival_days(log) if day.isoformat() not in finished]
    if finished and waiting and waiting[0].isoformat() < finished[-1]:
        raise ValueError(f"{waiting[0]} comes before {finished[-1]}, which is finished")
    weight = weights.select(normalise_action("action").alias("action"), F.col("weight").cast("long").alias("pref"))
    for at in range(0, len(waiting), days_per_commit)[:stop_after_commits]:
        days = waiting[at : at + days_per_commit]
        work = run_dir(spark, "cooccurrence")

        def saved(rows: DataFrame, name: str) -> DataFrame:
            rows.write.parquet(f"{work}/{name}")
            return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

        arrived = log.where(F.to_date("ingested_at").between(days[0], days[-1]))
        arrived = arrived.select("event_id", "ingested_at", "user_id", "item_id", normalise_action("action").alias("action"))
        events = one_row_per_event(arrived, ["user_id", "item_id", "action"])
        if finished:
            events = events.join(spark.read.parquet(*table.read_parts("seen")), "event_id", "left_anti")
        events = saved(events, "events")
        clean = events.where("user_id IS NOT NULL AND item_id IS NOT NULL").join(weight, "action")
        new = clean.groupBy("user_id", "item_id", F.to_date("ingested_at").alias("day")).agg(F.sum("pref").alias("pref"))
        prefs, pairs = _live(table, "prefs"), _live(table, "pairs")
        known = new
        if prefs is not None:
            active = _sum_prefs(prefs.join(clean.select("user_id").distinct(), "user_id", "left_semi"))
            known = new.unionByName(active.withColumn("day", F.lit(BEFORE)))
        changes, added = pair_changes(saved(history_moves(known, cap), "moves")), _sum_prefs(new)
        live = table.meta().get("live", 0) + 1
        if live > FOLD_AFTER:
            changes, added, live = _sum_pairs(changes.unionByName(pairs)), _sum_prefs(added.unionByName(prefs)), 1
        finished = [*finished, *(day.isoformat() for day in days)]
        table.commit({"pairs": changes, "prefs": added, "seen": events.select("event_id")}, meta={"days": finished, "live": live})
    return table


def refresh_cooccurrence_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair counts behind the recommender after the log's last arrival day, caught up in commits of 31 days."""
    log, weights = common.log(spark, data_dir), common.weights(spark, data_dir)
    return pair_counts(refresh_cooccurrence(spark, log, weights, run_dir(spark, "pair_counts"), days_per_commit=31))
