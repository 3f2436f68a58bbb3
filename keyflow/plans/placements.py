"""Which placement lists lead to purchases: each purchase is credited to the touch before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import keyed
from keyflow.plans import common

TOUCHES = ("view", "click")
CREDIT_DAYS = 7

PLACEMENT_LIST_CONVERSION_SQL = "WITH " + common.EVENTS_ONCE_SQL + f""",
ev AS (
    SELECT event_id, user_id, item_id, ts, qty, lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS action,
           CASE WHEN json_valid(props) THEN json_extract_string(props, '$.list') END AS list
    FROM events_once WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
touches AS (SELECT * FROM ev WHERE action IN {TOUCHES}),
credited AS (
    SELECT p.event_id, any_value(p.qty) AS qty, arg_max(struct_pack(list := t.list), (t.ts, t.event_id)) AS touch
    FROM ev p JOIN touches t ON p.user_id = t.user_id AND p.item_id = t.item_id
         AND t.ts < p.ts AND t.ts >= p.ts - INTERVAL {CREDIT_DAYS} DAY
    WHERE p.action = 'purchase' GROUP BY p.event_id),
facts AS (
    SELECT list, 1 AS touch, 0 AS purchase, 0 AS units FROM touches
    UNION ALL SELECT touch.list, 0, 1, coalesce(qty, 0) FROM credited)
SELECT list, CAST(sum(touch) AS BIGINT) AS touches, CAST(sum(purchase) AS BIGINT) AS purchases, CAST(sum(units) AS BIGINT) AS units,
       sum(purchase) / sum(touch) AS conversion
FROM facts GROUP BY list"""


def placement_list(props: Column) -> Column:
    """The ``list`` field of an event's JSON properties; null if they are missing, broken or without it."""
    return F.from_json(props, "list string")["list"]


def list_conversion(events: DataFrame, within_days: int = CREDIT_DAYS) -> DataFrame:
    """Touches, credited purchases and units per placement list, from events (event_id, user_id, item_id, action, qty, ts, props).

    A purchase belongs to the user's latest view or click of the item before it, at
    most ``within_days`` days earlier; others are credited to no list.
    """
    touches = events.where(F.col("action").isin(*TOUCHES)).select("user_id", "item_id", "ts", "event_id", placement_list(F.col("props")).alias("list"))
    purchases = events.where(F.col("action") == "purchase").select("user_id", "item_id", "ts", F.coalesce("qty", F.lit(0)).alias("qty"))
    credited = keyed.join_latest_before(purchases, touches, ["user_id", "item_id"], "ts", F.make_dt_interval(F.lit(within_days)), tie=["event_id"])
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    facts = touches.select("list", one.alias("touch"), zero.alias("purchase"), zero.alias("units")).unionByName(
        credited.where(F.col("latest").isNotNull()).select("latest.list", zero.alias("touch"), one.alias("purchase"), F.col("qty").cast("long").alias("units"))
    )
    totals = facts.groupBy("list").agg(F.sum("touch").alias("touches"), F.sum("purchase").alias("purchases"), F.sum("units").alias("units"))
    return totals.select("*", (F.col("purchases") / F.col("touches")).alias("conversion"))


def placement_list_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often views and clicks in each placement list lead to a purchase within a week."""
    events = common.events_once_normalised(spark, data_dir, ["user_id", "item_id", "action", "qty", "ts", "props"])
    return list_conversion(events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()))
