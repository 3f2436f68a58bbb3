"""Reports and keyed jobs over the raw interaction log.

Each job is a function of ``(spark, data_dir)``; the ``*_SQL`` constants state
the same result in DuckDB SQL for the tests.  Unless a job says otherwise,
rows sharing an ``event_id`` count once (the earliest-ingested copy) and
``action`` is trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.columns import micros_between, normalise_action
from keyflow.operators import keyed
from keyflow.plans import common
from keyflow.plans.common import EVENTS_ONCE_SQL, SPAN_START
from keyflow.sources.tables import read_table

# Trimmed, lower-cased action in DuckDB.
_ACT = "lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)))"
_ONCE = "WITH " + EVENTS_ONCE_SQL + f""",
ev AS (SELECT * REPLACE ({_ACT} AS action) FROM events_once)"""

HOUR_US = 3_600_000_000


def _span_start() -> F.Column:
    return F.lit(SPAN_START).cast("timestamp_ntz")


# --- projections and filters ----------------------------------------------------------

MAP_PROJECT_SQL = f"""SELECT event_id, user_id, item_id, {_ACT} AS action, CAST(ts AS DATE) AS event_day, qty
FROM interaction_log"""


def map_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed keyed records: ids, normalised action, event day and quantity, one per log row."""
    return keyed.map_project(
        common.log(spark, data_dir),
        {
            "event_id": "event_id",
            "user_id": "user_id",
            "item_id": "item_id",
            "action": normalise_action("action"),
            "event_day": F.to_date("ts"),
            "qty": "qty",
        },
        {"event_id": "long", "user_id": "long", "item_id": "long", "qty": "long"},
    )


MAP_FILTER_SQL = f"""SELECT event_id, user_id, item_id, qty, ts FROM interaction_log
WHERE {_ACT} = 'purchase' AND qty >= 3"""


def map_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events of at least three units; repeated rows stay repeated."""
    log = common.log(spark, data_dir)
    kept = keyed.map_filter(log, (normalise_action("action") == "purchase") & (F.col("qty") >= 3))
    return kept.select("event_id", "user_id", "item_id", "qty", "ts")


# --- per-item and per-user totals ------------------------------------------------------

ITEM_ACTIVITY_TOTALS_SQL = _ONCE + """
SELECT item_id, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'purchase') AS purchases,
       CAST(coalesce(sum(qty) FILTER (WHERE action = 'purchase'), 0) AS BIGINT) AS units
FROM ev WHERE item_id IS NOT NULL GROUP BY item_id"""


def item_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: distinct events, distinct users, views, purchases and units bought."""
    ev = common.events_once_normalised(spark, data_dir, ["user_id", "item_id", "action", "qty"])
    act = F.col("action")
    return (
        ev.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(act == "view").alias("views"),
            F.count_if(act == "purchase").alias("purchases"),
            F.coalesce(F.sum(F.when(act == "purchase", F.col("qty"))), F.lit(0)).cast("long").alias("units"),
        )
    )


ITEM_POPULARITY_DAILY_SQL = _ONCE + f"""
SELECT item_id, CAST(ts AS DATE) AS day, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE action = 'purchase') AS purchases
FROM ev WHERE item_id IS NOT NULL AND ts >= TIMESTAMP '{SPAN_START}' GROUP BY 1, 2"""


def item_popularity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and event date: events, distinct users and purchases."""
    ev = common.events_once_normalised(spark, data_dir, ["user_id", "item_id", "action", "ts"])
    return (
        ev.where(F.col("item_id").isNotNull() & (F.col("ts") >= _span_start()))
        .groupBy("item_id", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(F.col("action") == "purchase").alias("purchases"),
        )
    )


HEAVY_USER_REPORT_SQL = _ONCE + """,
u AS (SELECT * FROM ev WHERE user_id IS NOT NULL),
per AS (
    SELECT user_id, count(*) AS events, count(DISTINCT item_id) AS distinct_items,
           count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE action = 'view') AS views
    FROM u GROUP BY user_id)
SELECT user_id, events, events / (SELECT count(*) FROM u) AS share, distinct_items, sessions, views
FROM per WHERE events >= 0.01 * (SELECT count(*) FROM u)"""


def heavy_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with at least 1% of all events, with their footprint.

    The total is a scalar subquery, computed once and used as a constant.
    """
    ev = common.events_once_normalised(spark, data_dir, ["user_id", "item_id", "action", "session_id"])
    users = ev.where(F.col("user_id").isNotNull())
    total = users.select(F.count(F.lit(1))).scalar()
    per = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("item_id").alias("distinct_items"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(F.col("action") == "view").alias("views"),
    )
    return per.where(F.col("events") >= F.lit(0.01) * total).select(
        "user_id", "events", (F.col("events") / total).cast("double").alias("share"), "distinct_items", "sessions", "views"
    )


LATE_ARRIVAL_REPORT_SQL = f"""SELECT CAST(ingested_at AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('microsecond', ts, ingested_at) > {HOUR_US}) AS late_rows,
       count(*) FILTER (WHERE ts < TIMESTAMP '{SPAN_START}') AS broken_clock,
       max(date_diff('microsecond', ts, ingested_at)) FILTER (WHERE ts >= TIMESTAMP '{SPAN_START}') AS max_lag_us
FROM interaction_log GROUP BY 1"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: rows, rows over an hour late, broken clocks and the largest lag."""
    log = common.log(spark, data_dir).select("ts", "ingested_at")
    lag = micros_between("ingested_at", "ts")
    return log.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > HOUR_US).alias("late_rows"),
        F.count_if(F.col("ts") < _span_start()).alias("broken_clock"),
        F.max(F.when(F.col("ts") >= _span_start(), lag)).alias("max_lag_us"),
    )


INTERACTION_QUALITY_REPORT_SQL = f"""WITH s AS (
    SELECT count(*) AS total,
           count(*) - count(DISTINCT event_id) AS repeat_copies,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interaction_log)) AS exact_copies,
           count(*) FILTER (WHERE user_id IS NULL) AS null_user,
           count(*) FILTER (WHERE item_id IS NULL) AS null_item,
           count(*) FILTER (WHERE action <> {_ACT}) AS odd_spelling,
           count(*) FILTER (WHERE {_ACT} NOT IN (SELECT action FROM action_weights)) AS unweighted_action,
           count(*) FILTER (WHERE ts < TIMESTAMP '{SPAN_START}') AS broken_clock,
           count(*) FILTER (WHERE date_diff('microsecond', ts, ingested_at) > {HOUR_US}) AS late,
           count(*) FILTER (WHERE session_id IS NULL) AS null_session
    FROM interaction_log)
UNPIVOT s ON COLUMNS(*) INTO NAME "check" VALUE "rows\""""

QUALITY_CHECKS = [
    "total", "repeat_copies", "exact_copies", "null_user", "null_item", "odd_spelling",
    "unweighted_action", "broken_clock", "late", "null_session",
]


def interaction_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One count per kind of defect in the raw log; the job fails when the log is empty."""
    log = common.log(spark, data_dir)
    weights = common.weights(spark, data_dir).select(normalise_action("action").alias("_listed"), F.lit(True).alias("_w"))
    act = normalise_action("action")
    rows = log.withColumn("_norm", act).join(weights, F.col("_norm") == F.col("_listed"), "left")
    whole = F.struct(*[F.col(c) for c in log.columns])
    s = rows.agg(
        F.count(F.lit(1)).alias("total"),
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("repeat_copies"),
        (F.count(F.lit(1)) - F.count_distinct(whole)).alias("exact_copies"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(F.col("item_id").isNull()).alias("null_item"),
        F.count_if(F.col("action") != F.col("_norm")).alias("odd_spelling"),
        F.count_if(F.col("_w").isNull()).alias("unweighted_action"),
        F.count_if(F.col("ts") < _span_start()).alias("broken_clock"),
        F.count_if(micros_between("ingested_at", "ts") > HOUR_US).alias("late"),
        F.count_if(F.col("session_id").isNull()).alias("null_session"),
    )
    s = s.withColumn("total", F.when(F.col("total") == 0, F.raise_error(F.lit("interaction log is empty"))).otherwise(F.col("total")))
    stack = ", ".join(f"'{c}', `{c}`" for c in QUALITY_CHECKS)
    return s.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) AS (`check`, `rows`)").select(
        "check", F.col("rows").cast("long").alias("rows")
    )


# --- grouping ------------------------------------------------------------------------------

GROUP_PURCHASE_BASKETS_SQL = _ONCE + """
SELECT user_id, list_sort(list(item_id)) AS items, count(*) AS events
FROM ev WHERE action IN ('cart', 'purchase') AND user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id"""


def group_purchase_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item a user put in a cart or bought, repeats included, as one sorted list."""
    ev = common.events_once_normalised(spark, data_dir, ["user_id", "item_id", "action"])
    kept = ev.where(F.col("action").isin("cart", "purchase") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    grouped = keyed.group_values(kept, ["user_id"], "item_id", "items")
    return grouped.select("user_id", "items", F.size("items").cast("long").alias("events"))


GROUP_USER_DAYS_SQL = _ONCE + """
SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min_null(item_id, (ts, event_id)) AS first_item
FROM ev WHERE user_id IS NOT NULL GROUP BY 1, 2"""


def group_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events keyed by (user, time) grouped on (user, day): count, span and first item."""
    ev = common.events_once(spark, data_dir, ["user_id", "item_id", "ts"])
    return keyed.group_by_derived_key(
        ev.where(F.col("user_id").isNotNull()),
        {"user_id": F.col("user_id"), "day": F.to_date("ts")},
        F.count(F.lit(1)).alias("events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        keyed.first_by("item_id", "ts", "event_id").alias("first_item"),
    )


GROUP_ACTION_RUNS_SQL = _ONCE + """,
o AS (
    SELECT *, CASE WHEN lag(action) OVER w IS DISTINCT FROM action THEN 1 ELSE 0 END AS start
    FROM ev WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
r AS (SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS run_no FROM o)
SELECT user_id, CAST(run_no AS BIGINT) AS run_no, any_value(action) AS action, count(*) AS events,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM r GROUP BY user_id, run_no"""


def _day_number(ts: str) -> Column:
    """Days since 1970; records without a time come before all others, as they do in a sort."""
    return F.coalesce(F.unix_date(F.to_date(ts)), F.lit(-(2**31)))


def group_action_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's (ts, event_id)-ordered events split into runs of the same action."""
    ev = common.events_once_normalised(spark, data_dir, ["user_id", "action", "ts"]).where(F.col("user_id").isNotNull())
    runs = keyed.runs_across_parts(
        ev.withColumn("day", _day_number("ts")), ["user_id"], "day", ["ts", "event_id"], "action",
        lambda previous, action: ~previous.eqNullSafe(action),
    )
    return runs.groupBy("user_id", "run_no").agg(
        F.first("action").alias("action"),
        F.count(F.lit(1)).alias("events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


SESSIONIZE_BY_INACTIVITY_SQL = _ONCE + f""",
o AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR date_diff('microsecond', lag(ts) OVER w, ts) > 1800000000
                   THEN 1 ELSE 0 END AS start
    FROM ev WHERE user_id IS NOT NULL AND ts >= TIMESTAMP '{SPAN_START}'
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
r AS (SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no FROM o)
SELECT user_id, CAST(session_no AS BIGINT) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(DISTINCT item_id) AS distinct_items
FROM r GROUP BY user_id, session_no"""

SESSION_GAP_US = 30 * 60 * 1_000_000


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """User sessions rebuilt from event times: a new session after 30 idle minutes."""
    ev = common.events_once(spark, data_dir, ["user_id", "item_id", "ts"])
    ev = ev.where(F.col("user_id").isNotNull() & (F.col("ts") >= _span_start()))
    runs = keyed.runs_across_parts(
        ev.withColumn("day", _day_number("ts")), ["user_id"], "day", ["ts", "event_id"], "ts",
        lambda previous, ts: micros_between(ts, previous) > SESSION_GAP_US, "session_no",
    )
    return runs.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("item_id").alias("distinct_items"),
    )


SESSION_ITEM_SEQUENCES_SQL = _ONCE + """
SELECT session_id, arg_min_null(user_id, (ts, event_id)) AS user_id, list(item_id ORDER BY ts, event_id) AS items,
       count(*) AS events
FROM ev WHERE session_id IS NOT NULL GROUP BY session_id"""


def session_item_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary sort: each session's item ids in (ts, event_id) order, null ids kept."""
    ev = common.events_once(spark, data_dir, ["user_id", "item_id", "ts", "session_id"])
    ev = ev.where(F.col("session_id").isNotNull())
    seq = keyed.secondary_sort(ev, ["session_id"], ["ts", "event_id"], "item_id", "items")
    first_user = ev.groupBy("session_id").agg(keyed.first_by("user_id", "ts", "event_id").alias("user_id"))
    return seq.join(first_user, "session_id").select(
        "session_id", "user_id", "items", F.size("items").cast("long").alias("events")
    )


TRENDING_ITEMS_SQL = _ONCE + """,
c AS (
    SELECT item_id,
           count(*) FILTER (WHERE ts >= TIMESTAMP '2026-06-24' AND ts < TIMESTAMP '2026-07-01') AS recent,
           count(*) FILTER (WHERE ts >= TIMESTAMP '2026-05-27' AND ts < TIMESTAMP '2026-06-24') AS prior
    FROM ev WHERE item_id IS NOT NULL GROUP BY item_id)
SELECT CAST(rank AS INTEGER) AS rank, item_id, recent, prior, trend FROM (
    SELECT *, (recent / 7.0) / ((prior + 1) / 28.0) AS trend,
           row_number() OVER (ORDER BY recent * 4 * 1.0 / (prior + 1) DESC, item_id) AS rank
    FROM c WHERE recent >= 1)
WHERE rank <= 100"""


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 items whose event rate in the last week rose most against the four weeks before.

    Ranked by the exact ratio ``4 * recent / (prior + 1)`` (a fraction of
    integers), so ties are broken by item_id and not by rounding.  The top-100
    is a global limit: each partition keeps its best 100 before the final merge.
    """
    ev = common.events_once(spark, data_dir, ["item_id", "ts"]).where(F.col("item_id").isNotNull())
    ts = F.col("ts")
    recent_c = (ts >= F.lit("2026-06-24").cast("timestamp_ntz")) & (ts < F.lit("2026-07-01").cast("timestamp_ntz"))
    prior_c = (ts >= F.lit("2026-05-27").cast("timestamp_ntz")) & (ts < F.lit("2026-06-24").cast("timestamp_ntz"))
    c = ev.groupBy("item_id").agg(F.count_if(recent_c).alias("recent"), F.count_if(prior_c).alias("prior"))
    c = c.where(F.col("recent") >= 1)
    exact = (F.col("recent").cast("decimal(20,0)") * 4) / (F.col("prior") + 1).cast("decimal(20,0)")
    top = c.orderBy(exact.desc(), F.col("item_id").asc()).limit(100)
    # Positions within the 100 kept rows: a single small partition by construction.
    w = Window.orderBy(exact.desc(), F.col("item_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "item_id",
        "recent",
        "prior",
        ((F.col("recent") / 7.0) / ((F.col("prior") + 1) / 28.0)).cast("double").alias("trend"),
    )
