"""Inputs shared by the ready-made jobs: cleaned interactions and preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.columns import normalise_action
from keyflow.operators import itemcf
from keyflow.operators.itemcf import one_row_per_event
from keyflow.sources.tables import read_table

# Cutoffs of the interaction data: the event span starts on 2026-01-01, and
# the offline evaluation splits at 2026-06-01.
SPAN_START = "2026-01-01 00:00:00"
HOLDOUT_START = "2026-06-01 00:00:00"

# Default recommender parameters: history cap, neighbours per item, list length.
HISTORY_CAP = 100
NEIGHBOURS = 20
LIST_LENGTH = 10

# SQL shared by the DuckDB reference queries: one copy per event and the
# cleaned, weighted interactions.
EVENTS_ONCE_SQL = """
events_once AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn
        FROM interaction_log)
    WHERE rn = 1
)"""

CLEAN_SQL = EVENTS_ONCE_SQL + """,
clean AS (
    SELECT e.event_id, e.user_id, e.item_id, e.ts, w.weight
    FROM events_once e
    JOIN action_weights w
      ON lower(trim(e.action, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) = w.action
    WHERE e.user_id IS NOT NULL AND e.item_id IS NOT NULL
),
prefs AS (
    SELECT user_id, item_id, CAST(sum(weight) AS BIGINT) AS pref, count(*) AS events, max(ts) AS last_ts
    FROM clean GROUP BY user_id, item_id
)"""


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interaction_log")


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "action_weights")


def events_once(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The log with one row per event_id (its earliest-ingested copy), given columns only."""
    return one_row_per_event(log(spark, data_dir).select("event_id", "ingested_at", *columns), columns)


def events_once_normalised(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """As :func:`events_once`, with ``action`` trimmed and lower-cased before the shuffle."""
    src = log(spark, data_dir).select("event_id", "ingested_at", *[
        normalise_action("action").alias("action") if c == "action" else F.col(c) for c in columns
    ])
    return one_row_per_event(src, columns)


def clean_interactions(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return itemcf.weighted_events(log(spark, data_dir), weights(spark, data_dir), extra)


def prefs_from_log(spark: SparkSession, data_dir: str, with_last_ts: bool = False) -> DataFrame:
    extra = ["ts"] if with_last_ts else None
    return itemcf.preferences(clean_interactions(spark, data_dir, extra), with_last_ts=with_last_ts)
