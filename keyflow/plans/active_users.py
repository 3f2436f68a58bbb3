"""Daily, weekly and monthly active users, from one small mergeable summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans import common
from keyflow.session import run_dir
from keyflow.sources.tables import VersionedTable

# 2^14 registers estimate within 0.8% (standard error) and take at most 16 KB a day.
PRECISION = 14
RANGES = {"users_1d": 1, "users_7d": 7, "users_28d": 28}
FIRST_LOAD_UNTIL = "2026-05-01 00:00:00"


def day_summaries(log: DataFrame) -> DataFrame:
    """day and users: a HyperLogLog sketch of the distinct users of each event day."""
    rows = log.where(F.col("user_id").isNotNull() & (F.col("ts") >= F.lit(common.SPAN_START).cast("timestamp_ntz")))
    return rows.groupBy(F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", PRECISION).alias("users"))


def add_to_summaries(table: VersionedTable, log: DataFrame) -> None:
    """Add log rows to the saved summaries, those that arrive late to the day they belong to.

    A row that was added before changes nothing, so a load may be run again.
    """
    new = day_summaries(log)
    if table.exists():
        new = table.read().unionByName(new).groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    table.commit(new)


def users_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """One row with ``users``, the estimated distinct users from day ``first`` to day ``last``."""
    return summaries.where(F.col("day").between(first, last)).agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("users"))


def rolling_users(summaries: DataFrame) -> DataFrame:
    """For each day with a summary, the estimated distinct users of the ranges in ``RANGES`` that end with it."""
    ahead = F.sequence(F.lit(0), F.lit(max(RANGES.values()) - 1))
    counted = summaries.select("day", "users", F.explode(ahead).alias("ago")).withColumn("day", F.date_add("day", F.col("ago")))
    within = {name: F.hll_union_agg(F.when(F.col("ago") < days, F.col("users"))) for name, days in RANGES.items()}
    merged = counted.groupBy("day").agg(F.min("ago").alias("_latest"), *(F.hll_sketch_estimate(u).cast("double").alias(name) for name, u in within.items()))
    return merged.where("_latest = 0").drop("_latest")


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users of each day, week and four weeks, from summaries saved in two loads by arrival."""
    log = common.log(spark, data_dir)
    table = VersionedTable(spark, run_dir(spark, "active-users"))
    early = F.col("ingested_at") < F.lit(FIRST_LOAD_UNTIL).cast("timestamp_ntz")
    add_to_summaries(table, log.where(early))
    add_to_summaries(table, log.where(~early))
    return rolling_users(table.read())
