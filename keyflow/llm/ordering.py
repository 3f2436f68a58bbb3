"""Global order at scale: rows stored sorted by range, with positions and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import run_dir

# monotonically_increasing_id() holds the partition above these bits and the row's place in it below.
_PLACE_BITS = 33


def store_sorted(df: DataFrame, *order: Column) -> DataFrame:
    """Range-sort ``df``, write it to the shared folder and read it back.

    ``_part`` and ``_place`` tell where each row stands.  They are stored, not
    computed again, so a lost executor cannot change them.
    """
    spark = df.sparkSession
    path = run_dir(spark, "sorted")
    at = F.monotonically_increasing_id()
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at)
    placed.write.parquet(path)
    return (
        spark.read.schema(placed.schema)
        .parquet(path)
        .withColumn("_part", F.shiftright("_at", _PLACE_BITS))
        .withColumn("_place", F.col("_at").bitwiseAND((1 << _PLACE_BITS) - 1))
        .drop("_at")
    )


def with_row_number(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``row_number``, each row's place from 0 in the order of all rows, and ``n_rows``, their count."""
    rows = store_sorted(df, *order)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    every = Window.partitionBy(F.lit(0))
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(every).alias("n_rows"))
    return rows.join(starts, "_part").withColumn("row_number", F.col("_start") + F.col("_place")).drop("_part", "_place", "_start")


def with_running_total(df: DataFrame, value: str, order: list[Column], group: str | None = None) -> DataFrame:
    """Add ``running``: the sum of ``value`` up to and with each row, in order, by ``group`` if given.

    ``order`` must begin with the group.  A group may span any number of
    partitions; each partition adds up its own rows and starts from the total of
    those before it.
    """
    rows = store_sorted(df, *order)
    key = F.col(group) if group else F.lit(0)
    rows = rows.withColumn("_group", F.struct(key))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part", "_group").agg(F.sum(value).alias("_sum"))
    starts = parts.select("_part", "_group", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part", "_group").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("_own", F.sum(value).over(within))
    return summed.join(starts, ["_part", "_group"]).withColumn("running", F.col("_start") + F.col("_own")).drop("_part", "_place", "_group", "_start", "_own")
