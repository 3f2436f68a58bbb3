"""The items that suit each user best under a factor model, found without scoring every pair.

A score is the product of a user's and an item's factors, so it is at most the
product of their lengths.  Each user's scores for the longest items give a floor
that the wanted items reach, and shorter items that cannot reach it are passed
over.  Users and items meet in packs, one matrix product for each two packs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import run_dir, ship_library

# Users or items of a pack, and how many of its users are multiplied at once.
PACK, SLICE = 10_000, 1000
# The longest items, which give each user's floor.
LONGEST = 4096
# Products of 32-bit factors differ by less than this part of the lengths' product.
ROUNDING = 1e-5

PACKED = "reach double, ids binary, factors binary, needed binary, floors binary"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)


def _floors(longest: np.ndarray) -> Callable:
    """Add to each user the score that its needed items reach, and how long an item must be for that."""
    most = float(np.linalg.norm(longest, axis=1).max(initial=0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                batch = whole.slice(at, SLICE)
                users, needed = _matrix(batch), batch.column("needed").to_numpy()
                best = np.sort(users @ longest.T, axis=1)
                enough, length = needed <= len(longest), np.linalg.norm(users, axis=1).astype(float)
                floors = best[np.arange(len(users)), np.where(enough, len(longest) - needed, 0)] - ROUNDING * length * most
                floors = np.where(enough, floors, -np.inf)
                reach = np.divide(floors, length, out=np.full(len(users), -np.inf), where=length > 0)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floors.astype(np.float32)), pa.array(reach)], [*batch.schema.names, "floor", "reach"])

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join up to ``PACK`` rows into one, with the first one's reach."""
    for whole in batches:
        for at in range(0, whole.num_rows, PACK):
            batch = whole.slice(at, PACK)
            parts = [batch.column("id").to_numpy(), _matrix(batch), *(batch.column(c).to_numpy() for c in ("needed", "floor"))]
            row = [pa.array([batch.column("reach")[0].as_py()]), *(pa.array([part.tobytes()], pa.binary()) for part in parts)]
            yield pa.RecordBatch.from_arrays(row, ["reach", "ids", "factors", "needed", "floors"])


def _multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each two packs, the items that reach the users' floors, for no user more than needed."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, needed, items = (np.frombuffer(row[c], np.int64) for c in ("ids", "needed", "items"))
            users, lengths = (np.frombuffer(row[c], np.float32).reshape(n, -1) for c, n in (("factors", len(ids)), ("item_factors", len(items))))
            floors = np.frombuffer(row["floors"], np.float32)
            for at in range(0, len(ids), SLICE):
                products = users[at : at + SLICE] @ lengths.T
                user, item = np.nonzero(products >= floors[at : at + SLICE, None])
                scores = products[user, item]
                order = np.lexsort((items[item], -scores, user))
                order = order[np.arange(len(user)) - np.searchsorted(user, user) < needed[at + user]]
                columns = ids[at + user[order]], items[item[order]], scores[order].astype(float)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["user_id", "item_id", "score"])


def best_products(users: DataFrame, items: DataFrame) -> DataFrame:
    """user_id, item_id and score: at least the ``needed`` items with the highest scores of each user.

    ``users`` has id, features (32-bit floats) and needed, ``items`` id and features.
    All items are considered; some beyond the needed ones are returned too.
    """
    spark = users.sparkSession
    ship_library(spark)
    folder = run_dir(spark, "factors")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def packed(rows: DataFrame, order) -> DataFrame:
        return rows.repartitionByRange(order).sortWithinPartitions(order).mapInArrow(_pack, PACKED)

    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    items = saved(items.select(F.col("id").cast("long"), "features", length.alias("reach")), "items")
    longest = items.orderBy(F.desc("reach"), "id").limit(LONGEST).select("features").toArrow()
    longest = np.array(longest.column("features").to_pylist(), np.float32)
    wanted = users.select(F.col("id").cast("long"), "features", F.col("needed").cast("long"))
    wanted = saved(wanted.mapInArrow(_floors(longest), "id long, features array<float>, needed long, floor float, reach double"), "users")
    before = spark.conf.get(BATCH_ROWS)
    user_packs = saved(packed(wanted, F.asc("reach")), "user-packs")
    unused = items.withColumn("needed", F.lit(0).cast("long")).withColumn("floor", F.lit(0).cast("float"))
    item_packs = saved(packed(unused, F.desc("reach")).select(F.col("reach").alias("length"), F.col("ids").alias("items"), F.col("factors").alias("item_factors")), "item-packs")
    # Each task takes some user packs and goes through all items they may need.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    met = user_packs.repartition(tasks).join(item_packs.coalesce(1), F.col("length") * (1 + ROUNDING) >= F.col("reach"))
    try:
        # A row holds two packs.
        spark.conf.set(BATCH_ROWS, 8)
        return saved(met.drop("reach", "length").mapInArrow(_multiply, "user_id long, item_id long, score double"), "scores")
    finally:
        spark.conf.set(BATCH_ROWS, before)
