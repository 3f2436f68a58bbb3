"""Reproducible shuffle into shards, by a keyed permutation of row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.byte_words import mix
from keyflow.llm.ordering import with_row_number
from keyflow.session import ship_library

SHARDS = 24
ROUNDS = 6


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Map the numbers 0 to n - 1 one to one onto themselves, in a shuffled order.

    A Feistel network permutes the smallest range of an even number of bits that
    holds n.  A result of n or more is put through the network again until it
    falls below n; that walks along the permutation's cycle, so no two numbers meet.
    """
    half = max(1, ((max(n, 2) - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & mask)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def shuffled_number(row_number: Column, n_rows: Column, seed: int) -> Column:
    @F.pandas_udf("long")
    def shuffled(numbers: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), int(n.iloc[0]), seed) if len(n) else numbers)

    return shuffled(row_number, n_rows)


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Deal all rows of ``docs`` (doc_id, text, ...) into ``shards`` shards of equal row counts.

    Rows are numbered in the order of doc_id (null first), then of their text's
    hash.  The permuted number p gives shard ``p % shards`` and slot
    ``p // shards``, so counts differ by one at most, slots have no gaps, and
    anyone can compute where row n stands without a lookup.  The result does not
    depend on files or partitions; rows that are equal in doc_id and text may
    change places.  Returns a column ``doc`` with the input row, shard and slot.
    """
    ship_library(docs.sparkSession)
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    numbered = with_row_number(keyed, F.col("_id"), F.col("_hash"))
    place = numbered.withColumn("_place", shuffled_number(F.col("row_number"), F.col("n_rows"), seed))
    return place.select("doc", (F.col("_place") % shards).cast("int").alias("shard"), F.floor(F.col("_place") / shards).alias("slot"))
