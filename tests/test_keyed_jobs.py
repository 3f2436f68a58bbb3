"""Keyed operators and jobs on small hand-worked records."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyflow.operators import jobs, keyed

RECORDS = [("a", 2, 5), ("a", 1, 3), ("b", 1, 7), ("a", 10, 1), ("a", 2, 5), ("c", 1, None)]


def _records(spark):
    return spark.createDataFrame(RECORDS, "k string, seq long, v long")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_grouping_by_key(spark):
    df = _records(spark)
    assert _rows(keyed.reduce_by_key(df, ["k"], F.count(F.lit(1)), F.sum("v"))) == [("a", 4, 14), ("b", 1, 7), ("c", 1, None)]
    assert _rows(keyed.group_values(df, ["k"], "v")) == [("a", [1, 3, 5, 5]), ("b", [7]), ("c", [])]
    assert _rows(keyed.secondary_sort(df, ["k"], ["seq"], "v")) == [("a", [3, 5, 5, 1]), ("b", [7]), ("c", [None])]


def test_runs_do_not_depend_on_the_parts(spark):
    """One key holds most rows; runs go on over part borders, empty parts and null values."""
    rng = random.Random(5)
    rows, at = [], 0
    for n in range(600):
        at += rng.choice([1, 1, 2, 40])
        rows.append(("hot" if n % 10 else "cold", at, n, rng.choice(["x", "x", "x", "y", None])))
    expected = set()
    for key in ("hot", "cold"):
        run, before = 0, ()
        for _, _, n, value in (r for r in rows if r[0] == key):
            run, before = run + (before != (value,)), (value,)
            expected.add((n, run))
    df = spark.createDataFrame(rows, "k string, at long, n long, value string").repartition(7)
    for width in (1, 25, 10**6):
        parts = df.withColumn("part", F.floor(F.col("at") / width))
        runs = keyed.runs_across_parts(parts, ["k"], "part", ["at", "n"], "value", lambda a, b: ~a.eqNullSafe(b))
        assert {(r.n, r.run_no) for r in runs.collect()} == expected
    assert runs.limit(0).count() == 0


class _Same:
    def setup(self):
        pass

    def map(self, record):
        yield record["k"], record["seq"], record["v"]

    def cleanup(self):
        return ()


class _Listed:
    def __init__(self):
        self.key, self.found = None, []

    def add(self, records):
        for record in records.to_pylist():
            self.key = record["k"]
            self.found.append(f"{record['seq']}:{record['v']}")

    def finish(self):
        yield self.key, " ".join(self.found)


def test_keyed_job_sorts_each_group_by_the_rest_of_its_key(spark):
    # The classes are sent by value, as executors don't have the tests.
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(__import__(__name__))
    out = jobs.keyed_job(
        _records(spark), _Same, "k string, seq long, v long", ["k", "seq"], "v", combiner=lambda a, b: a + b,
        out_schema="k string, found string", group_on=["k"], ordered_reducer=_Listed,
    )
    found = dict(_rows(out))
    assert found["b"] == "1:7" and found["c"] == "1:None"
    # Equal keys may meet before the shuffle or not; their order and sum stay.
    assert found["a"] in ("1:3 2:10 10:1", "1:3 2:5 2:5 10:1")

    # A grouping rule of the caller's own: keys that are equal but for their case, seq by tens.
    out = jobs.keyed_job(
        _records(spark), _Same, "k string, seq long, v long", ["k", "seq"], "v", out_schema="k string, found string",
        group_on=[F.upper("k"), F.floor(F.col("seq") / 10)], ordered_reducer=_Listed,
    )
    assert _rows(out) == [("a", "10:1"), ("a", "1:3 2:5 2:5"), ("b", "1:7"), ("c", "1:None")]


@pytest.mark.parametrize("rows_a_batch", [1, 3, 10_000])
def test_reducers_get_each_key_whole_however_batches_fall(spark, rows_a_batch):
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(__import__(__name__))
    rows = [(k, n, n) for k in ("x", "y", None, "z") for n in range(7)]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, str(rows_a_batch))
        df = spark.createDataFrame(rows, "k string, seq long, v long").repartition(5)
        out = jobs.custom_reducer(df, ["k"], ["seq"], _Listed, "k string, found string").collect()
    finally:
        spark.conf.set(name, before)
    every = " ".join(f"{n}:{n}" for n in range(7))
    assert sorted(map(tuple, out), key=repr) == sorted([(k, every) for k in ("x", "y", None, "z")], key=repr)


def test_chain_can_save_its_steps(spark, tmp_path):
    steps = (lambda df: df.groupBy("k").count(), lambda df: df.groupBy("count").agg(F.count(F.lit(1)).alias("n")))
    saved = jobs.chain(_records(spark), *steps, save_to=str(tmp_path / "steps"))
    assert _rows(saved) == _rows(jobs.chain(_records(spark), *steps)) == [(1, 2), (4, 1)]
    assert _rows(spark.read.parquet(str(tmp_path / "steps" / "1"))) == [("a", 4), ("b", 1), ("c", 1)]
