"""Replacing outputs and committing versions: what a failure or an overlap leaves behind."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.sources import fs, tables


def ids(spark, path):
    return sorted(r.id for r in spark.read.parquet(path).collect())


def test_failed_write_keeps_the_old_rows(spark, tmp_path):
    out = f"{tmp_path}/out"
    tables.write_replacing(spark.range(5), out)
    broken = spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made up for the test")).cast("long")))
    with pytest.raises(Exception, match="made up"):
        tables.write_replacing(broken, out)
    assert ids(spark, out) == [0, 1, 2, 3, 4]
    tables.write_replacing(spark.range(2), out)
    assert ids(spark, out) == [0, 1]
    assert ids(spark, str(next(tmp_path.glob("_previous-out-*")))) == [0, 1, 2, 3, 4]
    assert not list(tmp_path.glob("_staging*"))


def test_failed_move_puts_the_old_rows_back(spark, tmp_path, monkeypatch):
    out = f"{tmp_path}/out"
    tables.write_replacing(spark.range(3), out)
    rename = fs.rename
    monkeypatch.setattr(fs, "rename", lambda s, a, b: "_staging" not in a and rename(s, a, b))
    with pytest.raises(OSError):
        tables.write_replacing(spark.range(9), out)
    assert ids(spark, out) == [0, 1, 2]


@pytest.mark.parametrize("place", ["in", "in/below", "."])
def test_outputs_may_not_overlap_inputs(spark, tmp_path, place):
    spark.range(3).write.parquet(f"{tmp_path}/in")
    with pytest.raises(tables.OutputOverlapsInput):
        tables.write_replacing(spark.read.parquet(f"{tmp_path}/in"), str((tmp_path / place).resolve()))
    assert ids(spark, f"{tmp_path}/in") == [0, 1, 2]


def test_an_empty_commit_file_does_not_count(spark, tmp_path):
    table = tables.VersionedTable(spark, f"{tmp_path}/t")
    assert table.commit(spark.range(3)) == 1
    (tmp_path / "t/_commits" / f"{2:020d}").touch()
    assert table.version() == 1 and table.read().count() == 3
    assert table.commit(spark.range(4)) == 3 and table.read().count() == 4
