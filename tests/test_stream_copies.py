"""Streamed logs: each event counts once, by the right copy, without a Python call for each event."""

from __future__ import annotations

import datetime as dt

import pytest

from keyflow.sources.schemas import INTERACTION_LOG
from keyflow.streaming import jobs


def _row(event, item, minute, action="view"):
    at = dt.datetime(2026, 1, 1, 0, minute)
    return {"event_id": event, "user_id": 1, "item_id": item, "action": action, "ts": at, "ingested_at": at}


def _arrive(spark, folder, rows):
    full = [tuple(row.get(name) for name in INTERACTION_LOG.fieldNames()) for row in rows]
    spark.createDataFrame(full, INTERACTION_LOG).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("copies", [jobs.first_copies, jobs.counted_copies])
def test_copies_are_told_apart_without_python(spark, tmp_path, copies):
    _arrive(spark, f"{tmp_path}/log", [_row(1, 10, 5)])
    found = copies(jobs.read_stream(spark, f"{tmp_path}/log", INTERACTION_LOG), ["item_id", "action"])
    assert "Python" not in found._jdf.queryExecution().analyzed().toString()
    assert "InPandas" not in found._jdf.queryExecution().analyzed().toString()


def test_first_micro_batch_gives_its_earliest_copy(spark, tmp_path):
    log, out, checkpoint = (f"{tmp_path}/{name}" for name in ("log", "out", "checkpoint"))
    _arrive(spark, log, [_row(1, 11, 7), _row(1, 10, 5), _row(2, 20, 6)])
    jobs.dedup_events_to_table(spark, log, out, checkpoint)
    _arrive(spark, log, [_row(1, 12, 9), _row(3, 30, 9)])
    rows = jobs.dedup_events_to_table(spark, log, out, checkpoint).collect()
    assert sorted((r.event_id, r.item_id) for r in rows) == [(1, 10), (2, 20), (3, 30)]


def test_earlier_copy_moves_the_count_also_when_it_arrives_last(spark, tmp_path):
    log, table, checkpoint = (f"{tmp_path}/{name}" for name in ("log", "table", "checkpoint"))
    for rows in ([_row(1, 10, 5), _row(2, 10, 5)], [_row(1, 11, 7)], [_row(1, 12, 3, "purchase"), _row(1, 13, 4)]):
        _arrive(spark, log, rows)
        totals = jobs.item_popularity(spark, log, table, checkpoint)
    assert sorted(tuple(r) for r in totals.collect()) == [(10, 1, 1, 0), (12, 1, 0, 1)]
