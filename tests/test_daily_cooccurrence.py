"""Pair counts kept current by day equal a full count after every day."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from keyflow.operators import itemcf
from keyflow.plans import daily_cooccurrence as daily

SCHEMA = "event_id long, user_id long, item_id long, action string, ingested_at timestamp_ntz"
DAYS = 3


def made_up_log(seed: int = 5) -> list[tuple]:
    """Few users and items, so that items leave capped histories; some copies arrive on a later day, some rows lack a key."""
    rng = random.Random(seed)
    rows = []
    for event in range(160):
        day = rng.randrange(DAYS)
        at = dt.datetime(2026, 3, 1 + day, rng.randrange(24), rng.randrange(60))
        user, item = rng.choice([1, 1, 2, 3, 4, None]), rng.choice([*range(10, 19), None])
        rows.append((event, user, item, rng.choice(["view", " Cart", "purchase", "noise"]), at))
        if event % 7 == 0:
            rows.append((event, 9, 10, "purchase", at + dt.timedelta(days=rng.randrange(1, 3))))
    return rows


@pytest.fixture
def weights(spark):
    return spark.createDataFrame([("view", 1), ("cart", 3), ("purchase", 5)], "action string, weight int")


def test_each_day_equals_a_full_count(spark, weights, tmp_path, monkeypatch):
    monkeypatch.setattr(daily, "FOLD_AFTER", 2)
    rows, before, changed_on = made_up_log(), Counter(), {}
    for day in sorted({row[4].date() for row in rows}):
        log = spark.createDataFrame([row for row in rows if row[4].date() <= day], SCHEMA)
        table = daily.refresh_cooccurrence(spark, log, weights, str(tmp_path / "t"), cap=4)
        prefs = itemcf.preferences(itemcf.weighted_events(log, weights))
        full = Counter({(r.item_a, r.item_b): r.n for r in itemcf.cooccurrence(itemcf.capped_history(prefs, 4)).collect()})
        changed_on |= {pair: day for pair in full.keys() | before.keys() if full[pair] != before[pair]}
        got = {(r.item_a, r.item_b): (r.n, r.changed_on) for r in daily.pair_counts(table).collect()}
        assert got == {pair: (n, changed_on[pair]) for pair, n in full.items()}
        before = full


def test_stops_backlogs_and_reruns_change_nothing(spark, weights, tmp_path):
    log = spark.createDataFrame(made_up_log(8), SCHEMA)

    def run(name: str, **options) -> list:
        return sorted(daily.pair_counts(daily.refresh_cooccurrence(spark, log, weights, str(tmp_path / name), cap=4, **options)).collect())

    backlog = run("a", days_per_commit=100)
    assert run("b", days_per_commit=2, stop_after_commits=1) != backlog
    assert run("b", days_per_commit=3) == backlog == run("b") == run("a")


def test_a_day_before_a_finished_one_is_refused(spark, weights, tmp_path):
    rows = made_up_log()
    late = spark.createDataFrame([row for row in rows if row[4].day > 1], SCHEMA)
    daily.refresh_cooccurrence(spark, late, weights, str(tmp_path / "t"), days_per_commit=9)
    with pytest.raises(ValueError, match="finished"):
        daily.refresh_cooccurrence(spark, spark.createDataFrame(rows, SCHEMA), weights, str(tmp_path / "t"))


def test_a_long_history_is_cut_before_it_is_ranked_day_by_day(spark):
    days = [dt.date(2026, 3, day) for day in (1, 2, 3)]
    # Every third item gets more on the second day; the last one leads from the third day on.
    rows = [(1, item, days[0], 1 + item % 5) for item in range(600)]
    rows += [(1, item, days[1], 2) for item in range(0, 600, 3)] + [(1, 599, days[2], 50)]
    prefs = spark.createDataFrame(rows, "user_id long, item_id long, day date, pref long")
    # Spans from the first day to the second, to the third and for good, and one from each later day.
    assert daily.leading_spans(prefs, 4).count() == 4 + 1 + 4 + 4 + 1

    held = {}
    for day in days:
        sums = Counter()
        for _, item, at, pref in rows:
            sums[item] += pref if at <= day else 0
        held[day] = {item for item, _ in sorted(((i, n) for i, n in sums.items() if n), key=lambda x: (-x[1], x[0]))[:4]}
    moves = daily.history_moves(prefs, 4).where("now = 1").collect()
    assert {day: {r.item_id for r in moves if r.day == day} for day in days} == held
