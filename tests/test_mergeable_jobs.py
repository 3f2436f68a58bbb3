"""Jobs whose parts are reduced apart and merged: preference histories, revenue, active users, release changes."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

import pytest

from helpers import run_sql
from keyflow.plans import active_users, revenue


def _export(root, files: dict[str, list[str]]) -> list[str]:
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("".join(f"{line}\n" for line in lines))
    return sorted({str((root / name).parent) for name in files})


def test_revenue_at_the_price_of_the_moment(spark):
    def at(day: int, hour: int = 0) -> dt.datetime:
        return dt.datetime(2026, 1, day, hour)

    catalog = spark.createDataFrame([(1, Decimal("2.50")), (2, None), (3, Decimal("9.99"))], "item_id long, price decimal(12,2)")
    changes = [
        (1, 1, "upsert", at(2), Decimal("3.00")), (1, 1, "upsert", at(2), Decimal("3.00")), (2, 1, "upsert", at(2), Decimal("4.00")),
        (3, 1, "delete", at(5), None), (4, 4, "upsert", at(3), Decimal("1.10")), (5, 5, "delete", at(1), None),
    ]
    sales = [
        (1, at(1), 2), (1, at(2), 1), (1, at(2, 5), None), (1, at(4), 3), (1, at(6), 5),  # 5.00 + 4.00 + 0 + 12.00, then deleted
        (2, at(3), 1), (4, at(2), 7), (4, at(3), 10), (6, at(1), 1),
    ]
    got = revenue.revenue_by_item(
        spark.createDataFrame(sales, "item_id long, ts timestamp_ntz, qty long").repartition(4), catalog,
        spark.createDataFrame([(i, c, op, t, p) for c, i, op, t, p in changes], "item_id long, change_id long, op string, changed_at timestamp_ntz, price decimal(12,2)"),
    )
    assert sorted(map(tuple, got.collect())) == [
        (1, 5, 11, Decimal("21.00"), 1), (2, 1, 1, Decimal("0.00"), 1), (3, 0, 0, Decimal("0.00"), 0),
        (4, 2, 17, Decimal("11.00"), 1), (5, 0, 0, Decimal("0.00"), 0), (6, 1, 1, Decimal("0.00"), 1),
    ]


def test_active_users_are_within_five_percent(spark, sf001):
    got = {r.day: tuple(r)[1:] for r in active_users.rolling_active_users(spark, sf001).collect()}
    _, rows = run_sql(sf001, "SELECT DISTINCT CAST(ts AS DATE), user_id FROM interaction_log WHERE user_id IS NOT NULL AND ts >= TIMESTAMP '2026-01-01'")
    users: dict[dt.date, set] = {}
    for day, user in rows:
        users.setdefault(day, set()).add(user)
    assert set(got) == set(users)
    for day, estimates in got.items():
        for days, estimate in zip((1, 7, 28), estimates):
            exact = len(set().union(*(users.get(day - dt.timedelta(days=d), set()) for d in range(days))))
            assert abs(estimate - exact) <= 0.05 * exact


def test_summaries_answer_ranges_and_take_rows_twice(spark, tmp_path):
    from keyflow.sources.tables import VersionedTable

    rng = random.Random(1)
    rows = [(rng.randrange(3000), dt.datetime(2026, 2, 1 + rng.randrange(9))) for _ in range(5000)]
    log = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz")
    table = VersionedTable(spark, str(tmp_path / "days"))
    for part in (log.where("user_id % 3 = 0"), log, log.where("user_id % 2 = 0")):
        active_users.add_to_summaries(table, part)
    for first, last in ((1, 1), (2, 6), (1, 9), (20, 21)):
        exact = len({u for u, t in rows if first <= t.day <= last})
        estimate = active_users.users_between(table.read(), f"2026-02-{first:02}", f"2026-02-{last:02}").first().users
        assert abs(estimate - exact) <= 0.05 * exact
