"""The join to the latest earlier row, against a plain search on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from keyflow.operators import keyed
from keyflow.plans.placements import list_conversion

START = dt.datetime(2026, 3, 1)


def test_latest_earlier_row_equals_a_plain_search(spark):
    rng = random.Random(8)

    def moment() -> dt.datetime | None:
        return rng.choice([None] + [START + dt.timedelta(hours=6 * rng.randrange(100))] * 20)

    def key():
        return rng.choice([1] * 8 + [2, None])

    left = [(key(), key(), moment(), n) for n in range(400)]
    right = [(key(), key(), moment(), n, rng.choice(["x", None])) for n in range(400)]
    week = dt.timedelta(days=7)
    want = []
    for a, b, at, n in left:
        near = [(t, m, v) for c, d, t, m, v in right if None not in (at, t, a, b) and (a, b) == (c, d) and at - week <= t < at]
        want.append((a, b, at, n, max(near, key=lambda r: r[:2]) if near else None))
    got = keyed.join_latest_before(
        spark.createDataFrame(left, "a long, b long, at timestamp_ntz, n long").repartition(5),
        spark.createDataFrame(right, "a long, b long, at timestamp_ntz, m long, v string").repartition(3),
        ["a", "b"], "at", F.expr("INTERVAL 7 DAYS"), tie=["m"],
    )
    assert sorted(((*r[:4], r.latest and tuple(r.latest)) for r in got.collect()), key=lambda r: r[3]) == want
    assert sum(r[4] is not None for r in want) > 100


def test_purchases_are_credited_to_the_touch_before_them(spark):
    def hours(h: float) -> dt.datetime:
        return START + dt.timedelta(hours=h)

    rows = [
        (1, 7, 5, "view", None, hours(0), '{"list": "home"}'),
        (2, 7, 5, "click", None, hours(1), '{"list": "search"}'),
        (3, 7, 5, "purchase", 2, hours(2), None),
        (4, 7, 5, "purchase", None, hours(1), None),  # The click is not earlier, so the view counts.
        (5, 7, 5, "purchase", 9, hours(1 + 24 * 7), None),  # Exactly seven days after the click.
        (6, 7, 5, "purchase", 9, hours(2 + 24 * 7), None),  # Too late for any touch.
        (7, 8, 5, "purchase", 1, hours(3), None),  # Another user.
        (8, 7, 6, "view", None, hours(0), "broken {"),
        (9, 7, 6, "view", None, hours(0), '{"pos": 3}'),
        (10, 7, 6, "purchase", 4, hours(5), None),
    ]
    events = spark.createDataFrame(rows, "event_id long, user_id long, item_id long, action string, qty long, ts timestamp_ntz, props string")
    got = {r.list: tuple(r)[1:] for r in list_conversion(events).collect()}
    assert got == {"home": (1, 1, 0, 1.0), "search": (1, 2, 11, 2.0), None: (2, 1, 4, 0.5)}
