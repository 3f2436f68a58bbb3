"""Lists for every member: filling, the check before release, and the comparison of recommenders, on hand-worked rows."""

from __future__ import annotations

import pytest

from keyflow.plans import evaluation, publishing

PREFS = [(1, 10), (1, 11), (2, 10), (3, 10), (3, 12), (9, 12), (9, 13)]


@pytest.fixture(scope="module")
def tables(spark):
    prefs = spark.createDataFrame([(u, i, 1) for u, i in PREFS], "user_id long, item_id long, pref long")
    members = spark.createDataFrame([(1,), (2,), (3,), (4,)], "user_id long")
    # Item 13 is inactive, and nobody has a pref for 14.
    active = spark.createDataFrame([(10,), (11,), (12,), (14,)], "item_id long")
    return prefs, members, active


def as_lists(rows):
    lists = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r.rank)):
        lists.setdefault(r.user_id, []).append((r.rank, r.item_id, r.origin))
    return lists


def test_short_lists_are_filled_by_popularity(spark, tables):
    personal = spark.createDataFrame([(1, 1, 14), (3, 1, 11), (3, 2, 14)], "user_id long, rank int, item_id long")
    lists = publishing.fill_with_popular(personal, *tables, n=2)
    assert as_lists(lists.collect()) == {
        1: [(1, 14, "personal"), (2, 12, "popular")],
        2: [(1, 12, "popular"), (2, 11, "popular")],
        3: [(1, 11, "personal"), (2, 14, "personal")],
        4: [(1, 10, "popular"), (2, 12, "popular")],
    }
    publishing.check_lists(lists, *tables, n=2)


def test_lists_end_where_items_end(spark, tables, tmp_path):
    publishing.publish_lists(*tables, f"{tmp_path}/served")
    lists = as_lists(spark.read.parquet(f"{tmp_path}/served").collect())
    assert {user: len(rows) for user, rows in lists.items()} == {1: 2, 2: 3, 3: 2, 4: 4}
    assert all([rank for rank, _, _ in rows] == list(range(1, len(rows) + 1)) for rows in lists.values())


GOOD = [(1, 1, 12), (2, 1, 11), (3, 1, 11), (4, 1, 10)]


@pytest.mark.parametrize("rows,fault", [
    (GOOD[1:], "wrong length"),
    (GOOD[:3] + [(4, 2, 10)], "gaps"),
    (GOOD[:3] + [(4, 1, 13)], "inactive"),
    (GOOD[:3] + [(4, 1, None)], "inactive"),
    ([(1, 1, 10)] + GOOD[1:], "knows"),
    (GOOD + [(9, 1, 10)], "no members"),
    (GOOD + [(4, 2, 10)], "twice"),
])
def test_broken_lists_are_refused(spark, tables, rows, fault):
    schema = "user_id long, rank int, item_id long"
    publishing.check_lists(spark.createDataFrame(GOOD, schema), *tables, n=1)
    with pytest.raises(publishing.ListsBreakRules, match=fault):
        publishing.check_lists(spark.createDataFrame(rows, schema), *tables, n=1)


def test_a_refused_release_keeps_the_served_table(spark, tables, tmp_path, monkeypatch):
    served = f"{tmp_path}/served"
    publishing.publish_lists(*tables, served)
    before = as_lists(spark.read.parquet(served).collect())
    # Without the fill, members with few personal items have short lists.
    monkeypatch.setattr(publishing, "fill_with_popular", lambda personal, *_: personal)
    with pytest.raises(publishing.ListsBreakRules):
        publishing.publish_lists(*tables, served)
    assert as_lists(spark.read.parquet(served).collect()) == before
    assert not list(tmp_path.glob("_staging*"))


def test_methods_are_judged_on_the_same_users(spark):
    pairs = "user_id long, item_id long"
    test = spark.createDataFrame([(1, 5), (1, 6), (2, 5)], pairs)
    lists = {
        "good": spark.createDataFrame([(1, 5), (2, 5), (2, 7), (3, 8)], pairs),
        "silent": spark.createDataFrame([], pairs),
    }
    rows = {r.method: tuple(r)[1:] for r in evaluation.judge(lists, test).collect()}
    assert rows == {"good": (2, 2, 2, 0.75, 2), "silent": (2, 0, 0, 0.0, 0)}
    nobody = {r.method: tuple(r)[1:] for r in evaluation.judge(lists, test.limit(0)).collect()}
    assert nobody == {"good": (0, 0, 0, 0.0, 0), "silent": (0, 0, 0, 0.0, 0)}
