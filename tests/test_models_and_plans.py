"""Model-based recommenders by their laws, and physical-plan checks of the main jobs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from helpers import run_sql
from keyflow.operators import itemcf
from keyflow.plans import common
from keyflow.plans.common import CLEAN_SQL


def _rmse(pairs):
    return math.sqrt(sum((a - p) ** 2 for a, p in pairs) / len(pairs))


def _seen(data_dir):
    _, rows = run_sql(data_dir, "WITH " + CLEAN_SQL + " SELECT user_id, item_id FROM prefs")
    return set(rows)


def _check_lists(rows, seen):
    per_user = {}
    for r in rows:
        assert (r.user_id, r.item_id) not in seen
        per_user.setdefault(r.user_id, []).append(r)
    for recs in per_user.values():
        assert len(recs) <= 10
        assert sorted(x.rank for x in recs) == list(range(1, len(recs) + 1))
        by_rank = sorted(recs, key=lambda x: x.rank)
        assert all(a.score >= b.score for a, b in zip(by_rank, by_rank[1:]))
    return per_user


def test_scoring_joins_two_plain_shuffles(spark, sf0001):
    """Spark splits the hot items of a join only if a shuffle made for the join feeds each side."""
    prefs = common.prefs_from_log(spark, sf0001)
    nbrs = itemcf.neighbours(itemcf.cooccurrence(itemcf.capped_history(prefs, 100)), 20)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = itemcf.partial_scores(prefs, nbrs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(via_item" in line and "_hash" in line]
    assert len(shuffles) == 2


def test_flagship_plan_has_no_cartesian_product_and_prunes_columns(spark, sf001):
    recs = itemcf.recommend(common.prefs_from_log(spark, sf001))
    plan = recs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The log scan reads only the columns the job uses.
    for line in plan.splitlines():
        if "interaction_log" in line and "ReadSchema" in line:
            assert "props" not in line.split("ReadSchema")[1]


def test_items_are_paired_by_one_join(spark):
    prefs = spark.createDataFrame([(1, 2, 3), (1, 4, 1), (2, 2, 1)], "user_id long, item_id long, pref long")
    recs = itemcf.recommend(prefs)
    recs.collect()
    plan = recs._jdf.queryExecution().optimizedPlan().toString()
    paired = [line for line in plan.splitlines() if "Join Inner" in line and "<=" in line]
    assert len(paired) == 1, plan


def test_conditional_neighbours_read_the_pairs_as_often_as_cosine_ones(spark):
    history = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 11), (2, 12)], "user_id long, item_id long")
    pairs = itemcf.cooccurrence(history)
    joins = [itemcf.neighbours(pairs, 2, measure)._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") for measure in ("conditional", "cosine")]
    assert joins[0] == joins[1]
    found = itemcf.neighbours(pairs, 2, "conditional").select("item_a", "rank", "item_b").collect()
    assert sorted(tuple(r) for r in found) == [(10, 1, 11), (10, 2, 12), (11, 1, 10), (11, 2, 12), (12, 1, 10), (12, 2, 11)]


def test_pairs_and_scores_are_shuffled_once(spark):
    prefs = spark.createDataFrame([(1, 2, 3), (1, 4, 1), (2, 2, 1), (2, 5, 1)], "user_id long, item_id long, pref long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nbrs = itemcf.neighbours(itemcf.cooccurrence(prefs, with_sizes=True), 20, "cosine")
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (nbrs, itemcf.scores(itemcf.partial_scores(prefs, nbrs)))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [[line for line in plan.splitlines() if "Exchange hashpartitioning(" in line] for plan in plans]
    assert sum("hashpartitioning(item_a" in line for line in shuffles[0]) == 1
    assert not any("item_b" in line for line in shuffles[0])
    assert not any("hashpartitioning(user_id" in line and "item_id" in line.split("), ")[0] for line in shuffles[1])


def test_pairs_of_histories_longer_than_a_block(spark):
    rng = np.random.default_rng(3)
    held = {user: sorted(rng.choice(400, size, replace=False).tolist()) for user, size in ((1, 250), (2, 100), (3, 101), (4, 1))}
    history = spark.createDataFrame([(u, i) for u, items in held.items() for i in items], "user_id long, item_id long")
    want = Counter((a, b) for items in held.values() for a in items for b in items)
    assert {(r.item_a, r.item_b): r.n for r in itemcf.cooccurrence(history).collect()} == want
    sized = {(r.item_a, r.item_b): (r.n, r.n_a, r.n_b) for r in itemcf.cooccurrence(history, with_sizes=True).collect()}
    assert sized == {(a, b): (n, want[a, a], want[b, b]) for (a, b), n in want.items()}


def test_best_unseen_items_of_a_user_who_saw_the_best_ones(spark):
    scores = spark.createDataFrame([(u, i, 100 - i) for u in (1, 2) for i in range(50)], "user_id long, item_id long, score long")
    seen = spark.createDataFrame([(1, i) for i in [*range(30), 31, 90]], "user_id long, item_id long")
    found = sorted((r.user_id, r.rank, r.item_id) for r in itemcf.top_n(scores, seen, 3).collect())
    assert found == [(1, 1, 30), (1, 2, 32), (1, 3, 33), (2, 1, 0), (2, 2, 1), (2, 3, 2)]


def test_explaining_moves_only_the_recommended_lists(spark):
    prefs = spark.createDataFrame([(1, 2, 3), (1, 4, 1), (2, 2, 1)], "user_id long, item_id long, pref long")
    nbrs = spark.createDataFrame([(2, 4, 5), (2, 6, 2), (4, 6, 1)], "item_a long, item_b long, sim long")
    recs = spark.createDataFrame([(1, 1, 6), (2, 1, 4)], "user_id long, rank int, item_id long")
    why = itemcf.explain(prefs, recs, nbrs)
    plan = why._jdf.queryExecution().executedPlan().toString()
    assert not any("hashpartitioning(user_id" in line and "item_id" in line.split("), ")[0] for line in plan.splitlines())
    assert sorted(tuple(r) for r in why.collect()) == [(1, 6, 2, 1, 6), (1, 6, 4, 1, 1), (2, 4, 2, 1, 5)]
