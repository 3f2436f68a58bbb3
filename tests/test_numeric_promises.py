"""Numbers that must hold exactly or within a bound, checked on the small tables."""

from __future__ import annotations

from fractions import Fraction

from keyflow.operators import itemcf
from keyflow.plans import common


def test_conditional_neighbours_follow_the_exact_order(spark, sf0001):
    cooc = itemcf.cooccurrence(itemcf.capped_history(common.prefs_from_log(spark, sf0001), common.HISTORY_CAP)).cache()
    n = {(r.item_a, r.item_b): r.n for r in cooc.collect()}
    by_item: dict[int, list] = {}
    for (a, b), both in n.items():
        if a != b:
            by_item.setdefault(a, []).append((-Fraction(both * both, n[b, b]), b))
    want = {(a, rank, b) for a, pairs in by_item.items() for rank, (_, b) in enumerate(sorted(pairs)[:20], 1)}
    assert {(r.item_a, r.rank, r.item_b) for r in itemcf.neighbours(cooc, 20, "conditional").collect()} == want
