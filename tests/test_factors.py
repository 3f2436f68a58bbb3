"""The factor search against scoring every pair."""

from __future__ import annotations

import numpy as np

from keyflow.operators import factors


def test_best_products_equal_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(factors, "LONGEST", 16)
    rng = np.random.default_rng(3)
    users = rng.normal(size=(40, 4)).astype(np.float32)
    items = (rng.normal(size=(600, 4)) * rng.pareto(2, size=(600, 1))).astype(np.float32)
    users[7] = 0
    # User 5 needs more items than give the floors.
    needed = [500 if u == 5 else 1 + u % 12 for u in range(40)]
    rows = [(u, users[u].tolist(), needed[u]) for u in range(40)]
    found = factors.best_products(
        spark.createDataFrame(rows, "id long, features array<float>, needed long"),
        spark.createDataFrame([(i, items[i].tolist()) for i in range(600)], "id long, features array<float>"),
    ).collect()
    assert len({(r.user_id, r.item_id) for r in found}) == len(found)
    for u in range(40):
        got = sorted((r.score for r in found if r.user_id == u), reverse=True)[: needed[u]]
        np.testing.assert_allclose(got, np.sort(items @ users[u])[::-1][: needed[u]], rtol=1e-4, atol=1e-5)
    # Most pairs are passed over.
    assert len(found) < 40 * 600 / 4
