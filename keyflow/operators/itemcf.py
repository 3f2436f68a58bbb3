"""Item-based collaborative filtering as a chain of DataFrame steps.

The steps follow the classic item-to-item recommender (Sarwar et al. 2001,
Deshpande & Karypis 2004) in the MapReduce formulation of Schelter et al.
(2012):

1. :func:`weighted_events`  - one row per event, action mapped to a weight.
2. :func:`preferences`      - sparse user vectors: pref(u, i) = sum of weights.
3. :func:`capped_history`   - each user's strongest items, at most ``cap``.
4. :func:`cooccurrence`     - n(a, b) = users holding both a and b.
5. :func:`neighbours`       - each item's best ``k`` other items by a measure.
6. :func:`partial_scores` / :func:`scores` - sparse matrix product of
   preferences and neighbour similarities.
7. :func:`top_n`            - unseen items per user by score, ranked.

Scale notes.  The log is reduced to one row per event with a partial
(map-side) aggregation keyed by ``event_id``, which has no hot keys.  User
histories are capped before the pair expansion, so a crawler-like user feeds
at most ``cap * cap`` pairs; the cap's top-k runs as a window group limit that
is applied before the shuffle.  Item pairs and scores are shuffled once each, as
lists of partners by item and lists of neighbours by user.  Joins are left to
Catalyst and adaptive execution, which splits skewed partitions (for example the
best-selling items) and broadcasts only sides whose measured size is below the
broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.columns import normalise_action

# Items of a history that are paired and shuffled together.
BLOCK = 100


def one_row_per_event(log: DataFrame, columns: list[str], key: str = "event_id", order: str = "ingested_at") -> DataFrame:
    """Keep one copy per ``key``: the values of the copy with the smallest ``order``.

    Copies that share ``key`` and ``order`` are identical, so the choice is
    deterministic.  Runs as a hash aggregation with map-side combining.
    """
    aggs = [F.min_by(c, order).alias(c) for c in columns if c not in (key, order)]
    aggs.append(F.min(order).alias(order))
    return log.groupBy(key).agg(*aggs)


def weighted_events(log: DataFrame, weights: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Cleaned interactions: ``event_id, user_id, item_id, weight`` (plus ``extra`` columns).

    One row per event_id (its earliest-ingested copy); the action is trimmed,
    lower-cased and looked up in ``weights``; rows with a null user or item or
    an unlisted action are dropped.
    """
    extra = list(extra or [])
    w = weights.select(normalise_action("action").alias("_action"), F.col("weight").cast("long").alias("weight"))
    rows = log.select("event_id", "ingested_at", "user_id", "item_id", normalise_action("action").alias("_action"), *extra)
    rows = rows.join(w, "_action", "left").drop("_action")
    one = one_row_per_event(rows, ["user_id", "item_id", "weight", *extra])
    return one.where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("weight").isNotNull()
    ).select("event_id", "user_id", "item_id", "weight", *extra)


def preferences(interactions: DataFrame, with_last_ts: bool = False) -> DataFrame:
    """pref(u, i) = sum of weights, events = number of interactions (and latest ``ts``)."""
    aggs = [F.sum("weight").cast("long").alias("pref"), F.count(F.lit(1)).alias("events")]
    if with_last_ts:
        aggs.append(F.max("ts").alias("last_ts"))
    return interactions.groupBy("user_id", "item_id").agg(*aggs)


def capped_history(prefs: DataFrame, cap: int | None) -> DataFrame:
    """Each user's first ``cap`` items by pref desc, item_id asc; all items when ``cap`` is None."""
    if cap is None:
        return prefs.select("user_id", "item_id")
    w = Window.partitionBy("user_id").orderBy(F.col("pref").desc(), F.col("item_id").asc())
    return (
        prefs.select("user_id", "item_id", "pref")
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= cap)
        .select("user_id", "item_id")
    )


def cooccurrence(history: DataFrame, with_sizes: bool = False) -> DataFrame:
    """n(a, b) = number of users whose history holds both a and b; a = b included.

    ``with_sizes`` adds ``n_a = n(a, a)`` and ``n_b = n(b, b)``, counted before items are
    paired, so that similarities need no join of the pairs.  It takes histories that
    hold an item once.

    Histories are cut into blocks, and a self-join on the user key brings each two
    blocks of a user together once; adaptive execution splits users with long
    histories across tasks.  An item is then shuffled with a whole block of
    partners, not with one partner a row.  All pairs of an item end up in one place,
    where they are counted, and later steps by ``item_a`` need no further shuffle.
    """
    rows, item = history.select("user_id", "item_id").where("user_id IS NOT NULL AND item_id IS NOT NULL"), ["item_id"]
    if with_sizes:
        rows, item = rows.join(rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("size")), "item_id"), ["item_id", "size"]
    rows = rows.withColumn("_place", F.row_number().over(Window.partitionBy("user_id").orderBy("item_id")))
    blocks = rows.groupBy("user_id", F.expr(f"(_place - 1) div {BLOCK}").alias("_block")).agg(F.collect_list(F.struct(*item)).alias("_items"))
    # The second key makes Spark shuffle both sides for this join, which lets it split long histories.
    left, right = (
        blocks.select("user_id", F.xxhash64("user_id").alias("_hash"), F.col("_block").alias(f"_block_{side}"), F.col("_items").alias(side))
        for side in ("a", "b")
    )
    met = left.join(right, ["user_id", "_hash"]).where(F.col("_block_a") <= F.col("_block_b"))
    there, back = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = F.when(F.col("_block_a") == F.col("_block_b"), F.array(there)).otherwise(F.array(there, back))
    lists = met.select(F.inline(both)).select(F.explode("a").alias("a"), "b")
    # Lists of plain numbers take half the room of lists of structs.
    lists = lists.select(F.col("a.item_id").alias("item_a"), *(F.col(f"b.{c}").alias(c) for c in item), *(F.col(f"a.{c}").alias("n_a") for c in item[1:]))
    placed = lists.repartition("item_a")
    if not with_sizes:
        return placed.select("item_a", F.explode("item_id").alias("item_b")).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n"))
    pairs = placed.select("item_a", "n_a", F.inline(F.arrays_zip("item_id", "size")).alias("item_b", "n_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n"), F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"))


def diagonal(cooc: DataFrame) -> DataFrame:
    """Item popularity n(a, a) from the co-occurrence table."""
    return cooc.where(F.col("item_a") == F.col("item_b")).select(F.col("item_a").alias("item_id"), F.col("n").alias("n_item"))


def with_diagonals(cooc: DataFrame) -> DataFrame:
    """Off-diagonal pairs with ``n_a = n(a, a)`` and ``n_b = n(b, b)`` attached.

    Pairs counted with their sizes are taken as they are.  Otherwise, ``cooc`` holds each
    pair in both orders, so the joins take one of them and the other is made from it.
    """
    if "n_a" in cooc.columns:
        return cooc.where(F.col("item_a") != F.col("item_b")).select("item_a", "item_b", "n", "n_a", "n_b")
    d = diagonal(cooc)
    pairs = cooc.where(F.col("item_a") < F.col("item_b"))
    pairs = pairs.join(d.select(F.col("item_id").alias("item_a"), F.col("n_item").alias("n_a")), "item_a")
    pairs = pairs.join(d.select(F.col("item_id").alias("item_b"), F.col("n_item").alias("n_b")), "item_b")
    there = F.struct("item_a", "item_b", "n", "n_a", "n_b")
    back = F.struct(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "n", F.col("n_b").alias("n_a"), F.col("n_a").alias("n_b"))
    return pairs.select(F.inline(F.array(there, back)))


def similarity(cooc: DataFrame, measure: str = "count") -> DataFrame:
    """``item_a, item_b, sim`` for a != b with n(a, b) > 0.

    measure: ``count`` (sim = n, long), ``cosine`` (n / sqrt(n_a * n_b), decimal(10,6)),
    ``jaccard`` (n / (n_a + n_b - n), decimal(10,6)) or ``conditional``
    (n / (n_a * sqrt(n_b)), double; not symmetric).
    """
    if measure == "count":
        return cooc.where(F.col("item_a") != F.col("item_b")).select("item_a", "item_b", F.col("n").alias("sim"))
    return with_diagonals(cooc).select("item_a", "item_b", _measured(measure).alias("sim"))


def _measured(measure: str) -> Column:
    """A measure of :func:`similarity` from ``n``, ``n_a`` and ``n_b``."""
    n, na, nb = F.col("n").cast("double"), F.col("n_a").cast("double"), F.col("n_b").cast("double")
    if measure == "cosine":
        return F.round(n / F.sqrt(na * nb), 6).cast("decimal(10,6)")
    if measure == "jaccard":
        union = (F.col("n_a") + F.col("n_b") - F.col("n")).cast("decimal(20,0)")
        return F.round(F.col("n").cast("decimal(20,0)") / union, 6).cast("decimal(10,6)")
    if measure == "conditional":
        return n / (na * F.sqrt(nb))
    raise ValueError(f"unknown similarity measure {measure!r}")


def top_k_per_key(df: DataFrame, key: str, order: list[Column], k: int | None, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows per ``key`` in ``order``, numbered from 1 (all rows when ``k`` is None).

    ``row_number`` with a limit is planned as a window group limit, which also
    trims each partition before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_name) <= k)
    return ranked


def neighbours(cooc: DataFrame, k: int | None = 20, measure: str = "count") -> DataFrame:
    """nbrs(a): ``item_a, rank, item_b, sim`` - the first ``k`` items by sim desc, item_b asc."""
    if measure != "conditional":
        sims, order = similarity(cooc, measure), F.col("sim")
    else:
        # For one item_a, n^2 / n_b orders as sim does, and a decimal keeps apart what doubles round together.
        exact = F.col("n").cast("decimal(10,0)") * F.col("n").cast("decimal(9,0)") / F.col("n_b").cast("decimal(18,0)")
        sims, order = with_diagonals(cooc).select("item_a", "item_b", _measured(measure).alias("sim"), exact.alias("_exact")), F.col("_exact")
    ranked = top_k_per_key(sims, "item_a", [order.desc(), F.col("item_b").asc()], k)
    return ranked.select("item_a", "rank", "item_b", "sim")


def partial_scores(prefs: DataFrame, nbrs: DataFrame, exact_decimal: bool = False) -> DataFrame:
    """``user_id, via_item, item_id, contribution = pref(u, via) * sim(via, item)``.

    Each preference is shuffled to its user with the whole list of neighbours, and the
    contributions are made there.  So :func:`scores` adds them up without a shuffle.
    """
    p = prefs.select("user_id", F.col("item_id").alias("via_item"), "pref")
    nb = nbrs.groupBy(F.col("item_a").alias("via_item")).agg(F.collect_list(F.struct("item_b", "sim")).alias("_near"))
    nb = nb.select("via_item", F.col("_near.item_b").alias("_items"), F.col("_near.sim").alias("_sims"))
    # Neighbours come out of a window already placed by item, and Spark can't split a hot item of such a join.
    # A second key makes it shuffle both sides for this join, which lets it split them.
    joined = p.withColumn("_hash", F.xxhash64("via_item")).join(nb.withColumn("_hash", F.xxhash64("via_item")), ["via_item", "_hash"])
    placed = joined.select("user_id", "via_item", "pref", "_items", "_sims").repartition("user_id")
    rows = placed.select("user_id", "via_item", "pref", F.inline(F.arrays_zip("_items", "_sims")).alias("item_id", "sim"))
    if exact_decimal:
        contribution = F.col("pref").cast("decimal(20,0)") * F.col("sim").cast("decimal(10,6)")
    else:
        contribution = F.col("pref") * F.col("sim")
    return rows.select("user_id", "via_item", "item_id", contribution.alias("contribution"))


def scores(partials: DataFrame, decimal_scale: int | None = None) -> DataFrame:
    """score(u, i) = sum of contributions."""
    total = F.sum("contribution")
    if decimal_scale is not None:
        total = total.cast(f"decimal(38,{decimal_scale})")
    return partials.groupBy("user_id", "item_id").agg(total.alias("score"))


def top_n(score_df: DataFrame, prefs: DataFrame, n: int = 10, exclude_seen: bool = True,
          allowed_items: DataFrame | None = None) -> DataFrame:
    """``user_id, rank, item_id, score``: the first ``n`` items per user by score desc, item_id asc.

    Items the user has a pref for are removed (anti join) when ``exclude_seen``;
    ``allowed_items`` (a one-column ``item_id`` table) restricts candidates.

    A user with s seen items finds the answer among the first ``n + s`` candidates, so
    only those are compared with the seen ones.
    """
    cand, order = score_df, [F.col("score").desc(), F.col("item_id").asc()]
    if allowed_items is not None:
        cand = cand.join(allowed_items.select("item_id"), "item_id", "left_semi")
    if exclude_seen:
        seen = prefs.select("user_id", "item_id")
        counts = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("_seen"))
        first = top_k_per_key(cand, "user_id", order, None, "_place").join(counts, "user_id", "left")
        first = first.where(F.col("_place") <= n + F.coalesce("_seen", F.lit(0)))
        cand = first.select(*cand.columns).join(seen, ["user_id", "item_id"], "left_anti")
    ranked = top_k_per_key(cand, "user_id", order, n)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "item_id", "score")


def recommend(prefs: DataFrame, n: int = 10, k: int | None = 20, cap: int | None = 100,
              measure: str = "count", allowed_items: DataFrame | None = None) -> DataFrame:
    """From preferences to ranked recommendations in one lazy plan."""
    cooc = cooccurrence(capped_history(prefs, cap), with_sizes=measure != "count")
    nbrs = neighbours(cooc, k, measure)
    if allowed_items is not None:
        # Items that may not be recommended need no scores.
        nbrs = nbrs.join(allowed_items.select(F.col("item_id").alias("item_b")), "item_b", "left_semi")
    exact = measure in ("cosine", "jaccard")
    sc = scores(partial_scores(prefs, nbrs, exact_decimal=exact), decimal_scale=6 if exact else None)
    return top_n(sc, prefs, n)


def explain(prefs: DataFrame, recs: DataFrame, nbrs: DataFrame) -> DataFrame:
    """Contributions behind each recommendation: ``user_id, item_id, via_item, rank, contribution``.

    A user's short list is joined as one row, so the contributions stay where they were made.
    """
    lists = recs.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("item_id", "rank"))).alias("_ranks"))
    parts = partial_scores(prefs, nbrs).join(lists, "user_id").withColumn("rank", F.try_element_at("_ranks", "item_id"))
    return parts.where(F.col("rank").isNotNull()).select("user_id", "item_id", "via_item", "rank", "contribution")
