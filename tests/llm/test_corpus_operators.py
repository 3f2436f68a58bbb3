"""Operators that compare or order documents, against brute force on small made-up texts."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm import decontamination, jaccard_join, line_dedup, mixing, sharding

SCHEMA = "doc_id long, text string, source string, size string, row_number string"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def changed(rng: random.Random, text: list[str], edits: int) -> list[str]:
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        text[at : at + rng.randrange(2)] = words(rng, rng.randrange(2))
    return text


def near_copies(seed: int, shared: int = 30) -> list[str]:
    """Texts of many sizes with copies, chains of changed copies and a passage that many of them hold."""
    rng = random.Random(seed)
    passage = words(rng, shared)
    texts = []
    for _ in range(25):
        text = words(rng, rng.choice([1, 2, 3, 4, 6, 20, 60, 200]))
        for _ in range(rng.randrange(1, 8)):
            texts.append(text)
            text = changed(rng, text, rng.randrange(0, 3))
        texts.append(words(rng, 30) + passage)
    return [" ".join(t) for t in texts]


def brute_force_groups(rows: list[tuple], n: int, percent: int) -> dict:
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("n, percent, seed", [(4, 85, 1), (5, 80, 2), (1, 60, 3)])
def test_jaccard_groups_equal_brute_force(spark, monkeypatch, n, percent, seed):
    # Small limits, so that large classes, tiles and pivots all take part.
    monkeypatch.setattr(jaccard_join, "PAIRED_GROUP", 4 if seed == 1 else 1000)
    monkeypatch.setattr(jaccard_join, "SMALL_GROUP", 3)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 600)
    texts = near_copies(seed)
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[3]), (900, None), (901, ""), (902, " \n"), (903, None)]
    got = jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), n, percent).collect()
    want = brute_force_groups(rows, n, percent)
    assert Counter(map(tuple, got)) == want
    assert sum(c for (i, _, g), c in want.items() if i != g) > 20


def test_folded_sketches_never_rule_out_a_link():
    rng = np.random.default_rng(5)
    large = np.unique(rng.integers(0, 2**63, 2100).astype(np.uint64))
    small = large[:1900]
    sketches = [jaccard_join.parity_sketch(s) for s in (large, small, large[:0])]
    assert [len(s) for s in sketches] == [64, 32, 8]
    a, b = jaccard_join.folded(pa.array(sketches[:2], pa.list_(pa.int64())), 32)
    assert 0 < np.bitwise_count(a ^ b).sum() <= len(large) - len(small)
    assert (b == sketches[1].view(np.uint64)).all()


def test_pivots_find_all_links():
    rng = np.random.default_rng(4)
    sets = []
    for _ in range(40):
        base = np.unique(rng.integers(0, 10**9, rng.integers(20, 90)).astype(np.uint64))
        sets += [np.sort(rng.permutation(base)[: len(base) - k]) for k in range(6)]
    label = jaccard_join.MetricBlock(sets, 85).label
    group = np.arange(len(sets))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(np.intersect1d(sets[a], sets[b]))
        if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            group[group == group[b]] = group[a]
    assert len(set(zip(label.tolist(), group.tolist()))) == len(set(label.tolist())) == len(set(group.tolist()))


def edit_distance_to_part(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(8)
    for _ in range(300):
        pattern, text = [[rng.randrange(4) for _ in range(rng.randrange(lo, 90))] for lo in (1, 0)]
        best, end = decontamination.best_match(pattern, text)
        assert best == edit_distance_to_part(pattern, text)
        assert best == edit_distance_to_part(pattern, text[:end])


def test_leaks_equal_brute_force(spark):
    rng = random.Random(9)
    items = [(i, " ".join(words(rng, rng.choice([3, 8, 14, 40, 75]), 60))) for i in range(25)]
    docs = []
    for i in range(120):
        text = words(rng, rng.randrange(0, 150), 60)
        if rng.random() < 0.6:
            item = rng.choice(items)[1].split()
            at = rng.randrange(len(text) + 1)
            text[at:at] = changed(rng, item, rng.randrange(0, len(item) // 4 + 1))
        docs.append((i, ", ".join(text).upper()))
    table = spark.createDataFrame([*docs, (900, None), (901, ""), docs[0]], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (90, None), (91, "")], "item_id int, text string")
    want, leaks = set(), set()
    for (d, text), (i, item) in itertools.product(docs, items):
        item = item.split()
        if edit_distance_to_part(item, text.lower().replace(",", "").split()) <= max(0, len(item) // 5 - 1):
            want.add((d, i))
            leaks |= {d} if len(item) >= 8 else set()
    for block_bytes in (1 << 20, 700):
        got = decontamination.benchmark_matches(table, benchmark, block_bytes).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want and len(want) > 20
    clean = decontamination.without_leaks(table, benchmark)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in table.collect()} - leaks


def test_every_match_of_short_repeated_and_unspaced_items(spark):
    chinese = "春天的花园里有许多美丽的蝴蝶在阳光下自由地飞舞着寻找甜美的花蜜"
    items = [(1, "red green blue"), (2, "one two three four five six seven eight"), (3, chinese), (4, "solo")]
    two = items[1][1]
    docs = [
        (1, f"{two} {two}"), (2, f"x {two} y {two.replace('six', '')} z {two}"), (3, f"开始{chinese}结束"), (4, "Red, GREEN blue red green blue"),
        (None, f"a solo and {two}"), (5, "green blue red"), (6, "nothing"),
    ]
    table, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = Counter((r.doc_id, r.item_id, r.first_word, r.end_word) for r in decontamination.benchmark_matches(table, benchmark).collect())
    n = len(chinese)
    assert got == Counter([(1, 2, 0, 8), (1, 2, 8, 16), (2, 2, 1, 9), (2, 2, 18, 26), (3, 3, 2, 2 + n), (4, 1, 0, 3), (4, 1, 3, 6), (None, 4, 1, 2), (None, 2, 3, 11)])
    # Items of a few words don't cost a document; rows without an id are judged too.
    assert sorted(r.doc_id for r in decontamination.without_leaks(table, benchmark).collect()) == [4, 5, 6]


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(10)
    passages = [[f"line {rng.randrange(999)}" for _ in range(rng.randrange(2, 7))] for _ in range(6)]
    docs = []
    for i in range(60):
        lines = []
        for _ in range(rng.randrange(0, 5)):
            lines += rng.choice(passages) if rng.random() < 0.6 else [f"own {rng.random()}", ""]
        docs.append((i, "\n".join(lines)))
    docs += [(500, "\n\n\n\n\n"), (501, "\n\n\n\n\n"), (502, None)]
    seen, places = set(), defaultdict(set)
    for i, text in sorted((d for d in docs if d[1] is not None)):
        lines = text.split("\n")
        for at in range(len(lines) - 2):
            window = tuple(lines[at : at + 3])
            if any(window):
                places[i] |= {at, at + 1, at + 2} if window in seen else set()
                seen.add(window)
    want = {i: None if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if at not in places[i]) for i, t in docs}
    got = line_dedup.drop_repeated_lines(spark.createDataFrame([*docs, docs[1]], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == want and len(got) == len(docs) + 1
    assert {r.doc_id: r.n_removed for r in got} == {i: len(places[i]) for i, _ in docs}


def test_a_passage_that_overlaps_itself_keeps_its_first_occurrence(spark):
    texts = ["a a a a b", "a a a", "c d c d c d c"]
    docs = spark.createDataFrame([(i, text.replace(" ", "\n")) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {0: ["a", "a", "a", "b"], 1: [""], 2: ["c", "d", "c"]}


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(11)
    rows = []
    for source, n in (("a", 300), ("b", 40), (None, 90), ("c", 5), ("é", 200)):
        rows += [(len(rows) + k, " ".join(words(rng, rng.randrange(0, 60))), source, None, None) for k in range(n)]
    rows += [rows[0], (None, "one two", "a", None, None), (999, None, "a", None, None), (998, "", "only empty", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        source = r.doc.source
        sizes[source] += r.size
        taken[source] += r.size * r.copies
        target[source] = r.target
        assert r.size == len((r.doc.text or "").split()) and 0 <= r.copies <= 3
    order = sorted((s for s in sizes if s), key=str) + [None]
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    assert all(r.source_size == sizes[r.doc.source] for r in got)
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    level = max(target[s] / weight[s] for s in order)
    for s in order:
        assert target[s] == pytest.approx(min(3 * sizes[s], level * weight[s]))
        assert abs(taken[s] - target[s]) <= 60
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in got)


@pytest.mark.parametrize("n", [1, 2, 3, 24, 1000, 65537])
def test_permutation_is_one_to_one(n):
    out = sharding.permute(np.arange(n), n, 5)
    assert sorted(out.tolist()) == list(range(n))
    assert n < 1000 or abs(np.corrcoef(out, np.arange(n))[0, 1]) < 0.1


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = [(i, f"text {i}", None, "x", "y") for i in range(500)] + [(None, None, None, None, None), (3, "text 3", None, "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sharding.assign_shards(docs, 24).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and len(slots) == 24
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.assign_shards(docs.repartition(5), 24).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


@pytest.mark.parametrize("operator", ["mixing", "sharding", "jaccard", "leaks", "lines"])
def test_empty_tables_give_empty_results(spark, operator):
    empty = spark.createDataFrame([], SCHEMA)
    run = {
        "mixing": lambda: mixing.mix_sources(empty),
        "sharding": lambda: sharding.assign_shards(empty),
        "jaccard": lambda: jaccard_join.jaccard_components(empty),
        "leaks": lambda: decontamination.benchmark_matches(empty, empty.selectExpr("doc_id as item_id", "text")),
        "lines": lambda: line_dedup.drop_repeated_lines(empty),
    }[operator]
    assert run().collect() == []
