"""Phrase collocations, URL filters and conversation prefixes against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from keyflow.llm import collocations, conversation_tree, queries, url_filter

# --- phrases ------------------------------------------------------------------------------------


def brute_force_phrases(rows: list[tuple], max_words: int, min_count: int, top: int) -> list[tuple]:
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, max_words + 1):
                counts.update((lang or "und", tuple(words[i : i + n])) for i in range(len(words) - n + 1))
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    covered = set()
    for (lang, words), a in candidates.items():
        for n in range(2, len(words)):
            parts = [(lang, words[i : i + n]) for i in range(len(words) - n + 1)]
            covered.update(p for p in parts if 100 * a >= 80 * candidates[p])
    found = defaultdict(list)
    for (lang, words), a in candidates.items():
        if (lang, words) not in covered:
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (left + rest), k) for k, (left, rest) in enumerate(cuts))
            found[lang].append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return [
        (lang, rank, phrase.decode(), -a, left, rest, sizes[lang], -score)
        for lang, each in found.items()
        for rank, (score, a, phrase, left, rest) in enumerate(sorted(each)[:top], 1)
    ]


def test_collocations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collocations, "JOINED_ROWS", 50)
    rng = random.Random(4)
    words = ["New", "york", "CITY", "Été", "été", "a", "b", "\u2028", "x\x00y"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", "\n", "\x0b", "  "]) for _ in range(rng.choice([0, 1, 5, 300])))) for _ in range(60)]
    rows += [("en", None), ("en", ""), ("und", "new york city " * 40), ("en", "of the " * 5000), rows[5], rows[5]]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "lang string, text string, words string")
    got = collocations.phrase_collocations(docs, 4, 5, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_force_phrases(rows, 4, 5, 40)
    assert len(want) > 60
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_collocations_of_an_empty_table(spark):
    assert collocations.phrase_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


# --- URLs ---------------------------------------------------------------------------------------


def brute_force_verdicts(urls: list[tuple], rules: list[tuple], default: str) -> Counter:
    out = Counter()
    for page, url in urls:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(len(h + p), h.count("."), h + p, verdict) for h, p, verdict in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        *_, rule, verdict = max(fits, default=(None, default))
        out[page, host, path, rule, verdict] += 1
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_url_verdicts_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    labels, parts = ["a", "b", "ab", "com"], ["/", "a", "ab", "/a/", "\U0010ffff", "-"]

    def host(n: int) -> str:
        return ".".join(rng.choice(labels) for _ in range(rng.randint(1, n)))

    def path() -> str:
        return "".join(rng.choice(parts) for _ in range(rng.randint(0, 4)))

    rules = [(host(3), path(), rng.choice(["allow", "block"])) for _ in range(120)]
    rules = list({r[:2]: r for r in rules}.values()) + [("", "/", "block"), (None, "/", "block")]
    urls = [(i, f"http://{host(5)}{path()}{rng.choice(['', '?q=http://b', '#a/b'])}") for i in range(800)]
    urls += [(None, "HTTPS://A.Com/a/"), (1, None), (2, ""), (3, "a.com/a"), (4, "x://"), urls[0], urls[0], (5, "http://" + "a." * 50_000 + "com/"), (6, "http://com" + "/a" * 50_000)]
    pages = spark.createDataFrame([(*u, "clash") for u in urls], "page_id long, url string, rule string")
    got = url_filter.filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), default="block")
    assert Counter(map(tuple, got.collect())) == brute_force_verdicts(urls, [r for r in rules if r[0]], "block")


def test_equal_rules_block_and_no_rules_leave_the_default(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, None)], "page_id long, url string")
    schema = "host string, path string, verdict string"
    both = spark.createDataFrame([("com", "/", "block"), ("com", "/", "allow")], schema)
    assert sorted(map(tuple, url_filter.filter_urls(pages, both).collect())) == [(1, "a.com", "/x", "com/", "block"), (2, "", "", None, "allow")]
    none = spark.createDataFrame([], schema)
    assert {r.verdict for r in url_filter.filter_urls(pages, none).collect()} == {"allow"}
    assert url_filter.filter_urls(pages.limit(0), both).count() == 0


def test_registered_url_rules(spark, sf0001):
    got = queries.url_verdicts(spark, sf0001)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    pages = [tuple(r) for r in spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url").collect()]
    assert Counter(map(tuple, got.collect())) == brute_force_verdicts(pages, queries.URL_RULES, "allow")


# --- conversations --------------------------------------------------------------------------------


def brute_force_tree(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else -1
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("cells, seed", [(1, 1), (30, 2), (1 << 20, 3)])
def test_prefix_tree_equals_brute_force(spark, monkeypatch, cells, seed):
    # Made-up turns: few distinct ones, so that beginnings and whole conversations repeat.
    monkeypatch.setattr(conversation_tree, "BLOCK_CELLS", cells)
    rng = random.Random(seed)
    turns = [("user", "hi"), ("user", ""), ("", "hi"), (None, None), ("assistant", "é" * 9)]
    given = {c: [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 3, 6]))] for c in range(-20, 400)}
    given |= {c: [turns[0], turns[4]] for c in range(500, 700)} | {900: turns * 60}
    rows = [(c, None if t == 0 else t, *turn, "clash") for c, each in given.items() for t, turn in enumerate(each)]
    rows += [(None, 1, "user", "lost", "clash")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in given], "conv_id long")
    got = conversation_tree.prefix_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string"), ids)
    want = brute_force_tree({c: [(r or "", t or "") for r, t in each] for c, each in given.items()})
    assert sorted(tuple(-1 if v is None else v for v in row) for row in got.collect()) == want


def test_prefix_tree_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_tree.prefix_report(turns).count() == 0
    (root,) = conversation_tree.prefix_report(turns, spark.createDataFrame([(7,), (8,)], "conv_id long")).collect()
    assert tuple(root) == (7, 0, None, 2, 0, 1, 0, hashlib.sha256(b"7,8").hexdigest())
