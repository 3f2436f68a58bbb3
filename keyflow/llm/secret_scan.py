"""Secret scans: an inverted index of trigrams picks the texts that each rule must look at."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and how long the group that holds the secret must be."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


BASE_RULES = [
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]+", 0, 24),
]
FURTHER_RULES = [
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    # Without a bound on the scheme, each letter of a long run would start a search to the run's end.
    SecretRule("url_login", r"[a-z][a-z0-9+.-]{0,30}://[^\s/:@]+:[^\s/:@]+@[^\s/]+"),
    SecretRule("github", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]+", 0, 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
]

MAX_LITERALS = 64


def required_literals(pattern: str) -> list[set[str]]:
    """Lower-case strings that a match must hold: one of each set.

    Follows the pattern from left to right and keeps all strings it can have
    spelled so far.  Whatever has too many forms, or repeats without end, closes
    the set and starts the next.
    """
    parser = re._parser
    found: list[set[str]] = []

    def spell(items: list, before: set[str]) -> set[str]:
        for op, value in items:
            options: set[str] | None = None
            if op is parser.LITERAL:
                options = {chr(value).lower()}
            elif op is parser.IN and all(kind is parser.LITERAL for kind, _ in value):
                options = {chr(c).lower() for _, c in value}
            elif op is parser.SUBPATTERN:
                before = spell(value[-1], before)
                continue
            elif op is parser.BRANCH:
                options = set().union(*(exact(branch) or {""} for branch in value[1])) if all(exact(b) is not None for b in value[1]) else None
            elif op is parser.MAX_REPEAT and value[1] == 1 and exact(value[2]) is not None:
                options = exact(value[2]) | ({""} if value[0] == 0 else set())
            if options is None or len(options) * len(before) > MAX_LITERALS:
                found.append(before)
                before = options if options is not None and len(options) <= MAX_LITERALS else {""}
            else:
                before = {a + b for a, b in product(before, options)}
        return before

    def exact(items: list) -> set[str] | None:
        """All strings that the items can spell, if there is an end to them."""
        mark = len(found)
        spelled = spell(items, {""})
        whole = len(found) == mark
        del found[mark:]
        return spelled if whole else None

    found.append(spell(list(parser.parse(pattern)), {""}))
    return found


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """The Boolean query that every matching text satisfies.

    All clauses must hold; a clause holds if all trigrams of one of its sets occur.
    An empty query means that the pattern has no mandatory trigram.
    """
    clauses = []
    for literals in required_literals(pattern):
        options = [{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(literals)]
        if all(options):
            clauses.append(options)
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index of lower-cased texts for the given trigrams: trigram, _id, _hash (of the text)."""
    hits = F.filter(F.array(*map(F.lit, trigrams)), lambda gram: F.contains(F.col("_low"), gram))
    return docs.select("_id", "_hash", F.lower("text").alias("_low")).select("_id", "_hash", F.explode(hits).alias("trigram"))


def candidates(docs: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """Texts whose postings satisfy a rule's query: _id, _hash and the rules' kinds."""
    terms = [(rule.kind, c, o, gram, len(option), len(query)) for rule in rules if (query := trigram_query(rule.pattern)) for c, clause in enumerate(query) for o, option in enumerate(clause) for gram in sorted(option)]
    query = docs.sparkSession.createDataFrame(terms, "kind string, clause int, option int, trigram string, grams int, clauses int")
    postings = trigram_postings(docs, sorted({t[3] for t in terms}))
    # The query table has a row for each trigram of the rules, however large the corpus is.
    met = postings.distinct().join(F.broadcast(query), "trigram").groupBy("_id", "_hash", "kind", "clause", "option", "grams", "clauses").count().where("count = grams")
    all_met = met.groupBy("_id", "_hash", "kind", "clauses").agg(F.count_distinct("clause").alias("met")).where("met = clauses")
    return all_met.groupBy("_id", "_hash").agg(F.collect_set("kind").alias("_kinds"))


def find_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """All matches of a rule, leftmost first and without overlap, as (start, rank, kind, end) in characters."""
    gaps = F.transform(F.split(text, rule.pattern), F.char_length)
    pattern = F.lit(rule.pattern)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length)
    secrets = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length)
    found = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("chars"), secrets.alias("secret")), lambda m: m["chars"].isNotNull())
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def add(done: Column, m: Column) -> Column:
        at = done["at"] + m["gap"]
        span = F.array(F.struct(at.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), (at + m["chars"]).alias("end")))
        return F.struct((at + m["chars"]).alias("at"), F.when(m["secret"] >= rule.min_chars, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(found, start, add, lambda done: done["spans"])


def scan_secrets(docs: DataFrame, rules: list[SecretRule] | None = None) -> DataFrame:
    """Find secrets in each text of ``docs`` (doc_id, text) by ``rules`` (default: all of this module).

    Each rule's pattern gives a Boolean query over trigrams.  The postings of
    these trigrams, intersected, name the texts that can match; only they are
    searched with the pattern.  Rules without a mandatory trigram, such as runs of
    hex digits, search every text.

    One row per input row: doc_id and ``spans``, an array of (start, rank, kind,
    end) by start, then by the rules' order; positions count characters, end
    exclusive.  Null and empty texts have no spans.  Null ids, repeated rows and
    further columns are fine.
    """
    rules = BASE_RULES + FURTHER_RULES if rules is None else rules
    keyed = docs.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("_hash", F.xxhash64("text"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    picked = keyed.withColumn("_kinds", F.array().cast("array<string>"))
    if indexed:
        chosen = candidates(keyed, indexed).select(F.col("_id").alias("_own"), F.col("_hash").alias("_text"), "_kinds")
        picked = keyed.join(chosen.hint("shuffle_hash"), F.col("_id").eqNullSafe(F.col("_own")) & (F.col("_hash") == F.col("_text")), "left")
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    spans = []
    for rank, rule in enumerate(rules):
        # A text without a match of the least length is left out before its matches are listed.
        wanted = F.array_contains("_kinds", rule.kind) if rule in indexed else F.col("text").rlike(least_match(rule))
        spans.append(F.when(wanted, find_spans(F.col("text"), rule, rank)).otherwise(none))
    return picked.select(F.col("_id").alias("doc_id"), F.array_sort(F.concat(*spans)).alias("spans"))


def least_match(rule: SecretRule) -> str:
    """For a rule that is one repeated character class, the pattern of its shortest match that counts."""
    single = re.fullmatch(r"(\[[^\]]+\])\+", rule.pattern)
    return f"{single[1]}{{{rule.min_chars}}}" if single and rule.min_chars else rule.pattern


def span_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _if_equal(kind: str) -> Callable[[Column], Column]:
    return lambda value: F.when(value == kind, value)


def secret_digest(docs: DataFrame) -> DataFrame:
    """Each document's secrets as counts by kind, a digest of the base kinds' spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, _if_equal(rule.kind)))).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return scan_secrets(docs).select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
