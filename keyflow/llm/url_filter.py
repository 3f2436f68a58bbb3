"""URL filters: rules on hosts and paths, found for each URL in one sorted sweep.

With its host reversed (``com.example/`` and then the path), a rule covers an
interval of sorted keys, and intervals are nested or apart.  Rules and URLs are
sorted together, and a sweep over them keeps the last rule of each depth of nesting:
the stack of rules that may still be open.  A URL has a key for each domain that its
host lies in, so that path rules hold for subdomains too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.ordering import store_sorted, with_running_total
from keyflow.session import run_dir

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Greater than every byte of UTF-8, so that it follows whatever a key can be continued with.
_END = b"\xff"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both empty if it is null or has no ``://``."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, whole, 1), _UPPER, _LOWER), F.regexp_extract(text, whole, 2)


def sort_key(labels: Column, path: Column) -> Column:
    """Sort key of a host, given as its labels, and a path."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path).cast("binary")


def nested_rules(rules: DataFrame) -> DataFrame:
    """Rules (host, path, verdict) as key, rule, verdict, labels (of the host) and depth.

    The depth counts the rules whose interval holds the rule's own, with itself.
    """
    labels = F.split(F.translate("host", _UPPER, _LOWER), r"\.")
    path = F.coalesce("path", F.lit(""))
    own = rules.where("host != ''").select(
        sort_key(labels, path).alias("key"), F.concat(F.array_join(labels, "."), path).alias("rule"), F.size(labels).alias("labels"), "verdict"
    )
    # Of equal rules with different verdicts, the one that blocks counts.
    own = own.groupBy("key", "rule", "labels").agg(F.max("verdict").alias("verdict"))
    edges = own.select("*", F.explode(F.array(F.lit(1), F.lit(-1))).alias("step"))
    edges = edges.withColumn("at", F.when(F.col("step") == 1, F.col("key")).otherwise(F.concat("key", F.lit(_END))))
    return with_running_total(edges, "step", [F.col("at")]).where("step = 1").select(*own.columns, F.col("running").cast("int").alias("depth"))


def last_open_rules(rows: DataFrame, depths: int) -> DataFrame:
    """Sweep over sorted rows (key, open, depth): each gets ``stack``, the last rule of each depth up to it."""
    sweep = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    levels = range(1, depths + 1)
    # Each part of the sweep starts with the stack that the parts before it leave.
    left = rows.groupBy("_part").agg(*(F.max_by("open", F.when(F.col("depth") == d, F.col("_place"))).alias(f"_left{d}") for d in levels))
    starts = left.select("_part", *(F.last(f"_left{d}", True).over(earlier).alias(f"_start{d}") for d in levels))
    seen = rows.select("*", *(F.last(F.when(F.col("depth") == d, F.col("open")), True).over(sweep).alias(f"_seen{d}") for d in levels))
    stack = F.array(*(F.coalesce(f"_seen{d}", f"_start{d}") for d in levels))
    return seen.join(starts, "_part").select(*rows.columns, stack.alias("stack"))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Judge each URL of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    A rule fits its host and all its subdomains, if the URL's path starts with the
    rule's.  Of several, the longest counts (host and path together; if equal, the
    one with the longer host).  URLs without a rule get the ``default`` verdict.

    One row per input row: page_id, host, path, rule (host and path, or null) and
    verdict.  Null URLs and those without ``://`` have an empty host and path, and no
    rule.  Null ids and repeated rows are kept; further columns are not read.  Rules
    without a host are left out; with no rule at all, every URL gets the default.
    """
    spark = pages.sparkSession
    path = run_dir(spark, "url-rules")
    nested_rules(rules).write.parquet(path)
    known = spark.read.schema("key binary, rule string, labels int, verdict string, depth int").parquet(path)
    most_labels, depths = known.agg(F.max("labels"), F.max("depth")).first()
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not depths:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    labels = F.split("host", r"\.")
    # No rule's host has more labels, so longer domains are not looked up.
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))), lambda n: F.slice(labels, -n, n))
    places = urls.select("*", F.posexplode(domains).alias("at", "domain")).select(
        sort_key(F.col("domain"), F.col("path")).alias("key"), F.struct("page_id", "host", "path", "at").alias("url")
    )
    opened = known.select("key", F.struct("key", "rule", "verdict", "labels").alias("open"), "depth")
    # Rules come before the URLs of the same key; a key that very many URLs share is spread by its last part.
    rows = store_sorted(opened.unionByName(places, allowMissingColumns=True), F.col("key"), F.col("url").isNotNull(), F.xxhash64("url.page_id"))
    swept = last_open_rules(rows, depths).where(F.col("url").isNotNull())
    still_open = F.filter("stack", lambda rule: F.startswith(F.col("key"), rule["key"]))
    found = swept.select("url.*", F.try_element_at(still_open, F.lit(-1)).alias("found"))
    longest = F.max_by("found", F.when(F.col("found").isNotNull(), F.struct(F.char_length("found.rule"), F.col("found.labels"))))
    judged = found.groupBy("page_id", "host", "path").agg(longest.alias("found"), F.count_if(F.col("at") == 0).alias("copies"))
    each = judged.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return each.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
