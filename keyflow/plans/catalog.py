"""Jobs over the catalog, its change feed, members and ratings.

Stateful tables (the merged catalog, current ratings) are kept as
:class:`~keyflow.sources.tables.VersionedTable` folders: each merge writes a
new version and publishes it with a commit file, so a failed merge leaves the
previous state readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.columns import trimmed_lower, trimmed_upper, words
from keyflow.operators import itemcf, keyed, upserts
from keyflow.plans import common
from keyflow.plans.common import EVENTS_ONCE_SQL
from keyflow.session import run_dir, shared_dir
from keyflow.sources.tables import VersionedTable, read_table

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_ACT = f"lower(trim(action, {_WS}))"
_ONCE = "WITH " + EVENTS_ONCE_SQL + f""",
ev AS (SELECT * REPLACE ({_ACT} AS action) FROM events_once)"""

ITEM_VALUES = ["sku", "title", "category", "brand", "price", "is_active"]
CHANGE_ORDER = ["changed_at", "change_id"]
RATING_ORDER = ["rated_at", "rating_id"]

# --- joins and reference checks --------------------------------------------------------

JOIN_INTERACTIONS_CATALOG_SQL = """SELECT l.event_id, l.user_id, l.item_id, c.title, c.category, c.price
FROM interaction_log l LEFT JOIN catalog c ON l.item_id = c.item_id"""


def join_interactions_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with its item's title, category and price (null when unmatched)."""
    log = common.log(spark, data_dir).select("event_id", "user_id", "item_id")
    cat = read_table(spark, data_dir, "catalog").select("item_id", "title", "category", "price")
    return keyed.join_by_key(log, cat, ["item_id"], "left").select(
        "event_id", "user_id", "item_id", "title", "category", "price"
    )


ORPHAN_REFERENCES_REPORT_SQL = """
SELECT 'item' AS kind, item_id AS id, 'interaction_log' AS source, count(*) AS rows FROM interaction_log
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM catalog) GROUP BY item_id
UNION ALL
SELECT 'item', item_id, 'ratings', count(*) FROM ratings
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM catalog) GROUP BY item_id
UNION ALL
SELECT 'user', user_id, 'interaction_log', count(*) FROM interaction_log
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM members) GROUP BY user_id
UNION ALL
SELECT 'user', user_id, 'ratings', count(*) FROM ratings
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM members) GROUP BY user_id"""


def orphan_references_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in the log and ratings without a catalog item or member, with row counts.

    Each source is first reduced to one row per id (map-side combined), so the
    anti joins only see distinct ids.
    """
    log = common.log(spark, data_dir)
    ratings = read_table(spark, data_dir, "ratings")
    items = read_table(spark, data_dir, "catalog").select("item_id")
    members = read_table(spark, data_dir, "members").select("user_id")
    parts = []
    for kind, col, ref in (("item", "item_id", items), ("user", "user_id", members)):
        for source, df in (("interaction_log", log), ("ratings", ratings)):
            counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
            orphans = counts.join(ref, col, "left_anti")
            parts.append(orphans.select(F.lit(kind).alias("kind"), F.col(col).alias("id"), F.lit(source).alias("source"), "rows"))
    return keyed.union_inputs(*parts)


COGROUP_EVENTS_RATINGS_BY_ITEM_SQL = """WITH e AS (
    SELECT item_id, list_sort(list(event_id)) AS event_ids FROM interaction_log WHERE item_id IS NOT NULL GROUP BY 1),
r AS (
    SELECT item_id, list_sort(list(stars) FILTER (WHERE stars IS NOT NULL)) AS stars
    FROM ratings WHERE item_id IS NOT NULL GROUP BY 1)
SELECT coalesce(e.item_id, r.item_id) AS item_id,
       coalesce(e.event_ids, []::BIGINT[]) AS event_ids, coalesce(r.stars, []::INTEGER[]) AS stars
FROM e FULL JOIN r ON e.item_id = r.item_id"""


def cogroup_events_ratings_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: its log event ids and its star ratings side by side, each sorted."""
    log = common.log(spark, data_dir).where(F.col("item_id").isNotNull())
    ratings = read_table(spark, data_dir, "ratings").where(F.col("item_id").isNotNull())
    return keyed.cogroup_by_key("item_id", {"event_ids": (log, "event_id"), "stars": (ratings, "stars")})


# --- rankings per group ----------------------------------------------------------------------

CATEGORY_TOP_SELLERS_SQL = _ONCE + f""",
u AS (SELECT item_id, sum(qty) AS units FROM ev WHERE action = 'purchase' AND item_id IS NOT NULL GROUP BY 1),
j AS (SELECT lower(trim(c.category, {_WS})) AS category, u.item_id, CAST(u.units AS BIGINT) AS units
      FROM u JOIN catalog c ON u.item_id = c.item_id WHERE u.units > 0)
SELECT category, CAST(rank AS INTEGER) AS rank, item_id, units FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY units DESC, item_id) AS rank FROM j)
WHERE rank <= 10"""


def category_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best-selling items per catalog category by units bought."""
    ev = common.events_once_normalised(spark, data_dir, ["item_id", "action", "qty"])
    units = (
        ev.where((F.col("action") == "purchase") & F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.sum("qty").cast("long").alias("units"))
        .where(F.col("units") > 0)
    )
    cat = read_table(spark, data_dir, "catalog").select("item_id", trimmed_lower("category").alias("category"))
    j = units.join(cat, "item_id")
    ranked = itemcf.top_k_per_key(j, "category", [F.col("units").desc(), F.col("item_id").asc()], 10)
    return ranked.select("category", F.col("rank").cast("int"), "item_id", "units")


COUNTRY_TOP_ITEMS_SQL = "WITH " + common.CLEAN_SQL + f""",
j AS (SELECT upper(trim(m.country, {_WS})) AS country, p.item_id, count(*) AS users
      FROM prefs p JOIN members m ON p.user_id = m.user_id GROUP BY 1, 2)
SELECT country, CAST(rank AS INTEGER) AS rank, item_id, users FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY users DESC, item_id) AS rank FROM j)
WHERE rank <= 10"""


def country_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 items held by the most members of each country."""
    prefs = common.prefs_from_log(spark, data_dir).select("user_id", "item_id")
    members = read_table(spark, data_dir, "members").select("user_id", trimmed_upper("country").alias("country"))
    per = prefs.join(members, "user_id").groupBy("country", "item_id").agg(F.count(F.lit(1)).alias("users"))
    ranked = itemcf.top_k_per_key(per, "country", [F.col("users").desc(), F.col("item_id").asc()], 10)
    return ranked.select("country", F.col("rank").cast("int"), "item_id", "users")


# --- titles -------------------------------------------------------------------------------------

# Unicode white space for DuckDB's regular expressions (its \s is ASCII only).
_UNICODE_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

MAP_FLATTEN_TITLE_WORDS_SQL = f"""WITH w AS (
    SELECT lower(trim(category, {_WS})) AS category, unnest(regexp_split_to_array(lower(title), '{_UNICODE_WS}')) AS word
    FROM catalog)
SELECT category, word, count(*) AS n FROM w WHERE word <> '' GROUP BY 1, 2"""


def map_flatten_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased title words counted per trimmed, lower-cased category."""
    cat = read_table(spark, data_dir, "catalog").select(trimmed_lower("category").alias("category"), "title")
    flat = keyed.map_flatten(cat, words(F.lower("title")), "word", keep=["category"])
    return flat.groupBy("category", "word").agg(F.count(F.lit(1)).alias("n"))


SORT_CATALOG_BY_TITLE_SQL = """SELECT row_number() OVER (ORDER BY encode(title), item_id) AS pos, item_id, title
FROM catalog"""


def global_positions(df: DataFrame, order: list, name: str = "pos") -> DataFrame:
    """Sort ``df`` globally and number the rows 1..N without gaps.

    The sort range-partitions the data; each row's position is its index
    within its sorted partition plus the sizes of all earlier partitions.  Only
    one count per partition is aggregated, so no step sees all rows at once.
    The sorted rows are checkpointed first, so both uses read the same partitions.
    """
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = (F.col("_mid") / F.lit(1 << 33)).cast("long")
    local = F.col("_mid") - part * F.lit(1 << 33)
    rows = sorted_df.select("*", part.alias("_part"), local.alias("_local"))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a small table, summed in a single task.
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset")
    ).fillna(0, ["_offset"])
    out = rows.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop("_mid", "_part", "_local", "_offset")


def sort_catalog_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog in title order (UTF-8 bytes, untrimmed), ties by item_id, with 1-based positions."""
    shared_dir(spark)
    cat = read_table(spark, data_dir, "catalog").select("item_id", "title")
    return global_positions(cat, [F.col("title").asc(), F.col("item_id").asc()]).select("pos", "item_id", "title")


# --- catalog change feed -------------------------------------------------------------------

MERGE_CATALOG_CHANGES_SQL = """WITH ch AS (SELECT DISTINCT * FROM catalog_changes),
d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) AS r FROM ch)
    WHERE r = 1)
SELECT item_id, sku, title, category, brand, price, is_active, NULL::BIGINT AS last_change_id
FROM catalog WHERE item_id NOT IN (SELECT item_id FROM d)
UNION ALL
SELECT item_id, sku, title, category, brand, price, is_active, change_id FROM d WHERE lower(trim(op)) = 'upsert'"""


def catalog_state(catalog: DataFrame) -> DataFrame:
    """The catalog as a stored state: no change applied yet, nothing deleted."""
    return catalog.select(
        "item_id",
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"),
        *ITEM_VALUES,
        F.lit(False).alias("deleted"),
    )


def apply_catalog_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge change records into a stored catalog state: per item the newest change wins."""
    return upserts.upsert(
        state,
        changes.dropDuplicates(["change_id"]),
        ["item_id"],
        CHANGE_ORDER,
        ITEM_VALUES,
        deleted=F.lower(F.trim("op")) == "delete",
    )


def current_catalog(state: DataFrame) -> DataFrame:
    """The item master visible from a stored catalog state."""
    return upserts.visible(state).select("item_id", *ITEM_VALUES, F.col("change_id").alias("last_change_id"))


def merge_changes_into_table(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Merge ``changes`` into the stored catalog ``table`` as a new version; returns the visible items."""
    merged = apply_catalog_changes(table.read(), changes)
    version = table.commit(merged)
    return current_catalog(table.read(version))


def merge_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current item master: the catalog with its change feed applied."""
    table = VersionedTable(spark, run_dir(spark, "catalog_state"))
    table.commit(catalog_state(read_table(spark, data_dir, "catalog")))
    return merge_changes_into_table(table, read_table(spark, data_dir, "catalog_changes"))


def active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items active after the change feed is applied (computed without a stored table)."""
    state = apply_catalog_changes(catalog_state(read_table(spark, data_dir, "catalog")), read_table(spark, data_dir, "catalog_changes"))
    cur = current_catalog(state)
    return cur.where(F.col("is_active")).select("item_id")


# --- ratings -------------------------------------------------------------------------------

CURRENT_RATINGS_SQL = """cur AS (
    SELECT user_id, item_id, stars, rated_at, rating_id FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC) AS r
        FROM ratings WHERE stars IS NULL OR stars BETWEEN 1 AND 5)
    WHERE r = 1 AND stars IS NOT NULL)"""

UPSERT_LATEST_RATINGS_SQL = "WITH " + CURRENT_RATINGS_SQL + "\nSELECT * FROM cur"


def empty_ratings_state(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "user_id long, item_id long, rated_at timestamp_ntz, rating_id long, stars int, deleted boolean"
    )


def apply_ratings(state: DataFrame, ratings: DataFrame) -> DataFrame:
    """Merge rating rows into a stored state: the latest valid row per (user, item) decides."""
    valid = ratings.where(F.col("stars").isNull() | F.col("stars").between(1, 5))
    return upserts.upsert(state, valid, ["user_id", "item_id"], RATING_ORDER, ["stars"], deleted=F.col("stars").isNull())


def visible_ratings(state: DataFrame) -> DataFrame:
    return upserts.visible(state).select("user_id", "item_id", "stars", "rated_at", "rating_id")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Current ratings computed directly from all rating rows."""
    return visible_ratings(apply_ratings(empty_ratings_state(ratings.sparkSession), ratings))


def upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per (user, item), merged into a stored table keyed by the pair."""
    table = VersionedTable(spark, run_dir(spark, "ratings_state"))
    table.commit(empty_ratings_state(spark))
    merged = apply_ratings(table.read(), read_table(spark, data_dir, "ratings"))
    version = table.commit(merged)
    return visible_ratings(table.read(version))


COMBINE_RATING_PARTIALS_SQL = """SELECT item_id, count(*) AS n, CAST(sum(stars) AS BIGINT) AS star_sum, sum(stars) / count(*) AS mean
FROM ratings WHERE stars BETWEEN 1 AND 5 GROUP BY item_id"""


def daily_rating_partials(ratings: DataFrame) -> DataFrame:
    """Stored partials: per (item, day) the sum and count of valid stars."""
    valid = ratings.where(F.col("stars").between(1, 5))
    return valid.groupBy("item_id", F.to_date("rated_at").alias("day")).agg(
        F.sum("stars").cast("long").alias("star_sum"), F.count(F.lit(1)).alias("n")
    )


def combine_rating_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars per item from daily (sum, count) partials merged into totals."""
    partials = daily_rating_partials(read_table(spark, data_dir, "ratings"))
    totals = keyed.merge_partials(partials, ["item_id"], ["star_sum", "n"])
    return totals.select("item_id", "n", "star_sum", (F.col("star_sum") / F.col("n")).cast("double").alias("mean"))
