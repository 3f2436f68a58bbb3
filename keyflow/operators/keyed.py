"""Keyed record operators: map, filter, flatten, group, reduce, join, sort and union.

These are the pieces of a map-group-reduce job expressed as DataFrame
transformations, so Catalyst can push filters and projections into the scan,
combine aggregates map-side and choose the join strategy.  Keys, predicates,
orderings and aggregates are ``Column`` expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.columns import col_of


def map_project(df: DataFrame, fields: Mapping[str, Column | str], types: Mapping[str, str] | None = None) -> DataFrame:
    """One output record per input record: ``name -> expression``, optionally cast to declared types."""
    types = dict(types or {})
    cols = []
    for name, expr in fields.items():
        c = col_of(expr)
        if name in types:
            c = c.cast(types[name])
        cols.append(c.alias(name))
    return df.select(*cols)


def map_filter(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep the records for which ``predicate`` is true (a mapper emitting zero or one record)."""
    return df.where(predicate)


def map_flatten(df: DataFrame, array: Column, name: str, keep: Sequence[str] = (), position: str | None = None) -> DataFrame:
    """Expand each record into one record per element of ``array`` (zero for an empty array)."""
    if position is None:
        return df.select(*keep, F.explode(array).alias(name))
    return df.select(*keep, F.posexplode(array).alias(position, name))


def reduce_by_key(df: DataFrame, keys: Sequence[str | Column], *aggs: Column) -> DataFrame:
    """Fold each key's records with built-in aggregates; with no aggregate, the distinct keys."""
    if not aggs:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*aggs)


def merge_partials(partials: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Merge stored partial aggregates (sums and counts) into totals.

    Sums are associative and commutative, so merging once, several times or in
    any grouping gives the same totals.
    """
    return partials.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in sums])


def group_values(df: DataFrame, keys: Sequence[str], value: str, name: str = "values") -> DataFrame:
    """All values of each key, duplicates included, as a sorted array (nulls are not collected)."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(name))


def first_by(value: str | Column, *order: str | Column) -> Column:
    """Aggregate: ``value`` of the record that comes first by ``order``."""
    return F.min_by(col_of(value), F.struct(*[col_of(o) for o in order]))


def group_by_derived_key(df: DataFrame, derived: Mapping[str, Column], *aggs: Column) -> DataFrame:
    """Group on keys computed from the record (e.g. a prefix of a composite key)."""
    return df.groupBy(*[c.alias(n) for n, c in derived.items()]).agg(*aggs)


def runs_across_parts(df: DataFrame, keys: Sequence[str], part: str, order: Sequence[str], value: str,
                      breaks: Callable[[Column, Column], Column], run_name: str = "run_no") -> DataFrame:
    """Number consecutive runs within each key, without bringing a whole key to one task.

    ``part`` cuts each key's records into pieces that follow each other in ``order``,
    such as days; it must not be null.  ``breaks(previous, current)`` tells from two
    neighbouring values of ``value`` whether a run starts between them; null counts
    as true.  Runs are numbered inside each part first.  One row per part then tells
    where its numbers begin, and whether its first run goes on from the part before.
    """
    inside, at = ordered_window([*keys, part], order), F.struct(*order)

    def starts(previous: Column, current: Column, window, first: int) -> Column:
        new = F.coalesce(breaks(previous, current), F.lit(True)).cast("long")
        return F.when(F.row_number().over(window) == 1, F.lit(first).cast("long")).otherwise(new)

    marked = df.withColumn("_start", starts(F.lag(value).over(inside), F.col(value), inside, 0))
    marked = marked.withColumn("_run", F.sum("_start").over(run_window([*keys, part], order))).drop("_start")
    parts = marked.groupBy(*keys, part).agg(
        F.min_by(value, at).alias("_first"), F.max_by(value, at).alias("_last"), F.max("_run").alias("_more")
    )
    between = ordered_window(keys, [part])
    parts = parts.withColumn("_opens", starts(F.lag("_last").over(between), F.col("_first"), between, 1))
    base = F.sum(F.col("_opens") + F.col("_more")).over(run_window(keys, [part])) - F.col("_more")
    numbered = marked.join(parts.select(*keys, part, base.alias("_base")), [*keys, part])
    return numbered.withColumn(run_name, F.col("_base") + F.col("_run")).drop("_base", "_run")


def run_window(partition: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*partition).orderBy(*[col_of(o) for o in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def ordered_window(partition: Sequence[str], order: Sequence[str | Column]):
    return Window.partitionBy(*partition).orderBy(*[col_of(o) for o in order])


def sort_by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Total order by key; Spark range-partitions the data, so the sort stays parallel."""
    return df.orderBy(*keys)


def secondary_sort(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str = "values") -> DataFrame:
    """Each key's values ordered by the rest of a composite key; null values are kept."""
    packed = F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], F.col(value).alias("_v"))))
    return df.groupBy(*keys).agg(F.transform(packed, lambda s: s["_v"]).alias(name))


def partition_and_sort(df: DataFrame, n: int, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``n`` key-disjoint shards (hash of ``keys``), each sorted by ``order``."""
    return df.repartition(n, *keys).sortWithinPartitions(*order)


def union_inputs(*inputs: DataFrame) -> DataFrame:
    """UNION ALL of inputs with the same columns, matched by name."""
    out = inputs[0]
    for other in inputs[1:]:
        out = out.unionByName(other)
    return out


def cogroup_by_key(key: str, inputs: Mapping[str, tuple[DataFrame, str]], sort: bool = True) -> DataFrame:
    """One row per key with, for each named input, the array of its values (empty when absent).

    Inputs are tagged and unioned, then grouped once, so the data shuffles a
    single time however many inputs there are.
    """
    tagged = []
    names = list(inputs)
    for i, (name, (df, value)) in enumerate(inputs.items()):
        cols = [F.col(key).alias("_k"), F.lit(i).alias("_tag")]
        for j, other in enumerate(names):
            v = inputs[other][1]
            typ = dict(inputs[other][0].dtypes)[v]
            cols.append((F.col(value) if j == i else F.lit(None).cast(typ)).alias(f"_v{j}"))
        tagged.append(df.select(*cols))
    u = union_inputs(*tagged)
    aggs = []
    for j, name in enumerate(names):
        arr = F.collect_list(F.when(F.col("_tag") == j, F.col(f"_v{j}")))
        aggs.append((F.sort_array(arr) if sort else arr).alias(name))
    return u.groupBy(F.col("_k").alias(key)).agg(*aggs)


def join_by_key(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys``: inner, left, right, full, left_semi or left_anti."""
    return left.join(right, list(keys), how)


def join_latest_before(left: DataFrame, right: DataFrame, keys: Sequence[str], at: str, within: Column,
                       tie: Sequence[str] = (), name: str = "latest") -> DataFrame:
    """Each row of ``left`` with the latest earlier row of ``right`` that has its keys, as the struct ``name``.

    Earlier means a smaller time ``at``, by no more than ``within`` (an interval).
    Of rows at the same time, the last by ``tie`` counts.  Rows of ``left`` without
    one, with a null key or without a time get null; none is lost or repeated.

    Both sides are merged in order, and each row takes the last value seen.  Keys
    are cut by day for this, and each day starts with what the days before it
    leave, so a key with very many rows is spread over tasks.
    """
    rest = [c for c in right.columns if c not in (at, *tie, *keys)]
    found = F.struct(at, *tie, *rest).alias("_found")
    day = F.to_date(at).alias("_day")
    known = right.where(F.col(at).isNotNull()).dropna(subset=list(keys)).select(*keys, day, F.col(at).alias("_at"), found)
    asking = left.select(*keys, day, F.col(at).alias("_at"), F.struct(*left.columns).alias("_row"))
    merged = asking.unionByName(known, allowMissingColumns=True)
    # At the same time, rows that ask come first, as only earlier rows count.
    inside = run_window([*keys, "_day"], ["_at", F.col("_found").isNotNull(), "_found"])
    seen = merged.withColumn("_seen", F.last("_found", True).over(inside)).where(F.col("_row").isNotNull())
    days = merged.groupBy(*keys, "_day").agg(F.max("_found").alias("_latest"))
    earlier = ordered_window(keys, ["_day"]).rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(*keys, "_day", F.last("_latest", True).over(earlier).alias("_before"))
    latest = F.coalesce("_seen", "_before")
    near = F.when(latest[at] >= F.col("_at") - within, latest)
    return seen.join(opening, [*keys, "_day"], "left").select("_row.*", near.alias(name))
