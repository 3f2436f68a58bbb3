"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.ordering import with_running_total
from keyflow.session import run_dir

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
MAX_COPIES = 3
BUDGET_SHARE = 1.0
# A row per source; with more sources than this, Spark chooses how to join them.
SENT_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES, share: float = BUDGET_SHARE) -> DataFrame:
    """Words that each source of ``sized`` (source, size) should give to the mix.

    Sources take the weights in turn, in code-point order with null last, and
    share ``share`` of all words.  None gives more than ``max_copies`` times what
    it has; what is over goes to the others by weight.  One row per source:
    source, source_size, weight, target.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    capped = sources.withColumn("weight", weight).withColumn("_cap", F.col("source_size") * max_copies)

    # At level x a source gives min(cap, x * weight).  Taking the k sources that
    # fill up first as full bounds the sum of these from above, and tightly for
    # the right k, so the level at which the budget is met is the largest over k.
    fill = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    level = F.max((F.sum("source_size").over(everything) * share - F.col("_full")) / F.col("_open")).over(everything)
    filled = capped.withColumn("_full", full).withColumn("_open", open_weight)
    return filled.select("source", "source_size", "weight", F.least(F.col("_cap").cast("double"), level * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES, share: float = BUDGET_SHARE, seed: int = 17
) -> DataFrame:
    """Decide how often each document of ``docs`` (doc_id, text, source) goes into the mix.

    Every source queues its documents in a shuffled order, again and again up to
    ``max_copies`` times.  A copy's virtual finish time is the number of words
    its source has queued up to it, divided by the source's weight.  All copies
    are sorted by finish time, and the mix ends where the words reach the budget,
    ``share`` of all words.

    Returns a column ``doc`` with the input row, and size, source_size, target
    and copies.  Null and empty texts have no words.  A null source is a source
    like the others.  Rows equal in doc_id and text are taken equally often.  An
    empty table gives an empty result.  Reruns give the same mix.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    keyed = docs.select(F.struct("*").alias("doc"), "source", place.alias("place"), word_count(F.col("text")).alias("size"))
    # Stored, so that the words of each text are counted once for all that follows.
    sized, path = keyed.select("source", "place", "size"), run_dir(docs.sparkSession, "mix")
    sized.write.parquet(path)
    sized = docs.sparkSession.read.schema(sized.schema).parquet(path)
    sources = source_targets(sized, weights, max_copies, share)

    queued = with_running_total(sized, "size", [F.col("source").asc_nulls_last(), F.col("place")], group="source")
    by_source = sources.select(F.col("source").alias("_source"), "source_size", "weight", "target")
    found = sources.agg((F.sum("source_size") * share).alias("budget"), F.count(F.lit(1)).alias("n")).first()
    budget, few = found.budget or 0, found.n <= SENT_SOURCES

    def sent(table: DataFrame) -> DataFrame:
        """A few sources go to every task, so that the rows of a large source stay spread out."""
        return F.broadcast(table) if few else table

    same_source = F.col("source").eqNullSafe(F.col("_source"))
    copies = (
        queued.join(sent(by_source), same_source)
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_copies - 1))))
        .withColumn("finish", (F.col("copy") * F.col("source_size") + F.col("running")) / F.col("weight"))
        .select("source", "place", "copy", "size", "finish")
    )
    order = [F.col("finish"), F.col("source").asc_nulls_last(), F.col("copy"), F.col("place")]
    taken = with_running_total(copies, "size", order).where(F.col("running") <= F.lit(budget))

    # A source's taken copies are the first of its queue, so the last one tells them all.
    last = taken.groupBy(F.col("source").alias("_source")).agg(F.max(F.struct("copy", "place")).alias("_last"))
    ends = by_source.join(last.withColumnRenamed("_source", "_taken"), F.col("_source").eqNullSafe(F.col("_taken")), "left").drop("_taken")
    taken_copies = F.col("_last.copy") + F.when(F.col("place") <= F.col("_last.place"), 1).otherwise(0)
    return keyed.join(sent(ends), same_source).select("doc", "size", "source_size", "target", F.coalesce(taken_copies, F.lit(0)).alias("copies"))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_sources` takes it."""
    mixed = mix_sources(docs, **options).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
