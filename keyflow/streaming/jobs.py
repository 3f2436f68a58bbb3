"""Structured Streaming jobs over the interaction log and the catalog change feed.

Every job reads a folder of Parquet files as a stream (``readStream`` with
``maxFilesPerTrigger``, so each micro-batch takes the next files in arrival
order), keeps its progress and operator state in a checkpoint folder, and runs
with an ``availableNow`` trigger: it processes everything present and stops.
Run again over the same checkpoint, it resumes with the files that arrived
since, without reprocessing earlier ones.

Exactly-once results come from two rules:

* Deduplication is keyed by event in Spark's own state store.  The state of an
  event is its earliest-ingested copy so far; it is part of the checkpoint, so it
  survives restarts, and no micro-batch reads what earlier ones wrote.
* Writes of a micro-batch are idempotent: appends go to a folder named by the
  batch id, which a replayed batch overwrites, and merges into stored tables
  record the last merged batch id in the same commit as the data, so a replayed
  batch is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.columns import normalise_action
from keyflow.operators import itemcf
from keyflow.plans import catalog
from keyflow.plans.pipelines import _empty_prefs, merge_preferences
from keyflow.session import run_dir
from keyflow.sources.schemas import CATALOG_CHANGES, INTERACTION_LOG
from keyflow.sources.tables import VersionedTable

# Event-time cutoff of the log (events before it are out of the span) and the
# arrival delay after which a row is routed to the late-data quarantine.
SPAN_START = "2026-01-01 00:00:00"
LATE_AFTER = "24 hours"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

LOG_COLUMNS = ["event_id", "user_id", "item_id", "action", "qty", "ts", "ingested_at", "session_id", "source", "props"]


def read_stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A folder of Parquet files as a stream, ``files_per_batch`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def run_until_caught_up(writer) -> None:
    """Start a query with an ``availableNow`` trigger and wait until it has processed all input.

    State is kept in RocksDB, which needs no more memory as more events are known.
    """
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _values(columns: list[str]) -> list[Column]:
    return [normalise_action(c).alias(c) if c == "action" else F.col(c) for c in columns]


def first_copies(log: DataFrame, columns: list[str]) -> DataFrame:
    """event_id and ``columns`` (action normalised) of each event of a streamed log, once, in the micro-batch that brings it.

    Of copies in the same micro-batch the earliest-ingested one counts; later
    micro-batches' copies are dropped.  The state of an event has a fixed size.
    """
    # Within a micro-batch the current time stays the same, also when it is run again after a stop.
    rows = log.select("event_id", "ingested_at", F.struct(*_values(columns)).alias("row"), F.current_timestamp().alias("arrived"))
    known = rows.groupBy("event_id").agg(F.min_by("row", "ingested_at").alias("row"), F.min("arrived").alias("first"), F.max("arrived").alias("last"))
    return known.where(F.col("first") == F.col("last")).select("event_id", "row.*")


def counted_copies(log: DataFrame, columns: list[str]) -> DataFrame:
    """The copy that counts for each event of a streamed log: the earliest-ingested one, whenever it arrives.

    Returns event_id, ``new`` (a struct of ``columns``, action normalised) and
    ``replaced``.  The latter is null, unless a copy that was ingested earlier arrives
    later; then it is the one that counted so far.  The state of an event holds its
    distinct copies, so ``columns`` should be few.
    """
    copy = F.struct("ingested_at", F.current_timestamp().alias("arrived"), F.struct(*_values(columns)).alias("row"))
    known = log.select("event_id", copy.alias("copy")).groupBy("event_id").agg(F.collect_set("copy").alias("copies"), F.max("copy.arrived").alias("last"))
    before = F.array_min(F.filter("copies", lambda c: c.arrived < F.col("last")))
    changes = known.select("event_id", "last", F.array_min("copies").alias("best"), before.alias("before"))
    fresh = F.col("before").isNull() | (F.col("best.ingested_at") < F.col("before.ingested_at"))
    return changes.where(fresh).select("event_id", F.col("best.row").alias("new"), F.col("before.row").alias("replaced"))


def dedup_events_to_table(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Append each event once, from its first-arriving copy, to the clean event table at ``out_dir``.

    The table is partitioned by micro-batch id.  In a log that arrives in ingestion
    order, an event's first copy is its earliest-ingested one.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    log = read_stream(spark, source_dir, INTERACTION_LOG, files_per_batch)
    copies = first_copies(log, [c for c in LOG_COLUMNS if c != "event_id"])
    run_until_caught_up(copies.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(append))
    return read_clean_events(spark, out_dir)


def read_clean_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean event table written by :func:`dedup_events_to_table`."""
    return spark.read.parquet(out_dir).select(*LOG_COLUMNS)


def _merge_once(table: VersionedTable, batch_id: int, merge: Callable[[], DataFrame]) -> None:
    """Commit ``merge()`` as the table's next version unless batch ``batch_id`` was merged already."""
    if table.meta().get("batch", -1) >= batch_id:
        return
    parts = merge()
    table.commit(parts, meta={"batch": batch_id})


def _add_totals(stored: DataFrame, delta: DataFrame) -> DataFrame:
    s = stored.select("item_id", *[F.col(c).alias(f"_s_{c}") for c in ("events", "views", "purchases")])
    j = s.join(delta, "item_id", "full")
    return j.select(
        "item_id", *[(F.coalesce(f"_s_{c}", F.lit(0)) + F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("events", "views", "purchases")]
    )


def _signed_totals(changes: DataFrame) -> DataFrame:
    """What a micro-batch adds to each item's totals, less what replaced copies had added."""
    # One pass, since a micro-batch goes through the state again at each use.
    signed = [F.struct(F.col(name).alias("row"), F.lit(sign).alias("_sign")) for name, sign in (("new", 1), ("replaced", -1))]
    rows = changes.select(F.inline(F.array(*signed))).select("row.*", "_sign").where(F.col("item_id").isNotNull())
    return rows.groupBy("item_id").agg(
        F.sum("_sign").alias("events"),
        F.sum(F.when(F.col("action") == "view", F.col("_sign")).otherwise(0)).alias("views"),
        F.sum(F.when(F.col("action") == "purchase", F.col("_sign")).otherwise(0)).alias("purchases"),
    )


def item_popularity(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Live per-item totals (distinct events, views, purchases), merged into a stored table per micro-batch.

    Each event counts once, by its earliest-ingested copy, whatever order the
    copies arrive in: a copy ingested earlier than the counted one moves the
    event's count from the old copy's item and action to its own.
    """
    table = VersionedTable(spark, table_dir)
    empty = spark.createDataFrame([], "item_id long, events long, views long, purchases long")

    def merge(batch: DataFrame, batch_id: int) -> None:
        def parts():
            stored = table.read(part="totals") if table.exists() else empty
            return {"totals": _add_totals(stored, _signed_totals(batch)).where(F.col("events") > 0)}

        _merge_once(table, batch_id, parts)

    copies = counted_copies(read_stream(spark, source_dir, INTERACTION_LOG, files_per_batch), ["item_id", "action"])
    run_until_caught_up(copies.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(merge))
    return table.read(part="totals") if table.exists() else empty


def preferences_upsert(spark: SparkSession, source_dir: str, weights: DataFrame, table_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1) -> DataFrame:
    """The user-item preference table, with each micro-batch's newly arrived events merged in.

    An event counts by its first-arriving copy.
    """
    table = VersionedTable(spark, table_dir)
    w = weights.select(normalise_action("action").alias("action"), F.col("weight").cast("long").alias("weight"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        def parts():
            clean = batch.join(w, "action").where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
            delta = itemcf.preferences(clean, with_last_ts=True)
            stored = table.read(part="prefs") if table.exists() else _empty_prefs(spark)
            return {"prefs": merge_preferences(stored, delta)}

        _merge_once(table, batch_id, parts)

    copies = first_copies(read_stream(spark, source_dir, INTERACTION_LOG, files_per_batch), ["user_id", "item_id", "action", "ts"])
    run_until_caught_up(copies.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(merge))
    return table.read(part="prefs") if table.exists() else _empty_prefs(spark)


def route_late_rows(spark: SparkSession, source_dir: str, main_dir: str, quarantine_dir: str, checkpoint_dir: str,
                    files_per_batch: int = 1) -> DataFrame:
    """Send every log row to the main sink or the late-data quarantine by its own timestamps.

    A row is late when its event time is before the span or it arrived more
    than 24 hours after it.  The route depends on the row alone; each sink is
    an exactly-once Parquet file sink with its own checkpoint.  Returns
    ``event_id, ingested_at, route`` over both sinks.
    """
    log = read_stream(spark, source_dir, INTERACTION_LOG, files_per_batch)
    late = (F.col("ts") < F.lit(SPAN_START).cast("timestamp_ntz")) | (
        F.col("ingested_at") > F.col("ts") + F.expr(f"INTERVAL {LATE_AFTER}")
    )
    for name, rows, out in (("main", log.where(~late), main_dir), ("quarantine", log.where(late), quarantine_dir)):
        run_until_caught_up(rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{checkpoint_dir}/{name}"))
    main = spark.read.schema(INTERACTION_LOG).parquet(main_dir).select("event_id", "ingested_at", F.lit("main").alias("route"))
    quarantine = spark.read.schema(INTERACTION_LOG).parquet(quarantine_dir).select(
        "event_id", "ingested_at", F.lit("quarantine").alias("route")
    )
    return main.unionByName(quarantine)


def catalog_changes_upsert(spark: SparkSession, catalog_df: DataFrame, source_dir: str, table_dir: str, checkpoint_dir: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Merge each micro-batch of the change feed into the stored catalog; the newest change per item wins.

    Changes may arrive out of ``changed_at`` order: a change only replaces the
    stored state of its item when it is newer by ``(changed_at, change_id)``,
    so late arrivals and redeliveries leave the table as the full merge would.
    """
    table = VersionedTable(spark, table_dir)
    if not table.exists():
        table.commit(catalog.catalog_state(catalog_df), meta={"batch": -1})

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_once(table, batch_id, lambda: catalog.apply_catalog_changes(table.read(), batch))

    changes = read_stream(spark, source_dir, CATALOG_CHANGES, files_per_batch)
    run_until_caught_up(changes.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge))
    return catalog.current_catalog(table.read())


def _event_time(log: DataFrame) -> DataFrame:
    """Watermarks need a zoned timestamp; the log's local times are read as UTC."""
    return log.withColumn("_t", F.to_utc_timestamp(F.col("ts").cast("timestamp"), "UTC"))


def hourly_item_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, lateness: str = "2 hours",
                       files_per_batch: int = 1) -> DataFrame:
    """Events per item and event hour, each hour emitted once it closes.

    The watermark trails the latest event time seen by ``lateness``; an hour
    is final (and appended to the Parquet sink) once the watermark passes its
    end, and rows for hours already closed are dropped.  Copies of an event
    that arrive within the lateness allowance are counted once.
    """
    log = read_stream(spark, source_dir, INTERACTION_LOG, files_per_batch).where(F.col("item_id").isNotNull())
    timed = _event_time(log).withWatermark("_t", lateness).dropDuplicatesWithinWatermark(["event_id"])
    counts = timed.groupBy(F.window("_t", "1 hour").alias("w"), "item_id").agg(F.count(F.lit(1)).alias("events"))
    out = counts.select("item_id", F.col("w.start").cast("timestamp_ntz").alias("hour_start"), "events")
    run_until_caught_up(out.writeStream.outputMode("append").format("parquet").option("path", out_dir)
                        .option("checkpointLocation", checkpoint_dir))
    return spark.read.parquet(out_dir)


def session_windows(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, gap: str = "30 minutes",
                    lateness: str = "2 hours", files_per_batch: int = 1) -> DataFrame:
    """User sessions (30 minutes of inactivity end one), appended as each session closes.

    Session windows are merged in the state store as events arrive; a session
    is emitted once the event-time watermark (latest time minus ``lateness``)
    passes its end.  Copies of an event within the lateness allowance count once.
    """
    log = read_stream(spark, source_dir, INTERACTION_LOG, files_per_batch).where(F.col("user_id").isNotNull())
    timed = _event_time(log).withWatermark("_t", lateness).dropDuplicatesWithinWatermark(["event_id"])
    sessions = timed.groupBy("user_id", F.session_window("_t", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("item_id").alias("items_est")
    )
    out = sessions.select(
        "user_id", F.col("s.start").cast("timestamp_ntz").alias("session_start"), F.col("s.end").cast("timestamp_ntz").alias("session_end"),
        "events", "items_est",
    )
    run_until_caught_up(out.writeStream.outputMode("append").format("parquet").option("path", out_dir)
                        .option("checkpointLocation", checkpoint_dir))
    return spark.read.parquet(out_dir)


def recommend_refresh(spark: SparkSession, source_dir: str, weights: DataFrame, nbrs: DataFrame, table_dir: str,
                      checkpoint_dir: str, n: int = 10, files_per_batch: int = 1) -> DataFrame:
    """Keep every active user's top-``n`` list current as interactions stream in.

    Each micro-batch merges its newly arrived events into the stored
    preference table (as :func:`preferences_upsert`), then rescores only the
    users those events belong to: their full preferences times the neighbour
    table ``nbrs`` (``item_a, rank, item_b, sim``, typically rebuilt by the
    batch recommender), seen items removed.  Their old lists are replaced in
    the same commit; other users' lists are kept.  Returns
    ``user_id, rank, item_id, score``.
    """
    table = VersionedTable(spark, table_dir)
    w = weights.select(normalise_action("action").alias("action"), F.col("weight").cast("long").alias("weight"))
    no_recs = spark.createDataFrame([], "user_id long, rank int, item_id long, score double")

    def merge(batch: DataFrame, batch_id: int) -> None:
        def parts():
            clean = batch.join(w, "action").where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
            # Saved, since a micro-batch goes through the state again at each use.
            saved = run_dir(spark, "stream-delta")
            itemcf.preferences(clean, with_last_ts=True).write.parquet(saved)
            delta = spark.read.parquet(saved)
            prefs = merge_preferences(table.read(part="prefs") if table.exists() else _empty_prefs(spark), delta)
            active = delta.select("user_id").distinct()
            active_prefs = prefs.join(active, "user_id", "left_semi")
            fresh = itemcf.top_n(itemcf.scores(itemcf.partial_scores(active_prefs, nbrs)), active_prefs, n)
            kept = table.read(part="recs").join(active, "user_id", "left_anti") if table.exists() else no_recs
            recs = kept.unionByName(fresh.select("user_id", "rank", "item_id", F.col("score").cast("double")))
            return {"prefs": prefs, "recs": recs}

        _merge_once(table, batch_id, parts)

    copies = first_copies(read_stream(spark, source_dir, INTERACTION_LOG, files_per_batch), ["user_id", "item_id", "action", "ts"])
    run_until_caught_up(copies.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(merge))
    return table.read(part="recs") if table.exists() else no_recs
