"""Remove repeated passages of three or more lines across a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove later copies of passages that fill at least three consecutive lines.

    Every three lines in a row, overlapping, form a window.  Where a window
    occurs more than once in ``docs`` (doc_id, text), the occurrence with the
    smallest doc_id and line stays; the lines under the others are removed, and
    windows that overlap or touch remove one longer passage.  A later
    window leaves the lines that it shares with its own first occurrence.

    One row per input row: doc_id, text (without the removed lines), n_lines and
    n_removed.  Windows without a letter or digit do not count.  Texts of fewer
    than three lines, null and empty texts stay as they are.  Rows equal in
    doc_id and text are one document: none of them is a later copy of another.
    A null doc_id comes first.
    """
    lines = F.split("text", "\n")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_hash"))
    starts = F.sequence(F.lit(1), F.size("_lines") - (WINDOW_LINES - 1))
    window = F.transform(starts, lambda at: F.xxhash64(*(F.element_at("_lines", at + k) for k in range(WINDOW_LINES))))
    full = F.transform(starts, lambda at: F.concat(*(F.element_at("_lines", at + k) for k in range(WINDOW_LINES))).rlike(r"[\p{L}\p{N}]"))
    windows = (
        keyed.select("doc_id", "_hash", lines.alias("_lines"))
        .where(F.size("_lines") >= WINDOW_LINES)
        .select("doc_id", "_hash", F.posexplode(F.arrays_zip(window.alias("window"), full.alias("full"))).alias("line", "_w"))
        .where("_w.full")
        .select(F.col("_w.window").alias("window"), F.struct("doc_id", "_hash", "line").alias("place"))
    )
    repeated = windows.groupBy("window").agg(F.min("place").alias("_first"), F.max("place").alias("_last")).where("_first < _last")
    later = windows.join(repeated, "window").where("place > _first")
    same_text = F.col("place.doc_id").eqNullSafe(F.col("_first.doc_id")) & (F.col("place._hash") == F.col("_first._hash"))
    after_first = F.when(same_text, F.greatest("place.line", F.col("_first.line") + WINDOW_LINES)).otherwise(F.col("place.line"))
    span = F.struct(after_first.alias("from"), (F.col("place.line") + (WINDOW_LINES - 1)).alias("to"))
    covered = later.groupBy(F.col("place.doc_id").alias("_id"), F.col("place._hash").alias("_text")).agg(F.collect_set(span).alias("_spans"))

    own = keyed["doc_id"].eqNullSafe(F.col("_id")) & (keyed["_hash"] == F.col("_text"))
    positions = F.flatten(F.transform("_spans", lambda span: F.sequence(span["from"], span["to"])))
    numbered = F.transform(lines, lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    removed = F.array_distinct(positions)
    gone = F.map_from_arrays(removed, F.transform(removed, lambda _: F.lit(True)))
    left = F.filter(numbered, lambda x: ~F.map_contains_key(F.col("_gone"), x["at"]))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda x: x["line"]), "\n"))
    return (
        keyed.join(covered.withColumn("_gone", gone).hint("shuffle_hash"), own, "left")
        .select("doc_id", text.alias("text"), F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size(F.map_keys("_gone")), F.lit(0)).alias("n_removed"))
    )
