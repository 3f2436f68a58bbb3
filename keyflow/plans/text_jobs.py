"""Jobs that read text files: line scans, path patterns, line counts and the generic keyed text job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import keyed
from keyflow.plans import export
from keyflow.session import shared_dir
from keyflow.sources import text
from keyflow.sources.tables import write_replacing


def scan_named_lines(spark: SparkSession, root: str, name: str = "file_name") -> DataFrame:
    """``file_name, line_no, line`` for text files stored in ``name=<file>`` folders under ``root``."""
    lines = text.scan_lines(spark, root)
    return lines.select(F.col(name).cast("string").alias("file_name"), "line_no", "line")


def scan_named_offsets(spark: SparkSession, root: str, name: str = "file_name") -> DataFrame:
    """``file_name, offset, line`` for text files stored in ``name=<file>`` folders under ``root``."""
    lines = text.scan_line_offsets(spark, root)
    return lines.select(F.col(name).cast("string").alias("file_name"), "offset", "line")


def folder_of(path_col: str) -> F.Column:
    """Name of the folder holding a file."""
    return F.regexp_extract(F.col(path_col), r"([^/]+)/[^/]+$", 1)


def read_events_by_pattern(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Event ids written one per line into one folder per action, read by path patterns.

    Returns ``event_id, action`` with the action taken from the folder name.
    Hidden and underscore files are skipped; a pattern matching nothing raises.
    """
    lines = text.read_lines(spark, list(patterns))
    return lines.select(F.col("value").cast("long").alias("event_id"), folder_of("file_path").alias("action"))


def line_frequency(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of each distinct line string: ``line, n``."""
    return keyed.reduce_by_key(lines.select(F.col(column).alias("line")), ["line"], F.count(F.lit(1)).alias("n"))


def item_counts_text_job(spark: SparkSession, patterns: Sequence[str], output: str) -> DataFrame:
    """The generic keyed job over export text files.

    Map: each accepted ``user,item,pref`` line with no empty field becomes a
    record keyed by item.  Combine and reduce: lines, distinct users and pref
    sum per item (partial aggregation runs before the shuffle).  The result is
    checkpointed, written as ``item<TAB>lines`` text in ascending item order
    (replacing ``output``), and returned.
    """
    shared_dir(spark)
    lines = text.scan_lines(spark, list(patterns)).withColumnRenamed("file_path", "file_name")
    accepted = export.accepted_preferences(lines, positive_only=False)
    counts = keyed.reduce_by_key(
        accepted,
        ["item_id"],
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.sum("pref").cast("long").alias("pref_sum"),
    ).checkpoint()
    lines_out = counts.select(
        "item_id", F.concat_ws("\t", F.col("item_id").cast("string"), F.col("n_lines").cast("string")).alias("value")
    )
    write_replacing(lines_out, output, fmt="text", inputs=list(patterns), sort_by=[F.col("item_id")])
    return counts
