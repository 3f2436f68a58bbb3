"""Reading tables, writing outputs safely, and versioned tables that can be merged into.

* :func:`read_table` reads a named Parquet table with its declared schema.
* :func:`write_replacing` replaces an output folder only after the new content
  was written completely, and refuses to write over one of the job's inputs.
* :class:`VersionedTable` keeps each state of a table in its own folder and
  publishes a state by creating one small commit file, so readers always see
  a complete state and a failed merge leaves the previous state in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyflow.sources import fs
from keyflow.sources.schemas import BY_NAME


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema when keyflow knows it."""
    reader = spark.read
    if name in BY_NAME:
        reader = reader.schema(BY_NAME[name])
    return reader.parquet(table_path(data_dir, name))


class OutputOverlapsInput(ValueError):
    """Raised when an output path equals, contains or lies inside an input path."""


def _inside(child: str, parent: str) -> bool:
    return child == parent or child.startswith(parent + "/")


def check_output(spark: SparkSession, output: str, inputs: list[str]) -> None:
    """Refuse an output that equals, contains or lies inside any input path."""
    out = fs.qualify(spark, output)
    for given in inputs:
        src = fs.qualify(spark, given)
        if _inside(out, src) or _inside(src, out):
            raise OutputOverlapsInput(f"output {output!r} overlaps input {given!r}")


def input_roots(df: DataFrame) -> list[str]:
    """The files and folders that a DataFrame was told to read."""
    roots = []
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [str(paths.apply(k).toString()) for k in range(paths.size())]
    return roots


def write_replacing(
    df: DataFrame,
    output: str,
    fmt: str = "parquet",
    inputs: list[str] | None = None,
    partition_by: list[str] | None = None,
    sort_by: list | None = None,
    check: Callable[[DataFrame], None] | None = None,
    **options: str,
) -> None:
    """Replace ``output`` with the rows of ``df``.

    The rows are written in full to a new folder beside ``output``, in their
    final format.  Only then does the old output move aside and the new one into
    its place; if that fails, the old one moves back.  So a write that fails at
    any point leaves the old rows readable.  The old output stays beside the new
    one as ``_previous-<name>-<id>``, which Spark skips when it reads the parent
    folder; the caller decides when to delete it.  ``inputs`` (default: what
    ``df`` reads) must not overlap ``output``.  ``check`` gets the written rows
    before the swap; if it raises an error, the old output stays.
    """
    spark = df.sparkSession
    check_output(spark, output, inputs if inputs is not None else input_roots(df))
    parent, _, name = output.rstrip("/").rpartition("/")
    beside = f"{parent}/_{{}}-{name}-{uuid.uuid4().hex[:12]}"
    staging, previous = beside.format("staging"), beside.format("previous")
    rows = df.orderBy(*sort_by) if sort_by else df
    writer = (rows.select("value") if fmt == "text" and "value" in rows.columns else rows).write.mode("errorifexists").format(fmt).options(**options)
    try:
        (writer.partitionBy(*partition_by) if partition_by else writer).save(staging)
        if check:
            check(spark.read.format(fmt).options(**options).load(staging))
        replaced = fs.exists(spark, output)
        if replaced and not fs.rename(spark, output, previous):
            raise OSError(f"{output!r} cannot be moved aside")
        try:
            moved = fs.rename(spark, staging, output)
        except Exception:
            moved = False
        if not moved:
            if replaced:
                fs.rename(spark, previous, output)
            raise OSError(f"the new rows cannot be moved to {output!r}")
    finally:
        fs.remove_own(spark, staging)


class VersionedTable:
    """A table whose states live in separate folders and are published by commit files.

    Layout under ``path``: ``_commits/<version>`` holds the name of the data
    folder of that version; data folders are ``v<version>-<random>``.  A state
    becomes visible only when its commit file is created, after its data was
    written completely, so a partial write never counts.  Creating a commit
    file fails if another writer committed the same version first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def version(self) -> int:
        """Latest committed version, 0 when the table has none."""
        versions = sorted((int(n) for n in fs.list_names(self.spark, self._commits) if n.isdigit()), reverse=True)
        return next((v for v in versions if self._commit_record(v)), 0)

    def _commit_record(self, version: int) -> dict | None:
        import json

        text = fs.read_small_file(self.spark, f"{self._commits}/{version:020d}")
        if not text:
            return None
        text = text.strip()
        return json.loads(text) if text.startswith("{") else {"folder": text, "meta": {}}

    def data_path(self, version: int | None = None, part: str | None = None) -> str | None:
        v = self.version() if version is None else version
        if v == 0:
            return None
        record = self._commit_record(v)
        if record is None:
            return None
        base = f"{self.path}/{record['folder']}"
        return f"{base}/{part}" if part else base

    def meta(self, version: int | None = None) -> dict:
        """Metadata stored with a committed version (empty when there is none)."""
        v = self.version() if version is None else version
        record = self._commit_record(v) if v else None
        return dict(record.get("meta", {})) if record else {}

    def exists(self) -> bool:
        return self.version() > 0

    def read(self, version: int | None = None, part: str | None = None) -> DataFrame:
        where = self.data_path(version, part)
        if where is None:
            raise FileNotFoundError(f"table {self.path!r} has no committed version")
        return self.spark.read.parquet(where)

    def read_parts(self, part: str, upto: int | None = None) -> list[str]:
        """Folders of ``part`` in every committed version up to ``upto`` (for append-style parts)."""
        last = self.version() if upto is None else upto
        return [p for p in (self.data_path(v, part) for v in range(1, last + 1)) if p is not None]

    def commit(self, df: DataFrame | dict, partition_by: list[str] | None = None, meta: dict | None = None) -> int:
        """Write the next version and publish it; returns the new version.

        ``df`` is one DataFrame, or a dict of named parts written side by side
        and published together by the same commit file.
        """
        import json

        # An empty commit file, left by a stop, keeps its number.
        nxt = max((int(n) for n in fs.list_names(self.spark, self._commits) if n.isdigit()), default=0) + 1
        folder = f"v{nxt:020d}-{uuid.uuid4().hex[:12]}"
        parts = df if isinstance(df, dict) else {None: df}
        for name, frame in parts.items():
            writer = frame.write.mode("errorifexists")
            if partition_by and name is None:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(f"{self.path}/{folder}" + (f"/{name}" if name else ""))
        fs.mkdirs(self.spark, self._commits)
        record = json.dumps({"folder": folder, "meta": meta or {}})
        if not fs.write_small_file(self.spark, f"{self._commits}/{nxt:020d}", record):
            raise RuntimeError(f"table {self.path!r}: version {nxt} was committed by another writer")
        return nxt
