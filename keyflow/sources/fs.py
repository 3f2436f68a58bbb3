"""Small file-system helpers over the Hadoop FileSystem API, so they work on any URI
Spark can read (local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, e.g. ``file:/a/b`` for ``/a/b``."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, hsrc = _fs_and_path(spark, src)
    _, hdst = _fs_and_path(spark, dst)
    return bool(fs.rename(hsrc, hdst))


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively remove a folder this process created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_small_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small UTF-8 file as a whole; False when it exists already.

    The text goes to a temporary name first, so a stop never leaves a part of it under ``path``.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        return False
    _, draft = _fs_and_path(spark, f"{hpath.getParent().toString()}/_{hpath.getName()}-{uuid.uuid4().hex[:12]}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.exists(hpath) and fs.rename(draft, hpath):
        return True
    fs.delete(draft, False)
    return False


def read_small_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def matches_file(spark: SparkSession, pattern: str) -> bool:
    """Whether a path or pattern matches a file, or a folder that holds one; names that start with _ or . don't count."""
    fs, hpath = _fs_and_path(spark, pattern)
    found = list(fs.globStatus(hpath) or [])
    while found:
        status = found.pop()
        if str(status.getPath().getName())[:1] in "_.":
            continue
        if status.isFile():
            return True
        found += list(fs.listStatus(status.getPath()))
    return False
