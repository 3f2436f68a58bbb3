"""The tree of shared conversation beginnings: which turns a cache or a training batch can hold once.

Sorted by their turns, conversations with the same beginning are neighbours.
Each task walks through a range of them in blocks.  A block is a padded matrix of
turn ids; where a row first differs from the one before it, new nodes of the tree
start, and each node's figures are sums over its run of rows.  Nodes that reach
over the edge of a block or range are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.ordering import store_sorted
from keyflow.operators.jobs import custom_reducer
from keyflow.session import run_dir, ship_library

# Largest number of cells of a block's matrix, but for a longer single conversation.
BLOCK_CELLS = 1 << 20
NO_CONVERSATION = np.iinfo(np.int64).max

TURNS = "array<struct<id:binary,bytes:long>>"
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{c} long" for c in FIGURES) + ", path string"


class _PrefixHashes:
    """Hashes of one conversation's beginnings of 0, 1, 2 ... turns, each computed once."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.hasher = ids, hashlib.blake2b(digest_size=16)
        self.known = [self.hasher.digest()]

    def __getitem__(self, depth: int) -> bytes:
        while len(self.known) <= depth:
            self.hasher.update(self.ids[len(self.known) - 1].tobytes())
            self.known.append(self.hasher.digest())
        return self.known[depth]


def _matrix(rows: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turn ids and sizes as matrices, padded with zeros, and the number of turns of each row."""
    turns = rows.column("turns")
    lengths = turns.value_lengths().to_numpy().astype(np.int64)
    flat = turns.flatten()
    each = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(each)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = column < width
    found = np.frombuffer(b"".join(flat.field("id").to_pylist()), np.uint64).reshape(-1, 2)
    ids, sizes = np.zeros((len(lengths), width, 2), np.uint64), np.zeros((len(lengths), width), np.int64)
    ids[each[inside], column[inside]] = found[inside]
    sizes[each[inside], column[inside]] = flat.field("bytes").to_numpy()[inside]
    return ids, sizes, lengths


def _block_nodes(rows: pa.RecordBatch, before: bool, after: bool) -> pa.RecordBatch:
    """The nodes of a block.  Its first and last row are neighbours only, if ``before`` and ``after`` say so."""
    own = slice(int(before), rows.num_rows - int(after))
    width = int(rows.column("turns").value_lengths().to_numpy()[own].max())
    ids, sizes, lengths = _matrix(rows, width)
    differs = np.ones((len(ids) + 1, width), bool)
    differs[1:-1] = np.logical_or.accumulate((ids[1:] != ids[:-1]).any(axis=2), axis=1)
    shared = width - differs.sum(axis=1)
    changed, follows = differs[:-1][own], shared[1:][own]
    shares_before, shares_after = (shared[1] if before else -1), (shared[-2] if after else -1)
    ids, sizes, lengths = ids[own], sizes[own], lengths[own]
    last_row = not after
    n, first = (rows.column(c).to_numpy()[own] for c in ("n", "first"))
    path, real = rows.column("path").slice(own.start, len(n)), n > 0
    fresh = changed & (np.arange(width) < lengths[:, None]) & real[:, None]
    leaf = real & (follows < lengths)
    if last_row:
        leaf[-1] = real[-1]
    # From each depth on: the bytes that the row's conversations hold, less those that its new nodes hold once.
    saved = np.cumsum((n[:, None] * sizes - fresh * sizes)[:, ::-1], axis=1)[:, ::-1]

    # Rows that stand at an edge or repeat a row of another range: their nodes may have further parts.
    edges = np.unique(np.concatenate(([0, len(n) - 1], np.flatnonzero(~real))))
    hashes = {row: _PrefixHashes(ids[row]) for row in edges.tolist()}
    out: list[list] = []
    upper, upper_ids, upper_keys = np.zeros(1, np.int64), np.zeros(1, np.int64), [None]
    for depth in range(width + 1):
        starts = np.zeros(1, np.int64) if depth == 0 else np.flatnonzero(changed[:, depth - 1] | (np.arange(len(n)) == 0))
        ends = np.append(starts[1:], len(n))
        sums = [np.add.reduceat(v, starts) for v in (n, fresh[:, depth] if depth < width else np.zeros(len(n)), leaf, saved[:, max(depth - 1, 0)] if width else n * 0)]
        smallest = np.minimum.reduceat(first, starts)
        keys: list[bytes | None] = [None] * len(starts)
        at = np.searchsorted(edges, starts)
        for node in np.flatnonzero((at < len(edges)) & (edges[np.minimum(at, len(edges) - 1)] < ends)).tolist():
            edge = int(edges[at[node]])
            open_before = starts[node] == 0 and shares_before >= depth
            open_after = ends[node] == len(n) and shares_after >= depth
            if depth == 0 or open_before or open_after or not real[starts[node] : ends[node]].all():
                keys[node] = hashes[edge][depth]
        parent = np.searchsorted(upper, starts, "right") - 1
        for node in np.flatnonzero((lengths[starts] >= depth) & (sums[0] > 0)).tolist():
            ends_here = lengths[starts[node]] == depth and real[starts[node]]
            above = upper_keys[parent[node]]
            known = None if depth == 0 or above is not None else int(upper_ids[parent[node]])
            out.append([keys[node], above, int(smallest[node]), depth, known, *(int(s[node]) for s in sums), path[int(starts[node])].as_py() if ends_here else None])
        upper, upper_ids, upper_keys = starts, smallest, keys
    names = [c.split()[0] for c in NODES.split(", ")]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types], names)


def _walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into blocks and find their nodes; each block also sees the row before and the row after it."""
    held, before = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        start = int(before)
        while start < rows.num_rows - 1:
            longest = np.maximum.accumulate(rows.column("turns").value_lengths().to_numpy()[start:-1])
            size = max(1, int(np.searchsorted(longest * np.arange(1, len(longest) + 1), BLOCK_CELLS, "right")))
            yield _block_nodes(rows.slice(start - before, size + 1 + before), before, True)
            start, before = start + size, True
        held = rows.slice(start - before)
    if held is not None:
        yield _block_nodes(held, before, False)


def _with_neighbours(rows: DataFrame) -> DataFrame:
    """Add to each range, as rows of no conversation, the last row of the range before and the first of the next."""
    ends = rows.groupBy("_part").agg(F.min_by("turns", "_place").alias("head"), F.max_by("turns", "_place").alias("tail"), F.max("_place").alias("last"))
    ranges = Window.orderBy("_part")
    near = ends.select("_part", F.lag("tail").over(ranges).alias("before"), "last", F.lead("head").over(ranges).alias("after"))
    first, last = F.lit(-1).cast("long"), F.col("last") + 1
    both = F.array(F.struct(first.alias("_place"), F.col("before").alias("turns")), F.struct(last.alias("_place"), F.col("after").alias("turns")))
    near = near.select("_part", F.inline(both)).where("turns is not null")
    nobody = near.withColumn("n", F.lit(0).cast("long")).withColumn("first", F.lit(int(NO_CONVERSATION))).withColumn("path", F.lit(None).cast("string"))
    return rows.unionByName(nobody)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Join conversations (conv_id, turn, role, text) into a tree by their first turns.

    A node is a distinct sequence of first turns, told apart by role and text; the
    root has none.  ``conversations`` (conv_id) may name some without turns.  Turns
    are taken in order, null first, equal ones by a hash of their content.  Null
    roles and texts are empty.  Rows without conv_id are left out; repeated rows
    are turns of their own; further columns are not read.  Without a conversation
    there is no node.

    Returns the nodes and the members.  Nodes: conv_id (the smallest that begins so),
    depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (bytes of
    text that the subtree holds less than its conversations do) and path, which
    names the whole sequence if a conversation ends there.  Members: conv_id and path.
    """
    ship_library(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    each = turns.select("conv_id", F.struct("turn", content.alias("id"), F.octet_length(text).cast("long").alias("bytes")).alias("t"))
    if conversations is not None:
        each = each.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["id"].alias("id"), t["bytes"].alias("bytes")))
    whole = each.where("conv_id is not null").groupBy("conv_id").agg(ordered.cast(TURNS).alias("turns"))
    path = F.md5(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), ""))
    members = _stored(whole.withColumn("path", path), "conversations")

    # Equal conversations are one row from here on, however many there are.
    distinct = members.groupBy("path", "turns").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"))
    rows = _with_neighbours(store_sorted(distinct, F.col("turns")))
    columns = ["turns", "n", "first", "path"]
    ranges = rows.repartition("_part").sortWithinPartitions("_part", "_place").select(*columns)
    parts = _stored(ranges.mapInArrow(_walk, NODES), "tree-parts")

    sums = [F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in FIGURES), F.max("path").alias("path")]
    joined = _stored(parts.where("key is not null").groupBy("key", "parent_key", "depth").agg(*sums), "tree-edges")
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "path"]
    under_edge = parts.where("key is null and parent_key is not null").drop("parent_conv_id").unionByName(joined.where("depth > 0"))
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    nodes = parts.where("key is null and parent_key is null").select(*columns)
    nodes = nodes.unionByName(under_edge.join(parents, "parent_key").select(*columns))
    root = joined.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns)
    return nodes.unionByName(root), members.select("conv_id", "path")


class _Digest:
    """SHA-256 over the parts of one path's list of ids, in order."""

    def __init__(self):
        self.path, self.hasher = None, hashlib.sha256()

    def add(self, records: pa.RecordBatch) -> None:
        for path, ids in zip(records.column("path").to_pylist(), records.column("ids").to_pylist()):
            self.hasher.update((ids if self.path is None else "," + ids).encode())
            self.path = path

    def finish(self) -> Iterable[tuple]:
        yield self.path, self.hasher.hexdigest()


def prefix_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_tree` with ``ends_sha256``: a digest of the ids of the conversations that end there.

    The ids are joined by commas in ascending order.  They are listed range by range
    and fed to the digest in turn, so no list has to fit into memory.
    """
    nodes, members = prefix_tree(turns, conversations)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    listed = store_sorted(members, F.col("path"), F.col("conv_id")).groupBy("path", "_part").agg(ids.alias("ids"))
    digests = custom_reducer(listed, ["path"], ["_part"], _Digest, "path string, ends_sha256 string")
    inner = nodes.where("path is null").withColumn("ends_sha256", F.sha2(F.lit(""), 256))
    return inner.unionByName(nodes.join(digests, "path")).drop("path")
