"""Exact similarity join of documents on the Jaccard index of their word shingles.

Two steps bring together all documents that can link, without comparing all pairs.

1. Documents of similar size meet in a size region.  There the space of shingle
   hashes is cut into one class more than two linked documents can differ in, so
   they agree on all shingles of at least one class.  Documents that agree on a
   class and whose sketches do not rule out a link are joined into blocks.
2. Each block is a small metric space under the Jaccard distance.  Pivots cut it
   into Voronoi regions, the triangle inequality tells which other regions a
   document's links can reach, and regions join recursively.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.byte_words import mix, range_hashes, slices, window_hashes, word_ranges
from keyflow.operators.graph import connected_components
from keyflow.session import run_dir, ship_library

SHINGLE_WORDS = 5
LINK_PERCENT = 80

REGION_GROWTH = 1.5
SKETCH_WORDS, LONGEST_SKETCH = 8, 1024
PAIRED_GROUP = 20_000
SMALL_GROUP = 32
BLOCK_SHINGLES = 4_000_000
LEAF = 64
PIVOTS = 8

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_REGIONS = np.unique(np.ceil(REGION_GROWTH ** np.arange(90)).astype(np.int64))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Ascending hashes of each text's distinct shingles; a shorter text is one shingle, an empty one has none."""
    for _, data, offsets in slices(texts):
        data = _LOWER[data]
        starts, ends, first = word_ranges(data, offsets)
        (words,) = range_hashes(data, (starts, ends))
        ((_, runs),) = window_hashes(words, [shingle_words])
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= shingle_words:
                yield np.unique(runs[a : b - shingle_words + 1])
            else:
                *_, (_, whole) = window_hashes(words[a:b], [max(1, b - a)])
                yield mix(whole + np.uint64(b - a))


def class_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the classes of a shingle set, such that linked sets share at least one.

    The set takes part in the region of its own size, and in the next one if it
    can link with a set of that size.
    """
    own = int(np.searchsorted(_REGIONS, len(shingles), "right")) - 1
    regions = [own, own + 1] if 100 * len(shingles) >= percent * _REGIONS[own + 1] else [own]
    found = []
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))
    for region in regions:
        differing = (100 - percent) * 2 * (int(_REGIONS[region + 1]) - 1) // (100 + percent)
        spare = differing // 8
        classes = differing + 1 + spare
        cuts = np.searchsorted(shingles >> np.uint64(32), (np.arange(classes + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(classes))
        cuts[-1] = len(shingles)
        # Linked sets agree on spare + 1 classes.  Unless more than spare are empty, one of these is not.
        used = np.diff(cuts) > 0
        if classes - np.count_nonzero(used) > spare:
            used[:] = True
        number = np.flatnonzero(used).astype(np.uint64) + np.uint64(region << 40)
        found.append(mix((sums[cuts[1:]] - sums[cuts[:-1]])[used] + mix(number)))
    return np.concatenate(found)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of shingles falls on them, so sets differ in no fewer shingles than bits.

    Larger sets get more bits, as a full sketch no longer tells sets apart.
    """
    words = SKETCH_WORDS
    while words < LONGEST_SKETCH and 64 * words < len(shingles):
        words *= 2
    odd = np.bincount((shingles % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def folded(sketches: pa.ListArray, words: int) -> np.ndarray:
    """Sketches as rows of ``words`` numbers each; longer ones are folded, which keeps what their bits tell."""
    lengths, starts = np.diff(sketches.offsets.to_numpy()), sketches.offsets.to_numpy()[:-1]
    values = sketches.values.to_numpy().view(np.uint64)
    rows = np.zeros((len(sketches), words), np.uint64)
    for length in np.unique(lengths):
        (at,) = np.nonzero(lengths == length)
        parts = values[starts[at][:, None] + np.arange(length)].reshape(len(at), -1, words)
        rows[at] = np.bitwise_xor.reduce(parts, axis=1)
    return rows


def _describe(shingle_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            keys, sizes, sketches, signatures = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), shingle_words):
                key = int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else None
                keys.append(key)
                sizes.append(len(shingles))
                sketches.append(parity_sketch(shingles))
                # Copies that one task meets need the signatures once.
                signatures.append(None if key is None or key in known else class_signatures(shingles, percent).view(np.int64))
                known.add(key)
            longs = pa.list_(pa.int64())
            columns = [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sketches, longs), pa.array(signatures, longs)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *columns], ["doc_id", "text_hash", "set_key", "n_shingles", "sketch", "signatures"])

    return run


def _stars(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value that occurs in the pairs, and the smallest one that it is connected to."""
    nodes, (a, b) = np.unique(pairs, return_inverse=True)
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before, least = label.copy(), np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
    return nodes, nodes[label]


def _possible_links(percent: int):
    """Join sets in the same class whose sizes and sketches allow a link; rows come ordered by class.

    Gives each set once with one that it is connected to, however many pairs there are.
    """

    def near(size: np.ndarray, sketch: np.ndarray, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
        differ = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
        alike = 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
        return alike & ((100 + percent) * differ <= (100 - percent) * (size[a] + size[b]))

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        """Links of whole classes, searched with sketches of the shortest length in each class."""
        found = [np.zeros((2, 0), np.int64)]
        if rows.num_rows:
            group = rows.column("signature").to_numpy()
            starts = np.flatnonzero(np.concatenate((np.ones(1, bool), group[1:] != group[:-1])))
            words = np.minimum.reduceat(pc.list_value_length(rows.column("sketch")).to_numpy(), starts)
            words = np.repeat(words, np.diff(np.append(starts, len(group))))
            for length in np.unique(words):
                found += alike(rows.filter(pa.array(words == length)), int(length))
        src, dst = _stars(np.concatenate(found, axis=1))
        return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    def alike(rows: pa.Table, words: int) -> list[np.ndarray]:
        group, key, size = (rows.column(c).to_numpy() for c in ("signature", "set_key", "n_shingles"))
        sketch = np.concatenate([folded(chunk, words) for chunk in rows.column("sketch").chunks])
        found = []
        starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(group)), bool), group[1:] != group[:-1])))
        rows_of = np.diff(np.append(starts, len(group)))
        for start, n in zip(starts[rows_of > SMALL_GROUP], rows_of[rows_of > SMALL_GROUP]):
            # Each row in turn meets all others, unless it is already connected to the first one.
            members = np.arange(start, start + n)
            joined = np.zeros(n, bool)
            for i in range(n):
                if not joined[i]:
                    reached = near(size, sketch, members[i], members)
                    if i == 0 or (joined & reached).any():
                        joined |= reached
                    found.append(np.stack((np.full(reached.sum(), key[members[i]]), key[members[reached]])))
        small = np.flatnonzero(np.repeat(rows_of <= SMALL_GROUP, rows_of))
        for step in range(1, SMALL_GROUP):
            a, b = small[:-step], small[step:]
            same = group[a] == group[b]
            a, b = a[same], b[same]
            if not len(a):
                break
            linked = near(size, sketch, a, b)
            found.append(np.stack((key[a[linked]], key[b[linked]])))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            groups = rows.column("signature").to_numpy()
            last = int(np.flatnonzero(groups == groups[-1])[0])
            yield pairs(rows.slice(0, last))
            rest = rows.slice(last)
        if rest is not None:
            yield pairs(rest)

    return run


class MetricBlock:
    """Links among a list of shingle sets, found by pivots; ``label`` numbers the connected sets."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.reach = percent, 1 - percent / 100
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.concatenate(([0], np.cumsum(self.sizes)))
        _, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(self.codes) + 1, bool)
        self.label = np.arange(len(sets))
        self.join(np.argsort(self.sizes, kind="stable"))

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """Number of shingles that one set shares with each of the others."""
        own = self.codes[self.ends[one] : self.ends[one + 1]]
        self.marked[own] = True
        sizes = self.sizes[others]
        begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        at = np.arange(int(sizes.sum())) + np.repeat(self.ends[others] - begins, sizes)
        counts = np.add.reduceat(self.marked[self.codes[at]], begins, dtype=np.int64)
        self.marked[own] = False
        return counts

    def link(self, one: int, others: np.ndarray) -> np.ndarray:
        """Join one set with those of the others that it links with; returns all distances."""
        both = self.shared(one, others)
        union = self.sizes[one] + self.sizes[others] - both
        linked = self.label[others[100 * both >= self.percent * union]]
        self.label[np.isin(self.label, linked)] = self.label[one]
        return 1 - both / union

    def join(self, members: np.ndarray) -> None:
        """Find the links among members, which are ordered by size."""
        if len(members) > LEAF:
            pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
            distance = np.stack([self.link(p, members) for p in pivots])
            # If x links with y, x is no further from y's pivot than from its own, but for twice the reach of a link.
            window = distance <= distance.min(axis=0) + 2 * self.reach + 1e-9
            if window.sum() <= 2 * len(members) and window.sum(axis=1).max() <= len(members) / 2:
                for inside in window:
                    self.join(members[inside])
                return
        self.compare(members)

    def compare(self, members: np.ndarray) -> None:
        """Compare each member with the larger ones that it can link with and is not connected to yet."""
        sizes = self.sizes[members]
        tops = np.searchsorted(sizes, sizes * 100 // self.percent, "right")
        for i, top in enumerate(tops):
            others = members[i + 1 : top]
            others = others[self.label[others] != self.label[members[i]]]
            if len(others):
                self.link(members[i], others)


def _join_block(shingle_words: int, percent: int):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        keys = rows.column("set_key").to_numpy()
        texts = rows.column("text").chunk(0)
        labels = MetricBlock(list(shingle_sets(texts, shingle_words)), percent).label
        return pa.table({"src": pa.array(keys), "dst": pa.array(keys[labels])})

    return run


def jaccard_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = LINK_PERCENT) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) that are linked by shared shingles.

    A text's set holds its distinct runs of ``shingle_words`` words, with A-Z
    lower-cased.  Two texts link if they share at least ``percent`` percent of the
    union of their sets; groups are what links connect.  The result is exact, but
    for collisions of 64-bit hashes.

    One row per input row: doc_id, n_shingles and component_id, the smallest
    doc_id of the group.  A text of fewer words is one shingle.  Null and empty
    texts have none and stay alone.  A null doc_id is never a component's id,
    unless the group has no other.  Repeated rows share a group.
    """
    spark = docs.sparkSession
    ship_library(spark)
    folder = run_dir(spark, "jaccard")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    schema = "doc_id long, text_hash long, set_key long, n_shingles long, sketch array<long>, signatures array<long>"
    sets = stored(texts.mapInArrow(_describe(shingle_words, percent), schema), "sets")

    # Classes on which more than one distinct set agrees.  Those on which the same sets agree count as one: they
    # are named by their members, with sums of half keys, which can't overflow.
    same = Window.partitionBy("signature")
    classes = sets.select("set_key", F.explode("signatures").alias("signature"))
    low, high = F.col("set_key").bitwiseAND(0xFFFFFFFF), F.shiftright("set_key", 32)
    members = {"first": F.min("set_key"), "last": F.max("set_key"), "rows": F.count(F.lit(1)), "low": F.sum(low), "high": F.sum(high)}
    counted = classes.select("set_key", *(value.over(same).alias(name) for name, value in members.items()))
    named = counted.where("first < last").select(F.xxhash64(*members).alias("signature"), "set_key", "first", "rows")
    agreeing = stored(named.distinct(), "classes")

    # Classes are searched under the sketches' test.  Those too large for one task are joined as a whole, which takes a row for each set.
    known = sets.where("signatures is not null").groupBy("set_key").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    small = agreeing.where(F.col("rows") <= PAIRED_GROUP).select("signature", "set_key").join(known, "set_key")
    paired = small.repartition("signature").sortWithinPartitions("signature").mapInArrow(_possible_links(percent), "src long, dst long")
    whole = agreeing.where(F.col("rows") > PAIRED_GROUP).select(F.col("set_key").alias("src"), F.col("first").alias("dst"))
    edges = stored(paired.unionByName(whole).where("src <> dst").distinct(), "edges")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    blocks = connected_components(ends, edges).withColumnRenamed("node", "set_key").withColumnRenamed("component", "block")

    # One document stands for all copies.  A block too large for one task is cut by size, and a set also
    # joins the sizes above its own that it can link with.  What is still too large is cut into tiles, and
    # each pair of tiles is a task.
    copies = sets.where("set_key is not null").groupBy("set_key").agg(F.min(F.struct("doc_id", "text_hash")).alias("one"), F.first("n_shingles").alias("n_shingles"))
    members = blocks.join(copies, "set_key")
    totals = members.groupBy("block").agg(F.sum("n_shingles").alias("total"))

    def size_region(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(REGION_GROWTH))

    reached = F.sequence(size_region(F.col("n_shingles")), size_region(F.col("n_shingles") * 100 / percent + 1e-6))
    regions = F.when(F.col("total") <= BLOCK_SHINGLES, F.array(F.lit(-1).cast("long"))).otherwise(reached)
    parts = members.join(totals, "block").withColumn("region", F.explode(regions))
    weights = parts.groupBy("block", "region").agg(F.ceil(2 * F.sum("n_shingles") / BLOCK_SHINGLES).alias("tiles"))
    tiles = F.when(F.col("tiles") <= 2, 1).otherwise(F.col("tiles"))
    own = F.pmod(F.xxhash64("set_key"), tiles)
    task = ["block", "region", "tile", "with"]
    tiled = parts.join(weights, ["block", "region"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    placed = tiled.select("set_key", "block", "region", F.least("own", "other").alias("tile"), F.greatest("own", "other").alias("with"), F.col("one.doc_id").alias("_id"), F.col("one.text_hash").alias("_hash"))
    same_text = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    sides = texts.join(placed.hint("shuffle_hash"), same_text).select(*task, "set_key", "text")
    links = stored(sides.groupBy(*task).applyInArrow(_join_block(shingle_words, percent), "src long, dst long").where("src <> dst"), "links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = connected_components(ends, links).withColumnRenamed("node", "set_key")

    grouped = sets.select("doc_id", "set_key", "n_shingles").join(groups, "set_key", "left").withColumn("_group", F.coalesce("component", "set_key"))
    # Stored, so that the join reads plain shuffles, of which Spark can split a group with very many copies.
    smallest = stored(grouped.where("_group is not null").groupBy(F.col("_group").alias("_of")).agg(F.min("doc_id").alias("smallest")), "smallest")
    return grouped.join(smallest, F.col("_group") == F.col("_of"), "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = LINK_PERCENT) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, left of each group of near duplicates.

    Rows that share a doc_id stay or go together, and rows without one stay.
    """
    groups = jaccard_components(docs, shingle_words, percent)
    spare = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_spare")).distinct()
    return docs.join(spare.hint("shuffle_hash"), docs["doc_id"] == F.col("_spare"), "left_anti")
