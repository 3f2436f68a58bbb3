"""Phrases whose words stand together more often than their parts suggest, mined length by length.

The occurrences of all phrases of one length form a relation, stored sorted by
document and position.  Joined with itself on adjacent positions, it gives the
occurrences of phrases one word longer.  These are grouped and counted, and only
the frequent groups' occurrences are stored for the next length.  A document's
occurrences stay in one row, so the join needs no shuffle; only counts travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.byte_words import byte_set, mix, range_hashes, slices, word_ranges
from keyflow.session import run_dir, ship_library

NO_LANGUAGE = "und"
PIECE_ENDS = byte_set(".,;:!?\n\v\f\r")
SEPARATORS = PIECE_ENDS | byte_set(" \t")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Occurrences handled at once in a task.
JOINED_ROWS = 1 << 17
# The filter of frequent groups has so many bits, whatever their number.
FILTER_BITS = 1 << 26
_STEP = np.uint64(0xD6E8FEB86659FD93)
# Each language's candidates are ranked in so many parts before the last ranking.
RANKING_PARTS = 64

RELATION = "lang string, seed long, at array<int>, words array<long>"


def _group_keys(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each row's language and words."""
    keys = seeds.view(np.uint64)
    for column in words.T:
        keys = mix(keys * _STEP + column.view(np.uint64))
    return keys.view(np.int64)


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    keys = keys.view(np.uint64)
    slot = (keys >> np.uint64(6)) & np.uint64(len(bits) - 1)
    return (bits[slot] >> (keys & np.uint64(63))) & np.uint64(1) == 1


def frequent_filter(groups: DataFrame) -> np.ndarray:
    """A bit for each ``key`` of ``groups``; keys that share a bit pass together, so none is lost."""
    slot = F.shiftrightunsigned("key", 6).bitwiseAND(FILTER_BITS // 64 - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("key").bitwiseAND(63).cast("int"))
    found = groups.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For runs of texts: their rows, lower-cased bytes, and each word's range, hash, position and row.

    Positions leave a gap between pieces, so words are adjacent only within one.
    """
    for row, data, offsets in slices(batch.column("text")):
        data = LOWER[data]
        starts, ends, first = word_ranges(data, offsets, SEPARATORS)
        (hashes,) = range_hashes(data, (starts, ends))
        piece = np.concatenate(([0], np.cumsum(PIECE_ENDS[data], dtype=np.int32)))[starts]
        at = np.arange(len(starts)) + np.concatenate(([0], np.cumsum(np.diff(piece) > 0)))[: len(starts)]
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        yield batch.slice(row, len(offsets) - 1), data, starts, ends, hashes.view(np.int64)[:, None], at.astype(np.int32), text


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, starts, ends, words, _, text in _words(batch):
            keys = _group_keys(rows.column("seed").to_numpy()[text], words)
            keys, one, n = np.unique(keys, return_index=True, return_counts=True)
            content = data.tobytes()
            spelled = pa.array([content[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("lang").take(pa.array(text[one])), pa.array(words[one, 0]), pa.array(keys), spelled, pa.array(n)], ["lang", "word", "key", "text", "n"])


def _relation(rows: pa.RecordBatch, at: np.ndarray, words: np.ndarray, text: np.ndarray) -> pa.RecordBatch:
    """One row for each text that has occurrences: where they are, and their words one after another."""
    kept, n = np.unique(text, return_counts=True)
    ends = np.concatenate(([0], np.cumsum(n))).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(ends * width), pa.array(flat)) for width, flat in ((1, at), (words.shape[1], words.ravel()))]
    return pa.RecordBatch.from_arrays([*(rows.column(c).take(pa.array(kept)) for c in ("lang", "seed")), *lists], ["lang", "seed", "at", "words"])


def _store_words(bits) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _, _, words, at, text in _words(batch):
                kept = _passes(bits.value, _group_keys(rows.column("seed").to_numpy()[text], words))
                yield _relation(rows, at[kept], words[kept], text[kept])

    return run


def _occurrences(batch: pa.RecordBatch, width: int) -> Iterator[tuple]:
    """Runs of a relation's rows with their occurrences' positions, words and rows."""
    ends = np.concatenate(([0], np.cumsum(batch.column("at").value_lengths().to_numpy())))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + JOINED_ROWS, "right")) - 1)
        rows = batch.slice(row, stop - row)
        words = rows.column("words").flatten().to_numpy().reshape(-1, width)
        yield rows, rows.column("at").flatten().to_numpy(), words, np.repeat(np.arange(stop - row), np.diff(ends[row : stop + 1]))
        row = stop


def _longer(batch: pa.RecordBatch, width: int) -> Iterator[tuple]:
    """Join each occurrence with the one at the next position: phrases one word longer, with their keys."""
    for rows, at, words, text in _occurrences(batch, width):
        # Positions ascend, so the next position, if it occurs, is the next row.
        left = np.flatnonzero((at[1:] == at[:-1] + 1) & (text[1:] == text[:-1]))
        joined = np.concatenate((words[left], words[left + 1, -1:]), axis=1)
        yield rows, at[left], joined, text[left], _group_keys(rows.column("seed").to_numpy()[text[left]], joined)


def _count_keys(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, keys in _longer(batch, width):
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(keys, return_counts=True))], ["key", "n"])

    return run


def _store_longer(width: int, bits) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, at, words, text, keys in _longer(batch, width):
                kept = _passes(bits.value, keys)
                yield _relation(rows, at[kept], words[kept], text[kept])

    return run


def _count_phrases(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, words, text in _occurrences(batch, width):
                keys = _group_keys(rows.column("seed").to_numpy()[text], words)
                _, one, n = np.unique(keys, return_index=True, return_counts=True)
                ends = pa.array((np.arange(len(one) + 1) * width).astype(np.int32))
                phrases = pa.ListArray.from_arrays(ends, pa.array(words[one].ravel()))
                yield pa.RecordBatch.from_arrays([rows.column("lang").take(pa.array(text[one])), phrases, pa.array(n)], ["lang", "words", "n"])

    return run


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words that occur ``min_count`` times or more in a language.

    Returns them as lang, words (hashes) and n, and the vocabulary, frequent or
    not, as lang, word (hash), text and n.
    """
    spark = docs.sparkSession
    ship_library(spark)
    total, frequent = F.sum("n").alias("n"), F.col("n") >= min_count
    lang = F.coalesce("lang", F.lit(NO_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), "text")
    counted = texts.mapInArrow(_count_words, "lang string, word long, key long, text string, n long")
    vocabulary = _stored(counted.groupBy("lang", "word", "key", "text").agg(total), "vocabulary")
    bits = spark.sparkContext.broadcast(frequent_filter(vocabulary.where(frequent)))
    relation = _stored(texts.mapInArrow(_store_words(bits), RELATION), "occurrences")
    phrases = vocabulary.where(frequent).select("lang", F.array("word").alias("words"), "n")
    for width in range(1, max_words):
        groups = relation.mapInArrow(_count_keys(width), "key long, n long").groupBy("key").agg(total).where(frequent)
        bits = spark.sparkContext.broadcast(frequent_filter(groups))
        relation = _stored(relation.mapInArrow(_store_longer(width, bits), RELATION), "occurrences")
        longer = relation.mapInArrow(_count_phrases(width + 1), "lang string, words array<long>, n long")
        phrases = phrases.unionByName(longer.groupBy("lang", "words").agg(total).where(frequent))
    return _stored(phrases, "phrases"), vocabulary


def _parts_within(words: Column) -> Column:
    """All runs of two words or more that are shorter than the phrase."""
    size = F.size(words)
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice(words, at, n))))


def _spelled(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """lang, words and ``phrase``, the words as text."""
    each = phrases.select("lang", "words", F.posexplode("words").alias("at", "word")).join(vocabulary.select("lang", "word", "text"), ["lang", "word"])
    texts = F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda w: w["text"])
    return each.groupBy("lang", "words").agg(F.array_join(texts, " ").alias("phrase"))


def phrase_collocations(docs: DataFrame, max_words: int = 4, min_count: int = 30, top: int = 2000, cover_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words of each language of ``docs`` (lang, text).

    Texts are lower-cased (A to Z) and read whole.  Phrases do not cross
    punctuation or line ends.  A phrase that occurs ``a`` times scores 2,000,000 *
    a / (l + r), rounded down, at the cut into two parts (occurring l and r times)
    where this is least; of equal cuts the first counts.  A phrase is left out if a
    longer one that holds it occurs at least ``cover_percent`` as often.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score, by
    score, then a, then phrase.  Rows without a language belong to ``und``; null
    and empty texts have no words; repeated rows count again; ids and further
    columns are not read.  Without a frequent phrase the result is empty.  Words
    are told apart by 64-bit hashes.
    """
    found, vocabulary = frequent_phrases(docs, max_words, min_count)
    candidates = found.where(F.size("words") > 1).withColumnRenamed("n", "a")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("cut")).alias("first"), F.slice("words", F.col("cut") + 1, F.size("words")).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(found.select("lang", F.col("words").alias(part), F.col("n").alias(count)), ["lang", part])
    # Decimals, as the product may not fit into 64 bits; div rounds down exactly.
    score = F.expr("cast(a as decimal(20, 0)) * cast(2000000 as decimal(7, 0)) div (cast(l as decimal(20, 0)) + r)")
    least = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    longer = candidates.where(F.size("words") > 2).select("lang", F.explode(_parts_within(F.col("words"))).alias("words"), "a")
    most = longer.groupBy("lang", "words").agg(F.max("a").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= cover_percent * F.col("a"), F.lit(False))
    kept = least.join(most, ["lang", "words"], "left").where(~covered)
    kept = kept.join(_spelled(kept.select("lang", "words"), vocabulary), ["lang", "words"]).select("lang", "phrase", "a", "best.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    leading = kept.withColumn("_rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("_rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    sizes = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
