"""Benchmark decontamination: find test items in documents, with a number of changed words allowed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.byte_words import range_hashes, slices, window_hashes, word_ranges
from keyflow.session import ship_library

PIECE_WORDS = 5
# Shorter items are found too, but say too little to drop a document for.
LEAK_WORDS = 8
BLOCK_BYTES = 16 << 20
FILTER_BITS = 20

# Words are runs of ASCII letters, digits and bytes of other characters, so punctuation does not matter.
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def unspaced_apart(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put spaces around each character of scripts that have none between words, so that it counts as a word.

    These are Chinese and Japanese, Thai and Lao, Burmese and Khmer, by the first two bytes of a character.
    """
    second = np.append(data[1:], np.uint8(0))
    three = ((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xE0) & (second >= 0xB8) & (second <= 0xBB))
    three |= (data == 0xE1) & ((second <= 0x81) | (second == 0x9E) | (second == 0x9F))
    four = (data == 0xF0) & (second >= 0xA0)
    first = np.flatnonzero(three | four)
    if not len(first):
        return data, offsets
    spaces = np.sort(np.concatenate((first, first + 3 + four[first])))
    return np.insert(data, spaces, 0x20), offsets + np.searchsorted(spaces, offsets)


def item_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first one's row, the hashes of all words, and each text's place among them."""
    for row, data, offsets in slices(texts):
        starts, ends, first = word_ranges(*(spaced := unspaced_apart(data, offsets)), _SEPARATORS)
        (words,) = range_hashes(spaced[0], (starts, ends))
        yield row, words, first


def best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Smallest edit distance of the pattern to any run of the text, and where the first such run ends.

    Myers' bit-parallel method: bit i of ``up`` and ``down`` tells whether the
    distance rises or falls between rows i and i + 1 of the current column.
    """
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        places[word] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best, end = distance, 0
    for at, word in enumerate(text, 1):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rises, falls = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(rises & top) - bool(falls & top)
        if distance < best:
            best, end = distance, at
        rises, falls = (rises << 1) & full, (falls << 1) & full
        up, down = falls | (full & ~(diagonal | rises)), rises & diagonal
    return best, end


class PieceIndex:
    """Pieces of one length, by hash, with the items that hold them and where."""

    def __init__(self, keys: list[int], owners: list[tuple[int, int]]):
        found = np.array(keys, np.uint64)
        order = np.argsort(found, kind="stable")
        self.keys, self.owners = found[order], np.array(owners, np.int64)[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, runs: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Position of each run that equals a piece, with the piece's item and offset."""
        at = np.flatnonzero(self.maybe[runs >> np.uint64(64 - FILTER_BITS)])
        low, high = np.searchsorted(self.keys, runs[at], "left"), np.searchsorted(self.keys, runs[at], "right")
        for k in np.flatnonzero(high > low):
            for item, offset in self.owners[low[k] : high[k]].tolist():
                yield int(at[k]), item, offset


class ItemPieces:
    """Test items as word hashes, and indexes of the pieces they are cut into.

    An item of p pieces may differ in p - 1 words: with that many edits at least
    one piece stays whole, so exact hits of pieces find every match.  An item of
    fewer words than a piece is one itself.
    """

    def __init__(self, texts: list[str], min_words: int = 1):
        self.words: list[list[int]] = []
        found: dict[int, tuple[list, list]] = defaultdict(lambda: ([], []))
        for _, words, first in item_words(pa.array(texts, pa.string())):
            for a, b in zip(first[:-1], first[1:]):
                item, own = len(self.words), words[a:b]
                self.words.append(own.tolist())
                if b - a >= min_words:
                    length = min(PIECE_WORDS, int(b - a))
                    ((_, runs),) = window_hashes(own, [length])
                    keys, owners = found[length]
                    keys += runs[::length].tolist()
                    owners += [(item, at) for at in range(0, len(runs), length)]
        self.indexes = {length: PieceIndex(*found[length]) for length in sorted(found)}

    def errors_allowed(self, item: int) -> int:
        return max(0, len(self.words[item]) // PIECE_WORDS - 1)

    def matches(self, words: np.ndarray, hits: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
        """Verified matches in one document: item, edits, first word, end."""
        spans: dict[int, list[list[int]]] = defaultdict(list)
        for at, item, offset in sorted(hits, key=lambda hit: hit[0] - hit[2]):
            n, spare = len(self.words[item]), self.errors_allowed(item)
            low, high = max(0, at - offset - spare), min(len(words), at - offset + n + spare)
            if spans[item] and low < spans[item][-1][1]:
                spans[item][-1][1] = max(spans[item][-1][1], high)
            else:
                spans[item].append([low, high])
        for item, areas in spans.items():
            pattern, spare = self.words[item], self.errors_allowed(item)
            while areas:
                low, high = areas.pop()
                if high - low < len(pattern) - spare:
                    continue
                area = words[low:high].tolist()
                edits, end = best_match(pattern, area)
                if edits <= spare:
                    _, back = best_match(pattern[::-1], area[:end][::-1])
                    yield item, edits, low + end - back, low + end
                    # What stands before and after the match may hold the item again.
                    areas += [[low, low + end - back], [low + end, high]]


def _search(pieces: ItemPieces, item_ids: list[str | None]):
    ids = pa.array(item_ids, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, words, first in item_words(batch.column("text")):
                by_doc: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
                for length, runs in window_hashes(words, list(pieces.indexes)):
                    for at, item, offset in pieces.indexes[length].hits(runs):
                        doc = int(np.searchsorted(first, at, "right")) - 1
                        if at + length <= first[doc + 1]:
                            by_doc[doc].append((at - int(first[doc]), item, offset))
                for doc, hits in by_doc.items():
                    rows += [(row + doc, *match) for match in pieces.matches(words[first[doc] : first[doc + 1]], hits)]
            found = np.array(rows, np.int64).reshape(-1, 5)
            doc_ids, item_column = batch.column("doc_id").take(pa.array(found[:, 0])), ids.take(pa.array(found[:, 1]))
            columns = [doc_ids, item_column, *(pa.array(found[:, k]) for k in range(2, 5))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits", "first_word", "end_word"])

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES, min_words: int = 1) -> DataFrame:
    """Find every item of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    Both are compared as lower-case words without punctuation.  An item of n words
    matches a run of a document that differs from it in at most ``n // 5 - 1``
    inserted, missing or changed words, or in none if it has fewer than 10.  In
    scripts without spaces each character is a word.

    One row per match that does not overlap a better one of the same item: doc_id,
    item_id, edits, first_word, end_word (word positions in the document, end
    exclusive).  Documents without a match give no
    row, and neither do null or empty texts and items.  Repeated documents or
    items give a row for each.  The items go to the executors in blocks of about
    ``block_bytes``; each block is searched in all documents, so a benchmark of
    any size works in bounded memory.
    """
    spark = docs.sparkSession
    ship_library(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.lower("text").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        search = _search(ItemPieces([r.text for r in rows], min_words), [r.item_id for r in rows])
        hits = texts.mapInArrow(search, "doc_id long, item_id string, edits long, first_word long, end_word long")
        found = hits if found is None else found.unionAll(hits)
    return found.withColumn("item_id", F.col("item_id").cast(benchmark.schema["item_id"].dataType))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item of ``LEAK_WORDS`` words or more."""
    row = F.xxhash64("doc_id", "text")
    leaks = benchmark_matches(docs.select(row.alias("doc_id"), "text"), benchmark, min_words=LEAK_WORDS).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, row == F.col("_leak"), "left_anti")
