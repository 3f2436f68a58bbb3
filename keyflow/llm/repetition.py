"""Quality rules on repeated text: how many characters lie in repeated word runs and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.byte_words import SPACE, byte_set, line_ranges, mix, range_hashes, slices, window_hashes, word_ranges
from keyflow.session import ship_library

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = byte_set("#*$%&|<>")

# Largest share of a text's word characters that may lie in later copies of an
# n-word run, by n, and in later copies of whole lines.  They lie at or above what
# the base rule allows (30% with first occurrences is some 15% without), so a short
# text may repeat one line.
MAX_RUN_SHARE = {2: 0.30, 3: 0.20, 4: 0.20, 5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
MAX_LINE_SHARE = 0.20
# Long prose repeats runs of up to 4 words by chance, so only copies that start within
# so many words of the one before count; in text made of short repeats, all do.
SHORT_RUN, NEAR_WORDS = 4, 500

MEASURES = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(), "dup_line_share": pa.float64(), "dup_run_shares": pa.list_(pa.float64())}


def _repeated(keys: np.ndarray, within: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all keys that occur more than once, and of their later occurrences (``within`` so many places of the one before)."""
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return again.astype(np.int64), again.astype(np.int64)
    again = again[np.concatenate(([True], again[1:] != again[:-1]))]
    at = np.flatnonzero(again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys)
    by_key = at[np.argsort(keys[at], kind="stable")]
    same = keys[by_key[1:]] == keys[by_key[:-1]]
    if within is not None:
        same &= np.diff(by_key) <= within
    later = by_key[1:][same]
    return at, np.sort(later)


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n words lie in runs of ``length`` words from the given starts."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)[: n + 1]
    return np.cumsum(steps[:n]) > 0


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[at])

    starts, ends, first = word_ranges(data, offsets)
    line_starts, line_ends = line_ranges(data, offsets)
    words, lines = range_hashes(data, (starts, ends), (line_starts, line_ends))
    chars_before = np.concatenate(([0], np.cumsum(((data & 0xC0) != 0x80) & ~SPACE[data], dtype=np.int64)))
    word_chars = chars_before[ends] - chars_before[starts]
    chars = np.diff(chars_before[offsets])
    n_docs, n_words = len(offsets) - 1, np.diff(first)

    # Texts have keys of their own, so that runs and lines repeat only within one.
    salts = mix(np.arange(1, n_docs + 1, dtype=np.uint64))
    line_chars = chars_before[line_ends] - chars_before[line_starts]
    full = line_chars > 0
    line_doc = np.searchsorted(offsets, line_starts[full], "right") - 1
    _, again = _repeated(lines[full] ^ salts[line_doc])
    dup_lines = np.bincount(line_doc[again], minlength=n_docs)
    dup_line_chars = np.bincount(line_doc[again], weights=line_chars[full][again], minlength=n_docs)

    word_doc = np.repeat(np.arange(n_docs), n_words)
    repeat_words, shares = np.zeros(n_docs, np.int64), []
    for n, runs in window_hashes(words, sorted({REPEAT_WINDOW, *MAX_RUN_SHARE})):
        inside = np.flatnonzero(word_doc[: len(runs)] == word_doc[n - 1 :]) if len(runs) else np.zeros(0, np.int64)
        every, later = _repeated(runs[inside] ^ salts[word_doc[inside]], NEAR_WORDS if n <= SHORT_RUN else None)
        if n == REPEAT_WINDOW:
            repeat_words = total(_covered(inside[every], n, len(words)), first)
        if n in MAX_RUN_SHARE:
            shares.append(total(word_chars * _covered(inside[later], n, len(words)), first) / np.maximum(chars, 1))
    return [n_words, chars, total(SYMBOLS[data], offsets), dup_lines, repeat_words, dup_line_chars / np.maximum(chars, 1), np.stack(shares, axis=1)]


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_measure(data, offsets) for _, data, offsets in slices(batch.column("text"))]
        if not parts:
            continue
        flat = [np.concatenate(x) for x in zip(*parts)]
        runs = pa.FixedSizeListArray.from_arrays(pa.array(flat[-1].ravel()), len(MAX_RUN_SHARE)).cast(MEASURES["dup_run_shares"])
        columns = [pa.array(x, t) for x, t in zip(flat[:-1], MEASURES.values())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, runs], ["doc_id", *MEASURES])


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Measure and judge the repetition in each text of ``docs`` (doc_id, text).

    One row per input row.  ``n_repeat_words`` counts the words in 8-word runs
    that a text holds twice or more, first occurrence included;
    ``dup_run_shares`` and ``dup_line_share`` are the shares of word characters
    in later copies of runs (of 2 to 10 words, in this order) and lines; copies of
    runs of up to 4 words count if they are near the one before.  ``base_failed`` marks
    texts that are too short or repeat too many words; ``kept`` texts pass that
    and every share's limit.  Null and empty texts have no words and fail.
    Rows are judged one by one, so repeated rows, null ids and further columns
    change nothing.  Texts are read whole.
    """
    ship_library(docs.sparkSession)
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, dup_line_share double, dup_run_shares array<double>"
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_measure_batches, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    repetitive = F.col("dup_line_share") > MAX_LINE_SHARE
    for k, limit in enumerate(MAX_RUN_SHARE.values()):
        repetitive = repetitive | (F.col("dup_run_shares")[k] > limit)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & ~repetitive)
