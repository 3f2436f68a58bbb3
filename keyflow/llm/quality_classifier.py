"""Text quality classifier: a linear hinge-loss model over n-gram indicators scaled by naive Bayes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.byte_words import range_hashes, slices, word_ranges
from keyflow.session import ship_library

FEATURE_BITS = 18
BYTE_GRAMS = (1, 2, 3)
REPEAT_GRAM = 6
ROWS_PER_CLASS = 3000
SMOOTHING = 1.0
COST = 1.0
EPOCHS = 15
SLOPE = 4.0
ACCEPT = 0.7


def document_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the ascending numbers of the n-grams that occur in it.

    The n-grams are those of bytes, and those of the flags that tell whether a
    word equals the one before it.  All are hashed to ``FEATURE_BITS`` bits.
    """
    shift = np.uint32(32 - FEATURE_BITS)
    for _, data, offsets in slices(texts):
        starts, ends, first = word_ranges(data, offsets)
        (words,) = range_hashes(data, (starts, ends))
        same = np.zeros(len(words), np.uint32)
        same[1:] = words[1:] == words[:-1]
        flags = np.full(max(0, len(words) - REPEAT_GRAM + 1), 1 << 30, np.uint32)
        for k in range(REPEAT_GRAM):
            flags += same[k : k + len(flags)] << np.uint32(k)
        flags = (flags * np.uint32(2654435761)) >> shift
        grams, rolled = [], np.zeros(len(data), np.uint32)
        for n in range(1, max(BYTE_GRAMS) + 1):
            rolled = (rolled[: len(data) - n + 1] << np.uint32(8)) | data[n - 1 :]
            if n in BYTE_GRAMS:
                grams.append((n, ((rolled + np.uint32(n << 24)) * np.uint32(2654435761)) >> shift))
        seen = np.zeros(1 << FEATURE_BITS, bool)
        for doc in range(len(offsets) - 1):
            for n, ids in grams:
                seen[ids[offsets[doc] : max(offsets[doc], offsets[doc + 1] - n + 1)]] = True
            seen[flags[first[doc] : max(first[doc], first[doc + 1] - REPEAT_GRAM + 1)]] = True
            found = np.flatnonzero(seen)
            seen[found] = False
            yield found.astype(np.int32)


def fit_scaled_hinge(rows: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> np.ndarray:
    """Feature weights from rows of feature numbers and labels of 1 and -1.

    Indicators are scaled by the log ratio of how often the classes have them.
    The hinge loss is then minimised by dual coordinate descent: each step solves
    for one row's multiplier, and the weights follow.
    """
    size = 1 << FEATURE_BITS
    counts = [np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == side] or [np.zeros(0, np.int64)]), minlength=size) + SMOOTHING for side in (1, -1)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    scaled = [ratio[r] / np.sqrt(max(1, len(r))) for r in rows]
    norms = np.array([max(1e-12, float(x @ x)) for x in scaled])
    weights, multipliers = np.zeros(size), np.zeros(len(rows))
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            gradient = labels[i] * float(weights[rows[i]] @ scaled[i]) - 1
            new = min(COST, max(0.0, multipliers[i] - gradient / norms[i]))
            if new != multipliers[i]:
                weights[rows[i]] += (new - multipliers[i]) * labels[i] * scaled[i]
                multipliers[i] = new
    return weights * ratio


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.array(list(document_features(batch.column("text"))), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("label"), rows], ["label", "features"])


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> np.ndarray:
    """Fit the model on at most ``rows_per_class`` labelled texts of each class.

    ``labels`` holds doc_id and quality (0 or 1).  Rows are picked by a hash of
    their id, so reruns fit the same model.  With no row of one of the classes
    the weights are zero.
    """
    ship_library(docs.sparkSession)
    usable = labels.where("doc_id is not null and quality in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("label")).distinct()
    picked = [usable.where(F.col("label") == side).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_class) for side in (0, 1)]
    chosen = picked[0].unionAll(picked[1])
    # The chosen ids are at most twice rows_per_class.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_id", "label", "text")
    table = texts.orderBy("_id", "text").select("label", "text").mapInArrow(_features, "label int, features array<int>").toArrow()
    rows = [np.asarray(x.values) for x in table.column("features")]
    sides = np.where(table.column("label").to_numpy() == 1, 1, -1)
    return fit_scaled_hinge(rows, sides) if len(set(sides)) == 2 else np.zeros(1 << FEATURE_BITS)


def _scores(model: np.ndarray, texts: pa.Array) -> np.ndarray:
    margins = np.array([model[x].sum() / np.sqrt(max(1, len(x))) for x in document_features(texts)], np.float64)
    return 1 / (1 + np.exp(-SLOPE * margins))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Score each text of ``docs`` (doc_id, text) between 0 and 1; higher is better.

    One row per input row: doc_id, score and predicted (1 from ``ACCEPT`` on).
    Only the text counts.  Null and empty texts have no n-gram and score 0.5.
    """
    ship_library(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(model.value, batch.column("text")))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def accepted_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``ACCEPT`` or more.

    A model that was fitted without rows of both classes can't judge, and is an error.
    """
    if not weights.any():
        raise ValueError("the quality model has seen labelled texts of one class at most")
    ship_library(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(model.value, batch.column("text")) >= ACCEPT))

    return docs.mapInArrow(run, docs.schema)
