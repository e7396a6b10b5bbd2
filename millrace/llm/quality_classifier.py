"""Document quality from word n-grams: logistic regression on hashed features.

A text is described by its words and word pairs, hashed into a fixed number of buckets and
weighted by their share of the text. The weights are fitted with follow-the-regularised-leader
updates: each bucket has its own learning rate, and buckets that never prove useful stay at
exactly zero. A score is a sparse dot product, so scoring is one pass with no shuffle.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.samples import bounded_sample

BUCKETS = 1 << 18
#: About so many labelled documents of each class are learnt from; a bound on memory and time.
TRAINING_ROWS = 6000
#: The features of a text have this total weight.
MASS = 20.0
#: Stands for any pair of equal words, so a repeated word counts even if it is a new one.
REPEATED = np.uint64(0x5EED) << np.uint64(46)
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of each text, and the bounds of each text's part."""
    starts, ends, words = arrays.word_spans(data, offsets)
    hashes = arrays.span_hashes(arrays.prefix_hash(data), starts, ends)
    following = np.append(hashes[1:], np.uint64(0))
    last = words[1:][words[1:] > words[:-1]] - 1
    following[last] = np.uint64(0)
    pairs = arrays.mix(hashes * np.uint64(0x100000001B3) + following)
    pairs[hashes == following] = REPEATED
    both = np.stack([hashes, pairs], axis=1).ravel()
    return (both >> np.uint64(46)).astype(np.int32), 2 * words


@arrays.frees_memory
def _training_rows(batches):
    for rows, data, offsets in arrays.text_slices(batches):
        features, bounds = _features(data, offsets)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), rows.column(2), pa.ListArray.from_arrays(bounds.astype(np.int32), features)],
            names=["doc_id", "label", "features"])


def _fit(batches, passes: int):
    """Weights from all rows of this task, the last one being the bias."""
    examples = []
    for batch in batches:
        bounds, features = batch.column(2).offsets.to_numpy(), batch.column(2).values.to_numpy()
        for row, label in enumerate(batch.column(1).to_pylist()):
            examples.append((label, *np.unique(features[bounds[row]:bounds[row + 1]], return_counts=True)))
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(passes):
        for label, buckets, counts in examples:
            at = np.append(buckets, BUCKETS)
            x = np.append(counts * (MASS / max(1, counts.sum())), 1.0)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label
            gradient = error * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    yield pa.RecordBatch.from_arrays([pa.array([weights(slice(None)).astype(np.float32).tobytes()])], names=["weights"])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS,
                passes: int = 3) -> np.ndarray:
    """Learns ``label`` (1 good, 0 bad) from the texts of the labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and the label; rows with a NULL
    label are ignored. About ``rows`` documents of each class are used, so the broadcast of
    their ids, the training task and the weights have a fixed size. Without any labelled rows all
    weights are 0, which scores every text 0.5.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    chosen = bounded_sample(known.filter("label in (0, 1)"), "label", rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    examples = texts.mapInArrow(_training_rows, "doc_id long, label int, features array<int>")
    ordered = examples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "label")
    fitted = ordered.mapInArrow(functools.partial(_fit, passes=passes), "weights binary").first()
    return np.frombuffer(fitted["weights"], np.float32) if fitted else np.zeros(BUCKETS + 1, np.float32)


def _scores(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    features, bounds = _features(data, offsets)
    total = arrays.grouped(np.add, weights[features].astype(np.float64), bounds, 0.0)
    logit = weights[BUCKETS] + MASS * total / np.maximum(1, np.diff(bounds))
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is good, for every row of ``docs``.

    A NULL, empty or blank text has no features and gets the score of the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @arrays.frees_memory
    def score(batches):
        for rows, data, offsets in arrays.text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(_scores(data, offsets, shared.value))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    column = docs.columns.index("text")

    @arrays.frees_memory
    def keep(batches):
        for rows, data, offsets in arrays.text_slices(batches, column=column):
            yield rows.filter(pa.array(_scores(data, offsets, shared.value) >= least))

    return docs.mapInArrow(keep, docs.schema)
