"""Languages of a text, also of one that mixes several.

Each language is a distribution over hashed byte 4-grams, which gives every word a likelihood
in every language. A document is a mixture: expectation-maximisation finds the share of its words
in each language. Languages are added to the set in the order of their shares for as long as the
likelihood grows by more than a penalty that rises with the number of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.samples import bounded_sample

BUCKETS = 1 << 16
#: About so many documents of each language are learnt from.
TRAINING_ROWS = 2500
ROUNDS = 8


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the four bytes that begin at each place; white space counts as a blank, and so does the end of a text."""
    text = arrays.LOWER[data]
    text = np.where(arrays.IS_SPACE[text], np.uint8(0x20), text)
    four = text.astype(np.uint32)
    for ahead in (1, 2, 3):
        later = np.append(text[ahead:], np.full(min(ahead, len(text)), 0x20, np.uint8)).astype(np.uint32)
        for back in range(1, ahead + 1):
            last = offsets[1:] - back
            later[last[last >= 0]] = 0x20
        four |= later << np.uint32(8 * ahead)
    return (four * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _count_grams(batches):
    counts: dict[str, np.ndarray] = {}
    for rows, data, offsets in arrays.text_slices(batches):
        grams = _grams(data, offsets)
        for i, lang in enumerate(rows.column(2).to_pylist()):
            held = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            held += np.bincount(grams[offsets[i]:offsets[i + 1]], minlength=BUCKETS)
    for lang, held in counts.items():
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(held[at])],
                                         names=["lang", "bucket", "n"])


def fit_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each 4-gram bucket in them.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows with a NULL ``lang`` are ignored. About
    ``rows`` documents of each language are used, so the model's size depends on the number
    of languages alone.
    """
    known = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang").filter("lang is not null")
    counts = bounded_sample(known, "lang", rows).mapInArrow(_count_grams, "lang string, bucket long, n long")
    found = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts")).orderBy("lang").toArrow()
    table = np.full((BUCKETS, len(found)), 0.5)
    for i in range(len(found)):
        table[found["buckets"][i].values.to_numpy(), i] += found["counts"][i].values.to_numpy()
    return found["lang"].to_pylist(), np.log(table / table.sum(0)).astype(np.float32)


def _shares(likelihood: np.ndarray, words: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's language shares, starting from ``share``, and the log-likelihood they reach.

    A language that starts with share 0 stays out. Every document has a word.
    """
    counts = np.diff(words)
    for _ in range(ROUNDS):
        part = np.repeat(share, counts, axis=0)
        part *= likelihood
        part /= part.sum(1, keepdims=True)
        share = np.add.reduceat(part, words[:-1], axis=0) / counts[:, None]
    reached = np.log((np.repeat(share, counts, axis=0) * likelihood).sum(1))
    return share, np.add.reduceat(reached, words[:-1])


def mixture(likelihood: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Language shares of each document; 0 for languages outside its selected set.

    ``likelihood`` has a row per word and a column per language, all above 0; ``words`` has the
    bounds of each document's rows, and no document is empty.
    """
    counts = np.diff(words)
    languages = likelihood.shape[1]
    every, most = _shares(likelihood, words, np.full((len(counts), languages), 1 / languages))
    rank = np.argsort(np.argsort(-every, axis=1, kind="stable"), axis=1)
    penalty = np.log(np.maximum(2, counts))
    best = (rank == 0).astype(float)
    alone = np.log(likelihood[np.arange(len(likelihood)), np.repeat(every.argmax(1), counts)])
    reached = np.add.reduceat(alone, words[:-1]) - penalty
    for size in range(2, languages + 1):
        # No set of this size can beat the likelihood that all languages reach together.
        open_ = np.flatnonzero(most - size * penalty > reached)
        if not len(open_):
            break
        rows = np.repeat(words[open_], counts[open_]) + np.arange(counts[open_].sum()) - np.repeat(
            np.cumsum(counts[open_]) - counts[open_], counts[open_])
        start = np.where(rank[open_] < size, np.maximum(every[open_], 1e-6), 0)
        share, gained = _shares(likelihood[rows], np.concatenate([[0], np.cumsum(counts[open_])]),
                                start / start.sum(1, keepdims=True))
        gained -= size * penalty[open_]
        better = gained > reached[open_]
        best[open_[better]], reached[open_[better]] = share[better], gained[better]
    return best


def detect_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Predicts the languages of every text in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred`` (the language of most words), ``score`` (its share) and
    ``shares`` (every language of the selected set with its share). A text that is NULL or has no
    letter is ``und`` with score 0, and so is any text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def detect(batches):
        names, table = shared.value
        for rows, data, offsets in arrays.text_slices(batches, max(1 << 16, (4 << 20) // max(4, len(names)))):
            starts, ends, words = arrays.word_spans(data, offsets)
            letters = np.array(rows.column(2).to_pylist(), bool)
            share = np.zeros((len(rows), max(1, len(names))))
            if names and len(starts):
                # A word's 4-grams are those that begin at its bytes; the last ones reach the blank after it.
                score = np.add.reduceat(table[_grams(data, offsets)], np.stack([starts, ends], 1).ravel()[:-1], axis=0)[::2]
                score = score.astype(np.float64)
                full = np.diff(words) > 0
                share[full] = mixture(np.exp(np.maximum(score - score.max(1, keepdims=True), -30)),
                                      np.append(words[:-1][full], words[-1]))
            top = share.argmax(1)
            known = letters & (np.diff(words) > 0) & bool(names)
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array([names[t] if k else "und" for t, k in zip(top, known, strict=True)], pa.string()),
                pa.array(np.where(known, np.clip(share[np.arange(len(top)), top], 0, 1), 0.0)),
                pa.array([[(names[i], float(s[i])) for i in np.flatnonzero(s > 0)] if k else []
                          for s, k in zip(share, known, strict=True)], pa.map_(pa.string(), pa.float64())),
            ], names=["doc_id", "lang_pred", "score", "shares"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return texts.mapInArrow(detect, "doc_id long, lang_pred string, score double, shares map<string,double>")
