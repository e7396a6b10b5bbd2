"""Counting over the label topic: fixed labels, tokens, words and frequent words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import NON_WORD_PATTERN, STOP_WORDS, word_tokens

# The animal labels the label topic carries, in report order.
ANIMAL_LABELS = ("Snake", "Ape", "Lion", "Spider", "Whale", "Tiger")


def label_table(spark, labels: Sequence[str] = ANIMAL_LABELS) -> DataFrame:
    """The fixed label list as ``position, label``."""
    return spark.createDataFrame(list(enumerate(labels, start=1)), "position int, label string")


def label_counts(values: DataFrame, labels: Sequence[str] = ANIMAL_LABELS, value_col: str = "value") -> DataFrame:
    """``position, label, count``: messages whose text equals each label exactly, zeros kept.

    The count is a map-side partial aggregation over at most ``len(labels)`` keys; the
    join to the label list then touches one small row per label.
    """
    counted = (
        values.filter(F.col(value_col).isin(list(labels)))
        .groupBy(F.col(value_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        label_table(values.sparkSession, labels)
        .join(F.broadcast(counted), "label", "left")
        .select("position", "label", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    )


def tokenize(values: DataFrame, value_col: str = "value", pattern: str = NON_WORD_PATTERN) -> DataFrame:
    """One row per word occurrence: the input's other columns, ``position`` (1-based), ``token``."""
    others = [c for c in values.columns if c != value_col]
    exploded = values.select(*others, F.posexplode(word_tokens(F.col(value_col), pattern)).alias("_pos", "token"))
    return exploded.select(*others, (F.col("_pos") + 1).cast("int").alias("position"), "token")


def words(values: DataFrame, value_col: str = "value", pattern: str = NON_WORD_PATTERN,
          stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """One row per kept word occurrence, column ``word``."""
    tokens = values.select(F.explode(word_tokens(F.col(value_col), pattern)).alias("word"))
    return tokens.filter(~F.col("word").isin(list(stop_words))) if stop_words else tokens


def word_counts(values: DataFrame, value_col: str = "value", pattern: str = NON_WORD_PATTERN,
                stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """``word, count`` over all messages, stop words left out."""
    return words(values, value_col, pattern, stop_words).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------------------------------
# Frequent words in bounded memory (Misra-Gries summaries, merged as in Agarwal et al.,
# "Mergeable Summaries", PODS 2012).
#
# A summary keeps at most k counters. Merging adds counters and, when more than k remain,
# subtracts the (k+1)-th largest value from all of them and drops those not above zero.
# Each subtraction removes at least (k+1) times its size from the total, so over all merges
# a word's counter falls short of its true count c by at most (N - sum of counters)/(k+1),
# where N is the number of words seen. Reporting e = counter + that bound gives
# c <= e <= c + N/(k+1), and every word with c > N/(k+1) is still in the summary.

_SUMMARY_SCHEMA = "word string, n long, seen long"


def _merge_summary(counts: pd.Series, k: int) -> pd.Series:
    """Cuts a counter series down to at most k entries by the Misra-Gries subtraction."""
    if len(counts) <= k:
        return counts
    cut = int(counts.nlargest(k + 1).iloc[-1])
    reduced = counts - cut
    return reduced[reduced > 0]


def _summary_frame(summary: pd.Series, seen: int) -> pd.DataFrame:
    """Counters as rows, plus one row without a word that carries the number of words seen."""
    words_part = pd.DataFrame({"word": summary.index.astype(str), "n": summary.to_numpy(dtype="int64")})
    words_part["seen"] = 0
    total = pd.DataFrame({"word": [None], "n": [0], "seen": [seen]})
    return pd.concat([words_part, total], ignore_index=True).astype({"n": "int64", "seen": "int64"})


def _summarize(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    summary = pd.Series(dtype="int64")
    seen = 0
    for batch in batches:
        seen += len(batch)
        combined = pd.concat([summary, batch["word"].value_counts()])
        summary = _merge_summary(combined.groupby(level=0).sum(), k)
    yield _summary_frame(summary, seen)


def _combined(batches: Iterator[pd.DataFrame], k: int) -> tuple[pd.Series, int]:
    counters, seen = [], 0
    for batch in batches:
        seen += int(batch["seen"].sum())
        counters.append(batch.dropna(subset=["word"]).set_index("word")["n"])
    combined = pd.concat(counters) if counters else pd.Series(dtype="int64")
    return _merge_summary(combined.groupby(level=0).sum(), k), seen


def _merge(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    summary, seen = _combined(batches, k)
    yield _summary_frame(summary, seen)


def _report(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    summary, seen = _combined(batches, k)
    yield estimates(summary, seen, k)


def frequent_word_counts(values: DataFrame, min_share: float = 0.001, value_col: str = "value",
                         pattern: str = NON_WORD_PATTERN, stop_words: Sequence[str] = STOP_WORDS,
                         fan_in: int = 16) -> DataFrame:
    """``word, count`` for every word whose count may reach ``min_share`` of all kept words.

    Each estimate e of a true count c satisfies c <= e <= c + min_share * N (always, not only
    with high probability), and every word with c >= min_share * N is listed. Each task
    keeps at most k = floor(1/min_share) counters plus one Arrow batch; summaries are merged
    in a tree, ``fan_in`` per task, so no task holds more than fan_in * k words.
    """
    k = int(1 / min_share)
    return summary_estimates(word_summary(words(values, value_col, pattern, stop_words), k, fan_in), k)


def word_summary(words_df: DataFrame, k: int, fan_in: int = 16) -> DataFrame:
    """One Misra-Gries summary of all words, merged in a tree."""
    level = partial_summaries(words_df, k)
    parts = level.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // fan_in)
        level = merged_summaries(level, k, parts)
    return level


def summary_estimates(summary: DataFrame, k: int) -> DataFrame:
    """``word, count`` as a single summary tells them."""
    return summary.mapInPandas(partial(_report, k=k), "word string, count long")


def partial_summaries(words_df: DataFrame, k: int) -> DataFrame:
    """One Misra-Gries summary per task: at most k ``word, n`` rows plus a row with ``seen``."""
    return words_df.select("word").mapInPandas(partial(_summarize, k=k), _SUMMARY_SCHEMA)


def merged_summaries(summaries: DataFrame, k: int, tasks: int) -> DataFrame:
    """Merges summaries into at most ``tasks`` summaries (one per task)."""
    return summaries.repartition(tasks).mapInPandas(partial(_merge, k=k), _SUMMARY_SCHEMA)


def estimates(summary: pd.Series, seen: int, k: int) -> pd.DataFrame:
    """``word, count`` upper estimates: counter plus the bound on what the merges removed."""
    slack = (seen - int(summary.sum())) // (k + 1)
    return pd.DataFrame({"word": summary.index.astype(str), "count": summary.to_numpy(dtype="int64") + slack})
