"""Label and word counts on small inputs, and the frequent-word bound on the topic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.operators import counts
from millrace.plans import jobs
from tests.conftest import data_dir


def values(spark, items):
    return spark.createDataFrame([(v,) for v in items], "value string")


def test_labels_are_exact_and_zeros_reported(spark):
    got = [tuple(r) for r in counts.label_counts(values(spark, ["Ape", "Ape", "ape", "Tiger", "Cat", None, "Ape "])).orderBy("position").collect()]
    assert got == [(1, "Snake", 0), (2, "Ape", 2), (3, "Lion", 0), (4, "Spider", 0), (5, "Whale", 0), (6, "Tiger", 1)]


def test_words_split_at_non_ascii(spark):
    got = {r.word: r["count"] for r in counts.word_counts(values(spark, [", The cat, the CAT; Löwe!", None])).collect()}
    assert got == {"cat": 2, "l": 1, "we": 1}


def test_tokens_keep_positions_and_the(spark):
    df = spark.createDataFrame([(1, " The  big_cat 42 "), (2, None), (3, "")], "id int, value string")
    got = [(r.id, r.position, r.token) for r in counts.tokenize(df).orderBy("id", "position").collect()]
    assert got == [(1, 1, "the"), (1, 2, "big_cat"), (1, 3, "42")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_words_bound(spark, folder):
    exact = {r.word: r["count"] for r in jobs.count_words(spark, data_dir(folder)).collect()}
    total = sum(exact.values())
    estimates = {r.word: r["count"] for r in jobs.count_frequent_words(spark, data_dir(folder)).collect()}
    for word, c in exact.items():
        if c >= 0.001 * total:
            assert word in estimates
    for word, e in estimates.items():
        assert word in exact
        assert exact[word] <= e <= exact[word] + 0.001 * total


def test_frequent_words_merge_tree(spark):
    """Many partitions force several merge levels; the bound still holds."""
    words = [f"w{i % 50}" for i in range(3000)] + [f"rare{i}" for i in range(4000)]
    df = values(spark, words).repartition(40)
    exact = Counter(words)
    got = {r.word: r["count"] for r in counts.frequent_word_counts(df, min_share=0.01, fan_in=4).collect()}
    total = len(words)
    for word, c in exact.items():
        if c >= 0.01 * total:
            assert word in got
    for word, e in got.items():
        assert exact[word] <= e <= exact[word] + 0.01 * total


def test_frequent_words_stream_keeps_the_bound(spark):
    import os

    from millrace.sinks.tables import VersionedTable
    from millrace.sources.topics import TopicSource
    from millrace.streaming.runner import UNTIL_CAUGHT_UP
    from millrace.streaming.topic_jobs import start_frequent_word_stream
    from millrace.workspace import fresh_folder

    folder = fresh_folder(spark, "split-labels")
    spark.read.parquet(f"{data_dir('sf0.01')}/label_topic.parquet").repartitionByRange(4, "timestamp").write.parquet(folder)
    root = fresh_folder(spark, "frequent")
    start_frequent_word_stream(spark, TopicSource.landed(folder), root, fresh_folder(spark, "cp"),
                               min_share=0.001, trigger=UNTIL_CAUGHT_UP, max_files_per_trigger=1)
    table = VersionedTable(spark, root)
    assert len(table.versions()) == 4
    got = {r.word: r["count"] for r in table.read().collect()}
    exact = {r.word: r["count"] for r in jobs.count_words(spark, data_dir("sf0.01")).collect()}
    total = sum(exact.values())
    for word, c in exact.items():
        if c >= 0.001 * total:
            assert word in got
    for word, e in got.items():
        assert exact[word] <= e <= exact[word] + 0.001 * total
