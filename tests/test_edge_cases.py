"""Texts, keys and restarts at the edges of the rules; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.functions.documents import parsed_document
from millrace.operators import workers
from millrace.sources.tables import range_predicates
from millrace.sources.topics import TopicSource
from millrace.streaming import sensor_jobs
from millrace.streaming.runner import UNTIL_CAUGHT_UP
from millrace.workspace import fresh_folder


@pytest.mark.parametrize("text, valid", [
    ('{"_id": "a"}', True), (' {"_id": "a"}\n', True), ('{"a": "]"}', True),
    ('{"_id": "a"} ] garbage }', False), ('{"_id": "a"}]}', False), ('{"a": "b"}{"a": "b"}', False),
    ('{"a": "b"},{"a": "b"}', False), ('["a"]', False), ("{", False),
])
def test_a_document_is_one_object_and_nothing_else(spark, text, valid):
    found = spark.createDataFrame([(text,)], "text string").select(parsed_document(F.col("text")).isNotNull()).first()[0]
    assert bool(found) is valid


def test_a_backslash_makes_the_next_character_ordinary(spark):
    rows = spark.createDataFrame([("1", "O'Brien"), ("2", "a%b"), ("3", "axb"), ("4", "c\\")], "ID string, LastName string")

    def found(pattern):
        return [r.ID for r in workers.find_by_pattern(rows, pattern).collect()]

    assert found("o\\'b%") == ["1"]
    assert found("a\\%b") == ["2"]
    assert found("\\a_b") == ["2", "3"]
    assert found("c\\") == ["4"]


def test_case_is_ignored_character_by_character(spark):
    rows = spark.createDataFrame([("1", "νς"), ("2", "νσ"), ("3", "ΝΣ")], "ID string, LastName string")
    assert sorted(r.ID for r in workers.find_by_value_ignore_case(rows, "LastName", "ΝΣ").collect()) == ["2", "3"]


def test_slices_are_disjoint_under_any_collation(spark):
    rows = spark.createDataFrame([("A",), ("b",), ("C",), (None,)], "k string")
    folded = rows.select(F.collate("k", "UTF8_LCASE").alias("k"))
    slices = [folded.filter(p).count() for p in range_predicates("k", ["a", "B"])]
    assert sum(slices) == 4


def _land(spark, folder, rows):
    messages = [(None, value.encode(), "t", 0, offset, dt.datetime(2026, 3, 2), 0) for offset, value in rows]
    kinds = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    spark.createDataFrame(messages, kinds).write.mode("append").parquet(folder)


def test_restart_with_nothing_new_keeps_the_averages(spark):
    folder, snapshots, checkpoint = (fresh_folder(spark, n) for n in ("quiet-topic", "snapshots", "cp"))
    _land(spark, folder, [(0, "ns=1;a;4;2026-03-02 10:00:00.000"), (1, "ns=1;a;6;2026-03-02 10:00:01.000")])
    runs = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (3, 4)]
    for run in runs:
        sensor_jobs.start_snapshot_stream(
            spark, TopicSource.landed(folder), snapshots, checkpoint, run, trigger=UNTIL_CAUGHT_UP, state_partitions=2)
    row = sensor_jobs.last_snapshot(spark, snapshots, runs[1]).select("SensorID", "Value", F.unix_seconds("Timestamp")).first()
    assert tuple(row) == ("a", "5.0", int(runs[1].timestamp()))


def test_csv_keeps_empty_and_multi_line_keys(spark):
    folder, out, checkpoint = (fresh_folder(spark, n) for n in ("csv-topic", "csv", "cp"))
    _land(spark, folder, [(0, ";a;4;2026-03-02 10:00:00.000"), (1, 'n\n"1", x;b;6;2026-03-02 10:00:01.000')])
    sensor_jobs.start_csv_average_stream(
        spark, TopicSource.landed(folder), out, checkpoint, trigger=UNTIL_CAUGHT_UP, state_partitions=2)
    assert sorted(map(tuple, sensor_jobs.read_last_csv_batch(spark, out).collect())) == [("", "a", 4.0), ('n\n"1", x', "b", 6.0)]
