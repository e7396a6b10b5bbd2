"""Tasks of topic jobs stay small when a topic is large."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from millrace.plans import jobs
from millrace.plans.sensor_batch import replay_lines
from millrace.sinks.archive import merge_readings
from millrace.sinks.topics import TopicSink
from millrace.workspace import fresh_folder
from tests.conftest import data_dir
from tests.test_plans import plan_of


def test_streams_of_a_large_topic_have_more_partitions_than_slots(spark, monkeypatch):
    tables, slots = data_dir("sf0.001"), spark.sparkContext.defaultParallelism
    assert jobs.state_partitions(spark, tables, jobs.SENSOR_TOPIC) == slots
    size = os.path.getsize(f"{tables}/sensor_topic.parquet")
    monkeypatch.setattr(jobs, "PART_BYTES", -(-size // (3 * slots)))
    assert jobs.state_partitions(spark, tables, jobs.SENSOR_TOPIC) == 3 * slots


def test_files_of_any_size_are_replayed_in_order_by_many_tasks(spark, tmp_path):
    lines = [f"line {i};" for i in range(3000)]
    for file, (start, end) in enumerate([(0, 50), (50, 1900), (1900, 1910), (1910, 3000)]):
        (tmp_path / f"part-{file}.txt").write_text("".join(f"{line}\n" for line in lines[start:end]))
    sink = TopicSink.landed(fresh_folder(spark, "replayed"), "t")
    settings = {"spark.sql.files.maxPartitionBytes": "4000", "spark.sql.files.openCostInBytes": "10"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for _ in range(2):  # the second time the topic goes on
            replay_lines(spark, str(tmp_path), sink, 3)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    rows = spark.read.parquet(sink.path).select("partition", "offset", F.col("value").cast("string")).orderBy("partition", "offset").collect()
    found = [[(r.offset, r.value) for r in rows if r.partition == p] for p in range(3)]
    assert all([offset for offset, _ in part] == list(range(len(part))) for part in found)
    halves = [[value for _, value in part] for part in found]
    assert all(part[:len(part) // 2] == part[len(part) // 2:] for part in halves)
    assert [value for part in halves for value in part[:len(part) // 2]] == lines


def test_readings_are_merged_with_one_shuffle(spark):
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame(
        [(now.date(), "a", "n", "s", "1", now, (now, "t", 0, i), 1) for i in (2, 1)],
        "event_day date, line string, NS string, SensorID string, Value string, Timestamp timestamp, "
        "first struct<broker_time: timestamp, topic: string, partition: int, offset: long>, sends long")
    merged = merge_readings(rows)
    assert plan_of(merged).count("Exchange ") == 1
    assert [(r.first.offset, r.sends) for r in merged.collect()] == [(1, 2)]


def test_merged_readings_lie_in_the_order_of_their_lines(spark):
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    lines = [f"n;s{i % 7};{i % 50};" for i in range(700)]
    rows = spark.createDataFrame(
        [(now.date(), line, "n", line[2:4], None, now, (now, "t", 0, i), 1) for i, line in enumerate(lines)],
        "event_day date, line string, NS string, SensorID string, Value string, Timestamp timestamp, "
        "first struct<broker_time: timestamp, topic: string, partition: int, offset: long>, sends long")
    found = merge_readings(rows).collect()
    assert [r.line for r in found] == sorted(set(lines))
    assert all((r.SensorID, r.Value, r.first.offset, r.sends) == (r.line[2:4], None, lines.index(r.line), lines.count(r.line)) for r in found)
