"""Streams over topic folders that grow file by file: equal to batch, resumable, late rows kept."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from millrace.plans import jobs
from millrace.sinks.tables import KeyedTable, VersionedTable
from millrace.sources.topics import OFFSET_BLOCK, TOPIC_SCHEMA, TopicSource
from millrace.streaming import sensor_jobs, topic_jobs
from millrace.streaming.runner import UNTIL_CAUGHT_UP
from millrace.workspace import fresh_folder
from tests.conftest import assert_same_rows, data_dir, spark_rows

RUN = dt.datetime(2026, 3, 9, 12, 0, tzinfo=dt.timezone.utc)


def land(spark, folder, name, rows):
    """Writes topic messages (partition, offset, value text) as one more file of a landed topic."""
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [(None, v.encode() if v is not None else None, "t", p, o, ts, 0) for p, o, v in rows]
    spark.createDataFrame(data, TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_late_reading_still_counts(spark):
    folder = fresh_folder(spark, "late-topic")
    source = TopicSource.landed(f"{folder}/*/*.parquet")
    snapshots, checkpoint = fresh_folder(spark, "snapshots"), fresh_folder(spark, "checkpoint")
    for i, (value, time) in enumerate([(10, "12:00"), (20, "12:01"), (60, "08:00")]):
        land(spark, folder, f"b{i}", [(0, i, f"n1;temp;{value};2019-03-25 {time}:00.000")])
        sensor_jobs.start_snapshot_stream(spark, source, snapshots, checkpoint, RUN, trigger=UNTIL_CAUGHT_UP)
    history = sensor_jobs.read_snapshots(spark, snapshots).orderBy("batch_id").collect()
    assert [r.Value for r in history] == ["10.0", "15.0", "30.0"]
    assert {r.Timestamp for r in history} == {RUN.replace(tzinfo=None)}


def test_copies_count_once_across_batches(spark):
    folder = fresh_folder(spark, "copies-topic")
    source = TopicSource.landed(f"{folder}/*/*.parquet")
    table_root, checkpoint = fresh_folder(spark, "keyed"), fresh_folder(spark, "checkpoint")
    land(spark, folder, "b0", [(0, 0, "n1;s;10;2019-03-25 12:00:00.000")])
    sensor_jobs.start_keyed_average_stream(spark, source, table_root, checkpoint, trigger=UNTIL_CAUGHT_UP)
    land(spark, folder, "b1", [(0, 0, "n1;s;10;2019-03-25 12:00:00.000"), (0, 1, "n1;s;20;2019-03-25 12:00:00.000")])
    sensor_jobs.start_keyed_average_stream(spark, source, table_root, checkpoint, trigger=UNTIL_CAUGHT_UP)
    assert [tuple(r) for r in sensor_jobs.average_table(spark, table_root).read().collect()] == [("n1", "s", 15.0)]


def test_stream_in_several_batches_equals_batch(spark):
    tables = data_dir("sf0.001")
    folder = fresh_folder(spark, "split-topic")
    spark.read.parquet(f"{tables}/sensor_topic.parquet").repartitionByRange(5, "timestamp").write.parquet(folder)
    snapshots = fresh_folder(spark, "snapshots")
    sensor_jobs.start_snapshot_stream(spark, TopicSource.landed(folder), snapshots, fresh_folder(spark, "cp"), RUN,
                                      trigger=UNTIL_CAUGHT_UP, max_files_per_trigger=1)
    history = sensor_jobs.read_snapshots(spark, snapshots)
    assert history.select("batch_id").distinct().count() == 5
    last = sensor_jobs.last_snapshot(spark, snapshots, RUN)
    batch = jobs.average_sensor_topic(spark, tables).select(
        "NS", "SensorID", F.col("AvgValue").cast("string").alias("Value"), F.lit(RUN).cast("timestamp").alias("Timestamp")
    )
    assert_same_rows(spark_rows(last), spark_rows(batch))


def test_consumer_resumes_and_new_consumer_starts_over(spark):
    folder = fresh_folder(spark, "consumer-topic")
    source = TopicSource.landed(f"{folder}/*/*.parquet")
    positions, deliveries = fresh_folder(spark, "positions"), fresh_folder(spark, "deliveries")
    land(spark, folder, "b0", [(0, 0, "Ape"), (0, 1, "Lion"), (0, 1, "Lion")])
    topic_jobs.consume(spark, source, "c", positions, deliveries, trigger=UNTIL_CAUGHT_UP)
    land(spark, folder, "b1", [(0, 2, "Tiger"), (1, 0, None)])
    topic_jobs.consume(spark, source, "c", positions, deliveries, trigger=UNTIL_CAUGHT_UP)
    topic_jobs.consume(spark, source, "other", positions, deliveries, trigger=UNTIL_CAUGHT_UP)
    first = sorted((r.partition, r.offset, r.value) for r in topic_jobs.delivered(spark, deliveries, "c").collect())
    second = sorted((r.partition, r.offset, r.value) for r in topic_jobs.delivered(spark, deliveries, "other").collect())
    assert first == second == [(0, 0, "Ape"), (0, 1, "Lion"), (0, 2, "Tiger"), (1, 0, None)]


def test_label_counts_stream_keeps_zero_rows(spark):
    folder = fresh_folder(spark, "label-topic")
    source = TopicSource.landed(f"{folder}/*/*.parquet")
    root, checkpoint = fresh_folder(spark, "labels"), fresh_folder(spark, "checkpoint")
    land(spark, folder, "b0", [(0, 0, "Ape"), (0, 1, "Tiger"), (0, 1, "Tiger"), (0, 2, "tiger")])
    topic_jobs.start_label_count_stream(spark, source, root, checkpoint, trigger=UNTIL_CAUGHT_UP)
    got = [tuple(r) for r in VersionedTable(spark, root).read().orderBy("position").collect()]
    assert got == [(1, "Snake", 0), (2, "Ape", 1), (3, "Lion", 0), (4, "Spider", 0), (5, "Whale", 0), (6, "Tiger", 1)]


def test_word_count_upsert_keeps_other_rows(spark):
    folder = fresh_folder(spark, "word-topic")
    land(spark, folder, "b0", [(0, 0, "test The test"), (0, 1, "Test")])
    table = KeyedTable(spark, fresh_folder(spark, "words"), ["word"])
    table.put(spark.createDataFrame([("test", 7), ("Test", 1), ("old", None)], "word string, counts int"))
    topic_jobs.start_word_count_upsert_stream(spark, TopicSource.landed(f"{folder}/*/*.parquet"), table,
                                              fresh_folder(spark, "cp"), trigger=UNTIL_CAUGHT_UP)
    assert sorted(tuple(r) for r in table.read().collect()) == sorted([("test", 3), ("Test", 1), ("old", None)])


def test_custom_snapshot_writer_gets_stamped_batches(spark):
    folder = fresh_folder(spark, "writer-topic")
    land(spark, folder, "b0", [(0, 0, "n1;s;10;2019-03-25 12:00:00.000"), (0, 1, "n1;s;21.5;2019-03-25 12:00:00.000")])
    seen = []
    sensor_jobs.start_snapshot_stream(
        spark, TopicSource.landed(f"{folder}/*/*.parquet"), None, fresh_folder(spark, "cp"), RUN,
        trigger=UNTIL_CAUGHT_UP, write_snapshot=lambda df, batch_id: seen.append((batch_id, [tuple(r) for r in df.collect()])),
    )
    assert seen == [(0, [("n1", "s", "15.5", RUN.replace(tzinfo=None))])]


def test_failed_snapshot_write_fails_the_query(spark):
    """A JDBC target that cannot be reached must stop the stream, not skip the batch."""
    import pytest

    folder = fresh_folder(spark, "failing-topic")
    land(spark, folder, "b0", [(0, 0, "n1;s;10;2019-03-25 12:00:00.000")])
    write = sensor_jobs.jdbc_snapshot_writer("jdbc:nowhere://db/plant", "opcdata")
    with pytest.raises(Exception, match="(?i)driver"):
        sensor_jobs.start_snapshot_stream(
            spark, TopicSource.landed(f"{folder}/*/*.parquet"), None, fresh_folder(spark, "cp"), RUN,
            trigger=UNTIL_CAUGHT_UP, write_snapshot=write,
        )


def test_offset_ranges_tell_late_copies_from_late_messages(spark):
    """Messages land in any order, some of them again much later; state rows stand for blocks of offsets."""
    folder = fresh_folder(spark, "ranges-topic")
    source = TopicSource.landed(f"{folder}/*/*.parquet")
    positions, deliveries = fresh_folder(spark, "positions"), fresh_folder(spark, "deliveries")
    block = OFFSET_BLOCK
    landed = [range(0, 2 * block, 2), [0, 2, 2, 1, block, block - 1], range(2 * block), [5 * block, 7, 5 * block]]
    for i, offsets in enumerate(landed):
        rows = spark.createDataFrame([(o,) for o in offsets], "offset long")
        rows.selectExpr("CAST(NULL AS BINARY) key", "CAST(STRING(offset) AS BINARY) value", "'t' topic", "INT(offset % 1) partition",
                        "offset", "TIMESTAMP '2026-03-02 00:00:00.123456' timestamp", "0 timestampType").write.parquet(f"{folder}/b{i}")
        query = topic_jobs.consume(spark, source, "c", positions, deliveries, trigger=UNTIL_CAUGHT_UP, state_partitions=2)
    got = topic_jobs.delivered(spark, deliveries, "c")
    assert got.filter("value = string(offset) AND unix_micros(timestamp) % 1000000 = 123456").count() == 2 * block + 1
    assert got.select("offset").distinct().count() == 2 * block + 1
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3


def test_hourly_stream_corrects_closed_hours_for_any_cut(spark):
    tables = data_dir("sf0.001")
    rows = spark.read.parquet(f"{tables}/sensor_topic.parquet")
    expected = spark_rows(jobs.hourly_sensor_averages(spark, tables).withColumnRenamed("window_start", "hour"))
    late = []
    for files, order in ((1, "timestamp"), (5, "timestamp"), (4, "offset")):
        folder, root = fresh_folder(spark, "hourly-topic"), fresh_folder(spark, "hours")
        rows.repartitionByRange(files, order).write.parquet(folder)
        sensor_jobs.start_hourly_average_stream(spark, TopicSource.landed(folder), root, fresh_folder(spark, "cp"),
                                                trigger=UNTIL_CAUGHT_UP, max_files_per_trigger=1)
        found = sensor_jobs.read_hourly_averages(spark, root)
        assert_same_rows(spark_rows(found.drop("late_readings")), expected)
        late.append(spark_rows(found))
    assert late[0] == late[1] == late[2]


def test_hourly_stream_counts_late_readings(spark):
    """The broker time of these messages is midnight; their event times lie up to two hours before it."""
    folder, root = fresh_folder(spark, "late-hours"), fresh_folder(spark, "hours")
    times = ["2026-03-01 22:10:00.000", "2026-03-01 23:10:00.000", "2026-03-01 23:59:59.999"]
    land(spark, folder, "b0", [(0, i, f"n;s;{v};{t}") for i, (v, t) in enumerate(zip(["1", "NaN", "4"], times))])
    land(spark, folder, "b1", [(0, 3, f"n;s;4;{times[0]}"), (0, 4, "n;s;RUN;" + times[0])])
    sensor_jobs.start_hourly_average_stream(spark, TopicSource.landed(f"{folder}/*/*.parquet"), root, fresh_folder(spark, "cp"),
                                            trigger=UNTIL_CAUGHT_UP, max_files_per_trigger=1)
    found = sensor_jobs.read_hourly_averages(spark, root).orderBy("hour").collect()
    assert [(r.readings, r.late_readings) for r in found] == [(2, 2), (2, 0)]
    assert found[0].AvgValue == 2.5


def test_word_count_topic_survives_restart(spark):
    from millrace.sinks.topics import TopicSink

    folder = fresh_folder(spark, "restart-topic")
    source = TopicSource.landed(f"{folder}/*/*.parquet")
    out, checkpoint = fresh_folder(spark, "counts-topic"), fresh_folder(spark, "cp")
    sink = TopicSink.landed(out, "wordcounts")
    land(spark, folder, "b0", [(0, 0, "Ape ape the"), (0, 1, "Lion")])
    topic_jobs.start_word_count_topic_stream(spark, source, sink, checkpoint, trigger=UNTIL_CAUGHT_UP)
    land(spark, folder, "b1", [(0, 1, "Lion"), (0, 2, "ape Tiger")])
    topic_jobs.start_word_count_topic_stream(spark, source, sink, checkpoint, trigger=UNTIL_CAUGHT_UP)
    latest = {r.key: r.value for r in topic_jobs.latest_per_key(spark.read.parquet(out)).collect()}
    assert latest == {"ape": "3", "lion": "1", "tiger": "1"}
    stored = spark.read.parquet(out).collect()
    by_partition = {}
    for r in stored:
        by_partition.setdefault(r.partition, []).append(r.offset)
    assert all(sorted(v) == list(range(len(v))) for v in by_partition.values())


def test_stream_reports_malformed_lines_in_progress(spark):
    folder = fresh_folder(spark, "metrics-topic")
    land(spark, folder, "b0", [(0, 0, "n1;s;10;2019-03-25 12:00:00.000"), (0, 1, "n1;s;5"), (0, 2, None),
                               (0, 2, None), (0, 3, "n1;s;7;soon")])
    query = sensor_jobs.start_snapshot_stream(spark, TopicSource.landed(f"{folder}/*/*.parquet"), fresh_folder(spark, "s"),
                                              fresh_folder(spark, "cp"), RUN, trigger=UNTIL_CAUGHT_UP)
    metrics = [p.observedMetrics.get("sensor_lines") for p in query.recentProgress if p.observedMetrics]
    assert metrics and metrics[-1]["malformed"] == 3


def test_console_stream_prints_batches(spark, capfd):
    folder = fresh_folder(spark, "console-topic")
    land(spark, folder, "b0", [(0, 0, "Ape"), (0, 1, "Lion")])
    topic_jobs.start_console_stream(spark, TopicSource.landed(f"{folder}/*/*.parquet"), fresh_folder(spark, "cp"),
                                    trigger=UNTIL_CAUGHT_UP)
    captured = fresh_folder(spark, "capture")
    topic_jobs.start_console_stream(spark, TopicSource.landed(f"{folder}/*/*.parquet"), fresh_folder(spark, "cp"),
                                    capture=captured, trigger=UNTIL_CAUGHT_UP)
    assert "-- batch 0" in capfd.readouterr().out
    assert sorted(r.value for r in spark.read.parquet(captured).collect()) == ["Ape", "Lion"]


def test_state_partitions_apply_to_the_query_only(spark):
    folder = fresh_folder(spark, "partitions-topic")
    land(spark, folder, "b0", [(0, 0, "Ape"), (0, 1, "Lion")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    checkpoint, root = fresh_folder(spark, "cp"), fresh_folder(spark, "labels")
    topic_jobs.start_label_count_stream(spark, TopicSource.landed(f"{folder}/*/*.parquet"), root, checkpoint,
                                        trigger=UNTIL_CAUGHT_UP, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state_root = checkpoint.replace("file:", "")
    operators = [os.path.join(state_root, "state", d) for d in os.listdir(os.path.join(state_root, "state"))]
    assert all(sorted(p for p in os.listdir(op) if p.isdigit()) == ["0", "1", "2"] for op in operators)
