"""State intervals, silences and the reading archive on hand-made sensors, with edges at the borders of stretches."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from millrace.operators.timelines import silences, state_intervals, state_readings
from millrace.plans import jobs
from millrace.sinks.archive import ReadingArchive
from millrace.sources.topics import TopicSource
from millrace.streaming.runner import UNTIL_CAUGHT_UP
from millrace.streaming.sensor_jobs import archive_readings
from millrace.workspace import fresh_folder, list_children
from tests.conftest import assert_same_rows, data_dir, spark_rows
from tests.test_plans import plan_of

READINGS = "topic string, partition int, offset long, NS string, SensorID string, Value string, Timestamp timestamp"
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def after(seconds):
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("stretch", [dt.timedelta(seconds=1), dt.timedelta(seconds=7), dt.timedelta(hours=1)])
def test_intervals_do_not_depend_on_the_stretches(spark, stretch):
    rng = random.Random(2)
    rows = [("t", i % 3, i, "n", "door" if i % 4 else "press", rng.choice(["RUN", "RUN", "RUN", "run", "STOP"]),
             after(rng.randint(0, 90))) for i in range(320)]
    expected = []
    for sensor in ("press", "door"):
        own = sorted((r for r in rows if r[4] == sensor), key=lambda r: (r[6], r[1], r[2]))
        runs = [list(run) for _, run in groupby(own, key=lambda r: r[5])]
        starts = [run[0][6].replace(tzinfo=None) for run in runs] + [None]
        expected += [("n", sensor, i + 1, run[0][5], starts[i], starts[i + 1], len(run)) for i, run in enumerate(runs)]
    found = state_intervals(spark.createDataFrame(rows, READINGS).repartition(4), stretch).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_sensors_that_ever_sent_a_number_have_no_states(spark):
    rows = [("t", 0, i, "n", s, v, START) for i, (s, v) in enumerate([("a", "RUN"), ("a", "1.5"), ("b", "true"), ("b", ""), ("A", "x")])]
    left = state_readings(spark.createDataFrame(rows, READINGS)).collect()
    assert sorted((r.SensorID, r.Value) for r in left) == [("A", "x"), ("b", "true")]


def test_numbers_are_left_out_before_the_join_that_drops_their_sensors(spark):
    left = state_readings(spark.createDataFrame([("t", 0, 0, "n", "a", "RUN", START)], READINGS))
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert len(filters) == 2 and all("RLIKE" in line for line in filters)


def test_intervals_shuffle_readings_once(spark):
    readings = spark.createDataFrame([("t", 0, 0, "n", "a", "RUN", START)], READINGS)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = plan_of(state_intervals(readings))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("ReusedExchange") == 1


def test_states_of_readings_without_a_name_value_or_time(spark):
    rows = [(None, "a", "1.5", START), (None, "a", "RUN", START), ("n", None, "2", START), ("n", "a", None, START),
            ("n", "a", "RUN", None), ("n", "a", "RUN", START), ("n", "a", "STOP", START)]
    left = state_readings(spark.createDataFrame([("t", 0, i, *row) for i, row in enumerate(rows)], READINGS))
    assert sorted(r.offset for r in left.collect()) == [0, 1, 2, 4, 5, 6]
    zero = START.replace(tzinfo=None)
    assert sorted(map(tuple, state_intervals(left).collect())) == [("n", "a", 1, "RUN", zero, zero, 1), ("n", "a", 2, "STOP", zero, None, 1)]


def test_silences_at_the_limit_and_to_the_end(spark):
    limit = dt.timedelta(seconds=10)
    sent = {"steady": [0, 10, 20, 30], "gap": [5, 16, 29], "stopped": [1, 2, 3], "twice": [0, 0, 25, 25]}
    rows = [("n", sensor, after(s)) for sensor, times in sent.items() for s in times]
    rows.append(("n", "odd", after(18.5)))
    found = silences(spark.createDataFrame(rows, "NS string, SensorID string, broker_time timestamp"), after(30), limit)
    zero = START.replace(tzinfo=None)
    assert sorted(((r.SensorID, (r.silent_from - zero).total_seconds(), r.silent_to and (r.silent_to - zero).total_seconds(), r.seconds)
                   for r in found.collect())) == [
        ("gap", 5, 16, 11), ("gap", 16, 29, 13), ("odd", 18.5, None, 11), ("stopped", 3, None, 27), ("twice", 0, 25, 25)]


def test_archive_of_a_growing_topic_equals_one_run_over_everything(spark):
    tables = data_dir("sf0.001")
    rows = spark.read.parquet(f"{tables}/sensor_topic.parquet")
    folder, root, checkpoint = (fresh_folder(spark, name) for name in ("growing", "archive", "archive-checkpoint"))
    archive = ReadingArchive(spark, root)
    for part, chosen in enumerate(["offset % 3 = 0", "offset % 3 > 0 OR offset % 9 = 0", "false"]):
        rows.filter(chosen).coalesce(1).write.parquet(f"{folder}/part{part}")
        archive_readings(spark, TopicSource.landed(f"{folder}/*/*.parquet"), archive, checkpoint, trigger=UNTIL_CAUGHT_UP)
    assert_same_rows(spark_rows(archive.read()), spark_rows(jobs.archive_sensor_readings(spark, tables)))
    day = archive.read().agg(F.min("event_day")).first()[0]
    assert archive.read([day]).select("event_day").distinct().collect() == [(day,)]


def test_an_addition_stores_only_the_days_it_touches(spark):
    root = fresh_folder(spark, "archive")
    archive = ReadingArchive(spark, root)
    kinds = READINGS + ", broker_time timestamp, line string"
    rows = [("t", 0, i, "n", "s", "1", after(86_400 * day), after(i), f"line{day}") for i, day in enumerate([0, 1, 1, 2])]
    archive.add(spark.createDataFrame(rows, kinds), 0)
    for _ in range(2):  # the second time as after a failure
        archive.add(spark.createDataFrame([("t", 0, 9, "n", "s", "1", after(86_400), after(-5), "line1")], kinds), 1)
    assert [n for n in list_children(spark, f"{root}/step=00000001") if "=" in n] == ["event_day=2026-03-03"]
    assert sorted((r.offset, r.sends) for r in archive.read().collect()) == [(0, 1), (3, 1), (9, 3)]


def test_the_first_addition_needs_no_pass_for_its_days(spark, monkeypatch):
    archive = ReadingArchive(spark, fresh_folder(spark, "archive"))
    kinds = READINGS + ", broker_time timestamp, line string"
    readings = spark.createDataFrame([("t", 0, 1, "n", "s", "1", START, START, "line")], kinds)
    collected, collect = [], type(readings).collect
    monkeypatch.setattr(type(readings), "collect", lambda df: collected.append(df.columns) or collect(df))
    archive.add(readings.limit(0), 0)
    archive.add(readings, 1)
    assert collected == []
    archive.add(readings, 2)
    archive.add(readings.limit(0), 3)
    assert collected == [["event_day"]] * 2
    assert [(r.offset, r.sends) for r in archive.read().collect()] == [(1, 2)]
