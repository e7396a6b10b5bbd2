"""Sensor line rules on small hand-made lines, including the dirty shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from millrace.operators.sensors import parse_sensor_lines, sensor_line_rejects
from millrace.plans.sensor_batch import average_lines

T = "2019-03-25 10:00:00.000"
LINES = [
    f"n1;temp;10;{T}",
    f"n1;temp;21.9;{T}",
    f"n1;temp;1e3;{T}",
    f"n1;door;true;{T}",
    f"n1;flow;NaN;{T}",
    f"n2;temp;-3.9;{T};extra",
    "n1",
    "",
    "n1;temp",
    "n1;temp;;",
    "n1;temp;5",
    "n1;temp;5;yesterday",
    ";;;",
    None,
]


def lines_df(spark, lines=LINES):
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id int, value string")


def test_drop_mode_averages(spark):
    averages = average_lines(lines_df(spark), on_error="drop", identity=("id",))
    got = {(r.NS, r.SensorID): r.AvgValue for r in averages.collect()}
    assert got == {("n1", "temp"): 15.5, ("n1", "flow"): None, ("n2", "temp"): -3.0}


def test_malformed_count_is_observed(spark):
    observation = Observation("lines")
    average_lines(lines_df(spark), on_error="drop", identity=("id",), observation=observation).collect()
    assert observation.get["malformed"] == 4


def test_short_lines_get_defaults(spark):
    rows = {r.id: r for r in parse_sensor_lines(lines_df(spark), on_error="drop").collect()}
    assert (rows[6].NS, rows[6].SensorID, rows[6].Value) == ("n1", "", "")
    assert (rows[7].NS, rows[7].SensorID, rows[7].Value) == ("", "", "")
    assert (rows[8].NS, rows[8].SensorID, rows[8].Value) == ("n1", "temp", "")
    assert rows[9].Value == ""
    assert rows[6].Timestamp.year == 1970
    assert set(rows) == {0, 1, 2, 3, 4, 5, 6, 7, 8, 9}


def test_rejects_carry_reasons(spark):
    got = {r.id: r.reason for r in sensor_line_rejects(lines_df(spark)).collect()}
    assert got == {10: "bad_shape", 11: "bad_time", 12: "bad_shape", 13: "null_value"}


def test_fail_mode_stops_on_malformed(spark):
    with pytest.raises(Exception, match="malformed sensor line"):
        parse_sensor_lines(lines_df(spark), on_error="fail").collect()


def test_fail_mode_passes_clean_lines(spark):
    assert parse_sensor_lines(lines_df(spark, LINES[:6]), on_error="fail").count() == 6


def test_unknown_error_mode_is_refused(spark):
    with pytest.raises(ValueError):
        parse_sensor_lines(lines_df(spark), on_error="skip")


def test_parse_runs_without_python(spark):
    plan = average_lines(lines_df(spark), on_error="drop", identity=("id",))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_topic_scan_reads_only_needed_columns(spark):
    from millrace.plans.sensor_batch import average_topic
    from millrace.sources.topics import TopicSource
    from tests.conftest import data_dir

    df = average_topic(spark, TopicSource.landed(f"{data_dir('sf0.001')}/sensor_topic.parquet"), on_error="drop")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan


def test_partition_filter_reaches_scan(spark):
    from millrace.plans.jobs import replay_partition
    from tests.conftest import data_dir

    messages = spark.read.parquet(f"{data_dir('sf0.001')}/label_topic.parquet").filter(F.col("partition") == 0)
    assert "PushedFilters: [IsNotNull(partition), EqualTo(partition,0)]" in messages._jdf.queryExecution().executedPlan().toString()
    assert replay_partition(spark, data_dir("sf0.001")).count() > 0


def test_malformed_count_is_logged(spark, caplog):
    import logging
    import time

    caplog.set_level(logging.INFO, logger="millrace")
    average_lines(lines_df(spark), on_error="drop", identity=("id",), observation=Observation("logged"),
                  report="test lines").collect()
    for _ in range(50):
        if any("'malformed': 4" in r.getMessage() for r in caplog.records):
            break
        time.sleep(0.1)
    assert any("test lines" in r.getMessage() and "'malformed': 4" in r.getMessage() for r in caplog.records)
