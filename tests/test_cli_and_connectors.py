"""The command line runner and connector settings that need no live system."""

from __future__ import annotations

from millrace.__main__ import available_jobs, main
from millrace.sinks.topics import TopicSink
from millrace.sources.tables import register_table_view
from millrace.sources.topics import TopicSource
from millrace.workspace import fresh_folder
from tests.conftest import data_dir


def test_cli_lists_and_runs_a_job(spark, capsys):
    assert "count_labels" in available_jobs() and "apply_worker_changes" in available_jobs()
    assert main(["list"]) == 0
    assert "count_labels" in capsys.readouterr().out
    out = f"{fresh_folder(spark, 'cli')}/labels"
    assert main(["run", "count_labels", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 6


def test_broker_settings():
    source = TopicSource.kafka("b:9093", "grp7opc", **{"kafka.security.protocol": "SASL_SSL"})
    assert source.format == "kafka" and not source.may_hold_copies
    assert source.options == {"kafka.bootstrap.servers": "b:9093", "kafka.security.protocol": "SASL_SSL"}
    sink = TopicSink.kafka("b:9093", "out")
    assert sink.options["kafka.acks"] == "all"


def test_view_declared_in_sql(spark):
    path = f"{data_dir('sf0.001')}/word_counts.parquet"
    view = register_table_view(spark, "wordcount_ddl", "parquet", path=path)
    assert view.count() == spark.read.parquet(path).count()
    assert spark.sql("SELECT count(*) AS n FROM wordcount_ddl WHERE word = 'test'").first().n <= 1
