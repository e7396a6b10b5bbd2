"""The sensor averaging job over a bounded topic or landed text files.

Plan shape (see ``explain``) for a topic with many input splits: a scan of ``value`` and the
message identity only; parse and number test in one code-generated stage where the data is
read; well-formed but non-numeric lines dropped there; a hash de-duplication of the narrow
numeric rows (one exchange on the message); a partial average and a small exchange on
``(NS, SensorID)``. For an input with fewer splits than task slots the raw messages are
de-duplicated first instead, so that exchange also spreads the CPU-bound parse.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sensor_fields import is_java_double, truncated_int
from millrace.operators.sensors import (
    ON_ERROR_MODES,
    numeric_readings,
    parse_sensor_lines,
    readings_as_int,
    sensor_averages,
    sensor_line_rejects,
    with_parse_result,
)
from millrace.sources.files import read_lines, read_lines_with_place
from millrace.sinks.topics import TopicSink, publish, publish_in_order
from millrace.sources.topics import MESSAGE_ID, TopicSource, distinct_messages, read_topic, spread_over_slots

LOG = logging.getLogger("millrace")


def _message_values(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Message identity and ``value`` decoded from UTF-8; only these columns are scanned."""
    return read_topic(spark, source).select(*MESSAGE_ID, F.col("value").cast("string").alias("value"))


def topic_lines(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The distinct messages of a topic with their decoded ``value``.

    The de-duplication shuffles on the message, so everything parsed from these lines runs
    in all tasks even when the topic was landed as a single file.
    """
    messages = _message_values(spark, source)
    if not source.may_hold_copies:
        return spread_over_slots(messages)
    return distinct_messages(messages, source)


def report_when_done(observation: Observation, what: str) -> Observation:
    """Logs the metrics of an attached ``observation`` once the job that fills them has run.

    Call it after ``DataFrame.observe``. The metrics arrive with the job's first action, so
    the wait happens off the caller's thread; nothing is computed twice.
    """
    def wait_and_log() -> None:
        LOG.info("%s: %s", what, observation.get)

    threading.Thread(target=wait_and_log, name=f"report-{what}", daemon=True).start()
    return observation


def topic_readings(spark: SparkSession, source: TopicSource, on_error: str = "fail") -> DataFrame:
    """One typed reading per well-formed message: identity plus ``NS, SensorID, Value, Timestamp``."""
    return parse_sensor_lines(topic_lines(spark, source), on_error=on_error)


def topic_rejects(spark: SparkSession, source: TopicSource) -> DataFrame:
    """One row per malformed message: identity, decoded ``value`` and ``reason``."""
    return sensor_line_rejects(topic_lines(spark, source))


def topic_int_readings(spark: SparkSession, source: TopicSource, on_error: str = "fail") -> DataFrame:
    """Numeric readings with ``Value`` as the truncated integer."""
    return readings_as_int(numeric_readings(topic_readings(spark, source, on_error)))


def average_lines(
    lines: DataFrame,
    on_error: str = "fail",
    identity: Sequence[str] = (),
    observation: Observation | str | None = None,
    watermark: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Per-sensor averages of sensor lines (a text ``value`` column).

    ``identity`` names the columns that identify a message; copies sharing it count once.
    ``observation`` receives ``malformed``, the number of distinct malformed lines, without
    a second pass over the data; with ``report`` it is also logged under that label once the
    job has run. ``watermark`` declares an event-time watermark on the
    readings; the average is not keyed by time, so it drops nothing.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    if identity and lines.isStreaming:
        # The streaming de-duplication shuffles on the identity anyway; doing it on the raw
        # lines first lets the parse run after that shuffle, in every task of the batch.
        lines = lines.dropDuplicates(list(identity))
        identity = ()
    parsed = with_parse_result(lines)
    reason = F.col("reason")
    usable = reason.isNull() & is_java_double(F.col("Value"))
    event_time = ["Timestamp"] if watermark else []
    rows = parsed.filter(usable | reason.isNotNull()).select(
        *identity, "NS", "SensorID", truncated_int(F.col("Value")).alias("Value"), *event_time, "reason"
    )
    if identity:
        # Copies of a message are exact, so their parsed rows are equal too.
        rows = rows.distinct()
    if observation is not None:
        rows = rows.observe(observation, F.count(reason).alias("malformed"))
        if report and isinstance(observation, Observation):
            report_when_done(observation, report)
    if on_error == "drop":
        rows = rows.filter(reason.isNull())
    else:
        message = F.concat(F.lit("malformed sensor line: "), reason)
        rows = rows.filter(F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message)))
    if watermark:
        rows = rows.withWatermark("Timestamp", watermark)
    return sensor_averages(rows)


def average_topic(
    spark: SparkSession,
    source: TopicSource,
    on_error: str = "fail",
    observation: Observation | None = None,
    report: str | None = None,
) -> DataFrame:
    """``NS, SensorID, AvgValue`` over every distinct message of the topic."""
    messages = _message_values(spark, source)
    slots = spark.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < slots:
        # Few input splits: de-duplicate the raw messages first; that shuffle also spreads
        # the parse over every task.
        return average_lines(topic_lines(spark, source), on_error=on_error, observation=observation, report=report)
    # Many splits: parse where the data is read and shuffle only the narrow numeric rows.
    identity = MESSAGE_ID if source.may_hold_copies else ()
    return average_lines(messages, on_error=on_error, identity=identity, observation=observation, report=report)


def average_text_files(
    spark: SparkSession, path: str, on_error: str = "fail", observation: Observation | None = None,
    report: str | None = None,
) -> DataFrame:
    """``NS, SensorID, AvgValue`` from landed text files holding one sensor line per line."""
    lines = spread_over_slots(read_lines(spark, path))
    return average_lines(lines, on_error=on_error, observation=observation, report=report)


def replay_lines(spark: SparkSession, path: str, sink: TopicSink, partitions: int) -> None:
    """Publishes every line of the text files at ``path`` as one message without a key.

    Lines are not interpreted. On a landed topic each partition receives a run of consecutive lines, from
    file to file by name, so file order holds per partition.
    """
    if sink.format == "kafka":
        publish(read_lines(spark, path).select(F.lit(None).cast("string").alias("key"), "value"), sink)
    else:
        publish_in_order(read_lines_with_place(spark, path), sink, partitions)
