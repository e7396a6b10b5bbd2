"""The sensor averaging stream and its sinks.

The stream reads the sensor topic from its earliest offsets, drops copies of a message,
parses lines (malformed ones skipped in drop mode), keeps numeric values as truncated
integers, declares a 20-minute event-time watermark and keeps a running average per
sensor. The average is not keyed by time, so the watermark evicts nothing and late
readings still count; the state holds one small row per sensor.

Sinks, one per job:

* :func:`start_snapshot_stream` appends every sensor's current average, stamped with the
  run's start time, to a snapshot table on each trigger (complete mode). Each batch goes
  to its own folder ``run_ts=<stamp>/batch_id=<n>``, overwritten if the batch is replayed,
  so a restart never leaves a half or doubled batch behind.
* :func:`start_keyed_average_stream` upserts only the sensors with new readings
  (update mode) into a keyed table.
* :func:`start_hourly_average_stream` keeps averages per sensor and hour, and corrects hours that are over.
* :func:`archive_readings` files every reading once, by event day.
* :func:`start_csv_average_stream` writes the complete averages of each batch as CSV into a
  folder named by the batch id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sensor_fields import line_fields
from millrace.operators.sensors import (
    SENSOR_KEY,
    averages_as_snapshot,
    hourly_sums,
    numeric_readings,
    parse_sensor_lines,
    readings_as_int,
)
from millrace.plans.sensor_batch import average_lines
from millrace.sinks.archive import ReadingArchive
from millrace.sinks.tables import KeyedTable
from millrace.sources.topics import MESSAGE_ID, TopicSource, distinct_messages, stream_topic
from millrace.streaming.runner import EVERY_FIVE_SECONDS, KEPT_FOR, start
from millrace.workspace import list_children

WATERMARK = "20 minutes"
AVERAGE_SCHEMA = "NS string, SensorID string, AvgValue double"
HOURLY_SCHEMA = "NS string, SensorID string, hour timestamp, readings long, late_readings long, AvgValue double"


def running_averages(spark: SparkSession, source: TopicSource, on_error: str = "drop",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming ``NS, SensorID, AvgValue`` aggregate over the topic."""
    messages = stream_topic(spark, source, max_files_per_trigger).select(*MESSAGE_ID, F.col("value").cast("string").alias("value"))
    # Copies are dropped here, on the raw lines: the de-duplication shuffles on blocks of
    # offsets, so the parse after it runs in every task of the batch.
    lines = distinct_messages(messages, source)
    return average_lines(lines, on_error=on_error, observation="sensor_lines", watermark=WATERMARK)


def _utc(stamp: dt.datetime) -> dt.datetime:
    """The stamp with its zone; a stamp without one is taken as UTC."""
    return stamp if stamp.tzinfo is not None else stamp.replace(tzinfo=dt.timezone.utc)


def _micros(stamp: dt.datetime) -> int:
    """Whole microseconds since 1970 UTC."""
    return (_utc(stamp) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def jdbc_snapshot_writer(url: str, table: str, properties: dict[str, str] | None = None,
                         batch_size: int = 10_000) -> Callable[[DataFrame, int], None]:
    """A snapshot writer that appends each batch to a relational table over JDBC.

    Rows are sent in batches of ``batch_size`` per statement from every task, with the
    batch id as a column so readers can find the latest snapshot and drop replays (a JDBC
    append is at-least-once: a batch replayed after a crash is appended again).
    """
    def write(snapshot: DataFrame, batch_id: int) -> None:
        rows = snapshot.withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties or {})

    return write


def start_snapshot_stream(spark: SparkSession, source: TopicSource, snapshots: str | None, checkpoint: str,
                          run_ts: dt.datetime, on_error: str = "drop", trigger: dict | None = None,
                          max_files_per_trigger: int | None = None,
                          write_snapshot: Callable[[DataFrame, int], None] | None = None,
                          state_partitions: int | None = None):
    """Runs the flagship job: every trigger appends all current averages, stamped ``run_ts``.

    By default each batch becomes the folder ``<snapshots>/run_ts=<stamp>/batch_id=<n>``;
    ``write_snapshot`` (for example :func:`jdbc_snapshot_writer`) sends the stamped snapshot of
    each batch elsewhere instead. A failed write fails the batch and stops the query.
    """
    stamp = F.lit(_utc(run_ts)).cast("timestamp")
    run_folder = f"{(snapshots or '').rstrip('/')}/run_ts={_micros(run_ts)}"

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshot = averages_as_snapshot(batch, stamp)
        if write_snapshot is not None:
            write_snapshot(snapshot, batch_id)
        else:
            snapshot.write.mode("overwrite").parquet(f"{run_folder}/batch_id={batch_id}")

    averages = running_averages(spark, source, on_error, max_files_per_trigger)
    writer = averages.writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, checkpoint, trigger or EVERY_FIVE_SECONDS,
                 spark=spark, state_partitions=state_partitions)


def read_snapshots(spark: SparkSession, snapshots: str) -> DataFrame:
    """The snapshot table: ``NS, SensorID, Value, Timestamp, batch_id``."""
    table = spark.read.parquet(snapshots)
    return table.select("NS", "SensorID", "Value", "Timestamp", F.col("batch_id").cast("long"))


def _numbered(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers ``n`` of the folders ``<name>=<n>`` in ``folder``, in order."""
    return sorted(int(f.split("=", 1)[1]) for f in list_children(spark, folder) if f.startswith(f"{name}="))


def last_snapshot(spark: SparkSession, snapshots: str, run_ts: dt.datetime) -> DataFrame:
    """The averages as the run's last batch left them: ``NS, SensorID, Value, Timestamp``.

    Only that batch's folder is read. A run that found nothing new wrote no batch; the averages
    are then those of the run before it, under this run's stamp.
    """
    root, stamp = snapshots.rstrip("/"), _micros(run_ts)
    for run in reversed([r for r in _numbered(spark, root, "run_ts") if r <= stamp]):
        batches = _numbered(spark, f"{root}/run_ts={run}", "batch_id")
        if batches:
            last = spark.read.parquet(f"{root}/run_ts={run}/batch_id={batches[-1]}")
            stamped = last if run == stamp else last.withColumn("Timestamp", F.timestamp_micros(F.lit(stamp)))
            return stamped.select("NS", "SensorID", "Value", "Timestamp")
    raise ValueError(f"no snapshot up to {run_ts} in {snapshots}")


def average_table(spark: SparkSession, root: str, keep_for: dt.timedelta | None = None) -> KeyedTable:
    """The keyed table of current averages at ``root``: ``NS, SensorID, AvgValue``."""
    return KeyedTable(spark, root, SENSOR_KEY, keep_for=keep_for)


def start_keyed_average_stream(spark: SparkSession, source: TopicSource, table_root: str, checkpoint: str,
                               on_error: str = "drop", trigger: dict | None = None,
                               max_files_per_trigger: int | None = None, keep_for: dt.timedelta = KEPT_FOR,
                               state_partitions: int | None = None):
    """Keeps the :func:`average_table` at ``table_root`` current.

    Each batch writes one row for every sensor that it brought numeric readings of, and none for others.
    The rows carry absolute averages, so a replayed batch does no harm.
    """
    table = average_table(spark, table_root, keep_for)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.put(batch.select(*SENSOR_KEY, "AvgValue"))

    averages = running_averages(spark, source, on_error, max_files_per_trigger)
    writer = averages.writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, checkpoint, trigger or EVERY_FIVE_SECONDS,
                 spark=spark, state_partitions=state_partitions)


def hourly_table(spark: SparkSession, root: str, keep_for: dt.timedelta | None = None) -> KeyedTable:
    """The keyed table of hourly sums at ``root``; :func:`read_hourly_averages` reads it."""
    return KeyedTable(spark, root, [*SENSOR_KEY, "hour"], sums=["readings", "late_readings", "numbers", "total"], keep_for=keep_for)


def start_hourly_average_stream(spark: SparkSession, source: TopicSource, table_root: str, checkpoint: str,
                                on_error: str = "drop", trigger: dict | None = None,
                                max_files_per_trigger: int | None = None, keep_for: dt.timedelta = KEPT_FOR,
                                state_partitions: int | None = None):
    """Keeps each sensor's sums per hour of event time current, closed hours included.

    A batch adds what it brings to the hours that it touches, and nothing of an hour is held in
    between: open hours and corrections of closed ones take the same way, and the result doesn't
    depend on how the topic is cut into batches. ``checkpoint`` and ``table_root`` belong together: a replayed
    batch replaces its own sums, but a new checkpoint would add the whole topic again.
    """
    table = hourly_table(spark, table_root, keep_for)
    messages = stream_topic(spark, source, max_files_per_trigger).select(
        *MESSAGE_ID, F.col("timestamp").alias("broker_time"), F.col("value").cast("string").alias("value"))
    readings = readings_as_int(numeric_readings(parse_sensor_lines(distinct_messages(messages, source), on_error=on_error)))

    def add(batch: DataFrame, batch_id: int) -> None:
        table.put(hourly_sums(batch, WATERMARK), number=batch_id)

    writer = readings.withWatermark("Timestamp", WATERMARK).writeStream.outputMode("append").foreachBatch(add)
    return start(writer, checkpoint, trigger or EVERY_FIVE_SECONDS,
                 spark=spark, state_partitions=state_partitions)


def read_hourly_averages(spark: SparkSession, table_root: str) -> DataFrame:
    """``NS, SensorID, hour, readings, late_readings, AvgValue`` as the stream left them."""
    table = hourly_table(spark, table_root)
    if table.is_empty():
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return table.read().select(
        *SENSOR_KEY, "hour", "readings", "late_readings",
        F.when(F.col("numbers") > 0, F.col("total") / F.col("numbers")).alias("AvgValue"))


def archive_readings(spark: SparkSession, source: TopicSource, archive: ReadingArchive, checkpoint: str,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None,
                     state_partitions: int | None = None):
    """Adds the readings of all messages since the last run to the archive; malformed and short lines are left out.

    ``checkpoint`` belongs to the archive: it tells which messages are in it.
    """
    messages = stream_topic(spark, source, max_files_per_trigger).select(
        *MESSAGE_ID, F.col("timestamp").alias("broker_time"), F.col("value").cast("string").alias("line"))
    whole = distinct_messages(messages, source).filter(F.size(line_fields(F.col("line"))) >= 4)
    readings = parse_sensor_lines(whole.withColumn("value", F.col("line")), on_error="drop")

    writer = readings.writeStream.outputMode("append").foreachBatch(archive.add)
    return start(writer, checkpoint, trigger or EVERY_FIVE_SECONDS,
                 spark=spark, state_partitions=state_partitions)


CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "header": "false",
               "multiLine": "true", "escape": '"'}


def start_csv_average_stream(spark: SparkSession, source: TopicSource, folder: str, checkpoint: str,
                             on_error: str = "drop", trigger: dict | None = None,
                             max_files_per_trigger: int | None = None, state_partitions: int | None = None):
    """Writes each batch's complete averages as CSV into ``<folder>/batch_id=<n>``.

    A file sink cannot take a running aggregate directly (append mode needs a finished
    window, and CSV has no complete mode), so each batch is written in ``foreachBatch``; a
    replayed batch overwrites its own folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{folder.rstrip('/')}/batch_id={batch_id}")

    averages = running_averages(spark, source, on_error, max_files_per_trigger)
    writer = averages.writeStream.outputMode("complete").foreachBatch(write)
    return start(writer, checkpoint, trigger or EVERY_FIVE_SECONDS,
                 spark=spark, state_partitions=state_partitions)


def read_last_csv_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The averages in the CSV folder of the highest batch id."""
    last = f"{folder.rstrip('/')}/batch_id={_numbered(spark, folder, 'batch_id')[-1]}"
    averages = spark.read.schema(AVERAGE_SCHEMA).options(**CSV_OPTIONS).csv(last)
    # CSV can't tell an empty text from a missing one; the key's texts are never missing.
    return averages.fillna("", subset=list(SENSOR_KEY))
