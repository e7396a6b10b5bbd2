"""An archive of sensor readings by event day that grows with its topic.

A producer sends a line again when it gets no answer, so equal lines are one reading, however many
messages carried it. The archive holds each reading once, in the folder of its day. An addition stores the
days that it touches anew, merged with what they held, under ``<root>/step=<n>/event_day=<day>``; the
latest folder of a day counts. Other days are neither read nor written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.workspace import list_children, path_exists

_READING = ("NS", "SensorID", "Value", "Timestamp")
_SCHEMA = ("topic string, partition int, offset long, NS string, SensorID string, Value string, Timestamp timestamp, "
           "event_day date, sends long")


def merge_readings(rows: DataFrame) -> DataFrame:
    """One row for equal lines of a day, with their first message and the number of all.

    Ranges put a day into few files and still spread a large one over many tasks. Equal lines share a
    range, so they are merged there without another shuffle. Lines start with their sensor, so its readings
    lie together, which makes files smaller.
    """
    merged = rows.repartitionByRange("event_day", "line").groupBy("event_day", "line").agg(
        F.min(F.struct("first", *_READING)).alias("kept"), F.sum("sends").alias("sends"))
    return merged.select("event_day", "line", *(f"kept.{c}" for c in (*_READING, "first")), "sends")


class ReadingArchive:
    """Readings of distinct lines, by event day."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _days(self, before: int | None = None) -> dict[str, str]:
        """The folder that counts for each day, of complete steps before ``before``."""
        steps = sorted(int(name.split("=")[1]) for name in list_children(self.spark, self.root) if name.startswith("step="))
        found = {}
        for step in steps:
            folder = f"{self.root}/step={step:08d}"
            if (before is None or step < before) and path_exists(self.spark, f"{folder}/_SUCCESS"):
                found |= {name.split("=")[1]: f"{folder}/{name}" for name in list_children(self.spark, folder) if "=" in name}
        return found

    def _stored(self, folders: list[str]) -> DataFrame | None:
        if not folders:
            return None
        rows = self.spark.read.option("basePath", self.root).parquet(*folders)
        return rows.withColumn("event_day", F.col("event_day").cast("date")).drop("step")

    def add(self, readings: DataFrame, step: int) -> None:
        """Adds the readings of new messages; a repeated step replaces what it stored before.

        ``readings`` has the message identity, ``broker_time``, the whole ``line`` and what was read from it.
        """
        readings = readings.withColumn("event_day", F.date_from_unix_date(
            F.floor(F.unix_micros("Timestamp") / F.lit(86_400_000_000)).cast("int")))
        readings = readings.persist()
        try:
            message = F.struct("broker_time", "topic", "partition", "offset")
            rows = readings.select("event_day", "line", *_READING, message.alias("first"), F.lit(1).cast("long").alias("sends"))
            known = self._days(before=step)
            if known:  # the first addition has nothing to merge with, so it needn't look for its days
                days = [str(row.event_day) for row in readings.select("event_day").distinct().collect()]
                if not days:
                    return
                before = self._stored([known[day] for day in days if day in known])
                if before is not None:
                    rows = rows.unionByName(before)
            merge_readings(rows).write.mode("overwrite").partitionBy("event_day").parquet(f"{self.root}/step={step:08d}")
        finally:
            readings.unpersist()

    def read(self, days: list[dt.date] | None = None) -> DataFrame:
        """The readings of the given days, all by default, each with its first message and the number of its messages."""
        known = self._days()
        rows = self._stored([folder for day, folder in known.items() if days is None or day in map(str, days)])
        if rows is None:
            return self.spark.createDataFrame([], _SCHEMA)
        return rows.select("first.topic", "first.partition", "first.offset", *_READING, "event_day", "sends")
