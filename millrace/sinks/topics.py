"""Publishing rows as topic messages.

On a broker, Spark's ``kafka`` sink sends ``key`` and ``value`` with ``acks=all`` and the
broker assigns offsets. A landed topic (files with the broker's columns) gets its offsets
from the publisher: each Spark partition of the input becomes one topic partition and its
rows are numbered in their input order, continuing after that partition's last stored
offset, so offsets run 0, 1, 2, ... without gaps and input order is kept per partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.topics import TOPIC_SCHEMA
from millrace.workspace import fresh_folder, path_exists

_LANDED_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


@dataclass(frozen=True)
class TopicSink:
    """Where published messages go: a broker (``format='kafka'``) or a landed topic folder."""

    topic: str
    path: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, topic: str, **options: str) -> "TopicSink":
        """A topic on a broker; every message is acknowledged by all replicas (``acks=all``)."""
        opts = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": "all", **options}
        return TopicSink(topic=topic, format="kafka", options=opts)

    @staticmethod
    def landed(path: str, topic: str) -> "TopicSink":
        """A topic kept as Parquet files with the broker's columns at ``path``."""
        return TopicSink(topic=topic, path=path)


def _numbered(batches: Iterator[pd.DataFrame], topic: str, starts: dict[int, int]) -> Iterator[pd.DataFrame]:
    from pyspark import TaskContext

    partition = TaskContext.get().partitionId()
    next_offset = starts.get(partition, 0)
    for batch in batches:
        n = len(batch)
        yield pd.DataFrame(
            {
                "key": batch["key"],
                "value": batch["value"],
                "topic": topic,
                "partition": partition,
                "offset": range(next_offset, next_offset + n),
                "timestamp": pd.Timestamp.now(tz="UTC"),
                "timestampType": 0,
            }
        )
        next_offset += n


def _ends(spark: SparkSession, sink: TopicSink) -> dict[int, int]:
    """The next offset of each partition of a landed topic that holds messages."""
    if not path_exists(spark, sink.path):
        return {}
    # One row per topic partition: bounded by the partition count.
    stored = spark.read.schema(TOPIC_SCHEMA).parquet(sink.path)
    ends = stored.groupBy("partition").agg(F.max("offset").alias("last")).collect()
    return {row["partition"]: row["last"] + 1 for row in ends}


def publish(messages: DataFrame, sink: TopicSink, partitions: int | None = None) -> None:
    """Publishes rows with ``key`` and ``value`` (text or bytes; key may be NULL) to the topic.

    For a landed topic, ``partitions`` is the number of topic partitions to spread over
    (input partitions are merged without a shuffle, which keeps their order).
    """
    rows = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if sink.format == "kafka":
        rows.write.format("kafka").options(**sink.options).option("topic", sink.topic).save()
        return
    if partitions is not None and rows.rdd.getNumPartitions() > partitions:
        rows = rows.coalesce(partitions)
    starts = _ends(messages.sparkSession, sink)
    landed = rows.mapInPandas(partial(_numbered, topic=sink.topic, starts=starts), _LANDED_SCHEMA)
    landed.write.mode("append").parquet(sink.path)


def publish_in_order(lines: DataFrame, sink: TopicSink, partitions: int) -> None:
    """Publishes lines without a key to a landed topic, in order of ``file``, ``block`` and ``row``.

    Each of the ``partitions`` gets a run of consecutive blocks. Any number of tasks writes to a partition: the
    lines are stored once with their places, and the number of lines in each block then tells where it begins.
    """
    spark = lines.sparkSession
    folder = fresh_folder(spark, "lines")
    lines.write.parquet(folder)
    placed = spark.read.schema(lines.schema).parquet(folder)
    # One row per block of a file, which a task reads at once.
    blocks = placed.groupBy("file", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows")).collect()
    ends, shifts = _ends(spark, sink), []
    used = min(partitions, len(blocks))
    for number, block in enumerate(sorted(blocks, key=lambda b: (b["file"], b["block"]))):
        partition = ((number + 1) * used - 1) // len(blocks)
        begin = ends.get(partition, 0)
        shifts.append((block["file"], block["block"], partition, begin - block["first"]))
        ends[partition] = begin + block["rows"]
    places = spark.createDataFrame(shifts, "file string, block long, partition int, shift long")
    landed = placed.join(F.broadcast(places), ["file", "block"]).select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit(sink.topic).alias("topic"),
        "partition", (F.col("row") + F.col("shift")).alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    landed.write.mode("append").parquet(sink.path)
