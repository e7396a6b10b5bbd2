"""Reading message topics as bounded tables or as streams.

A topic is either live on a broker (Spark's ``kafka`` source) or landed as files with the
broker's columns (``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``). Landed exports are at-least-once, so they may hold exact copies of a
message; :func:`distinct_messages` keeps one per ``(topic, partition, offset)``.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

MESSAGE_ID = ("topic", "partition", "offset")

#: Streams keep one state row for so many offsets of a partition.
OFFSET_BLOCK = 1 << 14


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's messages come from.

    ``format='kafka'`` reads a broker: ``options`` carries ``kafka.bootstrap.servers`` and the
    security settings, ``topic`` is subscribed. Any other format reads a landed export at
    ``path`` with the broker's columns. ``may_hold_copies`` says whether the same message can
    appear twice (true for landed exports, false for a broker).
    """

    path: str | None = None
    topic: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    may_hold_copies: bool = True

    @staticmethod
    def kafka(bootstrap_servers: str, topic: str, **options: str) -> "TopicSource":
        """A topic on a broker; ``options`` are Spark kafka-source options (security, ``minPartitions``)."""
        opts = {"kafka.bootstrap.servers": bootstrap_servers, **options}
        return TopicSource(topic=topic, format="kafka", options=opts, may_hold_copies=False)

    @staticmethod
    def landed(path: str) -> "TopicSource":
        """A topic landed as files with the broker's columns (folder, file or glob)."""
        return TopicSource(path=path)


def _kafka_reader(reader, source: TopicSource, bounded: bool):
    reader = reader.format("kafka").options(**source.options)
    reader = reader.option("subscribe", source.topic).option("startingOffsets", "earliest")
    if bounded:
        reader = reader.option("endingOffsets", "latest")
    return reader


def _streamable_path(path: str) -> str:
    """The file stream source lists folders or globs; a single file becomes a one-file glob."""
    if os.path.isfile(path):
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """All messages of the topic, earliest to latest offset, as a bounded table."""
    if source.format == "kafka":
        return _kafka_reader(spark.read, source, bounded=True).load()
    return spark.read.format(source.format).options(**source.options).load(source.path)


def read_partition(spark: SparkSession, source: TopicSource, partition: int) -> DataFrame:
    """All messages of one partition, from its first offset, ignoring any saved position.

    On a broker the partition is assigned directly, so no other partition is fetched; on a
    landed topic the partition filter reaches the file scan.
    """
    if source.format == "kafka":
        reader = spark.read.format("kafka").options(**source.options)
        reader = reader.option("assign", json.dumps({source.topic: [partition]}))
        return reader.option("startingOffsets", "earliest").option("endingOffsets", "latest").load()
    return read_topic(spark, source).filter(F.col("partition") == partition)


def stream_topic(spark: SparkSession, source: TopicSource, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from the earliest offsets."""
    if source.format == "kafka":
        return _kafka_reader(spark.readStream, source, bounded=False).load()
    reader = spark.readStream.format(source.format).schema(TOPIC_SCHEMA).options(**source.options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(_streamable_path(source.path))


def _first_copies(key, batches, state):
    """The rows of one block of offsets that neither ``state`` nor an earlier row has seen."""
    seen = np.zeros(OFFSET_BLOCK, bool)
    if state.exists:
        for start, end in zip(*state.get, strict=True):
            seen[start:end] = True
    for rows in batches:
        offsets = (rows["offset"] % OFFSET_BLOCK).to_numpy(np.int64)
        new = ~seen[offsets] & ~rows["offset"].duplicated().to_numpy()
        seen[offsets] = True
        yield rows.loc[new, rows.columns != "_block"]
    edges = np.flatnonzero(np.diff(seen, prepend=False, append=False))
    state.update((edges[::2].tolist(), edges[1::2].tolist()))


def _new_messages(messages: DataFrame) -> DataFrame:
    """The stream without copies of messages it has delivered before, however late they come.

    Offsets of a partition count up without gaps, so what has been seen is kept as ranges of offsets:
    one small state row for each block of ``OFFSET_BLOCK`` offsets, not one for each message. Blocks
    also spread the messages of a large partition over all tasks.
    """
    blocks = messages.withColumn("_block", F.floor(F.col("offset") / OFFSET_BLOCK)).groupBy("topic", "partition", "_block")
    return blocks.applyInPandasWithState(
        _first_copies, messages.schema, "starts array<int>, ends array<int>", "append", GroupStateTimeout.NoTimeout)


def distinct_messages(messages: DataFrame, source: TopicSource | None = None) -> DataFrame:
    """One row per message identity ``(topic, partition, offset)``.

    Copies in a landed export are exact, so on a bounded table a plain ``distinct`` over
    the selected columns (all derived from the message) keeps one per identity; it runs as
    a hash aggregation with a map-side pre-aggregation. On a stream the ranges of offsets seen
    so far are kept as state. A broker never delivers copies, so its messages pass through unchanged.
    """
    if source is not None and not source.may_hold_copies:
        return messages
    return _new_messages(messages) if messages.isStreaming else messages.distinct()


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with key and value decoded from UTF-8 bytes to text; NULL stays NULL."""
    return messages.withColumn("key", F.col("key").cast("string")).withColumn(
        "value", F.col("value").cast("string")
    )


def decode_snapshot(messages: DataFrame) -> DataFrame:
    """Each message with text key and value and its broker time as whole epoch seconds."""
    return decoded(messages).select(
        "topic",
        "partition",
        "offset",
        "key",
        "value",
        F.unix_seconds("timestamp").alias("ts_seconds"),
    )


def spread_over_slots(messages: DataFrame) -> DataFrame:
    """Spreads a bounded input with fewer splits than task slots over all slots.

    Parsing is CPU-bound, so a topic landed as one unsplittable file would otherwise be
    parsed by a single task. Inputs that already have at least as many splits as the
    cluster has slots (any large topic) are returned unchanged, without a shuffle.
    """
    slots = messages.sparkSession.sparkContext.defaultParallelism
    if messages.isStreaming or messages.rdd.getNumPartitions() >= slots:
        return messages
    return messages.repartition(slots)
