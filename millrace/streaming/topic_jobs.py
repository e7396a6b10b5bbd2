"""Streams over the label topic: running label and word counts, inspection, consumers.

All of them read the topic from its earliest offsets, drop copies of a message (state keyed
by blocks of offsets) and decode the value. Running counts are a streaming aggregation
with one state row per label or word.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import NON_WORD_PATTERN, STOP_WORDS
from millrace.operators.counts import (
    ANIMAL_LABELS,
    label_table,
    merged_summaries,
    summary_estimates,
    word_summary,
    words,
)
from millrace.sinks.tables import KeyedTable, VersionedTable
from millrace.sinks.topics import TopicSink, publish
from millrace.sources.topics import MESSAGE_ID, TopicSource, decoded, distinct_messages, stream_topic
from millrace.streaming.runner import EVERY_FIVE_SECONDS, KEPT_FOR, start
from millrace.workspace import list_children


def decoded_stream(spark: SparkSession, source: TopicSource, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic's distinct messages as a stream, key and value as text."""
    return decoded(distinct_messages(stream_topic(spark, source, max_files_per_trigger), source))


def running_word_counts(spark: SparkSession, source: TopicSource, pattern: str = NON_WORD_PATTERN,
                        stop_words: Sequence[str] = STOP_WORDS, max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming ``word, count`` aggregate."""
    values = decoded_stream(spark, source, max_files_per_trigger).select("value")
    return words(values, "value", pattern, stop_words).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_label_count_stream(spark: SparkSession, source: TopicSource, table_root: str, checkpoint: str,
                             labels: Sequence[str] = ANIMAL_LABELS, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None, keep_for: dt.timedelta = KEPT_FOR,
                             state_partitions: int | None = None):
    """After every batch, stores the six label counts, zeros included, as a new table version."""
    table = VersionedTable(spark, table_root, keep_for=keep_for)
    values = decoded_stream(spark, source, max_files_per_trigger)
    counted = values.filter(F.col("value").isin(list(labels))).groupBy(F.col("value").alias("label")).agg(
        F.count(F.lit(1)).alias("count")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        full = label_table(spark, labels).join(F.broadcast(batch), "label", "left").select(
            "position", "label", F.coalesce("count", F.lit(0)).cast("long").alias("count")
        )
        table.commit(full)

    writer = counted.writeStream.outputMode("complete").foreachBatch(store)
    return start(writer, checkpoint, trigger or EVERY_FIVE_SECONDS,
                 spark=spark, state_partitions=state_partitions)


def start_word_count_topic_stream(spark: SparkSession, source: TopicSource, sink: TopicSink, checkpoint: str,
                                  partitions: int = 4, trigger: dict | None = None,
                                  max_files_per_trigger: int | None = None,
                                  state_partitions: int | None = None):
    """Publishes ``(word, new count as text)`` for every word whose count changed in a batch.

    Messages are spread over topic partitions by word, so all messages of a word sit in one
    partition in publication order and the last one carries the current count.
    """
    counts = running_word_counts(spark, source, max_files_per_trigger=max_files_per_trigger)

    def send(batch: DataFrame, batch_id: int) -> None:
        messages = batch.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value"))
        publish(messages.repartition(partitions, "key"), sink, partitions)

    writer = counts.writeStream.outputMode("update").foreachBatch(send)
    return start(writer, checkpoint, trigger or EVERY_FIVE_SECONDS,
                 spark=spark, state_partitions=state_partitions)


def latest_per_key(topic: DataFrame) -> DataFrame:
    """A topic reduced to the last message of each key: ``key, value`` as text."""
    last = topic.groupBy(F.col("key").cast("string").alias("key")).agg(
        F.max(F.struct("partition", "offset", F.col("value").cast("string").alias("value"))).alias("_last")
    )
    return last.select("key", "_last.value")


def start_word_count_view_stream(spark: SparkSession, source: TopicSource, view: str, table_root: str,
                                 checkpoint: str, trigger: dict | None = None,
                                 max_files_per_trigger: int | None = None, keep_for: dt.timedelta = KEPT_FOR,
                                 state_partitions: int | None = None):
    """Keeps a temporary view ``view`` showing the complete current word counts.

    Each batch stores its counts as a new version of a table and points the view at it, so
    SQL on ``view`` sees whole batches and the counts never pass through the driver (a
    memory sink would collect them there). Replaced versions stay for ``keep_for``, so a
    query still reading one has time to finish.
    """
    table = VersionedTable(spark, table_root, keep_for=keep_for)
    counts = running_word_counts(spark, source, max_files_per_trigger=max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        version = table.commit(batch)
        table.read(version).createOrReplaceTempView(view)

    writer = counts.writeStream.outputMode("complete").foreachBatch(store)
    return start(writer, checkpoint, trigger or EVERY_FIVE_SECONDS, name=view,
                 spark=spark, state_partitions=state_partitions)


def start_word_count_upsert_stream(spark: SparkSession, source: TopicSource, table: KeyedTable,
                                   checkpoint: str, trigger: dict | None = None,
                                   max_files_per_trigger: int | None = None,
                                   state_partitions: int | None = None):
    """Overwrites the stored ``word, counts`` rows of every word whose running count changed.

    ``table`` is keyed by ``word``; a batch writes the words it changed and no others. Counts are
    absolute, so a replayed batch is harmless.
    """
    counts = running_word_counts(spark, source, max_files_per_trigger=max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.put(batch.select("word", F.col("count").cast("int").alias("counts")))

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, checkpoint, trigger or EVERY_FIVE_SECONDS,
                 spark=spark, state_partitions=state_partitions)


def start_console_stream(spark: SparkSession, source: TopicSource, checkpoint: str, capture: str | None = None,
                         rows_shown: int = 20, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None, state_partitions: int | None = None):
    """Prints each batch's decoded values for inspection; optionally keeps every row under ``capture``.

    Only ``rows_shown`` rows of a batch reach the console, so a large batch is not pulled into
    the driver. Without ``capture`` this is Spark's console sink; with it, each batch is shown
    and written to ``<capture>/batch_id=<n>`` (overwritten if the batch is replayed).
    """
    values = decoded_stream(spark, source, max_files_per_trigger).select(*MESSAGE_ID, "value")
    if capture is None:
        writer = values.writeStream.format("console").option("numRows", str(rows_shown)).option("truncate", "false")
        return start(writer, checkpoint, trigger or EVERY_FIVE_SECONDS,
                     spark=spark, state_partitions=state_partitions)

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        batch.select("value").show(rows_shown, truncate=False)
        batch.write.mode("overwrite").parquet(f"{capture.rstrip('/')}/batch_id={batch_id}")

    writer = values.writeStream.outputMode("append").foreachBatch(show)
    return start(writer, checkpoint, trigger or EVERY_FIVE_SECONDS,
                 spark=spark, state_partitions=state_partitions)


def consume(spark: SparkSession, source: TopicSource, consumer: str, positions: str, deliveries: str,
            trigger: dict | None = None, max_files_per_trigger: int | None = None,
            state_partitions: int | None = None):
    """Delivers the topic to consumer ``consumer``, continuing from its saved position.

    The position is the streaming checkpoint ``<positions>/<consumer>``: a consumer with no
    checkpoint starts at the earliest offsets, one with a checkpoint gets only what arrived
    since. Delivered messages land under ``<deliveries>/<consumer>/batch_id=<n>``.
    """
    rows = decoded_stream(spark, source, max_files_per_trigger).select(*MESSAGE_ID, "key", "value", "timestamp")
    target = f"{deliveries.rstrip('/')}/{consumer}"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = rows.writeStream.outputMode("append").foreachBatch(deliver)
    return start(writer, f"{positions.rstrip('/')}/{consumer}", trigger or EVERY_FIVE_SECONDS,
                 spark=spark, state_partitions=state_partitions)


def delivered(spark: SparkSession, deliveries: str, consumer: str) -> DataFrame:
    """Everything delivered to ``consumer`` so far."""
    target = f"{deliveries.rstrip('/')}/{consumer}"
    if not list_children(spark, target):
        return spark.createDataFrame([], "topic string, partition int, offset bigint, key string, value string, timestamp timestamp")
    return spark.read.parquet(target).drop("batch_id")


def start_frequent_word_stream(spark: SparkSession, source: TopicSource, table_root: str, checkpoint: str,
                               min_share: float = 0.001, trigger: dict | None = None,
                               max_files_per_trigger: int | None = None, keep_for: dt.timedelta = KEPT_FOR,
                               state_partitions: int | None = None):
    """Keeps estimated counts of every word that may reach ``min_share`` of all words, in bounded memory.

    Each micro-batch is reduced to a Misra-Gries summary of k = floor(1/min_share) counters, which is merged
    into the running summary (k counters, whatever the vocabulary). That one is kept in the folder of the
    checkpoint, with the number of its batch, so a replayed batch isn't counted twice. After every batch the
    estimates (true count <= estimate <= true count + min_share * words so far) are stored
    as a new version of ``table_root``.
    """
    k = int(1 / min_share)
    values = decoded_stream(spark, source, max_files_per_trigger).select("value")
    table = VersionedTable(spark, table_root, keep_for=keep_for)
    summaries = VersionedTable(spark, f"{checkpoint.rstrip('/')}/summaries", keep_for=keep_for)

    def store(batch: DataFrame, batch_id: int) -> None:
        known = summaries.read() if summaries.latest_version() is not None else None
        if known is None or known.first()["batch_id"] < batch_id:
            summary = word_summary(words(batch, "value"), k)
            if known is not None:
                summary = merged_summaries(summary.unionByName(known.drop("batch_id")), k, 1)
            summaries.commit(summary.withColumn("batch_id", F.lit(batch_id).cast("long")))
        table.commit(summary_estimates(summaries.read().drop("batch_id").coalesce(1), k))

    writer = values.writeStream.outputMode("append").foreachBatch(store)
    return start(writer, checkpoint, trigger or EVERY_FIVE_SECONDS,
                 spark=spark, state_partitions=state_partitions)
