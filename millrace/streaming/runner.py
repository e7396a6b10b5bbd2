"""Starting streaming queries with a checkpoint and a trigger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The plant's refresh interval for published results.
EVERY_FIVE_SECONDS = {"processingTime": "5 seconds"}
# Process what is there now, in as many micro-batches as the source's limits give, then stop.
UNTIL_CAUGHT_UP = {"availableNow": True}

# Readers of a table that a stream replaces or folds have so long to finish.
KEPT_FOR = dt.timedelta(hours=1)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, name: str | None = None,
          spark: SparkSession | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Starts ``writer`` with ``checkpoint``; with ``UNTIL_CAUGHT_UP`` waits until it has finished.

    The checkpoint records the source positions and the state, so a restart with the same
    folder resumes after the last committed micro-batch. ``state_partitions`` sets how many
    partitions the query's state (and shuffles) use; Spark fixes that number in the
    checkpoint at the first start, so size it for the state, not for one batch. The setting
    applies to this query only: the stream takes a copy of the session settings when it
    starts, and the session's own value is restored right after.
    """
    trigger = trigger or EVERY_FIVE_SECONDS
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    if state_partitions is not None and spark is not None:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            query = writer.start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    else:
        query = writer.start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
