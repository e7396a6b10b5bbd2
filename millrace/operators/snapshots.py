"""The history of published sensor averages: latest values, replays removed, per-run finals.

Snapshot rows are ``NS, SensorID, Value, Timestamp, batch_id``: each micro-batch of a run
republishes every sensor under the run's stamp, and a batch replayed after a failure may
have been written twice (exact copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENSOR = ("NS", "SensorID")
SNAPSHOT_KEY = ("NS", "SensorID", "Timestamp", "batch_id")


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Each sensor's row with the greatest ``Timestamp``, then the greatest ``batch_id``.

    ``max`` over a struct compares field by field, so this is one partial aggregation per
    sensor; a sensor with a large share of the history does not become a hot task.
    """
    latest = history.groupBy(*SENSOR).agg(F.max(F.struct("Timestamp", "batch_id", "Value")).alias("_last"))
    return latest.select(*SENSOR, "_last.Value", "_last.Timestamp", "_last.batch_id")


def without_replays(history: DataFrame) -> DataFrame:
    """One row per ``(NS, SensorID, Timestamp, batch_id)``; copies are exact, so ``distinct``."""
    return history.select(*SENSOR, "Value", "Timestamp", "batch_id").distinct()


def final_per_run(history: DataFrame) -> DataFrame:
    """Per run (``Timestamp``) and sensor: the value of its last batch and how many batches had it."""
    per_run = history.groupBy("Timestamp", *SENSOR).agg(
        F.max(F.struct("batch_id", "Value")).alias("_last"),
        F.count_distinct("batch_id").alias("batches"),
    )
    return per_run.select("Timestamp", *SENSOR, "_last.Value", "_last.batch_id", "batches")
