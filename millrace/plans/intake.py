"""What the jobs set aside, kept at fixed places, and a report over it.

Under the caller's output root each source has one table of rejected items, ``<root>/<source>``, with the key and the
reason of every item. Each run stores a new version of it as a whole, so people who still
read the last one aren't disturbed; ``VersionedTable(spark, location).read()`` gives the latest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sinks.tables import VersionedTable


class Intake(NamedTuple):
    """A source that a job checks: every item's key, the rejected items, and the reasons there may be."""

    source: str
    items: DataFrame
    rejects: DataFrame
    reasons: Sequence[str]


def store_rejects(spark: SparkSession, root: str, source: str, rejects: DataFrame) -> str:
    """Stores a source's rejected items as the latest version at their place under ``root``; returns the place."""
    location = f"{root.rstrip('/')}/{source}"
    VersionedTable(spark, location).commit(rejects)
    return location


def report_rejects(spark: SparkSession, root: str, intakes: Sequence[Intake]) -> DataFrame:
    """Stores the rejects of every source, then counts them: ``source, reason, rejected, total, location``.

    There is a row for each reason of each source, also without rejects. ``total`` counts all items of the
    source. The counts are taken from what was stored, so they always add up to the items at ``location``.
    """
    parts = []
    for intake in intakes:
        location = store_rejects(spark, root, intake.source, intake.rejects)
        counted = VersionedTable(spark, location).read().groupBy("reason").agg(F.count(F.lit(1)).alias("rejected"))
        reasons = spark.createDataFrame([(r,) for r in intake.reasons], "reason string")
        parts.append(
            reasons.join(counted, "reason", "left").select(
                F.lit(intake.source).alias("source"), "reason", F.coalesce("rejected", F.lit(0)).alias("rejected"),
                intake.items.agg(F.count(F.lit(1))).scalar().alias("total"), F.lit(location).alias("location")))
    return reduce(DataFrame.unionByName, parts)
