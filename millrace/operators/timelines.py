"""What a sensor's readings tell in their order: periods spent in one state, and silences.

A sensor may send a large share of all messages, so none of these operators orders all readings of a
sensor in one task. Time is cut into stretches that are worked on apart, and only one small row for
each stretch is compared with its neighbours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.sensor_fields import is_java_double
from millrace.operators.sensors import SENSOR_KEY

HOUR = dt.timedelta(hours=1)
_NO_TIME = -(1 << 63)  # the stretch of readings without a time, before all others


def _micros(length: dt.timedelta) -> int:
    return length // dt.timedelta(microseconds=1)


def state_readings(readings: DataFrame) -> DataFrame:
    """Readings with a value, of those sensors that never sent a number."""
    is_number = is_java_double(F.col("Value"))
    numeric = readings.filter(is_number).select(*SENSOR_KEY).distinct()
    # A number is no state, so it needn't travel to the join that drops its sensor. A sensor with a NULL name equals none there.
    unnamed = F.col("NS").isNull() | F.col("SensorID").isNull()
    return readings.filter((F.col("Value") != "") & (~is_number | unnamed)).join(numeric, list(SENSOR_KEY), "left_anti")


def state_intervals(readings: DataFrame, stretch: dt.timedelta = HOUR) -> DataFrame:
    """The longest runs of equal values of each sensor: ``NS, SensorID, position, state, start_time, end_time, readings``.

    ``readings`` has ``NS, SensorID, Value, Timestamp`` and the message identity, which orders readings of the
    same time. An interval ends where the next one starts; the last one of a sensor is open (NULL).
    Intervals are found within each stretch of time; then the stretches of a sensor are lined up to see where an
    interval goes on and how many came before.
    """
    part = [*SENSOR_KEY, "_stretch"]
    number = F.floor(F.unix_micros("Timestamp") / F.lit(_micros(stretch)))
    # The pieces are read twice. Only without NULLs here do both plans shuffle the same rows, so that Spark does it once.
    placed = readings.withColumn("_stretch", F.coalesce(number, F.lit(_NO_TIME)))
    order = Window.partitionBy(*part).orderBy("Timestamp", "topic", "partition", "offset")
    changed = placed.withColumn("_changed", F.when(F.lag("Value").over(order) == F.col("Value"), 0).otherwise(1))
    pieces = changed.withColumn("_piece", F.sum("_changed").over(order)).groupBy(*part, "_piece").agg(
        F.max("Value").alias("state"), F.min("Timestamp").alias("start"), F.count(F.lit(1)).alias("readings"))

    stretches = pieces.groupBy(*part).agg(
        F.max("_piece").alias("pieces"), F.min_by("state", "_piece").alias("first"), F.max_by("state", "_piece").alias("last"))
    line = Window.partitionBy(*SENSOR_KEY).orderBy("_stretch")
    goes_on = F.when(F.lag("last").over(line) == F.col("first"), 1).otherwise(0)
    lined_up = stretches.withColumn("_goes_on", goes_on).select(
        *part, (F.sum(F.col("pieces") - F.col("_goes_on")).over(line) - F.col("pieces")).alias("before"))

    # Every piece also tells the interval before it where that one ends.
    position = F.col("before") + F.col("_piece")
    own = F.struct(position.alias("position"), "state", "readings", "start", F.lit(None).cast("timestamp").alias("end"))
    previous = F.struct((position - 1).alias("position"), F.lit(None).cast("string").alias("state"), F.lit(0).cast("long").alias("readings"),
                        F.lit(None).cast("timestamp").alias("start"), F.col("start").alias("end"))
    told = pieces.join(lined_up, part).filter("start IS NOT NULL").select(*SENSOR_KEY, F.inline(F.array(own, previous)))
    return told.groupBy(*SENSOR_KEY, "position").agg(
        F.max("state").alias("state"), F.min("start").alias("start_time"), F.min("end").alias("end_time"),
        F.sum("readings").alias("readings")).filter("position > 0")


def silences(messages: DataFrame, until: dt.datetime | None, limit: dt.timedelta = dt.timedelta(hours=6)) -> DataFrame:
    """Stretches longer than ``limit`` without a message of a sensor: ``NS, SensorID, silent_from, silent_to, seconds``.

    ``messages`` has ``NS, SensorID, broker_time``; ``until`` is the end of the topic. A sensor that is silent to the end has
    no ``silent_to``. Two messages more than ``limit`` apart never fall into the same stretch of that length, so the
    first and last message of each stretch are enough.
    """
    stretch = F.floor(F.unix_micros("broker_time") / F.lit(_micros(limit)))
    ends = messages.groupBy(*SENSOR_KEY, stretch.alias("_stretch")).agg(
        F.min("broker_time").alias("first"), F.max("broker_time").alias("silent_from"))
    silent_to = F.lead("first").over(Window.partitionBy(*SENSOR_KEY).orderBy("_stretch"))
    length = F.unix_micros(F.coalesce("silent_to", F.lit(until).cast("timestamp"))) - F.unix_micros("silent_from")
    return ends.withColumn("silent_to", silent_to).withColumn("_length", length).filter(F.col("_length") > _micros(limit)).select(
        *SENSOR_KEY, "silent_from", "silent_to", F.floor(F.col("_length") / 1_000_000).alias("seconds"))
