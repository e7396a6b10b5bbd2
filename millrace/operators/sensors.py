"""The sensor pipeline's operators: parse lines, reject the malformed, keep numbers, average.

Input of :func:`parse_sensor_lines` is any DataFrame with a text ``value`` column: decoded
topic messages, or lines of landed text files. Each stage adds or filters columns and keeps
the others, so message identities ride along for de-duplication and quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.sensor_fields import (
    strict_event_time,
    epoch,
    average_text,
    is_java_double,
    lenient_event_time,
    line_fields,
    truncated_int,
)

READING_COLUMNS = ("NS", "SensorID", "Value", "Timestamp")
SENSOR_KEY = ("NS", "SensorID")

# Why a line is malformed.
NULL_VALUE = "null_value"
BAD_SHAPE = "bad_shape"
BAD_TIME = "bad_time"

ON_ERROR_MODES = ("fail", "drop")


def _computed_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Adds ``expression`` as column ``name``, evaluated once per row.

    The value is computed in an ordinary projection, where Spark shares repeated
    subexpressions, and then passed through a one-element ``explode``. Catalyst neither
    inlines a generated column into later expressions nor pushes a filter on it below the
    generator, so the regular expressions behind it run once per row however often it is used.
    """
    staged = f"{name}_computed"
    return df.withColumn(staged, expression).select("*", F.explode(F.array(staged)).alias(name)).drop(staged)


def with_parse_result(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds the reading columns and ``reason`` (NULL when the line is well formed).

    The line itself moves to ``_line``: Spark matches column names without regard to case,
    so a ``value`` column and the ``Value`` reading column could not live side by side.
    """
    line = F.col("_line")
    staged = _computed_once(lines.withColumnRenamed(value_col, "_line"), "_fields", line_fields(line))
    fields = F.col("_fields")
    staged = _computed_once(staged, "_event_time", lenient_event_time(F.get(fields, 3)))
    n = F.size(fields)
    event_time = F.col("_event_time")
    short = n < 3
    return staged.withColumns(
        {
            "NS": F.get(fields, 0),
            "SensorID": F.when(n == 1, F.lit("")).otherwise(F.get(fields, 1)),
            "Value": F.when(short, F.lit("")).otherwise(F.get(fields, 2)),
            "Timestamp": F.when(short, epoch()).otherwise(event_time),
            "reason": F.when(line.isNull(), F.lit(NULL_VALUE))
            .when((n == 0) | (n == 3), F.lit(BAD_SHAPE))
            .when((n >= 4) & event_time.isNull(), F.lit(BAD_TIME)),
        }
    ).drop("_fields", "_event_time")


def parse_sensor_lines(lines: DataFrame, on_error: str = "fail", value_col: str = "value") -> DataFrame:
    """Typed readings ``NS, SensorID, Value, Timestamp`` from ``NS;SensorID;Value;Time`` lines.

    One field gives ``(f1, '', '', epoch)``, two give ``(f1, f2, '', epoch)``, four or more
    give the first three fields and the lenient event time of the fourth. A NULL line, three
    fields, only ';' or an unreadable time is malformed: ``on_error='fail'`` stops the query
    at the first one, ``'drop'`` leaves it out (see :func:`sensor_line_rejects` to keep them).
    The input's other columns are kept; the line column is replaced by the reading.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    parsed = with_parse_result(lines, value_col)
    reason = F.col("reason")
    if on_error == "drop":
        kept = parsed.filter(reason.isNull())
    else:
        shown = F.coalesce(F.col("_line"), F.lit("NULL"))
        message = F.concat(F.lit("malformed sensor line ("), reason, F.lit("): "), shown)
        kept = parsed.filter(F.when(reason.isNull(), F.lit(True)).otherwise(F.raise_error(message)))
    return kept.drop("reason", "_line")


def sensor_line_rejects(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The malformed lines, text unchanged, with their ``reason``: the quarantine for drop mode."""
    parsed = with_parse_result(lines, value_col)
    return (
        parsed.filter(F.col("reason").isNotNull())
        .drop(*READING_COLUMNS)
        .withColumnRenamed("_line", value_col)
    )


def numeric_readings(readings: DataFrame) -> DataFrame:
    """Readings whose ``Value`` text is a number in Java's double syntax."""
    return readings.filter(is_java_double(F.col("Value")))


def readings_as_int(readings: DataFrame) -> DataFrame:
    """Replaces the ``Value`` text with the truncated 32-bit integer (NULL when it has none)."""
    return readings.withColumn("Value", truncated_int(F.col("Value")))


def sensor_averages(int_readings: DataFrame) -> DataFrame:
    """``AvgValue`` per ``(NS, SensorID)``: the mean of non-NULL integer values, NULL if none.

    Grouping is a partial (map-side) aggregation followed by a merge, so a sensor that sends
    a large share of all messages costs one small partial row per task, not a hot task.
    """
    return int_readings.groupBy(*SENSOR_KEY).agg(F.avg("Value").alias("AvgValue"))


def averages_as_snapshot(averages: DataFrame, stamp: Column) -> DataFrame:
    """The published snapshot shape: ``NS, SensorID, Value`` (average as text), ``Timestamp``."""
    return averages.select(
        *SENSOR_KEY,
        average_text(F.col("AvgValue")).alias("Value"),
        stamp.alias("Timestamp"),
    )


def event_times(lines: DataFrame, strict: bool = False, value_col: str = "value") -> DataFrame:
    """``time_text`` (the fourth field) and its ``event_time`` for lines of four or more fields.

    Lenient by default (see :func:`millrace.functions.sensor_fields.lenient_event_time`);
    ``strict=True`` accepts only exact ``yyyy-MM-dd HH:mm:ss.SSS`` text naming a real instant.
    Both are NULL-safe: an unreadable time gives NULL, not an error.
    """
    staged = _computed_once(lines, "_fields", line_fields(F.col(value_col)))
    with_four = staged.filter(F.size("_fields") >= 4)
    text = F.get(F.col("_fields"), 3)
    parse = strict_event_time if strict else lenient_event_time
    others = [c for c in lines.columns if c != value_col]
    return with_four.select(*others, text.alias("time_text"), parse(text).alias("event_time"))


def reject_summary(rejects: DataFrame, time_col: str = "broker_time") -> DataFrame:
    """Malformed messages per UTC day of ``time_col`` and reason: ``day, reason, messages``.

    Name the broker time anything but ``timestamp``: Spark matches names without regard to
    case, and parsing adds a ``Timestamp`` column.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(time_col) / F.lit(86_400)).cast("int"))
    return rejects.groupBy(utc_day.alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def lateness(readings: DataFrame, allowed: str = "20 minutes") -> DataFrame:
    """Per sensor, how late readings reach the broker compared with their event time.

    ``readings`` needs ``NS, SensorID, Timestamp`` (event time) and ``timestamp`` renamed to
    ``broker_time``. Result: ``NS, SensorID, readings, late_readings`` (more than ``allowed``
    behind), ``max_delay_seconds``. Readings without a time of their own are not counted.
    """
    delay = (F.unix_micros("broker_time") - F.unix_micros("Timestamp")) / F.lit(1_000_000.0)
    limit = _interval_seconds(allowed)
    timed = readings.filter(F.col("Timestamp") != epoch())
    return timed.groupBy(*SENSOR_KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(delay > limit, True)).alias("late_readings"),
        F.max(delay).alias("max_delay_seconds"),
    )


def _interval_seconds(text: str) -> float:
    amount, unit = text.split()
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return float(amount) * seconds


def hourly_averages(int_readings: DataFrame, width: str = "1 hour") -> DataFrame:
    """Per sensor and event-time window: ``NS, SensorID, window_start, readings, AvgValue``.

    Windows are tumbling, aligned to the epoch in UTC. On a bounded table every reading
    counts, late or not; ``readings`` counts the numeric readings, ``AvgValue`` averages their
    non-NULL integers.
    """
    windowed = int_readings.groupBy(*SENSOR_KEY, F.window("Timestamp", width).alias("_window"))
    return windowed.agg(F.count(F.lit(1)).alias("readings"), F.avg("Value").alias("AvgValue")).select(
        *SENSOR_KEY, F.col("_window.start").alias("window_start"), "readings", "AvgValue"
    )


def hourly_sums(int_readings: DataFrame, allowed: str = "20 minutes") -> DataFrame:
    """Per sensor and UTC hour of event time, sums that can be added up over parts of the data.

    ``int_readings`` also has ``broker_time``. ``readings`` counts the numeric readings, ``late_readings`` those
    that the broker got more than ``allowed`` after the end of their hour; ``numbers`` and ``total``
    count and sum the non-NULL integers.
    """
    micros = 1_000_000
    start = F.floor(F.unix_micros("Timestamp") / F.lit(3600 * micros)) * F.lit(3600)
    closed = (start + 3600 + int(_interval_seconds(allowed))) * F.lit(micros)
    return int_readings.groupBy(*SENSOR_KEY, F.timestamp_seconds(start).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.unix_micros("broker_time") > closed).alias("late_readings"),
        F.count("Value").alias("numbers"), F.coalesce(F.sum("Value"), F.lit(0)).alias("total"))
