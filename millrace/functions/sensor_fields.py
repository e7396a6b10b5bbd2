"""Column expressions for ``NS;SensorID;Value;Time`` sensor lines.

Sensor lines follow Java conventions: fields as ``String.split`` cuts them (trailing empty
fields dropped), times as a lenient ``SimpleDateFormat`` reads them, numbers as
``Double.parseDouble`` accepts them. These expressions state those rules with Spark's
built-in functions, so they stay inside whole-stage code generation and never throw on
dirty input, whatever order Catalyst evaluates them in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient event time: year, month, day, hour, minute, second and fraction as 1-4, 1-2, 1-2,
# 1-2, 1-2, 1-2 and 1-9 digits; leading white space allowed, anything after the fraction ignored.
LENIENT_TIME_PATTERN = r"^\s*(\d{1,4})-(\d{1,2})-(\d{1,2}) +(\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,9})"

# Strict event time: exactly yyyy-MM-dd HH:mm:ss.SSS and nothing around it.
STRICT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z"
STRICT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# The text grammar of java.lang.Double.valueOf: optional padding of control or space
# characters, an optional sign, then NaN, Infinity, a decimal number with an optional
# exponent, or a hexadecimal float with a binary exponent; the last two may end in f, F, d, D.
JAVA_DOUBLE_PATTERN = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|("
    r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    r"|0[xX](\p{XDigit}+\.?\p{XDigit}*|\.\p{XDigit}+)[pP][+-]?\d+"
    r")[fFdD]?)[\x00-\x20]*\z"
)

# Values the old string-to-int cast truncated: sign, digits, optional point and digits ...
TRUNCATABLE_PATTERN = r"^[+-]?\d+(\.\d*)?\z"
# ... and sign, point, digits, which truncate to zero.
FRACTION_ONLY_PATTERN = r"^[+-]?\.\d+\z"

def epoch() -> Column:
    """1970-01-01 00:00:00 UTC, the time given to readings without one."""
    return F.timestamp_seconds(F.lit(0))


def line_fields(line: Column) -> Column:
    """Fields of a line split on ';' with trailing empty fields dropped, as Java's split does.

    A line of only ';' gives an empty array; the empty line gives one empty field.
    """
    stripped = F.rtrim(line, F.lit(";"))
    return F.when((stripped == "") & (line != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, ";", -1)
    )


def lenient_event_time(text: Column) -> Column:
    """Event time read the way a lenient ``SimpleDateFormat`` reads it, in UTC; NULL if no match.

    Each part may overflow into the next: 30 February rolls into March, and the fraction
    counts whole milliseconds, so '.5' is 5 ms and '.123456' adds 123.456 seconds.
    The matched prefix is extracted once and split into its seven numbers.
    """
    matched = F.regexp_extract(text, LENIENT_TIME_PATTERN, 0)
    numbers = F.array_remove(F.split(matched, "[^0-9]+", -1), "")
    year, month, day, hour, minute, second, millis = (
        F.get(numbers, i).try_cast("long") for i in range(7)
    )
    # Calendar arithmetic on dates and plain integers keeps the result independent of
    # the session time zone: the text is read as UTC.
    first_of_month = F.add_months(F.make_date(year.cast("int"), F.lit(1), F.lit(1)), (month - 1).cast("int"))
    days = F.unix_date(first_of_month).cast("long") + day - 1
    micros = (((days * 24 + hour) * 60 + minute) * 60 + second) * 1_000_000 + millis * 1_000
    # No CASE around this: text without a match has no numbers, so every part and the result
    # are NULL, and a conditional branch would keep Spark from sharing the split between parts.
    return F.timestamp_micros(micros)


def strict_event_time(text: Column) -> Column:
    """Event time only for exact ``yyyy-MM-dd HH:mm:ss.SSS`` text naming a real instant, in UTC."""
    in_utc = F.concat(text, F.lit("+0000"))
    return F.when(
        text.rlike(STRICT_TIME_PATTERN), F.try_to_timestamp(in_utc, F.lit(STRICT_TIME_FORMAT + "Z"))
    )


def is_java_double(text: Column) -> Column:
    """True when ``Double.parseDouble`` would accept the text; false for NULL."""
    return F.coalesce(text.rlike(JAVA_DOUBLE_PATTERN), F.lit(False))


def truncated_int(text: Column) -> Column:
    """The 32-bit integer the averaging job uses for a value text, or NULL.

    '12.7' gives 12 and '-0.75' gives 0 (truncation toward zero), '.5' gives 0, and
    exponents, NaN, Infinity, padding, suffixes and values outside 32 bits give NULL.
    """
    integer_part = F.substring_index(text, ".", 1)
    return (
        F.when(text.rlike(TRUNCATABLE_PATTERN), integer_part.try_cast("int"))
        .when(text.rlike(FRACTION_ONLY_PATTERN), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def average_text(average: Column) -> Column:
    """An average as text the way the snapshot table stores it: Java's double notation."""
    return average.cast("string")
