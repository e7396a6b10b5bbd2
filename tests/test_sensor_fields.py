"""Event times, number syntax and truncation on single values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.functions.sensor_fields import is_java_double, lenient_event_time, strict_event_time, truncated_int

LENIENT = [
    ("2019-03-25 10:00:00.5", dt.datetime(2019, 3, 25, 10, 0, 0, 5000)),
    ("2019-03-25 10:00:00.123456", dt.datetime(2019, 3, 25, 10, 2, 3, 456000)),
    ("2019-02-30 10:00:00.000", dt.datetime(2019, 3, 2, 10, 0)),
    ("2019-03-25 10:00:00.123x", dt.datetime(2019, 3, 25, 10, 0, 0, 123000)),
    ("2019-03-25 10:00:00.123Z", dt.datetime(2019, 3, 25, 10, 0, 0, 123000)),
    (" 2019-3-5  7:8:9.1", dt.datetime(2019, 3, 5, 7, 8, 9, 1000)),
    ("2019-12-31 25:61:61.000", dt.datetime(2020, 1, 1, 2, 2, 1)),
    ("2019-03-25 10:00:00", None),
    ("yesterday", None),
    ("", None),
    (None, None),
]


def micros(value):
    if value is None:
        return None
    return (value.replace(tzinfo=dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def evaluate(spark, expression, values, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.out for r in df.select("i", expression(F.col("v")).alias("out")).orderBy("i").collect()]


def test_lenient_times(spark):
    got = evaluate(spark, lambda c: F.unix_micros(lenient_event_time(c)), [t for t, _ in LENIENT])
    assert got == [micros(e) for _, e in LENIENT]


def test_strict_times_accept_only_exact_real_instants(spark):
    texts = ["2019-03-25 10:00:00.123", "2019-02-30 10:00:00.000", "2019-03-25 24:00:00.000",
             "2019-03-25 10:00:00.12", " 2019-03-25 10:00:00.123", "2019-03-25 10:00:00.123\n", "2020-02-29 23:59:59.999"]
    got = evaluate(spark, lambda c: F.unix_micros(strict_event_time(c)), texts)
    assert got == [micros(dt.datetime(2019, 3, 25, 10, 0, 0, 123000)), None, None, None, None, None,
                   micros(dt.datetime(2020, 2, 29, 23, 59, 59, 999000))]


@pytest.mark.parametrize("text,numeric,as_int", [
    ("12.7", True, 12), ("-12.7", True, -12), ("+5", True, 5), (".5", True, 0), ("5.", True, 5),
    ("-0.75", True, 0), ("1e3", True, None), ("NaN", True, None), ("Infinity", True, None),
    ("-Infinity", True, None), ("1d", True, None), ("0x1p3", True, None), ("0X.8P-1f", True, None),
    ("2147483648", True, None), ("2147483647", True, 2147483647), (" 7 ", True, None), ("\t7", True, None),
    ("4.20E-02", True, None), ("true", False, None), ("1,5", False, None), ("inf", False, None),
    ("nan", False, None), (".", False, None), ("", False, None), ("0x1", False, None), ("1e", False, None),
])
def test_number_syntax_and_truncation(spark, text, numeric, as_int):
    df = spark.createDataFrame([(text,)], "v string")
    row = df.select(is_java_double(F.col("v")).alias("n"), truncated_int(F.col("v")).alias("i")).first()
    assert row.n == numeric
    if numeric:
        assert row.i == as_int


def test_null_value_is_not_numeric(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(is_java_double(F.col("v")).alias("n")).first().n is False


def _python_lenient(y, mo, d, h, mi, s, frac):
    """1 January of y, plus mo-1 months, d-1 days, h hours, mi minutes, s seconds, frac milliseconds."""
    months = mo - 1
    year, month = y + months // 12, months % 12 + 1
    start = dt.datetime(year, month, 1)
    return start + dt.timedelta(days=d - 1, hours=h, minutes=mi, seconds=s, milliseconds=int(frac))


def test_lenient_times_against_calendar_arithmetic(spark):
    import random

    rng = random.Random(7)
    cases = []
    for _ in range(2000):
        parts = (rng.randint(1900, 2100), rng.randint(1, 99), rng.randint(1, 99), rng.randint(0, 99),
                 rng.randint(0, 99), rng.randint(0, 99), str(rng.randint(0, 10 ** rng.randint(1, 9) - 1)))
        y, mo, d, h, mi, s, frac = parts
        text = f"{' ' * rng.randint(0, 2)}{y}-{mo}-{d}{' ' * rng.randint(1, 2)}{h}:{mi}:{s}.{frac}{rng.choice(['', 'Z', 'x1'])}"
        cases.append((text, _python_lenient(*parts)))
    got = evaluate(spark, lambda c: F.unix_micros(lenient_event_time(c)), [t for t, _ in cases])
    assert got == [micros(e) for _, e in cases]


def test_truncation_against_python_integers(spark):
    import random

    rng = random.Random(11)
    texts, expected = [], []
    for _ in range(2000):
        sign = rng.choice(["", "+", "-"])
        whole = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 12)))
        point = rng.choice(["", ".", "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 4)))])
        text = sign + whole + point
        if whole:
            value = int(sign + whole) if sign != "+" else int(whole)
            expected.append(value if -2**31 <= value < 2**31 else None)
        elif point.startswith(".") and len(point) > 1:
            expected.append(0)
        else:
            expected.append(None)
        texts.append(text)
    assert evaluate(spark, truncated_int, texts) == expected
