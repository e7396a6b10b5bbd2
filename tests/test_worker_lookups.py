"""Searches and ordered listings of the worker table."""

from __future__ import annotations

from millrace.operators import workers

SCHEMA = "ID string, FirstName string, LastName string, Dep int"


def table(spark):
    rows = [("W2", "a", "Brown", 1), ("W10", "b", "brown", None), ("W1", None, "Browning", 3), ("W3", "d", None, 4),
            ("W4", "e", "Straße", 5)]
    return spark.createDataFrame(rows, SCHEMA)


def test_pattern_ignores_case_and_orders_by_name(spark):
    exact = workers.find_by_pattern(table(spark), "BROWN").orderBy("position").collect()
    assert [(r.position, r.ID) for r in exact] == [(1, "W2"), (2, "W10")]
    wild = workers.find_by_pattern(table(spark), "br_wn%").orderBy("position").collect()
    assert [r.ID for r in wild] == ["W2", "W1", "W10"]
    assert [r.ID for r in workers.find_by_pattern(table(spark), "strasse").collect()] == ["W4"]


def test_text_key_order(spark):
    ordered = workers.list_ordered(table(spark)).orderBy("position").collect()
    assert [(r.position, r.ID) for r in ordered] == [(1, "W1"), (2, "W10"), (3, "W2"), (4, "W3"), (5, "W4")]
    assert [r.ID for r in workers.head(table(spark), 2).orderBy("position").collect()] == ["W1", "W10"]


def test_positions_over_many_partitions(spark):
    many = spark.range(0, 5000, numPartitions=13).selectExpr("concat('W', id) AS ID", "'f' AS FirstName",
                                                             "'l' AS LastName", "CAST(id AS INT) AS Dep")
    got = workers.list_ordered(many.repartition(7)).select("position", "ID").collect()
    expected = sorted(f"W{i}" for i in range(5000))
    assert sorted((r.position, r.ID) for r in got) == list(enumerate(expected, start=1))


def test_equality_and_case_insensitive_lookup(spark):
    assert [r.ID for r in workers.find_by_value(table(spark), "LastName", "Brown").collect()] == ["W2"]
    assert sorted(r.ID for r in workers.find_by_value_ignore_case(table(spark), "LastName", "BROWN").collect()) == ["W10", "W2"]


def test_lines_and_records(spark):
    lines = {r.ID: r.line for r in workers.record_lines(table(spark)).collect()}
    assert lines["W10"] == "W10 | b | brown | null"
    compact = {r.ID: r.line for r in workers.record_lines(table(spark), spaced=False).collect()}
    assert compact["W1"] == "W1|null|Browning|3"
    names = {r.ID: r.full_name for r in workers.with_full_name(table(spark)).collect()}
    assert names["W1"] == "null Browning"
    records = {r.id: r.department for r in workers.as_records(table(spark)).collect()}
    assert records["W10"] == 0


def test_case_insensitive_lookup_lowers_each_character(spark):
    rows = [("W1", None, "ΣΑΣ", 1), ("W2", None, "σασ", 2), ("W3", None, "İlker", 3), ("W4", None, "ilker", 4),
            ("W5", None, "Ilker ", 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.ID for r in workers.find_by_value_ignore_case(df, "LastName", "σΑσ").collect()) == ["W1", "W2"]
    assert sorted(r.ID for r in workers.find_by_value_ignore_case(df, "LastName", "ILKER").collect()) == ["W3", "W4"]


def test_pattern_escapes_wildcards(spark):
    rows = [("W1", None, "O_Neil%", 1), ("W2", None, "OxNeil!", 2), ("W3", None, "o_neil%x", 3)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.ID for r in workers.find_by_pattern(df, "o\\_neil\\%").collect()) == ["W1"]
    assert sorted(r.ID for r in workers.find_by_pattern(df, "o_neil%").collect()) == ["W1", "W2", "W3"]
