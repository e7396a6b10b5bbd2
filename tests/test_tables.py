"""Table slices, versioned tables and copies."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from millrace.sinks.tables import KeyedTable, VersionedTable, copy_table
from millrace.sources.tables import load_table, range_predicates
from millrace.workspace import fresh_folder, list_children
from tests.conftest import data_dir


@pytest.mark.parametrize("bounds", [[], ["W5"], ["W1", "W2", "W5", "W9", "W5"], ["a'b"]])
def test_slices_cover_every_row_once(spark, bounds):
    table = spark.read.parquet(f"{data_dir('odd')}/workers.parquet")
    with_null = table.unionByName(spark.createDataFrame([(None, "x", "y", 1)], table.schema))
    slices = [with_null.filter(p) for p in range_predicates("ID", bounds)]
    total = slices[0]
    for part in slices[1:]:
        total = total.unionByName(part)
    assert total.count() == with_null.count()
    assert total.exceptAll(with_null).count() == 0 and with_null.exceptAll(total).count() == 0


def test_versions_appear_only_when_complete(spark):
    table = VersionedTable(spark, fresh_folder(spark, "versions"))
    assert table.latest_version() is None
    table.commit(spark.createDataFrame([(1,)], "a int"))
    table.commit(spark.createDataFrame([(2,)], "a int"))
    assert table.versions() == [0, 1]
    assert [r.a for r in table.read().collect()] == [2]
    assert [r.a for r in table.read(0).collect()] == [1]


def test_copy_refuses_existing_target(spark):
    source = load_table(spark, "parquet", path=f"{data_dir('sf0.001')}/word_counts.parquet")
    target = f"{fresh_folder(spark, 'copy')}/wordcountcopy"
    copy_table(source, "parquet", path=target)
    with pytest.raises(Exception):
        copy_table(source.limit(1), "parquet", path=target)
    assert load_table(spark, "parquet", path=target).count() == source.count()


def test_incomplete_version_is_skipped(spark):
    root = fresh_folder(spark, "versions")
    table = VersionedTable(spark, root)
    table.commit(spark.createDataFrame([(1,)], "a int"))
    # A folder without a success marker, as a write that died half-way leaves it.
    spark.createDataFrame([(9,)], "a int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/v=00000001")
    assert table.versions() == [0]
    assert table.commit(spark.createDataFrame([(2,)], "a int")) == 2
    assert [r.a for r in table.read().collect()] == [2]


def test_retention_removes_only_own_replaced_versions_of_that_age(spark):
    root = fresh_folder(spark, "versions")
    VersionedTable(spark, root).commit(spark.createDataFrame([(0,)], "a int"))
    for keep_for, left in [(dt.timedelta(hours=1), [0, 1, 2, 3]), (dt.timedelta(0), [0, 1, 2, 3, 6])]:
        table = VersionedTable(spark, root, keep_for=keep_for)
        for _ in range(3):
            table.commit(spark.createDataFrame([(7,)], "a int"))
        assert table.versions() == left
    assert [r.a for r in table.read().collect()] == [7]


KEYED = "k string, v int, n long"


def test_keyed_table_merges_changes_by_key(spark):
    table = KeyedTable(spark, fresh_folder(spark, "keyed"), ["k"], sums=["n"], fold_after=3)
    assert table.is_empty()
    batches = [[("a", 1, 1), ("b", 1, 1), (None, 1, 1)], [("a", 2, 5)], [], [("a", None, 1), ("c", 3, 3)], [(None, 4, 1)]]
    for number, rows in enumerate(batches):
        table.put(spark.createDataFrame(rows, KEYED), number)
        table.put(spark.createDataFrame(rows, KEYED), number)  # a replayed batch
    assert Counter(map(tuple, table.read().collect())) == Counter([("a", None, 7), ("b", 1, 1), ("c", 3, 3), (None, 4, 2)])


def test_keyed_table_writes_changed_rows_only(spark):
    root = fresh_folder(spark, "keyed")
    table = KeyedTable(spark, root, ["k"])
    table.put(spark.range(1000).selectExpr("string(id) k", "int(id) v"))
    table.put(spark.createDataFrame([("5", 0)], "k string, v int"))
    table.put(spark.createDataFrame([], "k string, v int"))
    assert [spark.read.parquet(f"{root}/{folder}").count() for folder in sorted(list_children(spark, root))] == [1000, 1]
    assert table.read().filter("k = '5'").first().v == 0 and table.read().count() == 1000


def test_folding_keeps_what_others_wrote(spark):
    root = fresh_folder(spark, "keyed")
    KeyedTable(spark, root, ["k"]).put(spark.createDataFrame([("x", 0)], "k string, v int"))
    table = KeyedTable(spark, root, ["k"], fold_after=3, keep_for=dt.timedelta(0))
    for i in range(1, 6):
        table.put(spark.createDataFrame([("k", i)], "k string, v int"))
    assert sorted(list_children(spark, root)) == ["changes=00000000", "whole=00000005"]
    assert sorted(map(tuple, table.read().collect())) == [("k", 5), ("x", 0)]
