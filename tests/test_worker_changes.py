"""Bulk worker changes against a one-change-at-a-time replay written in plain Python."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from millrace.operators import workers
from tests.conftest import assert_same_rows, data_dir, spark_rows

SCHEMA = "ID string, FirstName string, LastName string, Dep int"
CHANGES = "change_id long, op string, ID string, FirstName string, LastName string, Dep int, changed_at timestamp"


def replay(table: pd.DataFrame, changes: pd.DataFrame):
    """Applies each change in (changed_at, change_id) order to a dict, the obvious way."""
    rows = {r.ID: (r.FirstName, r.LastName, r.Dep) for r in table.itertuples()}
    rejects = []
    for c in changes.sort_values(["changed_at", "change_id"]).itertuples():
        values = (c.FirstName, c.LastName, c.Dep)
        if c.op == "insert":
            if c.ID in rows:
                rejects.append((c.change_id, c.op, c.ID, "key_exists"))
            else:
                rows[c.ID] = values
        elif c.ID not in rows:
            rejects.append((c.change_id, c.op, c.ID, "unknown_key"))
        elif c.op == "update":
            rows[c.ID] = values
        else:
            del rows[c.ID]
    return rows, rejects


def _none(v):
    return None if pd.isna(v) else v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_log_matches_replay(spark, folder):
    table = spark.read.parquet(f"{data_dir(folder)}/workers.parquet")
    changes = spark.read.parquet(f"{data_dir(folder)}/worker_changes.parquet")
    expected_rows, expected_rejects = replay(table.toPandas(), changes.toPandas())
    result, rejects = workers.apply_change_log(table, changes)
    expected = {(k, _none(a), _none(b), None if pd.isna(c) else int(c)) for k, (a, b, c) in expected_rows.items()}
    assert_same_rows(spark_rows(result), spark_rows(spark.createDataFrame(sorted(expected, key=str), SCHEMA)))
    assert sorted(map(tuple, rejects.collect())) == sorted(expected_rejects)


def test_hot_key_spanning_many_chunks(spark):
    """One key changed many times across chunks, with deletes and re-inserts in between."""
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    ops = ["delete", "update", "insert", "insert", "update", "delete", "delete", "insert", "update"] * 20
    changes = [
        (i, op, "W1", f"n{i}", None if i % 7 == 0 else f"l{i}", i, start + dt.timedelta(seconds=37 * i))
        for i, op in enumerate(ops)
    ]
    table = spark.createDataFrame([("W1", "a", "b", 1), ("W2", None, "c", None)], SCHEMA)
    change_df = spark.createDataFrame(changes, CHANGES)
    expected_rows, expected_rejects = replay(table.toPandas(), change_df.toPandas())
    result, rejects = workers.apply_change_log(table, change_df)
    got = {tuple(r) for r in result.collect()}
    assert got == {(k, _none(a), _none(b), None if pd.isna(c) else int(c)) for k, (a, b, c) in expected_rows.items()}
    assert sorted(map(tuple, rejects.collect())) == sorted(expected_rejects)


def replay_history(table: pd.DataFrame, changes: pd.DataFrame):
    """Versions of each worker, kept in lists while the changes run one at a time."""
    versions = {r.ID: [[_none(r.FirstName), _none(r.LastName), _none(r.Dep), None, None, None]] for r in table.itertuples()}
    present = set(versions)
    open_version = {key: v[0] for key, v in versions.items()}
    for c in changes.sort_values(["changed_at", "change_id"]).itertuples():
        if (c.op == "insert") == (c.ID in present):
            continue
        if c.ID in open_version:
            open_version.pop(c.ID)[4] = c.changed_at
        if c.op == "delete":
            present.discard(c.ID)
            continue
        present.add(c.ID)
        open_version[c.ID] = [_none(c.FirstName), _none(c.LastName), _none(c.Dep), c.changed_at, None, c.change_id]
        versions.setdefault(c.ID, []).append(open_version[c.ID])
    return {(key, n, *v) for key, found in versions.items() for n, v in enumerate(found, 1)}


def test_history_of_a_hot_key_and_a_bulk_load(spark):
    """Half of the log changes one key, and most of it carries one time stamp; open versions are the table."""
    start = dt.datetime(2026, 3, 2)
    ops = ["delete", "update", "insert", "insert", "update", "delete", "delete", "insert", "update"] * 40
    log = pd.DataFrame({
        "change_id": range(len(ops)), "op": ops, "ID": ["W1" if i % 2 else f"W{i % 23}" for i in range(len(ops))],
        "FirstName": [f"n{i}" if i % 5 else None for i in range(len(ops))], "LastName": "l", "Dep": range(len(ops)),
        "changed_at": [start + dt.timedelta(seconds=max(0, i - 250)) for i in range(len(ops))],
    })
    table = pd.DataFrame({"ID": ["W1", "W2", "W99"], "FirstName": ["a", None, "c"], "LastName": "x", "Dep": [1, 2, 3]})
    rows, changes = spark.createDataFrame(table, SCHEMA), spark.createDataFrame(log, CHANGES)
    history = workers.version_history(rows, changes)
    assert {tuple(r) for r in history.collect()} == replay_history(table, log)
    current = history.filter("valid_to IS NULL").select(*workers.WORKER_COLUMNS)
    assert_same_rows(spark_rows(current), spark_rows(workers.apply_change_log(rows, changes)[0]))
    assert history.schema.simpleString() == (
        "struct<ID:string,version:bigint,FirstName:string,LastName:string,Dep:int,valid_from:timestamp,"
        "valid_to:timestamp,change_id:bigint>")
    assert workers.version_history(rows, changes.limit(0)).count() == 3


def test_documents_correct_names_and_add_workers(spark):
    table = spark.createDataFrame([("W1", "John", "Brown", 3), ("W2", "a", "b", 4), ("w1", "c", "d", 5)], SCHEMA)
    documents = spark.createDataFrame(
        [("p1", "W1", None, "Braun"), ("p2", "W2", "x", "y"), ("p3", "W2", "x", "y"), ("p4", None, "x", "y"), ("p5", "W9", "n", None)],
        "path string, id string, firstName string, lastName string")
    once, rejects = workers.load_documents(table, documents)
    expected = [("W1", None, "Braun", 3), ("W2", "a", "b", 4), ("W9", "n", None, None), ("w1", "c", "d", 5)]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, rejects.collect())) == [("p2", "repeated_key"), ("p3", "repeated_key"), ("p4", "no_key")]
    assert sorted(map(tuple, workers.load_documents(once, documents)[0].collect())) == expected


def test_update_sets_nulls_and_ignores_unknown_keys(spark):
    table = spark.createDataFrame([("W1", "John", "Brown", 3)], SCHEMA)
    when = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    changes = spark.createDataFrame(
        [(1, "update", "W1", None, "Brown", None, when), (2, "update", "W404", "x", "y", 1, when)], CHANGES
    )
    result, rejected = workers.update_rows(table, changes)
    assert [tuple(r) for r in result.collect()] == [("W1", None, "Brown", None)]
    assert rejected.count() == 0


def test_update_rejects_repeated_keys(spark):
    table = spark.createDataFrame([("W1", "John", "Brown", 3)], SCHEMA)
    when = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    changes = spark.createDataFrame(
        [(1, "update", "W1", "A", "B", 1, when), (2, "update", "W1", "C", "D", 2, when)], CHANGES
    )
    result, rejected = workers.update_rows(table, changes)
    assert [tuple(r) for r in result.collect()] == [("W1", "John", "Brown", 3)]
    assert [tuple(r) for r in rejected.collect()] == [("W1", "repeated_key")]


def test_mapper_round_trip(spark):
    """Insert W99, find it, rename it, delete it."""
    when = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    table = spark.createDataFrame([("W1", "John", "Brown", 1)], SCHEMA)
    inserted, _ = workers.insert_rows(table, spark.createDataFrame([(1, "insert", "W99", "Vorname", "Nachname", 1, when)], CHANGES))
    found = workers.find_by_keys(inserted, spark.createDataFrame([("W99",)], "ID string"))
    assert [tuple(r) for r in found.collect()] == [("W99", "Vorname", "Nachname", 1)]
    renamed, _ = workers.update_rows(inserted, spark.createDataFrame([(2, "update", "W99", "First", "Last", 2, when)], CHANGES))
    assert ("W99", "First", "Last", 2) in {tuple(r) for r in renamed.collect()}
    deleted = workers.delete_rows(renamed, spark.createDataFrame([(3, "delete", "W99", None, None, None, when)], CHANGES))
    assert {r.ID for r in deleted.collect()} == {"W1"}


def test_insert_rejects_existing_and_repeated_keys(spark):
    table = spark.createDataFrame([("W1", "John", "Brown", 1)], SCHEMA)
    when = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    changes = spark.createDataFrame(
        [(1, "insert", "W1", "x", "y", 1, when), (2, "insert", "W2", "a", None, None, when),
         (3, "insert", "W3", "b", "c", 2, when), (4, "insert", "W3", "d", "e", 3, when),
         (5, "update", "W4", "u", "v", 4, when)], CHANGES)
    result, rejects = workers.insert_rows(table, changes)
    assert sorted(tuple(r) for r in result.collect()) == [("W1", "John", "Brown", 1), ("W2", "a", None, None)]
    assert sorted(tuple(r) for r in rejects.collect()) == [
        (1, "insert", "W1", "key_exists"), (3, "insert", "W3", "repeated_key"), (4, "insert", "W3", "repeated_key")]
