"""Document readers against a per-file check written with Python's json module."""

from __future__ import annotations

import json

import pytest

from millrace.operators import documents
from tests.conftest import data_dir


def _object(text):
    try:
        value = json.loads(text, object_pairs_hook=_no_repeats, parse_constant=_no_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated member")
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def _text_or_null(value):
    return value is None or isinstance(value, str)


def expected_workers(rows):
    accepted, rejected = {}, {}
    for path, content in rows:
        doc = _object(content)
        known = ("_id", "FirstName", "LastName")
        if doc is None or not all(_text_or_null(doc.get(k)) for k in known):
            rejected[path] = "malformed"
        elif set(doc) - set(known):
            rejected[path] = "unknown_field"
        else:
            accepted[path] = tuple(doc.get(k) for k in known)
    return accepted, rejected


def expected_projects(rows):
    accepted = {}
    for path, content in rows:
        doc = _object(content)
        if doc is None or set(doc) - {"_id", "Pname", "Plocation", "Workers"}:
            continue
        if not all(_text_or_null(doc.get(k)) for k in ("_id", "Pname", "Plocation")):
            continue
        workers = doc.get("Workers")
        if workers is not None:
            if not isinstance(workers, list) or not all(
                isinstance(w, dict) and not set(w) - {"FirstName", "LastName"} and all(map(_text_or_null, w.values()))
                for w in workers
            ):
                continue
            workers = [(w.get("FirstName"), w.get("LastName")) for w in workers]
        accepted[path] = (doc.get("_id"), doc.get("Pname"), doc.get("Plocation"), workers)
    return accepted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_worker_documents(spark, folder):
    files = spark.read.parquet(f"{data_dir(folder)}/worker_files.parquet")
    accepted, rejected = expected_workers([(r.path, r.content) for r in files.collect()])
    got = {r.path: (r.id, r.firstName, r.lastName) for r in documents.read_worker_documents(files).collect()}
    assert got == accepted
    assert {r.path: r.reason for r in documents.worker_document_rejects(files).collect()} == rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_project_documents(spark, folder):
    files = spark.read.parquet(f"{data_dir(folder)}/project_files.parquet")
    expected = expected_projects([(r.path, r.content) for r in files.collect()])
    got = {
        r.path: (r._id, r.Pname, r.Plocation, None if r.Workers is None else [tuple(w) for w in r.Workers])
        for r in documents.read_project_documents(files).collect()
    }
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_worker_json_text(spark, folder):
    workers = spark.read.parquet(f"{data_dir(folder)}/workers.parquet")
    compact = {r.ID: r.json for r in documents.workers_as_json(workers).collect()}
    pretty = {r.ID: r.json for r in documents.workers_as_json(workers, pretty=True).collect()}
    for r in workers.collect():
        doc = {"_id": r.ID, "FirstName": r.FirstName, "LastName": r.LastName}
        assert compact[r.ID] == json.dumps(doc, ensure_ascii=False, separators=(",", ":"))
        assert json.loads(pretty[r.ID]) == doc and "\n" in pretty[r.ID]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_name_rewrite(spark, folder):
    files = spark.read.parquet(f"{data_dir(folder)}/worker_files.parquet")
    accepted, _ = expected_workers([(r.path, r.content) for r in files.collect()])
    got = {r.path: r.json for r in documents.with_first_name(documents.read_worker_documents(files), "Test").collect()}
    assert set(got) == set(accepted)
    for path, (doc_id, _, last) in accepted.items():
        expected = {"_id": doc_id, "FirstName": "Test", "LastName": last}
        assert got[path] == json.dumps(expected, ensure_ascii=False, separators=(",", ":"))
