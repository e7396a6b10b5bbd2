"""Worker and project documents: checked reading, editing and writing."""

from __future__ import annotations

import json

from millrace.operators import documents

# Made-up documents for the test, including a truncated file and unknown members.
FILES = [
    ("a.json", '{\n\t"_id": "W0",\n\t"FirstName": "Alan",\n\t"LastName": "Smith"\n}'),
    ("b.json", '{"_id":"W1","FirstName":null,"LastName":"M\\u00fcller"}'),
    ("c.json", '{"_id":"W2","LastName":"Brown"}'),
    ("d.json", '{"_id":"W3","FirstName":"X","LastName":"Y","Dep":4}'),
    ("e.json", '{\n\t"_id": "W4",\n\t"FirstName": '),
    ("f.json", '[1, 2]'),
    ("g.json", '{"_id":5,"FirstName":"X","LastName":"Y"}'),
    ("h.json", '{"_id":"W5"}\n{"_id":"W6"}'),
    ("i.json", '{"_id":"W7"}, {"_id":"W8"}'),
]


def files(spark, rows=FILES):
    return spark.createDataFrame(rows, "path string, content string")


def test_valid_documents_are_typed(spark):
    got = {r.path: (r.id, r.firstName, r.lastName) for r in documents.read_worker_documents(files(spark)).collect()}
    assert got == {"a.json": ("W0", "Alan", "Smith"), "b.json": ("W1", None, "Müller"), "c.json": ("W2", None, "Brown")}


def test_invalid_documents_are_set_aside(spark):
    got = {r.path: r.reason for r in documents.worker_document_rejects(files(spark)).collect()}
    assert got == {"d.json": "unknown_field", "e.json": "malformed", "f.json": "malformed", "g.json": "malformed",
                   "h.json": "malformed", "i.json": "malformed"}


def test_only_first_name_changes(spark):
    read = documents.read_worker_documents(files(spark))
    got = {r.path: r.json for r in documents.with_first_name(read, "Test").collect()}
    assert got["a.json"] == '{"_id":"W0","FirstName":"Test","LastName":"Smith"}'
    assert got["c.json"] == '{"_id":"W2","FirstName":"Test","LastName":"Brown"}'


def test_serialize_keeps_nulls_and_pretty_parses_the_same(spark):
    workers = spark.createDataFrame([("W1", None, 'Br"ü\\n', 3)], "ID string, FirstName string, LastName string, Dep int")
    compact = documents.workers_as_json(workers).first().json
    pretty = documents.workers_as_json(workers, pretty=True).first().json
    assert compact == '{"_id":"W1","FirstName":null,"LastName":"Br\\"ü\\\\n"}'
    assert "\n" in pretty and json.loads(pretty) == json.loads(compact)


def test_projects_flat_nested_and_invalid(spark):
    rows = [
        ("p1", '{"_id":"1","Pname":"ProductX","Plocation":"Bellaire"}'),
        ("p2", '{"_id":"2","Pname":"Y","Plocation":null,"Workers":[{"FirstName":"John","LastName":"Brown"},{"LastName":"Smith"}]}'),
        ("p3", '{"_id":"3","Pname":"Z","Plocation":"Q","Workers":[]}'),
        ("p4", '{"_id":"4","Pname":"Z","Plocation":"Q","Workers":[{"FirstName":"A","LastName":"B","Role":"lead"}]}'),
        ("p5", '{"_id":"5","Pname":"Z","Plocation":"Q","Workers":null}'),
        ("p6", '{"_id":"6","Pname":"Z"'),
    ]
    projects = documents.read_project_documents(files(spark, rows))
    got = {r.path: r.Workers for r in projects.collect()}
    assert set(got) == {"p1", "p2", "p3", "p5"}
    assert got["p1"] is None and got["p3"] == [] and got["p5"] is None
    assert [tuple(w) for w in got["p2"]] == [("John", "Brown"), (None, "Smith")]
    flat = {(r.path, r.position, r.FirstName, r.LastName) for r in documents.project_workers(projects).collect()}
    assert flat == {("p1", None, None, None), ("p2", 1, "John", "Brown"), ("p2", 2, None, "Smith"),
                    ("p3", None, None, None), ("p5", None, None, None)}


def test_documents_read_from_files(spark, tmp_path):
    from millrace.sources.files import read_documents

    folder = tmp_path / "workers"
    folder.mkdir()
    (folder / "w0.json").write_text('{\n\t"_id": "W0",\n\t"FirstName": "Alan",\n\t"LastName": "Smith"\n}\n')
    (folder / "w1.json").write_text('{"_id": "W1", "FirstName": ')
    docs = read_documents(spark, str(folder))
    got = {r.path.rsplit("/", 1)[-1]: (r.id, r.firstName, r.lastName) for r in documents.read_worker_documents(docs).collect()}
    assert got == {"w0.json": ("W0", "Alan", "Smith")}
    rejected = {r.path.rsplit("/", 1)[-1]: r.reason for r in documents.worker_document_rejects(docs).collect()}
    assert rejected == {"w1.json": "malformed"}
