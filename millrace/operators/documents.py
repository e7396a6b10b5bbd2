"""JSON documents of workers and projects: checked reading, editing and writing.

Documents arrive as ``path, content`` rows, one whole file per row (see
:func:`millrace.sources.files.read_documents`). A worker document holds ``_id``,
``FirstName`` and ``LastName``; the record it maps to names them ``id``, ``firstName``,
``lastName``. A project document holds ``_id``, ``Pname``, ``Plocation`` and optionally
``Workers``, a list of ``FirstName, LastName`` objects. Unknown members make a document
invalid, missing members read as NULL, and written documents keep NULL members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.documents import (
    is_flat_record_list,
    is_json_object,
    only_known_members,
    parsed_document,
    text_member,
    text_or_null_members,
)

WORKER_MEMBERS = ("_id", "FirstName", "LastName")
WORKER_RECORD = {"_id": "id", "FirstName": "firstName", "LastName": "lastName"}
PROJECT_MEMBERS = ("_id", "Pname", "Plocation", "Workers")
PROJECT_TEXT_MEMBERS = ("_id", "Pname", "Plocation")
PROJECT_WORKER_MEMBERS = ("FirstName", "LastName")
PROJECT_WORKERS_TYPE = "array<struct<FirstName:string,LastName:string>>"

MALFORMED, UNKNOWN_FIELD = "malformed", "unknown_field"
JSON_OPTIONS = {"ignoreNullFields": "false"}


def _checked_workers(files: DataFrame) -> DataFrame:
    doc = parsed_document(F.col("content"))
    staged = files.select("path", doc.alias("_doc"))
    doc = F.col("_doc")
    reason = (
        F.when(~is_json_object(doc), F.lit(MALFORMED))
        .when(~text_or_null_members(doc, WORKER_MEMBERS), F.lit(MALFORMED))
        .when(~only_known_members(doc, WORKER_MEMBERS), F.lit(UNKNOWN_FIELD))
    )
    return staged.withColumn("reason", reason)


def read_worker_documents(files: DataFrame) -> DataFrame:
    """``path, id, firstName, lastName`` for each valid worker document."""
    checked = _checked_workers(files).filter(F.col("reason").isNull())
    return checked.select("path", *[text_member(F.col("_doc"), m).alias(f) for m, f in WORKER_RECORD.items()])


def worker_document_rejects(files: DataFrame) -> DataFrame:
    """``path, reason`` for each worker document that is not valid: 'malformed' or 'unknown_field'."""
    return _checked_workers(files).filter(F.col("reason").isNotNull()).select("path", "reason")


def worker_document(id_col, first, last, pretty: bool = False):
    """A worker as a JSON object with members ``_id, FirstName, LastName``, NULLs written as null."""
    options = {**JSON_OPTIONS, **({"pretty": "true"} if pretty else {})}
    return F.to_json(F.struct(id_col.alias("_id"), first.alias("FirstName"), last.alias("LastName")), options)


def workers_as_json(workers: DataFrame, pretty: bool = False) -> DataFrame:
    """``ID, json``: each worker as a document, compact or indented; ``Dep`` is not part of it."""
    return workers.select(
        "ID", worker_document(F.col("ID"), F.col("FirstName"), F.col("LastName"), pretty).alias("json")
    )


def workers_as_document_rows(workers: DataFrame) -> DataFrame:
    """``_id, FirstName, LastName``: the document shape of the worker table."""
    return workers.select(F.col("ID").alias("_id"), "FirstName", "LastName")


def with_first_name(documents: DataFrame, first_name: str) -> DataFrame:
    """``path, json``: valid worker documents with ``FirstName`` replaced, rendered compactly."""
    return documents.select(
        "path", worker_document(F.col("id"), F.lit(first_name), F.col("lastName")).alias("json")
    )


def _checked_projects(files: DataFrame) -> DataFrame:
    doc = parsed_document(F.col("content"))
    staged = files.select("path", doc.alias("_doc"))
    doc = F.col("_doc")
    workers = F.variant_get(doc, "$.Workers", "variant")
    valid = (
        is_json_object(doc)
        & only_known_members(doc, PROJECT_MEMBERS)
        & text_or_null_members(doc, PROJECT_TEXT_MEMBERS)
        & is_flat_record_list(workers, PROJECT_WORKER_MEMBERS)
    )
    return staged.withColumn("_valid", F.coalesce(valid, F.lit(False)))


def read_project_documents(files: DataFrame) -> DataFrame:
    """``path, _id, Pname, Plocation, Workers`` for each valid project document.

    A missing or null ``Workers`` is NULL; an empty list stays empty.
    """
    checked = _checked_projects(files).filter("_valid")
    doc = F.col("_doc")
    return checked.select(
        "path",
        *[text_member(doc, m).alias(m) for m in PROJECT_TEXT_MEMBERS],
        F.variant_get(doc, "$.Workers", PROJECT_WORKERS_TYPE).alias("Workers"),
    )


def project_document_rejects(files: DataFrame) -> DataFrame:
    """``path`` of each project document that is not valid."""
    return _checked_projects(files).filter(~F.col("_valid")).select("path", F.lit("invalid").alias("reason"))


def project_workers(projects: DataFrame) -> DataFrame:
    """One row per listed worker with its 1-based ``position``; a project without workers keeps one row."""
    exploded = projects.select(
        "path", *PROJECT_TEXT_MEMBERS, F.posexplode_outer("Workers").alias("_pos", "_worker")
    )
    return exploded.select(
        "path", *PROJECT_TEXT_MEMBERS,
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_worker.FirstName").alias("FirstName"),
        F.col("_worker.LastName").alias("LastName"),
    )
