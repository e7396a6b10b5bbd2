"""The keyed worker table: lookups, searches, listings, exports and bulk changes.

The table has the columns ``ID, FirstName, LastName, Dep`` and is addressed by ``ID``.
Keys compare byte for byte. Changes arrive as a DataFrame of change rows
(``change_id, op, ID, FirstName, LastName, Dep, changed_at``) and produce the next version
of the table as a DataFrame; storing it is the caller's step (see
:class:`millrace.sinks.tables.VersionedTable`).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import full_name, joined_fields
from millrace.operators.ranking import first_rows, with_position
from millrace.workspace import checkpoint_root

KEY = "ID"
WORKER_COLUMNS = ("ID", "FirstName", "LastName", "Dep")
VALUE_COLUMNS = ("FirstName", "LastName", "Dep")
RECORD_FIELDS = ("id", "firstName", "lastName", "department")

INSERT, UPDATE, DELETE = "insert", "update", "delete"
KEY_EXISTS, UNKNOWN_KEY, REPEATED_KEY, NO_KEY = "key_exists", "unknown_key", "repeated_key", "no_key"


# --- lookups and searches ---------------------------------------------------------------

def find_by_keys(workers: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """The workers whose key is in ``keys`` (a DataFrame with a ``key`` column), each once.

    Keys are de-duplicated (a map-side aggregation) before the semi join, so a key repeated
    many times in the key set costs one row in the join.
    """
    return workers.join(keys.select(key).distinct(), key, "left_semi")


def find_by_value(table: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; the filter reaches the scan."""
    return table.filter(F.col(column) == F.lit(value))


def _case_folded(text: Column) -> Column:
    """Text with each character lower-cased on its own (Unicode simple lower-casing).

    ``lower`` looks at the context of two letters: a capital sigma at a word's end, and a dotted
    capital I, which would become two characters. They are replaced first.
    """
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))


def _like_pattern(pattern: str) -> str:
    """The pattern for SQL's LIKE, which allows a backslash only before wildcards and backslashes."""
    return re.sub(r"(?s)\\(.?)", lambda m: m[0] if m[1] in ("%", "_", "\\") else m[1] or "\\\\", pattern)


def find_by_value_ignore_case(table: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` when case is ignored; spaces and accents still count."""
    return table.filter(_case_folded(F.col(column)) == _case_folded(F.lit(value)))


def find_by_pattern(workers: DataFrame, pattern: str, column: str = "LastName", key: str = KEY) -> DataFrame:
    """Rows whose upper-cased ``column`` is LIKE the upper-cased ``pattern``, with ``position``.

    '%' and '_' are wildcards, a backslash makes the next character an ordinary one; no wildcards are added. Positions follow
    ``column`` then the key, comparing code points.
    """
    matches = workers.filter(F.like(F.upper(F.col(column)), F.upper(F.lit(_like_pattern(pattern)))))
    return with_position(matches, [column, key])


def list_ordered(table: DataFrame, key: str = KEY) -> DataFrame:
    """Every row with its 1-based ``position`` in key order (text order: 'W10' before 'W2')."""
    return with_position(table, [key]).withColumn("position", F.col("position").cast("long"))


def head(table: DataFrame, n: int = 20, key: str = KEY) -> DataFrame:
    """The first ``n`` rows in key order with their ``position``."""
    return first_rows(table, [key], n)


# --- projections and exports ------------------------------------------------------------

def with_full_name(workers: DataFrame) -> DataFrame:
    """``ID, full_name``: first name, a space, last name; NULL parts print as null."""
    return workers.select(KEY, full_name(F.col("FirstName"), F.col("LastName")).alias("full_name"))


def record_lines(workers: DataFrame, spaced: bool = True) -> DataFrame:
    """``ID, line``: the four columns joined by ' | ' (or '|'), NULL written as null."""
    separator = " | " if spaced else "|"
    return workers.select(KEY, joined_fields([F.col(c) for c in WORKER_COLUMNS], separator).alias("line"))


def as_records(table: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """The first four columns, by position, bound to the worker record; NULL department is 0."""
    first, second, third, fourth = table.columns[:4]
    return table.select(
        F.col(first).cast("string").alias(fields[0]),
        F.col(second).cast("string").alias(fields[1]),
        F.col(third).cast("string").alias(fields[2]),
        F.coalesce(F.col(fourth).cast("int"), F.lit(0)).alias(fields[3]),
    )


# --- one change set at a time -----------------------------------------------------------

def _of_op(changes: DataFrame, op: str) -> DataFrame:
    return changes.filter(F.col("op") == op)


def _key_counts(rows: DataFrame, key: str) -> DataFrame:
    """Per key: how many rows name it, and the values of one of them (the only one if unique)."""
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.struct(*VALUE_COLUMNS)).alias("_values"),
    )


def insert_rows(workers: DataFrame, changes: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """Adds the insert rows whose key is new and unique in the set; returns (table, rejects).

    Rejects carry ``change_id, op, ID, reason`` with reason 'key_exists' or 'repeated_key'.
    Decisions are made per key (a partial aggregation, so a key repeated many times costs
    one row); only the reject listing goes back to the individual change rows.
    """
    inserts = _of_op(changes, INSERT)
    existing = workers.select(key, F.lit(True).alias("_exists"))
    decided = _key_counts(inserts, key).join(existing, key, "left")
    accepted = decided.filter((F.col("_n") == 1) & F.col("_exists").isNull())
    refused = decided.filter((F.col("_n") > 1) | F.col("_exists").isNotNull()).select(
        key, F.when(F.col("_exists").isNotNull(), F.lit(KEY_EXISTS)).otherwise(F.lit(REPEATED_KEY)).alias("reason")
    )
    rejects = inserts.join(refused, key).select("change_id", "op", key, "reason")
    table = workers.select(*WORKER_COLUMNS).unionByName(
        accepted.select(key, *[F.col("_values")[c].alias(c) for c in VALUE_COLUMNS])
    )
    return table, rejects


def update_rows(workers: DataFrame, changes: DataFrame, key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """Replaces all non-key columns of workers named by exactly one update row, NULLs included.

    Keys named by two or more update rows are rejected and left unchanged; unknown keys
    add nothing. Returns (table, rejected keys with ``reason='repeated_key'``).
    """
    per_key = _key_counts(_of_op(changes, UPDATE), key)
    joined = workers.join(per_key, key, "left")
    take = (F.col("_n") == 1)
    table = joined.select(
        key, *[F.when(take, F.col("_values")[c]).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS]
    )
    rejects = per_key.filter(F.col("_n") > 1).select(key, F.lit(REPEATED_KEY).alias("reason"))
    return table, rejects


def delete_rows(workers: DataFrame, changes: DataFrame, key: str = KEY) -> DataFrame:
    """Removes workers named by any delete row; unknown or repeated keys change nothing more."""
    return workers.join(_of_op(changes, DELETE).select(key).distinct(), key, "left_anti")


# --- a whole change log, in order ---------------------------------------------------------

ORDER = ("changed_at", "change_id")
_STRETCH = [KEY, "_chunk"]


def decide_changes(workers: DataFrame, changes: DataFrame) -> DataFrame:
    """The change log with ``accepted``: whether each change applies when they run one at a time.

    The order is ``changed_at``, then ``change_id``. An insert of a present key, and an update or delete of an
    absent key, is refused and changes nothing. So what matters for a change is whether its key exists just
    before it. That is decided by the last insert or delete of the key before it (an insert leaves the key
    present, a delete absent, accepted or not), or by the original table (``existed``) when there is none.

    This running "last value" is a parallel prefix scan. The log is cut by position into chunks of about
    equal length (``_chunk``), whatever its keys and time stamps, so neither a key with a large share of the
    log nor a bulk load under one time stamp is one task. A window inside each chunk gives the last insert or
    delete before a row, and a window over the few chunks of a key gives what each chunk starts from.
    """
    existence_op = F.when(F.col("op").isin(INSERT, DELETE), F.col("op"))
    log = _cut_by_position(changes)
    in_chunk = Window.partitionBy(*_STRETCH).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    log = log.withColumn("_before_in_chunk", F.last(existence_op, ignorenulls=True).over(in_chunk))

    chunks = log.groupBy(*_STRETCH).agg(
        F.max_by(existence_op, F.when(existence_op.isNotNull(), F.struct(*ORDER))).alias("_last_in_chunk")
    )
    earlier_chunks = Window.partitionBy(KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    originally = workers.select(KEY, F.lit(True).alias("_existed"))
    chunks = (
        chunks.withColumn("_before_chunk", F.last("_last_in_chunk", ignorenulls=True).over(earlier_chunks))
        .join(originally, KEY, "left")
        .select(*_STRETCH, "_before_chunk", F.coalesce("_existed", F.lit(False)).alias("existed"))
    )

    previous = F.coalesce(F.col("_before_in_chunk"), F.col("_before_chunk"))
    present = F.when(previous.isNotNull(), previous == INSERT).otherwise(F.col("existed"))
    return log.join(chunks, _STRETCH).withColumn(
        "accepted", F.when(F.col("op") == INSERT, ~present).otherwise(present)
    ).drop("_before_in_chunk", "_before_chunk")


def _cut_by_position(changes: DataFrame) -> DataFrame:
    """The log sorted into ranges of key and order, with the number of each row's range as ``_chunk``.

    It is checkpointed, because Spark may draw the borders anew whenever it computes the ranges again.
    """
    spark = changes.sparkSession
    checkpoint_root(spark)
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return changes.repartitionByRange(ranges, KEY, *ORDER).withColumn("_chunk", F.spark_partition_id()).checkpoint()


def apply_change_log(workers: DataFrame, changes: DataFrame, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Applies the change log one change at a time, in order; returns (table, rejects).

    Rejects have the reason 'key_exists' or 'unknown_key', see :func:`decide_changes`. With ``materialize`` the
    decided log is checkpointed, so computing both the table and the rejects runs the scan once.

    The final row of a key holds the values of its last accepted insert or update, or its original values. It
    exists if the last insert or delete of the key is an insert (or, without one, if it existed before).
    """
    decided = decide_changes(workers, changes)
    if materialize:
        decided = decided.checkpoint(eager=True)

    rejects = decided.filter(~F.col("accepted")).select(
        "change_id", "op", KEY,
        F.when(F.col("op") == INSERT, F.lit(KEY_EXISTS)).otherwise(F.lit(UNKNOWN_KEY)).alias("reason"),
    )

    ordering = F.struct(*ORDER)
    existence_op = F.when(F.col("op").isin(INSERT, DELETE), F.col("op"))
    setter = F.col("accepted") & F.col("op").isin(INSERT, UPDATE)
    outcome = decided.groupBy(KEY).agg(
        F.max_by(existence_op, F.when(existence_op.isNotNull(), ordering)).alias("_last_existence"),
        F.max_by(F.struct(*VALUE_COLUMNS), F.when(setter, ordering)).alias("_values"),
    )
    merged = workers.select(*WORKER_COLUMNS, F.lit(True).alias("_from_table")).join(outcome, KEY, "full_outer")
    exists = F.when(F.col("_last_existence").isNotNull(), F.col("_last_existence") == INSERT).otherwise(
        F.coalesce(F.col("_from_table"), F.lit(False))
    )
    table = merged.filter(exists).select(
        KEY,
        *[F.when(F.col("_values").isNotNull(), F.col("_values")[c]).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS],
    )
    return table, rejects


def version_history(workers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each worker over the change log, with the interval in which it was current.

    A row of ``workers`` is version 1 of its key, without ``valid_from`` and ``change_id``. Each accepted insert or
    update starts the next version, even with the same values; numbers go on after a delete. ``valid_to``
    is the time of the key's next accepted change and NULL for a current version: those are the table
    that :func:`apply_change_log` returns.

    Version numbers and ends are carried over the chunks of a key as in :func:`decide_changes`.
    """
    accepted = decide_changes(workers, changes).filter("accepted").withColumn(
        "_sets", F.col("op").isin(INSERT, UPDATE).cast("long")).checkpoint()
    chunks = accepted.groupBy(*_STRETCH).agg(F.sum("_sets").alias("_sets"), F.min("changed_at").alias("_starts"))
    by_chunk = Window.partitionBy(KEY).orderBy("_chunk")
    chunks = chunks.select(
        *_STRETCH,
        F.coalesce(F.sum("_sets").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"),
        F.lead("_starts").over(by_chunk).alias("_next_chunk"),
    )
    in_chunk = Window.partitionBy(*_STRETCH).orderBy(*ORDER)
    numbered = accepted.withColumns({
        "_number": F.sum("_sets").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)),
        "_next": F.lead("changed_at").over(in_chunk),
    })
    changed = numbered.filter("_sets = 1").join(chunks, _STRETCH).select(
        KEY, (F.col("existed").cast("long") + F.col("_earlier") + F.col("_number")).alias("version"), *VALUE_COLUMNS,
        F.col("changed_at").alias("valid_from"), F.coalesce("_next", "_next_chunk").alias("valid_to"), "change_id",
    )
    first_change = accepted.groupBy(KEY).agg(F.min("changed_at").alias("valid_to"))
    original = workers.join(first_change, KEY, "left").select(
        KEY, F.lit(1).cast("long").alias("version"), *VALUE_COLUMNS,
        F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", F.lit(None).cast("long").alias("change_id"),
    )
    return original.unionByName(changed)


# --- names from documents -----------------------------------------------------------------

def load_documents(workers: DataFrame, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Corrects the names of known workers from documents and adds unknown workers; returns (table, rejects).

    ``documents`` has ``path, id, firstName, lastName``. A document's names replace both of the worker's, NULLs included; the
    department stays, and is NULL for an added worker. Documents without an id ('no_key'), and
    all that share one ('repeated_key'), change nothing; rejects carry their ``path`` and ``reason``.
    Loading the same documents again changes nothing more.
    """
    per_key = documents.filter("id IS NOT NULL").groupBy(F.col("id").alias(KEY)).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct("firstName", "lastName")).alias("_names"))
    table = workers.join(per_key.filter("_n = 1"), KEY, "full_outer").select(
        KEY,
        F.when(F.col("_n").isNull(), F.col("FirstName")).otherwise(F.col("_names.firstName")).alias("FirstName"),
        F.when(F.col("_n").isNull(), F.col("LastName")).otherwise(F.col("_names.lastName")).alias("LastName"),
        "Dep",
    )
    repeated = per_key.filter("_n > 1").select(F.col(KEY).alias("id"))
    rejects = documents.filter("id IS NULL").select("path", F.lit(NO_KEY).alias("reason")).unionByName(
        documents.join(repeated, "id", "left_semi").select("path", F.lit(REPEATED_KEY).alias("reason")))
    return table, rejects
