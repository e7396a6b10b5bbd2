"""Stored tables: relational tables read in parallel slices, and tables behind a source format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """SQL predicates that cut a table into disjoint slices by ``column``, covering every row.

    ``bounds`` are split points in any order, and one more slice takes the NULLs. The store
    itself numbers each row's slice, so every row is in exactly one, however the store's
    collation orders the bounds. Any key column works (Spark's own numeric ``partitionColumn``
    split cannot take text keys such as 'W123').
    """
    points = sorted(set(bounds))
    if not points:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    cases = " ".join(f"WHEN {column} < {_literal(point)} THEN {i}" for i, point in enumerate(points))
    number = f"CASE WHEN {column} IS NULL THEN -1 {cases} ELSE {len(points)} END"
    return [f"{number} = {i}" for i in range(-1, len(points) + 1)]


def read_relational_table(spark: SparkSession, url: str, table: str, column: str, bounds: Sequence[str],
                          properties: dict[str, str] | None = None) -> DataFrame:
    """A relational table over JDBC, one parallel task per slice of ``column`` (NULL keys included).

    Credentials belong in ``properties`` supplied by the caller; nothing here logs them.
    """
    return spark.read.jdbc(url, table, predicates=range_predicates(column, bounds), properties=properties or {})


def load_table(spark: SparkSession, format: str, **options: str) -> DataFrame:
    """A stored table through its source format and options, with the schema the store supplies.

    For a wide-column store this is its connector's format name with keyspace and table
    options; filters and column selections on the result are pushed to the store where the
    connector supports it.
    """
    return spark.read.format(format).options(**options).load()


def register_table_view(spark: SparkSession, view: str, format: str, **options: str) -> DataFrame:
    """Makes a stored table visible to SQL as a temporary view, declared in SQL, and returns it.

    Equivalent to ``CREATE TEMPORARY VIEW view USING format OPTIONS (...)``: the store supplies
    the schema, and filters in later SQL reach the source where it supports pushdown.
    """
    if not view.replace("_", "").isalnum():
        raise ValueError(f"not a plain view name: {view!r}")
    settings = ", ".join(f"{key} {_literal(str(value))}" for key, value in options.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} USING {format} OPTIONS ({settings})")
    return spark.table(view)
