"""Text files and JSON document folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``, column ``value``; no header, no quoting."""
    return spark.read.text(path)


def read_lines_with_place(spark: SparkSession, path: str) -> DataFrame:
    """The lines with their ``file``, the ``block`` of it that one task read, and a ``row`` that grows inside the block."""
    return spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per file at ``path``: ``path`` and ``content``, the whole file as text.

    Spark's JSON reader needs ``multiLine`` for documents spread over lines and then drops
    what it cannot type; reading whole texts keeps every file, so the checks in
    :mod:`millrace.operators.documents` can set invalid ones aside with their path.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )
