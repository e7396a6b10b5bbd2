"""Intermediate tables of the corpus operators, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.workspace import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    It cuts the lineage at storage that outlives any executor, and later steps can read the
    table more than once without computing it again.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
