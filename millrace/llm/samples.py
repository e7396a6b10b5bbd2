"""Deterministic samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def bounded_sample(rows: DataFrame, by: str, bound: int) -> DataFrame:
    """About ``bound`` rows for each value of ``by`` (all, where there are fewer), chosen by ``doc_id``.

    The counts per value are gathered; ``by`` must have few values, such as labels or languages.
    """
    counts = {row[by]: row["count"] for row in rows.groupBy(by).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(by) == value, F.lit(min(1.0, bound / count))).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.filter(place < share)
