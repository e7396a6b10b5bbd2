"""Dense 1-based positions in a sort order, without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row to a single task. Here the
rows are range-partitioned and sorted by Spark, each row gets its index inside its
partition, and the per-partition row counts (one number per partition, as Spark's own
``zipWithIndex`` gathers them) become starting offsets that are broadcast back. Both the
gathered counts and the broadcast are bounded by the partition count, not by the data.

The sorted rows are checkpointed first so that both uses see the same partitions, even if
adaptive execution or a lost executor would otherwise re-plan or recompute them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.workspace import checkpoint_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """``df`` with a dense 1-based ``name`` column following ``order`` (give a unique order)."""
    checkpoint_root(df.sparkSession)
    row_id = F.monotonically_increasing_id()
    sorted_rows = df.sort(*order).withColumn("_row_id", row_id).checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("_row_id"), _INDEX_BITS)
    index = F.col("_row_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    sizes = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).collect()
    offsets, total = [], 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], total))
        total += row["_rows"]
    starts = df.sparkSession.createDataFrame(offsets, "_part long, _start long")
    ranked = sorted_rows.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return ranked.select(
        (F.col("_start") + index + 1).alias(name), *[F.col(c) for c in df.columns]
    )


def first_rows(df: DataFrame, order: Sequence[Column | str], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``name``; a distributed top-n."""
    top = df.sort(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)
