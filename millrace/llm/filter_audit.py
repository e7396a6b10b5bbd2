"""What each of several filters removes, in every order in which they could be applied.

A document is summed up by its mask, the set of filters it fails; all documents of a part with the
same mask fare alike, so only counts of masks are looked at further. In a given order a document is
removed by the first of its filters. Orders are numbered by their Lehmer rank, which lists them as a
dictionary does, so the orders with a common beginning form one interval of ranks. A mask is removed at
step s by filter f in the orders that begin with s - 1 filters outside the mask and then f: a few
intervals. Its count is added where an interval starts and taken off where it ends, and running
sums over the ranks give the removals of every order at once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import stored

#: More filters would have more than 720 orders.
MOST_FILTERS = 6
_WORD_BREAKS = r"[\x20\x09-\x0D]+"
_COUNTS = ("documents", "good", "toxic")


def lehmer_rank(beginning: tuple[int, ...], n: int) -> int:
    """Place of the first order of ``range(n)`` with this beginning among all orders, as a dictionary lists them."""
    left, rank = list(range(n)), 0
    for item in beginning:
        rank += left.index(item) * math.factorial(len(left) - 1)
        left.remove(item)
    return rank


def removal_intervals(mask: int, n: int) -> list[tuple[int, int, int]]:
    """``(step, start, end)``: in the orders of rank ``start`` to ``end - 1`` the mask is removed at ``step``."""
    failed = [f for f in range(n) if mask >> f & 1]
    passed = [f for f in range(n) if not mask >> f & 1]
    found = []
    for before in range(len(passed) + 1):
        for beginning in permutations(passed, before):
            for f in failed:
                start = lehmer_rank((*beginning, f), n)
                found.append((before + 1, start, start + math.factorial(n - before - 1)))
    return found


def _orders(spark: SparkSession, names: list[str]) -> DataFrame:
    """Every order with its rank, and the filter (as a number) and its name at each step."""
    n = len(names)
    rows = [(rank, "".join(names[f] for f in order), step + 1, f)
            for rank, order in enumerate(permutations(range(n))) for step, f in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, filter_order string, step int, filter int")


def audit_filters(docs: DataFrame, filters: Mapping[str, Column], part: str = "part", good: str = "good",
                  toxic: str = "toxic") -> DataFrame:
    """Counts for every part, order of the filters and step.

    ``filters`` maps a one-letter name to the condition under which a row of ``docs`` fails; NULL
    counts as passed. Names are taken in alphabetical order. ``part`` names a text column (NULL becomes an empty
    text), ``good`` and ``toxic`` boolean ones (NULL is false). Returns ``part``, ``filter_order``, ``step`` and:

    * ``removed`` at this step, ``kept`` after it, and of those removed ``good_lost`` and ``toxic_lost``
    * ``redundant``: failing the step's filter, but removed before
    * ``unique_fails``: failing this filter only
    * ``shapley``: what this filter removes, over all orders

    An empty table has no parts and no rows. A part of any size costs one row for each mask and task.
    """
    names = sorted(filters)
    n = len(names)
    if not 1 <= n <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited, not {n}")
    spark = docs.sparkSession
    failed = [F.when(filters[name], F.lit(1 << f)).otherwise(F.lit(0)) for f, name in enumerate(names)]
    masks = docs.select(
        F.coalesce(F.col(part), F.lit("")).alias("part"), sum(failed[1:], failed[0]).alias("mask"),
        F.coalesce(F.col(good), F.lit(False)).alias("good"), F.coalesce(F.col(toxic), F.lit(False)).alias("toxic"),
    ).groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    masks = stored(masks, "filter-masks")

    edges = [(mask, step, at, sign) for mask in range(1, 1 << n) for step, start, end in removal_intervals(mask, n)
             for at, sign in ((start, 1), (end, -1)) if at < math.factorial(n)]
    changes = masks.join(F.broadcast(spark.createDataFrame(edges, "mask int, step int, rank int, sign int")), "mask")
    steps = changes.groupBy("part", "step", "rank").agg(*(F.sum(F.col(c) * F.col("sign")).alias(c) for c in _COUNTS))

    totals = masks.groupBy("part").agg(
        F.sum("documents").alias("all"),
        F.array(*(F.sum(F.when(F.col("mask").bitwiseAND(1 << f) != 0, F.col("documents")).otherwise(0)) for f in range(n))).alias("fails"),
        F.array(*(F.sum(F.when(F.col("mask") == 1 << f, F.col("documents")).otherwise(0)) for f in range(n))).alias("only"))
    ranks = F.explode(F.sequence(F.lit(0), F.lit(math.factorial(n) - 1))).alias("rank")
    grid = totals.select("*", ranks).join(F.broadcast(_orders(spark, names)), "rank")
    over_ranks = Window.partitionBy("part", "step").orderBy("rank")
    removals = grid.join(steps, ["part", "step", "rank"], "left").withColumns(
        {f"removed_{c}": F.coalesce(F.sum(c).over(over_ranks), F.lit(0)) for c in _COUNTS})
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    removed = F.col("removed_documents")
    return removals.select(
        "part", "filter_order", "step",
        (F.col("all") - F.sum(removed).over(so_far)).alias("kept"),
        removed.alias("removed"),
        (F.get("fails", "filter") - removed).alias("redundant"),
        F.get("only", "filter").alias("unique_fails"),
        F.col("removed_good").alias("good_lost"),
        F.col("removed_toxic").alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "filter")).alias("shapley"))


def with_text_checks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each of ``docs``: ``part`` (its ``source``), what the usual filters look at, ``good`` and ``toxic``.

    The measures are ``n_words``, ``n_distinct``, ``n_capitals`` (A-Z), ``n_chars``, ``has_symbols`` (one of
    ``#$%&*|``) and ``repeated``: the same text stands at a smaller ``doc_id``. A NULL text is empty, and a
    NULL id is larger than all others. Labels of one id are combined: good or toxic if any row says so.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, _WORD_BREAKS), "")
    measured = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), F.col("source").alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.size(words).alias("n_words"),
        F.size(F.array_distinct(words)).alias("n_distinct"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("n_capitals"), F.length(text).alias("n_chars"),
        text.rlike(r"[#$%&*|]").alias("has_symbols"))
    measured = stored(measured, "text-measures")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    firsts = measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # Joined by id as well, so a text that many documents share is no hot key.
    return measured.join(firsts, ["doc_id", "digest"], "left").join(known, "doc_id", "left").withColumn(
        "repeated", F.col("first").isNull())


def usual_filters() -> dict[str, Column]:
    """Failure conditions over the columns of ``with_text_checks``: short, repetitive, shouting, symbols, repeated."""
    return {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 2 * F.col("n_chars"),
        "D": F.col("has_symbols"),
        "E": F.col("repeated"),
    }
