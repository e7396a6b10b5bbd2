"""Packing documents into as few fixed-length training sequences as possible.

Only the lengths of the pieces matter, and there are at most as many lengths as a sequence has
tokens. So the plan is made from their histogram, whatever the number of documents: a linear
program chooses how often to use each configuration (a multiset of lengths that fit together).
It is solved by multiplicative weights: every round prices the lengths by how far they lag behind,
and a knapsack finds the configuration worth most at these prices. Whole uses of the
configurations are kept, and best fit places what rounding leaves over. Pieces are then numbered
within their length, and their number decides their sequence and place.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.byte_pairs import with_encoded
from millrace.llm.tables import stored

ROUNDS = 400
#: Pieces of one length are numbered in groups of about this size.
GROUP = 20_000


class Slots(NamedTuple):
    """Where the pieces go: row ``i`` places the pieces of ``length[i]`` numbered from ``first[i]``,
    ``per[i]`` to a sequence, from sequence ``sequence[i]`` and place ``offset[i]`` on."""

    length: np.ndarray
    first: np.ndarray
    per: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def _dearest(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """How often each length occurs in the fitting configuration with the highest total price."""
    worth = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    usable = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        worth[room] = worth[room - 1]
        if usable[room]:
            values = worth[room - lengths[:usable[room]]] + prices[:usable[room]]
            best = int(values.argmax())
            if values[best] > worth[room]:
                worth[room], choice[room] = values[best], best
    uses, room = np.zeros(len(lengths), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            uses[choice[room]] += 1
            room -= lengths[choice[room]]
    return uses


def _configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations with the number of times to use each; together they hold every piece once."""
    full = np.flatnonzero(lengths == capacity)
    if len(full):  # a full piece is a sequence by itself
        alone = (lengths == capacity).astype(np.int64)
        shorter = _configurations(lengths[:-1], counts[:-1], capacity) if len(lengths) > 1 else []
        return [(alone, int(counts[-1])), *((np.append(uses, 0), times) for uses, times in shorter)]
    need = float(lengths @ counts) / capacity  # no packing has fewer sequences
    share = lengths / capacity
    covered = np.zeros(len(lengths))
    used: dict[bytes, float] = {}
    for done in range(1, ROUNDS + 1):
        lag = np.clip((done / ROUNDS - covered / counts) * 20, -1, 1)
        # Long pieces are worth a little more by token, which keeps short ones to fill gaps with.
        uses = _dearest(share * (1 + share / 50) * np.exp(lag / 50), lengths, capacity)
        # A step stays within what is left of each length.
        held = uses > 0
        step = min(need / ROUNDS, float(np.min(np.maximum(counts[held] - covered[held], 1e-9) / uses[held])))
        covered += step * uses
        used[uses.tobytes()] = used.get(uses.tobytes(), 0.0) + step
    left, plan = counts.copy(), []
    for key, times in sorted(used.items(), key=lambda x: -x[1]):
        uses = np.frombuffer(key, np.int64)
        held = uses > 0
        times = min(int(times), int(np.min(left[held] // uses[held])))
        if times:
            plan.append((uses, times))
            left -= times * uses
    return plan + _best_fit(lengths, left, capacity)


def _best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Fills sequences with the longest piece left, then always the longest that still fits."""
    left, plan = counts.copy(), []
    while left.any():
        uses, room = np.zeros(len(lengths), np.int64), capacity
        while True:
            fits = np.flatnonzero((left > uses) & (lengths <= room))
            if not len(fits):
                break
            best = fits[-1]
            take = min(int(left[best] - uses[best]), room // int(lengths[best]))
            uses[best] += take
            room -= take * int(lengths[best])
        held = uses > 0
        times = int(np.min(left[held] // uses[held]))
        plan.append((uses, times))
        left -= times * uses
    return plan


def plan_slots(histogram: dict[int, int], capacity: int) -> Slots:
    """Places for all pieces of a histogram ``{length: count}`` with lengths from 1 to ``capacity``."""
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[x] for x in sorted(histogram)], np.int64)
    rows, sequence, placed = [], 0, np.zeros(len(lengths), np.int64)
    for uses, times in _configurations(lengths, counts, capacity) if len(lengths) else []:
        offset = 0
        for i in np.flatnonzero(uses)[::-1]:
            rows.append((lengths[i], placed[i], uses[i], sequence, offset))
            placed[i] += times * uses[i]
            offset += uses[i] * lengths[i]
        sequence += times
    rows.sort()
    return Slots(*np.array(rows, np.int64).reshape(-1, 5).T)


@arrays.frees_memory
def _cut(batches, capacity: int, end_id: int):
    for batch in batches:
        lists = batch.column(1)
        bounds = lists.offsets.to_numpy().astype(np.int64)
        ids = np.insert(lists.values.to_numpy()[bounds[0]:bounds[-1]], bounds[1:] - bounds[0], end_id)
        counts = np.diff(bounds) + 1
        pieces = -(-counts // capacity)
        row = np.repeat(np.arange(len(counts)), pieces)
        piece = np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]
        first = ((counts - 1) % capacity + 1)[row]
        length = np.where(piece == 0, first, capacity)
        # Pieces follow each other as their ids do, so the ids only get new bounds.
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()),
             pa.array(np.where(piece == 0, 0, first + (piece - 1) * capacity)), pa.array(length),
             pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(ids, pa.int32()))],
            names=["doc_id", "piece", "start", "length", "ids"])


def pack_documents(
    docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2, also: Sequence[str] = (),
) -> DataFrame:
    """Packs the token ids of all texts, each followed by ``end_id``, into sequences of ``capacity``.

    ``docs`` has an integer ``doc_id`` (unique) and a ``text``; columns named in ``also`` are
    returned with every piece, others are ignored. Only documents longer than a sequence are cut; their first piece takes the remainder. A NULL or
    empty text is the end id alone. Returns one row per piece: ``doc_id``, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length``, ``ids`` (array of int),
    ``sequence_id`` and ``offset`` (its place in the sequence). The ids of a sequence's pieces,
    joined in the order of ``offset``, are the sequence.
    """
    cut = functools.partial(_cut, capacity=capacity, end_id=end_id)
    pieces = stored(with_encoded(
        docs, ranks_path, cut, "doc_id long, piece int, start long, length long, ids array<int>",
    ).withColumn("key", F.monotonically_increasing_id()), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = plan_slots(histogram, capacity)

    # Pieces are numbered without their ids, which join them when the places are known.
    groups = sum(histogram.values()) // GROUP + 1
    grouped = pieces.select("key", "doc_id", "piece", "length").withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    sizes = grouped.groupBy("length", "group").count()
    before = sizes.select("length", "group", (F.sum("count").over(
        Window.partitionBy("length").orderBy("group")) - F.col("count")).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece", "key")) - 1
    numbered = grouped.withColumn("number", number).join(before, ["length", "group"]).select(
        "key", "doc_id", "length", (F.col("number") + F.col("before")).alias("number"))
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    @arrays.frees_memory
    def place(batches):
        slots = shared.value
        # Slots are sorted by length and first number, so one search finds a piece's slot.
        keys = (slots.length << 48) | slots.first
        for batch in batches:
            length, n = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            at = np.searchsorted(keys, (length << 48) | n, "right") - 1
            turn, inner = np.divmod(n - slots.first[at], slots.per[at])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("doc_id"), pa.array(slots.sequence[at] + turn), pa.array(slots.offset[at] + inner * length)],
                names=["key", "doc_id", "sequence_id", "offset"])

    places = numbered.mapInArrow(place, "key long, doc_id long, sequence_id long, offset long")
    if also:
        places = places.join(docs.select("doc_id", *also), "doc_id")
    return pieces.join(places.drop("doc_id").hint("shuffle_hash"), "key").drop("key")
