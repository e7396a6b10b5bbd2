"""Removes passages that stand elsewhere in the corpus, by merging sorted runs of suffixes.

A passage counts if ``LENGTH`` bytes of it also start earlier. Sorting the suffix at every byte would
move a multiple of the corpus, so suffixes are taken at anchors only: each window of
``LENGTH`` bytes names the smallest hash among its ``SEED``-byte strings, so equal windows name
anchors at the same place inside them. The steps:

1. Anchors whose seed is found once in the corpus can't be repeated and are left out.
2. Each task sorts the suffixes at its other anchors and front-codes them: a suffix is kept as the
   length of the prefix it shares with the one before, and the rest. What goes to one merge is sent
   as one compressed run. Equal surroundings within a task are settled there, so copies don't pile up.
3. Runs are merged with loser trees. A tree remembers the prefix that each waiting suffix shares
   with the last one that left, so known prefixes are never compared again.
4. Two windows are equal if their suffixes share enough in the merged order and the bytes before
   their anchors are equal. All but the first of equal windows are removed.

All suffixes of a seed meet in one merge. So the windows of a very common seed (a license line, say) are compared
by hash instead: each task sends equal ones once, and different ones go to different tasks.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.tables import stored

LENGTH = 100
SEED = 24
#: Suffixes that one merging task handles, about.
MERGED = 60_000
#: Seeds found more often are very common.
COMMON = MERGED // 2

_PLACE = np.uint64((1 << 28) - 1)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: Texts are searched for anchors in slices whose arrays fit a core's cache; that takes half the time.
_SLICE_BYTES = 64 << 10


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``SEED`` bytes from each place on, read as three numbers of eight bytes."""
    count = len(data) - SEED + 1
    words = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    hashes = words[:count] * _FACTORS[0]
    for start, factor in zip((8, 16), _FACTORS[1:], strict=True):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[start:start + count]
        hashes *= factor
    return arrays.mix(hashes)


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, anchor, first and last window (places in ``data``) and seed hash of all anchors."""
    none = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    if len(data) < LENGTH:
        return none
    hashes = _seed_hashes(data)
    # Of equal hashes in a window, the first one counts.
    lowest = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, step = LENGTH - SEED + 1, 1
    while 2 * step <= width:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    lowest = np.minimum(lowest[:len(lowest) - (width - step)], lowest[width - step:])
    last = np.repeat(offsets[1:] - LENGTH, np.diff(offsets))[:len(lowest)]
    windows = np.flatnonzero(np.arange(len(lowest)) <= last)
    if not len(windows):
        return none
    lowest = lowest[windows]
    # Between the windows of two texts some are left out, as they would cross the border.
    new = np.flatnonzero(np.append(True, (lowest[1:] != lowest[:-1]) | (windows[1:] != windows[:-1] + 1)))
    first, anchor = windows[new], (lowest[new] & _PLACE).astype(np.int64)
    owner = np.searchsorted(offsets, first, "right") - 1
    return owner, anchor, first, windows[np.append(new[1:], len(windows)) - 1], hashes[anchor]


@arrays.frees_memory
def _seeds(batches) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in arrays.text_slices(batches, _SLICE_BYTES):
        owner, anchor, _, _, hashes = _anchors(data, offsets)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0).take(pa.array(owner)), pa.array((anchor - offsets[owner]).astype(np.int32)),
             pa.array(hashes.view(np.int64))], names=["doc_id", "place", "seed"])


@arrays.frees_memory
def _packed(batches) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = [pack(x.as_buffer()) if x.is_valid else None for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["doc_id", "packed"])


def _unpacked(batches) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for start in range(0, len(batch), 256):
            rows = batch.slice(start, 256)
            yield rows, [unpack(x.as_buffer()) if x.is_valid else b"" for x in rows.column(1)]


def _shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are certain."""
    end = min(len(a), len(b))
    while known < end:
        x, y = a[known:known + 16], b[known:known + 16]
        if x != y:
            n = min(len(x), len(y))
            different = int.from_bytes(x[:n]) ^ int.from_bytes(y[:n])
            return known + n - (different.bit_length() + 7) // 8
        known += 16
    return end


RUNS = "part int, packed binary, doc_id long, first int, last int"
#: Suffixes in one run at most.
RUN = 50_000
#: A suffix in a run: its document and place, the prefix it shares with the one before, and how many bytes
#: follow that prefix and stand before the anchor. The windows of an anchor begin at most at the anchor, so a byte holds these.
_SUFFIX = np.dtype([("doc_id", "<i8"), ("anchor", "<i4"), ("shared", "u1"), ("rest", "u1"), ("before", "u1")])


def _packed_run(suffixes: list[tuple[int, int, bytes, bytes]]) -> bytes:
    """A run of sorted suffixes, given as document, anchor, suffix and the bytes before it."""
    doc_id, anchor, texts, before = zip(*suffixes, strict=True)
    places = np.zeros(len(suffixes), _SUFFIX)
    shared = [0, *map(_shared, texts, texts[1:], repeat(0))]
    places["doc_id"], places["anchor"], places["shared"] = doc_id, anchor, shared
    places["rest"] = np.fromiter(map(len, texts), np.int64) - shared
    places["before"] = np.fromiter(map(len, before), np.int64)
    # The first bytes of all entries come first, then the second ones: most of these rows hold one value.
    columns = places.view(np.uint8).reshape(len(places), -1).T.tobytes()
    rests = (text[start:] for text, start in zip(texts, shared, strict=True))
    return zstandard.compress(b"".join([len(places).to_bytes(4, "little"), columns, *rests, *before]), 1)


def _unpacked_run(packed: bytes) -> tuple[np.ndarray, list[tuple[int, bytes]], list[bytes]]:
    """The places of a run's suffixes, each suffix with the prefix it shares, and the bytes before each."""
    data = zstandard.decompress(packed)
    count = int.from_bytes(data[:4], "little")
    at = 4 + count * _SUFFIX.itemsize
    columns = np.frombuffer(data[4:at], np.uint8).reshape(-1, count)
    places = np.ascontiguousarray(columns.T).view(_SUFFIX)[:, 0]
    run, before, previous = [], [], b""
    for shared, size in zip(places["shared"].tolist(), places["rest"].tolist(), strict=True):
        previous = previous[:shared] + data[at:at + size]
        run.append((shared, previous))
        at += size
    for size in places["before"].tolist():
        before.append(data[at:at + size])
        at += size
    return places, run, before


def _chosen_anchors(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """What ``_anchors`` finds, at the places that the rows list, and which of them have a very common seed."""
    found = _anchors(data, offsets)
    places = rows.column(2)
    text = np.repeat(np.arange(len(rows)), places.value_lengths().to_numpy())
    listed = places.flatten().to_numpy()
    common = listed < 0
    at = np.where(common, ~listed, listed) + offsets[text]
    inside = at < offsets[text + 1]
    wanted = np.zeros(len(data), np.int8)
    wanted[at[inside]] = 1 + common[inside]
    kind = wanted[found[1]]
    return *(x[kind > 0] for x in found), kind[kind > 0] == 2


def _spans(doc_id: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins windows that begin at neighbouring places: document, first and last place."""
    order = np.lexsort((start, doc_id))
    doc_id, start = doc_id[order], start[order]
    new = np.flatnonzero(np.append(True, (doc_id[1:] != doc_id[:-1]) | (start[1:] > start[:-1] + 1))[:len(start)])
    return doc_id[new], start[new], start[np.append(new[1:], len(start))[:len(new)] - 1]


class _CommonWindows:
    """Windows of very common seeds, told apart by two hashes; of equal ones the earliest stays."""

    def __init__(self):
        self.size, self._held = 0, []

    def add(self, ids: np.ndarray, data: np.ndarray, begin: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        """Adds the windows from ``first`` to ``last`` of some anchors, whose texts begin at ``begin``."""
        count = last - first + 1
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        prefix, middle = arrays.prefix_hash(data), at + LENGTH // 2
        self._held.append((np.repeat(ids, count), at - np.repeat(begin, count),
                           arrays.span_hashes(prefix, at, middle), arrays.span_hashes(prefix, middle, at + LENGTH)))
        self.size += len(at)

    def take(self) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """The earliest of equal windows with their hashes, and the spans of all others; forgets both."""
        if not self._held:
            return (np.zeros(0, np.int64),) * 4, (np.zeros(0, np.int64),) * 3
        doc_id, start, left, right = (np.concatenate(x) for x in zip(*self._held, strict=True))
        order = np.lexsort((start, doc_id, right, left))
        doc_id, start, left, right = (x[order] for x in (doc_id, start, left, right))
        new = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))
        self.__init__()
        return tuple(x[new] for x in (doc_id, start, left, right)), _spans(doc_id[~new], start[~new])


@arrays.frees_memory
def _sorted_runs(batches, parts: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of this task's suffixes; or, with part -1, windows already found to be repeated.

    Windows of very common seeds have part -2 and their hashes as ``packed``.
    """
    earliest: dict[tuple[bytes, bytes], tuple[int, int, int, int, int]] = {}
    common = _CommonWindows()
    repeated = []
    schema = pa.schema([("part", pa.int32()), ("packed", pa.binary()), ("doc_id", pa.int64()), ("first", pa.int32()),
                        ("last", pa.int32())])

    def flush():
        windows, spans = common.take()
        repeated.extend((doc_id, None, p, q) for doc_id, p, q in zip(*(x.tolist() for x in spans), strict=True))
        hashes = np.stack(windows[2:], axis=1).astype("<u8").tobytes()
        for start in range(0, len(windows[0]), 100_000):
            doc_id, first = (pa.array(x[start:start + 100_000], t) for x, t in zip(windows[:2], (pa.int64(), pa.int32()), strict=True))
            n = len(doc_id)
            keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), n, [None, pa.py_buffer(hashes[16 * start:16 * (start + n)])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, -2, np.int32)), keys.cast(pa.binary()), doc_id, first, first], schema=schema)
        rows = [(-1, None, doc_id, p, q) for doc_id, _, p, q in repeated]
        suffixes: dict[int, list[tuple[int, int, bytes, bytes]]] = {}
        for before, suffix in sorted(earliest, key=lambda x: x[1]):
            seed, doc_id, anchor, _, _ = earliest[before, suffix]
            suffixes.setdefault(seed % parts, []).append((doc_id, anchor, suffix, before))
        for part, held in suffixes.items():
            rows.extend((part, _packed_run(held[i:i + RUN]), None, None, None) for i in range(0, len(held), RUN))
        for start in range(0, len(rows), 20_000):
            columns = zip(*rows[start:start + 20_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        earliest.clear()
        repeated.clear()

    for rows, texts in _unpacked(batches):
        chosen = pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.binary()), rows.column(2)], names=["doc_id", "text", "places"])
        for part, data, offsets in arrays.text_slices([chosen], _SLICE_BYTES):
            owner, *found, hot = _chosen_anchors(part, data, offsets)
            ids, begin, content = part.column(0).to_numpy()[owner], offsets[owner], data.tobytes()
            if hot.any():
                common.add(ids[hot], data, begin[hot], found[1][hot], found[2][hot])
            for doc_id, start, a, p, q, seed in zip(*(x[~hot].tolist() for x in (ids, begin, *found)), strict=True):
                key, window = (content[p:a], content[a:q + LENGTH]), (doc_id, a - start, p - start, q - start)
                held = earliest.get(key)
                if held is None or window < held[1:]:
                    earliest[key] = (seed, *window)
                    window = held and held[1:]
                if window:
                    repeated.append(window)
        if len(earliest) + len(repeated) > 200_000 or common.size > 2_000_000:
            yield from flush()
    yield from flush()


def merge_runs(runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merges sorted runs of ``(prefix shared with the one before, suffix)``.

    Yields the run, the place in it and the prefix shared with the suffix that came before, in
    sorted order. The tree's inner nodes hold the losers; all prefix lengths refer to the last winner.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    at = [0] * leaves
    ended = [i >= len(runs) or not runs[i] for i in range(leaves)]
    known = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        if ended[a] or ended[b]:
            return (b, a) if ended[a] else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        x, y = runs[a][at[a]][1], runs[b][at[b]][1]
        same = _shared(x, y, known[a])
        if x[same:same + 1] > y[same:same + 1]:
            a, b = b, a
        known[b] = same
        return a, b

    losers, winners = [0] * leaves, [*[0] * leaves, *range(leaves)]
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while not ended[winner]:
        yield winner, at[winner], known[winner]
        at[winner] += 1
        if at[winner] == len(runs[winner]):
            ended[winner] = True
        else:
            known[winner] = runs[winner][at[winner]][0]
        node = (winner + leaves) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _repeated_windows(rows: pa.Table) -> pa.Table:
    """Windows of one part that equal an earlier one, as spans ``[start, end)`` of bytes to remove."""
    places, runs, befores = zip(*(_unpacked_run(x.as_buffer()) for x in rows["packed"]), strict=True)
    starts = np.cumsum([0, *map(len, runs)])
    merged = np.array([(starts[run] + i, shared) for run, i, shared in merge_runs(runs)], np.int64)
    order, shared = merged.T
    places, before = np.concatenate(places)[order], list(chain.from_iterable(befores))
    before = [before[i] for i in order.tolist()]
    doc_id, anchor, known, rest, lead = (places[c].astype(np.int64) for c in _SUFFIX.names)
    first, last = anchor - lead, anchor + known + rest - LENGTH
    ends = np.cumsum(np.fromiter(map(len, before), np.int64, len(before)))
    prefix = arrays.prefix_hash(np.frombuffer(b"".join(before), np.uint8))
    age = np.lexsort((anchor, doc_id))
    found = []
    for back in range(LENGTH - SEED + 1):  # windows that begin so many bytes before their anchor
        group = np.cumsum(shared < LENGTH - back).astype(np.uint64)
        own = age[(anchor[age] - last[age] <= back) & (back <= anchor[age] - first[age])]
        keys = arrays.mix(group[own]) ^ arrays.span_hashes(prefix, ends[own] - back, ends[own])
        _, one = np.unique(keys, return_index=True)
        later = np.ones(len(own), bool)
        later[one] = False
        found.append(np.stack([own[later], anchor[own[later]] - back]))
    row, place = np.concatenate(found, axis=1)
    row, start, last_start = _spans(row, place)
    pa.default_memory_pool().release_unused()
    return pa.table({"doc_id": doc_id[row], "start": start.astype(np.int32), "end": (last_start + LENGTH).astype(np.int32)})


@arrays.frees_memory
def _without_spans(batches) -> Iterator[pa.RecordBatch]:
    for rows, texts in _unpacked(batches):
        kept, spans = [], []
        for text, found in zip(texts, rows.column(2).to_pylist(), strict=True):
            parts, merged, at = [], [], 0
            for span in sorted(found or [], key=lambda s: s["start"]):
                if merged and span["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                else:
                    merged.append(span)
            for span in merged:
                parts.append(text[at:span["start"]])
                at = span["end"]
            kept.append(b"".join([*parts, text[at:]]))
            spans.append(merged)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(list(map(len, texts)), pa.int64()), pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            names=["doc_id", "n_bytes", "kept", "spans"])


@arrays.frees_memory
def _whole_characters(batches) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        texts = []
        for kept, spans in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist(), strict=True):
            parts, at, removed = [], 0, 0
            for span in spans:
                cut = span["start"] - removed
                parts.append(kept[at:cut])
                at, removed = cut, removed + span["end"] - span["start"]
            # Between two cuts only the first and the last character can be incomplete.
            texts.append("".join(part.decode("utf-8", "ignore") for part in [*parts, kept[at:]]))
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])


def shortened_texts(done: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents from which ``remove_repeated_passages`` took something.

    Characters of which a cut left a part are dropped; all others stay.
    """
    return done.filter(F.size("spans") > 0).select("doc_id", "kept", "spans").mapInArrow(
        _whole_characters, "doc_id long, text string")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes every byte that lies in a ``LENGTH``-byte string which also starts earlier.

    ``docs`` has an integer ``doc_id`` (unique) and a ``text``; other columns are ignored. Earlier
    means in a document with a smaller ``doc_id``, or before in the same one; strings are compared
    as UTF-8 bytes of the input and never cross documents. Returns one row per document:
    ``doc_id``, ``n_bytes`` of the text, ``kept`` (what remains, binary, as a cut may fall inside a
    character) and ``spans`` (the removed places ``[start, end)``, merged and in order). A NULL
    or empty text has no bytes, and a text shorter than ``LENGTH`` is kept whole.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = texts.mapInArrow(_packed, "doc_id long, packed binary")
    seeds = texts.mapInArrow(_seeds, "doc_id long, place int, seed long")
    held = seeds.withColumn("n", F.count("*").over(Window.partitionBy("seed"))).filter("n > 1")
    marked = F.when(F.col("n") > COMMON, F.bitwise_not("place")).otherwise(F.col("place"))
    places = stored(held.groupBy("doc_id").agg(F.collect_list(marked).alias("places")), "anchors")
    total = places.agg(F.coalesce(F.sum(F.size("places")), F.lit(0))).first()[0]
    runs = stored(packed.join(places, "doc_id").mapInArrow(
        functools.partial(_sorted_runs, parts=total // MERGED + 1), RUNS), "runs")
    merged = runs.filter("part >= 0").groupBy("part").applyInArrow(_repeated_windows, "doc_id long, start int, end int")
    settled = runs.filter("part = -1").select("doc_id", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
    same = Window.partitionBy("packed").orderBy("doc_id", "first")
    common = runs.filter("part = -2").withColumn("copy", F.row_number().over(same)).filter("copy > 1").select(
        "doc_id", "first", F.col("first") + LENGTH)
    spans = merged.union(settled).union(common).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return packed.join(spans, "doc_id", "left").mapInArrow(
        _without_spans, "doc_id long, n_bytes long, kept binary, spans array<struct<start: int, end: int>>")
