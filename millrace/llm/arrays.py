"""NumPy views of Arrow text columns, for tasks that look at every byte of every document.

A task receives its rows as Arrow batches. The functions here read the text buffer of a batch
in place and work on slices of a few megabytes, so memory depends on the slice and on the
longest single text, never on the number of rows.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Powers are taken as a product of one below ``_STEP`` and one of its multiples. So a long text needs no
#: table of its own length, which a worker would keep until it ends.
_STEP = 1 << 16

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64))


def frees_memory(function: Callable) -> Callable:
    """For a ``mapInArrow`` function: gives the memory of its batches back to the system when a task ends.

    Python workers outlive their tasks, and Arrow keeps freed memory for later use. Without this, workers that
    wait for their next task take memory from those that run.
    """
    @functools.wraps(function)
    def run(batches, *args, **settings):
        yield from function(batches, *args, **settings)
        pa.default_memory_pool().release_unused()

    return run


def text_slices(batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES,
                column: int = 1) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows, the bytes of their texts end to end, and each text's offsets; a NULL text is empty."""
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
        _, ends, data = texts.buffers()
        wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
        if len(texts) == 0:
            continue
        offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
        offsets = offsets.astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def _powers(base: int, count: int) -> np.ndarray:
    """The powers of ``base``, modulo 2 ** 64, from 0 to ``count`` - 1."""
    table = np.full(count, base & (1 << 64) - 1, np.uint64)
    table[:1] = 1
    return np.cumprod(table, out=table)


_BASE_POWERS, _INVERSE_POWERS = _powers(_BASE, _STEP), _powers(_INVERSE, _STEP)


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of ``data``, from which ``span_hashes`` takes any span's hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    keys = sums[1:]
    for start, power in zip(range(0, len(data), _STEP), _powers(pow(_BASE, _STEP, 1 << 64), len(data) // _STEP + 1)):
        part = _BYTE_KEYS[data[start:start + _STEP]]
        part *= _BASE_POWERS[:len(part)]
        np.multiply(part, power, out=keys[start:start + _STEP])
    np.cumsum(keys, out=keys)
    return sums


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``[start, end)``; equal spans have equal hashes anywhere."""
    raw = prefix[ends] - prefix[starts]
    raw *= _INVERSE_POWERS[starts % _STEP]
    raw *= _powers(pow(_INVERSE, _STEP, 1 << 64), len(prefix) // _STEP + 1)[starts // _STEP]
    return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and how many words precede each text (one entry more than texts)."""
    word = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = word[1:] != word[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts, ends = edge.copy(), edge
    starts[inner] = ends[inner] = True
    starts[0] = True
    ends[-1] = True
    starts = np.flatnonzero(starts[:-1] & word) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(ends[1:] & word) + 1 if len(data) else np.zeros(0, np.int64)
    return starts, ends, np.searchsorted(starts, offsets)


def distinct_spans(data: np.ndarray, lengths: np.ndarray) -> tuple[pa.BinaryArray, np.ndarray]:
    """The distinct ones of the byte spans that ``data`` consists of, and for each span its number among them.

    Spans are compared byte by byte, so different ones never get the same number.
    """
    ends = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=ends[1:])
    spans = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
    found = spans.dictionary_encode()
    return found.dictionary, found.indices.to_numpy()


def grouped(function: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty) -> np.ndarray:
    """``function`` over each group ``values[bounds[i]:bounds[i + 1]]``; ``empty`` where it has none."""
    out = np.full(len(bounds) - 1, empty, values.dtype)
    full = bounds[1:] > bounds[:-1]
    if full.any():
        out[full] = function.reduceat(values, bounds[:-1][full])
    return out
