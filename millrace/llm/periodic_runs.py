"""Stretches of a text that repeat one phrase over and over, and texts without the repetitions.

A run is a stretch of words with smallest period q (words q apart are equal) that neither
neighbouring word extends. All runs of a text come from its Lyndon roots: a run contains a phrase
that is smaller than each of its own rotations, in the order of words or in the reverse order, and
that phrase is the longest such one starting at its place. So each word gives two candidates,
and a candidate grows in both directions for as long as words one period apart agree. Suffix trees of
the words and of the words in reverse, built with Ukkonen's algorithm, answer each "how long do
these two places agree" in constant time: it is the depth of the lowest common ancestor of two leaves,
a range minimum over an Euler tour.

Trees are built only where a run can lie. In a run that repeats its phrase r times, every word after
the first phrase stands at most a period behind its last occurrence, so shorter stretches and words
that are new or return too late are ruled out first, with array operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays

#: Runs are reported from this many words and this many periods on.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Rounds in which words that can't lie in a run are ruled out; more only save time.
_ROUNDS = 40
_NEVER = np.int64(1) << 40


class AgreementLengths:
    """How many symbols agree from any two places of a sequence on.

    ``rank`` orders the suffixes, the empty one included, as dictionaries do.
    """

    def __init__(self, symbols: list[int]):
        order, shared = _leaves(*_suffix_tree([*symbols, -1]))
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self._lowest = [np.array(shared, np.int32)]  # minima over 1, 2, 4, ... neighbours
        width = 1
        while 2 * width <= len(order):
            last = self._lowest[-1]
            self._lowest.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Agreement of the suffixes at ``a`` and ``b``, which differ in every pair."""
        left = np.minimum(self.rank[a], self.rank[b]) + 1
        right = np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((right - left).astype(np.float64))[1] - 1
        found = np.empty(len(left), np.int64)
        for number in np.unique(level):
            at = level == number
            minima = self._lowest[number]
            found[at] = np.minimum(minima[left[at]], minima[right[at] - (1 << int(number))])
        return found


def _suffix_tree(symbols: list[int]):
    """Ukkonen's algorithm: start and end of each node's edge label, and its children (None for a leaf).

    The last symbol must be unique.
    """
    n = len(symbols)
    start, end, link, children = [0], [0], [0], [{}]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            child = children[node].get(symbols[edge])
            if child is None:
                children[node][symbols[edge]] = len(start)
                start.append(i), end.append(n), link.append(0), children.append(None)
                target = node
            else:
                size = end[child] - start[child]
                if length >= size:
                    node, edge, length = child, edge + size, length - size
                    continue
                middle = start[child] + length
                if symbols[middle] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                target = len(start)
                start.append(start[child]), end.append(middle), link.append(0)
                children.append({symbols[middle]: child, symbol: target + 1})
                start.append(i), end.append(n), link.append(0), children.append(None)
                start[child] = middle
                children[node][symbols[edge]] = target
            if unlinked:
                link[unlinked] = target
            unlinked = target
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, end, children


def _leaves(start, end, children):
    """Suffixes in order, and the depth of the lowest node on the tour from the leaf before to each one."""
    order, shared = [], []
    lowest = None
    tour = [(0, 0)]
    while tour:
        node, above = tour.pop()
        if lowest is None:
            lowest = above
        below = children[node]
        if below is None:
            order.append(start[node] - above)
            shared.append(lowest)
            lowest = None
        else:
            depth = above + end[node] - start[node]
            tour.extend([(below[symbol], depth) for symbol in sorted(below, reverse=True)])
    return order, shared


def _lyndon_ends(rank: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places ``i`` and ends ``j`` of the longest Lyndon words, for the order of symbols and its reverse."""
    begins, ends = [], []
    smaller, larger = [], []  # suffixes still waiting for a smaller or a larger one
    for j, now in enumerate(rank):
        while smaller and rank[smaller[-1]] > now:
            begins.append(smaller.pop())
            ends.append(j)
        while larger and rank[larger[-1]] < now:
            begins.append(larger.pop())
            ends.append(j)
        smaller.append(j)
        larger.append(j)
    return np.array(begins, np.int64), np.array(ends, np.int64)


def find_runs(symbols: list[int]) -> np.ndarray:
    """All runs of a sequence with the least words and periods: rows of start, length and period."""
    n = len(symbols)
    forward = AgreementLengths(symbols)
    i, j = _lyndon_ends(forward.rank.tolist())
    right = j + forward.between(i, j)
    del forward
    left = i - AgreementLengths(symbols[::-1]).between(n - i, n - j)
    length, period = right - left, j - i
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return np.unique(np.stack([left, length, period], axis=1)[long], axis=0)


def _candidates(back: np.ndarray, text_of: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches ``[start, end)`` of words that together hold every run whole.

    ``back`` is each word's distance from its last occurrence in the same text; ``first`` is the first
    word of each text.
    """
    live = np.flatnonzero(back < _NEVER)
    for _ in range(_ROUNDS):
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(live) != 1) + 1, [len(live)]])
        sizes = np.diff(bounds)
        size = np.repeat(sizes, sizes)
        fits = (size >= LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS) & ((LEAST_PERIODS - 1) * back[live] <= size)
        if fits.all():
            break
        live = live[fits]
    if not len(live):
        return []
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(live) != 1) + 1, [len(live)]])
    begin, end = live[bounds[:-1]], live[bounds[1:] - 1] + 1
    # The first phrase of a run lies before these words.
    begin = np.maximum(begin - (end - begin) // (LEAST_PERIODS - 1), first[text_of[begin]])
    joined: list[tuple[int, int]] = []
    for a, b in sorted(zip(begin.tolist(), end.tolist(), strict=True)):
        if joined and a < joined[-1][1]:
            joined[-1] = (joined[-1][0], max(b, joined[-1][1]))
        else:
            joined.append((a, b))
    return joined


def _text_runs(ids: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Runs of all texts, by place among all words; text ``k`` has the words from ``words[k]`` on."""
    text_of = np.repeat(np.arange(len(words) - 1), np.diff(words))
    key = text_of * (int(ids.max(initial=0)) + 1) + ids
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    back = np.full(len(ids), _NEVER)
    back[order[again + 1]] = order[again + 1] - order[again]
    found = [np.zeros((0, 3), np.int64)]
    for a, b in _candidates(back, text_of, words[:-1]):
        found.append(find_runs(ids[a:b].tolist()) + [a, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts of the given words with one blank between them; text ``k`` has the words from ``bounds[k]`` on."""
    lengths = ends - starts + 1
    after = np.concatenate([[0], np.cumsum(lengths)])
    source = np.repeat(starts - after[:-1], lengths) + np.arange(after[-1])
    blanks = after[1:] - 1
    source[blanks] = 0
    joined = data[source] if len(source) else np.zeros(0, np.uint8)
    joined[blanks] = 0x20
    full = bounds[1:] > bounds[:-1]
    joined = np.delete(joined, after[bounds[1:][full]] - 1)  # the blank after the last word
    offsets = after[bounds] - np.concatenate([[0], np.cumsum(full)])
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(joined)))


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _find(batches):
    for rows, data, offsets in arrays.text_slices(batches):
        starts, ends, words = arrays.word_spans(data, offsets)
        _, ids = arrays.distinct_spans(data[~arrays.IS_SPACE[data]], ends - starts)
        runs = _text_runs(ids.astype(np.int64), words)
        # A word goes if a run holds it after the run's first period.
        change = np.zeros(len(starts) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        of_text = np.searchsorted(words, runs[:, 0], "right") - 1
        fields = [runs[:, 0] - words[of_text], runs[:, 1], runs[:, 2]]
        yield pa.RecordBatch.from_arrays([
            rows.column(0), pa.array(np.diff(words)),
            pa.ListArray.from_arrays(
                pa.array(np.searchsorted(of_text, np.arange(len(words))).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(_RUN))),
            _joined(data, starts[kept], ends[kept], np.searchsorted(kept, words)),
        ], names=["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every whole text, and the text without its repetitions.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are ignored, and rows are treated one
    by one, so ids may repeat or be NULL. Words are separated by ASCII white space and compared exactly.
    Returns ``doc_id``, ``n_words``, ``runs`` (an array of ``start``, counted in words from 0,
    ``length`` and ``period``, by start and then period) and ``collapsed``: the words joined by one
    blank, without those that a run holds after its first period. A NULL, empty or blank text has no
    words, no runs and an empty ``collapsed``. Memory grows with the longest single text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        _find, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
