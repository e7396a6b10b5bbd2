"""Byte-level BPE: whole texts to token ids and back to the same bytes.

A text is first cut into pre-tokens by a split pattern, then every pre-token is encoded on its
own. Long texts are cut into overlapping chunks that tasks pre-tokenise in parallel. A chunk
may begin inside a pre-token; but the pattern never looks back, so from the first boundary that
two neighbouring chunks have in common, both agree. The text is stitched there, and the pieces
between stitches are encoded in parallel. Where an overlap holds no common boundary (one
pre-token covers it), the neighbours are encoded as one piece.

Pre-tokenising is done on arrays of character classes. Every distinct pre-token of a slice is encoded
once, and one call encodes them all.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm import arrays

#: How texts are split; ``token_starts`` finds the same places.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10
#: Texts are encoded in slices of about this size, which bounds a task's arrays.
SLICE_BYTES = 1 << 19

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)


@functools.cache
def _character_classes() -> np.ndarray:
    """For every code point: letter, number, white space or other, as the split pattern sees them."""
    classes = np.full(0x110000, _OTHER, np.uint8)
    text = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for name, number in ((r"\p{L}+", _LETTER), (r"\p{N}+", _NUMBER), (r"\s+", _SPACE)):
        for found in regex.finditer(name, text):
            classes[found.start():found.end()] = number
    return classes


def token_starts(chars: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Marks where pre-tokens begin in ``chars`` (code points); texts begin at the places ``texts``."""
    n = len(chars)
    kinds = _character_classes()[chars]
    begins = np.ones(n + 1, bool)  # of a run of one class within a text
    begins[1:n] = kinds[1:] != kinds[:-1]
    begins[texts] = True
    text_begins = np.zeros(n + 1, bool)
    text_begins[texts] = True
    text_begins[n] = True
    starts = begins[:n].copy()
    # The last of several white-space characters before a word stands apart; a single blank joins the word.
    space = kinds == _SPACE
    last = np.flatnonzero(space & begins[1:] & ~text_begins[1:])
    starts[last] = True
    starts[last[chars[last] == 0x20] + 1] = False
    # Contractions: an apostrophe that begins a pre-token and is followed by one of the endings.
    for at in np.flatnonzero((chars == 0x27) & starts & np.append(begins[1:n], True)[:n]):
        end = at + 1
        tail = []
        while end < n and end < at + 3 and not text_begins[end]:
            tail.append(int(chars[end]))
            end += 1
        if tail and chr(tail[0]) in "stmd":
            length = 2
        elif len(tail) == 2 and chr(tail[0]) + chr(tail[1]) in ("re", "ve", "ll"):
            length = 3
        else:
            continue
        starts[at + 1] = False
        if at + length < n:
            follower = kinds[at + length]
            if follower != _SPACE or starts[at + length] or begins[at + length]:
                starts[at + length] = True
    return starts


class BytePairs:
    """Encodes and decodes with the merge ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        # Pre-tokens are passed with zero bytes between them. The special token is never allowed, so it is plain text
        # too; without any, the library would look for the empty string at every place.
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=r"[^\x00]+", mergeable_ranks=ranks, special_tokens={"<|unused|>": max(ranks.values()) + 1})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._sizes = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))

    def _encode_distinct(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, and the bounds of each piece's ids."""
        _, ends, data = pieces.buffers()
        ends = np.frombuffer(ends, np.int32)[:len(pieces) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)[:ends[-1]]
        if not data.all():  # the texts have zero bytes of their own
            encoded = list(map(self._encoding._core_bpe.encode_single_piece, pieces.to_pylist()))
            return np.fromiter(chain.from_iterable(encoded), np.int32), np.append(0, np.cumsum(list(map(len, encoded))))
        text = np.insert(data, ends[1:-1], 0).tobytes().decode("utf-8")
        ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        # No token crosses the end of a piece, so the sizes of the tokens tell where the pieces end.
        return ids, np.searchsorted(np.append(0, np.cumsum(self._sizes[ids])), ends)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text's ids."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        lead = (data & 0xC0) != 0x80
        at = np.append(np.flatnonzero(lead), len(data))
        chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        texts = np.searchsorted(at, offsets)
        starts = np.flatnonzero(token_starts(chars, texts[:-1][texts[:-1] < len(chars)]))
        first = at[starts]
        last = np.append(first[1:], len(data))
        pieces, inverse = arrays.distinct_spans(data, last - first)
        distinct, bounds = self._encode_distinct(pieces)
        lengths = np.diff(bounds)[inverse]
        ends = np.append(0, np.cumsum(lengths))
        ids = distinct[np.repeat(bounds[inverse] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids.astype(np.int32), ends[np.searchsorted(first, offsets)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.cache
def byte_pairs(file_name: str) -> BytePairs:
    """The coder for a rank file that was sent to the executors, made once in each worker."""
    with open(SparkFiles.get(file_name), "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


_ENCODED = "doc_id long, piece int, ids array<int>"


def send_ranks(docs: DataFrame, ranks_path: str) -> str:
    """Sends the rank file to the executors and returns the name it has there."""
    docs.sparkSession.sparkContext.addFile(ranks_path)
    return ranks_path.rstrip("/").rsplit("/", 1)[-1]


@arrays.frees_memory
def _encode(batches, ranks: str) -> Iterator[pa.RecordBatch]:
    coder = byte_pairs(ranks)
    for rows, data, offsets in arrays.text_slices(batches, SLICE_BYTES, column=2):
        ids, bounds = coder.encode(data, offsets)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), rows.column(1), pa.ListArray.from_arrays(bounds.astype(np.int32), ids)],
            names=["doc_id", "piece", "ids"])


def _chunks(batches) -> Iterator[pa.RecordBatch]:
    """Overlapping chunks of long texts with the pre-token boundaries in their first and last part."""
    for batch in batches:
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for chunk, start in enumerate(range(0, len(text), CHUNK_CHARS)):
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": doc_id, "chunk": chunk, "text": text[start:start + CHUNK_CHARS + OVERLAP_CHARS]}],
                    schema=pa.schema([("doc_id", pa.int64()), ("chunk", pa.int32()), ("text", pa.string())]))


def _boundaries(batches) -> Iterator[pa.RecordBatch]:
    """Adds each chunk's pre-token boundaries in the overlaps with its neighbours, as places in the document."""
    for batch in batches:
        heads, tails = [], []
        for chunk, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            at = np.flatnonzero(token_starts(chars, np.zeros(1, np.int64)))
            # What follows the chunk could still change its last two pre-tokens.
            sure = at[:-2] if len(chars) == CHUNK_CHARS + OVERLAP_CHARS else at
            heads.append(at[(at < OVERLAP_CHARS)] + chunk * CHUNK_CHARS)
            tails.append(sure[sure >= CHUNK_CHARS] + chunk * CHUNK_CHARS)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
            names=["doc_id", "chunk", "text", "head", "tail"])


def _stitched(long_texts: DataFrame) -> DataFrame:
    """Long texts as pieces ``(doc_id, piece, text)`` that can be encoded on their own."""
    chunks = long_texts.mapInArrow(_chunks, "doc_id long, chunk int, text string").repartition("doc_id", "chunk")
    marked = chunks.mapInArrow(_boundaries, "doc_id long, chunk int, text string, head array<long>, tail array<long>")
    order = Window.partitionBy("doc_id").orderBy("chunk")
    start = F.col("chunk").cast("long") * CHUNK_CHARS
    common = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    cut = marked.withColumn("cut", F.when(F.col("chunk") == 0, F.lit(0)).otherwise(common))
    begin, end = F.coalesce("cut", start), F.coalesce(F.lead("cut").over(order), F.lead(start).over(order))
    return cut.select(
        "doc_id", "chunk", F.count("cut").over(order).cast("int").alias("piece"),
        F.substring("text", (begin - start + 1).cast("int"), F.coalesce(end - begin, F.length("text")).cast("int")).alias("text"),
    ).groupBy("doc_id", "piece").agg(F.sort_array(F.collect_list(F.struct("chunk", "text"))).alias("parts")).select(
        "doc_id", "piece", F.array_join(F.col("parts.text"), "").alias("text"))


def _encoded_parts(docs: DataFrame, ranks: str) -> tuple[DataFrame, DataFrame]:
    """Short texts as ``(doc_id, piece, text)``, not yet encoded, and ``(doc_id, ids)`` of the long ones."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > CHUNK_CHARS
    pieces = _stitched(texts.filter(long)).mapInArrow(functools.partial(_encode, ranks=ranks), _ENCODED)
    joined = pieces.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
    short = texts.filter(~long).select("doc_id", F.lit(0).alias("piece"), "text")
    return short, joined.select("doc_id", F.flatten("pieces.ids").alias("ids"))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """The token ids of every whole text.

    ``docs`` has an integer ``doc_id`` (unique) and a ``text``; other columns are ignored.
    ``ranks_path`` names a tiktoken rank file, on any path the driver's Spark can read. Strings of
    special tokens are ordinary text. Returns ``doc_id`` and ``ids`` (array of int), one row for
    each row of ``docs``; a NULL or empty text has no ids.
    """
    ranks = send_ranks(docs, ranks_path)
    short, joined = _encoded_parts(docs, ranks)
    return short.mapInArrow(functools.partial(_encode, ranks=ranks), _ENCODED).select("doc_id", "ids").union(joined)


def with_encoded(docs: DataFrame, ranks_path: str, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                 schema: str) -> DataFrame:
    """``step`` over the rows of ``encode_texts(docs)``, in the process that encodes them."""
    ranks = send_ranks(docs, ranks_path)

    def from_texts(batches):
        return step(rows.select(["doc_id", "ids"]) for rows in _encode(batches, ranks))

    short, joined = _encoded_parts(docs, ranks)
    return short.mapInArrow(from_texts, schema).union(joined.mapInArrow(step, schema))


def round_trip(docs: DataFrame, ranks_path: str, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """``step`` over the rows of ``decode_ids(encode_texts(docs))``.

    All steps of a row share one Python process, so a task holds the vocabulary once and neither
    ids nor bytes travel between processes.
    """
    ranks = send_ranks(docs, ranks_path)
    return with_encoded(docs, ranks_path, lambda batches: step(_decode(batches, ranks)), schema)


def _decode(batches, ranks: str) -> Iterator[pa.RecordBatch]:
    coder = byte_pairs(ranks)
    for batch in batches:
        for start in range(0, len(batch), 256):
            rows = batch.slice(start, 256)
            texts = [coder.decode(ids or []) for ids in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(texts, pa.binary())], names=["doc_id", "ids", "bytes"])


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``bytes``, the text that the ``ids`` stand for, to rows of ``encode_texts``; NULL ids are none.

    Tokens may end inside a character, so the result is binary; cast it to string for text.
    """
    ranks = send_ranks(encoded, ranks_path)
    return encoded.select("doc_id", "ids").mapInArrow(
        functools.partial(_decode, ranks=ranks), "doc_id long, ids array<int>, bytes binary")
