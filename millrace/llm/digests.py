"""Digests by which encoded texts can be compared without storing them."""

from __future__ import annotations

import functools
import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.byte_pairs import round_trip


@functools.cache
def _decimal() -> tuple[np.ndarray, np.ndarray]:
    """Every id in decimal digits with a comma, a row each, and which bytes of the row are used."""
    digits = np.array([f"{i},".encode() for i in range(1 << 17)]).view(np.uint8).reshape(1 << 17, -1)
    return digits, digits > 0


def _digests(batches):
    digits, used = _decimal()
    for batch in batches:
        for start in range(0, len(batch), 256):
            rows = batch.slice(start, 256)
            lists = rows.column(1)
            counts = np.diff(lists.offsets.to_numpy())
            ids = lists.flatten().to_numpy()
            text = digits[ids][used[ids]].tobytes()
            ends = np.append(0, np.cumsum(used[ids].sum(1)))[np.append(0, np.cumsum(counts))].tolist()
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(counts.astype(np.int64)),
                pa.array([hashlib.sha256(text[a:max(a, b - 1)]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]),
                pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in rows.column(2)]),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encodes every text, decodes the ids, and returns ``doc_id``, ``n_tokens`` and the SHA-256 of
    the ids (decimal, joined by commas) and of the decoded bytes. A vocabulary may have 131,072 ids."""
    return round_trip(docs, ranks_path, _digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _checksums(batches):
    for batch in batches:
        at = batch.schema.get_field_index("ids")
        lists = batch.column(at)
        bounds, ids = lists.offsets.to_numpy().tolist(), lists.values.to_numpy().astype("<u4")
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield batch.set_column(at, "ids_crc32", pa.array(sums, pa.int64()))


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers, in place of ``ids``."""
    kinds = (f"`{name}` {kind}" if name != "ids" else "ids_crc32 long" for name, kind in pieces.dtypes)
    return pieces.mapInArrow(_checksums, ", ".join(kinds))
