"""Meeting of equal hashes from all documents, with compact rows and no hot keys.

Tens of hashes per hundred characters of text are too many for one row each.
A map task therefore packs the hashes that fall into the same slice of the
64-bit range into one row. Within its batch it first settles every hash by
itself: only the occurrences in the smallest document go on. A hash that a third
of all documents hold thus reaches its slice once per batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leakaudit.llm.words import mix

PACKED = "slice int, hashes binary, docs binary, marks binary, counts binary, places binary"
_SCHEMA = pa.schema([("slice", pa.int32()), *((n, pa.binary()) for n in ("hashes", "docs", "marks", "counts", "places"))])


def slices_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """The slice, 0 to n - 1, of the 64-bit range that each hash falls into."""
    return (((hashes >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)).astype(np.int32)


def _small(values: np.ndarray) -> bytes:
    """Values that mostly rise a little, as compressed steps."""
    return pa.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), codec="zstd", asbytes=True)


def _values(raw: bytes, n: int, dtype) -> np.ndarray:
    size = n * np.dtype(dtype).itemsize
    return np.cumsum(np.frombuffer(pa.decompress(raw, size, codec="zstd", asbytes=True), dtype=dtype), dtype=dtype)


def pack(part: int, hashes, docs, marks, places) -> dict:
    """One packed row; neighbouring occurrences of a document share its id and mark."""
    change = np.flatnonzero(np.r_[True, (docs[1:] != docs[:-1]) | (marks[1:] != marks[:-1])])
    counts = np.diff(np.r_[change, len(docs)]).astype(np.int32)
    return {
        "slice": part,
        "hashes": None if hashes is None else hashes.tobytes(),
        "docs": _small(docs[change]),
        "marks": marks[change].tobytes(),
        "counts": counts.tobytes(),
        "places": _small(places.astype(np.int32)),
    }


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = np.frombuffer(row["counts"], dtype=np.int32)
    docs = np.repeat(_values(row["docs"], len(counts), np.int64), counts)
    marks = np.repeat(np.frombuffer(row["marks"], dtype=np.int32), counts)
    return docs, marks, _values(row["places"], len(docs), np.int32)


def leaders(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each occurrence, the smallest document that holds the same hash."""
    if not len(hashes):
        return docs
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    begins = np.flatnonzero(np.r_[True, sorted_hashes[1:] != sorted_hashes[:-1]])
    least = np.minimum.reduceat(docs[order], begins)
    out = np.empty_like(docs)
    out[order] = np.repeat(least, np.diff(np.r_[begins, len(order)]))
    return out


def outgoing(hashes, docs, marks, places, n: int) -> Iterator[dict]:
    """Packed rows of a batch's occurrences, one for each slice of the hashes that has any.

    Without hashes the documents are sliced, so that all occurrences of a document meet.
    """
    part = slices_of(mix(docs.astype(np.uint64)) if hashes is None else hashes, n)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(n + 1))
    for i in np.flatnonzero(np.diff(edges)).tolist():
        own = order[edges[i] : edges[i + 1]]
        yield pack(i, None if hashes is None else hashes[own], docs[own], marks[own], places[own])


def packed_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


def by_slice(packed: DataFrame, n: int) -> DataFrame:
    """One partition for each slice."""
    return packed.repartitionById(n, "slice")
