"""Word splitting and rolling hashes over whole Arrow text columns, vectorised with numpy.

Words are maximal runs of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return, so they can be cut from the UTF-8 bytes.
All hashes are polynomials modulo 2**64 taken from prefix sums: the hash of any
run of bytes (a word) or of words (a window) costs one subtraction and one
multiplication, whatever its length. They depend on the content alone and are
the same in every process.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD1342543DE82EF95)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

#: Sums run over pieces of this many bytes or words, so the tables of powers have a fixed size.
PIECE = 1 << 17


def _power_tables(base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to PIECE."""
    tables = []
    for factor in (base, np.uint64(pow(int(base), -1, 2**64))):
        steps = np.full(PIECE + 1, factor, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


_POWERS = {base: _power_tables(base) for base in (_BYTE_BASE, _WORD_BASE)}


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """The polynomial of each run values[start:end]; there are at most PIECE values."""
    power, inverse = _POWERS[base]
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def _long_run(data: np.ndarray, values: np.ndarray, base: np.uint64) -> np.uint64:
    """The polynomial of one run of any length: that of each piece, moved to its place."""
    total = 0
    for begin in range(0, len(data), PIECE):
        piece = values[data[begin : begin + PIECE]]
        total += int(_runs(piece, np.array([0]), np.array([len(piece)]), base)[0]) * pow(int(base), begin, 2**64)
    return np.uint64(total % 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts (one more entry for the end). NULL is empty."""
    column = column.fill_null("").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """The words of a batch of texts: text i has words first[i] to first[i + 1] - 1."""

    data: np.ndarray
    offsets: np.ndarray  # where each text starts in data
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash for each word; with ``lower``, A to Z count as a to z."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
        out, word = np.empty(len(self.starts), dtype=np.uint64), 0
        while word < len(out):
            begin = self.starts[word]
            stop = int(np.searchsorted(self.ends, begin + PIECE, side="right"))
            if stop > word:
                piece = values[self.data[begin : self.ends[stop - 1]]]
                out[word:stop] = _runs(piece, self.starts[word:stop] - begin, self.ends[word:stop] - begin, _BYTE_BASE)
            else:  # a word longer than a piece
                stop = word + 1
                out[word] = _long_run(self.data[begin : self.ends[word]], values, _BYTE_BASE)
            word = stop
        return mix(out)


def split_words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IS_WORD[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]  # a word never crosses from one text into the next
    begins[edges] |= inside[edges + 1]
    ends[edges] |= inside[edges]
    starts = np.flatnonzero(begins[: len(data)])
    return Words(data, offsets, starts, np.flatnonzero(ends), np.searchsorted(starts, offsets))


def windows(word_hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of all windows of ``size`` words that lie in one text, and the word each starts at."""
    n = len(word_hashes)
    if n < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    whole = np.ones(n - size + 1, dtype=bool)
    for back in range(1, size):  # windows that would run over the end of a text
        crossing = first[1:-1] - back
        whole[crossing[(crossing >= 0) & (crossing < len(whole))]] = False
    at = np.flatnonzero(whole)
    out, step = np.empty(len(at), dtype=np.uint64), PIECE - size + 1
    for begin in range(0, n - size + 1, step):
        own = slice(*np.searchsorted(at, (begin, begin + step)))
        starts = at[own] - begin
        out[own] = _runs(word_hashes[begin : begin + PIECE], starts, starts + size, _WORD_BASE)
    return mix(out), at


def batches_by_size(batches, column: str, most: int = 1_000_000):
    """Cut record batches so that the texts of each hold about ``most`` bytes; a longer text comes alone, whole."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(column))[1])
        total, begin = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if total and total + size > most:
                yield batch.slice(begin, i - begin)
                total, begin = 0, i
            total += size
        if begin < len(sizes):
            yield batch.slice(begin)
        pa.default_memory_pool().release_unused()  # workers live on between tasks
