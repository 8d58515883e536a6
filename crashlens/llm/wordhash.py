"""Vectorised words and 64-bit sequence hashes over whole Arrow text columns.

A word is a maximal run of bytes other than the space and 0x09 to 0x0D, so UTF-8
letters stay whole.  Texts are handled in slices of a few megabytes, several short
texts or one long text at a time: memory depends on the slice, not on the column.

Every sequence hash is a polynomial modulo 2**64 with an odd base.  Odd numbers have
inverses there, so the hash of any run of bytes or words is a difference of two prefix
sums, rescaled: one pass gives the hash of every n-gram of any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 500_000
SLICE_TEXTS = 4096
# Texts travel to Python in batches of about this size.
BATCH_BYTES = 4_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


_known_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table of each base is kept."""
    known = _known_powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(1 << max(16, (n - 1).bit_length()), np.uint64(base))
        factors[0] = 1
        known = _known_powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """Hashes of any spans of a sequence of 64-bit values, by prefix sums."""

    def __init__(self, values: np.ndarray, base: int) -> None:
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(base, len(values)), out=self.sums[1:])
        self.inverse = pow(base, -1, 1 << 64)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = self.sums[ends] - self.sums[starts]
        return mix(total * powers(self.inverse, len(self.sums))[starts] + (ends - starts).astype(np.uint64))


@dataclass
class TextSlice:
    """Some consecutive texts of a column, as bytes end to end."""

    first: int  # row of the first text
    data: np.ndarray  # their bytes
    offsets: np.ndarray  # len(texts) + 1 positions in data

    def words(self, separator: np.ndarray = SEPARATOR) -> Words:
        """Maximal runs of bytes that ``separator`` does not mark."""
        blank = separator[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        starts = ~blank
        starts[1:] &= blank[:-1] | edge[1:-1]
        ends = ~blank
        ends[:-1] &= blank[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """The words of a slice: byte positions, and where each text's words begin."""

    texts: TextSlice
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # len(texts) + 1 positions in starts

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes; ``lower`` takes A to Z as a to z."""
        data = LOWER[self.texts.data] if lower else self.texts.data
        return SpanHasher(data.astype(np.uint64) + np.uint64(1), BYTE_BASE).spans(self.starts, self.ends)


def limit_batches(spark: SparkSession) -> None:
    """Limit the bytes of each batch sent to Python, unless the session has a limit of its own.

    Spark's default lets 10,000 texts or 64 MB through at once, which an executor holds several
    times over for every core.
    """
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string or binary column into slices; a null counts as an empty value."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(column))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    # Workers live on from task to task; give back what this column needed.
    pa.default_memory_pool().release_unused()


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary column whose row i holds the bytes of values[offsets[i]:offsets[i + 1]]."""
    positions = np.ascontiguousarray(offsets * values.itemsize, np.int64)
    buffers = [None, pa.py_buffer(positions), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary())
