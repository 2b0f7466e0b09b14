"""Shared helpers for text columns: reading documents and hashing words in bulk.

Word work runs on the UTF-8 bytes of many texts at once. Memory is bounded by
``CHUNK`` bytes of text at a time, or by one text where a text is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

CHUNK = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def schema_with(df: DataFrame, **added: str) -> StructType:
    """The schema of ``df`` and further columns of the given types."""
    return StructType([*df.schema.fields, *(StructField(name, DataType.fromDDL(kind)) for name, kind in added.items())])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, end to end, and the offsets of its rows (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows with up to CHUNK bytes of text together, or one longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK, "right")) - 1)
        yield row, end
        row = end


def byte_class(members: bytes) -> np.ndarray:
    """A table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


SPACES = byte_class(b" \t\n\v\f\r")


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; no run crosses from one row to the next."""
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    return starts, ends


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
_LOWER_BYTES = _BYTES[_LOWER]


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(1 << bits, base, np.uint64)
        factors[0] = 1
        tables.append(np.cumprod(factors))
    return tuple(tables)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes, A-Z taken as a-z if ``lower``."""
    out = np.empty(len(starts), np.uint64)
    values = _LOWER_BYTES if lower else _BYTES
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + CHUNK, "right")))
        low, high = int(starts[first]), int(ends[last - 1])
        power, inverse = _powers(max(20, (high - low).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * power[:high - low], out=sums[1:])
        at, to = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mix((sums[to] - sums[at]) * inverse[at] + (to - at).astype(np.uint64))
        first = last
    return out


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, in order, and the offsets of the rows in them.

    A row of fewer words has one shingle, all its words; a row without words has none.
    """
    starts, ends = spans(~SPACES[data], offsets)
    words = span_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    made = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    at = np.concatenate(([0], np.cumsum(made)))
    begin = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], made)
    length = np.repeat(np.minimum(count, width), made)
    total = np.zeros(at[-1], np.uint64)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    for k in range(width):
        total = (total + np.where(k < length, padded[begin + k], np.uint64(0))) * np.uint64(_BASE)
    return mix(total + length.astype(np.uint64)), at
