"""Document fingerprints by one-permutation MinHash.

Each run of words is hashed once. The high bits of the hash choose one of 256 bins and a bin
keeps its smallest hash. An empty bin borrows from a full one, trying the others in a random
order fixed for that bin (optimal densification). Only the four lowest bits of each mixed bin
value are stored, one hexadecimal digit per bin; :func:`likeness` corrects for bins that agree
by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import chunks, mix, schema_with, shingles, utf8

BINS = 256
WIDTH = 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_DONORS = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def fingerprint(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """One row of BINS hexadecimal digits (as bytes) for each text. Texts without words are all alike."""
    hashes, at = shingles(data, offsets, width)
    rows = len(offsets) - 1
    bins = np.full(rows * BINS, _EMPTY)
    row = np.repeat(np.arange(rows), np.diff(at))
    np.minimum.at(bins, row * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes)
    bins = bins.reshape(rows, BINS)
    bins[np.diff(at) == 0] = 0
    full = bins != _EMPTY
    row, column = np.nonzero(~full)
    for attempt in range(BINS):
        if not len(row):
            break
        donor = _DONORS[column, attempt]
        found = full[row, donor]
        bins[row[found], column[found]] = bins[row[found], donor[found]]
        row, column = row[~found], column[~found]
    return _HEX[(mix(bins + np.arange(BINS, dtype=np.uint64)) & np.uint64(15)).astype(np.int64)]


def add_fingerprints(texts: DataFrame, names: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: ``names`` maps each text column to its new name.

    Null texts count as empty. Other columns stay, unless one has a new column's name.
    """
    kept = [c for c in texts.columns if c not in names and c not in names.values()]
    schema = schema_with(texts.select(*kept), **dict.fromkeys(names.values(), "string"))

    def digits(column: pa.Array) -> pa.Array:
        every, limits = utf8(column)
        found = [fingerprint(every[limits[a]:limits[b]], limits[a:b + 1] - limits[a]) for a, b in chunks(limits)]
        flat = np.concatenate(found) if found else np.zeros((0, BINS), np.uint8)
        return pa.array([x.tobytes().decode() for x in flat], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *(digits(batch[c]) for c in names)], [*kept, *names.values()])

    return texts.select(*kept, *names).mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprint columns."""
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda equal: equal))
    chance = 1 / 16
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
