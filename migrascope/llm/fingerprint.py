"""Document fingerprints by one-permutation MinHash.

Each shingle of five words is hashed once; its high bits choose one of the bins and every bin keeps its
smallest value.  Bins that no shingle reached copy a filled one, chosen by a hash of the bin's own number
(optimal densification), so short texts fill the whole fingerprint.  Of each value only the lowest four
bits are stored, one hexadecimal digit per bin; :func:`likeness` corrects for digits that agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from migrascope.llm.text import document_shingles, mix

SHINGLE_WORDS = 5
BINS = 512
_SALT = np.uint64(0xD6E8FEB86659FD93)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


@lru_cache
def _probes(bins: int) -> np.ndarray:
    """For each attempt and bin, the bin from which an empty one copies."""
    return (mix(np.arange(1, 128 * bins + 1, dtype=np.uint64)) % np.uint64(bins)).astype(np.int64).reshape(128, bins)


def _densify(table: np.ndarray) -> None:
    """Fill empty bins in place; after 128 misses a bin takes the next filled one to its right."""
    bins = table.shape[1]
    filled = table != _EMPTY
    row, column = np.nonzero(~filled & filled.any(1)[:, None])
    for probe in _probes(bins):
        source = probe[column]
        found = filled[row, source]
        table[row[found], column[found]] = table[row[found], source[found]]
        row, column = row[~found], column[~found]
    for r, c in zip(row, column):
        table[r, c] = table[r, (c + 1 + np.argmax(np.roll(filled[r], -c - 1))) % bins]


def fingerprint_column(texts: pa.Array, bins: int = BINS, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Fingerprint of each text; the empty string for null and for texts without words."""
    out: list[pa.Array] = []
    for _, hashes, counts in document_shingles(texts, shingle_words):
        rows = len(counts) - 1
        table = np.full(rows * bins, _EMPTY)
        place = np.repeat(np.arange(rows) * bins, np.diff(counts)) + (hashes >> np.uint64(40)).astype(np.int64) % bins
        np.minimum.at(table, place, hashes & np.uint64(0xFFFFFFFFFF))
        table = table.reshape(rows, bins)
        _densify(table)
        salted = mix(table + np.arange(bins, dtype=np.uint64) * _SALT)  # copies of one value differ from bin to bin
        digits = _DIGITS[(salted & np.uint64(15)).astype(np.uint8)]
        size = np.where(np.diff(counts) > 0, bins, 0)
        offsets = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
        data = digits[size > 0].tobytes()
        out.append(pa.StringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(data)))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())


def add_fingerprints(
    rows: DataFrame, text: str = "text", output: str = "fingerprint", bins: int = BINS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``rows`` with the fingerprint of column ``text`` in a new last column ``output``.

    Whole texts count.  Null and texts without words get the empty string; texts with fewer words than a
    shingle count as one shingle; equal texts have equal fingerprints.  A column already named ``output``
    is replaced.  Nothing is shuffled.
    """
    kept = [c for c in rows.columns if c != output]
    rows = rows.select(*(F.col(f"`{c}`") for c in kept))
    schema = StructType([*rows.schema.fields, StructField(output, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprint_column(batch.column(kept.index(text)), bins, shingle_words)
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*kept, output])

    return rows.mapInArrow(run, schema)


def likeness_column(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated Jaccard likeness of fingerprints row by row; see :func:`likeness`."""

    def one(x: str | None, y: str | None) -> float:
        if not x or not y:
            return float(not x and not y)
        same = np.mean(np.frombuffer(x.encode(), np.uint8) == np.frombuffer(y.encode(), np.uint8))
        return float(max(0.0, (same - 1 / 16) / (1 - 1 / 16)))

    return pa.array([one(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard likeness of two fingerprints, 0 to 1; two empty ones are alike, one empty is not."""
    return F.arrow_udf(likeness_column, DoubleType())(a, b)
