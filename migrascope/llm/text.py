"""Array helpers for texts that Arrow hands to a task: word and shingle hashes of many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, so that the 8-byte arrays beside them stay small.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset at which each row begins, plus the end; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer row is a range of its own, never cut."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are usable as hash bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for every range; equal contents have equal hashes."""
    powers = np.full(len(values), _BASE)
    inverse = np.full(len(values) + 1, _BASE_INVERSE)
    inverse[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverse, out=inverse)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers, out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def token_ranges(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray | None = None):
    """Tokens of each text: lower-cased bytes, start and end of every token, and the token count before each row.

    A token is a run of bytes that are not in the table ``breaks``: by default those of ASCII letters and
    digits and of all other characters beyond ASCII.  Tokens never reach across rows.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~(_PUNCTUATION if breaks is None else breaks)[data]
    begins, closes = inside[:-1].copy(), inside[:-1] & ~inside[1:]
    begins[1:] &= ~inside[:-2]
    held = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][held], offsets[1:][held] - 1
    begins[first], closes[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return _LOWER[data], starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and the word count before each row, plus the total.

    A word is a run of bytes other than ASCII white space; A-Z count as a-z.
    """
    values, starts, ends, bounds = token_ranges(data, offsets, _SPACE)
    return range_hashes(values, starts, ends), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words within each row, and the shingle count before each row.

    A row with fewer words gives its whole sequence as one shingle; a row without words gives none.
    Repeated shingles are kept.
    """
    counts = np.diff(bounds)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate(([0], np.cumsum(shingles)))
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], shingles)
    end = np.repeat(bounds[1:], shingles)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    hashes = np.zeros(len(at), np.uint64)
    for k in range(size):
        hashes = hashes * _BASE + np.where(at + k < end, padded[at + k], np.uint64(0))
    return mix(hashes), out


def document_shingles(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shingle hashes of a string column, slice by slice: first row, hashes, and the count before each row."""
    data, offsets = utf8(column)
    for first, last in slices(offsets):
        part = offsets[first : last + 1]
        words, bounds = word_hashes(data[part[0] : part[-1]], part - part[0])
        hashes, counts = shingle_hashes(words, bounds, size)
        yield first, hashes, counts
