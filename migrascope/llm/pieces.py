"""Pieces of text as byte-level tokenizers split it, for many documents at once."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from migrascope.llm.text import range_hashes, slices, utf8

#: The split pattern whose matches :func:`split_pieces` finds.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Values put in place at once, which keeps the 8-byte places beside them small.
GATHERED = 1 << 20
#: Bytes of text split at once; some 30 bytes are held beside each of them.
SPLIT_BYTES = 1 << 18

OTHER, LETTER, DIGIT, SPACE = range(4)
#: White space as the pattern means it: the characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every code point."""
    first = {"L": LETTER, "N": DIGIT}
    kinds = np.array([first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def split_pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The column's bytes, the start of each piece in them with the end of the last, and the pieces before each row.

    The pieces of a row are its successive matches of :data:`PATTERN`; together they are the whole text.
    """
    data, offsets = utf8(column)
    starts, before, total = [], [np.zeros(1, np.int64)], 0
    for first, last in slices(offsets, SPLIT_BYTES):
        part = offsets[first : last + 1]
        begins, rows = _piece_starts(data[part[0] : part[-1]], part - part[0])
        starts.append(begins + part[0])
        before.append(rows[1:] + total)
        total += len(begins)
    return data, np.concatenate((*starts, [len(data)])).astype(np.int64, copy=False), np.concatenate(before)


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start of each piece, and the pieces before each row with their total."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    begins = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
    rows = np.searchsorted(begins, offsets)
    kind = _kinds()[chars]

    edge = np.zeros(len(chars) + 1, bool)
    edge[rows] = True
    space = kind == SPACE
    last_space = space & np.append(~space[1:], True) & ~edge[1:]  # followed by another kind in the same text
    new = np.ones(len(chars), bool)
    new[1:] = kind[1:] != kind[:-1]
    new |= edge[:-1] | last_space
    joins = last_space & (chars == 0x20)  # a single space belongs to what follows
    after = np.zeros(len(chars), bool)
    after[1:] = joins[:-1]
    start = new & ~after

    # Contractions: an apostrophe that begins a piece takes the letters of its ending with it.
    for at in np.flatnonzero((chars == 0x27) & start):
        end = rows[np.searchsorted(rows, at, "right")]
        tail = "".join(map(chr, chars[at + 1 : min(at + 3, end)]))
        size = 1 if tail[:1] and tail[0] in "stmd" else 2 if tail in ("re", "ve", "ll") else 0
        if size:
            start[at + 1] = False
            if at + 1 + size < end:
                start[at + 1 + size] = True
    first = np.flatnonzero(start)
    return begins[first], np.searchsorted(first, rows)


def piece_hashes(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Hash of every piece; equal pieces have equal hashes."""
    hashes = np.empty(len(cuts) - 1, np.uint64)
    step = 200_000  # keeps the 8-byte arrays beside the text small
    for at in range(0, len(hashes), step):
        part = cuts[at : at + step + 1]
        hashes[at : at + step] = range_hashes(data[part[0] : part[-1]], part[:-1] - part[0], part[1:] - part[0])
    return hashes


def distinct_pieces(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the different pieces, where each first occurs, and for every piece the place of its hash."""
    hashes = piece_hashes(data, cuts)
    places, kinds = pd.factorize(hashes)
    first = np.empty(len(kinds), np.int64)
    first[places[::-1]] = np.arange(len(places) - 1, -1, -1)
    return kinds, first, places


def gather(values: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[offsets[p]:offsets[p + 1]]`` for every place, and the length before each."""
    sizes = np.diff(offsets)[places]
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    found = np.empty(bounds[-1], values.dtype)
    for first, last in slices(bounds, GATHERED):
        shift = np.repeat(offsets[places[first:last]] - bounds[first:last], sizes[first:last])
        found[bounds[first] : bounds[last]] = values[shift + np.arange(bounds[first], bounds[last])]
    return found, bounds
