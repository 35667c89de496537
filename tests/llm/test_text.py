"""Word and shingle hashes agree with plain Python on odd texts."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, strategies as st

from migrascope.llm import text

ODD = ["", None, " ", "a", "A b", "a b c d e", "a b c d e", "é ß x\ty\nz", "one\x0btwo", "x" * 5000]


def plain(value, size):
    words = [w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))]
    if len(words) < size:
        return [tuple(words)] if words else []
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def check(texts, size):
    seen, rows = {}, 0
    for first, hashes, counts in text.document_shingles(pa.array(texts, pa.string()), size):
        for i in range(len(counts) - 1):
            got, want = hashes[counts[i] : counts[i + 1]], plain(texts[first + i], size)
            assert len(got) == len(want)
            for h, w in zip(got.tolist(), want):
                assert seen.setdefault(w, h) == h
            rows += 1
    assert rows == len(texts) and len(set(seen.values())) == len(seen)


def test_odd_texts():
    for size in (1, 4, 5):
        check(ODD, size)


@given(st.lists(st.text("aB \né", max_size=12), max_size=8))
def test_random_texts(texts):
    check(texts, 2)


def test_sliced_column_and_small_slices():
    column = pa.array(ODD, pa.string()).slice(3, 4)
    data, offsets = text.utf8(column)
    assert bytes(data).decode() == "".join(ODD[3:7]) and len(offsets) == 5
    assert list(text.slices(np.array([0, 3, 3, 90, 91]), 4)) == [(0, 2), (2, 3), (3, 4)]
