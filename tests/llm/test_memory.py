"""Memory that array helpers take beside their input and result."""

import tracemalloc

import numpy as np
import pyarrow as pa

from migrascope.llm import bpe, pieces


def peak(work) -> float:
    """Megabytes held at most while ``work`` runs."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_gathered_values_need_little_memory_beside_them():
    values, offsets = np.arange(1000, dtype=np.uint8), np.arange(0, 1001, 10)
    places = np.arange(800_000) % 100
    assert peak(lambda: pieces.gather(values, offsets, places)) < 60  # the result has 8 MB, the places 6
    got, bounds = pieces.gather(values, offsets, places)
    assert bounds[-1] == len(got) == 8_000_000 and (got.reshape(-1, 1000) == values).all()


def test_splitting_texts_needs_little_memory_beside_them():
    column = pa.array(["some words, 12 " * 130, "", "caf\u00e9 it's "] * 2000)
    assert peak(lambda: pieces.split_pieces(column)) < 40  # the texts have 4 MB, the starts of their pieces 9
    data, cuts, rows = pieces.split_pieces(column)
    assert np.diff(rows).tolist() == [521, 0, 4] * 2000 and cuts[-1] == len(data) and len(cuts) == rows[-1] + 1


def test_encoded_pieces_take_few_bytes_each():
    n = 200_000
    coded = pa.array([[i % 50_000, 7] for i in range(n)], pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([coded, pa.array([b"%06d" % i for i in range(n)])], ["coded", "spelled"])
    table = pa.Table.from_batches(list(bpe.pack(iter([batch.slice(0, 70_000), batch.slice(70_000)]))))
    assert table.nbytes < 19 * n  # two ids, six bytes and two sizes
    assert peak(lambda: bpe.unpack(table)) < 40 * n / 1e6
    got = bpe.unpack(table)
    assert got.ids.tolist() == coded.flatten().to_pylist() and got.spelled.tobytes() == b"".join(b"%06d" % i for i in range(n))
    assert (got.id_sizes == 2).all() and (got.spelled_sizes == 6).all() and len(got.id_sizes) == n


def test_numbers_shrink_and_come_back():
    for numbers in (np.zeros(0, np.int64), np.array([5, 70_000, 0]), np.arange(100_000) % 300):
        assert bpe.unshrink(bpe.shrink(numbers)).tolist() == numbers.tolist()
    assert len(bpe.shrink(np.arange(100_000) % 300)) < 10_000
