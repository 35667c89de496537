"""Delivery archives: opened with an ordinary zip reader and compared with a plain statement of their entries."""

from __future__ import annotations

import os
import random
import zipfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from migrascope.functions.checksum import crc32_joined, crc32_shifted
from migrascope.operators import archive
from migrascope.plans.archives import list_archive
from tests import brute


def test_checksum_of_parts_equals_that_of_the_whole(spark):
    pick = random.Random(5)
    parts = [pick.randbytes(pick.choice([0, 1, 7, 300, 70_000])) for _ in range(60)]
    whole = b"".join(parts)
    after = np.cumsum([len(p) for p in parts[::-1]])[::-1] - [len(p) for p in parts]
    rows = [(p, int(n)) for p, n in zip(parts, after)]
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "part binary, after long").repartition(5)
    assert df.agg(crc32_joined(F.crc32("part"), F.col("after"))).first()[0] == zlib.crc32(whole)
    assert df.limit(0).agg(crc32_joined(F.crc32("part"), F.col("after"))).first()[0] == 0
    zeros = zlib.crc32(b"a" + bytes(10_000_000)) ^ zlib.crc32(bytes(10_000_000))
    assert crc32_shifted(np.array([zlib.crc32(b"a")]), np.array([10_000_000]))[0] == zeros


def wanted(base):
    contents = {r["path"]: r["content"] or b"" for r in brute.table(base, "payloads")}
    lists = {}
    for r in brute.table(base, "input_lists"):
        held = lists.setdefault(r["list_name"], {})
        if r["line"]:
            for file in brute.parse_line(r["line"])[0]:
                held.update({f"data{p}": contents[p] for p in (file, f"{file}.jp2") if file and p in contents})
    for held in lists.values():
        lines = [f"{brute.md5(held[e])}  {e}\n" for e in sorted(held, key=str.encode)]
        held["manifest-md5.txt"] = "".join(lines).encode()
    return lists


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archives_hold_all_listed_files(spark, data_root, folder, scratch, monkeypatch):
    monkeypatch.setattr(archive, "WRITE_BYTES", 100)  # many stretches for each archive
    base = f"{data_root}/{folder}"
    got = {(r.list_name, r.entry): (r.length, r.crc32) for r in list_archive(spark, base, scratch).collect()}
    lists = wanted(base)
    assert got == {(n, e): (len(c), zlib.crc32(c)) for n, held in lists.items() for e, c in held.items()}
    assert sorted(os.listdir(f"{scratch}/archives")) == sorted(map(archive.archive_file, lists))
    for name, held in lists.items():
        with zipfile.ZipFile(f"{scratch}/archives/{archive.archive_file(name)}") as zf:
            assert {i.filename: zf.read(i) for i in zf.infolist()} == held
            assert all(i.compress_type == zipfile.ZIP_STORED for i in zf.infolist())


def test_lists_without_files_have_an_empty_manifest(spark, scratch):
    names = spark.createDataFrame([("a/b",), ("ä",), ("ä",)], "name string")
    members = spark.createDataFrame([], "name string, path string, entry string, length long, md5 string, crc32 long")
    files = spark.createDataFrame([], "path string, content binary")
    got = archive.write_archives(names, members, files, scratch).collect()
    assert sorted(map(tuple, got)) == [("a/b", "manifest-md5.txt", 0, 0), ("ä", "manifest-md5.txt", 0, 0)]
    with zipfile.ZipFile(f"{scratch}/archives/a%2Fb.zip") as zf:
        assert zf.read("manifest-md5.txt") == b""
