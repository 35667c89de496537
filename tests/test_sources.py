"""Sources: raw files read as a payload table, and file lists read as text."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from migrascope.sources import read_file_list_text, read_payloads


def test_files_read_as_payloads(spark, scratch):
    # Made up for the test: a small folder tree with odd names and an empty file.
    files = {"a/img 01.tif": b"\x00\x01tiff", "a/b/naïve.TIF": b"x" * 1000, "c/empty": b"", "c/d.tif.jp2": b"jp2"}
    for rel, data in files.items():
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    rows = read_payloads(spark, scratch).select("path", "length", F.md5("content").alias("md5")).collect()
    got = {r["path"].split(scratch, 1)[1].lstrip("/"): (r["length"], r["md5"]) for r in rows}
    # Spark's file sources skip zero-length files.
    assert got == {rel: (len(d), hashlib.md5(d).hexdigest()) for rel, d in files.items() if d}
    tifs = {r["path"].rsplit("/", 1)[1] for r in read_payloads(spark, scratch, "*.tif").collect()}
    assert tifs == {"img 01.tif"}


def test_file_lists_keep_whitespace_lines(spark, scratch):
    # Made up for the test: a file list with an empty line, a whitespace-only line and a CR line end.
    path = os.path.join(scratch, "list-1.txt")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("/in/a.tif\n\n   \n/in/b.tif, /in/c.tif\r\n/in/d.tif")
    rows = read_file_list_text(spark, path).collect()
    assert [r["line"] for r in rows] == ["/in/a.tif", "   ", "/in/b.tif, /in/c.tif\r", "/in/d.tif"]
    assert {r["list_name"] for r in rows} == {"list-1.txt"}
