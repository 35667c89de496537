"""Delivery archives of any size: uncompressed zips whose parts are written by many tasks at once.

Running sums over the entries tell where each header, file, manifest line and directory record belongs in its
archive, so every task writes its own rows at their places.  No task holds more of an archive than a few rows, and
a task that runs again writes the same bytes to the same places.  All sizes are written as 64-bit numbers.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType

from migrascope.functions.checksum import crc32_joined
from migrascope.operators.bundle import MANIFEST_NAME
from migrascope.operators.scans import scan

#: Bytes of an entry's header and of its directory record, without the name.
HEADER_BYTES = 30 + 20
RECORD_BYTES = 46 + 28
#: Neighbouring rows are written together up to this many bytes.
WRITE_BYTES = 8 << 20

#: Fields that headers and records share: version 4.5, UTF-8 names, stored as is, 1 January 1980.
_COMMON = (45, 0x800, 0, 0, 0x21)
_WIDE = 0xFFFFFFFF  # the real number stands in the extra field


def entry_header(name: bytes, crc: int, length: int) -> bytes:
    """What stands before the bytes of an entry."""
    fixed = struct.pack("<4s5HIIIHH", b"PK\3\4", *_COMMON, crc, _WIDE, _WIDE, len(name), 20)
    return fixed + name + struct.pack("<HHQQ", 1, 16, length, length)


def directory_record(name: bytes, crc: int, length: int, at: int) -> bytes:
    """An entry's record in the directory at the end of the archive."""
    fixed = struct.pack("<4s6HIIIHHHHHII", b"PK\1\2", 45, *_COMMON, crc, _WIDE, _WIDE, len(name), 28, 0, 0, 0, 0, _WIDE)
    return fixed + name + struct.pack("<HHQQQ", 1, 24, length, length, at)


def directory_end(entries: int, size: int, at: int) -> bytes:
    """The end of an archive whose directory of ``size`` bytes starts at ``at``."""
    wide = struct.pack("<4sQHHIIQQQQ", b"PK\6\6", 44, 45, 45, 0, 0, entries, entries, size, at)
    return wide + struct.pack("<4sIQI", b"PK\6\7", 0, at + size, 1) + struct.pack("<4s4HIIH", b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, _WIDE, _WIDE, 0)


def _packed(pack, *columns: pa.Array) -> pa.Array:
    rows = zip(*(c.to_pylist() for c in columns))
    return pa.array([pack(*(v.encode() if isinstance(v, str) else v for v in row)) for row in rows], pa.binary())


@F.arrow_udf(BinaryType())
def _header(name: pa.Array, crc: pa.Array, length: pa.Array) -> pa.Array:
    return _packed(entry_header, name, crc, length)


@F.arrow_udf(BinaryType())
def _record(name: pa.Array, crc: pa.Array, length: pa.Array, at: pa.Array) -> pa.Array:
    return _packed(directory_record, name, crc, length, at)


@F.arrow_udf(BinaryType())
def _end(entries: pa.Array, size: pa.Array, at: pa.Array) -> pa.Array:
    return _packed(directory_end, entries, size, at)


def archive_file(name: str) -> str:
    """File name of the archive called ``name``: different names have different files, long ones by their digest."""
    readable = quote(name, safe=" ")
    return (readable if len(readable) <= 200 else hashlib.sha256(name.encode()).hexdigest()) + ".zip"


def write_at(pieces: DataFrame, folder: str) -> DataFrame:
    """Write every row's ``content`` into the file of archive ``name`` below ``folder``, from byte ``at`` on.

    ``folder`` must be one that all executors mount, because files are filled from many tasks at once; object
    stores can't do that.  Returns ``(name, written)``, the bytes of each stretch; nothing is written before that
    is read or written.
    """
    folder = re.sub("^file:/+", "/", folder)
    if "://" in folder:
        raise ValueError(f"archives are written in place and need a mounted folder, not {folder}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        held: list[bytes] = []
        name, begin, end = None, 0, 0

        def flush() -> pa.RecordBatch:
            file = os.open(f"{folder}/{archive_file(name)}", os.O_WRONLY | os.O_CREAT, 0o644)
            try:
                left, at = memoryview(b"".join(held)), begin
                while left:
                    done = os.pwrite(file, left, at)
                    left, at = left[done:], at + done
                os.fsync(file)
            finally:
                os.close(file)
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([end - begin])], ["name", "written"])

        for batch in batches:
            for i in range(batch.num_rows):
                its, at, content = (batch.column(c)[i].as_py() for c in range(3))
                if held and (its != name or at != end or end - begin >= WRITE_BYTES):
                    yield flush()
                    held = []
                if not held:
                    name, begin, end = its, at, at
                held.append(content)
                end += len(content)
        if held:
            yield flush()

    ordered = pieces.select("name", "at", "content").sortWithinPartitions("name", "at")
    return ordered.mapInArrow(run, "name string, written long")


def write_archives(names: DataFrame, members: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Write one archive for every row of ``names`` (name) into ``root``/archives; returns their entries.

    ``members`` holds ``(name, path, entry, length, md5, crc32)``, one row for each archive and entry, and ``files``
    the bytes: ``(path, content)``.  Each archive also gets a manifest with the line ``<md5>  <entry>`` of every
    member in order of the entries' bytes; archives without members have an empty one.  The result
    ``(name, entry, length, crc32)`` includes the manifests.
    """
    spark = members.sparkSession
    line = F.concat("md5", F.lit("  "), "entry", F.lit("\n"))
    named = F.octet_length("entry").cast("long")
    sized = members.withColumns({
        "stored": named + HEADER_BYTES + F.col("length"), "recorded": named + RECORD_BYTES, "lined": F.octet_length(line).cast("long"),
    })
    # The number of a task that holds a range of the ordered entries is their slot: one large archive has many.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sized.repartitionByRange(parts, "name", "entry").withColumn("slot", F.spark_partition_id()).write.parquet(f"{root}/members")
    ends = {"stored_end": "stored", "recorded_end": "recorded", "lined_end": "lined"}
    scan(spark.read.parquet(f"{root}/members"), ["name"], F.col("slot"), "entry", running=ends).write.parquet(f"{root}/placed")
    placed = spark.read.parquet(f"{root}/placed")

    none = F.lit(0).cast("long")
    totals = placed.groupBy("name").agg(F.count("*").alias("entries"), *(F.sum(c).alias(f"all_{c}") for c in ends.values()))
    totals = names.select("name").distinct().join(totals, "name", "left").na.fill(0)
    manifest_head = HEADER_BYTES + len(MANIFEST_NAME)
    directory = F.col("all_stored") + manifest_head + F.col("all_lined")
    known = placed.join(totals, "name").withColumn("line", F.encode(line, "UTF-8"))
    sums = known.groupBy("name").agg(crc32_joined(F.crc32("line"), F.col("all_lined") - F.col("lined_end")).alias("crc32"))
    totals.join(sums, "name", "left").withColumn("crc32", F.coalesce("crc32", none)).write.parquet(f"{root}/manifests")
    manifests = spark.read.parquet(f"{root}/manifests")

    def piece(rows: DataFrame, at: Column, content: Column) -> DataFrame:
        return rows.select("name", at.alias("at"), content.alias("content"))

    begin = F.col("stored_end") - F.col("stored")
    own = F.lit(MANIFEST_NAME)
    small = [
        piece(known, F.col("all_stored") + manifest_head + F.col("lined_end") - F.col("lined"), F.col("line")),
        piece(known, directory + F.col("recorded_end") - F.col("recorded"), _record("entry", "crc32", "length", begin)),
        piece(manifests, F.col("all_stored"), _header(own, "crc32", "all_lined")),
        piece(manifests, directory + F.col("all_recorded"), _record(own, "crc32", "all_lined", "all_stored")),
        piece(
            manifests, directory + F.col("all_recorded") + RECORD_BYTES + len(MANIFEST_NAME),
            _end(F.col("entries") + 1, F.col("all_recorded") + RECORD_BYTES + len(MANIFEST_NAME), directory),
        ),
    ]
    bytes_of = files.select("path", F.coalesce("content", F.lit(b"")).alias("bytes"))
    headed = placed.withColumn("head", _header("entry", "crc32", "length")).select("name", "path", begin.alias("begin"), "head")
    data = piece(headed.join(bytes_of, "path"), F.col("begin"), F.concat("head", "bytes"))
    for i, pieces in enumerate([data, *small]):
        write_at(pieces, f"{root}/archives").write.parquet(f"{root}/written/{i}")
    entries = placed.select("name", "entry", "length", "crc32")
    return entries.union(manifests.select("name", own, "all_lined", "crc32"))


# Ship this module's task-side helpers with the functions themselves, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
