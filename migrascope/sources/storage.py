"""Pluggable storage backends: files written and read inside Spark tasks.

A backend keeps each file under a location of its own that follows from the file's path alone.  Writing a file
again, after a failed task or a broken-off run too, therefore replaces it.
"""

from __future__ import annotations

import hashlib
import re
import sys
import uuid
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

#: Bytes of file contents that a task hands on at once.
BATCH_BYTES = 16 << 20


class StorageBackend(Protocol):
    """Where files are kept.  Objects are sent to the tasks, so they hold settings, not open connections."""

    def locate(self, path: str) -> str:
        """Location of the file called ``path``; different paths have different locations."""

    def put(self, location: str, content: bytes) -> None:
        """Store a file whole: readers see the old file or the new one, never a part."""

    def get(self, location: str) -> bytes | None:
        """The file's bytes, or null if there is none."""


class FolderBackend:
    """Files in a folder that all executors reach: a local or mounted path, or a URI that Arrow can open.

    Names are digests of the paths, spread over 256 subfolders, so any path can be kept: long ones, and such that
    differ only in case or Unicode form.
    """

    def __init__(self, root: str) -> None:
        self.root = re.sub("^file:/+", "/", root).rstrip("/")

    def _open(self, location: str) -> tuple[fs.FileSystem, str]:
        where = f"{self.root}/{location}"
        return fs.FileSystem.from_uri(where) if "://" in self.root else (fs.LocalFileSystem(), where)

    def locate(self, path: str) -> str:
        digest = hashlib.sha256(path.encode()).hexdigest()
        return f"{digest[:2]}/{digest[2:]}"

    def put(self, location: str, content: bytes) -> None:
        files, where = self._open(location)
        files.create_dir(where.rpartition("/")[0], recursive=True)
        part = f"{where}.{uuid.uuid4().hex}.part"
        with files.open_output_stream(part) as out:
            out.write(content)
        files.move(part, where)

    def get(self, location: str) -> bytes | None:
        files, where = self._open(location)
        if files.get_file_info(where).type != fs.FileType.File:
            return None
        with files.open_input_stream(where) as file:
            return file.read()


def write_files(files: DataFrame, backend: StorageBackend) -> DataFrame:
    """Store every row of ``files`` (path, content); returns ``(path, location)``.  Null contents are empty files.

    Nothing is stored before the result is read or written.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = [backend.locate(path) for path in batch.column(0).to_pylist()]
            for location, content in zip(locations, batch.column(1)):
                backend.put(location, content.as_py() or b"")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(locations, pa.string())], ["path", "location"])

    return files.select("path", "content").mapInArrow(run, "path string, location string")


def read_files(paths: DataFrame, backend: StorageBackend) -> DataFrame:
    """``(path, location, content)`` of every row of ``paths`` (path); the content is null for absent files."""
    schema = pa.schema([("path", pa.string()), ("location", pa.string()), ("content", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                location = backend.locate(path)
                content = backend.get(location)
                held.append({"path": path, "location": location, "content": content})
                size += len(content or b"")
                if size > BATCH_BYTES or len(held) >= 1000:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    return paths.select("path").mapInArrow(run, "path string, location string, content binary")


# Ship this module's task-side helpers with the functions themselves, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
