"""Table access and shared storage locations.

Tables are Parquet datasets named after their content (``payloads``, ``artifacts`` ...) below one base
folder.  Jobs that write intermediate or final tables put them below the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never in a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below ``base`` (a ``<name>.parquet`` file or folder)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def read_file_list_text(spark: SparkSession, path: str) -> DataFrame:
    """Read file-list text files as records ``(list_name, line)``.

    One record per line; only lines that are exactly empty are skipped, whitespace-only lines stay.
    ``list_name`` is the base name of the file the line came from.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.substring_index(F.input_file_name(), "/", -1).alias("list_name"),
        F.col("value").alias("line"),
    ).where(F.col("line") != "")


def read_payloads(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Files below ``root`` as a payload table ``(path, modification_time, length, content)``.

    Spark's ``binaryFile`` source lists the folder tree on the executors' file system (any Hadoop URI)
    and reads each file whole; ``pattern`` (a glob such as ``*.tif``) narrows the files by name.  Jobs
    select only the columns they need, so listings that never touch ``content`` do not read the bytes.
    Spark's file sources skip zero-length files, so an empty file is absent here: a job that must tell
    an empty output from a missing one needs the storage listing itself.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(root).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a local-mode session
    without either setting gets a fresh temporary folder, which then becomes its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="migrascope-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the checkpoint root for the tables one job run writes."""
    root = checkpoint_root(spark)
    path = f"{root}/migrascope/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def write_by_hash_prefix(df: DataFrame, path: str, mode: str = "overwrite", hash_col: str = "hash") -> None:
    """Write ``df`` partitioned by the first two characters of ``hash_col``.

    Rows are range partitioned on (prefix, hash) first, so each task writes a contiguous run of prefixes
    (few files per prefix) and a hot hash is split across tasks by the range boundaries instead of
    landing in one task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefixed = df.withColumn("hash_prefix", F.substring(hash_col, 1, 2))
    prefixed.repartitionByRange(n, "hash_prefix", hash_col).write.mode(mode).partitionBy("hash_prefix").parquet(path)
