"""Jobs that pack whole file lists for delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from migrascope.operators import archive, manifest
from migrascope.sources import load, scratch_dir


def list_archive(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One delivery archive for every file list, with all its originals, their migrated outputs and a manifest.

    The zips are written to ``archives`` below ``out_dir``, which all executors must mount.  Each file is packed once,
    however often it is listed; listed files that are not in storage are left out, and lines without a list name
    belong to no archive.  Returns length and CRC32 of every entry.
    """
    lines = load(spark, base, "input_lists").where("list_name is not null")
    listed = manifest.parse(manifest.non_empty_lines(lines), keep=["list_name"])
    files = listed.select("list_name", F.explode("files").alias("file")).where("file <> ''")
    paths = files.select(F.col("list_name").alias("name"), F.explode(F.array("file", F.concat("file", F.lit(".jp2")))).alias("path"))
    payloads = load(spark, base, "payloads")
    content = F.coalesce("content", F.lit(b""))
    # Checksums are taken in the scan, so the bytes themselves move once, when they are packed.
    stored = payloads.select(
        "path", F.octet_length(content).cast("long").alias("length"), F.md5(content).alias("md5"), F.crc32(content).alias("crc32")
    )
    members = paths.distinct().join(stored, "path").withColumn("entry", F.concat(F.lit("data"), "path"))
    target = out_dir or scratch_dir(spark, "list_archive")
    names = lines.select(F.col("list_name").alias("name"))
    return archive.write_archives(names, members, payloads, target).withColumnRenamed("name", "list_name")
