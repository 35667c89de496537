"""Feature XML of the image feature extractor: make the image reference relative.

The extractor writes gzipped XML with one ``<filename>`` line naming the absolute path of the image it
read.  Kept in a tracker store next to the image, the file should carry only the image's base name so
the store can be moved or bundled.  The rewrite is line based: a line whose trimmed text starts with
``<filename>`` becomes ``<filename>NAME</filename>``, where NAME is the base name of the text between the
first ``<filename>`` and the last ``</filename>``; every other line passes through unchanged.

Gzip is not splittable, so each file is read by one task, line by line in file order; nothing is shuffled
on the way from the read to the written files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from migrascope.functions import java_trim

OPEN_TAG = "<filename>"
CLOSE_TAG = "</filename>"


def relativize_line(line: Column) -> Column:
    """The rewritten line.

    The base name is taken as a file-system path gives it: trailing ``/`` are dropped first, so ``/a/b/``
    names ``b``.  A ``<filename>`` line without a closing tag is trimmed and kept as it is.
    """
    t = java_trim(line)
    opens = t.startswith(OPEN_TAG)
    path = F.regexp_extract(t, f"^{OPEN_TAG}(.*){CLOSE_TAG}", 1)
    name = F.substring_index(F.regexp_replace(path, r"/+\z", ""), "/", -1)
    return (
        F.when(opens & t.rlike(f"^{OPEN_TAG}.*{CLOSE_TAG}"), F.concat(F.lit(OPEN_TAG), name, F.lit(CLOSE_TAG)))
        .when(opens, t)
        .otherwise(line)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(source, pos, line)`` of every line of the (gzipped) text files at ``path``.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``.  ``pos`` increases with the line's place in its file; it is
    an ordering key, not a dense line number.
    """
    return spark.read.text(path).select(
        F.input_file_name().alias("source"), F.monotonically_increasing_id().alias("pos"), F.col("value").alias("line")
    )


def relativize(lines: DataFrame) -> DataFrame:
    """Rewrite the ``line`` column and flag the rows that changed in ``rewritten``."""
    new = relativize_line(F.col("line"))
    return lines.withColumn("rewritten", new != F.col("line")).withColumn("line", new)


def output_key(source: Column) -> Column:
    """Folder key of a source file's output: the MD5 of its path, short and safe for any file name."""
    return F.md5(F.encode(source, "UTF-8"))


def write_gzip_files(lines: DataFrame, out_dir: str) -> None:
    """Write one gzipped text file per source, in line order, below ``out_dir/file=<output_key>``.

    Every source's lines sit in one task already, so a local sort on (source, pos) is all the writer needs.
    """
    (
        lines.select(output_key(F.col("source")).alias("file"), "pos", F.col("line").alias("value"))
        .sortWithinPartitions("file", "pos")
        .drop("pos")
        .write.mode("overwrite")
        .option("compression", "gzip")
        .partitionBy("file")
        .text(out_dir)
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """``(source, file, lines, rewritten)`` per source file, from partial counts per task."""
    return lines.groupBy("source").agg(
        F.count("*").alias("lines"), F.count_if("rewritten").alias("rewritten")
    ).withColumn("file", output_key(F.col("source")))
