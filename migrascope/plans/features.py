"""Job over feature XML files: rewrite the image reference of every file to its base name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from migrascope.operators import features
from migrascope.sources import scratch_dir


def relativize_feature_xml(spark: SparkSession, src: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the gzipped feature XML files at ``src`` into ``out_dir``; one summary row per file.

    Each source file becomes ``out_dir/file=<md5 of its path>/part-*.txt.gz`` holding its rewritten lines
    in their original order.  The returned table ``(source, file, lines, rewritten)`` says where each
    file went and how many of its lines changed.
    """
    lines = features.relativize(features.read_lines(spark, src))
    target = out_dir or scratch_dir(spark, "feature_xml")
    features.write_gzip_files(lines, target)
    return features.file_summary(lines)
