"""Tracker catalogue of stored artifacts.

A tracker store ``/tracker/<key>-<hash>.dir/`` holds the key file pointer ``keyfile.txt`` and every file
derived from one original.  The catalogue is the table ``(artifact_id, hash, key_file, name, path, length,
md5, stored_at)``; its current view keeps, per ``(hash, name)``, the row stored last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from migrascope.functions import key_name

KEY_FILE_NAME = "keyfile.txt"
REPORT_SUFFIX = ".report.xml"

# Artifact roles by file-name suffix, first match wins (case-sensitive).
ROLE_SUFFIXES = [
    (".jp2.jpylyzer.xml", "derived_validation"),
    (".jpylyzer.xml", "original_validation"),
    (".exiftool.xml", "metadata"),
    (".jp2.SIFTComparison.feat.xml.gz", "derived_features"),
    (".SIFTComparison.feat.xml.gz", "original_features"),
    (".siftcomp.xml", "ssim"),
    (".psnr", "psnr"),
    (".profcomp.xml", "profile"),
    (".profilecomp.xml", "profile"),
    (".report.xml", "report"),
    (".jp2", "derived"),
]

# Roles a store must hold before its report can be written.
EXPECTED_ROLES = [
    "key",
    "derived",
    "original_validation",
    "derived_validation",
    "metadata",
    "original_features",
    "derived_features",
    "ssim",
    "psnr",
]


def role_of(name: Column) -> Column:
    """Role of an artifact from its name: first matching suffix, ``key`` for the key file, else ``other``."""
    expr = F.when(name == KEY_FILE_NAME, F.lit("key"))
    for suffix, role in ROLE_SUFFIXES:
        expr = expr.when(name.endswith(suffix), F.lit(role))
    return expr.otherwise(F.lit("other"))


def store_of(path: Column) -> Column:
    """Store folder of a stored path: everything up to and including ``.dir/``."""
    return F.regexp_extract(path, r"^(.*?\.dir/)", 1)


def encode_store_path(key_file: Column, hash_: Column, name: Column) -> Column:
    """``/tracker/<key>-<hash>.dir/<name>``."""
    return F.concat(F.lit("/tracker/"), key_file, F.lit("-"), hash_, F.lit(".dir/"), name)


def decode_key(path: Column, hash_: Column) -> Column:
    """Key name from a store path ``(.*)/([^/]+)-(<hash>)(\\.dir.*)`` with the hash taken literally.

    The first group is greedy, so key names containing ``-`` decode whole.  Null when it does not match.
    """
    pattern = F.concat(F.lit("^(.*)/([^/]+)-("), F.concat(F.lit(r"\Q"), hash_, F.lit(r"\E")), F.lit(r")(\.dir.*)$"))
    matches = F.call_function("regexp_like", path, pattern)
    return F.when(matches, F.call_function("regexp_extract", path, pattern, F.lit(2)))


def with_key_name(artifacts: DataFrame) -> DataFrame:
    """Add ``key`` (key-file name of ``name``) and ``is_key`` (the artifact is that key file)."""
    key = key_name(F.col("name"))
    return artifacts.withColumn("key", key).withColumn("is_key", F.col("key") == F.col("name"))


def current(artifacts: DataFrame) -> DataFrame:
    """Current catalogue: one row per ``(hash, name)`` taken from the latest store.

    The winner has the latest ``stored_at``, then the highest ``artifact_id``; ``versions`` counts the
    distinct artifact rows of the pair.  Rows are de-duplicated by ``artifact_id`` inside the aggregate
    (``max`` over a struct and a distinct count), so re-applying the same rows, in any order, gives the
    same table.  The aggregate runs partially before its shuffle, so a hot hash stays cheap.
    """
    latest = F.max(F.struct("stored_at", "artifact_id", "key_file", "path", "length", "md5"))
    return (
        artifacts.groupBy("hash", "name")
        .agg(latest.alias("w"), F.count_distinct("artifact_id").alias("versions"))
        .select(
            "hash", "name", "w.key_file", "w.path", "w.length", "w.md5", "w.stored_at",
            "versions", F.col("w.artifact_id").alias("artifact_id"),
        )
    )


def listing(artifacts: DataFrame) -> DataFrame:
    """Distinct ``(hash, key_file, name)`` without the key file, ranked by name in UTF-8 byte order."""
    from pyspark.sql import Window

    names = artifacts.where(F.col("name") != KEY_FILE_NAME).select("hash", "key_file", "name").distinct()
    w = Window.partitionBy("hash", "key_file").orderBy("name")
    return names.withColumn("rank", F.row_number().over(w).cast("int"))


def listing_text(listed: DataFrame) -> DataFrame:
    """One text per store: store folder, key, hash, then the names, one per line."""
    grouped = listed.groupBy("hash", "key_file").agg(
        F.sort_array(F.collect_list(F.struct("rank", "name"))).alias("names")
    )
    return grouped.select(
        "hash",
        "key_file",
        F.concat_ws(
            "\n",
            F.concat(F.lit("/tracker/"), "key_file", F.lit("-"), "hash", F.lit(".dir/")),
            "key_file",
            "hash",
            F.array_join(F.transform("names", lambda s: s["name"]), "\n"),
        ).alias("text"),
    )


def stores_by_hash(artifacts: DataFrame) -> DataFrame:
    """Per hash: first store folder in byte order, its key file, and the number of distinct stores."""
    stores = artifacts.select("hash", "key_file", store_of(F.col("path")).alias("store"))
    return stores.groupBy("hash").agg(
        F.min(F.struct("store", "key_file")).alias("first"),
        F.count_distinct("store").alias("stores"),
    ).select("hash", "first.store", "first.key_file", "stores")


def reported_hashes(artifacts: DataFrame) -> DataFrame:
    """Hashes with a written report (a name ending ``.report.xml``)."""
    return artifacts.where(F.col("name").endswith(REPORT_SUFFIX)).select("hash").distinct()


def retire(artifacts: DataFrame) -> DataFrame:
    """Catalogue rows of hashes whose report is not yet written (reported hashes are retired)."""
    return artifacts.join(reported_hashes(artifacts), "hash", "left_anti")


def drift(artifacts: DataFrame) -> DataFrame:
    """Names stored more than once: versions, distinct md5 values, first/last time, length change.

    The length change compares the latest row (stored_at, then artifact_id) with the earliest.
    """
    order = F.struct("stored_at", "artifact_id", "length")
    agg = artifacts.groupBy("hash", "name").agg(
        F.count("*").alias("versions"),
        F.count_distinct("md5").alias("distinct_md5"),
        F.min("stored_at").alias("first_stored"),
        F.max("stored_at").alias("last_stored"),
        F.max(order).alias("last"),
        F.min(order).alias("first"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "hash", "name", "versions", "distinct_md5", "first_stored", "last_stored",
        (F.col("last.length") - F.col("first.length")).alias("length_change"),
    )


def resolve_requests(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Resolve requested names ``(hash, n)`` to stored paths as the tracker does.

    The key file of the hash resolves to the path of its ``keyfile.txt``; a catalogued name to its path;
    a name starting with ``hdfs`` (any case) to itself; anything else to null.
    """
    keys = catalogue.where(F.col("name") == KEY_FILE_NAME).groupBy("hash").agg(
        F.min(F.struct("key_file", "path")).alias("k")
    ).select("hash", F.col("k.key_file").alias("_key_file"), F.col("k.path").alias("_key_path"))
    known = catalogue.select("hash", F.col("name").alias("n"), F.col("path").alias("_path"))
    joined = requests.join(keys, "hash", "left").join(known, ["hash", "n"], "left")
    resolved = (
        F.when(F.col("n") == F.col("_key_file"), F.col("_key_path"))
        .when(F.col("_path").isNotNull(), F.col("_path"))
        .when(F.lower(F.col("n")).startswith("hdfs"), F.col("n"))
    )
    return joined.select("hash", "n", resolved.alias("resolved"))
