"""The tracker catalogue as a table of which every version can be read.

The table is a folder:

* ``changes/<run>``: what each version changed, as whole catalogue rows;
* ``state/<run>/hash_prefix=<p>``: the newest rows of the hash prefixes that a run touched; others stay where they are;
* ``heads``: one small file per run, written last.  It names the folders that belong to the table, so a run's
  versions appear all at once, and what a broken-off run left is never read.

One run publishes at a time; any number may read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from migrascope.functions import utc_day
from migrascope.operators.catalog import REPORT_SUFFIX

_FILE = "struct<stored_at: timestamp, artifact_id: long, key_file: string, path: string, length: long, md5: string>"
_HEAD = "number int, version date, changes array<string>, state map<string, string>"
_CHANGES = f"hash string, name string, version date, old {_FILE}, new {_FILE}"
_STATE = f"hash string, name string, file {_FILE}"


def _head(spark: SparkSession, table: str):
    """The newest head; number 0 for a new table."""
    first = spark.createDataFrame([(0, None, [], {})], _HEAD)
    first.coalesce(1).write.mode("ignore").parquet(f"{table}/heads/first")
    heads = spark.read.schema(_HEAD).option("recursiveFileLookup", "true").parquet(f"{table}/heads")
    return heads.union(first).orderBy(F.desc("number")).first()


def _events(stored: DataFrame) -> DataFrame:
    """``(hash, name, version, file)`` for every day on which a file is stored or retired; ``file`` is then null.

    ``stored`` holds one row per file and day; rows of the state before have no ``version``.  A file goes with the
    first report stored on its day or later, unless it is stored again before.
    """
    reports = stored.where(F.col("version").isNotNull() & F.endswith("name", F.lit(REPORT_SUFFIX)))
    days = reports.groupBy("hash").agg(F.array_sort(F.collect_set("version")).alias("reported"))
    known = stored.join(days, "hash", "left").withColumn("again", F.lead("version").over(_by_version()))

    def next_report(day: Column) -> Column:
        return (day >= F.coalesce("version", F.lit("0001-01-01").cast("date"))) & (F.col("again").isNull() | (day < F.col("again")))

    known = known.withColumn("gone", F.get(F.filter("reported", next_report), F.lit(0)))
    at_once = F.coalesce(F.col("gone") == F.col("version"), F.lit(False))
    kept = F.struct("version", F.when(~at_once, F.col("file")).alias("file"))
    retired = F.struct(F.col("gone").alias("version"), F.lit(None).cast(_FILE).alias("file"))
    later = F.col("gone").isNotNull() & ~at_once
    return known.select("hash", "name", F.inline(F.when(later, F.array(kept, retired)).otherwise(F.array(kept))))


def _by_version():
    return Window.partitionBy("hash", "name").orderBy(F.asc_nulls_first("version"))


def publish_versions(artifacts: DataFrame, table: str) -> int:
    """Publish one version for each UTC day of ``artifacts`` after the table's newest; returns how many.

    Of the rows of one hash and name the one stored last counts.  Hashes for which a report is stored lose all
    files that day.  Only rows with the prefixes of the new rows are read and written again.
    """
    spark = artifacts.sparkSession
    head = _head(spark, table)
    new = artifacts.withColumn("version", utc_day("stored_at"))
    if head.version:
        new = new.where(F.col("version") > F.lit(head.version))
    prefix = F.substring("hash", 1, 2)
    days = new.select("version").distinct().orderBy("version").collect()
    if not days:
        return 0
    touched = sorted(r.p for r in new.select(prefix.alias("p")).distinct().collect())

    file = F.struct("stored_at", "artifact_id", "key_file", "path", "length", "md5")
    stored = new.groupBy("hash", "name", "version").agg(F.max(file).cast(_FILE).alias("file"))
    before = spark.createDataFrame([], _STATE)
    if kept := [f"{head.state[p]}/hash_prefix={_folder(p)}" for p in touched if p in head.state]:
        before = spark.read.schema(_STATE).parquet(*(f"{table}/{folder}" for folder in kept))
    rows = before.withColumn("version", F.lit(None).cast("date")).unionByName(stored)

    run = uuid.uuid4().hex
    changed = _events(rows).withColumn("old", F.lag("file").over(_by_version())).where("version is not null and (old is not null or file is not null)")
    changed.select("hash", "name", "version", "old", F.col("file").alias("new")).write.parquet(f"{table}/changes/{run}")
    last = spark.read.schema(_CHANGES).parquet(f"{table}/changes/{run}").groupBy("hash", "name").agg(F.max_by(F.struct("new"), "version").alias("last"))
    state = before.join(last, ["hash", "name"], "full").select("hash", "name", F.when(F.col("last").isNull(), F.col("file")).otherwise(F.col("last.new")).alias("file"))
    state = state.where("file is not null").withColumn("p", prefix).withColumn("hash_prefix", F.hex("p"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    state.drop("p").repartitionByRange(parts, "hash_prefix", "hash", "name").write.partitionBy("hash_prefix").parquet(f"{table}/state/{run}")
    left = {r.p for r in state.select("p").distinct().collect()}

    folders = {p: folder for p, folder in head.state.items() if p not in touched} | {p: f"state/{run}" for p in left}
    done = (head.number + 1, days[-1].version, [*head.changes, f"changes/{run}"], folders)
    spark.createDataFrame([done], _HEAD).coalesce(1).write.parquet(f"{table}/heads/{run}")
    return len(days)


def _folder(prefix: str) -> str:
    """Folder name of a hash prefix: the digits of its bytes, so that any character may occur in it."""
    return prefix.encode().hex().upper()


def read_changes(spark: SparkSession, table: str) -> DataFrame:
    """``(hash, name, version, old, new)`` of every published version."""
    folders = _head(spark, table).changes
    return spark.read.schema(_CHANGES).parquet(*(f"{table}/{f}" for f in folders)) if folders else spark.createDataFrame([], _CHANGES)


def read_version(spark: SparkSession, table: str, version=None) -> DataFrame:
    """The catalogue as it was after the day ``version``; by default the newest."""
    if version is None:
        state = _head(spark, table).state
        folders = [f"{table}/{folder}/hash_prefix={_folder(p)}" for p, folder in state.items()]
        found = spark.read.schema(_STATE).parquet(*folders) if folders else spark.createDataFrame([], _STATE)
        return found.select("hash", "name", "file.*")
    known = read_changes(spark, table).where(F.col("version") <= F.lit(version))
    last = known.groupBy("hash", "name").agg(F.max_by(F.struct("new"), "version").alias("last"))
    return last.where("last.new is not null").select("hash", "name", "last.new.*")
