"""The native migration job: per listed file, locate and check its migrated output and give a verdict.

For each non-empty file-list line the first file is the original.  Its content hash keys the validator
report, rule failures, PSNR and SSIM sidecars.  The job writes the sorted result log, the per-file
verdict table and a quarantine of rows without a payload or with a failed output.

Plan shape: the payload table is scanned once into ``(path, length, md5)`` (the digest computed in the
scan); both the original and the output lookups join on ``path``, so the exchange of that projection is
shared.  Report and sidecar lookups are keyed by hash after their own partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from migrascope.operators import fidelity, manifest, rules
from migrascope.plans.files import parsed_lines_sql
from migrascope.plans.validation import latest_reports
from migrascope.sources import load, scratch_dir

MIN_OUTPUT_LENGTH = 200


def first_files(spark: SparkSession, base: str) -> DataFrame:
    """``(line_id, file)``: the first file token of every non-empty line (null without files)."""
    lines = manifest.non_empty_lines(load(spark, base, "input_lists").select("line_id", "line"))
    parsed = manifest.parse(lines, keep=["line_id"])
    return parsed.select("line_id", F.try_element_at("files", F.lit(1)).alias("file"))


def _payloads(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "payloads").select("path", "length", F.md5("content").alias("md5"))


def located(spark: SparkSession, base: str) -> DataFrame:
    """Lines with the original's hash and the output's existence and length."""
    meta = _payloads(spark, base)
    orig = meta.select(F.col("path").alias("file"), F.col("md5").alias("hash"))
    out = meta.select(F.col("path").alias("_out"), F.col("length").alias("output_length"))
    lines = first_files(spark, base)
    j = lines.join(orig, "file", "left").join(out, F.concat(F.col("file"), F.lit(".jp2")) == F.col("_out"), "left")
    return j.select(
        "line_id", "file", "hash", F.col("_out").isNotNull().alias("output_exists"), "output_length",
        F.coalesce(F.col("output_length") > MIN_OUTPUT_LENGTH, F.lit(False)).alias("output_ok"),
    )


def native_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per non-empty file-list line: the original's hash, output checks, validity, rules, PSNR and verdict.

    A pure plan (nothing written): the shared core of :func:`native_migration_qa` and the roll-ups.
    """
    loc = located(spark, base)
    latest = latest_reports(spark, base).select("hash", "report_id", "xml")
    checked = rules.failures(latest)
    reps = checked.select(
        "hash", (F.lower(F.col("valid_text")) == "true").alias("_valid"), F.col("failures").alias("_failures")
    )
    sidecars = load(spark, base, "sidecars").select("sidecar_id", "hash", "name", "text")
    psnr = fidelity.first_per_hash(fidelity.psnr_values(sidecars), "psnr")
    ssim = fidelity.first_per_hash(fidelity.ssim_values(sidecars), "ssim")
    j = loc.join(reps, "hash", "left").join(psnr, "hash", "left").join(ssim, "hash", "left")
    checked_row = F.col("hash").isNotNull() & F.col("output_ok")
    valid = F.when(checked_row, F.col("_valid"))
    failures = F.when(checked_row, F.col("_failures")).cast("int")
    psnr_v = F.when(checked_row, F.col("psnr"))
    ssim_ok = F.when(F.coalesce("has_ssim", F.lit(False)), fidelity.above(F.col("ssim"), fidelity.SSIM_LIMIT)).otherwise(F.lit(True))
    verdict = checked_row & F.coalesce(valid, F.lit(False)) & F.coalesce(failures == 0, F.lit(False)) & fidelity.above(psnr_v, fidelity.PSNR_LIMIT) & ssim_ok
    return j.select(
        "line_id", "file", "hash", "output_ok", valid.alias("valid"), failures.alias("rule_failures"),
        psnr_v.alias("psnr"), F.coalesce(verdict, F.lit(False)).alias("verdict"),
        "output_exists", "output_length",
    )


def native_migration_qa(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Verdict of every listed file; writes the result log, verdict table and quarantine."""
    result = native_verdicts(spark, base)
    target = out_dir or scratch_dir(spark, "native_migration_qa")
    result.write.mode("overwrite").parquet(f"{target}/verdicts")
    stored = spark.read.parquet(f"{target}/verdicts")
    stored.where(F.col("hash").isNull() | ~F.col("output_ok")).write.mode("overwrite").parquet(f"{target}/quarantine")
    log = result_log(stored)
    log.orderBy("rank").select("log_line").write.mode("overwrite").text(f"{target}/result_log")
    return stored.drop("output_exists", "output_length")


def retry_list(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Contents that no listed path has passed with yet, one path each; also written as a file list for the next run."""
    rows = native_verdicts(spark, base).where(F.col("hash").isNotNull())
    open_ = rows.groupBy("hash").agg(
        F.min("file").alias("path"), F.count("*").alias("lines"), F.bool_or("output_ok").alias("output_ok"),
        F.bool_or("verdict").alias("passed"),
    ).where(~F.col("passed")).drop("passed")
    target = out_dir or scratch_dir(spark, "retry_list")
    open_.write.mode("overwrite").parquet(f"{target}/open")
    stored = spark.read.parquet(f"{target}/open")
    stored.select("path").write.mode("overwrite").text(f"{target}/file_list")
    return stored


def list_qa_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per file list: how many of its lines were checked, found, migrated plausibly and passed.

    Shows which batch of a migration is failing and at which step.  One partial aggregate per list over
    the native job's per-line verdicts; ``pass_rate`` is passed lines over non-empty lines.
    """
    lists = load(spark, base, "input_lists").select("line_id", "list_name")
    v = native_verdicts(spark, base).join(lists, "line_id")
    agg = v.groupBy("list_name").agg(
        F.count("*").alias("lines"),
        F.count("file").alias("with_file"),
        F.count("hash").alias("with_payload"),
        F.count(F.when(F.col("output_exists"), 1)).alias("outputs"),
        F.count(F.when(F.col("output_ok"), 1)).alias("outputs_plausible"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(F.col("rule_failures") == 0, 1)).alias("conforming"),
        F.count(F.when(F.col("verdict"), 1)).alias("passed"),
    )
    return agg.withColumn("pass_rate", F.col("passed") / F.col("lines"))


def result_log(located_rows: DataFrame) -> DataFrame:
    """Result line ``key TAB value`` per processed line and its rank in key order.

    With an output: key ``<file>.jp2, `` and ``SUCCESS:<length > 200>, `` plus ``HASH:<h>,``; without one:
    empty key and ``SUCCESS:false, HASH:<h>`` (or ``SUCCESS:false, `` without a hash).  The rank comes from a
    global range-partitioned sort, not from a single task.
    """
    h = F.coalesce(F.col("hash"), F.lit(""))
    has_hash = h != ""
    exists = F.col("output_exists")
    key = F.when(exists, F.concat(F.col("file"), F.lit(".jp2, "))).otherwise(F.lit(""))
    value = F.when(
        exists,
        F.concat(F.lit("SUCCESS:"), F.when(F.col("output_ok"), "true").otherwise("false"), F.lit(", "),
                 F.when(has_hash, F.concat(F.lit("HASH:"), h, F.lit(","))).otherwise(F.lit(""))),
    ).otherwise(F.when(has_hash, F.concat(F.lit("SUCCESS:false, HASH:"), h)).otherwise(F.lit("SUCCESS:false, ")))
    rows = located_rows.select("line_id", key.alias("_key"), value.alias("_value"))
    ranked = rank_by(rows, ["_key", "_value", "line_id"])
    return ranked.select("line_id", F.concat("_key", F.lit("\t"), "_value").alias("log_line"), "rank")


def rank_by(df: DataFrame, order: list[str]) -> DataFrame:
    """1-based global rank by ``order`` without moving all rows into one task.

    Rows are range partitioned, sorted and written once with their partition and position.  Counts and
    offsets (one small row per partition) come from that written table, so they always fit its rows.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_dir(spark, "rank") + "/sorted"
    # The id holds the partition in its upper bits and the position in the partition in its lower 33 bits.
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id()
    ).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").agg(F.count("*").alias("_cnt")).select(
        "_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off")
    )
    position = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(offsets), "_part").select(*df.columns, (F.col("_off") + position).cast("long").alias("rank"))


def result_log_sorted(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The native job's result log with global ranks; also written as text ordered by key."""
    log = result_log(located(spark, base))
    target = out_dir or scratch_dir(spark, "result_log")
    log.write.mode("overwrite").parquet(f"{target}/ranked")
    stored = spark.read.parquet(f"{target}/ranked")
    stored.orderBy("rank").select("log_line").write.mode("overwrite").text(f"{target}/text")
    return stored


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the jobs
# above return; the test suite compares each job with its statement.

RESULT_LOG_SORTED_SQL = parsed_lines_sql("input_lists", "line_id", "line <> ''") + """,
f as (select line_id, files[1] as file from parsed),
j as (
  select f.line_id, f.file, coalesce(md5(o.content), '') as h, d.path is not null as has_out, d.length as out_len
  from f left join payloads o on o.path = f.file left join payloads d on d.path = f.file || '.jp2'
),
kv as (
  select line_id,
         case when has_out then file || '.jp2, ' else '' end as key,
         case when has_out then 'SUCCESS:' || case when out_len > 200 then 'true' else 'false' end || ', '
                                || case when h <> '' then 'HASH:' || h || ',' else '' end
              when h <> '' then 'SUCCESS:false, HASH:' || h
              else 'SUCCESS:false, ' end as value
  from j
)
select line_id, key || chr(9) || value as log_line, row_number() over (order by key, value, line_id)::bigint as rank
from kv
"""
