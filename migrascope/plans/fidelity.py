"""Jobs over sidecar measurements and pixel grids, and the per-hash migration verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from migrascope.functions import utc_day
from migrascope.operators import fidelity, rules, status
from migrascope.plans.status import latest_status
from migrascope.plans.validation import latest_reports
from migrascope.sources import load

# Profile the native job checks reports against.
DEFAULT_PROFILE = "archive_master"


def sidecars(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "sidecars").select("sidecar_id", "hash", "name", "text")


def psnr_parse(spark: SparkSession, base: str) -> DataFrame:
    """PSNR of every ``.psnr`` sidecar's first line as a Java double (0.0 when unreadable)."""
    return fidelity.psnr_values(sidecars(spark, base))


def ssim_parse(spark: SparkSession, base: str) -> DataFrame:
    """SSIM of every ``.siftcomp.xml`` sidecar."""
    return fidelity.ssim_values(sidecars(spark, base))


def fidelity_gate(spark: SparkSession, base: str) -> DataFrame:
    """Per hash with a sidecar: first PSNR and SSIM and their strict gates (48 dB, 0.9)."""
    return fidelity.gate(sidecars(spark, base)).drop("has_psnr", "has_ssim")


def psnr_pairs(spark: SparkSession, base: str) -> DataFrame:
    """PSNR between original and derived pixel grids of every hash that has both."""
    return fidelity.raster_psnr(load(spark, base, "rasters"))


def migration_verdict(spark: SparkSession, base: str, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """Native-job verdict per reported hash: validity, profile, SSIM and PSNR (optional checks pass)."""
    latest = rules.with_xml_state(latest_reports(spark, base).select("hash", "report_id", "xml")).cache()
    valid = rules.valid_flag(latest).select(
        "hash", "report_id", F.coalesce("valid", F.lit(False)).alias("valid")
    )
    entries = rules.profile_entries(load(spark, base, "profiles").where(F.col("name") == profile).select("profile_id", "xml"))
    conform = rules.profile_mismatches(rules.report_settings(latest), entries).select(
        "report_id", "conforms"
    )
    gate = fidelity.gate(sidecars(spark, base))
    out = valid.join(conform, "report_id", "left").join(gate, "hash", "left")
    profile_ok = F.coalesce("conforms", F.lit(False))
    ssim_ok = F.when(F.coalesce("has_ssim", F.lit(False)), F.col("ssim_ok")).otherwise(F.lit(True))
    psnr_ok = F.when(F.coalesce("has_psnr", F.lit(False)), F.col("psnr_ok")).otherwise(F.lit(True))
    return out.select(
        "hash", "valid", profile_ok.alias("profile_ok"), ssim_ok.alias("ssim_ok"), psnr_ok.alias("psnr_ok"),
        (F.col("valid") & profile_ok & ssim_ok & psnr_ok).alias("verdict"),
    )


def migration_report(spark: SparkSession, base: str) -> DataFrame:
    """Report document per status queue: output validity, profile match, SSIM match and every stage's success.

    A check without a report or sidecar is left out, so every false verdict has its reason in the document.
    """
    queues = load(spark, base, "status_messages").select(F.col("queue").alias("hash")).distinct()
    checks = migration_verdict(spark, base).select("hash", "valid", "profile_ok")
    ssim = fidelity.gate(sidecars(spark, base)).where("has_ssim").select("hash", "ssim_ok")
    jobs = status.job_elements(latest_status(spark, base)).withColumnRenamed("queue", "hash")
    rows = queues.join(checks, "hash", "left").join(ssim, "hash", "left").join(jobs, "hash", "left")
    elements = {"jpylyzerSaysOutputValid": "valid", "outputMatchesInputProfile": "profile_ok", "ssimImageMatches": "ssim_ok"}
    parts = [F.concat(F.lit(f"<{tag}>"), F.col(c).cast("string"), F.lit(f"</{tag}>")) for tag, c in elements.items()]
    document = F.concat_ws("", F.lit("<migrationReport>"), *parts, "jobs", F.lit("</migrationReport>"))
    passed = [F.coalesce(c, F.lit(True)) for c in (*elements.values(), "jobs_ok")]
    verdict = passed[0] & passed[1] & passed[2] & passed[3]
    return rows.select("hash", "valid", "profile_ok", "ssim_ok", document.alias("document"), verdict.alias("verdict"))


def migration_verdict_strict(spark: SparkSession, base: str, psnr_limit: float = fidelity.STRICT_PSNR_LIMIT) -> DataFrame:
    """Workflow-form verdict per reported hash: valid, no rule failures and PSNR above the limit."""
    latest = latest_reports(spark, base).select("hash", "report_id", "xml")
    checked = rules.failures(latest).withColumn(
        "valid", F.when(F.col("xml_ok"), F.lower(F.col("valid_text")) == "true")
    )
    psnr = fidelity.first_per_hash(fidelity.psnr_values(sidecars(spark, base)), "psnr")
    out = checked.join(psnr, "hash", "left")
    valid = F.coalesce("valid", F.lit(False))
    value = F.coalesce("psnr", F.lit(0.0))
    ok = valid & (F.col("failures") == 0) & fidelity.above(value, psnr_limit)
    return out.select(
        "hash", valid.alias("valid"), "failures", value.alias("psnr"),
        F.when(ok, "SUCCESS").otherwise("FAILURE").alias("status"),
    )


def psnr_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of first validation: count and approximate 5th, 50th, 95th PSNR percentiles."""
    values = fidelity.psnr_values(sidecars(spark, base)).where(
        F.col("psnr").isNotNull() & ~F.isnan("psnr") & (F.abs("psnr") != float("inf"))
    ).select("hash", "psnr")
    first = load(spark, base, "validator_reports").groupBy("hash").agg(utc_day(F.min("created_at")).alias("day"))
    joined = values.join(first, "hash")
    q = F.percentile_approx("psnr", [0.05, 0.5, 0.95], accuracy)
    return joined.groupBy("day").agg(F.count("*").alias("n"), q.alias("q")).select(
        "day", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the jobs
# above return; the test suite compares each job with its statement.

# A decimal Java double literal with characters <= U+0020 around it (the same form as JAVA_DOUBLE_PATTERN).
_JAVA_DOUBLE_RE = r"[\x00-\x20]*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)[\x00-\x20]*"

PSNR_PARSE_SQL = r"""
with s as (
  select sidecar_id, hash, text, string_split(text, chr(10))[1] as first from sidecars where ends_with(name, '.psnr')
),
m as (select *, coalesce(regexp_full_match(first, '""" + _JAVA_DOUBLE_RE + r"""'), false) as parsed from s)
select sidecar_id, hash,
       case when text is null then null
            when parsed then cast(regexp_replace(regexp_replace(first, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                                 '[fFdD]$', '') as double)
            else 0.0 end as psnr,
       parsed
from m
"""

PSNR_PAIRS_SQL = """
with r as (
  select *, row_number() over (partition by hash, role order by raster_id) as rn from rasters
  where role in ('original', 'derived')
),
j as (
  select o.hash, o.pixels as a, d.pixels as b, o.max_value as peak
  from r o join r d on d.hash = o.hash and d.role = 'derived' and d.rn = 1
  where o.role = 'original' and o.rn = 1
),
c as (select *, a is not null and b is not null and len(a) = len(b) and len(a) > 0 as comparable from j),
e as (
  select hash, peak, comparable, len(a) as n,
         case when comparable then list_avg(list_transform(list_zip(a, b),
                                            lambda p: ((p[1] - p[2])::double) * ((p[1] - p[2])::double))) end as mse
  from c
)
select hash, case when comparable then n end::int as n, mse,
       case when not comparable then null
            when mse = 0 then 'Infinity'::double
            else 10 * log10((peak::double * peak) / mse) end as psnr,
       comparable
from e
"""
