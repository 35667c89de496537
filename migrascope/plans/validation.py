"""Jobs over validator reports and technical profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from migrascope.operators import rule_tables, rules
from migrascope.sources import load, scratch_dir


def reports(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "validator_reports")


def latest_reports(spark: SparkSession, base: str) -> DataFrame:
    """The latest report per hash (created_at, then report_id) with its XML."""
    r = reports(spark, base).select("hash", "report_id", "created_at", "xml")
    w = r.groupBy("hash").agg(F.max(F.struct("created_at", "report_id")).alias("_w")).select(
        "hash", F.col("_w.report_id").alias("report_id")
    )
    return r.join(w, ["hash", "report_id"], "left_semi")


def xml_extract(spark: SparkSession, base: str) -> DataFrame:
    """Encode settings and file facts of every report by fixed paths."""
    return rules.extract(reports(spark, base).select("report_id", "xml"))


def xml_valid_flag(spark: SparkSession, base: str) -> DataFrame:
    """Validity flag of every report (null when the XML is unreadable)."""
    return rules.valid_flag(reports(spark, base).select("report_id", "xml")).select("report_id", "valid")


def rule_failures(spark: SparkSession, base: str) -> DataFrame:
    """Failed encode-rule assertions per report (-1 when unreadable) and conformance."""
    return rules.failures(reports(spark, base).select("report_id", "xml")).select("report_id", "failures", "conforms")


def encode_settings_line(spark: SparkSession, base: str) -> DataFrame:
    """Log line per report: whether the migrated output matched the encode settings (unreadable: false)."""
    checked = rules.failures(reports(spark, base).select("report_id", "xml"))
    matched = F.when(F.col("conforms"), "true").otherwise("false")
    return checked.select("report_id", F.concat(F.lit("Output JP2 matched encode settings: "), matched).alias("line"))


def rule_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per readable report and rule: nodes fired, nodes failed and the rule's message."""
    return rules.rule_rows(reports(spark, base).select("report_id", "xml"))


def rule_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per rule: reports fired, nodes failed, reports failing; plus the count of unreadable reports."""
    return rules.rule_summary(reports(spark, base).select("report_id", "xml"))


def profile_map(spark: SparkSession, base: str) -> DataFrame:
    """Every technical profile as ``(profile_id, key, value)`` entries."""
    return rules.profile_entries(load(spark, base, "profiles"))


def profile_conform(spark: SparkSession, base: str) -> DataFrame:
    """Mismatching profile keys of every readable report against every profile."""
    settings = rules.report_settings(reports(spark, base).select("report_id", "xml"))
    entries = rules.profile_entries(load(spark, base, "profiles"))
    return rules.profile_mismatches(settings, entries)


def malformed_report_quarantine(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Reports whose XML is null, empty or malformed, with the reason.

    The reports are checked once and written in one pass into two separate tables, the folders
    ``reports/state=quarantine`` and ``reports/state=readable``; the readable table is what later rule
    checks read.
    """
    r = rules.with_xml_state(reports(spark, base).withColumn("_text", F.col("xml")), "_text").drop("_text")
    target = out_dir or scratch_dir(spark, "report_quarantine")
    state = F.when(F.col("xml_reason").isNotNull(), "quarantine").otherwise("readable")
    checked = r.drop("xml_ok").withColumn("state", state)
    checked.write.mode("overwrite").partitionBy("state").parquet(f"{target}/reports")
    # Read back with the known schema, so a state without rows (no folder) reads as empty.
    quarantined = spark.read.schema(checked.schema).parquet(f"{target}/reports").where(F.col("state") == "quarantine")
    return quarantined.select("report_id", "hash", F.col("xml_reason").alias("reason"))


def rule_check_custom(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Apply the table ``encode_rules`` to every well-formed report: nodes fired and failed per report and rule.

    Below ``out_dir`` (by default a new folder under the shared checkpoint folder) it writes the ``results`` and
    the ``rejected`` rules with the reason.
    """
    target = out_dir or scratch_dir(spark, "rule_check")
    rule_tables.write_rule_results(reports(spark, base).select("report_id", "xml"), load(spark, base, "encode_rules"), target)
    return spark.read.parquet(f"{target}/results")
