"""Validator XML: fixed-path extraction, encode-rule conformance and technical profiles.

Rules are data: each has a context (an XPath match pattern, so it fires at any depth) and a test.  A
failing node is a context node for which the test is false; a context that matches nothing does not fail.
Each rule compiles to literal ``xpath_int`` counts evaluated only on well-formed documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from migrascope.functions import guarded_xpath, strip_doctype, without_external_dtd, xml_well_formed
from migrascope.functions.xml import with_xpath_fields


@dataclass(frozen=True)
class Rule:
    """One assertion: ``test`` must hold on every node matched by ``context``."""

    rule: str
    context: str
    test: str
    message: str

    @property
    def fired_path(self) -> str:
        return f"count(//{self.context})"

    @property
    def failed_nodes(self) -> str:
        return f"//{self.context}[not({self.test})]"

    @property
    def failed_path(self) -> str:
        return f"count({self.failed_nodes})"


# The encode rules of the archival JPEG 2000 profile: context, required value, message.
ENCODE_RULES = [
    Rule("R1", "jpylyzer/isValidJP2", "text()='True'", "expected True"),
    Rule("R2", "cod/order", "text()='RPCL'", "expected RPCL"),
    Rule("R3", "cod/transformation", "text()='9-7 irreversible'", "expected 9-7 irreversible"),
    Rule("R4", "cod/precincts", "text()='yes'", "expected yes"),
    Rule("R5", "cod", "count(precinctSizeX)=7", "expected 7 precincts"),
    Rule("R6", "siz/numberOfTiles", "text()='1'", "expected 1"),
    Rule("R7", "cod/levels", "text()='6'", "expected 6"),
    Rule("R8", "cod/layers", "text()='12'", "expected 12"),
    Rule("R9", "cod/codingBypass", "text()='no'", "expected no"),
    Rule("R10", "cod/codeBlockWidth", "text()='64'", "expected 64"),
    Rule("R11", "cod/codeBlockHeight", "text()='64'", "expected 64"),
]


def with_xml_state(reports: DataFrame, xml: str = "xml") -> DataFrame:
    """Add ``xml_ok`` (well-formed) and ``xml_reason`` (``null``/``empty``/``malformed``, null when readable).

    A frame that already carries ``xml_ok`` is returned as it is, so one check serves several operators.
    """
    if "xml_ok" in reports.columns:
        return reports
    ok = xml_well_formed(F.col(xml))
    df = reports.withColumn(xml, without_external_dtd(F.col(xml))).withColumn("xml_ok", F.coalesce(ok, F.lit(False)))
    reason = (
        F.when(F.col(xml).isNull(), F.lit("null"))
        .when(F.col(xml) == "", F.lit("empty"))
        .when(~F.col("xml_ok"), F.lit("malformed"))
    )
    return df.withColumn("xml_reason", reason)


def failures(reports: DataFrame, rules: list[Rule] = ENCODE_RULES, xml: str = "xml") -> DataFrame:
    """Add ``failures`` (failing nodes over all rules, -1 when unreadable), ``conforms`` and ``valid_text``.

    The union of all failing node sets is counted, and the validity text read, in one XPath evaluation
    per document.
    """
    union = " | ".join(r.failed_nodes for r in rules)
    df = with_xml_state(reports, xml)
    df = with_xpath_fields(df, F.col("xml_ok"), xml, [f"count({union})", "/jpylyzer/isValidJP2"], "_v")
    df = df.withColumn(
        "failures", F.when(F.col("xml_ok"), F.col("_v")[0].cast("double").cast("int")).otherwise(F.lit(-1))
    ).withColumn("valid_text", F.col("_v")[1]).drop("_v")
    return df.withColumn("conforms", F.col("failures") == 0)


def rule_rows(reports: DataFrame, rules: list[Rule] = ENCODE_RULES, xml: str = "xml") -> DataFrame:
    """Per readable report and rule: nodes fired, nodes failed, message (every rule, even unfired).

    All counts of all rules come from one XPath evaluation (one parse) per document.  Unreadable reports have no
    array to unpack; a filter instead would check every document a second time, in a second worker.
    """
    df = with_xml_state(reports, xml)
    exprs = [e for r in rules for e in (r.fired_path, r.failed_path)]
    df = with_xpath_fields(df, F.col("xml_ok"), xml, exprs, "_counts")
    counts = F.col("_counts")
    per_rule = F.array(*[
        F.struct(
            F.lit(r.rule).alias("rule"),
            counts[2 * i].cast("double").cast("int").alias("fired"),
            counts[2 * i + 1].cast("double").cast("int").alias("failed"),
            F.lit(r.message).alias("message"),
        )
        for i, r in enumerate(rules)
    ])
    return df.select("report_id", F.inline(F.when(F.col("xml_ok"), per_rule))).select("report_id", "rule", "fired", "failed", "message")


def rule_summary(reports: DataFrame, rules: list[Rule] = ENCODE_RULES, xml: str = "xml") -> DataFrame:
    """Corpus roll-up: reports fired, nodes failed, reports failing per rule, plus ``unreadable``.

    One pass: readable documents contribute one row per rule, unreadable ones a single ``unreadable``
    row; a single partial aggregate then reduces them.
    """
    spark = reports.sparkSession
    df = with_xml_state(reports, xml)
    exprs = [e for r in rules for e in (r.fired_path, r.failed_path)]
    df = with_xpath_fields(df, F.col("xml_ok"), xml, exprs, "_counts")
    counts = F.col("_counts")
    per_rule = F.array(*[
        F.struct(F.lit(r.rule).alias("rule"), counts[2 * i].cast("double").cast("int").alias("fired"),
                 counts[2 * i + 1].cast("double").cast("int").alias("failed"))
        for i, r in enumerate(rules)
    ])
    bad = F.array(F.struct(F.lit("unreadable").alias("rule"), F.lit(0).alias("fired"), F.lit(-1).alias("failed")))
    rows = df.select(F.inline(F.when(F.col("xml_ok"), per_rule).otherwise(bad)))
    agg = rows.groupBy("rule").agg(
        F.count(F.when(F.col("fired") > 0, 1)).alias("reports_fired"),
        F.sum(F.when(F.col("failed") > 0, F.col("failed")).otherwise(0)).alias("nodes_failed"),
        F.count(F.when(F.col("failed") != 0, 1)).alias("reports_failing"),
    )
    names = [r.rule for r in rules] + ["unreadable"]
    all_rules = spark.createDataFrame([(n,) for n in names], "rule string")
    return F.broadcast(all_rules).join(agg, "rule", "left").select(
        "rule",
        F.coalesce("reports_fired", F.lit(0)).cast("long").alias("reports_fired"),
        F.coalesce("nodes_failed", F.lit(0)).cast("long").alias("nodes_failed"),
        F.coalesce("reports_failing", F.lit(0)).cast("long").alias("reports_failing"),
    )


# Fixed report paths read by the extraction job.
EXTRACT_PATHS = {
    "size": "/jpylyzer/fileInfo/fileSizeInBytes",
    "valid_text": "/jpylyzer/isValidJP2",
    "order": "/jpylyzer/properties/contiguousCodestreamBox/cod/order",
    "levels": "/jpylyzer/properties/contiguousCodestreamBox/cod/levels",
    "layers": "/jpylyzer/properties/contiguousCodestreamBox/cod/layers",
    "transformation": "/jpylyzer/properties/contiguousCodestreamBox/cod/transformation",
    "ratio": "/jpylyzer/properties/compressionRatio",
}


def extract(reports: DataFrame, xml: str = "xml") -> DataFrame:
    """Encode settings and file facts by fixed paths; ``''`` for absent nodes, nulls when unreadable.

    One XPath evaluation per document yields every field.
    """
    df = with_xml_state(reports, xml)
    ok = F.col("xml_ok")
    cod = "(/jpylyzer/properties/contiguousCodestreamBox/cod)[1]"
    names = ["size", "valid_text", "order", "levels", "layers", "transformation", "ratio"]
    exprs = [EXTRACT_PATHS[n] for n in names] + [
        f"boolean({EXTRACT_PATHS['size']})", f"boolean({EXTRACT_PATHS['ratio']})", f"count({cod}/precinctSizeX)",
    ]
    df = with_xpath_fields(df, ok, xml, exprs, "_v")
    return df.select("report_id", ok.alias("parsed"), "_v").select(
        "report_id", "parsed",
        F.when(F.col("_v")[7] == "true", F.col("_v")[0].try_cast("bigint")).alias("size"),
        F.col("_v")[1].alias("valid_text"),
        F.col("_v")[2].alias("order"),
        F.col("_v")[3].alias("levels"),
        F.col("_v")[4].alias("layers"),
        F.col("_v")[5].alias("transformation"),
        F.col("_v")[9].cast("double").cast("int").alias("precincts"),
        F.when(F.col("_v")[8] == "true", F.col("_v")[6].try_cast("double")).alias("ratio"),
    )


def valid_flag(reports: DataFrame, xml: str = "xml") -> DataFrame:
    """``valid``: ``/jpylyzer/isValidJP2`` equals ``true`` in any case; absent false; unreadable null."""
    df = with_xml_state(reports, xml)
    text = guarded_xpath(F.col("xml_ok"), "xpath_string", xml, "/jpylyzer/isValidJP2")
    return df.withColumn("valid", F.when(F.col("xml_ok"), F.lower(text) == "true"))


def profile_entries(profiles: DataFrame) -> DataFrame:
    """``(profile_id, key, value)`` per ``entry`` element; values exactly as written, DTD never fetched."""
    doc = strip_doctype(F.col("xml"))
    parsed = F.from_xml(
        doc,
        "entry array<struct<_key: string, _VALUE: string>>",
        {"rowTag": "properties", "ignoreSurroundingSpaces": "false", "nullValue": "\u0000"},
    )
    return profiles.select("profile_id", F.inline_outer(parsed["entry"])).where(
        F.col("_key").isNotNull()
    ).select("profile_id", F.col("_key").alias("key"), F.coalesce("_VALUE", F.lit("")).alias("value"))


# Report settings compared with a profile, read from the first node below /jpylyzer/properties.
_PROFILE_TEXT_KEYS = ["numberOfTiles", "order", "eph", "sop", "codingBypass", "levels"]


def report_settings(reports: DataFrame, xml: str = "xml") -> DataFrame:
    """Readable reports with the settings a profile is compared against (two parses per document)."""
    df = with_xml_state(reports, xml).where("xml_ok")
    ok = F.col("xml_ok")
    keys = _PROFILE_TEXT_KEYS + ["codeBlockWidth", "codeBlockHeight", "transformation", "layers"]
    df = with_xpath_fields(df, ok, xml, [f"/jpylyzer/properties//{k}" for k in keys], "_v")
    v = F.col("_v")
    precincts = guarded_xpath(ok, "xpath", xml, "(/jpylyzer/properties//cod)[1]/precinctSizeX/text()")
    return df.select(
        "report_id", *[v[i].alias(k) for i, k in enumerate(keys)],
        F.array_join(F.reverse(precincts), ",").alias("precincts"),
    )


def profile_mismatches(settings: DataFrame, entries: DataFrame) -> DataFrame:
    """Per (report, profile): sorted failing profile keys and ``conforms``.

    Each profile's entries are packed into one row and compared with a report's settings inside the row, so
    reports are not shuffled and a profile without comparable keys keeps its row.
    """
    text_keys = _PROFILE_TEXT_KEYS
    profiles = entries.groupBy("profile_id").agg(F.collect_list(F.struct("key", "value")).alias("entries"))

    def fails(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        levels = F.size(F.split(value, ",", -1)) == F.col("layers").try_cast("int")
        ok = (
            F.when(key == "codeBlockSize", (F.col("codeBlockWidth") == value) & (F.col("codeBlockHeight") == value))
            .when(key == "transformation", F.element_at(F.split(F.col("transformation"), " ", -1), -1) == value)
            .when(key == "compressionRates", levels)
            .when(key == "precincts", F.col("precincts") == value)
        )
        for name in text_keys:
            ok = ok.when(key == name, F.col(name) == value)
        known = key.isin(*text_keys, "codeBlockSize", "transformation", "compressionRates", "precincts")
        return known & ~F.coalesce(ok, F.lit(False))

    failing = F.sort_array(F.transform(F.filter("entries", fails), lambda e: e["key"]))
    return settings.crossJoin(profiles).select("report_id", "profile_id", failing.alias("mismatches")).withColumn(
        "conforms", F.size("mismatches") == 0
    )
