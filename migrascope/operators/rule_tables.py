"""Encode rules given as a table: match pattern, test and message, checked and compiled when the job runs.

A rule fires on every node that its pattern matches, at any depth; it fails on those for which its test, an XPath
1.0 expression evaluated at the node, is false.  Rules that are not valid are set aside with the reason and leave
the others alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, functions as F

from migrascope.functions.xml import with_xpath_fields
from migrascope.operators.rules import with_xml_state

#: Functions, node tests and operators that may stand before a parenthesis in XPath 1.0.
XPATH_NAMES = set(
    "last position count id local-name namespace-uri name string concat starts-with contains substring-before "
    "substring-after substring string-length normalize-space translate boolean not true false lang number sum floor "
    "ceiling round text comment node processing-instruction and or div mod".split()
)
_LITERAL = re.compile(r"'[^']*'|\"[^\"]*\"")
_NAME = r"[^\W\d][\w.\-]*"
# One step of a match pattern without its predicates.
_STEP = re.compile(
    rf"\s*(@|(child|attribute)\s*::)?\s*(\*|{_NAME}(:({_NAME}|\*))?|(text|comment|node)\s*\(\s*\)|processing-instruction\s*\(\s*(L\s*)?\))\s*"
)


def _without_literals(expression: str) -> str:
    """The expression with every string literal replaced by ``L`` and blanks, so that places stay the same."""
    return _LITERAL.sub(lambda m: "L" + " " * (len(m[0]) - 1), expression)


def _split(pattern: str, separator: str) -> list[str]:
    """Parts between separators that stand outside of literals, brackets and parentheses."""
    parts, start, depth = [], 0, 0
    for at, char in enumerate(_without_literals(pattern)):
        depth += (char in "[(") - (char in "])")
        if char == separator and depth == 0:
            parts.append(pattern[start:at])
            start = at + 1
    return [*parts, pattern[start:]]


def _fault(expression: str) -> str | None:
    """Why an expression can't be used, as far as its text tells."""
    plain = _without_literals(expression)
    if not plain.strip():
        return "empty expression"
    if "$" in plain:
        return "variables have no value here"
    unknown = [n for n in re.findall(r"([\w.:\-]+)\s*\(", plain) if n.rpartition("::")[2] not in XPATH_NAMES]
    return f"unknown function {unknown[0]}" if unknown else None


def match_paths(pattern: str) -> list[str]:
    """Location paths of the nodes that a match pattern's alternatives match; ``ValueError`` if it is no pattern."""
    paths = []
    for alternative in _split(pattern, "|"):
        path = alternative.strip()
        steps = _split(path.removeprefix("//") if path.startswith("//") else path.removeprefix("/"), "/")
        for i, step in enumerate(steps):
            names = _without_literals(step).partition("[")[0]
            between = i > 0 and step == "" and i < len(steps) - 1 and steps[i + 1] != ""  # the empty step of "//"
            if path != "/" and not between and not _STEP.fullmatch(names):
                raise ValueError(f"no match pattern: {alternative!r}")
        paths.append(path if path.startswith("/") else f"//{path}")
    return paths


@dataclass(frozen=True)
class TableRule:
    """A checked rule."""

    rule_id: int
    paths: tuple[str, ...]
    test: str
    message: str | None

    @property
    def fired(self) -> str:
        return f"count({' | '.join(self.paths)})"

    @property
    def failed(self) -> str:
        # The inner step gives the test a context of its own: the node alone, at position 1.
        return "count({})".format(" | ".join(f"{'/self::node()' if p == '/' else p}[not(self::node()[boolean({self.test})])]" for p in self.paths))


def _compile(spark: SparkSession, *expressions: str) -> None:
    """Evaluate expressions on an empty document, so that their syntax is checked before any report is read."""
    spark.range(1).select(*(F.call_function("xpath_boolean", F.lit("<x/>"), F.lit(e)) for e in expressions)).collect()


def _reason(error: Exception) -> str:
    """The line of an error that tells what is wrong with an XPath expression; empty for errors of other kinds."""
    lines = [line.strip() for line in str(error).splitlines()]
    return next((line for line in lines if re.search("XPath|loading expression|Invalid XML document", line)), "")


def check_rules(rules: DataFrame) -> tuple[list[TableRule], list[tuple[int, str]]]:
    """Usable rules of a table (``rule_id, context, test, message``), and the ids of the others with the reason.

    Rules are configuration written by people; their number does not grow with the reports.
    """
    spark = rules.sparkSession
    valid, rejected = [], []
    for row in rules.select("rule_id", "context", "test", "message").orderBy("rule_id").collect():
        try:
            if fault := _fault(row.context or "") or _fault(row.test or ""):
                raise ValueError(fault)
            rule = TableRule(row.rule_id, tuple(match_paths(row.context)), row.test, row.message)
            _compile(spark, row.test, rule.fired, rule.failed)
            valid.append(rule)
        except ValueError as error:
            rejected.append((row.rule_id, str(error)))
        except (PySparkException, Py4JJavaError) as error:
            if not (reason := _reason(error)):
                raise
            rejected.append((row.rule_id, reason))
    return valid, rejected


def apply_rules(reports: DataFrame, rules: list[TableRule], xml: str = "xml") -> DataFrame:
    """``(report_id, rule_id, fired, failed, message)`` of every well-formed report and rule."""
    df = with_xml_state(reports, xml).where("xml_ok")
    df = with_xpath_fields(df, F.col("xml_ok"), xml, [e for r in rules for e in (r.fired, r.failed)], "_counts")
    number = lambda i: F.col("_counts")[i].cast("double").cast("int")
    per_rule = [
        F.struct(F.lit(r.rule_id).cast("long").alias("rule_id"), number(2 * i).alias("fired"), number(2 * i + 1).alias("failed"), F.lit(r.message).cast("string").alias("message"))
        for i, r in enumerate(rules)
    ]
    return df.select("report_id", F.inline(F.array(*per_rule)))


def write_rule_results(reports: DataFrame, rules: DataFrame, target: str) -> None:
    """Apply a table of rules; writes ``results`` and ``rejected`` (``rule_id, reason``) below ``target``.

    Some mistakes, such as counting a number inside a predicate, show only on a report that has the node.  If one
    breaks the run, each rule is tried alone and the faulty ones are rejected too.
    """
    spark = reports.sparkSession
    valid, rejected = check_rules(rules)

    def write(tried: list[TableRule]) -> str:
        """Write the results; returns what is wrong with the rules, if anything."""
        empty = spark.createDataFrame([], "report_id long, rule_id long, fired int, failed int, message string")
        try:
            (apply_rules(reports, tried) if tried else empty).write.mode("overwrite").parquet(f"{target}/results")
        except (PySparkException, Py4JJavaError) as error:
            if not (reason := _reason(error)):
                raise
            return reason
        return ""

    if write(valid):
        faults = {rule: write([rule]) for rule in valid}
        rejected += [(rule.rule_id, fault) for rule, fault in faults.items() if fault]
        write([rule for rule, fault in faults.items() if not fault])
    spark.createDataFrame(rejected, "rule_id long, reason string").write.mode("overwrite").parquet(f"{target}/rejected")
