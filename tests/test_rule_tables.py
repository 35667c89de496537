"""Encode rules given as a table."""

import pytest

from migrascope.operators import rule_tables, rules
from migrascope.plans import validation

SCHEMA = "rule_id long, context string, test string, message string"
# Made-up reports: two nested groups, one of them with attributes and repeated nodes.
REPORTS = [
    (1, "<r><g n='1'><a>1</a><a>7</a></g><h><g><a>x</a></g></h></r>"), (2, "<r/>"), (3, "<r><a>1</a>"), (4, ""), (5, None),
    (6, "<!DOCTYPE r SYSTEM 'http://example.invalid/r.dtd'><r><a>7</a></r>"),
]


def results(spark, scratch, rows):
    rule_tables.write_rule_results(spark.createDataFrame(REPORTS, "report_id long, xml string"), spark.createDataFrame(rows, SCHEMA), scratch)
    found = {(r.report_id, r.rule_id): (r.fired, r.failed, r.message) for r in spark.read.parquet(f"{scratch}/results").collect()}
    return found, {r.rule_id: r.reason for r in spark.read.parquet(f"{scratch}/rejected").collect()}


def test_valid_and_invalid_rules(spark, scratch):
    rows = {
        1: ("a", ". > 5", (3, 2)), 2: ("g/a | a | g/a[2]", ". > 5", (3, 2)), 3: ("/r/g/a", "position() = 1 and last() = 1", (2, 0)),
        4: ("@n", ". = '1' or . = '|'", (1, 0)), 5: ("g//a | h/g", "2", (4, 0)), 6: ("g[a[. = ']/']]", "false()", (0, 0)),
        7: ("r", "((a)) or ((g)) or ((h))", (1, 0)), 8: ("r", "not((q)) and ((g)) and ((h))", (1, 0)), 9: ("/", "r", (1, 0)), 10: ("text()", "number(.) = number(.)", (3, 1)),
    }
    bad = {20: ("a", "text("), 21: ("a[", "1"), 22: ("a", "1) or (1"), 23: ("a", "$v"), 24: ("..", "1"), 25: ("a", "nothing()"), 26: ("", "1"), 27: ("a", None), 28: ("a | ", "1"), 29: ("a///b", "1"), 30: ("a/", "1"), 31: ("1 + 1", "1")}
    table = [(i, c, t, None if i == 1 else "m") for i, (c, t, _) in rows.items()] + [(i, c, t, "m") for i, (c, t) in bad.items() if c is not None]
    found, rejected = results(spark, scratch, table)
    assert set(rejected) == set(bad) and all(rejected.values())
    assert {i: found[1, i] for i in rows} == {i: (*counts, None if i == 1 else "m") for i, (_, _, counts) in rows.items()}
    assert set(found) == {(report, i) for report in (1, 2, 6) for i in rows}
    assert found[2, 1] == (0, 0, None) and found[6, 1] == (1, 0, None)


def test_a_fault_that_only_a_report_shows(spark, scratch):
    found, rejected = results(spark, scratch, [(1, "a", ". = 7", "m"), (2, "g[a[count(1) = 1]]", "1", "m")])
    assert set(rejected) == {2} and {i for _, i in found} == {1}
    assert results(spark, f"{scratch}/none", [])[0] == {}


def test_built_in_rules_as_a_table(spark, data_root, scratch):
    reports = spark.read.parquet(f"{data_root}/sf0.001/validator_reports.parquet").select("report_id", "xml")
    table = [(int(r.rule[1:]), r.context, r.test, r.message) for r in rules.ENCODE_RULES]
    rule_tables.write_rule_results(reports, spark.createDataFrame(table, SCHEMA), scratch)
    got = {(r.report_id, f"R{r.rule_id}", r.fired, r.failed, r.message) for r in spark.read.parquet(f"{scratch}/results").collect()}
    assert got == {tuple(r) for r in rules.rule_rows(reports).collect()}
    given = validation.rule_check_custom(spark, f"{data_root}/sf0.001")
    assert {r.rule_id for r in given.select("rule_id").distinct().collect()} == set(range(1, 12))
