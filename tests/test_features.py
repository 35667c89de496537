"""Feature XML rewrite against a line-by-line Python statement of the rule, on gzip files the test writes."""

from __future__ import annotations

import glob
import gzip
import os
import re

from migrascope.plans.features import relativize_feature_xml

# Made up for the test: small feature documents with the odd forms the rewrite must keep or fix.
DOCS = {
    "a.feat.xml.gz": [
        '<?xml version="1.0"?>',
        "<features>",
        "    <filename>/data/in/img 01.tif</filename>",
        "    <note>not <filename>/x/y</filename></note>",
        "</features>",
    ],
    "b.feat.xml.gz": [
        "\t<filename>/a/b/c/</filename>  ",
        "<filename>plain.tif</filename>",
        "<filename>/p/q.tif</filename> <!-- /p/q.tif -->",
        "<filename>/no/close",
        "",
        "   ",
        "<filename>/</filename>",
        "<FILENAME>/upper/case</FILENAME>",
    ],
    "c.feat.xml.gz": [],
}


def expected_line(line: str) -> str:
    """The rule: a line whose trimmed text starts with <filename> keeps only the base name of its path."""
    t = line.strip("".join(chr(c) for c in range(33)))
    if not t.startswith("<filename>"):
        return line
    m = re.match(r"<filename>(.*)</filename>", t)
    if not m:
        return t
    return "<filename>" + m.group(1).rstrip("/").split("/")[-1] + "</filename>"


def write_docs(folder: str, crlf: set[str]) -> None:
    for name, lines in DOCS.items():
        sep = "\r\n" if name in crlf else "\n"
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as fh:
            fh.write(sep.join(lines) + (sep if lines else ""))


def read_outputs(out_dir: str) -> dict[str, list[str]]:
    got = {}
    for folder in glob.glob(os.path.join(out_dir, "file=*")):
        lines = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
            with gzip.open(part, "rt", encoding="utf-8") as fh:
                lines.extend(fh.read().split("\n")[:-1])
        got[os.path.basename(folder).removeprefix("file=")] = lines
    return got


def test_rewrite_matches_line_rule(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    write_docs(src, crlf={"b.feat.xml.gz"})
    out = os.path.join(scratch, "out")
    summary = {r["source"].rsplit("/", 1)[-1]: r for r in relativize_feature_xml(spark, src, out).collect()}
    got = read_outputs(out)
    for name, lines in DOCS.items():
        if not lines:
            assert name not in summary
            continue
        row = summary[name]
        want = [expected_line(x) for x in lines]
        assert got[row["file"]] == want
        assert row["lines"] == len(lines)
        assert row["rewritten"] == sum(a != b for a, b in zip(lines, want))


def test_rewrite_keeps_order_of_long_files(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    lines = [f"<k n='{i}'/>" if i % 7 else f"  <filename>/deep/{i}/img{i}.tif</filename>" for i in range(20000)]
    with gzip.open(os.path.join(src, "long.feat.xml.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    out = os.path.join(scratch, "out")
    [row] = relativize_feature_xml(spark, src, out).collect()
    assert read_outputs(out)[row["file"]] == [expected_line(x) for x in lines]
