"""Failures along a stage graph, running values over hot keys, and files in a storage backend."""

import datetime
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from migrascope.operators import failures, scans
from migrascope.plans import files, status
from migrascope.sources import storage
from tests import brute


def causes(needs, flags):
    """Rows of one queue by walking the graph."""
    above = lambda s: {s}.union(*(above(n) for n in needs.get(s, ())))
    stages = {*needs, *(n for given in needs.values() for n in given)}
    wrong = {s for s in stages if flags.get(s) is False}
    first = {s for s in wrong if not (above(s) - {s}) & wrong}
    return {s: (flags.get(s), False if above(s) & first else flags.get(s), sorted(above(s) & first)) for s in stages}


@pytest.mark.parametrize("needs", [failures.STAGE_NEEDS, {"d": ["b", "c"], "b": ["a"], "c": ["a"], "é": [], "Z": ["é", "b"]}])
def test_failure_causes(spark, needs):
    pick = random.Random(6)
    stages = sorted({*needs, *(n for given in needs.values() for n in given)})
    flags = {f"q{i}": {s: pick.random() < 0.6 for s in [*stages, "other"] if pick.random() < 0.8} for i in range(60)} | {"none": {}}
    latest = spark.createDataFrame([(q, s, f) for q, given in flags.items() for s, f in given.items()], "queue string, stage string, flag boolean")
    queues = spark.createDataFrame([(q,) for q in [*flags, *flags]], "queue string")
    got = {(r.queue, r.stage): (r.own, r.ok, r.causes) for r in failures.failure_causes(queues, latest, needs).collect()}
    assert got == {(q, s): row for q, given in flags.items() for s, row in causes(needs, given).items()}


def test_failures_of_the_status_table(spark, data_root):
    base = f"{data_root}/sf0.001"
    got = status.failure_causes(spark, base).collect()
    assert len(got) == 6 * len({m["queue"] for m in brute.table(base, "status_messages")})
    own = {(r.queue, r.stage): r.flag for r in status.status_latest(spark, base).collect()}
    assert all(own.get((r.queue, r.stage)) == r.own for r in got)


def test_a_cycle_is_rejected():
    with pytest.raises(ValueError, match="each other: b, c$"):
        failures.upstream({"a": [], "b": ["c", "a"], "c": ["b"], "d": ["c"]})


def test_scans_equal_windows_over_whole_keys(spark):
    pick = random.Random(7)
    rows = [(pick.choice("aaab"), at, pick.randrange(-3, 4), pick.choice([None, "x", "y"])) for at in random.Random(1).sample(range(5000), 900)]
    for width in (1, 100, 10_000):
        df = spark.createDataFrame(rows, "k string, at long, n long, v string")
        got = scans.scan(df, ["k"], F.floor(F.col("at") / width), "at", running={"total": "n"}, previous={"before": "v"})
        want = {}
        for k in "ab":
            total, before = 0, None
            for _, at, n, v in sorted(r for r in rows if r[0] == k):
                total += n
                want[k, at] = (total, before)
                before = v
        assert {(r.k, r.at): (r.total, r.before) for r in got.collect()} == want


def test_files_round_trip(spark, scratch):
    long = "/n" * 3000
    rows = {"/a/x": b"1", "/A/x": b"1", "/b/x": b"", "/u/é": b"2", "/u/é": b"3", long: b"4", "/big": bytes(20 << 20), "": b"5", "/null": None}
    table = spark.createDataFrame(list(rows.items()), "path string, content binary").repartition(3)
    for root in (f"{scratch}/a", f"file://{scratch}/b"):
        backend = storage.FolderBackend(root)
        for _ in range(2):  # the second copy replaces the first
            assert storage.write_files(table, backend).select("location").distinct().count() == len(rows)
        got = storage.read_files(spark.createDataFrame([(p,) for p in [*rows, "/absent"]], "path string"), backend).collect()
        assert {r.path: r.content and bytes(r.content) for r in got} == {p: c or b"" for p, c in rows.items()} | {"/absent": None}
        kept = [f for _, _, names in os.walk(root.removeprefix("file://")) for f in names]
        assert len(kept) == len(rows) and not [f for f in kept if f.endswith(".part")]


def test_copy_of_all_payloads(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    got = {r.path: (r.length, r.md5) for r in files.storage_copy(spark, base).collect()}
    assert got == {p["path"]: (len(p["content"]), hashlib.md5(p["content"]).hexdigest()) for p in brute.table(base, "payloads")}
