"""Tools that must run again: against a plain statement over the tables, and on a small graph with a cycle."""

from __future__ import annotations

import datetime
import os

import pytest

from migrascope.operators.manifest import parse
from migrascope.operators.reruns import tools_to_rerun
from migrascope.plans.stages import rerun_plan
from tests import brute
from tests.compare import assert_same, spark_rows

COLUMNS = ["hash", "key_file", "tool_id", "missing", "stale", "upstream"]


def wanted(stores, tools, times):
    depends = {t: {a for a, other in tools.items() if a != t and set(other[1]) & set(own[0])} for t, own in tools.items()}
    out = []
    for hash_, key in stores:
        fill = lambda names: {n.replace("%input%", key) for n in names}
        missing = {t: sorted((n for n in fill(own[1]) if (hash_, n) not in times), key=str.encode) for t, own in tools.items()}
        stale = {
            t: any(times[hash_, i] > times[hash_, o] for i in fill(own[0]) - {key} for o in fill(own[1]) if (hash_, i) in times and (hash_, o) in times)
            for t, own in tools.items()
        }
        must = {t for t in tools if missing[t] or stale[t]}
        for _ in tools:
            must |= {t for t in tools if depends[t] & must}
        out += [(hash_, key, t, missing[t], stale[t], bool(depends[t] & must)) for t in must]
    return brute.frame(out, COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plan_of_all_stores(spark, data_root, folder, scratch):
    base = f"{data_root}/{folder}"
    tools = {t: (v["inputs"], v["outputs"]) for t, v in brute.tools(base).items()}
    stores = {(r["hash"], r["key_file"]) for r in brute.table(base, "artifacts")}
    want = wanted(stores, tools, {k: r["stored_at"] for k, r in brute.catalogue(base).items()})
    got = spark_rows(rerun_plan(spark, base, scratch))
    assert_same(got, want, COLUMNS[:3])
    level = dict(brute.stage_levels(base)[["tool_id", "level"]].itertuples(index=False, name=None))
    assert [level[t] for t in got["tool_id"]] == list(got["level"])
    lists = spark.read.text(os.path.join(scratch, "lists"))
    lines = parse(lists, "value", ["tool_id"]).collect()
    assert sorted((r.tool_id, r.hash, r.files[0].rpartition("/")[2]) for r in lines) == sorted(
        (t, h, k) for h, k, t in want[["hash", "key_file", "tool_id"]].itertuples(index=False, name=None)
    )


def test_runs_go_back_to_a_missing_or_older_file(spark):
    # 1 -> 2 <-> 3 -> 4, and 5 alone.
    tools = {1: (["%input%"], ["a"]), 2: (["a", "c"], ["b"]), 3: (["b"], ["c"]), 4: (["c"], ["d"]), 5: (["%input%"], ["$e.%input%"])}
    day = lambda n: datetime.datetime(2026, 3, n)
    all_files = {"a": day(2), "b": day(3), "c": day(3), "d": day(4), "$e.k": day(1), "k": day(9)}
    changed = {"whole": {}, "no_d": {"d": None}, "new_a": {"a": day(5)}, "no_b": {"b": None}, "new_k": {"k": day(20)}, "no_e": {"$e.k": None}}
    times = {(h, n): t for h, other in changed.items() for n, t in (all_files | other).items() if t}
    rows = [(h, n, t) for (h, n), t in times.items()]
    got = tools_to_rerun(
        spark.createDataFrame([(h, "k") for h in changed], "hash string, key_file string"),
        spark.createDataFrame([(t, f"t{t}", *own) for t, own in tools.items()], "tool_id long, name string, inputs array<string>, outputs array<string>"),
        spark.createDataFrame(rows, "hash string, name string, stored_at timestamp"),
    )
    got = spark_rows(got)
    assert_same(got, wanted([(h, "k") for h in changed], tools, times), COLUMNS[:3])
    found = {h: set(got[got["hash"] == h]["tool_id"]) for h in changed}
    assert found == {"whole": set(), "no_d": {4}, "new_a": {2, 3, 4}, "no_b": {2, 3, 4}, "new_k": set(), "no_e": {5}}
