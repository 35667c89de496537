"""Routed outputs: every routing decision is written once, under its route, with the output's bytes."""

from __future__ import annotations

import os

import pytest

from migrascope.plans import files
from tests import brute


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_routed_outputs_are_written_under_their_route(spark, data_root, folder, scratch):
    base = f"{data_root}/{folder}"
    target = os.path.join(scratch, "routed")
    decisions = {(r["line_id"], r["pos"]): r for r in files.sink_route(spark, base, out_dir=target).collect()}
    payloads = {r["path"]: r["content"] for r in brute.table(base, "payloads")}
    files_by_key = {(r[0], r[1]): r[2] for r in brute.manifest_explode(base).itertuples(index=False)}
    written = spark.read.parquet(target).collect()
    assert len(written) == len(decisions)
    routes = set()
    for w in written:
        d = decisions[(w["line_id"], w["pos"])]
        assert (w["backend"], w["success"], w["destination"]) == (d["backend"], d["success"], d["destination"])
        quarantined = d["backend"] == "Fedora" and not d["success"]
        assert w["route"] == ("quarantine" if quarantined else d["backend"])
        routes.add(w["route"])
        content = payloads.get(files_by_key[(w["line_id"], w["pos"])] + ".jp2")
        assert (bytes(w["content"]) if w["content"] is not None else None) == content
    assert {"HDFS", "quarantine"} <= routes
