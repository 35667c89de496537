"""Bundle archives: written zips opened again, and the archive verdict on payloads the test builds."""

from __future__ import annotations

import datetime
import hashlib
import io
import os
import zipfile
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests import brute


def _zip(names: list[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for n in names:
            zf.writestr(n, b"")
    return buf.getvalue()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_stage_bundles_reported_hashes_before_retiring(spark, data_root, folder, scratch):
    from migrascope.plans import chain

    base = f"{data_root}/{folder}"
    target = os.path.join(scratch, "report")
    verdicts = {r["hash"]: r["verdict"] for r in chain.workflow_report(spark, base, target).collect()}
    docs = {r["queue"]: r["xml"] for r in spark.read.parquet(os.path.join(target, "reports")).collect()}
    stored = {r["hash"] for r in brute.table(base, "artifacts")}
    zips = spark.read.parquet(os.path.join(target, "bundles", "zips")).select("hash", "zip").collect()
    assert {r["hash"] for r in zips} == set(verdicts) & stored
    for r in zips:
        with zipfile.ZipFile(io.BytesIO(bytes(r["zip"]))) as zf:
            names = zf.namelist()
            marker = "SUCCESS" if verdicts[r["hash"]] else "FAILURE"
            assert marker in names and ("FAILURE" if verdicts[r["hash"]] else "SUCCESS") not in names
            assert zf.read("report.xml").decode("utf-8") == docs[r["hash"]]
            assert "manifest-md5.txt" in names
    left = {r["hash"] for r in spark.read.parquet(os.path.join(target, "catalogue")).select("hash").collect()}
    assert left == stored - set(verdicts)
