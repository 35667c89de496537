"""Daily versions of the catalogue against a day-by-day statement, in one run, in several, and after a broken one."""

import datetime
import random

import pytest
from pyspark.sql import functions as F
from migrascope.sources import versions

SCHEMA = "artifact_id long, hash string, key_file string, name string, path string, length long, md5 string, stored_at timestamp"
START = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)


def day_by_day(rows):
    """Changes of each version, and the MD5s in it."""
    state, changes, whole = {}, set(), {}
    for day in sorted({r["stored_at"].date() for r in rows}):
        before, today = dict(state), [r for r in rows if r["stored_at"].date() == day]
        for r in sorted(today, key=lambda r: (r["stored_at"], r["artifact_id"])):
            state[r["hash"], r["name"]] = r["md5"]
        gone = {r["hash"] for r in today if r["name"].endswith(".report.xml")}
        state = {k: v for k, v in state.items() if k[0] not in gone}
        whole[day] = dict(state)
        for k in before.keys() | state.keys():
            old, new = before.get(k), state.get(k)
            if old != new:
                changes.add((day, *k, "added" if old is None else "removed" if new is None else "replaced", old, new))
    return changes, whole


def made_up(pick, n):
    """Made-up artifacts: few hashes and names, so that files are replaced, retired and stored again."""
    rows = []
    for i in range(n):
        name = pick.choice(["a", "b", "c", "d", "x.report.xml"] if i % 4 else ["a"])
        at = START + datetime.timedelta(hours=pick.randrange(24 * 12))
        rows.append((i, pick.choice(["aa1", "aa2", "ab1", "Ä/1", "b"]), "k", name, f"/{name}", i, pick.choice(["m1", "m2"]), at))
    return rows


def state_of(df):
    return {(r.hash, r.name): r.md5 for r in df.collect()}


@pytest.mark.parametrize("runs", [1, 3])
def test_versions_day_by_day(spark, scratch, runs):
    rows = sorted(made_up(random.Random(9), 260), key=lambda r: r[-1])
    changes, whole = day_by_day([dict(zip([f.split()[0] for f in SCHEMA.split(", ")], r)) for r in rows])
    days = sorted(whole)
    published = 0
    for run in range(runs):
        until = days[len(days) * (run + 1) // runs - 1]
        part = spark.createDataFrame([r for r in rows if r[-1].date() <= until], SCHEMA)
        if run == 1:  # a run that broke off before its head was written
            part.limit(0).withColumn("junk", F.lit(1)).write.parquet(f"{scratch}/t/changes/broken")
        published += versions.publish_versions(part, f"{scratch}/t")
        assert versions.publish_versions(part, f"{scratch}/t") == 0
        assert state_of(versions.read_version(spark, f"{scratch}/t")) == whole[until]
    assert published == len(days)
    for day in days:
        assert state_of(versions.read_version(spark, f"{scratch}/t", day)) == whole[day]
