"""Fingerprints estimate the Jaccard likeness of word shingles and survive odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from migrascope.llm.fingerprint import BINS, add_fingerprints, likeness


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_follows_jaccard(spark):
    pick = random.Random(5)
    rows = []
    for i in range(60):
        words = [f"w{pick.randrange(10**6)}" for _ in range(pick.choice([8, 60, 900]))]
        other = words[: len(words) * i // 60] + [f"v{pick.randrange(10**6)}" for _ in range(len(words) - len(words) * i // 60)]
        rows.append((i, " ".join(words), " ".join(other)))
    df = add_fingerprints(add_fingerprints(spark.createDataFrame(rows, "i int, a string, b string"), "a", "fa"), "b", "fb")
    got = {r.i: r.near for r in df.select("i", likeness(F.col("fa"), F.col("fb")).alias("near")).collect()}
    for i, a, b in rows:
        true = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        assert got[i] == pytest.approx(true, abs=0.2)
    assert sum(abs(got[i] - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))) for i, a, b in rows) / 60 < 0.04


def test_odd_rows(spark):
    rows = [(None, None, "x"), (1, "", "x"), (1, " \n", "x"), (2, "one", None), (2, "one", "y"), (3, "long " * 60000, "z")]
    df = add_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert df.columns == ["doc_id", "text", "fingerprint"]
    got = [r.fingerprint for r in df.collect()]
    assert got[:3] == ["", "", ""] and got[3] == got[4] and len(got[3]) == len(got[5]) == BINS
    near = df.select(likeness(F.col("fingerprint"), F.lit("")).alias("n")).collect()
    assert [r.n for r in near] == [1.0, 1.0, 1.0, 0.0, 0.0, 0.0]
    assert add_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
