"""Round trip of result lines: parsing an emitted line gives back its files, hash and success flag."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from migrascope.operators import manifest

# Made up for the test: path pieces and odd spellings of the tags the lines carry.
PIECES = ["a", "B", "img 01", "x.y.z", "naïve", "naïve", "-", "dir/", "/deep/er/f.tif", "", " ", "\t"]
FLAGS = ["SUCCESS:true", "SUCCESS:TRUE", "SUCCESS: true", "SUCCESS:false", "SUCCESS:", "SUCCESS:yes"]
HASHES = ["HASH:0123456789abcdef0123456789ABCDEF", "HASH:abc", "HASH: 12", "HASH:", "HASH:x y"]


def random_line(rng: random.Random) -> str:
    tokens = []
    for _ in range(rng.randint(0, 5)):
        tokens.append("".join(rng.choice(PIECES) for _ in range(rng.randint(0, 3))))
    if rng.random() < 0.7:
        tokens.insert(rng.randint(0, len(tokens)), rng.choice(FLAGS))
    for _ in range(rng.choice([0, 1, 1, 2])):
        tokens.insert(rng.randint(0, len(tokens)), rng.choice(HASHES))
    seps = [rng.choice([",", ", ", " ,", ",\t", "\t,"]) for _ in tokens]
    line = "".join(t + s for t, s in zip(tokens, seps))
    return line + rng.choice(["", ",", ",,", "\r", " "])


def test_parse_of_emitted_line_keeps_files_hash_and_flag(spark):
    rng = random.Random(7)
    rows = [(i, random_line(rng)) for i in range(3000)]
    lines = spark.createDataFrame(rows, "line_id bigint, line string").where(F.col("line") != "")
    first = manifest.parse(lines, keep=["line_id"])
    key, value = manifest.emit_columns(F.col("files"), F.col("success"), F.col("hash"))
    emitted = first.select("line_id", F.concat(key, F.lit("\t"), value).alias("line"))
    second = manifest.parse(emitted, keep=["line_id"])
    a = {r["line_id"]: r for r in first.collect()}
    b = {r["line_id"]: r for r in second.collect()}
    checked = 0
    for line_id, r in a.items():
        if not r["hash"]:
            continue
        s = b[line_id]
        assert list(s["files"]) == list(r["files"]), (line_id, r, s)
        assert s["hash"] == r["hash"]
        assert s["success"] == bool(r["success"]) or (not r["files"] and s["success"] is False)
        checked += 1
    assert checked > 500


def test_emitted_line_without_hash_gains_an_empty_file(spark):
    """Without a hash the value ends in ', ', which a parser reads as one more (empty) file token."""
    lines = spark.createDataFrame([(1, "a.tif, b.tif")], "line_id bigint, line string")
    first = manifest.parse(lines, keep=["line_id"])
    key, value = manifest.emit_columns(F.col("files"), F.col("success"), F.col("hash"))
    emitted = first.select("line_id", F.concat(key, F.lit("\t"), value).alias("line"))
    [row] = manifest.parse(emitted, keep=["line_id"]).collect()
    assert list(row["files"]) == ["a.tif", "b.tif", ""]
