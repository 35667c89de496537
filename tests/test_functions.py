"""Column functions against plain Python statements of the same rules, on generated odd strings."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from migrascope.functions import basename, hash_is_valid, java_bool, java_double, java_trim, key_name
from tests import brute

# Made up for the test: fragments of numbers, names and padding that the tools meet in real files.
NUMBER_PARTS = ["", "+", "-", "4", "48", "0", ".", "5", "e", "E", "-", "3", "d", "F", "NaN", "Infinity", "inf",
                "n/a", " ", "\t", "\r", "\n", "\x00", "\x1f", "x", "1_0", "0x1p3", " ", " "]
NAME_PARTS = ["img", ".", "..", "tif", "TIF", "jp2", "a-b", " ", "ü", "ü", "/", "keyfile", "txt", ""]


def generated(parts: list[str], n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 6))) for _ in range(n)]


def evaluate(spark, values: list[str | None], column) -> list:
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["out"] for r in df.select("i", column(F.col("v")).alias("out")).orderBy("i").collect()]


def test_java_double_matches_java_literal_rules(spark):
    values = generated(NUMBER_PARTS, 4000, 11) + [None, "", " 48.5d ", "5.", ".5e-3F", "-Infinity", "NaN"]
    got = evaluate(spark, values, java_double)
    for v, g in zip(values, got):
        if v is None:
            assert g is None
            continue
        want = brute.java_double(v)
        want = 0.0 if want is None else want
        assert (math.isnan(g) and math.isnan(want)) or g == want, (repr(v), g, want)


def test_java_trim_removes_every_character_up_to_space(spark):
    values = generated([" ", "\t", "\x00", "\x1f", "\x20", "\x21", "a", " ", "　", "b c"], 2000, 3)
    for v, g in zip(values, evaluate(spark, values, java_trim)):
        assert g == brute.java_trim(v), repr(v)


def test_key_name_and_basename(spark):
    values = generated(NAME_PARTS, 3000, 5)
    for v, g in zip(values, evaluate(spark, values, key_name)):
        assert g == brute.key_name(v), repr(v)
    for v, g in zip(values, evaluate(spark, values, basename)):
        assert g == brute.basename(v), repr(v)


def test_bool_and_hash_predicates(spark):
    flags = ["true", "TRUE", "True", " true", "true ", "yes", "1", "", None, "tru", "truE"]
    assert evaluate(spark, flags, java_bool) == [brute.java_bool(f) for f in flags]
    hashes = ["0123456789abcdef0123456789ABCDEF", "0123456789abcdef0123456789abcde", " " + "a" * 32,
              "a" * 32 + "\n", "g" * 32, "a" * 33, "A" * 32]
    assert evaluate(spark, hashes, hash_is_valid) == [True, False, False, False, False, False, True]


def test_line_split_keeps_a_final_carriage_return_token(spark):
    """Only commas at the very end are dropped; ``a, b,\\r`` keeps ``\\r`` as a last (empty) file."""
    from migrascope.operators import manifest

    rows = [(1, "a, b,\r"), (2, "a, b,,"), (3, "a,\n"), (4, ",,,"), (5, " ,")]
    df = spark.createDataFrame(rows, "line_id bigint, line string")
    got = {r["line_id"]: list(r["files"]) for r in manifest.parse(df, keep=["line_id"]).collect()}
    for line_id, line in rows:
        assert got[line_id] == brute.parse_line(line)[0], repr(line)
