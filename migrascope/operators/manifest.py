"""File lists and stage result lines.

A line lists files separated by ``,`` and may carry tags: ``SUCCESS:<flag>`` and ``HASH:<hex>``.  A stage
writes ``out1, out2, <TAB>SUCCESS:<flag>, HASH:<hex>,``; a stage that failed early writes
``<TAB>SUCCESS:false, HASH:<hex>``.  All operators here are pure column expressions (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from migrascope.functions import basename, java_trim


def non_empty_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Keep every line except the exactly empty one (whitespace-only lines are records too)."""
    return lines.where(F.col(line) != "")


def tokens(line: Column) -> Column:
    """Tokens of one line: split on ``,``, trailing exactly-empty tokens dropped (as Java's split does),
    every token trimmed of characters <= U+0020."""
    kept = F.regexp_replace(line, r",+\z", "")
    return F.when(kept == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(kept, ",", -1), lambda t: java_trim(t))
    )


def tag_columns(toks: Column) -> tuple[Column, Column, Column]:
    """(files, success, hash) from a line's tokens.

    ``HASH:`` and ``SUCCESS:`` tokens are tags, the last of each kind wins; all other tokens, empty ones
    included, are files in order.
    """
    hashes = F.filter(toks, lambda t: t.startswith("HASH:"))
    flags = F.filter(toks, lambda t: t.startswith("SUCCESS:"))
    files = F.filter(toks, lambda t: ~(t.startswith("HASH:") | t.startswith("SUCCESS:")))
    last_hash = F.try_element_at(hashes, F.lit(-1))
    last_flag = F.try_element_at(flags, F.lit(-1))
    # Each filtered array is referenced once: null propagates through substr and the comparison, so a
    # line without the tag gives null, and otherwise the flag is true only for 'true' in any case.
    hash_ = F.substr(last_hash, F.lit(6))
    success = F.lower(F.substr(last_flag, F.lit(9))) == F.lit("true")
    return files, success, hash_


def parse(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse lines into ``files ARRAY<STRING>, success BOOLEAN, hash STRING`` next to ``keep`` columns.

    The tokens are computed in their own projection and referenced by the tag expressions, so each line
    is split and trimmed once (a lambda repeated inside one expression would not be shared).
    """
    cols = [F.col(c) for c in (keep or [])]
    split = lines.select(*cols, tokens(F.col(line)).alias("_tokens"))
    files, success, hash_ = tag_columns(F.col("_tokens"))
    return split.select(*cols, files.alias("files"), success.alias("success"), hash_.alias("hash"))


def emit_columns(files: Column, success: Column, hash_: Column) -> tuple[Column, Column]:
    """(key, value) of a result line rendered from parsed parts.

    key is ``f, `` for each file; value is ``SUCCESS:<b>, `` then ``HASH:<h>,`` when the hash is set.  A
    failed line with no files but a hash takes the early-failure form: empty key, ``SUCCESS:false, HASH:<h>``.
    """
    key = F.array_join(F.transform(files, lambda f: F.concat(f, F.lit(", "))), "")
    has_hash = hash_.isNotNull() & (hash_ != "")
    flag = F.when(F.coalesce(success, F.lit(False)), F.lit("true")).otherwise(F.lit("false"))
    value = F.concat(
        F.lit("SUCCESS:"), flag, F.lit(", "),
        F.when(has_hash, F.concat(F.lit("HASH:"), hash_, F.lit(","))).otherwise(F.lit("")),
    )
    early = (F.size(files) == 0) & has_hash & ~F.coalesce(success, F.lit(False))
    key = F.when(early, F.lit("")).otherwise(key)
    value = F.when(early, F.concat(F.lit("SUCCESS:false, HASH:"), hash_)).otherwise(value)
    return key, value


def explode_files(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per file token with its 0-based ``pos``; a line without files gives one row of nulls."""
    return parsed.select(*keep, F.posexplode_outer("files").alias("pos", "file")).withColumn(
        "pos", F.col("pos").cast("int")
    )


def with_basename(exploded: DataFrame, file: str = "file") -> DataFrame:
    """Add ``basename``: the part of the file after its last ``/``."""
    return exploded.withColumn("basename", basename(file))


def first_of_each_basename(files: Column) -> Column:
    """``ARRAY<STRUCT<pos INT, file STRING>>`` of the files whose base name did not occur earlier.

    Evaluated inside the row (a line holds few files), so de-duplication needs no shuffle.
    """
    names = F.transform(files, lambda f: basename(f))
    indexed = F.transform(files, lambda f, i: F.struct(i.alias("pos"), f.alias("file")))
    return F.filter(
        indexed,
        lambda s: ~F.exists(
            F.slice(names, F.lit(1), s["pos"]), lambda n: n == basename(s["file"])
        ),
    )
