"""Copy log of the native job: per-line copy metrics and daily throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from migrascope.functions import utc_day


def distinct_transfers(transfers: DataFrame) -> DataFrame:
    """One row per ``transfer_id`` (a record logged twice is a whole-row copy)."""
    return transfers.dropDuplicates(["transfer_id"])


def per_line(transfers: DataFrame) -> DataFrame:
    """Per input line: backend and count, bytes, milliseconds of gets and of puts."""
    get = F.col("direction") == "get"
    put = F.col("direction") == "put"

    def total(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("long")

    return transfers.groupBy("line_id").agg(
        F.min("backend").alias("backend"),
        F.count(F.when(get, 1)).alias("get_n"), total(get, "bytes").alias("get_bytes"),
        total(get, "millis").alias("get_ms"),
        F.count(F.when(put, 1)).alias("put_n"), total(put, "bytes").alias("put_bytes"),
        total(put, "millis").alias("put_ms"),
    )


def daily_throughput(transfers: DataFrame) -> DataFrame:
    """Per UTC day, backend and direction: files, bytes, timed milliseconds and MB/s of timed rows."""
    timed = F.col("millis").isNotNull()
    agg = transfers.groupBy(utc_day("at").alias("day"), "backend", "direction").agg(
        F.count("*").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.coalesce(F.sum("millis"), F.lit(0)).alias("timed_ms"),
        F.coalesce(F.sum(F.when(timed, F.col("bytes"))), F.lit(0)).alias("_timed_bytes"),
    )
    rate = (F.col("_timed_bytes") / F.lit(1_000_000.0)) / (F.col("timed_ms") / F.lit(1000.0))
    return agg.select(
        "day", "backend", "direction", F.col("files").cast("long"), F.col("bytes").cast("long"),
        F.col("timed_ms").cast("long"), F.when(F.col("timed_ms") != 0, rate).alias("mb_per_s"),
    )
