"""Shards of near equal size by sampled splitters, with DataFrame functions only.

Records are ordered by a hash of their text, so equal texts are neighbours.  A sample drawn in proportion
to record size gives quantile boundaries that cut this order into many ranges of about the same number of
bytes.  The ranges are measured exactly, those that are still overfull (one text copied very often) are
subdivided by record key, and the measured ranges are dealt to the shards, largest first.  The pieces of a range
stay in one shard unless they would take a large part of it.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from migrascope.llm.ranges import range_index
from migrascope.sources.tables import load, scratch_dir

#: Bytes that a record takes beside its text.
RECORD_BYTES = 8
#: Ranges for each shard, at least; more where a range would pass ``RANGE_BYTES``.
RANGES_PER_SHARD = 64
RANGE_BYTES = 128 << 20
#: Sampled keys for each range: boundaries are off by about one part in its square root.
SAMPLES_PER_RANGE = 64


def record_size(text: Column) -> Column:
    """Bytes of a record: the UTF-8 bytes of its text (null has none) and a fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def _unit(mark: Column, key: Column, bounds: list[int], pieces: dict[int, int]) -> tuple[Column, Column]:
    """Range of a record and, in a subdivided range, its piece."""
    at = range_index(mark, bounds)
    if not pieces:
        return at, F.lit(0)
    split = F.from_json(F.lit(str([[r, n] for r, n in pieces.items()])), "array<array<int>>")
    parts = F.aggregate(split, F.lit(1), lambda n, s: F.when(F.get(s, 0) == F.col("range"), F.get(s, 1)).otherwise(n))
    return at, F.pmod(F.xxhash64(key, F.lit("piece")), parts).cast("int")


def write_shards(rows: DataFrame, shards: int, path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Write ``rows`` below ``path``, one folder for each of ``shards``, and return them as read back.

    New columns: ``size`` (bytes of the record), ``slot`` (position in its shard, gapless from 0) and
    ``shard`` (0 to shards - 1); columns of ``rows`` with these names are replaced.  Every record is
    kept: repeated rows each get a slot, null texts count as empty, null keys are a key of their own.
    Equal texts share a shard unless their copies alone would fill half of one.  An empty table gives an
    empty table.  Texts cross the network once.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("size", "slot", "shard")]
    rows = rows.select(*(F.col(f"`{c}`") for c in kept))
    sizes = f"{path.rstrip('/')}-sizes"
    rows.select(F.col(key).alias("key"), F.xxhash64(text).alias("mark"), record_size(F.col(text)).alias("size")).write.parquet(sizes)
    sized = spark.read.parquet(sizes)

    total = sized.agg(F.sum("size")).first()[0] or 1
    ranges = max(RANGES_PER_SHARD * shards, total // RANGE_BYTES)
    chance = F.pmod(F.xxhash64("key", "mark", F.lit("sample")), F.lit(1 << 32)) / F.lit(float(1 << 32))
    sample = sized.where(chance < F.col("size") * (ranges * SAMPLES_PER_RANGE / total))
    cuts = sample.agg(F.percentile_approx("mark", [i / ranges for i in range(1, ranges)], 4 * ranges)).first()[0] or []
    heavy = {a for a, b in zip(cuts, cuts[1:]) if a == b}
    bounds = sorted({*cuts, *(b + 1 for b in heavy)})

    # Pieces keep tasks small; only a range with a large part of a shard's fair share is spread over several shards.
    share = max(1, total // shards // 2)
    limit = min(share, 2 * RANGE_BYTES)
    measured = sized.groupBy(range_index(F.col("mark"), bounds).alias("range")).agg(F.sum("size").alias("bytes"))
    overfull = {r["range"]: r["bytes"] for r in measured.where(F.col("bytes") > limit).collect()}
    pieces = {at: -(-4 * held // limit) for at, held in overfull.items()}

    def placed(df: DataFrame) -> DataFrame:
        at, piece = _unit(F.col("mark"), F.col("key"), bounds, pieces)
        return df.withColumn("range", at).withColumn("piece", piece)

    # One line for each range or piece: their number follows from the parameters above, not from the rows.
    blocks: dict[tuple[int, ...], list[tuple[int, int, int, int]]] = {}
    for at, piece, size, count in placed(sized).groupBy("range", "piece").agg(F.sum("size"), F.count("*")).collect():
        blocks.setdefault((at, piece) if overfull.get(at, 0) > share else (at,), []).append((at, piece, size, count))
    load_of = [(0, s) for s in range(shards)]
    slots, plan = [0] * shards, []
    for size, block in sorted(((sum(u[2] for u in b), sorted(b)) for b in blocks.values()), key=lambda b: (-b[0], b[1])):
        held, shard = heapq.heappop(load_of)
        heapq.heappush(load_of, (held + size, shard))
        for at, piece, _, count in block:
            plan.append((at, piece, shard, slots[shard]))
            slots[shard] += count
    deal = spark.createDataFrame(plan, "range int, piece int, shard int, first_slot long")

    # The record travels as one column, so its own columns may have any names.
    record = F.struct(*(F.col(f"`{c}`") for c in kept)).alias("record")
    inner = placed(rows.select(record, F.col(key).alias("key"), F.xxhash64(text).alias("mark")))
    order = Window.partitionBy("range", "piece").orderBy("mark", "key")
    numbered = inner.withColumn("place", F.row_number().over(order) - 1)
    numbered.join(F.broadcast(deal), ["range", "piece"]).select(
        "record.*",
        record_size(F.col("record")[text]).alias("size"),
        (F.col("first_slot") + F.col("place")).alias("slot"),
        "shard",
    ).write.partitionBy("shard").parquet(path)
    schema = spark.createDataFrame([], rows.schema).select("*", F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("slot"), F.lit(0).alias("shard")).schema
    return spark.read.schema(schema).parquet(path)


def document_shards(spark: SparkSession, tables: str, shards: int = 24) -> DataFrame:
    """All documents in shards of near equal bytes, with the checksum of each text as read from its shard."""
    docs = load(spark, tables, "documents").select("doc_id", "text")
    written = write_shards(docs, shards, scratch_dir(spark, "document_shards") + "/shards")
    return written.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
