"""Near-duplicate documents by a metric-space join on the Jaccard distance of their shingle sets.

Unrelated documents all lie at distance 1 from each other, where no pivot can tell them apart.  So the space
is first cut into coarse regions: documents that agree on a band of minimum hashes are neighbours, and
linked documents miss each other in all bands less than once in ten billion times.  Inside a region the join
is exact.  Every document is measured against the region's pivots; each pivot owns the Voronoi cell of the
documents nearest to it, and by the triangle inequality a document within ``r`` of another lies at most
``2 r`` farther from that one's pivot than from its own, which tells to which other cells it is copied.  Cells
are joined in the same way until no document is left that could still link two groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from migrascope.llm.components import connected_components
from migrascope.llm.text import document_shingles, mix
from migrascope.sources.tables import load, scratch_dir

SHINGLE_WORDS = 5
#: Least likeness of linked documents, in hundredths.
PERCENT = 80
#: Minimum hashes in a band, and how rarely linked documents may miss each other in all bands.
BAND_HASHES = 5
MISS = 1e-10
#: Pivots of a region, about, four times as many at each of the next two levels; a region of so few documents
#: is compared in full.
PIVOTS = 64
#: Cells to which a document is copied, on average, before a region is no longer divided.
MOST_COPIES = 4
#: Bytes of shingle sets that one group of rows holds.
BLOCK_BYTES = 16 << 20
#: Bits of the table that tells which documents may have a neighbour: 8 MB, whatever the number of documents.
MARKS = 1 << 26


def _sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, ascending, and their count before each row; slice by slice."""
    for _, hashes, bounds in document_shingles(column, size):
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.lexsort((hashes, row))
        hashes, row = hashes[order], row[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
        yield hashes[fresh], np.searchsorted(row[fresh], np.arange(len(bounds)))


def _describe(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """(id, size, low, high, bands): set size, a 128-bit digest of the set and its band hashes."""
    factors = mix(np.arange(1, bands * BAND_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, bounds in _sets(batch.column(1), words):
                sizes = np.diff(bounds)
                held, starts = sizes > 0, bounds[:-1][sizes > 0]
                digest = np.zeros((2, len(sizes)), np.uint64)
                key = np.zeros((len(sizes), bands), np.uint64)
                if len(starts):
                    digest[0, held] = np.add.reduceat(mix(hashes), starts)
                    digest[1, held] = np.add.reduceat(mix(~hashes), starts)
                    short = (hashes >> np.uint64(16)).astype(np.uint32)
                    for j, factor in enumerate(factors):
                        least = np.minimum.reduceat(short * factor, starts).astype(np.uint64)
                        band = j // BAND_HASHES
                        key[held, band] = mix(key[held, band] + least + np.uint64(band + 1))
                offsets = np.concatenate(([0], np.cumsum(np.where(held, bands, 0)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(sizes)), pa.array(sizes.astype(np.int64)),
                        pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                        pa.ListArray.from_arrays(offsets, pa.array(key[held].reshape(-1).view(np.int64))),
                    ],
                    ["id", "size", "low", "high", "bands"],
                )
                at += len(sizes)

    return docs.mapInArrow(run, "id long, size long, low long, high long, bands array<long>")


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``ids``, and a few others: their hashes meet in a table of :data:`MARKS` bits.

    The table is broadcast, so texts without a neighbour never cross the network.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(MARKS)) + 1
    spot = F.bitmap_bit_position(place)
    table = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(spot).alias("marks"))
    byte = F.conv(F.hex(F.substring(F.col("marks"), (spot / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.withColumn("part", F.bitmap_bucket_number(place)).join(F.broadcast(table), "part")
    return found.where(F.getbit(byte, (spot % 8).cast("int")) == 1).select(*docs.columns)


def _with_sets(docs: DataFrame, words: int) -> DataFrame:
    """(region, id, shingles) of rows (region, id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, bounds in _sets(batch.column(2), words):
                rows = [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                part = batch.slice(at, len(rows))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(rows, pa.binary())], ["cell", "id", "shingles"])
                at += len(rows)

    return docs.mapInArrow(run, "cell long, id long, shingles binary")


def _measure(percent: int):
    """Function that compares the members of a group with its pivots."""
    reach = 2 * (1 - percent / 100) + 1e-9

    def run(table: pa.Table) -> pa.Table:
        pivots, members = table.filter(table["pivot"]), table.filter(pa.compute.invert(table["pivot"]))
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in members["shingles"]]
        ids, names = members["id"].to_numpy(), pivots["id"].to_numpy()
        sizes = np.array([len(s) for s in sets], np.int64)
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1])).astype(np.int64)
        everything = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        far, linked = np.ones((len(sets), len(names))), np.zeros((len(sets), len(names)), bool)
        for j, shingles in enumerate(pivots["shingles"]):
            own = np.frombuffer(shingles.as_py(), np.uint64)
            if len(sets):
                at = np.minimum(np.searchsorted(own, everything), len(own) - 1)
                shared = np.add.reduceat((own[at] == everything).astype(np.int64), starts)
                union = sizes + len(own) - shared
                far[:, j], linked[:, j] = 1 - shared / union, 100 * shared >= percent * union
        nearest = far.argmin(1) if len(names) else np.zeros(len(sets), int)
        near = far <= far.min(1, keepdims=True) + reach if len(names) else np.zeros((len(sets), 0), bool)
        return pa.table(
            {
                "cell": members["cell"], "id": members["id"],
                "own": pa.array(names[nearest] if len(names) else ids, pa.int64()),
                "near": pa.array([names[n].tolist() for n in near], pa.list_(pa.int64())),
                "links": pa.array([names[n].tolist() for n in linked], pa.list_(pa.int64())),
            }
        )

    return run


def _region_links(cells: DataFrame, percent: int, root: str) -> DataFrame:
    """Links (a, b) that connect, within each cell, all documents that chains of links connect.

    ``cells``: (cell, id, shingles).  Former pivots are "settled": everything in their cell was compared with
    them.  The members of a cell's largest group need no comparison among each other either, as long as that
    group is the cell's largest; all others are "open" and are compared with everything in their cells.
    """
    spark = cells.sparkSession
    cells, level, found = cells.withColumns({"open": F.lit(True), "settled": F.lit(False)}), 0, None
    while True:
        at = f"{root}/level-{level}"
        cells.write.parquet(f"{at}/cells")
        cells = spark.read.schema(cells.schema).parquet(f"{at}/cells")
        sizes = cells.groupBy("cell").agg(
            F.sum(F.col("open").cast("long")).alias("waiting"),
            F.ceil(F.sum(F.octet_length("shingles")) / BLOCK_BYTES).cast("int").alias("blocks"),
        )
        pivots = PIVOTS * 4 ** min(level, 2)
        chance = F.pmod(F.xxhash64("id", F.lit(level)), F.lit(1 << 32)) * F.col("waiting") < float(pivots << 32)
        rows = cells.join(sizes, "cell").withColumn("chosen", F.col("open") & ((F.col("waiting") <= pivots) | chance))
        block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        members = rows.select("cell", block.alias("block"), F.lit(False).alias("pivot"), "id", "shingles")
        chosen = rows.where("chosen").select(
            "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("pivot"), "id", "shingles"
        )
        measured = members.union(chosen).groupBy("cell", "block").applyInArrow(
            _measure(percent), "cell long, id long, own long, near array<long>, links array<long>"
        )
        measured.write.parquet(f"{at}/measured")
        measured = spark.read.schema(measured.schema).parquet(f"{at}/measured")
        links = measured.select(F.col("id").alias("a"), F.explode("links").alias("b")).where("a <> b").distinct()
        found = links if found is None else found.union(links)

        large = sizes.where(F.col("waiting") > pivots).select("cell")
        if large.isEmpty():
            return found
        # In a large cell, whoever was never a pivot and is not in the cell's largest group is open, also if it
        # was in the largest group of the cell before: two groups that both stayed closed would never meet.
        groups = connected_components(found)
        state = (
            rows.join(large, "cell", "left_semi").join(measured, ["cell", "id"])
            .join(groups, F.col("id") == F.col("node"), "left")
            .withColumns({"group": F.coalesce("component", "id"), "settled": F.col("settled") | F.col("chosen")})
        )
        counts = state.groupBy("cell", "group").count()
        largest = counts.groupBy("cell").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
        state = state.join(largest, "cell").withColumn("open", ~F.col("settled") & (F.col("group") != F.col("largest")))
        # Where the open documents lie near most pivots, cells would only be copies: the region stays whole.
        copies = state.where("open").groupBy("cell").agg((F.avg(F.size("near")) > MOST_COPIES).alias("whole"))
        target = F.when(F.col("whole"), F.array("cell")).when(F.col("open"), F.col("near")).otherwise(F.array("own"))
        spread = state.join(copies, "cell").select(F.explode(target).alias("pivot"), "cell", "whole", "id", "shingles", "open", "settled")
        split = F.when(F.col("whole"), F.col("cell")).otherwise(F.xxhash64("cell", "pivot"))
        spread = spread.select(split.alias("cell"), "id", "shingles", "open", "settled")
        busy = spread.where("open").select("cell").distinct()
        cells, level = spread.join(busy, "cell", "left_semi"), level + 1


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """(key, n_shingles, component_id) of every row: the smallest key that chains of links reach from it.

    Two documents are linked when their sets of ``shingle_words``-word shingles share at least ``percent``
    hundredths of their union; a text with fewer words is one shingle.  Texts without words, null texts and
    rows without a key are linked with nothing.  Equal texts are compared once, however many copies there
    are; rows that repeat a key count as one document.
    """
    spark = docs.sparkSession
    root = scratch_dir(spark, "near_duplicates")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_HASHES))
    _describe(docs, shingle_words, bands).write.parquet(f"{root}/described")
    described = spark.read.parquet(f"{root}/described")

    # Equal sets are one class, named for its smallest key; only these names go on.
    classes = described.where("size > 0 and id is not null").groupBy("size", "low", "high").agg(
        F.min("id").alias("name"), F.min_by("bands", "id").alias("bands")
    )
    classes.write.parquet(f"{root}/classes")
    classes = spark.read.parquet(f"{root}/classes")
    keyed = classes.select("name", F.posexplode("bands").alias("band", "hash"))
    shared = keyed.groupBy("band", "hash").agg(F.min("name").alias("a"), F.max("name").alias("most")).where("a < most")
    regions = connected_components(keyed.join(shared, ["band", "hash"]).select("a", F.col("name").alias("b")))

    members = regions.select(F.col("component").alias("region"), F.col("node").alias("id"))
    cells = _with_sets(_marked(docs, members).join(members, "id").select("region", "id", "text"), shingle_words).where("octet_length(shingles) > 0")
    groups = connected_components(_region_links(cells, percent, root))

    named = described.join(classes.select("size", "low", "high", "name"), ["size", "low", "high"], "left")
    return named.join(groups, F.col("name") == F.col("node"), "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "name", "id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at least 85 hundredths in common."""
    return near_duplicates(load(spark, tables, "documents"), shingle_words=4, percent=85)
