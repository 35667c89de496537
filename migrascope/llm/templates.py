"""Benchmark decontamination that also finds re-parameterised questions.

Texts are brought to templates: numbers, names and units become typed placeholders.  Windows of template
tokens are hashed and joined between documents and benchmark items; where they meet, the placeholders'
values are compared.  A copy keeps its values, a re-parameterised question swaps each value for the same
other one throughout, and a chance meeting of templates does neither.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from migrascope.llm.text import mix, range_hashes, slices, token_ranges, utf8
from migrascope.sources.tables import load

#: Template tokens in a window, and how many of them must be plain words.
WINDOW = 8
PLAIN = 5
#: Words that an item without a window must have to be looked for inside of longer texts.
PHRASE = 4
#: Share of an item's windows that a document must hold to count as contaminated by it.
COVERAGE = 0.5
#: Share of the meeting placeholders whose values must follow one consistent exchange.
CONSISTENT = 0.8
#: Bits of the filter that documents are sifted with before the join; its size is the same for any benchmark.
FILTER_BITS = 24

NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
#: Units of measure, time and money that follow a number.
UNITS = (
    "mm cm m km in ft yd mi mile miles metre metres meter meters inch inches foot feet mg g kg t gram grams "
    "kilogram kilograms lb lbs oz pound pounds ounce ounces ml l litre litres liter liters gallon gallons s sec "
    "second seconds min minute minutes h hr hour hours day days week weeks month months year years km/h mph "
    "percent dollar dollars cent cents euro euros usd eur"
).split()


def _templates(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice: first row, row bounds, template tokens, their values, and whether each is a plain word.

    Neighbouring placeholders of one type are one token, so 3.5 and 12 are both one number.
    """
    units = np.sort([range_hashes(np.frombuffer(u.encode(), np.uint8), np.array([0]), np.array([len(u)]))[0] for u in UNITS])
    data, offsets = utf8(column)
    for first, last in slices(offsets):
        part = offsets[first : last + 1]
        raw, part = data[part[0] : part[-1]], part - part[0]
        values, starts, ends, bounds = token_ranges(raw, part)
        hashes = range_hashes(values, starts, ends)
        head = raw[starts]
        digit = (head >= 48) & (head <= 57)
        capital = (head >= 65) & (head <= 90)
        stops = np.concatenate(([0], np.cumsum(np.isin(raw, np.frombuffer(b".!?\n:", np.uint8)))))
        begins = np.ones(len(starts), bool)
        begins[1:] = stops[starts[1:]] > stops[ends[:-1]]
        begins[bounds[:-1][bounds[:-1] < len(begins)]] = True
        after_number = np.zeros(len(starts), bool)
        after_number[1:] = digit[:-1]
        at = np.minimum(np.searchsorted(units, hashes), len(units) - 1)
        kind = np.zeros(len(starts), np.uint64)
        kind[capital & ~begins] = NAME
        kind[after_number & (units[at] == hashes)] = UNIT
        kind[digit] = NUMBER
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        keep = np.ones(len(starts), bool)
        keep[1:] = (kind[1:] == 0) | (kind[1:] != kind[:-1]) | (row[1:] != row[:-1])
        groups = np.flatnonzero(keep)
        order = np.arange(len(starts), dtype=np.uint64) - np.repeat(groups, np.diff(np.append(groups, len(starts)))).astype(np.uint64)
        value = np.add.reduceat(mix(hashes + order), groups) if len(groups) else hashes
        tokens = np.where(kind == 0, hashes, kind)[groups]
        yield first, np.searchsorted(groups, bounds), tokens, value, (kind == 0)[groups]


def _windows(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice: row, place in the text, hash and placeholder values (``WINDOW`` columns, 0 for words) of each window."""
    for first, bounds, tokens, values, plain in _templates(column):
        counts = np.maximum(np.diff(bounds) - WINDOW + 1, 0)
        row = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(row)) + (bounds[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])))[row]
        total = np.concatenate(([0], np.cumsum(plain)))
        good = total[at + WINDOW] - total[at] >= PLAIN
        row, at = row[good], at[good]
        hashes = np.zeros(len(at), np.uint64)
        for k in range(WINDOW):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + tokens[at + k]
        yield first + row, at - bounds[row], mix(hashes), np.where(plain, np.uint64(0), values)[at[:, None] + np.arange(WINDOW)]


def template_windows(rows: DataFrame, key: str, text: str, sieve: np.ndarray | None = None) -> DataFrame:
    """(key, at, window, slots) of each template window: its first token's number, its hash and its placeholders' values.

    With ``sieve``, a table of bits, only windows whose bit is set are returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, at, hashes, slots in _windows(batch.column(1)):
                if sieve is not None:
                    hit = _sifted(hashes, sieve)
                    row, at, hashes, slots = row[hit], at[hit], hashes[hit], slots[hit]
                filled = slots != 0
                lists = pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum(filled.sum(1)))).astype(np.int32), pa.array(slots[filled].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(at.astype(np.int64)), pa.array(hashes.view(np.int64)), lists],
                    ["key", "at", "window", "slots"],
                )

    return rows.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        run, "key long, at long, window long, slots array<long>"
    )


def phrases(rows: DataFrame, key: str, text: str, lengths: list[int] | None = None, sieve: np.ndarray | None = None) -> DataFrame:
    """(key, length, window) of each run of ``lengths`` words, with its hash; without lengths, of each text as a whole.

    Values count here as they are written.  Runs of fewer than :data:`PHRASE` words say too little: they are given only
    where they are the whole text.  With ``sieve``, only runs whose bit is set are returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in slices(offsets):
                part = offsets[first : last + 1]
                values, starts, ends, bounds = token_ranges(data[part[0] : part[-1]], part - part[0])
                words, counts = range_hashes(values, starts, ends), np.diff(bounds)
                row, at = np.repeat(np.arange(len(counts)), counts), np.arange(len(words))
                runs = []
                for length in lengths or [0]:
                    size = np.full(len(at), length) if length else counts[row]
                    whole = (at == bounds[row]) & (size == counts[row])
                    good = (at + size <= bounds[row + 1]) & (whole | ((size >= PHRASE) & (length > 0)))
                    runs.append((row[good], at[good], size[good]))
                row, at, size = (np.concatenate(c) for c in zip(*runs))
                hashes = range_hashes(words, at, at + size)
                if sieve is not None:
                    hit = _sifted(hashes, sieve)
                    row, size, hashes = row[hit], size[hit], hashes[hit]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row)), pa.array(size.astype(np.int64)), pa.array(hashes.view(np.int64))],
                    ["key", "length", "window"],
                )

    return rows.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(run, "key long, length long, window long")


def _sifted(hashes: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set in a bit table."""
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return (sieve[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _sieve(windows: DataFrame) -> np.ndarray:
    """Bit table of the benchmark's windows: at most 2 MB reach the driver, however large the benchmark."""
    place = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    words = windows.groupBy((place / 8).cast("int").alias("at")).agg(F.bit_or(F.pow(F.lit(2), place % 8).cast("int")).alias("bits"))
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in words.toLocalIterator():
        table[row["at"]] = row["bits"]
    return table


def _occurrences(met: DataFrame) -> DataFrame:
    """``met`` once for each stretch of the document that may be one occurrence of the item, named in ``part``.

    Windows of one occurrence start equally far from their places in the item, or nearly so if words were put
    in or left out.  These distances are cut into ranges of growing width, each also shifted by half of it; the
    widest holds the item's length.  The whole document, part (0, 0, 0), is one more stretch.
    """
    widths = F.transform(F.sequence(F.lit(0), F.ceil(F.log(4.0, "span")).cast("int")), lambda k: F.pow(F.lit(4), k).cast("long"))
    wide = met.withColumn("width", F.explode(F.concat(F.array(F.lit(0).cast("long")), widths)))
    placed = wide.withColumn("shift", F.explode(F.array_distinct(F.array(F.lit(0).cast("long"), F.floor(F.col("width") / 2)))))
    place = F.when(F.col("width") > 0, F.floor((F.col("at") - F.col("item_at") + F.col("shift")) / F.col("width"))).otherwise(0)
    return placed.withColumn("part", F.struct("width", "shift", place.alias("place")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that hold benchmark items (item_id, text): (doc_id, item_id, coverage, changed_values).

    ``coverage`` is the share of the item's template windows that the document has; ``changed_values`` tells
    whether placeholders were given other values where the document holds most of the item.  A document is
    reported for an item when it, or one occurrence in it, covers half of the windows with consistent values:
    an item may stand there several times, each time with values of its own.  Items too short for a window, or made
    mostly of values, are found word for word: in any text if they have four words or more, else only in texts that
    say nothing else.  Null and empty texts match nothing; repeated rows count once; rows without an id are left out.
    """
    items = template_windows(benchmark, "item_id", "text").where("key is not null").distinct()
    held = template_windows(docs, key, text, _sieve(items)).where("key is not null").distinct()
    items = items.withColumnsRenamed({"key": "item_id", "at": "item_at", "slots": "item_slots"})
    size = items.groupBy("item_id").agg(
        F.count_distinct("window").alias("windows"), (F.max("item_at") - F.min("item_at") + WINDOW).alias("span")
    )
    met = held.join(items, "window").join(size, "item_id")
    part = ["key", "item_id", "windows", "part"]
    met = _occurrences(met).select(*part, "window", "item_slots", "slots").distinct()
    enough = F.col("met") >= COVERAGE * F.col("windows")
    pairs = met.groupBy(*part).agg(F.count_distinct("window").alias("met")).where(enough)

    # Each value of the item should be exchanged for one value only: the commonest partner counts as right.
    slots = met.select(*part, F.explode(F.arrays_zip("item_slots", "slots")).alias("slot"))
    exchange = slots.groupBy(*part, "slot.item_slots", "slot.slots").count()
    values = exchange.groupBy(*part, "item_slots").agg(
        F.sum("count").alias("all"), F.max("count").alias("right"),
        F.max(F.col("slots") != F.col("item_slots")).alias("changed"),
    )
    checked = values.groupBy(*part).agg((F.sum("right") / F.sum("all")).alias("consistent"), F.max("changed").alias("changed"))
    found = pairs.join(checked, part, "left").withColumn("changed", F.coalesce("changed", F.lit(False)))
    whole = F.max(F.when(F.col("part.width") == 0, F.col("met")))
    good = F.coalesce("consistent", F.lit(1.0)) >= CONSISTENT
    # Of the consistent stretches, the one that covers most tells about the values; of equal ones, an unchanged one.
    changed = F.min_by("changed", F.when(good, F.struct(-F.col("met"), "changed")))
    by_windows = (
        found.groupBy("key", "item_id", "windows").agg(whole.alias("met"), changed.alias("changed_values"), F.max(good).alias("good"))
        .where("good")
        .select(F.col("key").alias("doc_id"), "item_id", (F.col("met") / F.col("windows")).alias("coverage"), "changed_values")
    )
    short = phrases(benchmark, "item_id", "text").where("key is not null").withColumnRenamed("key", "item_id").distinct()
    short = short.join(size, "item_id", "left_anti")
    lengths = sorted(r["length"] for r in short.select("length").distinct().collect())
    if not lengths:
        return by_windows
    said = phrases(docs, key, text, lengths, _sieve(short)).where("key is not null").distinct().join(short, ["length", "window"])
    return by_windows.union(said.select("key", "item_id", F.lit(1.0), F.lit(False)).distinct())


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, word for word or with other numbers, names and units."""
    return find_contamination(load(spark, tables, "documents"), load(spark, tables, "benchmark"))
