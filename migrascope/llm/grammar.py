"""Token files compressed by a grammar of repeated pairs (Re-Pair).

Documents are encoded in ascending order of their id and written in shards.  In each shard the frequent pairs
of neighbouring ids are replaced by new symbols, again and again; the file holds the pairs (rules), the number
of ids that each symbol expands to, and the shortened sequence.  The expansion lengths tell which symbols
cover a wanted stretch of ids, so a reader expands only these.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zlib
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from migrascope.llm.pieces import distinct_pieces, gather, split_pieces
from migrascope.llm.text import slices, utf8
from migrascope.sources.tables import load, scratch_dir

#: Id that ends every document.
END = 2
#: First id of the symbols that stand for pairs.
FIRST_SYMBOL = 1 << 16
#: How often a pair must occur to be worth a rule.
LEAST = 64
#: Bits of the table that sorts out rare pairs before the others are counted exactly.
SIEVE_BITS = 20
#: Pairs put into that table at once.
SIEVED = 1 << 20
#: Ids in one block of a shard's file; each block has a grammar of its own.
BLOCK_IDS = 4 << 20
#: Different pieces whose ids a worker remembers.
KNOWN_PIECES = 1_000_000
#: Bytes of text encoded at once; a longer text is encoded by itself.
ENCODED_BYTES = 4 << 20


def _frequent(pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the pairs stand that occur ``least`` times or more, the kind of each, and all kinds with their counts."""
    bucket, met = np.empty(len(pairs), np.int32), np.zeros(1 << SIEVE_BITS, np.int64)
    for first in range(0, len(pairs), SIEVED):
        part = slice(first, first + SIEVED)
        bucket[part] = pairs[part].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SIEVE_BITS)
        met += np.bincount(bucket[part], minlength=len(met))
    at = np.flatnonzero((met >= least)[bucket]).astype(np.int32)
    del bucket
    kind, found = pd.factorize(pairs[at])
    kind = kind.astype(np.int32)
    counts = np.bincount(kind, minlength=len(found)).astype(np.int32)
    keep = counts[kind] >= least
    return at[keep], kind[keep], found, counts


def compress(ids: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules (n x 2 symbols), expansion lengths of all rules, and the sequence that expands to ``ids``.

    Each round gives a symbol to every pair that occurs ``least`` times or more, until there is none.  Where such
    pairs overlap, the more frequent one is replaced; the next round sees what is left.
    """
    sequence, rules, made = ids.astype(np.int64), [np.zeros((0, 2), np.int64)], 0
    while True:
        at, kind, found, counts = _frequent(sequence[:-1] << 32 | sequence[1:], least)
        if not len(at):
            break
        # A pair wins over its neighbours if it is more frequent, or as frequent and at an odd place.
        order = np.zeros(len(sequence) + 1, np.int32)
        order[at + 1] = counts[kind] << 1 | (at & 1)
        wins = (order[at + 1] > order[at]) & (order[at + 1] > order[at + 2])
        taken = at[wins]
        symbol, used = pd.factorize(kind[wins])
        sequence[taken] = FIRST_SYMBOL + made + symbol
        keep = np.ones(len(sequence), bool)
        keep[taken + 1] = False
        sequence = sequence[keep]
        rules.append(np.stack((found[used] >> 32, found[used] & 0xFFFFFFFF), 1))
        made += len(used)
    rules = np.concatenate(rules)
    return rules, _lengths(rules), sequence


def _lengths(rules: np.ndarray) -> np.ndarray:
    """Ids that each rule expands to; a rule names only ids and earlier rules."""
    lengths = [0] * len(rules)
    for i, pair in enumerate(rules.tolist()):
        lengths[i] = sum(lengths[s - FIRST_SYMBOL] if s >= FIRST_SYMBOL else 1 for s in pair)
    return np.array(lengths, np.int64)


def expand(rules: np.ndarray, lengths: np.ndarray, sequence: np.ndarray, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``end`` of a compressed sequence; only the symbols that cover them are expanded."""
    size = np.ones(len(sequence), np.int64)
    composed = sequence >= FIRST_SYMBOL
    size[composed] = lengths[sequence[composed] - FIRST_SYMBOL]
    ends = np.cumsum(size)
    end = int(ends[-1]) if end is None and len(ends) else end or 0
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    begin = int(ends[first - 1]) if first else 0
    # Each different symbol is expanded once, then its ids are copied to wherever it stands.
    place, used = pd.factorize(sequence[first:last])
    part = used.astype(np.int64)
    while (composed := part >= FIRST_SYMBOL).any():
        at = np.cumsum(composed + 1) - composed - 1
        wider = np.empty(len(part) + int(composed.sum()), np.int64)
        pairs = rules[part[composed] - FIRST_SYMBOL]
        wider[at[~composed]] = part[~composed]
        wider[at[composed]], wider[at[composed] + 1] = pairs[:, 0], pairs[:, 1]
        part = wider
    bounds = np.zeros(len(used) + 1, np.int64)
    bounds[1 + place] = size[first:last]
    return gather(part, np.cumsum(bounds), place)[0][start - begin : end - begin]


class _Encoder:
    """Ids of texts by a tokenizer file; the ids of different pieces are remembered up to a bound."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.known, self.offsets, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint16)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the ids before each row.  Pieces are encoded alone, as the tokenizer does."""
        data, cuts, rows = split_pieces(texts)
        hashes, first, places = distinct_pieces(data, cuts)
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        if new.any():
            raw = data.tobytes()
            pieces = [raw[cuts[i] : cuts[i + 1]].decode() for i in first[new]]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            sizes = np.concatenate((np.diff(self.offsets), np.fromiter(map(len, ids), np.int64, len(ids))))
            flat = np.concatenate((self.ids, np.array([i for part in ids for i in part], np.uint16)))
            known = np.concatenate((self.known, hashes[new]))
            order = np.argsort(known)
            self.ids, self.offsets = gather(flat, np.concatenate(([0], np.cumsum(sizes))), order)
            self.known = known[order]
        values, bounds = gather(self.ids, self.offsets, np.searchsorted(self.known, hashes)[places])
        return values, bounds[rows]


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


FILE = "shard int, first_id long, ids long, doc_ids binary, doc_ends binary, rules binary, lengths binary, sequence binary"


def write_token_files(docs: DataFrame, tokenizer: str, path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode ``docs`` in ascending order of ``key`` into compressed token files below ``path``; returns their rows.

    Every document ends with the id 2.  A row is a block of a shard: document ids and where their ids end in
    the block, as 8-byte numbers, and the block's rules, expansion lengths and sequence, as 4-byte numbers.
    Null and empty texts have only the end id, rows without a key come first, repeated rows are all written,
    and an empty table gives no blocks.  ``tokenizer`` must be readable on the executors.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        names: list[np.ndarray] = []
        held: list[np.ndarray] = []
        ends: list[np.ndarray] = []
        size = 0

        def block() -> pa.RecordBatch:
            rules, lengths, sequence = compress(np.concatenate(held))
            doc_ids, doc_ends = np.concatenate(names), np.concatenate(ends)
            binary = [doc_ids, doc_ends, rules.astype(np.uint32), lengths.astype(np.uint32), sequence.astype(np.uint32)]
            columns = [pa.array([int(doc_ids[0])]), pa.array([size]), *(pa.array([a.tobytes()], pa.binary()) for a in binary)]
            return pa.RecordBatch.from_arrays(columns, ["first_id", "ids", "doc_ids", "doc_ends", "rules", "lengths", "sequence"])

        for batch in batches:
            for first, last in slices(utf8(batch.column(1))[1], ENCODED_BYTES):
                part = batch.slice(first, last - first)
                values, bounds = encoder.encode(part.column(1))
                found = np.insert(values.astype(np.int32), bounds[1:], END)
                names.append(part.column(0).fill_null(-(1 << 63)).to_numpy().astype(np.int64))
                ends.append(size + bounds[1:] + np.arange(1, part.num_rows + 1))
                held.append(found)
                size += len(found)
                if size >= BLOCK_IDS:
                    yield block()
                    names, held, ends, size = [], [], [], 0
        if held:
            yield block()

    made = ordered.mapInArrow(blocks, FILE.partition(", ")[2])
    made.withColumn("shard", F.spark_partition_id()).write.parquet(path)
    return spark.read.schema(FILE).parquet(path)


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, token_ids) of every document in the files.

    ``start`` counts the ids of all documents before it; ``token_ids`` holds 4-byte little-endian numbers.
    """
    # One row for each block of several million ids: this running sum is small beside the files.
    before = Window.orderBy("shard", "first_id", "place").rowsBetween(Window.unboundedPreceding, -1)
    sized = files.select("shard", "first_id", F.xxhash64("doc_ids").alias("place"), "ids")
    starts = sized.withColumn("before", F.coalesce(F.sum("ids").over(before), F.lit(0))).drop("ids")
    placed = files.withColumn("place", F.xxhash64("doc_ids")).join(F.broadcast(starts), ["shard", "first_id", "place"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, ends = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["doc_ends"], np.int64)
                rules = np.frombuffer(row["rules"], np.uint32).astype(np.int64).reshape(-1, 2)
                lengths, sequence = (np.frombuffer(row[k], np.uint32).astype(np.int64) for k in ("lengths", "sequence"))
                ids = expand(rules, lengths, sequence).astype(np.uint32)
                starts = np.append(0, ends[:-1])
                for at in range(0, len(ends), 1000):
                    part = slice(at, at + 1000)
                    tokens = [ids[a:b].tobytes() for a, b in zip(starts[part], ends[part])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids[part], mask=doc_ids[part] == -(1 << 63)), pa.array(row["before"] + starts[part]),
                            pa.array(ends[part] - starts[part]), pa.array(tokens, pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "token_ids"],
                    )

    columns = placed.select("before", "doc_ids", "doc_ends", "rules", "lengths", "sequence")
    return columns.mapInArrow(read, "doc_id long, start long, n_tokens long, token_ids binary")


def document_token_files(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written to compressed token files and read back: place, length and checksum of their ids.

    ``tokenizer`` is a tokenizer file, by default the byte-level one in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(load(spark, tables, "documents"), tokenizer, scratch_dir(spark, "token_files") + "/files")
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
