"""Byte-level BPE with Spark's higher-order functions.

Texts are split into pieces.  A fold over each different piece's bytes merges, step by step, the neighbours whose
union has the lowest rank; the ranks are a map in a one-row table.  Widespread pieces are encoded once for all texts, rare
ones once in each group of texts that has them.  Decoding looks the ids up in the reverse of that map and concatenates the binary pieces.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from migrascope.llm.pieces import distinct_pieces, gather, piece_hashes, split_pieces
from migrascope.llm.text import slices, utf8
from migrascope.sources.tables import load, scratch_dir

#: The rank map is kept in so many small maps, because Spark searches a map from its first entry.
BUCKETS = 1 << 15
NO_RANK = (1 << 31) - 1
#: Bytes of text whose different pieces are encoded together.
GROUP_BYTES = 4 << 20
#: Pieces of documents put together at once.
PLACED_PIECES = 200_000
#: Bytes of text searched for different pieces at once.
SCAN_BYTES = 2 << 20
#: Pieces that are encoded once and sent to every task; about 40 bytes each.
COMMON_PIECES = 1_000_000
#: Longer pieces are merged outside of the fold.
LONG_PIECE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _held(spark: SparkSession, value: list, kind: pa.DataType) -> Column:
    """``value`` for every row, read once for each query.

    A literal would be spelled out in each description of a plan, and the driver keeps those of all queries.
    """
    return spark.createDataFrame(pa.table({"held": pa.array([value], kind)})).scalar()


class RankMap:
    """Ranks as a column; bytes are written as the characters of the same numbers, so pieces are strings."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
        for token, rank in ranks.items():
            name = token.decode("latin-1")
            buckets[xxhash.xxh64_intdigest(name.encode(), 42) % BUCKETS][name] = rank
        self.buckets = _held(spark, [list(b.items()) for b in buckets], pa.list_(pa.map_(pa.string(), pa.int32())))

    def encode(self, pieces: Column, buckets: Column) -> Column:
        """Ids of every piece: array of arrays of int.  ``buckets`` is a column with the value of :attr:`buckets`.

        A fold joins, step by step, the leftmost neighbours whose union has the lowest rank.  The map is bound to a
        name once, because rows would carry a copy of it if it were mentioned again.
        """

        def with_table(table: Column) -> Column:
            def rank(part: Column) -> Column:
                place = F.xxhash64(part).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
                return F.coalesce(F.get(table, place)[part], F.lit(NO_RANK))

            def step(state: Column, _: Column) -> Column:
                parts = state["parts"]
                unions = F.transform(F.slice(parts, 2, F.size(parts)), lambda part, i: F.concat(F.get(parts, i), part))

                def join(k: Column) -> Column:
                    return F.concat(F.slice(parts, 1, k - 1), F.array(F.concat(F.get(parts, k - 1), F.get(parts, k))), F.slice(parts, k + 2, F.size(parts)))

                def merge(ranks: Column) -> Column:
                    lowest = F.array_min(ranks)
                    done = F.coalesce(lowest == NO_RANK, F.lit(True))
                    joined = _let(F.array_position(ranks, lowest).cast("int"), join)
                    return F.struct(F.when(done, parts).otherwise(joined).alias("parts"), done.alias("done"))

                return F.when(state["done"], state).otherwise(_let(F.transform(unions, rank), merge))

            def encode(piece: Column) -> Column:
                steps = F.sequence(F.lit(1), F.greatest(F.length(piece) - 1, F.lit(1)))
                start = F.struct(F.split(piece, "").alias("parts"), (F.length(piece) < 2).alias("done"))
                return F.aggregate(steps, start, step, lambda state: F.transform(state["parts"], rank))

            return F.transform(pieces, encode)

        return _let(buckets, with_table)


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Tokens of a long piece, by the same merges; neighbours wait in a heap, so time grows little faster than length."""
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    waiting: list[tuple[int, int, bytes]] = []

    def offer(left: int) -> None:
        if left >= 0 and after[left] < len(parts):
            union = parts[left] + parts[after[left]]
            if union in ranks:
                heapq.heappush(waiting, (ranks[union], left, union))

    for i in range(len(parts)):
        offer(i)
    while waiting:
        _, left, union = heapq.heappop(waiting)
        right = after[left]
        if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != union:
            continue  # one of the two was merged with another neighbour
        parts[left], parts[right] = union, None
        after[left] = after[right]
        if after[right] < len(parts):
            before[after[right]] = left
        offer(before[left])
        offer(left)
    return [part for part in parts if part is not None]


@dataclass
class Pieces:
    """Encoded pieces, one after another: the number of ids of each, all ids, the lengths of what they spell, and its bytes."""

    id_sizes: np.ndarray
    ids: np.ndarray
    spelled_sizes: np.ndarray
    spelled: np.ndarray


#: The same as columns; pieces have at most :data:`LONG_PIECE` bytes, so their sizes are short numbers.
PACKED = {"id_sizes": np.uint16, "ids": np.uint32, "spelled_sizes": np.uint16, "spelled": np.uint8}


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)


def shrink(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed: first the lowest byte of all, then the next, because the upper ones are mostly zero."""
    return pa.compress(numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unshrink(data: bytes) -> np.ndarray:
    """The numbers that :func:`shrink` got."""
    planes = pa.input_stream(pa.py_buffer(data), compression="zstd").read()
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0]


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of :data:`PACKED` columns for each batch of encoded pieces (ids, bytes that they spell)."""
    for batch in batches:
        coded, spelled = batch.columns
        numbers = (pa.compute.list_value_length(coded), coded.flatten(), pa.compute.binary_length(spelled))
        columns = [n.to_numpy(zero_copy_only=False).astype(kind).tobytes() for n, kind in zip(numbers, PACKED.values())]
        yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in (*columns, b"".join(spelled.to_pylist()))], [*PACKED])


def unpack(table: pa.Table) -> Pieces:
    """The pieces of all rows that :func:`pack` made."""
    return Pieces(*(np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in PACKED.items()))


class _Coder:
    """Encoding and decoding of pieces as columns."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        self.ranks = RankMap(spark, ranks)
        self.tokens = _held(spark, [t.decode("latin-1") for t, _ in sorted(ranks.items(), key=lambda x: x[1])], pa.list_(pa.string()))

    def code(self, rows: DataFrame) -> DataFrame:
        """Add ``coded`` (ids of every piece) and ``spelled`` (their bytes) to rows with ``pieces``.

        Higher-order functions take no subqueries, so the tables are named first.  Each name is used once, so Spark
        puts the table in its place and no row carries a copy.
        """
        held = rows.withColumns({"held_ranks": self.ranks.buckets, "held_tokens": self.tokens})
        spell = lambda tokens, ids: F.encode(F.array_join(F.transform(ids, lambda i: F.get(tokens, i)), ""), "ISO-8859-1")

        def both(tokens: Column) -> Column:
            coded = self.ranks.encode(F.col("pieces"), F.col("held_ranks"))
            return _let(coded, lambda coded: F.struct(coded.alias("coded"), F.transform(coded, lambda ids: spell(tokens, ids)).alias("spelled")))

        return held.select(*rows.columns, _let(F.col("held_tokens"), both).alias("both")).select(*rows.columns, "both.*")


def _common_pieces(docs: DataFrame, coder: _Coder) -> Pieces:
    """Pieces that several tasks meet, encoded once: at most :data:`COMMON_PIECES`, the most widespread ones.

    All others are encoded where they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for part in _slices(batch, SCAN_BYTES):
                data, cuts, _ = split_pieces(part.column(1))
                hashes, first, _ = distinct_pieces(data, cuts)
                new = ~_places(seen, hashes)[1]
                if len(seen) > COMMON_PIECES:
                    seen = seen[:0]
                seen = np.sort(np.concatenate((seen, np.sort(hashes[new]))), kind="stable")  # two sorted runs
                first = first[new & (np.diff(cuts)[first] <= LONG_PIECE)]
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([raw[cuts[i] : cuts[i + 1]].decode("latin-1") for i in first], pa.string())], ["piece"])

    spark = docs.sparkSession
    root = scratch_dir(spark, "pieces")
    met = docs.mapInArrow(run, "piece string").groupBy("piece").agg(F.count("*").alias("tasks")).where("tasks > 1")
    met.write.parquet(f"{root}/met")
    met = spark.read.parquet(f"{root}/met")
    least, total = None, 0
    for row in met.groupBy("tasks").count().orderBy(F.desc("tasks")).toLocalIterator():
        total += row["count"]
        if total > COMMON_PIECES:
            break
        least = row.tasks
    wanted = met.where(F.col("tasks") >= least) if least else met.limit(0)
    # Each task unpacks the rank map, so there are no more of them than can run at once.
    rows = wanted.repartition(spark.sparkContext.defaultParallelism, "piece").select(F.array("piece").alias("pieces"))
    schema = ", ".join(f"{name} binary" for name in PACKED)
    coded = coder.code(rows).select(F.get("coded", F.lit(0)).alias("coded"), F.get("spelled", F.lit(0)).alias("spelled"))
    coded.mapInArrow(pack, schema).write.parquet(f"{root}/coded")
    return unpack(spark.read.schema(schema).parquet(f"{root}/coded").toArrow())


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch (id, text) with about ``size`` bytes of text; a longer text is a part of its own."""
    _, offsets = utf8(batch.column(1))
    for first, last in slices(offsets, size):
        yield batch.slice(first, last - first)


def _places(held: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in the ascending ``held``, and whether it is there."""
    if not len(held):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(held, hashes), len(held) - 1)
    return at, held[at] == hashes


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id", measures: dict[str, Callable] | None = None) -> DataFrame:
    """(key, token_ids, decoded) of every row: the ids of its text, and the bytes that decoding them gives.

    ``token_ids`` is binary: 4-byte little-endian numbers.  Whole texts are encoded, each match of the split
    pattern by itself and without special tokens; null and empty texts have no ids.  Every row gives a row,
    repeated or not.  ``ranks`` must hold all single bytes.  Pieces of over 256 bytes, which a fold would copy at
    every merge, are merged in the task.  ``measures`` adds string columns made from an Arrow array of ``token_ids``.
    """
    spark, measures = docs.sparkSession, measures or {}
    coder = _Coder(spark, ranks)
    plain = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pieces = _common_pieces(plain, coder)
    hashes = piece_hashes(pieces.spelled, _ends(pieces.spelled_sizes))
    order = np.argsort(hashes)
    known, common = spark.sparkContext.broadcast((hashes[order], order.astype(np.int32))), spark.sparkContext.broadcast(pieces)
    known_ranks = spark.sparkContext.broadcast(ranks)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups of rows: which piece stands where, and the different pieces that are not common ones."""
        known_hashes, known_places = known.value
        for batch in batches:
            for part in _slices(batch, GROUP_BYTES):
                data, cuts, rows = split_pieces(part.column(1))
                hashes, first, places = distinct_pieces(data, cuts)
                at, held = _places(known_hashes, hashes)
                kind = np.where(np.diff(cuts)[first] > LONG_PIECE, -1, held.astype(int))
                raw = data.tobytes()
                piece = lambda i: raw[cuts[i] : cuts[i + 1]]
                # Common pieces come first, then the others, then the long ones.
                order = np.argsort(-kind, kind="stable")
                places = np.argsort(order)[places]
                values = [
                    part.column(0).to_pylist(), rows.astype(np.int64).tobytes(), shrink(places), shrink(known_places[at[order[kind[order] == 1]]]),
                    [piece(i).decode("latin-1") for i in first[order[kind[order] == 0]]], [piece(i) for i in first[order[kind[order] == -1]]],
                ]
                kinds = [pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], ["ids", "rows", "places", "common", "pieces", "long"])

    groups = plain.mapInArrow(group, "ids array<long>, rows binary, places binary, common binary, pieces array<string>, long array<binary>")
    # The shuffle ends the tasks that split texts before others put ids in place, so a task needs one Python worker, not two.
    sizes = F.transform("coded", lambda ids: F.size(ids).cast("short"))
    coded = coder.code(groups).select("ids", "rows", "places", "common", F.flatten("coded").alias("coded"), sizes.alias("sizes"), "spelled", "long").repartition("ids")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = common.value
        word_ends, word_spelled_ends = _ends(words.id_sizes), _ends(words.spelled_sizes)
        for batch in batches:
            for at in range(batch.num_rows):
                ids, coded, coded_sizes, spelled = (batch.column(c).slice(at, 1).flatten() for c in (0, 4, 5, 6))
                rows = np.frombuffer(batch.column(1)[at].as_py(), np.int64)
                places, used = (unshrink(batch.column(c)[at].as_py()) for c in (2, 3))
                values, ends = gather(words.ids, word_ends, used)
                plain, plain_ends = gather(words.spelled, word_spelled_ends, used)
                long = [merge_long(p, known_ranks.value) for p in batch.column(7)[at].as_py()]
                more = [known_ranks.value[t] for tokens in long for t in tokens]
                values = np.concatenate((values, coded.to_numpy(zero_copy_only=False).astype(np.uint32), np.array(more, np.uint32)))
                sizes = np.concatenate((np.diff(ends), coded_sizes.to_numpy(zero_copy_only=False), [len(t) for t in long])).astype(np.int64)
                texts = [*spelled.to_pylist(), *(b"".join(tokens) for tokens in long)]
                plain = np.concatenate((plain, np.frombuffer(b"".join(texts), np.uint8)))
                value_ends, plain_ends = _ends(sizes), _ends(np.concatenate((np.diff(plain_ends), np.fromiter(map(len, texts), np.int64, len(texts)))))
                for first, last in slices(rows, PLACED_PIECES):
                    part = rows[first : last + 1] - rows[first]
                    here = places[rows[first] : rows[last]]
                    columns = [ids.slice(first, last - first)]
                    for table, ends in ((values, value_ends), (plain, plain_ends)):
                        found, cuts = gather(table, ends, here)
                        columns.append(pa.array([found[cuts[a] : cuts[b]].tobytes() for a, b in zip(part, part[1:])], pa.binary()))
                    yield pa.RecordBatch.from_arrays([*columns, *(measure(columns[1]) for measure in measures.values())], [key, "token_ids", "decoded", *measures])

    return coded.mapInArrow(assemble, ", ".join([f"`{key}` long, token_ids binary, decoded binary", *(f"{name} string" for name in measures)]))


def _digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of the decimal ids joined by commas."""
    spelled = (",".join(map(str, np.frombuffer(i.as_py(), np.uint32).tolist())) for i in ids)
    return pa.array([hashlib.sha256(s.encode()).hexdigest() for s in spelled], pa.string())


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes.

    ``vocabulary`` is a file of ranks, by default the one for many languages in ``TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode_texts(load(spark, tables, "documents"), read_ranks(vocabulary), measures={"ids_sha256": _digest})
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
