"""Ranked lexical search: the documents that score highest for each query text.

A query looks only at its own terms, so two documents with the same counts of these terms and the same length
class score the same.  Documents are therefore reduced to bags (counts of the terms that queries use), equal
bags of equal length class are scored once, and the scores are then given to the bag's documents in ascending
order of their ids.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from migrascope.llm.pieces import gather
from migrascope.llm.terms import term_chunks, term_table
from migrascope.llm.text import slices
from migrascope.sources.tables import load, scratch_dir

TERMS = term_table(digits=True)
#: Documents returned for each query text.
TOP = 10
#: Bytes of query text searched for in one pass over the documents; more queries take more passes.
QUERY_BYTES = 8 << 20
#: Scores worked on at once by a task.
CELLS = 2 << 20
NO_ID = -(1 << 63)


def _query_blocks(queries: DataFrame) -> Iterator[dict[int | None, set[bytes]]]:
    """Terms of each query, in blocks of bounded size; rows with equal ids are one query."""
    block: dict[int | None, set[bytes]] = {}
    size = 0
    for row in queries.orderBy("id").toLocalIterator():
        if size > QUERY_BYTES and row.id not in block:
            yield block
            block, size = {}, 0
        block.setdefault(row.id, set()).update(t for part in term_chunks(row.text, TERMS) for t in part)
        size += len(row.text or "")
    if block:
        yield block


def _bags(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(id, n, bag) of every document: its number of terms, and the counted ones as pairs of 4-byte numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bags = [], []
            for text in batch.column(1):
                counts: Counter[bytes] = Counter()
                for part in term_chunks(text.as_py(), TERMS):
                    counts.update(part)
                sizes.append(counts.total())
                bag = sorted((numbers[t], counts[t]) for t in counts.keys() & numbers.keys())
                bags.append(np.array(bag, np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())], ["id", "n", "bag"])

    return docs.mapInArrow(run, "id long, n long, bag binary")


def _frequencies(bags: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each counted term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            data = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32)
            held += np.bincount(data[::2], minlength=terms)
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "held"])

    found = np.zeros(terms, np.int64)
    for row in bags.select("bag").mapInArrow(run, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toLocalIterator():
        found[row.term] = row.held
    return found


def _score(classes: DataFrame, queries: list[int | None], uses: list[list[int]], weights: np.ndarray, top: int) -> DataFrame:
    """(query, id, score): the best documents of each task for every query."""
    term = np.array([t for q in uses for t in q], np.int64)
    order = np.argsort(term, kind="stable")
    asking = np.repeat(np.arange(len(uses)), [len(q) for q in uses])[order]
    starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
    n = len(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((3, 0), np.int64)  # query, score, id
        least = np.ones(n, np.int64)
        for batch in batches:
            lengths = np.array([len(b.as_py()) // 8 for b in batch.column(1)], np.int64)
            data = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).astype(np.int64)
            terms, counts = data[::2], data[1::2]
            value = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(batch.column(0).to_numpy(), lengths)))
            bounds = np.append(0, np.cumsum(lengths))
            members = batch.column(2)
            ids = members.flatten().fill_null(NO_ID).to_numpy()
            places = np.append(0, np.cumsum(pa.compute.list_value_length(members).to_numpy()))
            work = np.append(0, np.cumsum(np.diff(starts)[terms]))[bounds] + n * np.arange(len(bounds))
            for first, last in slices(work, CELLS):
                part = slice(bounds[first], bounds[last])
                query, ends = gather(asking, starts, terms[part])
                row = np.repeat(np.arange(last - first), lengths[first:last])
                scores = np.zeros((last - first) * n, np.int64)
                np.add.at(scores, np.repeat(row * n, np.diff(ends)) + query, np.repeat(value[part], np.diff(ends)))
                row, query = np.nonzero(scores.reshape(-1, n) >= least)
                found, ends = gather(ids, places, first + row)
                times = np.diff(ends)
                kept = np.concatenate((kept, np.stack((np.repeat(query, times), np.repeat(scores[row * n + query], times), found))), 1)
                kept = kept[:, np.lexsort((kept[2], -kept[1], kept[0]))]
                rank = np.arange(kept.shape[1]) - np.searchsorted(kept[0], kept[0])
                last_one = kept[:, rank == top - 1]
                least[last_one[0]] = last_one[1]
                kept = kept[:, rank < top]
        names = pa.array(queries, pa.int64()).take(pa.array(kept[0]))
        yield pa.RecordBatch.from_arrays([names, pa.array(kept[2], mask=kept[2] == NO_ID), pa.array(kept[1])], ["query", "id", "score"])

    return classes.select("m", "bag", "ids").mapInArrow(run, "query long, id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, text: str = "text", key: str = "doc_id", query_key: str = "item_id", top: int = TOP) -> DataFrame:
    """(query_key, rank, key, score): the ``top`` documents for each row of ``queries``, best first.

    Scores are whole numbers: each query term that a document holds adds its weight times a share that grows
    with its count and falls with the document's length against the average.  Equal scores are ranked by
    ascending ``key``, missing keys first.  Null and empty texts hold no terms and are never returned, nor are
    documents without a term of the query; repeated documents each have a rank.  Queries with equal keys are
    one query with the terms of all its texts.  Empty tables give no rows, other columns play no part.
    """
    spark = docs.sparkSession
    root = scratch_dir(spark, "lexical")
    plain = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    best = spark.createDataFrame([], "query long, id long, score long")
    for number, block in enumerate(_query_blocks(queries.select(F.col(query_key).cast("long").alias("id"), F.col(text).alias("text")))):
        numbers = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
        _bags(plain, numbers).write.parquet(f"{root}/bags-{number}")
        bags = spark.read.parquet(f"{root}/bags-{number}")
        total = bags.agg(F.count_if(F.col("n") > 0).alias("N"), F.coalesce(F.sum("n"), F.lit(0)).alias("L")).first()
        if not numbers or not total.N:
            continue
        held = _frequencies(bags, len(numbers))
        weights = np.array([math.floor(1000 * math.log((2 * total.N + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)

        # Documents with equal bags and equal m are one class.  Only its first ids can be among the best ones.
        length = F.expr(f"10 + (90 * n * {total.N}L) div {total.L}L")
        rows = bags.where("octet_length(bag) > 0").select("id", length.alias("m"), "bag", F.xxhash64("bag").alias("mark"))
        place = F.row_number().over(Window.partitionBy("mark", "m", "bag").orderBy("id"))
        first = rows.withColumn("place", place).where(F.col("place") <= top)
        classes = first.groupBy("mark", "m", "bag").agg(F.collect_list("id").alias("ids"), F.count_if(F.col("id").isNull()).alias("unnamed"))
        unnamed = F.array_repeat(F.lit(None).cast("long"), F.col("unnamed").cast("int"))
        uses = [sorted(numbers[t] for t in terms) for terms in block.values()]
        best = best.union(_score(classes.withColumn("ids", F.concat(unnamed, "ids")), list(block), uses, weights, top))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score")


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(load(spark, tables, "documents"), load(spark, tables, "benchmark"))
