"""Audit of sources: which sources of a language use its words unlike the others, and by which words.

A term's share in a group and in what it is compared with depend only on two counts.  Terms with the same two
counts form a cell: the divergence is worked out once for a cell, and only cells that reach the wanted ranks are
expanded into their terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from migrascope.llm.terms import term_chunks, term_table
from migrascope.sources.tables import load, scratch_dir

TERMS = term_table(digits=False)
#: A language keeps the terms that so many of its documents hold.
LEAST_DOCUMENTS = 3
#: Terms listed for each source of a language.
TERM_RANKS = 200
#: Different terms that a task counts before it hands its counts on.
HELD_TERMS = 300_000


def _counted(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs), summed over parts of the rows."""

    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in held.items():
            columns = [
                pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                pa.array(list(counts), pa.binary()).cast(pa.string()),
                pa.array(counts.values(), pa.int64()), pa.array([documents[t] for t in counts], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in range(3))):
                counts, documents = held[lang.as_py(), source.as_py()]
                seen: set[bytes] = set()
                for part in term_chunks(text.as_py(), TERMS):
                    counts.update(part)
                    seen.update(part)
                documents.update(seen)
            if sum(len(counts) for counts, _ in held.values()) > HELD_TERMS:
                yield from rows(held)
                held.clear()
        yield from rows(held)

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, count long, docs long")


def _share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a count in billionths, at least 1."""
    exact = "cast(1000000000 as decimal(10, 0)) * cast({0} + 1 as decimal(19, 0))".format(count)
    scaled = f"if({count} < 9000000000, 1000000000 * ({count} + 1) div ({total} + {terms}), {exact} div ({total} + {terms}))"
    return F.expr(f"1 + {scaled}")


def _divergence(p: str = "p", q: str = "q") -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def source_divergence(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in ``docs`` (lang, source, text).

    Part ``pair`` compares the source with each other source of its language, over all terms that at least three
    documents of the language hold; part ``term`` lists the 200 terms it uses most above the language's share.
    Null languages, sources and texts count as empty.  A source without terms still has rows for its pairs.
    Repeated rows count as often as they occur, an empty table gives no rows, other columns play no part.
    """
    spark = docs.sparkSession
    root = scratch_dir(spark, "divergence")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    plain = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # One row per kept term, with its count in every source that has it.
    counted = _counted(plain).groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = saved(
        counted.groupBy("lang", "term").agg(
            F.sum("count").alias("total"), F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "count"))).alias("uses")
        ).where(F.col("docs") >= LEAST_DOCUMENTS).select("lang", "term", "total", "uses"), "terms",
    )
    langs = terms.groupBy("lang").agg(F.count("*").alias("V"), F.sum("total").alias("lang_n"))
    uses = terms.select("lang", "term", "total", F.inline("uses"))
    # Terms with the same counts are alike in all that follows: cells carry how many there are.
    cells = saved(uses.groupBy("lang", "source", "count", "total").agg(F.count("*").alias("terms")), "cells")
    sums = cells.groupBy("lang", "source").agg(F.sum(F.col("count") * F.col("terms")).alias("n"), F.sum("terms").alias("used"))
    groups = saved(
        plain.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "used", "V", "lang_n"))), "groups",
    )
    result = _pairs(terms, cells, groups).unionByName(_terms(uses, cells, groups))
    return result.select("lang", "source", "part", "item", F.col("value").cast("long").alias("value"), "rank")


def _pairs(terms: DataFrame, cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of each source from each other one of its language.

    Cells are (count here, count there).  Only terms that both sources use are paired; the cells with a zero on one
    side follow from how many terms each source uses how often, less those that both use.
    """
    pair = ["lang", "source", "item"]
    pairs = groups.alias("a").join(groups.alias("b"), F.expr("a.lang = b.lang and a.source <> b.source")).select(
        "a.lang", "a.source", F.col("b.source").alias("item"), F.col("a.n").alias("n"), F.col("b.n").alias("item_n"), "a.V",
        (F.col("a.V") - F.col("a.used") - F.col("b.used")).alias("unused"),
    )
    unseen = pairs.where("V > 0").withColumn("p0", _share("0", "n", "V")).withColumn("q0", _share("0", "item_n", "V"))
    neither = unseen.select(*pair, F.col("unused").alias("terms"), _divergence("p0", "q0").alias("value"))

    both = _both(terms.groupBy("lang", "uses").agg(F.count("*").alias("terms"))).groupBy(*pair, "here", "there").agg(F.sum("terms").alias("terms"))
    both = both.join(unseen, pair).withColumn("p", _share("here", "n", "V")).withColumn("q", _share("there", "item_n", "V"))
    excess = _divergence() - _divergence("p", "q0") - _divergence("p0", "q") + _divergence("p0", "q0")

    counts = cells.groupBy("lang", "source", "count").agg(F.sum("terms").alias("terms"))
    one = unseen.join(counts, ["lang", "source"]).withColumn("p", _share("count", "n", "V"))
    here = F.struct("source", "item", _divergence("p", "q0").alias("value"))
    there = F.struct(F.col("item").alias("source"), F.col("source").alias("item"), _divergence("q0", "p").alias("value"))
    alone = one.select("lang", "terms", F.inline(F.array(here, there))).select(*pair, "terms", "value")

    # Summed in two halves, so that neither leaves the range of whole numbers.
    half = 1_000_000_000
    valued = both.select(*pair, "terms", excess.alias("value")).union(alone).union(neither)
    high, low = (F.sum(F.col("terms") * F.expr(f"value {sign} {half}L")).cast("decimal(20,0)") for sign in ("div", "%"))
    sums = valued.groupBy(*pair).agg((high * half + low).alias("value"))
    whole = pairs.select(*pair).join(sums, pair, "left").withColumn("value", F.coalesce("value", F.lit(0)))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return whole.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(order))


def _both(alike: DataFrame) -> DataFrame:
    """(lang, source, item, here, there, terms) for every two sources that use a term."""
    first = alike.where(F.size("uses") > 1).select("lang", "uses", "terms", F.explode("uses").alias("a"))
    two = first.select("lang", "terms", "a", F.explode("uses").alias("b")).where("a.source <> b.source")
    return two.select("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"), F.col("a.count").alias("here"), F.col("b.count").alias("there"), "terms")


def _terms(uses: DataFrame, cells: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms that each source uses most above its language's share."""
    group = ["lang", "source"]
    valued = cells.join(groups, group).withColumn("p", _share("count", "n", "V")).withColumn("q", _share("total", "lang_n", "V"))
    valued = valued.where("p > q").select(*group, "count", "total", "terms", _divergence().alias("value"))
    # Each value belongs to one term at least, so the wanted ranks lie within as many of the highest values.
    merged = valued.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
    order = Window.partitionBy(*group).orderBy(F.desc("value"))
    highest = merged.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TERM_RANKS)
    before = F.coalesce(F.sum("terms").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    reached = highest.withColumn("before", before).where(F.col("before") < TERM_RANKS).select(*group, "value")
    wanted = valued.join(reached, [*group, "value"]).select(*group, "count", "total", "value")
    rows = uses.join(wanted, [*group, "count", "total"]).select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "item")))
    return ranked.where(F.col("rank") <= TERM_RANKS)


def document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of all sources of the documents."""
    return source_divergence(load(spark, tables, "documents"))
