"""Toxicity scores by a factorization machine over hashed terms.

A text's terms are the hashes of its words and of their first letters, which catches inflected forms.  The
terms that best tell toxic from other texts are found by counting over the labelled rows; the machine learns
a weight for each of them and a small vector whose products weigh every pair, so an insult can count for
more beside a mention of a group than either does alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from migrascope.llm.text import range_hashes, slices, token_ranges, utf8
from migrascope.sources.tables import load

#: Labelled rows that the machine is fitted on, at most: those with the smallest hash of their id.
FIT_ROWS = 20_000
#: Terms that the machine knows.
TERMS = 1024
STEM_BYTES = 5
FACTORS = 8
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.7


@dataclass(frozen=True)
class FactorizationMachine:
    """Sorted term hashes with a weight and a factor vector each."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, present: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of a 0/1 matrix of terms."""
        sums = present @ self.factors
        pairs = (sums**2 - present @ self.factors**2).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + present @ self.weights + pairs, -30, 30)))


def fit_machine(terms: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, steps: int = 600) -> FactorizationMachine:
    """Fit by Adam on random batches; ``rows`` hold the places in ``terms`` that each text has."""
    pick = np.random.default_rng(7)
    share = (labels.sum() + 1) / (len(labels) + 2)
    theta = {
        "bias": np.array([np.log(share / (1 - share))]),
        "weights": np.zeros(len(terms)),
        "factors": pick.normal(0, 0.01, (len(terms), FACTORS)),
    }
    first = {k: np.zeros_like(v) for k, v in theta.items()}
    second = {k: np.zeros_like(v) for k, v in theta.items()}
    for step in range(1, steps + 1 if len(rows) and len(terms) else 1):
        batch = pick.integers(0, len(rows), min(1024, 4 * len(rows)))
        x = np.zeros((len(batch), len(terms)))
        for i, b in enumerate(batch):
            x[i, rows[b]] = 1
        machine = FactorizationMachine(terms, theta["bias"][0], theta["weights"], theta["factors"])
        error = (machine.score(x) - labels[batch]) / len(batch)
        slope = {
            "bias": np.array([error.sum()]),
            "weights": error @ x + 1e-6 * theta["weights"],
            "factors": x.T @ (error[:, None] * (x @ theta["factors"])) - (error @ x)[:, None] * theta["factors"] + 1e-5 * theta["factors"],
        }
        for k, g in slope.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            theta[k] = theta[k] - 0.03 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine(terms, float(theta["bias"][0]), theta["weights"], theta["factors"])


def text_terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed terms of a string column in slices: the terms, and the number of terms before each row."""
    data, offsets = utf8(column)
    for begin, end in slices(offsets):
        part = offsets[begin : end + 1]
        values, starts, ends, bounds = token_ranges(data[part[0] : part[-1]], part - part[0])
        stems = np.minimum(ends, starts + STEM_BYTES)
        both = np.stack((range_hashes(values, starts, ends), ~range_hashes(values, starts, stems)), 1)
        yield both.reshape(-1), 2 * bounds


def _known(terms: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are known terms, and their places."""
    at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
    hit = terms[at] == hashes if len(terms) else np.zeros(len(hashes), bool)
    return np.flatnonzero(hit), at[hit]


def _map_text(rows: DataFrame, run, schema: str) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from run(batch)

    return rows.mapInArrow(each, schema)


def learn_toxicity(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> FactorizationMachine:
    """Fit a machine on rows of (id, text, label): label 1 is toxic, 0 is not, null is left out.

    At most ``fit_rows`` rows are used.  Without rows of both labels every text scores the share of label 1.
    """
    rows = labelled.where("label is not null").select("text", F.col("label").cast("int"))

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        labels, row = batch.column(1).to_numpy(), 0
        for hashes, bounds in text_terms(batch.column(0)):
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            fresh = np.ones(len(hashes), bool)
            fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            hashes, label = hashes[fresh], labels[row + owner[fresh]]
            terms, first = np.unique(hashes, return_index=True)
            totals = np.diff(np.append(first, len(hashes)))
            toxic = np.add.reduceat(label, first) if len(first) else first
            row += len(bounds) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms.view(np.int64)), pa.array(totals.astype(np.int64)), pa.array(toxic.astype(np.int64))],
                ["term", "texts", "toxic"],
            )

    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    expected = F.col("texts") * F.lit(toxic / max(total, 1))
    chosen = (
        _map_text(rows, count, "term long, texts long, toxic long")
        .groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where("texts >= 3")
        .orderBy(-F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1), "term")
        .limit(TERMS).select("term").collect()
    )
    terms = np.sort(np.array([r.term for r in chosen], np.int64).view(np.uint64))

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found: list[list[int]] = []
        for hashes, bounds in text_terms(batch.column(0)):
            place, term = _known(terms, hashes)
            cuts = np.searchsorted(place, bounds)
            found += [np.unique(term[a:b]).tolist() for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["found", "label"])

    encoded = _map_text(rows, encode, "found array<int>, label int").limit(fit_rows).collect()
    return fit_machine(terms, [np.array(r.found, int) for r in encoded], np.array([r.label for r in encoded], float))


def score_toxicity(rows: DataFrame, machine: FactorizationMachine, text: str = "text", output: str = "score") -> DataFrame:
    """``rows`` with the probability that ``text`` is toxic in a last column ``output``.

    Whole texts count; null and empty texts get the score of a text without known terms.  A column already
    named ``output`` is replaced.
    """
    kept = [c for c in rows.columns if c != output]
    rows = rows.select(*(F.col(f"`{c}`") for c in kept))

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        scores = [np.zeros(0)]
        for hashes, bounds in text_terms(batch.column(kept.index(text))):
            place, term = _known(machine.terms, hashes)
            owner = np.searchsorted(bounds, place, "right") - 1
            for first in range(0, len(bounds) - 1, 1024):
                last = min(first + 1024, len(bounds) - 1)
                own = (owner >= first) & (owner < last)
                present = np.zeros((last - first, len(machine.terms)))
                present[owner[own] - first, term[own]] = 1
                scores.append(machine.score(present))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*kept, output])

    return _map_text(rows, score, StructType([*rows.schema.fields, StructField(output, DoubleType())]))


def sampled_labels(docs: DataFrame, labels: DataFrame, label: str, usable: Column, fit_rows: int) -> DataFrame:
    """(text, label) of at most ``fit_rows`` labelled documents that are ``usable``, by smallest hash of their id."""
    chosen = (
        labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the checksum of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; one fold of three is never learned from."""
    docs, labels = (load(spark, tables, name) for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 3) == 1
    machine = learn_toxicity(sampled_labels(docs, labels, "toxic", ~held_out, FIT_ROWS))
    scored = score_toxicity(docs.select("doc_id", "text"), machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
