"""Quality scores by compression: text that a dictionary of good text compresses better is good text.

Two zstandard dictionaries are trained, one on good and one on bad labelled text.  A text is compressed in
short blocks with either, so the dictionary and not the text's own repetition decides the size; the
difference of the two sizes over their sum is turned into a probability by a logistic curve fitted on
labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from migrascope.llm.toxicity import fold, sampled_labels
from migrascope.sources.tables import load

#: Labelled rows that the model is fitted on, at most: those with the smallest hash of their id.
FIT_ROWS = 8_000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 256
#: Score from which a document counts as good.
GOOD_SCORE = 0.3


@dataclass(frozen=True)
class CompressionClassifier:
    """Dictionaries of bad and good text, and the slope and intercept that calibrate their difference."""

    bad: bytes
    good: bytes
    slope: float = 0.0
    intercept: float = 0.0

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for data in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(data)
            dictionary.precompute_compress(level=3)
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))
        return made

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def difference(self, text: str | None) -> float:
        """(bad - good) / (bad + good) of the compressed sizes: above 0 for text like the good; 0 for none."""
        if not text or not self.bad or not self.good:
            return 0.0
        data = text.encode()
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        bad, good = (sum(len(c.compress(b)) for b in blocks) for c in self._compressors)
        return (bad - good) / (bad + good)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.intercept, -30, 30))))


def _dictionary(texts: list[str]) -> bytes:
    """Dictionary of some texts: trained where they suffice for it, else their own first bytes."""
    samples = [data[i : i + 1024] for data in map(str.encode, texts) for i in range(0, len(data), 1024)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _calibrate(differences: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve through labelled differences, by Newton's method."""
    x = np.stack((differences, np.ones(len(differences))), 1)
    theta = np.array([0.0, np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        ridge = np.diag([1e-3, 1e-3])
        theta = theta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ theta)
    return float(theta[0]), float(theta[1])


def learn_quality(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> CompressionClassifier:
    """Fit a classifier on rows of (text, label): label 1 is good text, 0 is bad, null is left out.

    At most ``fit_rows`` rows are used: of either label three of four for the dictionaries, the others to
    calibrate.  Without texts of both labels every text gets the share of good ones as its score.
    """
    rows = labelled.where("label is not null").select("text", "label").limit(fit_rows).toLocalIterator()
    texts: dict[tuple[int, int], list[str]] = {(part, label): [] for part in (0, 1) for label in (0, 1)}
    for row in rows:
        label = int(row.label)
        calibrates = len(texts[0, label]) > 3 * len(texts[1, label])
        texts[int(calibrates), label].append(row.text or "")
    bad, good = (_dictionary(texts[0, label]) for label in (0, 1))
    model = CompressionClassifier(bad, good)
    pairs = [(model.difference(t), label) for label in (0, 1) for t in texts[1, label]]
    differences, labels = np.array(pairs, float).reshape(-1, 2).T
    return CompressionClassifier(bad, good, *_calibrate(differences, labels))


def score_quality(rows: DataFrame, model: CompressionClassifier, text: str = "text", output: str = "score") -> DataFrame:
    """``rows`` with the probability that ``text`` is good in a last column ``output``.

    Whole texts count; null and empty texts get the score of a text that both dictionaries compress alike.
    A column already named ``output`` is replaced.
    """
    kept = [c for c in rows.columns if c != output]
    rows = rows.select(*(F.col(f"`{c}`") for c in kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column(kept.index(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*kept, output])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(output, DoubleType())]))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; one fold of five is never learned from."""
    docs, labels = (load(spark, tables, name) for name in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_quality(sampled_labels(docs, labels, "quality", ~held_out, FIT_ROWS))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
