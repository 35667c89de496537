"""Pipeline from raw documents to training tokens.

Each stage takes the documents that the one before it kept and returns the documents it keeps, with the same
columns; the last returns token ids.  ``run`` writes every stage's result as Parquet below the shared
checkpoint folder and reads it again, so a lost executor never costs more than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from migrascope.llm import bpe, jaccard, secrets, templates, toxicity
from migrascope.sources.tables import load, scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the limit of toxicity; learned from the labelled ones among them."""
    labels = load(spark, sf_dir, "labels")
    labelled = toxicity.sampled_labels(docs, labels, "toxic", F.lit(True), toxicity.FIT_ROWS)
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(labelled), output="toxicity_score")
    return scored.where(F.col("toxicity_score") < toxicity.TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; all that are in no group."""
    groups = jaccard.near_duplicates(docs)
    doubles = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(doubles, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, neither word for word nor with other values."""
    found = templates.find_contamination(docs, load(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by the kind of secret."""
    found = secrets.find_secrets(docs)
    masked = found.withColumn("text", secrets.mask_secrets(F.col("text"), F.col("secrets")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: (doc_id, token_ids, n_tokens), ids as 4-byte little-endian numbers."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = bpe.encode_texts(docs, ranks)
    return coded.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``sf_dir``."""
    root = scratch_dir(spark, "corpus_pipeline")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
