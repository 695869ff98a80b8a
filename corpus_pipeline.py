"""From raw documents to packed training sequences, one written stage after another.

Each stage takes (spark, docs, folder), works on all documents that the stage
before kept, and returns a frame.  All but the last return documents with the
columns they came with.  ``folder`` holds the other tables as
``<name>.parquet``; the packing stage reads its vocabulary from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.llm import contamination, packing, secret_scan, toxicity
from reconcile.llm.frames import materialized, read
from reconcile.llm.near_duplicates import near_duplicates


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that a model of the labelled ones finds toxic."""
    model = toxicity.fit(docs, read(spark, folder, "labels"))
    return docs.where(toxicity.probability(F.col("text"), model) < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies, and every row without an id."""
    first = near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that hold a benchmark passage."""
    leaked = contamination.hits(docs, read(spark, folder, "benchmark")).where("n_hit > 0 and doc_id is not null")
    return docs.join(leaked.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = docs.withColumn("text", secret_scan.redacted(F.col("text"), secret_scan.thresholds(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    return packing.pack(packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``; each result is written before the next stage reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
