"""One job per text operator over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.llm import near_duplicates as near
from reconcile.llm import contamination, conversations, packing, page_text, personal_data, quality, repeated_text, secret_scan, token_count, toxicity
from reconcile.llm.frames import read


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from every document the 200-byte strings that occur anywhere else."""
    return repeated_text.digest(repeated_text.without_repeats(read(spark, folder, "documents")))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near.near_duplicates(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw a fixed quarter of the labels."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    return toxicity.score(docs, model).select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find every benchmark passage in the documents."""
    return contamination.digest(contamination.hits(read(spark, folder, "documents"), read(spark, folder, "benchmark")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets in every document."""
    return secret_scan.digest(secret_scan.secrets(read(spark, folder, "documents")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the byte-level tokens of every document and mark those over 1,024."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_count.count_tokens(read(spark, folder, "documents"), vocabulary).withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.pieces(read(spark, folder, "documents"), vocabulary))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of every document by repetition and distance from its language."""
    return quality.judge(read(spark, folder, "documents"))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Render every logged conversation that no longer one continues."""
    return conversations.render(conversations.maximal(read(spark, folder, "conversations")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document."""
    return personal_data.digest(personal_data.find(read(spark, folder, "documents")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return page_text.extract(read(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
