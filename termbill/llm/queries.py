"""The corpus jobs over a folder of tables, each as ``(spark, folder)``.

The folder holds ``documents`` (``doc_id, text``), ``labels``, ``benchmark``,
``pages``, ``embeddings`` and ``conversations`` as ``<folder>/<name>.parquet``. The tokenizer
file is taken from the folder that the environment variable ``TOKENIZER_DIR``
names, and is read by the session's process only.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termbill.llm import (
    centroid_clusters,
    decontamination,
    embedding_duplicates,
    language_model,
    line_rules,
    near_duplicates,
    packing,
    page_archives,
    quality_classifier,
    source_divergence,
    token_files,
    toxicity,
)
from termbill.llm.hashed_features import fold
from termbill.sources.sinks import shared_dir

TOKENIZER_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder for one run's files, in the folder that all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _in_fold(folds: int, number: int) -> Column:
    return F.coalesce(fold(F.col("doc_id"), folds) == number, F.lit(False))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies inside benchmark passages, and of which items."""
    return decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("items")


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the verdict of the line rules for every document."""
    return line_rules.judge_texts(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(~_in_fold(3, 1)))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", _in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that never saw the held-out fifth."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality_classifier.fit_quality(documents, labels.where(~_in_fold(5, 0)))
    return quality_classifier.score_quality(documents, model).select(
        "doc_id", _in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what reads back."""
    documents, files = table(spark, folder, "documents"), new_folder(spark, "token-files")
    token_files.write_token_files(documents, files, tokenizer_path(), end_id=2)
    return token_files.read_token_files(spark, files, documents.schema["doc_id"].dataType.simpleString())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_path(), end_id=1)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def page_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC bundles and list the records that read back."""
    pages, archives = table(spark, folder, "pages"), new_folder(spark, "page-archives")
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    page_archives.write_archives(pages, archives, now)
    return page_archives.read_archives(spark, archives, pages.schema["page_id"].dataType.simpleString())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model that never saw the
    held-out fifth, beside that of exact word frequencies."""
    documents = table(spark, folder, "documents")
    model = language_model.train(documents.where(~_in_fold(5, 1)))
    return language_model.score_documents(documents, model).withColumn("held_out", _in_fold(5, 1))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding by exact integer k-means."""
    return centroid_clusters.cluster_embeddings(table(spark, folder, "embeddings"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much the words of each source differ from those of other sources and of
    its language."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links to near-duplicates, and whether it represents its group."""
    return embedding_duplicates.near_duplicate_vectors(table(spark, folder, "embeddings"))
