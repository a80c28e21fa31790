"""Prepare a text corpus for training: five stages from documents to sequences.

Each stage takes ``(spark, docs, folder)`` and returns a table; all but the last
return the columns of ``docs``. :func:`run` writes each stage's result to the
cluster's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termbill.llm import decontamination, line_rules, near_duplicates, packing, toxicity
from termbill.llm.queries import new_folder, table, tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, by a model fitted on the labelled ones."""
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return toxicity.drop_toxic(docs, model)


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove bad lines, and documents that consist of them."""
    return line_rules.clean_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packing.pack_documents(docs, tokenizer_path(), end_id=1, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", clean_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; the packed pieces."""
    docs, results = table(spark, folder, "documents"), new_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{results}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
