"""Shared steps of the text classifiers: a bounded labelled sample, features as
hash buckets, and scoring of every text inside the tasks that read it.

A featuriser takes a block's :class:`~termbill.llm.spans.Texts` and returns two
arrays: the text each feature belongs to, and the feature's 64-bit hash. Only
the fit works on a sample, whose size is a parameter; scoring reads all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termbill.llm.spans import Texts, blocks

Featuriser = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

BUCKET_BITS = 22


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key's text modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents as ``doc_id, text, label``.

    The rows are the first in the order of a hash of their id, so the choice is
    even and does not change between runs. Their ids are few enough to
    broadcast, and the documents are not shuffled. Rows without id or label are
    left out; an id with several labels takes the highest.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("sample_id"), F.col(label).cast("int").alias("label"))
        .dropna()
        .groupBy("sample_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("sample_id"), "sample_id")
        .limit(rows)
    )
    texts = documents.select("doc_id", "text")
    return texts.join(F.broadcast(chosen), texts["doc_id"] == chosen["sample_id"]).select("doc_id", "text", "label")


def distinct(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct buckets, ordered by text."""
    shift = np.uint64(BUCKET_BITS)
    keys = np.unique((owner.astype(np.uint64) << shift) | (hashes >> (np.uint64(64) - shift)))
    return (keys >> shift).astype(np.int64), (keys & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


def class_counts(sample: DataFrame, featurise: Featuriser, least: int) -> DataFrame:
    """``bucket, ones, zeros``: how many texts of each label have the bucket,
    for buckets that ``least`` texts or more have."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones, zeros = np.zeros(1 << BUCKET_BITS, np.int32), np.zeros(1 << BUCKET_BITS, np.int32)
        for block in blocks(batches, "text"):
            label = block.column("label").to_numpy(zero_copy_only=False) > 0
            owner, bucket = distinct(*featurise(Texts(block.column("text"))))
            np.add.at(ones, bucket[label[owner]], 1)
            np.add.at(zeros, bucket[~label[owner]], 1)
        at = np.flatnonzero(ones + zeros)
        for part in np.array_split(at, 1 + len(at) // 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, ones[part], zeros[part])], ["bucket", "ones", "zeros"])

    counts = sample.select("text", "label").mapInArrow(run, "bucket long, ones int, zeros int")
    return (
        counts.groupBy("bucket")
        .agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
        .where(F.col("ones") + F.col("zeros") >= least)
    )


def sparse_rows(sample: DataFrame, featurise: Featuriser, buckets: np.ndarray, extra: Featuriser | None = None):
    """The sample as (label, row, column, other row, other column).

    Columns count the chosen ``buckets``, which are sorted. The last two arrays
    hold the same texts under ``extra``, when given.
    """
    featurisers = [featurise] + ([extra] if extra else [])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_of = np.full(1 << BUCKET_BITS, -1, np.int32)
        column_of[buckets] = np.arange(len(buckets))
        for block in blocks(batches, "text"):
            texts = Texts(block.column("text"))
            columns = [block.column("doc_id"), block.column("label")]
            for each in featurisers:
                owner, bucket = distinct(*each(texts))
                column = column_of[bucket]
                owner, column = owner[column >= 0], column[column >= 0]
                offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(column)))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "columns", "others"][: len(columns)])

    kind = sample.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, label int, columns array<int>" + (", others array<int>" if extra else "")
    table = sample.mapInArrow(run, fields).toArrow()
    # The order of arrival varies between runs; the order of the fit must not.
    table = table.take(pa.compute.sort_indices(table, sort_keys=[("doc_id", "ascending"), ("label", "ascending")]))
    found = [table.column("label").to_numpy() > 0]
    for name in table.column_names[2:]:
        lists = table.column(name).combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        found += [np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy()]
    return found


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LinearScore:
    """A fitted model: weights of the chosen buckets, and the bias."""

    featurise: Featuriser
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        weights[self.buckets] = self.weights
        return weights

    def score(self, column: pa.Array, table: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of a block of texts. A null text counts as empty."""
        texts = Texts(column)
        owner, hashes = self.featurise(texts)
        # Only features with a weight matter, and those are few.
        weighted = table[hashes >> np.uint64(64 - BUCKET_BITS)] != 0
        owner, bucket = distinct(owner[weighted], hashes[weighted])
        return sigmoid(self.bias + np.bincount(owner, weights=table[bucket], minlength=len(texts)))


def score_texts(documents: DataFrame, model: LinearScore, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, score`` for every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for block in blocks(batches, "text"):
            scores = model.score(block.column("text"), table)
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(scores)], ["key", "score"])

    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)


def keep_below(documents: DataFrame, model: LinearScore, limit: float, text: str = "text") -> DataFrame:
    """The rows that score under ``limit``, with all their columns."""
    place = documents.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.table()
        for block in blocks(batches, text):
            yield block.filter(pa.array(model.score(block.column(place), table) < limit))

    return documents.mapInArrow(run, documents.schema)
