"""Tokenised documents as Arrow files of equal-length sequences.

Documents are sorted by id and their ids, each ended by an end id, run on from
one to the next. Every file holds record batches with two fixed-size lists:
``ids``, of 16 bits where the vocabulary allows, and ``mask``, of single bits (set
for an id, not for the filling of a file's last sequence).
Sequence k of a file lies at a computable place, so a memory-mapped reader gets
it without copying or decoding. Beside each file, ``<name>.documents`` lists its
documents with their first position, and the table ``files`` lists the files in
order with the ids before each.

A task writes files under names of its own attempt and reports them only when
they are whole, so lost or repeated tasks leave nothing that ``files`` names. Null
and empty texts are a single end id. Rows that repeat an id follow each other.
An empty table gives an empty list of files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termbill.llm.spans import Texts, blocks
from termbill.llm.tokens import encoder, with_end

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64


class _SequenceWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, kind: np.dtype) -> None:
        self.length, self.kind, self.waiting, self.n = length, kind, [], 0
        ids = pa.list_(pa.from_numpy_dtype(kind), length)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def _write(self, ids: np.ndarray, filling: int = 0) -> None:
        mask = np.arange(len(ids) + filling) < len(ids)
        ids = np.concatenate([ids, np.zeros(filling, self.kind)])
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(a), self.length) for a in (ids, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.n += len(ids)
        size = self.length * SEQUENCES_PER_BATCH
        if self.n >= size:
            whole = np.concatenate(self.waiting)
            done = self.n // size * size
            for k in range(0, done, size):
                self._write(whole[k : k + size])
            self.waiting, self.n = [whole[done:]], self.n - done

    def close(self) -> None:
        if self.n:
            self._write(np.concatenate(self.waiting), -self.n % self.length)
        self.file.close()


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH
) -> None:
    """Write ``doc_id, text`` rows as token files into a new folder."""

    definition = Path(tokenizer).read_text()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)
        encode, writer, lists, total = encoder(definition).encode, None, None, 0
        largest = max(end_id, encoder(definition).tokenizer.get_vocab_size() - 1)
        kind = np.dtype(np.uint16 if largest < 1 << 16 else np.uint32)
        for block in blocks(batches, "text"):
            ids, bounds = with_end(*encode(Texts(block.column("text"))), end_id)
            listed = pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(bounds[:-1] + total), pa.array(np.diff(bounds))],
                ["doc_id", "start", "n_tokens"],
            )
            if writer is None:
                sink, index = store.open_output_stream(f"{place}/{name}"), store.open_output_stream(f"{place}/{name}.documents")
                writer, lists = _SequenceWriter(sink, length, kind), pa.ipc.new_stream(index, listed.schema)
            writer.add(ids)
            lists.write_batch(listed)
            total += len(ids)
        if writer is not None:
            for part in (writer, sink, lists, index):
                part.close()
            yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "name": [name], "n_tokens": [total]})

    rows = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(run, "part long, name string, n_tokens long").write.parquet(f"{folder}/files")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``part, name, n_tokens, before``: the files in order, with the ids before each."""
    files = spark.read.parquet(f"{folder}/files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, from the files:
    the ids of all documents before it, its own, and their CRC-32."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = fs.FileSystem.from_uri(folder)
        for name, before in ((r["name"], r["before"]) for b in batches for r in b.to_pylist()):
            with store.open_input_file(f"{place}/{name}") as source, store.open_input_stream(f"{place}/{name}.documents") as index:
                ids, first, k = pa.ipc.open_file(source), 0, -1
                flat = np.zeros(0)
                for listed in pa.ipc.open_stream(index):
                    sums = []
                    for start, n in zip(listed.column("start").to_pylist(), listed.column("n_tokens").to_pylist()):
                        at, end, crc = start, start + n, 0
                        while at < end:
                            if at >= first + len(flat):
                                first, k = first + len(flat), k + 1
                                flat = ids.get_batch(k).column("ids").flatten().to_numpy()
                            part = flat[at - first : end - first]
                            crc, at = zlib.crc32(part.astype("<u4").tobytes(), crc), at + len(part)
                        sums.append(crc)
                    start = pa.compute.add(listed.column("start"), before)
                    yield pa.RecordBatch.from_arrays(
                        [listed.column("doc_id"), start, listed.column("n_tokens"), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    files = token_files(spark, folder)
    dealt = files.repartition(max(1, spark.read.parquet(f"{folder}/files").count()), "part")
    return dealt.mapInArrow(run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
