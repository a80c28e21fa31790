"""Pack tokenised documents into training sequences of a fixed length.

Each document's ids, with an end id after them, are placed whole; only those
longer than a sequence are cut into pieces of its full length and a rest. The
packing is best-fit with bounded space: a packer keeps at most ``OPEN_BINS``
sequences open, as a set of bits keyed by free space, so the tightest fit is the
lowest set bit at or above a piece's length. When nothing fits and the space is
used up, the fullest sequence closes.

Pieces are dealt evenly to packers, each of which streams through about
``PIECES_PER_PACKER`` of them, the longest first, so that short ones fill the
gaps. The order is total, so a task that runs again places them alike. Null and empty texts are a single end id. Rows that
repeat a document are packed as often as they occur. An empty table gives an
empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termbill.llm.spans import Texts, blocks
from termbill.llm.tokens import encoder, with_end

SEQUENCE_LENGTH = 4096
OPEN_BINS = 32_768
PIECES_PER_PACKER = 50_000


def token_pieces(
    documents: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH, with_ids: bool = False
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every piece, and with
    ``with_ids`` its ids as little-endian unsigned 32-bit integers."""

    definition = Path(tokenizer).read_text()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for block in blocks(batches, "text"):
            ids, bounds = with_end(*encode(Texts(block.column("text"))), end_id)
            sizes = np.diff(bounds)
            pieces = -(-sizes // length)
            owner = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * length
            size = np.minimum(length, sizes[owner] - start)
            begin = bounds[owner] + start
            raw = memoryview(ids.astype("<u4", copy=False).tobytes())
            parts = [raw[4 * a : 4 * (a + n)] for a, n in zip(begin.tolist(), size.tolist())]
            columns = [
                block.column("doc_id").take(pa.array(owner)),
                pa.array(piece, pa.int32()),
                pa.array(start),
                pa.array(size),
                pa.array([zlib.crc32(p) for p in parts], pa.int64()),
            ]
            if with_ids:
                columns.append(pa.array([bytes(p) for p in parts], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return documents.select("doc_id", "text").mapInArrow(run, schema)


class BestFit:
    """A packer with a fixed number of open sequences."""

    def __init__(self, capacity: int, most_open: int = OPEN_BINS) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.bits, self.count, self.opened = 0, 0, 0
        self.by_free: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        waiting = self.by_free[free]
        sequence = waiting.pop()
        if not waiting:
            del self.by_free[free]
            self.bits ^= 1 << free
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset for a piece."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.opened
            self.opened += 1
        rest = free - length
        if rest:
            if self.count == self.most_open:
                fullest = (self.bits & -self.bits).bit_length() - 1
                if rest < fullest:
                    return sequence, self.capacity - free
                self._take(fullest)
            self.by_free.setdefault(rest, []).append(sequence)
            self.bits |= 1 << rest
            self.count += 1
        return sequence, self.capacity - free


def pack(pieces: DataFrame, packers: int, capacity: int = SEQUENCE_LENGTH, most_open: int = OPEN_BINS) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece`` and ``length``) with the
    ``sequence_id`` and ``offset`` of their place."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = BestFit(capacity, most_open), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [packer.place(n) for n in batch.column("length").to_pylist()]
            sequence = pa.array([first + s for s, _ in places], pa.int64())
            offset = pa.array([o for _, o in places], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sequence, offset], [*batch.schema.names, "sequence_id", "offset"])

    mixed = F.xxhash64("doc_id", "piece")
    dealt = pieces.repartition(packers, mixed).sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH, with_ids: bool = False
) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Packers only see lengths. With ``with_ids``, the pieces are stored once and
    their ids are joined to the places found, so that no packer holds ids.
    """
    packers = max(1, -(-documents.count() // PIECES_PER_PACKER))
    pieces = token_pieces(documents, tokenizer, end_id, length, with_ids)
    if not with_ids:
        return pack(pieces, packers, length)
    stored = pieces.checkpoint().withColumn("row", F.monotonically_increasing_id())
    return pack(stored.drop("ids"), packers, length).join(stored.select("row", "ids"), "row").drop("row")
