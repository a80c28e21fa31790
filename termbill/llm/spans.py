"""Words and lines of whole Arrow batches of texts, found and hashed with numpy.

A batch's texts lie back to back in one byte buffer, so one pass finds every
word of every text, and a prefix sum gives the hash of any stretch of bytes.
Nothing is done per word in Python. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 18

# White space that separates words: tab to carriage return, and the space.
_GAP = np.zeros(256, dtype=bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly; one-to-one."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                values = np.full(n, base, dtype=np.uint64)
                values[0] = 1
                setattr(self, name, np.cumprod(values))


_POWERS = _Powers()


@dataclass
class Spans:
    """Stretches of bytes in order; those of text i are first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def text_of(self) -> np.ndarray:
        """The text that each stretch belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


class Texts:
    """The bytes of a column of texts, with where each text begins."""

    def __init__(self, column: pa.Array) -> None:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        n = len(column)
        bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
        whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
        self.data = whole[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case; other letters stay."""
        other = object.__new__(Texts)
        other.data, other.bounds = _LOWER[self.data], self.bounds
        return other

    def count(self, mask: np.ndarray) -> np.ndarray:
        """For each text, how many of its bytes the mask marks."""
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def split(self, gap: np.ndarray = _GAP) -> Spans:
        """The longest stretches without a byte that ``gap`` (256 flags) marks."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        np.logical_not(gap[self.data], out=inside[1:-1])
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cuts = self.bounds[1:-1]
        joined = cuts[inside[cuts] & inside[cuts + 1]]
        starts[joined] = ends[joined] = True
        start = np.flatnonzero(starts)
        return Spans(start, np.flatnonzero(ends), np.searchsorted(start, self.bounds))

    def lines(self) -> Spans:
        """Lines parted by line feeds; a text of n line feeds has n + 1 lines."""
        feeds = np.flatnonzero(self.data == 10)
        start = np.sort(np.concatenate([self.bounds[:-1], feeds + 1]), kind="stable")
        text = np.searchsorted(feeds, self.bounds[:-1]) + np.arange(len(self))
        end = np.concatenate([start[1:] - 1, [len(self.data)]])[: len(start)]
        last = text[1:] - 1
        end[last] = self.bounds[1:-1]
        return Spans(start, end, np.append(text, len(start)))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of bytes; equal bytes have equal hashes."""
        _POWERS.reach(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _POWERS.up[: len(self.data)], out=total[1:])
        return mix((total[end] - total[start]) * _POWERS.down[start] + (end - start).astype(np.uint64))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` items in a row within one text, and the index of
    each window's first item."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += hashes[k : k + n]
    ends = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(size, n + size) <= ends)
    return mix(total[at]), at


def blocks(batches: Iterable[pa.RecordBatch], text: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``most`` bytes of text at the
    most, or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        total = np.cumsum(sizes)
        begin, done = 0, 0
        while begin < len(sizes):
            end = max(begin + 1, int(np.searchsorted(total, done + most, side="right")))
            yield batch.slice(begin, end - begin)
            begin, done = end, int(total[end - 1])
        # Workers live on between tasks; give back what Arrow keeps for reuse.
        pa.default_memory_pool().release_unused()
