"""Language-model scores from a log-frequency Bloom filter.

The model knows words and pairs of words. Their counts are quantised on a
logarithmic scale, and an n-gram of level j is put into a Bloom filter together
with each of the numbers 1 to j. A text's n-grams are looked up by probing for
higher and lower levels, and the counts found are interpolated into smoothed
probabilities.

Every n-gram of the corpus is stored, however rare, so the filter grows with the
corpus. It is split by ranges of hashes into parts of bounded size, each built and
kept by the executors. To score texts, tasks gather the distinct n-grams of many
texts at once and send each range to the task that has its part; the levels come
back in the same order. So a part is read once, however many texts there are, and
no part passes through the session's process.

Beside the score, documents get a base score from exact word counts, which are kept
with the parts and looked up on the same way. An n-gram is sent once for many texts,
so no word is a hot key.

Words are runs without ASCII white space, with A-Z in lower case, and each text ends
with an end token. Null and empty texts are that token alone. Repeated rows are
scored alike. With nothing to learn from, every token has the same probability. An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termbill.llm.spans import Texts, blocks, mix

#: Ratio between the counts of neighbouring levels, and the highest level.
LEVEL_RATIO = 1.2
MAX_LEVEL = 127
BITS_PER_ENTRY = 16
PROBES = 4
#: Weight of the pair's probability against the word's alone.
PAIR_WEIGHT = 0.1
#: Bytes of learnt text for each part of the model.
BYTES_PER_PART = 12_000_000
#: Bits of a pair's hash beyond those that number the learnt bytes. At any size, less
#: than one unseen pair in 1,000 is taken for another; the filter errs more often.
SPARE_BITS = 10
#: Tokens whose n-grams a task sends together.
TOKENS_AT_ONCE = 2_000_000

_END = np.uint64(0x5DEECE66D1234567)


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and where each text's begin (and the last end)."""
    texts = Texts(column).lowered()
    words = texts.split()
    n = len(texts)
    tokens = np.full(len(words) + n, _END, np.uint64)
    tokens[np.arange(len(words)) + words.text_of()] = texts.hashes(words.start, words.end)
    return tokens, words.first + np.arange(n + 1)


def pair_hashes(tokens: np.ndarray, bits: int) -> np.ndarray:
    """Each token with the one before it, by the first ``bits`` of their hash; a
    text's first token follows an end token."""
    before = np.concatenate([[_END], tokens[:-1]])
    other = np.uint64(64 - bits)
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) >> other << other


def _tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _planes(values: np.ndarray) -> bytes:
    """64-bit values, compressed with all their lowest bytes first, then all the next
    ones, and so on: the leading zeros of small values lie together."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _pack(keys: np.ndarray) -> bytes:
    """Ordered keys by their differences, which are smaller."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data), dtype=np.uint64)


def _cuts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of hashes begins in ordered keys (and
    the last ends)."""
    bounds = [(k << 64) // parts for k in range(1, parts)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(bounds, dtype=np.uint64)), [len(keys)]]).astype(np.int64)


def _ranges(parts: int, words: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[int, slice, slice]]:
    """The stretches of ordered words and pairs in each range that has any."""
    of_words, of_pairs = _cuts(words, parts), _cuts(pairs, parts)
    for k in np.flatnonzero(np.diff(of_words) + np.diff(of_pairs)):
        yield int(k), slice(of_words[k], of_words[k + 1]), slice(of_pairs[k], of_pairs[k + 1])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def _record(**values) -> pa.RecordBatch:
    """One row; numbers and bytes as they are, arrays as lists."""
    kinds = {int: pa.int64(), bytes: pa.binary()}
    columns = [
        pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) if isinstance(v, pa.Array) else pa.array([v], kinds[type(v)])
        for v in values.values()
    ]
    return pa.RecordBatch.from_arrays(columns, list(values))


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], np.ndarray, np.ndarray]]:
    """Blocks of texts with their tokens and each text's number of tokens."""
    held, n_held = [], 0
    for block in blocks(batches, "text"):
        tokens, first = token_hashes(block.column("text"))
        held.append((block.drop_columns("text"), tokens, np.diff(first)))
        n_held += len(tokens)
        if n_held >= TOKENS_AT_ONCE:
            yield [b for b, _, _ in held], *(np.concatenate(x) for x in list(zip(*held))[1:])
            held, n_held = [], 0
    if held:
        yield [b for b, _, _ in held], *(np.concatenate(x) for x in list(zip(*held))[1:])


def _level_edges(least: int) -> np.ndarray:
    """The least count of each level from 1 on, and the end of the last."""
    return np.unique(np.ceil(least * LEVEL_RATIO ** np.arange(MAX_LEVEL + 1) - 1e-9))


class LevelFilter:
    """A Bloom filter of n-grams with their levels."""

    def __init__(self, bits: np.ndarray, least: int) -> None:
        edges = _level_edges(least)
        # The mean count of each level; level 0 is not stored.
        self.bits, self.counts = bits, np.concatenate([[0.0], (edges[:-1] + edges[1:] - 1) / 2])

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, least: int) -> LevelFilter:
        levels = np.searchsorted(_level_edges(least)[:-1], counts, side="right")
        size = max(64, int(levels.sum()) * BITS_PER_ENTRY)
        made = cls(np.zeros(size // 8 + 1, np.uint8), least)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for at in made._places(keys[levels >= level], np.uint64(level)):
                np.bitwise_or.at(made.bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        return made

    def _places(self, keys: np.ndarray, level) -> Iterator[np.ndarray]:
        mixed = mix(keys + np.atleast_1d(level) * np.uint64(0x9E3779B97F4A7C15))
        step = (mixed >> np.uint64(32)) | np.uint64(1)
        size = np.uint64(8 * len(self.bits))
        for k in range(PROBES):
            yield (mixed + np.uint64(k) * step) % size

    def _has(self, keys: np.ndarray, level: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), dtype=bool)
        for at in self._places(keys, level):
            found &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return found

    def level(self, keys: np.ndarray) -> np.ndarray:
        """The level of each n-gram, 0 where it isn't stored."""
        level = np.zeros(len(keys), np.uint8)
        stored = np.flatnonzero(self._has(keys, np.uint64(1)))
        low, some = np.ones(len(stored), np.uint64), keys[stored]
        step = (MAX_LEVEL + 1) // 2
        while step:
            higher = low + np.uint64(step)
            at = np.flatnonzero(higher < len(self.counts))
            at = at[self._has(some[at], higher[at])]
            # All levels below an n-gram's own are stored too, so the next one confirms the
            # jump; a single false probe can't make a rare n-gram a frequent one.
            at = at[self._has(some[at], low[at] + np.uint64(1))]
            low[at] = higher[at]
            step //= 2
        level[stored] = low
        return level

    def count(self, keys: np.ndarray) -> np.ndarray:
        """The quantised count of each n-gram, 0 where it isn't stored."""
        return self.counts[self.level(keys)]


@dataclass
class LanguageModel:
    """What was learnt: a row for each range of hashes, with its part of the filter
    and its words with their exact counts; the number of ranges; the bits that tell
    pairs apart; and the number of tokens and of distinct ones."""

    parts: DataFrame
    n_parts: int
    pair_bits: int
    tokens: int
    distinct: int


def train(documents: DataFrame) -> LanguageModel:
    """Learn from all ``text`` values of ``documents``."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts, pair_bits = 1 + size // BYTES_PER_PART, min(64, size.bit_length() + SPARE_BITS)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _gathered(batches):
            words, of_words = np.unique(tokens, return_counts=True)
            pairs, of_pairs = np.unique(pair_hashes(tokens, pair_bits), return_counts=True)
            for part, w, p in _ranges(n_parts, words, pairs):
                yield _record(part=part, words=_pack(words[w]), counts=_planes(of_words[w]), pairs=_pack(pairs[p]), pair_counts=_planes(of_pairs[p]))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[list, list]] = {}
        for row in _rows(batches):
            words, pairs = found.setdefault(row["part"], ([], []))
            words.append((_unpack(row["words"]), _from_planes(row["counts"]).view(np.int64)))
            pairs.append((_unpack(row["pairs"]), _from_planes(row["pair_counts"]).view(np.int64)))
            if len(words) > 40:
                words[:], pairs[:] = [_tally(words)], [_tally(pairs)]
        for part, (words, pairs) in found.items():
            keys, counts = _tally(words)
            bits = LevelFilter.build(*_tally([(keys, counts), *pairs]), 1).bits
            yield _record(part=part, words=_pack(keys), counts=_planes(counts), bits=zstandard.compress(bits.tobytes(), 1), tokens=int(counts.sum()), distinct=len(keys))

    counted = documents.select("text").mapInArrow(count, "part long, words binary, counts binary, pairs binary, pair_counts binary")
    parts = (
        counted.repartitionById(n_parts, F.col("part").cast("int"))
        .mapInArrow(merge, "part long, words binary, counts binary, bits binary, tokens long, distinct long")
        .checkpoint()
    )
    total = parts.agg(F.sum("tokens"), F.sum("distinct")).first()
    return LanguageModel(parts.drop("tokens", "distinct"), n_parts, pair_bits, total[0] or 0, total[1] or 0)


def _store_tokens(documents: DataFrame) -> DataFrame:
    """``batch, ids, sizes, words, places``: the tokens of many texts in each row, as
    places in the list of their distinct ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = TaskContext.get().partitionId() << 32
        for held, tokens, sizes in _gathered(batches):
            words, places = np.unique(tokens, return_inverse=True)
            ids = pa.concat_arrays([b.column("doc_id") for b in held])
            yield _record(batch=batch, ids=ids, sizes=pa.array(sizes), words=_pack(words), places=_planes(places))
            batch += 1

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"batch long, ids array<{kind}>, sizes array<long>, words binary, places binary"
    return documents.select("doc_id", "text").mapInArrow(run, schema).checkpoint()


def _look_up(stored: DataFrame, model: LanguageModel) -> DataFrame:
    """``batch, part, counts, levels, pair_levels``: what the model knows about the
    words and pairs of each stored batch, in the order of their hashes."""
    n_parts, pair_bits = model.n_parts, model.pair_bits

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words = _unpack(row["words"])
            pairs = np.unique(pair_hashes(words[_from_planes(row["places"])], pair_bits))
            for part, w, p in _ranges(n_parts, words, pairs):
                yield _record(part=part, batch=row["batch"], words=_pack(words[w]), pairs=_pack(pairs[p]))

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for row in _rows(batches):
            if row["part"] != part:
                # A part's own row comes first; where nothing was learnt, there is none.
                part, known, counts, bits = row["part"], np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(9, np.uint8)
                if row["batch"] is None:
                    known, bits = _unpack(row["words"]), np.frombuffer(zstandard.decompress(row["bits"]), np.uint8)
                    counts = np.append(_from_planes(row["counts"]).view(np.int64), 0)
                levels = LevelFilter(bits, 1)
            if row["batch"] is not None:
                words, pairs = _unpack(row["words"]), _unpack(row["pairs"])
                near = np.searchsorted(known, words)
                exact = np.where(np.append(known, np.uint64(0))[near] == words, counts[near], 0)
                of_words, of_pairs = (zstandard.compress(levels.level(keys).tobytes(), 1) for keys in (words, pairs))
                yield _record(batch=row["batch"], part=part, counts=_planes(exact), levels=of_words, pair_levels=of_pairs)

    asked = stored.select("batch", "words", "places").mapInArrow(ask, "part long, batch long, words binary, pairs binary")
    return (
        model.parts.unionByName(asked, allowMissingColumns=True)
        .repartitionById(n_parts, F.col("part").cast("int"))
        .sortWithinPartitions("part", F.col("batch").asc_nulls_first())
        .mapInArrow(answer, "batch long, part long, counts binary, levels binary, pair_levels binary")
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row."""
    train_tokens, size, pair_bits = model.tokens, model.tokens + 0.5 * (model.distinct + 1), model.pair_bits
    level_counts = LevelFilter(np.zeros(0, np.uint8), 1).counts

    def score(group: pa.Table) -> pa.Table:
        own = group.filter(pc.is_null(group["part"])).drop_columns(["ids", "sizes"]).to_pylist()[0]
        found = group.filter(pc.is_valid(group["part"])).select(["part", "counts", "levels", "pair_levels"]).sort_by("part").to_pylist()
        exact = np.concatenate([_from_planes(r["counts"]) for r in found]).astype(np.int64)
        of_words, of_pairs = (level_counts[np.frombuffer(b"".join(zstandard.decompress(r[k]) for r in found), np.uint8)] for k in ("levels", "pair_levels"))
        places = _from_planes(own["places"])
        pair = of_pairs[np.unique(pair_hashes(_unpack(own["words"])[places], pair_bits), return_inverse=True)[1]]
        count = of_words[places]
        alone = (count + 0.5) / size
        # The last token is an end, which also comes before the first text.
        history = np.concatenate([count[-1:], count[:-1]])
        chance = (1 - PAIR_WEIGHT) * alone + PAIR_WEIGHT * np.minimum(1, pair / np.maximum(history, 1))
        chance = np.where(history > 0, chance, alone)
        sizes = pc.list_flatten(group["sizes"]).to_numpy()
        n = len(sizes)
        owner = np.repeat(np.arange(n), sizes)
        known = np.bincount(owner, (exact > 0)[places], n).astype(np.int64)
        base = np.bincount(owner, np.log10((exact + 0.5) / size)[places], n)
        columns = [pc.list_flatten(group["ids"]), sizes, known, np.full(n, train_tokens), base, np.bincount(owner, np.log10(chance), n)]
        return pa.table(columns, names)

    names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    stored = _store_tokens(documents)
    return (
        stored.unionByName(_look_up(stored, model), allowMissingColumns=True)
        .groupBy("batch")
        .applyInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
