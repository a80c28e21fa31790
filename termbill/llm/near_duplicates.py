"""Near-duplicate documents by Order MinHash, verified by banded alignment.

Texts are compared as sequences of five-word shingles (lower-case words of
letters and digits; a shorter text is one shingle). The k-th occurrence of a
shingle in a text is labelled k, so repeats count.

1. **Sketches.** Under each of ``SKETCHES`` orderings, a few smallest labelled
   shingles are taken and kept in their text order. Two texts meet in a
   bucket when one of these short sequences is equal, which needs the same
   shingles in the same order. How many are taken depends on the text's length
   (:func:`minima_for`), so that texts of any length are as likely to meet.
2. **Verification.** Within a bucket, the text that meets most others leads and
   is compared with all of them; then every text outside the leader's class is
   compared with those of other classes. Texts that are linked already are not
   compared again, so a large group of copies is not paired up. Each text has an odd
   sketch, bits that say whether an odd number of its shingles fall on them;
   the bits in which two texts differ count the shingles they don't share, and
   pairs that differ far too much are passed over. Any other comparison aligns
   the two shingle sequences inside the band that a similarity of
   ``SIMILARITY`` allows; the similarity is aligned over all shingles.
3. **Classes.** Connected texts form a class, named by its smallest document id.

Exact copies are folded into one text beforehand, so a large group of copies is
a single member of a bucket. Texts without words (null, empty, only marks) are
alone in their class. Documents without an id have a null class. Rows that repeat
an id share the smallest class of its texts. An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termbill.llm.spans import Texts, blocks, mix, windows
from termbill.sources.tables import bounded_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Orderings, and the most shingles taken under each. Texts of a similarity of 0.8 agree
#: on eight smallest shingles under one ordering in six, those of 0.4 hardly ever, so
#: a passage that many texts share does not bring them together.
SKETCHES = 48
MINIMA = 8
#: Two texts at the least similarity agree under at least this share of the orderings,
#: so one such pair in 2,500 is missed.
AGREEMENT = 0.15
#: Bits of the odd sketch, which tells how many shingles two texts don't share.
ODD_BITS = 1024

_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FACTORS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of occurrence-labelled shingles in text order, where each text's
    begin (and the last end), and a hash of each text's whole word sequence."""
    texts = Texts(column).lowered()
    words = texts.split(_GAP)
    hashes = texts.hashes(words.start, words.end)
    owner, count = words.text_of(), np.diff(words.first)
    found, at = windows(hashes, words.first, SHINGLE_WORDS)
    place = np.arange(len(hashes)) - words.first[owner]
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + mix(place.astype(np.uint64))))])
    whole = mix(total[words.first[1:]] - total[words.first[:-1]] + count.astype(np.uint64))
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    values = np.concatenate([found, whole[short]])
    texts_of = np.concatenate([owner[at], short])
    order = np.argsort(texts_of, kind="stable")
    values, texts_of = values[order], texts_of[order]
    first = np.searchsorted(texts_of, np.arange(len(texts) + 1))
    # Label repeats within a text by their number.
    keys = mix(values + mix(texts_of.astype(np.uint64)))
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    if equal.any():
        repeated = np.zeros(len(keys), dtype=bool)
        repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
        at = np.flatnonzero(repeated)
        at = at[np.argsort(keys[at], kind="stable")]
        starts = np.flatnonzero(np.concatenate([[True], keys[at[1:]] != keys[at[:-1]]]))
        number = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
        values[at] = mix(values[at] + number.astype(np.uint64))
    return values, first, whole


def _agreement(n: int, minima: int) -> float:
    """The least chance that the smallest shingles of two similar texts are the same,
    when the longer text has ``n`` shingles."""
    least = 1.0
    for shared in range(-(-int(100 * SIMILARITY) * n // 100), n + 1):
        union = int(shared / SIMILARITY + 1e-9)
        # The shorter text has no more shingles than the longer one.
        union = min(union, 2 * n - shared)
        drawn = np.arange(min(minima, shared))
        least = min(least, float(np.prod((shared - drawn) / (union - drawn))))
    return least


@cache
def minima_for() -> np.ndarray:
    """How many minima texts of each number of shingles take, up to a number from which
    on it is ``MINIMA``."""
    fitting = [[m for m in range(1, MINIMA + 1) if _agreement(n, m) >= AGREEMENT] for n in range(1, 200)]
    most = np.array([1, *(max(m, default=1) for m in fitting)])
    # Longer texts never take fewer.
    return np.minimum.accumulate(most[::-1])[::-1]


def _smallest(values: np.ndarray, first: np.ndarray, minima: np.ndarray, orderings: int) -> np.ndarray:
    """A row of bucket keys for each text, one for each ordering of shingles."""
    n = len(first) - 1
    count = np.diff(first)
    owner = np.repeat(np.arange(n, dtype=np.uint64), count)
    # Few hashes above this limit are among the smallest; a text that has too few
    # below it is looked at in whole.
    some = MINIMA + 12
    limit = np.full(n, np.iinfo(np.uint64).max)
    limit[count > some] = (some / count[count > some] * 2.0**64).astype(np.uint64)
    limits = np.repeat(limit, count)
    bits = np.uint64(n.bit_length())
    keys = np.zeros((n, orderings), np.uint64)
    for k, factor in enumerate(_FACTORS[:orderings]):
        rank = values * factor
        at = np.flatnonzero(rank <= limits)
        found = np.diff(np.searchsorted(at, first))
        few = np.flatnonzero((found < minima) & (found < count))
        if len(few):
            at = np.unique(np.concatenate([at, *(np.arange(first[i], first[i + 1]) for i in few)]))
        at = at[np.argsort((owner[at] << (np.uint64(64) - bits)) | (rank[at] >> bits))]
        begin = np.searchsorted(owner[at], np.arange(n + 1, dtype=np.uint64))
        place = np.arange(len(at)) - np.repeat(begin[:-1], np.diff(begin))
        at = np.sort(at[place < np.repeat(minima, np.diff(begin))])
        begin = np.searchsorted(at, first)
        place = np.arange(len(at)) - np.repeat(begin[:-1], np.diff(begin))
        taken = 1000 * np.repeat(minima, np.diff(begin))
        labelled = mix(values[at] + mix((taken + place + k).astype(np.uint64)))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(labelled)])
        keys[:, k] = mix(total[begin[1:]] - total[begin[:-1]] + np.uint64(k))
    return keys


def sketches(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bucket keys text after text, and where each text's begin.

    Two similar texts meet by the minima of the longer one. So a text whose longest
    similar text takes more minima than itself has a second set of keys for those.
    """
    known, count = minima_for(), np.diff(first)
    own = known[np.minimum(count, len(known) - 1)]
    longest = known[np.minimum((count / SIMILARITY + 1e-9).astype(np.int64), len(known) - 1)]
    texts, minima = np.arange(len(count)), own
    for more in range(1, int((longest - own).max(initial=0)) + 1):
        also = np.flatnonzero(longest - own >= more)
        texts, minima = np.append(texts, also), np.append(minima, own[also] + more)
    order = np.argsort(texts, kind="stable")
    texts, minima = texts[order], minima[order]
    size = count[texts]
    bounds = np.concatenate([[0], np.cumsum(size)])
    repeated = values[np.repeat(first[texts] - bounds[:-1], size) + np.arange(bounds[-1])] if len(texts) > len(count) else values
    keys = _smallest(repeated, bounds, minima, SKETCHES)
    return keys.ravel(), SKETCHES * np.searchsorted(texts, np.arange(len(count) + 1))


def odd_sketches(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, ``ODD_BITS`` parities as signed 64-bit integers."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    bins = owner * ODD_BITS + (values & np.uint64(ODD_BITS - 1)).astype(np.int64)
    odd = np.bincount(bins, minlength=(len(first) - 1) * ODD_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_similar(left: str, right: str, least: float) -> Column:
    """Whether two odd sketches differ by no more than those of texts at the
    least similarity do, with a margin of five standard deviations."""
    differing = reduce(
        Column.__add__,
        [F.bit_count(F.get(f"{left}_odd", F.lit(k)).bitwiseXOR(F.get(f"{right}_odd", F.lit(k)))) for k in range(ODD_BITS // 64)],
    )
    apart = (F.col(f"{left}_n") + F.col(f"{right}_n")) * ((1 - least) / (1 + least))
    expected = (1 - F.exp(apart * (-2 / ODD_BITS))) * (ODD_BITS / 2)
    twice = F.exp(apart * (-4 / ODD_BITS))
    spread = F.sqrt(F.greatest((1 - twice) * (ODD_BITS / 4) - apart * twice, F.lit(1.0)))
    return differing <= expected + 5 * spread + 1


def _signatures(documents: DataFrame) -> DataFrame:
    """``doc_id, whole, n, odd, buckets`` of every text with words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            values, first, whole = shingles(block.column("text"))
            keys, begin = sketches(values, first)
            batch = pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.array(whole.view(np.int64)),
                    pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(first), dtype=np.int32) * (ODD_BITS // 64)), pa.array(odd_sketches(values, first))),
                    pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(keys.view(np.int64))),
                ],
                ["doc_id", "whole", "n", "odd", "buckets"],
            )
            yield batch.filter(pa.array(np.diff(first) > 0))

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    return rows.mapInArrow(run, f"doc_id {kind}, whole long, n long, odd array<long>, buckets array<long>")


def _aligned(left: np.ndarray, right: np.ndarray) -> int:
    """How many matches an order-keeping alignment holds at the most; ``left``
    rises, and no place occurs twice."""
    if np.all(right[1:] > right[:-1]):
        return len(right)
    ends: list[int] = []
    for place in right.tolist():
        k = bisect_left(ends, place)
        ends[k : k + 1] = [place]
    return len(ends)


def _repeated_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, None]:
    """:func:`shingles`, with the work done once for equal texts."""
    coded = column.dictionary_encode()
    values, first, _ = shingles(coded.dictionary)
    code = coded.indices.to_numpy()
    size = np.diff(first)[code]
    bounds = np.concatenate([[0], np.cumsum(size)])
    return values[np.repeat(first[code] - bounds[:-1], size) + np.arange(bounds[-1])], bounds, None


def similarity(left: pa.Array, right: pa.Array, least: float = SIMILARITY) -> np.ndarray:
    """Aligned shingles over all shingles of each pair of texts. Where no
    alignment in the band reaches ``least``, the value is below it but not exact."""
    (a, first_a, _), (b, first_b, _) = _repeated_shingles(left), shingles(right)
    n_a, n_b = np.diff(first_a), np.diff(first_b)
    pair_a, pair_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
    keys_a, keys_b = mix(a + mix(pair_a.astype(np.uint64))), mix(b + mix(pair_b.astype(np.uint64)))
    order = np.argsort(keys_b)
    near = order[np.searchsorted(keys_b, keys_a, sorter=order).clip(max=max(0, len(order) - 1))] if len(order) else order
    at = np.flatnonzero(keys_b[near] == keys_a) if len(order) else np.zeros(0, np.int64)
    pair, place_a, place_b = pair_a[at], at - first_a[pair_a[at]], near[at] - first_b[pair_a[at]]
    band = np.ceil((1 - least) / (1 + least) * (n_a + n_b))
    inside = np.abs(place_a - place_b) <= band[pair]
    pair, place_a, place_b = pair[inside], place_a[inside], place_b[inside]
    begin = np.searchsorted(pair, np.arange(len(n_a) + 1))
    matched = np.array([_aligned(place_a[i:j], place_b[i:j]) for i, j in zip(begin, begin[1:])], dtype=np.int64)
    return matched / np.maximum(1, n_a + n_b - matched)


def _verify(pairs: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """The ``left, right`` pairs of documents that are similar enough."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "right_text"):
            similar = similarity(block.column("left_text"), block.column("right_text"), least) >= least
            yield block.select(["left", "right"]).filter(pa.array(similar))

    needed = pairs.select(F.col("left").alias("id")).union(pairs.select("right")).distinct()
    texts = documents.select("doc_id", "text").join(bounded_broadcast(needed, 1_000_000), F.col("doc_id") == F.col("id"))
    # An id that repeats has several texts; the first in order stands for it.
    texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    left = texts.select(F.col("doc_id").alias("left"), F.col("text").alias("left_text"))
    right = texts.select(F.col("doc_id").alias("right"), F.col("text").alias("right_text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    both = pairs.join(right, "right").join(left, "left").select("left", "right", "left_text", "right_text")
    return both.mapInArrow(run, f"left {kind}, right {kind}")


def connected(edges: DataFrame) -> DataFrame:
    """``id, class``: the smallest id that each id of ``left, right`` links to."""
    both = edges.select(F.col("left").alias("id"), F.col("right").alias("other")).union(edges.select("right", "left"))
    both = both.checkpoint()
    labels = both.groupBy("id").agg(F.least("id", F.min("other")).alias("class")).checkpoint()
    while True:
        seen = labels.select(F.col("id").alias("other"), F.col("class").alias("near"))
        lower = both.join(seen, "other").groupBy("id").agg(F.min("near").alias("near"))
        moved = labels.join(lower, "id").select("id", F.least("class", "near").alias("class"), F.col("class").alias("was"))
        # Jump on to the class of the class.
        jump = labels.select(F.col("id").alias("class"), F.col("class").alias("far"))
        moved = moved.join(jump, "class", "left").select("id", F.least("class", "far").alias("class"), "was").checkpoint()
        labels = moved.select("id", "class")
        if moved.where(F.col("class") != F.col("was")).isEmpty():
            return labels


def _link(members: DataFrame, classes: DataFrame | None, texts: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """Compare texts within buckets that hold several classes; the classes after.

    Without ``classes`` only the leader of a bucket is compared with the others,
    else all texts outside the leader's class are."""
    leader = F.max(F.struct("met", "id", "class"))
    open_buckets = (
        members.groupBy("bucket")
        .agg(leader.alias("leader"), F.min("class").alias("low"), F.max("class").alias("high"))
        .where("low < high")
        .select("bucket", "leader")
    )
    leads = F.col("id") == F.col("leader.id") if classes is None else F.col("class") != F.col("leader.class")
    current = members.join(open_buckets, "bucket").withColumn("leads", leads).join(texts.select("id", "odd"), "id")
    right = current.selectExpr("bucket", "id as right", "n as right_n", "odd as right_odd", "class as right_class", "leads")
    left = current.where("leads").selectExpr("bucket", "id as left", "n as left_n", "odd as left_odd", "class as left_class")
    fits = (F.col("left_n") >= least * F.col("right_n")) & (F.col("right_n") >= least * F.col("left_n"))
    once = ~F.col("leads") | (F.col("left") < F.col("right"))
    apart = F.col("left_class") != F.col("right_class")
    pairs = (
        right.join(left, "bucket")
        .where(apart & fits & once & _may_be_similar("left", "right", least))
        .select("left", "right")
        .distinct()
        .checkpoint()
    )
    links = _verify(pairs, documents, least)
    if classes is not None:
        links = links.union(classes.select("class", "id").where("class != id"))
    return connected(links)


def near_duplicate_classes(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` for every row of ``documents``."""
    signatures = _signatures(documents).checkpoint()
    texts = signatures.groupBy("whole").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("odd").alias("odd"), F.first("buckets").alias("buckets"))
    members = texts.select("id", "n", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = members.join(shared, "bucket")
    # An original meets more texts than its altered copies meet, so it leads best.
    central = members.groupBy("id").agg(F.sum("size").alias("met"))
    members = members.drop("size").join(central, "id").checkpoint()
    # First every bucket's leader with the others. Then all that are not in the
    # leader's class with every text of another class.
    classes = _link(members.withColumn("class", F.col("id")), None, texts, documents, least)
    known = classes.select("id", F.col("class").alias("known"))
    members = members.join(known, "id", "left").withColumn("class", F.coalesce("known", "id")).drop("known")
    classes = _link(members, classes, texts, documents, least)
    # Stored, so that the join can split the rows of a large group of copies.
    named = signatures.groupBy("whole").agg(F.min("doc_id").alias("id")).checkpoint()
    folded = signatures.select("doc_id", "whole").join(named, "whole")
    folded = folded.join(classes, "id", "left").withColumn("id", F.coalesce("class", "id"))
    of_document = folded.groupBy(F.col("doc_id").alias("known_id")).agg(F.min("id").alias("class_id"))
    rows = documents.select("doc_id")
    return rows.join(of_document, rows["doc_id"] == of_document["known_id"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def keep_one_of_each(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The documents that name their class, with all their columns."""
    classes = near_duplicate_classes(documents, least).where("doc_id != class_id")
    dropped = bounded_broadcast(classes.select(F.col("doc_id").alias("dropped_id")).distinct().checkpoint(), 1_000_000)
    return documents.join(dropped, documents["doc_id"] == dropped["dropped_id"], "left_anti")
