"""Find benchmark passages in documents, exactly, with DataFrame functions only.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z in lower case. An item's windows are every ``WINDOW_WORDS`` words in a
row; a shorter item is one window. A document word is hit when it lies inside an
occurrence of any window.

The search is a prefix-filtered set join. A document can only contain a window
if it has all of the window's words, so one word is a sufficient prefix; the
word taken is the one that is rarest in the documents. Documents are joined on
that word alone, the word's place in the window bounds where the window can lie,
and the words there are compared with it. The windows are broadcast, in several
rounds when there are more than ``MAX_WINDOWS``, and documents are never
shuffled with their texts.

Null and empty texts have no words and no hits. An item without id marks words
but is not listed. Rows that repeat a document get equal results. An empty
benchmark hits nothing; an empty table of documents gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termbill.sources.tables import bounded_broadcast

WINDOW_WORDS = 10
#: Windows broadcast at once; one takes a few hundred bytes.
MAX_WINDOWS = 200_000

_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _split(text: Column) -> Column:
    """The words as written; the first and the last may be empty."""
    return F.split(F.coalesce(text, F.lit("")), _GAPS)


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``passage, length, items``: each distinct window as its words parted by
    spaces, with the ids of the items that have it."""
    words = benchmark.select(
        F.col("item_id").cast("string").alias("item"), F.array_remove(_split(_lower(F.col("text"))), "").alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        words.select("item", "words", F.explode(starts).alias("start"))
        .select("item", F.slice("words", F.col("start"), F.lit(size)).alias("window"))
        .groupBy(F.array_join("window", " ").alias("passage"), F.size("window").alias("length"))
        .agg(F.collect_set("item").alias("items"))
    )


def _exploded(documents: DataFrame) -> DataFrame:
    """``doc_id, digest, words, place, key``: every word with its document. No text
    is without a word here, so the outer form spares a second split. The key
    is folded further than words are, so it finds all that can be equal."""
    return documents.select(
        "doc_id", F.xxhash64("text").alias("digest"), _split(F.col("text")).alias("words")
    ).select("doc_id", "digest", "words", F.posexplode_outer("words").alias("place", "word")).withColumn("key", F.lower("word"))


def rarest_words(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """The windows with the key of their rarest word and its place in them."""
    words = windows.select("passage", F.posexplode(F.split("passage", " ")).alias("place", "word"))
    words = words.withColumn("key", F.lower("word"))
    known = bounded_broadcast(words.select(F.col("key").alias("known")).distinct(), 2 * MAX_WINDOWS)
    found = _exploded(documents).select("key")
    counts = found.join(known, found["key"] == known["known"]).groupBy("known").agg(F.count(F.lit(1)).alias("n"))
    # One row for each word of the windows, so many windows with a common word stay apart.
    counts = bounded_broadcast(counts.checkpoint(), 2 * MAX_WINDOWS)
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "place")
    rarest = (
        words.join(counts, words["key"] == counts["known"], "left").groupBy("passage").agg(F.min(order).alias("rarest"))
    )
    return windows.join(rarest, "passage").select(
        "passage", "length", "items", F.col("rarest.key").alias("anchor"), F.col("rarest.place").alias("shift")
    )


def occurrences(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, digest, start, end, items`` of every window found in a document.

    ``digest`` is a hash of the text; with the id it tells rows apart.
    """
    windows = rarest_words(documents, item_windows(benchmark, size)).checkpoint()
    rounds = max(1, -(-windows.count() // MAX_WINDOWS))
    words = _exploded(documents)
    start = F.col("place") - F.col("shift")

    def search(part: DataFrame) -> DataFrame:
        there = F.array_join(F.slice("words", start + 1, F.col("length")), " ")
        fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
        equal = F.when(fits, _lower(there) == F.col("passage")).otherwise(False)
        return words.join(F.broadcast(part), (F.col("key") == F.col("anchor")) & equal).select(
            "doc_id", "digest", start.alias("start"), (start + F.col("length")).alias("end"), "items"
        )

    parts = [windows] if rounds == 1 else [windows.where(F.pmod(F.xxhash64("passage"), F.lit(rounds)) == k) for k in range(rounds)]
    return reduce(DataFrame.unionAll, map(search, parts))


def document_hits(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, digest, n_hit, items`` of every document with a window."""
    spans = (
        occurrences(documents, benchmark, size)
        .groupBy("doc_id", "digest")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"), F.collect_set("items").alias("items"))
    )

    def extend(done: Column, span: Column) -> Column:
        fresh = span["end"] - F.greatest(span["start"], done["reach"])
        return F.struct(
            (done["covered"] + F.greatest(fresh, F.lit(0))).alias("covered"),
            F.greatest(done["reach"], span["end"]).alias("reach"),
        )

    nothing = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reach"))
    return spans.select(
        "doc_id",
        "digest",
        F.aggregate("spans", nothing, extend, lambda done: done["covered"]).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """For every document: ``doc_id, n_words, n_hit, n_items, items_sha256,
    contaminated`` and the ``items`` themselves."""
    hits = document_hits(documents, benchmark, size).withColumnsRenamed({"doc_id": "hit_id", "digest": "hit_digest"})
    counted = documents.select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        F.size(F.array_remove(_split(F.col("text")), "")).cast("long").alias("n_words"),
    )
    same = counted["doc_id"].eqNullSafe(hits["hit_id"]) & (counted["digest"] == hits["hit_digest"])
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        items.alias("items"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    found = document_hits(documents, benchmark, size).select(
        F.col("doc_id").alias("hit_id"), F.col("digest").alias("hit_digest")
    )
    hits = bounded_broadcast(found.checkpoint(), 1_000_000)
    same = documents["doc_id"].eqNullSafe(hits["hit_id"]) & (F.xxhash64(documents["text"]) == hits["hit_digest"])
    return documents.join(hits, same, "left_anti")
