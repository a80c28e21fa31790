"""How much the sources of a corpus differ in their words, by language.

Terms are runs of letters and of all characters beyond ASCII, with A-Z in lower case.
They never cross white space, so texts are first taken apart into chunks between white
space, and the work is done by chunk instead of by word:

1. A task counts the chunks of its documents, and passes on one row for each language
   and chunk: its occurrences by source and, while fewer than ``LEAST_DOCUMENTS``
   documents have it, which ones these are.
2. All rows of a chunk meet in one task, which splits it into terms once and adds its
   counts to theirs. A term is kept in a language when at least ``LEAST_DOCUMENTS``
   documents have it, in whatever chunks.
3. Every source, and the language as a whole, gives each kept term a smoothed share in
   billionths; two sources differ by the triangular discrimination of their shares.

All arithmetic is in integers. A term that a source lacks has the same share there as any
other it lacks, so only terms that one of two sources has are compared one by one.

Null texts, languages and sources count as empty strings. A source without terms still
has its row for each other source of the language. Repeated rows are documents of their
own. An empty table gives an empty result. The result holds every pair of a language's
sources, so it is meant for thousands of sources, not millions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from termbill.llm.spans import Texts, blocks, mix
from termbill.sources.sinks import checkpointed

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Distinct chunks of documents, or rows of chunks, that a task adds up at once.
ROWS_AT_ONCE = 1_000_000
#: Terms times sources that a task compares at once.
CELLS_AT_ONCE = 1_000_000

# ASCII letters and all bytes beyond ASCII make up terms.
_GAP = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_WHOLE = 1_000_000_000


_COUNTS = "lang int, name string, places array<int>, counts array<long>, enough boolean, docs array<long>"


@dataclass
class Counts:
    """Rows of counts: a name (chunk or term) of a language with its hash, how often
    each source has it, and the documents, unless there are ``enough`` of them."""

    lang: np.ndarray
    name: pa.Array
    key: np.ndarray
    enough: np.ndarray
    #: (row, source, occurrences) and (row, document)
    sources: tuple[np.ndarray, np.ndarray, np.ndarray]
    docs: tuple[np.ndarray, np.ndarray]

    def merged(self) -> tuple[pa.RecordBatch, np.ndarray]:
        """One row for each language and name, and the hashes of the names."""
        _, first, group = np.unique(mix(self.key + mix(self.lang.astype(np.uint64))), return_index=True, return_inverse=True)
        row, place, n = self.sources
        width = int(place.max(initial=0)) + 1
        cell, at = np.unique(group[row] * width + place, return_inverse=True)
        total = np.zeros(len(cell), np.int64)
        np.add.at(total, at, n)
        row, doc = self.docs
        order = np.lexsort((doc, group[row]))
        owner, doc = group[row][order], doc[order]
        fresh = np.ones(len(doc), bool)
        fresh[1:] = (owner[1:] != owner[:-1]) | (doc[1:] != doc[:-1])
        enough = np.bincount(owner[fresh], minlength=len(first)) >= LEAST_DOCUMENTS
        enough[group[self.enough]] = True
        fresh &= ~enough[owner]
        rows = pa.RecordBatch.from_arrays(
            [
                pa.array(self.lang[first]),
                self.name.take(pa.array(first)),
                _lists(cell // width, (cell % width).astype(np.int32), len(first)),
                _lists(cell // width, total, len(first)),
                pa.array(enough),
                _lists(owner[fresh], doc[fresh], len(first)),
            ],
            ["lang", "name", "places", "counts", "enough", "docs"],
        )
        return rows, self.key[first]


def _packed(rows: pa.RecordBatch, keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """``part, rows``: the rows as one compressed table for each part of the hashes.
    Most chunks are rare, and as rows of their own they take five times the space."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    rows, cuts, tables = rows.take(pa.array(order)), np.searchsorted(part[order], np.arange(parts + 1)), []
    filled = np.flatnonzero(np.diff(cuts))
    for k in filled:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(rows.slice(cuts[k], cuts[k + 1] - cuts[k]))
        tables.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(tables, pa.binary())], ["part", "rows"])


def _lists(owner: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), pa.array(values))


def _cut(texts: Texts, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Stretches of bytes, in order and apart, as strings."""
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[end] -= 1
    inside[start] += 1
    data = texts.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data))


def chunk_counts(documents: DataFrame, sources: list[Row], parts: int) -> DataFrame:
    """``part, rows``: packed counts of chunks; one may have several rows, all in the
    same part. ``sources`` numbers the languages and their sources."""
    names = Texts(pa.array([_group_name(r["lang"], r["source"]) for r in sources], pa.string()))
    known = names.hashes(names.bounds[:-1], names.bounds[1:])
    order = np.argsort(known)
    known, lang_of, place_of = known[order], *(np.array([r[c] for r in sources], np.int32)[order] for c in ("lang_no", "place"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 40, [], 0
        for block in blocks(batches, "text"):
            texts, group = Texts(block.column("text")), Texts(block.column("group"))
            of_text = np.searchsorted(known, group.hashes(group.bounds[:-1], group.bounds[1:]))
            chunks = texts.split()
            owner, hashes = chunks.text_of(), texts.hashes(chunks.start, chunks.end)
            # One entry for each document and distinct chunk.
            _, at, n = np.unique(mix(hashes + mix(owner.astype(np.uint64))), return_index=True, return_counts=True)
            order = np.argsort(at)
            at, n = at[order], n[order]
            held.append((of_text[owner[at]], _cut(texts, chunks.start[at], chunks.end[at]), hashes[at], number + owner[at], n))
            number += len(texts)
            size += len(at)
            if size >= ROWS_AT_ONCE:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[tuple]) -> pa.RecordBatch:
        group, key, doc, n = (np.concatenate([h[k] for h in held]) for k in (0, 2, 3, 4))
        rows = np.arange(len(key))
        name = pa.concat_arrays([h[1] for h in held])
        counts = Counts(lang_of[group], name, key, np.zeros(len(key), bool), (rows, place_of[group], n), (rows, doc))
        return _packed(*counts.merged(), parts)

    named = _plain(documents).select("text", F.concat(F.length("lang").cast("string"), F.lit(":"), "lang", "source").alias("group"))
    return named.mapInArrow(run, "part int, rows binary")


def _plain(documents: DataFrame) -> DataFrame:
    """``lang, source, text`` without nulls."""
    return documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])


def _group_name(lang: str, source: str) -> str:
    return f"{len(lang)}:{lang}{source}"


def chunk_terms(chunks: DataFrame, parts: int) -> DataFrame:
    """Counts of terms from those of chunks. All rows of a chunk go to one task."""

    def flat(column: pa.Array, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        taken = column.take(pa.array(rows))
        return np.repeat(np.arange(len(rows)), taken.value_lengths().to_numpy()), taken.flatten().to_numpy()

    def split(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        lang, name, places, counts, enough, docs = (c.chunk(0) for c in table.columns)
        coded = name.dictionary_encode()
        texts = Texts(coded.dictionary).lowered()
        terms = texts.split(_GAP)
        chunk = coded.indices.to_numpy()
        # Every row once for each term of its chunk.
        times = np.diff(terms.first)[chunk]
        rows = np.repeat(np.arange(len(chunk)), times)
        term = np.repeat(terms.first[chunk] - np.cumsum(times) + times, times) + np.arange(len(rows))
        names = _cut(texts, terms.start, terms.end).take(pa.array(term))
        row, place = flat(places, rows)
        return Counts(
            lang.to_numpy()[rows], names, texts.hashes(terms.start, terms.end)[term], enough.to_numpy(zero_copy_only=False)[rows],
            (row, place, flat(counts, rows)[1]), flat(docs, rows),
        ).merged()[0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for packed in (rows for batch in batches for rows in batch.column("rows")):
            held += pa.ipc.open_stream(packed.as_buffer())
            size += len(held[-1])
            if size >= ROWS_AT_ONCE:
                yield split(held)
                held, size = [], 0
        if size:
            yield split(held)

    return chunks.repartitionById(parts, F.col("part")).mapInArrow(run, _COUNTS)


def term_counts(documents: DataFrame, sources: list[Row]) -> DataFrame:
    """``lang_no, term, in`` of the terms that each language keeps; ``in`` lists the
    ``place`` of each source that has the term, with its ``count``."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = chunk_terms(chunk_counts(documents, sources, parts), parts)
    # A term has a row for each task that had one of its spellings.
    together = found.groupBy("lang", "name").agg(
        F.bool_or("enough").alias("enough"),
        F.flatten(F.collect_list("docs")).alias("docs"),
        F.flatten(F.collect_list(F.arrays_zip("places", "counts"))).alias("in"),
    )
    kept = together.where(F.col("enough") | (F.size(F.array_distinct("docs")) >= LEAST_DOCUMENTS))
    of_source = kept.select("lang", "name", F.inline("in")).groupBy("lang", "name", "places").agg(F.sum("counts").alias("count"))
    return of_source.groupBy(F.col("lang").alias("lang_no"), F.col("name").alias("term")).agg(
        F.collect_list(F.struct(F.col("places").alias("place"), "count")).alias("in")
    )


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in billionths. The product can pass 64 bits, so it is a decimal."""
    scaled = (count + 2).cast("decimal(19,0)") * F.lit(_WHOLE).cast("decimal(10,0)")
    return 1 + F.call_function("div", scaled, (total + 2 * terms).cast("decimal(19,0)"))


def _discrimination(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def numbered_sources(documents: DataFrame) -> DataFrame:
    """``lang, source, lang_no, place`` of every source: the numbers of the language
    and of the source in it. As many rows as the square root of the result's."""
    found = _plain(documents).select("lang", "source").distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    return found.withColumns({"lang_no": F.dense_rank().over(Window.orderBy("lang")) - 1, "place": place})


def _with_totals(sources: DataFrame, terms: DataFrame) -> DataFrame:
    """The sources with the sums of counts of theirs (``n``) and of the language
    (``n_lang``), the language's number of ``terms``, and the share of a term that
    the source lacks (``absent``)."""
    of_source = terms.select("lang_no", F.inline("in")).groupBy("lang_no", "place").agg(F.sum("count").alias("n"))
    of_lang = terms.groupBy("lang_no").agg(F.count(F.lit(1)).alias("terms"))
    found = sources.join(of_source, ["lang_no", "place"], "left").join(of_lang, "lang_no", "left").fillna(0, ["n", "terms"])
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("n"), F.col("terms"))).otherwise(1)
    return found.withColumns({"n_lang": F.sum("n").over(Window.partitionBy("lang_no")), "absent": absent})


def _pair_corrections(terms: DataFrame, absent: dict[int, np.ndarray]) -> DataFrame:
    """``lang_no, place, other, more``: what terms that at least one of two sources has
    add to their difference, against a term that both lack."""

    def add(found: np.ndarray, shares: np.ndarray, there: np.ndarray, without: np.ndarray) -> None:
        for place in np.flatnonzero(there.any(axis=0)):
            mine = there[:, place]
            p, q = shares[mine, place, None], shares[mine]
            more = (p - q) ** 2 // (p + q) - (without[place] - without) ** 2 // (without[place] + without)
            found[place] += more.sum(axis=0)
            # A source that has the term too adds the other direction itself.
            found[:, place] += np.where(there[mine], 0, more).sum(axis=0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang_no").to_numpy()
            for lang in set(langs):
                without = absent[lang]
                found = total.setdefault(lang, np.zeros((len(without), len(without)), np.int64))
                rows = np.flatnonzero(langs == lang)
                for some in np.array_split(rows, 1 + len(rows) * len(without) // CELLS_AT_ONCE):
                    part = batch.take(pa.array(some))
                    place, share = (part.column(c).flatten().to_numpy() for c in ("places", "shares"))
                    term = np.repeat(np.arange(len(some)), part.column("places").value_lengths().to_numpy())
                    shares, there = np.tile(without, (len(some), 1)), np.zeros((len(some), len(without)), bool)
                    shares[term, place], there[term, place] = share, True
                    add(found, shares, there, without)
        for lang, found in total.items():
            place, other = np.nonzero(found)
            columns = [pa.array(np.full(len(place), lang, np.int32)), pa.array(place), pa.array(other), pa.array(found[place, other])]
            yield pa.RecordBatch.from_arrays(columns, ["lang_no", "place", "other", "more"])

    parts = terms.mapInArrow(run, "lang_no int, place long, other long, more long")
    return parts.groupBy("lang_no", "place", "other").agg(F.sum("more").alias("more"))


def source_divergence(documents: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of each language.

    Part ``pair`` has a row for each other source (``item``) with their difference,
    part ``term`` the ``TOP_TERMS`` terms that set the source most apart from its
    language. Ranks follow the value, highest first, and then the item.
    """
    sources = checkpointed(numbered_sources(documents))
    terms = checkpointed(term_counts(documents, sources.collect()))
    sources = checkpointed(_with_totals(sources, terms))
    absent: dict[int, list] = {}
    for row in sources.select("lang_no", "place", "absent").orderBy("lang_no", "place").collect():
        absent.setdefault(row["lang_no"], []).append(row["absent"])
    # One row for each language, with the sums of its sources by place.
    totals = sources.groupBy("lang_no").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "n"))), lambda x: x["n"]).alias("ns"),
        F.transform(F.array_sort(F.collect_list(F.struct("place", "source"))), lambda x: x["source"]).alias("sources"),
        *[F.first(c).alias(c) for c in ("lang", "n_lang", "terms")],
    )
    of_all = F.aggregate("in", F.lit(0).cast("long"), lambda total, x: total + x["count"])
    shares = terms.join(F.broadcast(totals), "lang_no").select(
        "lang_no",
        "lang",
        "term",
        "sources",
        _share(of_all, F.col("n_lang"), F.col("terms")).alias("whole"),
        F.transform("in", lambda x: F.struct(x["place"].alias("place"), _share(x["count"], F.get("ns", x["place"]), F.col("terms")).alias("share"))).alias("in"),
    )
    corrections = _pair_corrections(
        shares.select("lang_no", F.col("in.place").alias("places"), F.col("in.share").alias("shares")),
        {lang: np.array(values, np.int64) for lang, values in absent.items()},
    )
    others = sources.select("lang_no", F.col("source").alias("item"), F.col("place").alias("other"), F.col("absent").alias("q"))
    pairs = (
        sources.join(others, "lang_no")
        .where("place != other")
        .join(corrections, ["lang_no", "place", "other"], "left")
        .withColumn("value", F.col("terms") * _discrimination(F.col("absent"), F.col("q")) + F.coalesce("more", F.lit(0)))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    apart = (
        shares.select("lang", "term", "sources", "whole", F.inline("in"))
        .where("share > whole")
        .select("lang", F.get("sources", F.col("place")).alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"), _discrimination(F.col("share"), F.col("whole")).alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(apart.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS))
