"""Line-first cleaning: drop bad lines, then reject texts that lost too much.

Every line is judged by itself. It fails when

* **punctuation**: it has more marks than words (``!!``, ``***``, ``$$$``); marks between
  letters or digits, as in dates and prices, and those of links don't count,
* **navigation**: it is a row of short items between separators such as ``|``,
  or a fragment of at most ``FRAGMENT_WORDS`` words without a closing mark,
* **stutter**: half of its words or more repeat the word before,
* **boilerplate**: it holds a licence, copyright, cookie or script phrase, and is
  shorter than ``MIN_WORDS`` words or consists of such phrases by a quarter or more;
  or it begins as placeholder text does. A long line that mentions a phrase is prose.

Failed lines leave the text. Boilerplate lines say nothing about the rest, so
they are left out of the count; a text is rejected when the other failed lines
held more than ``max_loss`` of its other words, or when fewer than ``MIN_WORDS``
words remain. Before that, two checks on the whole text
reject those under ``MIN_WORDS`` words and those that repeat themselves: more than
``MAX_REPEATED_PERCENT`` percent of the words lie in windows of eight words that
the text has twice or more.

A null or empty text has no words and is rejected. Each row is judged alone, so
repeated rows get equal verdicts and an empty table gives an empty result.
Nothing is shuffled: a task reads its texts once, block by block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termbill.llm.spans import Spans, Texts, blocks, mix, windows

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
FRAGMENT_WORDS = 3
MAX_LOSS = 0.5

#: Phrases of lines that say nothing about the text's subject.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "this work is licensed",
    "general public license",
    "terms of use",
    "privacy policy",
    "cookie policy",
    "we use cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our newsletter",
)
#: How a line of placeholder text begins, whatever its length.
PLACEHOLDER = b"lorem ipsum dolor"


def _table(characters: str) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(characters.encode("ascii"))] = True
    return flags


_SYMBOLS = _table("#*$%&|<>")
# Hyphens, quotes and brackets are common inside good prose and don't count.
_MARKS = _table("!#$%&*+,./:;<=>?@\\^_`{|}~")
_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_SEPARATORS = _table("|<>")
_CLOSERS = _table(".!?:;\"')]")
_SPACES = _table(" \t\r\x0b\x0c")
_MORE_BYTES = np.arange(256) & 0xC0 == 0x80  # continuation bytes of UTF-8

METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
VERDICT = "n_lines long, n_bad_lines long, n_bad_words long, base_failed boolean, kept boolean"


def _loose_marks(texts: Texts, words: Spans) -> np.ndarray:
    """The marks that stand neither between letters or digits nor in a link."""
    data, marks = texts.data, _MARKS[texts.data]
    letters = _LETTERS[data]
    between = np.zeros(len(data), dtype=bool)
    between[1:-1] = letters[:-2] & letters[2:]
    ends = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(data))]
    between[ends] = between[ends - 1] = False
    marks &= ~between
    colons = np.flatnonzero(data[:-2] == ord(":"))
    links = colons[(data[colons + 1] == ord("/")) & (data[colons + 2] == ord("/"))]
    for k in np.unique(np.searchsorted(words.start, links, side="right") - 1):
        marks[words.start[k] : words.end[k]] = False
    return marks


def _repeated_words(hashes: np.ndarray, words: Spans) -> np.ndarray:
    """Per text, words inside windows that occur at least twice in that text."""
    values, at = windows(hashes, words.first, REPEAT_WINDOW)
    owner = words.text_of()
    keys = mix(values + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    marks = np.zeros(len(words) + 1, dtype=np.int64)
    if len(twice):
        near = np.searchsorted(twice, keys).clip(max=len(twice) - 1)
        hit = at[twice[near] == keys]
        marks[hit] += 1
        marks[hit + REPEAT_WINDOW] -= 1
    total = np.concatenate([[0], np.cumsum(np.cumsum(marks[:-1]) > 0)])
    return total[words.first[1:]] - total[words.first[:-1]]


def _repeated_lines(texts: Texts, lines: Spans, filled: np.ndarray) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line of that text."""
    at = np.flatnonzero(filled)
    owner = lines.text_of()[at]
    keys = mix(texts.hashes(lines.start[at], lines.end[at]) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, firsts = np.unique(keys, return_index=True)
    again = np.ones(len(keys), dtype=bool)
    again[firsts] = False
    return np.bincount(owner[again], minlength=len(texts))


def _boilerplate_lines(column: pa.Array, texts: Texts, lines: Spans, line_words: np.ndarray) -> np.ndarray:
    """Lines made of boilerplate; most texts have no such phrase and are skipped."""
    pattern = "|".join(map(re.escape, BOILERPLATE))
    found = pc.match_substring_regex(column, pattern, ignore_case=True)
    bad = np.zeros(len(lines), dtype=bool)
    phrases = re.compile(pattern.encode(), re.IGNORECASE).findall
    for i in np.flatnonzero(pc.fill_null(found, False).to_numpy(zero_copy_only=False)):
        for k in range(lines.first[i], lines.first[i + 1]):
            line = texts.data[lines.start[k] : lines.end[k]].tobytes()
            n = sum(len(phrase.split()) for phrase in phrases(line))
            bad[k] = n > 0 and (line_words[k] < MIN_WORDS or 4 * n >= line_words[k] or line.lstrip().lower().startswith(PLACEHOLDER))
    return bad


def judge(column: pa.Array, max_loss: float = MAX_LOSS) -> tuple[dict[str, np.ndarray], Texts, Spans, np.ndarray]:
    """Metrics and verdicts of a block of texts, with its lines and which are bad."""
    texts = Texts(column)
    words, lines = texts.split(), texts.lines()
    n_words = np.diff(words.first)

    def per_line(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[lines.end] - total[lines.start]

    starts = np.zeros(len(texts.data), dtype=bool)
    starts[words.start] = True
    line_words = per_line(starts)
    filled = line_words > 0
    not_space = np.flatnonzero(~_SPACES[texts.data] & (texts.data != 10))
    last = np.searchsorted(not_space, lines.end) - 1
    closed = np.zeros(len(lines), dtype=bool)
    closed[filled] = _CLOSERS[texts.data[not_space[last[filled]]]]
    closed[filled] |= texts.data[not_space[last[filled]]] >= 128
    marks, separators = per_line(_loose_marks(texts, words)), per_line(_SEPARATORS[texts.data])
    hashes = texts.hashes(words.start, words.end)
    same = np.zeros(len(texts.data), dtype=bool)
    same[words.start[1:][hashes[1:] == hashes[:-1]]] = True
    boilerplate = filled & _boilerplate_lines(column, texts, lines, line_words)
    failing = filled & (
        (marks > line_words)
        | ((separators >= 2) & (5 * separators >= line_words))
        | (~closed & (line_words <= FRAGMENT_WORDS))
        | ((line_words > FRAGMENT_WORDS) & (2 * per_line(same) >= line_words))
    )
    bad = boilerplate | failing
    line_text = lines.text_of()

    def words_in(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(line_text[chosen], weights=line_words[chosen], minlength=len(texts)).astype(np.int64)

    bad_words, other_bad = words_in(bad), words_in(failing & ~boilerplate)
    other_words = n_words - words_in(boilerplate)
    repeated = _repeated_words(hashes, words)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    gaps = _SPACES[texts.data] | (texts.data == 10)
    result = {
        "n_words": n_words,
        "word_chars": texts.count(~gaps & ~_MORE_BYTES[texts.data]),
        "n_symbols": texts.count(_SYMBOLS[texts.data]),
        "n_dup_lines": _repeated_lines(texts, lines, filled),
        "n_repeat_words": repeated,
        "n_lines": np.bincount(line_text[filled], minlength=len(texts)),
        "n_bad_lines": np.bincount(line_text[bad], minlength=len(texts)),
        "n_bad_words": bad_words,
        "base_failed": failed,
        "kept": ~failed & (n_words - bad_words >= MIN_WORDS) & (other_bad <= max_loss * other_words),
    }
    return result, texts, lines, bad


def judge_texts(documents: DataFrame, key: str = "doc_id", text: str = "text", max_loss: float = MAX_LOSS) -> DataFrame:
    """``key``, the metrics and the verdict of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            result = judge(block.column("text"), max_loss)[0]
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), *(pa.array(v) for v in result.values())], ["key", *result]
            )

    rows = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, {METRICS}, {VERDICT}").withColumnRenamed("key", key)


def clean_texts(documents: DataFrame, text: str = "text", max_loss: float = MAX_LOSS) -> DataFrame:
    """The kept rows with all their columns, their text without its bad lines."""
    place = documents.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            result, texts, lines, bad = judge(block.column(place), max_loss)
            cleaned = block.column(place).to_pylist()
            for i in np.flatnonzero(result["kept"] & (result["n_bad_lines"] > 0)):
                span = range(lines.first[i], lines.first[i + 1])
                cleaned[i] = b"\n".join(
                    texts.data[lines.start[k] : lines.end[k]].tobytes() for k in span if not bad[k]
                ).decode()
            columns = block.columns
            columns[place] = pa.array(cleaned, type=block.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, schema=block.schema).filter(pa.array(result["kept"]))

    return documents.mapInArrow(run, documents.schema)
