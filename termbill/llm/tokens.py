"""Token ids of whole Arrow batches of texts.

Most words of a corpus are repeats. Where a tokenizer drops white space and
treats words apart, each distinct word is encoded once and its ids are copied to
every place it occurs; otherwise texts are encoded one by one. Both give what
the tokenizer gives for the whole text. Null texts count as empty.
"""

from __future__ import annotations

import os
import sys
import types

import numpy as np
from tokenizers import Tokenizer

from termbill.llm.spans import Texts

#: Distinct words remembered by a worker before it starts afresh.
MOST_WORDS = 1_000_000
#: Bits of a word's hash that choose its slot in the table of known words.
SLOT_BITS = 21
#: Words encoded in one string; a word of their own parts them.
WORDS_PER_STRING = 500
DIVIDER = "0"


class TextEncoder:
    """A tokenizer with the ids of the words met so far.

    Known words lie in a table with one slot per hash prefix; those whose slot
    was taken are kept apart, sorted by hash.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one, two, both, divider = self._encode(["ab", "cd.", " ab \n\t cd. ", DIVIDER])
        self.by_word = one + two == both and len(divider) == 1
        self.divider = divider[0]
        self.forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def forget(self) -> None:
        self.slot_key, self.slot_word = np.zeros(1 << SLOT_BITS, np.uint64), np.full(1 << SLOT_BITS, -1, np.int32)
        self.other_key, self.other_word = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begin, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        strings = [f" {DIVIDER} ".join(words[k : k + WORDS_PER_STRING]) for k in range(0, len(words), WORDS_PER_STRING)]
        found = [np.array([*ids, self.divider], np.uint32) for ids in self._encode(strings)]
        ids = np.concatenate(found)
        ends = np.flatnonzero(ids == self.divider)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        plain = np.array([DIVIDER not in w for w in words])
        groups = []
        if plain.any():
            groups.append((keys[plain], *self._encode_words([w for w, p in zip(words, plain) if p])))
        if not plain.all():
            ids = self._encode([w for w, p in zip(words, plain) if not p])
            flat = np.array([i for x in ids for i in x], np.uint32)
            groups.append((keys[~plain], flat, np.array([len(x) for x in ids])))
        for key, ids, size in groups:
            word = np.arange(len(key), dtype=np.int32) + np.int32(len(self.begin) - 1)
            self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum(size)])
            self.ids = np.concatenate([self.ids, ids])
            slot = key >> np.uint64(64 - SLOT_BITS)
            _, first = np.unique(slot, return_index=True)
            first = first[self.slot_word[slot[first]] < 0]
            self.slot_key[slot[first]], self.slot_word[slot[first]] = key[first], word[first]
            key, word = np.delete(key, first), np.delete(word, first)
            order = np.argsort(key)
            place = np.searchsorted(self.other_key, key[order])
            self.other_key = np.insert(self.other_key, place, key[order])
            self.other_word = np.insert(self.other_word, place, word[order])

    def _known(self, keys: np.ndarray) -> np.ndarray:
        """The number of each known word, or -1."""
        slot = keys >> np.uint64(64 - SLOT_BITS)
        word = np.where(self.slot_key[slot] == keys, self.slot_word[slot], np.int32(-1))
        rest = np.flatnonzero(word < 0)
        if len(rest) and len(self.other_key):
            near = np.searchsorted(self.other_key, keys[rest]).clip(max=len(self.other_key) - 1)
            word[rest] = np.where(self.other_key[near] == keys[rest], self.other_word[near], np.int32(-1))
        return word

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (and the last end)."""
        if not self.by_word:
            whole = [texts.data[a:b].tobytes().decode(errors="replace") for a, b in zip(texts.bounds, texts.bounds[1:])]
            ids = self._encode(whole)
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])
            return np.array([i for x in ids for i in x], np.uint32), bounds
        if len(self.begin) > MOST_WORDS:
            self.forget()
        words = texts.split()
        keys = texts.hashes(words.start, words.end)
        word = self._known(keys)
        new = np.flatnonzero(word < 0)
        if len(new):
            distinct, first = np.unique(keys[new], return_index=True)
            at = new[first]
            data = texts.data.tobytes()
            spans = zip(words.start[at].tolist(), words.end[at].tolist())
            self._learn(distinct, [data[a:b].decode(errors="replace") for a, b in spans])
            word[new] = self._known(keys[new])
        begin, size = self.begin[word], self.begin[word + 1] - self.begin[word]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        return ids, ends[words.first]


def encoder(definition: str) -> TextEncoder:
    """This process's encoder for a tokenizer; tasks of one worker share it.

    ``definition`` is the content of the tokenizer's file, which jobs carry with
    them, so that executors need no file of their own.
    """
    store = vars(sys.modules.setdefault("termbill_worker_encoders", types.ModuleType("termbill_worker_encoders")))
    if definition not in store:
        store[definition] = TextEncoder(definition)
    return store[definition]


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with one end id after each text."""
    n = len(bounds) - 1
    longer = np.full(len(ids) + n, end_id, np.uint32)
    longer[np.arange(len(ids)) + np.repeat(np.arange(n), np.diff(bounds))] = ids
    return longer, bounds + np.arange(n + 1)
