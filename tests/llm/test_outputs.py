"""Near-duplicates, language model, tokens, packing, archives and quotations."""

import random
import base64
import hashlib
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from termbill.llm import language_model, near_duplicates, packing, page_archives, quotations, token_files


def test_near_duplicates_share_a_class(documents):
    classes = {(r["doc_id"], r["class_id"]) for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert classes == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 9), (10, 10), (None, None), (11, 1)}
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 10]
    assert near_duplicates.near_duplicate_classes(documents.where("false")).count() == 0


def test_classes_equal_those_of_all_pairs(spark):
    # Made-up texts: each original with copies in which ever more words are changed.
    random = np.random.default_rng(5)
    texts = []
    for _ in range(25):
        words = [f"w{k}" for k in random.integers(0, 3000, random.integers(8, 400))]
        for share in (0, 0, 0.005, 0.01, 0.02, 0.05):
            changed = random.random(len(words)) < share
            texts.append(" ".join(f"x{w}" if c else w for w, c in zip(words, changed)))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    expected = list(range(len(texts)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            if len(left & right) >= 0.8 * len(left | right):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert [found[k] for k in range(len(texts))] == expected
    assert 25 < len(set(expected)) < len(texts) / 2


def test_alignment_needs_the_same_order():
    parts = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(4)]
    whole, turned = " ".join(parts), " ".join(reversed(parts))
    same, other = near_duplicates.similarity(pa.array([whole, whole]), pa.array([whole, turned]))
    assert same == 1 and other < 0.5


def test_base_score_is_that_of_exact_counts(documents, monkeypatch):
    for part in (language_model.BYTES_PER_PART, 50):  # the second makes many parts, some of them empty
        monkeypatch.setattr(language_model, "BYTES_PER_PART", part)
        model = language_model.train(documents.where("doc_id < 9"))
        tokens = lambda t: [w.lower() for w in (t or "").encode().split()] + [None]
        counts = Counter(w for r in documents.where("doc_id < 9").collect() for w in tokens(r["text"]))
        size = sum(counts.values()) + 0.5 * (len(counts) + 1)
        expected = sorted(
            (r["doc_id"] or 0, len(w), sum(counts[x] > 0 for x in w), round(sum(math.log10((counts[x] + 0.5) / size) for x in w), 4))
            for r in documents.collect()
            for w in [tokens(r["text"])]
        )
        found = language_model.score_documents(documents, model).collect()
        assert sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in found) == expected
        assert all(r["score"] < 0 for r in found)


def test_filter_returns_quantised_counts():
    keys = language_model.mix(np.arange(1, 5001, dtype=np.uint64))
    counts = np.arange(1, 5001)
    stored = language_model.LevelFilter.build(keys, counts, 1)
    found = stored.count(keys)
    assert np.mean(np.abs(found / counts - 1) < 0.15) > 0.99
    others = language_model.mix(np.arange(10_000, 20_000, dtype=np.uint64))
    assert np.mean(stored.count(others) > 0) < 0.01


def test_rare_ngrams_are_known_at_any_size(documents, monkeypatch):
    learnt = documents.where("doc_id < 9")
    tokens = lambda t: [w.lower() for w in (t or "").encode().split()] + [None]
    texts = [tokens(r["text"]) for r in learnt.collect()]
    words, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip([None, *t], t))
    size = sum(words.values()) + 0.5 * (len(words) + 1)

    def score(text):
        chances = []
        for before, word in zip([None, *text], text):
            alone = (words[word] + 0.5) / size
            chances.append(0.9 * alone + 0.1 * pairs[before, word] / words[before] if words[before] else alone)
        return sum(map(math.log10, chances))

    expected = sorted(score(tokens(r["text"])) for r in documents.where("doc_id != 9").collect())
    # A filter in one part; then one in many.
    for part in (language_model.BYTES_PER_PART, 100):
        monkeypatch.setattr(language_model, "BYTES_PER_PART", part)
        model = language_model.train(learnt)
        assert (model.n_parts > 1) == (part == 100)
        found = language_model.score_documents(documents.where("doc_id != 9"), model).collect()
        assert sorted(r["score"] for r in found) == pytest.approx(expected, rel=0.02)


def _ids(tokenizer, text, end):
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids + [end]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_read_back(spark, documents, tokenizer, scratch):
    token_files.write_token_files(documents, f"{scratch}/tokens", tokenizer, end_id=2, length=16)
    found = token_files.read_token_files(spark, f"{scratch}/tokens").collect()
    expected, start = [], 0
    for row in sorted(documents.collect(), key=lambda r: r["doc_id"] or 0):
        ids = _ids(tokenizer, row["text"], 2)
        expected.append((row["doc_id"], start, len(ids), _crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_packing_places_every_piece_once(documents, tokenizer):
    found = packing.pack_documents(documents, tokenizer, end_id=1, length=64, with_ids=True).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert _crc(np.frombuffer(r["ids"], "<u4")) == r["ids_crc32"]
        texts[r["doc_id"]].append((r["start"], r["length"], r["ids"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for row in documents.where("doc_id < 11").collect():
        whole = b"".join(ids for _, _, ids in sorted(texts[row["doc_id"]]))
        assert np.frombuffer(whole, "<u4").tolist() == _ids(tokenizer, row["text"], 1)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= math.ceil(sum(r["length"] for r in found) / 64) + 1


def test_a_full_packer_closes_its_fullest_sequence():
    packer = packing.BestFit(10, most_open=2)
    places = [packer.place(n) for n in (6, 7, 8, 3, 4)]
    # The third piece closes itself, being fuller than both open sequences.
    assert places == [(0, 0), (1, 0), (2, 0), (1, 7), (0, 6)]


def test_archives_read_back(spark, scratch):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/\r\nx", None), (4, "u", ""), (5, "u", "x\r\n\r\ny" * 90_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    page_archives.write_archives(table, f"{scratch}/pages", "2025-01-31T00:00:00Z")
    found = sorted(map(tuple, page_archives.read_archives(spark, f"{scratch}/pages").collect()))
    original = {1: 2, 3: 4}
    assert found == [
        (
            k,
            len((html or "").encode()),
            base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
            "revisit" if k in original else "response",
            original.get(k),
        )
        for k, _, html in pages
    ]
    fields, payload = page_archives.read_page(spark, f"{scratch}/pages", 5)
    assert fields["WARC-Target-URI"] == "u" and payload.decode() == pages[4][2]


def test_quotations_link_answers(spark):
    # Made-up mails.
    rows = [
        (1, 0, "a", "Shall we meet?\nAt noon."),
        (1, 1, "b", "Yes.\n> Shall  we MEET?"),
        (1, 2, "c", "No.\n> At noon."),
        (1, 3, "a", "Why?\nOn Monday c wrote:\n> No.\n>> At noon."),
        (1, 4, "d", None),
        (2, 0, "e", "> Shall we meet?"),
        (2, 0, "e", "> Shall we meet?"),
        (None, 1, "f", "lost"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(r["conv_id"], r["turn"]): (r["answers"], r["depth"], r["text"]) for r in quotations.link_conversations(messages).collect()}
    assert found == {
        (1, 0): (None, 0, "Shall we meet?\nAt noon."),
        (1, 1): (0, 1, "Yes."),
        (1, 2): (0, 1, "No."),
        (1, 3): (2, 2, "Why?"),
        (1, 4): (None, 0, ""),
        (2, 0): (None, 0, ""),
    }


def test_a_repeated_line_is_quoted_from_its_latest_message(spark, monkeypatch):
    # Made-up chat.
    texts = ["Ready?", "Yes.", "Really?\n> Yes.", "Yes.", "Good.\n> Yes.", "Yes.\n> Yes.", "Fine.", "Sure?\n> Yes.", "Hm.\n> Yes.\n>> Fine."]
    messages = spark.createDataFrame([(1, k, "a", t) for k, t in enumerate(texts)], "conv_id long, turn int, role string, text string")
    for turns in (quotations.TURNS_AT_ONCE, 2):
        monkeypatch.setattr(quotations, "TURNS_AT_ONCE", turns)
        found = quotations.link_conversations(messages).orderBy("turn").collect()
        assert [r["answers"] for r in found] == [None, None, 1, None, 3, 3, None, 5, 5]
        assert [r["depth"] for r in found] == [0, 0, 1, 0, 1, 1, 0, 2, 2]


def test_links_equal_a_plain_search(spark):
    # Made-up chats in which people quote lines, known or not, at several levels.
    pick = random.Random(3)
    pool = ["Yes.", "No.", "At noon?", "On the wall he wrote:", "I was here.", ""]
    rows, want = [], {}
    for chat in range(30):
        own, depth = [], []
        for turn in range(12):
            lines = [pick.choice(pool) for _ in range(pick.randrange(1, 3))]
            quoted = [(pick.randrange(1, 4), pick.choice([*pool, "unheard"])) for _ in range(pick.randrange(3))]
            text = "\n".join(lines + ["On Monday she wrote:"] * bool(quoted) + [f"{'> ' * level}{line.upper()}" for level, line in quoted])
            heard = [(level, -max(k for k, said in enumerate(own) if line in said)) for level, line in quoted if line and any(line in said for said in own)]
            answers = -min(heard)[1] if heard else None
            depth.append(0 if answers is None else depth[answers] + 1)
            own.append(lines)
            rows.append((chat, turn, "a", text))
            want[chat, turn] = (answers, depth[-1], "\n".join(lines).strip(" "))
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {(r["conv_id"], r["turn"]): (r["answers"], r["depth"], r["text"]) for r in quotations.link_conversations(messages).collect()}
    assert found == want
    assert quotations.link_conversations(messages.where("false")).count() == 0


def test_more_operators_take_empty_tables(spark, documents, tokenizer, scratch):
    none = documents.where("false")
    assert language_model.score_documents(none, language_model.train(none)).count() == 0
    assert language_model.score_documents(none, language_model.train(documents)).count() == 0
    assert packing.pack_documents(none, tokenizer, end_id=1).count() == 0
    token_files.write_token_files(none, f"{scratch}/none", tokenizer, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/none", "bigint").count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    page_archives.write_archives(pages, f"{scratch}/no-pages", "2025-01-01T00:00:00Z")
    assert page_archives.read_archives(spark, f"{scratch}/no-pages", "bigint").count() == 0
