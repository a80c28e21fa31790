"""The corpus jobs over whole table folders, and the pipeline stage by stage."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from termbill.llm import near_duplicates, queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in queries.table(spark, folder, "documents").collect()}


def _fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


def _passages(spark, folder):
    """Windows of ten benchmark words, with the items that have them."""
    found = {}
    for row in queries.table(spark, folder, "benchmark").collect():
        words = _words(row["text"])
        for k in range(max(1, len(words) - 9)) if words else ():
            found.setdefault(tuple(words[k : k + 10]), set()).add(str(row["item_id"]))
    return found


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _hits(text, passages):
    words, hit, items = _words(text), set(), set()
    for size in {len(p) for p in passages}:
        for k in range(len(words) - size + 1):
            if (window := tuple(words[k : k + size])) in passages:
                hit.update(range(k, k + size))
                items |= passages[window]
    return len(words), len(hit), sorted(items)


def test_benchmark_overlap(spark, folder, texts):
    passages = _passages(spark, folder)
    want = set()
    for key, text in texts.items():
        n, hit, items = _hits(text, passages)
        want.add((key, n, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), hit > 0))
    got = queries.benchmark_overlap(spark, folder)
    assert got.columns[:6] == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert {tuple(r)[:6] for r in got.collect()} == want and any(w[-1] for w in want)


def test_language_model_scores(spark, folder, texts):
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", t.translate(LOWER)), None] for k, t in texts.items()}
    counts = Counter(w for k, words in tokens.items() if _fold(k, 5) != 1 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    rows = queries.language_model_scores(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == texts.keys() and len(rows) == len(texts)
    for r in rows:
        words = tokens[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (_fold(r["doc_id"], 5) == 1, len(words), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        assert r["base_score"] == pytest.approx(base, rel=1e-9) and r["score"] < 0


@pytest.mark.parametrize(
    "job, label, folds, held, limit", [("document_toxicity", "toxic", 3, 1, 0.7), ("document_quality", "quality", 5, 0, 0.3)]
)
def test_classifiers_find_held_out_labels(spark, folder, texts, job, label, folds, held, limit):
    labels = {r["doc_id"]: r[label] for r in queries.table(spark, folder, "labels").collect()}
    rows = getattr(queries, job)(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        assert r["held_out"] == (_fold(r["doc_id"], folds) == held)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= limit)
    judged = [(r["predicted"], labels[r["doc_id"]]) for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert sum(p == want for p, want in judged) >= 0.8 * len(judged)


def test_token_files_and_packing_hold_the_tokenizers_ids(spark, folder, texts, tokenizer):
    encode = Tokenizer.from_file(tokenizer).encode
    crc = lambda ids: zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
    ids = {k: encode(t, add_special_tokens=False).ids for k, t in texts.items()}
    start, want = 0, set()
    for key in sorted(texts):
        want.add((key, start, len(ids[key]) + 1, crc([*ids[key], 2])))
        start += len(ids[key]) + 1
    columns = ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert {tuple(r) for r in queries.token_file_index(spark, folder).select(columns).collect()} == want
    want = set()
    for key, own in ids.items():
        own = [*own, 1]
        want |= {(key, k // 4096, k, len(own[k : k + 4096]), crc(own[k : k + 4096])) for k in range(0, len(own), 4096)}
    packed = queries.packed_sequences(spark, folder).collect()
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in packed} == want


def test_pipeline_stages(spark, folder):
    docs = queries.table(spark, folder, "documents")
    labels = {r["doc_id"]: r["toxic"] for r in queries.table(spark, folder, "labels").collect()}
    passages, kept = _passages(spark, folder), []
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "toxicity", "quality rules", "near-duplicates", "benchmark decontamination", "best-fit packing",
    ]
    before = {r["doc_id"] for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.columns == docs.columns
        rows = {r["doc_id"]: r["text"] for r in after.collect()}
        assert len(rows) == after.count() and rows.keys() <= before
        kept.append((before - rows.keys(), rows))
        docs, before = after, set(rows)
    (toxic, _), (_, cleaned), (_, single), (leaked, clean) = kept
    # Some documents have no label.
    assert {labels[k] for k in toxic & labels.keys()} == {1}
    assert all(len((t or "").split()) >= 20 for t in cleaned.values())
    assert len(set(single.values())) == len(single)
    assert near_duplicates.near_duplicate_classes(docs).where("doc_id != class_id").count() == 0
    assert all(_hits(single[k], passages)[1] for k in leaked) and not any(_hits(t, passages)[1] for t in clean.values())
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == clean.keys()
