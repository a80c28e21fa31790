"""Differences between sources against a plain count of words."""

import random
import re
from collections import Counter, defaultdict

from termbill.llm import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows):
    documents, counts, sources = defaultdict(set), defaultdict(Counter), defaultdict(set)
    for number, row in enumerate(rows):
        text, lang, source = (x or "" for x in row)
        sources[lang].add(source)
        for word in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER)):
            documents[lang, word].add(number)
            counts[lang, source][word] += 1
    apart, found = lambda p, q: (p - q) ** 2 // (p + q), set()
    for lang, names in sources.items():
        kept = [word for (of, word), where in documents.items() if of == lang and len(where) >= 10]

        def shares(count):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // total for w in kept}

        of, whole = {s: shares(counts[lang, s]) for s in names}, shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(sum(apart(of[s][w], of[o][w]) for w in kept), o) for o in names - {s}]
            terms = [(apart(of[s][w], whole[w]), w) for w in kept if counts[lang, s][w] and of[s][w] > whole[w]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, 10)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                found |= {(lang, s, part, item, value, k + 1) for k, (value, item) in enumerate(items[:most])}
    return found


def test_equals_a_plain_count(spark, monkeypatch):
    # Made-up texts. Rare words reach ten documents only over several spellings.
    pick = random.Random(4)
    words = [f"{a}{b}" for a in ("Ton", "é", "straße", "don't", "x-Y", "東京") for b in "abcdefgh"]
    marks = ["", ",", ".", '"', "!?", " ", " \n\t"]
    rows = []
    for k in range(400):
        some = [pick.choice(words[: 8 + k % 40]) + pick.choice(marks) for _ in range(pick.randrange(12))]
        some = [w.upper() if pick.random() < 0.2 else w for w in some]
        rows.append((" ".join(some), pick.choice(["en", "de", None, ""]), pick.choice(["a", "b", "c", "ü", None])))
    rows += [(None, "en", "silent"), ("... 123", "xx", "a"), ("word", "xx", "b"), (None, None, None)] + [rows[0]] * 12
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    want = _plain(rows)
    assert {r[2] for r in want} == {"pair", "term"}
    monkeypatch.setattr(source_divergence, "ROWS_AT_ONCE", 200)
    got = source_divergence.source_divergence(documents.repartition(3))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = list(map(tuple, got.collect()))
    assert set(found) == want and len(found) == len(want)


def test_shares_are_exact_beyond_64_bits(spark):
    large = spark.createDataFrame([(30_000_000_000, 90_000_000_000, 7)], "c long, n long, v long")
    share = large.select(source_divergence._share(large["c"], large["n"], large["v"])).first()[0]
    assert share == 1 + 10**9 * 30_000_000_002 // 90_000_000_014


def test_empty_table(spark):
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(none).count() == 0
