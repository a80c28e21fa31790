"""Line rules, classifiers and benchmark passages against plain versions."""

import re
from collections import Counter

import pytest

from termbill.llm import decontamination, line_rules, quality_classifier, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    text = text or ""
    words, seen, again = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    count, inside = Counter(windows), set()
    for k, window in enumerate(windows):
        if count[window] > 1:
            inside.update(range(k, k + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside)


def test_line_rules_measure_whole_texts(documents):
    found = line_rules.judge_texts(documents).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = sorted(((r["doc_id"], *(r[c] for c in columns)) for r in found), key=str)
    assert got == sorted(((r["doc_id"], *_measures(r["text"])) for r in documents.collect()), key=str)
    # The long text says the same on every line.
    assert {r["doc_id"] for r in found if r["kept"]} == {1, 2, 3, 11}


def test_bad_lines_leave_the_text(documents):
    kept = line_rules.clean_texts(documents)
    assert kept.columns == documents.columns
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert texts[11] == texts[1] and kept.where("doc_id = 11").count() == 2


def test_long_lines_may_mention_boilerplate_phrases(spark):
    # Made-up texts.
    article = "The council spent most of the evening on its new privacy policy, which nobody in the room had read, and then went home without a vote."
    footer = "Read our privacy policy and the terms of use."
    links = " ".join(["Privacy policy, terms of use, cookie policy."] * 4)
    filler = "Lorem ipsum dolor sit amet, " + " ".join(f"consectetur{k}" for k in range(30)) + "."
    rows = [(1, article), (2, f"{footer}\n{article}\n{links}\n{filler}"), (3, filler)]
    kept = line_rules.clean_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: article, 2: article}


def test_what_remains_has_enough_words(spark):
    # Made-up texts of cookie and licence lines.
    notices = "\n".join(f"We use cookies of kind {k} on page {k * k}." for k in range(9))
    prose = " ".join(f"Word{k}" for k in range(line_rules.MIN_WORDS)) + "."
    rows = [(1, f"{notices}\nSee you there tomorrow."), (2, f"{notices}\n{prose}")]
    kept = line_rules.clean_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(r["doc_id"], r["text"]) for r in kept.collect()] == [(2, prose)]


def test_marks_inside_dates_prices_and_links_are_prose(spark):
    # Made-up sentences, and rows of marks that no text needs.
    prose = [
        "On 12.03.2021, at 10:30, $1,200.50 was paid.",
        "See https://www.example.org/a/b.html?c=d&e=f#g for details.",
        "Am 12.03.2021, um 10:30 Uhr, wurden 1.200,50 € bezahlt.",
        "Le 12/03/2021, à 10:30, on a payé 1.200,50 €.",
        "El 12/03/2021 se pagaron 1.200,50 €, según http://example.org/x/y/z/.",
    ]
    marks = ["!!! *** ###", "$$$ win!!! $$$", "*** *** ***", "¡¡¡ !!! ... !!!"]
    filler = " ".join(f"word{k}" for k in range(30)) + "."
    rows = [(k, "\n".join([line, filler])) for k, line in enumerate(prose + marks)] + [(99, " ".join(prose[:1] * 5))]
    kept = line_rules.clean_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert [texts[k] for k in range(len(prose))] == [f"{line}\n{filler}" for line in prose]
    assert [texts[k + len(prose)] for k in range(len(marks))] == [filler] * len(marks)
    bad = {r["doc_id"]: r["n_bad_lines"] for r in line_rules.judge_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert bad[99] == 0


def _windows(words, size=10):
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_contamination_equals_a_plain_search(spark, documents):
    items = [("a", PASSAGE.upper()), ("b", "Straße"), ("c", "école"), ("d", None), ("e", "..."), (None, "lazy dog 14")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    expected = []
    for row in documents.collect():
        text, hit, found = words(row["text"]), set(), set()
        for item, passage in items:
            for window in _windows(words(passage)):
                for k in range(len(text) - len(window) + 1):
                    if tuple(text[k : k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        found.add(item)
        expected.append((row["doc_id"], len(text), len(hit), sorted(found - {None}), bool(hit)))
    result = decontamination.find_contamination(documents, benchmark)
    got = [(r["doc_id"], r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in result.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    clean = decontamination.drop_contaminated(documents, benchmark)
    assert clean.count() == sum(not e[4] for e in expected) and clean.columns == documents.columns


PASSAGE = "number 3 jumps over lazy dog 21. the quick fox number 4 jumps over lazy dog"


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up reviews: rude ones hold an insult, poor ones a row of marks."""
    rows = []
    for k in range(240):
        who = ("women", "men")[k % 2]
        rude, poor = k % 4 == 1, k % 3 == 0
        text = f"I met some {who} at place {k} and we spoke about topic {k % 11}. " + "It went well. " * (k % 5)
        rows.append((k, text + ("You are an idiot. " if rude else "") + ("buy*** now*** " * 4 if poor else ""), int(rude), int(not poor)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxicity_tells_held_out_texts_apart_and_ignores_groups(spark, labelled):
    model = toxicity.fit_toxicity(labelled.select("doc_id", "text"), labelled.where("doc_id < 160").select("doc_id", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(labelled, model).collect()}
    truth = {r["doc_id"]: r["toxic"] for r in labelled.collect()}
    assert all((scores[k] >= 0.7) == bool(truth[k]) for k in range(160, 240))
    pair = spark.createDataFrame([(1, "We met women."), (2, "We met men."), (3, None), (4, "")], "doc_id long, text string")
    women, men, null, empty = (r["score"] for r in toxicity.score_toxicity(pair, model).orderBy("doc_id").collect())
    assert abs(women - men) < 0.1 and null == empty < 0.7


def test_quality_tells_held_out_texts_apart(labelled):
    model = quality_classifier.fit_quality(labelled.select("doc_id", "text"), labelled.where("doc_id < 160").select("doc_id", "quality"))
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score_quality(labelled, model).collect()}
    truth = {r["doc_id"]: r["quality"] for r in labelled.collect()}
    assert all((scores[k] >= 0.3) == bool(truth[k]) for k in range(160, 240))


def test_toxicity_needs_no_telling_word(spark):
    rows = [(1, "the same words", 1), (2, "the same words", 0), (3, "others", 0)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    scores = {r["score"] for r in toxicity.score_toxicity(labelled, model).collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 1


def test_classifiers_score_odd_texts_and_need_no_labels(documents, labelled):
    for fit, score, label in (
        (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic"),
        (quality_classifier.fit_quality, quality_classifier.score_quality, "quality"),
    ):
        nothing = fit(documents, labelled.where("false").select("doc_id", label))
        assert {r["score"] for r in score(documents, nothing).collect()} == {0.5}
        model = fit(labelled.select("doc_id", "text"), labelled.select("doc_id", label))
        found = score(documents, model).collect()
        assert len(found) == documents.count() and all(0 <= r["score"] <= 1 for r in found)


def test_empty_tables(documents):
    none = documents.where("false")
    assert line_rules.judge_texts(none).count() == line_rules.clean_texts(none).count() == 0
    benchmark = none.selectExpr("doc_id as item_id", "text")
    assert decontamination.find_contamination(none, benchmark).count() == 0
    assert decontamination.find_contamination(documents, benchmark).where("contaminated").count() == 0
