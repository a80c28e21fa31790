import os

import pytest

# Made-up texts: copies, a near copy, nulls, blanks, marks, a long text, other scripts.
PROSE = " ".join(f"the quick fox number {k} jumps over lazy dog {k * 7 % 31}." for k in range(12))
TEXTS = [
    (1, PROSE),
    (2, PROSE),
    (3, PROSE.replace("number 5", "number five")),
    (4, None),
    (5, ""),
    (6, " \n\t "),
    (7, "!!! ... ***"),
    (8, "Straße ÉCOLE niño 東京 don't <|endoftext|> 007"),
    (9, "\n".join(f"Line {k} of a long text, which goes on and on for page after page {k * k}." for k in range(3000))),
    (10, "word"),
    (None, "a text without an id, which is still a text"),
    (11, "HOME | ABOUT | CONTACT\nbuy!!! now!!! best!!! price!!!\n" + PROSE),
    (11, "HOME | ABOUT | CONTACT\nbuy!!! now!!! best!!! price!!!\n" + PROSE),
]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd documents with columns whose names clash with those of results."""
    rows = [(key, text, 0.5, "x", 7) for key, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, kept string, n_words int").repartition(3)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
