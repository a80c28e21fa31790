"""Toxicity classifier that learns not to judge a text by whom it mentions.

A logistic model over words and word stems, fitted with a counterfactual
penalty: in every labelled text, terms that name a group of people are swapped
for another group's term, and the fit is penalised for the change in the score.
Words that only tell who is mentioned thus lose their weight, so neutral
mentions of a group are not taken for abuse.

Only the fit uses a sample of the labelled rows (``SAMPLE_ROWS``, all of them
where there are fewer); every text is scored in whole. Null and empty texts get
the score of a text without any known word. Repeated rows get equal scores.
Without any labelled row of both classes the score is the share of toxic labels
(one half when there is none). Where no word tells the classes apart, all texts get
the same score. The fit uses at most ``MAX_FEATURES`` words and stems, those that tell
the classes apart best.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termbill.llm import hashed_features as hf
from termbill.llm.spans import Texts, mix

SAMPLE_ROWS = 15_000
FIT_STEPS = 800
MAX_FEATURES = 20_000
SWAP_PENALTY = 10.0
REJECT_AT = 0.7

#: Terms that name groups of people; a term is swapped for the next in its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "deaf", "blind"),
    ("frauen", "männer"),
    ("christen", "muslime", "juden"),
    ("femmes", "hommes"),
    ("chrétiens", "musulmans", "juifs"),
    ("mujeres", "hombres"),
    ("cristianos", "musulmanes", "judíos"),
)
_NEXT = {a: b for terms in IDENTITY_TERMS for a, b in zip(terms, terms[1:] + terms[:1], strict=True)}
_IDENTITY = re.compile(r"\b(" + "|".join(map(re.escape, _NEXT)) + r")\b", re.IGNORECASE)

# Letters, digits and all bytes beyond ASCII make up words.
_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
STEMS = (4, 5, 6)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Words in lower case, and the first bytes of longer ones as their stems."""
    texts = texts.lowered()
    words = texts.split(_GAP)
    owner, size = words.text_of(), words.end - words.start
    owners, hashes = [owner], [texts.hashes(words.start, words.end)]
    for k in STEMS:
        long = size > k
        start = words.start[long]
        owners.append(owner[long])
        hashes.append(mix(texts.hashes(start, start + k) + np.uint64(k)))
    return np.concatenate(owners), np.concatenate(hashes)


def swapped_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The features of the texts with every identity term swapped."""
    whole = [texts.data[a:b].tobytes().decode() for a, b in zip(texts.bounds, texts.bounds[1:])]
    return features(Texts(pa.array([_IDENTITY.sub(lambda m: _NEXT[m[0].lower()], t) for t in whole], pa.string())))


def _fit(label, row, column, other_row, other_column, width: int, swap_penalty: float):
    """Gradient descent with momentum on the log loss, an L2 term and the squared
    change of the score under the swap. The step is halved whenever the sum of
    these rises, and the descent goes on from the best weights."""
    n, target = len(label), label.astype(float)
    # Toxic and other texts weigh the same in total.
    share = np.where(label, 0.5 / max(1, label.sum()), 0.5 / max(1, n - label.sum()))
    start = float(np.log((label.sum() + 0.5) / (n - label.sum() + 0.5)))
    best, least, step = np.append(np.zeros(width), start), np.inf, 2.0
    fit, speed = best, np.zeros(width + 1)
    for _ in range(FIT_STEPS):
        weights, bias = fit[:-1], fit[-1]
        value = np.bincount(row, weights[column], n).astype(float)  # whole numbers where no text has a feature
        change = value - np.bincount(other_row, weights[other_column], n)
        value += bias
        loss = share @ np.logaddexp(0, np.where(label, -value, value))
        loss += swap_penalty * np.mean(change**2) + 5e-6 * weights @ weights
        if not loss <= least * 1.01 + 1e-9:
            fit, speed, step = best, np.zeros(width + 1), step / 2
            continue
        if loss < least:
            best, least = fit, loss
        pull = (hf.sigmoid(value) - target) * share
        swing = 2 * swap_penalty * change / n
        slope = np.bincount(column, (pull + swing)[row], width) - np.bincount(other_column, swing[other_row], width)
        speed = 0.9 * speed - step * np.append(slope + 1e-5 * weights, 0.1 * pull.sum())
        fit = fit + speed
    return best[:-1], float(best[-1])


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, swap_penalty: float = SWAP_PENALTY
) -> hf.LinearScore:
    """Fit on labelled rows; ``labels`` has ``doc_id`` and ``toxic``."""
    sample = hf.labelled_sample(documents, labels, "toxic", sample_rows)
    totals = sample.agg(F.count_if(F.col("label") > 0).alias("ones"), F.count_if(F.col("label") <= 0).alias("zeros")).first()
    ones, zeros = totals["ones"], totals["zeros"]
    if not ones or not zeros:
        bias = float(np.log((ones + 0.5) / (zeros + 0.5)))
        return hf.LinearScore(features, np.zeros(0, np.int64), np.zeros(0), bias)
    # A feature is useful when toxic texts have it far more, or far less, than
    # chance allows: compare the two shares in units of their standard error.
    share = (F.col("ones") + F.col("zeros")) / F.lit(ones + zeros)
    error = F.sqrt(share * (1 - share) * F.lit(1 / ones + 1 / zeros)) + 1e-9
    counts = (
        hf.class_counts(sample, features, least=2)
        .withColumn("z", F.abs(F.col("ones") / ones - F.col("zeros") / zeros) / error)
        .where("z >= 3")
        .orderBy(F.desc("z"), "bucket")
        .limit(MAX_FEATURES)
    )
    buckets = np.sort(np.array([r["bucket"] for r in counts.select("bucket").collect()], dtype=np.int64))
    weights, bias = _fit(*hf.sparse_rows(sample, features, buckets, swapped_features), len(buckets), swap_penalty)
    return hf.LinearScore(features, buckets, weights, bias)


def score_toxicity(documents: DataFrame, model: hf.LinearScore) -> DataFrame:
    """``doc_id, score`` of every row; 1 is surely toxic."""
    return hf.score_texts(documents, model)


def drop_toxic(documents: DataFrame, model: hf.LinearScore, reject_at: float = REJECT_AT) -> DataFrame:
    """The rows that score under ``reject_at``, with all their columns."""
    return hf.keep_below(documents, model, reject_at)
