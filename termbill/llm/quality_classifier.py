"""Quality classifier: a linear support-vector machine over naive Bayes features.

Features say whether a text has an n-gram: of words (one or two), and of word
shapes (one to three), where a shape is a word's case, its trailing marks, and
whether it repeats the word before. Each indicator is scaled by its log-count
ratio, the logarithm of how much more common it is in good texts than in bad
ones, and the scaled features go into a linear model with hinge loss that is
fitted by dual coordinate descent. A logistic curve over the margin turns the
result into a score from 0 to 1.

Only the fit uses a sample of the labelled rows (``SAMPLE_ROWS``, all of them
where there are fewer); every text is scored in whole. Null and empty texts get
the score of a text without features; repeated rows get equal scores. The fit uses at
most ``MAX_FEATURES`` n-grams. When the
labels have only one class, or there are none, the score is the share of good
labels (one half when there is none).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termbill.llm import hashed_features as hf
from termbill.llm.spans import Texts, mix, windows

SAMPLE_ROWS = 12_000
MAX_FEATURES = 50_000
LEAST_TEXTS = 5
#: Features at most this much more common in one class than the other tell nothing.
LEAST_RATIO = 0.5
PASSES = 20
COST = 0.1

_UPPER = np.array([65 <= b < 91 for b in range(256)])
_SMALL = np.array([97 <= b < 123 for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Word n-grams in lower case, and n-grams of word shapes."""
    words = texts.split()
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    low = texts.lowered()
    plain = low.hashes(words.start, words.end)
    small = np.concatenate([[0], np.cumsum(_SMALL[texts.data])])
    last = words.end - 1
    before = np.maximum(last - 1, words.start)
    marks = np.where(_MARK[texts.data[last]], texts.data[last].astype(np.uint64), np.uint64(0))
    marks = marks * np.uint64(2) + (_MARK[texts.data[before]] & _MARK[texts.data[last]] & (before < last))
    case = _UPPER[texts.data[words.start]] * np.uint64(1) + (small[words.end] == small[words.start]) * np.uint64(2)
    again = np.zeros(len(words), np.uint64)
    again[1:] = plain[1:] == plain[:-1]
    shape = mix(marks * np.uint64(64) + case * np.uint64(8) + again + np.uint64(1))
    owner = words.text_of()
    owners, hashes = [owner, owner], [plain, shape]
    for values, size in ((plain, 2), (shape, 2), (shape, 3)):
        found, at = windows(values, words.first, size)
        owners.append(owner[at])
        hashes.append(found)
    return np.concatenate(owners), np.concatenate(hashes)


def _support_vectors(label: np.ndarray, row: np.ndarray, column: np.ndarray, ratio: np.ndarray):
    """Weights of the scaled features, and the bias, by dual coordinate descent."""
    n = len(label)
    first = np.searchsorted(row, np.arange(n + 1))
    # Scale each row to unit length, so that long texts don't rule the fit; the
    # constant feature that carries the bias has length one as well.
    length = np.sqrt(np.bincount(row, ratio[column] ** 2, n)) + 1e-9
    sign = np.where(label, 1.0, -1.0)
    cost = COST * n / (2 * np.where(label, max(1, label.sum()), max(1, n - label.sum())))
    weights, bias, dual = np.zeros(len(ratio)), 0.0, np.zeros(n)
    order = np.random.default_rng(7)
    for _ in range(PASSES):
        moved = 0.0
        for i in order.permutation(n):
            at = column[first[i] : first[i + 1]]
            x = ratio[at] / length[i]
            slope = sign[i] * (weights[at] @ x + bias) - 1
            new = min(max(dual[i] - slope / 2, 0.0), cost[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[at] += step * x
                bias += step
                moved = max(moved, abs(step))
                dual[i] = new
        if moved < 1e-3:
            break
    return weights, bias, length


def _curve(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into scores."""
    ones, zeros = label.sum(), (~label).sum()
    target = np.where(label, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    design = np.column_stack([margin, np.ones(len(margin))])
    fit = np.array([1.0, 0.0])
    for _ in range(30):
        score = hf.sigmoid(design @ fit)
        slope = design.T @ (score - target) + 1e-3 * fit
        bend = (design * (score * (1 - score))[:, None]).T @ design + 1e-3 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(fit[0]), float(fit[1])


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> "QualityScore":
    """Fit on labelled rows; ``labels`` has ``doc_id`` and ``quality``."""
    sample = hf.labelled_sample(documents, labels, "quality", sample_rows)
    totals = sample.agg(F.count_if(F.col("label") > 0).alias("ones"), F.count_if(F.col("label") <= 0).alias("zeros")).first()
    ones, zeros = totals["ones"], totals["zeros"]
    if not ones or not zeros:
        nothing = np.zeros(0)
        return QualityScore(features, nothing.astype(np.int64), nothing, float(np.log((ones + 0.5) / (zeros + 0.5))), nothing, 0.0, 1.0)
    ratio = F.log((F.col("ones") + 1) / (ones + 2.0)) - F.log((F.col("zeros") + 1) / (zeros + 2.0))
    counts = (
        hf.class_counts(sample, features, LEAST_TEXTS)
        .select("bucket", ratio.alias("ratio"), (F.col("ones") + F.col("zeros")).alias("texts"))
        .where(F.abs("ratio") >= LEAST_RATIO)
        .orderBy(F.desc(F.abs("ratio") * F.sqrt("texts")), "bucket")
        .limit(MAX_FEATURES)
        .collect()
    )
    counts.sort(key=lambda r: r["bucket"])
    buckets = np.array([r["bucket"] for r in counts], dtype=np.int64)
    ratios = np.array([r["ratio"] for r in counts], dtype=float)
    label, row, column = hf.sparse_rows(sample, features, buckets)
    weights, bias, length = _support_vectors(label, row, column, ratios)
    margin = np.bincount(row, (weights * ratios)[column], len(label)) / length + bias
    slope, shift = _curve(margin, label)
    return QualityScore(features, buckets, weights * ratios, bias, ratios, shift, slope)


class QualityScore(hf.LinearScore):
    """The fitted model; margins are taken over the unit-length feature row."""

    def __init__(self, featurise, buckets, weights, bias, ratios, shift, slope) -> None:
        super().__init__(featurise, buckets, weights, bias)
        self.ratios, self.shift, self.slope = ratios, shift, slope

    def table(self) -> np.ndarray:
        both = np.zeros((1 << hf.BUCKET_BITS, 2), np.float32)
        both[self.buckets, 0], both[self.buckets, 1] = self.weights, self.ratios**2
        return both

    def score(self, column, table: np.ndarray) -> np.ndarray:
        texts = Texts(column)
        owner, hashes = self.featurise(texts)
        known = table[hashes >> np.uint64(64 - hf.BUCKET_BITS), 1] != 0
        owner, bucket = hf.distinct(owner[known], hashes[known])
        total, square = (np.bincount(owner, table[bucket, k], len(texts)) for k in (0, 1))
        return hf.sigmoid(self.slope * (total / (np.sqrt(square) + 1e-9) + self.bias) + self.shift)


def score_quality(documents: DataFrame, model: QualityScore) -> DataFrame:
    """``doc_id, score`` of every row; 1 is surely good."""
    return hf.score_texts(documents, model)
