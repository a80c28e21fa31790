"""Near-duplicate vectors and clusters against plain versions."""

import hashlib

import numpy as np
import pytest

from termbill.llm import centroid_clusters, embedding_duplicates

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def embeddings(spark):
    """Made-up vectors: groups around the least cosine, exact copies, and odd rows;
    the other columns are named like those of results."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 64))
    spread = rng.uniform(0.05, 0.45, size=(900, 1))
    values = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 64)) * spread
    values = np.concatenate([values, np.tile(centres[0], (60, 1)), rng.normal(size=(200, 64))]) / 8
    rows = [(k * 7 % 1163, v.tolist()) for k, v in enumerate(values.astype(np.float32).astype(float))]
    short = [0.5] * 63
    odd = [None, [], [0.0] * 64, [*short, None], [*short, NAN], [*short, INF], short, short]
    rows += [(2000 + k, v) for k, v in enumerate(odd)]
    rows += [(None, rows[0][1]), (3000, [0.25] * 64), (3000, [0.25] * 64)]
    kinds = "vec_id long, embedding array<double>, row string, size string, cluster string, distance string"
    return spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], kinds).repartition(5)


def _finite(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def test_links_equal_a_search_over_all_pairs(embeddings):
    rows = [(r["vec_id"], r["embedding"]) for r in embeddings.collect()]
    able = [(i, v) for i, v in rows if i is not None and _finite(v) and any(v)]
    linked = np.zeros((len(able), len(able)), bool)
    for size in {len(v) for _, v in able}:
        at = [k for k, (_, v) in enumerate(able) if len(v) == size]
        units = np.array([able[k][1] for k in at])
        units /= np.linalg.norm(units, axis=1)[:, None]
        linked[np.ix_(at, at)] = units @ units.T >= embedding_duplicates.COSINE
    np.fill_diagonal(linked, False)
    label = np.array([i for i, _ in able])
    for _ in able:
        label = np.minimum(label, np.where(linked, label, label.max()).min(axis=1))
    want = [(i, int(n), int(c), i == c) for (i, _), n, c in zip(able, linked.sum(axis=1), label)]
    want += [(i, 0, i, True) for i, v in rows if i is None or not _finite(v) or not any(v)]
    got = embedding_duplicates.near_duplicate_vectors(embeddings)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_balls_hold_vectors_that_are_all_linked():
    rng = np.random.default_rng(6)
    values = rng.normal(size=(1, 16)) + rng.normal(size=(300, 16)) * 0.25
    values /= np.linalg.norm(values, axis=1)[:, None]
    balls = embedding_duplicates.tight_balls(values, 0.95)
    taken = np.concatenate([members for members, _, _ in balls])
    assert len(balls) > 1 and len(set(taken)) == len(taken)
    for members, centre, radius in balls:
        assert (values[members] @ values[members].T >= 0.95).all()
        assert (np.arccos(values[members] @ centre) <= radius + 1e-9).all()


def _plain_clusters(rows, k=8, rounds=10):
    points = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows if _finite(v) and len(v) == 64]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    first = sorted(points, key=lambda p: (digest(f"3:{'' if p[0] is None else p[0]}"), p[1]))[:k]
    centres, values = [v for _, v in first], np.array([v for _, v in points])
    for turn in range(rounds + 1):
        distance = ((values[:, None] - np.array(centres)) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if turn < rounds:
            centres = [(values[cluster == c].sum(axis=0) // (cluster == c).sum()).tolist() if (cluster == c).any() else v for c, v in enumerate(centres)]
    near = distance.min(axis=1)
    return [
        (i, int(c), int(d), int(near[cluster == c].sum()), int(near.sum()), digest(",".join(map(str, centres[c]))))
        for (i, _), c, d in zip(points, cluster, near)
    ]


def test_clusters_equal_plain_k_means(embeddings):
    got = centroid_clusters.cluster_embeddings(embeddings)
    want = _plain_clusters([(r["vec_id"], r["embedding"]) for r in embeddings.collect()])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_few_equal_vectors_share_the_first_cluster(spark):
    rows = [(k, [-0.5] * 64) for k in range(3)] + [(9, [40_000.0] * 64)]
    got = centroid_clusters.cluster_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {tuple(r)[:5] for r in got.collect()} == {(k, 0, 0, 0, 0) for k in range(3)}


def test_empty_tables(embeddings):
    none = embeddings.where("false")
    assert embedding_duplicates.near_duplicate_vectors(none).count() == 0
    assert centroid_clusters.cluster_embeddings(none).count() == 0
