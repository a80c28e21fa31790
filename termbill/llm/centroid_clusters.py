"""Exact k-means over embeddings in integers, filtered by rotated coordinates.

Each component x becomes the integer floor(1024 x), and all that decides a result is
integer arithmetic: distances, ties (the smaller centroid wins) and new centroids
(floor of the mean). So the clusters don't depend on the order or number of tasks.

Most distances are never computed. Vectors are rotated to their principal axes once,
and stored with their ``LEADING`` first coordinates and the length of the rest. The
distance in the leading coordinates plus the squared difference of the two lengths is
never more than the true distance, so centroids whose bound exceeds a distance already
known are passed over; only the others are measured in integers. The axes are fitted
on about ``SAMPLE_ROWS`` vectors, and decide nothing but the speed.

Vectors of another length, and those with null or non-finite components or with
components of ``LARGEST`` or more, belong to no cluster and have no row. Centroids start
as the vectors with the smallest hashes of their id; fewer vectors than centroids give
fewer clusters. Rows that repeat an id are vectors of their own. An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termbill.llm import vectors
from termbill.sources.sinks import checkpointed

DIMENSIONS = 64
SCALE = 1024
#: Components from here on could overflow the sums of 64-bit integers.
LARGEST = 32_768.0
LEADING = 16
SAMPLE_ROWS = 10_000


def integer_points(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id, point`` of the vectors that can be clustered."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = vectors.of_length(batch.column("embedding"), dimensions)
            near = (np.abs(values) < LARGEST).all(axis=1)
            points = np.floor(SCALE * values[near]).astype(np.int32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), dimensions).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(at[near])), lists], ["vec_id", "point"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return embeddings.select("vec_id", "embedding").mapInArrow(run, f"vec_id {kind}, point array<int>")


@dataclass
class Rotation:
    """The leading principal axes, as columns."""

    axes: np.ndarray

    def apply(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates, and the length of what they leave out."""
        points = points.astype(np.float64)
        lead = points @ self.axes
        return lead, np.sqrt(np.maximum(0, (points**2).sum(axis=1) - (lead**2).sum(axis=1)))


def fit_rotation(points: DataFrame, count: int, dimensions: int = DIMENSIONS) -> Rotation:
    """Principal axes of a bounded sample."""
    some = vectors.sample(points, "vec_id", count, SAMPLE_ROWS).select("point").toArrow().column("point")
    values = vectors.matrix(some.combine_chunks(), dimensions).astype(np.float64)
    centred = values - values.mean(axis=0) if len(values) else values
    return Rotation(np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :LEADING])


def nearest(points: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid and their squared distance, both exact."""
    lead_c, rest_c = rotation.apply(centroids)
    low = ((lead[:, None, :] - lead_c) ** 2).sum(axis=2) + (rest[:, None] - rest_c) ** 2
    # The bound may be off by rounding; leave room for it.
    low -= 1 + 1e-9 * ((lead**2).sum(axis=1) + rest**2 + (lead_c**2).sum() + (rest_c**2).sum())[:, None]
    cluster = low.argmin(axis=1)
    points = points.astype(np.int64)
    distance = ((points - centroids[cluster]) ** 2).sum(axis=1)
    for k, centroid in enumerate(centroids):
        at = np.flatnonzero(low[:, k] <= distance)
        other = ((points[at] - centroid) ** 2).sum(axis=1)
        closer = (other < distance[at]) | ((other == distance[at]) & (k < cluster[at]))
        cluster[at[closer]], distance[at[closer]] = k, other[closer]
    return cluster, distance


def _assigned(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, rotation: Rotation) -> Iterator[tuple]:
    for batch in batches:
        points = vectors.matrix(batch.column("point"), centroids.shape[1])
        lead = vectors.matrix(batch.column("lead"), rotation.axes.shape[1])
        yield batch, points, *nearest(points, lead, batch.column("rest").to_numpy(), centroids, rotation)


def _moved(stored: DataFrame, centroids: np.ndarray, rotation: Rotation) -> np.ndarray:
    """The centroids after one round. Tasks send a sum for each centroid and
    component, and the number of its points as one more component."""
    k, size = centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for _, points, cluster, _ in _assigned(batches, centroids, rotation):
            for c in range(k):
                mine = points[cluster == c]
                total[c, :size] += mine.sum(axis=0, dtype=np.int64)
                total[c, size] += len(mine)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = stored.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    total = np.zeros(k * (size + 1), np.int64)
    for row in sums.collect():
        total[row["place"]] = row["total"]
    total = total.reshape(k, size + 1)
    filled = total[:, size] > 0
    moved = centroids.copy()
    moved[filled] = total[filled, :size] // total[filled, size:]
    return moved


def cluster_embeddings(
    embeddings: DataFrame, centroids: int = 8, rounds: int = 10, seed: int = 3, dimensions: int = DIMENSIONS
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of
    every vector that can be clustered."""
    points = checkpointed(integer_points(embeddings, dimensions))
    rotation = fit_rotation(points, points.count(), dimensions)

    def rotate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotation.apply(vectors.matrix(batch.column("point"), dimensions))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(lead.ravel()), lead.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(rest)], ["vec_id", "point", "lead", "rest"])

    kind = points.schema["vec_id"].dataType.simpleString()
    stored = checkpointed(points.mapInArrow(rotate, f"vec_id {kind}, point array<int>, lead array<double>, rest double"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = points.orderBy(order, "point").limit(centroids).collect()
    centres = np.array([row["point"] for row in first], np.int64).reshape(len(first), dimensions)
    for _ in range(rounds if len(first) else 0):
        centres = _moved(stored, centres, rotation)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, centres, rotation):
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    found = checkpointed(stored.mapInArrow(run, f"vec_id {kind}, cluster int, distance long"))
    of_cluster = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    # One entry for each centroid.
    inertias = F.array(*[F.lit(of_cluster.get(k, 0)).cast("long") for k in range(len(digests))]).cast("array<long>")
    return found.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(inertias, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(of_cluster.values())).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"),
    )
