"""Near-duplicate embeddings: vectors linked by a cosine of ``COSINE`` or more.

1. **Cells.** Spherical k-means, fitted on about ``SAMPLE_ROWS`` vectors, assigns every
   vector to the cell of its nearest centroid.
2. **Balls.** Within a cell, blocks of vectors fold those that lie close around a common
   direction into one ball. A ball is so tight that all its members are linked, so a
   group of copies counts as a few balls, however large it is.
3. **Blocked products.** The balls of a cell are compared block by block. Two balls are
   linked as a whole, not at all, or, where their radii leave it open, member by member.
   Tasks pass on sums and a spanning forest of the links, not the links themselves.
   A ball near the border of its cell visits the cells of a smaller number there, so each
   pair meets once.
4. **Representatives.** Of all vectors connected by links, the smallest id is kept.

No link is ever set below ``COSINE``. Links are missed where a vector's neighbour lies in
a cell that it doesn't visit: it visits those that a neighbour at a cosine of just
``COSINE``, in a random direction, falls into within ``REACH`` standard deviations.
In up to nine dimensions (the square of ``REACH``) nothing is missed.

Null and zero vectors, those with null or non-finite components and those without an id
link with nothing, nor do vectors of different lengths. Rows that repeat an id are vectors
of their own, in one component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termbill.llm import vectors
from termbill.llm.near_duplicates import connected
from termbill.sources.sinks import checkpointed

COSINE = 0.95
SAMPLE_ROWS = 20_000
MOST_CELLS = 2_048
FIT_ROUNDS = 6
REACH = 3.0
#: Vectors, or balls, on each side of one product.
BLOCK = 1_000
#: Room for rounding, in radians, when whole balls are judged.
_MARGIN = 1e-6


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """``row, vec_id, size, unit`` of every row, numbered; those that can't link have
    a ``size`` of 0 and no ``unit``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            column, ids, alone = batch.column("embedding"), batch.column("vec_id"), np.ones(len(batch), bool)
            for size in set(vectors.lengths(column)) - {0}:
                at, values = vectors.of_length(column, int(size))
                largest = np.abs(values).max(axis=1)
                at, values = at[largest > 0], values[largest > 0] / largest[largest > 0, None]
                values /= np.sqrt((values**2).sum(axis=1))[:, None]
                known = ids.take(pa.array(at)).is_valid().to_numpy(zero_copy_only=False)
                at, values = at[known], values[known]
                alone[at] = False
                yield made(row + at, ids.take(pa.array(at)), size, _lists(values))
            at = np.flatnonzero(alone)
            yield made(row + at, ids.take(pa.array(at)), 0, pa.nulls(len(at), pa.list_(pa.float64())))
            row += len(column)

    def made(rows: np.ndarray, ids: pa.Array, size: int, units: pa.Array) -> pa.RecordBatch:
        sizes = pa.array(np.full(len(rows), size, np.int32))
        return pa.RecordBatch.from_arrays([pa.array(rows), ids, sizes, units], ["row", "vec_id", "size", "unit"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return embeddings.select("vec_id", "embedding").mapInArrow(run, f"row long, vec_id {kind}, size int, unit array<double>")


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))


def _spherical_means(values: np.ndarray, cells: int, cosine: float) -> np.ndarray:
    """Centroids of unit vectors. They start apart, so copies don't take several."""
    some = values[: 2 * cells]
    copies = np.tril(some @ some.T >= cosine, -1).any(axis=1)
    centroids = some[~copies][:cells]
    for _ in range(FIT_ROUNDS):
        home = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in np.array_split(values, 1 + len(values) // 4096)])
        order = np.argsort(home, kind="stable")
        filled, first = np.unique(home[order], return_index=True)
        total = np.add.reduceat(values[order], first)
        length = np.sqrt((total**2).sum(axis=1))
        fine = length > 1e-9
        centroids = centroids.copy()
        centroids[filled[fine]] = total[fine] / length[fine, None]
    return centroids


def fit_cells(units: DataFrame, count: int, cosine: float) -> dict[int, np.ndarray]:
    """Centroids for each length of vectors in a bounded sample. About as many as the
    square root of the number of vectors; a length outside the sample has one cell."""
    some = vectors.sample(units, "row", count, SAMPLE_ROWS).select("row", "size", "unit").toArrow().sort_by("row")
    sizes, column = some.column("size").to_numpy(), some.column("unit").combine_chunks()
    cells = {}
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        wanted = int(min(MOST_CELLS, max(1, np.sqrt(count * len(at) / len(sizes)))))
        cells[int(size)] = _spherical_means(vectors.matrix(column.take(pa.array(at)), int(size)), wanted, cosine)
    return cells


def _homes(units: DataFrame, cells: dict[int, np.ndarray]) -> DataFrame:
    """The units with their ``cell``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            cell = np.zeros(len(sizes), np.int32)
            for size in set(sizes) & cells.keys():
                at = np.flatnonzero(sizes == size)
                cell[at] = (vectors.matrix(batch.column("unit").take(pa.array(at)), size) @ cells[size].T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    kind = units.schema["vec_id"].dataType.simpleString()
    return units.mapInArrow(run, f"row long, vec_id {kind}, size int, unit array<double>, cell int")


def tight_balls(values: np.ndarray, cosine: float) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Members, centre and radius of balls whose members are all linked; vectors
    that no ball of two or more takes are left out."""
    half = np.arccos(cosine) / 2 - _MARGIN
    near = values @ values.T >= cosine
    free = near.sum(axis=1) > 1
    balls = []
    for leader in np.argsort(-near.sum(axis=1), kind="stable"):
        if not free[leader]:
            continue
        members = np.flatnonzero(near[leader] & free)
        centre = values[members].sum(axis=0)
        centre /= np.sqrt(centre @ centre)
        angle = np.arccos(np.clip(values[members] @ centre, -1, 1))
        inside = angle <= half
        free[leader] = False
        if inside.sum() > 1:
            free[members[inside]] = False
            balls.append((members[inside], centre, float(angle[inside].max())))
    return balls


def _balls(homes: DataFrame, cosine: float) -> DataFrame:
    """``row, vec_id, ball`` of every unit vector. The row that names its ball also has the
    ball's ``size, cell, centre, radius, weight``."""

    def fold(group: pa.Table) -> pa.Table:
        size, rows = group.column("size")[0].as_py(), group.column("row").to_numpy()
        centres = vectors.matrix(group.column("unit").combine_chunks(), size).copy()
        names, weight, radius = rows.copy(), np.ones(len(rows), np.int64), np.zeros(len(rows))
        for members, centre, far in tight_balls(centres.copy(), cosine):
            first = members[0]
            names[members], weight[first], radius[first], centres[first] = rows[first], len(members), far, centre
        leads = names == rows
        lists = _lists(centres).take(pa.array(np.where(leads, np.arange(len(rows)), 0), mask=~leads))
        return pa.table(
            [rows, group.column("vec_id"), names, group.column("size"), group.column("cell"), lists, radius, weight],
            ["row", "vec_id", "ball", "size", "cell", "centre", "radius", "weight"],
        )

    crowd = homes.groupBy("size", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    # As many rows as cells.
    spread = homes.join(F.broadcast(crowd), ["size", "cell"])
    grouped = spread.withColumn("part", F.pmod(F.xxhash64("row"), "parts")).drop("parts").groupBy("size", "cell", "part")
    kind = homes.schema["vec_id"].dataType.simpleString()
    return grouped.applyInArrow(fold, f"row long, vec_id {kind}, ball long, size int, cell int, centre array<double>, radius double, weight long")


def _visits(balls: DataFrame, cells: dict[int, np.ndarray], cosine: float) -> DataFrame:
    """The balls in their own cell (``home``) and in those that they visit."""
    apart = {size: np.sqrt(np.maximum(0, 2 - 2 * c @ c.T)) for size, c in cells.items()}
    steep = np.tan(np.arccos(cosine))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, home = batch.column("size").to_numpy(), batch.column("cell").to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.ones(len(home), bool))], [*batch.schema.names, "home"])
            for size in set(sizes) & cells.keys():
                at = np.flatnonzero(sizes == size)
                near = vectors.matrix(batch.column("centre").take(pa.array(at)), size) @ cells[size].T
                own = home[at]
                reach = steep * min(1, REACH / np.sqrt(size)) + np.sin(batch.column("radius").to_numpy()[at])
                behind = near[np.arange(len(at)), own, None] - near
                there = (behind <= reach[:, None] * apart[size][own]) & (np.arange(near.shape[1]) < own[:, None])
                who, cell = np.nonzero(there)
                for some in np.array_split(np.arange(len(who)), 1 + len(who) // 10_000):
                    moved = batch.take(pa.array(at[who[some]]))
                    columns = dict(zip(batch.schema.names, moved.columns)) | {"cell": pa.array(cell[some].astype(np.int32))}
                    yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(np.zeros(len(some), bool))], [*columns, "home"])

    return balls.mapInArrow(run, "ball long, size int, cell int, centre array<double>, radius double, weight long, home boolean")


def _in_blocks(visits: DataFrame) -> DataFrame:
    """The balls in all pairs of blocks (``i``, ``j``) of their cell that they belong to.

    A cell's own balls form blocks 0 to m - 1, its visitors the blocks after; a cell
    that is small enough is a single pair."""
    sizes = visits.groupBy("size", "cell").agg(F.count_if("home").alias("own"), F.count_if(~F.col("home")).alias("guests"))
    m = F.greatest(F.ceil(F.col("own") / BLOCK), F.lit(1))
    more = F.when((m == 1) & (F.col("guests") <= 4 * BLOCK), 0).otherwise(F.ceil(F.col("guests") / BLOCK))
    # As many rows as cells.
    sizes = sizes.where("own > 0").select("size", "cell", m.alias("m"), more.alias("more"))
    placed = visits.join(F.broadcast(sizes), ["size", "cell"]).withColumn("part", F.when(F.col("home"), F.pmod(F.xxhash64("ball"), "m")).otherwise(-1))

    def pair(i: Column, j: Column) -> Column:
        return F.struct(i.cast("long").alias("i"), j.cast("long").alias("j"))

    blocks = F.sequence(F.lit(0).cast("long"), F.col("m") - 1)
    part, guest = F.col("part"), F.col("m") + F.pmod(F.xxhash64("ball"), F.greatest("more", F.lit(1)))
    own = F.transform(blocks, lambda k: pair(F.least(k, part), F.greatest(k, part)))
    to_guests = F.when(F.col("more") > 0, F.transform(F.sequence(F.col("m"), F.col("m") + F.col("more") - 1), lambda k: pair(part, k)))
    to_guests = F.coalesce(to_guests, F.array().cast("array<struct<i:bigint,j:bigint>>"))
    visiting = F.transform(blocks, lambda k: pair(k, F.when(F.col("more") > 0, guest).otherwise(0)))
    pairs = F.when(F.col("home"), F.concat(own, to_guests)).otherwise(visiting)
    return placed.select("size", "cell", "ball", "centre", "radius", "weight", "part", F.inline(pairs))


def _forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all that the given ones do, one for each node but the first."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.split(ends, 2)
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        moved = label.copy()
        np.minimum.at(moved, a, low)
        np.minimum.at(moved, b, low)
        moved = moved[moved]
        if (moved == label).all():
            return nodes[label[label != np.arange(len(nodes))]], nodes[label != np.arange(len(nodes))]
        label = moved


_FOUND = "node long, other long, n long, kind string"


def _found(parts: list[tuple[str, np.ndarray, np.ndarray | None, np.ndarray | None]]) -> pa.Table:
    """Rows of ``node, other, n, kind``."""
    columns = [[], [], [], []]
    for kind, node, other, n in parts:
        for values, column in zip((node, other, n), columns):
            column.append(pa.nulls(len(node), pa.int64()) if values is None else pa.array(values.astype(np.int64)))
        columns[3].append(pa.array([kind] * len(node), pa.string()))
    return pa.table([pa.chunked_array(c) for c in columns], ["node", "other", "n", "kind"])


def _sums(nodes: np.ndarray, n: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(nodes, return_inverse=True)
    return found, np.bincount(at, n, len(found)).astype(np.int64)


def _compare_balls(pairs: DataFrame, cosine: float) -> DataFrame:
    """For each pair of blocks: how many vectors each ball links with (``count``), edges
    that connect linked balls (``edge``), and balls to compare by members (``open``)."""
    limit = np.arccos(cosine)

    def compare(group: pa.Table) -> pa.Table:
        size, i, j = (group.column(c)[0].as_py() for c in ("size", "i", "j"))
        centres = vectors.matrix(group.column("centre").combine_chunks(), size)
        ball, radius, weight, part = (group.column(c).to_numpy() for c in ("ball", "radius", "weight", "part"))
        left, right = np.flatnonzero(part == i), np.arange(len(part)) if i == j else np.flatnonzero(part != i)
        place = np.where(part == i, np.arange(len(part)), len(part))
        found = []
        for some in np.array_split(left, 1 + len(left) * len(right) // 4_000_000):
            if not len(some) or not len(right):
                continue
            product = centres[some] @ centres[right].T
            least = np.cos(min(np.pi, limit + radius[some].max() + radius[right].max() + _MARGIN))
            a, b = np.nonzero(product >= min(least, cosine))
            value, a, b = product[a, b], some[a], right[b]
            once = (place[b] > place[a]) & (b != a)  # pairs within the block once
            found.append((value[once], a[once], b[once]))
        value, a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0), *np.zeros((2, 0), np.int64))
        angle, both = np.arccos(np.clip(value, -1, 1)), radius[a] + radius[b]
        linked = np.where(both > 0, angle + both <= limit - _MARGIN, value >= cosine)
        unsure = (both > 0) & ~linked & (angle - both <= limit + _MARGIN)
        x, y = a[linked], b[linked]
        nodes, n = _sums(np.concatenate([ball[x], ball[y]]), np.concatenate([weight[y], weight[x]]))
        # The larger ball comes first: it is compared with all its open partners at once.
        a, b = a[unsure], b[unsure]
        swap = weight[b] > weight[a]
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        return _found([("count", nodes, None, n), ("edge", *_forest(ball[x], ball[y]), None), ("open", ball[a], ball[b], weight[b])])

    return pairs.groupBy("size", "cell", "i", "j").applyInArrow(compare, _FOUND)


def _compare_members(unsure: DataFrame, members: DataFrame, cosine: float) -> DataFrame:
    """:func:`_compare_balls` for the members of balls that are open to each other;
    counts are those of single vectors."""

    def compare(group: pa.Table) -> pa.Table:
        size = group.column("size")[0].as_py()
        units = vectors.matrix(group.column("unit").combine_chunks(), size)
        row, ball, lead, first = (group.column(c).to_numpy() for c in ("row", "ball", "lead", "first"))
        left, right = np.flatnonzero(first), np.flatnonzero(~first)
        nodes, edges = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for some in np.array_split(right, 1 + len(left) * len(right) // 4_000_000):
            a, b = np.nonzero(units[left] @ units[some].T >= cosine)
            nodes += [row[left[a]], row[some[b]]]
            edges.append(np.unique(ball[some[b]]))
        found, n = _sums(np.concatenate(nodes), None)
        others = np.unique(np.concatenate(edges))
        return _found([("count", found, None, n), ("edge", np.full(len(others), lead[0]), others, None)])

    # A ball with very many open partners meets them in several tasks.
    crowd = unsure.groupBy("node").agg(F.ceil(F.sum("n") / (4 * BLOCK)).alias("slices"))
    pairs = unsure.join(crowd, "node").withColumn("slice", F.pmod(F.xxhash64("other"), "slices"))
    firsts = pairs.select(F.col("node").alias("lead"), "slice", F.col("node").alias("ball"), F.lit(True).alias("first")).distinct()
    others = pairs.select(F.col("node").alias("lead"), "slice", F.col("other").alias("ball"), F.lit(False).alias("first"))
    rows = firsts.union(others).join(members, "ball")
    return rows.groupBy("lead", "slice").applyInArrow(compare, _FOUND)


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``embeddings``."""
    units = checkpointed(unit_vectors(embeddings))
    able = units.where("size > 0")
    cells = fit_cells(able, able.count(), cosine)
    homes = checkpointed(_homes(able, cells))
    folded = checkpointed(_balls(homes, cosine))
    balls = folded.where("ball = row").select("ball", "size", "cell", "centre", "radius", "weight")
    found = checkpointed(_compare_balls(_in_blocks(checkpointed(_visits(balls, cells, cosine))), cosine))
    members = homes.select("row", "size", "unit").join(folded.select("row", "ball"), "row")
    closer = checkpointed(_compare_members(found.where("kind = 'open'").select("node", "other", "n"), members, cosine))

    # From here on a ball goes by its smallest id, so that a class is named by its own.
    names = checkpointed(folded.groupBy("ball").agg(F.min("vec_id").alias("id")))
    edges = found.union(closer).where("kind = 'edge'").select(F.col("node").alias("ball"), "other").distinct()
    edges = edges.join(names, "ball").select(F.col("id").alias("left"), F.col("other").alias("ball"))
    edges = edges.join(names, "ball").select("left", F.col("id").alias("right"))
    of_ball = found.where("kind = 'count'").groupBy(F.col("node").alias("ball")).agg(F.sum("n").alias("by_ball"))
    of_row = closer.where("kind = 'count'").groupBy(F.col("node").alias("row")).agg(F.sum("n").alias("by_row"))
    groups = balls.select("ball", "weight").join(names, "ball").join(of_ball, "ball", "left").join(connected(edges), "id", "left")
    n_links = F.col("weight") - 1 + F.coalesce("by_ball", F.lit(0)) + F.coalesce("by_row", F.lit(0))
    linked = folded.select("row", "vec_id", "ball").join(groups, "ball").join(of_row, "row", "left")
    result = linked.select("vec_id", n_links.alias("n_links"), F.coalesce("class", "id").alias("component_id"))
    alone = units.where("size = 0").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return result.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
