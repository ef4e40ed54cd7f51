"""Approximate nearest neighbours by cosine, through stable projections and kd-trees.

Vectors are scaled to unit length and projected on a few random Gaussian directions.
The squared projected distance of two vectors, divided by their squared distance, then
follows a chi-square law. A kd-tree over the projections deals the vectors into cells;
within a cell a finer tree yields leaves by rising projected distance. Their vectors
are verified exactly until the law says that a nearer one beyond would have shown up
already, and the same test tells which other cells a query must still visit.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattrise.llm.common import stage_table

#: Directions; an even number has a closed chi-square distribution.
DIRECTIONS = 8
#: Chance at which a nearer vector beyond the visited leaves counts as ruled out.
CONFIDENCE = 0.9
CELL_ROWS = 8_192
#: The upper tree is fitted on the projections of a sample, so many for each cell but this
#: many at least; every vector is indexed.
CELL_SAMPLE = 16
SAMPLE_ROWS = 20_000
LEAF_ROWS = 128
#: A matrix product may differ from the exact sum by this much.
ROUNDING = 1e-9


def chi_square(x: np.ndarray | float, degrees: int = DIRECTIONS) -> np.ndarray | float:
    """Chi-square distribution function for an even number of degrees of freedom."""
    half = np.minimum(x, 1e4) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))


class KdTree:
    """A balanced kd-tree: splits by node, and the box of each leaf."""

    def __init__(self, points: np.ndarray, depth: int) -> None:
        nodes, width = 2**depth - 1, points.shape[1]
        self.depth, self.axis, self.at = depth, np.zeros(nodes, dtype=np.int64), np.full(nodes, np.inf)
        self.low = np.full((2**depth, width), -np.inf)
        self.high = np.full((2**depth, width), np.inf)
        self._split(points, 0, 0, 2**depth)

    def _split(self, points: np.ndarray, node: int, first: int, last: int) -> None:
        if last - first == 1:
            return
        middle = (first + last) // 2
        if len(points):
            axis = int(np.argmax(np.ptp(points, axis=0)))
            at = float(np.median(points[:, axis]))
            self.axis[node], self.at[node] = axis, at
            self.high[first:middle, axis] = np.minimum(self.high[first:middle, axis], at)
            self.low[middle:last, axis] = np.maximum(self.low[middle:last, axis], at)
            above = points[:, axis] > at
        else:
            above = np.zeros(0, dtype=bool)
        self._split(points[~above], 2 * node + 1, first, middle)
        self._split(points[above], 2 * node + 2, middle, last)

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.at[node])
        return node - (2**self.depth - 1)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance of a point to each leaf's box."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return (gap * gap).sum(axis=1)


@cache
def directions(width: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((width, DIRECTIONS))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _depth(rows: int, per_leaf: int) -> int:
    return max(0, math.ceil(math.log2(max(1, rows / per_leaf))))


class Cell:
    """The vectors of one cell, by the leaves of their own tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projected: np.ndarray) -> None:
        self.tree = KdTree(projected, _depth(len(ids), LEAF_ROWS))
        leaf = self.tree.leaf(projected)
        order = np.lexsort((ids, leaf))
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.ends = np.searchsorted(leaf[order], np.arange(2**self.tree.depth + 1))

    def search(self, own: int, vector: np.ndarray, point: np.ndarray, k: int, bound: float) -> list[tuple[float, int]]:
        """The ``k`` nearest found, as (-cosine, id); ``bound`` is a squared distance known to hold ``k``."""
        gaps = self.tree.distances(point)
        norm, best, done, step = math.sqrt(float((vector * vector).sum())), [], 0, 4
        order = np.argsort(gaps, kind="stable")
        while done < len(order):
            gap = gaps[order[done]]
            if gap > 0 and chi_square(gap / max(bound, 1e-300)) >= CONFIDENCE:
                break
            rows = np.concatenate([np.arange(self.ends[x], self.ends[x + 1]) for x in order[done : done + step]])
            rough = self.vectors[rows] @ vector / (self.norms[rows] * norm)
            floor = -best[-1][0] if len(best) == k else -np.inf
            if len(rows) > k + 1:  # own vector may be among them
                floor = max(floor, np.partition(rough, -k - 1)[-k - 1])
            near = rows[(rough >= floor - ROUNDING) & (self.ids[rows] != own)]
            cosines = (self.vectors[near] * vector).sum(axis=1) / (self.norms[near] * norm)
            best = sorted([*best, *zip((-cosines).tolist(), self.ids[near].tolist())])[:k]
            if len(best) == k:
                bound = min(bound, max(0.0, 2 + 2 * best[-1][0]))
            done, step = done + step, min(2 * step, 64)
        return best


FOUND = "query_id bigint, vec_id bigint, score double"


def _visit(members: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """Search each visited cell: members and then visitors stream by, cell after cell."""
    rows = members.select("cell", F.lit(0).alias("visitor"), "id", "vector", F.lit(np.inf).alias("bound"))
    rows = rows.unionByName(visits.select("cell", F.lit(1).alias("visitor"), "id", "vector", "bound"))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held, cell = None, [], None
        for batch in batches:
            out = []
            for key, group in batch.groupby("cell", sort=True):
                if key != number:
                    number, held, cell = key, [], None
                vectors = np.array(group.vector.tolist(), dtype=np.float64)
                projected = _unit(vectors) @ directions(vectors.shape[1])
                new = group.visitor.to_numpy() == 0
                if new.any():
                    held.append((group.id.to_numpy()[new], vectors[new], projected[new]))
                if not new.all() and cell is None and held:
                    cell = Cell(*(np.concatenate(x) for x in zip(*held)))
                if cell is not None:
                    for i in np.flatnonzero(~new):
                        own = int(group.id.iloc[i])
                        found = cell.search(own, vectors[i], projected[i], k, float(group.bound.iloc[i]))
                        out.extend((own, other, -minus) for minus, other in found)
            yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return rows.repartition("cell").sortWithinPartitions("cell", "visitor").mapInPandas(run, FOUND)


def _projections(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            vectors = np.array(batch.vector.tolist(), dtype=np.float64)
            yield pd.DataFrame({"point": list((_unit(vectors) @ directions(vectors.shape[1])).astype(np.float32))})


def _nearest(found: DataFrame, k: int) -> DataFrame:
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector``: rows whose vector is finite, complete and not zero, as doubles."""
    rows = df.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = "forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x != 0)"
    return rows.where(f"id is not null and vector is not null and {finite}")


def nearest_neighbours(
    df: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``df`` found for each query: ``query_id, rank, vec_id, score``.

    ``score`` is the cosine in double precision; ties go to the smaller id, and a row is
    never its own neighbour. Rows with null, zero or non-finite vectors take no part, and
    vectors are compared with those of their own length. Of equal vectors only the
    ``k + 1`` smallest ids are searched, as no result can hold others.
    """
    rows = usable_vectors(df, key, vector)
    copies = Window.partitionBy("vector").orderBy("id")
    rows = rows.distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    rows = stage_table(rows, "vectors")
    # Each length has an upper tree of its own, whose cells are numbered on from the last one's.
    upper, base, cells = {}, {}, 0
    for width, count in sorted(rows.groupBy(F.size("vector")).count().collect()):
        depth, points = _depth(count, CELL_ROWS), np.zeros((0, DIRECTIONS))
        if depth:
            size = max(SAMPLE_ROWS, CELL_SAMPLE * 2**depth)
            sample = rows.where(F.size("vector") == width).orderBy(F.xxhash64("id")).limit(size)
            points = np.array(sample.mapInPandas(_projections, "point array<float>").toPandas().point.tolist(), dtype=np.float64)
        upper[width], base[width] = KdTree(points, depth), cells
        cells += 2**depth
    asked = usable_vectors(queries, key, vector).distinct()

    def own_cell(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, group in batch.groupby(batch.vector.map(len)):
                if width in upper:
                    points = _unit(np.array(group.vector.tolist(), dtype=np.float64)) @ directions(width)
                    yield group.assign(cell=base[width] + upper[width].leaf(points))

    def other_cells(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                vector = np.array(row.vector, dtype=np.float64)[None]
                tree, onto = upper[vector.shape[1]], directions(vector.shape[1])
                point = (_unit(vector) @ onto)[0]
                open_cells = chi_square(tree.distances(point) / max(row.bound, 1e-300)) < CONFIDENCE
                open_cells[tree.leaf(point[None])[0]] = False
                cells = base[vector.shape[1]] + np.flatnonzero(open_cells)
                if len(cells):
                    yield pd.DataFrame({"cell": cells, "id": row.id, "vector": [row.vector] * len(cells), "bound": row.bound})

    celled = "id bigint, vector array<double>, cell bigint"
    members = stage_table(rows.mapInPandas(own_cell, celled), "cells")
    asked = stage_table(asked.mapInPandas(own_cell, celled), "queries")
    first = stage_table(_nearest(_visit(members, asked.withColumn("bound", F.lit(np.inf)), k), k), "nearest")
    bounds = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    bound = F.when(F.col("n") == k, F.greatest(F.lit(0.0), 2 - 2 * F.col("least"))).otherwise(F.lit(np.inf))
    further = asked.join(bounds, F.col("id") == F.col("query_id"), "left").select("id", "vector", bound.alias("bound"))
    visits = further.mapInPandas(other_cells, "cell bigint, id bigint, vector array<double>, bound double")
    found = first.select("query_id", "vec_id", "score").unionByName(_visit(members, visits, k))
    return _nearest(found, k).select("query_id", "rank", "vec_id", "score")
