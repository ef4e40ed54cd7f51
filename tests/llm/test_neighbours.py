"""Neighbours against brute force over clustered vectors, with odd rows among them."""

from __future__ import annotations

import numpy as np

from wattrise.llm import neighbours
from wattrise.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>"


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 300)  # several cells at this size
    r = np.random.default_rng(5)
    vectors = (r.standard_normal((40, 24))[r.integers(0, 40, 2_000)] + 0.5 * r.standard_normal((2_000, 24))).astype(np.float32)
    vectors[1_000:1_400] = vectors[7]  # one vector that many rows share
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], SCHEMA)
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    v = vectors.astype(float)
    norms = np.sqrt((v * v).sum(axis=1))
    hits = 0
    for q in range(0, 2_000, 50):
        cosine = (v * v[q]).sum(axis=1) / norms / norms[q]
        best = [k for k in np.lexsort((np.arange(2_000), -cosine)) if k != q][:5]
        own = sorted((x.rank, x.vec_id, x.score) for x in found if x.query_id == q)
        assert [x[0] for x in own] == [1, 2, 3, 4, 5]
        assert np.allclose([x[2] for x in own], cosine[[x[1] for x in own]], atol=1e-12)
        hits += len({x[1] for x in own} & set(best))
    assert hits >= 0.95 * 200
    shared = [x.vec_id for x in sorted(found) if x.query_id == 1_000]
    assert shared == [7, 1_001, 1_002, 1_003, 1_004]  # ties go to the smaller id


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [1.0, None])]
    rows += [(6, [float("inf"), 1.0]), (7, [1.0]), (None, [1.0, 1.0]), (8, []), (9, [0.0, 3.0]), (0, [1.0, 0.0])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted(nearest_neighbours(table, table).collect())
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (0, 2, 9), (1, 1, 0), (1, 2, 9), (9, 1, 0), (9, 2, 1)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).collect() == []


def test_each_length_is_searched_on_its_own(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [1.0] * 4), (4, [2.0] * 4)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted(nearest_neighbours(table, table).collect())
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, 1, 1), (1, 1, 0), (3, 1, 4), (4, 1, 3)]


def test_a_cell_loses_hardly_any_neighbour():
    r = np.random.default_rng(3)
    vectors = r.standard_normal((100, 32))[r.integers(0, 100, 8_000)] + 0.5 * r.standard_normal((8_000, 32))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    projected = unit @ neighbours.directions(32)
    cell, hits = neighbours.Cell(np.arange(8_000), vectors, projected), 0
    for q in range(0, 8_000, 20):
        best = [k for k in np.argsort(-(unit @ unit[q]))[:6] if k != q][:5]
        hits += len({x[1] for x in cell.search(q, vectors[q], projected[q], 5, np.inf)} & set(best))
    assert hits >= 0.999 * 2_000
