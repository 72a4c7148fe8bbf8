"""Nearest neighbours against a comparison with all vectors."""

import numpy as np
import pytest

from fleetlife.llm.neighbours import nearest_neighbours
from fleetlife.llm.small_world import SmallWorld


def brute(rows, count=5):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    for q in sorted(i for i in good if i % 50 == 0):
        near = [(-float(good[q] @ v / np.linalg.norm(good[q]) / np.linalg.norm(v)), i) for i, v in good.items() if i != q]
        yield q, sorted((round(s, 9), i) for s, i in near)[:count]


def found(spark, rows):
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    got = {}
    for r in sorted(nearest_neighbours(df.repartition(3), df.where("vec_id % 50 = 0")).collect()):
        assert r.rank == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((round(-r.score, 9), r.vec_id))
    return got


def test_small_index_gives_all_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(90, 8)).astype(np.float32).tolist()
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7]
    # Many copies of one vector, a query among them, and odd vectors under ids of queries.
    rows = [*enumerate(vectors), *[(i, vectors[3]) for i in range(100, 160)], *[(1000 + 50 * i, v) for i, v in enumerate(odd)]]
    assert found(spark, rows) == dict(brute(rows))
    few = [(0, [1.0, 2.0]), (50, [2.0, 1.0]), (7, [1.0, 1.0])]
    assert found(spark, few) == dict(brute(few))
    assert found(spark, few[:1]) == found(spark, []) == {}


def test_shards_find_nearly_all_neighbours(spark):
    rng = np.random.default_rng(4)
    # A third of the vectors are near copies of one.
    vectors = np.vstack([rng.normal(size=(6000, 32)), rng.normal(size=32) + rng.normal(size=(3000, 32)) * 0.01])
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    got, want = found(spark, rows), dict(brute(rows))
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    assert sum(len(set(got[q]) & set(want[q])) for q in want) >= 0.95 * 5 * len(want)


def test_neighbours_without_structure_are_all_found(spark):
    rng = np.random.default_rng(8)
    rows = list(enumerate(rng.normal(size=(6000, 192)).astype(np.float32).tolist()))
    assert found(spark, rows) == dict(brute(rows))


def test_repeated_rows_take_no_places(spark):
    copies = [(i, [1.0, 2.0, 3.0]) for i in range(10, 60)]
    rows = [*copies, (7, [3.0, 1.0, 0.0]), (8, [0.0, 1.0, 0.0])]
    assert found(spark, [*rows, *rows, *rows]) == dict(brute(rows))


def test_graph_links_stay_within_bounds():
    vectors = np.random.default_rng(6).normal(size=(3000, 16))
    graph = SmallWorld(vectors, links=8, effort=32)
    assert graph.neighbours.shape == (3000, 16) and [len(x) for x in graph.levels] == [11, 187]
    for level in [*graph.levels, graph.neighbours]:
        assert level.max() < len(level) and (level != np.arange(len(level))[:, None]).all()
        assert all(len(set(row[row >= 0])) == (row >= 0).sum() for row in level)
    places, near = graph.search(graph.vectors, 40)
    assert (places[:, 0] == np.arange(3000)).mean() > 0.99 and (np.diff(near, axis=1) <= 0).all()
    assert near[:, 0] == pytest.approx(1, abs=1e-2)
