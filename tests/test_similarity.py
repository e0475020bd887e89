"""Nearest neighbours through cells against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from touchline.operators import similarity

FEATURES = ["f1", "f2", "f3", "f4", "f5", "f6"]
SCHEMA = "player_id long, position string, " + ", ".join(f"{f} double" for f in FEATURES)


def players(n: int, seed: int = 1) -> list[tuple]:
    rng = np.random.default_rng(seed)
    values = rng.uniform(0, 100, (n, 6)).round(1)
    values[: n // 3] = 0.0  # a third of all rows share one profile
    return [(i, "MF"[i % 5 == 0], *map(float, v)) for i, v in enumerate(values)]


@pytest.mark.parametrize("cell_size", [40, 10_000])
def test_distances_stay_within_the_bound(spark, cell_size):
    rows = players(1500)
    found = {}
    for r in similarity.similar_players(spark.createDataFrame(rows, SCHEMA), FEATURES, cell_size=cell_size).collect():
        found.setdefault(r.player_id, {})[r["rank"]] = (r.distance, r.peer_id)
    assert len(found) == len(rows)
    values, positions = np.array([r[2:] for r in rows]), np.array([r[1] for r in rows])
    for i, row in enumerate(rows):
        peers = np.flatnonzero((positions == row[1]) & (np.arange(len(rows)) != i))
        distances = np.sqrt(((values[peers] - values[i]) ** 2).sum(1)).round(9)
        exact = sorted(zip(distances.tolist(), peers.tolist()))[:5]
        got = [found[i][rank] for rank in range(1, 6)]
        assert len({peer for _, peer in got}) == 5 and got == sorted(got)
        for (distance, peer), (least, _) in zip(got, exact):
            assert distance == pytest.approx(np.sqrt(((values[peer] - values[i]) ** 2).sum()), abs=1e-8)
            assert distance <= max(1.05 * least, least + 0.5) + 1e-8
        if cell_size > len(rows):
            assert got == exact


def test_small_and_odd_positions(spark):
    rows = [(1, "G", None, None, 1.0, 1.0, 1.0, 1.0), (2, "D", *[5.0] * 6), (3, "D", *[6.0] * 6), (4, None, *[6.0] * 6), (3, "D", *[6.0] * 6)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in similarity.similar_players(table, FEATURES).orderBy("player_id").collect()]
    assert found == [(2, "D", 1, 3, pytest.approx(6**0.5)), (3, "D", 1, 2, pytest.approx(6**0.5))]
    assert similarity.similar_players(table.limit(0), FEATURES).count() == 0


def test_cells_bound_the_comparisons(spark):
    points = np.random.default_rng(2).uniform(0, 100, (4000, 6))
    tree, cells = similarity.cut_space(points, 16)
    sizes = np.bincount(similarity.cell_of(points, tree))
    assert (cells, len(sizes)) == (16, 16) and sizes.max() <= 1.2 * sizes.min()
    near = similarity.cells_within(points[:50], np.full(50, 8.0), tree)
    for point, found in zip(points[:50], near):
        within = np.sqrt(((points - point) ** 2).sum(1)) < 8
        assert set(similarity.cell_of(points[within], tree)) <= set(found)
    assert np.mean([len(f) for f in near]) < 8
