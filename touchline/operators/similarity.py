"""Nearest neighbours among the players of a position.

Comparing all pairs of a position grows with its square.  Instead the space of
profiles is cut into cells of similar size.  A player's nearest peers within the
own cell bound how far the search has to go, and only the cells within that reach
are searched.  Players with equal profiles are one point of the search, so a
profile that very many share, such as all zeros, costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.lineage import cut_lineage
from touchline.operators.gold import SCOUTING_PERCENTILES_SQL

#: The profile of the radar chart: six percentiles among positional peers.
PROFILE = ["pct_xt", "pct_passes_vol", "pct_pass_acc", "pct_shots", "pct_xg", "pct_sav_quality"]

#: Distinct profiles aimed at per cell, and the most cells that a cohort is cut into.
CELL_SIZE = 2000
MAX_CELLS = 4096
#: Profiles sampled per cell to find the cuts.
SAMPLED = 50

# A peer may be farther than the true one of its rank by this factor or this
# distance, whichever is more.  Cells that could improve on a distance by less
# aren't searched.
FACTOR, SLACK = 1.05, 0.5

# A cell, or a cut: (dimension, value, what is below, what is not).
Tree = int | tuple


def cut_space(points: np.ndarray, cells: int, first: int = 0) -> tuple[Tree, int]:
    """Cut at medians of the widest dimension; returns the tree and the next free cell."""
    if cells > 1 and len(points):
        widest = int(np.argmax(np.ptp(points, axis=0)))
        value = float(np.median(points[:, widest]))
        below = points[:, widest] < value
        if below.any():
            left, free = cut_space(points[below], cells // 2, first)
            right, free = cut_space(points[~below], cells - cells // 2, free)
            return (widest, value, left, right), free
    return first, first + 1


def cell_of(points: np.ndarray, tree: Tree) -> np.ndarray:
    if isinstance(tree, int):
        return np.full(len(points), tree)
    dimension, value, left, right = tree
    below = points[:, dimension] < value
    found = np.empty(len(points), int)
    found[below], found[~below] = cell_of(points[below], left), cell_of(points[~below], right)
    return found


def cells_within(points: np.ndarray, reach: np.ndarray, tree: Tree) -> list[list[int]]:
    """For each point, all cells with a place nearer than its reach."""
    found = [[] for _ in points]

    def visit(node: Tree, rows: np.ndarray, gaps: np.ndarray) -> None:
        # ``gaps`` holds each point's distance to the node's space, per dimension.
        near = (gaps**2).sum(1) < reach[rows] ** 2
        rows, gaps = rows[near], gaps[near]
        if isinstance(node, int):
            for row in rows:
                found[row].append(node)
            return
        dimension, value, left, right = node
        past = points[rows, dimension] - value
        for child, gap in ((left, past), (right, -past)):
            moved = gaps.copy()
            moved[:, dimension] = np.maximum(moved[:, dimension], gap)
            visit(child, rows, moved)

    visit(tree, np.arange(len(points)), np.zeros(points.shape))
    return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def nearest(queries: np.ndarray, points: np.ndarray, ids: list[list[int]], k: int) -> Iterator[list[tuple[float, int]]]:
    """Per query, the ``k`` nearest ids with their distances, ties by id.

    Each point holds one or more ids in ascending order.  Distances are compared
    in blocks, so memory grows with the points alone.
    """
    block = max(1, 4_000_000 // max(points.size, 1))
    for start in range(0, len(queries), block):
        part = queries[start : start + block]
        distances = np.sqrt(((part[:, None] - points[None]) ** 2).sum(2)).round(9)
        for row in distances:
            # The k nearest points hold k ids at least; points as far as the last may hold lower ones.
            limit = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
            peers = sorted((float(row[i]), peer) for i in np.flatnonzero(row <= limit) for peer in ids[i])
            yield peers[:k]


def similar_players(players: DataFrame, features: list[str] = PROFILE, k: int = 5, cell_size: int = CELL_SIZE) -> DataFrame:
    """For each row of ``players``, the ``k`` players of the same position with the nearest profile.

    A profile is the row's ``features``, NULL read as 0.  Ranks follow the
    distance, then the peer's id.  The distance at a rank exceeds the smallest
    possible one by at most 5% or 0.5, whichever is larger; with fewer distinct
    profiles than ``cell_size`` in a position it is exact.  A player alone in a
    position has no rows.
    """
    profile = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]).alias("profile")
    rows = cut_lineage(players.select("player_id", "position", profile).filter("position IS NOT NULL").distinct())
    # Spark keeps the first ids of each group before it shuffles, so a common profile is not gathered.
    first = F.row_number().over(Window.partitionBy("position", "profile").orderBy("player_id"))
    points = rows.withColumn("_n", first).filter(F.col("_n") <= k + 1).groupBy("position", "profile").agg(
        F.sort_array(F.collect_list("player_id")).alias("ids")
    )
    points = cut_lineage(points)
    trees = _cut_cohorts(points, cell_size)
    places = cut_lineage(_placed(points, trees))
    peers = _peers(places, trees, k + 1)
    own = F.filter("peers", lambda p: p["peer_id"] != F.col("player_id"))
    ranked = rows.join(peers, ["position", "profile"]).select(
        "player_id", "position", F.posexplode(F.slice(own, 1, k)).alias("rank", "peer")
    )
    return ranked.select("player_id", "position", (F.col("rank") + 1).alias("rank"), "peer.peer_id", "peer.distance")


def _cut_cohorts(points: DataFrame, cell_size: int) -> dict[str, Tree]:
    """The cells of each position, cut where a sample of its profiles has its medians."""
    trees = {}
    for position, n in points.groupBy("position").count().collect():
        cells = min(-(-n // cell_size), MAX_CELLS)
        if cells == 1:
            trees[position] = 0
            continue
        share = F.pmod(F.xxhash64("profile"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, cells * SAMPLED / n))
        sample = points.filter((F.col("position") == position) & share).select("profile").collect()
        trees[position], _ = cut_space(np.array([r.profile for r in sample]), cells)
    return trees


def _placed(points: DataFrame, trees: dict[str, Tree]) -> DataFrame:
    """The points with the cell that each lies in."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = np.array(batch.column("position").to_pylist(), object)
            profiles, cells = _matrix(pa.chunked_array([batch.column("profile")])), np.zeros(len(positions), int)
            for position in set(positions):
                same = positions == position
                cells[same] = cell_of(profiles[same], trees[position])
            yield batch.append_column("cell", pa.array(cells, pa.int32()))

    return points.select("position", "profile", "ids").mapInArrow(place, "position string, profile array<double>, ids array<long>, cell int")


def _peers(places: DataFrame, trees: dict[str, Tree], k: int) -> DataFrame:
    """Per distinct profile, its ``k`` nearest ids, those of the profile itself included."""

    def visits(cell: pa.Table) -> pa.Table:
        """The cells that each profile of one cell has to be searched for in."""
        profiles = _matrix(cell.column("profile"))
        tree = trees[cell.column("position")[0].as_py()]
        near = nearest(profiles, profiles, cell.column("ids").to_pylist(), k)
        reach = np.array([found[-1][0] if len(found) == k else np.inf for found in near])
        # The own cell is always searched, however small the reach.
        reach = np.minimum(reach / FACTOR, reach - SLACK).clip(1e-9)
        cells = [sorted({own, *found}) for own, found in zip(cell.column("cell").to_pylist(), cells_within(profiles, reach, tree))]
        return pa.table({"position": cell.column("position"), "profile": cell.column("profile"), "cells": pa.array(cells, pa.list_(pa.int32()))})

    def search(queries: pa.Table, cell: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and cell.num_rows:
            found = list(nearest(_matrix(queries.column("profile")), _matrix(cell.column("profile")), cell.column("ids").to_pylist(), k))
        peer = pa.struct([("distance", pa.float64()), ("peer_id", pa.int64())])
        lists = [[{"distance": d, "peer_id": i} for d, i in peers] for peers in found]
        return pa.table({**{c: queries.column(c).slice(0, len(found)) for c in ("position", "profile")}, "peers": pa.array(lists, pa.list_(peer))})

    by_cell = places.groupBy("position", "cell")
    queries = by_cell.applyInArrow(visits, "position string, profile array<double>, cells array<int>")
    queries = queries.select("position", "profile", F.explode("cells").alias("cell"))
    found = queries.groupBy("position", "cell").cogroup(by_cell).applyInArrow(
        search, "position string, profile array<double>, peers array<struct<distance: double, peer_id: long>>"
    )
    lists = found.groupBy("position", "profile").agg(F.flatten(F.collect_list("peers")).alias("peers"))
    # Stored, so that Spark can split the rows of a profile that very many players share.
    return cut_lineage(lists.select("position", "profile", F.slice(F.sort_array("peers"), 1, k).alias("peers")))


# DuckDB statement over the stored tables: all pairs of a position, so for small tables only.
_GAP = " + ".join(f"power(coalesce(a.{c}, 0) - coalesce(b.{c}, 0), 2)" for c in PROFILE)
SIMILAR_PLAYERS_SQL = f"""WITH scouting AS ({SCOUTING_PERCENTILES_SQL}),
pairs AS (
    SELECT a.player_id, a.position, b.player_id AS peer_id, round(sqrt({_GAP}), 9) AS distance
    FROM scouting a JOIN scouting b ON a.position = b.position AND a.player_id <> b.player_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY player_id, position ORDER BY distance, peer_id) AS rank FROM pairs)
SELECT player_id, position, CAST(rank AS INT) AS rank, peer_id, distance FROM ranked WHERE rank <= 5"""
