"""Fitting the expected-threat grid to stored actions and shots.

Spark counts the moves between zones and the shots from them.  What remains is
one equation per zone, a system whose size is that of the grid.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import count_if, is_true
from touchline.functions.threat import ZONES_X, ZONES_Y, zone
from touchline.operators.silver import valid_shots


def _zone_number(x: str | Column, y: str | Column) -> Column:
    return zone(x, ZONES_X) * F.lit(ZONES_Y) + zone(y, ZONES_Y)


def zone_moves(actions: DataFrame) -> DataFrame:
    """Passes and carries between each pair of zones, and how many succeeded."""
    carry = is_true(F.col("event_action_type") == "ball-carry")
    moves = actions.filter((F.col("event_category") == "passes") | carry).select(
        _zone_number("player_coordinates.x", "player_coordinates.y").alias("origin"),
        _zone_number("pass_end_coordinates.x", "pass_end_coordinates.y").alias("end"),
        (carry | is_true("outcome")).alias("success"),
    )
    return moves.dropna(subset=["origin", "end"]).groupBy("origin", "end").agg(
        F.count("*").alias("moves"), count_if(F.col("success")).alias("successes")
    )


def zone_shots(shots: DataFrame) -> DataFrame:
    """Shots and goals from each zone."""
    x = F.lit(100.0) - F.col("player_coordinates.x")
    placed = valid_shots(shots).select(_zone_number(x, "player_coordinates.y").alias("origin"), "shot_type")
    return placed.dropna(subset=["origin"]).groupBy("origin").agg(
        F.count("*").alias("shots"), count_if(F.col("shot_type") == "goal").alias("goals")
    )


def solve_threat(successes: np.ndarray, attempts: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """Smallest non-negative ``t`` with ``attempts * t = goals + successes @ t``.

    A zone from which no chain of moves leads to a goal has threat 0.  From all
    others play can end, so their equations have exactly one solution.
    """
    scoring = goals > 0
    while (grown := scoring | (successes[:, scoring] > 0).any(axis=1)).sum() > scoring.sum():
        scoring = grown
    threat = np.zeros(len(goals))
    system = np.diag(attempts[scoring]) - successes[np.ix_(scoring, scoring)]
    threat[scoring] = np.linalg.solve(system, goals[scoring])
    return threat.clip(0.0, 1.0)


def fit_threat_grid(actions: DataFrame, shots: DataFrame) -> DataFrame:
    """One row per zone: its moves, shots, goals and the probability that
    possession there ends in a goal."""
    n = ZONES_X * ZONES_Y
    moves, successes = np.zeros((n, n)), np.zeros((n, n))
    for r in zone_moves(actions).collect():
        moves[r["origin"], r["end"]], successes[r["origin"], r["end"]] = r["moves"], r["successes"]
    taken, goals = np.zeros(n), np.zeros(n)
    for r in zone_shots(shots).collect():
        taken[r["origin"]], goals[r["origin"]] = r["shots"], r["goals"]
    made = moves.sum(axis=1)
    threat = solve_threat(successes, made + taken, goals)
    rows = [(i // ZONES_Y, i % ZONES_Y, int(made[i]), int(taken[i]), int(goals[i]), float(threat[i])) for i in range(n)]
    return actions.sparkSession.createDataFrame(
        rows, "zone_x int, zone_y int, moves bigint, shots bigint, goals bigint, threat double"
    )
