"""Weights of the adjusted action values, fitted to the expected goals of teams.

The model is linear: a team's expected goals in a match are a constant plus the
weighted threat of its actions, summed by the rule that values them.  Spark adds
up the products of all pairs of terms over all matches; what reaches the driver
is one small matrix, whose equations give the weights.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import XG, exact
from touchline.functions.lineage import cut_lineage
from touchline.operators.valuation import WEIGHTS, first_match, value_rules, with_adjusted

RIDGE = 0.01

#: Columns of silver actions that player-match tables and the fit read.
ACTION_COLUMNS = [
    *["match_id", "player_id", "team_side", "event_category", "event_action_type", "outcome", "keypass", "is_assist", "is_long_ball"],
    *["player_coordinates", "pass_end_coordinates", "progression_x_m", "xt_origin", "xt_end", "xt_delta", "xt_turnover_risk"],
]


def fit_action_weights(player_match: DataFrame, actions_silver: DataFrame, ridge: float = RIDGE) -> DataFrame:
    """One row per rule of the adjusted model: actions, weight by hand and fitted weight.

    The weights minimise the squared error of the expected goals of every team
    in every match, plus ``ridge`` times their own squares.  A team without
    actions of a kind counts with 0 there.  Without matches all weights are 0.
    """
    rules = value_rules(F.col("_o"), F.col("_d"), F.col("xt_end").isNotNull(), F.col("_gain"))
    terms = list(rules)
    case = ["match_id", "team_side"]
    found = first_match({t: (condition, F.struct(F.lit(t).alias("term"), base.cast("decimal(9,5)").alias("base"))) for t, (condition, base, _) in rules.items()})
    valued = with_adjusted(actions_silver).select(*case, found.alias("v")).filter("v IS NOT NULL").select(*case, "v.*")
    # A few rows per team and match; the actions are valued once for both uses.
    sums = cut_lineage(valued.groupBy(*case, "term").agg(F.count("*").alias("n"), F.sum("base").cast("double").alias("x")))
    per_team = sums.groupBy(*case).agg(*[F.sum(F.when(F.col("term") == t, F.col("x"))).alias(f"x_{t}") for t in terms])
    goals = player_match.groupBy(*case).agg(F.sum(exact("xg_total", XG)).cast("double").alias("x_goals"))
    cases = goals.join(per_team, case, "left").fillna(0.0)
    columns = [*[f"x_{t}" for t in terms], "x_goals"]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    totals = cases.agg(
        F.count("*"), *[F.sum(c) for c in columns], *[F.sum(F.col(columns[i]) * F.col(columns[j])) for i, j in pairs]
    ).first()
    n, total = max(totals[0], 1), np.array([v or 0.0 for v in totals[1:]])
    mean = total[: len(columns)] / n
    products = np.zeros((len(columns),) * 2)
    for (i, j), value in zip(pairs, total[len(columns) :]):
        products[i, j] = products[j, i] = value - n * mean[i] * mean[j]
    weights = np.linalg.solve(products[:-1, :-1] + ridge * np.eye(len(terms)), products[:-1, -1])
    counts = dict(sums.groupBy("term").agg(F.sum("n")).collect())
    rows = [(t, int(counts.get(t, 0)), float(HAND_WEIGHTS[t]), float(w)) for t, w in zip(terms, weights)]
    return actions_silver.sparkSession.createDataFrame(rows, "term string, actions bigint, hand_weight double, weight double")


#: The signed weight that each rule has without a fit.
HAND_WEIGHTS = {
    "pass_lost_long": -float(WEIGHTS["failed_long_pass"]),
    "pass_lost": -1.0,
    "pass_back": 1.0,
    "cross": float(WEIGHTS["cross"]),
    "pass_long": float(WEIGHTS["long_pass_bonus"]),
    "pass": 1.0,
    "carry": 1.0,
    "dribble_won": float(WEIGHTS["dribble_won"]),
    "dribble_lost": -1.0,
    "interception": float(WEIGHTS["interception"]),
    "ball_recovery": float(WEIGHTS["recovery"]),
    "tackle_won": float(WEIGHTS["tackle"]),
    "tackle_lost": -float(WEIGHTS["tackle"]),
}
