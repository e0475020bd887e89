"""Possession chains, player form, team ratings, pairs of team-mates and fitted weights by hand and by direct solutions."""

from __future__ import annotations

import json
import os
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators import form, gold, partners, possession, strength, weight_fit
from touchline.plans import jobs
from touchline.sources.tables import LANDING_RESPONSES

PM = "match_id bigint, player_id bigint, team_side string, minutes_played int, " + ", ".join(
    f"{m} {'double' if m in gold.DECIMAL_METRICS else 'bigint'}" for m in gold.PLAYER_MATCH_METRICS
)


def player_match(spark, *rows):
    blank = dict.fromkeys(gold.PLAYER_MATCH_METRICS, 0)
    names = [c.strip().split(" ")[0] for c in PM.split(",")]
    cast = lambda c, v: float(v) if c in gold.DECIMAL_METRICS else v
    return spark.createDataFrame([tuple(cast(c, (blank | {"player_id": 1, "team_side": "home", "minutes_played": 90} | r)[c]) for c in names) for r in rows], PM)


def test_possession_by_hand(spark):
    """The feed bodies are made up for this test."""

    def act(seconds, end=None, **more):
        point = {"playerCoordinates": {"x": 50, "y": 50}, "passEndCoordinates": end and {"x": end, "y": 50}}
        return {"eventActionType": "pass", "outcome": True, "timeSeconds": seconds, **point, **more}

    home = {"playerSide": "home", "passes": [act(5, 99), act(5, 99), act(7), act(20), act(None)], "defensive": [act(9)]}
    away = {"playerSide": "away", "passes": [act(7), act(8)], "ball-carries": [act(30, 99, eventActionType="ball-carry")]}
    old = {"playerSide": "home", "passes": [act(s) for s in range(40)]}
    rows = [(1, 7, home, 5), (1, 7, old, 4), (1, 8, away, 5), (1, 9, {"passes": [act(6)]}, 5), (None, 7, old, 5), (2, 7, {"playerSide": "home", "passes": []}, 9), (2, 7, old, 5)]
    landed = [(i, "actions", None, None, None, m, p, 200, datetime(2026, 1, day), json.dumps(b)) for i, (m, p, b, day) in enumerate(rows)]
    landing = spark.createDataFrame([*landed, landed[0]], LANDING_RESPONSES)
    found = possession.possession_chains(landing).orderBy("match_id", "chain_no").collect()
    assert [(r.match_id, r.chain_no, r.team_side, r.start_seconds, r.end_seconds, r.actions) for r in found] == [
        (1, 1, "home", 5, 7, 3), (1, 2, "away", 7, 8, 2), (1, 3, "home", 20, 20, 1), (1, 4, "away", 30, 30, 1),
    ]
    assert found[0].xt_gained == pytest.approx(2 * found[3].xt_gained) and found[3].xt_gained > 0


def test_form_covers_thirty_days_before(spark):
    day = 24 * 3600
    calendar = spark.createDataFrame([(1, 0), (2, 10 * day), (3, 10 * day), (4, 30 * day), (5, 30 * day + 1), (6, None)], "match_id bigint, start_timestamp bigint")
    rows = [dict(match_id=m, goals_total=m, minutes_played=None if m == 3 else 45) for m in range(1, 7)]
    found = {r.match_id: r for r in form.player_form(player_match(spark, *rows, rows[1]), calendar).collect()}
    assert {m: (r.matches, r.minutes) for m, r in found.items()} == {1: (0, 0), 2: (1, 45), 3: (1, 45), 4: (2, 135), 5: (2, 135)}
    assert found[1].goals_p90 is None and found[2].goals_p90 == 2.0
    assert found[4].goals_p90 == pytest.approx((1 + 2 + 2 + 3) / 135 * 90) and found[5].goals_p90 == pytest.approx((2 + 2 + 3 + 4) / 135 * 90)


def test_strength_solves_its_equations(spark):
    rng = np.random.default_rng(3)
    teams = "ABCDEFG"  # A to D meet each other, E to G too, but the two groups never
    pairs = [(a, b) for a in teams for b in teams if a != b and (a < "E") == (b < "E") and rng.random() < 0.8]
    calendar = [(i, 1, 2, a, b) for i, (a, b) in enumerate(pairs)] + [(99, 1, 2, "A", None), (98, 1, 2, "A", "B")]
    xg = {(i, side): round(float(rng.uniform(0, 3)), 4) for i, *_ in calendar for side in ("home", "away") if (i, side) != (98, "away")}
    pm = player_match(spark, *[dict(match_id=i, team_side=s, xg_total=v) for (i, s), v in xg.items()])
    schema = "match_id bigint, tournament_id int, season_id int, home_team string, away_team string"
    found = {r.team_name: r for r in strength.team_strength(pm, spark.createDataFrame(calendar, schema)).collect()}
    assert set(found) == set(teams)
    for team, row in found.items():
        met = [(b, xg[i, "home"] - xg[i, "away"]) for i, (a, b) in enumerate(pairs) if a == team]
        met += [(a, xg[i, "away"] - xg[i, "home"]) for i, (a, b) in enumerate(pairs) if b == team]
        assert row.matches == len(met)
        assert row.mean_xg_diff == pytest.approx(np.mean([d for _, d in met]), abs=1e-9)
        assert row.schedule == pytest.approx(np.mean([found[o].strength for o, _ in met]), abs=1e-9)
        assert row.strength == pytest.approx(row.mean_xg_diff + row.schedule, abs=1e-9)
    for group in ("ABCD", "EFG"):
        assert sum(found[t].strength for t in group) == pytest.approx(0, abs=1e-9)


def test_pairs_by_hand(spark):
    lineups = spark.createDataFrame(
        [(1, "home", 1, True, 90), (1, "home", 1, True, 90), (1, "home", 2, True, 60), (1, "home", 3, False, 30), (1, "home", 4, False, 0), (1, "away", 9, True, 90)],
        "match_id bigint, team_side string, player_id bigint, is_starter boolean, minutes_played int",
    )
    shots = spark.createDataFrame(
        [(1, 10, True, 0.1), (1, 10, True, 0.1), (1, 61, True, 0.2), (1, 95, False, 0.5), (1, None, True, 0.9)], "match_id bigint, minute int, is_home boolean, xg double"
    )
    found = {(r.player_a, r.player_b): tuple(r)[2:] for r in partners.teammate_pairs(lineups, shots).collect()}
    assert found == {
        (1, 2): (1, 60, 30, 0, 0.1, -0.3, 0.0),
        (1, 3): (1, 30, 60, 0, -0.3, 0.1, 0.0),
        (2, 3): (1, 0, 90, 0, 0.0, -0.2, 0.0),
    }


def test_planted_weights_are_recovered(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    c = jobs.Chain(spark, root)
    actions = c.store.replace(c.actions, "silver_actions")
    found = weight_fit.fit_action_weights(c.player_match, actions).collect()
    assert len(found) == 13 and sum(r.actions for r in found) <= actions.count()
    # Expected goals made from the hand-set weights must give these back.
    from touchline.operators.valuation import with_adjusted

    made = with_adjusted(actions).filter("team_side IS NOT NULL").groupBy("match_id", "team_side").agg((F.sum("_adj") * 1000 + 7).cast("double").alias("xg_total"))
    scaled = {r.term: r.weight / 1000 for r in weight_fit.fit_action_weights(made, actions, ridge=1e-9).collect()}
    for r in found:
        assert scaled[r.term] == pytest.approx(r.hand_weight, abs=2e-3), r.term
