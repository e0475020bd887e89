"""Goalkeepers' shot stopping, worked out by hand."""

import pytest

from touchline.operators import keepers

LINEUPS = "match_id bigint, round int, team_side string, player_id bigint, player_name string, position string, is_starter boolean, minutes_played int"
SHOTS = "shot_id bigint, match_id bigint, minute int, is_home boolean, shot_type string, xgot double"


def test_keepers_face_the_shots_of_their_minutes(spark):
    lineups = [
        (1, 1, "home", 10, "First", "G", True, 60), (1, 1, "home", 11, "Second", "G", False, 30), (1, 1, "home", 12, "Unused", "G", False, 0),
        (1, 1, "away", 20, "Other", "G", True, 90), (1, 1, "away", 21, "Striker", "F", True, 90),
        (2, 2, "away", 10, "First again", "G", True, 90), (2, 2, "away", 10, "First again", "G", True, 90),
    ]
    shots = [
        (1, 1, 0, False, "save", 0.25), (2, 1, 60, False, "goal", 0.5), (3, 1, 61, False, "save", 0.75), (4, 1, 95, False, "goal", 0.0),
        (5, 1, 10, True, "miss", 0.0), (6, 1, 10, True, "block", 0.0), (7, 1, None, False, "goal", 0.9), (8, 1, 5, None, "goal", 0.9),
        (1, 1, 0, False, "save", 0.25),
    ]
    found = keepers.goalkeeper_profile(spark.createDataFrame(lineups, LINEUPS), spark.createDataFrame(shots, SHOTS)).collect()
    assert {r.player_id: tuple(r)[1:9] for r in found} == {
        10: ("First again", 2, 150, 2, 1, 1, 50.0, -0.25),
        11: ("Second", 1, 30, 2, 1, 0, 50.0, 0.75),  # the goal without an xGOT doesn't count as let in or prevented
        20: ("Other", 1, 90, 0, 0, 1, None, 0.0),
    }
    assert {r.player_id: r.goals_prevented_p90 for r in found} == pytest.approx({10: -0.15, 11: 2.25, 20: 0.0})


def test_no_keepers_and_no_shots(spark):
    nobody, nothing = spark.createDataFrame([], LINEUPS), spark.createDataFrame([], SHOTS)
    assert keepers.goalkeeper_profile(nobody, nothing).count() == 0
