"""Teams by the state of the score, worked out by hand."""

from touchline.operators import game_states

SHOTS = "shot_id bigint, match_id bigint, minute int, is_home boolean, shot_type string, xg double"


def test_goals_change_the_state_from_the_next_minute_on(spark):
    lineups = spark.createDataFrame([(1, 90), (1, 60), (2, 90), (3, 0)], "match_id bigint, minutes_played int")
    calendar = spark.createDataFrame(
        [(1, 7, 1, "A", "B"), (2, 7, 1, "B", "A"), (3, 7, 1, "A", "B")],
        "match_id bigint, tournament_id int, season_id int, home_team string, away_team string",
    )
    shots = [
        (1, 1, 30, True, "goal", 0.5), (1, 1, 30, True, "goal", 0.5), (2, 1, 30, False, "save", 0.25), (3, 1, 40, False, "miss", 0.125),
        (4, 1, 70, False, "goal", 0.5), (5, 1, 97, False, "goal", 0.25), (6, 1, None, True, "goal", 0.9), (7, 3, 5, True, "goal", 0.9),
    ]
    found = game_states.game_states(lineups, spark.createDataFrame(shots, SHOTS), calendar).collect()
    assert {(r.team_name, r.state): tuple(r)[4:9] for r in found} == {
        ("A", "level"): (30 + 20 + 90, 1, 1, 0.5, 0.5),
        ("A", "leading"): (40, 0, 1, 0.0, 0.625),
        ("B", "level"): (30 + 20 + 90, 1, 1, 0.5, 0.5),
        ("B", "behind"): (40, 1, 0, 0.625, 0.0),
    }
    assert {r.team_name: r.xg_diff_p90 for r in found if r.state != "level"} == {"A": -0.625 / 40 * 90, "B": 0.625 / 40 * 90}
