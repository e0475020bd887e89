"""Worked cases for pitch geometry, the threat grid and the adjusted model.

A = (50, 50) is zone (6, 4), worth 0.01948; B = (90, 50) is zone (10, 4),
worth 0.11186.  All rows here are made up for the test.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from touchline.functions.threat import XT_GRID
from touchline.operators import calendar, silver, valuation
from touchline.sources.tables import MATCH_ACTIONS

A, B = (50.0, 50.0), (90.0, 50.0)


def _actions(spark, rows):
    data = []
    for i, (cat, typ, outcome, long_ball, origin, end) in enumerate(rows):
        data.append(
            (
                1,
                10 + i,
                cat,
                typ,
                outcome,
                None,
                None,
                long_ball,
                None if origin is None else {"x": origin[0], "y": origin[1]},
                None if end is None else {"x": end[0], "y": end[1]},
            )
        )
    return spark.createDataFrame(data, MATCH_ACTIONS)


def _silver(spark, rows):
    acts = _actions(spark, rows)
    cal = spark.createDataFrame(
        [(1, 7, 8, 1, "H", "A", "Ended", 0, None)],
        "match_id bigint, tournament_id int, season_id int, round int, home_team string, away_team string, "
        "status string, start_timestamp bigint, fetched_at timestamp",
    )
    lineups = spark.createDataFrame(
        [], "round int, match_id bigint, team_side string, player_id bigint, player_name string, position string, "
        "is_starter boolean, minutes_played int, team_name string",
    )
    return silver.silver_actions(acts, lineups, calendar.latest_calendar(cal)).orderBy("player_id")


CASES = [
    # (category, type, outcome, long ball, origin, end, xt_delta, risk, adjusted)
    ("passes", "pass", True, False, A, B, 0.09238, 0.0, 0.09238),
    ("passes", "pass", True, True, A, B, 0.09238, 0.0, 0.106237),
    ("passes", "cross", True, False, A, B, 0.09238, 0.0, 0.069285),
    ("passes", "cross", True, True, A, B, 0.09238, 0.0, 0.069285),
    ("passes", "pass", False, False, A, B, 0.0, 0.01948, -0.013636),
    ("passes", "pass", None, False, A, B, 0.0, 0.01948, -0.013636),
    ("passes", "pass", True, False, B, A, 0.0, 0.0, -0.09238),
    ("passes", "pass", False, False, B, A, 0.0, 0.11186, -0.11186),
    ("passes", "pass", True, False, A, None, 0.0, 0.0, -0.01948),
    ("passes", "pass", True, False, None, B, 0.11186, 0.0, 0.11186),
    ("ball-carries", "ball-carry", True, None, (0.0, 0.0), (100.0, 100.0), 0.03154, 0.0, 0.03154),
    ("dribbles", "dribble", True, None, A, None, 0.0, 0.0, 0.003896),
    ("dribbles", "dribble", False, None, A, None, 0.0, 0.01948, -0.01948),
    ("dribbles", "dribble", None, None, A, None, 0.0, 0.01948, -0.01948),
    ("defensive", "interception", True, None, A, None, 0.0, 0.0, 0.00974),
    ("defensive", "ball-recovery", True, None, A, None, 0.0, 0.0, 0.006818),
    ("defensive", "tackle", True, None, A, None, 0.0, 0.0, 0.00487),
    ("defensive", "tackle", False, None, A, None, 0.0, 0.0, -0.00487),
    ("defensive", "clearance", True, None, A, None, 0.0, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def valued_rows(spark):
    rows = [c[:6] for c in CASES]
    sa = _silver(spark, rows)
    v = valuation.valued_actions(sa).orderBy("player_id").collect()
    s = sa.collect()
    return s, v


@pytest.mark.parametrize("i", range(len(CASES)))
def test_worked_case(valued_rows, i):
    s, v = valued_rows
    *_, delta, risk, adjusted = CASES[i]
    assert s[i]["xt_delta"] == pytest.approx(delta, abs=1e-12)
    assert s[i]["xt_turnover_risk"] == pytest.approx(risk, abs=1e-12)
    assert v[i]["xt_delta_adjusted"] == pytest.approx(adjusted, abs=1e-12)


def test_zone_values_of_reference_points(valued_rows):
    s, _ = valued_rows
    assert (s[0]["zone_x_origin"], s[0]["zone_y_origin"]) == (6, 4)
    assert (s[0]["zone_x_end"], s[0]["zone_y_end"]) == (10, 4)
    assert s[0]["xt_origin"] == 0.01948 and s[0]["xt_end"] == 0.11186
    assert s[0]["progression_x_m"] == 42.0


def test_carry_distance(valued_rows):
    s, _ = valued_rows
    assert s[10]["distance_m"] == 125.096


def test_no_origin_counts_as_zero_and_no_end_as_null(valued_rows):
    s, _ = valued_rows
    assert s[9]["xt_origin"] == 0.0 and s[9]["zone_x_origin"] is None
    assert s[8]["xt_end"] is None and s[8]["zone_x_end"] is None


def test_out_of_pitch_coordinates_clamp(spark):
    s = _silver(spark, [("passes", "pass", True, False, (-2.0, 102.0), (102.0, -2.0))]).first()
    assert (s["zone_x_origin"], s["zone_y_origin"]) == (0, 7)
    assert (s["zone_x_end"], s["zone_y_end"]) == (11, 0)


def test_grid_is_symmetric_across_the_width():
    g = [[Decimal(v) for v in row] for row in XT_GRID]
    assert len(g) == 8 and all(len(r) == 12 for r in g)
    for y in range(8):
        assert g[y] == g[7 - y]
    assert g[4][10] == Decimal("0.11186")


def test_progressive_threshold_uses_rounded_gain(spark):
    from touchline.operators import gold

    rows = [
        ("passes", "pass", True, False, (10.0, 50.0), (18.7, 50.0)),  # 9.135 m
        ("passes", "pass", True, False, (10.0, 50.0), (18.8, 50.0)),  # 9.24 m
    ]
    sa = _silver(spark, rows).withColumn("player_id", F.lit(10).cast("bigint"))
    tot = gold.action_totals(sa).first()
    assert tot["progressive_passes"] == 1


def test_revised_value_counts_equal_a_rebuild(spark, tmp_path):
    from touchline.operators import ranking, valuation
    from touchline.plans import pipeline
    from touchline.plans.store import TableStore

    schema = "match_id int, event_category string, event_action_type string, xt_delta_adjusted double"
    rows = [(m, "passes", None if i == 9 else "pass", (i * m % 7) / 100) for m in range(1, 30) for i in range(20)]
    table = spark.createDataFrame(rows, schema)
    after = spark.createDataFrame([(7, "passes", "cross", 0.5), (7, "passes", "pass", -0.25), (7, "passes", "pass", None)], schema)
    store = TableStore(spark, str(tmp_path))
    store.replace(ranking.value_counts(valuation.value_rows(table), valuation.VALUE_GROUP), "value_counts")
    found = pipeline.refresh_value_summary(table.filter("match_id = 7"), after, store)
    rebuilt = valuation.action_value_summary(table.filter("match_id <> 7").union(after))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rebuilt.collect()))
    # Taking all rows back leaves nothing to summarise.
    again = pipeline.refresh_value_summary(table.filter("match_id <> 7").union(after), table.limit(0), store)
    assert again.count() == 0
