"""Reports, approximate variants, spot checks, refreshes and the file reader."""

import os

import pytest
from pyspark.sql import functions as F

from touchline.operators import calendar, gold, reports, silver
from touchline.plans import jobs, pipeline
from touchline.plans.session import scratch_path
from touchline.plans.store import TableStore


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def chain(spark, root):
    return jobs.Chain(spark, root)


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_approx_percentiles_within_one_point(spark, root, chain):
    exact = {(r["player_id"], r["position"]): (r["pct_xt"], r["pct_xg"]) for r in chain.scouting.collect()}
    approx = {(r["player_id"], r["position"]): (r["pct_xt"], r["pct_xg"])
              for r in jobs.approx_scouting_percentiles(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, (a, b) in exact.items():
        assert abs(approx[k][0] - a) <= 1.0 + 1e-9 and abs(approx[k][1] - b) <= 1.0 + 1e-9


def test_approx_quartiles_within_one_percent_rank(spark, root, chain):
    vals = {}
    for r in chain.valued.select("event_category", "event_action_type", "xt_delta_adjusted").collect():
        vals.setdefault((r[0], r[1]), []).append(r[2])
    for r in jobs.approx_action_value_quantiles(spark, root).collect():
        v = sorted(vals[(r["event_category"], r["event_action_type"])])
        n = len(v)
        assert r["n"] == n
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            lo = sum(1 for x in v if x < r[name])
            hi = sum(1 for x in v if x <= r[name])
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_match_comparison_patterns_are_case_insensitive(chain):
    m = chain.reference_match
    pat = ["%" + m["home_team"][1:4].upper() + "%", m["away_team"].lower()]
    out = reports.match_comparison(chain.player_match, m["round"], pat).collect()
    names = {r["team_name"] for r in out}
    assert m["home_team"] in names and m["away_team"] in names


def test_underscore_is_literal_in_patterns(spark):
    df = spark.createDataFrame([("A_B",), ("AxB",)], "team_name string")
    got = [r[0] for r in df.filter(reports.name_matches("team_name", ["a_b"])).collect()]
    assert got == ["A_B"]


def test_team_log_labels(chain):
    team = chain.reference_match["home_team"]
    for r in reports.team_match_log(chain.team_match, team).collect():
        if r["score"] is not None:
            assert r["score"].count("-") == 1
        assert r["shots_label"].endswith(")")


def test_multi_position_lists_are_sorted(chain):
    team = chain.reference_match["home_team"]
    for r in reports.multi_position_players(chain.season, team).collect():
        parts = r["positions"].split(", ")
        assert parts == sorted(parts) and r["n_rows"] > 2


def test_seeded_sample_is_reproducible(chain):
    a = reports.seeded_sample(chain.shots, 5, 11).collect()
    b = reports.seeded_sample(chain.shots.repartition(7), 5, 11).collect()
    assert a == b and len(a) == 5


def test_radar_values_are_whole_numbers(chain):
    ids = chain.scouting.select("player_id").limit(3)
    out = reports.radar_profile(chain.scouting, ids).collect()
    assert out and all(isinstance(r["value"], int) and 0 <= r["value"] <= 100 for r in out)
    assert {r["metric"] for r in out} == set(reports.RADAR_METRICS)


def test_refresh_equals_rebuild(spark, chain):
    store = TableStore(spark, scratch_path(spark, "refresh-test"))
    cal = calendar.latest_calendar(chain.t.fixtures)
    # The earlier state lacks the actions of round 2 and, for round 3, had
    # lineup rows without player names.
    r2 = chain.calendar.filter(F.col("round") == 2).select("match_id")
    r3 = chain.calendar.filter(F.col("round") == 3).select("match_id").withColumn("_r3", F.lit(1))
    lineups_then = (
        chain.t.match_lineups.join(r3, "match_id", "left")
        .withColumn("player_name", F.when(F.col("_r3").isNull(), F.col("player_name")))
        .drop("_r3")
    )
    old_actions = chain.t.match_actions.join(r2, "match_id", "left_anti")
    stored = store.replace(silver.silver_actions(old_actions, silver.silver_lineups(lineups_then, cal), cal), "old")
    played = chain.t.match_actions.select("match_id").distinct()
    want = {r[0] for r in r2.union(r3.select("match_id")).join(played, "match_id").collect()}
    got = {r[0] for r in pipeline.changed_silver_matches(stored, chain.t.match_actions, chain.lineups, cal).collect()}
    assert got == want and got
    refreshed = pipeline.refresh_silver_actions(stored, chain.t.match_actions, chain.t.match_lineups, chain.t.fixtures, store)
    assert _bag(refreshed) == _bag(chain.actions)
    assert pipeline.changed_silver_matches(refreshed, chain.t.match_actions, chain.lineups, cal).count() == 0
    old_pm = store.replace(gold.player_match(chain.lineups, stored, chain.shots), "old_pm")
    inputs = store.replace(pipeline.match_inputs(chain.lineups, stored, chain.shots), "old_inputs")
    pm = pipeline.refresh_player_match(old_pm, inputs, chain.lineups, chain.actions, chain.shots, store)
    assert _bag(pm) == _bag(chain.player_match)
    assert {r[0] for r in store.current("changed_matches").collect()} == want


def test_refresh_sees_a_value_that_moves_between_columns(spark, chain):
    store = TableStore(spark, scratch_path(spark, "moved-test"))
    cal = calendar.latest_calendar(chain.t.fixtures)
    match = chain.actions.filter("keypass and is_assist is not null").select("match_id").orderBy("match_id").first()[0]
    here = F.col("match_id") == match
    before = chain.t.match_actions.withColumn("is_assist", F.when(~here, F.col("is_assist")))
    after = before.withColumn("is_assist", F.when(here, F.col("keypass")).otherwise(F.col("is_assist"))).withColumn(
        "keypass", F.when(~here, F.col("keypass"))
    )
    stored = store.replace(silver.silver_actions(before, chain.lineups, cal), "old")
    assert [r[0] for r in pipeline.changed_silver_matches(stored, after, chain.lineups, cal).collect()] == [match]


def test_reconciliation_reports_a_lost_gold_row(spark, chain):
    from touchline.operators import audits

    team = chain.reference_match["home_team"]
    assert audits.audit_reconciliation(chain.lineups, chain.player_match, team).first()["minutes_match"]
    lost = chain.player_match.filter((F.col("team_name") == team) & (F.col("minutes_played") > 0)).first()
    rest = chain.player_match.filter(~((F.col("match_id") == lost["match_id"]) & (F.col("player_id") == lost["player_id"])))
    assert not audits.audit_reconciliation(chain.lineups, rest, team).first()["minutes_match"]


def test_team_match_reads_the_stored_player_match_table(spark, chain):
    plan = gold.team_match(chain.player_match)._jdf.queryExecution().optimizedPlan().toString()
    assert "player_coordinates" not in plan and "event_category" not in plan


def test_samples_are_drawn_from_their_tables(spark, root, chain):
    from collections import Counter

    cases = [
        (jobs.spot_check_sample(spark, root), chain.shots),
        (jobs.spot_check_lineups(spark, root), chain.lineups),
        (jobs.spot_check_geometry(spark, root), chain.actions),
        (jobs.preview_actions(spark, root), chain.actions),
    ]
    for sample, table in cases:
        got = Counter(map(tuple, sample.collect()))
        pool = Counter(map(tuple, table.select(*sample.columns).collect()))
        assert all(pool[row] >= n for row, n in got.items())
        assert sum(got.values()) == min(sample.count(), table.count())


def test_geometry_sample_keeps_the_pitch_laws(spark, root):
    for r in jobs.spot_check_geometry(spark, root, n=50).collect():
        pc = r["player_coordinates"]
        if pc is not None and pc["x"] is not None:
            assert r["x_origin_m"] == pytest.approx(round(pc["x"] * 1.05, 3), abs=1e-9)
            assert 0 <= r["zone_x_origin"] <= 11


def test_league_table_by_hand(spark):
    matches = [
        (1, "A", "W", 3, 1, 1.5, 0.25), (1, "B", "L", 1, 3, 0.25, 1.5), (2, "B", "W", 3, 1, 1.0, 1.0), (2, "A", "L", 1, 3, 1.0, 1.0),
        (3, "C", "D", 0, 0, None, 0.1), (3, None, "D", 0, None, 0.1, None), (4, "A", "D", 2, 2, 0.5, 0.5), (9, "A", "W", 9, 0, 1.0, 0.0),
    ]
    team_match = spark.createDataFrame(
        matches, "match_id bigint, team_name string, match_result string, goals_for bigint, goals_against bigint, xg_for double, xg_against double"
    )
    cal = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 7, 1), (4, 8, 1)], "match_id bigint, tournament_id int, season_id int")
    rows = reports.league_table(team_match, cal).collect()
    got = {(r.tournament_id, r.team_name): (r["rank"], r.played, r.won, r.drawn, r.lost, r.goal_diff, r.points, r.xg_for) for r in rows}
    assert got == {
        (7, "A"): (1, 2, 1, 0, 1, 0, 3, 2.5), (7, "B"): (1, 2, 1, 0, 1, 0, 3, 1.25), (7, "C"): (3, 1, 0, 1, 0, 0, 1, 0.0),
        (7, None): (3, 1, 0, 1, 0, 0, 1, 0.1), (8, "A"): (1, 1, 0, 1, 0, 0, 1, 0.5),
    }


def test_league_table_counts_every_team_match(chain):
    table = reports.league_table(chain.team_match, chain.calendar)
    assert table.agg(F.sum("played")).first()[0] == chain.team_match.count()
    assert table.filter("won + drawn + lost != played").count() == 0
