"""Table repairs, the fitted threat grid, team sheets and the season rollup."""

import json
import math
import os
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators import audits, calendar, gold, repair, reports, threat_fit
from touchline.plans import jobs, pipeline
from touchline.plans.session import scratch_path
from touchline.plans.store import TableStore
from touchline.sources.tables import FIXTURES, LANDING_RESPONSES, MATCH_ACTIONS, MATCH_LINEUPS, SHOT_EVENTS, Tables


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def chain(spark, root):
    return jobs.Chain(spark, root)


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_only_whole_groups_count_as_replays(spark):
    rows = (
        [(1, None, "a")] * 6 + [(1, 2.0, "b")] * 9  # stored three times
        + [(2, 1.0, "a")] * 4 + [(2, 1.0, "b")]  # equal rows, but no replay
        + [(None, 1.0, "x")] * 2
        + [(3, 1.0, "y")]
    )
    table = spark.createDataFrame(rows, "match_id bigint, v double, t string")
    found = repair.replayed_groups(table, ["match_id"])
    groups = defaultdict(Counter)
    for r in rows:
        groups[r[0]][r] += 1
    copies = {k: math.gcd(*c.values()) for k, c in groups.items()}
    expected = {(k, n, sum(groups[k].values()), sum(groups[k].values()) // n) for k, n in copies.items() if n > 1}
    assert set(map(tuple, found.collect())) == expected == {(1, 3, 15, 5), (None, 2, 2, 1)}
    repaired = repair.without_replays(table, found, ["match_id"])
    assert _bag(repaired) == Counter({r: n // copies[k] for k, c in groups.items() for r, n in c.items()})


def test_second_repair_finds_nothing(spark, root):
    store = TableStore(spark, scratch_path(spark, "repair"))
    assert pipeline.repair_replays(spark, root, store).count() > 0
    assert pipeline.repair_replays(spark, root, store).count() == 0


def _lineup_body(*players):
    return json.dumps({"home": {"players": [
        {"player": {"id": i, "name": name}, "position": "M", "substitute": False, "statistics": {"minutesPlayed": m}}
        for i, name, m in players
    ]}, "away": {"players": []}})


def test_corrections_take_the_newest_version_with_rows(spark, tmp_path):
    """The feed bodies are made up for this test."""
    day = lambda d: datetime(2026, 1, d)
    lineups = [(m, 3, "home", 7, "Ada", "M", True, 90) for m in (1, 2, 3)]
    landed = [
        (1, "lineups", None, None, None, 1, None, 200, day(2), _lineup_body((7, "Ada", 61), (8, "Bo", 29))),
        (1, "lineups", None, None, None, 1, None, 200, day(2), _lineup_body((7, "Ada", 61), (8, "Bo", 29))),
        (2, "lineups", None, None, None, 1, None, 200, day(1), _lineup_body((7, "Ada", 12))),
        (3, "lineups", None, None, None, 1, None, 200, day(3), _lineup_body()),
        (4, "lineups", None, None, None, 1, None, 503, day(4), ""),
        (5, "lineups", None, None, None, 2, None, 200, day(1), _lineup_body((7, "Ada", 90))),
        (6, "lineups", None, None, None, 4, None, 200, day(1), _lineup_body((7, "Ada", 90))),
        (7, "lineups", None, None, None, None, None, 200, day(5), _lineup_body((7, "Ada", 1))),
    ]
    tables = {
        "fixtures": ([(4, 1, 1, 9, "H", "A", "Ended", 0, day(1))], FIXTURES),
        "match_lineups": (lineups, MATCH_LINEUPS),
        "match_actions": ([], MATCH_ACTIONS),
        "shot_events": ([], SHOT_EVENTS),
        "landing_responses": (landed, LANDING_RESPONSES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    store = TableStore(spark, scratch_path(spark, "corrections"))
    first = pipeline.apply_corrections(spark, str(tmp_path), store)
    assert set(map(tuple, first.collect())) == {
        ("lineups", 1, None, 1, 2, "changed"), ("lineups", 2, None, 1, 1, "same"), ("lineups", 4, None, 0, 1, "new"),
    }
    stored = pipeline.Bronze(spark, str(tmp_path), store).table("match_lineups").select("match_id", "round", "player_id", "minutes_played")
    assert _bag(stored) == Counter([(1, None, 7, 61), (1, None, 8, 29), (2, 3, 7, 90), (3, 3, 7, 90), (4, 9, 7, 90)])


def test_second_correction_changes_nothing(spark, root):
    store = TableStore(spark, scratch_path(spark, "corrections"))
    first = pipeline.apply_corrections(spark, root, store)
    assert {r["kind"] for r in first.filter("change = 'new'").collect()} == {"lineups", "actions", "shots"}
    actions = _bag(pipeline.Bronze(spark, root, store).table("match_actions"))
    second = pipeline.apply_corrections(spark, root, store)
    assert {r["change"] for r in second.collect()} == {"same"}
    assert second.count() == first.count()
    assert _bag(pipeline.Bronze(spark, root, store).table("match_actions")) == actions


def test_builds_read_repaired_and_corrected_tables(spark, root):
    store = TableStore(spark, scratch_path(spark, "whole-run"))
    bronze = pipeline.Bronze(spark, root, store)
    pipeline.ingest_run(spark, root, store)
    ingested = bronze.lineups().count()
    assert ingested > Tables(spark, root).match_lineups.count()
    removed = pipeline.repair_replays(spark, root, store).filter("table_name = 'match_lineups'")
    removed = removed.agg(F.sum(F.col("rows_before") - F.col("rows_after"))).first()[0]
    assert removed > 0 and bronze.lineups().count() == ingested - removed
    pipeline.apply_corrections(spark, root, store)
    lineups, actions = bronze.lineups(), _bag(bronze.actions())
    expected = {r[0]: r[1] for r in lineups.join(store.current("fixtures"), "match_id", "left_semi").groupBy("player_id").agg(F.sum("minutes_played")).collect()}
    pipeline.run_all(spark, root, store)
    assert _bag(bronze.actions()) == actions, "nothing is taken in twice"
    season = store.current("player_season_gold").filter("position = 'TOTAL'")
    assert {r.player_id: r.total_minutes for r in season.collect()} == expected


def test_one_match_reads_and_writes_only_its_bucket(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=8)
    schema = "match_id bigint, v int"
    schema = spark.createDataFrame([], schema).schema
    store.write_matches(spark.range(100).selectExpr("id AS match_id", "1 AS v"), "t", replacing=None)
    store.write_matches(spark.createDataFrame([(7, 2), (None, 2)], schema), "t")
    one = spark.createDataFrame([(7,)], "match_id bigint")
    (bucket,) = store.buckets_of(one)

    def files(df):
        return {f.split("match_bucket=")[1].split("/")[0] for f in df.inputFiles()}

    rows = store.read_matches("t", schema, [bucket])
    assert files(rows) == {str(bucket)} and files(store.read_matches("t", schema)) == set("01234567")
    before = set(store.read_matches("t", schema).inputFiles())
    store.write_matches(rows.filter("match_id <> 7"), "t", replacing=[bucket])
    after = set(store.read_matches("t", schema).inputFiles())
    assert {f.split("match_bucket=")[1].split("/")[0] for f in before ^ after} == {str(bucket)}
    expected = Counter((i, 1) for i in range(100) if i != 7)
    expected[None, 2] += 1
    assert _bag(store.read_matches("t", schema)) == expected
    store.write_matches(rows.limit(0), "t", replacing=[bucket])
    assert store.read_matches("t", schema, [bucket]).count() == 0 < store.read_matches("t", schema).count()


def test_threat_is_the_limit_of_ever_longer_play():
    rng = np.random.default_rng(5)
    n = 12
    successes = rng.integers(0, 6, (n, n)).astype(float)
    successes[0] = 0
    successes[0, 1] = successes[1, 0] = 4  # zones 0 and 1 only pass to each other
    successes[1, 1:] = 0
    goals = np.where(np.arange(n) > 8, 3.0, 0.0)
    attempts = successes.sum(axis=1) + goals + np.where(np.arange(n) > 1, 5.0, 0.0)
    threat = np.zeros(n)
    for _ in range(5000):
        threat = (goals + successes @ threat) / attempts
    solved = threat_fit.solve_threat(successes, attempts, goals)
    assert np.allclose(solved, threat, atol=1e-12) and solved[0] == solved[1] == 0 and solved[5] > 0


def test_grid_of_twice_stored_rows_is_the_same(spark, root):
    t = Tables(spark, root)
    once = threat_fit.fit_threat_grid(t.match_actions, t.shot_events).collect()
    twice = threat_fit.fit_threat_grid(t.match_actions.union(t.match_actions), t.shot_events.union(t.shot_events)).collect()
    assert len(once) == 96 and sum(r["goals"] for r in once) > 0
    assert [(r["zone_x"], r["zone_y"], r["threat"]) for r in once] == [(r["zone_x"], r["zone_y"], r["threat"]) for r in twice]
    assert [2 * r["moves"] for r in once] == [r["moves"] for r in twice]
    empty = threat_fit.fit_threat_grid(t.match_actions.limit(0), t.shot_events.limit(0)).collect()
    assert len(empty) == 96 and all(r["threat"] == 0 for r in empty)


def test_rollup_names_the_totals_that_a_missing_row_changes(chain):
    cal = chain.calendar.select("match_id", *calendar.COMPETITION)
    stints = gold.player_stints(chain.player_match.join(cal, "match_id"), scope=calendar.COMPETITION)
    assert audits.season_rollup(stints, chain.team_match, cal).filter("size(mismatches) > 0").count() == 0
    scorer = stints.filter("goals_total > 0").orderBy("player_id", "team_name").first()
    removed = (F.col("player_id") == scorer["player_id"]) & (F.col("team_name") == scorer["team_name"])
    found = audits.season_rollup(stints.filter(~removed), chain.team_match, cal).filter("size(mismatches) > 0").collect()
    assert [r["team_name"] for r in found] == [scorer["team_name"]]
    assert {"goals_total", "shots_total"} <= set(found[0]["mismatches"])
    assert found[0]["mismatches"] == sorted(found[0]["mismatches"])


def test_sheets_hold_every_team_report_in_order(chain):
    team = chain.reference_match["home_team"]
    sheets = reports.team_sheets(chain.team_match, chain.season, chain.scouting)
    single = {
        "match_log": reports.team_match_log(chain.team_match, team),
        "squad": reports.squad_report(chain.season, team),
        "scouting": reports.squad_scouting(chain.scouting, team),
    }
    for name, report in single.items():
        lines = sheets[name].filter(F.col("team_name") == team).orderBy("line")
        assert [r["line"] for r in lines.collect()] == list(range(1, report.count() + 1))
        assert _bag(lines.drop("team_name", "line")) == _bag(report)
    names = [(r["player_name"] is None, r["player_name"]) for r in sheets["squad"].filter(F.col("team_name") == team).orderBy("line").collect()]
    assert names == sorted(names)
    index = reports.sheet_index(sheets)
    assert index.groupBy("team_name", "report", "line").count().filter("count > 1").count() == 0
