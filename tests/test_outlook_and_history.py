"""Briefings, forecasts, and the tables kept current from a stream of responses."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import pytest

from touchline.operators import ingest, outlook
from touchline.plans import streams
from touchline.sources.tables import FIXTURES, LANDING_RESPONSES

CALENDAR = "match_id bigint, tournament_id int, season_id int, home_team string, away_team string, status string, start_timestamp bigint"
TABLE = "tournament_id int, season_id int, team_name string, played long, points long, goal_diff long, goals_for long, xg_for double, xg_against double"


def test_briefing_by_hand(spark):
    games = [(1, "A", "B", "Ended", 10), (2, "B", "C", "Ended", 20), (3, "C", "B", "Ended", 20), (4, "A", "B", "Not started", 50), (5, "B", "A", "Not started", 40), (6, "A", "D", "Not started", None)]
    calendar = spark.createDataFrame([(m, 1, 1, *rest) for m, *rest in games], CALENDAR)
    scores = [(1, "home", 0, 0.25), (1, "away", 2, 1.5), (2, "home", 1, 0.5), (2, "away", 1, 1.0), (3, "home", 3, 2.0), (3, "away", 0, 0.5)]
    played = spark.createDataFrame(scores, "match_id bigint, team_side string, goals_total bigint, xg_total double")
    rates = [(i, "TOTAL", "B", 180 if i < 9 else 90, x) for i, x in ((1, 0.1), (2, 0.3), (3, 0.3), (4, 0.2), (9, 0.9))]
    season = spark.createDataFrame(rates, "player_id bigint, position string, team_name string, total_minutes bigint, xt_p90 double")
    found = {r.team_name: tuple(r)[3:] for r in outlook.match_briefings(calendar, played, season).collect()}
    assert found == {
        "A": (5, 40, "B", "LDW", (0.5 + 0.5 + 1.5) / 3, (2.0 + 1.0 + 0.25) / 3, [2, 3, 4]),
        "B": (5, 40, "A", "L", 0.25, 1.5, []),
    }


def test_forecast_of_one_match_and_of_a_finished_season(spark):
    games = [(1, 1, "A", "B"), (2, 1, "A", "B"), (3, 2, "A", "B"), (4, 3, "X", None)]
    calendar = spark.createDataFrame([(m, c, 1, a, b, "Ended", 0) for m, c, a, b in games], CALENDAR)
    table = spark.createDataFrame([(c, 1, t, 1, p, g, g + 1, 1.0, 1.0) for c in (1, 2) for t, p, g in (("A", 3, 1), ("B", 0, -1))], TABLE)
    done = spark.createDataFrame([(1,), (3,)], "match_id bigint")
    found = {(r.tournament_id, r.team_name): r for r in outlook.season_forecast(table, calendar, done).collect()}
    assert {k: (r.played, r.remaining, r.points) for k, r in found.items()} == {
        (1, "A"): (1, 1, 3), (1, "B"): (1, 1, 0), (2, "A"): (1, 0, 3), (2, "B"): (1, 0, 0), (3, "X"): (0, 0, 0),
    }
    assert (found[2, "A"].p_first, found[2, "A"].p_last, found[2, "B"].expected_points) == (1.0, 0.0, 0.0)
    # Two Poisson numbers of mean 1 are equal with probability 0.3085.
    win, draw = 0.3457, 0.3085
    assert found[1, "A"].expected_points == pytest.approx(3 + 3 * win + draw, abs=0.05)
    # B needs a win by three goals, or by two with more goals in all; it draws level on neither.
    assert 0.0 < found[1, "B"].p_first < 0.15 and found[1, "A"].p_first + found[1, "B"].p_first == pytest.approx(1)
    assert (found[3, "X"].p_first, found[3, "X"].p_last) == (1.0, 1.0)


def _page(response_id, day, status, start=0, kind="calendar"):
    """A landed calendar page with one match, made up for the test."""
    body = json.dumps({"events": [{"id": 5, "status": {"description": status}, "startTimestamp": start}, {"status": {}}]})
    return (response_id, kind, 1, 1, 3, None, None, 200, datetime(2026, 1, day), body)


def test_calendar_history_takes_late_and_repeated_pages(spark, tmp_path):
    root, source = str(tmp_path / "stored"), str(tmp_path / "landing")
    stored = [(5, 1, 1, 3, "H", "A", "Not started", 0, datetime(2026, 1, 1)), (6, 1, 1, 4, "H", "A", None, None, datetime(2026, 1, 1))]
    spark.createDataFrame(stored, FIXTURES).write.parquet(f"{root}/fixtures.parquet")

    def land(name, *rows):
        spark.createDataFrame(rows, LANDING_RESPONSES).coalesce(1).write.parquet(f"{source}/{name}")

    def history():
        rows = streams.calendar_history(spark, root, source, str(tmp_path / "work")).filter("match_id = 5").orderBy("valid_from").collect()
        return [(r.valid_from.day, r.valid_to and r.valid_to.day, r.status, r.start_timestamp) for r in rows]

    land("a", _page(1, 9, "Ended"), _page(1, 9, "Ended"), _page(2, 1, "Not started"))
    assert history() == [(1, 9, "Not started", 0), (9, None, "Ended", 0)]
    land("b", _page(3, 5, "Postponed"), _page(4, 7, "Not started"), _page(5, 7, "Not started", 77))
    land("c", _page(1, 9, "Ended"), _page(6, 12, "Ended"))
    expected = [(1, 5, "Not started", 0), (5, 7, "Postponed", 0), (7, 9, "Not started", 77), (9, None, "Ended", 0)]
    assert history() == expected
    assert history() == expected, "a restart without new pages changes nothing"


def test_streamed_ledger_equals_one_batch(spark, tmp_path):
    source, work = str(tmp_path / "landing"), str(tmp_path / "work")
    passes, nothing = '{"passes": [{}]}', '{"passes": []}'
    rows = [(1, 7, 5, 200, passes), (2, 7, 3, 503, ""), (3, 8, 1, 503, ""), (4, 8, 2, 200, nothing), (1, 7, 5, 200, passes), (5, 8, 2, 200, passes), (6, None, 9, 200, passes), (7, 9, 1, 404, "")]
    table = [(i, "actions", 1, 1, 3, 1, p, status, datetime(2026, 1, day), body) for i, p, day, status, body in rows]
    found = []
    for part in (table[:3], table[3:6], table[6:]):
        spark.createDataFrame(part, LANDING_RESPONSES).coalesce(1).write.mode("append").parquet(source)
        found.append(streams.stream_ledger(spark, source, work))
    batch = ingest.response_ledger(spark.createDataFrame(table, LANDING_RESPONSES)).select(*ingest.LEDGER_COLUMNS)
    assert Counter(map(tuple, found[-1].collect())) == Counter(map(tuple, batch.collect()))
    assert batch.count() == 3
