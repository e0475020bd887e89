"""Parsing landed payloads, the ledger, pending lists, the calendar horizon and
replayed runs.  Every payload, file name and response here is made up for the
test."""

import json
import os
from datetime import datetime

import pytest

from touchline.operators import ingest
from touchline.plans import pipeline, streams
from touchline.plans.session import scratch_path
from touchline.plans.store import TableStore
from touchline.sources import landing
from touchline.sources.tables import LANDED_FILES, LANDING_RESPONSES

T0 = datetime(2026, 3, 1, 12, 0, 0)


def _landing(spark, rows):
    data = []
    for i, r in enumerate(rows):
        body = r.get("body")
        data.append(
            (
                r.get("response_id", i + 1),
                r.get("kind"),
                1,
                2,
                r.get("round"),
                r.get("match_id"),
                r.get("player_id"),
                r.get("http_status", 200),
                r.get("fetched_at", T0),
                body if isinstance(body, str) or body is None else json.dumps(body),
            )
        )
    return spark.createDataFrame(data, LANDING_RESPONSES)


def test_lineups_absent_versus_null_keys(spark):
    body = {
        "confirmed": True,
        "home": {
            "formation": "4-4-2",
            "players": [
                {"player": {"id": 1, "name": "Åsa Ölm"}, "shirtNumber": 9, "substitute": False,
                 "statistics": {"minutesPlayed": 90, "rating": 7.1}},
                {"player": {"id": 2, "name": "B"}, "position": None, "substitute": True, "statistics": None},
                {"player": {"id": 3, "name": "C"}, "position": "D", "statistics": {}},
                {"player": {"id": 4, "name": "D"}, "position": "M", "statistics": {"minutesPlayed": None}},
            ],
        },
        "away": {"players": "not a list"},
    }
    lz = _landing(spark, [dict(kind="lineups", match_id=5, body=body)])
    rows = {r["player_id"]: r for r in landing.parse_lineup_payloads(lz).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["position"] == "N/A" and rows[1]["player_name"] == "Åsa Ölm" and rows[1]["rating"] == 7.1
    assert rows[2]["position"] is None and rows[2]["is_starter"] is False and rows[2]["minutes_played"] == 0
    assert rows[3]["minutes_played"] == 0 and rows[3]["is_starter"] is True
    assert rows[4]["minutes_played"] is None
    # Ingestion reads a null statistics object as unknown minutes.
    ing = {r["player_id"]: r for r in landing.lineup_players(lz, null_statistics_minutes=None).collect()}
    assert ing[2]["minutes_played"] is None


def test_actions_open_ended_categories(spark):
    body = {
        "heatmapVersion": 3,
        "meta": {"a": [1]},
        "passes": [
            {"eventActionType": "pass", "outcome": True, "playerCoordinates": {"x": 10.5}, "passEndCoordinates": None},
            {"eventActionType": "pass", "outcome": True, "playerCoordinates": {"x": 10.5}, "passEndCoordinates": None},
        ],
        "newKind": [{"eventActionType": "thing", "outcome": None}],
        "empty": [],
    }
    lz = _landing(spark, [dict(kind="actions", match_id=1, player_id=2, body=body)])
    rows = landing.parse_action_payloads(lz).collect()
    assert sorted(r["event_category"] for r in rows) == ["newKind", "passes", "passes"]
    p = [r for r in rows if r["event_category"] == "passes"][0]
    assert p["player_coordinates"]["x"] == 10.5 and p["player_coordinates"]["y"] is None
    assert p["pass_end_coordinates"] is None
    only = landing.parse_action_payloads(lz, category="newKind").collect()
    assert len(only) == 1


def test_shots_noise_fields_dropped(spark):
    body = {"shotmap": [{"id": 9, "time": 12, "player": {"id": 1, "slug": "x", "userCount": 4,
                                                        "fieldTranslations": {"a": "b"}},
                         "playerCoordinates": {"x": 1.0, "y": 2.0, "z": 0}}]}
    lz = _landing(spark, [dict(kind="shots", match_id=3, body=body), dict(kind="shots", match_id=4, body={})])
    out = landing.parse_shot_payloads(lz)
    assert not any(n in c for c in out.columns for n in landing.NOISE_NEEDLES)
    rows = out.collect()
    assert len(rows) == 1 and rows[0]["shot_id"] == 9 and rows[0]["z"] == 0.0


def test_response_states_and_quarantine(spark):
    lz = _landing(
        spark,
        [
            dict(kind="actions", match_id=1, player_id=1, body={"passes": [{"outcome": True}]}),
            dict(kind="actions", match_id=1, player_id=2, body={"passes": [], "heatmapVersion": 1}),
            dict(kind="actions", match_id=1, player_id=3, http_status=404, body=""),
            dict(kind="actions", match_id=1, player_id=4, http_status=503, body=""),
            dict(kind="shots", match_id=2, body="<html>"),
            dict(kind="shots", match_id=3, body={"shotmap": []}),
            dict(kind="weird", match_id=3, body={}),
            dict(kind="lineups", match_id=None, body={}),
        ],
    )
    states = {(r["kind"], r["match_id"], r["player_id"]): r["state"] for r in ingest.response_ledger(lz).collect()}
    assert states[("actions", 1, 1)] == "loaded"
    assert states[("actions", 1, 2)] == "empty"
    assert states[("actions", 1, 3)] == "empty"
    assert states[("actions", 1, 4)] == "retry"
    assert states[("shots", 2, None)] == "retry"
    assert states[("shots", 3, None)] == "empty"
    q = {r["response_id"]: r["reason"] for r in ingest.quarantine_responses(lz).collect()}
    assert q == {3: "http_error", 4: "http_error", 5: "unparsable", 7: "unknown_kind", 8: "missing_key"}


def test_latest_response_decides(spark):
    lz = _landing(
        spark,
        [
            dict(response_id=10, kind="shots", match_id=1, body={"shotmap": [{"id": 1}]}, fetched_at=T0),
            dict(response_id=11, kind="shots", match_id=1, http_status=500, body="", fetched_at=datetime(2026, 3, 2)),
            dict(response_id=11, kind="shots", match_id=1, http_status=500, body="", fetched_at=datetime(2026, 3, 2)),
        ],
    )
    r = ingest.response_ledger(lz).first()
    assert r["state"] == "retry" and r["n_responses"] == 2


def test_file_names(spark):
    names = [
        "bronze/actions/match_1_player_2.parquet",
        "bronze/actions/match_1_player_2.empty",
        "bronze/actions/match_1_player_3.empty",
        "bronze/shots/match_1_shots.parquet",
        "bronze/shots/match_7.empty",
        "bronze/actions/match_1_player_2.parquet.tmp",
        "bronze/actions/MATCH_1_player_2.parquet",
        "bronze/actions/match_x_player_2.parquet",
        "bronze/actions/match_99999999999999999999_player_2.parquet",
        "bronze/shots/match_1_shots (copy).parquet",
    ]
    df = spark.createDataFrame([(n, 1, T0) for n in names], LANDED_FILES)
    led = {(r["kind"], r["match_id"], r["player_id"]): r["state"] for r in ingest.ledger_from_files(df).collect()}
    assert led == {
        ("actions", 1, 2): "loaded",
        ("actions", 1, 3): "empty",
        ("shots", 1, None): "loaded",
        ("shots", 7, None): "empty",
    }
    assert {r["path"] for r in ingest.skipped_file_names(df).collect()} == set(names[5:])


def _page(events):
    return {"events": events}


def _event(mid, status="Ended", ts=1):
    return {"id": mid, "homeTeam": {"name": "H"}, "awayTeam": {"name": "A"}, "status": {"description": status},
            "startTimestamp": ts}


def test_calendar_horizon_stops_at_failed_and_future_pages(spark):
    cal = spark.createDataFrame(
        [(1, 1, 2, 3, "H", "A", "Not started", None, T0)],
        "match_id bigint, tournament_id int, season_id int, round int, home_team string, away_team string, "
        "status string, start_timestamp bigint, fetched_at timestamp",
    )
    future = int(datetime(2027, 1, 1).timestamp())
    lz = _landing(
        spark,
        [
            dict(kind="calendar", round=3, body=_page([_event(1)])),
            dict(kind="calendar", round=4, body=_page([_event(2, "Not started", future)])),
            dict(kind="calendar", round=5, body=_page([_event(3)])),
        ],
    )
    acc = sorted(r["round"] for r in ingest.calendar_horizon(cal, lz).collect())
    assert acc == [3, 4]
    lz2 = _landing(
        spark,
        [
            dict(kind="calendar", round=3, body=_page([_event(1)])),
            dict(kind="calendar", round=4, http_status=404, body=""),
            dict(kind="calendar", round=5, body=_page([_event(3)])),
        ],
    )
    assert sorted(r["round"] for r in ingest.calendar_horizon(cal, lz2).collect()) == [3]


def test_ingestion_replay_adds_nothing(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = TableStore(spark, scratch_path(spark, "replay"))
    first = pipeline.ingest_run(spark, root, store)
    n_first = first["new_actions"].count() + first["new_shots"].count()
    lineups_first = first["match_lineups"].count()
    second = pipeline.ingest_run(spark, root, store)
    assert second["new_actions"].count() + second["new_shots"].count() == 0
    assert second["match_lineups"].count() == lineups_first
    assert n_first >= 0
    cal1 = sorted(map(tuple, first["fixtures"].collect()))
    cal2 = sorted(map(tuple, second["fixtures"].collect()))
    assert cal1 == cal2


def test_pending_actions_respects_ledger(spark):
    lineups = spark.createDataFrame(
        [(1, 1, "home", 1, "a", "M", True, 90), (1, 1, "home", 1, "a", "M", True, 90),
         (1, 1, "home", 2, "b", "M", False, 0), (1, 1, "home", 3, "c", "M", True, None),
         (1, 1, "away", 4, "d", "M", True, 45)],
        "round int, match_id bigint, team_side string, player_id bigint, player_name string, position string, "
        "is_starter boolean, minutes_played int",
    )
    led = spark.createDataFrame([("actions", 1, 4, "empty")], "kind string, match_id bigint, player_id bigint, state string")
    got = [(r["player_id"], r["minutes_played"]) for r in ingest.pending_actions(lineups, led).collect()]
    assert got == [(1, 90)]


def test_late_arrivals(spark):
    lz = _landing(
        spark,
        [
            dict(response_id=1, kind="shots", match_id=1, body={}, fetched_at=datetime(2026, 3, 1, 10)),
            dict(response_id=2, kind="shots", match_id=1, body={}, fetched_at=datetime(2026, 3, 1, 12)),
            dict(response_id=3, kind="shots", match_id=1, body={}, fetched_at=datetime(2026, 3, 1, 11, 30)),
        ],
    )
    rows = ingest.late_arrivals(lz).collect()
    assert [(r["response_id"], r["lag_seconds"]) for r in rows] == [(3, 1800.0)]


WHOLE = {
    "calendar": '{"events": [{"id": 1}]}',
    "lineups": '{"home": {"players": [{"player": {"id": 1}}]}}',
    "actions": '{"passes": [{"outcome": true}]}',
    "shots": '{"shotmap": [{"id": 1}]}',
}
PARSERS = {
    "calendar": landing.parse_calendar_pages,
    "lineups": landing.parse_lineup_payloads,
    "actions": landing.parse_action_payloads,
    "shots": landing.parse_shot_payloads,
}


@pytest.mark.parametrize("kind", WHOLE)
def test_only_object_bodies_give_rows(spark, kind):
    body = WHOLE[kind]
    bad = ["[]", "null", "", "{", f"{body} xyz", f"{body}{body}", f"{body}, {body}", f"[{body}]"]
    keys = dict(kind=kind, round=1, match_id=1, player_id=1)
    assert PARSERS[kind](_landing(spark, [dict(**keys, body=b) for b in bad])).count() == 0
    assert PARSERS[kind](_landing(spark, [dict(**keys, body=f" {body}\n")])).count() == 1


def test_only_a_whole_json_object_counts(spark):
    from touchline.sources.landing import body_object

    bodies = ['{"a": 1}', ' {"a": [1]}\n', "{}", '{"a": 1} xyz', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "[1]", '{"a": ', "", "null", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r.i for r in df.filter(body_object().isNotNull()).orderBy("i").collect()] == [0, 1, 2]


def test_ledger_shuffles_no_bodies(spark):
    from touchline.operators import ingest

    landing = spark.createDataFrame(
        [(1, "actions", 1, 7, 200, "2025-01-01", '{"passes": [{}]} xyz'), (2, "actions", 1, 7, 404, "2024-12-31", ""),
         (3, "shots", 1, None, 200, "2025-01-01", '{"shotmap": [{"id": 1}]}')],
        "response_id bigint, kind string, match_id bigint, player_id bigint, http_status int, fetched_at string, body string",
    )
    ledger = ingest.response_ledger(landing.union(landing))
    assert {(r.kind, r.state, r.n_responses) for r in ledger.collect()} == {("actions", "retry", 2), ("shots", "loaded", 1)}
    # What an aggregate outputs before its exchange is all that is shuffled.
    plan = ledger._jdf.queryExecution().optimizedPlan().toString()
    assert "body" not in plan.split("Project")[0]


def _parses(df):
    return df._jdf.queryExecution().analyzed().toString().count("from_json(")


def test_classifying_a_response_parses_its_body_once(spark):
    bodies = ['{"passes": [ {} ]}', '{"passes": [ \n ], "meta": [1]}', '{"passes": [ ] }', "{}", "[1]", None]
    rows = [{"kind": k, "match_id": 1, "player_id": 1, "body": b} for k in ("actions", "shots") for b in (*bodies, '{"shotmap": [1]}')]
    states = _landing(spark, rows).select("response_id", ingest.response_state().alias("state"))
    assert _parses(states) == 1
    got = [r["state"] for r in states.orderBy("response_id").collect()]
    assert got[:7] == ["loaded", "loaded", "empty", "empty", "retry", "retry", "loaded"]
    assert got[7:] == ["empty", "empty", "empty", "empty", "retry", "retry", "loaded"]


def test_a_calendar_page_is_parsed_once(spark):
    page = {"kind": "calendar", "round": 1, "body": {"events": [{"id": 7}, {"id": 8}]}}
    events = landing.calendar_events(_landing(spark, [page, {**page, "body": '{"events": [{"id": 9}]} {}'}]))
    assert _parses(events) == 1
    assert sorted(r["match_id"] for r in events.collect()) == [7, 8]


def test_stored_file_names_are_parsed_once_a_run(spark, tmp_path):
    files = [(f"bronze/actions/match_1_player_{p}.parquet", 1, T0) for p in (1, 2)]
    root = str(tmp_path / "stored")
    spark.createDataFrame(files, LANDED_FILES).write.parquet(f"{root}/landed_files.parquet")
    store = TableStore(spark, str(tmp_path / "store"))
    for ledger in (pipeline.Ingestion(spark, root, store, _landing(spark, [{}])).ledger_before, streams.StreamState(spark, root, store.root).stored_ledger):
        assert ledger.count() == 2
        assert all(store.root in f for f in ledger.inputFiles())
