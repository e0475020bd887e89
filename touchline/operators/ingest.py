"""Incremental ingestion as table operations.

Fetching happens elsewhere; what lands is a table of responses.  These
operators decide what is still to fetch (pending lists, resume round,
horizon), what each landed response means (the ledger), and turn accepted
responses into stored rows.  Every step is an anti join, aggregate or parse on
the executors, so a rerun over the same inputs adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.calendar import CALENDAR_COLUMNS, COMPETITION, latest_calendar, latest_per_key, resume_round
from touchline.operators.ranking import prefix_max_before
from touchline.operators.silver import ACTION_COLUMNS, LINEUP_COLUMNS
from touchline.sources.landing import (
    CALENDAR_BODY,
    KINDS,
    action_rows,
    body_object,
    calendar_events,
    has_rows,
    lineup_players,
    parse_body,
    parse_shot_payloads,
    unique_responses,
)

# File names of stored per-key files: (kind, state, pattern with the ids as groups).
FILE_PATTERNS = [
    ("actions", "loaded", r"^match_([0-9]+)_player_([0-9]+)\.parquet$"),
    ("actions", "empty", r"^match_([0-9]+)_player_([0-9]+)\.empty$"),
    ("shots", "loaded", r"^match_([0-9]+)_shots\.parquet$"),
    ("shots", "empty", r"^match_([0-9]+)\.empty$"),
]

LEDGER_COLUMNS = ["kind", "match_id", "player_id", "state"]


def _file_matches(landed_files: DataFrame) -> DataFrame:
    name = F.substring_index("path", "/", -1)
    opts = []
    for kind, state, pat in FILE_PATTERNS:
        m = F.regexp_extract(name, pat, 1).try_cast("bigint")
        p = F.regexp_extract(name, pat, 2).try_cast("bigint") if "player" in pat else F.lit(None).cast("bigint")
        ok = name.rlike(pat) & m.isNotNull() & (p.isNotNull() if "player" in pat else F.lit(True))
        opts.append(F.when(ok, F.struct(F.lit(kind).alias("kind"), F.lit(state).alias("state"), m.alias("match_id"), p.alias("player_id"))))
    return landed_files.withColumn("_m", F.coalesce(*opts))


def ledger_from_files(landed_files: DataFrame) -> DataFrame:
    """Finished work keys recovered from stored file names; malformed names are
    skipped.  A key is loaded if any loaded file exists for it, else empty."""
    m = _file_matches(landed_files).filter(F.col("_m").isNotNull()).select("_m.*")
    return m.groupBy("kind", "match_id", "player_id").agg(
        F.max(F.when(F.col("state") == "loaded", 1).otherwise(0)).alias("_loaded")
    ).select(
        "kind", "match_id", "player_id", F.when(F.col("_loaded") == 1, "loaded").otherwise("empty").alias("state")
    )


def skipped_file_names(landed_files: DataFrame) -> DataFrame:
    """Stored files whose names the ledger cannot read."""
    return _file_matches(landed_files).filter(F.col("_m").isNull()).select("path", "size_bytes", "modified_at")


def _work_key(kind_col: str = "kind") -> list:
    return [
        F.col(kind_col).alias("kind"),
        F.col("match_id"),
        F.when(F.col(kind_col) == "actions", F.col("player_id")).otherwise(F.lit(None).cast("bigint")).alias("player_id"),
    ]


def response_state() -> F.Column:
    """loaded / empty / retry for one actions or shots response."""
    status = F.col("http_status")
    found = F.when(status == 200, has_rows()).cast("int")
    # Taken as an index, the answer is used once and the body parsed once.
    by_rows = F.get(F.array(F.lit("empty"), F.lit("loaded")), found)
    return F.coalesce(by_rows, F.when(status == 404, "empty").otherwise("retry"))


def keyed_responses(responses: DataFrame) -> DataFrame:
    """Actions and shots responses with their whole work key; others are left out."""
    known = F.col("match_id").isNotNull() & ((F.col("kind") == "shots") | F.col("player_id").isNotNull())
    kept = responses.filter(F.col("kind").isin("actions", "shots"))
    return kept.select(*_work_key(), "response_id", "fetched_at", "state").filter(known)


def latest_responses(responses: DataFrame) -> DataFrame:
    """Per actions or shots work key, its latest response's ``state`` and time,
    and the number of responses.  Copies of a response count once."""
    return (
        keyed_responses(responses)
        .groupBy("kind", "match_id", "player_id")
        .agg(
            F.max(F.struct("fetched_at", "response_id", "state")).alias("latest"),
            F.countDistinct("response_id").alias("n_responses"),
        )
        .select("kind", "match_id", "player_id", "latest.state", "n_responses", F.col("latest.fetched_at").alias("decided_at"))
    )


def response_ledger(landing: DataFrame) -> DataFrame:
    """One state per actions or shots work key, from its latest response.
    Responses are classified where they are read, so no body is shuffled."""
    return latest_responses(landing.withColumn("state", response_state()))


def quarantine_responses(landing: DataFrame) -> DataFrame:
    """Responses ingestion cannot use, with the first reason that applies."""
    r = unique_responses(landing)
    kind = F.col("kind")
    missing = (
        F.when(kind == "calendar", F.col("round").isNull())
        .when(kind.isin("lineups", "shots"), F.col("match_id").isNull())
        .when(kind == "actions", F.col("match_id").isNull() | F.col("player_id").isNull())
    )
    reason = (
        F.when(~F.coalesce(kind.isin(*KINDS), F.lit(False)), "unknown_kind")
        .when(missing, "missing_key")
        .when(~F.coalesce(F.col("http_status") == 200, F.lit(False)), "http_error")
        .when(body_object().isNull(), "unparsable")
    )
    return r.select("response_id", "kind", "http_status", reason.alias("reason")).filter(F.col("reason").isNotNull())


def late_arrivals(landing: DataFrame) -> DataFrame:
    """Responses that arrived (by ``response_id``) after a response fetched later."""
    r = unique_responses(landing).select("response_id", "kind", "fetched_at")
    with_prev = prefix_max_before(r, "response_id", "fetched_at", "_prev")
    lag = (F.unix_micros(F.col("_prev")) - F.unix_micros(F.col("fetched_at"))).cast("double") / F.lit(1e6)
    return with_prev.filter(F.col("fetched_at") < F.col("_prev")).select(
        "response_id", "kind", "fetched_at", lag.alias("lag_seconds")
    )


# ----------------------------------------------------------- pending lists

def pending_lineups(calendar: DataFrame, lineups: DataFrame) -> DataFrame:
    """Ended matches with no stored lineup row."""
    return (
        calendar.filter(F.col("status") == "Ended")
        .join(lineups.select("match_id"), "match_id", "left_anti")
        .select("match_id", "tournament_id", "season_id", "round", "home_team", "away_team")
    )


def pending_actions(lineups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Appearances with minutes that are neither loaded nor marked empty."""
    done = ledger.filter((F.col("kind") == "actions") & F.col("state").isin("loaded", "empty")).select(
        "match_id", "player_id"
    )
    apps = (
        lineups.filter(F.col("minutes_played") > 0)
        .groupBy("match_id", "player_id")
        .agg(F.max("minutes_played").alias("minutes_played"))
    )
    return apps.join(done, ["match_id", "player_id"], "left_anti")


def pending_shots(lineups: DataFrame, ledger: DataFrame) -> DataFrame:
    """Matches with a stored lineup whose shot map is neither loaded nor empty."""
    done = ledger.filter((F.col("kind") == "shots") & F.col("state").isin("loaded", "empty")).select("match_id")
    return lineups.select("match_id").distinct().join(done, "match_id", "left_anti")


# --------------------------------------------------------------- calendar

def calendar_pages(landing: DataFrame) -> DataFrame:
    """Each competition round's latest calendar response, with its event count
    and whether every event is a future, not-started match."""
    r = unique_responses(landing.filter((F.col("kind") == "calendar") & F.col("round").isNotNull()))
    keys = [*COMPETITION, "round"]
    cols = ["response_id", "http_status", "fetched_at", "body"]
    latest = latest_per_key(r, keys, [F.col("fetched_at"), F.col("response_id")], cols)
    ev = parse_body(CALENDAR_BODY)["events"]
    now = F.unix_seconds(F.col("fetched_at"))

    def future(e):
        return F.coalesce(e["status"]["description"] == "Not started", F.lit(False)) & F.coalesce(
            e["startTimestamp"] > now, e["startTimestamp"].isNull()
        )

    return latest.select(
        *keys,
        "response_id",
        "http_status",
        "fetched_at",
        "body",
        F.coalesce(F.size(ev), F.lit(0)).cast("bigint").alias("n_events"),
        F.forall(ev, future).alias("_all_future"),
    ).withColumn("_ok", (F.col("http_status") == 200) & (F.col("n_events") > 0))


def calendar_horizon(calendar: DataFrame, landing: DataFrame) -> DataFrame:
    """Landed calendar rounds accepted for the upsert, per competition with
    work left: from the resume round up to, not including, the first missing,
    failed or empty page, and at most through the first later round whose
    events are all in the future."""
    starts = resume_round(calendar).filter("has_work").select(*COMPETITION, F.col("resume_round").alias("_start"))
    pages = calendar_pages(landing).join(starts, COMPETITION, "inner").filter(F.col("round") >= F.col("_start"))
    # The walk is per competition over its rounds: a season's few dozen rows.
    w = Window.partitionBy(*COMPETITION).orderBy("round")
    p = pages.withColumn("_rn", F.row_number().over(w))
    contiguous = F.col("round") == F.col("_start") + F.col("_rn") - 1
    bad = ~(F.col("_ok") & contiguous)
    stop_after = F.col("_ok") & contiguous & (F.col("round") > F.col("_start")) & F.coalesce(F.col("_all_future"), F.lit(False))
    everything = Window.partitionBy(*COMPETITION)
    p = p.withColumns(
        {
            "_first_bad": F.min(F.when(bad, F.col("_rn"))).over(everything),
            "_first_stop": F.min(F.when(stop_after, F.col("_rn"))).over(everything),
        }
    )
    accepted = p.filter(
        (F.col("_first_bad").isNull() | (F.col("_rn") < F.col("_first_bad")))
        & (F.col("_first_stop").isNull() | (F.col("_rn") <= F.col("_first_stop")))
    )
    return accepted.select(*COMPETITION, "round", "n_events", "fetched_at", "response_id", "body")


def ingest_calendar(fixtures: DataFrame, landing: DataFrame) -> DataFrame:
    """Upsert the events of accepted calendar pages into the stored calendar:
    per match the latest fetch wins, a candidate winning a tie."""
    stored = latest_calendar(fixtures)
    pages = calendar_horizon(stored, landing)
    cand = calendar_events(pages).select(*CALENDAR_COLUMNS, "response_id")
    both = stored.withColumns({"_cand": F.lit(0), "response_id": F.lit(None).cast("bigint")}).unionByName(
        cand.withColumn("_cand", F.lit(1))
    )
    values = [c for c in CALENDAR_COLUMNS if c != "match_id"]
    out = latest_per_key(
        both.filter(F.col("match_id").isNotNull()),
        ["match_id"],
        [F.col("fetched_at"), F.col("_cand"), F.col("response_id")],
        values,
    )
    return out.select(*CALENDAR_COLUMNS)


# ------------------------------------------------------------------ lineups

def ingest_lineups(lineups: DataFrame, calendar: DataFrame, landing: DataFrame) -> DataFrame:
    """The lineup rows to add: those of pending ended matches, each from its
    latest successful response."""
    pend = pending_lineups(calendar, lineups).select("match_id", "round")
    ok = unique_responses(landing.filter((F.col("kind") == "lineups") & (F.col("http_status") == 200)))
    ok = ok.join(pend.select("match_id"), "match_id", "left_semi")
    latest = latest_per_key(ok, ["match_id"], [F.col("fetched_at"), F.col("response_id")], ["response_id", "fetched_at", "body"])
    rows = lineup_players(latest, null_statistics_minutes=None).join(pend, "match_id", "inner")
    return rows.select(*LINEUP_COLUMNS)


# ----------------------------------------------------------- actions, shots

def _latest_for_pending(landing: DataFrame, kind: str, pending: DataFrame, keys: list[str]) -> DataFrame:
    r = unique_responses(landing.filter(F.col("kind") == kind)).join(pending.select(*keys), keys, "left_semi")
    cols = ["response_id", "http_status", "fetched_at", "body", "kind"]
    return latest_per_key(r, keys, [F.col("fetched_at"), F.col("response_id")], cols)


def actions_work(lineups: DataFrame, ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """The latest landed response of every pending appearance."""
    pend = pending_actions(lineups, ledger)
    return _latest_for_pending(landing, "actions", pend, ["match_id", "player_id"])


def actions_from_work(work: DataFrame):
    """``(new_rows, ledger_updates)`` from the actions work list: rows of 200
    object bodies, and loaded / empty / retry per key."""
    ok = work.filter((F.col("http_status") == 200) & body_object().isNotNull())
    rows = action_rows(ok).select(*ACTION_COLUMNS)
    states = work.select(F.lit("actions").alias("kind"), "match_id", "player_id", response_state().alias("state"))
    return rows, states


def ingest_actions(lineups: DataFrame, ledger: DataFrame, landing: DataFrame):
    """Parse the latest response of each pending appearance.  Returns
    ``(new_rows, ledger_updates)``; rows are written before the ledger."""
    return actions_from_work(actions_work(lineups, ledger, landing))


def shots_work(lineups: DataFrame, ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """The latest landed response of every pending match's shot map."""
    pend = pending_shots(lineups, ledger)
    return _latest_for_pending(landing, "shots", pend, ["match_id"])


SHOT_ROW_COLUMNS = [
    "shot_id",
    "match_id",
    "minute",
    "player_id",
    "player_name",
    "player_position",
    "is_home",
    "shot_type",
    "goal_type",
    "situation",
    "body_part",
    "player_coordinates",
    "xg",
    "xgot",
]


def shot_rows(responses: DataFrame) -> DataFrame:
    """Stored shot rows of 200 object bodies, with their response's id."""
    ok = responses.filter((F.col("http_status") == 200) & body_object().isNotNull())
    flat = parse_shot_payloads(ok.withColumn("kind", F.lit("shots")))
    return flat.withColumn("player_coordinates", F.struct("x", "y")).select(*SHOT_ROW_COLUMNS, "response_id")


def shots_from_work(work: DataFrame):
    rows = shot_rows(work).select(*SHOT_ROW_COLUMNS)
    states = work.select(
        F.lit("shots").alias("kind"),
        "match_id",
        F.lit(None).cast("bigint").alias("player_id"),
        response_state().alias("state"),
    )
    return rows, states


def ingest_shots(lineups: DataFrame, ledger: DataFrame, landing: DataFrame):
    """Parse the latest response of each pending match's shot map.  Returns
    ``(new_rows, ledger_updates)``."""
    return shots_from_work(shots_work(lineups, ledger, landing))


def merge_ledger(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Ledger after a run: updated keys take their new state, others keep theirs."""
    keys = ["kind", "match_id", "player_id"]
    u = updates.select(*LEDGER_COLUMNS)
    cond = [ledger[k].eqNullSafe(u[k]) for k in keys]
    kept = ledger.select(*LEDGER_COLUMNS).join(u, cond, "left_anti")
    return kept.unionByName(u)


def ignored_refetches(lineups: DataFrame, file_ledger: DataFrame, landing: DataFrame) -> DataFrame:
    """Stored work keys that have newer landed responses incremental ingestion
    never takes in, with stored and landed states."""
    resp = response_ledger(landing).select("kind", "match_id", "player_id", F.col("state").alias("landed_state"), "n_responses")
    stored = file_ledger.select("kind", "match_id", "player_id", F.col("state").alias("stored_state"))
    cond = [stored[k].eqNullSafe(resp[k]) for k in ["kind", "match_id", "player_id"]]
    keyed = stored.join(resp, cond, "inner").select(
        stored["kind"], stored["match_id"], stored["player_id"], "stored_state", "landed_state", "n_responses"
    )
    lr = unique_responses(landing.filter((F.col("kind") == "lineups") & F.col("match_id").isNotNull()))
    latest = latest_per_key(lr, ["match_id"], [F.col("fetched_at"), F.col("response_id")], ["http_status"])
    counts = lr.groupBy("match_id").agg(F.countDistinct("response_id").alias("n_responses"))
    stored_matches = lineups.select("match_id").distinct()
    lin = (
        latest.join(counts, "match_id")
        .join(stored_matches, "match_id", "left_semi")
        .select(
            F.lit("lineups").alias("kind"),
            "match_id",
            F.lit(None).cast("bigint").alias("player_id"),
            F.lit("stored").alias("stored_state"),
            F.when(F.col("http_status") == 200, "loaded").otherwise("retry").alias("landed_state"),
            "n_responses",
        )
    )
    return keyed.unionByName(lin)


# DuckDB statements over views named after the stored tables; tests compare
# the Spark operators with them.
_FILE_NAME = "regexp_extract(path, '([^/]*)$', 1)"
_FILE_KEYS = " UNION ALL ".join(
    f"""SELECT path, '{kind}' AS kind, '{state}' AS state,
       TRY_CAST(regexp_extract({_FILE_NAME}, '{pat}', 1) AS BIGINT) AS match_id,
       {f"TRY_CAST(regexp_extract({_FILE_NAME}, '{pat}', 2) AS BIGINT)" if "player" in pat else "CAST(NULL AS BIGINT)"}
           AS player_id
    FROM landed_files WHERE regexp_matches({_FILE_NAME}, '{pat}')"""
    for kind, state, pat in FILE_PATTERNS
)
_VALID_KEYS = f"""valid AS (
    SELECT * FROM ({_FILE_KEYS}) WHERE match_id IS NOT NULL AND (kind = 'shots' OR player_id IS NOT NULL)
)"""

LEDGER_FROM_FILES_SQL = f"""WITH {_VALID_KEYS}
SELECT kind, match_id, player_id, CASE WHEN bool_or(state = 'loaded') THEN 'loaded' ELSE 'empty' END AS state
FROM valid GROUP BY kind, match_id, player_id"""

SKIPPED_FILE_NAMES_SQL = f"""WITH {_VALID_KEYS}
SELECT path, size_bytes, modified_at FROM landed_files f
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.path = f.path)"""

LATE_ARRIVALS_SQL = """WITH r AS (SELECT DISTINCT ON (response_id) response_id, kind, fetched_at FROM landing_responses),
w AS (
    SELECT *, max(fetched_at) OVER (ORDER BY response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM r
)
SELECT response_id, kind, fetched_at, (epoch_us(prev) - epoch_us(fetched_at)) / 1e6 AS lag_seconds
FROM w WHERE fetched_at < prev"""

_LEDGER_CTE = f"""{_VALID_KEYS},
ledger AS (
    SELECT kind, match_id, player_id,
           CASE WHEN bool_or(state = 'loaded') THEN 'loaded' ELSE 'empty' END AS state
    FROM valid GROUP BY kind, match_id, player_id
)"""

PENDING_ACTIONS_SQL = f"""WITH {_LEDGER_CTE}
SELECT match_id, player_id, max(minutes_played) AS minutes_played FROM match_lineups l
WHERE minutes_played > 0 AND NOT EXISTS (
    SELECT 1 FROM ledger g WHERE g.kind = 'actions' AND g.match_id = l.match_id AND g.player_id = l.player_id)
GROUP BY match_id, player_id"""

PENDING_SHOTS_SQL = f"""WITH {_LEDGER_CTE}
SELECT DISTINCT match_id FROM match_lineups l
WHERE NOT EXISTS (SELECT 1 FROM ledger g WHERE g.kind = 'shots' AND g.match_id = l.match_id)"""


def _pending_lineups_sql() -> str:
    from touchline.operators.calendar import LATEST_CALENDAR_CTE

    return f"""WITH {LATEST_CALENDAR_CTE}
SELECT match_id, tournament_id, season_id, round, home_team, away_team FROM latest_calendar c
WHERE status = 'Ended' AND NOT EXISTS (SELECT 1 FROM match_lineups l WHERE l.match_id = c.match_id)"""


PENDING_LINEUPS_SQL = _pending_lineups_sql()

_IS_OBJECT = "(json_valid(body) AND json_type(body) = 'OBJECT')"
_HAS_ROWS = """CASE WHEN kind = 'actions' THEN coalesce(list_bool_or(list_transform(json_keys(body),
        lambda k: json_type(json_extract(body, '$."' || k || '"')) = 'ARRAY'
             AND json_array_length(json_extract(body, '$."' || k || '"')) > 0)), false)
     ELSE coalesce(json_type(body, '$.shotmap') = 'ARRAY' AND json_array_length(body, '$.shotmap') > 0, false) END"""

RESPONSE_LEDGER_SQL = f"""WITH r AS (
    SELECT * FROM (SELECT DISTINCT ON (response_id) * FROM landing_responses) WHERE kind IN ('actions', 'shots')
),
k AS (
    SELECT kind, match_id, CASE WHEN kind = 'actions' THEN player_id END AS player_id, response_id, http_status,
           fetched_at, body
    FROM r WHERE match_id IS NOT NULL AND (kind = 'shots' OR player_id IS NOT NULL)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind, match_id, player_id ORDER BY fetched_at DESC, response_id DESC) AS rn,
           count(*) OVER (PARTITION BY kind, match_id, player_id) AS n_responses
    FROM k
)
SELECT kind, match_id, player_id,
    CASE WHEN http_status = 200 AND {_IS_OBJECT} THEN (CASE WHEN {_HAS_ROWS} THEN 'loaded' ELSE 'empty' END)
         WHEN http_status = 404 THEN 'empty' ELSE 'retry' END AS state,
    n_responses, fetched_at AS decided_at
FROM ranked WHERE rn = 1"""

QUARANTINE_RESPONSES_SQL = f"""WITH r AS (SELECT DISTINCT ON (response_id) * FROM landing_responses)
SELECT * FROM (
    SELECT response_id, kind, http_status,
        CASE WHEN kind IS NULL OR kind NOT IN ('calendar', 'lineups', 'actions', 'shots') THEN 'unknown_kind'
             WHEN (kind = 'calendar' AND round IS NULL) OR (kind IN ('lineups', 'shots') AND match_id IS NULL)
                  OR (kind = 'actions' AND (match_id IS NULL OR player_id IS NULL)) THEN 'missing_key'
             WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
             WHEN NOT coalesce({_IS_OBJECT}, false) THEN 'unparsable' END AS reason
    FROM r
) WHERE reason IS NOT NULL"""


def _horizon_cte() -> str:
    from touchline.operators.calendar import LATEST_CALENDAR_CTE

    return f"""{LATEST_CALENDAR_CTE},
starts AS (
    SELECT tournament_id, season_id, min(round) FILTER (WHERE status IS DISTINCT FROM 'Ended') AS start
    FROM latest_calendar GROUP BY 1, 2 HAVING min(round) FILTER (WHERE status IS DISTINCT FROM 'Ended') IS NOT NULL
),
cal_r AS (
    SELECT * FROM (SELECT DISTINCT ON (response_id) * FROM landing_responses)
    WHERE kind = 'calendar' AND round IS NOT NULL
),
pages AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tournament_id, season_id, round
                                     ORDER BY fetched_at DESC, response_id DESC) AS rk
        FROM cal_r
    ) WHERE rk = 1
),
judged AS (
    SELECT p.tournament_id, p.season_id, p.round, p.response_id, p.fetched_at, p.body, s.start,
        CASE WHEN p.http_status = 200 AND json_valid(p.body) AND json_type(p.body) = 'OBJECT'
                  AND json_type(p.body, '$.events') = 'ARRAY'
             THEN json_array_length(p.body, '$.events') ELSE 0 END AS n_events,
        p.http_status = 200 AND json_valid(p.body) AND json_type(p.body) = 'OBJECT'
            AND json_type(p.body, '$.events') = 'ARRAY' AND json_array_length(p.body, '$.events') > 0 AS ok
    FROM pages p JOIN starts s ON p.tournament_id = s.tournament_id AND p.season_id = s.season_id
    WHERE p.round >= s.start
),
future AS (
    SELECT response_id,
        bool_and(coalesce(e->>'$.status.description' = 'Not started', false)
                 AND coalesce(CAST(e->>'$.startTimestamp' AS BIGINT) > epoch(fetched_at),
                              (e->>'$.startTimestamp') IS NULL)) AS all_future
    FROM (SELECT response_id, fetched_at, unnest(json_extract(body, '$.events[*]')) AS e FROM judged WHERE ok)
    GROUP BY response_id
),
walked AS (
    SELECT j.*, f.all_future,
        row_number() OVER (PARTITION BY j.tournament_id, j.season_id ORDER BY j.round) AS rn
    FROM judged j LEFT JOIN future f ON j.response_id = f.response_id
),
flags AS (
    SELECT *, NOT (ok AND round = start + rn - 1) AS bad,
        ok AND round = start + rn - 1 AND round > start AND coalesce(all_future, false) AS stop_after
    FROM walked
),
limits AS (
    SELECT *, min(CASE WHEN bad THEN rn END) OVER (PARTITION BY tournament_id, season_id) AS first_bad,
        min(CASE WHEN stop_after THEN rn END) OVER (PARTITION BY tournament_id, season_id) AS first_stop
    FROM flags
),
horizon AS (
    SELECT tournament_id, season_id, round, CAST(n_events AS BIGINT) AS n_events, fetched_at, response_id, body
    FROM limits
    WHERE (first_bad IS NULL OR rn < first_bad) AND (first_stop IS NULL OR rn <= first_stop)
)"""


HORIZON_CTE = _horizon_cte()
CALENDAR_HORIZON_SQL = f"""WITH {HORIZON_CTE}
SELECT tournament_id, season_id, round, n_events, fetched_at, response_id FROM horizon"""

INGEST_CALENDAR_SQL = f"""WITH {HORIZON_CTE},
cand AS (
    SELECT CAST(e->>'$.id' AS BIGINT) AS match_id, tournament_id, season_id, round,
        e->>'$.homeTeam.name' AS home_team, e->>'$.awayTeam.name' AS away_team,
        e->>'$.status.description' AS status, CAST(e->>'$.startTimestamp' AS BIGINT) AS start_timestamp,
        fetched_at, response_id, 1 AS is_cand
    FROM (SELECT *, unnest(json_extract(body, '$.events[*]')) AS e FROM horizon)
),
both_rows AS (
    SELECT match_id, tournament_id, season_id, round, home_team, away_team, status, start_timestamp, fetched_at,
        CAST(NULL AS BIGINT) AS response_id, 0 AS is_cand
    FROM latest_calendar
    UNION ALL SELECT * FROM cand
)
SELECT match_id, tournament_id, season_id, round, home_team, away_team, status, start_timestamp, fetched_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY match_id
        ORDER BY fetched_at DESC NULLS LAST, is_cand DESC, response_id DESC NULLS LAST, tournament_id DESC NULLS LAST,
                 season_id DESC NULLS LAST, round DESC NULLS LAST, home_team DESC NULLS LAST, away_team DESC NULLS LAST,
                 status DESC NULLS LAST, start_timestamp DESC NULLS LAST
    ) AS rk
    FROM both_rows WHERE match_id IS NOT NULL
) WHERE rk = 1"""


def _ingest_sqls() -> dict[str, str]:
    from touchline.sources.landing import _point

    new_cal = f"new_cal AS ({INGEST_CALENDAR_SQL})"
    lineups = f"""{new_cal},
pend_l AS (
    SELECT match_id, round FROM new_cal c
    WHERE status = 'Ended' AND NOT EXISTS (SELECT 1 FROM match_lineups l WHERE l.match_id = c.match_id)
),
lr AS (
    SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY r.match_id ORDER BY r.fetched_at DESC, r.response_id DESC) AS rk
        FROM (SELECT DISTINCT ON (response_id) * FROM landing_responses) r
        WHERE r.kind = 'lineups' AND r.http_status = 200 AND r.match_id IN (SELECT match_id FROM pend_l)
    ) WHERE rk = 1
),
sides AS (
    SELECT lr.match_id, s.side, json_extract(lr.body, '$.' || s.side) AS t
    FROM lr, (VALUES ('home'), ('away')) AS s(side)
    WHERE json_valid(lr.body) AND json_type(lr.body) = 'OBJECT'
),
players AS (
    SELECT match_id, side AS team_side, unnest(json_extract(t, '$.players[*]')) AS p
    FROM sides WHERE json_type(t, '$.players') = 'ARRAY'
),
new_rows AS (
    SELECT pl.round, p.match_id, p.team_side, CAST(p.p->>'$.player.id' AS BIGINT) AS player_id,
        p.p->>'$.player.name' AS player_name,
        CASE WHEN json_exists(p.p, '$.position') THEN p.p->>'$.position' ELSE 'N/A' END AS position,
        NOT coalesce(CAST(p.p->>'$.substitute' AS BOOLEAN), false) AS is_starter,
        CASE WHEN NOT json_exists(p.p, '$.statistics') THEN 0
             WHEN json_type(p.p, '$.statistics') = 'NULL' THEN NULL
             WHEN NOT json_exists(p.p, '$.statistics.minutesPlayed') THEN 0
             ELSE CAST(p.p->>'$.statistics.minutesPlayed' AS INT) END AS minutes_played
    FROM players p JOIN pend_l pl ON p.match_id = pl.match_id
),
new_lineups AS (
    SELECT round, match_id, team_side, player_id, player_name, position, is_starter, minutes_played FROM match_lineups
    UNION ALL SELECT * FROM new_rows
)"""
    work = f"""{lineups},
{_LEDGER_CTE},
resp AS (SELECT * FROM (SELECT DISTINCT ON (response_id) * FROM landing_responses))"""
    actions = f"""WITH {work},
pend_a AS (
    SELECT DISTINCT match_id, player_id FROM new_lineups l
    WHERE minutes_played > 0 AND NOT EXISTS (
        SELECT 1 FROM ledger g WHERE g.kind = 'actions' AND g.match_id = l.match_id AND g.player_id = l.player_id)
),
latest AS (
    SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY r.match_id, r.player_id ORDER BY r.fetched_at DESC, r.response_id DESC) AS rk
        FROM resp r JOIN pend_a p ON r.match_id = p.match_id AND r.player_id = p.player_id
        WHERE r.kind = 'actions'
    ) WHERE rk = 1 AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
keyed AS (SELECT match_id, player_id, body, unnest(json_keys(body)) AS k FROM latest),
lists AS (SELECT match_id, player_id, k AS event_category, json_extract(body, '$."' || k || '"') AS v FROM keyed),
items AS (
    SELECT match_id, player_id, event_category, unnest(json_extract(v, '$[*]')) AS a
    FROM lists WHERE json_type(v) = 'ARRAY'
)
SELECT match_id, player_id, event_category, a->>'$.eventActionType' AS event_action_type,
    CAST(a->>'$.outcome' AS BOOLEAN) AS outcome, CAST(a->>'$.keypass' AS BOOLEAN) AS keypass,
    CAST(a->>'$.isAssist' AS BOOLEAN) AS is_assist, CAST(a->>'$.isLongBall' AS BOOLEAN) AS is_long_ball,
    {_point("json_extract(a, '$.playerCoordinates')")} AS player_coordinates,
    {_point("json_extract(a, '$.passEndCoordinates')")} AS pass_end_coordinates
FROM items"""
    shots = f"""WITH {work},
pend_s AS (
    SELECT DISTINCT match_id FROM new_lineups l
    WHERE NOT EXISTS (SELECT 1 FROM ledger g WHERE g.kind = 'shots' AND g.match_id = l.match_id)
),
latest AS (
    SELECT * FROM (
        SELECT r.*, row_number() OVER (PARTITION BY r.match_id ORDER BY r.fetched_at DESC, r.response_id DESC) AS rk
        FROM resp r WHERE r.kind = 'shots' AND r.match_id IN (SELECT match_id FROM pend_s)
    ) WHERE rk = 1 AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
sh AS (
    SELECT match_id, unnest(json_extract(body, '$.shotmap[*]')) AS s
    FROM latest WHERE json_type(body, '$.shotmap') = 'ARRAY'
)
SELECT CAST(s->>'$.id' AS BIGINT) AS shot_id, match_id, CAST(s->>'$.time' AS INT) AS minute,
    CAST(s->>'$.player.id' AS BIGINT) AS player_id, s->>'$.player.name' AS player_name,
    s->>'$.player.position' AS player_position, CAST(s->>'$.isHome' AS BOOLEAN) AS is_home,
    s->>'$.shotType' AS shot_type, s->>'$.goalType' AS goal_type, s->>'$.situation' AS situation,
    s->>'$.bodyPart' AS body_part, {_point("json_extract(s, '$.playerCoordinates')")} AS player_coordinates,
    CAST(s->>'$.xg' AS DOUBLE) AS xg, CAST(s->>'$.xgot' AS DOUBLE) AS xgot
FROM sh"""
    return {
        "ingest_lineups": f"WITH {lineups} SELECT * FROM new_lineups",
        "ingest_actions": actions,
        "ingest_shots": shots,
    }


INGEST_SQL = _ingest_sqls()
INGEST_LINEUPS_SQL = INGEST_SQL["ingest_lineups"]
INGEST_ACTIONS_SQL = INGEST_SQL["ingest_actions"]
INGEST_SHOTS_SQL = INGEST_SQL["ingest_shots"]

IGNORED_REFETCHES_SQL = f"""WITH {_LEDGER_CTE},
resp_ledger AS ({RESPONSE_LEDGER_SQL}),
keyed AS (
    SELECT g.kind, g.match_id, g.player_id, g.state AS stored_state, r.state AS landed_state, r.n_responses
    FROM ledger g JOIN resp_ledger r
      ON g.kind = r.kind AND g.match_id = r.match_id AND g.player_id IS NOT DISTINCT FROM r.player_id
),
lr AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, response_id DESC) AS rk,
        count(*) OVER (PARTITION BY match_id) AS n_responses
    FROM (SELECT DISTINCT ON (response_id) * FROM landing_responses)
    WHERE kind = 'lineups' AND match_id IS NOT NULL
)
SELECT * FROM keyed
UNION ALL
SELECT 'lineups', match_id, CAST(NULL AS BIGINT), 'stored', CASE WHEN http_status = 200 THEN 'loaded' ELSE 'retry' END,
    n_responses
FROM lr WHERE rk = 1 AND match_id IN (SELECT match_id FROM match_lineups)"""
