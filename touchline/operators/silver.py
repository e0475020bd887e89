"""Silver tables: typed lineups with team names, clean shots in metres, and
actions with match context, pitch geometry and expected threat.

Partitioning: every silver join is keyed by ``match_id`` (and
``player_id``).  Actions are joined to the calendar first, which hash
partitions them by ``match_id``; the lineup join then reuses that
partitioning, so the large action table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import is_true, round_decimal, round_double
from touchline.operators.calendar import LATEST_CALENDAR_CTE
from touchline.functions.threat import (
    PITCH_LENGTH_M,
    PITCH_WIDTH_M,
    XT_GRID,
    ZONES_X,
    ZONES_Y,
    grid_literal,
    metres,
    zone,
    zone_value,
)

LINEUP_COLUMNS = [
    "round",
    "match_id",
    "team_side",
    "player_id",
    "player_name",
    "position",
    "is_starter",
    "minutes_played",
]

SILVER_LINEUP_COLUMNS = LINEUP_COLUMNS + ["team_name"]

SILVER_SHOT_COLUMNS = [
    "shot_id",
    "match_id",
    "minute",
    "player_id",
    "player_name",
    "player_position",
    "is_home",
    "shot_type",
    "situation",
    "body_part",
    "x_m",
    "y_m",
    "xg",
    "xgot",
]

ACTION_COLUMNS = [
    "match_id",
    "player_id",
    "event_category",
    "event_action_type",
    "outcome",
    "keypass",
    "is_assist",
    "is_long_ball",
    "player_coordinates",
    "pass_end_coordinates",
]

SILVER_ACTION_COLUMNS = (
    ["round", "home_team", "away_team", "team_name", "team_side", "player_name", "position"]
    + ACTION_COLUMNS
    + [
        "x_origin_m",
        "y_origin_m",
        "x_end_m",
        "y_end_m",
        "progression_x_m",
        "distance_m",
        "zone_x_origin",
        "zone_y_origin",
        "zone_x_end",
        "zone_y_end",
        "xt_origin",
        "xt_end",
        "xt_delta",
        "xt_turnover_risk",
    ]
)


def silver_lineups(lineups: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lineups with the team name of each row's side.

    ``calendar`` must hold one row per match (see ``latest_calendar``).  Lineup
    rows of matches missing from it are dropped; repeated rows stay repeated.
    """
    cal = calendar.select("match_id", "home_team", "away_team")
    side = F.col("team_side")
    return lineups.join(cal, "match_id", "inner").select(
        *LINEUP_COLUMNS,
        F.when(side == "home", F.col("home_team"))
        .when(side == "away", F.col("away_team"))
        .otherwise(F.lit("unknown"))
        .alias("team_name"),
    )


def valid_shots(shots: DataFrame) -> DataFrame:
    """Drop placeholder rows (no shot id) and own goals; NULL goal type stays."""
    return shots.filter(F.col("shot_id").isNotNull() & ~F.col("goal_type").eqNullSafe("own"))


def silver_shots(shots: DataFrame) -> DataFrame:
    """Clean shots in metres.  ``x`` is measured from the goal line attacked,
    so it is mirrored before scaling; missing xG values become 0."""
    pc = F.col("player_coordinates")
    return valid_shots(shots).select(
        "shot_id",
        "match_id",
        "minute",
        "player_id",
        "player_name",
        "player_position",
        "is_home",
        "shot_type",
        "situation",
        "body_part",
        round_double((F.lit(100.0) - pc["x"]) * F.lit(1.05), 3).alias("x_m"),
        round_double(pc["y"] * F.lit(0.68), 3).alias("y_m"),
        F.coalesce(F.col("xg"), F.lit(0.0)).alias("xg"),
        F.coalesce(F.col("xgot"), F.lit(0.0)).alias("xgot"),
    )


def with_geometry(actions: DataFrame) -> DataFrame:
    """Add metres, progression, distance and grid zones for origin and end."""
    ox, oy = F.col("player_coordinates.x"), F.col("player_coordinates.y")
    ex, ey = F.col("pass_end_coordinates.x"), F.col("pass_end_coordinates.y")
    mox, moy = metres(ox, PITCH_LENGTH_M), metres(oy, PITCH_WIDTH_M)
    mex, mey = metres(ex, PITCH_LENGTH_M), metres(ey, PITCH_WIDTH_M)
    dx, dy = mex - mox, mey - moy
    return actions.withColumns(
        {
            "x_origin_m": round_double(mox, 3),
            "y_origin_m": round_double(moy, 3),
            "x_end_m": round_double(mex, 3),
            "y_end_m": round_double(mey, 3),
            "progression_x_m": round_double(dx, 3),
            "distance_m": round_double(F.sqrt(dx * dx + dy * dy), 3),
            "zone_x_origin": zone(ox, ZONES_X),
            "zone_y_origin": zone(oy, ZONES_Y),
            "zone_x_end": zone(ex, ZONES_X),
            "zone_y_end": zone(ey, ZONES_Y),
        }
    )


def with_threat(actions: DataFrame, grid=None) -> DataFrame:
    """Add origin and end threat, the gain of completed passes and carries, and
    the threat put at risk by failed passes and dribbles.  Values stay decimal
    until they are rounded, so sums downstream are exact."""
    g = grid if grid is not None else grid_literal()
    origin = F.coalesce(zone_value("zone_y_origin", "zone_x_origin", g), F.lit(0).cast("decimal(9,5)"))
    end = zone_value("zone_y_end", "zone_x_end", g)
    cat, typ = F.col("event_category"), F.col("event_action_type")
    gains = ((cat == "passes") & is_true("outcome")) | (typ == "ball-carry")
    risky = ((cat == "passes") | (typ == "dribble")) & ~is_true("outcome")
    zero = F.lit(0).cast("decimal(9,5)")
    with_values = actions.withColumns({"_xo": origin, "_xe": end})
    xo, xe = F.col("_xo"), F.col("_xe")
    delta = F.when(gains & xe.isNotNull(), F.greatest(zero, xe - xo)).otherwise(zero)
    risk = F.when(risky, xo).otherwise(zero)
    return with_values.withColumns(
        {
            "xt_origin": xo.cast("double"),
            "xt_end": xe.cast("double"),
            "xt_delta": round_decimal(delta, 5),
            "xt_turnover_risk": round_decimal(risk, 5),
        }
    ).drop("_xo", "_xe")


def enrich_actions(actions: DataFrame, lineups_silver: DataFrame, calendar: DataFrame) -> DataFrame:
    """Left-join match context (calendar) and player context (silver lineups).

    Orphans keep NULL context; a lineup key present k times yields its actions
    k times (bag semantics).
    """
    cal = calendar.select("match_id", "round", "home_team", "away_team")
    lin = lineups_silver.select(
        "match_id", "player_id", "team_name", "team_side", "player_name", "position"
    )
    return actions.select(*ACTION_COLUMNS).join(cal, "match_id", "left").join(
        lin, ["match_id", "player_id"], "left"
    )


def silver_actions(actions: DataFrame, lineups_silver: DataFrame, calendar: DataFrame, grid=None) -> DataFrame:
    """Every action with context, geometry and expected threat."""
    enriched = enrich_actions(actions, lineups_silver, calendar)
    return with_threat(with_geometry(enriched), grid).select(*SILVER_ACTION_COLUMNS)


# DuckDB statements of the three silver tables over views named after the
# stored tables; tests compare the Spark builders with them.
GRID_SQL = "[" + ", ".join(
    "[" + ", ".join(f"{v}::DECIMAL(9,5)" for v in row) + "]" for row in XT_GRID
) + "]"

SILVER_LINEUPS_CTE = f"""{LATEST_CALENDAR_CTE},
silver_lineups AS (
    SELECT l.round, l.match_id, l.team_side, l.player_id, l.player_name, l.position, l.is_starter,
           l.minutes_played,
           CASE WHEN l.team_side = 'home' THEN c.home_team
                WHEN l.team_side = 'away' THEN c.away_team ELSE 'unknown' END AS team_name
    FROM match_lineups l JOIN latest_calendar c ON l.match_id = c.match_id
)"""

SILVER_SHOTS_CTE = """
silver_shots AS (
    SELECT shot_id, match_id, minute, player_id, player_name, player_position, is_home, shot_type,
           situation, body_part,
           CAST(round(CAST((100 - player_coordinates.x) * 1.05 AS DECIMAL(38, 12)), 3) AS DOUBLE) AS x_m,
           CAST(round(CAST(player_coordinates.y * 0.68 AS DECIMAL(38, 12)), 3) AS DOUBLE) AS y_m,
           coalesce(xg, 0.0) AS xg, coalesce(xgot, 0.0) AS xgot
    FROM shot_events
    WHERE shot_id IS NOT NULL AND goal_type IS DISTINCT FROM 'own'
)"""


def _r3(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), 3) AS DOUBLE)"


def zone_sql(expr: str, n: int) -> str:
    return f"CASE WHEN {expr} IS NOT NULL THEN least(greatest(CAST(floor({expr} / 100.0 * {n}) AS INT), 0), {n - 1}) END"


SILVER_ACTIONS_CTE = f"""{SILVER_LINEUPS_CTE},
sa_enriched AS (
    SELECT c.round, c.home_team, c.away_team, l.team_name, l.team_side, l.player_name, l.position,
           a.match_id, a.player_id, a.event_category, a.event_action_type, a.outcome, a.keypass,
           a.is_assist, a.is_long_ball, a.player_coordinates, a.pass_end_coordinates,
           a.player_coordinates.x / 100.0 * 105.0 AS mox, a.player_coordinates.y / 100.0 * 68.0 AS moy,
           a.pass_end_coordinates.x / 100.0 * 105.0 AS mex, a.pass_end_coordinates.y / 100.0 * 68.0 AS mey,
           {zone_sql("a.player_coordinates.x", 12)} AS zone_x_origin,
           {zone_sql("a.player_coordinates.y", 8)} AS zone_y_origin,
           {zone_sql("a.pass_end_coordinates.x", 12)} AS zone_x_end,
           {zone_sql("a.pass_end_coordinates.y", 8)} AS zone_y_end
    FROM match_actions a
    LEFT JOIN latest_calendar c ON a.match_id = c.match_id
    LEFT JOIN silver_lineups l ON a.match_id = l.match_id AND a.player_id = l.player_id
),
sa_valued AS (
    SELECT *,
           coalesce({GRID_SQL}[zone_y_origin + 1][zone_x_origin + 1], 0::DECIMAL(9,5)) AS xo,
           {GRID_SQL}[zone_y_end + 1][zone_x_end + 1] AS xe
    FROM sa_enriched
),
silver_actions AS (
    SELECT round, home_team, away_team, team_name, team_side, player_name, position, match_id, player_id,
           event_category, event_action_type, outcome, keypass, is_assist, is_long_ball,
           player_coordinates, pass_end_coordinates,
           {_r3("mox")} AS x_origin_m, {_r3("moy")} AS y_origin_m,
           {_r3("mex")} AS x_end_m, {_r3("mey")} AS y_end_m,
           {_r3("mex - mox")} AS progression_x_m,
           {_r3("sqrt((mex - mox) * (mex - mox) + (mey - moy) * (mey - moy))")} AS distance_m,
           zone_x_origin, zone_y_origin, zone_x_end, zone_y_end,
           CAST(xo AS DOUBLE) AS xt_origin, CAST(xe AS DOUBLE) AS xt_end,
           CAST(CASE WHEN ((event_category = 'passes' AND outcome IS TRUE) OR event_action_type = 'ball-carry')
                      AND xe IS NOT NULL THEN greatest(0::DECIMAL(9,5), xe - xo)
                     ELSE 0::DECIMAL(9,5) END AS DOUBLE) AS xt_delta,
           CAST(CASE WHEN (event_category = 'passes' OR event_action_type = 'dribble') AND outcome IS NOT TRUE
                     THEN xo ELSE 0::DECIMAL(9,5) END AS DOUBLE) AS xt_turnover_risk
    FROM sa_valued
)"""

SILVER_LINEUPS_SQL = f"WITH {SILVER_LINEUPS_CTE} SELECT * FROM silver_lineups"
SILVER_SHOTS_SQL = f"WITH {SILVER_SHOTS_CTE} SELECT * FROM silver_shots"
SILVER_ACTIONS_SQL = f"WITH {SILVER_ACTIONS_CTE} SELECT * FROM silver_actions"
