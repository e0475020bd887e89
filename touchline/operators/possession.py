"""Spells of possession, cut from landed actions by their time in the match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import exact
from touchline.operators.calendar import latest_per_key
from touchline.operators.silver import GRID_SQL, with_geometry, with_threat, zone_sql
from touchline.sources.landing import PARSE_ACTION_PAYLOADS_SQL, action_rows, body_object, successful

ON_THE_BALL = ["passes", "ball-carries", "dribbles"]


def possession_chains(landing: DataFrame) -> DataFrame:
    """One row per unbroken run of one side's actions on the ball in a match.

    Each appearance counts by its latest successful response.  Its side is the
    body's ``playerSide``; bodies without one are left out, as are actions
    without a time.  At equal times the home side comes first.
    """
    keys = ["match_id", "player_id"]
    responses = successful(landing, "actions").dropna(subset=keys)
    latest = latest_per_key(responses, keys, [F.col("fetched_at"), F.col("response_id")], ["response_id"])
    sides = responses.select("response_id", body_object()["playerSide"].alias("team_side"))
    sides = sides.filter(F.col("team_side").isin("home", "away")).join(latest.select("response_id"), "response_id", "left_semi")
    actions = action_rows(responses).filter(F.col("event_category").isin(*ON_THE_BALL) & F.col("time_seconds").isNotNull())
    gained = with_threat(with_geometry(actions)).select("response_id", "match_id", "time_seconds", exact("xt_delta").alias("gain"))
    # One row per moment and side is all that the runs need.
    moments = gained.join(sides, "response_id").groupBy("match_id", "time_seconds", "team_side").agg(
        F.count("*").alias("n"), F.sum("gain").alias("gain")
    )
    # A match is bounded by the length of a game.
    play = Window.partitionBy("match_id").orderBy("time_seconds", F.desc("team_side"))
    changed = ~F.col("team_side").eqNullSafe(F.lag("team_side").over(play))
    numbered = moments.withColumn("changed", changed.cast("long")).withColumn("chain_no", F.sum("changed").over(play))
    return numbered.groupBy("match_id", "chain_no", "team_side").agg(
        F.min("time_seconds").alias("start_seconds"),
        F.max("time_seconds").alias("end_seconds"),
        F.sum("n").alias("actions"),
        F.sum("gain").cast("double").alias("xt_gained"),
    ).select("match_id", "chain_no", "team_side", "start_seconds", "end_seconds", "actions", "xt_gained")


# DuckDB statement over the landed responses.
_AT = {p: f"{GRID_SQL}[{zone_sql(f'{p}.y', 8)} + 1][{zone_sql(f'{p}.x', 12)} + 1]" for p in ("player_coordinates", "pass_end_coordinates")}
POSSESSION_CHAINS_SQL = f"""WITH latest AS (
    SELECT response_id, CASE WHEN json_valid(body) THEN body->>'$.playerSide' END AS team_side FROM landing_responses
    WHERE kind = 'actions' AND http_status = 200 AND match_id IS NOT NULL AND player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
play AS (
    SELECT match_id, time_seconds, team_side, event_category, event_action_type, outcome,
        {_AT["pass_end_coordinates"]} - coalesce({_AT["player_coordinates"]}, 0) AS gain
    FROM ({PARSE_ACTION_PAYLOADS_SQL}) JOIN latest USING (response_id)
    WHERE team_side IN ('home', 'away') AND event_category IN ('passes', 'ball-carries', 'dribbles') AND time_seconds IS NOT NULL
),
cut AS (
    SELECT *, lag(team_side) OVER (PARTITION BY match_id ORDER BY time_seconds, team_side DESC) IS DISTINCT FROM team_side AS changed FROM play
),
numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY match_id ORDER BY time_seconds, team_side DESC) AS chain_no FROM cut
)
SELECT match_id, CAST(chain_no AS BIGINT) AS chain_no, team_side, min(time_seconds) AS start_seconds, max(time_seconds) AS end_seconds,
    count(*) AS actions, CAST(coalesce(sum(greatest(gain, 0)) FILTER (
        WHERE gain IS NOT NULL AND (event_category = 'passes' AND outcome OR event_action_type = 'ball-carry')), 0) AS DOUBLE) AS xt_gained
FROM numbered GROUP BY match_id, chain_no, team_side"""
