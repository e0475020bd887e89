"""Shot stopping of goalkeepers, whom the scouting tables leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import XG, count_if, exact, per_90, round_decimal, round_double, safe_div
from touchline.operators.gold import latest_non_null
from touchline.operators.partners import stays
from touchline.operators.silver import SILVER_SHOTS_CTE

ON_TARGET = ("goal", "save")


def shots_faced(lineups: DataFrame, shots_silver: DataFrame) -> DataFrame:
    """One row per goalkeeper's match and shot on target against them; a match without any has one row with NULLs.

    A keeper faces the other side's shots in the minutes they were on the pitch.
    Shots before minute 1 or in added time belong to the first or last minute.
    Equal shots count once; those without minute or side are left out.
    """
    keepers = lineups.filter("position = 'G'").select("match_id", "team_side", "player_id").distinct()
    on_pitch = stays(lineups).join(keepers, ["match_id", "team_side", "player_id"], "left_semi")
    against = F.when(F.col("is_home"), "away").otherwise("home")
    shots = shots_silver.distinct().dropna(subset=["minute", "is_home"]).filter(F.col("shot_type").isin(*ON_TARGET)).select(
        F.col("match_id").alias("of_match"), against.alias("of_side"), "minute", "shot_type", exact("xgot", XG).alias("xgot")
    )
    minute = F.least(F.greatest("minute", F.lit(1)), F.col("length"))
    faced = (F.col("match_id") == F.col("of_match")) & (F.col("team_side") == F.col("of_side")) & minute.between(F.col("first"), F.col("last"))
    return on_pitch.join(shots, faced, "left").select(
        "match_id", "team_side", "player_id", (F.col("last") - F.col("first") + 1).alias("minutes"), "shot_type", "xgot"
    )


def goalkeeper_profile(lineups: DataFrame, shots_silver: DataFrame) -> DataFrame:
    """Per goalkeeper: shots on target faced, goals conceded and goals prevented.

    Prevented goals are the expected goals on target (xGOT) of the shots faced
    less the goals among them; shots without an xGOT say nothing about it and
    count elsewhere only.  A clean sheet is a match without a goal while the keeper
    was on the pitch.  Own goals aren't counted.
    """
    goal = F.col("shot_type") == "goal"
    valued = F.when(F.col("xgot") > 0, F.col("xgot") - F.when(goal, 1).otherwise(0))
    matches = shots_faced(lineups, shots_silver).groupBy("match_id", "team_side", "player_id", "minutes").agg(
        F.count("shot_type").alias("faced"), count_if(goal).alias("conceded"), F.sum(valued).alias("prevented")
    )
    totals = matches.groupBy("player_id").agg(
        F.count_distinct("match_id").alias("matches"),
        F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum("faced").alias("shots_on_target_faced"),
        F.sum("conceded").alias("goals_conceded"),
        count_if(F.col("conceded") == 0).alias("clean_sheets"),
        F.coalesce(F.sum("prevented"), F.lit(0)).alias("prevented"),
    )
    names = lineups.groupBy("player_id").agg(latest_non_null("player_name").alias("player_name"))
    saved = F.col("shots_on_target_faced") - F.col("goals_conceded")
    return totals.join(names, "player_id").select(
        "player_id", "player_name", "matches", "minutes", "shots_on_target_faced", "goals_conceded", "clean_sheets",
        round_double(safe_div(saved * 100.0, "shots_on_target_faced"), 1).alias("save_pct"),
        round_decimal("prevented", 4).alias("goals_prevented"),
        per_90("prevented", "minutes").alias("goals_prevented_p90"),
    )


# DuckDB statement over the stored tables.
GOALKEEPER_PROFILE_SQL = f"""WITH {SILVER_SHOTS_CTE.strip()},
len AS (SELECT match_id, max(minutes_played) AS l FROM match_lineups GROUP BY match_id),
keeper AS (
    SELECT match_id, team_side, player_id, l, m, CASE WHEN starter THEN 1 ELSE l - m + 1 END AS f FROM (
        SELECT match_id, team_side, player_id, minutes_played AS m, coalesce(is_starter, false) AS starter, bool_or(position = 'G') OVER p AS keeps
        FROM match_lineups WINDOW p AS (PARTITION BY match_id, team_side, player_id)
        QUALIFY row_number() OVER (PARTITION BY match_id, team_side, player_id ORDER BY coalesce(m, 0) DESC, starter DESC) = 1
    ) JOIN len USING (match_id) WHERE keeps AND m > 0
),
shot AS (
    SELECT DISTINCT * FROM silver_shots WHERE minute IS NOT NULL AND is_home IS NOT NULL AND shot_type IN ('goal', 'save')
),
game AS (
    SELECT k.match_id, k.team_side, k.player_id, k.m, count(s.match_id) AS faced, count(*) FILTER (WHERE shot_type = 'goal') AS conceded,
        sum(CAST(xgot AS DECIMAL(12,8)) - CAST(shot_type = 'goal' AS INT)) FILTER (WHERE xgot > 0) AS prevented
    FROM keeper k LEFT JOIN shot s ON s.match_id = k.match_id AND s.is_home = (k.team_side = 'away')
        AND least(greatest(s.minute, 1), l) BETWEEN f AND f + m - 1
    GROUP BY k.match_id, k.team_side, k.player_id, k.m
),
total AS (
    SELECT player_id, count(DISTINCT match_id) AS matches, CAST(sum(m) AS BIGINT) AS minutes, CAST(sum(faced) AS BIGINT) AS faced,
        CAST(sum(conceded) AS BIGINT) AS conceded, count(*) FILTER (WHERE conceded = 0) AS clean_sheets, coalesce(sum(prevented), 0) AS prevented
    FROM game GROUP BY player_id
),
name AS (
    SELECT player_id, player_name FROM match_lineups
    QUALIFY row_number() OVER (PARTITION BY player_id
        ORDER BY player_name IS NULL, round DESC NULLS LAST, match_id DESC, player_name DESC) = 1
)
SELECT player_id, player_name, matches, minutes, faced AS shots_on_target_faced, conceded AS goals_conceded, clean_sheets,
    round(CAST(100 * (faced - conceded) AS DECIMAL(18,6)) / nullif(faced, 0), 1) AS save_pct,
    CAST(round(prevented, 4) AS DOUBLE) AS goals_prevented, CAST(prevented AS DOUBLE) / minutes * 90 AS goals_prevented_p90
FROM total JOIN name USING (player_id)"""
