"""What lies ahead: briefings on the next opponent, and the rest of the season played out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import XG, exact
from touchline.operators.calendar import COMPETITION, LATEST_CALENDAR_SQL
from touchline.operators.gold import PLAYER_MATCH_GOLD_SQL, PLAYER_SEASON_GOLD_SQL

TEAM = [*COMPETITION, "team_name"]
#: How often each season is played out; a chance is then off by 0.007 at most in 95 of 100 cases.
SEASONS = 20_000
AT_ONCE = 1000


def sides(calendar: DataFrame) -> DataFrame:
    """Two rows per match, one from each team's view; matches that lack a name are left out."""
    named = calendar.dropna(subset=["home_team", "away_team"])
    views = [
        F.struct(F.lit(side).alias("team_side"), F.col(team).alias("team_name"), F.col(other).alias("opponent_name"))
        for side, team, other in (("home", "home_team", "away_team"), ("away", "away_team", "home_team"))
    ]
    return named.select("match_id", *COMPETITION, "status", "start_timestamp", F.inline(F.array(*views)))


def match_briefings(calendar: DataFrame, player_match: DataFrame, season: DataFrame, last: int = 5, players: int = 3) -> DataFrame:
    """For every team with a match ahead: its next opponent's recent results,
    expected goals and most threatening players.

    Played matches are those with rows of both sides.  Only a team's last
    matches and first players go into its row.
    """
    views = sides(calendar.dropna(subset=["start_timestamp"]))
    order = ["start_timestamp", "match_id"]
    ahead = views.filter("status = 'Not started'").groupBy(*TEAM).agg(F.min(F.struct(*order, "opponent_name")).alias("next")).select(*TEAM, "next.*")

    totals = player_match.filter(F.col("team_side").isin("home", "away")).groupBy("match_id", "team_side").agg(
        F.sum("goals_total").alias("goals"), F.sum(exact("xg_total", XG)).cast("double").alias("xg")
    )
    other = totals.select("match_id", F.when(F.col("team_side") == "home", "away").otherwise("home").alias("team_side"), F.col("goals").alias("against"), F.col("xg").alias("xg_against"))
    played = views.join(totals, ["match_id", "team_side"]).join(other, ["match_id", "team_side"])
    newest = F.row_number().over(Window.partitionBy(*TEAM).orderBy(*[F.desc(c) for c in order]))
    result = F.when(F.col("goals") > F.col("against"), "W").when(F.col("goals") == F.col("against"), "D").otherwise("L")
    recent = played.withColumn("n", newest).filter(F.col("n") <= last).groupBy(*TEAM).agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("n", result.alias("r"))))["r"], "").alias("last_results"),
        F.avg("xg").alias("xg_for"),
        F.avg("xg_against").alias("xg_against"),
    )

    threat = season.filter("position = 'TOTAL' AND total_minutes >= 180 AND xt_p90 IS NOT NULL AND team_name IS NOT NULL")
    best = F.row_number().over(Window.partitionBy("team_name").orderBy(F.desc("xt_p90"), "player_id"))
    top = threat.withColumn("n", best).filter(F.col("n") <= players).groupBy(F.col("team_name").alias("opponent_name")).agg(
        F.sort_array(F.collect_list(F.struct("n", "player_id")))["player_id"].alias("top_players")
    )
    recent = recent.withColumnRenamed("team_name", "opponent_name")
    return ahead.join(recent, [*COMPETITION, "opponent_name"], "left").join(top, "opponent_name", "left").select(
        *TEAM,
        "match_id",
        "start_timestamp",
        "opponent_name",
        F.coalesce("last_results", F.lit("")).alias("last_results"),
        "xg_for",
        "xg_against",
        F.coalesce("top_players", F.array().cast("array<bigint>")).alias("top_players"),
    )


def play_out(teams: pa.Table, games: pa.Table) -> pa.Table:
    """Play the remaining games of one competition SEASONS times.

    The random numbers follow from the competition's ids, so a rerun agrees.
    """
    rows = sorted(teams.to_pylist(), key=lambda r: r["team_name"])
    if not rows:
        return pa.table({f.name: pa.array([], f.type) for f in FORECAST})
    place = {r["team_name"]: i for i, r in enumerate(rows)}
    value = lambda c: np.array([float(r[c]) for r in rows])
    played = value("played")
    known = played > 0
    total = played.sum()
    typical = value("xg_for").sum() / total if total else 1.0
    attack, defence = (np.where(known, value(c) / np.maximum(played, 1), typical) for c in ("xg_for", "xg_against"))
    # Sorted, so that the order of rows doesn't matter.
    left = sorted((g["match_id"], place[g["home_team"]], place[g["away_team"]]) for g in games.to_pylist())
    _, home, away = np.array(left, int).reshape(-1, 3).T
    means = (attack[home] + defence[away]) / 2, (attack[away] + defence[home]) / 2
    scope = [int(rows[0][c] or 0) for c in COMPETITION]
    rng = np.random.default_rng([abs(i) for i in scope])
    at = np.zeros((2, len(left), len(rows)))
    at[0, np.arange(len(left)), home] = at[1, np.arange(len(left)), away] = 1
    points, first, last = (np.zeros(len(rows)) for _ in range(3))
    for _ in range(SEASONS // AT_ONCE):
        h, a = (rng.poisson(m, (AT_ONCE, len(left))) for m in means)
        won = value("points") + (3 * (h > a) + (h == a)) @ at[0] + (3 * (a > h) + (h == a)) @ at[1]
        diff = value("goal_diff") + (h - a) @ at[0] + (a - h) @ at[1]
        scored = value("goals_for") + h @ at[0] + a @ at[1]
        # Points, then difference, then goals, as one number; all are whole and far below a million.
        rank = (won * 1e6 + diff) * 1e6 + scored
        points += won.sum(0)
        for share, best in ((first, rank.max(1)), (last, rank.min(1))):
            there = rank == best[:, None]
            share += (there / there.sum(1, keepdims=True)).sum(0)
    remaining = np.bincount(home, minlength=len(rows)) + np.bincount(away, minlength=len(rows))
    columns = [
        *([r[c] for r in rows] for c in TEAM), played.astype(int), remaining, value("points").astype(int),
        points / SEASONS, first / SEASONS, last / SEASONS,
    ]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, FORECAST)], schema=FORECAST)


FORECAST = pa.schema(
    [("tournament_id", pa.int32()), ("season_id", pa.int32()), ("team_name", pa.string())]
    + [(c, pa.int64()) for c in ("played", "remaining", "points")]
    + [(c, pa.float64()) for c in ("expected_points", "p_first", "p_last")]
)


def season_forecast(league_table: DataFrame, calendar: DataFrame, team_match: DataFrame) -> DataFrame:
    """Expected points of every team, and its chances to finish first and last.

    Goals of the matches left are independent Poisson numbers with means from
    expected goals so far.  A competition is played out in one task: it has some
    dozens of teams, and there are as many tasks as competitions.
    """
    facts = ["played", "points", "goal_diff", "goals_for", "xg_for", "xg_against"]
    names = calendar.select(*COMPETITION, F.explode(F.array("home_team", "away_team")).alias("team_name")).dropna(subset=["team_name"]).distinct()
    teams = names.join(league_table.select(*TEAM, *facts), TEAM, "left").fillna(0, facts)
    left = calendar.dropna(subset=["home_team", "away_team"]).join(team_match, "match_id", "left_anti")
    # New names for the keys: both sides of the grouping come from the calendar.
    games = left.select("match_id", *[F.col(c).alias(c) for c in COMPETITION], "home_team", "away_team")
    schema = "tournament_id int, season_id int, team_name string, played long, remaining long, points long, expected_points double, p_first double, p_last double"
    return teams.groupBy(*COMPETITION).cogroup(games.groupBy(*COMPETITION)).applyInArrow(play_out, schema)


# DuckDB statement over the stored tables.
MATCH_BRIEFINGS_SQL = f"""WITH cal AS (
    FROM ({LATEST_CALENDAR_SQL}) WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND start_timestamp IS NOT NULL
),
side AS (
    SELECT match_id, team_side, sum(goals_total) AS goals, CAST(sum(CAST(xg_total AS DECIMAL(12,8))) AS DOUBLE) AS xg
    FROM ({PLAYER_MATCH_GOLD_SQL}) GROUP BY match_id, team_side
),
view AS (
    SELECT *, 'home' AS team_side, home_team AS team_name, away_team AS opponent_name FROM cal
    UNION ALL SELECT *, 'away', away_team, home_team FROM cal
),
ahead AS (
    FROM view WHERE status = 'Not started'
    QUALIFY row_number() OVER (PARTITION BY tournament_id, season_id, team_name ORDER BY start_timestamp, match_id) = 1
),
recent AS (
    SELECT v.tournament_id, v.season_id, v.team_name, v.start_timestamp, v.match_id, own.xg AS xg, other.xg AS xg_against,
        CASE WHEN own.goals > other.goals THEN 'W' WHEN own.goals = other.goals THEN 'D' ELSE 'L' END AS result
    FROM view v JOIN side own ON own.match_id = v.match_id AND own.team_side = v.team_side
    JOIN side other ON other.match_id = v.match_id AND other.team_side <> v.team_side AND other.team_side IN ('home', 'away')
    QUALIFY row_number() OVER (PARTITION BY v.tournament_id, v.season_id, v.team_name ORDER BY v.start_timestamp DESC, v.match_id DESC) <= 5
),
form AS (
    SELECT tournament_id, season_id, team_name, string_agg(result, '' ORDER BY start_timestamp DESC, match_id DESC) AS last_results,
        avg(xg) AS xg_for, avg(xg_against) AS xg_against
    FROM recent GROUP BY tournament_id, season_id, team_name
),
threat AS (
    SELECT team_name, list(player_id ORDER BY xt_p90 DESC, player_id)[:3] AS top_players FROM ({PLAYER_SEASON_GOLD_SQL})
    WHERE position = 'TOTAL' AND total_minutes >= 180 GROUP BY team_name
)
SELECT a.tournament_id, a.season_id, a.team_name, a.match_id, a.start_timestamp, a.opponent_name,
    coalesce(last_results, '') AS last_results, xg_for, xg_against, coalesce(top_players, []) AS top_players
FROM ahead a LEFT JOIN form f ON (f.tournament_id, f.season_id, f.team_name) = (a.tournament_id, a.season_id, a.opponent_name)
LEFT JOIN threat t ON t.team_name = a.opponent_name"""
