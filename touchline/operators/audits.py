"""Data audits: censuses of the stored tables, orphans the joins drop, and
consistency checks between silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import count_if
from touchline.operators.calendar import COMPETITION
from touchline.operators.gold import SEASON_SUMS


def category_counts(actions: DataFrame) -> DataFrame:
    return actions.groupBy("event_category").agg(F.count("*").alias("n"))


def action_catalog(actions: DataFrame) -> DataFrame:
    return actions.groupBy("event_category", "event_action_type").agg(F.count("*").alias("n"))


def outcome_breakdown(actions: DataFrame, types=("tackle", "dribble")) -> DataFrame:
    """Rows per category, type and outcome for the given types; NULL outcome
    is a group of its own."""
    return (
        actions.filter(F.col("event_action_type").isin(list(types)))
        .groupBy("event_category", "event_action_type", "outcome")
        .agg(F.count("*").alias("n"))
    )


def lineup_key_duplicates(lineups: DataFrame) -> DataFrame:
    """Lineup keys that occur more than once, and whether their rows are identical."""
    cols = lineups.columns
    distinct_rows = lineups.groupBy(*cols).agg(F.lit(1).alias("_one"))
    per_key_distinct = distinct_rows.groupBy("match_id", "player_id").agg(F.count("*").alias("_distinct"))
    per_key = lineups.groupBy("match_id", "player_id").agg(F.count("*").alias("n_rows"))
    return (
        per_key.filter(F.col("n_rows") > 1)
        .join(per_key_distinct, ["match_id", "player_id"])
        .select("match_id", "player_id", "n_rows", (F.col("_distinct") == 1).alias("identical"))
    )


def unmatched_actions(actions: DataFrame, lineups: DataFrame) -> DataFrame:
    """Appearances with actions but no lineup row; gold tables lose them."""
    keys = lineups.select("match_id", "player_id")
    return (
        actions.groupBy("match_id", "player_id")
        .agg(F.count("*").alias("n_actions"))
        .join(keys, ["match_id", "player_id"], "left_anti")
    )


def unmatched_lineups(lineups: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Matches with lineups but no calendar row; silver lineups drop them."""
    return (
        lineups.groupBy("match_id")
        .agg(F.count("*").alias("n_rows"), F.countDistinct("player_id").alias("n_players"))
        .join(fixtures.select("match_id"), "match_id", "left_anti")
    )


def _team_summary(df: DataFrame, prefix: str) -> DataFrame:
    return df.agg(
        F.countDistinct("match_id").alias(f"{prefix}_matches"),
        F.countDistinct("player_id").alias(f"{prefix}_players"),
        F.sum("minutes_played").cast("bigint").alias(f"{prefix}_minutes"),
    )


def audit_reconciliation(lineups_silver: DataFrame, player_match_df: DataFrame, team: str) -> DataFrame:
    """Whether silver lineups and gold player-match agree for one team on
    matches, players and minutes (two one-row aggregates side by side)."""
    s = _team_summary(lineups_silver.filter(F.col("team_name") == team), "silver")
    g = _team_summary(player_match_df.filter(F.col("team_name") == team), "gold")
    return s.crossJoin(g).select(
        "silver_matches",
        "silver_players",
        "silver_minutes",
        "gold_matches",
        "gold_players",
        "gold_minutes",
        (F.col("silver_minutes") == F.col("gold_minutes")).alias("minutes_match"),
        (F.col("silver_matches") == F.col("gold_matches")).alias("matches_match"),
    )


def audit_metrics(player_match_df: DataFrame, team: str) -> DataFrame:
    """Row count, NULL threat, NULL xG and impossible pass counts for one team."""
    t = player_match_df.filter(F.col("team_name") == team)
    return t.agg(
        F.count("*").alias("rows"),
        count_if(F.col("xt_total").isNull()).alias("null_xt"),
        count_if(F.col("xg_total").isNull()).alias("null_xg"),
        count_if(F.col("passes_completed") > F.col("passes_total")).alias("impossible_passes"),
    )


# Season totals that the team-match table holds under another name.
TEAM_MATCH_NAMES = {
    "goals_total": "goals_for",
    "shots_total": "shots_for",
    "xg_total": "xg_for",
    "xgot_total": "xgot_for",
    "xt_turnover_risk_total": "xt_turnover_risk",
}


def season_rollup(stints: DataFrame, team_match_df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Season totals of each competition's teams, summed from their players'
    stints, and the names of totals that differ from the team-match table.

    ``stints`` has one row per player, team and competition at least.  A team
    found in only one of the two tables gets a row too.
    """
    keys = [*COMPETITION, "team_name"]
    types = {name: "decimal(20,0)" if kind == "n" else "decimal(20,4)" for name, _, kind in SEASON_SUMS}
    players = stints.select(*keys, "player_id", *[F.col(m).cast(t).alias(f"_p_{m}") for m, t in types.items()])
    matches = team_match_df.dropDuplicates(["round", "match_id", "team_side", "team_name"])
    teams = matches.join(calendar.select("match_id", *COMPETITION), "match_id").select(
        *keys, *[F.col(TEAM_MATCH_NAMES.get(m, m)).cast(t).alias(f"_t_{m}") for m, t in types.items()]
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    sums = players.unionByName(teams, allowMissingColumns=True).groupBy(*keys).agg(
        F.countDistinct("player_id").alias("players"), *[total(f"_{side}_{m}") for m in types for side in "pt"]
    )
    differing = [F.when(F.col(f"_p_{m}") != F.col(f"_t_{m}"), F.lit(m)) for m in sorted(types)]
    return sums.select(
        *keys, "players",
        *[F.col(f"_p_{m}").cast("bigint" if kind == "n" else "double").alias(m) for m, _, kind in SEASON_SUMS],
        F.array_compact(F.array(*differing)).alias("mismatches"),
    )


# DuckDB statements of the audits over views named after the stored tables;
# tests compare the Spark operators with them.
CATEGORY_COUNTS_SQL = "SELECT event_category, count(*) AS n FROM match_actions GROUP BY event_category"

ACTION_CATALOG_SQL = """SELECT event_category, event_action_type, count(*) AS n
FROM match_actions GROUP BY event_category, event_action_type"""

OUTCOME_BREAKDOWN_SQL = """SELECT event_category, event_action_type, outcome, count(*) AS n
FROM match_actions WHERE event_action_type IN ('tackle', 'dribble')
GROUP BY event_category, event_action_type, outcome"""

LINEUP_KEY_DUPLICATES_SQL = """WITH k AS (
    SELECT match_id, player_id, count(*) AS n_rows FROM match_lineups GROUP BY 1, 2 HAVING count(*) > 1
), d AS (
    SELECT match_id, player_id, count(*) AS nd FROM (SELECT DISTINCT * FROM match_lineups) GROUP BY 1, 2
)
SELECT k.match_id, k.player_id, k.n_rows, d.nd = 1 AS identical
FROM k JOIN d ON k.match_id = d.match_id AND k.player_id = d.player_id"""

UNMATCHED_ACTIONS_SQL = """SELECT a.match_id, a.player_id, count(*) AS n_actions FROM match_actions a
WHERE NOT EXISTS (SELECT 1 FROM match_lineups l WHERE l.match_id = a.match_id AND l.player_id = a.player_id)
GROUP BY 1, 2"""

UNMATCHED_LINEUPS_SQL = """SELECT match_id, count(*) AS n_rows, count(DISTINCT player_id) AS n_players
FROM match_lineups l WHERE NOT EXISTS (SELECT 1 FROM fixtures f WHERE f.match_id = l.match_id)
GROUP BY match_id"""
