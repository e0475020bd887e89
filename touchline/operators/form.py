"""Form of players: what they did in the weeks before each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import THREAT, XG, exact, per_90
from touchline.operators.calendar import LATEST_CALENDAR_SQL
from touchline.operators.gold import PLAYER_MATCH_GOLD_SQL

FORM_SECONDS = 30 * 24 * 3600

# Rate and the player-match metric that it is taken from.
FORM_RATES = {
    "xt_p90": "xt_total",
    "xt_turnover_risk_p90": "xt_turnover_risk",
    "key_passes_p90": "key_passes",
    "recoveries_p90": "recoveries",
    "shots_p90": "shots_total",
    "goals_p90": "goals_total",
    "xg_p90": "xg_total",
}


def _amount(metric: str):
    """Threat and xG as exact decimals, so that sums don't depend on their order."""
    if metric.startswith("xt"):
        return exact(metric, THREAT)
    return exact(metric, XG) if metric.startswith("xg") else F.col(metric)


def player_form(player_match: DataFrame, calendar: DataFrame, seconds: int = FORM_SECONDS) -> DataFrame:
    """Per player and match, per-90 rates over the matches that kicked off at
    most ``seconds`` before this one.

    Matches at the same kickoff never count for each other.  Repeated rows count
    each time, but give one row.  ``calendar`` has one row per match; matches
    without a kickoff are left out.
    """
    kickoffs = calendar.filter("start_timestamp IS NOT NULL").select("match_id", F.col("start_timestamp").alias("kickoff"))
    rows = player_match.join(kickoffs, "match_id")
    played = F.when(F.col("minutes_played") > 0, F.col("match_id"))
    # Rows with the same kickoff are summed first: a season has few kickoffs,
    # so the frames of a player who is in every match stay short.
    moments = rows.groupBy("player_id", "kickoff").agg(
        F.collect_set("match_id").alias("match_ids"),
        F.count_distinct(played).alias("matches"),
        F.coalesce(F.sum("minutes_played"), F.lit(0)).alias("minutes"),
        *[F.sum(_amount(m)).alias(m) for m in FORM_RATES.values()],
    )
    before = Window.partitionBy("player_id").orderBy("kickoff").rangeBetween(-seconds, -1)
    sums = ["matches", "minutes", *FORM_RATES.values()]
    form = moments.select("player_id", "match_ids", "kickoff", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in sums])
    return form.select(
        "player_id",
        F.explode("match_ids").alias("match_id"),
        "kickoff",
        "matches",
        "minutes",
        *[per_90(metric, "minutes").alias(rate) for rate, metric in FORM_RATES.items()],
    )


# DuckDB statement over the stored tables.
_SUMS = ", ".join(
    f"CAST(sum(CAST({m} AS DECIMAL(18,8))) AS DOUBLE) / nullif(sum(coalesce(p.minutes_played, 0)), 0) * 90.0 AS {r}" for r, m in FORM_RATES.items()
)
PLAYER_FORM_SQL = f"""WITH pm AS (FROM ({PLAYER_MATCH_GOLD_SQL})),
kick AS (SELECT match_id, start_timestamp AS kickoff FROM ({LATEST_CALENDAR_SQL}) WHERE start_timestamp IS NOT NULL),
rows AS (SELECT pm.*, kickoff FROM pm JOIN kick USING (match_id)),
wanted AS (SELECT DISTINCT player_id, match_id, kickoff FROM rows)
SELECT w.player_id, w.match_id, w.kickoff, count(DISTINCT p.match_id) FILTER (WHERE p.minutes_played > 0) AS matches,
    CAST(coalesce(sum(p.minutes_played), 0) AS BIGINT) AS minutes, {_SUMS}
FROM wanted w LEFT JOIN rows p ON p.player_id = w.player_id AND w.kickoff - p.kickoff BETWEEN 1 AND {FORM_SECONDS}
GROUP BY w.player_id, w.match_id, w.kickoff"""
