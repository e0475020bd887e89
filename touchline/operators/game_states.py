"""How teams do while they lead, are level or behind.

A team that leads can sit back, so its chances over a season say little without
the score at which they came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import XG, count_if, exact, per_90, round_decimal
from touchline.operators.calendar import COMPETITION, LATEST_CALENDAR_SQL
from touchline.operators.silver import SILVER_SHOTS_CTE


def score_spells(goals: DataFrame, lengths: DataFrame) -> DataFrame:
    """Cut each match where its score changes: the home side's ``lead`` in the minutes after ``since`` up to ``until``."""
    changes = goals.groupBy("match_id", "minute").agg(F.sum(F.when(F.col("is_home"), 1).otherwise(-1)).alias("change"))
    kickoff = lengths.select("match_id", F.lit(0).alias("minute"), F.lit(0).cast("bigint").alias("change"))
    # A match has few goals, so its window is small.
    order = Window.partitionBy("match_id").orderBy("minute")
    return (
        changes.unionByName(kickoff)
        .select("match_id", F.col("minute").alias("since"), F.sum("change").over(order).alias("lead"), F.lead("minute").over(order).alias("next"))
        .join(lengths, "match_id")
        .select("match_id", "since", F.coalesce("next", "length").alias("until"), "lead")
        .filter("until > since")
    )


def game_states(lineups: DataFrame, shots_silver: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per competition, team and state of the score: minutes, goals and expected goals for and against.

    The goals of earlier minutes make the state of a minute.  A match lasts as
    long as its longest appearance; shots in added time belong to its last minute.
    Equal shots count once; those without minute or side are left out, and own
    goals aren't counted.  Matches need both team names and someone who played.
    """
    named = calendar.dropna(subset=["home_team", "away_team"]).select("match_id", *COMPETITION, "home_team", "away_team")
    lengths = lineups.groupBy("match_id").agg(F.max("minutes_played").alias("length")).filter("length > 0")
    minute = F.least(F.greatest("minute", F.lit(1)), F.col("length")).alias("minute")
    shots = shots_silver.distinct().dropna(subset=["minute", "is_home"]).join(lengths, "match_id").select(
        "match_id", minute, "is_home", (F.col("shot_type") == "goal").alias("goal"), exact("xg", XG).alias("xg")
    )
    spells = score_spells(shots.filter("goal"), lengths)
    of_spell = (F.col("s.match_id") == F.col("p.match_id")) & (F.col("s.minute") > F.col("p.since")) & (F.col("s.minute") <= F.col("p.until"))
    home = F.col("s.is_home")
    sums = spells.alias("p").join(shots.alias("s"), of_spell, "left").groupBy("p.match_id", "p.lead", "p.since", "p.until").agg(
        *[count_if(F.col("s.goal") & side).alias(f"{name}_goals") for name, side in (("home", home), ("away", ~home))],
        *[F.sum(F.when(side, F.col("s.xg"))).alias(f"{name}_xg") for name, side in (("home", home), ("away", ~home))],
    )

    def view(own: str, other: str, lead: Column) -> Column:
        state = F.when(lead > 0, "leading").when(lead == 0, "level").otherwise("behind")
        amounts = [F.col(f"{side}_{what}").alias(f"{what}_{name}") for what in ("goals", "xg") for side, name in ((own, "for"), (other, "against"))]
        return F.struct(F.col(f"{own}_team").alias("team_name"), state.alias("state"), *amounts)

    views = F.array(view("home", "away", F.col("lead")), view("away", "home", -F.col("lead")))
    sides = sums.join(named, "match_id").select(*COMPETITION, (F.col("until") - F.col("since")).alias("minutes"), F.inline(views))
    xg = lambda name: F.coalesce(F.sum(f"xg_{name}"), F.lit(0))
    return sides.groupBy(*COMPETITION, "team_name", "state").agg(
        F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        round_decimal(xg("for"), 4).alias("xg_for"),
        round_decimal(xg("against"), 4).alias("xg_against"),
        per_90(xg("for") - xg("against"), F.sum("minutes")).alias("xg_diff_p90"),
    )


# DuckDB statement over the stored tables: the score is looked up for every minute.
GAME_STATES_SQL = f"""WITH {SILVER_SHOTS_CTE.strip()},
len AS (SELECT match_id, max(minutes_played) AS l FROM match_lineups GROUP BY match_id HAVING l > 0),
shot AS (
    SELECT match_id, least(greatest(minute, 1), l) AS minute, is_home, coalesce(shot_type = 'goal', false) AS goal, CAST(xg AS DECIMAL(12,8)) AS xg
    FROM (SELECT DISTINCT * FROM silver_shots WHERE minute IS NOT NULL AND is_home IS NOT NULL) JOIN len USING (match_id)
),
side AS (
    SELECT match_id, tournament_id, season_id, l, true AS home, home_team AS team_name FROM ({LATEST_CALENDAR_SQL}) JOIN len USING (match_id)
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL
    UNION ALL SELECT match_id, tournament_id, season_id, l, false, away_team FROM ({LATEST_CALENDAR_SQL}) JOIN len USING (match_id)
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL
),
minute AS (SELECT *, unnest(generate_series(1, l)) AS m FROM side),
scored AS (
    SELECT i.match_id, tournament_id, season_id, team_name, home, m,
        coalesce(sum(CASE WHEN s.is_home = home THEN 1 ELSE -1 END) FILTER (WHERE s.goal AND s.minute < m), 0) AS lead,
        count(*) FILTER (WHERE s.minute = m AND s.goal AND s.is_home = home) AS gf,
        count(*) FILTER (WHERE s.minute = m AND s.goal AND s.is_home <> home) AS ga,
        coalesce(sum(xg) FILTER (WHERE s.minute = m AND s.is_home = home), 0) AS xf,
        coalesce(sum(xg) FILTER (WHERE s.minute = m AND s.is_home <> home), 0) AS xa
    FROM minute i LEFT JOIN shot s ON s.match_id = i.match_id GROUP BY ALL
)
SELECT tournament_id, season_id, team_name, CASE WHEN lead > 0 THEN 'leading' WHEN lead = 0 THEN 'level' ELSE 'behind' END AS state,
    count(*) AS minutes, CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
    CAST(round(sum(xf), 4) AS DOUBLE) AS xg_for, CAST(round(sum(xa), 4) AS DOUBLE) AS xg_against,
    CAST(sum(xf) - sum(xa) AS DOUBLE) / count(*) * 90 AS xg_diff_p90
FROM scored GROUP BY ALL"""
