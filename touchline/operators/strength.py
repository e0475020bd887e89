"""Team ratings corrected for the strength of the opponents met so far."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import XG, exact
from touchline.operators.calendar import COMPETITION

SCHEMA = (
    "tournament_id int, season_id int, team_name string, matches long, mean_xg_diff double, schedule double, strength double"
)


def rate_teams(meetings: pa.Table) -> pa.Table:
    """Ratings of one competition from its meetings: team, opponent, number and sum of differences.

    A team's strength is its mean difference plus the mean strength of its
    opponents.  These equations leave one number open in each group of teams
    linked by matches.  Of all solutions the one of least norm is taken, in which
    each group's mean is 0.
    """
    names = sorted(set(meetings.column("team").to_pylist()))
    place = {name: i for i, name in enumerate(names)}
    team, opponent = (np.array([place[t] for t in meetings.column(c).to_pylist()]) for c in ("team", "opponent"))
    n, diff = (meetings.column(c).to_numpy() for c in ("n", "diff"))
    met = np.zeros((len(names), len(names)))
    np.add.at(met, (team, opponent), n)
    matches = met.sum(1)
    mean = np.bincount(team, diff, len(names)) / matches
    strength = np.linalg.lstsq(np.diag(matches) - met, matches * mean, rcond=1e-12)[0]
    schedule = met @ strength / matches
    scope = {c: pa.array([meetings.column(c)[0].as_py()] * len(names), pa.int32()) for c in COMPETITION}
    return pa.table(
        {**scope, "team_name": names, "matches": matches.astype(np.int64), "mean_xg_diff": mean, "schedule": schedule, "strength": mean + schedule}
    )


def team_strength(player_match: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rate every team by its expected-goal difference, corrected for its schedule.

    A match counts if both team names are known and both sides have rows.  The
    teams of a competition are rated together; they are some dozens, however many
    matches there are.  Competitions are rated apart.
    """
    xg = lambda side: F.sum(F.when(F.col("team_side") == side, exact("xg_total", XG)))
    diffs = player_match.groupBy("match_id").agg(xg("home").alias("home"), xg("away").alias("away"))
    named = calendar.dropna(subset=["home_team", "away_team"]).select("match_id", *COMPETITION, "home_team", "away_team")
    games = diffs.dropna(subset=["home", "away"]).join(named, "match_id")
    diff = F.col("home") - F.col("away")
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"), diff.alias("diff")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"), (-diff).alias("diff")),
    )
    meetings = games.select(*COMPETITION, F.inline(sides)).groupBy(*COMPETITION, "team", "opponent").agg(
        F.count("*").cast("double").alias("n"), F.sum("diff").cast("double").alias("diff")
    )
    return meetings.groupBy(*COMPETITION).applyInArrow(rate_teams, SCHEMA)
