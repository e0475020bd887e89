"""How teams do with two players on the pitch together, apart, or without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import XG, exact, round_decimal
from touchline.operators.silver import SILVER_SHOTS_CTE

STATES = ("both", "one", "neither")


def stays(lineups: DataFrame) -> DataFrame:
    """Each player's first and last minute on the pitch, per match and side.

    Of a player's rows the one with most minutes counts, then a starter's.  A
    match lasts as long as its longest stay.
    """
    best = F.max(F.struct(F.coalesce("minutes_played", F.lit(0)).alias("minutes"), F.coalesce("is_starter", F.lit(False)).alias("starter")))
    players = lineups.groupBy("match_id", "team_side", "player_id").agg(best.alias("s")).select("match_id", "team_side", "player_id", "s.*")
    length = lineups.groupBy("match_id").agg(F.max("minutes_played").alias("length"))
    started = F.when(F.col("starter"), 1).otherwise(F.col("length") - F.col("minutes") + 1)
    return players.filter("minutes > 0").join(length, "match_id").select(
        "match_id", "team_side", "player_id", "length", started.alias("first"), (started + F.col("minutes") - 1).alias("last")
    )


def running_difference(shots: DataFrame, lengths: DataFrame) -> DataFrame:
    """Per match, the home side's xG difference after each minute, from minute 0 on."""
    minute = F.least(F.greatest("minute", F.lit(1)), F.col("length"))
    xg = F.when(F.col("is_home"), exact("xg", XG)).otherwise(-exact("xg", XG))
    known = shots.distinct().dropna(subset=["minute", "is_home"]).join(lengths, "match_id")
    marks = known.select("match_id", "length", F.struct(minute.alias("minute"), xg.alias("xg")).alias("s")).groupBy("match_id", "length").agg(
        F.collect_list("s").alias("shots")
    )
    zero = F.lit(0).cast("decimal(22,8)")
    until = lambda m: F.aggregate("shots", zero, lambda total, s: F.when(s["minute"] <= m, total + s["xg"]).otherwise(total).cast("decimal(22,8)"))
    return marks.select("match_id", F.transform(F.sequence(F.lit(0), "length"), until).alias("diff"))


def teammate_pairs(lineups: DataFrame, shots_silver: DataFrame) -> DataFrame:
    """For every two team-mates, minutes and xG difference with both, one or
    neither of them on the pitch, over all matches that both played in.

    Pairs are formed within one side of one match, so by some twenty players.
    Equal lineup rows and equal shots count once.  Shots without a minute or a
    side are left out; others belong to the nearest minute of the match.
    """
    on_pitch = stays(lineups).filter(F.col("team_side").isin("home", "away"))
    diffs = running_difference(shots_silver, on_pitch.select("match_id", "length").distinct())
    players = F.sort_array(F.collect_list(F.struct("player_id", "first", "last")))
    sides = on_pitch.groupBy("match_id", "team_side", "length").agg(players.alias("players")).join(diffs, "match_id", "left")
    pairs = sides.withColumn("a", F.explode("players")).withColumn("b", F.explode("players")).filter("a.player_id < b.player_id")
    a, b, length = F.col("a"), F.col("b"), F.col("length")
    first, last = F.greatest(a["first"], b["first"]), F.least(a["last"], b["last"])
    zero = F.lit(0).cast("decimal(22,8)")
    at = lambda minute: F.coalesce(F.get("diff", minute), zero)
    gained = lambda start, end: F.when(end >= start, at(end) - at(start - 1)).otherwise(zero)
    minutes = lambda start, end: F.greatest(end - start + 1, F.lit(0))
    each = {"minutes": minutes, "xg_diff": gained}
    measured = pairs.select("team_side", a["player_id"].alias("player_a"), b["player_id"].alias("player_b"), *[
        value.alias(f"{name}_{part}")
        for name, over in each.items()
        for part, value in {"a": over(a["first"], a["last"]), "b": over(b["first"], b["last"]), "both": over(first, last), "all": over(F.lit(1), length)}.items()
    ])
    sign = F.when(F.col("team_side") == "home", 1).otherwise(-1)

    def split(name: str, factor) -> dict:
        alone, both, whole = F.col(f"{name}_a") + F.col(f"{name}_b"), F.col(f"{name}_both"), F.col(f"{name}_all")
        return dict(zip(STATES, (factor * both, factor * (alone - 2 * both), factor * (whole - alone + both))))

    sums = measured.groupBy("player_a", "player_b").agg(
        F.count("*").alias("matches"),
        *[F.sum(v).cast("long").alias(f"minutes_{s}") for s, v in split("minutes", F.lit(1)).items()],
        *[round_decimal(F.sum(v), 4).alias(f"xg_diff_{s}") for s, v in split("xg_diff", sign).items()],
    )
    return sums


# DuckDB statement over the stored tables: every pair is compared with every shot.
TEAMMATE_PAIRS_SQL = f"""WITH {SILVER_SHOTS_CTE.strip()},
len AS (SELECT match_id, max(minutes_played) AS l FROM match_lineups GROUP BY match_id),
best AS (
    SELECT match_id, team_side, player_id, minutes_played AS m, coalesce(is_starter, false) AS starter FROM match_lineups
    WHERE minutes_played > 0 AND team_side IN ('home', 'away')
    QUALIFY row_number() OVER (PARTITION BY match_id, team_side, player_id ORDER BY minutes_played DESC, coalesce(is_starter, false) DESC) = 1
),
stay AS (
    SELECT b.*, l, CASE WHEN starter THEN 1 ELSE l - m + 1 END AS f, CASE WHEN starter THEN m ELSE l END AS t FROM best b JOIN len USING (match_id)
),
pair AS (
    SELECT a.match_id, a.team_side, a.l, a.player_id AS player_a, b.player_id AS player_b, a.f AS a1, a.t AS a2, b.f AS b1, b.t AS b2
    FROM stay a JOIN stay b ON a.match_id = b.match_id AND a.team_side = b.team_side AND a.player_id < b.player_id
),
shot AS (SELECT DISTINCT * FROM silver_shots WHERE minute IS NOT NULL AND is_home IS NOT NULL),
hit AS (
    SELECT p.match_id, p.team_side, player_a, player_b,
        CAST(least(greatest(s.minute, 1), l) BETWEEN a1 AND a2 AS INT) + CAST(least(greatest(s.minute, 1), l) BETWEEN b1 AND b2 AS INT) AS k,
        CASE WHEN s.is_home = (team_side = 'home') THEN 1 ELSE -1 END * CAST(s.xg AS DECIMAL(12,8)) AS xg
    FROM pair p JOIN shot s USING (match_id)
),
diff AS (
    SELECT player_a, player_b, {", ".join(f"CAST(round(coalesce(sum(xg) FILTER (WHERE k = {2 - i}), 0), 4) AS DOUBLE) AS xg_diff_{s}" for i, s in enumerate(STATES))}
    FROM hit GROUP BY player_a, player_b
),
time AS (
    SELECT player_a, player_b, count(*) AS matches, sum(o) AS minutes_both, sum(a2 - a1 + b2 - b1 + 2 - 2 * o) AS minutes_one,
        sum(l - (a2 - a1 + b2 - b1 + 2) + o) AS minutes_neither
    FROM (SELECT *, greatest(least(a2, b2) - greatest(a1, b1) + 1, 0) AS o FROM pair) GROUP BY player_a, player_b
)
SELECT player_a, player_b, matches, CAST(minutes_both AS BIGINT) AS minutes_both, CAST(minutes_one AS BIGINT) AS minutes_one,
    CAST(minutes_neither AS BIGINT) AS minutes_neither, {", ".join(f"coalesce(xg_diff_{s}, 0) AS xg_diff_{s}" for s in STATES)}
FROM time LEFT JOIN diff USING (player_a, player_b)"""
