"""Season sums that are kept current from the matches that changed.

All measures of the season table come from sums, and sums can take matches out
as well as in.  So one stored row per player and position is enough to follow a
late or corrected match: no other match is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import count_if, round_double, safe_div
from touchline.operators.gold import PLAYER_SEASON_COLUMNS, SEASON_SUMS, season_ratios_and_rates, season_sum

KEY = ["player_id", "position"]


def season_sums(player_match: DataFrame) -> DataFrame:
    """Sums per player and position over whole matches, nothing rounded yet.

    ``appearances`` counts the rows and ``timed`` those with known minutes, which
    tells unknown minutes from none.
    """
    minutes = F.col("minutes_played")
    return player_match.groupBy(*KEY).agg(
        F.count("*").alias("appearances"),
        F.count(minutes).alias("timed"),
        F.coalesce(F.sum(minutes), F.lit(0)).cast("bigint").alias("total_minutes"),
        F.count_distinct("match_id").alias("matches_played"),
        count_if(F.col("is_starter")).alias("matches_started"),
        count_if(~F.col("is_starter") & (minutes > 0)).alias("sub_appearances"),
        *[season_sum(source, kind).alias(name) for name, source, kind in SEASON_SUMS],
    )


def revise_season_sums(sums: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``sums`` after the player-match rows ``before`` were replaced by ``after``.

    Both hold all rows of the changed matches, as they were and as they are.
    Players without any rows left are gone.
    """
    measures = [f for f in sums.schema.fields if f.name not in KEY]
    gone = season_sums(before).select(*KEY, *[(-F.col(f.name)).alias(f.name) for f in measures])
    changed = sums.unionByName(gone).unionByName(season_sums(after))
    # Sums of decimals get a wider type each time; the stored type is kept.
    totals = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures]
    return changed.groupBy(*KEY).agg(*totals).filter("appearances > 0")


def season_from_sums(sums: DataFrame) -> DataFrame:
    """The season table per player and position, without names and totals over positions."""
    minutes = F.when(F.col("timed") > 0, F.col("total_minutes"))
    rounded = {name: F.round(name, 4) for name, _, kind in SEASON_SUMS if kind != "n"}
    average = round_double(safe_div("total_minutes", "timed"), 1)
    totals = sums.withColumns({**rounded, "avg_minutes_per_match": average, "total_minutes": minutes})
    return season_ratios_and_rates(totals).select(*[c for c in PLAYER_SEASON_COLUMNS if c not in ("player_name", "team_name")])
