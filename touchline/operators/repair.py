"""Repairs of stored tables: taking out replayed appends, and bringing rows to
the newest landed version of their match or appearance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.calendar import latest_calendar
from touchline.operators.ingest import SHOT_ROW_COLUMNS
from touchline.operators.silver import ACTION_COLUMNS, LINEUP_COLUMNS
from touchline.sources.landing import action_rows, lineup_players, parse_shot_payloads, successful

# The rows that one append writes together, per stored table.
APPEND_KEYS = {
    "match_lineups": ["match_id"],
    "match_actions": ["match_id", "player_id"],
    "shot_events": ["match_id"],
}

#: Rows that one task counts when it looks for replays.
ROWS_PER_TASK = 250_000


def replayed_groups(table: DataFrame, keys: list[str]) -> DataFrame:
    """Groups whose rows were all stored ``copies`` > 1 times.

    ``copies`` is the largest number that divides the count of every distinct
    row of the group.  A single action that equals another one is no replay,
    as the other rows of its group then occur once.
    """
    # Nearly all rows are distinct, so counting them holds them in memory.  Groups are
    # dealt out first, to as many tasks as keep each one's share small.
    tasks = table.count() // ROWS_PER_TASK + 1
    rows = table.repartition(tasks, *keys).groupBy(*table.columns).agg(F.count("*").alias("_n"))
    groups = rows.groupBy(*keys).agg(
        F.collect_set("_n").alias("_counts"), F.min("_n").alias("_least"), F.sum("_n").alias("rows_before")
    )
    divides_all = lambda k: F.forall("_counts", lambda n: n % k == 0)
    copies = F.array_max(F.filter(F.sequence(F.lit(1).cast("bigint"), "_least"), divides_all))
    return (
        groups.withColumn("copies", copies)
        .filter("copies > 1")
        .select(*keys, "copies", "rows_before", F.expr("rows_before div copies").alias("rows_after"))
    )


def without_replays(table: DataFrame, replayed: DataFrame, keys: list[str]) -> DataFrame:
    """The table with each replayed group's rows stored once."""
    found = replayed.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("copies").alias("_copies"))
    same_group = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    rows = table.join(found, same_group).groupBy(*table.columns, "_copies").agg(F.count("*").alias("_n"))
    kept = rows.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.expr("_n div _copies"))))
    return table.join(found, same_group, "left_anti").unionByName(kept.select(*table.columns))


def newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of rows parsed from responses, those of each key's latest response.
    Responses that lack a part of their key are left out."""
    version = F.struct("fetched_at", "response_id")
    latest = F.max(version).over(Window.partitionBy(*keys))
    return rows.dropna(subset=keys).withColumn("_latest", latest).filter(version == F.col("_latest")).drop("_latest")


def landed_versions(landing: DataFrame, fixtures: DataFrame) -> dict[str, DataFrame]:
    """Per stored table, the rows of the newest successful response that has
    any, for every match or appearance with one."""
    rounds = latest_calendar(fixtures).select("match_id", "round")
    lineups = newest_rows(lineup_players(successful(landing, "lineups"), null_statistics_minutes=None), ["match_id"])
    actions = newest_rows(action_rows(successful(landing, "actions")), ["match_id", "player_id"])
    shots = newest_rows(parse_shot_payloads(landing), ["match_id"])
    return {
        "match_lineups": lineups.join(rounds, "match_id", "left").select(*LINEUP_COLUMNS),
        "match_actions": actions.select(*ACTION_COLUMNS),
        "shot_events": shots.withColumn("player_coordinates", F.struct("x", "y")).select(*SHOT_ROW_COLUMNS),
    }


def version_changes(stored: DataFrame, version: DataFrame, keys: list[str]) -> DataFrame:
    """Per key of ``version``: its rows before and after, and whether they are
    'new', 'same' or 'changed' as bags.  The round comes from the calendar, so
    it doesn't count."""
    cols = [c for c in version.columns if c != "round"]
    before = stored.join(version.select(*keys).distinct(), keys, "left_semi").select(*cols, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
    after = version.select(*cols, F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    rows = before.unionByName(after).groupBy(*cols).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    per_key = rows.groupBy(*keys).agg(
        F.sum("_old").alias("rows_before"), F.sum("_new").alias("rows_after"), F.bool_and(F.col("_old") == F.col("_new")).alias("_same")
    )
    change = F.when(F.col("rows_before") == 0, "new").when(F.col("_same"), "same").otherwise("changed")
    return per_key.select(*keys, "rows_before", "rows_after", change.alias("change"))


def with_versions(stored: DataFrame, version: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The stored table with the rows of changed keys replaced by their version's."""
    changed = changes.filter("change != 'same'").select(*keys)
    kept = stored.join(changed, keys, "left_anti").select(*stored.columns)
    fresh = version.join(changed, keys, "left_semi").select(*version.columns)
    return kept.unionByName(fresh, allowMissingColumns=True)
