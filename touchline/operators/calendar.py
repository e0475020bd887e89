"""Calendar operators: the latest fetch per match and the round bookkeeping
that decides where calendar fetching resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CALENDAR_COLUMNS = [
    "match_id",
    "tournament_id",
    "season_id",
    "round",
    "home_team",
    "away_team",
    "status",
    "start_timestamp",
    "fetched_at",
]

COMPETITION = ["tournament_id", "season_id"]


def latest_per_key(df: DataFrame, keys: list[str], order: list, value_cols: list[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is largest.

    Expressed as ``max(struct(order..., values...))`` so Spark aggregates it
    partially on the map side: a hot key never reaches one task whole.  Columns
    after the ordering break remaining ties deterministically.
    """
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(c) for c in value_cols],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols])


def latest_calendar(fixtures: DataFrame) -> DataFrame:
    """One row per match: the latest fetch wins; on a tie in ``fetched_at`` an
    ``Ended`` row wins; exact repeats collapse."""
    values = [c for c in CALENDAR_COLUMNS if c != "match_id"]
    out = latest_per_key(
        fixtures,
        ["match_id"],
        [F.col("fetched_at"), F.coalesce(F.col("status") == "Ended", F.lit(False))],
        values,
    )
    return out.select(*CALENDAR_COLUMNS)


def resume_round(calendar: DataFrame) -> DataFrame:
    """Per competition: the lowest round holding a match that has not ended
    (NULL status counts as not ended), the round after the last stored one, and
    whether any fetching is left to do."""
    not_ended = ~F.col("status").eqNullSafe("Ended")
    return (
        calendar.groupBy(*COMPETITION)
        .agg(
            F.min(F.when(not_ended, F.col("round"))).alias("resume_round"),
            (F.max("round") + 1).alias("next_round"),
        )
        .withColumn("has_work", F.col("resume_round").isNotNull())
    )


def finished_round_prefix(calendar: DataFrame) -> DataFrame:
    """Ended matches from round 1 through the end of the unbroken run of rounds
    that each hold at least one ended match."""
    ended = calendar.filter(F.col("status") == "Ended")
    rounds = ended.filter(F.col("round") >= 1).select(*COMPETITION, "round").distinct()
    # A round r belongs to the run iff it is the r-th distinct ended round.
    w = Window.partitionBy(*COMPETITION).orderBy("round")
    run = (
        rounds.withColumn("_pos", F.row_number().over(w))
        .filter(F.col("_pos") == F.col("round"))
        .groupBy(*COMPETITION)
        .agg(F.max("round").alias("_last"))
    )
    return (
        ended.join(run, COMPETITION, "inner")
        .filter(F.col("round") <= F.col("_last"))
        .select("match_id", *COMPETITION, "round")
    )


def calendar_refetches(fixtures: DataFrame) -> DataFrame:
    """Matches stored more than once, with how their fetches differ."""
    distinct_rows = (
        fixtures.groupBy(*CALENDAR_COLUMNS).agg(F.lit(1).alias("_one"))
        .groupBy("match_id").agg(F.count("*").alias("n_distinct_rows"))
    )
    status_key = F.coalesce(F.concat(F.lit("s:"), F.col("status")), F.lit("null"))
    per_match = fixtures.groupBy("match_id").agg(
        F.count("*").alias("n_rows"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        (F.min(status_key) != F.max(status_key)).alias("status_changed"),
    )
    return (
        per_match.filter(F.col("n_rows") > 1)
        .join(distinct_rows, "match_id")
        .select(
            "match_id", "n_rows", "n_distinct_rows", "first_fetched_at", "last_fetched_at", "status_changed"
        )
    )


STATE = ["round", "status", "start_timestamp"]


def state_periods(sightings: DataFrame) -> DataFrame:
    """Unbroken runs of equal states per match, from one ``fetched_at`` to the next run's.

    A sighting has a match, the time it was fetched at, ``response_id`` (NULL if
    it comes from the stored calendar) and the state.  Of several at one time,
    landed ones go before stored ones, then the highest ``response_id``, then an
    ended match.  Repeats don't matter.
    """
    order = [F.col("response_id").isNotNull(), F.col("response_id"), F.coalesce(F.col("status") == "Ended", F.lit(False))]
    seen = latest_per_key(sightings, ["match_id", "fetched_at"], order, STATE)
    by_time = Window.partitionBy("match_id").orderBy("fetched_at")
    state = F.struct(*STATE)
    starts = seen.withColumn("before", F.lag(state).over(by_time)).filter("before IS NULL OR NOT before <=> struct(round, status, start_timestamp)")
    return starts.select("match_id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_time).alias("valid_to"), *STATE)


# DuckDB statement of the latest calendar row per match, over a view named
# ``fixtures``; used by tests to check ``latest_calendar``.
LATEST_CALENDAR_CTE = """
latest_calendar AS (
    SELECT match_id, tournament_id, season_id, round, home_team, away_team, status, start_timestamp, fetched_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY match_id
            ORDER BY fetched_at DESC NULLS LAST, coalesce(status = 'Ended', false) DESC,
                     tournament_id DESC NULLS LAST, season_id DESC NULLS LAST, round DESC NULLS LAST,
                     home_team DESC NULLS LAST, away_team DESC NULLS LAST, status DESC NULLS LAST,
                     start_timestamp DESC NULLS LAST
        ) AS rn
        FROM fixtures
    ) WHERE rn = 1
)"""

LATEST_CALENDAR_SQL = f"WITH {LATEST_CALENDAR_CTE} SELECT * FROM latest_calendar"

CALENDAR_REFETCHES_SQL = """WITH d AS (
    SELECT match_id, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM fixtures) GROUP BY match_id
)
SELECT f.match_id, count(*) AS n_rows, any_value(d.n_distinct_rows) AS n_distinct_rows,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT coalesce('s:' || status, 'null')) > 1 AS status_changed
FROM fixtures f JOIN d ON f.match_id = d.match_id
GROUP BY f.match_id HAVING count(*) > 1"""

RESUME_ROUND_SQL = f"""WITH {LATEST_CALENDAR_CTE}
SELECT tournament_id, season_id,
       min(round) FILTER (WHERE status IS DISTINCT FROM 'Ended') AS resume_round,
       max(round) + 1 AS next_round,
       min(round) FILTER (WHERE status IS DISTINCT FROM 'Ended') IS NOT NULL AS has_work
FROM latest_calendar GROUP BY tournament_id, season_id"""

FINISHED_ROUND_PREFIX_SQL = f"""WITH {LATEST_CALENDAR_CTE},
ended AS (SELECT * FROM latest_calendar WHERE status = 'Ended'),
r AS (
    SELECT tournament_id, season_id, round,
           row_number() OVER (PARTITION BY tournament_id, season_id ORDER BY round) AS pos
    FROM (SELECT DISTINCT tournament_id, season_id, round FROM ended WHERE round >= 1)
),
run AS (SELECT tournament_id, season_id, max(round) AS last FROM r WHERE pos = round GROUP BY 1, 2)
SELECT e.match_id, e.tournament_id, e.season_id, e.round
FROM ended e JOIN run ON e.tournament_id = run.tournament_id AND e.season_id = run.season_id
WHERE e.round <= run.last"""
