"""Reports over the gold tables: top-k lists, team sheets, match views and
radar data.  Teams, rounds and players are parameters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import THREAT, XG, exact, per_90, round_decimal, round_double


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """The first ``k`` rows by ``order`` (a distributed take-ordered), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns)


def top_threat_per_90(player_match_df: DataFrame, k: int = 10, min_minutes: int = 0) -> DataFrame:
    """The ``k`` players with the most expected threat per 90 minutes."""
    name = F.col("player_name")
    per_player = player_match_df.groupBy("player_id").agg(
        F.sum("minutes_played").cast("bigint").alias("total_minutes"),
        F.round(F.sum(exact("xt_total", THREAT)), 4).alias("_xt"),
        F.max_by(name, F.when(name.isNotNull(), F.struct("round", "match_id", name))).alias("player_name"),
    )
    scored = per_player.select(
        "player_id",
        "player_name",
        "total_minutes",
        F.col("_xt").cast("double").alias("xt_total"),
        round_double(per_90("_xt", "total_minutes"), 4).alias("xt_p90"),
    ).filter((F.col("total_minutes") > min_minutes) & F.col("xt_p90").isNotNull())
    return top_k(
        scored,
        [F.col("xt_p90").desc(), F.col("player_id").asc()],
        k,
        ["player_id", "player_name", "total_minutes", "xt_total", "xt_p90"],
    )


def top_finishers(finishing: DataFrame, min_shots: int = 3, k: int = 5) -> DataFrame:
    """The ``k`` players who most outscored their xG, among those with enough shots."""
    skill = round_double("finishing_skill_total", 2)
    cand = finishing.filter(F.col("shots_total") >= min_shots).withColumn("finishing_skill", skill)
    return top_k(
        cand,
        [F.col("finishing_skill").desc(), F.col("player_id").asc()],
        k,
        ["player_id", "player_name", "position", "shots_total", "goals_total", "xg_total", "finishing_skill"],
    )


def top_defenders(player_match_df: DataFrame, team: str, k: int = 5) -> DataFrame:
    """For one team, the player-matches over 45 minutes with most clearances,
    then recoveries."""
    cand = player_match_df.filter((F.col("team_name") == team) & (F.col("minutes_played") > 45))
    return top_k(
        cand,
        [F.col("clearances").desc(), F.col("recoveries").desc(), F.col("match_id").asc(), F.col("player_id").asc()],
        k,
        [
            "match_id",
            "round",
            "player_id",
            "player_name",
            "minutes_played",
            "clearances",
            "recoveries",
            "interceptions",
            "tackles_won",
        ],
    )


def name_matches(column: str | Column, patterns: list[str]) -> Column:
    """Case-insensitive match against any pattern, ``%`` matching any run of
    characters; every other character is literal.  A missing pattern matches
    nothing."""
    c = F.col(column) if isinstance(column, str) else column
    cond = F.lit(False)
    for p in patterns:
        if p is None:
            continue
        literal = p.replace("\\", "\\\\").replace("_", "\\_")
        cond = cond | c.ilike(literal)
    return cond


def match_comparison(player_match_df: DataFrame, round_: int, patterns: list[str]) -> DataFrame:
    """Team totals, side by side, for the teams of one round matching ``patterns``."""
    rows = player_match_df.filter((F.col("round") == round_) & name_matches("team_name", patterns))
    return rows.groupBy("team_name", "team_side").agg(
        F.sum("minutes_played").cast("bigint").alias("minutes"),
        F.sum("shots_total").alias("shots"),
        F.sum("goals_total").alias("goals"),
        round_decimal(F.sum(exact("xg_total", "decimal(12,8)")), 2).alias("xg"),
        round_decimal(F.sum(exact("xt_total", THREAT)), 2).alias("xt"),
        F.sum("passes_total").alias("passes_total"),
        F.sum("passes_completed").alias("passes_completed"),
        F.sum("key_passes").alias("key_passes"),
        F.sum("progressive_passes").alias("progressive_passes"),
        F.sum("dribbles_completed").alias("dribbles_completed"),
        F.sum("recoveries").alias("recoveries"),
        F.sum("tackles_won").alias("tackles_won"),
    )


def match_top_players(player_match_df: DataFrame, round_: int, patterns: list[str], k: int = 10) -> DataFrame:
    """In one round, the ``k`` players over 45 minutes with most threat, for
    teams matching ``patterns``."""
    cand = player_match_df.filter(
        (F.col("round") == round_) & name_matches("team_name", patterns) & (F.col("minutes_played") > 45)
    )
    return top_k(
        cand,
        [F.col("xt_total").desc(), F.col("player_id").asc(), F.col("match_id").asc()],
        k,
        [
            "match_id",
            "team_name",
            "player_id",
            "player_name",
            "position",
            "minutes_played",
            "xt_total",
            "key_passes",
            "shots_total",
            "xg_total",
        ],
    )


MATCH_LOG_COLUMNS = [
    "round",
    "match_id",
    "team_side",
    "opponent_name",
    "match_result",
    "score",
    "xg_for",
    "xg_against",
    "xt_total",
    "xt_turnover_risk",
    "possession_proxy_pct",
    "shots_label",
]


def with_labels(team_match_df: DataFrame) -> DataFrame:
    """Team-match rows with their score and shots as text."""
    text = lambda c: F.col(c).cast("string")
    return team_match_df.withColumns(
        {
            "score": F.concat(text("goals_for"), F.lit("-"), text("goals_against")),
            "shots_label": F.concat(text("shots_for"), F.lit(" ("), text("goals_for"), F.lit(")")),
        }
    )


def team_match_log(team_match_df: DataFrame, team: str) -> DataFrame:
    """One team's season match by match, with score and shot labels."""
    return with_labels(team_match_df.filter(F.col("team_name") == team)).select(*MATCH_LOG_COLUMNS)


SQUAD_REPORT_COLUMNS = [
    "player_id",
    "player_name",
    "position",
    "total_minutes",
    "matches_played",
    "matches_started",
    "sub_appearances",
    "avg_minutes_per_match",
    "xt_p90",
    "xg_p90",
    "prog_passes_p90",
    "key_passes_p90",
    "pass_accuracy_pct",
]


def league_table(team_match: DataFrame, latest_calendar: DataFrame) -> DataFrame:
    """Standings of every competition from its team-match rows.

    Teams are ranked by points, goal difference and goals scored, and share a
    rank if equal in all three.  Own goals aren't in the team-match table, so
    results can differ from official ones.
    """
    competition = ["tournament_id", "season_id"]
    result = F.col("match_result")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    xg = lambda c: F.coalesce(F.round(F.sum(exact(F.col(c), XG)), 4).cast("double"), F.lit(0.0)).alias(c)
    teams = (
        team_match.join(latest_calendar.select("match_id", *competition), "match_id")
        .groupBy(*competition, "team_name")
        .agg(
            F.count("*").alias("played"),
            *[F.count_if(result == r).alias(name) for r, name in (("W", "won"), ("D", "drawn"), ("L", "lost"))],
            *[total(c) for c in ("goals_for", "goals_against")],
            *[xg(c) for c in ("xg_for", "xg_against")],
        )
        .withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
        .withColumn("points", 3 * F.col("won") + F.col("drawn"))
    )
    order = Window.partitionBy(*competition).orderBy(F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"))
    return teams.select(
        *competition, "team_name", F.rank().over(order).alias("rank"), "played", "won", "drawn", "lost",
        "goals_for", "goals_against", "goal_diff", "points", "xg_for", "xg_against",
    )


def squad_report(season: DataFrame, team: str) -> DataFrame:
    """One team's participation and per-90 sheet, TOTAL rows included."""
    return season.filter(F.col("team_name") == team).select(*SQUAD_REPORT_COLUMNS)


def multi_position_players(season: DataFrame, team: str) -> DataFrame:
    """Players of one team with more than two season rows (two positions and
    TOTAL), their positions sorted and joined."""
    pos = F.col("position")
    real = F.when(pos.isNotNull() & (pos != "TOTAL"), pos)
    g = season.filter(F.col("team_name") == team).groupBy("player_id", "player_name").agg(
        F.count("*").alias("n_rows"),
        F.array_join(F.array_sort(F.collect_list(real)), ", ").alias("positions"),
    )
    return g.filter(F.col("n_rows") > 2).select("player_id", "player_name", "n_rows", "positions")


SQUAD_SCOUTING_COLUMNS = [
    "player_id",
    "player_name",
    "position",
    "total_minutes",
    "pct_xt",
    "pct_prog_passes",
    "pct_key_passes",
    "pct_dribbles",
    "pct_recoveries",
    "pct_interceptions",
    "pct_tackles_won",
    "pct_clearances",
    "pct_shots",
    "pct_xg",
    "pct_passes_vol",
    "pct_pass_acc",
    "pct_decision_making",
    "pct_sav_quality",
]


def squad_scouting(scouting: DataFrame, team: str) -> DataFrame:
    return scouting.filter(F.col("team_name") == team).select(*SQUAD_SCOUTING_COLUMNS)


def team_sheets(team_match_df: DataFrame, season: DataFrame, scouting: DataFrame) -> dict[str, DataFrame]:
    """Match log, squad sheet and scouting sheet of every named team, their
    lines numbered in reading order."""
    up, down = Column.asc_nulls_last, Column.desc_nulls_last
    c = F.col

    def lines(df: DataFrame, columns: list[str], order: list[Column]) -> DataFrame:
        line = F.row_number().over(Window.partitionBy("team_name").orderBy(*order)).cast("bigint")
        return df.filter("team_name IS NOT NULL").select("team_name", line.alias("line"), *columns)

    return {
        "match_log": lines(
            with_labels(team_match_df), MATCH_LOG_COLUMNS,
            [up(c("round")), up(c("match_id")), down(c("team_side")), up(c("opponent_name"))],
        ),
        "squad": lines(season, SQUAD_REPORT_COLUMNS, [up(c("player_name")), down(c("position")), up(c("player_id"))]),
        "scouting": lines(scouting, SQUAD_SCOUTING_COLUMNS, [down(c("total_minutes")), up(c("player_id")), up(c("position"))]),
    }


def sheet_index(sheets: dict[str, DataFrame]) -> DataFrame:
    """Which match or player each line of the team sheets is about."""
    keys = {"match_id": "bigint", "player_id": "bigint", "position": "string"}
    parts = [
        df.select(
            "team_name", F.lit(name).alias("report"), "line",
            *[F.col(k) if k in df.columns else F.lit(None).cast(t).alias(k) for k, t in keys.items()],
        )
        for name, df in sheets.items()
    ]
    return reduce(DataFrame.unionByName, parts)


RADAR_METRICS = ["xt", "passes_vol", "pass_acc", "shots", "xg", "sav_quality"]


def radar_profile(scouting: DataFrame, player_ids) -> DataFrame:
    """Six percentiles per chosen player and position as whole numbers, in long
    form.  ``player_ids`` is a list or a one-column DataFrame of ids."""
    if isinstance(player_ids, DataFrame):
        ids = player_ids.select(F.col(player_ids.columns[0]).alias("player_id")).distinct()
        chosen = scouting.join(ids, "player_id", "left_semi")
    else:
        chosen = scouting.filter(F.col("player_id").isin(list(player_ids)))
    stack = ", ".join(f"'{m}', pct_{m}" for m in RADAR_METRICS)
    long = chosen.selectExpr(
        "player_id", "player_name", "position", f"stack({len(RADAR_METRICS)}, {stack}) AS (metric, pct)"
    )
    return long.select(
        "player_id",
        "player_name",
        "position",
        "metric",
        F.coalesce(F.col("pct"), F.lit(0.0)).cast("int").alias("value"),
    )


def seeded_sample(df: DataFrame, n: int, seed: int, columns: list[str] | None = None) -> DataFrame:
    """A reproducible sample of ``min(n, rows)`` rows: order by a seeded hash
    of the whole row, then take the first ``n`` (a distributed take-ordered)."""
    cols = df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    out = df.withColumn("_h", h).orderBy("_h", *cols).limit(n).drop("_h")
    return out.select(*(columns or cols))


def preview_actions(actions_silver: DataFrame, categories=("shots", "duels"), n: int = 10) -> DataFrame:
    cols = [
        "match_id",
        "player_id",
        "player_name",
        "team_name",
        "event_category",
        "event_action_type",
        "outcome",
        "x_origin_m",
        "y_origin_m",
    ]
    return actions_silver.filter(F.col("event_category").isin(list(categories))).select(*cols).limit(n)


# DuckDB statement of the flagship report over views named after the stored
# tables; tests compare ``top_threat_per_90`` with it.
def _top_threat_sql() -> str:
    from touchline.operators.gold import PLAYER_MATCH_CTE

    return f"""WITH {PLAYER_MATCH_CTE},
pp AS (
    SELECT player_id, CAST(sum(minutes_played) AS BIGINT) AS total_minutes,
        round(sum(CAST(xt_total AS DECIMAL(9,5))), 4) AS xt,
        arg_max(player_name, struct_pack(r := coalesce(CAST(round AS BIGINT), -9223372036854775807), m := match_id, v := player_name)) FILTER (WHERE player_name IS NOT NULL)
            AS player_name
    FROM player_match_gold GROUP BY player_id
),
scored AS (
    SELECT player_id, player_name, total_minutes, CAST(xt AS DOUBLE) AS xt_total,
        CAST(round(CAST(CAST(xt AS DOUBLE) / nullif(total_minutes, 0) * 90.0 AS DECIMAL(38,12)), 4) AS DOUBLE) AS xt_p90
    FROM pp
)
SELECT CAST(row_number() OVER (ORDER BY xt_p90 DESC, player_id) AS INT) AS rank, player_id, player_name,
    total_minutes, xt_total, xt_p90
FROM scored WHERE total_minutes > 0 AND xt_p90 IS NOT NULL
ORDER BY xt_p90 DESC, player_id LIMIT 10"""


TOP_THREAT_PER_90_SQL = _top_threat_sql()


# DuckDB statements of the team and round reports.  The team and round are
# those the jobs choose by default: the home side and round of the
# lowest-numbered ended match.
def _report_sqls() -> dict[str, str]:
    from touchline.operators import gold
    from touchline.operators.calendar import LATEST_CALENDAR_CTE

    ref = """ref AS (
    SELECT home_team AS team, away_team AS other, round AS rnd FROM latest_calendar
    WHERE status = 'Ended' ORDER BY match_id LIMIT 1
)"""
    pm = f"WITH {gold.PLAYER_MATCH_CTE},\n{ref}"
    season = gold.PLAYER_SEASON_GOLD_SQL.replace("WITH ", "WITH season_gold AS (WITH ", 1)
    season = f"{season}),\n{ref.replace('latest_calendar', 'season_cal')}"
    cal_cte = "season_cal AS (SELECT * FROM (WITH " + LATEST_CALENDAR_CTE.strip() + " SELECT * FROM latest_calendar))"
    season = season.replace("),\nref AS", f"),\n{cal_cte},\nref AS", 1)
    scouting = gold.SCOUTING_PERCENTILES_SQL.replace("WITH ", "WITH scouting AS (WITH ", 1)
    scouting = f"{scouting}),\n{cal_cte},\n{ref.replace('latest_calendar', 'season_cal')}"
    team_sql = gold.TEAM_MATCH_GOLD_SQL.replace("WITH ", "WITH team_gold AS (WITH ", 1)
    team_sql = f"{team_sql}),\n{cal_cte},\n{ref.replace('latest_calendar', 'season_cal')}"
    cols = ", ".join(SQUAD_SCOUTING_COLUMNS)
    return {
        "top_defenders": f"""{pm}
SELECT CAST(row_number() OVER (ORDER BY clearances DESC, recoveries DESC, match_id, player_id) AS INT) AS rank,
    match_id, round, player_id, player_name, minutes_played, clearances, recoveries, interceptions, tackles_won
FROM player_match_gold WHERE team_name = (SELECT team FROM ref) AND minutes_played > 45
ORDER BY clearances DESC, recoveries DESC, match_id, player_id LIMIT 5""",
        "match_top_players": f"""{pm},
cand AS (
    SELECT * FROM player_match_gold
    WHERE round = (SELECT rnd FROM ref) AND minutes_played > 45
      AND (lower(team_name) = lower((SELECT team FROM ref)) OR lower(team_name) = lower((SELECT other FROM ref)))
)
SELECT CAST(row_number() OVER (ORDER BY xt_total DESC, player_id, match_id) AS INT) AS rank, match_id, team_name,
    player_id, player_name, position, minutes_played, xt_total, key_passes, shots_total, xg_total
FROM cand ORDER BY xt_total DESC, player_id, match_id LIMIT 10""",
        "match_comparison": f"""{pm}
SELECT team_name, team_side, CAST(sum(minutes_played) AS BIGINT) AS minutes, sum(shots_total) AS shots,
    sum(goals_total) AS goals, CAST(round(sum(CAST(xg_total AS DECIMAL(12,8))), 2) AS DOUBLE) AS xg,
    CAST(round(sum(CAST(xt_total AS DECIMAL(9,5))), 2) AS DOUBLE) AS xt, sum(passes_total) AS passes_total,
    sum(passes_completed) AS passes_completed, sum(key_passes) AS key_passes,
    sum(progressive_passes) AS progressive_passes, sum(dribbles_completed) AS dribbles_completed,
    sum(recoveries) AS recoveries, sum(tackles_won) AS tackles_won
FROM player_match_gold
WHERE round = (SELECT rnd FROM ref)
  AND (lower(team_name) = lower((SELECT team FROM ref)) OR lower(team_name) = lower((SELECT other FROM ref)))
GROUP BY team_name, team_side""",
        "squad_report": f"""{season}
SELECT {", ".join(SQUAD_REPORT_COLUMNS)} FROM season_gold WHERE team_name = (SELECT team FROM ref)""",
        "multi_position_players": f"""{season}
SELECT player_id, player_name, count(*) AS n_rows,
    array_to_string(list_sort(list(position) FILTER (WHERE position IS NOT NULL AND position <> 'TOTAL')), ', ')
        AS positions
FROM season_gold WHERE team_name = (SELECT team FROM ref)
GROUP BY player_id, player_name HAVING count(*) > 2""",
        "squad_scouting": f"""{scouting}
SELECT {cols} FROM scouting WHERE team_name = (SELECT team FROM ref)""",
        "team_match_log": f"""{team_sql}
SELECT round, match_id, team_side, opponent_name, match_result,
    CAST(goals_for AS VARCHAR) || '-' || CAST(goals_against AS VARCHAR) AS score, xg_for, xg_against, xt_total,
    xt_turnover_risk, possession_proxy_pct,
    CAST(shots_for AS VARCHAR) || ' (' || CAST(goals_for AS VARCHAR) || ')' AS shots_label
FROM team_gold WHERE team_name = (SELECT team FROM ref)""",
    }


REPORT_SQL = _report_sqls()
TOP_DEFENDERS_SQL = REPORT_SQL["top_defenders"]
MATCH_TOP_PLAYERS_SQL = REPORT_SQL["match_top_players"]
MATCH_COMPARISON_SQL = REPORT_SQL["match_comparison"]
SQUAD_REPORT_SQL = REPORT_SQL["squad_report"]
MULTI_POSITION_PLAYERS_SQL = REPORT_SQL["multi_position_players"]
SQUAD_SCOUTING_SQL = REPORT_SQL["squad_scouting"]
TEAM_MATCH_LOG_SQL = REPORT_SQL["team_match_log"]


def _more_report_sqls() -> dict[str, str]:
    from touchline.operators import gold, valuation

    ref = """ref AS (
    SELECT home_team AS team FROM latest_calendar WHERE status = 'Ended' ORDER BY match_id LIMIT 1
)"""
    pm = f"WITH {gold.PLAYER_MATCH_CTE},\n{ref}"
    radar_cols = ", ".join(f"('{m}', pct_{m})" for m in RADAR_METRICS)
    scouting = gold.SCOUTING_PERCENTILES_SQL.replace("WITH ", "WITH scouting AS (WITH ", 1)
    from touchline.operators.calendar import LATEST_CALENDAR_CTE

    cal = "cal AS (SELECT * FROM (WITH " + LATEST_CALENDAR_CTE.strip() + " SELECT * FROM latest_calendar))"
    scouting = f"{scouting}),\n{cal},\n{ref.replace('latest_calendar', 'cal')}"
    finishing = valuation.FINISHING_PROFILE_SQL.replace("WITH ", "WITH finishing AS (WITH ", 1) + ")"
    return {
        "audit_metrics": f"""{pm}
SELECT count(*) AS rows, count(*) FILTER (WHERE xt_total IS NULL) AS null_xt,
    count(*) FILTER (WHERE xg_total IS NULL) AS null_xg,
    count(*) FILTER (WHERE passes_completed > passes_total) AS impossible_passes
FROM player_match_gold WHERE team_name = (SELECT team FROM ref)""",
        "audit_reconciliation": f"""{pm},
s AS (SELECT count(DISTINCT match_id) AS m, count(DISTINCT player_id) AS p, CAST(sum(minutes_played) AS BIGINT) AS mi
      FROM silver_lineups WHERE team_name = (SELECT team FROM ref)),
g AS (SELECT count(DISTINCT match_id) AS m, count(DISTINCT player_id) AS p, CAST(sum(minutes_played) AS BIGINT) AS mi
      FROM player_match_gold WHERE team_name = (SELECT team FROM ref))
SELECT s.m AS silver_matches, s.p AS silver_players, s.mi AS silver_minutes, g.m AS gold_matches,
    g.p AS gold_players, g.mi AS gold_minutes, s.mi = g.mi AS minutes_match, s.m = g.m AS matches_match
FROM s, g""",
        "radar_profile": f"""{scouting},
chosen AS (SELECT * FROM scouting WHERE player_id IN (SELECT player_id FROM scouting WHERE team_name = (SELECT team FROM ref)))
SELECT player_id, player_name, position, u.metric, CAST(trunc(coalesce(u.pct, 0.0)) AS INT) AS value
FROM chosen, LATERAL (SELECT * FROM (VALUES {radar_cols}) AS t(metric, pct)) u""",
        "top_finishers": f"""WITH {finishing.strip()[5:]}
SELECT CAST(row_number() OVER (ORDER BY round(finishing_skill_total, 2) DESC, player_id) AS INT) AS rank,
    player_id, player_name, position, shots_total, goals_total, xg_total,
    CAST(round(CAST(finishing_skill_total AS DECIMAL(38,12)), 2) AS DOUBLE) AS finishing_skill
FROM finishing WHERE shots_total >= 3
ORDER BY round(finishing_skill_total, 2) DESC, player_id LIMIT 5""",
        "player_stints_first_form": f"""WITH {gold.PLAYER_MATCH_CTE}
SELECT player_id, player_name, team_name, position, CAST(sum(minutes_played) AS BIGINT) AS total_minutes,
    CAST(round(CAST(sum(passes_completed) * 100.0 / nullif(sum(passes_total), 0) AS DECIMAL(38,12)), 2) AS DOUBLE)
        AS pass_accuracy_pct,
    CAST(round(CAST(CAST(sum(CAST(xgot_total AS DECIMAL(12,8))) AS DOUBLE) / nullif(sum(minutes_played), 0) * 90.0
        AS DECIMAL(38,12)), 4) AS DOUBLE) AS xgot_p90,
    CAST(round(CAST(CAST(sum(CAST(sav_total AS DECIMAL(12,8))) AS DOUBLE) / nullif(sum(minutes_played), 0) * 90.0
        AS DECIMAL(38,12)), 4) AS DOUBLE) AS sav_p90
FROM player_match_gold GROUP BY player_id, player_name, team_name, position""",
    }


REPORT_SQL.update(_more_report_sqls())
AUDIT_METRICS_SQL = REPORT_SQL["audit_metrics"]
AUDIT_RECONCILIATION_SQL = REPORT_SQL["audit_reconciliation"]
RADAR_PROFILE_SQL = REPORT_SQL["radar_profile"]
TOP_FINISHERS_SQL = REPORT_SQL["top_finishers"]
PLAYER_STINTS_FIRST_FORM_SQL = REPORT_SQL["player_stints_first_form"]


def _league_table_sql() -> str:
    from touchline.operators.calendar import LATEST_CALENDAR_SQL
    from touchline.operators.gold import TEAM_MATCH_GOLD_SQL

    count = lambda result: f"count(*) FILTER (WHERE match_result = '{result}')"
    goals = lambda c: f"CAST(coalesce(sum({c}), 0) AS BIGINT)"
    xg = lambda c: f"coalesce(CAST(round(sum(CAST({c} AS DECIMAL(12,8))), 4) AS DOUBLE), 0) AS {c}"
    return f"""WITH team AS (
    SELECT c.tournament_id, c.season_id, t.team_name, count(*) AS played, {count("W")} AS won, {count("D")} AS drawn, {count("L")} AS lost,
        {goals("goals_for")} AS goals_for, {goals("goals_against")} AS goals_against, {xg("xg_for")}, {xg("xg_against")}
    FROM ({TEAM_MATCH_GOLD_SQL}) t JOIN ({LATEST_CALENDAR_SQL}) c ON t.match_id = c.match_id
    GROUP BY c.tournament_id, c.season_id, t.team_name
)
SELECT *, goals_for - goals_against AS goal_diff, 3 * won + drawn AS points,
    rank() OVER (PARTITION BY tournament_id, season_id ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC) AS rank
FROM team"""


LEAGUE_TABLE_SQL = _league_table_sql()
