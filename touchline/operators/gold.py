"""Gold tables: player-match, team-match, player-season and scouting
percentiles.

Sums of threat and xG are taken in exact decimals and rounded half away from
zero, so results do not depend on partitioning or summation order.  Each level
sums the rounded values of the level below, as the tables promise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import (
    COUNT,
    THREAT,
    XG,
    count_if,
    exact,
    exact_sum,
    per_90,
    round_decimal,
    round_double,
    safe_div,
)
from touchline.functions.lineage import cut_lineage
from touchline.operators.ranking import percent_ranks_masked
from touchline.operators import silver
from touchline.operators.silver import SILVER_ACTIONS_CTE, SILVER_LINEUP_COLUMNS, SILVER_SHOTS_CTE

PROGRESSIVE_M = 9.14

ACTION_COUNT_METRICS = [
    "passes_total",
    "passes_completed",
    "crosses_total",
    "crosses_completed",
    "key_passes",
    "assists_total",
    "progressive_passes",
    "progressive_carries",
    "dribbles_total",
    "dribbles_completed",
    "tackles_total",
    "tackles_won",
    "recoveries",
    "interceptions",
    "clearances",
    "blocks",
]

PLAYER_MATCH_METRICS = (
    ["xt_total", "xt_passes", "xt_carries", "xt_turnover_risk"]
    + ACTION_COUNT_METRICS
    + ["shots_total", "goals_total", "xg_total", "xgot_total", "sav_total"]
)

PLAYER_MATCH_COLUMNS = [
    "round",
    "match_id",
    "team_side",
    "player_id",
    "player_name",
    "position",
    "is_starter",
    "minutes_played",
    "team_name",
] + PLAYER_MATCH_METRICS

DECIMAL_METRICS = {"xt_total", "xt_passes", "xt_carries", "xt_turnover_risk", "xg_total", "xgot_total", "sav_total"}


def action_count_exprs(cat: Column, typ: Column, outcome_true: Column, progression: Column) -> dict[str, Column]:
    passes = cat == "passes"
    carry = typ == "ball-carry"
    return {
        "passes_total": count_if(passes),
        "passes_completed": count_if(passes & outcome_true),
        "crosses_total": count_if(typ == "cross"),
        "crosses_completed": count_if((typ == "cross") & outcome_true),
        "key_passes": count_if(F.col("keypass")),
        "assists_total": count_if(F.col("is_assist")),
        "progressive_passes": count_if(passes & (progression >= PROGRESSIVE_M)),
        "progressive_carries": count_if(carry & (progression >= PROGRESSIVE_M)),
        "dribbles_total": count_if(typ == "dribble"),
        "dribbles_completed": count_if((typ == "dribble") & outcome_true),
        "tackles_total": count_if(typ == "tackle"),
        "tackles_won": count_if((typ == "tackle") & outcome_true),
        "recoveries": count_if(typ == "ball-recovery"),
        "interceptions": count_if(typ == "interception"),
        "clearances": count_if(typ == "clearance"),
        "blocks": count_if(typ == "block"),
    }


def _xg_sum(c: Column) -> Column:
    return F.round(F.sum(exact(c, XG)), 4)


def action_totals(actions_silver: DataFrame) -> DataFrame:
    """Threat sums and filtered counts per ``(match_id, player_id)``; one pass,
    partially aggregated before the shuffle."""
    cat, typ = F.col("event_category"), F.col("event_action_type")
    outcome_true = F.col("outcome") == F.lit(True)
    d = F.col("xt_delta")
    zero = F.lit(0.0)
    aggs = {
        "xt_total": F.round(exact_sum(d), 4),
        "xt_passes": F.round(exact_sum(F.when(cat == "passes", d).otherwise(zero)), 4),
        "xt_carries": F.round(exact_sum(F.when(typ == "ball-carry", d).otherwise(zero)), 4),
        "xt_turnover_risk": F.round(exact_sum("xt_turnover_risk"), 4),
        **action_count_exprs(cat, typ, outcome_true, F.col("progression_x_m")),
    }
    return actions_silver.groupBy("match_id", "player_id").agg(*[e.alias(n) for n, e in aggs.items()])


def shot_totals(shots_silver: DataFrame, sav_excludes_blocked: bool = True) -> DataFrame:
    """Shots, goals, xG, xGOT and shooting added value per ``(match_id, player_id)``."""
    st = F.col("shot_type")
    sav = exact(F.col("xgot"), XG) - exact(F.col("xg"), XG)
    counted = (st.isNotNull() & (st != "block")) if sav_excludes_blocked else F.lit(True)
    return shots_silver.groupBy("match_id", "player_id").agg(
        F.count("*").alias("shots_total"),
        count_if(st == "goal").alias("goals_total"),
        _xg_sum(F.col("xg")).alias("xg_total"),
        _xg_sum(F.col("xgot")).alias("xgot_total"),
        F.round(F.sum(F.when(counted, sav).otherwise(F.lit(0).cast(XG))), 4).alias("sav_total"),
    )


def attach_to_spine(lineups_silver: DataFrame, totals: list[DataFrame], metrics: list[str]) -> DataFrame:
    """Keep every lineup row; add totals of its ``(match_id, player_id)``, 0 when none."""
    out = lineups_silver.select(*SILVER_LINEUP_COLUMNS)
    for t in totals:
        out = out.join(t, ["match_id", "player_id"], "left")
    filled = []
    for m in metrics:
        if m in DECIMAL_METRICS:
            filled.append(F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m))
        else:
            filled.append(F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m))
    return out.select(*SILVER_LINEUP_COLUMNS, *filled)


def player_match(lineups_silver: DataFrame, actions_silver: DataFrame, shots_silver: DataFrame) -> DataFrame:
    """One row per silver lineup row with its 25 action and shot metrics."""
    return attach_to_spine(
        lineups_silver, [action_totals(actions_silver), shot_totals(shots_silver)], PLAYER_MATCH_METRICS
    ).select(*PLAYER_MATCH_COLUMNS)


# ---------------------------------------------------------------- team-match

TEAM_SUMS = [
    # (team column, player-match column)
    ("goals_for", "goals_total"),
    ("shots_for", "shots_total"),
    ("xg_for", "xg_total"),
    ("xgot_for", "xgot_total"),
    ("sav_total", "sav_total"),
    ("xt_total", "xt_total"),
    ("xt_passes", "xt_passes"),
    ("xt_carries", "xt_carries"),
    ("xt_turnover_risk", "xt_turnover_risk"),
    ("passes_total", "passes_total"),
    ("passes_completed", "passes_completed"),
    ("prog_passes_total", "progressive_passes"),
    ("prog_carries_total", "progressive_carries"),
    ("crosses_total", "crosses_total"),
    ("crosses_completed", "crosses_completed"),
    ("key_passes_total", "key_passes"),
    ("assists_total", "assists_total"),
    ("dribbles_total", "dribbles_total"),
    ("dribbles_completed", "dribbles_completed"),
    ("recoveries_total", "recoveries"),
    ("interceptions_total", "interceptions"),
    ("tackles_total", "tackles_total"),
    ("tackles_won_total", "tackles_won"),
    ("clearances_total", "clearances"),
    ("blocks_total", "blocks"),
]

TEAM_MATCH_COLUMNS = [
    "round",
    "match_id",
    "team_name",
    "team_side",
    "opponent_name",
    "goals_for",
    "goals_against",
    "match_result",
    "xg_for",
    "xg_against",
    "xg_diff",
    "xgot_for",
    "xgot_against",
    "shots_for",
    "shots_against",
    "sav_total",
    "xt_total",
    "xt_passes",
    "xt_carries",
    "xt_turnover_risk",
    "xt_conceded",
    "passes_total",
    "passes_completed",
    "pass_accuracy_pct",
    "possession_proxy_pct",
    "prog_passes_total",
    "prog_carries_total",
    "crosses_total",
    "crosses_completed",
    "key_passes_total",
    "assists_total",
    "dribbles_total",
    "dribbles_completed",
    "recoveries_total",
    "interceptions_total",
    "tackles_total",
    "tackles_won_total",
    "clearances_total",
    "blocks_total",
]

TEAM_DECIMAL = {"xg_for", "xgot_for", "sav_total", "xt_total", "xt_passes", "xt_carries", "xt_turnover_risk"}


def team_totals(player_match_df: DataFrame, sums=TEAM_SUMS) -> DataFrame:
    keys = ["round", "match_id", "team_name", "team_side"]
    aggs = []
    for out, src in sums:
        if out in TEAM_DECIMAL:
            aggs.append(F.round(exact_sum(src, THREAT if out.startswith("xt") else XG), 4).alias(out))
        else:
            aggs.append(F.sum(src).cast("bigint").alias(out))
    return player_match_df.groupBy(*keys).agg(*aggs)


def team_match(player_match_df: DataFrame, pair_by: str = "team_side", with_risk: bool = True) -> DataFrame:
    """Team totals for and against, result, pass accuracy and possession proxy.

    The opponent is every group of the same match with a different
    ``pair_by`` value (``team_side``, or ``team_name`` for the earlier form).
    A team without an opponent gets NULL against-values and a draw.
    """
    sums = [s for s in TEAM_SUMS if with_risk or s[0] != "xt_turnover_risk"]
    t = team_totals(player_match_df, sums)
    opp = t.select(
        F.col("match_id").alias("_o_match"),
        F.col(pair_by).alias("_o_pair"),
        F.col("team_name").alias("opponent_name"),
        F.col("goals_for").alias("goals_against"),
        F.col("xg_for").alias("_xg_against"),
        F.col("xgot_for").alias("_xgot_against"),
        F.col("shots_for").alias("shots_against"),
        F.col("xt_total").alias("_xt_conceded"),
        F.col("passes_completed").alias("_opp_completed"),
    )
    j = t.join(opp, (F.col("match_id") == F.col("_o_match")) & (F.col(pair_by) != F.col("_o_pair")), "left")
    gf, ga = F.col("goals_for"), F.col("goals_against")
    pc = F.col("passes_completed")
    out = j.select(
        "*",
        F.when(gf > ga, "W").when(gf < ga, "L").otherwise("D").alias("match_result"),
        F.col("_xg_against").cast("double").alias("xg_against"),
        F.round(F.col("xg_for") - F.col("_xg_against"), 4).cast("double").alias("xg_diff"),
        F.col("_xgot_against").cast("double").alias("xgot_against"),
        F.col("_xt_conceded").cast("double").alias("xt_conceded"),
        round_double(safe_div(pc * F.lit(100.0), F.col("passes_total")), 1).alias("pass_accuracy_pct"),
        round_double(safe_div(pc * F.lit(100.0), pc + F.col("_opp_completed")), 1).alias("possession_proxy_pct"),
    )
    for c in TEAM_DECIMAL:
        if c in out.columns:
            out = out.withColumn(c, F.col(c).cast("double"))
    cols = [c for c in TEAM_MATCH_COLUMNS if with_risk or c != "xt_turnover_risk"]
    return out.select(*cols)


# ------------------------------------------------------------- player-season

SEASON_SUMS = [
    # (season column, player-match column, kind)
    ("xt_total", "xt_total", "xt"),
    ("xt_passes", "xt_passes", "xt"),
    ("xt_carries", "xt_carries", "xt"),
    ("xt_turnover_risk_total", "xt_turnover_risk", "xt"),
    ("prog_passes_total", "progressive_passes", "n"),
    ("prog_carries_total", "progressive_carries", "n"),
    ("passes_total", "passes_total", "n"),
    ("passes_completed", "passes_completed", "n"),
    ("crosses_total", "crosses_total", "n"),
    ("crosses_completed", "crosses_completed", "n"),
    ("key_passes_total", "key_passes", "n"),
    ("assists_total", "assists_total", "n"),
    ("dribbles_total", "dribbles_total", "n"),
    ("dribbles_completed", "dribbles_completed", "n"),
    ("recoveries_total", "recoveries", "n"),
    ("interceptions_total", "interceptions", "n"),
    ("tackles_total", "tackles_total", "n"),
    ("tackles_won_total", "tackles_won", "n"),
    ("clearances_total", "clearances", "n"),
    ("blocks_total", "blocks", "n"),
    ("shots_total", "shots_total", "n"),
    ("goals_total", "goals_total", "n"),
    ("xg_total", "xg_total", "xg"),
    ("xgot_total", "xgot_total", "xg"),
    ("sav_total", "sav_total", "xg"),
]

# (p90 column, season total, digits)
SEASON_P90 = [
    ("xt_p90", "xt_total", 4),
    ("xt_passes_p90", "xt_passes", 4),
    ("xt_carries_p90", "xt_carries", 4),
    ("xt_turnover_risk_p90", "xt_turnover_risk_total", 4),
    ("xg_p90", "xg_total", 4),
    ("prog_passes_p90", "prog_passes_total", 2),
    ("prog_carries_p90", "prog_carries_total", 2),
    ("passes_p90", "passes_total", 2),
    ("key_passes_p90", "key_passes_total", 2),
    ("assists_p90", "assists_total", 2),
    ("dribbles_p90", "dribbles_total", 2),
    ("recoveries_p90", "recoveries_total", 2),
    ("interceptions_p90", "interceptions_total", 2),
    ("tackles_won_p90", "tackles_won_total", 2),
    ("clearances_p90", "clearances_total", 2),
    ("shots_p90", "shots_total", 2),
    ("goals_p90", "goals_total", 2),
]

SEASON_RATIOS = [
    "pass_accuracy_pct",
    "cross_accuracy_pct",
    "dribble_success_pct",
    "tackle_success_pct",
    "sav_per_shot",
    "finishing_skill_total",
    "risk_reward_ratio",
]

PARTICIPATION = ["total_minutes", "matches_played", "matches_started", "sub_appearances", "avg_minutes_per_match"]

SEASON_TOTAL_COLUMNS = [s[0] for s in SEASON_SUMS]

PLAYER_SEASON_COLUMNS = (
    ["player_id", "player_name", "team_name", "position"]
    + PARTICIPATION
    + SEASON_TOTAL_COLUMNS
    + SEASON_RATIOS
    + [p[0] for p in SEASON_P90]
)


def latest_non_null(value: str) -> Column:
    """Value from the row with the highest ``(round, match_id)`` where it is not
    NULL; rows tied on that key give the highest value, so reruns agree."""
    v = F.col(value)
    return F.max_by(v, F.when(v.isNotNull(), F.struct("round", "match_id", v)))


def season_sum(source: str, kind: str) -> Column:
    """Sum of a player-match metric: whole numbers as they are, threat and xG as exact decimals."""
    if kind == "n":
        return F.sum(source).cast("bigint")
    return exact_sum(source, THREAT if kind == "xt" else XG)


def season_aggregates() -> list[Column]:
    minutes = F.col("minutes_played")
    aggs = [
        F.sum(minutes).cast("bigint").alias("total_minutes"),
        F.countDistinct("match_id").alias("matches_played"),
        count_if(F.col("is_starter") == F.lit(True)).alias("matches_started"),
        count_if((F.col("is_starter") == F.lit(False)) & (minutes > 0)).alias("sub_appearances"),
        round_double(F.avg(minutes), 1).alias("avg_minutes_per_match"),
    ]
    for out, src, kind in SEASON_SUMS:
        total = season_sum(src, kind)
        aggs.append((total if kind == "n" else F.round(total, 4)).alias(out))
    return aggs


def season_ratios_and_rates(df: DataFrame) -> DataFrame:
    """Ratios and per-90 rates from season totals (decimal totals become doubles here)."""
    c = F.col

    def pct(num: str, den: str) -> Column:
        return round_double(safe_div(c(num) * F.lit(100.0), c(den)), 1)

    ratios = {
        "pass_accuracy_pct": pct("passes_completed", "passes_total"),
        "cross_accuracy_pct": pct("crosses_completed", "crosses_total"),
        "dribble_success_pct": pct("dribbles_completed", "dribbles_total"),
        "tackle_success_pct": pct("tackles_won_total", "tackles_total"),
        "sav_per_shot": round_double(safe_div("sav_total", "shots_total"), 4),
        "finishing_skill_total": round_decimal(c("goals_total").cast(COUNT) - c("xg_total"), 2),
        "risk_reward_ratio": round_double(safe_div("xt_total", "xt_turnover_risk_total"), 2),
    }
    rates = {p: round_double(per_90(src, "total_minutes"), d) for p, src, d in SEASON_P90}
    out = df.withColumns({**ratios, **rates})
    return out.withColumns({s[0]: c(s[0]).cast("double") for s in SEASON_SUMS if s[2] != "n"})


def player_season(player_match_df: DataFrame, scope: list[str] = ()) -> DataFrame:
    """Season table per ``(player_id, position)`` plus a ``TOTAL`` row per player.

    Both grains come from one scan: each player-match row is emitted once for
    its position and once for the player's total (a grouping set), and a flag
    keeps a real NULL position apart from the total.  ``scope`` columns (for
    example a competition) split every grouping further.
    """
    scope = list(scope)
    both = player_match_df.withColumn(
        "_g",
        F.explode(
            F.array(
                F.struct(F.col("position").alias("pos"), F.lit(False).alias("total")),
                F.struct(F.lit("TOTAL").alias("pos"), F.lit(True).alias("total")),
            )
        ),
    )
    agg = both.groupBy(
        *scope, "player_id", F.col("_g.pos").alias("position"), F.col("_g.total").alias("_is_total")
    ).agg(
        latest_non_null("player_name").alias("player_name"),
        latest_non_null("team_name").alias("team_name"),
        *season_aggregates(),
    )
    return season_ratios_and_rates(agg).select(*scope, *PLAYER_SEASON_COLUMNS)


def player_stints(player_match_df: DataFrame, scope: list[str] = ()) -> DataFrame:
    """Season table per ``(player_id, player_name, team_name, position)`` stint;
    a player who changed team or position has one row per stint.  ``scope``
    columns split every stint further."""
    agg = player_match_df.groupBy(*scope, "player_id", "player_name", "team_name", "position").agg(*season_aggregates())
    return season_ratios_and_rates(agg).select(*scope, *PLAYER_SEASON_COLUMNS)


def player_stints_first_form(player_match_df: DataFrame) -> DataFrame:
    """The first form of the stint table: pass accuracy at 2 dp and xGOT and
    SAV per 90 at 4 dp."""
    agg = player_match_df.groupBy("player_id", "player_name", "team_name", "position").agg(
        F.sum("minutes_played").cast("bigint").alias("total_minutes"),
        F.sum("passes_completed").alias("_pc"),
        F.sum("passes_total").alias("_pt"),
        F.sum(exact(F.col("xgot_total"), XG)).alias("_xgot"),
        F.sum(exact(F.col("sav_total"), XG)).alias("_sav"),
    )
    return agg.select(
        "player_id",
        "player_name",
        "team_name",
        "position",
        "total_minutes",
        round_double(safe_div(F.col("_pc") * F.lit(100.0), F.col("_pt")), 2).alias("pass_accuracy_pct"),
        round_double(per_90("_xgot", "total_minutes"), 4).alias("xgot_p90"),
        round_double(per_90("_sav", "total_minutes"), 4).alias("sav_p90"),
    )


# ------------------------------------------------------------------ scouting

# (percentile column, ranked season column); ascending ranks within a cohort.
SCOUTING_METRICS = [
    ("pct_xt", "xt_p90"),
    ("pct_prog_passes", "prog_passes_p90"),
    ("pct_passes_vol", "passes_p90"),
    ("pct_pass_acc", "pass_accuracy_pct"),
    ("pct_key_passes", "key_passes_p90"),
    ("pct_dribbles", "dribbles_p90"),
    ("pct_recoveries", "recoveries_p90"),
    ("pct_interceptions", "interceptions_p90"),
    ("pct_tackles_won", "tackles_won_p90"),
    ("pct_clearances", "clearances_p90"),
    ("pct_shots", "shots_p90"),
    ("pct_xg", "xg_p90"),
    ("pct_decision_making", "risk_reward_ratio"),
    ("pct_sav_quality", "sav_per_shot"),
]

SCOUTING_COLUMNS = PLAYER_SEASON_COLUMNS + [m[0] for m in SCOUTING_METRICS]

SCOUTING_MIN_MINUTES = 180


def scouting_metric_exprs(names: list[str] | None = None) -> dict[str, tuple[Column, Column]]:
    out = {}
    for pct, src in SCOUTING_METRICS:
        if names is not None and pct not in names:
            continue
        v = F.col(src)
        include = F.lit(True)
        if pct == "pct_decision_making":
            v = F.coalesce(v, F.lit(0.0))
        if pct == "pct_sav_quality":
            include = F.col("shots_total") > 0
        out[pct] = (v, include)
    return out


def qualify(
    season: DataFrame, min_minutes: int = SCOUTING_MIN_MINUTES, exclude=("G", "TOTAL"), keep_null_position=False
) -> DataFrame:
    """Rows with enough minutes and a non-excluded position; a NULL position
    is dropped unless ``keep_null_position`` (then it is a cohort of its own)."""
    pos = F.col("position")
    ok = ~F.coalesce(pos.isin(*exclude), F.lit(False)) if exclude else F.lit(True)
    if not keep_null_position:
        ok = ok & pos.isNotNull()
    return season.filter((F.col("total_minutes") >= min_minutes) & ok)


def scouting_percentiles(
    season: DataFrame,
    key: list[str] = ("player_id", "position"),
    cohort: list[str] = ("position",),
    min_minutes: int | None = SCOUTING_MIN_MINUTES,
    exclude=("G", "TOTAL"),
    metrics: list[str] | None = None,
    keep_null_position: bool = False,
) -> DataFrame:
    """Percentile ranks of 14 metrics among positional peers.  The shooting
    quality rank only covers players with a shot; others get NULL.

    ``cohort`` may add scope columns (a competition), ``min_minutes=None`` skips
    qualification, and ``metrics`` limits the ranked columns.
    """
    key, cohort = list(key), list(cohort)
    q = qualify(season, min_minutes, exclude, keep_null_position) if min_minutes is not None else season
    # The qualified rows (one per player and position) feed the ranks and the
    # final join; materializing them once keeps the whole season chain from
    # running once per branch.
    q = cut_lineage(q)
    ids = list(dict.fromkeys(key + cohort))
    exprs = scouting_metric_exprs(metrics)
    ranks = percent_ranks_masked(q, [k for k in key if k not in cohort], cohort, exprs)
    ranks = ranks.select(*[F.col(c).alias(f"_r_{c}") for c in ids], *exprs)
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in ids]
    return q.join(ranks, cond, "inner").select(*q.columns, *exprs)


STINT_KEY = ["player_id", "player_name", "team_name", "position"]

# The metrics of the stint form: the positional ranks without decision making.
STINT_METRICS = [m for m, _ in SCOUTING_METRICS if m != "pct_decision_making"]


def stint_percentiles(stints: DataFrame, min_minutes: int = SCOUTING_MIN_MINUTES) -> DataFrame:
    """Percentile ranks over per-stint season rows, goalkeepers included and a
    NULL position a cohort of its own; one row per stint."""
    return scouting_percentiles(
        stints, key=STINT_KEY, cohort=["position"], min_minutes=min_minutes, exclude=(),
        metrics=STINT_METRICS, keep_null_position=True,
    )


# Output order of the stored gold tables: (sort key, descending?).
TABLE_ORDER = {
    "team_match_gold": [("round", False), ("match_id", False), ("team_side", True)],
    "player_season_gold": [("player_id", False), ("position", False)],
    "scouting_percentiles_gold": [("position", False), ("pct_xt", True)],
    "xt_profile": [("xt_p90", True)],
    "finishing_profile": [("finishing_skill_total", True)],
    "player_stints": [("total_minutes", True)],
}


def ordered(df: DataFrame, table: str) -> DataFrame:
    """The table's presentation order, NULLs last in both directions.  A global
    sort is a range shuffle; use it for reports, not for stored tables."""
    keys = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in TABLE_ORDER[table]]
    return df.orderBy(*keys)


# DuckDB statements of the gold tables over views named after the stored
# tables; tests compare the Spark builders with them.
def _count(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"


_PM_COUNTS = {
    "passes_total": "event_category = 'passes'",
    "passes_completed": "event_category = 'passes' AND outcome IS TRUE",
    "crosses_total": "event_action_type = 'cross'",
    "crosses_completed": "event_action_type = 'cross' AND outcome IS TRUE",
    "key_passes": "keypass IS TRUE",
    "assists_total": "is_assist IS TRUE",
    "progressive_passes": "event_category = 'passes' AND progression_x_m >= 9.14",
    "progressive_carries": "event_action_type = 'ball-carry' AND progression_x_m >= 9.14",
    "dribbles_total": "event_action_type = 'dribble'",
    "dribbles_completed": "event_action_type = 'dribble' AND outcome IS TRUE",
    "tackles_total": "event_action_type = 'tackle'",
    "tackles_won": "event_action_type = 'tackle' AND outcome IS TRUE",
    "recoveries": "event_action_type = 'ball-recovery'",
    "interceptions": "event_action_type = 'interception'",
    "clearances": "event_action_type = 'clearance'",
    "blocks": "event_action_type = 'block'",
}


def _player_match_cte(silver_cte: str) -> str:
    counts = ",\n".join(f"        {_count(c)} AS {n}" for n, c in _PM_COUNTS.items())
    filled = ",\n".join(f"        coalesce(e.{n}, 0) AS {n}" for n in _PM_COUNTS)
    return f"""{silver_cte},
{SILVER_SHOTS_CTE.strip()},
pm_actions AS (
    SELECT match_id, player_id,
        round(sum(CAST(xt_delta AS DECIMAL(9,5))), 4) AS xt_total,
        round(sum(CASE WHEN event_category = 'passes' THEN CAST(xt_delta AS DECIMAL(9,5)) ELSE 0 END), 4) AS xt_passes,
        round(sum(CASE WHEN event_action_type = 'ball-carry' THEN CAST(xt_delta AS DECIMAL(9,5)) ELSE 0 END), 4) AS xt_carries,
        round(sum(CAST(xt_turnover_risk AS DECIMAL(9,5))), 4) AS xt_turnover_risk,
{counts}
    FROM silver_actions GROUP BY match_id, player_id
),
pm_shots AS (
    SELECT match_id, player_id, count(*) AS shots_total, {_count("shot_type = 'goal'")} AS goals_total,
        round(sum(CAST(xg AS DECIMAL(12,8))), 4) AS xg_total,
        round(sum(CAST(xgot AS DECIMAL(12,8))), 4) AS xgot_total,
        round(sum(CASE WHEN shot_type IS NOT NULL AND shot_type <> 'block'
                       THEN CAST(xgot AS DECIMAL(12,8)) - CAST(xg AS DECIMAL(12,8)) ELSE 0 END), 4) AS sav_total
    FROM silver_shots GROUP BY match_id, player_id
),
player_match_gold AS (
    SELECT s.round, s.match_id, s.team_side, s.player_id, s.player_name, s.position, s.is_starter,
        s.minutes_played, s.team_name,
        CAST(coalesce(e.xt_total, 0) AS DOUBLE) AS xt_total,
        CAST(coalesce(e.xt_passes, 0) AS DOUBLE) AS xt_passes,
        CAST(coalesce(e.xt_carries, 0) AS DOUBLE) AS xt_carries,
        CAST(coalesce(e.xt_turnover_risk, 0) AS DOUBLE) AS xt_turnover_risk,
{filled},
        coalesce(x.shots_total, 0) AS shots_total, coalesce(x.goals_total, 0) AS goals_total,
        CAST(coalesce(x.xg_total, 0) AS DOUBLE) AS xg_total,
        CAST(coalesce(x.xgot_total, 0) AS DOUBLE) AS xgot_total,
        CAST(coalesce(x.sav_total, 0) AS DOUBLE) AS sav_total
    FROM silver_lineups s
    LEFT JOIN pm_actions e ON s.match_id = e.match_id AND s.player_id = e.player_id
    LEFT JOIN pm_shots x ON s.match_id = x.match_id AND s.player_id = x.player_id
)"""


PLAYER_MATCH_CTE = _player_match_cte(SILVER_ACTIONS_CTE)
PLAYER_MATCH_GOLD_SQL = f"WITH {PLAYER_MATCH_CTE} SELECT * FROM player_match_gold"


def _team_match_sql(pair_by: str = "team_side", with_risk: bool = True) -> str:
    sums = []
    for out, src in TEAM_SUMS:
        if out == "xt_turnover_risk" and not with_risk:
            continue
        if out in TEAM_DECIMAL:
            dt = "DECIMAL(9,5)" if out.startswith("xt") else "DECIMAL(12,8)"
            sums.append(f"round(sum(CAST({src} AS {dt})), 4) AS {out}")
        else:
            sums.append(f"CAST(sum({src}) AS BIGINT) AS {out}")
    cols = []
    for c in TEAM_MATCH_COLUMNS:
        if c == "xt_turnover_risk" and not with_risk:
            continue
        cols.append(
            {
                "opponent_name": "o.team_name AS opponent_name",
                "goals_against": "o.goals_for AS goals_against",
                "match_result": "CASE WHEN t.goals_for > o.goals_for THEN 'W' WHEN t.goals_for < o.goals_for "
                "THEN 'L' ELSE 'D' END AS match_result",
                "xg_against": "CAST(o.xg_for AS DOUBLE) AS xg_against",
                "xg_diff": "CAST(round(t.xg_for - o.xg_for, 4) AS DOUBLE) AS xg_diff",
                "xgot_against": "CAST(o.xgot_for AS DOUBLE) AS xgot_against",
                "shots_against": "o.shots_for AS shots_against",
                "xt_conceded": "CAST(o.xt_total AS DOUBLE) AS xt_conceded",
                "pass_accuracy_pct": "CAST(round(CAST(t.passes_completed * 100.0 / nullif(t.passes_total, 0) "
                "AS DECIMAL(38,12)), 1) AS DOUBLE) AS pass_accuracy_pct",
                "possession_proxy_pct": "CAST(round(CAST(t.passes_completed * 100.0 / "
                "nullif(t.passes_completed + o.passes_completed, 0) AS DECIMAL(38,12)), 1) AS DOUBLE) "
                "AS possession_proxy_pct",
            }.get(c, f"CAST(t.{c} AS DOUBLE) AS {c}" if c in TEAM_DECIMAL else f"t.{c}")
        )
    return f"""WITH {PLAYER_MATCH_CTE},
team_raw AS (
    SELECT round, match_id, team_name, team_side, {", ".join(sums)}
    FROM player_match_gold GROUP BY round, match_id, team_name, team_side
)
SELECT {", ".join(cols)}
FROM team_raw t LEFT JOIN team_raw o ON t.match_id = o.match_id AND t.{pair_by} <> o.{pair_by}"""


TEAM_MATCH_GOLD_SQL = _team_match_sql()
TEAM_MATCH_BY_NAME_SQL = _team_match_sql("team_name", with_risk=False)


def _r(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), {digits}) AS DOUBLE)"


def _season_select(source: str, group_keys: str, name_cols: str) -> str:
    """Season aggregates of ``source`` grouped by ``group_keys``."""
    sums = []
    for out, src, kind in SEASON_SUMS:
        if kind == "n":
            sums.append(f"CAST(sum({src}) AS BIGINT) AS {out}")
        else:
            dt = "DECIMAL(9,5)" if kind == "xt" else "DECIMAL(12,8)"
            sums.append(f"round(sum(CAST({src} AS {dt})), 4) AS {out}")
    return f"""SELECT {name_cols},
        CAST(sum(minutes_played) AS BIGINT) AS total_minutes,
        count(DISTINCT match_id) AS matches_played,
        count(*) FILTER (WHERE is_starter IS TRUE) AS matches_started,
        count(*) FILTER (WHERE is_starter IS FALSE AND minutes_played > 0) AS sub_appearances,
        {_r("avg(minutes_played)", 1)} AS avg_minutes_per_match,
        {", ".join(sums)}
    FROM {source} GROUP BY {group_keys}"""


def _season_finish(source: str, scope: str = "") -> str:
    def pct(a: str, b: str) -> str:
        return _r(f"{a} * 100.0 / nullif({b}, 0)", 1)

    p90 = ", ".join(
        f"{_r(f'CAST({src} AS DOUBLE) / nullif(total_minutes, 0) * 90.0', d)} AS {name}" for name, src, d in SEASON_P90
    )
    totals = ", ".join(
        f"CAST({s[0]} AS DOUBLE) AS {s[0]}" if s[2] != "n" else s[0] for s in SEASON_SUMS
    )
    return f"""SELECT {scope}player_id, player_name, team_name, position, total_minutes, matches_played, matches_started,
        sub_appearances, avg_minutes_per_match, {totals},
        {pct("passes_completed", "passes_total")} AS pass_accuracy_pct,
        {pct("crosses_completed", "crosses_total")} AS cross_accuracy_pct,
        {pct("dribbles_completed", "dribbles_total")} AS dribble_success_pct,
        {pct("tackles_won_total", "tackles_total")} AS tackle_success_pct,
        {_r("CAST(sav_total AS DOUBLE) / nullif(shots_total, 0)", 4)} AS sav_per_shot,
        CAST(round(goals_total - xg_total, 2) AS DOUBLE) AS finishing_skill_total,
        {_r("CAST(xt_total AS DOUBLE) / nullif(CAST(xt_turnover_risk_total AS DOUBLE), 0)", 2)} AS risk_reward_ratio,
        {p90}
    FROM {source}"""


_LATEST = """arg_max(player_name, struct_pack(r := coalesce(CAST(round AS BIGINT), -9223372036854775807), m := match_id, v := player_name)) FILTER (WHERE player_name IS NOT NULL)
            AS player_name,
        arg_max(team_name, struct_pack(r := coalesce(CAST(round AS BIGINT), -9223372036854775807), m := match_id, v := team_name)) FILTER (WHERE team_name IS NOT NULL)
            AS team_name"""

PLAYER_SEASON_GOLD_SQL = f"""WITH {PLAYER_MATCH_CTE},
season_raw AS (
    {_season_select("player_match_gold", "player_id, position", "player_id, position, " + _LATEST)}
    UNION ALL
    {_season_select("player_match_gold", "player_id", "player_id, 'TOTAL' AS position, " + _LATEST)}
)
{_season_finish("season_raw")}"""

PLAYER_STINTS_SQL = f"""WITH {PLAYER_MATCH_CTE},
season_raw AS (
    {_season_select("player_match_gold", "player_id, player_name, team_name, position",
                    "player_id, player_name, team_name, position")}
)
{_season_finish("season_raw")}"""


_COMPETITION_SEASON_CTE = f"""{PLAYER_MATCH_CTE},
pm_scoped AS (
    SELECT p.*, c.tournament_id, c.season_id FROM player_match_gold p JOIN latest_calendar c ON p.match_id = c.match_id
),
season_raw AS (
    {_season_select("pm_scoped", "tournament_id, season_id, player_id, position",
                    "tournament_id, season_id, player_id, position, " + _LATEST)}
    UNION ALL
    {_season_select("pm_scoped", "tournament_id, season_id, player_id",
                    "tournament_id, season_id, player_id, 'TOTAL' AS position, " + _LATEST)}
),
season AS ({_season_finish("season_raw", "tournament_id, season_id, ")})"""

COMPETITION_PLAYER_SEASON_SQL = f"""WITH {_COMPETITION_SEASON_CTE}
SELECT tournament_id, season_id, player_id, position, player_name, team_name, total_minutes, xt_total, xt_p90,
       xg_p90, pass_accuracy_pct
FROM season"""


def _pct(order_expr: str, cohort: str = "position") -> str:
    return _r(f"percent_rank() OVER (PARTITION BY {cohort} ORDER BY {order_expr} ASC NULLS LAST) * 100.0", 1)


SCOUTING_PERCENTILES_SQL = f"""{PLAYER_SEASON_GOLD_SQL.replace("WITH ", "WITH season_gold AS (WITH ", 1)}),
qualified AS (
    SELECT * FROM season_gold
    WHERE total_minutes >= {SCOUTING_MIN_MINUTES} AND position IS NOT NULL AND position NOT IN ('G', 'TOTAL')
),
general AS (
    SELECT *, {", ".join(
        f"{_pct('coalesce(risk_reward_ratio, 0.0)' if pct == 'pct_decision_making' else src)} AS {pct}"
        for pct, src in SCOUTING_METRICS if pct != "pct_sav_quality")}
    FROM qualified
),
shooters AS (
    SELECT player_id AS s_player_id, position AS s_position, {_pct("sav_per_shot")} AS pct_sav_quality
    FROM qualified WHERE shots_total > 0
)
SELECT g.*, s.pct_sav_quality FROM general g
LEFT JOIN shooters s ON g.player_id = s.s_player_id AND g.position = s.s_position"""


STINT_PERCENTILES_SQL = f"""{PLAYER_STINTS_SQL.replace("WITH ", "WITH stints AS (WITH ", 1)}),
qualified AS (SELECT * FROM stints WHERE total_minutes >= {SCOUTING_MIN_MINUTES}),
general AS (
    SELECT *, {", ".join(f"{_pct(src)} AS {pct}" for pct, src in SCOUTING_METRICS
                         if pct in STINT_METRICS and pct != "pct_sav_quality")}
    FROM qualified
),
shooters AS (
    SELECT player_id AS s1, player_name AS s2, team_name AS s3, position AS s4, {_pct("sav_per_shot")} AS pct_sav_quality
    FROM qualified WHERE shots_total > 0
)
SELECT g.*, s.pct_sav_quality FROM general g
LEFT JOIN shooters s ON g.player_id = s.s1 AND g.player_name IS NOT DISTINCT FROM s.s2
    AND g.team_name IS NOT DISTINCT FROM s.s3 AND g.position IS NOT DISTINCT FROM s.s4"""


_COMPETITION_COHORT = "tournament_id, season_id, position"

COMPETITION_SCOUTING_PERCENTILES_SQL = f"""WITH {_COMPETITION_SEASON_CTE},
qualified AS (
    SELECT * FROM season
    WHERE total_minutes >= {SCOUTING_MIN_MINUTES} AND position IS NOT NULL AND position NOT IN ('G', 'TOTAL')
),
general AS (
    SELECT tournament_id, season_id, player_id, position,
           {_pct("xt_p90", _COMPETITION_COHORT)} AS pct_xt,
           {_pct("xg_p90", _COMPETITION_COHORT)} AS pct_xg,
           {_pct("pass_accuracy_pct", _COMPETITION_COHORT)} AS pct_pass_acc
    FROM qualified
),
shooters AS (
    SELECT tournament_id AS s_t, season_id AS s_s, player_id AS s_p, position AS s_pos,
           {_pct("sav_per_shot", _COMPETITION_COHORT)} AS pct_sav_quality
    FROM qualified WHERE shots_total > 0
)
SELECT g.*, s.pct_sav_quality FROM general g
LEFT JOIN shooters s ON g.tournament_id = s.s_t AND g.season_id = s.s_s AND g.player_id = s.s_p
    AND g.position = s.s_pos"""


def _count_of(sql: str) -> str:
    """A scalar subquery counting the rows of ``sql``."""
    return f"(SELECT count(*) FROM ({sql}))"


BUILD_SILVER_SQL = f"""SELECT 'silver_lineups' AS table_name, {_count_of(silver.SILVER_LINEUPS_SQL)} AS row_count
UNION ALL SELECT 'silver_shots', {_count_of(silver.SILVER_SHOTS_SQL)}
UNION ALL SELECT 'silver_actions', {_count_of(silver.SILVER_ACTIONS_SQL)}"""

BUILD_GOLD_SQL = f"""SELECT 'player_match_gold' AS table_name, {_count_of(PLAYER_MATCH_GOLD_SQL)} AS row_count
UNION ALL SELECT 'team_match_gold', {_count_of(TEAM_MATCH_GOLD_SQL)}
UNION ALL SELECT 'player_season_gold', {_count_of(PLAYER_SEASON_GOLD_SQL)}
UNION ALL SELECT 'scouting_percentiles_gold', {_count_of(SCOUTING_PERCENTILES_SQL)}"""
