"""Second action-valuation model and the player profiles built on it.

Every action gets a signed origin-to-end threat and an adjusted value that
weighs each action type (long balls, crosses, dribbles, defensive actions).
The model is one ``when`` chain in decimals, so it stays in generated code and
its values are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from touchline.functions.columns import COUNT, XG, count_if, exact, per_90, round_double, safe_div
from touchline.functions.lineage import cut_lineage
from touchline.functions.threat import PITCH_LENGTH_M, metres
from touchline.operators.gold import (
    ACTION_COUNT_METRICS,
    PLAYER_MATCH_COLUMNS,
    action_count_exprs,
    attach_to_spine,
    shot_totals,
)
from touchline.operators.ranking import exact_quantiles, rank_counts, value_counts

ADJUSTED = DecimalType(12, 7)

# Weights of the adjusted model: (name, value).
WEIGHTS = {
    "failed_long_pass": "0.70",
    "cross": "0.75",
    "long_pass_bonus": "1.15",
    "dribble_won": "0.20",
    "interception": "0.50",
    "recovery": "0.35",
    "tackle": "0.25",
}
LONG_FAILED_GAIN_M = 20.0
LONG_BONUS_GAIN_M = 25.0

VALUED_COLUMNS = [
    "match_id",
    "player_id",
    "event_category",
    "event_action_type",
    "outcome",
    "is_long_ball",
    "xt_origin_value",
    "xt_end_value",
    "xt_delta_signed",
    "xt_delta_adjusted",
]


def unrounded_gain() -> Column:
    """Signed x progression in metres, unrounded; NULL when an end is missing."""
    return metres("pass_end_coordinates.x", PITCH_LENGTH_M) - metres("player_coordinates.x", PITCH_LENGTH_M)


def value_rules(o: Column, d: Column, has_end: Column, gain: Column, weights=None) -> dict[str, tuple[Column, Column, Column]]:
    """The rules of the adjusted model by name: condition, threat that is
    weighted, and signed weight.  The first rule that matches values an action;
    without one it is worth 0."""
    w = {k: F.lit(v).cast("decimal(4,2)") for k, v in (weights or WEIGHTS).items()}
    one = F.lit(1).cast("decimal(4,2)")
    cat, typ = F.col("event_category"), F.col("event_action_type")
    won = F.coalesce(F.col("outcome"), F.lit(False))
    long_ball = F.coalesce(F.col("is_long_ball"), F.lit(False))
    far = F.coalesce(gain > LONG_FAILED_GAIN_M, F.lit(False))
    very_far = F.coalesce(gain > LONG_BONUS_GAIN_M, F.lit(False))
    failed = ~won | ~has_end
    passed, defensive = cat == "passes", cat == "defensive"
    return {
        "pass_lost_long": (passed & failed & (long_ball | far), o, -w["failed_long_pass"]),
        "pass_lost": (passed & failed, o, -one),
        "pass_back": (passed & (d <= 0), d, one),
        "cross": (passed & (typ == "cross"), d, w["cross"]),
        "pass_long": (passed & long_ball & very_far, d, w["long_pass_bonus"]),
        "pass": (passed, d, one),
        "carry": (typ == "ball-carry", d, one),
        "dribble_won": ((typ == "dribble") & won, o, w["dribble_won"]),
        "dribble_lost": (typ == "dribble", o, -one),
        "interception": (defensive & (typ == "interception"), o, w["interception"]),
        "ball_recovery": (defensive & (typ == "ball-recovery"), o, w["recovery"]),
        "tackle_won": (defensive & (typ == "tackle") & won, o, w["tackle"]),
        "tackle_lost": (defensive & (typ == "tackle"), o, -w["tackle"]),
    }


def first_match(rules: dict[str, tuple[Column, Column]]) -> Column:
    """The value of the first rule whose condition holds; NULL if none does."""
    found = F.when(F.lit(False), F.lit(None))
    for condition, value in rules.values():
        found = found.when(condition, value)
    return found


def adjusted_value(o: Column, d: Column, has_end: Column, gain: Column, weights=None) -> Column:
    """The adjusted threat of one action; the first matching rule wins."""
    rules = value_rules(o, d, has_end, gain, weights)
    value = first_match({name: (condition, base * weight) for name, (condition, base, weight) in rules.items()})
    return F.coalesce(value, F.lit(0)).cast(ADJUSTED)


def with_adjusted(actions_silver: DataFrame, weights=None) -> DataFrame:
    """Add origin and end values (0 when unknown), the signed difference and
    the adjusted value, as exact decimals (``_o``, ``_e``, ``_d``, ``_adj``)."""
    zero = F.lit(0).cast("decimal(9,5)")
    o = F.coalesce(exact("xt_origin"), zero)
    e = F.coalesce(exact("xt_end"), zero)
    staged = actions_silver.withColumns({"_o": o, "_e": e, "_d": e - o, "_gain": unrounded_gain()})
    return staged.withColumn(
        "_adj", adjusted_value(F.col("_o"), F.col("_d"), F.col("xt_end").isNotNull(), F.col("_gain"), weights)
    )


def valued_actions(actions_silver: DataFrame, weights=None) -> DataFrame:
    """Every action with its origin and end value, signed and adjusted threat."""
    v = with_adjusted(actions_silver, weights)
    return v.select(
        "match_id",
        "player_id",
        "event_category",
        "event_action_type",
        "outcome",
        "is_long_ball",
        F.col("_o").cast("double").alias("xt_origin_value"),
        F.col("_e").cast("double").alias("xt_end_value"),
        F.col("_d").cast("double").alias("xt_delta_signed"),
        F.col("_adj").cast("double").alias("xt_delta_adjusted"),
    )


def modal_position(lineups: DataFrame) -> DataFrame:
    """Most frequent non-NULL position per player; ties go to the lowest value."""
    counts = lineups.filter(F.col("position").isNotNull()).groupBy("player_id", "position").agg(
        F.count("*").alias("_n")
    )
    return counts.groupBy("player_id").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("position").alias("p")))["p"].alias("position")
    )


def squad_profile(lineups: DataFrame, distinct_matches: bool = False) -> DataFrame:
    """Per player over all lineup rows: latest name, modal position, call-ups,
    starts and minutes.  With ``distinct_matches``, a lineup that is stored
    twice counts as one call-up."""
    name = F.col("player_name")
    agg = lineups.groupBy("player_id").agg(
        F.max_by(name, F.when(name.isNotNull(), F.struct("round", "match_id", name))).alias("player_name"),
        (F.count_distinct("match_id") if distinct_matches else F.count("*")).alias("matches_called"),
        count_if(F.col("is_starter") == F.lit(True)).alias("starts"),
        F.coalesce(F.sum("minutes_played"), F.lit(0)).cast("bigint").alias("total_minutes"),
    )
    return agg.join(modal_position(lineups), "player_id", "left").select(
        "player_id", "player_name", "position", "matches_called", "starts", "total_minutes"
    )


XT_FAMILIES = [
    # (family, column tested, value it must equal, name of the count)
    ("pass", "event_category", "passes", "passes"),
    ("carry", "event_action_type", "ball-carry", "carries"),
    ("dribble", "event_action_type", "dribble", "dribbles"),
    ("defensive", "event_category", "defensive", "defensive"),
]

XT_PROFILE_COLUMNS = [
    "player_id",
    "player_name",
    "matches_called",
    "starter",
    "total_minutes",
    "position",
    "xt_pass_total",
    "xt_pass_p90",
    "xt_carry_total",
    "xt_carry_p90",
    "xt_dribble_total",
    "xt_dribble_p90",
    "xt_defensive_total",
    "xt_defensive_p90",
    "xt_total",
    "xt_p90",
    "passes_total",
    "passes_p90",
    "carries_total",
    "carries_p90",
    "dribbles_total",
    "dribbles_p90",
    "defensive_total",
    "defensive_p90",
]


def xt_profile(valued: DataFrame, lineups: DataFrame, min_minutes: int = 90) -> DataFrame:
    """Adjusted threat totals and unrounded per-90 rates by action family, for
    outfield players with at least ``min_minutes``."""
    adj = exact("xt_delta_adjusted", ADJUSTED)
    zero = F.lit(0).cast(ADJUSTED)
    aggs = []
    for fam, column, value, count_name in XT_FAMILIES:
        test = F.col(column) == value
        aggs.append(F.sum(F.when(test, adj).otherwise(zero)).alias(f"xt_{fam}_total"))
        aggs.append(count_if(test).alias(f"{count_name}_total"))
    aggs.append(F.sum(adj).alias("xt_total"))
    totals = valued.groupBy("player_id").agg(*aggs)
    prof = squad_profile(lineups, distinct_matches=True).withColumnRenamed("starts", "starter")
    j = prof.join(totals, "player_id", "left")
    out = j
    for fam, _, _, count_name in XT_FAMILIES:
        out = out.withColumn(f"xt_{fam}_total", F.coalesce(F.col(f"xt_{fam}_total").cast("double"), F.lit(0.0)))
        out = out.withColumn(f"{count_name}_total", F.coalesce(F.col(f"{count_name}_total"), F.lit(0)))
    out = out.withColumn("xt_total", F.coalesce(F.col("xt_total").cast("double"), F.lit(0.0)))
    rates = {}
    for name in ["xt_pass", "xt_carry", "xt_dribble", "xt_defensive", "xt", "passes", "carries", "dribbles", "defensive"]:
        rates[f"{name}_p90"] = F.coalesce(per_90(f"{name}_total", "total_minutes"), F.lit(0.0))
    out = out.withColumns(rates)
    return out.filter((F.col("total_minutes") >= min_minutes) & ~F.col("position").eqNullSafe("G")).select(
        *XT_PROFILE_COLUMNS
    )


FINISHING_COLUMNS = [
    "player_id",
    "player_name",
    "position",
    "matches_called",
    "starts",
    "total_minutes",
    "sav_per_shot",
    "shots_total",
    "shots_p90",
    "goals_total",
    "goals_p90",
    "xg_total",
    "xg_p90",
    "xgot_total",
    "xgot_p90",
    "finishing_skill_total",
    "finishing_skill_p90",
    "sav_total",
    "sav_p90",
]


def finishing_profile(shots_silver: DataFrame, lineups: DataFrame, min_minutes: int = 90) -> DataFrame:
    """Shooting totals, goals minus xG, shooting added value and per-90 rates
    for outfield players with at least ``min_minutes``.

    Shooting added value leaves out blocked shots and those of unknown type.
    Totals are not rounded, so that what is rounded later is rounded once.
    """
    xg, xgot = exact("xg", XG), exact("xgot", XG)
    st = F.col("shot_type")
    added = F.when(st != "block", xgot - xg)
    shots = shots_silver.groupBy("player_id").agg(
        F.count("*").alias("shots_total"),
        count_if(st == "goal").alias("goals_total"),
        F.sum(xg).alias("xg_total"),
        F.sum(xgot).alias("xgot_total"),
        F.sum(added).alias("sav_total"),
        F.count(added).alias("_valued"),
    )
    sums = ["shots_total", "goals_total", "xg_total", "xgot_total", "sav_total"]
    j = squad_profile(lineups, distinct_matches=True).join(shots, "player_id", "left")
    j = j.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in sums}).withColumns(
        {
            "finishing_skill_total": F.col("goals_total").cast(COUNT) - F.col("xg_total"),
            "sav_per_shot": F.coalesce(safe_div("sav_total", "_valued"), F.lit(0.0)),
        }
    )
    totals = [*sums, "finishing_skill_total"]
    rates = {c.replace("_total", "_p90"): round_double(per_90(c, "total_minutes"), 3) for c in totals}
    out = j.withColumns(rates).withColumns({c: F.col(c).cast("double") for c in totals if c not in ("shots_total", "goals_total")})
    return out.filter((F.col("total_minutes") >= min_minutes) & (F.col("position") != "G")).select(*FINISHING_COLUMNS)


ADJUSTED_PM_METRICS = ["xt_total", "xt_passes", "xt_carries"] + ACTION_COUNT_METRICS + [
    "shots_total",
    "goals_total",
    "xg_total",
    "xgot_total",
    "sav_total",
]


def player_match_adjusted(lineups_silver: DataFrame, actions_silver: DataFrame, shots_silver: DataFrame) -> DataFrame:
    """The earlier player-match form: threat sums on adjusted values, carries by
    category, progressive tests on unrounded gain, SAV over every shot."""
    v = with_adjusted(actions_silver)
    cat, typ = F.col("event_category"), F.col("event_action_type")
    adj = F.col("_adj")
    zero = F.lit(0).cast(ADJUSTED)
    outcome_true = F.col("outcome") == F.lit(True)
    counts = action_count_exprs(cat, typ, outcome_true, F.col("_gain"))
    totals = v.groupBy("match_id", "player_id").agg(
        F.round(F.sum(adj), 4).alias("xt_total"),
        F.round(F.sum(F.when(cat == "passes", adj).otherwise(zero)), 4).alias("xt_passes"),
        F.round(F.sum(F.when(cat == "ball-carries", adj).otherwise(zero)), 4).alias("xt_carries"),
        *[e.alias(n) for n, e in counts.items()],
    )
    shots = shot_totals(shots_silver, sav_excludes_blocked=False)
    cols = [c for c in PLAYER_MATCH_COLUMNS if c != "xt_turnover_risk"]
    return attach_to_spine(lineups_silver, [totals, shots], ADJUSTED_PM_METRICS).select(*cols)


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


VALUE_GROUP = ["event_category", "event_action_type"]


def value_rows(valued: DataFrame) -> DataFrame:
    """The adjusted values ``v`` that the summary counts, with their group."""
    return valued.select(*VALUE_GROUP, F.col("xt_delta_adjusted").alias("v")).dropna()


def action_value_summary(valued: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum, exact quartiles and
    maximum of adjusted values per category and type.

    The actions are read once and collapsed to ``(group, value, count)``;
    every statistic comes from that table.
    """
    return summarise_counts(cut_lineage(value_counts(value_rows(valued), VALUE_GROUP)))


def summarise_counts(counts: DataFrame) -> DataFrame:
    """The value summary from stored value counts, the moments as exact decimal sums."""
    group, ranked = VALUE_GROUP, rank_counts(counts, VALUE_GROUP)
    # Values are below 1, so that v * v * c keeps all its digits within the 38
    # that decimals have, for every count a long number can hold but the largest.
    v = exact("v", DecimalType(9, 7))
    c = F.col("c").cast("decimal(18,0)")
    moments = ranked.groupBy(*group).agg(
        F.sum("c").alias("n"),
        F.sum(v * c).alias("_s1"),
        F.sum(v * v * c).alias("_s2"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    n = F.col("n").cast("double")
    s1, s2 = F.col("_s1").cast("double"), F.col("_s2").cast("double")
    var = F.when(F.col("n") > 1, F.greatest((s2 - s1 * s1 / n) / (n - F.lit(1.0)), F.lit(0.0)))
    stats = moments.select(*group, "n", (s1 / n).alias("mean"), F.sqrt(var).alias("std"), "min", "max")
    q = exact_quantiles(counts, group, "v", QUARTILES, ranked=ranked)
    return stats.join(q, group, "left").select(*group, "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_action_value_quantiles(valued: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of adjusted values per category and type from a mergeable
    quantile sketch; rank error at most ``n / accuracy``."""
    group = ["event_category", "event_action_type"]
    keyed = valued.filter(F.col("event_category").isNotNull() & F.col("event_action_type").isNotNull())
    agg = keyed.groupBy(*group).agg(
        F.count("xt_delta_adjusted").alias("n"),
        F.percentile_approx("xt_delta_adjusted", list(QUARTILES.values()), accuracy).alias("_q"),
    )
    return agg.select(*group, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(QUARTILES)])


# DuckDB statements over views named after the stored tables; tests compare
# the Spark builders with them.
def _valued_cte() -> str:
    from touchline.operators.silver import SILVER_ACTIONS_CTE

    w = {k: f"{v}::DECIMAL(4,2)" for k, v in WEIGHTS.items()}
    return f"""{SILVER_ACTIONS_CTE},
va_base AS (
    SELECT *, coalesce(CAST(xt_origin AS DECIMAL(9,5)), 0::DECIMAL(9,5)) AS o,
           coalesce(CAST(xt_end AS DECIMAL(9,5)), 0::DECIMAL(9,5)) AS e,
           pass_end_coordinates.x / 100.0 * 105.0 - player_coordinates.x / 100.0 * 105.0 AS gain,
           xt_end IS NOT NULL AS has_end, coalesce(outcome, false) AS won, coalesce(is_long_ball, false) AS lb
    FROM silver_actions
),
valued AS (
    SELECT *, e - o AS d,
        CAST(CASE
            WHEN event_category = 'passes' AND (NOT won OR NOT has_end) AND (lb OR coalesce(gain > 20, false))
                THEN -o * {w["failed_long_pass"]}
            WHEN event_category = 'passes' AND (NOT won OR NOT has_end) THEN -o
            WHEN event_category = 'passes' AND e - o <= 0 THEN e - o
            WHEN event_category = 'passes' AND event_action_type = 'cross' THEN (e - o) * {w["cross"]}
            WHEN event_category = 'passes' AND lb AND coalesce(gain > 25, false) THEN (e - o) * {w["long_pass_bonus"]}
            WHEN event_category = 'passes' THEN e - o
            WHEN event_action_type = 'ball-carry' THEN e - o
            WHEN event_action_type = 'dribble' AND won THEN o * {w["dribble_won"]}
            WHEN event_action_type = 'dribble' THEN -o
            WHEN event_category = 'defensive' AND event_action_type = 'interception' THEN o * {w["interception"]}
            WHEN event_category = 'defensive' AND event_action_type = 'ball-recovery' THEN o * {w["recovery"]}
            WHEN event_category = 'defensive' AND event_action_type = 'tackle' AND won THEN o * {w["tackle"]}
            WHEN event_category = 'defensive' AND event_action_type = 'tackle' THEN -o * {w["tackle"]}
            ELSE 0 END AS DECIMAL(12,7)) AS adj
    FROM va_base
)"""


VALUED_CTE = _valued_cte()

VALUED_ACTIONS_SQL = f"""WITH {VALUED_CTE}
SELECT match_id, player_id, event_category, event_action_type, outcome, is_long_ball,
       CAST(o AS DOUBLE) AS xt_origin_value, CAST(e AS DOUBLE) AS xt_end_value,
       CAST(d AS DOUBLE) AS xt_delta_signed, CAST(adj AS DOUBLE) AS xt_delta_adjusted
FROM valued"""

def _squad_profile_cte(matches_called: str = "count(*)") -> str:
    return f"""
sp_modal AS (
    SELECT player_id, position FROM (
        SELECT player_id, position, row_number() OVER (PARTITION BY player_id ORDER BY c DESC, position ASC) AS rn
        FROM (SELECT player_id, position, count(*) AS c FROM match_lineups WHERE position IS NOT NULL GROUP BY 1, 2)
    ) WHERE rn = 1
),
squad_profile AS (
    SELECT b.player_id, b.player_name, m.position, b.matches_called, b.starts, b.total_minutes
    FROM (
        SELECT player_id,
               arg_max(player_name, struct_pack(r := coalesce(CAST(round AS BIGINT), -9223372036854775807),
                                                m := match_id, v := player_name)) FILTER (WHERE player_name IS NOT NULL) AS player_name,
               {matches_called} AS matches_called, count(*) FILTER (WHERE is_starter) AS starts,
               CAST(coalesce(sum(minutes_played), 0) AS BIGINT) AS total_minutes
        FROM match_lineups GROUP BY player_id
    ) b LEFT JOIN sp_modal m ON b.player_id = m.player_id
)"""

# The player profiles count a match once, however often its lineup is stored.
PLAYER_CTE = _squad_profile_cte("count(DISTINCT match_id)")

SQUAD_PROFILE_SQL = f"WITH {_squad_profile_cte()} SELECT * FROM squad_profile"


def _xt_profile_sql() -> str:
    fams = []
    for fam, column, value, count_name in XT_FAMILIES:
        fams.append(f"sum(CASE WHEN {column} = '{value}' THEN adj ELSE 0 END) AS xt_{fam}_total")
        fams.append(f"count(*) FILTER (WHERE {column} = '{value}') AS {count_name}_total")
    fams.append("sum(adj) AS xt_total")
    cols = []
    for c in XT_PROFILE_COLUMNS:
        if c.endswith("_p90"):
            src = c[:-4] + "_total"
            cols.append(f"CAST({src} AS DOUBLE) / total_minutes * 90.0 AS {c}")
        elif c.startswith("xt_"):
            cols.append(f"CAST(coalesce({c}, 0) AS DOUBLE) AS {c}")
        elif c.endswith("_total") and c != "total_minutes":
            cols.append(f"coalesce({c}, 0) AS {c}")
        elif c == "starter":
            cols.append("starts AS starter")
        else:
            cols.append(f"p.{c}" if c == "player_id" else c)
    return f"""WITH {VALUED_CTE},{PLAYER_CTE},
totals AS (SELECT player_id, {", ".join(fams)} FROM valued GROUP BY player_id),
joined AS (
    SELECT p.*, {", ".join(f"t.{c}" for c in ["xt_pass_total", "passes_total", "xt_carry_total", "carries_total",
              "xt_dribble_total", "dribbles_total", "xt_defensive_total", "defensive_total", "xt_total"])}
    FROM squad_profile p LEFT JOIN totals t ON p.player_id = t.player_id
),
filled AS (
    SELECT player_id, player_name, matches_called, starts, total_minutes, position,
        {", ".join(f"coalesce({c}, 0) AS {c}" for c in ["xt_pass_total", "passes_total", "xt_carry_total",
              "carries_total", "xt_dribble_total", "dribbles_total", "xt_defensive_total", "defensive_total",
              "xt_total"])}
    FROM joined
)
SELECT {", ".join(c.replace("p.player_id", "player_id") for c in cols)}
FROM filled WHERE total_minutes >= 90 AND position IS DISTINCT FROM 'G'"""


XT_PROFILE_SQL = _xt_profile_sql()


def _r3(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), 3) AS DOUBLE)"


def _finishing_sql() -> str:
    from touchline.operators.silver import SILVER_SHOTS_CTE

    def p90(x: str) -> str:
        return _r3(f"CAST({x} AS DOUBLE) / total_minutes * 90.0")

    return f"""WITH {SILVER_SHOTS_CTE.strip()},{PLAYER_CTE},
sh AS (
    SELECT player_id, count(*) AS shots_total, count(*) FILTER (WHERE shot_type = 'goal') AS goals_total,
        sum(CAST(xg AS DECIMAL(12,8))) AS xg, sum(CAST(xgot AS DECIMAL(12,8))) AS xgot,
        sum(CAST(xgot AS DECIMAL(12,8)) - CAST(xg AS DECIMAL(12,8))) FILTER (WHERE shot_type <> 'block') AS sav,
        count(*) FILTER (WHERE shot_type <> 'block') AS valued
    FROM silver_shots GROUP BY player_id
),
j AS (
    SELECT p.*, coalesce(s.shots_total, 0) AS shots_total, coalesce(s.goals_total, 0) AS goals_total,
        coalesce(s.xg, 0) AS xg, coalesce(s.xgot, 0) AS xgot, coalesce(s.sav, 0) AS sav,
        CASE WHEN s.valued > 0 THEN CAST(s.sav AS DOUBLE) / s.valued ELSE 0 END AS sav_mean,
        coalesce(s.goals_total, 0) - coalesce(s.xg, 0) AS fin
    FROM squad_profile p LEFT JOIN sh s ON p.player_id = s.player_id
)
SELECT player_id, player_name, position, matches_called, starts, total_minutes, sav_mean AS sav_per_shot,
    shots_total, {p90("shots_total")} AS shots_p90, goals_total, {p90("goals_total")} AS goals_p90,
    CAST(xg AS DOUBLE) AS xg_total, {p90("xg")} AS xg_p90, CAST(xgot AS DOUBLE) AS xgot_total, {p90("xgot")} AS xgot_p90,
    CAST(fin AS DOUBLE) AS finishing_skill_total, {p90("fin")} AS finishing_skill_p90,
    CAST(sav AS DOUBLE) AS sav_total, {p90("sav")} AS sav_p90
FROM j WHERE total_minutes >= 90 AND position <> 'G'"""


FINISHING_PROFILE_SQL = _finishing_sql()

ACTION_VALUE_SUMMARY_SQL = f"""WITH {VALUED_CTE}
SELECT event_category, event_action_type, count(*) AS n, CAST(avg(adj) AS DOUBLE) AS mean,
    stddev_samp(CAST(adj AS DOUBLE)) AS std, CAST(min(adj) AS DOUBLE) AS min,
    quantile_cont(CAST(adj AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(adj AS DOUBLE), 0.5) AS q50,
    quantile_cont(CAST(adj AS DOUBLE), 0.75) AS q75, CAST(max(adj) AS DOUBLE) AS max
FROM valued WHERE event_category IS NOT NULL AND event_action_type IS NOT NULL
GROUP BY event_category, event_action_type"""


def _player_match_adjusted_sql() -> str:
    from touchline.operators.gold import _PM_COUNTS
    from touchline.operators.silver import SILVER_SHOTS_CTE

    counts = {
        k: v.replace("progression_x_m", "gain") for k, v in _PM_COUNTS.items()
    }
    cnt = ",\n".join(f"        count(*) FILTER (WHERE {c}) AS {n}" for n, c in counts.items())
    filled = ",\n".join(f"        coalesce(e.{n}, 0) AS {n}" for n in counts)
    return f"""WITH {VALUED_CTE},
{SILVER_SHOTS_CTE.strip()},
pa AS (
    SELECT match_id, player_id, round(sum(adj), 4) AS xt_total,
        round(sum(CASE WHEN event_category = 'passes' THEN adj ELSE 0 END), 4) AS xt_passes,
        round(sum(CASE WHEN event_category = 'ball-carries' THEN adj ELSE 0 END), 4) AS xt_carries,
{cnt}
    FROM valued GROUP BY match_id, player_id
),
ps AS (
    SELECT match_id, player_id, count(*) AS shots_total, count(*) FILTER (WHERE shot_type = 'goal') AS goals_total,
        round(sum(CAST(xg AS DECIMAL(12,8))), 4) AS xg_total, round(sum(CAST(xgot AS DECIMAL(12,8))), 4) AS xgot_total,
        round(sum(CAST(xgot AS DECIMAL(12,8)) - CAST(xg AS DECIMAL(12,8))), 4) AS sav_total
    FROM silver_shots GROUP BY match_id, player_id
)
SELECT s.round, s.match_id, s.team_side, s.player_id, s.player_name, s.position, s.is_starter, s.minutes_played,
    s.team_name, CAST(coalesce(e.xt_total, 0) AS DOUBLE) AS xt_total,
    CAST(coalesce(e.xt_passes, 0) AS DOUBLE) AS xt_passes, CAST(coalesce(e.xt_carries, 0) AS DOUBLE) AS xt_carries,
{filled},
    coalesce(x.shots_total, 0) AS shots_total, coalesce(x.goals_total, 0) AS goals_total,
    CAST(coalesce(x.xg_total, 0) AS DOUBLE) AS xg_total, CAST(coalesce(x.xgot_total, 0) AS DOUBLE) AS xgot_total,
    CAST(coalesce(x.sav_total, 0) AS DOUBLE) AS sav_total
FROM silver_lineups s
LEFT JOIN pa e ON s.match_id = e.match_id AND s.player_id = e.player_id
LEFT JOIN ps x ON s.match_id = x.match_id AND s.player_id = x.player_id"""


PLAYER_MATCH_ADJUSTED_SQL = _player_match_adjusted_sql()
