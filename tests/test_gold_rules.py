"""Rules of the gold tables on small made-up inputs, and invariants on the
stored test tables."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from touchline.functions.columns import XG, exact_sum
from touchline.operators import gold, ranking, reports
from touchline.plans import jobs


def test_percent_ranks_ties_nulls_and_single_cohort(spark):
    df = spark.createDataFrame(
        [(1, "M", 1.0), (2, "M", 2.0), (3, "M", 2.0), (4, "M", None), (5, "D", 7.0)],
        "player_id bigint, position string, v double",
    )
    out = ranking.percent_ranks(df, ["player_id"], ["position"], {"pct": F.col("v")})
    got = {r["player_id"]: r["pct"] for r in out.collect()}
    assert got == {1: 0.0, 2: 33.3, 3: 33.3, 4: 100.0, 5: 0.0}


def test_percent_ranks_do_not_depend_on_partitioning(spark):
    rows = [(i, "M" if i % 3 else "D", float((i * 37) % 11)) for i in range(400)]
    df = spark.createDataFrame(rows, "player_id bigint, position string, v double")
    a = ranking.percent_ranks(df, ["player_id"], ["position"], {"pct": F.col("v")})
    b = ranking.percent_ranks(df.repartition(13), ["player_id"], ["position"], {"pct": F.col("v")})
    assert sorted(a.collect()) == sorted(b.collect())


def test_exact_quantiles_match_linear_interpolation(spark):
    import numpy as np

    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    q = ranking.exact_quantiles(df, ["g"], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).first()
    for name, p in (("q25", 25), ("q50", 50), ("q75", 75)):
        assert q[name] == pytest.approx(float(np.percentile(vals, p)))


def test_prefix_max_before(spark):
    df = spark.createDataFrame([(i, (i * 7) % 5) for i in range(1, 50)], "id bigint, v int").repartition(5)
    out = {r["id"]: r["m"] for r in ranking.prefix_max_before(df, "id", "v", "m").collect()}
    running = None
    for i in range(1, 50):
        assert out[i] == running
        running = (i * 7) % 5 if running is None else max(running, (i * 7) % 5)


def _pm(spark, rows):
    cols = gold.PLAYER_MATCH_COLUMNS
    base = {c: (0.0 if c in gold.DECIMAL_METRICS else 0) for c in cols}
    base.update(is_starter=True, player_name="N", position="M", round=1)
    data = []
    for r in rows:
        d = dict(base)
        d.update(r)
        data.append(tuple(d[c] for c in cols))
    schema = (
        "round int, match_id bigint, team_side string, player_id bigint, player_name string, position string, "
        "is_starter boolean, minutes_played int, team_name string, "
        + ", ".join(
            f"{m} double" if m in gold.DECIMAL_METRICS else f"{m} bigint" for m in gold.PLAYER_MATCH_METRICS
        )
    )
    return spark.createDataFrame(data, schema)


def test_season_total_rows_and_null_position(spark):
    # Made-up appearances: one player in two positions, one with a NULL position.
    pm = _pm(
        spark,
        [
            dict(round=1, match_id=1, team_side="home", player_id=7, player_name="P", position="D",
                 is_starter=True, minutes_played=90, team_name="T1", xt_total=0.00005, passes_total=10,
                 passes_completed=7),
            dict(round=2, match_id=2, team_side="home", player_id=7, player_name="P", position="M",
                 is_starter=False, minutes_played=30, team_name="T2", xt_total=0.00005, passes_total=0),
            dict(round=3, match_id=3, team_side="away", player_id=7, player_name=None, position=None,
                 is_starter=False, minutes_played=0, team_name=None),
        ],
    )
    s = {r["position"]: r for r in gold.player_season(pm).collect()}
    assert set(s) == {"D", "M", None, "TOTAL"}
    t = s["TOTAL"]
    assert t["total_minutes"] == 120 and t["matches_played"] == 3 and t["sub_appearances"] == 1
    assert t["xt_total"] == 0.0001
    assert t["team_name"] == "T2" and t["player_name"] == "P"
    assert s["M"]["pass_accuracy_pct"] is None and s["D"]["pass_accuracy_pct"] == 70.0
    assert s[None]["xt_p90"] is None


def test_team_match_result_and_missing_opponent(spark):
    pm = _pm(
        spark,
        [
            dict(round=1, match_id=1, team_side="home", player_id=1, team_name="H", goals_total=2,
                 passes_completed=30),
            dict(round=1, match_id=1, team_side="away", player_id=2, team_name="A", goals_total=1,
                 passes_completed=10),
            dict(round=1, match_id=2, team_side="home", player_id=3, team_name="Solo", goals_total=3),
        ],
    )
    tm = {(r["match_id"], r["team_side"]): r for r in gold.team_match(pm).collect()}
    assert tm[(1, "home")]["match_result"] == "W" and tm[(1, "away")]["match_result"] == "L"
    assert tm[(1, "home")]["possession_proxy_pct"] == 75.0
    solo = tm[(2, "home")]
    assert solo["match_result"] == "D" and solo["opponent_name"] is None and solo["goals_against"] is None


def test_top_k_ties_break_on_player_id(spark):
    pm = _pm(
        spark,
        [
            dict(round=1, match_id=1, player_id=9, minutes_played=90, xt_total=0.5, team_name="X"),
            dict(round=1, match_id=1, player_id=4, minutes_played=90, xt_total=0.5, team_name="X"),
            dict(round=1, match_id=1, player_id=5, minutes_played=0, xt_total=0.9, team_name="X"),
        ],
    )
    out = reports.top_threat_per_90(pm, k=2).collect()
    assert [(r["rank"], r["player_id"]) for r in out] == [(1, 4), (2, 9)]


@pytest.fixture(scope="module")
def chain(spark):
    return jobs.Chain(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_minutes_survive_from_silver_to_gold(chain):
    s = chain.lineups.agg(F.sum("minutes_played")).first()[0]
    g = chain.player_match.agg(F.sum("minutes_played")).first()[0]
    assert s == g


def test_positions_add_up_to_total(chain):
    season = chain.season
    per_pos = season.filter(~F.col("position").eqNullSafe("TOTAL")).groupBy("player_id").agg(F.sum("total_minutes").alias("m"))
    total = season.filter(F.col("position") == "TOTAL").select("player_id", F.col("total_minutes").alias("t"))
    bad = per_pos.join(total, "player_id").filter(~F.col("m").eqNullSafe(F.col("t")))
    assert bad.count() == 0


def test_for_and_against_mirror(chain):
    tm = chain.team_match.filter(F.col("opponent_name").isNotNull())
    a = tm.select("match_id", "team_side", "goals_for", "goals_against", "possession_proxy_pct")
    b = a.select(
        "match_id",
        F.when(F.col("team_side") == "home", "away").otherwise("home").alias("team_side"),
        F.col("goals_against").alias("gf2"),
        F.col("goals_for").alias("ga2"),
        F.col("possession_proxy_pct").alias("p2"),
    )
    j = a.join(b, ["match_id", "team_side"])
    assert j.filter((F.col("goals_for") != F.col("gf2")) | (F.col("goals_against") != F.col("ga2"))).count() == 0
    sums = j.filter(F.col("p2").isNotNull()).select((F.col("possession_proxy_pct") + F.col("p2")).alias("s"))
    assert sums.filter(F.abs(F.col("s") - 100.0) > 0.1 + 1e-9).count() == 0


def test_results_do_not_depend_on_partition_count(spark, chain):
    a = chain.player_match.collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.Chain(spark, chain.root).player_match.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_plans_have_no_python_udf_or_cartesian_product(chain):
    for df in (chain.actions, chain.player_match, chain.season, chain.scouting):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_actions_are_shuffled_once_when_nothing_is_broadcast(spark, chain):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
    }
    old = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        plan = jobs.Chain(spark, chain.root).actions._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    # One exchange for the actions, one for the lineups, one for the calendar
    # (reused by the lineup side): the lineup join reuses the match partitioning.
    exchanges = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ReusedExchange" not in line
    ]
    assert len(exchanges) == 3
    assert all("hashpartitioning(match_id" in line and "player_id" not in line for line in exchanges)


def test_season_takes_very_many_goals(spark):
    pm = _pm(spark, [dict(match_id=m, player_id=1, minutes_played=90, goals_total=6000, shots_total=9000, xg_total=5000.25) for m in (1, 2)])
    total = gold.player_season(pm).filter("position = 'TOTAL'").first()
    assert total["goals_total"] == 12_000 and total["finishing_skill_total"] == 1999.5


def test_finishing_profile_by_hand(spark):
    from touchline.operators import reports, valuation

    shots = spark.createDataFrame(
        [(1, "goal", 0.1, 0.3), (1, "save", 0.2, 0.25), (1, "block", 0.5446, 0.0), (1, None, 0.1, 0.0), (1, "miss", 0.31, 0.0)],
        "player_id bigint, shot_type string, xg double, xgot double",
    )
    many = spark.range(11_000).select(F.lit(2).cast("bigint").alias("player_id"), F.lit("goal").alias("shot_type"), F.lit(0.5).alias("xg"), F.lit(0.75).alias("xgot"))
    # Player 5 never shot; the lineup of match 2 is stored twice.
    lineups = spark.createDataFrame(
        [(1, "A", "F", 1, 1, True, 90), (1, "A", "F", 2, 2, True, 90), (1, "A", "F", 2, 2, True, 90), (2, "B", "M", 1, 1, True, 90),
         (3, "C", "G", 1, 1, True, 90), (4, "D", "F", 1, 1, True, 89), (5, "E", "D", 1, 1, False, 95), (6, "F", None, 1, 1, True, 90)],
        "player_id bigint, player_name string, position string, round int, match_id bigint, is_starter boolean, minutes_played int",
    )
    profile = valuation.finishing_profile(shots.union(many), lineups)
    got = {r["player_id"]: r for r in profile.collect()}
    assert set(got) == {1, 2, 5}
    one = got[1]
    assert (one["matches_called"], one["starts"], one["total_minutes"]) == (2, 3, 270)
    assert one["sav_total"] == pytest.approx(0.2 + 0.05 - 0.31, abs=1e-12)
    assert one["sav_per_shot"] == pytest.approx((0.2 + 0.05 - 0.31) / 3, abs=1e-12)
    assert (one["shots_total"], one["goals_total"], one["xg_total"], one["finishing_skill_total"]) == (5, 1, 1.2546, -0.2546)
    assert (one["shots_p90"], one["sav_p90"]) == (1.667, -0.02)
    assert (got[2]["goals_total"], got[2]["finishing_skill_total"]) == (11_000, 5500.0)
    assert {v for k, v in got[5].asDict().items() if k.startswith(("sav", "xg", "shots", "goals", "finishing"))} == {0}
    best = reports.top_finishers(profile, k=2).collect()
    assert [(r["player_id"], r["finishing_skill"]) for r in best] == [(2, 5500.0), (1, -0.25)]


def test_profile_counts_each_match_once(spark):
    from touchline.operators import valuation

    actions = spark.createDataFrame(
        [(1, "passes", "pass", 0.5)], "player_id bigint, event_category string, event_action_type string, xt_delta_adjusted double"
    )
    lineups = spark.createDataFrame(
        [(1, "A", None, 1, 7, True, 60)] * 2, "player_id bigint, player_name string, position string, round int, match_id bigint, is_starter boolean, minutes_played int"
    )
    row = valuation.xt_profile(actions, lineups).first()
    assert (row["matches_called"], row["starter"], row["total_minutes"], row["xt_pass_p90"]) == (1, 2, 120, 0.375)


def test_sums_of_short_decimals_are_exact(spark):
    df = spark.createDataFrame([("a", v) for v in (0.1, 0.2, -1.00005, None)] + [("b", None)], "g string, v double")
    got = {r["g"]: (r["t"], r["x"]) for r in df.groupBy("g").agg(exact_sum("v").alias("t"), exact_sum("v", XG).alias("x")).collect()}
    assert got == {"a": (Decimal("-0.70005"), Decimal("-0.70005")), "b": (None, None)}
    plan = gold.action_totals(jobs.silver_actions(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))._jdf.queryExecution().analyzed().toString()
    assert "cast(xt_delta" not in plan
