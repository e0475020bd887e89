"""Season sums that follow changed matches, against sums over all matches."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchline.operators import gold, season_sums
from touchline.plans import jobs, pipeline
from touchline.plans.store import TableStore


def _bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def player_match(spark, request):
    return jobs.player_match_gold(spark, request.getfixturevalue(request.param))


def test_season_from_sums_equals_the_season_table(player_match):
    season = season_sums.season_from_sums(season_sums.season_sums(player_match))
    expected = gold.player_season(player_match).filter("position IS NULL OR position <> 'TOTAL'")
    assert _bag(season) == _bag(expected.select(*season.columns))


def test_changed_matches_give_the_ranks_of_a_rebuild(spark, player_match, tmp_path):
    changed = F.col("match_id") % 3 == 0
    before, rest = player_match.filter(changed), player_match.filter(~changed)
    # Made-up corrections: players that drop out, change position or get other figures.
    after = before.filter("player_id % 5 <> 0").withColumns(
        {
            "position": F.when(F.col("player_id") % 7 == 0, F.lit("M")).otherwise(F.col("position")),
            "xt_total": F.col("xt_total") + 0.0125,
            "minutes_played": F.when(F.col("player_id") % 11 != 0, F.col("minutes_played")),
        }
    )
    store = TableStore(spark, str(tmp_path))
    sums = store.replace(season_sums.season_sums(player_match), "season_sums")
    found = pipeline.refresh_scouting(sums, before, after, store)
    rebuilt = gold.scouting_percentiles(gold.player_season(rest.unionByName(after)))
    assert _bag(found) == _bag(rebuilt.select(*found.columns))
    assert store.current("season_sums").schema == sums.schema
    # Taking everything out again leaves no player.
    assert season_sums.revise_season_sums(store.current("season_sums"), rest.unionByName(after), after.limit(0)).isEmpty()
