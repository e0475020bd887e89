"""What repairs and refreshes read and write."""

from pyspark.sql import functions as F

from touchline.operators import repair
from touchline.plans import pipeline
from touchline.plans.store import COMMITS, TableStore
from touchline.sources.tables import MATCH_ACTIONS, MATCH_LINEUPS, SHOT_EVENTS


def test_a_first_repair_writes_each_table_once(spark, tmp_path):
    lineups = [(m, 1, "home", p, f"P{p}", "M", True, 90) for m in (1, 2) for p in (1, 2)]
    root = str(tmp_path / "stored")
    spark.createDataFrame(lineups + lineups[:2], MATCH_LINEUPS).write.parquet(f"{root}/match_lineups.parquet")
    for name, schema in (("match_actions", MATCH_ACTIONS), ("shot_events", SHOT_EVENTS)):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    store = TableStore(spark, str(tmp_path / "store"), buckets=4)
    assert [r.match_id for r in pipeline.repair_replays(spark, root, store).collect()] == [1]
    assert sorted(map(tuple, store.read_matches("match_lineups", MATCH_LINEUPS).collect())) == sorted(lineups)
    assert store.appended("match_lineups/commits", COMMITS).select("version").distinct().count() == 1


def test_sums_of_hashes_are_exact(spark):
    values = [-(2**63), -(2**63), 2**63 - 1, -1, 5, 2**32]
    df = spark.createDataFrame([(v,) for v in values], "h bigint")
    assert int(df.agg(pipeline.hash_sum(F.col("h"))).first()[0]) == sum(values)


def test_the_search_for_replays_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(repair, "ROWS_PER_TASK", 2)
    rows = [(m, p) for m in range(10) for p in (1, 2)]
    found = repair.replayed_groups(spark.createDataFrame(rows + rows[:2], "match_id bigint, player_id bigint"), ["match_id"])
    assert found.rdd.getNumPartitions() == 12
    assert list(map(tuple, found.collect())) == [(0, 2, 4, 2)]
