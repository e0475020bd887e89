"""Streams end where one batch run over all responses ends, also when
micro-batches stop midway and are done again."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, duck
from touchline.operators import gold
from touchline.plans import pipeline, streams
from touchline.plans.session import scratch_path
from touchline.plans.store import TableStore
from touchline.sources.tables import Tables

@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def batch_tables(spark, root):
    store = TableStore(spark, scratch_path(spark, "batch"))
    pipeline.ingest_run(spark, root, store)
    b = pipeline.Bronze(spark, root, store)
    return {"fixtures": b.fixtures(), "lineups": b.lineups(), "actions": b.actions(), "shots": b.shots()}


def _stage(spark, root, base, parts):
    """Write thirds of the landing table as files, newest responses first, so
    that most responses arrive late."""
    landing = Tables(spark, root).landing_responses
    for i in parts:
        part = landing.filter(F.pmod("response_id", F.lit(3)) == 2 - i)
        part.union(landing.filter("response_id % 10 = 0")).coalesce(1).write.parquet(f"{base}/chunk={i}")


def _bag(df):
    return Counter(map(tuple, df.collect()))


def _stop_once(monkeypatch, owner, name, when):
    """Make a method fail the first time that ``when`` holds for its arguments."""
    method, stopped = getattr(owner, name), []

    def stopping(self, *args):
        if not stopped and when(*args):
            stopped.append(True)
            raise RuntimeError("stopped")
        return method(self, *args)

    monkeypatch.setattr(owner, name, stopping)


def test_stream_equals_batch_and_survives_restart(spark, root, batch_tables, monkeypatch):
    src, work = scratch_path(spark, "stream-src"), scratch_path(spark, "stream-work")
    _stage(spark, root, src, [0, 1])
    # The second micro-batch stops after its rows are written, before they count.
    _stop_once(monkeypatch, streams.StreamState, "commit", lambda commits, batch_id, attempt: batch_id == 1)
    with pytest.raises(Exception, match="stopped"):
        streams.ingest_landing_stream(spark, root, src, work)
    streams.ingest_landing_stream(spark, root, src, work)
    _stage(spark, root, src, [2])
    ledger = streams.ingest_landing_stream(spark, root, src, work)

    assert_same_bag(ledger, duck(root), streams.FINAL_LEDGER_SQL)
    tables = streams.StreamState(spark, root, work).tables()
    for name, expected in batch_tables.items():
        assert _bag(tables[name].select(*expected.columns)) == _bag(expected), name


def test_streamed_player_match_equals_a_rebuild_after_a_stop(spark, root, batch_tables, monkeypatch):
    src, work = scratch_path(spark, "stream-src"), scratch_path(spark, "stream-work")
    _stage(spark, root, src, [0, 1, 2])
    # The second micro-batch has landed, but stops before its revision counts.
    _stop_once(monkeypatch, streams.StreamState, "commit", lambda commits, batch_id, attempt: commits == "revised" and batch_id == 1)
    with pytest.raises(Exception, match="stopped"):
        streams.stream_player_match(spark, root, src, work)
    streamed = streams.stream_player_match(spark, root, src, work)
    expected = gold.player_match(*streams.silver_from(batch_tables))
    assert _bag(streamed.select(*expected.columns)) == _bag(expected)
    assert _bag(streamed) != _bag(streams.PlayerMatchRevisions(streams.StreamState(spark, root, work)).base)


def test_a_micro_batch_takes_as_many_files_as_told(spark, root):
    src, work = scratch_path(spark, "stream-src"), scratch_path(spark, "stream-work")
    landing = Tables(spark, root).landing_responses.limit(40)
    landing.repartition(5).write.parquet(src)
    streams.stream_ledger(spark, src, work, batch_files=5)
    assert len(spark.read.text(f"{work}/checkpoint/commits/*").select("_metadata.file_name").distinct().collect()) == 1
