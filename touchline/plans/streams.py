"""Streaming ingestion: landed responses read as a file stream, restartable
from a checkpoint.

Ingestion decides by each key's *latest* response, and responses arrive late or
twice, so what counts can change until the stream has caught up.  A micro-batch
therefore parses its own responses only, and appends their rows and a small
index of them.  Which rows count is looked up in the index when the tables are
asked for, so the result equals one batch run over all that has landed.

Appended rows carry the attempt that wrote them, and readers take the rows of
committed attempts only.  A micro-batch that is done again after a stop thus
neither loses nor repeats rows, and nothing has to be deleted.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from touchline.operators import calendar, gold, ingest, silver
from touchline.operators.calendar import latest_per_key
from touchline.plans.pipeline import Bronze
from touchline.plans.store import TableStore
from touchline.sources import landing
from touchline.sources.tables import LANDING_RESPONSES, MATCH_ACTIONS, MATCH_LINEUPS, SHOT_EVENTS, Tables

ATTEMPT = StructField("attempt", StringType())
COMMITS = "batch_id bigint, attempt string"


def _parsed(table: StructType, columns: list[str]) -> StructType:
    return StructType([*[table[c] for c in columns], StructField("response_id", LongType()), ATTEMPT])


# What micro-batches append.  Of the bodies, the index keeps calendar pages only.
PARTS = {
    "responses": StructType([*LANDING_RESPONSES.fields, StructField("state", StringType()), ATTEMPT]),
    "lineups": _parsed(MATCH_LINEUPS, [c for c in silver.LINEUP_COLUMNS if c != "round"]),
    "actions": _parsed(MATCH_ACTIONS, silver.ACTION_COLUMNS),
    "shots": _parsed(SHOT_EVENTS, ingest.SHOT_ROW_COLUMNS),
}


class StreamState:
    """What a stream has taken in so far, beside the stored tables."""

    def __init__(self, spark: SparkSession, stored_root: str, work: str):
        self.spark, self.t, self.work = spark, Tables(spark, stored_root), work.rstrip("/")
        self.store = TableStore(spark, self.work)

    def attempt_of(self, commits: str, batch_id: int) -> str | None:
        """The attempt that completed a micro-batch, if one has."""
        row = self.store.appended(commits, COMMITS).filter(F.col("batch_id") == batch_id).first()
        return row["attempt"] if row else None

    def commit(self, commits: str, batch_id: int, attempt: str) -> None:
        self.store.append(self.spark.createDataFrame([(int(batch_id), attempt)], COMMITS), commits)

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Parse and append one micro-batch, unless an earlier attempt did."""
        if self.attempt_of("landed", batch_id):
            return
        attempt = uuid.uuid4().hex
        responses = landing.unique_responses(batch.select(*LANDING_RESPONSES.fieldNames())).persist()
        kind, ok = F.col("kind"), responses.filter("http_status = 200")
        parts = {
            "responses": responses.withColumns(
                {
                    "state": F.when(kind.isin("actions", "shots"), ingest.response_state()),
                    "body": F.when(kind == "calendar", F.col("body")),
                }
            ),
            "lineups": landing.lineup_players(ok.filter(kind == "lineups"), null_statistics_minutes=None),
            "actions": landing.action_rows(ok.filter(kind == "actions")),
            "shots": ingest.shot_rows(ok.filter(kind == "shots")),
        }
        for name, rows in parts.items():
            columns = PARTS[name].fieldNames()
            self.store.append(rows.withColumn("attempt", F.lit(attempt)).select(*columns), f"landed_{name}")
        responses.unpersist()
        self.commit("landed", batch_id, attempt)

    def landed(self, name: str) -> DataFrame:
        rows = self.store.appended(f"landed_{name}", PARTS[name])
        return rows.join(self.store.appended("landed", COMMITS), "attempt", "left_semi")

    def fixtures(self) -> DataFrame:
        return ingest.ingest_calendar(self.t.fixtures, self.landed("responses"))

    def _rows_for(self, name: str, pending: DataFrame, keys: list[str]) -> DataFrame:
        """The parsed rows of the latest response of every pending key."""
        responses = self.landed("responses").filter(F.col("kind") == name)
        if name == "lineups":  # a failed request doesn't replace a lineup
            responses = responses.filter("http_status = 200")
        responses = responses.join(pending.select(*keys), keys, "left_semi")
        latest = latest_per_key(responses, keys, [F.col("fetched_at"), F.col("response_id")], ["response_id", "attempt"])
        return self.landed(name).join(latest.select("response_id", "attempt"), ["response_id", "attempt"], "left_semi")

    def new_lineups(self, cal: DataFrame, stored: DataFrame) -> DataFrame:
        pending = ingest.pending_lineups(cal, stored).select("match_id", "round")
        return self._rows_for("lineups", pending, ["match_id"]).join(pending, "match_id").select(*silver.LINEUP_COLUMNS)

    def new_actions(self, lineups: DataFrame) -> DataFrame:
        pending = ingest.pending_actions(lineups, self.stored_ledger)
        return self._rows_for("actions", pending, ["match_id", "player_id"]).select(*silver.ACTION_COLUMNS)

    def new_shots(self, lineups: DataFrame) -> DataFrame:
        pending = ingest.pending_shots(lineups, self.stored_ledger)
        return self._rows_for("shots", pending, ["match_id"]).select(*ingest.SHOT_ROW_COLUMNS)

    @cached_property
    def stored_ledger(self) -> DataFrame:
        """The ledger of the stored file listing, whose names are parsed once."""
        return self.store.replace(ingest.ledger_from_files(self.t.landed_files), "stored_ledger")

    def ledger(self) -> DataFrame:
        """Keys loaded or empty in the stored file listing keep that state; every
        other key with a landed response takes its latest response's state."""
        return ingest.merge_ledger(ingest.latest_responses(self.landed("responses")).select(*ingest.LEDGER_COLUMNS), self.stored_ledger)

    def publish(self) -> DataFrame:
        """Write the calendar and the new lineup, action and shot rows, then the ledger."""
        fixtures = self.store.replace(self.fixtures(), "fixtures")
        stored = self.t.match_lineups.select(*silver.LINEUP_COLUMNS)
        new = self.store.replace(self.new_lineups(calendar.latest_calendar(fixtures), stored), "new_lineups")
        lineups = stored.unionByName(new)
        self.store.replace(self.new_actions(lineups), "new_actions")
        self.store.replace(self.new_shots(lineups), "new_shots")
        return self.store.replace(self.ledger(), "ledger")

    def tables(self) -> dict[str, DataFrame]:
        """Calendar, lineups, actions and shots as last published."""
        new = {name: self.store.current(f"new_{name}") for name in ("lineups", "actions", "shots")}
        stored = {"lineups": self.t.match_lineups, "actions": self.t.match_actions, "shots": self.t.shot_events}
        rows = {name: stored[name].select(*df.columns).unionByName(df) for name, df in new.items()}
        return {"fixtures": self.store.current("fixtures"), **rows}


def _read_stream(spark: SparkSession, source_dir: str, batch_files: int) -> DataFrame:
    """Landed responses below a folder, ``batch_files`` files per micro-batch.

    Every micro-batch has fixed costs.  Where responses land in many files, one
    micro-batch should take as many of them as keep the cluster busy.
    """
    source = spark.readStream.schema(LANDING_RESPONSES).option("maxFilesPerTrigger", batch_files).option("recursiveFileLookup", "true")
    return source.parquet(source_dir)


def _run_stream(state: StreamState, source_dir: str, batch_files: int, after_batch=None) -> None:
    """Take in what the source folder holds, calling ``after_batch`` with the id
    of each micro-batch once it has landed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.land(batch, batch_id)
        if after_batch:
            after_batch(batch_id)

    query = (
        _read_stream(state.spark, source_dir, batch_files)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state.work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_landing_stream(spark: SparkSession, stored_root: str, source_dir: str, work: str, batch_files: int = 1) -> DataFrame:
    """Stream the landed responses under ``source_dir`` into the tables; returns
    the final ledger.  Rerunning with the same ``work`` folder resumes from its
    checkpoint."""
    state = StreamState(spark, stored_root, work)
    _run_stream(state, source_dir, batch_files)
    return state.publish()


SIGHTINGS = "match_id bigint, fetched_at timestamp, response_id bigint, round int, status string, start_timestamp bigint"
PERIODS = "match_id bigint, valid_from timestamp, valid_to timestamp, round int, status string, start_timestamp bigint"


def calendar_history(spark: SparkSession, stored_root: str, source_dir: str, work: str, batch_files: int = 1) -> DataFrame:
    """Keep the states that each match went through while calendar pages stream in.

    A micro-batch adds what it saw and rewrites the periods of the buckets it
    touches, so pages that come late correct earlier periods.  A batch that is
    done again adds the same sightings once more, which changes nothing.
    """
    store = TableStore(spark, work)
    sightings, periods = StructType.fromDDL(SIGHTINGS), StructType.fromDDL(PERIODS)
    columns = sightings.fieldNames()
    if not store.has_matches("periods"):
        stored = Tables(spark, stored_root).fixtures.withColumn("response_id", F.lit(None).cast("bigint")).select(*columns)
        store.write_matches(stored, "sightings", replacing=None)
        store.write_matches(calendar.state_periods(stored), "periods", replacing=None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = landing.calendar_events(batch.filter("kind = 'calendar' AND http_status = 200"))
        store.write_matches(events.filter("match_id IS NOT NULL").select(*columns), "sightings")
        touched = store.buckets_of(events.filter("match_id IS NOT NULL"))
        if touched:
            store.write_matches(calendar.state_periods(store.read_matches("sightings", sightings, touched)), "periods", replacing=touched)

    _read_stream(spark, source_dir, batch_files).writeStream.foreachBatch(handle).option("checkpointLocation", f"{store.root}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()
    return store.read_matches("periods", periods)


def stream_ledger(spark: SparkSession, source_dir: str, work: str, batch_files: int = 1) -> DataFrame:
    """Keep the state of every actions and shots work key while responses stream in.

    Spark's state store holds each key's latest response, so a micro-batch reads
    none that came before, and emits the keys that it changes.  Late and repeated
    responses lose against the one that is held.
    """
    store = TableStore(spark, work)
    keys = ["kind", "match_id", "player_id"]
    responses = _read_stream(spark, source_dir, batch_files).withColumn("state", ingest.response_state())
    latest = ingest.keyed_responses(responses).groupBy(*keys).agg(F.max(F.struct("fetched_at", "response_id", "state")).alias("latest"))

    def handle(changed: DataFrame, batch_id: int) -> None:
        store.append(changed.select(*keys, "latest.*"), "ledger_changes")

    latest.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{store.root}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()
    schema = "kind string, match_id bigint, player_id bigint, fetched_at timestamp, response_id bigint, state string"
    changes = store.appended("ledger_changes", schema)
    # What a key was last changed to has the latest response of all its changes.
    return latest_per_key(changes, keys, [F.col("fetched_at"), F.col("response_id")], ["state"]).select(*ingest.LEDGER_COLUMNS)


def silver_from(tables: dict) -> tuple[DataFrame, DataFrame, DataFrame]:
    cal = calendar.latest_calendar(tables["fixtures"])
    lineups = silver.silver_lineups(tables["lineups"], cal)
    return lineups, silver.silver_actions(tables["actions"], lineups, cal), silver.silver_shots(tables["shots"])


class PlayerMatchRevisions:
    """A player-match table that each micro-batch revises for the matches it
    touches.  Readers take a match's rows from its latest revision."""

    def __init__(self, state: StreamState):
        self.state, self.store = state, state.store
        # The first micro-batch lays the stored tables out by match.
        self.stored = Bronze(state.spark, state.t.root, state.store)

    @cached_property
    def base(self) -> DataFrame:
        """The table before the stream began."""
        t = self.state.t
        stored = {"fixtures": t.fixtures, "lineups": t.match_lineups, "actions": t.match_actions, "shots": t.shot_events}
        return self.store.current("player_match") or self.store.replace(gold.player_match(*silver_from(stored)), "player_match")

    def _calendar_before(self) -> DataFrame:
        last = self.store.appended("revised", COMMITS).orderBy(F.desc("batch_id")).first()
        return self.store.current(f"calendar/{last['attempt']}") if last else calendar.latest_calendar(self.state.t.fixtures)

    def revise(self, batch_id: int) -> None:
        """Compute the matches that a micro-batch touches: by a response of their
        own, or by a calendar page that changes their calendar row."""
        state, store = self.state, self.store
        if state.attempt_of("revised", batch_id):
            return
        attempt = uuid.uuid4().hex
        before = self._calendar_before()
        cal = store.replace(state.fixtures(), f"calendar/{attempt}")
        columns = ["match_id", "round", "home_team", "away_team", "status"]
        now, then = cal.select(*columns), before.select(*columns)
        landed = state.landed("responses").filter(F.col("attempt") == state.attempt_of("landed", batch_id))
        touched = now.exceptAll(then).union(then.exceptAll(now)).select("match_id").union(
            landed.filter("kind != 'calendar' AND match_id IS NOT NULL").select("match_id")
        )
        matches = store.replace(touched.distinct(), f"matches/{attempt}")

        def cut(df: DataFrame) -> DataFrame:
            return df.join(matches, "match_id", "left_semi")

        def stored_rows(name: str, columns: list[str]) -> DataFrame:
            """The touched matches' stored rows; only their buckets are read."""
            return cut(self.stored.laid_out(name, matches)[0]).select(*columns)

        stored = stored_rows("match_lineups", silver.LINEUP_COLUMNS)
        lineups = stored.unionByName(store.replace(state.new_lineups(cut(cal), stored), f"lineups/{attempt}"))
        tables = {
            "fixtures": cut(cal),
            "lineups": lineups,
            "actions": stored_rows("match_actions", silver.ACTION_COLUMNS).unionByName(state.new_actions(lineups)),
            "shots": stored_rows("shot_events", ingest.SHOT_ROW_COLUMNS).unionByName(state.new_shots(lineups)),
        }
        rows = gold.player_match(*silver_from(tables))
        store.append(rows.withColumn("attempt", F.lit(attempt)), "revised_rows")
        revision = matches.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(attempt)})
        store.append(revision, "revised_matches")
        state.commit("revised", batch_id, attempt)

    def current(self) -> DataFrame:
        revisions = self.store.appended("revised_matches", f"match_id bigint, {COMMITS}")
        done = revisions.join(self.store.appended("revised", COMMITS), ["batch_id", "attempt"], "left_semi")
        latest = latest_per_key(done, ["match_id"], [F.col("batch_id")], ["attempt"])
        rows = self.store.appended("revised_rows", StructType([*self.base.schema.fields, ATTEMPT]))
        revised = rows.join(latest, ["match_id", "attempt"], "left_semi").select(*self.base.columns)
        return self.base.join(latest, "match_id", "left_anti").select(*self.base.columns).unionByName(revised)


def stream_player_match(spark: SparkSession, stored_root: str, source_dir: str, work: str, batch_files: int = 1) -> DataFrame:
    """Keep player-match current while landed responses stream in."""
    revisions = PlayerMatchRevisions(StreamState(spark, stored_root, work))
    _run_stream(revisions.state, source_dir, batch_files, revisions.revise)
    return revisions.current()


# DuckDB statement of the ledger that a stream leaves: keys in the file listing
# keep their state, all others take their latest response's.
FINAL_LEDGER_SQL = f"""WITH files AS ({ingest.LEDGER_FROM_FILES_SQL}), landed AS ({ingest.RESPONSE_LEDGER_SQL})
SELECT kind, match_id, player_id, state FROM files
UNION ALL
SELECT kind, match_id, player_id, state FROM landed l WHERE NOT EXISTS (
    SELECT 1 FROM files f WHERE f.kind = l.kind AND f.match_id = l.match_id AND f.player_id IS NOT DISTINCT FROM l.player_id)"""

# DuckDB statement of the history that all calendar pages leave, in whatever order they came.
CALENDAR_HISTORY_SQL = f"""WITH sighting AS (
    SELECT match_id, fetched_at, NULL AS response_id, round, status, start_timestamp FROM fixtures
    UNION ALL SELECT match_id, fetched_at, response_id, round, status, start_timestamp FROM ({landing.PARSE_CALENDAR_PAGES_SQL}) WHERE match_id IS NOT NULL
),
seen AS (
    SELECT match_id, fetched_at, round, status, start_timestamp, struct_pack(round, status, start_timestamp) AS state FROM sighting
    QUALIFY row_number() OVER (PARTITION BY match_id, fetched_at ORDER BY response_id DESC NULLS LAST, coalesce(status = 'Ended', false) DESC) = 1
),
cut AS (
    FROM seen QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at) = 1
        OR lag(state) OVER (PARTITION BY match_id ORDER BY fetched_at) IS DISTINCT FROM state
)
SELECT match_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY match_id ORDER BY fetched_at) AS valid_to, round, status, start_timestamp
FROM cut"""
