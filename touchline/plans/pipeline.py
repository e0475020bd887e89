"""Scheduled runs: ingestion of landed responses, then silver and gold
builds, each writing versioned tables into a shared store.

Order of writes follows the data dependencies: calendar, then lineups (their
pending list reads the new calendar), then action and shot rows, and only
then the ledger that marks their keys done.  Keys whose rows are already in
the store count as loaded, so replaying a run after a failure between the
data and the ledger writes adds nothing.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from touchline.functions.lineage import cut_lineage
from touchline.operators import calendar, gold, ingest, ranking, repair, season_sums, silver, valuation
from touchline.operators.ingest import LEDGER_COLUMNS
from touchline.plans.store import TableStore
from touchline.sources.tables import SCHEMAS, Tables


class Bronze:
    """The current bronze tables: the stored ones, replaced or extended by
    what earlier runs wrote into the store.

    Lineups, actions and shots are laid out by match in the store once a repair
    or a correction had to change them.  Until then the store only holds what
    ingestion added.
    """

    def __init__(self, spark: SparkSession, stored_root: str, store: TableStore):
        self.spark, self.t, self.store = spark, Tables(spark, stored_root), store

    def fixtures(self) -> DataFrame:
        return self.store.current("fixtures") or self.t.fixtures

    def added(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """The rows that the store holds of a table."""
        return self.store.read_matches(name, SCHEMAS[name], buckets)

    def table(self, name: str) -> DataFrame:
        """All current rows of ``match_lineups``, ``match_actions`` or ``shot_events``."""
        added = self.added(name)
        return added if self.store.has_matches(name) else getattr(self.t, name).select(*added.columns).unionByName(added)

    def laid_out(self, name: str, matches: DataFrame) -> tuple[DataFrame, list[int]]:
        """The current rows of all buckets that hold some matches, and these buckets."""
        if not self.store.has_matches(name):
            self.store.write_matches(self.table(name), name, replacing=None)
        buckets = self.store.buckets_of(matches)
        return self.added(name, buckets), buckets

    def to_rewrite(self, name: str, matches: DataFrame) -> tuple[DataFrame, list[int] | None]:
        """The rows that a change to some matches rewrites, and their buckets.

        A table that isn't laid out yet is rewritten whole (None), which lays it out.
        """
        return self.laid_out(name, matches) if self.store.has_matches(name) else (self.table(name), None)

    def lineups(self) -> DataFrame:
        return self.table("match_lineups").select(*silver.LINEUP_COLUMNS)

    def actions(self) -> DataFrame:
        return self.table("match_actions")

    def shots(self) -> DataFrame:
        return self.table("shot_events").select(*ingest.SHOT_ROW_COLUMNS)

    def ledger(self) -> DataFrame:
        return self.store.current("ledger") or ingest.ledger_from_files(self.t.landed_files)

    def landing(self) -> DataFrame:
        return self.t.landing_responses


def _with_stored_keys(ledger: DataFrame, bronze: Bronze) -> DataFrame:
    """Mark keys whose rows are already in the store as loaded."""
    keys = {"match_actions": ("actions", F.col("player_id")), "shot_events": ("shots", F.lit(None).cast("bigint"))}
    stored = [
        bronze.added(name).select(F.lit(kind).alias("kind"), "match_id", player.alias("player_id"), F.lit("loaded").alias("state")).distinct()
        for name, (kind, player) in keys.items()
    ]
    return ingest.merge_ledger(ledger, stored[0].unionByName(stored[1]))


class Ingestion:
    """The steps of one ingestion run; each writes its table once and runs
    only the steps that it needs."""

    def __init__(self, spark: SparkSession, stored_root: str, store: TableStore, landing: DataFrame | None = None):
        self.bronze, self.store = Bronze(spark, stored_root, store), store
        self.landing = landing if landing is not None else self.bronze.landing()

    @cached_property
    def fixtures(self) -> DataFrame:
        return self.store.replace(ingest.ingest_calendar(self.bronze.fixtures(), self.landing), "fixtures")

    @cached_property
    def lineups(self) -> DataFrame:
        cal = calendar.latest_calendar(self.fixtures)
        self.store.write_matches(ingest.ingest_lineups(self.bronze.lineups(), cal, self.landing), "match_lineups")
        return self.bronze.lineups()

    @cached_property
    def ledger_before(self) -> DataFrame:
        # Both work lists and the new ledger read it; file names are parsed once.
        return self.store.replace(_with_stored_keys(self.bronze.ledger(), self.bronze), "ledger_before")

    @cached_property
    def actions(self) -> tuple[DataFrame, DataFrame]:
        """New action rows and the states of their work keys."""
        work = self.store.replace(ingest.actions_work(self.lineups, self.ledger_before, self.landing), "work_actions")
        rows, states = ingest.actions_from_work(work)
        return self.store.replace(rows, "new_actions"), states

    @cached_property
    def shots(self) -> tuple[DataFrame, DataFrame]:
        """New shot rows and the states of their work keys."""
        work = self.store.replace(ingest.shots_work(self.lineups, self.ledger_before, self.landing), "work_shots")
        rows, states = ingest.shots_from_work(work)
        return self.store.replace(rows, "new_shots"), states


def ingest_run(spark: SparkSession, stored_root: str, store: TableStore, landing: DataFrame | None = None) -> dict:
    """One ingestion run over the landed responses.  Returns the written
    tables and this run's new action and shot rows."""
    run = Ingestion(spark, stored_root, store, landing)
    ledger, (new_a, states_a), (new_s, states_s) = run.ledger_before, run.actions, run.shots
    store.write_matches(new_a, "match_actions")
    store.write_matches(new_s, "shot_events")
    new_ledger = store.replace(ingest.merge_ledger(ledger, states_a.unionByName(states_s)).select(*LEDGER_COLUMNS), "ledger")
    return {
        "fixtures": run.fixtures,
        "match_lineups": run.lineups,
        "new_actions": new_a,
        "new_shots": new_s,
        "ledger": new_ledger,
    }


def _player_key(keys: list[str]) -> Column:
    return F.col("player_id") if "player_id" in keys else F.lit(None).cast("bigint").alias("player_id")


def repair_replays(spark: SparkSession, stored_root: str, store: TableStore) -> DataFrame:
    """Take replayed appends out of lineups, actions and shots; returns the
    replayed groups.  Only the buckets of their matches are rewritten, once the
    table is laid out by match.  A second run on the same store finds none."""
    bronze, reports = Bronze(spark, stored_root, store), []
    for name, keys in repair.APPEND_KEYS.items():
        found = store.replace(repair.replayed_groups(bronze.table(name), keys), f"replayed_{name}")
        rows, buckets = bronze.to_rewrite(name, found)
        store.write_matches(repair.without_replays(rows, found, keys), name, replacing=buckets)
        reports.append(found.select(F.lit(name).alias("table_name"), "match_id", _player_key(keys), "copies", "rows_before", "rows_after"))
    return reduce(DataFrame.unionByName, reports)


def apply_corrections(spark: SparkSession, stored_root: str, store: TableStore) -> DataFrame:
    """Bring every match and appearance in lineups, actions and shots to its
    newest landed version; returns what changed.

    Once a table is laid out by match, only the buckets of landed matches are read,
    and those of changed ones rewritten, in one step after its changes are written.  A run that
    stops in between is started again and finds the tables done so far unchanged.
    """
    bronze, reports = Bronze(spark, stored_root, store), []
    versions = repair.landed_versions(bronze.landing(), bronze.fixtures())
    kinds = {"match_lineups": "lineups", "match_actions": "actions", "shot_events": "shots"}
    for name, keys in repair.APPEND_KEYS.items():
        version = store.replace(versions[name], f"landed_{name}")
        rows, _ = bronze.to_rewrite(name, version)
        changes = store.replace(repair.version_changes(rows, version, keys), f"changes_{name}")
        rows, buckets = bronze.to_rewrite(name, changes.filter("change != 'same'"))
        store.write_matches(repair.with_versions(rows, version, changes, keys), name, replacing=buckets)
        reports.append(changes.select(F.lit(kinds[name]).alias("kind"), "match_id", _player_key(keys), "rows_before", "rows_after", "change"))
    return reduce(DataFrame.unionByName, reports)


def table_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_silver(spark: SparkSession, fixtures, lineups, actions, shots, store: TableStore) -> dict:
    """Write silver lineups, shots and actions; actions read the written lineups."""
    cal = calendar.latest_calendar(fixtures)
    sl = store.replace(silver.silver_lineups(lineups, cal), "silver_lineups")
    ss = store.replace(silver.silver_shots(shots), "silver_shots")
    sa = store.replace(silver.silver_actions(actions, sl, cal), "silver_actions")
    return {"silver_lineups": sl, "silver_shots": ss, "silver_actions": sa}


def build_gold(spark: SparkSession, lineups_silver, actions_silver, shots_silver, store: TableStore) -> dict:
    """Write player-match once; team-match and player-season read it, and the
    scouting table reads player-season."""
    pm = store.replace(gold.player_match(lineups_silver, actions_silver, shots_silver), "player_match_gold")
    tm = store.replace(gold.team_match(pm), "team_match_gold")
    ps = store.replace(gold.player_season(pm), "player_season_gold")
    sc = store.replace(gold.scouting_percentiles(ps), "scouting_percentiles_gold")
    return {
        "player_match_gold": pm,
        "team_match_gold": tm,
        "player_season_gold": ps,
        "scouting_percentiles_gold": sc,
    }


def run_all(spark: SparkSession, stored_root: str, store: TableStore) -> DataFrame:
    """Ingest landed responses, then rebuild silver and gold, in order."""
    written = ingest_run(spark, stored_root, store)
    bronze = Bronze(spark, stored_root, store)
    s = build_silver(spark, written["fixtures"], written["match_lineups"], bronze.actions(), bronze.shots(), store)
    g = build_gold(spark, s["silver_lineups"], s["silver_actions"], s["silver_shots"], store)
    return table_counts(spark, {**{k: written[k] for k in ("fixtures", "match_lineups", "ledger")}, **s, **g})


def row_hash(df: DataFrame, cols: list[str]) -> Column:
    """Hash of some columns.

    The hash function skips NULLs.  Each field is hashed with a flag that tells
    whether it is NULL, so that a value which moves to another column counts.
    """

    def fields(column: Column, kind: DataType) -> list[Column]:
        inner = kind.fields if isinstance(kind, StructType) else []
        below = [x for f in inner for x in fields(column[f.name], f.dataType)]
        return [column.isNull(), *(below or [column])]

    return F.xxhash64(*[x for c in cols for x in fields(F.col(c), df.schema[c].dataType)])


def hash_sum(hashes: Column) -> Column:
    """Exact sum of 64-bit hashes.  The halves are added up as whole numbers and
    joined once per group, since sums of wide decimals are slow for every row."""
    high, low = F.sum(F.shiftright(hashes, 32)), F.sum(hashes.bitwiseAND(F.lit(2**32 - 1)))
    return (high.cast("decimal(19,0)") * F.lit(2**32).cast("decimal(10,0)") + low).cast("decimal(30,0)")


def no_values_hash(cols: list[str]) -> Column:
    """``row_hash`` of columns that are all NULL."""
    return F.xxhash64(*[F.lit(True) for _ in cols]).cast("decimal(20,0)")


_CONTEXT = ["team_name", "team_side", "player_name", "position"]
_MATCH_CONTEXT = ["round", "home_team", "away_team"]


def changed_silver_matches(stored: DataFrame, actions: DataFrame, lineups_silver: DataFrame, cal: DataFrame) -> DataFrame:
    """Matches whose silver action rows would differ from the stored ones,
    found without joining the raw actions.

    A silver row is an action row with its appearance's lineup context (once
    per lineup row of the key, or once with NULL context) and its match's
    calendar context.  So per appearance the stored rows' sums of row hashes
    follow from per-appearance sums over the inputs: the action part is
    ``max(k, 1) * A``, the context part ``n * L`` (``k`` lineup rows with hash
    sum ``L``; ``n`` actions with hash sum ``A``).  Both sides are compared on
    aggregates of one row per appearance and one row per match.
    """
    from touchline.operators.silver import ACTION_COLUMNS

    keys = ["match_id", "player_id"]
    # Both tables of appearances are used twice; the large tables are read once.
    act = cut_lineage(actions.groupBy(*keys).agg(F.count("*").alias("n"), hash_sum(row_hash(actions, ACTION_COLUMNS)).alias("a")))
    ctx = lineups_silver.groupBy(*keys).agg(F.count("*").alias("k"), hash_sum(row_hash(lineups_silver, _CONTEXT)).alias("l"))
    null_ctx = no_values_hash(_CONTEXT)
    k = F.coalesce(F.col("k"), F.lit(0))
    expected = act.join(ctx, keys, "left").select(
        *keys,
        (F.col("n") * F.greatest(k, F.lit(1))).alias("e_rows"),
        (F.col("a") * F.greatest(k, F.lit(1))).alias("e_act"),
        (F.col("n") * F.when(k > 0, F.col("l")).otherwise(null_ctx)).alias("e_ctx"),
    )
    match_context = row_hash(stored, _MATCH_CONTEXT)
    have = cut_lineage(
        stored.groupBy(*keys).agg(
            F.count("*").alias("s_rows"),
            hash_sum(row_hash(stored, ACTION_COLUMNS)).alias("s_act"),
            hash_sum(row_hash(stored, _CONTEXT)).alias("s_ctx"),
            F.min(match_context).alias("s_min"),
            F.max(match_context).alias("s_max"),
        )
    )
    per_app = expected.join(have, keys, "full_outer").filter(
        ~(
            F.col("e_rows").eqNullSafe(F.col("s_rows"))
            & F.col("e_act").eqNullSafe(F.col("s_act"))
            & F.col("e_ctx").eqNullSafe(F.col("s_ctx"))
        )
    ).select("match_id")
    want_cal = act.select("match_id").distinct().join(
        cal.select("match_id", row_hash(cal, _MATCH_CONTEXT).alias("e_cal")), "match_id", "left"
    ).select("match_id", F.coalesce("e_cal", no_values_hash(_MATCH_CONTEXT)).alias("e_cal"))
    have_cal = have.groupBy("match_id").agg(F.min("s_min").alias("s_min"), F.max("s_max").alias("s_max"))
    per_match = want_cal.join(have_cal, "match_id", "inner").filter(
        (F.col("e_cal") != F.col("s_min")) | (F.col("e_cal") != F.col("s_max"))
    ).select("match_id")
    return per_app.unionByName(per_match).distinct()


def refresh_silver_actions(stored: DataFrame, actions, lineups, fixtures, store: TableStore) -> DataFrame:
    """Bring a stored silver actions table up to date.

    Only matches whose action, lineup or calendar inputs changed are
    recomputed: their inputs are cut to the changed matches (a semi join with
    a table of match ids) before the silver joins run, and their new rows
    replace the stored ones; all other rows are kept as stored.
    """
    cal = calendar.latest_calendar(fixtures)
    lineups_silver = silver.silver_lineups(lineups, cal)
    changed = store.replace(changed_silver_matches(stored, actions, lineups_silver, cal), "silver_changed_matches")

    def cut(df):
        return df.join(changed, "match_id", "left_semi").select(*df.columns)

    fresh = silver.silver_actions(cut(actions), cut(lineups_silver), cut(cal))
    kept = stored.join(changed, "match_id", "left_anti").select(*stored.columns)
    return store.replace(kept.unionByName(fresh.select(*stored.columns)), "silver_actions")


def refresh_value_summary(before: DataFrame, after: DataFrame, store: TableStore) -> DataFrame:
    """Bring the summary of action values up to date after some matches changed.

    The store holds how often each value occurs.  ``before`` and ``after`` are the
    valued actions of the changed matches; no other match is read.
    """
    rows = [valuation.value_rows(df) for df in (before, after)]
    counts = ranking.revise_counts(store.current("value_counts"), *rows, valuation.VALUE_GROUP)
    return valuation.summarise_counts(store.replace(counts, "value_counts"))


def refresh_scouting(sums: DataFrame, before: DataFrame, after: DataFrame, store: TableStore) -> DataFrame:
    """Bring the scouting percentiles up to date after some matches changed.

    ``sums`` are the stored season sums; ``before`` and ``after`` are the
    player-match rows of the changed matches.  No other match is read: players are
    ranked anew from one row per player and position.  The new sums are stored as
    ``season_sums``.  A run that failed is done again with the same ``sums``.
    """
    current = store.replace(season_sums.revise_season_sums(sums, before, after), "season_sums")
    return gold.scouting_percentiles(season_sums.season_from_sums(current))


def match_inputs(lineups_silver: DataFrame, actions_silver: DataFrame, shots_silver: DataFrame) -> DataFrame:
    """Per match and silver table, the number of rows and the sum of their
    hashes: what a player-match table was built from."""
    tables = {"lineups": lineups_silver, "actions": actions_silver, "shots": shots_silver}
    rows = [df.select("match_id", F.lit(name).alias("source"), row_hash(df, df.columns).alias("h")) for name, df in tables.items()]
    union = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return union.groupBy("match_id", "source").agg(F.count("*").alias("n"), hash_sum(F.col("h")).alias("h"))


def update_player_match(
    stored: DataFrame, inputs: DataFrame, lineups_silver, actions_silver, shots_silver, store: TableStore
) -> DataFrame:
    """Bring a stored player-match table up to date.

    ``inputs`` is what ``match_inputs`` gave when the table was stored.  Only
    matches whose silver rows have changed since are computed.  The new inputs
    are stored last, so a run that fails before is simply done again.
    """
    now = store.replace(match_inputs(lineups_silver, actions_silver, shots_silver), "match_inputs_now")
    inputs = inputs.select(*now.columns)
    differing = now.exceptAll(inputs).union(inputs.exceptAll(now)).select("match_id").distinct()
    changed = store.replace(differing, "changed_matches")

    def cut(df: DataFrame) -> DataFrame:
        return df.join(changed, "match_id", "left_semi").select(*df.columns)

    fresh = gold.player_match(cut(lineups_silver), cut(actions_silver), cut(shots_silver))
    kept = stored.join(changed, "match_id", "left_anti")
    updated = store.replace(kept.unionByName(fresh).select(*stored.columns), "player_match_gold")
    store.replace(now, "match_inputs")
    return updated


def refresh_player_match(
    stored: DataFrame, inputs: DataFrame, lineups_silver, actions_silver, shots_silver, store: TableStore
) -> DataFrame:
    """Update a stored player-match table, then rebuild the team, season and
    scouting tables from it."""
    pm = update_player_match(stored, inputs, lineups_silver, actions_silver, shots_silver, store)
    store.replace(gold.team_match(pm), "team_match_gold")
    season = store.replace(gold.player_season(pm), "player_season_gold")
    store.replace(gold.scouting_percentiles(season), "scouting_percentiles_gold")
    return pm
