"""Jobs: each function takes a session and the folder holding the stored
tables, and returns the DataFrame of one report or table.

Parameters that a user would normally pass (a team, a round, players) default
to values read from the data itself, so every job runs unattended over whole
tables: the team is the home side of the lowest-numbered ended match, and the
round is that match's round.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import (
    audits,
    calendar,
    form,
    game_states as states,
    gold,
    ingest,
    keepers,
    outlook,
    partners,
    possession,
    reports,
    silver,
    similarity,
    strength,
    threat_fit,
    valuation,
    weight_fit,
)
from touchline.sources import landing as landing_src
from touchline.operators.ranking import approx_percent_ranks
from touchline.plans import pipeline
from touchline.plans.session import configure, scratch_path
from touchline.plans.store import TableStore
from touchline.sources.tables import Tables


@dataclass
class Chain:
    """Silver and gold tables over one root, each built when first asked for.

    Gold tables are written to the shared folder once, and what follows reads
    the written table.
    """

    spark: SparkSession
    root: str

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.spark, scratch_path(self.spark, "tables"))

    @cached_property
    def t(self) -> Tables:
        return Tables(self.spark, self.root)

    @cached_property
    def calendar(self) -> DataFrame:
        return calendar.latest_calendar(self.t.fixtures)

    @cached_property
    def lineups(self) -> DataFrame:
        return silver.silver_lineups(self.t.match_lineups, self.calendar)

    @cached_property
    def shots(self) -> DataFrame:
        return silver.silver_shots(self.t.shot_events)

    @cached_property
    def actions(self) -> DataFrame:
        return silver.silver_actions(self.t.match_actions, self.lineups, self.calendar)

    @cached_property
    def player_match(self) -> DataFrame:
        return self.store.replace(gold.player_match(self.lineups, self.actions, self.shots), "player_match_gold")

    @cached_property
    def team_match(self) -> DataFrame:
        return self.store.replace(gold.team_match(self.player_match), "team_match_gold")

    @cached_property
    def season(self) -> DataFrame:
        return self.store.replace(gold.player_season(self.player_match), "player_season_gold")

    @cached_property
    def scouting(self) -> DataFrame:
        return gold.scouting_percentiles(self.season)

    @cached_property
    def valued(self) -> DataFrame:
        return valuation.valued_actions(self.actions)

    @cached_property
    def finishing(self) -> DataFrame:
        return valuation.finishing_profile(self.shots, self.t.match_lineups)

    @cached_property
    def reference_match(self):
        """The lowest-numbered ended match: supplies default team and round."""
        row = (
            self.calendar.filter(F.col("status") == "Ended")
            .select("match_id", "round", "home_team", "away_team")
            .orderBy("match_id")
            .first()
        )
        if row is None:
            raise ValueError("no ended match in the calendar")
        return row


def _chain(spark: SparkSession, root: str) -> Chain:
    return Chain(configure(spark), root)


# ---------------------------------------------------------------- calendar

def latest_calendar(spark, root):
    return _chain(spark, root).calendar


def calendar_refetches(spark, root):
    return calendar.calendar_refetches(Tables(spark, root).fixtures)


def resume_round(spark, root):
    return calendar.resume_round(_chain(spark, root).calendar)


def finished_round_prefix(spark, root):
    return calendar.finished_round_prefix(_chain(spark, root).calendar)


# ------------------------------------------------------------ silver / gold

def silver_lineups(spark, root):
    c = _chain(spark, root)
    return c.store.replace(c.lineups, "silver_lineups")


def silver_shots(spark, root):
    c = _chain(spark, root)
    return c.store.replace(c.shots, "silver_shots")


def silver_actions(spark, root):
    c = _chain(spark, root)
    return c.store.replace(c.actions, "silver_actions")


def player_match_gold(spark, root):
    return _chain(spark, root).player_match


def team_match_gold(spark, root):
    return _chain(spark, root).team_match


def team_match_by_name(spark, root):
    return gold.team_match(_chain(spark, root).player_match, pair_by="team_name", with_risk=False)


def player_season_gold(spark, root):
    return _chain(spark, root).season


def scouting_percentiles_gold(spark, root):
    return _chain(spark, root).scouting


def player_stints(spark, root):
    return gold.player_stints(_chain(spark, root).player_match)


def stint_percentiles(spark, root):
    return gold.stint_percentiles(gold.player_stints(_chain(spark, root).player_match))


def player_stints_first_form(spark, root):
    return gold.player_stints_first_form(_chain(spark, root).player_match)


def competition_player_season(spark, root):
    c = _chain(spark, root)
    return competition_season(c).select(
        "tournament_id",
        "season_id",
        "player_id",
        "position",
        "player_name",
        "team_name",
        "total_minutes",
        "xt_total",
        "xt_p90",
        "xg_p90",
        "pass_accuracy_pct",
    )


def competition_season(c: Chain) -> DataFrame:
    comp = c.calendar.select("match_id", "tournament_id", "season_id")
    pm = c.player_match.join(comp, "match_id", "inner")
    return gold.player_season(pm, scope=["tournament_id", "season_id"])


def competition_scouting_percentiles(spark, root):
    c = _chain(spark, root)
    metrics = ["pct_xt", "pct_xg", "pct_pass_acc", "pct_sav_quality"]
    pct = gold.scouting_percentiles(
        competition_season(c),
        key=["tournament_id", "season_id", "player_id", "position"],
        cohort=["tournament_id", "season_id", "position"],
        metrics=metrics,
    )
    return pct.select("tournament_id", "season_id", "player_id", "position", *metrics)


def approx_scouting_percentiles(spark, root):
    q = gold.qualify(_chain(spark, root).season)
    ranked = approx_percent_ranks(q, ["position"], {"pct_xt": F.col("xt_p90"), "pct_xg": F.col("xg_p90")})
    return ranked.select("player_id", "position", "xt_p90", "xg_p90", "pct_xt", "pct_xg")


# -------------------------------------------------------------- valuation

def valued_actions(spark, root):
    return _chain(spark, root).valued


def xt_profile(spark, root):
    c = _chain(spark, root)
    return valuation.xt_profile(c.valued, c.t.match_lineups)


def finishing_profile(spark, root):
    return _chain(spark, root).finishing


def squad_profile(spark, root):
    return valuation.squad_profile(Tables(spark, root).match_lineups)


def player_match_adjusted(spark, root):
    c = _chain(spark, root)
    return valuation.player_match_adjusted(c.lineups, c.actions, c.shots)


def action_value_summary(spark, root):
    return valuation.action_value_summary(_chain(spark, root).valued)


def approx_action_value_quantiles(spark, root):
    return valuation.approx_action_value_quantiles(_chain(spark, root).valued)


def fit_threat_grid(spark, root):
    t = Tables(spark, root)
    return threat_fit.fit_threat_grid(t.match_actions, t.shot_events)


def fit_action_weights(spark, root):
    """The weights are fitted to stored silver actions, which are read twice.
    Only the columns that the fit and the player-match table use are stored."""
    c = _chain(spark, root)
    actions = c.store.replace(c.actions.select(*weight_fit.ACTION_COLUMNS), "silver_actions")
    return weight_fit.fit_action_weights(c.store.replace(gold.player_match(c.lineups, actions, c.shots), "player_match_gold"), actions)


# ---------------------------------------------------------- form and strength

def player_form(spark, root):
    c = _chain(spark, root)
    return form.player_form(c.player_match, c.calendar)


def team_strength(spark, root):
    c = _chain(spark, root)
    return strength.team_strength(c.player_match, c.calendar)


def teammate_pairs(spark, root):
    c = _chain(spark, root)
    return partners.teammate_pairs(c.t.match_lineups, c.shots)


def goalkeeper_profile(spark, root):
    c = _chain(spark, root)
    return keepers.goalkeeper_profile(c.t.match_lineups, c.shots)


def game_states(spark, root):
    c = _chain(spark, root)
    return states.game_states(c.t.match_lineups, c.shots, c.calendar)


def match_briefings(spark, root):
    c = _chain(spark, root)
    return outlook.match_briefings(c.calendar, c.player_match, c.season)


def season_forecast(spark, root):
    c = _chain(spark, root)
    return outlook.season_forecast(reports.league_table(c.team_match, c.calendar), c.calendar, c.team_match)


def possession_chains(spark, root):
    return possession.possession_chains(Tables(configure(spark), root).landing_responses)


# ---------------------------------------------------------------- reports

def top_threat_per_90(spark, root):
    return reports.top_threat_per_90(_chain(spark, root).player_match)


def top_finishers(spark, root):
    return reports.top_finishers(_chain(spark, root).finishing)


def top_defenders(spark, root):
    c = _chain(spark, root)
    return reports.top_defenders(c.player_match, c.reference_match["home_team"])


def match_comparison(spark, root):
    c = _chain(spark, root)
    m = c.reference_match
    return reports.match_comparison(c.player_match, m["round"], [m["home_team"], m["away_team"]])


def match_top_players(spark, root):
    c = _chain(spark, root)
    m = c.reference_match
    return reports.match_top_players(c.player_match, m["round"], [m["home_team"], m["away_team"]])


def team_match_log(spark, root):
    c = _chain(spark, root)
    return reports.team_match_log(c.team_match, c.reference_match["home_team"])


def league_table(spark, root):
    c = _chain(spark, root)
    return reports.league_table(c.team_match, c.calendar)


def squad_report(spark, root):
    c = _chain(spark, root)
    return reports.squad_report(c.season, c.reference_match["home_team"])


def multi_position_players(spark, root):
    c = _chain(spark, root)
    return reports.multi_position_players(c.season, c.reference_match["home_team"])


def squad_scouting(spark, root):
    c = _chain(spark, root)
    return reports.squad_scouting(c.scouting, c.reference_match["home_team"])


def radar_profile(spark, root):
    c = _chain(spark, root)
    team = c.reference_match["home_team"]
    ids = c.scouting.filter(F.col("team_name") == team).select("player_id")
    return reports.radar_profile(c.scouting, ids)


def similar_players(spark, root):
    return similarity.similar_players(_chain(spark, root).scouting)


def gold_in_reading_order(spark, root):
    """Write the gold tables sorted for readers; returns how many rows each has."""
    c = _chain(spark, root)
    tables = {"team_match_gold": c.team_match, "player_season_gold": c.season, "scouting_percentiles_gold": c.scouting}
    return pipeline.table_counts(spark, {n: c.store.replace(gold.ordered(df, n), f"{n}_in_order") for n, df in tables.items()})


def publish_team_reports(spark, root):
    """Every team's match log, squad sheet and scouting sheet are written, a
    team's lines together and in order; returns the index of their lines."""
    c = _chain(spark, root)
    scouting = c.store.replace(c.scouting, "scouting_percentiles_gold")
    sheets = reports.team_sheets(c.team_match, c.season, scouting)
    return reports.sheet_index({name: c.store.replace(df, f"{name}_sheets") for name, df in sheets.items()})


def spot_check_sample(spark, root, n: int = 5, seed: int = 7):
    return reports.seeded_sample(
        _chain(spark, root).shots, n, seed, ["shot_id", "match_id", "player_id", "x_m", "y_m", "xg", "xgot"]
    )


def spot_check_lineups(spark, root, n: int = 5, seed: int = 7):
    return reports.seeded_sample(
        _chain(spark, root).lineups,
        n,
        seed,
        ["match_id", "team_side", "player_id", "player_name", "position", "minutes_played", "team_name"],
    )


def spot_check_geometry(spark, root, n: int = 5, seed: int = 7):
    cols = [
        "match_id",
        "player_id",
        "event_action_type",
        "player_coordinates",
        "pass_end_coordinates",
        "x_origin_m",
        "y_origin_m",
        "x_end_m",
        "y_end_m",
        "zone_x_origin",
        "zone_y_origin",
        "zone_x_end",
        "zone_y_end",
    ]
    return reports.seeded_sample(_chain(spark, root).actions, n, seed, cols)


def preview_actions(spark, root):
    return reports.preview_actions(_chain(spark, root).actions)


# ----------------------------------------------------------------- audits

def category_counts(spark, root):
    return audits.category_counts(Tables(spark, root).match_actions)


def action_catalog(spark, root):
    return audits.action_catalog(Tables(spark, root).match_actions)


def outcome_breakdown(spark, root):
    return audits.outcome_breakdown(Tables(spark, root).match_actions)


def lineup_key_duplicates(spark, root):
    return audits.lineup_key_duplicates(Tables(spark, root).match_lineups)


def unmatched_actions(spark, root):
    t = Tables(spark, root)
    return audits.unmatched_actions(t.match_actions, t.match_lineups)


def unmatched_lineups(spark, root):
    t = Tables(spark, root)
    return audits.unmatched_lineups(t.match_lineups, t.fixtures)


def audit_reconciliation(spark, root):
    c = _chain(spark, root)
    return audits.audit_reconciliation(c.lineups, c.player_match, c.reference_match["home_team"])


def season_rollup_by_competition_team(spark, root):
    c = _chain(spark, root)
    competitions = c.calendar.select("match_id", *calendar.COMPETITION)
    stints = gold.player_stints(c.player_match.join(competitions, "match_id"), scope=calendar.COMPETITION)
    return audits.season_rollup(c.store.replace(stints, "competition_stints"), c.team_match, competitions)


def audit_metrics(spark, root):
    c = _chain(spark, root)
    return audits.audit_metrics(c.player_match, c.reference_match["home_team"])


# -------------------------------------------------------------- ingestion

def ledger_from_files(spark, root):
    return ingest.ledger_from_files(Tables(spark, root).landed_files)


def skipped_file_names(spark, root):
    return ingest.skipped_file_names(Tables(spark, root).landed_files)


def response_ledger(spark, root):
    return ingest.response_ledger(Tables(spark, root).landing_responses)


def quarantine_responses(spark, root):
    """Quarantined responses are written apart, then read back."""
    store = TableStore(spark, scratch_path(spark, "quarantine"))
    return store.replace(ingest.quarantine_responses(Tables(spark, root).landing_responses), "quarantine")


def late_arrivals(spark, root):
    return ingest.late_arrivals(Tables(spark, root).landing_responses)


def parse_calendar_pages(spark, root):
    return landing_src.parse_calendar_pages(Tables(spark, root).landing_responses)


def parse_lineup_payloads(spark, root):
    return landing_src.parse_lineup_payloads(Tables(spark, root).landing_responses)


def parse_action_payloads(spark, root):
    return landing_src.parse_action_payloads(Tables(spark, root).landing_responses)


def parse_shot_payloads(spark, root):
    return landing_src.parse_shot_payloads(Tables(spark, root).landing_responses)


def calendar_horizon(spark, root):
    c = _chain(spark, root)
    return ingest.calendar_horizon(c.calendar, c.t.landing_responses).drop("body")


def pending_lineups(spark, root):
    c = _chain(spark, root)
    return ingest.pending_lineups(c.calendar, c.t.match_lineups)


def pending_actions(spark, root):
    t = Tables(spark, root)
    return ingest.pending_actions(t.match_lineups, ingest.ledger_from_files(t.landed_files))


def pending_shots(spark, root):
    t = Tables(spark, root)
    return ingest.pending_shots(t.match_lineups, ingest.ledger_from_files(t.landed_files))


def ignored_refetches(spark, root):
    t = Tables(spark, root)
    return ingest.ignored_refetches(t.match_lineups, ingest.ledger_from_files(t.landed_files), t.landing_responses)


def _ingestion(spark, root) -> pipeline.Ingestion:
    return pipeline.Ingestion(spark, root, TableStore(spark, scratch_path(spark, "ingest")))


def ingest_calendar(spark, root):
    return _ingestion(spark, root).fixtures


def ingest_lineups(spark, root):
    return _ingestion(spark, root).lineups


def ingest_actions(spark, root):
    return _ingestion(spark, root).actions[0]


def ingest_shots(spark, root):
    return _ingestion(spark, root).shots[0]


def repair_replays(spark, root):
    return pipeline.repair_replays(spark, root, TableStore(spark, scratch_path(spark, "repair")))


def apply_corrections(spark, root):
    return pipeline.apply_corrections(configure(spark), root, TableStore(spark, scratch_path(spark, "corrections")))


def run_all(spark, root):
    return pipeline.run_all(spark, root, TableStore(spark, scratch_path(spark, "run")))


def build_silver(spark, root):
    t = Tables(spark, root)
    store = TableStore(spark, scratch_path(spark, "silver"))
    written = pipeline.build_silver(spark, t.fixtures, t.match_lineups, t.match_actions, t.shot_events, store)
    return pipeline.table_counts(spark, written)


def build_gold(spark, root):
    c = _chain(spark, root)
    store = TableStore(spark, scratch_path(spark, "gold"))
    written = pipeline.build_gold(spark, c.lineups, c.actions, c.shots, store)
    return pipeline.table_counts(spark, written)
