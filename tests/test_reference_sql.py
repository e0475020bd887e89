"""Each job that has a DuckDB statement of its result, compared with it as a
bag of rows over the same stored tables."""

import os

import pytest

from helpers import assert_same_bag, duck
from touchline.operators import audits, calendar, form, game_states, gold, ingest, keepers, outlook, partners, possession, reports, silver, similarity, valuation
from touchline.plans import jobs
from touchline.sources import landing

CASES = {
    "latest_calendar": (jobs.latest_calendar, calendar.LATEST_CALENDAR_SQL),
    "calendar_refetches": (jobs.calendar_refetches, calendar.CALENDAR_REFETCHES_SQL),
    "resume_round": (jobs.resume_round, calendar.RESUME_ROUND_SQL),
    "finished_round_prefix": (jobs.finished_round_prefix, calendar.FINISHED_ROUND_PREFIX_SQL),
    "silver_lineups": (jobs.silver_lineups, silver.SILVER_LINEUPS_SQL),
    "silver_shots": (jobs.silver_shots, silver.SILVER_SHOTS_SQL),
    "silver_actions": (jobs.silver_actions, silver.SILVER_ACTIONS_SQL),
    "player_match_gold": (jobs.player_match_gold, gold.PLAYER_MATCH_GOLD_SQL),
    "team_match_gold": (jobs.team_match_gold, gold.TEAM_MATCH_GOLD_SQL),
    "team_match_by_name": (jobs.team_match_by_name, gold.TEAM_MATCH_BY_NAME_SQL),
    "player_season_gold": (jobs.player_season_gold, gold.PLAYER_SEASON_GOLD_SQL),
    "player_stints": (jobs.player_stints, gold.PLAYER_STINTS_SQL),
    "stint_percentiles": (jobs.stint_percentiles, gold.STINT_PERCENTILES_SQL),
    "scouting_percentiles_gold": (jobs.scouting_percentiles_gold, gold.SCOUTING_PERCENTILES_SQL),
    "competition_player_season": (jobs.competition_player_season, gold.COMPETITION_PLAYER_SEASON_SQL),
    "competition_scouting_percentiles": (
        jobs.competition_scouting_percentiles,
        gold.COMPETITION_SCOUTING_PERCENTILES_SQL,
    ),
    "category_counts": (jobs.category_counts, audits.CATEGORY_COUNTS_SQL),
    "action_catalog": (jobs.action_catalog, audits.ACTION_CATALOG_SQL),
    "outcome_breakdown": (jobs.outcome_breakdown, audits.OUTCOME_BREAKDOWN_SQL),
    "lineup_key_duplicates": (jobs.lineup_key_duplicates, audits.LINEUP_KEY_DUPLICATES_SQL),
    "unmatched_actions": (jobs.unmatched_actions, audits.UNMATCHED_ACTIONS_SQL),
    "unmatched_lineups": (jobs.unmatched_lineups, audits.UNMATCHED_LINEUPS_SQL),
    "ledger_from_files": (jobs.ledger_from_files, ingest.LEDGER_FROM_FILES_SQL),
    "skipped_file_names": (jobs.skipped_file_names, ingest.SKIPPED_FILE_NAMES_SQL),
    "late_arrivals": (jobs.late_arrivals, ingest.LATE_ARRIVALS_SQL),
    "top_threat_per_90": (jobs.top_threat_per_90, reports.TOP_THREAT_PER_90_SQL),
    "top_defenders": (jobs.top_defenders, reports.TOP_DEFENDERS_SQL),
    "match_top_players": (jobs.match_top_players, reports.MATCH_TOP_PLAYERS_SQL),
    "match_comparison": (jobs.match_comparison, reports.MATCH_COMPARISON_SQL),
    "squad_report": (jobs.squad_report, reports.SQUAD_REPORT_SQL),
    "multi_position_players": (jobs.multi_position_players, reports.MULTI_POSITION_PLAYERS_SQL),
    "squad_scouting": (jobs.squad_scouting, reports.SQUAD_SCOUTING_SQL),
    "team_match_log": (jobs.team_match_log, reports.TEAM_MATCH_LOG_SQL),
    "audit_metrics": (jobs.audit_metrics, reports.AUDIT_METRICS_SQL),
    "audit_reconciliation": (jobs.audit_reconciliation, reports.AUDIT_RECONCILIATION_SQL),
    "radar_profile": (jobs.radar_profile, reports.RADAR_PROFILE_SQL),
    "player_form": (jobs.player_form, form.PLAYER_FORM_SQL),
    "teammate_pairs": (jobs.teammate_pairs, partners.TEAMMATE_PAIRS_SQL),
    "similar_players": (jobs.similar_players, similarity.SIMILAR_PLAYERS_SQL),
    "game_states": (jobs.game_states, game_states.GAME_STATES_SQL),
    "goalkeeper_profile": (jobs.goalkeeper_profile, keepers.GOALKEEPER_PROFILE_SQL),
    "possession_chains": (jobs.possession_chains, possession.POSSESSION_CHAINS_SQL),
    "match_briefings": (jobs.match_briefings, outlook.MATCH_BRIEFINGS_SQL),
    "league_table": (jobs.league_table, reports.LEAGUE_TABLE_SQL),
    "top_finishers": (jobs.top_finishers, reports.TOP_FINISHERS_SQL),
    "player_stints_first_form": (jobs.player_stints_first_form, reports.PLAYER_STINTS_FIRST_FORM_SQL),
    "pending_actions": (jobs.pending_actions, ingest.PENDING_ACTIONS_SQL),
    "pending_shots": (jobs.pending_shots, ingest.PENDING_SHOTS_SQL),
    "pending_lineups": (jobs.pending_lineups, ingest.PENDING_LINEUPS_SQL),
    "response_ledger": (jobs.response_ledger, ingest.RESPONSE_LEDGER_SQL),
    "calendar_horizon": (jobs.calendar_horizon, ingest.CALENDAR_HORIZON_SQL),
    "ingest_calendar": (jobs.ingest_calendar, ingest.INGEST_CALENDAR_SQL),
    "ingest_lineups": (jobs.ingest_lineups, ingest.INGEST_LINEUPS_SQL),
    "ingest_actions": (jobs.ingest_actions, ingest.INGEST_ACTIONS_SQL),
    "ingest_shots": (jobs.ingest_shots, ingest.INGEST_SHOTS_SQL),
    "ignored_refetches": (jobs.ignored_refetches, ingest.IGNORED_REFETCHES_SQL),
    "build_silver": (jobs.build_silver, gold.BUILD_SILVER_SQL),
    "build_gold": (jobs.build_gold, gold.BUILD_GOLD_SQL),
    "quarantine_responses": (jobs.quarantine_responses, ingest.QUARANTINE_RESPONSES_SQL),
    "parse_calendar_pages": (jobs.parse_calendar_pages, landing.PARSE_CALENDAR_PAGES_SQL),
    "parse_lineup_payloads": (jobs.parse_lineup_payloads, landing.PARSE_LINEUP_PAYLOADS_SQL),
    "parse_action_payloads": (jobs.parse_action_payloads, landing.PARSE_ACTION_PAYLOADS_SQL),
    "parse_shot_payloads": (jobs.parse_shot_payloads, landing.PARSE_SHOT_PAYLOADS_SQL),
    "squad_profile": (jobs.squad_profile, valuation.SQUAD_PROFILE_SQL),
    "valued_actions": (jobs.valued_actions, valuation.VALUED_ACTIONS_SQL),
    "xt_profile": (jobs.xt_profile, valuation.XT_PROFILE_SQL),
    "finishing_profile": (jobs.finishing_profile, valuation.FINISHING_PROFILE_SQL),
    "player_match_adjusted": (jobs.player_match_adjusted, valuation.PLAYER_MATCH_ADJUSTED_SQL),
    "action_value_summary": (jobs.action_value_summary, valuation.ACTION_VALUE_SUMMARY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job, sql = CASES[name]
    assert_same_bag(job(spark, root), duck(root), sql)
