"""DuckDB SQL that states what some queries return, keyed by query name.

The SQL lives beside each query's code; this module only gathers it.  The
queries run over views named after the landed tables.
"""

from pitchside.plans import ingest, matches, scouting

ORACLE_SQL = {
    "team_totals": matches.TEAM_TOTALS_SQL,
    "scoreline": matches.SCORELINE_SQL,
    "match_index": matches.MATCH_INDEX_SQL,
    "match_summary": matches.MATCH_SUMMARY_SQL,
    "season_table": matches.SEASON_TABLE_SQL,
    "team_form_guide": matches.TEAM_FORM_GUIDE_SQL,
    "possession_counts": matches.POSSESSION_COUNTS_SQL,
    "season_touches_mean": matches.SEASON_TOUCHES_MEAN_SQL,
    "team_fixtures": matches.TEAM_FIXTURES_SQL,
    "xg_race": matches.XG_RACE_SQL,
    "match_sides": matches.MATCH_SIDES_SQL,
    "ordered_events": matches.ORDERED_EVENTS_SQL,
    "goal_markers": matches.GOAL_MARKERS_SQL,
    "player_feed_scope": scouting.PLAYER_FEED_SCOPE_SQL,
    "rejected_players": scouting.REJECTED_PLAYERS_SQL,
    "normalized_players": scouting.NORMALIZED_PLAYERS_SQL,
    "sync_run_audit": scouting.SYNC_RUN_AUDIT_SQL,
    "top_players": scouting.TOP_PLAYERS_SQL,
    "top_prospects": scouting.TOP_PROSPECTS_SQL,
    "rising_value": scouting.RISING_VALUE_SQL,
    "permit_eligible": scouting.PERMIT_ELIGIBLE_SQL,
    "top_permit_scores": scouting.TOP_PERMIT_SCORES_SQL,
    "players_for_sale": scouting.PLAYERS_FOR_SALE_SQL,
    "target_players": scouting.TARGET_PLAYERS_SQL,
    "career_moves": scouting.CAREER_MOVES_SQL,
    "value_history_depth": scouting.VALUE_HISTORY_DEPTH_SQL,
    "player_lookup": scouting.PLAYER_LOOKUP_SQL,
    "division_summary": scouting.DIVISION_SUMMARY_SQL,
    "position_summary": scouting.POSITION_SUMMARY_SQL,
    "daily_new_players": scouting.DAILY_NEW_PLAYERS_SQL,
    "player_completeness": scouting.PLAYER_COMPLETENESS_SQL,
    "available_players": scouting.AVAILABLE_PLAYERS_LIST_SQL,
    "top_available": scouting.TOP_AVAILABLE_SQL,
    "players_in_top_divisions": scouting.PLAYERS_IN_TOP_DIVISIONS_SQL,
    "players_in_top_tiers": scouting.PLAYERS_IN_TOP_TIERS_SQL,
    "active_competitions": scouting.ACTIVE_COMPETITIONS_SQL,
    "competition_rankings": scouting.COMPETITION_RANKINGS_SQL,
    "top_competitions": scouting.TOP_COMPETITIONS_SQL,
    "competition_strength": scouting.COMPETITION_STRENGTH_SQL,
    "country_tier_summary": scouting.COUNTRY_TIER_SUMMARY_SQL,
    "teams_from_competitions": scouting.TEAMS_FROM_COMPETITIONS_SQL,
    "recent_problem_runs": scouting.RECENT_PROBLEM_RUNS_SQL,
    "transfer_history_rows": scouting.TRANSFER_HISTORY_ROWS_SQL,
    "xtv_history_points": scouting.XTV_HISTORY_POINTS_SQL,
    "search_player_names": scouting.SEARCH_PLAYER_NAMES_SQL,
    "players_by_history_team": scouting.PLAYERS_BY_HISTORY_TEAM_SQL,
    "most_changed_players": scouting.MOST_CHANGED_PLAYERS_SQL,
    "club_changes": scouting.CLUB_CHANGES_SQL,
    "insert_missing_players": scouting.INSERT_MISSING_PLAYERS_SQL,
    "rating_matrix": scouting.RATING_MATRIX_SQL,
    "table_counts": scouting.TABLE_COUNTS_SQL,
    "test_ingest_sample": scouting.TEST_INGEST_SAMPLE_SQL,
    "first_seen_players": scouting.FIRST_SEEN_PLAYERS_SQL,
    "normalized_competitions": scouting.NORMALIZED_COMPETITIONS_SQL,
    "rejected_competitions": scouting.REJECTED_COMPETITIONS_SQL,
    "sync_health": scouting.SYNC_HEALTH_SQL,
    "player_versions": scouting.PLAYER_VERSIONS_SQL,
    "club_transfer_balance": scouting.CLUB_TRANSFER_BALANCE_SQL,
    "match_data_check": matches.MATCH_DATA_CHECK_SQL,
    "player_season_profiles": matches.PLAYER_SEASON_PROFILES_SQL,
    "contract_expiry_outlook": scouting.CONTRACT_EXPIRY_OUTLOOK_SQL,
    "ingest_competitions_audit": ingest.COMPETITION_LANDINGS_SQL,
}
