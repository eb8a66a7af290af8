"""Declared schemas of the landed tables.

Every job reads its inputs with one of these schemas instead of trusting what
a file says about itself, so a drifting file fails loudly at the scan instead
of silently changing types downstream.
"""

COMPETITION_FEED = """
    feed_run INT, landed_at TIMESTAMP, array_pos INT, source_competition_id BIGINT,
    competition_name STRING, source_country_id BIGINT, country_name STRING,
    division_level INT, teams STRING, avg_team_rating DOUBLE, avg_starter_rating DOUBLE
"""

PLAYER_FEED = """
    sync_run INT, page_offset BIGINT, page_pos INT, fetched_at TIMESTAMP,
    source_player_id BIGINT, alt_player_id BIGINT, name STRING, birth_date STRING,
    current_team_id BIGINT, current_team STRING, parent_team_id BIGINT, parent_team STRING,
    team_history STRING, source_competition_id BIGINT, competition STRING, division_level INT,
    country STRING, nationality1 STRING, nationality2 STRING, first_position STRING,
    second_position STRING, playing_style STRING, preferred_foot STRING, contract_expiry STRING,
    agency STRING, agency_verified STRING, estimated_salary STRING, recent_minutes_perc DOUBLE,
    gbe_score INT, gbe_result STRING, xtv DOUBLE, xtv_change_6m_perc DOUBLE,
    xtv_change_12m_perc DOUBLE, xtv_history STRING, base_value DOUBLE, base_value_history STRING,
    rating DOUBLE, potential DOUBLE, available_sale BOOLEAN, available_asking_price DOUBLE,
    available_sell_on DOUBLE, available_loan BOOLEAN, available_monthly_loan_fee DOUBLE,
    available_currency STRING
"""

FEED_PAGES = """
    sync_run INT, page_offset BIGINT, status STRING, record_count INT, landed_at TIMESTAMP,
    error_body STRING
"""

SYNC_LOG = """
    sync_run_id BIGINT, sync_type STRING, status STRING, records_fetched INT,
    records_inserted INT, records_updated INT, records_failed INT, error_message STRING,
    started_at TIMESTAMP, completed_at TIMESTAMP, duration_seconds INT, metadata STRING,
    logged_at TIMESTAMP
"""

MATCH_LIST = """
    match_id BIGINT, match_date DATE, kick_off TIMESTAMP, home_team_id BIGINT, home_team STRING,
    away_team_id BIGINT, away_team STRING, competition_name STRING, season_name STRING,
    data_version STRING, match_status STRING
"""

TEAM_MATCH_STATS = """
    unnamed_0 BIGINT, match_id BIGINT, match_date DATE, team_id BIGINT, team_name STRING,
    opposition_id BIGINT, opposition_name STRING, competition_name STRING, season_name STRING,
    team_match_goals BIGINT, team_match_opposition_own_goals BIGINT, team_match_gd BIGINT,
    team_match_np_shots BIGINT, team_match_passes BIGINT, team_match_crosses_into_box BIGINT,
    team_match_np_xg DOUBLE, team_match_np_xg_conceded DOUBLE, team_match_possession DOUBLE,
    team_match_ppda DOUBLE, team_match_possessions BIGINT, team_match_directness DOUBLE,
    possession_count BIGINT, passes_per_possession DOUBLE
"""

PLAYER_MATCH_STATS = """
    match_id BIGINT, match_date DATE, team_id BIGINT, team_name STRING, player_id BIGINT,
    player_name STRING, player_match_minutes DOUBLE, player_match_touches_inside_box BIGINT,
    player_match_op_f3_forward_passes BIGINT, player_match_np_xg DOUBLE,
    player_match_goals BIGINT, player_match_tackles BIGINT, player_match_interceptions BIGINT
"""

TEAM_SEASON_STATS = """
    team_id BIGINT, team_name STRING, competition_name STRING, season_name STRING,
    team_season_matches BIGINT, team_season_np_xg_pg DOUBLE, team_season_np_xg_conceded_pg DOUBLE,
    team_season_np_shots_pg DOUBLE, team_season_crosses_into_box_pg DOUBLE,
    team_season_possession DOUBLE, team_season_ppda DOUBLE
"""

PLAYER_SEASON_STATS = """
    team_id BIGINT, team_name STRING, season_name STRING, player_id BIGINT, player_name STRING,
    player_season_minutes DOUBLE, player_season_touches_inside_box_90 DOUBLE,
    player_season_np_xg_90 DOUBLE
"""

MATCH_EVENTS = """
    match_id BIGINT, file_seq INT, period INT, minute INT, second INT, type STRING,
    team_id BIGINT, team STRING, player_id BIGINT, player STRING, possession_team STRING,
    pass_recipient_id BIGINT, pass_outcome STRING, location STRING, obv_total_net DOUBLE,
    shot_xg DOUBLE, shot_type STRING, shot_outcome STRING, tactics STRING, received_at TIMESTAMP
"""

TABLES = {
    "competition_feed": COMPETITION_FEED,
    "player_feed": PLAYER_FEED,
    "feed_pages": FEED_PAGES,
    "sync_log": SYNC_LOG,
    "match_list": MATCH_LIST,
    "team_match_stats": TEAM_MATCH_STATS,
    "player_match_stats": PLAYER_MATCH_STATS,
    "team_season_stats": TEAM_SEASON_STATS,
    "player_season_stats": PLAYER_SEASON_STATS,
    "match_events": MATCH_EVENTS,
}
