"""Scouting jobs: each takes a session and the folder of landed tables.

A job reads the feeds with declared schemas, builds the warehouse tables it
needs as DataFrames (the same code the ingest jobs write out) and returns its
answer.  Nothing is collected: the caller decides what to do with the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchside.operators import feed as fd
from pitchside.operators import scouting as sc
from pitchside.operators import summaries as sm
from pitchside.operators import warehouse as wh
from pitchside.sources.tables import read_table


# ------------------------------------------------------------ building blocks

def scope(spark: SparkSession, root: str) -> DataFrame:
    return fd.player_feed_scope(read_table(spark, root, "player_feed"),
                                read_table(spark, root, "feed_pages"))


def country_table(spark: SparkSession, root: str) -> DataFrame:
    return wh.countries(read_table(spark, root, "competition_feed"))


def competition_table(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "competition_feed")
    return wh.competitions_table(feed, wh.countries(feed))


def accepted_records(spark: SparkSession, root: str) -> DataFrame:
    return wh.player_records(scope(spark, root))


def player_table(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The warehouse players table built from the feeds; ``columns`` keeps only those."""
    comps = competition_table(spark, root) if columns is None or "competition_id" in columns \
        else None
    return wh.players_table(accepted_records(spark, root), comps, columns=columns)


def change_rows(spark: SparkSession, root: str) -> DataFrame:
    return wh.player_changes(accepted_records(spark, root))


# ------------------------------------------------------------- feed queries

def player_feed_scope(spark, root):
    return scope(spark, root).select("sync_run", "page_offset", "page_pos", "ingest_seq",
                                     "source_player_id", "fetched_at")


def normalized_players(spark, root):
    return fd.normalize_players(scope(spark, root)).select(
        "sync_run", "page_offset", "page_pos", "source_player_id", "name", "birth_date",
        "current_team_id", "current_team", "source_competition_id", "first_position",
        "first_position_full", "second_position", "second_position_full", "contract_expiry",
        "agency_verified", "team_history", "xtv_history", "xtv", "xtv_change_12m_perc", "rating",
        "potential")


def rejected_players(spark, root):
    return fd.rejected_players(scope(spark, root))


def normalized_competitions(spark, root):
    return fd.normalize_competitions(read_table(spark, root, "competition_feed")).drop("landed_at")


def rejected_competitions(spark, root):
    return fd.rejected_competitions(read_table(spark, root, "competition_feed"))


def countries(spark, root):
    return country_table(spark, root)


def feed_reconciliation(spark, root):
    return fd.feed_reconciliation(read_table(spark, root, "player_feed"), read_table(spark, root, "feed_pages"))


def contract_expiry_outlook(spark, root):
    return sm.contract_expiry_outlook(player_table(spark, root, ["current_team_id", "current_team", "contract_expiry", "xtv"]))


def first_seen_players(spark, root):
    return fd.first_seen_players(scope(spark, root)).select(
        "sync_run", "page_offset", "page_pos", "source_player_id", "name", "rating")


def top_tier_players(players: DataFrame, competitions: DataFrame, max_tier: int = 3) -> DataFrame:
    """Players whose competition has a division level from 1 to ``max_tier``."""
    tiers = (competitions.filter(F.col("division_level").between(1, max_tier))
             .select("source_competition_id", F.col("division_level").alias("_level"),
                     F.col("competition_name").alias("competition_name_mapped")))
    return (players.join(tiers, "source_competition_id")
            .withColumn("division_level", F.col("_level")).drop("_level"))


_PLAYERS_IN_TOP_TIERS_COLUMNS = ["source_player_id", "name", "rating", "source_competition_id"]

def players_in_top_tiers(spark, root, max_tier: int = 3):
    return top_tier_players(player_table(spark, root, _PLAYERS_IN_TOP_TIERS_COLUMNS), competition_table(spark, root), max_tier) \
        .select("source_player_id", "name", "rating", "source_competition_id", "division_level",
                "competition_name_mapped")


# ---------------------------------------------------------- warehouse views

def teams_from_competitions(spark, root):
    return wh.teams_from_competitions(competition_table(spark, root))


_SURROGATE_KEYS_COLUMNS = ["source_player_id", "player_id"]

def surrogate_keys(spark, root):
    return player_table(spark, root, _SURROGATE_KEYS_COLUMNS).select("source_player_id", "player_id")


_RESOLVE_PLAYER_COMPETITIONS_COLUMNS = ["source_player_id", "source_competition_id", "competition_id"]

def resolve_player_competitions(spark, root):
    return wh.resolve_player_competitions(player_table(spark, root, _RESOLVE_PLAYER_COMPETITIONS_COLUMNS), competition_table(spark, root))


def player_changes(spark, root):
    return change_rows(spark, root)


def sync_run_audit(spark, root):
    return wh.sync_run_audit(scope(spark, root), read_table(spark, root, "feed_pages"))


def insert_missing_players(spark, root, first_batch_run: int = 2, out: str | None = None):
    """Add later runs' new players to the warehouse of the runs before ``first_batch_run``, as a new snapshot."""
    from pitchside.plans.registry_paths import source_warehouse
    from pitchside.sources.store import WarehouseStore
    records = scope(spark, root)
    comps = competition_table(spark, root)
    early = wh.player_records(records.filter(F.col("sync_run") < first_batch_run))
    target = wh.players_table(early, comps).select("source_player_id", "name", "current_team",
                                                   "rating")
    batch = wh.player_records(records.filter(F.col("sync_run") >= first_batch_run)).select(
        *fd.FEED_ORDER, "source_player_id", "name", "current_team", "rating")
    merged = wh.insert_missing(target, batch).select("source_player_id", "name", "current_team",
                                                     "rating", "origin")
    store = WarehouseStore(spark, out or f"{source_warehouse(spark, root)}/insert_missing")
    return store.publish("players", merged)


def table_counts(spark, root):
    feed = read_table(spark, root, "competition_feed")
    comps = competition_table(spark, root)
    log = read_table(spark, root, "sync_log")
    audit = sync_run_audit(spark, root)
    runs = (log.select("sync_run_id").distinct().select(F.lit(1).alias("n"))
            .unionByName(audit.select(F.lit(1).alias("n")))
            .unionByName(feed.limit(1).select(F.lit(1).alias("n"))))
    return sm.table_counts({
        "countries": wh.countries(feed),
        "competitions": comps,
        "teams": wh.teams_from_competitions(comps),
        "players": player_table(spark, root),
        "player_history": change_rows(spark, root),
        "sync_runs": runs,
    })


# -------------------------------------------------------------- scouting

def active_competitions(spark, root):
    return sc.active_competitions(competition_table(spark, root))


_AVAILABLE_PLAYERS_COLUMNS = ["source_player_id", "name", "birth_date", "first_position", "current_team", "competition", "rating", "potential", "xtv", "available_sale", "available_loan", "competition_id", "is_active"]

def available_players(spark, root, as_of: str = "2026-01-08"):
    return sc.available_players(player_table(spark, root, _AVAILABLE_PLAYERS_COLUMNS), competition_table(spark, root), as_of) \
        .select("source_player_id", "name", "age", "first_position", "current_team", "competition",
                "rating", "potential", "xtv", "available_sale", "available_loan",
                "competition_rating", "list_order")


def competition_rankings(spark, root):
    return sc.competition_rankings(competition_table(spark, root))


_TARGET_PLAYERS_COLUMNS = ["source_player_id", "name", "first_position", "current_team", "rating", "potential", "xtv"]

def target_players(spark, root, **kw):
    return sc.target_players(player_table(spark, root, _TARGET_PLAYERS_COLUMNS), **kw)


_TOP_PLAYERS_COLUMNS = ["source_player_id", "name", "first_position", "current_team", "rating"]

def top_players(spark, root, **kw):
    return sc.top_players(player_table(spark, root, _TOP_PLAYERS_COLUMNS), **kw)


_TOP_PROSPECTS_COLUMNS = ["source_player_id", "name", "rating", "potential"]

def top_prospects(spark, root, **kw):
    return sc.top_prospects(player_table(spark, root, _TOP_PROSPECTS_COLUMNS), **kw)


_RISING_VALUE_COLUMNS = ["source_player_id", "name", "rating", "xtv", "xtv_change_12m_perc"]

def rising_value(spark, root, **kw):
    return sc.rising_value(player_table(spark, root, _RISING_VALUE_COLUMNS), **kw)


_PERMIT_ELIGIBLE_COLUMNS = ["source_player_id", "name", "gbe_score", "gbe_result", "rating"]

def permit_eligible(spark, root, **kw):
    return sc.permit_eligible(player_table(spark, root, _PERMIT_ELIGIBLE_COLUMNS), **kw)


_TOP_PERMIT_SCORES_COLUMNS = ["source_player_id", "name", "gbe_score", "gbe_result", "rating"]

def top_permit_scores(spark, root, **kw):
    return sc.top_permit_scores(player_table(spark, root, _TOP_PERMIT_SCORES_COLUMNS), **kw)


_PLAYERS_FOR_SALE_COLUMNS = ["source_player_id", "name", "current_team", "division_level", "rating", "xtv", "available_sale"]

def players_for_sale(spark, root, **kw):
    return sc.players_for_sale(player_table(spark, root, _PLAYERS_FOR_SALE_COLUMNS), **kw)


_TOP_AVAILABLE_COLUMNS = ["source_player_id", "name", "birth_date", "first_position", "current_team", "competition", "rating", "potential", "xtv", "available_sale", "available_loan", "competition_id", "is_active"]

def top_available(spark, root, as_of: str = "2026-01-08", **kw):
    available = sc.available_players(player_table(spark, root, _TOP_AVAILABLE_COLUMNS), competition_table(spark, root),
                                     as_of, ordered=False)
    return sc.top_available(available, **kw)


_PLAYERS_IN_TOP_DIVISIONS_COLUMNS = ["source_player_id", "name", "first_position", "rating", "competition_id"]

def players_in_top_divisions(spark, root, **kw):
    return sc.players_in_top_divisions(player_table(spark, root, _PLAYERS_IN_TOP_DIVISIONS_COLUMNS), competition_table(spark, root),
                                       **kw)


_CAREER_MOVES_COLUMNS = ["source_player_id", "name", "rating", "team_history"]

def career_moves(spark, root, **kw):
    return sc.career_moves(player_table(spark, root, _CAREER_MOVES_COLUMNS), **kw)


_VALUE_HISTORY_DEPTH_COLUMNS = ["source_player_id", "name", "xtv", "xtv_history"]

def value_history_depth(spark, root, **kw):
    return sc.value_history_depth(player_table(spark, root, _VALUE_HISTORY_DEPTH_COLUMNS), **kw)


_TRANSFER_HISTORY_ROWS_COLUMNS = ["source_player_id", "team_history"]

def transfer_history_rows(spark, root):
    return sc.transfer_history_rows(player_table(spark, root, _TRANSFER_HISTORY_ROWS_COLUMNS))


def club_transfer_balance(spark, root):
    """Every club's arrivals, departures and net spend, from the career histories of all players."""
    return sc.club_transfer_balance(transfer_history_rows(spark, root))


def player_versions(spark, root):
    """All states of all players, each with the runs it held for."""
    return wh.player_versions(accepted_records(spark, root))


_CLUB_CHANGES_COLUMNS = ["source_player_id", "name"]

def club_changes(spark, root):
    return sc.club_changes(change_rows(spark, root), player_table(spark, root, _CLUB_CHANGES_COLUMNS))


def top_competitions(spark, root, **kw):
    return sc.top_competitions(competition_table(spark, root), **kw)


_PLAYER_LOOKUP_COLUMNS = ["source_player_id", "name", "first_position", "source_competition_id", "rating"]

def player_lookup(spark, root, **kw):
    return sc.player_lookup(player_table(spark, root, _PLAYER_LOOKUP_COLUMNS), **kw)


_SEARCH_PLAYER_NAMES_COLUMNS = ["source_player_id", "name"]

def search_player_names(spark, root, query: str = "van der"):
    return sc.search_player_names(player_table(spark, root, _SEARCH_PLAYER_NAMES_COLUMNS), query)


_PLAYERS_BY_HISTORY_TEAM_COLUMNS = ["source_player_id", "name", "current_team", "team_history"]

def players_by_history_team(spark, root, team_id: int = 10500):
    return sc.players_by_history_team(player_table(spark, root, _PLAYERS_BY_HISTORY_TEAM_COLUMNS), team_id)


_XTV_HISTORY_POINTS_COLUMNS = ["source_player_id", "xtv_history"]

def xtv_history_points(spark, root):
    return sc.xtv_history_points(player_table(spark, root, _XTV_HISTORY_POINTS_COLUMNS))


# ------------------------------------------------------------- summaries

_DIVISION_SUMMARY_COLUMNS = ["source_player_id", "division_level", "rating", "xtv", "available_sale"]

def division_summary(spark, root):
    return sm.division_summary(player_table(spark, root, _DIVISION_SUMMARY_COLUMNS))


def competition_strength(spark, root):
    return sm.competition_strength(competition_table(spark, root))


def country_tier_summary(spark, root, k: int = 15):
    return sm.country_tier_summary(competition_table(spark, root), k)


_PLAYER_COMPLETENESS_COLUMNS = ["source_player_id", "rating", "potential", "xtv", "gbe_score", "birth_date", "team_history", "xtv_history", "base_value_history"]

def player_completeness(spark, root):
    return sm.player_completeness(player_table(spark, root, _PLAYER_COMPLETENESS_COLUMNS))


_POSITION_SUMMARY_COLUMNS = ["source_player_id", "first_position", "rating"]

def position_summary(spark, root):
    return sm.position_summary(player_table(spark, root, _POSITION_SUMMARY_COLUMNS))


_RATING_QUANTILES_BY_POSITION_COLUMNS = ["source_player_id", "first_position", "rating"]

def rating_quantiles_by_position(spark, root):
    return sm.rating_quantiles_by_position(player_table(spark, root, _RATING_QUANTILES_BY_POSITION_COLUMNS))


def sync_health(spark, root, **kw):
    return sm.sync_health(read_table(spark, root, "sync_log"), **kw)


def recent_problem_runs(spark, root, **kw):
    return sm.recent_problem_runs(read_table(spark, root, "sync_log"), **kw)


_DAILY_NEW_PLAYERS_COLUMNS = ["source_player_id", "created_at"]

def daily_new_players(spark, root, **kw):
    return sm.daily_new_players(player_table(spark, root, _DAILY_NEW_PLAYERS_COLUMNS), **kw)


_MOST_CHANGED_PLAYERS_COLUMNS = ["source_player_id", "name"]

def most_changed_players(spark, root, k: int = 20):
    return sm.most_changed_players(change_rows(spark, root), player_table(spark, root, _MOST_CHANGED_PLAYERS_COLUMNS), k)


def rating_matrix(spark, root):
    return sm.rating_matrix(read_table(spark, root, "competition_feed"))


def coverage_matrix(spark, root):
    return sm.coverage_matrix(read_table(spark, root, "competition_feed"))


def matrix_profile(spark, root):
    return sm.matrix_profile(sm.rating_cells(read_table(spark, root, "competition_feed")))


# ------------------------------------ the same results stated in SQL (DuckDB)

PLAYER_FEED_SCOPE_SQL = """
WITH cuts AS (SELECT sync_run, min(page_offset) AS cut FROM feed_pages
              WHERE status <> 'ok' GROUP BY sync_run),
rec AS (SELECT DISTINCT ON (sync_run, page_offset, page_pos) * FROM player_feed)
SELECT r.sync_run, r.page_offset, r.page_pos, r.page_offset + r.page_pos AS ingest_seq,
       r.source_player_id, r.fetched_at
FROM rec r LEFT JOIN cuts c USING (sync_run)
WHERE c.cut IS NULL OR r.page_offset < c.cut
"""

REJECTED_COMPETITIONS_SQL = """
WITH checked AS (
  SELECT feed_run, array_pos, source_competition_id,
         list_filter([
           CASE WHEN source_competition_id IS NULL THEN 'missing_id' END,
           CASE WHEN competition_name IS NULL THEN 'missing_name' END,
           CASE WHEN length(competition_name) > 255 THEN 'name_too_long' END,
           CASE WHEN length(country_name) > 100 THEN 'country_name_too_long' END,
           CASE WHEN division_level NOT BETWEEN 1 AND 10 THEN 'division_range' END],
           lambda x: x IS NOT NULL) AS errors
  FROM competition_feed)
SELECT * FROM checked WHERE len(errors) > 0
"""

SYNC_HEALTH_SQL = """
WITH runs AS (
  SELECT DISTINCT ON (sync_run_id) * FROM sync_log
  ORDER BY sync_run_id, logged_at DESC, (status <> 'in_progress') DESC)
SELECT sync_type, status, count(*) AS run_count, avg(duration_seconds) AS avg_duration_seconds,
       sum(records_failed) AS failed_records, max(started_at) AS latest_start
FROM runs WHERE started_at > TIMESTAMPTZ '2026-01-05 00:00:00+00' - INTERVAL 7 DAY
GROUP BY ALL
"""

_SCOPE_CTE = """
WITH cuts AS (SELECT sync_run, min(page_offset) AS cut FROM feed_pages
              WHERE status <> 'ok' GROUP BY sync_run),
rec AS (SELECT DISTINCT ON (sync_run, page_offset, page_pos) * FROM player_feed),
scope AS (SELECT r.*, r.page_offset + r.page_pos AS ingest_seq
          FROM rec r LEFT JOIN cuts c USING (sync_run)
          WHERE c.cut IS NULL OR r.page_offset < c.cut),
checked AS (
  SELECT *, list_filter([
    CASE WHEN source_player_id IS NULL THEN 'missing_id' END,
    CASE WHEN length(name) > 255 THEN 'name_too_long' END,
    CASE WHEN length(current_team) > 255 OR length(parent_team) > 255
              OR length(competition) > 255 OR length(agency) > 255
              OR length(country) > 100 OR length(nationality1) > 100 OR length(nationality2) > 100
              OR length(first_position) > 50 OR length(second_position) > 50
              OR length(preferred_foot) > 50 OR length(gbe_result) > 50
              OR length(estimated_salary) > 50 OR length(playing_style) > 100
              OR length(available_currency) > 10 THEN 'text_too_long' END,
    CASE WHEN birth_date IS NOT NULL AND try_strptime(split_part(birth_date, 'T', 1), '%Y-%m-%d')
              IS NULL THEN 'bad_birth_date' END,
    CASE WHEN contract_expiry IS NOT NULL
              AND try_strptime(split_part(contract_expiry, 'T', 1), '%Y-%m-%d') IS NULL
         THEN 'bad_contract_expiry' END,
    CASE WHEN rating NOT BETWEEN 0 AND 100 THEN 'rating_range' END,
    CASE WHEN potential NOT BETWEEN 0 AND 100 THEN 'potential_range' END,
    CASE WHEN gbe_score NOT BETWEEN 0 AND 100 THEN 'gbe_score_range' END,
    CASE WHEN abs(xtv_change_6m_perc) >= 10000 OR abs(xtv_change_12m_perc) >= 10000
              OR abs(recent_minutes_perc) >= 1000 OR abs(available_sell_on) >= 1000
         THEN 'value_overflow' END], lambda x: x IS NOT NULL) AS errors
  FROM scope)
"""

REJECTED_PLAYERS_SQL = _SCOPE_CTE + """
SELECT sync_run, page_offset, page_pos, source_player_id, errors FROM checked
WHERE len(errors) > 0
"""

TEST_INGEST_SAMPLE_SQL = _SCOPE_CTE + """
SELECT row_number() OVER (ORDER BY sync_run, page_offset, page_pos) AS ingest_rank,
       sync_run, page_offset, page_pos, source_player_id, name,
       TRY_CAST(rating AS DECIMAL(4, 1)) AS rating
FROM checked WHERE len(errors) = 0
ORDER BY sync_run, page_offset, page_pos LIMIT 100
"""

FIRST_SEEN_PLAYERS_SQL = _SCOPE_CTE + """
, ident AS (
  SELECT *, COALESCE(CAST(source_player_id AS VARCHAR),
                     '#' || md5(CAST(ROW(source_player_id, alt_player_id, name, birth_date,
                       current_team_id, current_team, parent_team_id, parent_team, team_history,
                       source_competition_id, competition, division_level, country, nationality1,
                       nationality2, first_position, second_position, playing_style,
                       preferred_foot, contract_expiry, agency, agency_verified, estimated_salary,
                       recent_minutes_perc, gbe_score, gbe_result, xtv, xtv_change_6m_perc,
                       xtv_change_12m_perc, xtv_history, base_value, base_value_history, rating,
                       potential, available_sale, available_asking_price, available_sell_on,
                       available_loan, available_monthly_loan_fee, available_currency)
                       AS VARCHAR))) AS identity
  FROM scope)
SELECT sync_run, page_offset, page_pos, source_player_id, name, rating
FROM (SELECT *, row_number() OVER (PARTITION BY identity
                                   ORDER BY sync_run, page_offset, page_pos) AS k FROM ident)
WHERE k = 1
"""

NORMALIZED_COMPETITIONS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN starts_with(trim(teams), '"') AND json_valid(trim(teams))
                 THEN json_extract_string(trim(teams), '$') ELSE trim(teams) END AS inner_text
  FROM competition_feed),
d AS (
  SELECT *, CASE WHEN json_valid(inner_text) AND json_type(inner_text::JSON) = 'ARRAY'
                      AND json_array_length(inner_text::JSON) >= 1
                 THEN inner_text END AS teams_data
  FROM t)
SELECT feed_run, array_pos, source_competition_id, competition_name, source_country_id,
       country_name, division_level, teams_data,
       CAST(json_array_length(teams_data::JSON) AS INTEGER) AS team_count,
       CAST(avg_team_rating AS DECIMAL(10, 2)) AS avg_team_rating,
       CAST(avg_starter_rating AS DECIMAL(10, 2)) AS avg_starter_rating
FROM d
"""

NORMALIZED_PLAYERS_SQL = _SCOPE_CTE + """
, pos AS (SELECT * FROM (VALUES ('GK', 'Goalkeeper'), ('CB', 'Centre-Back'), ('LB', 'Left-Back'),
    ('RB', 'Right-Back'), ('DM', 'Defensive-Midfield'), ('CM', 'Central-Midfield'),
    ('AM', 'Attacking-Midfield'), ('W', 'Winger'), ('F', 'Forward')) AS t(code, full_name)),
n AS (
  SELECT *, CASE WHEN regexp_full_match(COALESCE(first_position, ''), '\\s*') THEN NULL
                 ELSE first_position END AS fp,
            CASE WHEN regexp_full_match(COALESCE(second_position, ''), '\\s*') THEN NULL
                 ELSE second_position END AS sp
  FROM scope)
SELECT n.sync_run, n.page_offset, n.page_pos, n.source_player_id, n.name,
       CAST(try_strptime(split_part(n.birth_date, 'T', 1), '%Y-%m-%d') AS DATE) AS birth_date,
       n.current_team_id, n.current_team, n.source_competition_id,
       n.fp AS first_position, COALESCE(p1.full_name, n.fp) AS first_position_full,
       n.sp AS second_position, COALESCE(p2.full_name, n.sp) AS second_position_full,
       CAST(try_strptime(split_part(n.contract_expiry, 'T', 1), '%Y-%m-%d') AS DATE)
         AS contract_expiry,
       CASE WHEN n.agency_verified IS NULL THEN NULL
            ELSE lower(n.agency_verified) = 'true' END AS agency_verified,
       CASE WHEN json_valid(n.team_history) THEN n.team_history END AS team_history,
       CASE WHEN json_valid(n.xtv_history) THEN n.xtv_history END AS xtv_history,
       TRY_CAST(n.xtv AS DECIMAL(15, 2)) AS xtv,
       TRY_CAST(n.xtv_change_12m_perc AS DECIMAL(6, 2)) AS xtv_change_12m_perc,
       TRY_CAST(n.rating AS DECIMAL(4, 1)) AS rating,
       TRY_CAST(n.potential AS DECIMAL(4, 1)) AS potential
FROM n LEFT JOIN pos p1 ON p1.code = n.fp LEFT JOIN pos p2 ON p2.code = n.sp
"""

SYNC_RUN_AUDIT_SQL = _SCOPE_CTE + """
, firsts AS (
  SELECT source_player_id, min((sync_run, page_offset, page_pos)) AS first_pos
  FROM checked WHERE len(errors) = 0 GROUP BY source_player_id),
flagged AS (
  SELECT c.*, len(c.errors) > 0 AS failed,
         len(c.errors) = 0 AND (c.sync_run, c.page_offset, c.page_pos) = f.first_pos AS is_insert,
         row_number() OVER (PARTITION BY c.sync_run, len(c.errors) > 0
                            ORDER BY c.page_offset, c.page_pos) AS k
  FROM checked c LEFT JOIN firsts f USING (source_player_id)),
counts AS (
  SELECT sync_run, count(*) AS fetched, count(*) FILTER (WHERE is_insert) AS inserted,
         count(*) FILTER (WHERE NOT failed AND NOT is_insert) AS updated,
         count(*) FILTER (WHERE failed) AS failed_n,
         list_sort(list(ingest_seq) FILTER (WHERE failed AND k <= 10)) AS sample
  FROM flagged GROUP BY sync_run),
timing AS (
  SELECT p.sync_run, min(p.landed_at) AS started_at,
         max(p.landed_at) FILTER (WHERE c.cut IS NULL OR p.page_offset <= c.cut) AS completed_at
  FROM feed_pages p LEFT JOIN cuts c USING (sync_run) GROUP BY p.sync_run)
SELECT t.sync_run, 'players' AS sync_type, 'completed' AS status,
       CAST(COALESCE(fetched, 0) AS INTEGER) AS records_fetched,
       CAST(COALESCE(inserted, 0) AS INTEGER) AS records_inserted,
       CAST(COALESCE(updated, 0) AS INTEGER) AS records_updated,
       CAST(COALESCE(failed_n, 0) AS INTEGER) AS records_failed,
       t.started_at, t.completed_at,
       CAST(floor(epoch(t.completed_at) - epoch(t.started_at)) AS INTEGER) AS duration_seconds,
       COALESCE(sample, []) AS failed_sample
FROM timing t LEFT JOIN counts USING (sync_run)
"""

# The two below state everything but the surrogate ids, which are open by design.
_ACCEPTED_CTE = NORMALIZED_PLAYERS_SQL.replace("SELECT n.sync_run,", """, normalised AS (
SELECT n.fetched_at, n.country, n.nationality1, n.competition, n.division_level,
       n.preferred_foot, n.agency, n.gbe_score, n.gbe_result, n.available_sale,
       n.available_loan,
       CASE WHEN json_valid(n.base_value_history) THEN n.base_value_history END
         AS base_value_history, n.sync_run,""", 1) + """)
, accepted AS (SELECT a.* FROM normalised a JOIN checked c
               USING (sync_run, page_offset, page_pos) WHERE len(c.errors) = 0)
"""

PLAYERS_WITHOUT_KEYS_SQL = _ACCEPTED_CTE + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY source_player_id
                       ORDER BY sync_run DESC, page_offset DESC, page_pos DESC) AS last_k,
                    first_value(fetched_at) OVER (PARTITION BY source_player_id
                       ORDER BY sync_run, page_offset, page_pos) AS first_fetched
             FROM accepted)
SELECT source_player_id, name, birth_date, current_team_id, current_team, source_competition_id,
       competition, division_level, country, nationality1, first_position, first_position_full,
       second_position, second_position_full, preferred_foot, contract_expiry, agency,
       agency_verified, gbe_score, gbe_result, xtv, xtv_change_12m_perc, team_history,
       xtv_history, rating, potential, available_sale, available_loan, true AS is_active,
       first_fetched AS created_at, fetched_at AS updated_at, fetched_at AS last_synced_at
FROM ranked WHERE last_k = 1
"""

PLAYER_CHANGES_WITHOUT_IDS_SQL = _ACCEPTED_CTE + """
, states AS (
  SELECT source_player_id, sync_run, current_team, rating, contract_expiry, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY source_player_id, sync_run
                                     ORDER BY page_offset DESC, page_pos DESC) AS k FROM accepted)
  WHERE k = 1),
paired AS (
  SELECT *, lag(current_team) OVER w AS old_team, lag(rating) OVER w AS old_rating,
         lag(contract_expiry) OVER w AS old_contract, lag(sync_run) OVER w AS prev_run
  FROM states WINDOW w AS (PARTITION BY source_player_id ORDER BY sync_run))
SELECT source_player_id, sync_run, 'club_change' AS change_type,
       json_object('current_club', old_team)::VARCHAR AS old_value,
       json_object('current_club', current_team)::VARCHAR AS new_value, fetched_at AS changed_at
FROM paired WHERE prev_run IS NOT NULL AND old_team IS DISTINCT FROM current_team
UNION ALL
SELECT source_player_id, sync_run, 'rating_change', json_object('rating', old_rating)::VARCHAR,
       json_object('rating', rating)::VARCHAR, fetched_at
FROM paired WHERE prev_run IS NOT NULL AND old_rating IS DISTINCT FROM rating
UNION ALL
SELECT source_player_id, sync_run, 'contract_update',
       json_object('contract_expiry', strftime(old_contract, '%Y-%m-%d'))::VARCHAR,
       json_object('contract_expiry', strftime(contract_expiry, '%Y-%m-%d'))::VARCHAR, fetched_at
FROM paired WHERE prev_run IS NOT NULL AND old_contract IS DISTINCT FROM contract_expiry
"""

COMPETITIONS_WITHOUT_KEYS_SQL = NORMALIZED_COMPETITIONS_SQL.replace(
    "SELECT feed_run, array_pos, source_competition_id,", """, typed AS (
SELECT landed_at, feed_run, array_pos, source_competition_id,""", 1) + """)
, accepted AS (
  SELECT * FROM typed
  WHERE source_competition_id IS NOT NULL AND competition_name IS NOT NULL
    AND COALESCE(length(competition_name) <= 255, true)
    AND COALESCE(length(country_name) <= 100, true)
    AND (division_level IS NULL OR division_level BETWEEN 1 AND 10)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_competition_id
                               ORDER BY feed_run DESC, array_pos DESC) AS last_k,
         first_value(landed_at) OVER (PARTITION BY source_competition_id
                                      ORDER BY feed_run, array_pos) AS first_landed
  FROM accepted)
SELECT source_competition_id, competition_name, source_country_id, country_name, division_level,
       teams_data, team_count, avg_team_rating, avg_starter_rating, true AS is_active,
       first_landed AS created_at, landed_at AS updated_at, landed_at AS last_synced_at
FROM ranked WHERE last_k = 1
"""

# ------------------------ the same results stated in SQL, over the warehouse

_PLAYER_CTES = _ACCEPTED_CTE + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY source_player_id
                       ORDER BY sync_run DESC, page_offset DESC, page_pos DESC) AS last_k,
                    first_value(fetched_at) OVER (PARTITION BY source_player_id
                       ORDER BY sync_run, page_offset, page_pos) AS first_fetched
             FROM accepted)
, players AS (SELECT *, first_fetched AS created_at, true AS is_active FROM ranked
              WHERE last_k = 1)
"""

_COMPETITION_CTES = """
, comp_t AS (
  SELECT *, CASE WHEN starts_with(trim(teams), '"') AND json_valid(trim(teams))
                 THEN json_extract_string(trim(teams), '$') ELSE trim(teams) END AS inner_text
  FROM competition_feed)
, comp_d AS (
  SELECT *, CASE WHEN json_valid(inner_text) AND json_type(inner_text::JSON) = 'ARRAY'
                      AND json_array_length(inner_text::JSON) >= 1 THEN inner_text END AS teams_data
  FROM comp_t)
, comp_accepted AS (
  SELECT * FROM comp_d
  WHERE source_competition_id IS NOT NULL AND competition_name IS NOT NULL
    AND COALESCE(length(competition_name) <= 255, true)
    AND COALESCE(length(country_name) <= 100, true)
    AND (division_level IS NULL OR division_level BETWEEN 1 AND 10))
, competitions AS (
  SELECT source_competition_id, competition_name, source_country_id, country_name,
         division_level, teams_data, feed_run, array_pos,
         CAST(json_array_length(teams_data::JSON) AS INTEGER) AS team_count,
         CAST(avg_team_rating AS DECIMAL(10, 2)) AS avg_team_rating,
         CAST(avg_starter_rating AS DECIMAL(10, 2)) AS avg_starter_rating, true AS is_active
  FROM (SELECT *, row_number() OVER (PARTITION BY source_competition_id
                                     ORDER BY feed_run DESC, array_pos DESC) AS last_k
        FROM comp_accepted) WHERE last_k = 1)
"""

_WITH_PLAYERS = _PLAYER_CTES
_WITH_BOTH = _PLAYER_CTES + _COMPETITION_CTES
_WITH_COMPETITIONS = "WITH _none AS (SELECT 1)" + _COMPETITION_CTES

TOP_PLAYERS_SQL = _WITH_PLAYERS + """
SELECT row_number() OVER (ORDER BY rating DESC NULLS LAST, source_player_id) AS rank,
       source_player_id, name, first_position, current_team, rating
FROM players ORDER BY rating DESC NULLS LAST, source_player_id LIMIT 20
"""

TOP_PROSPECTS_SQL = _WITH_PLAYERS + """
SELECT row_number() OVER (ORDER BY potential - rating DESC, rating DESC, source_player_id) AS rank,
       source_player_id, name, rating, potential, potential - rating AS growth
FROM players WHERE potential > rating + 5 AND rating > 70
ORDER BY potential - rating DESC, rating DESC, source_player_id LIMIT 20
"""

RISING_VALUE_SQL = _WITH_PLAYERS + """
SELECT row_number() OVER (ORDER BY xtv_change_12m_perc DESC, rating DESC NULLS LAST,
                          source_player_id) AS rank,
       source_player_id, name, rating, xtv, xtv_change_12m_perc
FROM players WHERE xtv_change_12m_perc > 50 AND rating > 65
ORDER BY xtv_change_12m_perc DESC, rating DESC NULLS LAST, source_player_id LIMIT 20
"""

PERMIT_ELIGIBLE_SQL = _WITH_PLAYERS + """
SELECT source_player_id, name, gbe_score, gbe_result, rating,
       row_number() OVER (ORDER BY rating DESC NULLS LAST, source_player_id) AS list_order
FROM players WHERE gbe_result = 'Pass' AND rating > 75
"""

TOP_PERMIT_SCORES_SQL = _WITH_PLAYERS + """
SELECT row_number() OVER (ORDER BY gbe_score DESC, source_player_id) AS rank,
       source_player_id, name, gbe_score, gbe_result, rating
FROM players WHERE gbe_score IS NOT NULL ORDER BY gbe_score DESC, source_player_id LIMIT 10
"""

PLAYERS_FOR_SALE_SQL = _WITH_PLAYERS + """
SELECT source_player_id, name, current_team, division_level, rating, xtv,
       row_number() OVER (ORDER BY rating DESC NULLS LAST, source_player_id) AS list_order
FROM players WHERE available_sale AND xtv < 5000000 AND rating > 70
"""

TARGET_PLAYERS_SQL = _WITH_PLAYERS + """
SELECT source_player_id, name, first_position, current_team, rating, potential, xtv
FROM players WHERE rating BETWEEN 70 AND 80 AND potential > 80 AND xtv < 10000000
"""

CAREER_MOVES_SQL = _WITH_PLAYERS + """
, m AS (SELECT *, CASE WHEN json_type(team_history::JSON) = 'ARRAY'
                       THEN CAST(json_array_length(team_history::JSON) AS INTEGER) END AS moves
        FROM players)
SELECT row_number() OVER (ORDER BY moves DESC, rating DESC NULLS LAST, source_player_id) AS rank,
       source_player_id, name, rating, moves
FROM m WHERE moves > 5 ORDER BY moves DESC, rating DESC NULLS LAST, source_player_id LIMIT 20
"""

VALUE_HISTORY_DEPTH_SQL = _WITH_PLAYERS + """
SELECT row_number() OVER (ORDER BY xtv DESC, source_player_id) AS rank, source_player_id, name, xtv,
       CASE WHEN json_type(xtv_history::JSON) = 'ARRAY'
            THEN CAST(json_array_length(xtv_history::JSON) AS INTEGER) END AS points
FROM players WHERE xtv IS NOT NULL ORDER BY xtv DESC, source_player_id LIMIT 5
"""

PLAYER_LOOKUP_SQL = _WITH_PLAYERS + """
SELECT source_player_id, name, first_position, source_competition_id, rating
FROM players WHERE first_position = 'CB'
"""

DIVISION_SUMMARY_SQL = _WITH_PLAYERS + """
SELECT division_level, count(*) AS player_count,
       CAST(round(avg(rating), 1) AS DECIMAL(5, 1)) AS avg_rating,
       CAST(round(avg(xtv), 0) AS DECIMAL(17, 0)) AS avg_xtv,
       count(*) FILTER (WHERE available_sale) AS for_sale_count
FROM players WHERE rating IS NOT NULL GROUP BY division_level
"""

POSITION_SUMMARY_SQL = _WITH_PLAYERS + """
SELECT first_position, count(*) AS player_count,
       CAST(round(avg(rating), 1) AS DECIMAL(5, 1)) AS avg_rating
FROM players GROUP BY first_position
"""

DAILY_NEW_PLAYERS_SQL = _WITH_PLAYERS + """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS new_players
FROM players WHERE created_at >= TIMESTAMPTZ '2026-01-08 00:00:00+00' - INTERVAL 30 DAY
GROUP BY ALL
"""

PLAYER_COMPLETENESS_SQL = _WITH_PLAYERS + """
, f AS (
  SELECT 'rating' AS column_name, count(*) AS total, count(rating) AS filled,
         CAST(min(rating) AS DOUBLE) AS min_value, CAST(max(rating) AS DOUBLE) AS max_value
  FROM players
  UNION ALL SELECT 'potential', count(*), count(potential), min(potential), max(potential)
  FROM players
  UNION ALL SELECT 'xtv', count(*), count(xtv), min(xtv), max(xtv) FROM players
  UNION ALL SELECT 'gbe_score', count(*), count(gbe_score), min(gbe_score), max(gbe_score)
  FROM players
  UNION ALL SELECT 'birth_date', count(*), count(birth_date), NULL, NULL FROM players
  UNION ALL SELECT 'team_history', count(*), count(team_history), NULL, NULL FROM players
  UNION ALL SELECT 'xtv_history', count(*), count(xtv_history), NULL, NULL FROM players
  UNION ALL SELECT 'base_value_history', count(*), count(base_value_history), NULL, NULL
  FROM players)
SELECT column_name, total, filled, total - filled AS missing,
       CASE WHEN total > 0 THEN filled / total END AS filled_share, min_value, max_value FROM f
"""

AVAILABLE_PLAYERS_SQL = _WITH_BOTH + """
, av AS (
  SELECT p.source_player_id, p.name,
         CAST(year(DATE '2026-01-08') - year(p.birth_date)
              - CASE WHEN (month(DATE '2026-01-08'), day(DATE '2026-01-08'))
                          < (month(p.birth_date), day(p.birth_date)) THEN 1 ELSE 0 END
              AS INTEGER) AS age,
         p.first_position, p.current_team, p.competition, p.rating, p.potential, p.xtv,
         p.available_sale, p.available_loan, c.avg_team_rating AS competition_rating
  FROM players p LEFT JOIN competitions c USING (source_competition_id)
  WHERE COALESCE(p.available_sale, false) OR COALESCE(p.available_loan, false))
"""

AVAILABLE_PLAYERS_LIST_SQL = AVAILABLE_PLAYERS_SQL + """
SELECT *, row_number() OVER (ORDER BY rating DESC NULLS LAST, source_player_id) AS list_order
FROM av
"""

TOP_AVAILABLE_SQL = AVAILABLE_PLAYERS_SQL + """
SELECT row_number() OVER (ORDER BY rating DESC, source_player_id) AS rank, source_player_id,
       name, age, first_position, rating, competition_rating
FROM av WHERE rating >= 75 ORDER BY rating DESC, source_player_id LIMIT 20
"""

PLAYERS_IN_TOP_DIVISIONS_SQL = _WITH_BOTH + """
SELECT row_number() OVER (ORDER BY c.division_level, p.rating DESC, p.source_player_id)
         AS list_order,
       p.source_player_id, p.name, p.first_position, p.rating, c.competition_name,
       c.division_level
FROM players p JOIN competitions c USING (source_competition_id)
WHERE p.rating IS NOT NULL AND c.division_level <= 3
"""

PLAYERS_IN_TOP_TIERS_SQL = _WITH_BOTH + """
SELECT p.source_player_id, p.name, p.rating, p.source_competition_id, c.division_level,
       c.competition_name AS competition_name_mapped
FROM players p JOIN competitions c USING (source_competition_id)
WHERE c.division_level BETWEEN 1 AND 3
"""

ACTIVE_COMPETITIONS_SQL = _WITH_COMPETITIONS + """
SELECT source_competition_id, competition_name, country_name, division_level, avg_team_rating,
       avg_starter_rating, team_count,
       row_number() OVER (ORDER BY avg_team_rating DESC NULLS LAST, division_level NULLS LAST,
                          source_competition_id) AS list_order
FROM competitions
"""

COMPETITION_RANKINGS_SQL = _WITH_COMPETITIONS + """
SELECT source_competition_id, competition_name, country_name, division_level, avg_team_rating,
       CAST(rank() OVER (PARTITION BY division_level ORDER BY avg_team_rating DESC) AS INTEGER)
         AS division_rank,
       CAST(rank() OVER (PARTITION BY country_name ORDER BY division_level NULLS LAST) AS INTEGER)
         AS country_tier
FROM competitions WHERE avg_team_rating IS NOT NULL
"""

TOP_COMPETITIONS_SQL = _WITH_COMPETITIONS + """
SELECT row_number() OVER (ORDER BY avg_team_rating DESC, source_competition_id) AS rank,
       source_competition_id, competition_name, country_name, division_level, avg_team_rating
FROM competitions WHERE avg_team_rating IS NOT NULL
ORDER BY avg_team_rating DESC, source_competition_id LIMIT 20
"""

COMPETITION_STRENGTH_SQL = _WITH_COMPETITIONS + """
, g AS (SELECT country_name, division_level, count(*) AS competition_count,
               avg(CAST(avg_team_rating AS DOUBLE)) AS avg_rating,
               min(avg_team_rating) AS min_rating, max(avg_team_rating) AS max_rating
        FROM competitions WHERE avg_team_rating IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, country_name NULLS LAST,
                             division_level NULLS LAST) AS list_order
FROM g
"""

COUNTRY_TIER_SUMMARY_SQL = _WITH_COMPETITIONS + """
, g AS (SELECT country_name, count(*) AS total, count(*) FILTER (WHERE division_level = 1) AS tier1,
               count(*) FILTER (WHERE division_level = 2) AS tier2,
               avg(CAST(avg_team_rating AS DOUBLE)) AS avg_rating
        FROM competitions GROUP BY country_name)
SELECT row_number() OVER (ORDER BY avg_rating DESC, country_name NULLS LAST) AS rank,
       country_name, total, tier1, tier2, avg_rating
FROM g WHERE avg_rating IS NOT NULL ORDER BY avg_rating DESC, country_name NULLS LAST LIMIT 15
"""

TEAMS_FROM_COMPETITIONS_SQL = _WITH_COMPETITIONS + """
, listed AS (
  SELECT c.feed_run, c.array_pos, c.source_competition_id, u.pos,
         CAST(json_extract(u.e, '$.team_id') AS BIGINT) AS source_team_id,
         json_extract_string(u.e, '$.team_name') AS team_name
  FROM competitions c,
       LATERAL (SELECT unnest(json_extract(c.teams_data::JSON, '$[*]')) AS e,
                       generate_subscripts(json_extract(c.teams_data::JSON, '$[*]'), 1) AS pos) u
  WHERE c.teams_data IS NOT NULL)
SELECT source_team_id, team_name, source_competition_id FROM (
  SELECT *, row_number() OVER (PARTITION BY source_team_id
                               ORDER BY feed_run DESC, array_pos DESC, pos DESC) AS k
  FROM listed WHERE source_team_id IS NOT NULL) WHERE k = 1
"""

RECENT_PROBLEM_RUNS_SQL = """
WITH runs AS (
  SELECT DISTINCT ON (sync_run_id) * FROM sync_log
  ORDER BY sync_run_id, logged_at DESC, (status <> 'in_progress') DESC)
SELECT row_number() OVER (ORDER BY started_at DESC NULLS LAST, sync_run_id DESC) AS rank,
       sync_run_id, sync_type, status, records_fetched, records_failed, error_message, started_at,
       completed_at
FROM runs WHERE status = 'failed' OR records_failed > 0
ORDER BY started_at DESC NULLS LAST, sync_run_id DESC LIMIT 10
"""

_CHANGE_SPLIT = PLAYER_CHANGES_WITHOUT_IDS_SQL.index("SELECT source_player_id, sync_run, 'club_change'")
_WITH_CHANGES = (_PLAYER_CTES + PLAYER_CHANGES_WITHOUT_IDS_SQL[len(_ACCEPTED_CTE):_CHANGE_SPLIT]
                 + ", changes AS (" + PLAYER_CHANGES_WITHOUT_IDS_SQL[_CHANGE_SPLIT:] + ")\n")

TRANSFER_HISTORY_ROWS_SQL = _WITH_PLAYERS + """
, spells AS (
  SELECT p.source_player_id, u.e, u.i
  FROM players p, LATERAL (SELECT unnest(json_extract(p.team_history::JSON, '$[*]')) AS e,
                                  generate_subscripts(json_extract(p.team_history::JSON, '$[*]'), 1) - 1 AS i) u
  WHERE json_type(p.team_history::JSON) = 'ARRAY')
SELECT source_player_id, CAST(i AS INTEGER) AS spell_index,
       CASE WHEN json_type(e, '$.team_id') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(e, '$.team_id') AS BIGINT) END AS team_id,
       CASE WHEN json_type(e, '$.team') = 'VARCHAR' THEN json_extract_string(e, '$.team') END AS team,
       CASE WHEN json_type(e, '$.joined') = 'VARCHAR'
            THEN CAST(try_strptime(json_extract_string(e, '$.joined'), '%Y-%m-%d') AS DATE) END
         AS joined,
       CASE WHEN json_type(e, '$.fee') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(e, '$.fee') AS BIGINT) END AS fee
FROM spells
"""

XTV_HISTORY_POINTS_SQL = _WITH_PLAYERS + """
, pts AS (
  SELECT p.source_player_id, CAST(u.i AS INTEGER) AS point_index,
         CASE WHEN json_type(u.e, '$.date') = 'VARCHAR'
              THEN CAST(try_strptime(json_extract_string(u.e, '$.date'), '%Y-%m-%d') AS DATE) END
           AS point_date,
         CASE WHEN json_type(u.e, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(u.e, '$.value') AS DOUBLE) END AS value
  FROM players p, LATERAL (SELECT unnest(json_extract(p.xtv_history::JSON, '$[*]')) AS e,
                                  generate_subscripts(json_extract(p.xtv_history::JSON, '$[*]'), 1) - 1 AS i) u
  WHERE json_type(p.xtv_history::JSON) = 'ARRAY')
SELECT *, value - lag(value) OVER (PARTITION BY source_player_id
                                   ORDER BY point_date, point_index) AS change
FROM pts WHERE point_date IS NOT NULL
"""

SEARCH_PLAYER_NAMES_SQL = _WITH_PLAYERS + """
SELECT source_player_id, name FROM players
WHERE name IS NOT NULL
  AND list_has_all(regexp_extract_all(lower(name), '[\\p{L}\\p{N}]+'), ['van', 'der'])
"""

PLAYERS_BY_HISTORY_TEAM_SQL = _WITH_PLAYERS + """
, spells AS (
  SELECT p.source_player_id, p.name, p.current_team,
         CAST(len(list_filter(json_extract(p.team_history::JSON, '$[*].team_id'),
                              lambda t: json_type(t) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                                        AND CAST(t AS DOUBLE) = 10500)) AS INTEGER) AS spells
  FROM players p WHERE json_type(p.team_history::JSON) = 'ARRAY')
SELECT * FROM spells WHERE spells >= 1
"""

MOST_CHANGED_PLAYERS_SQL = _WITH_CHANGES + """
, per AS (SELECT c.source_player_id, p.name, count(*) AS change_count,
                 max(c.changed_at) AS last_change
          FROM changes c JOIN players p USING (source_player_id) GROUP BY ALL)
SELECT row_number() OVER (ORDER BY change_count DESC, source_player_id) AS rank, *
FROM per ORDER BY change_count DESC, source_player_id LIMIT 20
"""

CLUB_CHANGES_SQL = _WITH_CHANGES + """
SELECT c.source_player_id, p.name, json_extract_string(c.old_value, '$.current_club') AS old_club,
       json_extract_string(c.new_value, '$.current_club') AS new_club, c.changed_at, c.sync_run,
       row_number() OVER (ORDER BY c.changed_at DESC NULLS LAST, c.source_player_id,
                          c.sync_run DESC) AS list_order
FROM changes c JOIN players p USING (source_player_id)
WHERE c.change_type = 'club_change'
"""

INSERT_MISSING_PLAYERS_SQL = _ACCEPTED_CTE + """
, target AS (
  SELECT source_player_id, name, current_team, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY source_player_id
                                 ORDER BY sync_run DESC, page_offset DESC, page_pos DESC) AS k
    FROM accepted WHERE sync_run < 2) WHERE k = 1),
batch AS (
  SELECT source_player_id, name, current_team, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY source_player_id
                                 ORDER BY sync_run, page_offset, page_pos) AS k
    FROM accepted WHERE sync_run >= 2) WHERE k = 1)
SELECT *, 'target' AS origin FROM target
UNION ALL
SELECT *, 'inserted' FROM batch b WHERE b.source_player_id NOT IN (SELECT source_player_id FROM target)
"""

_RATING_CELLS = """
WITH whole AS (SELECT * FROM competition_feed
               WHERE feed_run = (SELECT max(feed_run) FROM competition_feed)),
levels AS (SELECT DISTINCT division_level FROM whole WHERE division_level IS NOT NULL),
countries AS (SELECT DISTINCT country_name FROM whole WHERE country_name IS NOT NULL),
last AS (
  SELECT country_name, division_level, TRY_CAST(avg_team_rating AS DECIMAL(10, 2)) AS rating
  FROM (SELECT *, row_number() OVER (PARTITION BY country_name, division_level
                                     ORDER BY array_pos DESC) AS k
        FROM whole WHERE country_name IS NOT NULL AND division_level IS NOT NULL) WHERE k = 1),
cells AS (
  SELECT c.country_name, l.division_level,
         CASE WHEN NOT EXISTS (SELECT 1 FROM last x WHERE x.country_name = c.country_name
                               AND x.division_level = l.division_level) THEN 'no_data'
              WHEN r.rating IS NULL THEN 'unrated' ELSE 'rated' END AS cell_state,
         r.rating
  FROM countries c CROSS JOIN levels l
  LEFT JOIN last r ON r.country_name = c.country_name AND r.division_level = l.division_level),
ordered AS (
  SELECT c.country_name,
         row_number() OVER (ORDER BY CASE o.cell_state WHEN 'rated' THEN 0 WHEN 'unrated' THEN 2
                                                       ELSE 1 END,
                            o.rating DESC NULLS LAST, c.country_name) AS country_order
  FROM countries c LEFT JOIN cells o ON o.country_name = c.country_name AND o.division_level = 1)
"""

RATING_MATRIX_SQL = _RATING_CELLS + """
SELECT c.country_name, c.division_level, c.cell_state, c.rating, o.country_order
FROM cells c JOIN ordered o USING (country_name)
"""

COVERAGE_MATRIX_SQL = _RATING_CELLS + """
SELECT c.country_name, c.division_level,
       CASE c.cell_state WHEN 'rated' THEN '1' WHEN 'no_data' THEN 'NO DATA' END AS cell,
       o.country_order
FROM cells c JOIN ordered o USING (country_name)
"""

TABLE_COUNTS_SQL = _WITH_CHANGES + _COMPETITION_CTES + """
, country_rows AS (SELECT DISTINCT source_country_id FROM competition_feed
                   WHERE source_country_id IS NOT NULL AND source_country_id <> 0
                     AND country_name IS NOT NULL AND country_name <> '')
, team_rows AS (
  SELECT DISTINCT CAST(json_extract(e, '$.team_id') AS BIGINT) AS t
  FROM (SELECT unnest(json_extract(teams_data::JSON, '$[*]')) AS e FROM competitions
        WHERE teams_data IS NOT NULL)
  WHERE json_extract(e, '$.team_id') IS NOT NULL AND json_type(e, '$.team_id') <> 'NULL')
SELECT 'countries' AS table_name, (SELECT count(*) FROM country_rows) AS row_count
UNION ALL SELECT 'competitions', (SELECT count(*) FROM competitions)
UNION ALL SELECT 'teams', (SELECT count(*) FROM team_rows)
UNION ALL SELECT 'players', (SELECT count(*) FROM players)
UNION ALL SELECT 'player_history', (SELECT count(*) FROM changes)
UNION ALL SELECT 'sync_runs', (SELECT count(DISTINCT sync_run_id) FROM sync_log)
          + (SELECT count(DISTINCT sync_run) FROM feed_pages) + 1
"""


def register_views(spark: SparkSession, root: str, as_of: str = "2026-01-08") -> list[str]:
    """Register the warehouse tables and views as temp views for ``spark.sql``.

    Names: ``countries``, ``competitions``, ``players``, ``player_history``,
    ``active_competitions``, ``available_players``, ``competition_rankings``
    and ``target_players``.
    """
    comps = competition_table(spark, root)
    players = player_table(spark, root)
    views = {
        "countries": country_table(spark, root),
        "competitions": comps,
        "players": players,
        "player_history": change_rows(spark, root),
        "active_competitions": sc.active_competitions(comps),
        "available_players": sc.available_players(players, comps, as_of),
        "competition_rankings": sc.competition_rankings(comps),
        "target_players": sc.target_players(players),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)

PLAYER_VERSIONS_SQL = _ACCEPTED_CTE + """
, states AS (
  SELECT *, (current_team, rating, potential, xtv, contract_expiry, available_sale, available_loan)::VARCHAR AS state
  FROM accepted
  QUALIFY row_number() OVER (PARTITION BY source_player_id, sync_run ORDER BY page_offset DESC, page_pos DESC) = 1),
starts AS (
  SELECT *, lag(state) OVER (PARTITION BY source_player_id ORDER BY sync_run) AS before FROM states
  QUALIFY before IS DISTINCT FROM state)
SELECT source_player_id, (row_number() OVER w)::INT AS version_no, sync_run AS from_run, lead(sync_run) OVER w AS to_run,
       fetched_at AS seen_at, current_team, rating, potential, xtv, contract_expiry, available_sale, available_loan
FROM starts WINDOW w AS (PARTITION BY source_player_id ORDER BY sync_run)
"""

CLUB_TRANSFER_BALANCE_SQL = TRANSFER_HISTORY_ROWS_SQL.replace("SELECT source_player_id, CAST(i AS INTEGER)", """
, rows AS (SELECT source_player_id, CAST(i AS INTEGER)""", 1) + """),
moves AS (
  SELECT *, lag(team_id) OVER (PARTITION BY source_player_id ORDER BY joined, spell_index) AS left_id
  FROM rows WHERE team_id IS NOT NULL AND joined IS NOT NULL),
real AS (SELECT * FROM moves WHERE left_id IS DISTINCT FROM team_id),
paid AS (SELECT team_id, count(*) AS arrivals, sum(fee) AS fees FROM real GROUP BY team_id),
received AS (SELECT left_id AS team_id, count(*) AS departures, sum(fee) AS fees FROM real WHERE left_id IS NOT NULL GROUP BY left_id)
SELECT team_id, max(team) AS team, coalesce(any_value(arrivals), 0) AS arrivals,
       coalesce(any_value(departures), 0) AS departures, coalesce(any_value(p.fees), 0)::BIGINT AS fees_paid,
       coalesce(any_value(r.fees), 0)::BIGINT AS fees_received,
       (coalesce(any_value(p.fees), 0) - coalesce(any_value(r.fees), 0))::BIGINT AS net_spend
FROM moves LEFT JOIN paid p USING (team_id) LEFT JOIN received r USING (team_id) GROUP BY team_id
"""

CONTRACT_EXPIRY_OUTLOOK_SQL = _WITH_PLAYERS + """
, named AS (SELECT current_team_id, max(current_team COLLATE "binary") AS current_team FROM players GROUP BY current_team_id)
, years AS (
  SELECT current_team_id, year(contract_expiry::DATE) AS expiry_year, count(*) AS players, sum(coalesce(xtv, 0)) AS xtv_total
  FROM players WHERE current_team_id IS NOT NULL GROUP BY ALL)
SELECT y.*, current_team, xtv_total::DOUBLE / nullif(sum(xtv_total) OVER (PARTITION BY current_team_id), 0)::DOUBLE AS value_share
FROM years y JOIN named USING (current_team_id)
"""
