"""Match report and enrichment jobs over every match.

Each job takes a session and the folder of landed tables and returns a
DataFrame; jobs that publish tables also take an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchside.functions.columns import decode_number_list
from pitchside.operators import events as ev
from pitchside.operators import matches as mt
from pitchside.operators import seasons as se
from pitchside.sources.tables import read_table

DEFAULT_FOCUS_TEAM = 3999000017


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_events")


# ----------------------------------------------------------------- events

def ordered_events(spark, root):
    return ev.ordered_events(_events(spark, root)).drop("tactics")


def possession_counts(spark, root, order: str = "file"):
    return ev.possession_counts(read_table(spark, root, "match_events"), order)


def starting_lineups(spark, root):
    return ev.starting_lineups(_events(spark, root))


def _lineups_and_positions(spark, root):
    events = _events(spark, root)
    lineups = ev.starting_lineups(events)
    return events, lineups, ev.average_positions(events, lineups)


def average_positions(spark, root):
    return _lineups_and_positions(spark, root)[2].select(
        "match_id", "team_id", "player_id", "avg_x", "avg_y", "pass_count", "obv_sum")


def pass_network(spark, root, min_passes: int = 2):
    events, lineups, positions = _lineups_and_positions(spark, root)
    return ev.pass_network(events, lineups, positions, min_passes)


def pass_map_nodes(spark, root):
    _, lineups, positions = _lineups_and_positions(spark, root)
    return ev.pass_map_nodes(lineups, positions)


def player_position_heatmap(spark, root):
    """Per starter and match, passes and carries per 20 x 20 zone of the pitch."""
    events = _events(spark, root)
    return ev.zone_heatmap(events, ev.starting_lineups(events))


def xg_race(spark, root):
    return ev.xg_race(_events(spark, root))


def goal_markers(spark, root):
    events = _events(spark, root)
    return ev.goal_markers(events, ev.xg_race(events))


def possession_value_grid(spark, root):
    """What a possession is worth in each 10 x 10 zone of the pitch: the chance that it ends in a goal."""
    moves = ev.zone_moves(_events(spark, root)).collect()   # at most a row per pair of zones
    return spark.createDataFrame(ev.zone_values(moves), "zone_x int, zone_y int, actions long, shots long, goals long, "
                                                        "value double")


def player_season_profiles(spark, root):
    return se.player_season_profiles(*(read_table(spark, root, t) for t in (
        "player_match_stats", "team_match_stats", "match_events", "player_season_stats")))


def expected_points(spark, root):
    return se.expected_points(read_table(spark, root, "team_match_stats"), _events(spark, root))


def match_previews(spark, root):
    return se.match_previews(read_table(spark, root, "match_list"), read_table(spark, root, "team_match_stats"),
                             _events(spark, root))


def match_data_check(spark, root):
    """Matches with holes in their data or two different scores, to be downloaded again."""
    events = _events(spark, root)
    return mt.match_data_check(*[read_table(spark, root, t) for t in ("match_list", "team_match_stats", "player_match_stats")],
                               events, ev.starting_lineups(events))


def distinct_event_players_approx(spark, root):
    return ev.distinct_event_players_approx(read_table(spark, root, "match_events"))


# ---------------------------------------------------------------- matches

def team_totals(spark, root):
    return mt.team_totals(read_table(spark, root, "player_match_stats"))


def enriched_team_match(spark, root) -> DataFrame:
    return mt.enrich_team_match(read_table(spark, root, "team_match_stats"),
                                read_table(spark, root, "player_match_stats"),
                                ev.possession_counts(read_table(spark, root, "match_events"), "file"))


def enriched_team_season(spark, root) -> DataFrame:
    return mt.enrich_team_season(read_table(spark, root, "team_season_stats"),
                                 read_table(spark, root, "player_season_stats"))


def season_touches_mean(spark, root):
    return mt.season_touches_mean(read_table(spark, root, "team_season_stats"),
                                  read_table(spark, root, "player_season_stats"))


def match_index(spark, root):
    return mt.match_index(read_table(spark, root, "team_match_stats"))


def scoreline(spark, root):
    return mt.scoreline(read_table(spark, root, "team_match_stats"))


def match_summary(spark, root):
    return mt.match_summary(read_table(spark, root, "team_match_stats"))


def season_table(spark, root):
    return mt.season_table(read_table(spark, root, "team_match_stats"))


def team_form_guide(spark, root):
    return mt.form_guide(read_table(spark, root, "team_match_stats"))


def compare_to_season(spark, root, focus_team_id=None):
    return mt.compare_to_season(enriched_team_match(spark, root),
                                mt.scoreline(read_table(spark, root, "team_match_stats")),
                                enriched_team_season(spark, root), focus_team_id)


def team_fixtures(spark, root, team_id=DEFAULT_FOCUS_TEAM, data_version=None):
    return mt.team_fixtures(read_table(spark, root, "match_list"), team_id, data_version)


def match_sides(spark, root, focus_team_id=DEFAULT_FOCUS_TEAM):
    return mt.label_sides(read_table(spark, root, "player_match_stats"), focus_team_id)


def team_match_downloads(spark, root, focus_team_id=DEFAULT_FOCUS_TEAM, data_version=None):
    """Per selected match of the focus team: opponent and row counts of each table."""
    selected = mt.select_matches(read_table(spark, root, "match_list"), focus_team_id, data_version)
    other_is_home = F.col("home_team_id") != focus_team_id
    matches = selected.select(
        "match_id", "match_date",
        F.when(other_is_home, F.col("home_team_id"))
        .when(F.col("away_team_id") != focus_team_id, F.col("away_team_id"))
        .alias("opponent_team_id"),
        F.when(other_is_home, F.col("home_team"))
        .when(F.col("away_team_id") != focus_team_id, F.col("away_team")).alias("opponent_team"))
    keys = matches.select("match_id")
    events = (read_table(spark, root, "match_events").join(keys, "match_id", "left_semi")
              .groupBy("match_id").agg(F.count_distinct("file_seq").alias("event_rows")))
    players = (read_table(spark, root, "player_match_stats").join(keys, "match_id", "left_semi")
               .groupBy("match_id").agg(F.count(F.lit(1)).alias("player_rows")))
    teams = (read_table(spark, root, "team_match_stats").join(keys, "match_id", "left_semi")
             .groupBy("match_id").agg(F.count_distinct("team_id").alias("team_rows")))
    zero = F.lit(0).cast("long")
    return (matches.join(events, "match_id", "left").join(players, "match_id", "left")
            .join(teams, "match_id", "left")
            .select("match_id", "match_date", "opponent_team_id", "opponent_team",
                    F.coalesce("event_rows", zero).alias("event_rows"),
                    F.coalesce("player_rows", zero).alias("player_rows"),
                    F.coalesce("team_rows", zero).alias("team_rows")))


# ----------------------------------------------------------------- models

def pass_network_centrality(spark, root, damping: float = 0.85):
    from pitchside.operators.models import pass_network_centrality as centrality
    events = _events(spark, root)
    lineups = ev.starting_lineups(events)
    return centrality(lineups, ev.pass_counts(events, lineups), damping)


def shot_goal_model(spark, root):
    from pitchside.operators.models import shot_goal_model as fit_and_score
    shots = ev.events_once(_events(spark, root).filter(F.col("type") == "Shot")) \
        .withColumn("location_xy", decode_number_list("location"))
    return fit_and_score(shots)


# ------------------------------------ the same results stated in SQL (DuckDB)

TEAM_TOTALS_SQL = """
SELECT match_id, team_id,
       COALESCE(SUM(player_match_touches_inside_box), 0) AS team_touches_in_opp_box,
       COALESCE(SUM(player_match_op_f3_forward_passes), 0) AS team_match_op_f3_passes,
       COALESCE(SUM(player_match_op_f3_forward_passes), 0) AS team_match_f3_forward_passes
FROM player_match_stats GROUP BY match_id, team_id
"""

_SIDES_SQL = """
WITH rows AS (SELECT DISTINCT ON (match_id, team_id) * FROM team_match_stats),
ranked AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY team_id) AS side_no,
                  count(*) OVER (PARTITION BY match_id) AS teams FROM rows),
home AS (SELECT * FROM ranked WHERE side_no = 1),
away AS (SELECT * FROM ranked WHERE side_no = 2)
"""

SCORELINE_SQL = _SIDES_SQL + """
SELECT h.match_id, h.team_id AS home_team_id, a.team_id AS away_team_id,
       h.team_match_goals + COALESCE(h.team_match_opposition_own_goals, 0) AS home_goals,
       a.team_match_goals + COALESCE(a.team_match_opposition_own_goals, 0) AS away_goals
FROM home h LEFT JOIN away a USING (match_id)
"""

MATCH_INDEX_SQL = _SIDES_SQL + """
SELECT h.match_id, h.match_date, h.team_id AS home_team_id, h.team_name AS home_team,
       a.team_id AS away_team_id, a.team_name AS away_team,
       h.team_name || ' vs ' || COALESCE(a.team_name, 'TBD') || ' - '
         || COALESCE(strftime(h.match_date, '%b %d, %Y'), 'TBD') AS label
FROM home h LEFT JOIN away a USING (match_id)
"""

MATCH_SUMMARY_SQL = _SIDES_SQL + """
SELECT h.match_id, h.competition_name, h.season_name,
       h.team_match_possession AS home_possession, a.team_match_possession AS away_possession,
       h.team_match_np_xg AS home_np_xg, a.team_match_np_xg AS away_np_xg,
       h.team_match_np_shots AS home_shots, a.team_match_np_shots AS away_shots,
       h.team_match_passes AS home_passes, a.team_match_passes AS away_passes
FROM home h LEFT JOIN away a USING (match_id)
"""

SEASON_TABLE_SQL = _SIDES_SQL + """
, games AS (
  SELECT h.competition_name, h.season_name, h.team_id,
         h.team_match_goals + COALESCE(h.team_match_opposition_own_goals, 0) AS gf,
         a.team_match_goals + COALESCE(a.team_match_opposition_own_goals, 0) AS ga
  FROM home h JOIN away a USING (match_id)
  UNION ALL
  SELECT a.competition_name, a.season_name, a.team_id,
         a.team_match_goals + COALESCE(a.team_match_opposition_own_goals, 0),
         h.team_match_goals + COALESCE(h.team_match_opposition_own_goals, 0)
  FROM home h JOIN away a USING (match_id)),
tab AS (
  SELECT competition_name, season_name, team_id, count(*) AS played,
         count(*) FILTER (WHERE gf > ga) AS won, count(*) FILTER (WHERE gf = ga) AS drawn,
         count(*) FILTER (WHERE gf < ga) AS lost, sum(gf) AS goals_for, sum(ga) AS goals_against
  FROM games GROUP BY ALL)
SELECT *, goals_for - goals_against AS goal_difference, won * 3 + drawn AS points,
       row_number() OVER (PARTITION BY competition_name, season_name
                          ORDER BY won * 3 + drawn DESC, goals_for - goals_against DESC,
                                   goals_for DESC, team_id) AS position
FROM tab
"""

TEAM_FORM_GUIDE_SQL = _SIDES_SQL + """
, games AS (
  SELECT h.match_id, h.match_date, h.competition_name, h.season_name, h.team_id,
         h.team_match_goals + COALESCE(h.team_match_opposition_own_goals, 0) AS gf,
         a.team_match_goals + COALESCE(a.team_match_opposition_own_goals, 0) AS ga
  FROM home h JOIN away a USING (match_id)
  UNION ALL
  SELECT a.match_id, a.match_date, a.competition_name, a.season_name, a.team_id,
         a.team_match_goals + COALESCE(a.team_match_opposition_own_goals, 0),
         h.team_match_goals + COALESCE(h.team_match_opposition_own_goals, 0)
  FROM home h JOIN away a USING (match_id)),
recent AS (
  SELECT *, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' WHEN gf < ga THEN 'L' END AS result,
         row_number() OVER (PARTITION BY competition_name, season_name, team_id
                            ORDER BY match_date DESC NULLS LAST, match_id DESC) AS recency
  FROM games)
SELECT competition_name, season_name, team_id, count(*) AS matches,
       string_agg(COALESCE(result, '-'), '' ORDER BY recency DESC) AS form,
       sum(CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) AS form_points,
       max(match_date) AS last_match_date
FROM recent WHERE recency <= 5 GROUP BY ALL
"""

POSSESSION_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (match_id, file_seq) match_id, file_seq, possession_team
            FROM match_events),
flagged AS (
  SELECT match_id, possession_team,
         (row_number() OVER w = 1
          OR possession_team IS DISTINCT FROM lag(possession_team) OVER w) AS starts
  FROM ev WINDOW w AS (PARTITION BY match_id ORDER BY file_seq))
SELECT match_id, possession_team, count(*) AS possession_count
FROM flagged WHERE starts AND possession_team IS NOT NULL GROUP BY ALL
"""

SEASON_TOUCHES_MEAN_SQL = """
SELECT t.team_id, t.season_name, t.team_name,
       (SELECT avg(p.player_season_touches_inside_box_90) FROM player_season_stats p
        WHERE p.team_id = t.team_id AND p.season_name = t.season_name)
         AS team_season_avg_touches_inside_box_90
FROM (SELECT DISTINCT ON (team_id, season_name) * FROM team_season_stats) t
"""

TEAM_FIXTURES_SQL = """
WITH m AS (SELECT DISTINCT ON (match_id) * FROM match_list
           WHERE home_team_id = 3999000017 OR away_team_id = 3999000017)
SELECT row_number() OVER (ORDER BY match_date, kick_off, match_id) AS fixture_no,
       match_id, match_date, home_team, away_team, home_team_id = 3999000017 AS is_home,
       competition_name, season_name
FROM m
"""

XG_RACE_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (match_id, file_seq) * FROM match_events),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY match_id
            ORDER BY period, minute, second NULLS LAST, file_seq) AS event_seq,
         minute + COALESCE(second, 0) / 60.0 AS time
  FROM ev),
teams AS (SELECT DISTINCT match_id, team_id FROM ordered),
ends AS (SELECT match_id, max(time) AS end_time FROM ordered GROUP BY match_id),
shots AS (
  SELECT match_id, team_id, event_seq, time, player, shot_type, shot_outcome,
         CAST(round_even(shot_xg * 100, 0) AS BIGINT) AS h
  FROM ordered WHERE type = 'Shot' AND shot_xg IS NOT NULL),
running AS (
  SELECT *, row_number() OVER w AS k, sum(h) OVER w AS cum_after
  FROM shots WINDOW w AS (PARTITION BY match_id, team_id ORDER BY event_seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
totals AS (SELECT match_id, team_id, count(*) AS n, sum(h) AS total_h FROM shots GROUP BY ALL)
SELECT match_id, team_id, 0 AS point_seq, 'start' AS point_kind, 0.0 AS time, 0.0 AS cum_xg,
       NULL AS player, NULL AS shot_type, NULL AS shot_outcome, NULL::DOUBLE AS xg
FROM teams
UNION ALL
SELECT t.match_id, t.team_id, COALESCE(n, 0) * 2 + 1, 'end', e.end_time,
       COALESCE(total_h, 0) / 100.0, NULL, NULL, NULL, NULL
FROM teams t JOIN ends e USING (match_id) LEFT JOIN totals USING (match_id, team_id)
UNION ALL
SELECT match_id, team_id, k * 2 - 1, 'before', time, (cum_after - h) / 100.0, player, shot_type,
       shot_outcome, h / 100.0 FROM running
UNION ALL
SELECT match_id, team_id, k * 2, 'after', time, cum_after / 100.0, player, shot_type,
       shot_outcome, h / 100.0 FROM running
"""

ENRICH_TEAM_SEASON_SQL = """
WITH base AS (SELECT DISTINCT ON (team_id, season_name) * FROM team_season_stats),
s AS (SELECT team_id, season_name,
             sum(player_season_touches_inside_box_90 * player_season_minutes / 90.0) AS s
      FROM player_season_stats GROUP BY ALL)
SELECT b.*, CASE WHEN b.team_season_matches <> 0
                 THEN COALESCE(s.s, 0) / b.team_season_matches END
         AS team_season_avg_touches_inside_box_90
FROM base b LEFT JOIN s USING (team_id, season_name)
"""

MATCH_SIDES_SQL = """
WITH m AS (SELECT DISTINCT match_id FROM player_match_stats WHERE team_id = 3999000017),
rows AS (SELECT p.* FROM player_match_stats p SEMI JOIN m USING (match_id)),
opp AS (SELECT match_id, max(team_name COLLATE "binary") AS opponent_team FROM rows
        WHERE team_id <> 3999000017 GROUP BY match_id)
SELECT r.match_id, r.team_id, r.player_id, r.player_name,
       CASE WHEN r.team_id = 3999000017 THEN 'own' ELSE 'opponent' END AS side, o.opponent_team
FROM rows r LEFT JOIN opp o USING (match_id)
"""

DOWNLOAD_TEAM_MATCHES_SQL = """
WITH sel AS (SELECT DISTINCT ON (match_id) * FROM match_list
             WHERE home_team_id = 3999000017 OR away_team_id = 3999000017)
SELECT s.match_id, s.match_date,
       CASE WHEN s.home_team_id <> 3999000017 THEN s.home_team_id
            WHEN s.away_team_id <> 3999000017 THEN s.away_team_id END AS opponent_team_id,
       CASE WHEN s.home_team_id <> 3999000017 THEN s.home_team
            WHEN s.away_team_id <> 3999000017 THEN s.away_team END AS opponent_team,
       (SELECT count(DISTINCT file_seq) FROM match_events e WHERE e.match_id = s.match_id)
         AS event_rows,
       (SELECT count(*) FROM player_match_stats p WHERE p.match_id = s.match_id) AS player_rows,
       (SELECT count(DISTINCT team_id) FROM team_match_stats t WHERE t.match_id = s.match_id)
         AS team_rows
FROM sel s
"""

ORDERED_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (match_id, file_seq) * FROM match_events)
SELECT match_id, file_seq,
       row_number() OVER (PARTITION BY match_id
                          ORDER BY period, minute, second NULLS LAST, file_seq) AS event_seq,
       period, minute, second, minute + COALESCE(second, 0) / 60.0 AS time, type, team_id, team,
       player_id, player, possession_team, pass_recipient_id, pass_outcome,
       CASE WHEN regexp_full_match(location,
         '\\s*\\[\\s*[-+]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][-+]?\\d+)?(\\s*,\\s*[-+]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][-+]?\\d+)?)*\\s*\\]\\s*')
            THEN list_transform(string_split(regexp_replace(location, '^\\s*\\[|\\]\\s*$', '', 'g'), ','),
                                lambda x: CAST(trim(x) AS DOUBLE)) END AS location_xy,
       obv_total_net, shot_xg, shot_type, shot_outcome, received_at
FROM ev
"""

GOAL_MARKERS_SQL = XG_RACE_SQL.replace("SELECT match_id, team_id, 0 AS point_seq", """
, race AS (
SELECT match_id, team_id, 0 AS point_seq""", 1) + """
), goals AS (
  SELECT match_id, team_id, file_seq, 'shot' AS kind, time, player FROM ordered
  WHERE type = 'Shot' AND shot_xg IS NOT NULL AND shot_outcome = 'Goal'
  UNION ALL
  SELECT match_id, team_id, file_seq, 'own_goal', time, player FROM ordered
  WHERE type = 'Own Goal For')
SELECT g.match_id, g.team_id, g.file_seq, g.kind, g.time, g.player,
       COALESCE((SELECT max(r.cum_xg) FROM race r WHERE r.match_id = g.match_id
                 AND r.team_id = g.team_id AND r.time <= g.time), 0.0) AS cum_xg
FROM goals g
"""

ENRICH_TEAM_MATCH_SQL = POSSESSION_COUNTS_SQL.replace(
    "SELECT match_id, possession_team, count(*) AS possession_count", """, poss AS (
SELECT match_id, possession_team, count(*) AS possession_count""", 1) + """)
, base AS (SELECT DISTINCT ON (match_id, team_id) * FROM team_match_stats)
, totals AS (
  SELECT match_id, team_id, COALESCE(SUM(player_match_touches_inside_box), 0) AS touches,
         COALESCE(SUM(player_match_op_f3_forward_passes), 0) AS fwd
  FROM player_match_stats GROUP BY ALL)
SELECT b.match_id, b.match_date, b.team_id, b.team_name, b.opposition_id, b.opposition_name,
       b.competition_name, b.season_name, b.team_match_goals, b.team_match_opposition_own_goals,
       b.team_match_gd, b.team_match_np_shots, b.team_match_passes,
       b.team_match_crosses_into_box, b.team_match_possessions, b.team_match_np_xg,
       b.team_match_np_xg_conceded, b.team_match_possession, b.team_match_ppda,
       b.team_match_directness,
       COALESCE(t.touches, 0) AS team_touches_in_opp_box,
       COALESCE(t.fwd, 0) AS team_match_op_f3_passes,
       COALESCE(t.fwd, 0) AS team_match_f3_forward_passes,
       p.possession_count,
       CASE WHEN p.possession_count <> 0 THEN b.team_match_passes / p.possession_count END
         AS passes_per_possession
FROM base b LEFT JOIN totals t USING (match_id, team_id)
LEFT JOIN poss p ON p.match_id = b.match_id AND p.possession_team = b.team_name
"""

# All columns of compare_to_season but the free-form display text.
_METRIC_ROWS = [
    ("Goals", "goals", None, False),
    ("xG (Non Penalty)", "team_match_np_xg", "team_season_np_xg_pg", False),
    ("xG Conceded", "team_match_np_xg_conceded", "team_season_np_xg_conceded_pg", True),
    ("Shots", "team_match_np_shots", "team_season_np_shots_pg", False),
    ("Touches in Opp. Box", "touches", "touches90", False),
    ("Crosses into Box", "team_match_crosses_into_box", "team_season_crosses_into_box_pg", False),
    ("Final 3rd Forward Passes", "fwd", None, False),
    ("Possession %", "team_match_possession", "team_season_possession", False),
    ("Passes per Possession", "ppp", None, False),
    ("PPDA", "team_match_ppda", "team_season_ppda", True),
]

COMPARE_TO_SEASON_WITHOUT_DISPLAY_SQL = POSSESSION_COUNTS_SQL.replace(
    "SELECT match_id, possession_team, count(*) AS possession_count", """, poss AS (
SELECT match_id, possession_team, count(*) AS possession_count""", 1) + """)
, tm AS (SELECT DISTINCT ON (match_id, team_id) * FROM team_match_stats)
, totals AS (
  SELECT match_id, team_id, COALESCE(SUM(player_match_touches_inside_box), 0) AS touches,
         COALESCE(SUM(player_match_op_f3_forward_passes), 0) AS fwd
  FROM player_match_stats GROUP BY ALL)
, ts AS (SELECT DISTINCT ON (team_id, season_name) * FROM team_season_stats)
, pss AS (SELECT team_id, season_name,
                 sum(player_season_touches_inside_box_90 * player_season_minutes / 90.0) AS s
          FROM player_season_stats GROUP BY ALL)
, season AS (SELECT ts.*, CASE WHEN ts.team_season_matches <> 0
                               THEN COALESCE(pss.s, 0) / ts.team_season_matches END AS touches90
             FROM ts LEFT JOIN pss USING (team_id, season_name))
, m AS (
  SELECT tm.*, tm.team_match_goals + COALESCE(tm.team_match_opposition_own_goals, 0) AS goals,
         COALESCE(t.touches, 0) AS touches, COALESCE(t.fwd, 0) AS fwd,
         CASE WHEN p.possession_count <> 0 THEN tm.team_match_passes / p.possession_count END
           AS ppp,
         s.team_season_np_xg_pg, s.team_season_np_xg_conceded_pg, s.team_season_np_shots_pg,
         s.touches90, s.team_season_crosses_into_box_pg, s.team_season_possession,
         s.team_season_ppda
  FROM tm LEFT JOIN totals t USING (match_id, team_id)
  LEFT JOIN poss p ON p.match_id = tm.match_id AND p.possession_team = tm.team_name
  LEFT JOIN season s ON s.team_id = tm.team_id AND s.season_name = tm.season_name)
, long AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT match_id, team_id, '{label}' AS metric, CAST({value} AS DOUBLE) AS value, "
    f"CAST({season or 'NULL'} AS DOUBLE) AS season_avg, {str(lower).lower()} AS lower_better FROM m"
    for label, value, season, lower in _METRIC_ROWS) + """)
SELECT match_id, team_id, metric, value, season_avg, value - season_avg AS difference,
       CASE WHEN value - season_avg IS NULL THEN NULL
            WHEN abs(value - season_avg) <= 0.001 THEN 'same'
            WHEN (lower_better AND value - season_avg < 0)
                 OR (NOT lower_better AND value - season_avg > 0) THEN 'better'
            ELSE 'worse' END AS verdict
FROM long
"""

MATCH_DATA_CHECK_SQL = """
WITH ev AS (SELECT DISTINCT ON (match_id, file_seq) * FROM match_events),
stats AS (SELECT DISTINCT match_id, team_id, team_match_goals + coalesce(team_match_opposition_own_goals, 0) AS goals
          FROM team_match_stats),
scored AS (SELECT match_id, team_id, count(*) AS goals FROM ev
           WHERE (type = 'Shot' AND shot_outcome = 'Goal') OR type = 'Own Goal For' GROUP BY ALL),
ids AS (SELECT match_id FROM match_list UNION SELECT match_id FROM team_match_stats
        UNION SELECT match_id FROM player_match_stats UNION SELECT match_id FROM match_events),
parts AS (
  SELECT match_id, (SELECT any_value(match_status) FROM match_list l WHERE l.match_id = i.match_id) AS match_status,
         EXISTS (FROM match_list l WHERE l.match_id = i.match_id) AS listed,
         (SELECT count(DISTINCT team_id) >= 2 FROM stats s WHERE s.match_id = i.match_id) AS in_stats,
         (SELECT count(DISTINCT team_id) >= 2 FROM player_match_stats p WHERE p.match_id = i.match_id) AS in_players,
         (SELECT count(DISTINCT team_id) >= 2 FROM ev e WHERE e.match_id = i.match_id) AS in_events,
         (SELECT count(DISTINCT team_id) >= 2 FROM ev e WHERE e.match_id = i.match_id AND type = 'Starting XI'
          AND e.tactics LIKE '%]}') AS in_lineups,
         coalesce((SELECT sum(goals) FROM stats s WHERE s.match_id = i.match_id), 0)::BIGINT AS stats_goals,
         coalesce((SELECT sum(goals) FROM scored s WHERE s.match_id = i.match_id), 0)::BIGINT AS event_goals,
         (SELECT count(*) FROM stats s FULL JOIN scored c USING (match_id, team_id)
          WHERE match_id = i.match_id AND coalesce(s.goals, 0) <> coalesce(c.goals, 0)) = 0 AS agrees
  FROM ids i)
SELECT match_id, match_status,
       list_filter([CASE WHEN NOT listed THEN 'listing' END, CASE WHEN NOT in_stats THEN 'team_stats' END,
                    CASE WHEN NOT in_players THEN 'player_stats' END, CASE WHEN NOT in_events THEN 'events' END,
                    CASE WHEN NOT in_lineups THEN 'lineups' END], lambda x: x IS NOT NULL) AS missing,
       CASE WHEN in_stats THEN stats_goals END AS stats_goals, CASE WHEN in_events THEN event_goals END AS event_goals,
       CASE WHEN in_stats AND in_events THEN agrees END AS score_agrees
FROM parts
"""

PLAYER_SEASON_PROFILES_SQL = """
WITH ev AS (SELECT DISTINCT ON (match_id, file_seq) * FROM match_events),
seasons AS (SELECT DISTINCT match_id, team_id, season_name FROM team_match_stats),
rows AS (SELECT p.*, s.season_name FROM player_match_stats p LEFT JOIN seasons s USING (match_id, team_id)),
acts AS (
  SELECT r.player_id, r.team_id, r.season_name, count(*) FILTER (type = 'Pass') AS passes,
         count(*) FILTER (type = 'Pass' AND pass_outcome IS NULL) AS completed, sum(obv_total_net) AS obv
  FROM ev JOIN (SELECT DISTINCT match_id, team_id, player_id, season_name FROM rows) r USING (match_id, team_id, player_id)
  GROUP BY ALL),
sums AS (
  SELECT player_id, team_id, season_name, arg_max(player_name, (match_date, match_id)) AS player_name, count(*) AS matches,
         sum(player_match_minutes) AS minutes, sum(player_match_goals)::BIGINT AS goals, sum(player_match_np_xg) AS np_xg,
         sum(player_match_tackles)::BIGINT AS tackles, sum(player_match_interceptions)::BIGINT AS interceptions
  FROM rows GROUP BY player_id, team_id, season_name),
vendor AS (SELECT DISTINCT ON (player_id, team_id, season_name) * FROM player_season_stats),
whole AS (
  SELECT s.*, coalesce(a.passes, 0) AS passes, coalesce(a.completed, 0) AS passes_completed, coalesce(a.obv, 0) AS obv
  FROM sums s LEFT JOIN acts a ON s.player_id = a.player_id AND s.team_id = a.team_id
                              AND s.season_name IS NOT DISTINCT FROM a.season_name)
SELECT w.*, 90 * goals / nullif(minutes, 0) AS goals_90, 90 * np_xg / nullif(minutes, 0) AS np_xg_90,
       90 * passes / nullif(minutes, 0) AS passes_90, 90 * obv / nullif(minutes, 0) AS obv_90,
       v.player_season_np_xg_90 AS vendor_np_xg_90
FROM whole w LEFT JOIN vendor v USING (player_id, team_id, season_name)
"""
