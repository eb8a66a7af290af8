"""Team-match, season and scouting operators on hand-built rows."""

import datetime as dt

from builders import table
from pitchside.operators import matches as mt
from pitchside.operators import scouting as sc
from pitchside.operators import summaries as sm


def _team_row(match_id, team_id, name, goals, own=None, **kw):
    row = {"match_id": match_id, "team_id": team_id, "team_name": name,
           "match_date": dt.date(2026, 1, 5), "team_match_goals": goals,
           "team_match_opposition_own_goals": own, "competition_name": "L", "season_name": "S"}
    row.update(kw)
    return row


def test_index_scoreline_and_table(spark):
    tm = table(spark, "team_match_stats", [
        _team_row(1, 20, "Birch", 1), _team_row(1, 10, "Alder", 2, own=1),
        _team_row(1, 10, "Alder", 2, own=1),          # repeated row
        _team_row(2, 30, "Cedar", 0, match_date=None),  # lone team
    ])
    idx = {r.match_id: r for r in mt.match_index(tm).collect()}
    assert idx[1].label == "Alder vs Birch - Jan 05, 2026"
    assert idx[2].label == "Cedar vs TBD - TBD" and idx[2].away_team_id is None
    score = {r.match_id: (r.home_goals, r.away_goals) for r in mt.scoreline(tm).collect()}
    assert score == {1: (3, 1), 2: (0, None)}
    tab = {r.team_id: (r.points, r.position) for r in mt.season_table(tm).collect()}
    assert tab == {10: (3, 1), 20: (0, 2)}



def test_form_guide_keeps_the_last_five_by_date(spark):
    day = lambda d: dt.date(2026, 2, d)
    rows = []
    # Alder (10) v Birch (20) on seven dates; Alder's scores run 1..7 against a constant 3
    for n, d in enumerate([1, 8, 3, 5, 7, 2, 6]):
        rows += [_team_row(100 + n, 10, "Alder", n + 1, match_date=day(d)),
                 _team_row(100 + n, 20, "Birch", 3, match_date=day(d))]
    rows += [_team_row(200, 10, "Alder", 0, match_date=None),   # undated: oldest
             _team_row(200, 30, "Cedar", 5, match_date=None),
             _team_row(201, 30, "Cedar", None, match_date=day(9)),  # no score
             _team_row(201, 40, "Dogwood", 1, match_date=day(9)),
             _team_row(202, 40, "Dogwood", 2, match_date=day(9))]   # lone team: no result
    form = {r.team_id: (r.form, r.matches, r.form_points, r.last_match_date)
            for r in mt.form_guide(table(spark, "team_match_stats", rows)).collect()}
    # Alder by date: d1 score 1, d2 6, d3 3, d5 4, d6 7, d7 5, d8 2 -> last five d3..d8
    assert form[10] == ("DWWWL", 5, 10, day(8))
    assert form[20] == ("DLLLW", 5, 4, day(8))
    assert form[30] == ("W-", 2, 3, day(9))
    assert form[40] == ("-", 1, 0, day(9))
    assert len(form) == 4

def test_season_touches(spark):
    ts = table(spark, "team_season_stats", [
        {"team_id": 1, "season_name": "S", "team_name": "A", "team_season_matches": 10},
        {"team_id": 2, "season_name": "S", "team_name": "B", "team_season_matches": 0}])
    ps = table(spark, "player_season_stats", [
        {"team_id": 1, "season_name": "S", "player_id": 1,
         "player_season_touches_inside_box_90": 2.0, "player_season_minutes": 900.0},
        {"team_id": 1, "season_name": "S", "player_id": 2,
         "player_season_touches_inside_box_90": 6.0, "player_season_minutes": 90.0},
        {"team_id": 2, "season_name": "S", "player_id": 3,
         "player_season_touches_inside_box_90": 1.0, "player_season_minutes": 90.0}])
    per_game = {r.team_id: r.team_season_avg_touches_inside_box_90
                for r in mt.enrich_team_season(ts, ps).collect()}
    assert round(per_game[1], 9) == 2.6 and per_game[2] is None
    mean = {r.team_id: r.team_season_avg_touches_inside_box_90
            for r in mt.season_touches_mean(ts, ps).collect()}
    assert mean == {1: 4.0, 2: 1.0}


def test_compare_verdicts(spark):
    enriched = spark.createDataFrame(
        [(1, 10, "S", 1.5, 12.0, 0.5005)],
        "match_id long, team_id long, season_name string, team_match_np_xg double, "
        "team_match_ppda double, team_match_possession double")
    for c in ["team_match_np_xg_conceded", "team_match_np_shots", "team_touches_in_opp_box",
              "team_match_crosses_into_box", "team_match_f3_forward_passes",
              "passes_per_possession"]:
        enriched = enriched.withColumn(c, enriched.match_id.cast("double") * 0)
    scores = spark.createDataFrame([(1, 10, None, 2, None)],
                                   "match_id long, home_team_id long, away_team_id long, "
                                   "home_goals long, away_goals long")
    season = spark.createDataFrame([(10, "S", 1.2, 10.0, 0.5)],
                                   "team_id long, season_name string, team_season_np_xg_pg double, "
                                   "team_season_ppda double, team_season_possession double")
    for c in ["team_season_np_xg_conceded_pg", "team_season_np_shots_pg",
              "team_season_avg_touches_inside_box_90", "team_season_crosses_into_box_pg"]:
        season = season.withColumn(c, season.team_id.cast("double") * 0)
    rows = {r.metric: r for r in mt.compare_to_season(enriched, scores, season).collect()}
    assert rows["xG (Non Penalty)"].verdict == "better"
    assert rows["xG (Non Penalty)"].display == "1.50 (+0.30)"
    assert rows["PPDA"].verdict == "worse"
    assert rows["Possession %"].verdict == "same"
    assert rows["Goals"].value == 2 and rows["Goals"].verdict is None
    assert len(rows) == 10


def test_age_rankings_and_prospects(spark):
    players = spark.createDataFrame(
        [(1, "A", dt.date(2000, 2, 29), True, True, False, 71.0, 76.0),
         (2, "B", None, True, None, True, 71.0, 76.1),
         (3, "C", dt.date(1990, 1, 1), True, False, False, 70.0, 90.0)],
        "source_player_id long, name string, birth_date date, is_active boolean, "
        "available_sale boolean, available_loan boolean, rating double, potential double")
    players = players.selectExpr("*", "CAST(rating AS decimal(4,1)) AS r1",
                                 "CAST(potential AS decimal(4,1)) AS p1") \
        .drop("rating", "potential").withColumnRenamed("r1", "rating").withColumnRenamed("p1", "potential")
    ages = {r.source_player_id: r.age for r in players.select(
        "source_player_id", sc.age_in_years("birth_date", "2025-02-28").alias("age")).collect()}
    assert ages[1] == 24
    assert players.select(sc.age_in_years("birth_date", "2025-03-01").alias("a")).first().a == 25
    prospects = sc.top_prospects(players).collect()
    assert [r.source_player_id for r in prospects] == [2]
    comps = spark.createDataFrame(
        [(1, "D1", "X", 1, 1500.0, True), (2, "D2", "X", 1, 1500.0, True),
         (3, "D3", "Y", 1, 1400.0, True), (4, "D4", "Y", 1, None, True)],
        "source_competition_id long, competition_name string, country_name string, "
        "division_level int, avg_team_rating double, is_active boolean")
    ranks = {r.source_competition_id: r.division_rank
             for r in sc.competition_rankings(comps).collect()}
    assert ranks == {1: 1, 2: 1, 3: 3}


def test_name_search_laws(spark):
    players = spark.createDataFrame(
        [(1, "Jan van der Berg"), (2, "VAN DER SAR, Edwin"), (3, "Vander Berg"), (4, None),
         (5, "José der van")], "source_player_id long, name string")
    ids = lambda q: sorted(r.source_player_id for r in sc.search_player_names(players, q).collect())
    assert ids("van der") == [1, 2, 5]
    assert ids("  DER,van  van ") == [1, 2, 5]
    assert ids("jose") == [] and ids("josé") == [5]
    assert ids("!!") == []


def test_rating_matrix_example(spark):
    T = dt.datetime(2026, 1, 6)
    feed = table(spark, "competition_feed", [
        {"feed_run": 2, "array_pos": 0, "landed_at": T, "country_name": "A", "division_level": 1,
         "avg_team_rating": 1500.0},
        {"feed_run": 2, "array_pos": 1, "landed_at": T, "country_name": "A", "division_level": 1},
        {"feed_run": 2, "array_pos": 2, "landed_at": T, "country_name": "A", "division_level": 2,
         "avg_team_rating": 1200.0},
        {"feed_run": 2, "array_pos": 3, "landed_at": T, "country_name": "B", "division_level": 1,
         "avg_team_rating": 1400.0},
        {"feed_run": 1, "array_pos": 0, "landed_at": T, "country_name": "Old", "division_level": 7},
    ])
    cells = {(r.country_name, r.division_level): (r.cell_state, r.rating and float(r.rating),
                                                  r.country_order)
             for r in sm.rating_matrix(feed).collect()}
    assert cells == {("B", 1): ("rated", 1400.0, 1), ("B", 2): ("no_data", None, 1),
                     ("A", 1): ("unrated", None, 2), ("A", 2): ("rated", 1200.0, 2)}
    wide = sm.wide_grid(sm.coverage_matrix(feed), "cell").orderBy("country_order").collect()
    assert [tuple(r)[1:] for r in wide] == [("B", "1", "NO DATA"), ("A", None, "1")]


def test_lookup_by_equality_and_lists(spark):
    comps = spark.createDataFrame(
        [(1, "X", 1), (2, "X", 2), (3, "Y", 1), (4, None, 1)],
        "source_competition_id long, country_name string, division_level int")
    ids = lambda df: sorted(r.source_competition_id for r in df.collect())
    assert ids(sc.lookup(comps, country_name="X", division_level=1)) == [1]
    assert ids(sc.lookup(comps, source_competition_id=[2, 3, 9])) == [2, 3]
    assert ids(sc.lookup(comps)) == [1, 2, 3, 4]
