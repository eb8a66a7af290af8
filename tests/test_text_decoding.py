"""JSON, Python-literal and name texts at their edges, and days in UTC. All texts are made up for the tests."""

import json
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from builders import table
from pitchside.functions.columns import json_or_null
from pitchside.operators import events as ev
from pitchside.operators import scouting as sc
from pitchside.operators import summaries as sm
from pitchside.operators import warehouse as wh
from pitchside.operators.feed import normalize_competitions


def test_json_validity(spark):
    good = ["[]", "{}", "null", "12", '"a\'b"', '[1, "x"]', '{"a":1,"a":2}', ' [ {"a" : "\\"q\\\\"} ] ', "[\n1]"]
    bad = ["", " ", "[1] junk", "[1]] x", "[1]} x", "1,2", '1,"w":2', "['a']", '{"a":1', '["a\nb"]', "nul", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.select(json_or_null("t")).collect()] == good + [None] * len(bad)


def test_competition_teams_must_be_whole_json(spark):
    feed = table(spark, "competition_feed", [
        {"array_pos": 1, "teams": '[{"team_id":1}] junk'}, {"array_pos": 2, "teams": '[{"team_id":1}]'},
        {"array_pos": 3, "teams": json.dumps('[{"team_id":1}]')}, {"array_pos": 4, "teams": "[]"}])
    rows = normalize_competitions(feed).orderBy("array_pos").select("teams_data", "team_count").collect()
    assert [tuple(r) for r in rows] == [(None, None), ('[{"team_id":1}]', 1), ('[{"team_id":1}]', 1), (None, None)]


@pytest.mark.parametrize("name", ["José\xa0Díaz", "X, None, Y", "True: O'Neil", 'Ann "Ace" Li', "back\\xa0slash", "a'b\"c"])
def test_lineup_names_survive(spark, name):
    tactics = repr({"formation": 442, "lineup": [
        {"player": {"id": 7, "name": name}, "position": {"id": 1, "name": None}, "jersey_number": 9}]})
    rows = ev.starting_lineups(table(spark, "match_events", [
        {"match_id": 1, "file_seq": 1, "team_id": 2, "type": "Starting XI", "tactics": tactics},
        {"match_id": 1, "file_seq": 2, "team_id": 2, "type": "Starting XI", "tactics": tactics[:40]}])).collect()
    assert [(r.player_id, r.player_name, r.position, r.formation) for r in rows] == [(7, name, None, 442)]


def test_history_team_in_mixed_arrays(spark):
    texts = ['[5,{"team_id":10500}]', '{"team_id":10500}', '[{"team_id":10500.0},{"team_id":10500},"x",null]',
             '[{"team_id":1}]', "[]", "broken", None]
    players = spark.createDataFrame([(i, "n", "t", t) for i, t in enumerate(texts)],
                                    "source_player_id long, name string, current_team string, team_history string")
    assert {r.source_player_id: r.spells for r in sc.players_by_history_team(players).collect()} == {0: 1, 2: 2}


def test_teams_in_mixed_arrays(spark):
    comps = spark.createDataFrame([(1, 1, 9, '[5,{"team_id":3,"team_name":"A"},{"team_name":"no id"}]')],
                                  "feed_run int, array_pos int, source_competition_id long, teams_data string")
    assert [tuple(r) for r in wh.teams_from_competitions(comps).collect()] == [(3, "A", 9)]


@pytest.mark.parametrize("query, found", [("İlkay", [1]), ("gündoğan İLKAY", [1]), ("van der van", [2]), ("", []),
                                          ("-", []), (None, []), ("der vaart", []), ("ilkay", [])])
def test_name_search(spark, query, found):
    players = spark.createDataFrame([(1, "İlkay Gündoğan"), (2, "Jan van-der Berg"), (3, None), (4, "")],
                                    "source_player_id long, name string")
    assert [r[0] for r in sc.search_player_names(players, query).collect()] == found


def test_days_are_utc_in_any_session(spark):
    def at(*parts):
        return datetime(*parts, tzinfo=timezone.utc)

    zone = spark.conf.get("spark.sql.session.timeZone")
    times = [(at(2026, 1, 6, 0, 0),), (at(2026, 1, 6, 23, 59),), (at(2025, 12, 8, 23, 59),), (at(2025, 12, 9, 0, 0),)]
    changed = [(at(2025, 7, 7, 23, 59),), (at(2025, 7, 8, 0, 0),), (None,)]
    runs = [(1, "players", "completed", 5, 0, at(2025, 12, 29, 0, 0), at(2026, 1, 1)),
            (2, "players", "completed", 5, 0, at(2025, 12, 29, 0, 1), at(2026, 1, 1))]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        days = sm.daily_new_players(spark.createDataFrame(times, "created_at timestamp")).collect()
        kept = wh.purge_history(spark.createDataFrame(changed, "changed_at timestamp"), "2026-01-08 00:00:00").count()
        health = sm.sync_health(spark.createDataFrame(
            runs, "sync_run_id long, sync_type string, status string, duration_seconds int, records_failed int, "
                  "started_at timestamp, logged_at timestamp")).select(F.col("run_count")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.day: r.new_players for r in days} == {date(2026, 1, 6): 2, date(2025, 12, 9): 1}
    assert kept == 2 and [r.run_count for r in health] == [1]
