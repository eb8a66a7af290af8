"""Ids, creation times and exports that must hold when more data lands."""

from conftest import data_dir
from pitchside.operators import warehouse as wh
from pitchside.plans import scouting


def test_player_ids_survive_later_runs(spark):
    scope = scouting.scope(spark, data_dir("sf0.01"))

    def ids(rows):
        table = wh.players_table(wh.player_records(rows), None, columns=["source_player_id", "player_id"])
        return {r.source_player_id: r.player_id for r in table.collect()}

    first, later = ids(scope.filter("sync_run = 1")), ids(scope)
    assert len(set(later.values())) == len(later) > len(first)
    assert all(later[k] == v for k, v in first.items())


def test_late_page_corrects_created_at(spark):
    scope = scouting.scope(spark, data_dir("sf0.01"))
    columns = ["source_player_id", "created_at"]
    early = wh.players_table(wh.player_records(scope.filter("sync_run > 1")), None, columns=columns)
    late = wh.players_table(wh.player_records(scope), None, previous=early, columns=columns)
    fresh = wh.players_table(wh.player_records(scope), None, columns=columns)
    assert sorted(map(tuple, late.collect()), key=str) == sorted(map(tuple, fresh.collect()), key=str)
