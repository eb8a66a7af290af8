"""The warehouse players table and change history agree with DuckDB on every non-surrogate column."""

import json

import pytest

from compare import duckdb_rows, normalise
from conftest import data_dir
from pitchside.plans import scouting


def _json_norm(rows):
    for r in rows:
        for c in ("old_value", "new_value"):
            r[c] = json.dumps(json.loads(r[c]), sort_keys=True)
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_players_without_keys(spark, folder):
    root = data_dir(folder)
    df = scouting.player_table(spark, root).drop("player_id", "competition_id")
    df = df.select(*[c for c in df.columns if c not in ("base_value_history", "playing_style",
                                                         "xtv_change_6m_perc", "base_value")])
    want, _ = duckdb_rows(root, scouting.PLAYERS_WITHOUT_KEYS_SQL)
    cols = df.columns
    assert normalise([r.asDict() for r in df.collect()], cols) == normalise(want, cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_without_ids(spark, folder):
    root = data_dir(folder)
    df = scouting.player_changes(spark, root).drop("history_id")
    want, _ = duckdb_rows(root, scouting.PLAYER_CHANGES_WITHOUT_IDS_SQL)
    cols = df.columns
    got = _json_norm([r.asDict() for r in df.collect()])
    assert normalise(got, cols) == normalise(_json_norm(want), cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_competitions_without_keys(spark, folder):
    root = data_dir(folder)
    df = scouting.competition_table(spark, root).drop(
        "competition_id", "country_id", "feed_run", "array_pos")
    want, _ = duckdb_rows(root, scouting.COMPETITIONS_WITHOUT_KEYS_SQL)
    cols = df.columns
    assert normalise([r.asDict() for r in df.collect()], cols) == normalise(want, cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_season_comparison_without_display(spark, folder):
    from pitchside.plans import matches
    root = data_dir(folder)
    df = matches.compare_to_season(spark, root).drop("display")
    want, _ = duckdb_rows(root, matches.COMPARE_TO_SEASON_WITHOUT_DISPLAY_SQL)
    cols = df.columns
    assert normalise([r.asDict() for r in df.collect()], cols) == normalise(want, cols)
