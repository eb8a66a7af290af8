"""Competition lookups of players, and the profile of the rating grid, on hand-built rows."""

from pitchside.operators.summaries import matrix_profile
from pitchside.operators.warehouse import resolve_player_competitions


def test_players_keep_their_row_when_the_competition_is_unknown(spark):
    players = spark.createDataFrame([(1, 10), (2, 10), (3, 99), (4, None)], "source_player_id long, source_competition_id long")
    competitions = spark.createDataFrame([(10, 7, 3), (11, 8, None)],
                                         "source_competition_id long, competition_id long, country_id long")
    rows = {r.source_player_id: (r.competition_id, r.country_id)
            for r in resolve_player_competitions(players, competitions).collect()}
    assert rows == {1: (7, 3), 2: (7, 3), 3: (None, None), 4: (None, None)}


def test_profile_of_a_small_grid(spark):
    cells = spark.createDataFrame(
        [("A", 1, "rated", 70.0), ("B", 1, "rated", 70.0), ("C", 1, "rated", 40.0), ("A", 2, "no_data", None),
         ("B", 2, "unrated", None), ("C", 2, "rated", 30.0)],
        "country_name string, division_level int, cell_state string, rating double")
    rows = {r.column_name: tuple(r)[1:] for r in matrix_profile(cells).collect()}
    assert rows["Division_1"] == (3, 3, 3, 2, "70.0", 2, 60.0, 40.0, 70.0)
    assert rows["Division_2"] == (3, 3, 2, 2, "NO DATA", 1, 30.0, 30.0, 30.0)
    assert rows["country_name"][:4] == (3, 3, 3, 3) and rows["country_name"][-3:] == (None, None, None)
