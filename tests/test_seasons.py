"""Season figures against plain Python, and the laws that tie them to other jobs."""

import itertools

import pytest

from conftest import data_dir
from pitchside.operators.seasons import deserved_points, goal_chances
from pitchside.plans import matches, scouting
from pitchside.sources.tables import read_table
from pyspark.sql import functions as F


def points_by_enumeration(own, other):
    """Every way the shots of both sides can end, with its chance."""
    total = 0.0
    for scored in itertools.product([0, 1], repeat=len(own) + len(other)):
        chance = 1.0
        for hit, xg in zip(scored, own + other):
            chance *= xg if hit else 1 - xg
        diff = sum(scored[:len(own)]) - sum(scored[len(own):])
        total += chance * (3 if diff > 0 else 1 if diff == 0 else 0)
    return total


def test_deserved_points_equal_enumeration(spark):
    cases = [([0.5], []), ([], []), ([1.0], [1.0, 0.0]), ([0.1, 0.4, 0.76], [0.3, 0.05]), ([0.2], [0.2, 0.9, 0.33, 0.5])]
    df = spark.createDataFrame(cases, "own array<double>, other array<double>")
    found = df.select(deserved_points(goal_chances(F.col("own")), goal_chances(F.col("other")))).collect()
    assert [r[0] for r in found] == pytest.approx([points_by_enumeration(*c) for c in cases])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_points_obey_their_laws(spark, folder):
    root = data_dir(folder)
    rows = matches.expected_points(spark, root).collect()
    table = {(r.competition_name, r.season_name, r.team_id): r for r in matches.season_table(spark, root).collect()}
    assert rows and len({(r.competition_name, r.season_name, r.team_id) for r in rows}) == len(rows)
    n, total = sum(r.matches for r in rows) / 2, sum(r.expected_points for r in rows)
    assert 2 * n - 1e-6 <= total <= 3 * n + 1e-6
    assert sum(r.xg_for for r in rows) == pytest.approx(sum(r.xg_against for r in rows))
    for r in rows:
        whole = table[r.competition_name, r.season_name, r.team_id]
        assert r.matches <= whole.played and r.points <= whole.points
        assert r.matches < whole.played or r.points == whole.points


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_previews_equal_plain_python(spark, folder):
    root = data_dir(folder)
    stats = {(r.match_id, r.team_id): r for r in read_table(spark, root, "team_match_stats").collect()}
    scores = {r.match_id: r for r in matches.scoreline(spark, root).collect()}
    formations = {(r.match_id, r.team_id): r.formation for r in matches.starting_lineups(spark, root).collect()}
    listed = {r.match_id: r for r in read_table(spark, root, "match_list").collect()}
    rows = {(r.match_id, r.team_id): r for r in matches.match_previews(spark, root).collect()}
    assert len(rows) == 2 * len(listed)

    def mean(values):
        values = [v for v in values if v is not None]
        return pytest.approx(sum(values) / len(values)) if values else None

    for (match, team), row in rows.items():
        game = listed[match]
        past = sorted((s.match_date, m) for (m, t), s in stats.items() if t == team and m != match
                      and s.season_name == game.season_name and s.match_date < game.match_date)
        ids = [m for _, m in past]
        own = [scores[m].home_goals if scores[m].home_team_id == team else scores[m].away_goals for m in ids]
        other = [scores[m].away_goals if scores[m].home_team_id == team else scores[m].home_goals for m in ids]
        known = [formations[m, team] for m in ids if formations.get((m, team)) is not None]
        assert row.earlier_matches == len(past)
        assert (row.goals_avg, row.conceded_avg) == (mean(own), mean(other))
        assert row.np_xg_avg == mean([stats[m, team].team_match_np_xg for m in ids])
        assert row.np_xg_conceded_avg == mean([stats[m, team].team_match_np_xg_conceded for m in ids])
        assert row.rest_days == ((game.match_date - past[-1][0]).days if past else None)
        assert row.formation == (known[-1] if known else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_feed_record_is_accounted_for(spark, folder):
    root = data_dir(folder)
    rows = scouting.feed_reconciliation(spark, root).collect()
    feed, scope = read_table(spark, root, "player_feed"), scouting.player_feed_scope(spark, root)
    assert len({(r.sync_run, r.page_offset) for r in rows}) == len(rows)
    assert all(r.out_of_scope + r.rejected + r.superseded + r.stored == r.landed for r in rows)
    assert all(r.missing == (None if r.record_count is None else r.record_count - r.landed) for r in rows)
    assert sum(r.landed + r.repeats for r in rows) == feed.count()
    assert sum(r.landed - r.out_of_scope for r in rows) == scope.count()
    assert sum(r.rejected for r in rows) == scouting.rejected_players(spark, root).count()
    assert sum(r.stored for r in rows) == scouting.player_table(spark, root, ["source_player_id"]).count()
