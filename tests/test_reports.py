"""Match reports and the possession value grid against the single jobs and plain Python."""

import os
from collections import defaultdict

import numpy as np
import pytest

from builders import table
from conftest import data_dir
from pitchside.operators import events as ev
from pitchside.operators import matches as mt
from pitchside.operators import warehouse as wh
from pitchside.plans import matches, reports, scouting
from pitchside.sources.store import WarehouseStore
from pitchside.sources.tables import read_table, table_path


def by_match(df):
    out = defaultdict(list)
    for row in df.collect():
        out[row.match_id].append(row)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_adds_up_the_single_jobs(spark, folder, scratch):
    root = data_dir(folder)
    rows = reports.match_reports(spark, root, out=scratch).collect()
    index, scores = by_match(matches.match_index(spark, root)), by_match(matches.scoreline(spark, root))
    race, nodes, links, goals, compared, lineups = (by_match(job(spark, root)) for job in (
        matches.xg_race, matches.pass_map_nodes, matches.pass_network, matches.goal_markers, matches.compare_to_season,
        matches.starting_lineups))
    assert sorted(r.match_id for r in rows) == sorted(index)
    for r in rows:
        m, score = r.match_id, scores[r.match_id][0]
        assert (r.label, r.home_goals, r.away_goals) == (index[m][0].label, score.home_goals, score.away_goals)
        assert r.goal_markers == len(goals[m])
        assert r.pass_maps == (len({x.team_id for x in lineups[m]} & {r.home_team_id, r.away_team_id}) == 2)
        for side in ("home", "away"):
            team = r[f"{side}_team_id"]
            if team is None:
                assert all(r[c] is None for c in reports.INDEX_COLUMNS if c.startswith(f"{side}_"))
                continue
            assert r[f"{side}_xg"] == max((x.cum_xg for x in race[m] if x.team_id == team), default=None)
            for verdict in ("better", "worse"):
                assert r[f"{side}_{verdict}"] == sum(x.verdict == verdict and x.team_id == team for x in compared[m])
            for name, of in (("nodes", nodes), ("links", links)):
                assert r[f"{side}_{name}"] == (sum(x.team_id == team for x in of[m]) if r.pass_maps else 0)


def test_rerun_replaces_only_its_matches(spark, scratch):
    root, landed = data_dir("sf0.001"), f"{scratch}/landed"
    names = ("team_match_stats", "player_match_stats", "match_events", "team_season_stats", "player_season_stats")
    for name in names:
        read_table(spark, root, name).write.parquet(table_path(landed, name))
    before = {r.match_id: r for r in reports.match_reports(spark, landed, out=scratch).collect()}
    one = min(before)
    read_table(spark, root, "match_events").filter("type <> 'Shot'").write.mode("overwrite").parquet(table_path(landed, "match_events"))
    again = reports.match_reports(spark, landed, match_ids=[one], out=scratch).collect()
    assert [r.match_id for r in again] == [one] and again[0].home_xg == 0 < before[one].home_xg
    store = WarehouseStore(spark, f"{scratch}/match_reports")
    after = {r.match_id: r for r in store.latest("reports").collect()}
    assert {m: r.home_xg for m, r in after.items() if m != one} == {m: r.home_xg for m, r in before.items() if m != one}
    assert len([f for f in os.listdir(f"{scratch}/match_reports/reports/version=2") if f.startswith("bucket")]) == 1


def settled_values(events):
    """Value iteration over the chains of a list of events in match order."""
    chains, run = [], None
    for e in events:
        key = (e.match_id, e.possession_team)
        if key != run:
            chains.append([])
            run = key
        xy = e.location_xy
        if (e.possession_team and e.team == e.possession_team and e.type in ev.BALL_ACTIONS and xy and len(xy) == 2
                and 0 <= xy[0] <= 120 and 0 <= xy[1] <= 80):
            chains[-1].append(((min(int(xy[0] // 10), 11), min(int(xy[1] // 10), 7)), e.type == "Shot", e.shot_outcome == "Goal"))
    n, values = defaultdict(int), defaultdict(float)
    for chain in chains:
        for zone, _, _ in chain:
            n[zone] += 1
    for _ in range(3000):
        sums = defaultdict(float)
        for chain in chains:
            for i, (zone, shot, goal) in enumerate(chain):
                sums[zone] += goal if shot else values[chain[i + 1][0]] if i + 1 < len(chain) else 0.0
        new = {zone: sums[zone] / n[zone] for zone in n}
        if all(abs(new[z] - values[z]) < 1e-13 for z in n):
            break
        values = defaultdict(float, new)
    return n, values


def test_zone_values_settle(spark):
    root = data_dir("odd")
    events = matches.ordered_events(spark, root).orderBy("match_id", "event_seq").collect()
    n, values = settled_values(events)
    rows = matches.possession_value_grid(spark, root).collect()
    assert {(r.zone_x, r.zone_y): r.actions for r in rows} == dict(n)
    assert np.allclose([r.value for r in rows], [values[r.zone_x, r.zone_y] for r in rows], atol=1e-9)


def test_zone_values_of_one_chain(spark):
    """Two passes and a goal, a pass back and forth that gets lost, and a shot of the other side that is saved."""
    def event(i, kind, x, team="A", outcome=None, owner=None):
        return {"match_id": 1, "file_seq": i, "period": 1, "minute": i, "type": kind, "team": team, "team_id": 1,
                "possession_team": owner or team, "location": f"[{x}, 5.0]", "shot_outcome": outcome}

    rows = [event(0, "Pass", 5), event(1, "Pressure", 95), event(2, "Pass", 15), event(3, "Shot", 120, outcome="Goal"),
            event(4, "Shot", 120, "B", "Saved"), event(5, "Pass", 15), event(6, "Pass", 5), event(7, "Pass", 99, "B", owner="A")]
    grid = {m[0]: m[2:] for m in ev.zone_values(ev.zone_moves(table(spark, "match_events", rows)).collect())}
    # a = (b + 0) / 2 and b = (shots + a) / 2 with shots = 1/2
    assert grid == {0: (2, 0, 0, pytest.approx(1 / 6)), 1: (2, 0, 0, pytest.approx(1 / 3)), 11: (2, 2, 1, 0.5)}
    assert ev.zone_values([]) == []


def test_versions_answer_as_of_any_run(spark):
    root = data_dir("odd")
    versions = scouting.player_versions(spark, root)
    latest = {r.source_player_id: r for r in scouting.player_table(spark, root).collect()}
    open_ones = versions.filter("to_run is null").collect()
    assert sorted(r.source_player_id for r in open_ones) == sorted(latest)
    assert all(r[c] == latest[r.source_player_id][c] for r in open_ones for c in wh.VERSIONED)
    early = wh.players_table(wh.player_records(scouting.scope(spark, root).filter("sync_run <= 2")), None,
                             columns=["source_player_id", *wh.VERSIONED])
    columns = ["source_player_id", *wh.VERSIONED]
    assert sorted(map(tuple, wh.versions_as_of(versions, 2).select(*columns).collect()), key=str) == sorted(
        map(tuple, early.select(*columns).collect()), key=str)


def test_holes_in_match_data(spark):
    """One complete match, and one for each kind of hole."""
    holes = [None, "listing", "team_stats", "player_stats", "events", "lineups", "score"]
    lineup = "{'formation': 442, 'lineup': [{'player': {'id': 1, 'name': 'A'}, 'position': {'id': 1, 'name': 'GK'}, 'jersey_number': 1}]}"
    listed, stats, players, events = [], [], [], []
    for m, hole in enumerate(holes):
        if hole != "listing":
            listed += [{"match_id": m, "match_status": "available"}] * 2
        for team in (1, 2):
            last = team == 2
            if not (hole == "team_stats" and last):
                stats += [{"match_id": m, "team_id": team, "team_match_goals": team - (hole == "score" and last)}] * 2
            if not (hole == "player_stats" and last):
                players.append({"match_id": m, "team_id": team, "player_id": team})
            if hole != "events" or not last:
                events += [{"match_id": m, "team_id": team, "file_seq": 10 * team + i, "type": "Shot", "shot_outcome": "Goal"}
                           for i in range(team)] * 2
                events.append({"match_id": m, "team_id": team, "file_seq": 90 + team, "type": "Starting XI", "period": 1, "minute": 0,
                               "tactics": lineup[:40] if hole == "lineups" and last else lineup})
    match_events = table(spark, "match_events", events)
    rows = mt.match_data_check(table(spark, "match_list", listed), table(spark, "team_match_stats", stats),
                               table(spark, "player_match_stats", players), match_events, ev.starting_lineups(match_events))
    got = {r.match_id: (r.missing, r.stats_goals, r.event_goals, r.score_agrees) for r in rows.collect()}
    assert got == {0: ([], 3, 3, True), 1: (["listing"], 3, 3, True), 2: (["team_stats"], None, 3, None),
                   3: (["player_stats"], 3, 3, True), 4: (["events", "lineups"], 3, None, None), 5: (["lineups"], 3, 3, True),
                   6: ([], 2, 3, False)}


def test_transfer_balance_adds_up(spark):
    root = data_dir("sf0.01")
    total = scouting.club_transfer_balance(spark, root).selectExpr("sum(arrivals - departures)", "sum(fees_received)", "sum(fees_paid)").first()
    spells = scouting.transfer_history_rows(spark, root).filter("team_id is not null and joined is not null")
    assert total[0] == spells.select("source_player_id").distinct().count() and total[1] <= total[2]


def test_events_are_scanned_and_shuffled_once(spark):
    root = data_dir("sf0.001")
    for df, shuffles in ((matches.ordered_events(spark, root), 1), (matches.possession_counts(spark, root), 2)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") <= shuffles
