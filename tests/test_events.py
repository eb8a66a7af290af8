"""Match event operators on small hand-built matches."""

import pytest

from builders import table
from pitchside.operators import events as ev


def _events(spark, rows):
    base = {"match_id": 1, "team_id": 10, "team": "Alder", "received_at": None}
    full = []
    for i, r in enumerate(rows):
        row = dict(base, file_seq=i + 1)
        row.update(r)
        full.append(row)
    return table(spark, "match_events", full)


@pytest.fixture()
def race_events(spark):
    birch = {"team_id": 20, "team": "Birch"}
    return _events(spark, [
        {"period": 1, "minute": 10, "second": 30, "type": "Shot", "shot_xg": 0.125,
         "shot_outcome": "Saved", "player": "A1"},
        {"period": 1, "minute": 46, "second": 30, "type": "Shot", "shot_xg": 0.575,
         "shot_outcome": "Goal", "player": "A2"},
        {"period": 2, "minute": 45, "second": 30, "type": "Shot", "shot_xg": 0.30,
         "shot_outcome": "Saved", "player": "A1"},
        dict(birch, period=2, minute=60, second=None, type="Own Goal For"),
        {"period": 2, "minute": 70, "second": 0, "type": "Shot", "shot_xg": None,
         "shot_outcome": "Goal"},
        dict(birch, period=2, minute=93, second=0, type="Half End"),
        # delivered twice: the copy must count once
        {"file_seq": 2, "period": 1, "minute": 46, "second": 30, "type": "Shot", "shot_xg": 0.575,
         "shot_outcome": "Goal", "player": "A2"},
    ])


def test_xg_race_rounds_each_shot_and_keeps_steps(spark, race_events):
    race = ev.xg_race(race_events)
    got = {(r.team_id, r.point_seq): (r.point_kind, r.time, round(r.cum_xg, 2))
           for r in race.collect()}
    alder = [got[(10, i)] for i in range(8)]
    assert [(t, c) for _, t, c in alder] == [
        (0.0, 0.0), (10.5, 0.0), (10.5, 0.12), (46.5, 0.12), (46.5, 0.69), (45.5, 0.69),
        (45.5, 0.99), (93.0, 0.99)]
    assert [k for k, _, _ in alder] == ["start", "before", "after", "before", "after", "before",
                                       "after", "end"]
    assert [got[(20, 0)][1:], got[(20, 1)][1:]] == [(0.0, 0.0), (93.0, 0.0)]
    assert len(got) == 10


def test_goal_markers_use_last_point_at_or_before_goal_time(spark, race_events):
    markers = {(r.team_id, r.kind): (r.time, round(r.cum_xg, 2))
               for r in ev.goal_markers(race_events, ev.xg_race(race_events)).collect()}
    assert markers == {(10, "shot"): (46.5, 0.99), (20, "own_goal"): (60.0, 0.0)}


def test_possession_runs(spark):
    teams = ["A", "A", "B", None, "B", "A"]
    events = _events(spark, [{"period": 1, "minute": i, "second": 0, "type": "Pass",
                              "possession_team": t} for i, t in enumerate(teams)])
    got = {r.possession_team: r.possession_count for r in ev.possession_counts(events).collect()}
    assert got == {"A": 2, "B": 2}


TACTICS = ("{'formation': 433, 'lineup': [{'player': {'id': 1, 'name': \"Ann O'Dell\"}, "
           "'position': {'id': 1, 'name': 'Goalkeeper'}, 'jersey_number': None}, "
           "{'player': {'id': 2, 'name': 'Bo Ek'}, 'position': {'id': 2, 'name': 'Right Back'}, "
           "'jersey_number': 4}, {'player': {'id': 3, 'name': 'Cy Dö'}, 'position': "
           "{'id': 3, 'name': 'Left Back'}, 'jersey_number': 5}]}")


def _pass(passer, recipient, location, obv):
    return {"period": 1, "minute": 5, "second": passer, "type": "Pass", "player_id": passer,
            "pass_recipient_id": recipient, "location": location, "obv_total_net": obv}


@pytest.fixture()
def network_events(spark):
    return _events(spark, [
        {"period": 1, "minute": 0, "second": 0, "type": "Starting XI", "tactics": TACTICS},
        # a cut-off copy that must be skipped
        {"period": 1, "minute": 0, "second": 1, "type": "Starting XI", "tactics": TACTICS[:80]},
        _pass(1, 2, "[10, 20]", 0.10), _pass(1, 2, "[30, 40]", None),
        _pass(1, 3, "[50, 60, 1]", 0.05), _pass(1, 3, "bad", 0.01),
        _pass(2, 1, "[60, 40]", -0.02), _pass(2, 12, "[80, 20]", 0.04),
        _pass(3, 1, None, 0.20), _pass(12, 1, "[5, 5]", 0.30),
    ])


def test_lineup_decodes_python_literal(spark, network_events):
    rows = ev.starting_lineups(network_events).orderBy("lineup_index").collect()
    assert [(r.player_id, r.player_name, r.position, r.jersey_number) for r in rows] == [
        (1, "Ann O'Dell", "Goalkeeper", None), (2, "Bo Ek", "Right Back", 4),
        (3, "Cy Dö", "Left Back", 5)]
    assert rows[0].formation == 433


def test_average_positions_network_and_nodes(spark, network_events):
    ordered = network_events
    lineups = ev.starting_lineups(ordered)
    positions = ev.average_positions(ordered, lineups)
    pos = {r.player_id: (r.avg_x, r.avg_y, r.pass_count, round(r.obv_sum, 6))
           for r in positions.collect()}
    assert pos == {1: (20.0, 30.0, 2, 0.16), 2: (70.0, 30.0, 2, 0.02)}
    edges = ev.pass_network(ordered, lineups, positions).collect()
    assert [(e.passer_id, e.recipient_id, e.pass_count) for e in edges] == [(1, 2, 2)]
    assert round(edges[0].width, 4) == 1.4667 and round(edges[0].opacity, 4) == 0.4667
    nodes = {r.player_id: r for r in ev.pass_map_nodes(lineups, positions).collect()}
    assert round(nodes[1].size, 3) == 20.667
    assert (round(nodes[1].obv_scaled, 2), nodes[1].obv_band) == (0.75, "high")
    assert (round(nodes[2].obv_scaled, 2), nodes[2].obv_band) == (0.25, "low")
    assert nodes[1].last_name == "O'Dell"


def test_location_decoding(spark):
    events = _events(spark, [{"period": 1, "minute": i, "type": "Pass", "location": loc}
                             for i, loc in enumerate(["[1.5, 2]", "[nan, ]", "[1, 2, 3]", None,
                                                      "[ -3e1 ,4 ]", "x"])])
    got = [r.location_xy for r in ev.ordered_events(events).orderBy("event_seq").collect()]
    assert got == [[1.5, 2.0], None, [1.0, 2.0, 3.0], None, [-30.0, 4.0], None]


def test_zone_heatmap_counts_passes_and_carries_per_zone(spark):
    def move(kind, player, location, seq=None):
        row = {"period": 1, "minute": 7, "second": 0, "type": kind, "player_id": player,
               "location": location}
        if seq is not None:
            row["file_seq"] = seq
        return row

    events = _events(spark, [
        {"period": 1, "minute": 0, "second": 0, "type": "Starting XI", "tactics": TACTICS},
        move("Pass", 1, "[0, 0]"), move("Carry", 1, "[19.9, 19.9]"),
        move("Pass", 1, "[120, 80]"), move("Carry", 1, "[100, 60]"),
        move("Pass", 2, "[60, 40]"), move("Carry", 2, "[60.0, 40.0]"),
        # off the pitch, three numbers, unreadable, missing: not counted
        move("Pass", 2, "[-0.1, 10]"), move("Carry", 2, "[10, 80.5]"),
        move("Pass", 2, "[10, 10, 1]"), move("Carry", 3, "x"), move("Pass", 3, None),
        # not a pass or carry, and a player outside the starting eleven
        move("Shot", 3, "[110, 40]"), move("Pass", 12, "[5, 5]"),
        # a second delivery of the player-2 pass at file position 6
        move("Pass", 2, "[60, 40]", seq=6),
    ])
    got = {(r.player_id, r.zone_x, r.zone_y): (r.pass_count, r.carry_count, r.team_id)
           for r in ev.zone_heatmap(events, ev.starting_lineups(events)).collect()}
    assert got == {(1, 0, 0): (1, 1, 10), (1, 5, 3): (1, 1, 10), (2, 3, 2): (1, 1, 10)}
