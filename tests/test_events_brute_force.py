"""Line-ups, average positions, pass network and pass-map nodes against plain Python.

The tactics text is decoded with ``ast.literal_eval`` and every figure is
recomputed row by row over the collected events of a whole dataset.
"""

import ast
import math
import re
from collections import defaultdict

import pytest

from conftest import data_dir
from pitchside.plans import matches
from pitchside.sources.tables import read_table

NUMBER_LIST = re.compile(
    r"^\s*\[\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?"
    r"(\s*,\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?)*\s*\]\s*$")


def _events(spark, root):
    seen = {}
    for r in read_table(spark, root, "match_events").collect():
        seen[(r.match_id, r.file_seq)] = r
    return list(seen.values())


def _order(r):
    return (r.period, r.minute, r.second is None, r.second or 0, r.file_seq)


def _lineups(events):
    best = {}
    for r in events:
        if r.type != "Starting XI" or r.tactics is None:
            continue
        try:
            t = ast.literal_eval(r.tactics)
            lineup = t["lineup"]
        except (ValueError, SyntaxError, KeyError, TypeError):
            continue
        key = (r.match_id, r.team_id)
        if key not in best or _order(r) > best[key][0]:
            best[key] = (_order(r), t)
    out = {}
    for (m, team), (_, t) in best.items():
        for i, p in enumerate(t["lineup"]):
            out[(m, team, i)] = (t.get("formation"), p["player"]["id"], p["player"]["name"],
                                 p["position"]["name"], p.get("jersey_number"))
    return out


def _location(text):
    if text is None or not NUMBER_LIST.match(text):
        return None
    return [float(x) for x in text.strip().strip("[]").split(",")]


def _positions(events, lineups):
    starters = {(m, pid): team for (m, team, _), (_, pid, *_rest) in lineups.items()}
    acc = defaultdict(lambda: [0.0, 0.0, 0, 0.0])
    seen = set()
    for r in events:
        if r.type != "Pass" or (r.match_id, r.player_id) not in starters:
            continue
        key = (r.match_id, r.player_id)
        seen.add(key)
        loc = _location(r.location)
        if loc is not None and len(loc) == 2:
            acc[key][0] += loc[0]
            acc[key][1] += loc[1]
            acc[key][2] += 1
        acc[key][3] += r.obv_total_net or 0.0
    return {k: (v[0] / v[2], v[1] / v[2], v[2], v[3], starters[k])
            for k, v in acc.items() if v[2] >= 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_figures_match_plain_python(spark, folder):
    root = data_dir(folder)
    events = _events(spark, root)
    lineups = _lineups(events)
    got_lineups = {(r.match_id, r.team_id, r.lineup_index):
                   (r.formation, r.player_id, r.player_name, r.position, r.jersey_number)
                   for r in matches.starting_lineups(spark, root).collect()}
    assert got_lineups == lineups

    positions = _positions(events, lineups)
    got_positions = {(r.match_id, r.player_id): r for r in
                     matches.average_positions(spark, root).collect()}
    assert set(got_positions) == set(positions)
    for key, (x, y, n, obv, team) in positions.items():
        g = got_positions[key]
        assert (g.pass_count, g.team_id) == (n, team)
        assert math.isclose(g.avg_x, x, abs_tol=1e-9) and math.isclose(g.avg_y, y, abs_tol=1e-9)
        assert math.isclose(g.obv_sum, obv, abs_tol=1e-9)

    starters = {(m, pid) for (m, _, _), (_, pid, *_r) in lineups.items()}
    counts = defaultdict(int)
    for r in events:
        if (r.type == "Pass" and (r.match_id, r.player_id) in starters
                and (r.match_id, r.pass_recipient_id) in starters):
            counts[(r.match_id, r.player_id, r.pass_recipient_id)] += 1
    edges = {k: n for k, n in counts.items()
             if n >= 2 and (k[0], k[1]) in positions and (k[0], k[2]) in positions}
    got_edges = {(r.match_id, r.passer_id, r.recipient_id): r
                 for r in matches.pass_network(spark, root).collect()}
    assert set(got_edges) == set(edges)
    for key, n in edges.items():
        g = got_edges[key]
        assert g.pass_count == n
        assert math.isclose(g.width, min(0.8 + n / 3, 8), abs_tol=1e-12)
        assert math.isclose(g.opacity, min(0.4 + n / 30, 0.9), abs_tol=1e-12)
        assert math.isclose(g.from_x, positions[(key[0], key[1])][0], abs_tol=1e-9)
        assert math.isclose(g.to_y, positions[(key[0], key[2])][1], abs_tol=1e-9)

    names = {(m, pid): (name, pos, jersey) for (m, _, _), (_, pid, name, pos, jersey)
             in lineups.items()}
    got_nodes = {(r.match_id, r.player_id): r for r in matches.pass_map_nodes(spark, root).collect()}
    assert set(got_nodes) == set(positions)
    for key, (x, y, n, obv, team) in positions.items():
        g = got_nodes[key]
        scaled = min(max((obv + 0.05) / 0.28, 0.0), 1.0)
        band = "low" if scaled < 0.33 else "mid" if scaled < 0.66 else "high"
        name = names[key][0]
        assert (g.player_name, g.position, g.jersey_number) == names[key]
        assert g.last_name == (name.split(" ")[-1] if name is not None else None)
        assert math.isclose(g.size, min(20 + n / 3, 50), abs_tol=1e-12)
        assert math.isclose(g.obv_scaled, scaled, abs_tol=1e-9) and g.obv_band == band


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_zone_heatmap_matches_plain_python(spark, folder):
    root = data_dir(folder)
    events = _events(spark, root)
    starters = {(m, pid): team for (m, team, _), (_, pid, *_r) in _lineups(events).items()}
    want = defaultdict(lambda: [0, 0])
    for r in events:
        if r.type not in ("Pass", "Carry") or (r.match_id, r.player_id) not in starters:
            continue
        loc = _location(r.location)
        if loc is None or len(loc) != 2 or not (0 <= loc[0] <= 120 and 0 <= loc[1] <= 80):
            continue
        zone = (min(int(loc[0] // 20), 5), min(int(loc[1] // 20), 3))
        key = (r.match_id, starters[(r.match_id, r.player_id)], r.player_id, *zone)
        want[key][0 if r.type == "Pass" else 1] += 1
    got = {(r.match_id, r.team_id, r.player_id, r.zone_x, r.zone_y): [r.pass_count, r.carry_count]
           for r in matches.player_position_heatmap(spark, root).collect()}
    assert got == dict(want)
    assert sum(n for v in got.values() for n in v) > 0
