"""Jobs over the landed tables: brute-force checks, held-out accuracy and rerun laws."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from pitchside.operators import events as ev
from pitchside.operators import matches as mt
from pitchside.plans import ingest, matches, scouting
from pitchside.sources.tables import read_table

SF = "sf0.01"


def test_pagerank_is_the_fixed_point(spark):
    root = data_dir(SF)
    ranks = matches.pass_network_centrality(spark, root).collect()
    events = read_table(spark, root, "match_events")
    lineups = ev.starting_lineups(events)
    edges = defaultdict(float)
    for e in ev.pass_counts(events, lineups).collect():
        edges[(e.match_id, e.team_id, e.passer_id, e.recipient_id)] += e.pass_count
    graphs = defaultdict(dict)
    for r in ranks:
        graphs[(r.match_id, r.team_id)][r.player_id] = (r.pagerank, r.nodes)
    assert graphs
    for (m, t), nodes in graphs.items():
        ids = list(nodes)
        n = len(ids)
        assert all(v[1] == n for v in nodes.values())
        assert abs(sum(v[0] for v in nodes.values()) - 1) < 1e-9
        out = {i: sum(w for (mm, tt, s, d), w in edges.items()
                      if (mm, tt, s) == (m, t, i) and d in nodes) for i in ids}
        dangling = sum(nodes[i][0] for i in ids if out[i] == 0) / n
        for j in ids:
            inflow = sum(nodes[i][0] * edges.get((m, t, i, j), 0.0) / out[i]
                         for i in ids if out[i] > 0)
            assert abs(nodes[j][0] - (0.15 / n + 0.85 * (inflow + dangling))) < 1e-9


def test_shot_model_beats_the_base_rate(spark):
    root = data_dir(SF)
    scored = matches.shot_goal_model(spark, root)
    shots = (ev.ordered_events(read_table(spark, root, "match_events"))
             .filter(F.col("type") == "Shot")
             .select("match_id", "file_seq",
                     F.coalesce(F.col("shot_outcome") == "Goal", F.lit(False)).cast("double")
                     .alias("label")))
    train_rate = shots.filter(F.col("match_id") % 5 != 0).agg(F.avg("label")).first()[0]
    held = {(r.match_id, r.file_seq): r.label for r in shots.filter(F.col("match_id") % 5 == 0).collect()}
    got = {(r.match_id, r.file_seq): r.goal_probability for r in scored.collect()}
    assert set(got) == set(held)
    assert all(0 <= p <= 1 for p in got.values())

    def loss(p, y):
        p = min(max(p, 1e-15), 1 - 1e-15)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = np.mean([loss(got[k], y) for k, y in held.items()])
    base = np.mean([loss(train_rate, y) for y in held.values()])
    assert model <= base


def test_quantiles_and_distinct_estimates(spark):
    root = data_dir(SF)
    players = scouting.player_table(spark, root).filter("rating IS NOT NULL AND first_position IS NOT NULL")
    ratings = defaultdict(list)
    for r in players.select("first_position", "rating").collect():
        ratings[r.first_position].append(float(r.rating))
    for r in scouting.rating_quantiles_by_position(spark, root).collect():
        values = sorted(ratings[r.first_position])
        n = len(values)
        assert r.player_count == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == float(got)]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
    events = read_table(spark, root, "match_events").dropDuplicates(["match_id", "file_seq"])
    exact = {r.team_id: r.n for r in events.groupBy("team_id")
             .agg(F.count_distinct("player_id").alias("n")).collect()}
    for r in matches.distinct_event_players_approx(spark, root).collect():
        assert abs(r.players_est - exact[r.team_id]) <= 0.05 * exact[r.team_id]


def test_ingest_rerun_changes_nothing(spark, scratch):
    root = data_dir("sf0.001")
    first = {r.source_player_id: r.player_id for r in ingest.ingest_players(spark, root, scratch).collect()}
    commits = spark.read.parquet(f"{scratch}/_commits").count()
    runs = spark.read.parquet(f"{scratch}/sync_runs").count()
    again = {r.source_player_id: r.player_id for r in ingest.ingest_players(spark, root, scratch).collect()}
    assert first == again
    assert spark.read.parquet(f"{scratch}/_commits").count() == commits
    assert spark.read.parquet(f"{scratch}/sync_runs").count() == runs
    batch = {r.source_player_id for r in scouting.player_table(spark, root).collect()}
    assert set(first) == batch


def test_enrichment_is_idempotent(spark):
    root = data_dir(SF)
    tm = read_table(spark, root, "team_match_stats")
    pm = read_table(spark, root, "player_match_stats")
    poss = ev.possession_counts(read_table(spark, root, "match_events"))
    once = mt.enrich_team_match(tm, pm, poss)
    twice = mt.enrich_team_match(once, pm, poss)
    key = lambda df: sorted(tuple(r) for r in df.select(*once.columns).collect())
    assert key(once) == key(twice)


def _brute_possessions(rows, key):
    seen = {}
    for r in rows:
        seen[(r.match_id, r.file_seq)] = r
    by_match = defaultdict(list)
    for r in seen.values():
        by_match[r.match_id].append(r)
    counts = defaultdict(int)
    for m, evs in by_match.items():
        evs.sort(key=key)
        prev = object()
        for i, r in enumerate(evs):
            if (i == 0 or r.possession_team != prev) and r.possession_team is not None:
                counts[(m, r.possession_team)] += 1
            prev = r.possession_team
    return dict(counts)


def test_possessions_match_brute_force(spark):
    rows = read_table(spark, data_dir("odd"), "match_events").select(
        "match_id", "file_seq", "period", "minute", "second", "possession_team").collect()
    orders = {
        "file": lambda r: r.file_seq,
        "match": lambda r: (r.period, r.minute, r.second is None, r.second or 0, r.file_seq),
    }
    events = read_table(spark, data_dir("odd"), "match_events")
    for order, key in orders.items():
        got = {(r.match_id, r.possession_team): r.possession_count
               for r in ev.possession_counts(events, order).collect()}
        assert got == _brute_possessions(rows, key), order
