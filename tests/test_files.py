"""Raw landed files read back exactly: CSV folders with drifting headers, event CSVs,
season fallbacks, competition arrays and player pages."""

import json
import os

import pandas as pd
from pyspark.sql import functions as F

from conftest import data_dir
from pitchside.sources import files
from pitchside.sources.schemas import TEAM_SEASON_STATS
from pitchside.sources.tables import read_table


def _rows(df, cols):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def test_match_tables_align_drifting_headers(spark, scratch):
    tm = read_table(spark, data_dir("sf0.001"), "team_match_stats").dropDuplicates(
        ["match_id", "team_id"]).toPandas()
    cols = [c for c in tm.columns if c not in ("unnamed_0", "match_date")]
    for n, (day, part) in enumerate(tm.groupby("match_date")):
        folder = os.path.join(scratch, "matches", str(day))
        os.makedirs(folder)
        if n % 2:
            # an older export: columns in another order, one column missing, and an index
            part[list(reversed(cols))].drop(columns=["team_match_directness"]) \
                .to_csv(os.path.join(folder, "team_match_stats.csv"), index=True)
        else:
            part[cols].to_csv(os.path.join(folder, "team_match_stats.csv"), index=False)
    os.makedirs(os.path.join(scratch, "matches", "2030-01-01"))  # an empty folder
    got = files.read_match_tables(spark, os.path.join(scratch, "matches"), "team_match_stats")
    assert "unnamed_0" not in got.columns and "_c0" not in got.columns
    want = read_table(spark, data_dir("sf0.001"), "team_match_stats").dropDuplicates(
        ["match_id", "team_id"])
    keep = ["match_id", "team_id", "team_name", "match_date", "team_match_goals",
            "team_match_np_xg"]
    assert _rows(got, keep) == _rows(want, keep)
    drifted = got.filter(F.col("team_match_directness").isNull()).count()
    assert 0 < drifted < got.count()


def test_event_files_number_rows_in_file_order(spark, scratch):
    ev = (read_table(spark, data_dir("sf0.001"), "match_events")
          .dropDuplicates(["match_id", "file_seq"]).toPandas())
    for match_id, part in ev.groupby("match_id"):
        folder = os.path.join(scratch, "events", str(match_id))
        os.makedirs(folder)
        part.sort_values("file_seq").drop(columns=["received_at"]).to_csv(
            os.path.join(folder, "events.csv"), index=False)
    got = files.read_event_files(spark, os.path.join(scratch, "events", "*", "events.csv"))
    got = got.select(F.col("match_id").cast("long"), "file_seq",
                     F.col("tactics"), F.col("location"))
    want = read_table(spark, data_dir("sf0.001"), "match_events").dropDuplicates(
        ["match_id", "file_seq"])
    ranked = want.selectExpr(
        "match_id", "row_number() OVER (PARTITION BY match_id ORDER BY file_seq) AS file_seq",
        "tactics", "location")
    assert _rows(got, ["match_id", "file_seq", "tactics", "location"]) == \
        _rows(ranked, ["match_id", "file_seq", "tactics", "location"])


def test_season_stats_fallback(spark, scratch):
    ts = read_table(spark, data_dir("sf0.001"), "team_season_stats").toPandas()
    os.makedirs(os.path.join(scratch, "season"))
    ts.to_csv(os.path.join(scratch, "season", "team_season_stats_b.csv"), index=False)
    ts.head(1).to_csv(os.path.join(scratch, "season", "team_season_stats_a.csv"), index=False)
    missing = os.path.join(scratch, "season", "preferred.csv")
    fallback = os.path.join(scratch, "season", "team_season_stats_*.csv")
    assert files.read_season_stats(spark, missing, fallback, TEAM_SEASON_STATS).count() == 1
    none = files.read_season_stats(spark, missing, os.path.join(scratch, "nothing*.csv"),
                                   TEAM_SEASON_STATS)
    assert none.count() == 0 and none.columns[0] == "team_id"


def test_competition_arrays_round_trip(spark, scratch):
    feed = read_table(spark, data_dir("odd"), "competition_feed").filter("feed_run = 1")
    back = {v: k for k, v in files.COMPETITION_FIELDS.items()}
    items = [{back[c]: r[c] for c in back} for r in feed.orderBy("array_pos").collect()]
    os.makedirs(os.path.join(scratch, "comps"))
    with open(os.path.join(scratch, "comps", "competitions.json"), "w") as fh:
        json.dump(items, fh)
    got = files.read_competition_arrays(spark, os.path.join(scratch, "comps", "*.json"), 1)
    cols = ["feed_run", "array_pos"] + list(back)
    assert _rows(got, cols) == _rows(feed, cols)


def test_player_pages_round_trip(spark, scratch):
    root = data_dir("odd")
    records = read_table(spark, root, "player_feed").dropDuplicates(
        ["sync_run", "page_offset", "page_pos"])
    pages = read_table(spark, root, "feed_pages")
    back = {v: k for k, v in files.PLAYER_FIELDS.items()}
    by_page = {}
    for r in records.orderBy("sync_run", "page_offset", "page_pos").collect():
        by_page.setdefault((r.sync_run, r.page_offset), []).append(
            {back[c]: r[c] for c in back})
    bodies = {k: json.dumps(v) for k, v in by_page.items()}
    for p in pages.collect():
        key = (p.sync_run, p.page_offset)
        if key not in bodies:
            bodies[key] = p.error_body if p.status == "error" else "[]"
    for (run, offset), body in bodies.items():
        folder = os.path.join(scratch, "pages", f"sync_run={run}", f"page_offset={offset}")
        os.makedirs(folder)
        with open(os.path.join(folder, "page.json"), "w") as fh:
            fh.write(body)
    got_records, got_pages = files.read_player_pages(spark, os.path.join(scratch, "pages"))
    cols = [c for c in records.columns if c != "fetched_at"]
    assert _rows(got_records, cols) == _rows(records, cols)
    status = {(r.sync_run, r.page_offset): r.status for r in got_pages.collect()}
    for p in pages.collect():
        if p.status in ("error", "empty"):
            assert status[(p.sync_run, p.page_offset)] == p.status


def test_views_answer_sql(spark):
    from pitchside.plans.scouting import register_views
    names = register_views(spark, data_dir("sf0.001"))
    assert "available_players" in names
    top = spark.sql("SELECT source_player_id FROM players WHERE rating IS NOT NULL "
                    "ORDER BY rating DESC, source_player_id LIMIT 3").collect()
    assert len(top) == 3
    assert spark.sql("SELECT count(*) AS n FROM competition_rankings").first().n > 0
