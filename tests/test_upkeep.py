"""The stored warehouse after first runs, late pages, purges, deletions and crashes."""

import os

import pytest
from pyspark.sql import functions as F

from builders import table
from conftest import data_dir
from pitchside.operators import feed as fd
from pitchside.operators import warehouse as wh
from pitchside.plans import ingest, scouting, upkeep
from pitchside.sources.store import WarehouseStore
from pitchside.sources.tables import read_table, table_path

FEEDS = ("player_feed", "feed_pages", "competition_feed")


def rows(df, leave_out=()):
    return sorted((tuple(r) for r in df.select(*[c for c in sorted(df.columns) if c not in leave_out]).collect()), key=str)


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names
            if f.endswith(".parquet") and "_commits" not in d}


def land(spark, folder, keep="true"):
    """Copies the smallest feeds, without the player pages that ``keep`` rejects."""
    for name in FEEDS:
        df = read_table(spark, data_dir("sf0.001"), name)
        (df if name == "competition_feed" else df.filter(keep)).write.mode("overwrite").parquet(table_path(folder, name))
    return folder


@pytest.fixture()
def made_up(spark, scratch):
    """Three runs of two players: one moves twice, the other once and is only on the last pages of runs 1 and 2."""
    def player(run, day, pid, team, page=0, pos=0):
        return {"sync_run": run, "page_offset": page, "page_pos": pos, "source_player_id": pid, "name": f"P{pid}",
                "current_team": team, "fetched_at": day, "rating": 60.0}

    from datetime import datetime
    days = [datetime(2025, 3, 1), datetime(2025, 6, 1), datetime(2025, 12, 1)]
    records = [player(i + 1, d, 1, f"Club {i}") for i, d in enumerate(days)] + [player(1, days[0], 2, "Club 9", page=10)]
    pages = [{"sync_run": i + 1, "page_offset": 0, "status": "ok", "record_count": 1, "landed_at": d} for i, d in enumerate(days)]
    competitions = [{"feed_run": 1, "landed_at": days[0], "array_pos": i, "source_competition_id": 7, "competition_name": n}
                    for i, n in enumerate(["Old", "New", None])]

    # on the day of run 2's page another one lands at noon
    records.append(player(2, datetime(2025, 6, 1, 12), 2, "Club 8", page=10))

    def write(more_pages=()):
        for name, data in zip(FEEDS, (records, pages + list(more_pages), competitions)):
            table(spark, name, data).write.mode("overwrite").parquet(table_path(f"{scratch}/landed", name))
        return f"{scratch}/landed", f"{scratch}/out"

    return write


def test_first_run_then_the_others(spark, scratch):
    part, out = f"{scratch}/landed", f"{scratch}/out"
    first = ingest.ingest_players(spark, land(spark, part, "sync_run = 1"), out)
    assert first.count() > 0 and WarehouseStore(spark, out).latest("player_history").count() == 0
    grown = ingest.ingest_players(spark, land(spark, part), out)
    assert rows(grown) == rows(ingest.ingest_players(spark, data_dir("sf0.001"), f"{scratch}/fresh"))
    assert rows(WarehouseStore(spark, out).latest("player_history")) == rows(
        WarehouseStore(spark, f"{scratch}/fresh").latest("player_history"))


def test_late_failed_page_withdraws_a_player(spark, made_up):
    root, out = made_up()
    assert ingest.ingest_players(spark, root, out).count() == 2
    made_up([{"sync_run": run, "page_offset": 10, "status": "error", "record_count": 0} for run in (1, 2)])
    assert [r.source_player_id for r in ingest.ingest_players(spark, root, out).collect()] == [1]


def test_history_grows_by_new_days_only(spark, scratch):
    part, out = f"{scratch}/landed", f"{scratch}/out"
    ingest.player_changes(spark, land(spark, part, "sync_run <= 2"), out)
    before = files(f"{out}/player_history")
    grown = ingest.player_changes(spark, land(spark, part), out)
    after = files(f"{out}/player_history")
    assert before.items() <= after.items() and len(after) > len(before) > 0
    want = scouting.player_changes(spark, data_dir("sf0.001"))
    assert rows(grown, ["history_id"]) == rows(want, ["history_id"])
    ingest.player_changes(spark, part, out)
    assert files(f"{out}/player_history") == after


@pytest.mark.parametrize("as_of, left", [("2025-09-01", 3), ("2025-12-02", 1), ("2026-01-02", 1), ("2026-07-01", 0)])
def test_purge_rewrites_only_days_that_lose_rows(spark, made_up, as_of, left):
    root, out = made_up()
    ingest.ingest_players(spark, root, out)
    before = files(f"{out}/player_history")
    kept = upkeep.purge_old_history(spark, root, as_of=f"{as_of} 00:00:01", months=6 if left else 0, out=out)
    assert kept.count() == left and before.items() <= files(f"{out}/player_history").items()
    assert files(f"{out}/player_history") == before         # whole days end without a write
    made_up([{"sync_run": 3, "page_offset": 10, "status": "empty", "record_count": 0}])
    ingest.ingest_players(spark, root, out)                 # purged rows stay away
    assert WarehouseStore(spark, out).latest("player_history").count() == left


def test_purge_splits_the_day_of_the_cutoff(spark, made_up):
    root, out = made_up()
    before = files(f"{out}/player_history")
    kept = upkeep.purge_old_history(spark, root, as_of="2025-06-01 06:00:00", months=0, out=out)
    assert rows(kept.select("source_player_id", "sync_run")) == [(1, 3), (2, 2)]
    ingest.player_changes(spark, root, out)
    versions = {f.split("player_history/")[1].rsplit("/", 1)[0] for f in files(f"{out}/player_history").keys() - before.keys()}
    assert versions == {"version=1/change_date=2025-06-01", "version=1/change_date=2025-12-01",
                        "version=2/change_date=2025-06-01"}


def test_history_rows_without_a_time_stay(spark, scratch):
    store = WarehouseStore(spark, scratch)
    df = spark.sql("select 1 as id, date'2020-01-01' as day union all select 2, null")
    store.publish("t", df, by="day")
    store.commit(store.stage("t", df.filter("id = 3"), by="day", only=["2020-01-01"]))
    assert rows(WarehouseStore(spark, scratch).latest("t")) == [(None, 2)]


def test_competition_landings(spark, scratch, made_up):
    root, out = made_up()
    row = ingest.ingest_competitions_audit(spark, root, out).first()
    assert (row.records_fetched, row.records_inserted, row.records_updated, row.records_failed) == (3, 1, 1, 1)
    assert row.failed_sample == [2] and row.duration_seconds == 0
    logged = ingest.latest_sync_runs(WarehouseStore(spark, out)).filter("sync_type = 'competitions'").first()
    assert (logged.records_inserted, logged.records_updated) == (1, 1)


def test_sample_is_loaded_like_a_full_ingest(spark, scratch):
    sample = ingest.test_ingest_sample(spark, data_dir("sf0.001"), 20, scratch)
    store = WarehouseStore(spark, scratch)
    ids = {r.source_player_id for r in sample.collect()}
    assert {r.source_player_id for r in store.latest("players").collect()} == ids
    assert store.latest("player_history").count() == 0 and store.latest("rejected_players").count() == 0
    before = files(scratch)
    ingest.test_ingest_sample(spark, data_dir("sf0.001"), 20, scratch)
    assert files(scratch) == before


def test_deletions_reach_dependent_tables(spark, scratch):
    root = land(spark, f"{scratch}/landed")
    gone = "not (sync_run = 3 and source_player_id % 3 = 0)"
    read_table(spark, data_dir("sf0.001"), "player_feed").filter(gone).write.mode("overwrite").parquet(table_path(root, "player_feed"))
    summary = {(r.table_name, r.reference): r for r in upkeep.cascade_deletes(spark, root, scratch).collect()}
    store = WarehouseStore(spark, scratch)
    scope = fd.player_feed_scope(read_table(spark, root, "player_feed"), read_table(spark, root, "feed_pages"))
    current = {r[0] for r in scope.filter("sync_run = 3").select("source_player_id").collect()}
    players, history = store.latest("players").collect(), store.latest("player_history").collect()
    assert players and {p.source_player_id for p in players} <= current
    assert history and {h.source_player_id for h in history} <= current
    assert {h.sync_run for h in history} == {None, 3}
    competitions = {c.competition_id for c in store.latest("competitions").collect()}
    assert {p.competition_id for p in players} <= competitions | {None}
    assert {t.competition_id for t in store.latest("teams").collect()} <= competitions | {None}
    assert summary["player_history", "sync_run"].null_refs == sum(h.sync_run is None for h in history)
    assert summary["players", "competition_id"].rows_after == len(players) < summary["players", "competition_id"].rows_before
    assert [r.sync_run_id for r in ingest.latest_sync_runs(store).filter("sync_type = 'players'").collect()] == [3]


def test_broken_deletion_changes_nothing(spark, scratch, monkeypatch):
    ingest.ingest_players(spark, data_dir("sf0.001"), scratch)
    names = ["countries", "competitions", "teams", "players", "player_history"]
    before = {n: rows(WarehouseStore(spark, scratch).latest(n)) for n in names}
    stage = WarehouseStore.stage

    def fail(self, name, *args, **kwargs):
        if name == "deleted_runs":
            raise OSError("disk gone")
        return stage(self, name, *args, **kwargs)

    monkeypatch.setattr(WarehouseStore, "stage", fail)
    with pytest.raises(OSError):
        upkeep.cascade_deletes(spark, data_dir("sf0.001"), scratch)
    assert {n: rows(WarehouseStore(spark, scratch).latest(n)) for n in names} == before
