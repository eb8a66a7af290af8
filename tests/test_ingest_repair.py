"""A warehouse must come out the same when a page lands late or a job breaks off half-way."""

import os
import re

import pytest

from conftest import data_dir
from pitchside.plans import ingest, scouting
from pitchside.sources.store import WarehouseStore
from pitchside.sources.tables import read_table, table_path


def _rows(df, leave_out=()):
    return sorted((tuple(r) for r in df.select(*[c for c in sorted(df.columns) if c not in leave_out]).collect()), key=str)


def _state(spark, out):
    store = WarehouseStore(spark, out)
    return {"players": _rows(store.latest("players")),
            # a change row keeps the id it was first given, which depends on the rows known then
            "history": _rows(store.latest("player_history"), ["history_id"]),
            "teams": _rows(store.latest("teams")), "rejected": _rows(store.latest("rejected_players")),
            "audit": _rows(ingest.latest_sync_runs(store), ["logged_at"])}


@pytest.fixture(scope="module")
def fresh(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("fresh"))
    ingest.ingest_players(spark, data_dir("sf0.001"), out)
    return _state(spark, out)


def test_late_page_gives_what_a_fresh_ingest_gives(spark, scratch, fresh):
    root, part, out = data_dir("sf0.001"), f"{scratch}/landed", f"{scratch}/out"
    for name in ("player_feed", "feed_pages", "competition_feed"):
        df = read_table(spark, root, name)
        if name != "competition_feed":
            df = df.filter("not (sync_run = 1 and page_offset = 0)")
        df.write.parquet(table_path(part, name))
    ingest.ingest_players(spark, part, out)
    assert _state(spark, out) != fresh
    ingest.ingest_players(spark, root, out)
    assert _state(spark, out) == fresh


@pytest.mark.parametrize("broken", ["players", "teams"])
def test_rerun_repairs_a_broken_ingest(spark, scratch, fresh, monkeypatch, broken):
    write = WarehouseStore.publish

    def fail(self, table, *args, **kwargs):
        if table == broken:
            raise OSError("disk gone")
        return write(self, table, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(WarehouseStore, "publish", fail)
        with pytest.raises(OSError):
            ingest.ingest_players(spark, data_dir("sf0.001"), scratch)
    begun = WarehouseStore(spark, scratch).read("sync_runs")
    assert begun.filter("status = 'in_progress'").count() > 0
    ingest.ingest_players(spark, data_dir("sf0.001"), scratch)
    assert _state(spark, scratch) == fresh


def test_insert_only_merge_is_written(spark, scratch):
    merged = scouting.insert_missing_players(spark, data_dir("sf0.001"), out=scratch)
    assert _rows(WarehouseStore(spark, scratch).latest("players")) == _rows(merged) != []
