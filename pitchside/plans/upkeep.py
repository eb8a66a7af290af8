"""Jobs that take rows out of the stored warehouse: retention of history and deletions.

Both write only the partitions that lose rows, and both commit everything they
change at once: a job that breaks off leaves every table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchside.functions.columns import utc_before, utc_day
from pitchside.operators import feed as fd
from pitchside.operators import warehouse as wh
from pitchside.plans import ingest
from pitchside.plans.registry_paths import source_warehouse
from pitchside.session import scratch_folder
from pitchside.sources.store import WarehouseStore
from pitchside.sources.tables import read_table

# what a deletion does to the rows that refer to the deleted one: table, reference, parent, parent's key, action
REFERENCES = [
    ("competitions", "country_id", "countries", "country_id", "set_null"),
    ("teams", "competition_id", "competitions", "competition_id", "cascade"),
    ("players", "competition_id", "competitions", "competition_id", "set_null"),
    ("player_history", "source_player_id", "players", "source_player_id", "cascade"),
    ("player_history", "sync_run", "runs", "sync_run", "set_null"),
]


def purge_old_history(spark: SparkSession, root: str, as_of: str = "2026-01-08 00:00:00", months: int = 6,
                      out: str | None = None) -> DataFrame:
    """Drop stored change rows older than ``as_of`` less ``months``; returns the history that is left.

    The history is brought up to date first.  Rows whose change time is unknown
    stay.  Only days that lose rows are touched: the day of the cutoff is
    written again, older ones end.  The cutoff is kept with the history, so a
    later ingest doesn't bring purged rows back.
    """
    store = WarehouseStore(spark, out or source_warehouse(spark, root))
    ingest.player_changes(spark, root, store.root)
    store = WarehouseStore(spark, store.root)
    history, cutoff = store.latest("player_history"), utc_before(as_of, months=months)
    # one row per day up to the cutoff
    days = [r[0] for r in history.filter((F.col("change_date") <= utc_day(cutoff)) & (F.col("changed_at") < cutoff))
            .select("change_date").distinct().collect()]
    if days:
        kept = wh.purge_history(history.filter(F.col("change_date").isin(days)), as_of, months)
        since = spark.range(1).select(cutoff.alias("purged_before"))
        earlier = store.latest("history_retention")
        if earlier is not None:
            since = since.unionByName(earlier).agg(F.max("purged_before").alias("purged_before"))
        store.commit(store.stage("player_history", kept, by="change_date", only=[str(d) for d in days]),
                     store.stage("history_retention", since))
    return store.latest("player_history").select(*wh.HISTORY_COLUMNS)


def delete_parents(store: WarehouseStore, gone: dict[str, DataFrame]) -> None:
    """Delete rows of ``countries``, ``competitions``, ``players`` and ``runs`` and settle what refers to them.

    ``gone`` maps these names to tables holding the key (``country_id``,
    ``competition_id``, ``source_player_id``, ``sync_run``).  ``REFERENCES``
    says which dependent rows go and which only lose the reference.  All
    changed tables are committed together.
    """
    keys = {parent: key for _, _, parent, key, _ in REFERENCES}
    changed = {}
    for name, keys_gone in gone.items():
        if name != "runs":
            changed[name] = store.latest(name).join(keys_gone.select(keys[name]).distinct(), keys[name], "left_anti")
    for child, reference, parent, key, action in REFERENCES:
        if parent in gone:
            rows = changed.get(child, store.latest(child))
            changed[child] = wh.apply_deletes(rows, gone[parent], reference, action, key)
    staged = []
    for name, rows in changed.items():
        rows = rows.select(*store.latest(name).columns)
        staged.append(store.stage_changed(name, rows, "change_date") if name == "player_history" else store.stage(name, rows))
    if "runs" in gone:   # the log is only ever added to, so deleted runs are named beside it
        runs, earlier = gone["runs"].select(F.col("sync_run").cast("long").alias("sync_run_id")), store.latest("deleted_runs")
        runs = runs if earlier is None else runs.unionByName(earlier)
        staged.append(store.stage("deleted_runs", runs.distinct()))
    store.commit(*staged)


def cascade_deletes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete what the latest landings no longer list, and settle the dependent tables.

    Deleted are competitions missing from the latest competition landing,
    countries that none of its records name, players missing from the latest
    player run, and all player runs before that one.  Works on the warehouse at
    ``out``, which is brought up to date first; without one, on a new copy of
    its own.  Returns a row per dependent table and reference with the rows
    before and after and the references that are null afterwards.
    """
    out = out or scratch_folder(spark, "deletions")
    ingest.ingest_players(spark, root, out)
    store = WarehouseStore(spark, out)
    feed = read_table(spark, root, "competition_feed")
    landed = feed.join(feed.agg(F.max("feed_run").alias("feed_run")), "feed_run", "left_semi")
    records = fd.player_feed_scope(read_table(spark, root, "player_feed"), read_table(spark, root, "feed_pages"))
    last = records.agg(F.max("sync_run").alias("last"))
    seen = records.join(last, F.col("sync_run") == F.col("last"), "left_semi")
    before = {name: store.latest(name) for name in dict.fromkeys(r[0] for r in REFERENCES)}
    delete_parents(store, {
        "countries": store.latest("countries").join(landed, "source_country_id", "left_anti"),
        "competitions": before["competitions"].join(landed, "source_competition_id", "left_anti"),
        "players": before["players"].join(seen, "source_player_id", "left_anti"),
        "runs": records.select("sync_run").distinct().join(last, F.col("sync_run") < F.col("last"), "left_semi"),
    })
    summary = None
    for child, reference, _, _, _ in REFERENCES:
        after = store.latest(child)
        row = (before[child].agg(F.count(F.lit(1)).alias("rows_before"))
               .join(after.agg(F.count(F.lit(1)).alias("rows_after"), F.count_if(F.col(reference).isNull()).alias("null_refs")))
               .select(F.lit(child).alias("table_name"), F.lit(reference).alias("reference"), "*"))
        summary = row if summary is None else summary.unionByName(row)
    return summary
