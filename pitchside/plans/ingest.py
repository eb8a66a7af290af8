"""Ingest jobs: landed feeds into the versioned warehouse.

``ingest_competitions`` and ``ingest_players`` read the landed tables, build
the warehouse tables with the operators of ``pitchside.operators`` and
publish them to a ``WarehouseStore``.  A run is logged as ``in_progress``
before its records are read, and its final audit row is appended when its
figures are new, also when a page that lands late changes them.  The main
table is committed last, with the fingerprint of the input: a job that broke
off before is done again in full, and a rerun over the same input changes
nothing.

The output folder is an argument; when it is omitted the jobs use a folder
for the source under the warehouse root named by the session (see
``pitchside.session`` and ``pitchside.plans.registry_paths``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchside.functions.columns import utc_day
from pitchside.operators import feed as fd
from pitchside.operators import warehouse as wh
from pitchside.plans.registry_paths import source_warehouse
from pitchside.session import checkpoint_root
from pitchside.sources.store import WarehouseStore, fingerprint, run_together
from pitchside.sources.tables import read_table

AUDIT_COLUMNS = ["sync_run_id", "sync_type", "status", "records_fetched", "records_inserted",
                 "records_updated", "records_failed", "error_message", "started_at",
                 "completed_at", "duration_seconds", "metadata", "logged_at"]


def _ids(df: DataFrame | None, key: str, id_col: str) -> DataFrame | None:
    return None if df is None else df.select(key, id_col)


AUDIT_FIGURES = ["sync_run_id", "status", "records_fetched", "records_inserted", "records_updated",
                 "records_failed", "started_at", "completed_at"]


def _log_start(store: WarehouseStore, runs: DataFrame) -> None:
    """Append an ``in_progress`` row for each of ``runs`` (sync_run_id, sync_type, started_at) not logged yet."""
    started = runs.select(
        "sync_run_id", "sync_type", F.lit("in_progress").alias("status"),
        *[F.lit(0).alias(c) for c in ["records_fetched", "records_inserted", "records_updated",
                                      "records_failed"]],
        F.lit(None).cast("string").alias("error_message"), "started_at",
        F.lit(None).cast("timestamp").alias("completed_at"),
        F.lit(None).cast("int").alias("duration_seconds"),
        F.lit(None).cast("string").alias("metadata"), F.col("started_at").alias("logged_at"))
    store.append_new("sync_runs", started.select(*AUDIT_COLUMNS), ["sync_run_id", "status"])


def _log_end(store: WarehouseStore, runs: DataFrame) -> None:
    """Append the final row of each run whose figures differ from its latest logged ones."""
    final = runs.select(
        "sync_run_id", "sync_type", "status", "records_fetched", "records_inserted",
        "records_updated", "records_failed", F.lit(None).cast("string").alias("error_message"),
        "started_at", "completed_at", "duration_seconds",
        F.to_json(F.struct(F.col("failed_sample").alias("failed_ingest_seq"))).alias("metadata"),
        F.greatest(F.current_timestamp(), "completed_at").alias("logged_at"))
    known = _logged_runs(store)
    if known is not None:
        final = final.join(known.select(*AUDIT_FIGURES), AUDIT_FIGURES, "left_anti")
    store.append_new("sync_runs", final.select(*AUDIT_COLUMNS), ["sync_run_id", "status", "logged_at"])


def ingest_competitions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Competition landings into countries, competitions, teams, quarantine and audit."""
    store = WarehouseStore(spark, out or source_warehouse(spark, root))
    return _ingest_competitions(spark, root, store)


def _ingest_competitions(spark: SparkSession, root: str, store: WarehouseStore) -> DataFrame:
    checkpoint_root(spark)
    feed = read_table(spark, root, "competition_feed")
    print_ = fingerprint(feed)
    if not store.is_current("competitions", print_):
        landings = store.publish("competition_landings", wh.competition_landings(feed), print_)
        run = _competition_run(landings)
        _log_start(store, run)
        country_dim = wh.countries(feed, _ids(store.latest("countries"), "source_country_id",
                                              "country_id"))
        country_dim = store.publish("countries", country_dim, print_)
        comps = wh.competitions_table(feed, country_dim,
                                      _ids(store.latest("competitions"), "source_competition_id",
                                           "competition_id")).checkpoint()
        teams = wh.merge_teams(store.latest("teams"), wh.teams_from_competitions(comps), comps)
        # teams, quarantine and the audit row are independent of one another
        run_together(
            lambda: store.publish("teams", teams, print_),
            lambda: store.publish("rejected_competitions", fd.rejected_competitions(feed), print_),
            lambda: _log_end(store, run))
        store.publish("competitions", comps, print_)
    return store.latest("competitions").select(*wh.COMPETITION_COLUMNS)


def _competition_run(landings: DataFrame) -> DataFrame:
    """The audit figures of one competition ingest, which loads all landings as one run."""
    # competition runs get negative ids so they never meet player run numbers
    run = landings.agg(
        (F.lit(0) - F.max("feed_run")).cast("long").alias("sync_run_id"),
        F.lit("competitions").alias("sync_type"), F.lit("completed").alias("status"),
        *[F.sum(c).cast("int").alias(c) for c in ("records_fetched", "records_inserted", "records_updated",
                                                  "records_failed")],
        F.min("started_at").alias("started_at"), F.max("completed_at").alias("completed_at"),
        F.array_sort(F.collect_list(F.struct("feed_run", "failed_sample"))).alias("samples"))
    failed = F.flatten(F.transform("samples", lambda s: s["failed_sample"])).cast("array<bigint>")
    return (run.withColumns({"duration_seconds": wh.whole_seconds("started_at", "completed_at"),
                             "failed_sample": F.slice(failed, 1, 10)})
            .filter("sync_run_id is not null").drop("samples"))


def ingest_competitions_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest what is new in the competition landings and return the figures of each landing."""
    store = WarehouseStore(spark, out or source_warehouse(spark, root))
    _ingest_competitions(spark, root, store)
    return store.latest("competition_landings")


def teams_from_competitions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the teams of all current competitions into the teams table; returns those listed now."""
    store = WarehouseStore(spark, out or source_warehouse(spark, root))
    _ingest_competitions(spark, root, store)
    return store.latest("teams").filter("is_active").select("source_team_id", "team_name", "source_competition_id")


def ingest_players(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """In-scope player records into the players snapshot, change history, quarantine and audit."""
    store = WarehouseStore(spark, out or source_warehouse(spark, root))
    competitions = _ingest_competitions(spark, root, store)
    player_feed = read_table(spark, root, "player_feed")
    pages = read_table(spark, root, "feed_pages")
    load_players(store, fd.player_feed_scope(player_feed, pages), pages, competitions, fingerprint(player_feed, pages))
    return store.latest("players").select(*wh.PLAYER_COLUMNS)


def load_players(store: WarehouseStore, scope: DataFrame, pages: DataFrame, competitions: DataFrame,
                 feed_print: str) -> None:
    """Load in-scope records into ``store`` unless it has them already.

    The records are checked and normalised once and staged as the
    ``feed_records`` table; the players snapshot, the quarantine, the change
    rows and the audit rows are all read from that staged table, which also
    cuts the lineage of everything downstream.  The players are those whom the
    records support: one whose only record was withdrawn by a failed page goes.
    """
    checkpoint_root(store.spark)
    print_ = f"{feed_print}/{store.fingerprint('competitions')}"
    if store.is_current("players", print_):
        return
    _log_start(store, _begun(pages))
    staged = store.publish("feed_records", fd.normalize_players(fd.check_players(scope)), print_, by="sync_run")
    accepted = staged.filter(F.size("errors") == 0).drop("errors")
    players = wh.players_table(accepted, competitions, _ids(store.latest("players"), "source_player_id", "player_id"))
    rejected = staged.filter(F.size("errors") > 0).select(
        *fd.FEED_ORDER, "ingest_seq", "source_player_id", "errors")
    # independent outputs of the staged records, submitted together
    run_together(
        lambda: store.publish("rejected_players", rejected, print_),
        lambda: _store_history(store, accepted, feed_print),
        lambda: _log_end(store, _ended(wh.sync_run_audit(staged, pages))))
    store.publish("players", players, print_)


def _store_history(store: WarehouseStore, accepted: DataFrame, feed_print: str) -> None:
    """Bring the change history, partitioned by day, in line with the accepted records.

    A new run appends the days it changed players on.  A page that lands late
    can alter or withdraw older rows, and then only their days are replaced.
    Rows from before the last purge do not come back.
    """
    known, purged = store.latest("player_history"), store.latest("history_retention")
    changes = wh.player_changes(accepted, None if known is None else known.filter("sync_run is not null").select(
        "source_player_id", "sync_run", "change_type", "history_id"))
    if purged is not None:
        changes = changes.filter(F.col("changed_at").isNull() | (F.col("changed_at") >= F.lit(purged.first()[0])))
    store.commit(store.stage_changed("player_history", changes.withColumn("change_date", utc_day("changed_at")),
                                     "change_date", feed_print))


def player_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add the changes of newly landed runs to the stored history and return the history."""
    store = WarehouseStore(spark, out or source_warehouse(spark, root))
    feed, pages = read_table(spark, root, "player_feed"), read_table(spark, root, "feed_pages")
    print_ = fingerprint(feed, pages)
    if not store.is_current("player_history", print_):
        _store_history(store, wh.player_records(fd.player_feed_scope(feed, pages)), print_)
    return store.latest("player_history").select(*wh.HISTORY_COLUMNS)


def _begun(pages: DataFrame) -> DataFrame:
    return pages.groupBy(F.col("sync_run").cast("long").alias("sync_run_id")).agg(
        F.lit("players").alias("sync_type"), F.min("landed_at").alias("started_at"))


def _ended(audit: DataFrame) -> DataFrame:
    return audit.withColumnRenamed("sync_run", "sync_run_id").withColumn("sync_run_id", F.col("sync_run_id").cast("long"))


def sync_run_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Log the start and the end of each landed player run once and return the runs as the log has them."""
    store = WarehouseStore(spark, out or source_warehouse(spark, root))
    checkpoint_root(spark)
    feed, pages = read_table(spark, root, "player_feed"), read_table(spark, root, "feed_pages")
    _log_start(store, _begun(pages))
    _log_end(store, _ended(wh.sync_run_audit(fd.player_feed_scope(feed, pages), pages)))
    sample = F.from_json("metadata", "failed_ingest_seq array<bigint>")["failed_ingest_seq"]
    return (latest_sync_runs(store).filter("sync_type = 'players'")
            .select(F.col("sync_run_id").cast("int").alias("sync_run"), "sync_type", "status", "records_fetched",
                    "records_inserted", "records_updated", "records_failed", "started_at", "completed_at",
                    "duration_seconds", sample.alias("failed_sample")))


def test_ingest_sample(spark: SparkSession, root: str, max_records: int | None = 100, out: str | None = None) -> DataFrame:
    """Load the first accepted records as a full ingest would load them, into a separate target; returns the sample."""
    store = WarehouseStore(spark, out or f"{source_warehouse(spark, root)}/trial_run")
    competitions = _ingest_competitions(spark, root, store)
    feed, pages = read_table(spark, root, "player_feed"), read_table(spark, root, "feed_pages")
    scope = fd.player_feed_scope(feed, pages)
    sample = fd.test_ingest_sample(scope, max_records)
    load_players(store, scope.join(sample.select(*fd.FEED_ORDER), fd.FEED_ORDER, "left_semi"), pages, competitions,
                 f"{fingerprint(feed, pages)}/{max_records or 0}")
    return sample.select("ingest_rank", *fd.FEED_ORDER, "source_player_id", "name", "rating")


def _logged_runs(store: WarehouseStore) -> DataFrame | None:
    from pitchside.operators.summaries import run_states
    runs = store.read("sync_runs")
    return None if runs is None else run_states(runs)


def latest_sync_runs(store: WarehouseStore) -> DataFrame | None:
    """The audit log read back with the latest status row per run, without deleted runs."""
    runs, deleted = _logged_runs(store), store.latest("deleted_runs")
    return runs if runs is None or deleted is None else runs.join(deleted, "sync_run_id", "left_anti")


COMPETITION_LANDINGS_SQL = """
WITH checked AS (
  SELECT *, source_competition_id IS NULL OR competition_name IS NULL OR length(competition_name) > 255
         OR coalesce(length(country_name) > 100, false)
         OR coalesce(division_level NOT BETWEEN 1 AND 10, false) AS failed
  FROM competition_feed
), placed AS (
  SELECT *, NOT failed AND row_number() OVER (PARTITION BY source_competition_id, failed ORDER BY feed_run, array_pos) = 1 AS inserted
  FROM checked
)
SELECT feed_run, 'competitions' AS sync_type, 'completed' AS status, count(*)::INT AS records_fetched,
       count(*) FILTER (inserted)::INT AS records_inserted,
       count(*) FILTER (NOT failed AND NOT inserted)::INT AS records_updated,
       count(*) FILTER (failed)::INT AS records_failed,
       min(landed_at) AS started_at, max(landed_at) AS completed_at,
       floor(epoch(max(landed_at) - min(landed_at)))::INT AS duration_seconds,
       coalesce(list_sort(list(array_pos) FILTER (failed))[1:10], []) AS failed_sample
FROM placed GROUP BY feed_run
"""
