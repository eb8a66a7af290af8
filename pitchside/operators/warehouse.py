"""Warehouse tables built from the scouting feeds.

Merges follow one rule: per vendor key the last accepted record in feed
order wins, NULLs included.  "Last" is an aggregate (``max`` over a struct led
by the feed position), so every merge is a hash aggregate with a map-side
partial step: a key with very many records collapses before the shuffle.
Surrogate ids come from ``with_keys`` and survive reruns when the previous
id map is passed back in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pitchside.functions.columns import first_by, last_by, to_json_keep_nulls, utc_before
from pitchside.functions.ordering import assign_keys, with_keys
from pitchside.operators.feed import (
    COMPETITION_ORDER, FEED_ORDER, accepted_competitions, accepted_players, check_competitions, check_players,
    normalize_competitions, normalize_players)

PLAYER_COLUMNS = [
    "player_id", "source_player_id", "name", "birth_date", "current_team_id", "current_team",
    "competition_id", "source_competition_id", "competition", "division_level", "country",
    "nationality1", "first_position", "first_position_full", "second_position",
    "second_position_full", "preferred_foot", "contract_expiry", "agency", "agency_verified",
    "gbe_score", "gbe_result", "xtv", "xtv_change_12m_perc", "team_history", "xtv_history",
    "rating", "potential", "available_sale", "available_loan", "is_active", "created_at",
    "updated_at", "last_synced_at",
]

# Fields kept in the stored players table beyond the published columns.
PLAYER_EXTRA = ["base_value_history", "playing_style", "xtv_change_6m_perc", "base_value"]

COMPETITION_COLUMNS = [
    "competition_id", "source_competition_id", "competition_name", "country_id",
    "source_country_id", "country_name", "division_level", "teams_data", "team_count",
    "avg_team_rating", "avg_starter_rating", "is_active", "created_at", "updated_at",
    "last_synced_at",
]

HISTORY_COLUMNS = ["history_id", "source_player_id", "sync_run", "change_type", "old_value",
                   "new_value", "changed_at"]


# ---------------------------------------------------------------- countries

def countries(feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Country dimension: one row per vendor country id with its latest name.

    Rows count only with a non-zero id and a non-empty name.
    """
    counting = feed.filter(F.col("source_country_id").isNotNull()
                           & (F.col("source_country_id") != 0)
                           & F.col("country_name").isNotNull() & (F.col("country_name") != ""))
    latest = (counting.groupBy("source_country_id")
              .agg(last_by(COMPETITION_ORDER, ["country_name"], "r"))
              .select("source_country_id", F.col("r.country_name").alias("country_name")))
    return with_keys(latest, ["source_country_id"], "country_id", existing).select(
        "country_id", "source_country_id", "country_name")


# ------------------------------------------------------------- competitions

def competitions_table(feed: DataFrame, country_dim: DataFrame,
                       existing: DataFrame | None = None) -> DataFrame:
    """Validated, last-wins competition rows with countries and surrogate ids."""
    accepted = normalize_competitions(accepted_competitions(feed))
    payload = ["source_competition_id", "competition_name", "source_country_id", "country_name",
               "division_level", "teams_data", "team_count", "avg_team_rating",
               "avg_starter_rating", "landed_at"]
    merged = (accepted.groupBy("source_competition_id")
              .agg(last_by(COMPETITION_ORDER, payload, "last"),
                   first_by(COMPETITION_ORDER, ["landed_at"], "first"))
              .select("last.*", F.col("first.landed_at").alias("created_at")))
    return (with_keys(merged, ["source_competition_id"], "competition_id", existing)
            .join(country_dim.select("source_country_id", "country_id"), "source_country_id", "left")
            .withColumn("is_active", F.lit(True))
            .withColumn("updated_at", F.col("landed_at"))
            .withColumn("last_synced_at", F.col("landed_at"))
            .select(*COMPETITION_COLUMNS, "feed_run", "array_pos"))


def teams_from_competitions(competitions: DataFrame) -> DataFrame:
    """Team dimension from the team lists of the current competitions.

    A team listed by several competitions keeps the last in the feed order of
    the records that won those competitions.
    """
    element = "team_id bigint, team_name string"
    listed = (competitions.filter(F.col("teams_data").isNotNull())
              .select(*COMPETITION_ORDER, "source_competition_id",
                      F.posexplode(F.from_json("teams_data", "array<string>")).alias("team_pos", "e"))
              .withColumn("t", F.from_json("e", element))
              .filter(F.col("t.team_id").isNotNull())
              .select(*COMPETITION_ORDER, "team_pos", "source_competition_id",
                      F.col("t.team_id").alias("source_team_id"),
                      F.col("t.team_name").alias("team_name")))
    return (listed.groupBy("source_team_id")
            .agg(last_by(COMPETITION_ORDER + ["team_pos"], ["team_name", "source_competition_id"], "r"))
            .select("source_team_id", "r.team_name", "r.source_competition_id"))


def merge_teams(known: DataFrame | None, listed: DataFrame, competitions: DataFrame) -> DataFrame:
    """The teams table after a merge by ``source_team_id``; teams no longer listed stay, but inactive."""
    teams = (with_keys(listed, ["source_team_id"], "team_id")
             .join(competitions.select("source_competition_id", "competition_id"), "source_competition_id", "left")
             .withColumn("is_active", F.lit(True)))
    if known is None:
        return teams
    gone = known.join(teams.select("source_team_id"), "source_team_id", "left_anti")
    return teams.unionByName(gone.withColumn("is_active", F.lit(False)))


def competition_landings(feed: DataFrame) -> DataFrame:
    """One audit row per competition landing.

    Inserted records are an id's first accepted record over all landings; any
    other accepted record is an update, whether it changes anything or not.
    """
    checked = check_competitions(feed).withColumn("failed", F.size("errors") > 0)
    first = (checked.filter("not failed").groupBy("source_competition_id").agg(first_by(COMPETITION_ORDER, [], "f"))
             .select("f.*").groupBy("feed_run").agg(F.count(F.lit(1)).alias("first")))
    counts = checked.groupBy("feed_run").agg(
        F.count(F.lit(1)).cast("int").alias("records_fetched"), F.count_if("failed").cast("int").alias("records_failed"),
        F.min("landed_at").alias("started_at"), F.max("landed_at").alias("completed_at"))
    place = F.row_number().over(Window.partitionBy("feed_run").orderBy("array_pos"))
    sample = (checked.filter("failed").select(*COMPETITION_ORDER, place.alias("place")).filter("place <= 10")
              .groupBy("feed_run").agg(F.sort_array(F.collect_list("array_pos")).alias("failed_sample")))
    inserted = F.coalesce("first", F.lit(0)).cast("int")
    return (counts.join(first, "feed_run", "left").join(sample, "feed_run", "left")
            .select("feed_run", F.lit("competitions").alias("sync_type"), F.lit("completed").alias("status"),
                    "records_fetched", inserted.alias("records_inserted"),
                    (F.col("records_fetched") - F.col("records_failed") - inserted).alias("records_updated"),
                    "records_failed", "started_at", "completed_at",
                    whole_seconds("started_at", "completed_at").alias("duration_seconds"),
                    F.coalesce("failed_sample", F.array().cast("array<int>")).alias("failed_sample")))


def whole_seconds(start: str, end: str) -> Column:
    """Whole seconds from one timestamp to another, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000).cast("int")


# ------------------------------------------------------------------ players

def player_records(scope: DataFrame) -> DataFrame:
    """Accepted scope records, normalised."""
    return normalize_players(accepted_players(scope))


def players_table(accepted: DataFrame, competitions: DataFrame | None,
                  existing_ids: DataFrame | None = None,
                  previous: DataFrame | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Last-wins player rows from normalised accepted records.

    ``previous`` is an earlier players table; players absent from the new
    records stay as they were.  ``created_at`` is the fetch time of a player's
    first accepted record in feed order, also when an earlier page lands late.
    ``columns`` limits the output to what a caller needs, so unused feed
    columns (the long JSON histories above all) are never read, and the
    surrogate-key window and the competition lookup run only when
    ``player_id`` or ``competition_id`` is asked for.
    """
    wanted = list(PLAYER_COLUMNS + PLAYER_EXTRA) if columns is None else list(columns)
    if "source_player_id" not in wanted:
        wanted = ["source_player_id"] + wanted
    payload = [c for c in wanted if c in accepted.columns and c not in FEED_ORDER]
    payload = payload + (["source_competition_id"] if "competition_id" in wanted
                         and "source_competition_id" not in payload else []) + ["fetched_at"]
    merged = (accepted.groupBy("source_player_id")
              .agg(last_by(FEED_ORDER, payload, "last"),
                   first_by(FEED_ORDER, ["fetched_at"], "first"))
              .select("last.*", F.col("first.fetched_at").alias("created_at"))
              .withColumn("updated_at", F.col("fetched_at"))
              .withColumn("last_synced_at", F.col("fetched_at"))
              .drop("fetched_at", *FEED_ORDER))
    if previous is not None:
        kept = previous.join(merged.select("source_player_id"), "source_player_id", "left_anti")
    table = merged
    if "player_id" in wanted:
        table = with_keys(table, ["source_player_id"], "player_id", existing_ids)
    if "competition_id" in wanted:
        table = table.join(competitions.select("source_competition_id", "competition_id"),
                           "source_competition_id", "left")
    table = table.withColumn("is_active", F.lit(True)).select(*wanted)
    if previous is not None:
        table = table.unionByName(kept.select(*wanted))
    return table


def resolve_player_competitions(players: DataFrame, competitions: DataFrame) -> DataFrame:
    """Vendor competition id to warehouse surrogate and country; misses keep the row."""
    comp = competitions.select("source_competition_id", "competition_id", "country_id")
    return (players.select("source_player_id", "source_competition_id")
            .join(comp, "source_competition_id", "left")
            .select("source_player_id", "source_competition_id", "competition_id", "country_id",
                    F.col("competition_id").isNotNull().alias("resolved")))


# ---------------------------------------------------------------- changes

_WATCHED = [
    ("club_change", "current_team", "current_club"),
    ("rating_change", "rating", "rating"),
    ("contract_update", "contract_expiry", "contract_expiry"),
]


def run_states(accepted: DataFrame, values: list[str] | None = None) -> DataFrame:
    """Per (player, run): ``values`` of the last accepted record of that run."""
    values = values or [field for _, field, _ in _WATCHED]
    return (accepted.groupBy("source_player_id", "sync_run")
            .agg(last_by(["page_offset", "page_pos"], [*values, "fetched_at"], "s"))
            .select("source_player_id", "sync_run", "s.*"))


VERSIONED = ["current_team", "rating", "potential", "xtv", "contract_expiry", "available_sale", "available_loan"]


def player_versions(accepted: DataFrame) -> DataFrame:
    """Every state a player has had, with the runs it held for.

    A version starts at ``from_run`` and ends before ``to_run``, which is NULL
    for the latest.  Runs that don't list a player, or list it unchanged,
    start nothing.  The window holds one row per run of a player.
    """
    w = Window.partitionBy("source_player_id").orderBy("sync_run")
    state = F.struct(*VERSIONED)
    changed = (F.row_number().over(w) == 1) | ~state.eqNullSafe(F.lag(state).over(w))
    return (run_states(accepted, VERSIONED).withColumn("_changed", changed).filter("_changed")
            .select("source_player_id", F.row_number().over(w).alias("version_no"), F.col("sync_run").alias("from_run"),
                    F.lead("sync_run").over(w).alias("to_run"), F.col("fetched_at").alias("seen_at"), *VERSIONED))


def versions_as_of(versions: DataFrame, run: int) -> DataFrame:
    """The players as they stood after ``run``: at most one version of each."""
    return versions.filter((F.col("from_run") <= run) & (F.col("to_run").isNull() | (F.col("to_run") > run)))


def player_changes(accepted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Club, rating and contract changes between a player's runs.

    The before state is the last accepted record of the player's latest
    earlier run, the after state the last of the run itself.  Records are
    first reduced to one state per (player, run), so the window below only
    holds one row per run of a player.
    """
    states = run_states(accepted)
    w = Window.partitionBy("source_player_id").orderBy("sync_run")
    paired = states.select(
        "source_player_id", "sync_run", "fetched_at",
        *[F.col(field).alias(f"new_{field}") for _, field, _ in _WATCHED],
        *[F.lag(field).over(w).alias(f"old_{field}") for _, field, _ in _WATCHED],
        F.lag("sync_run").over(w).alias("prev_run"))
    candidates = F.array(*[
        F.struct(F.lit(kind).alias("change_type"),
                 (~F.col(f"old_{field}").eqNullSafe(F.col(f"new_{field}"))).alias("changed"),
                 to_json_keep_nulls(F.struct(F.col(f"old_{field}").alias(key))).alias("old_value"),
                 to_json_keep_nulls(F.struct(F.col(f"new_{field}").alias(key))).alias("new_value"))
        for kind, field, key in _WATCHED])
    changes = (paired.filter(F.col("prev_run").isNotNull())
               .select("source_player_id", "sync_run", F.col("fetched_at").alias("changed_at"),
                       F.inline(F.filter(candidates, lambda s: s["changed"])))
               .drop("changed"))
    return with_keys(changes, ["source_player_id", "sync_run", "change_type"], "history_id",
                     existing).select(*HISTORY_COLUMNS)


def purge_history(history: DataFrame, as_of, months: int = 6) -> DataFrame:
    """History rows not strictly before ``as_of`` minus ``months``; NULL times stay."""
    return history.filter(F.col("changed_at").isNull() | (F.col("changed_at") >= utc_before(as_of, months=months)))


# ------------------------------------------------------------------- audit

COUNTS = ["records_fetched", "records_inserted", "records_updated", "records_failed"]


def run_figures(checked: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Counts and the first ten failures of checked in-scope records, per run or finer.

    Inserted records are a player's first accepted record over all runs; any
    other accepted record is an update.  The failure sample takes the first
    ten rejected records per page, then the first ten of those per run, so no
    task ever holds more than one page of a run.
    """
    by = by or ["sync_run"]
    checked = checked.withColumn("failed", F.size("errors") > 0)
    first_ok = (checked.filter(~F.col("failed"))
                .groupBy("source_player_id")
                .agg(first_by(FEED_ORDER, [], "f"))
                .select("source_player_id", F.col("f.sync_run").alias("_fr"),
                        F.col("f.page_offset").alias("_fo"), F.col("f.page_pos").alias("_fp")))
    flagged = (checked.join(first_ok, "source_player_id", "left")
               .withColumn("is_insert", ~F.col("failed") & (F.col("sync_run") == F.col("_fr"))
                           & (F.col("page_offset") == F.col("_fo"))
                           & (F.col("page_pos") == F.col("_fp"))))
    counts = flagged.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("records_fetched"),
        F.count_if(F.coalesce(F.col("is_insert"), F.lit(False))).cast("int").alias("records_inserted"),
        F.count_if(~F.col("failed") & ~F.coalesce(F.col("is_insert"), F.lit(False)))
        .cast("int").alias("records_updated"),
        F.count_if("failed").cast("int").alias("records_failed"))

    failed = checked.filter("failed").select(*dict.fromkeys(by + FEED_ORDER), "ingest_seq")
    per_page = failed.withColumn("_r", F.row_number().over(
        Window.partitionBy(*by, "page_offset").orderBy("page_pos"))).filter("_r <= 10")
    per_run = per_page.withColumn("_r", F.row_number().over(
        Window.partitionBy(*by).orderBy("page_offset", "page_pos"))).filter("_r <= 10")
    sample = per_run.groupBy(*by).agg(F.sort_array(F.collect_list("ingest_seq")).alias("failed_sample"))
    return counts.join(sample, by, "left")


def audit_rows(figures: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """One audit row per run with a page, from its figures and the landing times of its pages."""
    cuts = (feed_pages.filter(F.col("status") != "ok")
            .groupBy("sync_run").agg(F.min("page_offset").alias("_cut")))
    timing = (feed_pages.join(cuts, "sync_run", "left").groupBy("sync_run").agg(
        F.min("landed_at").alias("started_at"),
        F.max(F.when(F.col("_cut").isNull() | (F.col("page_offset") <= F.col("_cut")),
                     F.col("landed_at"))).alias("completed_at")))
    return (timing.join(figures, "sync_run", "left")
            .select("sync_run", F.lit("players").alias("sync_type"), F.lit("completed").alias("status"),
                    *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in COUNTS],
                    "started_at", "completed_at",
                    whole_seconds("started_at", "completed_at").alias("duration_seconds"),
                    F.coalesce("failed_sample", F.array().cast("array<bigint>")).alias("failed_sample")))


def sync_run_audit(scope: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """One audit row per player feed run; ``scope`` holds the in-scope records, checked or not."""
    return audit_rows(run_figures(scope if "errors" in scope.columns else check_players(scope)), feed_pages)


# --------------------------------------------------------------- merges

def insert_missing(target: DataFrame, batch: DataFrame, key: str = "source_player_id") -> DataFrame:
    """Insert-only merge: batch rows whose key the target lacks, first record wins.

    ``batch`` must carry the feed position columns.  Target rows are returned
    unchanged with origin ``target``; new ones with origin ``inserted``.
    """
    payload = [c for c in batch.columns if c not in FEED_ORDER and c != key]
    first = (batch.groupBy(key).agg(first_by(FEED_ORDER, payload, "r"))
             .select(key, "r.*").drop(*FEED_ORDER))
    new = first.join(target.select(key), key, "left_anti")
    return (target.withColumn("origin", F.lit("target"))
            .unionByName(new.withColumn("origin", F.lit("inserted")), allowMissingColumns=True))


def apply_deletes(child: DataFrame, deleted: DataFrame, fk: str, action: str,
                  parent_key: str | None = None) -> DataFrame:
    """Apply parent deletions to a child table.

    ``cascade`` drops child rows that reference a deleted parent; ``set_null``
    keeps them with the reference set to NULL.
    """
    parent_key = parent_key or fk
    gone = deleted.select(F.col(parent_key).alias("_gone")).dropDuplicates()
    if action == "cascade":
        return child.join(gone, child[fk] == gone["_gone"], "left_anti")
    if action == "set_null":
        marked = child.join(gone, child[fk] == gone["_gone"], "left")
        return marked.withColumn(fk, F.when(F.col("_gone").isNull(), F.col(fk))).drop("_gone")
    raise ValueError(f"unknown delete action: {action}")
