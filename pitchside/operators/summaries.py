"""Aggregates, grids and health reports over the warehouse and its audit log.

All groupings are hash aggregates with map-side partial aggregation; groups
are small by construction (divisions, positions, countries, run types), and
the only values collected into the Python session are the distinct division
levels that name the columns of the wide grid and the grid's width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pitchside.functions.columns import utc_before, utc_day
from pitchside.functions.ordering import number_rows, top_k


def division_summary(players: DataFrame) -> DataFrame:
    rated = players.filter(F.col("rating").isNotNull())
    return rated.groupBy("division_level").agg(
        F.count(F.lit(1)).alias("player_count"),
        F.round(F.avg("rating"), 1).cast("decimal(5,1)").alias("avg_rating"),
        F.round(F.avg("xtv"), 0).cast("decimal(17,0)").alias("avg_xtv"),
        F.count_if(F.coalesce("available_sale", F.lit(False))).alias("for_sale_count"))


def competition_strength(competitions: DataFrame) -> DataFrame:
    rated = competitions.filter(F.col("avg_team_rating").isNotNull())
    groups = rated.groupBy("country_name", "division_level").agg(
        F.count(F.lit(1)).alias("competition_count"),
        F.avg(F.col("avg_team_rating").cast("double")).alias("avg_rating"),
        F.min("avg_team_rating").alias("min_rating"),
        F.max("avg_team_rating").alias("max_rating"))
    return number_rows(groups, [F.col("avg_rating").desc_nulls_last(),
                                F.col("country_name").asc_nulls_last(),
                                F.col("division_level").asc_nulls_last()], "list_order")


def country_tier_summary(competitions: DataFrame, k=15) -> DataFrame:
    groups = competitions.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("division_level") == 1).alias("tier1"),
        F.count_if(F.col("division_level") == 2).alias("tier2"),
        F.avg(F.col("avg_team_rating").cast("double")).alias("avg_rating"))
    kept = groups.filter(F.col("avg_rating").isNotNull())
    ranked = top_k(kept, [F.col("avg_rating").desc(), F.col("country_name").asc_nulls_last()], k)
    return ranked.select("rank", "country_name", "total", "tier1", "tier2", "avg_rating")


COMPLETENESS_FIELDS = ["rating", "potential", "xtv", "gbe_score", "birth_date", "team_history",
                       "xtv_history", "base_value_history"]
RANGED_FIELDS = {"rating", "potential", "xtv", "gbe_score"}


def player_completeness(players: DataFrame) -> DataFrame:
    """Filled and missing counts per key field in one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("total")]
    for f in COMPLETENESS_FIELDS:
        aggs.append(F.count(f).alias(f"{f}__filled"))
        if f in RANGED_FIELDS:
            aggs += [F.min(F.col(f).cast("double")).alias(f"{f}__min"),
                     F.max(F.col(f).cast("double")).alias(f"{f}__max")]
    one = players.agg(*aggs)
    none = F.lit(None).cast("double")
    rows = F.array(*[
        F.struct(F.lit(f).alias("column_name"), F.col(f"{f}__filled").alias("filled"),
                 (F.col(f"{f}__min") if f in RANGED_FIELDS else none).alias("min_value"),
                 (F.col(f"{f}__max") if f in RANGED_FIELDS else none).alias("max_value"))
        for f in COMPLETENESS_FIELDS])
    return (one.select("total", F.inline(rows))
            .select("column_name", "total", "filled", (F.col("total") - F.col("filled")).alias("missing"),
                    F.try_divide(F.col("filled").cast("double"), F.col("total")).alias("filled_share"),
                    "min_value", "max_value"))


def position_summary(players: DataFrame) -> DataFrame:
    return players.groupBy("first_position").agg(
        F.count(F.lit(1)).alias("player_count"),
        F.round(F.avg("rating"), 1).cast("decimal(5,1)").alias("avg_rating"))


def rating_quantiles_by_position(players: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate rating quartiles and 90th percentile per position.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1 / accuracy) and merges sketches across partitions, so a position
    holding most players never needs its ratings in one place.
    """
    rated = players.filter(F.col("rating").isNotNull() & F.col("first_position").isNotNull())
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (rated.groupBy("first_position")
            .agg(F.count(F.lit(1)).alias("player_count"), q.alias("q"))
            .select("first_position", "player_count",
                    *[F.col("q")[i].cast("decimal(4,1)").alias(n)
                      for i, n in enumerate(["p25", "p50", "p75", "p90"])]))


# ----------------------------------------------------------- run health

def run_states(sync_log: DataFrame) -> DataFrame:
    """Each run's latest status row by ``logged_at``; a final status wins a tie."""
    final_first = F.when(F.col("status") == "in_progress", 0).otherwise(1)
    cols = [c for c in sync_log.columns if c not in ("sync_run_id", "logged_at")]
    latest = (sync_log.withColumn("_final", final_first)
              .groupBy("sync_run_id")
              .agg(F.max(F.struct("logged_at", "_final", *cols)).alias("s")))
    cols = ["logged_at"] + cols
    return latest.select("sync_run_id", *[F.col(f"s.{c}").alias(c) for c in cols])


def sync_health(sync_log: DataFrame, as_of: str = "2026-01-05 00:00:00", days: int = 7) -> DataFrame:
    recent = run_states(sync_log).filter(F.col("started_at") > utc_before(as_of, days))
    return recent.groupBy("sync_type", "status").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.sum(F.col("records_failed").cast("long")).alias("failed_records"),
        F.max("started_at").alias("latest_start"))


def recent_problem_runs(sync_log: DataFrame, problems_only: bool = True, k=10) -> DataFrame:
    runs = run_states(sync_log)
    if problems_only:
        runs = runs.filter((F.col("status") == "failed") | (F.col("records_failed") > 0))
    runs = runs.select("sync_run_id", "sync_type", "status", "records_fetched", "records_failed",
                       "error_message", "started_at", "completed_at")
    ranked = top_k(runs, [F.col("started_at").desc_nulls_last(), F.col("sync_run_id").desc()], k)
    return ranked.select("rank", *runs.columns)


def daily_new_players(players: DataFrame, as_of: str = "2026-01-08 00:00:00", days: int = 30) -> DataFrame:
    return (players.filter(F.col("created_at") >= utc_before(as_of, days))
            .groupBy(utc_day("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("new_players")))


def most_changed_players(history: DataFrame, players: DataFrame, k=20) -> DataFrame:
    per_player = (history.groupBy("source_player_id")
                  .agg(F.count(F.lit(1)).alias("change_count"),
                       F.max("changed_at").alias("last_change"))
                  .join(players.select("source_player_id", "name"), "source_player_id"))
    ranked = top_k(per_player, [F.col("change_count").desc(), "source_player_id"], k)
    return ranked.select("rank", "source_player_id", "name", "change_count", "last_change")


# ------------------------------------------------------- rating grid

def rating_cells(feed: DataFrame) -> DataFrame:
    """Long form of the country-by-division grid of the latest competition landing.

    One row per (country, level) over every country and level seen in that
    landing: ``rated`` with the rating, ``unrated`` or ``no_data``.  Countries
    and levels are joined on the landing they come from and the landing's
    level list is exploded per country, so the grid never needs the levels
    collected into the Python session.
    """
    latest_run = feed.agg(F.max("feed_run").alias("feed_run"))
    whole = feed.join(latest_run, "feed_run")
    levels = (whole.groupBy("feed_run")
              .agg(F.array_sort(F.collect_set("division_level")).alias("_levels")))
    landing = whole.filter(F.col("country_name").isNotNull())
    countries = landing.select("feed_run", "country_name").distinct()
    last = (landing.filter(F.col("division_level").isNotNull())
            .groupBy("country_name", "division_level")
            .agg(F.max(F.struct("array_pos", "avg_team_rating")).alias("r"))
            .select("country_name", "division_level",
                    F.col("r.avg_team_rating").try_cast("decimal(10,2)").alias("rating"),
                    F.lit(True).alias("_present")))
    grid = (countries.join(levels, "feed_run")
            .select("country_name", F.explode("_levels").alias("division_level")))
    cells = (grid.join(last, ["country_name", "division_level"], "left")
             .select("country_name", "division_level",
                     F.when(F.col("_present").isNull(), "no_data")
                     .when(F.col("rating").isNull(), "unrated").otherwise("rated").alias("cell_state"),
                     "rating"))
    level_one = (cells.filter(F.col("division_level") == 1)
                 .select("country_name", F.col("cell_state").alias("_s1"), F.col("rating").alias("_r1")))
    group = (F.when(F.col("_s1") == "rated", 0).when(F.col("_s1") == "unrated", 2)
             .otherwise(1))
    order = (countries.select("country_name").join(level_one, "country_name", "left")
             .withColumn("_group", group))
    ordered = number_rows(order, ["_group", F.col("_r1").desc(), "country_name"], "country_order")
    return cells.join(ordered.select("country_name", "country_order"), "country_name")


def rating_matrix(feed: DataFrame) -> DataFrame:
    return rating_cells(feed).select("country_name", "division_level", "cell_state", "rating",
                                     "country_order")


def coverage_matrix(feed: DataFrame) -> DataFrame:
    cells = rating_cells(feed)
    cell = (F.when(F.col("cell_state") == "rated", F.lit("1"))
            .when(F.col("cell_state") == "no_data", F.lit("NO DATA")))
    return cells.select("country_name", "division_level", cell.alias("cell"), "country_order")


def wide_grid(cells: DataFrame, value: str) -> DataFrame:
    """One row per country, one ``Division_<n>`` column per level in ascending order.

    The level list is a handful of distinct values (one landing's division
    levels); it is collected to name the pivot columns.
    """
    levels = sorted(r[0] for r in cells.select("division_level").distinct().collect())
    return (cells.groupBy("country_name", "country_order")
            .pivot("division_level", levels)
            .agg(F.first(value))
            .select("country_order", "country_name",
                    *[F.col(str(lv)).alias(f"Division_{lv}") for lv in levels]))


def matrix_profile(cells: DataFrame) -> DataFrame:
    """Shape and per-column summary of the wide rating grid.

    One row per grid column (``country_name`` and each ``Division_<n>``):
    rows, number of grid columns, non-null count, distinct count, the most
    frequent value and its frequency, and mean / min / max of the ratings.
    """
    display = F.when(F.col("cell_state") == "rated", F.col("rating").cast("string")) \
        .when(F.col("cell_state") == "no_data", F.lit("NO DATA"))
    long = cells.select(F.concat(F.lit("Division_"), F.col("division_level").cast("string"))
                        .alias("column_name"), display.alias("value"),
                        F.col("rating").cast("double").alias("number"))
    names = cells.select("country_name").distinct().select(
        F.lit("country_name").alias("column_name"), F.col("country_name").alias("value"),
        F.lit(None).cast("double").alias("number"))
    both = long.unionByName(names)
    freq = (both.filter(F.col("value").isNotNull()).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("_f"))
            .groupBy("column_name")
            .agg(F.max(F.struct("_f", F.col("value"))).alias("top")))
    stats = both.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("non_null"),
        F.count_distinct("value").alias("distinct_values"),
        F.avg("number").alias("mean"), F.min("number").alias("min"), F.max("number").alias("max"))
    # the grid's width: one column per level plus the country name (metadata)
    columns = both.agg(F.count_distinct("column_name")).first()[0]
    return (stats.join(freq, "column_name", "left")
            .select("column_name", "rows", F.lit(columns).cast("long").alias("columns"),
                    "non_null", "distinct_values",
                    F.col("top.value").alias("top_value"), F.col("top._f").alias("top_frequency"),
                    "mean", "min", "max"))


def table_counts(counts: dict) -> DataFrame:
    """One (table_name, row_count) row per named DataFrame, as a UNION ALL of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contract_expiry_outlook(players: DataFrame) -> DataFrame:
    """Per club and year: players whose contract ends then, with their value and its share of the club's.

    Players without a known expiry form a row of their own; players without a
    club are left out.  A club without any value has NULL shares.
    """
    club = Window.partitionBy("current_team_id")
    years = (players.filter(F.col("current_team_id").isNotNull())
             .groupBy("current_team_id", F.year("contract_expiry").alias("expiry_year"))
             .agg(F.max("current_team").alias("current_team"), F.count(F.lit(1)).alias("players"),
                  F.sum(F.coalesce("xtv", F.lit(0).cast("decimal(15,2)"))).alias("xtv_total")))
    return years.select(
        "current_team_id", F.max("current_team").over(club).alias("current_team"), "expiry_year", "players", "xtv_total",
        F.try_divide(F.col("xtv_total").cast("double"), F.sum("xtv_total").over(club).cast("double")).alias("value_share"))
