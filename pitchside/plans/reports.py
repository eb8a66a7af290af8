"""The match report of every match in one run.

A report is a set of tables that belong together: the score with a comparison
of both sides with their season, line-ups, pass-map nodes and links, the xG race
and its goals, and an index with one row per match.  All of them are stored in
hash buckets of the match id and committed at once, so a reader never finds the
index of one run beside the pass maps of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchside.operators import events as ev
from pitchside.operators import matches as mt
from pitchside.plans import matches as match_jobs
from pitchside.plans.registry_paths import source_warehouse
from pitchside.session import checkpoint_root
from pitchside.sources.store import Staged, WarehouseStore, run_together
from pitchside.sources.tables import read_table

BUCKETS = 32
INDEX_COLUMNS = ["match_id", "label", "home_team_id", "away_team_id", "home_goals", "away_goals", "home_better", "away_better",
                 "home_worse", "away_worse", "home_xg", "away_xg", "pass_maps", "home_nodes", "away_nodes", "home_links",
                 "away_links", "goal_markers"]
COUNTED = ["better", "worse", "nodes", "links"]


def report_index(matches: DataFrame, scores: DataFrame, comparison: DataFrame, lineups: DataFrame, nodes: DataFrame,
                 links: DataFrame, race: DataFrame, goals: DataFrame) -> DataFrame:
    """One row per match of ``matches`` with the figures of both sides, whatever parts of its report are missing."""
    key = mt.TEAM_MATCH_KEY

    def count(df, name, condition=None):
        return df.groupBy(*key).agg((F.count(F.lit(1)) if condition is None else F.count_if(condition)).alias(name))

    facts = count(comparison, "better", F.col("verdict") == "better")
    for more in (count(comparison, "worse", F.col("verdict") == "worse"), count(nodes, "nodes"), count(links, "links"),
                 count(goals, "goals"), race.groupBy(*key).agg(F.max("cum_xg").alias("xg")),
                 lineups.select(*key, F.lit(1).alias("starters")).distinct()):
        facts = facts.unionByName(more, allowMissingColumns=True)
    joined = matches.join(facts, "match_id", "left")
    sides = {side: F.col("team_id") == F.col(f"{side}_team_id") for side in ("home", "away")}
    sums = [F.coalesce(F.sum(F.when(of, F.col(c))), F.lit(0)).alias(f"{side}_{c}")
            for c in [*COUNTED, "starters"] for side, of in sides.items()]
    figures = joined.groupBy("match_id", "label", "home_team_id", "away_team_id").agg(
        *sums, *[F.max(F.when(of, F.col("xg"))).alias(f"{side}_xg") for side, of in sides.items()],
        F.coalesce(F.sum("goals"), F.lit(0)).alias("goal_markers"))
    maps = (F.col("home_starters") > 0) & (F.col("away_starters") > 0)
    figures = figures.withColumn("pass_maps", maps).withColumns(
        {f"{side}_{c}": F.when(F.col("pass_maps"), F.col(f"{side}_{c}")).otherwise(F.lit(0))
         for side in sides for c in ("nodes", "links")})
    figures = figures.withColumns({f"away_{c}": F.when(F.col("away_team_id").isNotNull(), F.col(f"away_{c}")) for c in COUNTED})
    return (figures.join(scores.select("match_id", "home_goals", "away_goals"), "match_id").select(*INDEX_COLUMNS))


def match_reports(spark: SparkSession, root: str, match_ids: list[int] | None = None, out: str | None = None) -> DataFrame:
    """Write the reports of all matches, or of ``match_ids``, and return their index rows.

    A run replaces the matches it covers and leaves the reports of all others.
    """
    checkpoint_root(spark)
    store = WarehouseStore(spark, f"{out or source_warehouse(spark, root)}/match_reports")

    def covered(df: DataFrame) -> DataFrame:
        return df if match_ids is None else df.filter(F.col("match_id").isin(match_ids))

    def bucket():
        return F.pmod(F.hash("match_id"), F.lit(BUCKETS)).alias("bucket")

    matches = covered(match_jobs.match_index(spark, root)).select("match_id", "label", "home_team_id", "away_team_id").checkpoint()
    touched = [str(r[0]) for r in matches.select(bucket()).distinct().collect()]

    def stage(name: str, df: DataFrame) -> Staged:
        """Stage the covered matches' rows with the rows that other matches have in the same buckets."""
        df, known = df.join(matches.select("match_id"), "match_id", "left_semi").select(*df.columns, bucket()), store.latest(name)
        if known is None:
            return store.stage(name, df, by="bucket")
        others = known.filter(F.col("bucket").isin([int(b) for b in touched])) if touched else known.limit(0)
        others = others.join(matches.select("match_id"), "match_id", "left_anti")
        return store.stage(name, df.unionByName(others.select(*df.columns)), by="bucket", only=touched)

    events = covered(read_table(spark, root, "match_events"))
    scores = covered(match_jobs.match_summary(spark, root)).join(covered(match_jobs.scoreline(spark, root)), "match_id")
    lineups = stage("lineups", ev.starting_lineups(events))
    starters = store.staged(lineups)
    positions = ev.average_positions(events, starters).checkpoint()
    race = stage("xg_race", ev.xg_race(events))
    parts = run_together(
        lambda: stage("summaries", scores),
        lambda: stage("season_comparison", covered(match_jobs.compare_to_season(spark, root))),
        lambda: stage("pass_map_nodes", ev.pass_map_nodes(starters, positions)),
        lambda: stage("pass_map_links", ev.pass_network(events, starters, positions)),
        lambda: stage("goal_markers", ev.goal_markers(events, store.staged(race))))
    summaries, comparison, nodes, links, goals = map(store.staged, parts)
    index = stage("reports", report_index(matches, summaries, comparison, starters, nodes, links, store.staged(race), goals))
    store.commit(lineups, race, *parts, index)
    return store.latest("reports").join(matches.select("match_id"), "match_id", "left_semi").select(*INDEX_COLUMNS)
