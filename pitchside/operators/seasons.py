"""How players and teams do over a season, from match statistics and events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pitchside.operators.events import events_once, starting_lineups
from pitchside.operators.matches import match_sides, team_match_rows, team_results

PLAYER_KEY = ["player_id", "team_id", "season_name"]
PLAYER_MATCH_KEY = ["match_id", "team_id", "player_id"]


def player_season_profiles(player_match: DataFrame, team_match: DataFrame, events: DataFrame,
                           player_season: DataFrame) -> DataFrame:
    """Totals and rates per 90 minutes of every (player, team, season), beside the vendor's xG rate.

    The season is that of the team's match row; a match without one counts
    under a NULL season.  Events of players without a row for the match do not
    count.  Rates are NULL for players without minutes.  Both inputs shrink to
    one row per player and match before they meet.
    """
    actions = (events_once(events.filter(F.col("player_id").isNotNull()).select(
                   "match_id", "file_seq", "team_id", "player_id", "type", "pass_outcome", "obv_total_net"))
               .groupBy(*PLAYER_MATCH_KEY).agg(
                   F.count_if(F.col("type") == "Pass").alias("passes"),
                   F.count_if((F.col("type") == "Pass") & F.col("pass_outcome").isNull()).alias("passes_completed"),
                   F.sum("obv_total_net").alias("obv")))
    sums = ["minutes", "goals", "np_xg", "tackles", "interceptions"]
    played = player_match.groupBy(*PLAYER_MATCH_KEY).agg(
        F.count(F.lit(1)).alias("matches"), F.max(F.struct("match_date", "match_id", "player_name")).alias("latest"),
        *[F.sum(f"player_match_{c}").alias(c) for c in sums])
    seasons = team_match_rows(team_match).select("match_id", "team_id", "season_name")
    totals = ["matches", *sums, "passes", "passes_completed", "obv"]
    profile = (played.join(seasons, ["match_id", "team_id"], "left").join(actions, PLAYER_MATCH_KEY, "left")
               .groupBy(*PLAYER_KEY).agg(
                   F.max("latest")["player_name"].alias("player_name"),
                   *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals]))
    vendor = player_season.dropDuplicates(PLAYER_KEY).select(*PLAYER_KEY, F.col("player_season_np_xg_90").alias("vendor_np_xg_90"))
    rates = [F.try_divide(90 * F.col(c), "minutes").alias(f"{c}_90") for c in ("goals", "np_xg", "passes", "obv")]
    return profile.join(vendor, PLAYER_KEY, "left").select(*PLAYER_KEY, "player_name", *totals, *rates, "vendor_np_xg_90")


def goal_chances(xgs: Column) -> Column:
    """The chance of 0, 1, 2, ... goals from shots that each score on their own with a given chance."""
    def after(chances, xg):
        return F.transform(F.sequence(F.lit(0), F.size(chances)), lambda goals: (
            F.coalesce(F.get(chances, goals), F.lit(0.0)) * (1 - xg)
            + F.coalesce(F.get(chances, goals - 1), F.lit(0.0)) * xg))
    return F.aggregate(xgs, F.array(F.lit(1.0)), after)


def deserved_points(own: Column, other: Column) -> Column:
    """Expected league points of a side, from both sides' chances of each number of goals."""
    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    return total(F.transform(own, lambda chance, goals: chance * (
        3 * total(F.slice(other, F.lit(1), goals)) + F.coalesce(F.get(other, goals), F.lit(0.0)))))


def expected_points(team_match: DataFrame, events: DataFrame) -> DataFrame:
    """Points won and points deserved from the chances, per (competition, season, team).

    Counts matches with a full scoreline and events of both teams.  Shots
    without an xG from 0 to 1 and own goals play no part.
    """
    shot = (F.col("type") == "Shot") & F.col("shot_xg").between(0, 1)
    # a set of a side's shots, so events delivered twice count once without a shuffle of their own
    shots = (events.groupBy("match_id", "team_id")
             .agg(F.sort_array(F.collect_set(F.when(shot, F.struct("shot_xg", "file_seq")))).alias("shots"))
             .select("match_id", "team_id", F.col("shots.shot_xg").alias("xgs")))
    shots = shots.select("match_id", "team_id", F.aggregate("xgs", F.lit(0.0), lambda a, b: a + b).alias("xg"),
                         goal_chances(F.col("xgs")).alias("chances"))
    other = shots.select("match_id", F.col("team_id").alias("opponent_id"), F.col("xg").alias("other_xg"),
                         F.col("chances").alias("other_chances"))
    won = F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0)
    return (team_results(team_match).join(shots, ["match_id", "team_id"]).join(other, ["match_id", "opponent_id"])
            .groupBy("competition_name", "season_name", "team_id").agg(
                F.count(F.lit(1)).alias("matches"), F.sum(won).alias("points"),
                F.sum(deserved_points(F.col("chances"), F.col("other_chances"))).alias("expected_points"),
                F.sum("xg").alias("xg_for"), F.sum("other_xg").alias("xg_against")))


def match_previews(match_list: DataFrame, team_match: DataFrame, events: DataFrame) -> DataFrame:
    """How both sides of every listed match had done that season before it.

    Only matches of earlier days count, so a preview never changes once it is
    due.  The formation is the last one known.  A side without earlier matches
    has NULLs.
    """
    listed = match_list.dropDuplicates(["match_id"])
    sides = [listed.select("match_id", F.col(f"{a}_team_id").alias("team_id"), F.col(f"{b}_team_id").alias("opponent_id"),
                           "season_name", F.col("match_date").alias("day")) for a, b in (("home", "away"), ("away", "home"))]
    scores, goals = match_sides(team_match), lambda s: (
        F.col(f"{s}.team_match_goals") + F.coalesce(F.col(f"{s}.team_match_opposition_own_goals"), F.lit(0)))
    history = [scores.filter(F.col(a).isNotNull()).select(
                   F.col("match_id").alias("earlier_id"), *[F.col(f"{a}.{c}").alias(c) for c in (
                       "team_id", "season_name", "match_date", "team_match_np_xg", "team_match_np_xg_conceded")],
                   goals(a).alias("goals"), goals(b).alias("conceded")) for a, b in (("home", "away"), ("away", "home"))]
    formations = starting_lineups(events).groupBy(F.col("match_id").alias("earlier_id"), "team_id").agg(
        F.max("formation").alias("formation"))
    past = history[0].unionByName(history[1]).join(formations, ["earlier_id", "team_id"], "left")
    key = ["match_id", "team_id", "opponent_id"]
    # a team has a few dozen matches a season, so this join stays a small multiple of the list
    earlier = (F.col("match_date") < F.col("day")) & (F.col("earlier_id") != F.col("match_id"))
    found = (sides[0].unionByName(sides[1]).join(past, ["team_id", "season_name"]).filter(earlier).groupBy(*key).agg(
        F.count(F.lit(1)).alias("earlier_matches"), F.avg("goals").alias("goals_avg"), F.avg("conceded").alias("conceded_avg"),
        F.avg("team_match_np_xg").alias("np_xg_avg"), F.avg("team_match_np_xg_conceded").alias("np_xg_conceded_avg"),
        F.datediff(F.first("day"), F.max("match_date")).alias("rest_days"),
        F.max(F.when(F.col("formation").isNotNull(), F.struct("match_date", "earlier_id", "formation")))["formation"]
        .cast("int").alias("formation")))
    return (sides[0].unionByName(sides[1]).select(*key).join(found, key, "left")
            .withColumn("earlier_matches", F.coalesce("earlier_matches", F.lit(0))))
