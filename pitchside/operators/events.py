"""Match event analytics for every match at once.

A match has a few thousand events, so numbering them and finding each one's
predecessor are windows over one match: one scan and one shuffle, whatever the
number of matches.  The other windows run over one team's shots in one match
or over one row per (match, team).  Lookups between events and line-ups are
equi-joins on (match_id, player_id).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from pitchside.functions.columns import decode_number_list, python_literal_to_json

EVENT_KEY = ["match_id", "file_seq"]

TACTICS_SCHEMA = (
    "formation INT, lineup ARRAY<STRUCT<player: STRUCT<id: BIGINT, name: STRING>, "
    "position: STRUCT<id: INT, name: STRING>, jersey_number: INT>>")

# second NULL sorts after every real second of the same minute
_LAST_SECOND = 2 ** 31 - 1


def match_order() -> list:
    """Sort keys of match order: period, minute, second (NULL last), file position."""
    return [F.col("period"), F.col("minute"), F.col("second").asc_nulls_last(), F.col("file_seq")]


def match_position() -> "F.Column":
    """A struct that compares in match order, for ``max``/``min`` picks within a match."""
    return F.struct("period", "minute", F.coalesce("second", F.lit(_LAST_SECOND)).alias("s"),
                    "file_seq")


def match_time() -> "F.Column":
    """Minutes into the match, ignoring the period."""
    return F.col("minute") + F.coalesce(F.col("second"), F.lit(0)) / 60.0


def events_once(events: DataFrame) -> DataFrame:
    """One row per (match_id, file_seq): copies of a delivered event collapse."""
    return events.dropDuplicates(EVENT_KEY)


def _in_order(events: DataFrame, order: str = "match") -> tuple[DataFrame, Window]:
    """Events once per delivery, and the window of their match in ``match`` or ``file`` order.

    Copies of a delivered event stand side by side in either order, so they
    are dropped inside the same window.
    """
    keys = {"match": match_order(), "file": [F.col("file_seq")]}
    if order not in keys:
        raise ValueError(f"order must be 'file' or 'match', not {order!r}")
    w = Window.partitionBy("match_id").orderBy(*keys[order])
    copy = F.col("file_seq").eqNullSafe(F.lag("file_seq").over(w))
    return events.withColumn("_copy", copy).filter(~F.col("_copy")).drop("_copy"), w


def ordered_events(events: DataFrame) -> DataFrame:
    """Events once per delivery, numbered in match order, with match time and locations.

    ``event_seq`` orders a match by period, minute, second (NULL last), then
    file position.  ``time`` ignores the period.
    """
    once, w = _in_order(events)
    return once.select(
        "match_id", "file_seq", F.row_number().over(w).alias("event_seq"),
        "period", "minute", "second", match_time().alias("time"),
        "type", "team_id", "team", "player_id", "player", "possession_team",
        "pass_recipient_id", "pass_outcome",
        decode_number_list("location").alias("location_xy"),
        "obv_total_net", "shot_xg", "shot_type", "shot_outcome", "received_at", "tactics")


def _possession_starts(events: DataFrame, order: str) -> tuple[DataFrame, Window]:
    """Events with ``starts``: whether each opens a run of equal ``possession_team``, NULL being a value."""
    once, w = _in_order(events, order)
    same = F.col("possession_team").eqNullSafe(F.lag("possession_team").over(w)) & (F.row_number().over(w) > 1)
    return once.withColumn("starts", ~same), w


def possession_counts(events: DataFrame, order: str = "file") -> DataFrame:
    """Possessions per team and match: runs of equal ``possession_team``.

    ``order`` is ``file`` (delivery order, ``file_seq``) or ``match`` (match
    order, as ``event_seq``).  A NULL team breaks a run but is not counted.
    """
    columns = ["match_id", "file_seq", "possession_team"] + ["period", "minute", "second"] * (order == "match")
    started, _ = _possession_starts(events.select(*columns), order)
    return (started.filter(F.col("starts") & F.col("possession_team").isNotNull())
            .groupBy("match_id", "possession_team")
            .agg(F.count(F.lit(1)).alias("possession_count")))


# zones of the possession value grid: 10 x 10 on the 120 x 80 pitch
VALUE_ZONE, VALUE_COLUMNS, VALUE_ROWS = 10, 12, 8
BALL_ACTIONS = ["Pass", "Carry", "Dribble", "Shot"]


def zone_moves(events: DataFrame) -> DataFrame:
    """How often play went from one pitch zone to the next within a possession.

    Actions are passes, carries, dribbles and shots by the team in possession
    from a point on the pitch.  Returns ``zone, next_zone, actions, shots,
    goals`` with zones numbered row by row from 0; ``next_zone`` is NULL after
    a shot and at the end of a possession.  The result has at most a row per
    pair of zones, whatever the number of matches.
    """
    started, w = _possession_starts(events.select(
        "match_id", "file_seq", "period", "minute", "second", "type", "team", "possession_team", "location",
        "shot_outcome"), "match")
    xy = decode_number_list("location")
    x, y = F.col("xy")[0], F.col("xy")[1]
    zone = (F.least(F.floor(x / VALUE_ZONE), F.lit(VALUE_COLUMNS - 1)) * VALUE_ROWS
            + F.least(F.floor(y / VALUE_ZONE), F.lit(VALUE_ROWS - 1))).cast("int")
    actions = (started.withColumn("possession", F.sum(F.col("starts").cast("int")).over(w))
               .filter(F.col("type").isin(BALL_ACTIONS) & (F.col("team") == F.col("possession_team")))
               .withColumn("xy", xy)
               .filter((F.size("xy") == 2) & x.between(0.0, PITCH_LENGTH) & y.between(0.0, PITCH_WIDTH))
               .withColumn("zone", zone))
    shot = F.col("type") == "Shot"
    following = F.when(~shot & (F.lead("possession").over(w) == F.col("possession")), F.lead("zone").over(w))
    return actions.withColumn("next_zone", following).groupBy("zone", "next_zone").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(shot).alias("shots"),
        F.count_if(shot & F.coalesce(F.col("shot_outcome") == "Goal", F.lit(False))).alias("goals"))


def zone_values(moves: list) -> list[tuple]:
    """The chance of a goal from each zone: (zone_x, zone_y, actions, shots, goals, value) per zone with an action.

    A zone is worth the mean over its actions of 1 for a goal, 0 for another
    shot or a lost ball, and else the worth of the zone that play moves to.
    These are linear equations, one per zone.
    """
    zones = sorted({m["zone"] for m in moves})
    at = {zone: i for i, zone in enumerate(zones)}
    to, counts = np.zeros((len(zones), len(zones))), np.zeros((len(zones), 3), np.int64)
    for m in moves:
        counts[at[m["zone"]]] += m["actions"], m["shots"], m["goals"]
        if m["next_zone"] is not None:
            to[at[m["zone"]], at[m["next_zone"]]] += m["actions"]
    values = np.linalg.solve(np.diag(counts[:, 0]) - to, counts[:, 2]) if zones else []
    return [(*divmod(zone, VALUE_ROWS), *map(int, n), float(v)) for zone, n, v in zip(zones, counts, values)]


def starting_lineups(events: DataFrame) -> DataFrame:
    """Starting eleven and formation per (match, team) from ``Starting XI`` events.

    The tactics text is a Python literal; it is rewritten to JSON and parsed
    with a declared schema.  Text that does not parse is skipped, and the
    parseable row latest in match order wins.  Only ``Starting XI`` rows are
    shuffled.
    """
    parsed = (events.filter(F.col("type") == "Starting XI")
              .select("match_id", "file_seq", "team_id", "team", "period", "minute", "second",
                      F.from_json(python_literal_to_json("tactics"), TACTICS_SCHEMA,
                                  {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}).alias("t"))
              .filter(F.col("t.lineup").isNotNull()))
    latest = (parsed.groupBy("match_id", "team_id")
              .agg(F.max(F.struct(match_position().alias("at"), "team", "t")).alias("r")))
    return latest.select(
        "match_id", "team_id", F.col("r.team").alias("team"),
        F.col("r.t.formation").alias("formation"),
        F.posexplode("r.t.lineup").alias("lineup_index", "p")).select(
        "match_id", "team_id", "team", "formation", F.col("lineup_index").cast("int"),
        F.col("p.player.id").alias("player_id"), F.col("p.player.name").alias("player_name"),
        F.col("p.position.name").alias("position"), F.col("p.jersey_number").alias("jersey_number"))


def passes(events: DataFrame) -> DataFrame:
    """Pass events once per delivery, with decoded locations."""
    return events_once(events.filter(F.col("type") == "Pass").select(
        "match_id", "file_seq", "player_id", "pass_recipient_id", "location", "obv_total_net")) \
        .withColumn("location_xy", decode_number_list("location"))


def _starter_ids(lineups: DataFrame) -> DataFrame:
    return lineups.select("match_id", "player_id", "team_id").dropDuplicates(["match_id", "player_id"])


def average_positions(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Per starter: mean pass location, located pass count and summed on-ball value."""
    starters = _starter_ids(lineups)
    located = F.size("location_xy") == 2
    per_player = (passes(events).join(starters, ["match_id", "player_id"])
                  .groupBy("match_id", "team_id", "player_id")
                  .agg(F.avg(F.when(located, F.col("location_xy")[0])).alias("avg_x"),
                       F.avg(F.when(located, F.col("location_xy")[1])).alias("avg_y"),
                       F.count_if(F.coalesce(located, F.lit(False))).alias("pass_count"),
                       F.sum(F.coalesce(F.col("obv_total_net").cast("decimal(20,10)"),
                                        F.lit(0).cast("decimal(20,10)"))).alias("_obv")))
    return (per_player.filter(F.col("pass_count") >= 1)
            .withColumn("obv_sum", F.col("_obv").cast("double")).drop("_obv"))


def pass_counts(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Directed starter-to-starter pass counts per match, outcome ignored."""
    starters = _starter_ids(lineups)
    made = passes(events).select("match_id", F.col("player_id").alias("passer_id"),
                                 F.col("pass_recipient_id").alias("recipient_id"))
    s_from = starters.select("match_id", F.col("player_id").alias("passer_id"), "team_id")
    s_to = starters.select("match_id", F.col("player_id").alias("recipient_id"))
    return (made.join(s_from, ["match_id", "passer_id"])
            .join(s_to, ["match_id", "recipient_id"], "left_semi")
            .groupBy("match_id", "passer_id", "recipient_id", "team_id")
            .agg(F.count(F.lit(1)).alias("pass_count")))


def pass_network(events: DataFrame, lineups: DataFrame, positions: DataFrame,
                 min_passes: int = 2) -> DataFrame:
    """Edges with at least ``min_passes`` passes between positioned starters."""
    edges = pass_counts(events, lineups).filter(F.col("pass_count") >= min_passes)
    p_from = positions.select("match_id", F.col("player_id").alias("passer_id"),
                              F.col("avg_x").alias("from_x"), F.col("avg_y").alias("from_y"))
    p_to = positions.select("match_id", F.col("player_id").alias("recipient_id"),
                            F.col("avg_x").alias("to_x"), F.col("avg_y").alias("to_y"))
    n = F.col("pass_count")
    return (edges.join(p_from, ["match_id", "passer_id"]).join(p_to, ["match_id", "recipient_id"])
            .select("match_id", "passer_id", "recipient_id", "team_id", "pass_count",
                    "from_x", "from_y", "to_x", "to_y",
                    F.least(F.lit(0.8) + n / 3.0, F.lit(8.0)).alias("width"),
                    F.least(F.lit(0.4) + n / 30.0, F.lit(0.9)).alias("opacity")))


def pass_map_nodes(lineups: DataFrame, positions: DataFrame) -> DataFrame:
    """Positioned starters with short name, marker size and on-ball value band."""
    scaled = F.greatest(F.least((F.col("obv_sum") + 0.05) / 0.28, F.lit(1.0)), F.lit(0.0))
    nodes = (positions.join(lineups.select("match_id", "player_id", "player_name", "position",
                                           "jersey_number")
                            .dropDuplicates(["match_id", "player_id"]),
                            ["match_id", "player_id"])
             .select("match_id", "team_id", "player_id", "player_name",
                     F.element_at(F.split("player_name", " "), -1).alias("last_name"),
                     "position", "jersey_number", F.col("avg_x").alias("x"),
                     F.col("avg_y").alias("y"),
                     F.least(F.lit(20.0) + F.col("pass_count") / 3.0, F.lit(50.0)).alias("size"),
                     scaled.alias("obv_scaled")))
    band = (F.when(F.col("obv_scaled") < 0.33, "low").when(F.col("obv_scaled") < 0.66, "mid")
            .otherwise("high"))
    return nodes.withColumn("obv_band", band)


# pitch size in the event coordinates, and the zone grid drawn over it
PITCH_LENGTH, PITCH_WIDTH = 120.0, 80.0
ZONE_COLUMNS, ZONE_ROWS = 6, 4


def zone_heatmap(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Per starter and match: passes and carries started in each pitch zone.

    The pitch (0..120 along x, 0..80 across y) is cut into a 6 x 4 grid of
    20 x 20 zones; a point on the far touchline or goal line falls in the
    last zone.  Events without a two-number location on the pitch are not
    counted, and only zones with at least one event appear.  Only Pass and
    Carry rows are shuffled; counting is a partial aggregate per zone.
    """
    starters = _starter_ids(lineups)
    moves = events_once(events.filter(F.col("type").isin("Pass", "Carry")).select(
        "match_id", "file_seq", "type", "player_id", "location"))
    xy = decode_number_list("location")
    x, y = F.col("xy")[0], F.col("xy")[1]
    on_pitch = ((F.size("xy") == 2) & x.between(0.0, PITCH_LENGTH)
                & y.between(0.0, PITCH_WIDTH))
    zoned = (moves.withColumn("xy", xy).filter(on_pitch)
             .select("match_id", "player_id", "type",
                     F.least(F.floor(x * ZONE_COLUMNS / PITCH_LENGTH),
                             F.lit(ZONE_COLUMNS - 1)).cast("int").alias("zone_x"),
                     F.least(F.floor(y * ZONE_ROWS / PITCH_WIDTH),
                             F.lit(ZONE_ROWS - 1)).cast("int").alias("zone_y")))
    return (zoned.join(starters, ["match_id", "player_id"])
            .groupBy("match_id", "team_id", "player_id", "zone_x", "zone_y")
            .agg(F.count_if(F.col("type") == "Pass").alias("pass_count"),
                 F.count_if(F.col("type") == "Carry").alias("carry_count")))


RACE_COLUMNS = ["match_id", "team_id", "point_seq", "point_kind", "time", "cum_xg", "player",
                "shot_type", "shot_outcome", "xg"]


def shots_with_xg(events: DataFrame) -> DataFrame:
    """Shot events with xG, once per delivery, with match time and xG in whole hundredths.

    Each shot's xG is rounded to hundredths, ties to even, before any sum.
    """
    shots = events_once(events.filter((F.col("type") == "Shot") & F.col("shot_xg").isNotNull())
                        .select("match_id", "file_seq", "team_id", "period", "minute", "second",
                                "player", "shot_type", "shot_outcome", "shot_xg"))
    return shots.withColumn("time", match_time()) \
        .withColumn("h", F.rint(F.col("shot_xg") * 100).cast("long"))


def xg_race(events: DataFrame) -> DataFrame:
    """Cumulative xG step series per (match, team): start, before/after each shot, end.

    The running sum is kept in whole hundredths so it never drifts.  Only
    shots are shuffled and ordered (within their match and team); a match's
    teams and end time come from one aggregate over all its events, which
    copies of an event cannot change.
    """
    per_team = (events.groupBy("match_id", "team_id")
                .agg(F.max(match_time()).alias("_team_end")))
    per_team = per_team.withColumn(
        "end_time", F.max("_team_end").over(Window.partitionBy("match_id")))
    shots = shots_with_xg(events)
    w = Window.partitionBy("match_id", "team_id").orderBy(*match_order())
    running = shots.select(
        "*", F.row_number().over(w).alias("k"),
        F.sum("h").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_after"))
    steps = running.select(
        "match_id", "team_id", "time", "player", "shot_type", "shot_outcome",
        (F.col("h") / 100.0).alias("xg"),
        F.explode(F.array(
            F.struct((F.col("k") * 2 - 1).alias("point_seq"), F.lit("before").alias("point_kind"),
                     (F.col("cum_after") - F.col("h")).alias("cum_h")),
            F.struct((F.col("k") * 2).alias("point_seq"), F.lit("after").alias("point_kind"),
                     F.col("cum_after").alias("cum_h")))).alias("p"))
    steps = steps.select("match_id", "team_id", F.col("p.point_seq").cast("int").alias("point_seq"),
                         F.col("p.point_kind").alias("point_kind"), "time",
                         (F.col("p.cum_h") / 100.0).alias("cum_xg"),
                         "player", "shot_type", "shot_outcome", "xg")
    totals = shots.groupBy("match_id", "team_id").agg(F.count(F.lit(1)).alias("n"),
                                                      F.sum("h").alias("total_h"))
    none_s = F.lit(None).cast("string")
    none_d = F.lit(None).cast("double")
    bounds = (per_team.join(totals, ["match_id", "team_id"], "left")
              .select("match_id", "team_id", F.explode(F.array(
                  F.struct(F.lit(0).alias("point_seq"), F.lit("start").alias("point_kind"),
                           F.lit(0.0).alias("time"), F.lit(0.0).alias("cum_xg")),
                  F.struct((F.coalesce("n", F.lit(0)) * 2 + 1).cast("int").alias("point_seq"),
                           F.lit("end").alias("point_kind"), F.col("end_time").alias("time"),
                           (F.coalesce("total_h", F.lit(0)) / 100.0).alias("cum_xg")))).alias("p"))
              .select("match_id", "team_id", "p.*", none_s.alias("player"),
                      none_s.alias("shot_type"), none_s.alias("shot_outcome"), none_d.alias("xg")))
    return bounds.unionByName(steps).select(*RACE_COLUMNS)


def goal_markers(events: DataFrame, race: DataFrame) -> DataFrame:
    """Each goal placed on its team's race: the largest cum_xg at or before its time.

    This is a backward as-of lookup written as a range window over the union
    of race points and goals of one (match, team).
    """
    shot_goals = (shots_with_xg(events).filter(F.col("shot_outcome") == "Goal")
                  .select("match_id", "team_id", "file_seq", F.lit("shot").alias("kind"), "time",
                          "player"))
    own_goals = (events_once(events.filter(F.col("type") == "Own Goal For")
                             .select("match_id", "file_seq", "team_id", "minute", "second",
                                     "player"))
                 .select("match_id", "team_id", "file_seq", F.lit("own_goal").alias("kind"),
                         match_time().alias("time"), "player"))
    goals = shot_goals.unionByName(own_goals).withColumn("cum_xg", F.lit(None).cast("double"))
    points = race.select("match_id", "team_id", F.lit(None).cast("int").alias("file_seq"),
                         F.lit(None).cast("string").alias("kind"), "time",
                         F.lit(None).cast("string").alias("player"), "cum_xg")
    w = (Window.partitionBy("match_id", "team_id").orderBy("time")
         .rangeBetween(Window.unboundedPreceding, 0))
    placed = goals.unionByName(points).withColumn("_at", F.max("cum_xg").over(w))
    return (placed.filter(F.col("kind").isNotNull())
            .select("match_id", "team_id", "file_seq", "kind", "time", "player",
                    F.coalesce("_at", F.lit(0.0)).alias("cum_xg")))


def distinct_event_players_approx(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per team: exact event and match counts, and a HyperLogLog estimate of players.

    Events are first reduced per (team, match) to a count and a player
    sketch; per team the counts are summed and the sketches merged, so a team
    with a large share of all events is combined from many small partial
    results.  ``lg_k`` 14 gives about 0.8 % relative standard error.
    """
    once = events_once(events.select("match_id", "file_seq", "team_id", "player_id"))
    per_match = once.groupBy("team_id", "match_id").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("player_id", lg_k).alias("sketch"))
    return per_match.groupBy("team_id").agg(
        F.sum("n").alias("event_count"), F.count(F.lit(1)).alias("matches"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("players_est"))
