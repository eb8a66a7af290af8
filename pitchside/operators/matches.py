"""Team-match and season analytics.

Match tables are small per match (two team rows, a few dozen player rows),
so every operator groups or pivots by match; nothing loops over matches in
Python.  "Home" follows the report's rule: the side with the lower
``team_id``, whatever the venue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pitchside.functions.ordering import number_rows

TEAM_MATCH_KEY = ["match_id", "team_id"]

VENDOR_TEAM_MATCH = [
    "match_id", "match_date", "team_id", "team_name", "opposition_id", "opposition_name",
    "competition_name", "season_name", "team_match_goals", "team_match_opposition_own_goals",
    "team_match_gd", "team_match_np_shots", "team_match_passes", "team_match_crosses_into_box",
    "team_match_possessions", "team_match_np_xg", "team_match_np_xg_conceded",
    "team_match_possession", "team_match_ppda", "team_match_directness",
]

DERIVED_TEAM_MATCH = ["team_touches_in_opp_box", "team_match_op_f3_passes",
                      "team_match_f3_forward_passes", "possession_count", "passes_per_possession"]


def team_match_rows(team_match: DataFrame) -> DataFrame:
    """One row per (match, team): repeated rows once, the stray index column dropped."""
    return team_match.dropDuplicates(TEAM_MATCH_KEY).drop("unnamed_0")


def team_totals(player_match: DataFrame) -> DataFrame:
    """Box touches and open-play final-third forward passes per (match, team).

    Both pass columns hold the forward-pass sum, as the legacy enrichment
    wrote them.  A sum over only NULLs is 0.
    """
    forward = F.coalesce(F.sum("player_match_op_f3_forward_passes"), F.lit(0)).cast("long")
    return player_match.groupBy(*TEAM_MATCH_KEY).agg(
        F.coalesce(F.sum("player_match_touches_inside_box"), F.lit(0)).cast("long")
        .alias("team_touches_in_opp_box"),
        forward.alias("team_match_op_f3_passes"),
        forward.alias("team_match_f3_forward_passes"))


def enrich_team_match(team_match: DataFrame, player_match: DataFrame,
                      possessions: DataFrame) -> DataFrame:
    """Vendor team-match rows with totals, possession count and passes per possession.

    Earlier derived columns are replaced, so running the job on its own
    output gives the same rows.
    """
    base = team_match_rows(team_match).select(*VENDOR_TEAM_MATCH)
    totals = team_totals(player_match)
    poss = possessions.select("match_id", F.col("possession_team").alias("team_name"),
                              "possession_count")
    zero = F.lit(0).cast("long")
    return (base.join(totals, TEAM_MATCH_KEY, "left").join(poss, ["match_id", "team_name"], "left")
            .select(*VENDOR_TEAM_MATCH,
                    F.coalesce("team_touches_in_opp_box", zero).alias("team_touches_in_opp_box"),
                    F.coalesce("team_match_op_f3_passes", zero).alias("team_match_op_f3_passes"),
                    F.coalesce("team_match_f3_forward_passes", zero)
                    .alias("team_match_f3_forward_passes"),
                    "possession_count",
                    F.try_divide(F.col("team_match_passes").cast("double"),
                                 F.col("possession_count")).alias("passes_per_possession")))


TEAM_SEASON_COLUMNS = [
    "team_id", "team_name", "competition_name", "season_name", "team_season_matches",
    "team_season_np_xg_pg", "team_season_np_xg_conceded_pg", "team_season_np_shots_pg",
    "team_season_crosses_into_box_pg", "team_season_possession", "team_season_ppda",
]


def enrich_team_season(team_season: DataFrame, player_season: DataFrame) -> DataFrame:
    """Box touches per game: sum(rate * minutes / 90) / matches.  Despite the
    column name the figure is per game."""
    base = team_season.dropDuplicates(["team_id", "season_name"]).select(*TEAM_SEASON_COLUMNS)
    touches = (player_season.groupBy("team_id", "season_name")
               .agg(F.sum(F.col("player_season_touches_inside_box_90")
                          * F.col("player_season_minutes") / 90.0).alias("_s")))
    return (base.join(touches, ["team_id", "season_name"], "left")
            .withColumn("team_season_avg_touches_inside_box_90",
                        F.try_divide(F.coalesce("_s", F.lit(0.0)), F.col("team_season_matches")))
            .withColumn("team_season_avg_touches_inside_box_90",
                        F.when(F.col("team_season_matches") != 0,
                               F.col("team_season_avg_touches_inside_box_90")))
            .drop("_s"))


def season_touches_mean(team_season: DataFrame, player_season: DataFrame) -> DataFrame:
    """Alternative figure: the plain mean of the players' per-90 rates."""
    base = team_season.dropDuplicates(["team_id", "season_name"]).select(
        "team_id", "season_name", "team_name")
    rates = (player_season.groupBy("team_id", "season_name")
             .agg(F.avg("player_season_touches_inside_box_90")
                  .alias("team_season_avg_touches_inside_box_90")))
    return base.join(rates, ["team_id", "season_name"], "left")


# -------------------------------------------------------------- match sides

def match_sides(team_match: DataFrame) -> DataFrame:
    """One row per match with home (lower team id) and away side columns.

    The two sides are gathered with ``min``/``max`` over a struct led by the
    team id: a match has at most two distinct team rows, so this is a plain
    aggregate, and a lone team leaves the away side NULL.
    """
    rows = team_match_rows(team_match)
    side = F.struct("team_id", *[c for c in rows.columns if c != "team_id"])
    grouped = rows.groupBy("match_id").agg(F.min(side).alias("home"), F.max(side).alias("away"),
                                           F.count(F.lit(1)).alias("_teams"))
    return grouped.select("match_id", "home",
                          F.when(F.col("_teams") > 1, F.col("away")).alias("away"))


def match_index(team_match: DataFrame) -> DataFrame:
    sides = match_sides(team_match)
    away_name = F.coalesce(F.col("away.team_name"), F.lit("TBD"))
    when = F.coalesce(F.date_format("home.match_date", "MMM dd, yyyy"), F.lit("TBD"))
    return sides.select(
        "match_id", F.col("home.match_date").alias("match_date"),
        F.col("home.team_id").alias("home_team_id"), F.col("home.team_name").alias("home_team"),
        F.col("away.team_id").alias("away_team_id"), F.col("away.team_name").alias("away_team"),
        F.concat(F.col("home.team_name"), F.lit(" vs "), away_name, F.lit(" - "), when)
        .alias("label"))


def _goals(side: str):
    return (F.col(f"{side}.team_match_goals")
            + F.coalesce(F.col(f"{side}.team_match_opposition_own_goals"), F.lit(0)))


def scoreline(team_match: DataFrame) -> DataFrame:
    sides = match_sides(team_match)
    return sides.select("match_id", F.col("home.team_id").alias("home_team_id"),
                        F.col("away.team_id").alias("away_team_id"),
                        _goals("home").cast("long").alias("home_goals"),
                        _goals("away").cast("long").alias("away_goals"))


def match_summary(team_match: DataFrame) -> DataFrame:
    sides = match_sides(team_match)
    cols = [("possession", "team_match_possession"), ("np_xg", "team_match_np_xg"),
            ("shots", "team_match_np_shots"), ("passes", "team_match_passes")]
    out = [F.col(f"{side}.{src}").alias(f"{side}_{name}") for name, src in cols
           for side in ("home", "away")]
    return sides.select("match_id", F.col("home.competition_name").alias("competition_name"),
                        F.col("home.season_name").alias("season_name"), *out)


def team_results(team_match: DataFrame) -> DataFrame:
    """Both sides of every complete scoreline: one row per (match, team) with
    goals for (``gf``) and against (``ga``)."""
    sides = match_sides(team_match).filter(F.col("away").isNotNull())

    def side_rows(me, other):
        return sides.select(
            "match_id", F.col(f"{me}.match_date").alias("match_date"),
            F.col(f"{me}.competition_name").alias("competition_name"),
            F.col(f"{me}.season_name").alias("season_name"),
            F.col(f"{me}.team_id").alias("team_id"), F.col(f"{other}.team_id").alias("opponent_id"),
            _goals(me).alias("gf"), _goals(other).alias("ga"))

    return side_rows("home", "away").unionByName(side_rows("away", "home"))


def season_table(team_match: DataFrame) -> DataFrame:
    """League tables per (competition, season) from every complete scoreline."""
    rows = team_results(team_match)
    table = rows.groupBy("competition_name", "season_name", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
        F.sum("gf").cast("long").alias("goals_for"),
        F.sum("ga").cast("long").alias("goals_against"))
    table = (table.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
             .withColumn("points", (F.col("won") * 3 + F.col("drawn")).cast("long")))
    w = Window.partitionBy("competition_name", "season_name").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(),
        "team_id")
    return table.withColumn("position", F.row_number().over(w).cast("int"))



FORM_LENGTH = 5


def form_guide(team_match: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Each team's last ``length`` results per (competition, season).

    ``form`` lists the results oldest first as W/D/L letters and
    ``form_points`` scores them 3/1/0 (a result without a score shows as
    ``-`` and scores nothing).  The most recent matches are picked by
    date, then match id; undated matches count as the oldest.  The
    ``row_number() <= length`` filter lets Spark keep only ``length`` rows
    per team and season in each task before the shuffle (window group
    limit), so the window sorts a handful of rows per team whatever the
    season's size.
    """
    rows = team_results(team_match).withColumn(
        "result", F.when(F.col("gf") > F.col("ga"), "W")
        .when(F.col("gf") == F.col("ga"), "D").when(F.col("gf") < F.col("ga"), "L"))
    key = ["competition_name", "season_name", "team_id"]
    latest = Window.partitionBy(*key).orderBy(
        F.col("match_date").desc_nulls_last(), F.col("match_id").desc())
    recent = rows.withColumn("recency", F.row_number().over(latest)).filter(
        F.col("recency") <= length)
    points = (F.when(F.col("result") == "W", 3).when(F.col("result") == "D", 1)
              .otherwise(0))
    grouped = recent.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct(F.col("recency"), F.col("result"))),
                     asc=False).alias("_last"),
        F.count(F.lit(1)).cast("int").alias("matches"),
        F.sum(points).cast("long").alias("form_points"),
        F.max("match_date").alias("last_match_date"))
    return grouped.select(
        *key, "matches",
        F.array_join(F.transform("_last", lambda r: r["result"]), "", "-").alias("form"),
        "form_points", "last_match_date")

# ---------------------------------------------------------- season compare

# Report metrics: label, match column, season column, whether lower is better.
METRICS = [
    ("Goals", "team_actual_goals", None, False),
    ("xG (Non Penalty)", "team_match_np_xg", "team_season_np_xg_pg", False),
    ("xG Conceded", "team_match_np_xg_conceded", "team_season_np_xg_conceded_pg", True),
    ("Shots", "team_match_np_shots", "team_season_np_shots_pg", False),
    ("Touches in Opp. Box", "team_touches_in_opp_box", "team_season_avg_touches_inside_box_90", False),
    ("Crosses into Box", "team_match_crosses_into_box", "team_season_crosses_into_box_pg", False),
    ("Final 3rd Forward Passes", "team_match_f3_forward_passes", None, False),
    ("Possession %", "team_match_possession", "team_season_possession", False),
    ("Passes per Possession", "passes_per_possession", None, False),
    ("PPDA", "team_match_ppda", "team_season_ppda", True),
]
INTEGER_METRICS = {"Goals", "Shots", "Touches in Opp. Box", "Crosses into Box",
                   "Final 3rd Forward Passes"}
PERCENT_METRICS = {"Possession %"}


def _display(value, diff, metric):
    """Display text: '-' for NULL; percentages x100 with 1 dp; integers plain; others 2 dp."""
    def fmt(v, signed):
        sign = "+" if signed else ""
        pct = F.format_string(f"%{sign}.1f%%", F.round(v * 100, 1))
        integer = F.format_string(f"%{sign}d", F.round(v, 0).cast("long"))
        plain = F.format_string(f"%{sign}.2f", F.round(v, 2))
        return (F.when(v.isNull(), F.lit("-"))
                .when(metric.isin(list(PERCENT_METRICS)), pct)
                .when(metric.isin(list(INTEGER_METRICS)), integer)
                .otherwise(plain))
    return F.when(diff.isNull(), fmt(value, False)).otherwise(
        F.concat(fmt(value, False), F.lit(" ("), fmt(diff, True), F.lit(")")))


def compare_to_season(enriched: DataFrame, scores: DataFrame, season: DataFrame,
                      focus_team_id=None) -> DataFrame:
    """One row per (match, team, metric) with season average, difference and verdict."""
    goals = scores.select("match_id", F.col("home_team_id").alias("team_id"),
                          F.col("home_goals").alias("team_actual_goals")).unionByName(
        scores.filter(F.col("away_team_id").isNotNull())
        .select("match_id", F.col("away_team_id").alias("team_id"),
                F.col("away_goals").alias("team_actual_goals")))
    match = enriched.join(goals, TEAM_MATCH_KEY, "left")
    season_cols = [s for _, _, s, _ in METRICS if s]
    joined = match.join(season.select("team_id", "season_name", *season_cols),
                        ["team_id", "season_name"], "left")
    none = F.lit(None).cast("double")
    rows = F.array(*[
        F.struct(F.lit(label).alias("metric"), F.col(m).cast("double").alias("value"),
                 (F.col(s).cast("double") if s else none).alias("season_avg"),
                 F.lit(lower).alias("lower_better"))
        for label, m, s, lower in METRICS])
    long = joined.select("match_id", "team_id", F.inline(rows))
    diff = F.col("value") - F.col("season_avg")
    if focus_team_id is not None:
        diff = F.when(F.col("team_id") == focus_team_id, diff)
    long = long.withColumn("difference", diff)
    d = F.col("difference")
    better = F.when(F.col("lower_better"), d < 0).otherwise(d > 0)
    verdict = (F.when(d.isNull(), F.lit(None).cast("string"))
               .when(F.abs(d) <= 0.001, "same").when(better, "better").otherwise("worse"))
    return long.select("match_id", "team_id", "metric", "value", "season_avg", "difference",
                       verdict.alias("verdict"),
                       _display(F.col("value"), F.col("difference"), F.col("metric")).alias("display"))


# ------------------------------------------------------- delivered data

PARTS = ["team_stats", "player_stats", "events", "lineups"]


def match_data_check(match_list: DataFrame, team_match: DataFrame, player_match: DataFrame, events: DataFrame,
                     lineups: DataFrame) -> DataFrame:
    """What is missing of each match, and whether its statistics and its events agree on the score.

    A part is complete when it covers two teams.  Every source is reduced to
    one row per match and team before the sources meet, so the events are read
    once and hardly anything is shuffled.
    """
    goal = ((F.col("type") == "Shot") & (F.col("shot_outcome") == "Goal")) | (F.col("type") == "Own Goal For")
    # copies of an event have the same place in the file
    scored = F.size(F.collect_set(F.when(goal, F.col("file_seq")))).cast("long")
    own = F.coalesce("team_match_opposition_own_goals", F.lit(0))
    key = TEAM_MATCH_KEY
    sources = {
        "team_stats": team_match.groupBy(*key).agg(F.max(F.col("team_match_goals") + own).alias("stats_goals")),
        "player_stats": player_match.select(*key).distinct(),
        "events": events.groupBy(*key).agg(scored.alias("event_goals")),
        "lineups": lineups.select(*key).distinct(),
    }
    rows = match_list.select("match_id", "match_status", F.lit(True).alias("listing"))
    for part, df in sources.items():
        rows = rows.unionByName(df.withColumn(part, F.lit(True)), allowMissingColumns=True)
    teams = rows.groupBy(*key).agg(
        F.max("match_status").alias("match_status"),
        *[F.coalesce(F.max(p), F.lit(False)).alias(p) for p in ["listing", *PARTS]],
        *[F.coalesce(F.max(g), F.lit(0)).cast("long").alias(g) for g in ("stats_goals", "event_goals")])
    matches = teams.groupBy("match_id").agg(
        F.max("match_status").alias("match_status"), F.max("listing").alias("listing"),
        *[(F.count_if(p) >= 2).alias(p) for p in PARTS],
        F.sum("stats_goals").alias("stats_goals"), F.sum("event_goals").alias("event_goals"),
        F.every(F.col("stats_goals") == F.col("event_goals")).alias("agrees"))
    missing = F.array_compact(F.array(*[F.when(~F.col(p), F.lit(p)) for p in ["listing", *PARTS]]))
    return matches.select(
        "match_id", "match_status", missing.alias("missing"), F.when(F.col("team_stats"), F.col("stats_goals")).alias("stats_goals"),
        F.when(F.col("events"), F.col("event_goals")).alias("event_goals"),
        F.when(F.col("team_stats") & F.col("events"), F.col("agrees")).alias("score_agrees"))


# ------------------------------------------------------------ fixtures

def team_fixtures(match_list: DataFrame, team_id, data_version=None) -> DataFrame:
    """A team's matches numbered by date, kick-off and id."""
    matches = match_list.dropDuplicates(["match_id"]).filter(
        (F.col("home_team_id") == team_id) | (F.col("away_team_id") == team_id))
    if data_version is not None:
        matches = matches.filter(F.col("data_version") == data_version)
    rows = matches.select(
        "match_id", "match_date", "kick_off", "home_team", "away_team",
        (F.col("home_team_id") == team_id).alias("is_home"), "competition_name", "season_name")
    numbered = number_rows(rows, ["match_date", "kick_off", "match_id"], "fixture_no")
    return numbered.select("fixture_no", "match_id", "match_date", "home_team", "away_team",
                           "is_home", "competition_name", "season_name")


def label_sides(player_match: DataFrame, focus_team_id) -> DataFrame:
    """Player rows of the focus team's matches tagged own or opponent, with the opponent's name."""
    matches = player_match.filter(F.col("team_id") == focus_team_id).select("match_id").distinct()
    rows = player_match.join(matches, "match_id", "left_semi")
    opponent = (rows.filter(F.col("team_id") != focus_team_id).groupBy("match_id")
                .agg(F.max("team_name").alias("opponent_team")))
    return (rows.join(opponent, "match_id", "left")
            .select("match_id", "team_id", "player_id", "player_name",
                    F.when(F.col("team_id") == focus_team_id, "own").otherwise("opponent")
                    .alias("side"), "opponent_team"))


def select_matches(match_list: DataFrame, focus_team_id, data_version=None) -> DataFrame:
    """Distinct matches where the focus team is home or away (optionally one data version)."""
    matches = match_list.filter((F.col("home_team_id") == focus_team_id)
                                | (F.col("away_team_id") == focus_team_id))
    if data_version is not None:
        matches = matches.filter(F.col("data_version") == data_version)
    return matches.dropDuplicates(["match_id"])
