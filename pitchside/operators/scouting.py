"""Scouting views and queries over the warehouse tables.

Each function takes the players and/or competitions table and returns a
DataFrame.  Filters are plain column predicates, so when the tables are
stored as Parquet they reach the scan; top-k lists use Spark's bounded
top-k operator and whole ordered lists use ``number_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pitchside.functions.ordering import number_rows, top_k


def _desc(c):
    return F.col(c).desc_nulls_last()


def _asc(c):
    return F.col(c).asc_nulls_last()


# --------------------------------------------------------------- views

def active_competitions(competitions: DataFrame) -> DataFrame:
    """Active competitions with team counts, strongest first."""
    active = competitions.filter(F.col("is_active")).select(
        "source_competition_id", "competition_name", "country_name", "division_level",
        "avg_team_rating", "avg_starter_rating", "team_count")
    return number_rows(active, [_desc("avg_team_rating"), _asc("division_level"),
                                "source_competition_id"], "list_order")


def age_in_years(birth_date, as_of) -> "F.Column":
    """Completed years from ``birth_date`` to the ``as_of`` date."""
    return F.expr(f"timestampdiff(YEAR, {birth_date}, DATE'{as_of}')").cast("int")


def available_players(players: DataFrame, competitions: DataFrame,
                      as_of: str = "2026-01-08", ordered: bool = True) -> DataFrame:
    """Active players offered for sale or loan, with age and competition strength."""
    comp = competitions.select("competition_id", F.col("avg_team_rating").alias("competition_rating"))
    offered = (players.filter(F.col("is_active") & (F.coalesce("available_sale", F.lit(False))
                                                    | F.coalesce("available_loan", F.lit(False))))
               .join(comp, "competition_id", "left")
               .select("source_player_id", "name", age_in_years("birth_date", as_of).alias("age"),
                       "first_position", "current_team", "competition", "rating", "potential",
                       "xtv", "available_sale", "available_loan", "competition_rating"))
    if not ordered:
        return offered
    return number_rows(offered, [_desc("rating"), "source_player_id"], "list_order")


def competition_rankings(competitions: DataFrame) -> DataFrame:
    """Division rank by strength and country tier by division level."""
    rated = competitions.filter(F.col("is_active") & F.col("avg_team_rating").isNotNull())
    by_division = Window.partitionBy("division_level").orderBy(F.col("avg_team_rating").desc())
    by_country = Window.partitionBy("country_name").orderBy(_asc("division_level"))
    return rated.select(
        "source_competition_id", "competition_name", "country_name", "division_level",
        "avg_team_rating",
        F.rank().over(by_division).cast("int").alias("division_rank"),
        F.rank().over(by_country).cast("int").alias("country_tier"))


def target_players(players: DataFrame, rating_low=70, rating_high=80, min_potential=80,
                   max_xtv=10_000_000) -> DataFrame:
    return players.filter(
        F.col("rating").between(rating_low, rating_high)
        & (F.col("potential") > min_potential) & (F.col("xtv") < max_xtv)).select(
        "source_player_id", "name", "first_position", "current_team", "rating", "potential", "xtv")


# -------------------------------------------------------------- queries

def top_players(players: DataFrame, position=None, min_rating=None, k=20) -> DataFrame:
    df = players
    if position is not None:
        df = df.filter(F.col("first_position") == position)
    if min_rating is not None:
        df = df.filter(F.col("rating") > min_rating)
    df = df.select("source_player_id", "name", "first_position", "current_team", "rating")
    ranked = top_k(df, [_desc("rating"), "source_player_id"], k)
    return ranked.select("rank", *df.columns)


def top_prospects(players: DataFrame, gap=5, min_rating=70, k=20) -> DataFrame:
    df = (players.filter((F.col("potential") > F.col("rating") + gap) & (F.col("rating") > min_rating))
          .select("source_player_id", "name", "rating", "potential",
                  (F.col("potential") - F.col("rating")).cast("decimal(5,1)").alias("growth")))
    ranked = top_k(df, [F.col("growth").desc(), F.col("rating").desc(), "source_player_id"], k)
    return ranked.select("rank", *df.columns)


def rising_value(players: DataFrame, min_change=50, min_rating=65, k=20) -> DataFrame:
    df = players.filter(F.col("xtv_change_12m_perc") > min_change)
    if min_rating is not None:
        df = df.filter(F.col("rating") > min_rating)
    df = df.select("source_player_id", "name", "rating", "xtv", "xtv_change_12m_perc")
    ranked = top_k(df, [F.col("xtv_change_12m_perc").desc(), _desc("rating"), "source_player_id"], k)
    return ranked.select("rank", *df.columns)


def permit_eligible(players: DataFrame, min_rating=75) -> DataFrame:
    df = players.filter(F.col("gbe_result") == "Pass")
    if min_rating is not None:
        df = df.filter(F.col("rating") > min_rating)
    df = df.select("source_player_id", "name", "gbe_score", "gbe_result", "rating")
    return number_rows(df, [_desc("rating"), "source_player_id"], "list_order")


def top_permit_scores(players: DataFrame, k=10) -> DataFrame:
    df = players.filter(F.col("gbe_score").isNotNull()).select(
        "source_player_id", "name", "gbe_score", "gbe_result", "rating")
    ranked = top_k(df, [F.col("gbe_score").desc(), "source_player_id"], k)
    return ranked.select("rank", *df.columns)


def players_for_sale(players: DataFrame, max_xtv=5_000_000, min_rating=70,
                     max_division=None) -> DataFrame:
    df = players.filter(F.coalesce(F.col("available_sale"), F.lit(False)))
    if max_xtv is not None:
        df = df.filter(F.col("xtv") < max_xtv)
    if min_rating is not None:
        df = df.filter(F.col("rating") > min_rating)
    if max_division is not None:
        df = df.filter(F.col("division_level") <= max_division)
    df = df.select("source_player_id", "name", "current_team", "division_level", "rating", "xtv")
    return number_rows(df, [_desc("rating"), "source_player_id"], "list_order")


def top_available(available: DataFrame, position=None, min_rating=75, k=20) -> DataFrame:
    df = available.filter(F.col("rating") >= min_rating)
    if position is not None:
        df = df.filter(F.col("first_position") == position)
    df = df.select("source_player_id", "name", "age", "first_position", "rating",
                   "competition_rating")
    ranked = top_k(df, [F.col("rating").desc(), "source_player_id"], k)
    return ranked.select("rank", *df.columns)


def players_in_top_divisions(players: DataFrame, competitions: DataFrame, max_division=3,
                             position=None, k=None) -> DataFrame:
    comp = (competitions.filter(F.col("division_level") <= max_division)
            .select("competition_id", "competition_name", "division_level"))
    df = players.filter(F.col("rating").isNotNull())
    if position is not None:
        df = df.filter(F.col("first_position") == position)
    df = (df.drop("division_level").join(comp, "competition_id")
          .select("source_player_id", "name", "first_position", "rating", "competition_name",
                  "division_level"))
    ranked = top_k(df, ["division_level", F.col("rating").desc(), "source_player_id"], k,
                   "list_order")
    return ranked.select("list_order", *df.columns)


def career_moves(players: DataFrame, min_moves=5, k=20) -> DataFrame:
    df = players.withColumn("moves", F.json_array_length("team_history"))
    df = df.filter(F.col("moves").isNotNull())
    if min_moves is not None:
        df = df.filter(F.col("moves") > min_moves)
    df = df.select("source_player_id", "name", "rating", "moves")
    ranked = top_k(df, [F.col("moves").desc(), _desc("rating"), "source_player_id"], k)
    return ranked.select("rank", *df.columns)


def value_history_depth(players: DataFrame, k=5) -> DataFrame:
    df = players.filter(F.col("xtv").isNotNull()).select(
        "source_player_id", "name", "xtv", F.json_array_length("xtv_history").alias("points"))
    ranked = top_k(df, [F.col("xtv").desc(), "source_player_id"], k)
    return ranked.select("rank", *df.columns)


def _json_kind(variant, path):
    """JSON type of the value at ``path`` ('STRING', 'BIGINT', 'DOUBLE', ...), NULL when absent."""
    return F.expr(f"schema_of_variant(try_variant_get({variant}, '{path}', 'variant'))")


def transfer_history_rows(players: DataFrame) -> DataFrame:
    """One row per element of each player's JSON team history.

    A field is NULL when it is missing or holds a JSON value of another type.
    """
    elements = F.from_json("team_history", "array<string>")
    rows = (players.select("source_player_id", F.posexplode(elements).alias("spell_index", "e"))
            .withColumn("v", F.try_parse_json("e")))
    integral = ["BIGINT", "INT", "SMALLINT", "TINYINT"]

    def field(path, kinds, target):
        return F.when(_json_kind("v", path).isin(kinds),
                      F.expr(f"try_variant_get(v, '{path}', '{target}')"))

    return rows.select(
        "source_player_id", F.col("spell_index").cast("int"),
        field("$.team_id", integral, "bigint").alias("team_id"),
        field("$.team", ["STRING"], "string").alias("team"),
        F.try_to_date(field("$.joined", ["STRING"], "string"), "yyyy-MM-dd").alias("joined"),
        field("$.fee", integral, "bigint").alias("fee"))


def club_transfer_balance(spells: DataFrame) -> DataFrame:
    """Arrivals, departures and fees per club, from one row per player and club spell.

    Each move is booked twice: the club joined gains an arrival and pays, the
    club left gains a departure and is paid.  A player's first spell is an
    arrival without a departure; a spell at the club of the one before is no
    move.  Over all clubs, arrivals less departures is the number of players.
    """
    w = Window.partitionBy("source_player_id").orderBy("joined", "spell_index")
    dated = spells.filter("team_id is not null and joined is not null").withColumn("left_id", F.lag("team_id").over(w))
    moves = F.col("left_id").isNull() | (F.col("left_id") != F.col("team_id"))
    fee = F.when(moves, F.coalesce("fee", F.lit(0))).otherwise(F.lit(0))
    one, zero = moves.cast("long"), F.lit(0).cast("long")
    booked = F.array(
        F.struct("team_id", "team", one.alias("arrivals"), zero.alias("departures"), fee.alias("fees_paid"),
                 zero.alias("fees_received")),
        F.struct(F.col("left_id").alias("team_id"), F.lit(None).cast("string").alias("team"), zero.alias("arrivals"),
                 one.alias("departures"), zero.alias("fees_paid"), fee.alias("fees_received")))
    sums = ["arrivals", "departures", "fees_paid", "fees_received"]
    return (dated.select(F.inline(booked)).filter("team_id is not null")
            .groupBy("team_id").agg(F.max("team").alias("team"), *[F.sum(c).alias(c) for c in sums])
            .withColumn("net_spend", F.col("fees_paid") - F.col("fees_received")))


NUMBER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]


def xtv_history_points(players: DataFrame) -> DataFrame:
    """Each player's value history as a dated series with the change to the previous point.

    Elements without a yyyy-MM-dd ``date`` text are skipped; ``value`` is
    NULL unless it is a JSON number.
    """
    elements = F.from_json("xtv_history", "array<string>")
    rows = (players.select("source_player_id", F.posexplode(elements).alias("point_index", "e"))
            .withColumn("v", F.try_parse_json("e")))
    kind = _json_kind("v", "$.value")
    date_text = F.when(_json_kind("v", "$.date") == "STRING",
                       F.expr("try_variant_get(v, '$.date', 'string')"))
    points = rows.select(
        "source_player_id", F.col("point_index").cast("int"),
        F.try_to_date(date_text, "yyyy-MM-dd").alias("point_date"),
        F.when(kind.isin(NUMBER_KINDS) | kind.startswith("DECIMAL"),
               F.expr("try_variant_get(v, '$.value', 'double')")).alias("value"),
    ).filter(F.col("point_date").isNotNull())
    w = Window.partitionBy("source_player_id").orderBy("point_date", "point_index")
    return points.withColumn("change", F.col("value") - F.lag("value").over(w))


def players_by_history_team(players: DataFrame, team_id=10500) -> DataFrame:
    """Players whose JSON team history holds the club, with the number of spells."""
    # elements may be of mixed kinds, so each is read on its own; a lone object is not a history
    elements = F.when(F.json_array_length("team_history") > 0, F.from_json("team_history", "array<string>"))
    spells = F.filter(elements, lambda e: F.from_json(e, "team_id double")["team_id"] == float(team_id))
    counted = players.select("source_player_id", "name", "current_team", F.size(spells).alias("spells"))
    return counted.filter(F.col("spells") >= 1).withColumn("spells", F.col("spells").cast("int"))


def club_changes(history: DataFrame, players: DataFrame) -> DataFrame:
    moves = (history.filter(F.col("change_type") == "club_change")
             .join(players.select("source_player_id", "name"), "source_player_id")
             .select("source_player_id", "name",
                     F.get_json_object("old_value", "$.current_club").alias("old_club"),
                     F.get_json_object("new_value", "$.current_club").alias("new_club"),
                     "changed_at", "sync_run"))
    return number_rows(moves, [F.col("changed_at").desc_nulls_last(), "source_player_id",
                               F.col("sync_run").desc()], "list_order")


def top_competitions(competitions: DataFrame, k=20) -> DataFrame:
    df = competitions.filter(F.col("avg_team_rating").isNotNull()).select(
        "source_competition_id", "competition_name", "country_name", "division_level",
        "avg_team_rating")
    ranked = top_k(df, [F.col("avg_team_rating").desc(), "source_competition_id"], k)
    return ranked.select("rank", *df.columns)


def lookup(df: DataFrame, **equals) -> DataFrame:
    """Rows where every named column equals its value, or is in it when a list is given.

    The predicates are plain comparisons, so on a Parquet table they are
    pushed into the scan.  With no condition every row is returned.
    """
    for column, value in equals.items():
        if value is None:
            continue
        if isinstance(value, (list, tuple, set)):
            df = df.filter(F.col(column).isin(list(value)))
        else:
            df = df.filter(F.col(column) == value)
    return df


def player_lookup(players: DataFrame, source_player_ids=None, position="CB",
                  source_competition_id=None) -> DataFrame:
    df = players
    if source_player_ids is not None:
        df = df.filter(F.col("source_player_id").isin(list(source_player_ids)))
    if position is not None:
        df = df.filter(F.col("first_position") == position)
    if source_competition_id is not None:
        df = df.filter(F.col("source_competition_id") == source_competition_id)
    return df.select("source_player_id", "name", "first_position", "source_competition_id",
                     "rating")


def search_player_names(players: DataFrame, query: str = "van der") -> DataFrame:
    """Players whose name holds every word of ``query`` as a whole word, ignoring case."""
    def words(text):
        # split first: lower-casing can turn one letter into a letter and a mark
        return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)"), 1), F.lower)

    wanted, own = words(F.lit(query or "")), words(F.col("name"))
    return (players.filter((F.size(wanted) > 0) & (F.size(F.array_except(wanted, own)) == 0))
            .select("source_player_id", "name"))


def filter_json(df: DataFrame, column: str, path: str, value) -> DataFrame:
    """Rows where a JSON path, or that path in any element of a JSON array, equals ``value``."""
    direct = F.get_json_object(column, f"$.{path}") == str(value)
    elements = F.from_json(column, "array<string>")
    inside = F.exists(elements, lambda e: F.get_json_object(e, f"$.{path}") == str(value))
    return df.filter(F.coalesce(direct, F.lit(False)) | F.coalesce(inside, F.lit(False)))
