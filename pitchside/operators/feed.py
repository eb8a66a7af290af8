"""Scouting feed: scope, normalisation and quarantine.

The player feed lands page by page; each run stops being trustworthy at its
first page that is not ``ok``.  These operators decide which records count,
type them into the warehouse layout and list the warehouse rules each record
breaks.  Feed order is (sync_run, page_offset, page_pos) and is carried as
columns, never as an implicit row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pitchside.functions.columns import (
    bad_feed_date, blank_to_null, feed_date, json_array_size, json_or_null,
    json_string_or_array, out_of_range, position_full_name, rule_list, to_decimal, too_long)

FEED_ORDER = ["sync_run", "page_offset", "page_pos"]
COMPETITION_ORDER = ["feed_run", "array_pos"]

PLAYER_VENDOR_FIELDS = [
    "source_player_id", "alt_player_id", "name", "birth_date", "current_team_id", "current_team",
    "parent_team_id", "parent_team", "team_history", "source_competition_id", "competition",
    "division_level", "country", "nationality1", "nationality2", "first_position",
    "second_position", "playing_style", "preferred_foot", "contract_expiry", "agency",
    "agency_verified", "estimated_salary", "recent_minutes_perc", "gbe_score", "gbe_result", "xtv",
    "xtv_change_6m_perc", "xtv_change_12m_perc", "xtv_history", "base_value",
    "base_value_history", "rating", "potential", "available_sale", "available_asking_price",
    "available_sell_on", "available_loan", "available_monthly_loan_fee", "available_currency",
]


# ---------------------------------------------------------------- player feed

def page_cuts(feed_pages: DataFrame) -> DataFrame:
    """Per run, the lowest offset of a page whose status is not ``ok``."""
    return (feed_pages.filter(F.col("status") != "ok")
            .groupBy("sync_run").agg(F.min("page_offset").alias("cut_offset")))


def player_feed_scope(player_feed: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """Player records that count: before their run's first failed or empty page.

    Copies of a record (equal feed position) collapse to one.  Adds
    ``ingest_seq`` = page_offset + page_pos.
    """
    records = player_feed.dropDuplicates(FEED_ORDER)
    return (records.join(page_cuts(feed_pages), "sync_run", "left")
            .filter(F.col("cut_offset").isNull() | (F.col("page_offset") < F.col("cut_offset")))
            .drop("cut_offset")
            .withColumn("ingest_seq", F.col("page_offset") + F.col("page_pos")))


def player_rules() -> list:
    """Warehouse rules for player records, in reporting order."""
    c = F.col
    text_too_long = (
        too_long("current_team", 255) | too_long("parent_team", 255)
        | too_long("competition", 255) | too_long("agency", 255)
        | too_long("country", 100) | too_long("nationality1", 100) | too_long("nationality2", 100)
        | too_long("first_position", 50) | too_long("second_position", 50)
        | too_long("preferred_foot", 50) | too_long("gbe_result", 50)
        | too_long("estimated_salary", 50) | too_long("playing_style", 100)
        | too_long("available_currency", 10))

    def at_least(name, limit):
        return F.coalesce(F.abs(c(name)) >= limit, F.lit(False))

    return [
        ("missing_id", c("source_player_id").isNull()),
        ("name_too_long", too_long("name", 255)),
        ("text_too_long", text_too_long),
        ("bad_birth_date", bad_feed_date("birth_date")),
        ("bad_contract_expiry", bad_feed_date("contract_expiry")),
        ("rating_range", out_of_range("rating", 0, 100)),
        ("potential_range", out_of_range("potential", 0, 100)),
        ("gbe_score_range", out_of_range("gbe_score", 0, 100)),
        ("value_overflow", at_least("xtv_change_6m_perc", 10000) | at_least("xtv_change_12m_perc", 10000)
         | at_least("recent_minutes_perc", 1000) | at_least("available_sell_on", 1000)),
    ]


def check_players(scope: DataFrame) -> DataFrame:
    """Scope records with ``errors``: the rules each breaks (empty when none)."""
    return scope.withColumn("errors", rule_list(player_rules()))


def rejected_players(scope: DataFrame) -> DataFrame:
    checked = check_players(scope)
    return (checked.filter(F.size("errors") > 0)
            .select(*FEED_ORDER, "source_player_id", "errors"))


def accepted_players(scope: DataFrame) -> DataFrame:
    """Scope records that break no warehouse rule."""
    checked = check_players(scope)
    return checked.filter(F.size("errors") == 0).drop("errors")


def normalize_players(records: DataFrame) -> DataFrame:
    """Type feed records into the warehouse layout; nothing is rejected here.

    Keeps the feed position, ``ingest_seq``, ``fetched_at`` and, when the
    records were checked, their ``errors``.
    """
    c = F.col
    first = blank_to_null("first_position")
    second = blank_to_null("second_position")
    verified = F.when(c("agency_verified").isNull(), F.lit(None).cast("boolean")) \
        .otherwise(F.lower(c("agency_verified")) == "true")
    return records.select(
        *FEED_ORDER, "ingest_seq", "fetched_at",
        "source_player_id", "alt_player_id", "name",
        feed_date("birth_date").alias("birth_date"),
        "current_team_id", "current_team", "parent_team_id", "parent_team",
        json_or_null("team_history").alias("team_history"),
        "source_competition_id", "competition", "division_level", "country",
        "nationality1", "nationality2",
        first.alias("first_position"), position_full_name(first).alias("first_position_full"),
        second.alias("second_position"), position_full_name(second).alias("second_position_full"),
        "playing_style", "preferred_foot",
        feed_date("contract_expiry").alias("contract_expiry"),
        "agency", verified.alias("agency_verified"), "estimated_salary",
        to_decimal("recent_minutes_perc", 5, 2).alias("recent_minutes_perc"),
        "gbe_score", "gbe_result",
        to_decimal("xtv", 15, 2).alias("xtv"),
        to_decimal("xtv_change_6m_perc", 6, 2).alias("xtv_change_6m_perc"),
        to_decimal("xtv_change_12m_perc", 6, 2).alias("xtv_change_12m_perc"),
        json_or_null("xtv_history").alias("xtv_history"),
        to_decimal("base_value", 15, 2).alias("base_value"),
        json_or_null("base_value_history").alias("base_value_history"),
        to_decimal("rating", 4, 1).alias("rating"),
        to_decimal("potential", 4, 1).alias("potential"),
        "available_sale",
        to_decimal("available_asking_price", 15, 2).alias("available_asking_price"),
        to_decimal("available_sell_on", 5, 2).alias("available_sell_on"),
        "available_loan",
        to_decimal("available_monthly_loan_fee", 15, 2).alias("available_monthly_loan_fee"),
        "available_currency",
        *(["errors"] if "errors" in records.columns else []),
    )


def feed_reconciliation(player_feed: DataFrame, feed_pages: DataFrame) -> DataFrame:
    """What became of every record of every landed page, per (sync_run, page_offset).

    A landed record is out of scope, rejected, superseded by a later record of
    its player, or stored.  ``missing`` is what the page announced beyond that.
    The rules are checked where the feed is read, so only keys are shuffled.
    """
    page = ["sync_run", "page_offset"]
    cut = F.coalesce(F.col("page_offset") >= F.col("cut_offset"), F.lit(False))
    records = (player_feed.join(page_cuts(feed_pages), "sync_run", "left")
               .withColumn("errors", rule_list(player_rules()))
               .select(*FEED_ORDER, "source_player_id", F.when(cut, "out_of_scope").when(F.size("errors") > 0, "rejected")
                       .otherwise("accepted").alias("fate")))
    fates = (records.groupBy(*FEED_ORDER).agg(F.count(F.lit(1)).alias("copies"), F.first("fate").alias("fate"))
             .groupBy(*page).agg(F.count(F.lit(1)).alias("landed"), (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
                                 *[F.count_if(F.col("fate") == f).alias(f) for f in ("out_of_scope", "rejected", "accepted")]))
    stored = (records.filter("fate = 'accepted'").groupBy("source_player_id").agg(F.max(F.struct(*FEED_ORDER)).alias("last"))
              .groupBy("last.sync_run", "last.page_offset").agg(F.count(F.lit(1)).alias("stored")))
    pages = feed_pages.dropDuplicates(page).select(*page, "status", "record_count")

    def number(c):
        return F.coalesce(F.col(c), F.lit(0))

    return pages.join(fates, page, "full").join(stored, page, "left").select(
        *page, "status", "record_count", *[number(c).alias(c) for c in ("landed", "repeats", "out_of_scope", "rejected")],
        (number("accepted") - number("stored")).alias("superseded"), number("stored").alias("stored"),
        (F.col("record_count") - number("landed")).alias("missing"))


def first_seen_players(scope: DataFrame) -> DataFrame:
    """The first record in feed order per player, as the legacy export keeps it.

    A record without an id is identified by all its vendor fields, so only
    exact copies collapse.
    """
    identity = F.coalesce(
        F.col("source_player_id").cast("string"),
        F.concat(F.lit("#"), F.sha2(F.to_json(F.struct(*PLAYER_VENDOR_FIELDS),
                                              {"ignoreNullFields": "false"}), 256)))
    payload = [c for c in scope.columns if c not in FEED_ORDER]
    first = (scope.withColumn("_identity", identity)
             .groupBy("_identity")
             .agg(F.min(F.struct(*[F.col(c) for c in FEED_ORDER + payload])).alias("r")))
    return first.select("r.*")


def test_ingest_sample(scope: DataFrame, max_records: int | None = 100) -> DataFrame:
    """The first ``max_records`` accepted records in feed order, numbered from 1."""
    from pitchside.functions.ordering import top_k
    accepted = normalize_players(accepted_players(scope))
    limit = max_records if max_records else None
    return top_k(accepted, FEED_ORDER, limit, "ingest_rank")


# ----------------------------------------------------------- competition feed

def decode_team_list(teams) -> "F.Column":
    """The team array as JSON text when it is a non-empty array, directly or
    inside a JSON string; NULL otherwise."""
    inner = json_or_null(json_string_or_array(teams))
    return F.when(F.coalesce(json_array_size(inner), F.lit(0)) >= 1, inner)


def normalize_competitions(feed: DataFrame) -> DataFrame:
    """Type competition records into the warehouse layout; nothing is rejected."""
    teams_data = decode_team_list("teams")
    return feed.select(
        "feed_run", "array_pos", "landed_at", "source_competition_id", "competition_name",
        "source_country_id", "country_name", "division_level",
        teams_data.alias("teams_data"),
        json_array_size(teams_data).alias("team_count"),
        to_decimal("avg_team_rating", 10, 2).alias("avg_team_rating"),
        to_decimal("avg_starter_rating", 10, 2).alias("avg_starter_rating"),
    )


def competition_rules() -> list:
    c = F.col
    return [
        ("missing_id", c("source_competition_id").isNull()),
        ("missing_name", c("competition_name").isNull()),
        ("name_too_long", too_long("competition_name", 255)),
        ("country_name_too_long", too_long("country_name", 100)),
        ("division_range", out_of_range("division_level", 1, 10)),
    ]


def check_competitions(feed: DataFrame) -> DataFrame:
    return feed.withColumn("errors", rule_list(competition_rules()))


def rejected_competitions(feed: DataFrame) -> DataFrame:
    return (check_competitions(feed).filter(F.size("errors") > 0)
            .select(*COMPETITION_ORDER, "source_competition_id", "errors"))


def accepted_competitions(feed: DataFrame) -> DataFrame:
    return check_competitions(feed).filter(F.size("errors") == 0).drop("errors")
