"""Readers for feeds as they land from the vendors: CSV folders and JSON pages.

* ``read_match_tables``: ``<root>/<yyyy-MM-dd>/<table>.csv`` files whose
  headers drift between folders.  Files are grouped by header and each group
  is read on its own, then the groups are unioned by column name, so a
  column never picks up another column's values.  The folder date becomes
  ``match_date`` and unnamed index columns are dropped.
* ``read_event_files``: per-match event CSVs; ``file_seq`` is the row's
  position in its file.
* ``read_season_stats``: a preferred file, else the first fallback match,
  else an empty table.
* ``read_competition_arrays``: JSON array files of competitions, one row per
  element with its position.
* ``read_player_pages``: landed pages of player records, laid out as
  ``<root>/sync_run=<r>/page_offset=<o>/<file>``; each page becomes its records
  and a page status row (``ok``, ``empty`` or ``error`` with the body).

Per-file work (header, position in file, a page's array) is bounded by one
file; everything else is ordinary distributed scans and unions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pitchside.sources.schemas import FEED_PAGES, PLAYER_FEED

FOLDER_DATE = r"/(\d{4}-\d{2}-\d{2})/[^/]+$"
UNNAMED = r"^(_c\d+|Unnamed.*|unnamed.*|)$"

# Vendor field names of a player record and the landed column each one fills.
PLAYER_FIELDS = {
    "TR_ID": "source_player_id", "wyscout_id": "alt_player_id", "Name": "name",
    "BirthDate": "birth_date", "CurrentTeamId": "current_team_id", "CurrentTeam": "current_team",
    "ParentTeamId": "parent_team_id", "ParentTeam": "parent_team", "TeamHistory": "team_history",
    "CompetitionId": "source_competition_id", "Competition": "competition",
    "DivisionLevel": "division_level", "Country": "country", "Nationality1": "nationality1",
    "Nationality2": "nationality2", "FirstPosition": "first_position",
    "SecondPosition": "second_position", "PlayingStyle": "playing_style",
    "PreferredFoot": "preferred_foot", "ContractExpiry": "contract_expiry", "Agency": "agency",
    "AgencyVerified": "agency_verified", "EstimatedSalary": "estimated_salary",
    "CurrentClubRecentMinsPerc": "recent_minutes_perc", "GBEScore": "gbe_score",
    "GBEResult": "gbe_result", "xTV": "xtv", "xTVChange6mPerc": "xtv_change_6m_perc",
    "xTVChange12mPerc": "xtv_change_12m_perc", "xTVHistory": "xtv_history",
    "BaseValue": "base_value", "BaseValueHistory": "base_value_history", "Rating": "rating",
    "Potential": "potential", "AvailableSale": "available_sale",
    "AvailableAskingPrice": "available_asking_price", "AvailableSellOn": "available_sell_on",
    "AvailableLoan": "available_loan", "AvailableMonthlyLoanFee": "available_monthly_loan_fee",
    "AvailableCurrency": "available_currency",
}

# Vendor field names of a competition record and the landed column each one fills.
COMPETITION_FIELDS = {
    "Id": "source_competition_id", "CompetitionName": "competition_name",
    "CountryId": "source_country_id", "Country": "country_name",
    "DivisionLevel": "division_level", "Teams": "teams", "AvgTeamRating": "avg_team_rating",
    "AvgStarterRating": "avg_starter_rating",
}


def _landed_types(ddl: str) -> dict[str, str]:
    from pyspark.sql.types import _parse_datatype_string
    return {f.name: f.dataType.simpleString() for f in _parse_datatype_string(ddl).fields}


def _vendor_schema(fields: dict[str, str]) -> str:
    # every vendor field is read as text first: a number may arrive quoted and a
    # history may arrive as an array or as a string holding one
    return ", ".join(f"`{vendor}` STRING" for vendor in fields)


def _typed(text, target: str):
    if target == "boolean":
        lowered = F.lower(F.trim(text))
        return F.when(lowered == "true", True).when(lowered == "false", False)
    if target in ("int", "bigint"):
        return F.coalesce(text.try_cast(target), text.try_cast("double").try_cast(target))
    if target == "string":
        return text
    return text.try_cast(target)


# ------------------------------------------------------------------ CSV

def _file_headers(spark: SparkSession, pattern: str) -> DataFrame:
    """(file, header line) for every file matching ``pattern``.

    Lines of a file's first split keep their order inside the scan, so the
    line with the smallest generated id among them is the header.
    """
    lines = spark.read.text(pattern).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"), "value")
    return (lines.filter(F.col("block") == 0).groupBy("file")
            .agg(F.min_by("value", "pos").alias("header")))


def read_match_tables(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """All ``<root>/*/<table>.csv`` files as one table, aligned by column name."""
    pattern = f"{root.rstrip('/')}/*/{table}.csv"
    from pyspark.errors import AnalysisException
    try:
        # one header line per file: listing metadata, small enough to collect
        headers = _file_headers(spark, pattern).collect()
    except AnalysisException:
        return None
    groups: dict[str, list[str]] = {}
    for row in headers:
        groups.setdefault(row["header"], []).append(row["file"])
    parts = []
    for files in groups.values():
        part = (spark.read.option("header", True).option("inferSchema", True)
                .option("escape", '"').option("multiLine", True).csv(sorted(files)))
        part = part.drop(*[c for c in part.columns if _is_unnamed(c)])
        folder_date = F.regexp_extract(F.col("_metadata.file_path"), FOLDER_DATE, 1)
        parts.append(part.withColumn("match_date", F.to_date(folder_date, "yyyy-MM-dd")))
    if not parts:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _is_unnamed(name: str) -> bool:
    import re
    return re.match(UNNAMED, name) is not None


def read_event_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Event CSVs with ``file_seq``, each row's 1-based position in its file.

    Rows keep their file order inside the scan, so numbering them per file by
    the generated row id gives the position.  A file holds one match.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
           .csv(pattern)
           .withColumn("_file", F.col("_metadata.file_path"))
           .withColumn("_block", F.col("_metadata.file_block_start"))
           .withColumn("_pos", F.monotonically_increasing_id()))
    raw = raw.drop(*[c for c in raw.columns if _is_unnamed(c)])
    seq = F.row_number().over(Window.partitionBy("_file").orderBy("_block", "_pos"))
    return raw.withColumn("file_seq", seq.cast("int")).drop("_pos", "_block")


def read_season_stats(spark: SparkSession, path: str, fallback_pattern: str | None,
                      schema: str) -> DataFrame:
    """The preferred season file, else the first file matching the fallback, else empty."""
    from pyspark.errors import AnalysisException

    def attempt(p):
        try:
            df = spark.read.option("header", True).schema(schema).csv(p)
            df.limit(0).collect()
            return df
        except AnalysisException:
            return None

    found = attempt(path)
    if found is None and fallback_pattern:
        try:
            files = sorted(r["f"] for r in spark.read.text(fallback_pattern)
                           .select(F.col("_metadata.file_path").alias("f")).distinct().collect())
        except AnalysisException:
            files = []
        found = attempt(files[0]) if files else None
    return found if found is not None else spark.createDataFrame([], schema)


# ----------------------------------------------------------------- JSON

def read_competition_arrays(spark: SparkSession, pattern: str, feed_run: int) -> DataFrame:
    """JSON array files of competitions as landed ``competition_feed`` rows.

    ``array_pos`` is the element's position; ``landed_at`` the file's
    modification time.  Files are ordered by path, positions continue across
    them.
    """
    landed = _landed_types("feed_run INT, landed_at TIMESTAMP, array_pos INT, "
                           "source_competition_id BIGINT, competition_name STRING, "
                           "source_country_id BIGINT, country_name STRING, division_level INT, "
                           "teams STRING, avg_team_rating DOUBLE, avg_starter_rating DOUBLE")
    files = (spark.read.option("wholetext", True).text(pattern)
             .select(F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_modification_time").alias("landed_at"),
                     F.from_json("value", "array<string>").alias("items")))
    elements = files.select("file", "landed_at", F.posexplode("items").alias("pos", "item"))
    # one row per file: positions continue across the files of a landing
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    counts = (files.select("file", F.size("items").alias("n"))
              .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))))
    parsed = (elements.join(counts.select("file", "start"), "file")
              .withColumn("v", F.from_json("item", _vendor_schema(COMPETITION_FIELDS))))
    return parsed.select(
        F.lit(feed_run).cast("int").alias("feed_run"), "landed_at",
        (F.col("start") + F.col("pos")).cast("int").alias("array_pos"),
        *[_typed(F.col(f"v.`{vendor}`"), landed[col]).alias(col)
          for vendor, col in COMPETITION_FIELDS.items()])


def read_player_pages(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Landed player pages as (player_feed rows, feed_pages rows).

    A page whose body is a JSON array contributes one record per element
    (``page_pos`` its position) and status ``ok``, or ``empty`` when the
    array has no element; any other body is an ``error`` page carrying the
    body.  ``fetched_at`` / ``landed_at`` is the page file's modification
    time.
    """
    landed = _landed_types(PLAYER_FEED)
    pages = (spark.read.option("wholetext", True).option("basePath", root).text(root)
             .select(F.col("sync_run").cast("int").alias("sync_run"),
                     F.col("page_offset").cast("bigint").alias("page_offset"),
                     F.col("_metadata.file_modification_time").alias("landed_at"),
                     "value", F.from_json("value", "array<string>").alias("items")))
    status = (F.when(F.col("items").isNull(), "error")
              .when(F.size("items") == 0, "empty").otherwise("ok"))
    page_rows = pages.select(
        "sync_run", "page_offset", status.alias("status"),
        F.when(F.col("items").isNotNull(), F.size("items")).cast("int").alias("record_count"),
        "landed_at", F.when(F.col("items").isNull(), F.col("value")).alias("error_body"))
    records = (pages.select("sync_run", "page_offset", F.col("landed_at").alias("fetched_at"),
                            F.posexplode("items").alias("page_pos", "item"))
               .withColumn("v", F.from_json("item", _vendor_schema(PLAYER_FIELDS))))
    record_rows = records.select(
        "sync_run", "page_offset", F.col("page_pos").cast("int"), "fetched_at",
        *[_typed(F.col(f"v.`{vendor}`"), landed[col]).alias(col)
          for vendor, col in PLAYER_FIELDS.items()])
    return (record_rows.select(*_landed_types(PLAYER_FEED).keys()),
            page_rows.select(*_landed_types(FEED_PAGES).keys()))
