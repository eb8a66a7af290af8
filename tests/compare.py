"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime
import decimal
import math

import duckdb

TABLES = ["competition_feed", "player_feed", "feed_pages", "sync_log", "match_list",
          "team_match_stats", "player_match_stats", "team_season_stats", "player_season_stats",
          "match_events"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def normalise(rows, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def assert_same(spark_df, folder: str, sql: str):
    spark_rows = [r.asDict() for r in spark_df.collect()]
    duck_rows, duck_cols = duckdb_rows(folder, sql)
    cols = spark_df.columns
    assert sorted(cols) == sorted(duck_cols), (cols, duck_cols)
    left = normalise(spark_rows, cols)
    right = normalise(duck_rows, cols)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
