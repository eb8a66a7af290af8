"""Column expressions shared by the jobs.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation and never move rows into Python.
"""

from __future__ import annotations

import calendar
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, functions as F

# Vendor position codes and their full names, as the scouting feed defines them.
POSITION_NAMES = {
    "GK": "Goalkeeper",
    "CB": "Centre-Back",
    "LB": "Left-Back",
    "RB": "Right-Back",
    "DM": "Defensive-Midfield",
    "CM": "Central-Midfield",
    "AM": "Attacking-Midfield",
    "W": "Winger",
    "F": "Forward",
}

_NUMBER = r"[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?"
# A quoted string of a Python literal, a stretch outside quotes, or a quote that is never closed.
LITERAL_TOKENS = r"""('[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^'"]++|['"])"""
JSON_STRING = r'"[^"\\\x00-\x1f]*+(?:\\.[^"\\\x00-\x1f]*+)*+"'
NUMBER_LIST_PATTERN = rf"^\s*\[\s*{_NUMBER}(\s*,\s*{_NUMBER})*\s*\]\s*$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL for NULL, empty or white-space-only text; the text unchanged otherwise."""
    c = col(c)
    return F.when(c.isNull() | c.rlike(r"^\s*$"), F.lit(None).cast("string")).otherwise(c)


def position_full_name(code) -> Column:
    """Full position name for a vendor code; unknown codes map to themselves."""
    pairs = []
    for k, v in POSITION_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    code = col(code)
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code), code)


def feed_date(text) -> Column:
    """The text before the first 'T' read as a real yyyy-MM-dd date, else NULL."""
    return F.try_to_date(F.substring_index(col(text), "T", 1), "yyyy-MM-dd")


def bad_feed_date(text) -> Column:
    """True when non-null text does not hold a real yyyy-MM-dd date before its 'T'."""
    return col(text).isNotNull() & feed_date(text).isNull()


def json_or_null(text) -> Column:
    """The text when it parses as JSON, else NULL.

    Objects may repeat a key.  Spark's JSON functions stop reading after the
    first value, so the text is put inside an array and inside an object:
    whatever follows the value breaks at least one of them.  They also take
    single-quoted strings and raw control characters, which JSON does not.
    """
    c = col(text)
    one_element = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    one_field = F.json_object_keys(F.concat(F.lit('{"v":'), c, F.lit("}"))) == F.array(F.lit("v"))
    quotes_left = F.regexp_replace(c, JSON_STRING, "").rlike("[\"']")
    return F.when(one_element & one_field & ~quotes_left, c)


def json_array_size(text) -> Column:
    """Number of elements when the text is a JSON array, else NULL."""
    return F.json_array_length(col(text))


def to_decimal(c, precision: int, scale: int) -> Column:
    """Round half up to ``scale`` decimals; NULL when the value does not fit."""
    return col(c).try_cast(f"decimal({precision},{scale})")


def out_of_range(c, low, high) -> Column:
    """True when a non-null value lies outside [low, high]; NULL passes."""
    c = col(c)
    return c.isNotNull() & ((c < low) | (c > high))


def too_long(c, limit: int) -> Column:
    """True when text is longer than ``limit`` characters; NULL passes."""
    return F.coalesce(F.char_length(col(c)) > limit, F.lit(False))


def rule_list(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def decode_number_list(text) -> Column:
    """The numbers of a bracketed, comma-separated list as array<double>, else NULL."""
    c = col(text)
    inner = F.regexp_replace(c, r"^\s*\[|\]\s*$", "")
    numbers = F.transform(F.split(inner, ","), lambda s: F.trim(s).cast("double"))
    return F.when(c.rlike(NUMBER_LIST_PATTERN), numbers)


def python_literal_to_json(text) -> Column:
    """Rewrite a Python literal so that the JSON reader takes it.

    Outside quotes None, True and False get their JSON names; inside them only
    ``\\xNN`` escapes change.  Quoting stays as it is: the JSON reader accepts
    single-quoted strings.
    """
    def rewrite(token):
        outside = token
        for name, value in (("None", "null"), ("True", "true"), ("False", "false")):
            outside = F.regexp_replace(outside, rf"\b{name}\b", value)
        inside = F.regexp_replace(token, r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
        return F.when(token.rlike("^['\"]"), inside).otherwise(outside)

    return F.array_join(F.transform(F.regexp_extract_all(col(text), F.lit(LITERAL_TOKENS), 1), rewrite), "")


def json_string_or_array(text) -> Column:
    """Unwrap JSON text that is a string holding JSON; other text is returned trimmed."""
    t = F.trim(col(text))
    unwrapped = F.from_json(F.concat(F.lit('{"v":'), t, F.lit("}")), "v STRING").getField("v")
    return F.when(t.startswith('"'), unwrapped).otherwise(t)


def utc_before(at: str | datetime, days: int = 0, months: int = 0) -> Column:
    """The instant ``days`` and calendar ``months`` before ``at``; without a zone, ``at`` is in UTC.

    The session's time zone plays no part.
    """
    at = datetime.fromisoformat(at) if isinstance(at, str) else at
    at = (at if at.tzinfo else at.replace(tzinfo=timezone.utc)).astimezone(timezone.utc)
    year, month = divmod(at.year * 12 + at.month - 1 - int(months), 12)
    day = min(at.day, calendar.monthrange(year, month + 1)[1])
    return F.lit(at.replace(year=year, month=month + 1, day=day) - timedelta(days=int(days)))


def utc_day(instant) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(instant)) / 86400).cast("int"))


def last_by(order_cols: list[str], value_cols: list[str], alias: str) -> Column:
    """Aggregate: the values of the row that is last in the given order.

    ``max`` over a struct compares field by field, so putting the ordering
    columns first picks the last row.  It is an ordinary aggregate with a
    map-side partial step, so a key holding many rows collapses before the
    shuffle.
    """
    return F.max(F.struct(*[F.col(c) for c in order_cols + value_cols])).alias(alias)


def first_by(order_cols: list[str], value_cols: list[str], alias: str) -> Column:
    """Aggregate: the values of the row that is first in the given order."""
    return F.min(F.struct(*[F.col(c) for c in order_cols + value_cols])).alias(alias)


def to_json_keep_nulls(c) -> Column:
    return F.to_json(col(c), {"ignoreNullFields": "false"})
